"""Tests for streaming corrections, late messages and recovery from interrupted micro-batches."""

import math
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from pathcredit.schemas import CALL_LOG, CONVERSIONS, CREDIT, SESSION_FEED
from pathcredit.streaming import alerts, credit, traffic
from pathcredit.streaming.batches import MicroBatch
from pathcredit.streaming.jobs import STREAM_JOBS, StreamJob
from tests.comparison import assert_rows_equal
from tests.helpers import create_df, stopping_before_commit
from tests.samples import BASE_TIMESTAMP, messages


@pytest.fixture
def deliver(spark, store, tmp_path, two_partitions):
    """Return a helper that appends messages to each feed and runs the job until it catches up."""

    def append_and_run(job, *rows_per_feed):
        job = STREAM_JOBS.get(job) if isinstance(job, str) else job
        for feed, rows in zip(job.feeds, rows_per_feed):
            create_df(spark, feed, rows).write.mode("append").parquet(
                f"{tmp_path}/landing/{feed.name}"
            )
        job.drain(f"{tmp_path}/landing", store)

    return append_and_run


def visit(session_id, user="u1", channel="Ads"):
    return session_id, user, "2024-03-31", "10:00:00", channel, 0, 0, 0


def test_session_correction_reassigns_cost_exactly_once(store, deliver):
    deliver(
        "daily-spend",
        messages(visit("a"), first_id=5),
        messages(("a", 0.1), ("b", 0.2)),
    )
    assert_rows_equal(traffic.daily_spend(store), [("Ads", "2024-03-31", 1, 1, 0.1)])

    new_messages = messages(
        visit("a", channel="Mail"), visit("b", channel="Mail"), first_id=6
    )
    stale_messages = messages(visit("a", channel="Print"))
    with stopping_before_commit(traffic.SESSION_SPEND.name):
        deliver("daily-spend", new_messages + stale_messages)
    deliver("daily-spend")
    assert_rows_equal(
        traffic.daily_spend(store), [("Mail", "2024-03-31", 2, 2, 0.3)], tolerance=0
    )


def test_huge_and_infinite_costs_are_retracted_without_precision_loss(store, deliver):
    sessions = messages(visit("a"), visit("b"), visit("c", channel="Mail"))
    deliver(
        "daily-spend", sessions, messages(("a", 0.1), ("b", 1e300), ("c", math.inf))
    )
    day = "2024-03-31"
    expected_rows = [("Ads", day, 2, 2, 1e300), ("Mail", day, 1, 1, math.inf)]
    assert_rows_equal(traffic.daily_spend(store), expected_rows)
    deliver("daily-spend", [], messages(("b", 0.2), ("c", None), first_id=4))
    assert_rows_equal(
        traffic.daily_spend(store),
        [("Ads", day, 2, 2, 0.3), ("Mail", day, 1, 0, 0.0)],
        0,
    )
    assert list(
        Path(store.root).glob("_streams/*/state/0/0/*.changelog")
    ), "state is in RocksDB"


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, store):
    empty_df = create_df(spark, CREDIT, [])
    table = store.table(CREDIT)
    table.upsert(empty_df, marks=MicroBatch("job", 5, empty_df).marks)
    assert [
        MicroBatch("job", batch_id, empty_df).is_new_to(table) for batch_id in (5, 6)
    ] == [False, True]
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        MicroBatch("job", 0, empty_df).is_new_to(table)


def test_purchase_correction_deletes_stale_credit_rows(shop_store, deliver):
    deliver("purchase-credit", messages(("c", "u1", "2023-09-01", "12:00:00", 10.0)))
    deliver(
        "purchase-credit",
        messages(("c", "u2", "2023-09-02", "12:00:00", 20.0), first_id=2),
    )
    assert_rows_equal(shop_store.read(credit.PURCHASE_CREDIT), [("c", "s5", 1.0, 20.0)])


def test_session_user_change_recomputes_credit_for_both_purchases(store, deliver):
    purchases = messages(
        *((f"of {u}", u, "2024-04-01", "00:00:00", 1.0) for u in ("u1", "u2"))
    )
    deliver("journey-credit", messages(visit("a"), visit("b")), purchases)
    with stopping_before_commit(CONVERSIONS.name):
        late_purchase = messages(
            ("late", "u3", "2024-04-01", "00:00:00", 1.0), first_id=3
        )
        deliver(
            "journey-credit", messages(visit("b", user="u2"), first_id=3), late_purchase
        )
    deliver("journey-credit")
    assert_rows_equal(
        store.read(credit.JOURNEY_CREDIT),
        [("of u1", "a", "Ads", 1.0), ("of u2", "b", "Ads", 1.0)],
    )
    assert store.conversions().count() == 3


def test_retracted_scores_reset_live_report_credit_to_exactly_zero(shop_store, deliver):
    def create_score_messages(c1_score, c2_score, first_id):
        return messages(
            ("c1", None, "s2", c1_score),
            ("c2", None, "s2", c2_score),
            first_id=first_id,
        )

    def get_search_metrics():
        report_df = credit.live_report(shop_store).filter(
            "channel_name = 'Search' AND date = '2023-09-01'"
        )
        return report_df.select("cost", "ihc", "ihc_revenue", "cpo")

    with stopping_before_commit(CREDIT.name):
        deliver("live-report", create_score_messages(0.1, 0.2, first_id=1))
    deliver("live-report")
    assert_rows_equal(get_search_metrics(), [(9.0, 0.3, 20.0, 30.0)])
    deliver("live-report", create_score_messages(0.0, None, first_id=3))
    assert_rows_equal(get_search_metrics(), [(9.0, 0.0, 0.0, None)], tolerance=0)


def test_ingestion_with_watermark_drops_duplicate_and_late_messages(store, deliver):
    job = StreamJob(partial(traffic.ingest_sessions, horizon="2 days"), (SESSION_FEED,))
    (message,) = messages(visit("a"))
    deliver(job, [message])
    deliver(
        job,
        [
            message,
            (2, BASE_TIMESTAMP - timedelta(days=1), *visit("b")),
            (3, BASE_TIMESTAMP - timedelta(days=9), *visit("c")),
        ],
    )
    routed_df = traffic.routed_sessions(store).select(
        "message_id", "session_id", "user_id", "route"
    )
    assert_rows_equal(routed_df, [(1, "a", "u1", "accepted"), (2, "b", "u1", "future")])


@pytest.mark.parametrize("horizon", [None, "2 days"])
def test_alert_fires_and_resolves_in_same_row(store, deliver, horizon):
    job = StreamJob(
        partial(alerts.watch_scoring_calls, window_hours=1, horizon=horizon),
        (CALL_LOG,),
    )

    def create_call_rows(call_ids, status):
        return [
            (call_id, 1, 0, BASE_TIMESTAMP, 1, [], status, None, None)
            for call_id in call_ids
        ]

    deliver(job, create_call_rows([1, 2], 503))
    assert_rows_equal(
        store.read(alerts.SCORING_ALERTS), [("2024-04-01 00", 2, 2, 1, True)]
    )
    deliver(job, create_call_rows([1, 2], 503) + create_call_rows(range(3, 12), 200))
    assert_rows_equal(
        store.read(alerts.SCORING_ALERTS), [("2024-04-01 00", 11, 2, 1, False)]
    )
