"""Test batch job side effects, idempotency and failure recovery on the small shop dataset."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pathcredit import cli
from pathcredit.operators.journeys import Selection
from pathcredit.operators.models import engagement_credit
from pathcredit.plans import merges
from pathcredit.plans.backfill import (
    DateWindow,
    summarize_windows,
    backfill,
    get_completed_windows,
    monthly_windows,
)
from pathcredit.plans.erasure import erase
from pathcredit.plans.incremental import run_incremental
from pathcredit.plans.refresh import STALE_CONVERSIONS, refresh
from pathcredit.plans.reporting import read_report_export
from pathcredit.plans.run import run_attribution
from pathcredit.plans.scorers import builtin_scorer
from pathcredit.schemas import (
    CALL_LOG,
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    CREDIT,
    REPORT,
    SCORE_FEED,
    SESSION_FEED,
    SESSIONS,
)
from pathcredit.scoring.service import ScoringError
from pathcredit.sources.store import Store
from tests.comparison import assert_rows_equal
from tests.helpers import create_df, stopping_before_commit
from tests.samples import BASE_TIMESTAMP, SHOP_CREDIT, SHOP_REPORT, messages


@pytest.fixture
def scored_store(spark, shop_store):
    shop_store.table(CREDIT).replace(create_df(spark, CREDIT, SHOP_CREDIT))
    return shop_store


@pytest.fixture
def counting_scorer():
    def scorer(*args):
        scorer.calls += 1
        return builtin_scorer(*args)

    scorer.calls = 0
    return scorer


def test_run_recovers_from_failure_before_each_commit(
    spark, shop_store, counting_scorer, tmp_path
):
    shop_store.ensure_tables()

    def run_job():
        return run_attribution(
            shop_store, tmp_path / "exports", scorer=counting_scorer, run_id=1
        )

    for stop_at, credit_count, report_count in (
        (CREDIT.name, 0, 0),
        (REPORT.name, 8, 0),
        ("exports", 8, 8),
    ):
        with stopping_before_commit(stop_at):
            run_job()
        assert shop_store.credit().count() == credit_count
        assert shop_store.read(REPORT).count() == report_count

    summary = run_job()
    assert list(vars(summary).values())[:6] == [1, 3, 8, 8, 0, 0]
    assert counting_scorer.calls == 1
    assert_rows_equal(shop_store.credit(), SHOP_CREDIT)
    assert_rows_equal(read_report_export(spark, tmp_path / "exports"), SHOP_REPORT)


def test_date_bounded_run_preserves_other_credit_and_validates_only_its_output(
    spark, shop_store, tmp_path
):
    existing_rows = [("c1", "s1", 0.1), ("c4", "gone", 0.5)]
    shop_store.table(CREDIT).replace(
        create_df(spark, CREDIT, [*existing_rows, ("c4", "s6", 0.9)])
    )
    summary = run_attribution(
        shop_store, tmp_path / "out", Selection("2023-09-02", "2023-09-02")
    )
    assert (
        summary.journeys_count,
        summary.attribution_rows_count,
        summary.violations_count,
    ) == (2, 6, 0)
    assert_rows_equal(shop_store.credit(), existing_rows + SHOP_CREDIT[2:])


def test_monthly_windows_split_at_month_boundaries():
    assert monthly_windows("2023-12-30", "2024-03-01") == [
        ("2023-12-30", "2023-12-31"),
        ("2024-01-01", "2024-01-31"),
        ("2024-02-01", "2024-02-29"),
        ("2024-03-01", "2024-03-01"),
    ]


def test_backfill_resumes_with_pending_windows(shop_store, counting_scorer):
    later_window, earlier_window, empty_window = (
        DateWindow(day, day) for day in ("2023-09-02", "2023-09-01", "2020-01-01")
    )
    assert backfill(
        shop_store, [later_window, earlier_window], counting_scorer, max_windows=1
    ) == [earlier_window]
    assert get_completed_windows(shop_store) == [later_window]
    assert shop_store.read(REPORT).isEmpty()

    assert (
        backfill(
            shop_store,
            [earlier_window, empty_window, later_window, earlier_window],
            counting_scorer,
        )
        == []
    )
    assert counting_scorer.calls == 3
    assert_rows_equal(shop_store.credit(), SHOP_CREDIT)
    assert_rows_equal(shop_store.read(REPORT), [row[:5] for row in SHOP_REPORT])
    assert_rows_equal(
        summarize_windows(shop_store, get_completed_windows(shop_store)),
        [
            (*later_window, 2, 2, 6, 70.0),
            (*earlier_window, 1, 1, 2, 100.0),
            (*empty_window, 0, 0, 0, 0.0),
        ],
    )


def test_upsert_scores_updates_and_inserts_without_deleting(spark, scored_store):
    scores = messages(
        ("c1", None, "s2", 0.1), (None, "c1", "s2", 0.7), ("c1", None, "s3", 0.3)
    )
    assert merges.upsert_scores(scored_store, create_df(spark, SCORE_FEED, scores)) == 3
    assert_rows_equal(
        scored_store.credit().filter("conv_id = 'c1'"),
        [("c1", "s1", 0.4), ("c1", "s2", 0.7), ("c1", "s3", 0.3)],
    )


def test_replace_scored_conversions_logs_changes_only_once(spark, scored_store):
    scores = create_df(
        spark, SCORE_FEED, messages(("c1", None, "s2", 0.6), ("c1", None, "s3", 0.4))
    )
    assert_rows_equal(
        merges.replace_scored_conversions(scored_store, scores),
        [("c1", "s1", "delete", 0.4, None), ("c1", "s3", "insert", None, 0.4)],
    )
    assert_rows_equal(merges.replace_scored_conversions(scored_store, scores), [])
    assert_rows_equal(scored_store.credit(), [("c1", "s3", 0.4), *SHOP_CREDIT[1:]])


def test_merge_quarantines_invalid_messages_and_is_idempotent(spark, shop_store):
    session_fields = ("u1", "2023-09-03", "10:00:00")
    rows = messages(
        ("new", *session_fields, "Ads", 0, 0, 0),
        ("", *session_fields, "Ads", 0, 0, 0),
        ("s1", *session_fields, None, 0, 0, 0),
    )
    feed_df = create_df(spark, SESSION_FEED, rows * 2)
    assert_rows_equal(
        merges.merge_feed(shop_store, feed_df, SESSIONS), [("new", "inserted")]
    )
    assert_rows_equal(
        merges.merge_feed(shop_store, feed_df, SESSIONS), [("new", "unchanged")]
    )
    assert shop_store.sessions().count() == 10
    quarantined_df = shop_store.read(merges.quarantine_table_spec(SESSIONS)).select(
        "message_id", "reason"
    )
    assert_rows_equal(
        quarantined_df, [(2, "empty session_id"), (3, "null channel_name")]
    )


def test_replay_records_rejected_runs_and_sum_violations(spark, store):
    # The responses are synthetic test data.
    def make_call(call_id, run_id, status, conv_id):
        body = json.dumps([{"conv_id": conv_id, "session_id": "s", "ihc": 0.5}])
        return (
            call_id,
            run_id,
            call_id,
            BASE_TIMESTAMP,
            1,
            [conv_id],
            status,
            None,
            body,
        )

    call_log_df = create_df(
        spark,
        CALL_LOG,
        [
            make_call(1, 1, 200, "a"),
            make_call(2, 2, 200, "b"),
            make_call(3, 2, 500, "c"),
        ]
        * 2,
    )
    for _ in range(2):
        assert merges.replay_call_log(store, call_log_df) == 1
    assert_rows_equal(store.credit(), [("a", "s", 0.5)])
    assert_rows_equal(store.read(merges.REJECTED_RUNS), [(2, 1, 0)])
    assert_rows_equal(store.read(merges.REPLAY_VIOLATIONS), [(1, "a", 0.5)])


@pytest.mark.parametrize(
    "stop_at", [CREDIT.name, SESSIONS.name, f"{SESSIONS.name}_messages"]
)
def test_incremental_run_matches_full_recompute_after_failure(
    spark, scored_store, stop_at
):
    session_updates = messages(
        ("s4", "u3", "2023-09-02", "08:00:00", "Search", 0, 1, 1),
        ("s4", "u2", "2023-08-30", "08:00:00", "Search", 0, 1, 1),
    )

    def run_job(session_messages):
        feeds = create_df(spark, SESSION_FEED, session_messages), create_df(
            spark, CONVERSION_FEED, []
        )
        return run_incremental(scored_store, *feeds)

    with stopping_before_commit(stop_at):
        run_job(session_updates[:1])
    assert "c1" not in {row.conv_id for row in run_job(session_updates).collect()}

    expected = (
        engagement_credit(scored_store.journeys()).select(CREDIT.columns).collect()
    )
    assert ("c3", "s4", 1.0) in expected
    assert_rows_equal(scored_store.credit(), expected)
    version = scored_store.table(CREDIT).version()
    assert (
        run_job(session_updates).isEmpty()
        and scored_store.table(CREDIT).version() == version
    )


def test_out_of_order_message_is_applied_unless_key_has_newer_message(
    spark, scored_store
):
    def make_message(message_id, session_id, user_id):
        return (
            message_id,
            BASE_TIMESTAMP,
            session_id,
            user_id,
            "2023-08-30",
            "08:00:00",
            "Ads",
            0,
            0,
            0,
        )

    def run_job(*session_messages):
        feeds = create_df(spark, SESSION_FEED, session_messages), create_df(
            spark, CONVERSION_FEED, []
        )
        return run_incremental(scored_store, *feeds)

    assert_rows_equal(run_job(make_message(9, "x", "u2")), [("c3", "x", 1.0)])
    assert_rows_equal(
        run_job(make_message(3, "x", "u3"), make_message(4, "y", "u2")),
        [("c3", "x", 0.5), ("c3", "y", 0.5)],
    )


def test_refresh_rescores_only_changed_journeys_after_initial_run(
    spark, shop_store, tmp_path
):
    def run_refresh(*sessions):
        feeds = {
            SESSIONS.name: create_df(spark, SESSION_FEED, messages(*sessions)),
            CONVERSIONS.name: create_df(spark, CONVERSION_FEED, []),
            COSTS.name: create_df(spark, COST_FEED, messages(("s6", 2.0), ("", 1.0))),
        }
        return refresh(shop_store, feeds, tmp_path / "out")

    assert run_refresh().journeys_count == 3
    updated_session = ("s7", "u9", "2023-09-02", "07:00:00", "Direct", 0, 1, 0)
    with stopping_before_commit(CREDIT.name):
        run_refresh(updated_session)
    assert run_refresh(updated_session).journeys_count == 1
    assert shop_store.read(STALE_CONVERSIONS).isEmpty()
    assert_rows_equal(shop_store.credit(), [*SHOP_CREDIT[:6], ("c4", "s6", 1.0)])
    report = read_report_export(spark, tmp_path / "out").collect()
    assert (
        len(report) == 8
        and ("Email", "2023-09-02", 2.0, 1.0, 20.0, 2.0, 10.0) in report
    )
    assert shop_store.read(merges.quarantine_table_spec(COSTS)).count() == 1


def test_erased_users_are_absent_from_all_target_store_files(
    spark, scored_store, tmp_path
):
    requests = create_df(
        spark, "user_id string", [("u1",), ("u1",), ("U3",), ("",), (None,)]
    )
    target_store = Store(spark, tmp_path / "cleaned")
    deleted_counts = erase(scored_store, requests, target_store)
    assert deleted_counts == {
        SESSIONS.name: 4,
        CONVERSIONS.name: 2,
        COSTS.name: 4,
        CREDIT.name: 6,
    }
    assert_rows_equal(target_store.credit(), SHOP_CREDIT[6:])
    tables = [
        pq.ParquetFile(file).read() for file in Path(target_store.root).rglob("part-*")
    ]
    values = {
        value for table in tables for column in table for value in column.to_pylist()
    }
    assert "u3" in values and values.isdisjoint(
        ["u1", "c1", "c2", "s1", "s2", "s3", "s4"]
    )
    with pytest.raises(ValueError, match="earlier versions"):
        erase(scored_store, requests, scored_store)


def test_cli_commands_end_to_end(spark, shop_data, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    store_arg = f"--store={tmp_path}/store"
    output_arg = f"--output={tmp_path}/out"

    def run_cli(*args):
        cli.main(args)
        return json.loads(capsys.readouterr().out)

    assert run_cli("init", store_arg, f"--inputs={shop_data}") == {
        "created_empty": [REPORT.name]
    }
    assert (
        run_cli("run", store_arg, output_arg, "--max-conversions=2")[
            "attribution_rows_count"
        ]
        == 2
    )
    assert (
        run_cli("export-journeys", store_arg, f"{output_arg}-journeys")[
            "sessions_count"
        ]
        == 8
    )
    assert run_cli("score", store_arg, "--run-id=5")["attribution_rows_count"] == 8
    credit_table = Store(spark, tmp_path / "store").table(CREDIT)
    assert credit_table.read().count() == 2
    run_cli("persist", store_arg, "--run-id=5")
    assert run_cli("report", store_arg) == {"channel_reporting_rows_count": 8}
    export_path = run_cli("export", store_arg, output_arg)["csv_path"]
    assert_rows_equal(read_report_export(spark, export_path), SHOP_REPORT)
    assert run_cli("compact", store_arg)[CREDIT.name] == credit_table.folders()
    assert_rows_equal(credit_table.read(), SHOP_CREDIT)
    run_cli("query", "journey_counts", f"--inputs={shop_data}", f"{output_arg}-counts")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out-counts"), [(3, 8)])
    with pytest.raises(ScoringError, match="API key"):
        run_cli("run", store_arg, output_arg, "--endpoint=https://scorer.example")
