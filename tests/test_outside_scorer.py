"""Tests for attribution runs against an external scoring service, using stub transports."""

import io
import json
import time
import urllib.error
import urllib.request
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pathcredit.operators.journeys import Selection
from pathcredit.plans.backfill import DateWindow, backfill
from pathcredit.plans.repair import resend
from pathcredit.plans.reporting import read_report_export
from pathcredit.plans.run import AttributionRun, run_attribution
from pathcredit.plans.scorers import ServiceScorer
from pathcredit.scoring import client
from pathcredit.scoring.batching import BatchLimits
from pathcredit.scoring.client import CallPolicy, Dispatch
from pathcredit.scoring.dry_run import answer_with_builtin_credit
from pathcredit.scoring.monitoring import DEAD_LETTERS, daily_health
from pathcredit.scoring.service import ScoringError, ScoringService, http_post
from tests.comparison import assert_rows_equal
from tests.samples import SHOP_CREDIT, SHOP_REPORT

# Dummy endpoint and API key, used only in tests.
ENDPOINT = "https://scorer.example/score"
API_KEY = "made-up-key-0000"


def make_scorer(transport, **options):
    """Build a scorer that sends each of the shop's three journeys in a separate request."""
    return ServiceScorer(
        ScoringService(ENDPOINT, API_KEY, transport=transport),
        BatchLimits(1),
        **options,
    )


def make_scripted_transport(
    failures: dict[str, list], call_log_path: Path | None = None
):
    """Build a transport that returns each journey's scripted responses, then built-in credit."""

    def transport(url, headers, body, timeout):
        conv_id = json.loads(body)["customer_journeys"][0]["conversion_id"]
        if call_log_path:
            with call_log_path.open("a") as file:
                file.write(f"{conv_id}\n")
        pending = failures.get(conv_id, [])[int(headers["X-Attempt"]) - 1 :]
        if pending and pending[0] == "hang up":
            raise ConnectionError(f"lost the line while sending {headers}")
        return (
            pending[0]
            if pending
            else answer_with_builtin_credit(url, headers, body, timeout)
        )

    return transport


def get_replies(run):
    return Dispatch(run.records, run.run_id).replies()


@pytest.mark.parametrize("key", [None, "", f"{API_KEY}\n"])
def test_service_rejects_missing_or_malformed_api_key(key):
    with pytest.raises(ScoringError):
        ScoringService(ENDPOINT, key)


def test_call_passes_api_key_conversion_type_and_timeout_and_redacts_key():
    def echo(url, headers, body, timeout):
        assert headers["x-api-key"] == API_KEY
        return 200, json.dumps(
            [url, headers["Content-Type"], headers["x-api-key"], body, timeout]
        )

    service = ScoringService(ENDPOINT, API_KEY, "shop & more", transport=echo)
    url = f"{ENDPOINT}?conv_type_id=shop+%26+more"
    assert json.loads(service.call("{}").body) == [
        url,
        "application/json",
        "[key]",
        "{}",
        30,
    ]
    assert API_KEY not in repr(service)


def test_redacting_short_api_key_does_not_corrupt_scores():
    body = '[{"session_id": "s1e5"}]'
    assert (
        ScoringService(ENDPOINT, "e", transport=lambda *_: (200, body)).call("{}").body
        == body
    )


def test_http_post_returns_error_status_instead_of_raising(monkeypatch):
    def raise_http_error(opener, request, timeout):
        assert (request.method, request.data, timeout) == ("POST", "é".encode(), 5)
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", raise_http_error)
    assert http_post(ENDPOINT, {}, "é", 5) == (429, "slow down")


def test_service_run_matches_builtin_run(spark, shop_store, tmp_path):
    summary = run_attribution(
        shop_store, tmp_path / "out", scorer=make_scorer(make_scripted_transport({}))
    )
    assert (
        summary.journeys_count,
        summary.attribution_rows_count,
        summary.api_calls_made,
    ) == (3, 8, 3)
    assert_rows_equal(shop_store.credit(), SHOP_CREDIT)
    assert_rows_equal(read_report_export(spark, tmp_path / "out"), SHOP_REPORT)


def test_makes_no_api_calls_without_journeys(shop_store, tmp_path):
    selection = Selection(max_conversions=1)
    summary = run_attribution(
        shop_store,
        tmp_path / "out",
        selection,
        make_scorer(make_scripted_transport({})),
    )
    assert (
        summary.journeys_count,
        summary.api_calls_made,
        summary.channel_reporting_rows_count,
    ) == (0, 0, 8)


def test_failed_run_stores_no_credit_and_restart_resends_only_failed_batch(
    shop_store, tmp_path
):
    call_log_path = tmp_path / "tally"
    scorer = make_scorer(
        make_scripted_transport({"c2": ["hang up"]}, call_log_path),
        policy=CallPolicy(wave_size=2),
    )
    with pytest.raises(ScoringError, match="1 requests of run 7 failed.*lost the line"):
        run_attribution(shop_store, tmp_path / "out", scorer=scorer, run_id=7)
    assert shop_store.credit().isEmpty()
    assert sorted(call_log_path.read_text().split()) == ["c1", "c2"]

    summary = run_attribution(shop_store, tmp_path / "out", scorer=scorer, run_id=7)
    assert summary.api_calls_made == 4
    assert sorted(call_log_path.read_text().split()) == ["c1", "c2", "c2", "c4"]
    assert_rows_equal(shop_store.credit(), SHOP_CREDIT)
    logged = str(get_replies(AttributionRun(shop_store, 7)).collect())
    assert "lost the line" in logged and API_KEY not in logged


def test_transient_failures_are_retried_and_terminal_failures_are_dead_lettered(
    shop_store, monkeypatch
):
    backoff_delays = []
    monkeypatch.setattr(client, "sleep", backoff_delays.append)
    failures = {
        "c1": [(200, '{"statusCode": 503}'), (200, '{"value": [{"cut')],
        "c2": [(413, "too long")],
        "c4": [(503, "busy"), (429, "quota"), (429, "quota")],
    }
    policy = CallPolicy(max_attempts=3, pause_seconds=2)
    run = AttributionRun(shop_store)
    run.score(
        scorer=make_scorer(
            make_scripted_transport(failures), policy=policy, keep_partial=True
        )
    )
    run.store_credit()

    assert backoff_delays == [2, 4]
    assert_rows_equal(
        run.journey_outcomes(),
        [
            ("c1", 2, "scored", 2, 0.6),
            ("c2", 4, "dead_letter", 0, None),
            ("c4", 2, "dead_letter", 0, None),
        ],
    )
    dead_letters = run.records.read(DEAD_LETTERS).select(
        "conversion_ids", "attempts", "last_error", "last_body"
    )
    assert_rows_equal(
        dead_letters,
        [(["c2"], 1, "http_error", "too long"), (["c4"], 3, "http_error", "quota")],
    )
    health = daily_health(get_replies(run))
    assert_rows_equal(
        health.agg(F.sum("calls"), F.sum("ok_calls"), F.sum("resends")), [(7, 1, 4)]
    )


def test_non_numeric_score_fails_run(shop_store):
    malformed_reply = (200, '[{"conv_id": "c1", "session_id": "s1", "ihc": "pending"}]')
    with pytest.raises(ScoringError):
        AttributionRun(shop_store).score(
            scorer=make_scorer(make_scripted_transport({"c1": [malformed_reply]}))
        )


def test_last_duplicate_score_is_stored_but_validation_sums_all(shop_store):
    duplicate_body = json.dumps(
        [{"conv_id": "c1", "session_id": "s1", "ihc": ihc} for ihc in (0.9, 0.6)]
    )
    run = AttributionRun(shop_store)
    run.score(
        scorer=make_scorer(make_scripted_transport({"c1": [(200, duplicate_body)]}))
    )
    run.store_credit()
    assert_rows_equal(shop_store.credit(), [("c1", "s1", 0.6), *SHOP_CREDIT[2:]])
    assert_rows_equal(run.violations(), [("c1", 1.5)])
    assert run.counts()["attribution_rows_count"] == 8


def test_concurrent_calls_respect_max_in_flight(shop_store):
    def slow_transport(*request):
        time.sleep(0.2)
        return answer_with_builtin_credit(*request)

    run = AttributionRun(shop_store)
    run.score(scorer=make_scorer(slow_transport, policy=CallPolicy(max_in_flight=1)))
    send_times = sorted(row.sent_at.timestamp() for row in get_replies(run).collect())
    assert all(
        later - earlier >= 0.2 for earlier, later in zip(send_times, send_times[1:])
    )


def test_backfill_completes_after_auth_error_is_fixed(shop_store):
    windows = [DateWindow("2023-09-01", "2023-09-30")]
    with pytest.raises(ScoringError, match="status 401"):
        backfill(
            shop_store,
            windows,
            make_scorer(lambda *_: (401, "who?"), keep_partial=True),
        )
    assert backfill(shop_store, windows, make_scorer(make_scripted_transport({}))) == []
    assert_rows_equal(shop_store.credit(), SHOP_CREDIT)


def test_refused_and_omitted_journeys_are_reported_and_can_be_resent(
    spark, shop_store, tmp_path
):
    partial_reply = {
        "value": [{"conv_id": "c1", "session_id": "s1", "ihc": 0.4}],
        "partialFailureErrors": [{"conversion_id": "c2", "message": "no"}],
    }
    service = ScoringService(
        ENDPOINT, API_KEY, transport=lambda *_: (200, json.dumps(partial_reply))
    )
    summary = run_attribution(
        shop_store, tmp_path / "out", scorer=ServiceScorer(service)
    )
    assert summary.outcomes == {"scored": 1, "refused": 1, "omitted": 1, "failed": 0}
    assert_rows_equal(spark.read.parquet(summary.violations_path), [("c1", 0.4)])
    unscored_df = spark.read.parquet(summary.unscored_path)
    assert_rows_equal(
        unscored_df, [("c2", "refused", 200, "no"), ("c4", "omitted", 200, None)]
    )

    assert (
        resend(
            shop_store, unscored_df, make_scorer(make_scripted_transport({}))
        ).counts()["api_calls_made"]
        == 2
    )
    assert_rows_equal(shop_store.credit(), [SHOP_CREDIT[0], *SHOP_CREDIT[2:]])


def test_restart_reuses_logged_unparsed_replies_without_resending(shop_store, tmp_path):
    scorer = make_scorer(make_scripted_transport({}, tmp_path / "tally"))
    run = AttributionRun(shop_store)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(client, "read_replies", None)
        run.score(scorer=scorer)
    run.score(scorer=scorer)
    assert sorted((tmp_path / "tally").read_text().split()) == ["c1", "c2", "c4"]
    assert run.scores().count() == 8
