"""Tests for reply parsing. All bodies are synthetic, and many are intentionally malformed."""

import json

from pyspark.sql.functions import col, concat, lit, repeat

from pathcredit.schemas import CALL_LOG
from pathcredit.scoring.replies import (
    select_best_replies,
    read_replies,
    find_rejected_runs,
    unpack_scores,
)
from pathcredit.scoring.validation import (
    QUARANTINED_SCORES,
    VALID_SCORES,
    validate_replies,
)
from tests.comparison import assert_rows_equal
from tests.helpers import create_df
from tests.samples import BASE_TIMESTAMP

ROW = '{"conv_id": "a"}'


def call(response_id, body, status=200, error=None, run=1, batch=0):
    return response_id, run, batch, BASE_TIMESTAMP, 5, ["a"], status, error, body


def test_outcome_is_first_matching_failure_type(spark):
    cases = [
        ("transport_error", f"[{ROW}]", 200, ""),
        ("transport_error", f"[{ROW}]", None),
        ("http_error", f"[{ROW}]", 400),
        *(
            ("invalid_json", body)
            for body in (None, "", " ", "oops", "404 not found", "1, 2")
        ),
        *(
            ("invalid_json", f"[{ROW}]{suffix}")
            for suffix in (" and more", "]", ',"0"]', f"[{ROW}]")
        ),
        ("invalid_json", "{'value': [{}]}"),
        *(
            ("body_error", f'{{"statusCode": {code}, "value": [{ROW}]}}')
            for code in (400, 10**25)
        ),
        *(
            ("no_results", body)
            for body in ("null", "7", '"[{}]"', "[]", "[1, null, [{}]]")
        ),
        ("no_results", '{"statusCode": 200, "unknown": []}'),
        ("no_results", f'{{"results": [], "value": [{ROW}]}}'),
        ("no_results", f'{{"Value": [{ROW}]}}'),
        ("ok", f"\n[{ROW}, 3, null] ", 399),
        ("ok", '{"data": {"a": 1}, "results": null, "value": [{}]}'),
        ("ok", f'{{"value": [], "value": [{ROW}]}}'),
        *(
            ("ok", f'{{"statusCode": {code}, "value": [{ROW}]}}')
            for code in ('"400"', "400.0", "4e2")
        ),
    ]
    calls = create_df(
        spark, CALL_LOG, [call(n, *case[1:]) for n, case in enumerate(cases)]
    )
    outcomes = read_replies(calls).select("response_id", "outcome")
    assert_rows_equal(outcomes, [(n, case[0]) for n, case in enumerate(cases)])


def test_unpack_scores_preserves_order_and_casts_ids_to_strings(spark):
    body = """{"value": [
        {"conversion_id": "c1", "session_id": "s1", "ihc": 0.7}, 5,
        {"conv_id": 12345678901234567890123, "session_id": 7, "ihc": "3e-1"},
        {"conv_id": null, "session_id": "", "ihc": true},
        {"ihc": "NaN"}, {"ihc": "1d"}, {"ihc": 0.30000000000000004}]}"""
    scores = unpack_scores(
        read_replies(create_df(spark, CALL_LOG, [call(1, body), call(2, body, 500)]))
    )
    assert_rows_equal(
        scores.drop("run_id", "response_id"),
        [
            (0, None, "c1", "s1", 0.7),
            (1, "12345678901234567890123", None, "7", 0.3),
            (2, None, None, "", None),
            (3, None, None, None, None),
            (4, None, None, None, None),
            (5, None, None, None, 0.1 + 0.2),
        ],
        tolerance=0,
    )


def test_run_is_rejected_on_failed_batch_or_malformed_score(spark):
    valid_body = f"[{ROW}]"
    malformed_body = '[{"ihc": "pending"}]'
    calls = [
        call(1, malformed_body, run=1),
        call(2, valid_body, run=1),
        call(3, None, 503, run=1),
        call(4, valid_body, run=2),
        call(5, None, 503, run=2, batch=1),
        call(6, valid_body, run=3),
        call(7, malformed_body, run=3),
    ]
    rejected = find_rejected_runs(
        select_best_replies(read_replies(create_df(spark, CALL_LOG, calls)))
    )
    assert_rows_equal(rejected, [(2, 1, 0), (3, 0, 1)])


def test_large_reply_is_parsed_without_truncation(spark):
    score = json.dumps({"conversion_id": "c" * 24, "session_id": "s" * 24, "ihc": 0.5})
    body = concat(lit('{"value": ['), repeat(col("body"), 1_600_000), lit("null]}"))
    calls = (
        create_df(spark, CALL_LOG, [call(1, f"{score},")])
        .repartition(1)
        .withColumn("body", body)
    )
    original_conf = spark.conf.getAll
    totals = unpack_scores(read_replies(calls)).selectExpr("max(position)", "sum(ihc)")
    assert_rows_equal(totals, [(1_599_999, 800_000.0)])
    assert spark.conf.getAll == original_conf


def test_any_validation_error_quarantines_entire_conversion(spark, store):
    def make_reply(response_id, *scores):
        records = [
            dict(zip(("conv_id", "session_id", "ihc"), score)) for score in scores
        ]
        return call(response_id, json.dumps(records))

    calls = [
        make_reply(
            1,
            ("a", "s", 0.25),
            ("a", "t", 0.75),
            ("b", "s", 1),
            (7, "s", 1),
            (True, "s", 1),
        ),
        make_reply(2, ("a", "s", 1), ("a", "t", "0")),
        make_reply(3, ("a", "s", 0.5), ("a", "s", 0.5)),
        make_reply(4, ("a", "s", 0.998)),
    ]
    assert_rows_equal(
        validate_replies(store, create_df(spark, CALL_LOG, calls * 2)),
        [
            (1, "a", 2, 0, 0, 1.0, True, None),
            (1, "b", 1, 0, 0, 1.0, False, "not asked for"),
            (1, "7", 1, 1, 0, 0.0, False, "not asked for"),
            (1, "", 1, 1, 0, 0.0, False, "not asked for"),
            (2, "a", 2, 1, 0, 1.0, False, "malformed score"),
            (3, "a", 2, 0, 1, 1.0, False, "repeated session"),
            (4, "a", 1, 0, 0, 0.998, False, "sum off 1"),
        ],
    )
    assert_rows_equal(
        store.read(VALID_SCORES), [(1, 0, "a", "s", 0.25), (1, 1, "a", "t", 0.75)]
    )
    assert store.read(QUARANTINED_SCORES).count() == 8
