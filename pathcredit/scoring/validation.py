"""Strict validation of scoring service responses before they are stored as attribution credit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    posexplode,
    when,
)

from pathcredit.functions.aggregates import sum_if
from pathcredit.operators.credit import exceeds_sum_tolerance
from pathcredit.operators.skew import find_hot_keys, lookup_join
from pathcredit.schemas import BOOLEAN, CREDIT, DOUBLE, INT, LONG, TEXT, TableSpec
from pathcredit.scoring.replies import (
    DELIVERY_ORDER,
    as_text,
    deduplicate_calls,
    if_ok,
    is_integer,
    is_text,
    read_replies,
)
from pathcredit.sources.store import Store
from pathcredit.workspace import staged

REPLY_CHECKS = TableSpec(
    "reply_checks",
    {
        "response_id": LONG,
        "conv_id": TEXT,
        **dict.fromkeys(("n_rows", "bad_rows", "repeated_sessions"), LONG),
        "total_ihc": DOUBLE,
        "valid": BOOLEAN,
        "reason": TEXT,
    },
    key=("response_id", "conv_id"),
    optional=("reason",),
)
VALID_SCORES = TableSpec(
    "valid_scores",
    {"response_id": LONG, "position": INT, **CREDIT.fields},
    key=DELIVERY_ORDER,
)
QUARANTINED_SCORES = TableSpec(
    "quarantined_scores",
    {**VALID_SCORES.fields, "ihc": TEXT, "reason": TEXT},
    key=DELIVERY_ORDER,
    optional=("session_id", "ihc"),
)


def validate_replies(store: Store, calls: DataFrame) -> DataFrame:
    """Validate each conversion in each successful response, and store or quarantine its scores.

    A conversion is valid if it was requested, all its result objects have string IDs and a score
    from 0 to 1, no session is duplicated and the scores sum to 1. Its scores go to
    ``valid_scores``. All result objects of an invalid conversion go to ``quarantined_scores``,
    with their response ID and the first rejection reason.
    """
    join_keys = list(REPLY_CHECKS.key)
    requested = calls.selectExpr(
        "response_id", "explode(conversion_ids) AS conv_id", "true AS asked"
    )
    with staged(_extract_result_objects(calls), store.spark) as results:
        totals = _aggregate_validation_totals(results).join(
            requested.distinct(), join_keys, "left"
        )
        checks = totals.withColumn("reason", _rejection_reason())
        store.table(REPLY_CHECKS).replace(checks.withColumn("valid", isnull("reason")))
        statuses = store.read(REPLY_CHECKS).select(*join_keys, "valid", "reason")
        checked = lookup_join(results, statuses, find_hot_keys(results, join_keys))
        store.table(QUARANTINED_SCORES).replace(checked.filter("NOT valid"))
        store.table(VALID_SCORES).replace(
            checked.filter("valid").withColumn("ihc", col("share"))
        )
    return store.read(REPLY_CHECKS)


def _extract_result_objects(calls: DataFrame) -> DataFrame:
    exploded = read_replies(deduplicate_calls(calls), keep_marks=True).select(
        "response_id", posexplode(if_ok("scores")).alias("position", "object")
    )
    conv_id = coalesce("object.conv_id", "object.conversion_id")
    session_id = col("object.session_id")
    share = col("object.ihc").try_cast("double")
    has_ids = (
        is_text(conv_id)
        & is_text(session_id)
        & (as_text(conv_id) != "")
        & (as_text(session_id) != "")
    )
    return exploded.select(
        *DELIVERY_ORDER,
        when(is_text(conv_id) | is_integer(conv_id), as_text(conv_id))
        .otherwise("")
        .alias("conv_id"),
        as_text(session_id).alias("session_id"),
        as_text(col("object.ihc")).alias("ihc"),
        share.alias("share"),
        (has_ids & share.between(0, 1)).eqNullSafe(True).alias("good"),
    )


def _aggregate_validation_totals(results: DataFrame) -> DataFrame:
    session_totals = results.groupBy(*REPLY_CHECKS.key, "session_id").agg(
        count("*").alias("listed"),
        count_if("good").alias("good"),
        sum_if(col("good"), "share").alias("share"),
    )
    return session_totals.groupBy(*REPLY_CHECKS.key).agg(
        expr("sum(listed) AS n_rows"),
        expr("sum(listed - good) AS bad_rows"),
        expr("sum(greatest(good - 1, 0)) AS repeated_sessions"),
        expr("sum(share) AS total_ihc"),
    )


def _rejection_reason() -> Column:
    return (
        when(isnull("asked"), "not asked for")
        .when(col("bad_rows") > 0, "malformed score")
        .when(col("repeated_sessions") > 0, "repeated session")
        .when(exceeds_sum_tolerance(col("total_ihc")), "sum off 1")
    )
