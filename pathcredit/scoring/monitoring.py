"""Dead letters, coverage gaps and health metrics derived from the scoring call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    unix_seconds,
    when,
)

from pathcredit.functions.instants import format_epoch_day, day_of
from pathcredit.schemas import INT, LONG, TEXT, TEXT_LIST, TableSpec
from pathcredit.scoring.replies import deduplicate_calls, if_ok

DEAD_LETTERS = TableSpec(
    "dead_letters",
    {
        "run_id": LONG,
        "batch_no": LONG,
        "attempts": LONG,
        "last_response_id": LONG,
        "last_http_status": INT,
        "conversion_ids": TEXT_LIST,
        "last_error": TEXT,
        "last_body": TEXT,
    },
    key=("run_id", "batch_no"),
    optional=("last_http_status", "last_body"),
)
UNSCORED = TableSpec(
    "unscored_journeys",
    {"conv_id": TEXT, "outcome": TEXT, "http_status": INT, "reason": TEXT},
    key=("conv_id",),
    optional=("http_status", "reason"),
)


def dead_letters(replies: DataFrame) -> DataFrame:
    """Return the batches with no successful reply, each with the details of its last failure."""
    failure = struct(
        col("http_status").alias("last_http_status"),
        "conversion_ids",
        concat_ws(": ", "outcome", "transport_error").alias("last_error"),
        col("body").alias("last_body"),
    )
    failure = when(col("outcome") != "ok", failure).alias("failure")
    calls = deduplicate_calls(
        replies.select("run_id", "batch_no", "response_id", failure)
    )
    batches = calls.groupBy("run_id", "batch_no").agg(
        count("*").alias("attempts"),
        count("failure").alias("failures"),
        F.max("response_id").alias("last_response_id"),
        max_by("failure", "response_id").alias("last"),
    )
    return batches.filter("failures = attempts").select(
        "run_id", "batch_no", "attempts", "last_response_id", "last.*"
    )


def find_coverage_gaps(replies: DataFrame) -> DataFrame:
    """Find ``refused``, ``missing`` and unrequested (``unasked``) conversions in successful replies."""
    requested_ids = col("conversion_ids")
    returned_ids = _answered_conversion_ids()
    problems = struct(
        col("refusals").alias("refused"),
        _as_refusal_structs(array_except(requested_ids, returned_ids)).alias("missing"),
        _as_refusal_structs(array_except(returned_ids, requested_ids)).alias("unasked"),
    )
    first_finding = F.min(
        struct(col("problem") != "refused", "place", "problem", "gap.message")
    )
    return (
        replies.select("response_id", inline(if_ok(array(problems))))
        .unpivot("response_id", None, "problem", "gaps")
        .select("response_id", "problem", posexplode("gaps").alias("place", "gap"))
        .filter("gap.conversion_id != ''")
        .groupBy("response_id", col("gap.conversion_id").alias("conv_id"))
        .agg(first_finding.alias("finding"))
        .select("response_id", "conv_id", "finding.problem", "finding.message")
    )


def is_complete() -> Column:
    """Check whether a reply succeeded, scored every requested conversion and has no refusals."""
    n_missing = size(array_except("conversion_ids", _answered_conversion_ids()))
    return expr("outcome = 'ok' AND nvl(array_size(refusals), 0) = 0") & (
        n_missing == 0
    )


def unscored_journeys(replies: DataFrame) -> DataFrame:
    """Return a run's journeys whose request ``failed``, or that were ``refused`` or ``omitted``.

    Only the latest reply to each request is used. If it is valid but has no scores, its journeys
    count as refused or omitted, just as they would in a partially scored batch.
    """
    latest_reply = max_by(struct(*replies.columns), "response_id").alias("reply")
    incomplete = (
        replies.groupBy("batch_no")
        .agg(latest_reply)
        .select("reply.*")
        .filter(~is_complete())
    )
    is_valid = col("outcome").isin("ok", "no_results")
    gaps = find_coverage_gaps(
        incomplete.filter(is_valid).withColumn("outcome", lit("ok"))
    )
    requested = incomplete.select(
        "response_id",
        "http_status",
        when(~is_valid, "failed").alias("failure"),
        when(~is_valid, coalesce("transport_error", "body")).alias("error"),
        explode("conversion_ids").alias("conv_id"),
    )
    return (
        requested.join(gaps, ["response_id", "conv_id"], "left")
        .selectExpr(
            "conv_id",
            "coalesce(failure, if(problem = 'missing', 'omitted', problem)) AS outcome",
            "http_status",
            "coalesce(error, message) AS reason",
        )
        .filter("outcome IS NOT NULL")
    )


def _answered_conversion_ids() -> Column:
    ids = transform("scores", lambda s: coalesce(s["conv_id"], s["conversion_id"]))
    return coalesce(ids, array())


def _as_refusal_structs(ids: Column) -> Column:
    """Wrap conversion ids in structs that match the element schema of ``refusals``."""
    message = lit(None).cast("string").alias("message")
    return transform(
        ids, lambda conv_id: struct(conv_id.alias("conversion_id"), message)
    )


def daily_health(replies: DataFrame) -> DataFrame:
    """Aggregate calls, successes, retries, journeys and exact latency percentiles per UTC day.

    Percentiles are computed from a histogram with one row per millisecond value, so no task has
    to hold a full day of calls.
    """
    calls = deduplicate_calls(
        replies.select(
            "response_id",
            "run_id",
            "batch_no",
            "latency_ms",
            format_epoch_day(day_of(unix_seconds("sent_at"))).alias("date"),
            size("conversion_ids").alias("journeys"),
            (col("outcome") == "ok").alias("ok"),
        )
    )
    first_calls = (
        calls.groupBy("run_id", "batch_no")
        .agg(min_by("date", "response_id").alias("date"))
        .groupBy("date")
        .agg(count("*").alias("first_calls"))
    )
    day_window = Window.partitionBy("date")
    histogram = (
        calls.groupBy("date", "latency_ms")
        .agg(
            count("*").alias("calls"),
            count("latency_ms").alias("timed"),
            count_if("ok").alias("ok_calls"),
            F.sum("journeys").alias("journeys_sent"),
        )
        .withColumn("as_fast", F.sum("timed").over(day_window.orderBy("latency_ms")))
        .withColumn("all_timed", F.sum("timed").over(day_window))
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("as_fast") * 100 >= col("all_timed") * percent
        return F.min(when(reaches_percentile, col("latency_ms"))).alias(
            f"p{percent}_ms"
        )

    totals = (
        F.sum(name).alias(name) for name in ("calls", "ok_calls", "journeys_sent")
    )
    daily = histogram.groupBy("date").agg(*totals, percentile(50), percentile(95))
    return daily.join(first_calls, "date", "left").selectExpr(
        "date",
        "calls",
        "ok_calls",
        "calls - coalesce(first_calls, 0) AS resends",
        "journeys_sent",
        "p50_ms",
        "p95_ms",
    )
