"""Streaming failure alerts for the scoring service call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    transform,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from pathcredit.functions.instants import HOUR, hour_text
from pathcredit.schemas import BOOLEAN, LONG, TEXT, TableSpec
from pathcredit.sources.store import Store
from pathcredit.streaming.batches import deduplicate_stream, upsert_updates

SCORING_ALERTS = TableSpec(
    "scoring_alerts",
    {
        "window_start": TEXT,
        "calls": LONG,
        "failures": LONG,
        "failed_runs": LONG,
        "alert": BOOLEAN,
    },
    key=("window_start",),
)


def watch_scoring_calls(
    calls: DataFrame,
    store: Store,
    window_hours: int = 6,
    min_failures: int = 2,
    min_failure_percent: int = 20,
    horizon: str | None = None,
) -> DataStreamWriter:
    """Maintain one row per sliding window, with ``alert`` set while both failure thresholds are met.

    Windows start on every UTC hour. Each counts distinct calls and distinct runs with a failure,
    so a failed call emits two events: one keyed by its response ID and one by its run ID.
    """
    sent_epoch = unix_seconds("sent_at")
    window_starts = sequence(
        sent_epoch - (window_hours - 1) * HOUR, sent_epoch, lit(HOUR)
    )
    is_failure = expr(
        "transport_error IS NOT NULL OR http_status IS NULL OR http_status >= 400"
    )
    events = (
        calls.withColumn("failed", is_failure)
        .withColumn(
            "of_run", expr("explode(if(failed, array(false, true), array(false)))")
        )
        .withColumn("id", expr("if(of_run, run_id, response_id)"))
        .withColumn("window_start", explode(transform(window_starts, hour_text)))
        .select("window_start", "of_run", "id", "failed", "sent_at")
    )
    window_counts = (
        deduplicate_stream(events, ["window_start", "of_run", "id"], "sent_at", horizon)
        .groupBy("window_start")
        .agg(
            expr("count_if(NOT of_run) AS calls"),
            expr("count_if(failed AND NOT of_run) AS failures"),
            expr("count_if(of_run) AS failed_runs"),
        )
    )
    failures = col("failures")
    alert = (failures >= min_failures) & (
        failures * 100 >= col("calls") * min_failure_percent
    )
    return upsert_updates(
        window_counts.withColumn("alert", alert), store, store.table(SCORING_ALERTS)
    )
