"""Predefined queries over scoring requests and the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from pathcredit.operators.touchpoints import drop_blank_conversions, journey_sizes
from pathcredit.schemas import CALL_LOG
from pathcredit.scoring.batching import BatchLimits, pack_batches
from pathcredit.scoring.client import Dispatch
from pathcredit.scoring.dry_run import DRY_RUN_SERVICE
from pathcredit.scoring.monitoring import (
    DEAD_LETTERS,
    find_coverage_gaps,
    daily_health,
    dead_letters,
)
from pathcredit.scoring.payloads import (
    Redistribution,
    batch_touchpoints,
    read_requests,
    write_requests,
)
from pathcredit.scoring.replies import (
    deduplicate_calls,
    if_ok,
    read_replies,
    unpack_scores,
)
from pathcredit.scoring.validation import validate_replies
from pathcredit.sources.inputs import Inputs
from pathcredit.sources.store import Store
from pathcredit.workspace import new_scratch_path


def pack_journey_batches(
    spark: SparkSession, data_dir: str, max_journeys: int = 200, max_sessions: int = 200
) -> DataFrame:
    """Assign whole journeys to batches in id order, subject to the journey and session limits."""
    sizes = drop_blank_conversions(journey_sizes(Inputs(spark, data_dir).journeys()))
    return pack_batches(sizes, BatchLimits(max_journeys, max_sessions))


def build_scoring_requests(
    spark: SparkSession, data_dir: str, redistribution: Redistribution = None
) -> DataFrame:
    """Write the JSON request bodies for all journeys, one per line, and read them back."""
    path = new_scratch_path(spark, "requests")
    write_requests(
        batch_touchpoints(Inputs(spark, data_dir).journeys()), path, redistribution
    )
    return read_requests(spark, path)


def score_batches_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run external scoring for all journeys and return the resulting calls."""
    dispatch = Dispatch(Store.scratch(spark), run_id=0)
    dispatch.prepare(Inputs(spark, data_dir).journeys())
    dispatch.send(DRY_RUN_SERVICE)
    return dispatch.replies().selectExpr(
        "batch_no",
        "size(conversion_ids) AS journeys",
        "attempt",
        "http_status",
        "outcome",
    )


def classify_scoring_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each logged call and count the scores it returned."""
    n_rows = coalesce(if_ok(size("scores")), lit(0)).cast("long").alias("n_rows")
    outcomes = _load_replies(spark, data_dir).select(
        "response_id", "run_id", "batch_no", "outcome", n_rows
    )
    return outcomes.distinct()


def unpack_scoring_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the score rows from all successful replies, in any supported format."""
    calls = deduplicate_calls(Inputs(spark, data_dir).read(CALL_LOG))
    return unpack_scores(read_replies(calls)).drop("run_id")


def validate_scoring_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each conversion's scores in each successful reply and return the check results."""
    calls = Inputs(spark, data_dir).read(CALL_LOG)
    return validate_replies(Store.scratch(spark), calls).drop("reason")


def scoring_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dead-letter table and return its batches with the conversions to resend."""
    table = Store.scratch(spark).table(DEAD_LETTERS)
    table.replace(dead_letters(_load_replies(spark, data_dir)))
    failed_batches = table.read().drop("last_error", "last_body")
    return failed_batches.withColumn(
        "batch_no", col("batch_no").cast(CALL_LOG.fields["batch_no"])
    )


def scoring_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refused, missing and unrequested conversions of each successful reply."""
    return find_coverage_gaps(_load_replies(spark, data_dir))


def scoring_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage, success, retry and latency metrics for the scoring service."""
    return daily_health(_load_replies(spark, data_dir))


def _load_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_replies(Inputs(spark, data_dir).read(CALL_LOG))
