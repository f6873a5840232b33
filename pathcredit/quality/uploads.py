"""Validation of partner-uploaded journeys before they are sent to the scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from pathcredit.functions.aggregates import sum_columns
from pathcredit.functions.instants import is_valid_timestamp
from pathcredit.operators.skew import find_hot_keys, lookup_join
from pathcredit.schemas import FLAGS, TEXT, TOUCHPOINTS, TableSpec
from pathcredit.sources.inputs import read_parquet
from pathcredit.workspace import materialize

# Uploaded rows partitioned by ``verdict``: ``valid`` or ``quarantined``.
SCREENED_UPLOADS = TableSpec(
    "screened_uploads", {**TOUCHPOINTS.fields, "verdict": TEXT}
)


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return one validation result per conversion id, treating a null id as an empty string.

    A journey is valid if all rows are complete and well-formed, no session is duplicated, and
    exactly one row is flagged as the conversion, with no row having a later timestamp.
    """
    well_formed_sql = " AND ".join(
        [
            "conversion_id != '' AND session_id != '' AND channel_label IS NOT NULL",
            *(f"{flag} IN (0, 1)" for flag in (*FLAGS, "conversion")),
        ]
    )
    is_valid_row = (expr(well_formed_sql) & is_valid_timestamp("timestamp")).eqNullSafe(
        True
    )
    session_stats = (
        uploads.fillna({"conversion_id": ""})
        .groupBy("conversion_id", "session_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_valid_row).alias("bad_rows"),
            expr("greatest(count(session_id) - 1, 0) AS repeated_sessions"),
            expr("count_if(conversion = 1) AS marks"),
            expr("max(timestamp) AS last_time"),
            expr("max(timestamp) FILTER (WHERE conversion = 1) AS marked_time"),
        )
    )
    journey_stats = session_stats.groupBy("conversion_id").agg(
        *sum_columns("n_rows", "bad_rows", "repeated_sessions", "marks"),
        expr("max(marked_time) <=> max(last_time) AS ends_at_mark"),
    )
    is_valid_journey = expr(
        "bad_rows = 0 AND repeated_sessions = 0 AND marks = 1 AND ends_at_mark"
    )
    return journey_stats.withColumn("valid", is_valid_journey).drop("ends_at_mark")


def screen_uploads(uploads: DataFrame, path: str) -> DataFrame:
    """Write all rows unchanged, partitioned by journey ``verdict``; return validation results."""
    validation_results = materialize(validate_uploads(uploads))
    keyed_uploads = uploads.withColumn("journey", coalesce("conversion_id", lit("")))
    verdict_lookup = validation_results.selectExpr(
        "conversion_id AS journey", "if(valid, 'valid', 'quarantined') AS verdict"
    )
    labeled_uploads = lookup_join(
        keyed_uploads, verdict_lookup, find_hot_keys(keyed_uploads, ["journey"])
    )
    labeled_uploads.select(SCREENED_UPLOADS.columns).write.partitionBy(
        "verdict"
    ).parquet(path)
    return validation_results


def screened_uploads(
    spark: SparkSession, path: str, verdict: str = "valid"
) -> DataFrame:
    """Read the touchpoints from one ``verdict`` partition written by ``screen_uploads``."""
    uploads = read_parquet(spark, path, SCREENED_UPLOADS)
    return uploads.filter(col("verdict") == verdict).drop("verdict")
