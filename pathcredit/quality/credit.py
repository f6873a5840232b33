"""Data quality checks that compare stored credit with the current journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from pathcredit.functions.aggregates import sum_if, sum_columns
from pathcredit.functions.instants import epoch_second
from pathcredit.functions.measures import engagement_weight, weight_share
from pathcredit.operators.credit import drop_blank_ids
from pathcredit.operators.journeys import Journeys
from pathcredit.operators.ordered import count_aggregate, total
from pathcredit.schemas import CREDIT


def audit_credit(
    credit: DataFrame, conversions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return conversion-session pairs with orphaned, stale, out-of-range or missing credit.

    A pair is reported as ``missing`` only if its conversion already has stored credit.
    """
    conversion_lookup = conversions.select(
        "conv_id",
        col("user_id").alias("buyer"),
        epoch_second("conv_date", "conv_time").alias("conv_ts"),
    )
    session_lookup = sessions.select(
        "session_id",
        col("user_id").alias("visitor"),
        epoch_second("event_date", "event_time").alias("session_ts"),
    )
    violation_type = (
        when(col("buyer").isNull(), "unknown_conversion")
        .when(col("visitor").isNull(), "unknown_session")
        .when(
            expr("(buyer = visitor AND session_ts < conv_ts) IS NOT TRUE"),
            "outside_journey",
        )
        .when(~col("ihc").between(0, 1), "out_of_range")
    )
    invalid_pairs = (
        credit.join(conversion_lookup, "conv_id", "left")
        .join(session_lookup, "session_id", "left")
        .select(*CREDIT.key, violation_type.alias("problem"), "ihc")
        .filter("problem IS NOT NULL")
    )
    missing_pairs = (
        _filter_scored_journeys(Journeys.of(conversions, sessions), credit)
        .pairs()
        .join(credit, list(CREDIT.key), "left_anti")
        .select(*CREDIT.key, lit("missing").alias("problem"))
    )
    return invalid_pairs.unionByName(missing_pairs, allowMissingColumns=True)


def compare_credit_models(journeys: Journeys, credit: DataFrame) -> DataFrame:
    """Compare stored and built-in credit per channel, using only pairs that have both."""
    stored_credit = drop_blank_ids(credit).withColumnRenamed("ihc", "stored_ihc")
    weight = engagement_weight()
    matched_pairs = journeys.among(
        stored_credit, total_weight=total(weight), n_sessions=count_aggregate()
    ).withColumn("ihc", weight_share(weight, col("total_weight"), col("n_sessions")))
    return matched_pairs.groupBy("channel_name").agg(
        count("*").alias("pairs"),
        *sum_columns("stored_ihc"),
        F.sum("ihc").alias("builtin_ihc"),
        expr("avg(abs(stored_ihc - ihc)) AS mean_abs_gap"),
    )


def reconcile_revenue(
    credit: DataFrame, conversions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return total, reported, unscored and no-journey revenue per conversion date."""
    known_sessions = sessions.select("session_id", lit(True).alias("known"))
    reported_credit = (
        credit.join(known_sessions, "session_id", "left")
        .groupBy("conv_id")
        .agg(sum_if(col("known"), "ihc").alias("reported_ihc"))
    )
    journey_flags = (
        Journeys.of(conversions, sessions)
        .started()
        .selectExpr("conv_id", "true AS started")
    )
    is_unscored = expr("reported_ihc IS NULL AND started IS NOT NULL")
    has_no_journey = expr("reported_ihc IS NULL AND started IS NULL")
    return (
        conversions.join(reported_credit, "conv_id", "left")
        .join(journey_flags, "conv_id", "left")
        .groupBy("conv_date")
        .agg(
            count("*").alias("conversions"),
            *sum_columns("revenue"),
            expr("coalesce(sum(reported_ihc * revenue), 0) AS reported_revenue"),
            count_if(is_unscored).alias("unscored"),
            sum_if(is_unscored, "revenue").alias("unscored_revenue"),
            count_if(has_no_journey).alias("no_journey"),
            sum_if(has_no_journey, "revenue").alias("no_journey_revenue"),
        )
    )


def _filter_scored_journeys(journeys: Journeys, credit: DataFrame) -> Journeys:
    scored_ids = credit.select("conv_id").distinct()
    return journeys.for_conversions(
        journeys.conversions.join(scored_ids, "conv_id", "left_semi")
    )
