"""Query entry points that run the data quality checks on a directory of input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pathcredit.quality.credit import (
    audit_credit,
    compare_credit_models,
    reconcile_revenue,
)
from pathcredit.quality.inputs import (
    audit_values,
    count_violations,
    find_duplicate_conversions,
    find_duplicate_sessions,
    find_label_variants,
    find_misspelled_buyer_ids,
)
from pathcredit.quality.lateness import feed_lateness
from pathcredit.quality.uploads import screen_uploads
from pathcredit.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    SESSION_FEED,
    SESSIONS,
    UPLOADS,
)
from pathcredit.sources.inputs import Inputs
from pathcredit.workspace import new_scratch_path


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw feed messages that violate their target table's not-null and key constraints."""
    inputs = Inputs(spark, data_dir)
    feed_targets = (
        (SESSION_FEED, SESSIONS),
        (CONVERSION_FEED, CONVERSIONS),
        (COST_FEED, COSTS),
    )
    counts = (
        count_violations(inputs.read(feed), feed.name, table)
        for feed, table in feed_targets
    )
    return reduce(DataFrame.unionByName, counts)


def feed_lateness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, revisions and delay per feed, to tune watermarks and rerun periods."""
    return feed_lateness(Inputs(spark, data_dir))


def source_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input records that violate unenforced rules or would be silently dropped by joins."""
    inputs = Inputs(spark, data_dir)
    return audit_values(inputs.sessions(), inputs.conversions(), inputs.costs())


def duplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions duplicated under another id, with each duplicate's cost and credit."""
    inputs = Inputs(spark, data_dir)
    return find_duplicate_sessions(inputs.sessions(), inputs.costs(), inputs.credit())


def duplicate_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions duplicated under another id, whose revenue would be double-counted."""
    inputs = Inputs(spark, data_dir)
    return find_duplicate_conversions(inputs.conversions(), inputs.credit())


def misspelled_buyer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer ids that fail to join to sessions only because of case or padding."""
    inputs = Inputs(spark, data_dir)
    return find_misspelled_buyer_ids(inputs.conversions(), inputs.sessions())


def channel_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label variants that split a channel's sessions and cost in every report."""
    inputs = Inputs(spark, data_dir)
    return find_label_variants(inputs.sessions(), inputs.costs())


def validate_uploaded_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid uploaded journeys and return the validation result for every journey."""
    return screen_uploads(
        Inputs(spark, data_dir).read(UPLOADS), new_scratch_path(spark, "uploads")
    )


def stored_credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion-session pairs with orphaned, stale, out-of-range or missing credit."""
    inputs = Inputs(spark, data_dir)
    return audit_credit(inputs.credit(), inputs.conversions(), inputs.sessions())


def credit_model_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the external model's stored credit with built-in credit, per channel."""
    inputs = Inputs(spark, data_dir)
    return compare_credit_models(inputs.journeys(), inputs.credit())


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, reported, unscored and no-journey revenue per conversion date."""
    inputs = Inputs(spark, data_dir)
    return reconcile_revenue(inputs.credit(), inputs.conversions(), inputs.sessions())
