"""Clean, validate and adjust credit rows of ``conv_id``, ``session_id`` and ``ihc``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from pathcredit.functions.aggregates import sum_if
from pathcredit.operators.skew import find_hot_keys, with_group_totals

SUM_TOLERANCE = 0.001

# Round sums before comparing them so that floating-point summation order cannot change the result.
_DECIMALS = 9


def drop_blank_ids(credit: DataFrame) -> DataFrame:
    """Drop rows whose conversion or session id is null or empty."""
    return credit.filter("conv_id != '' AND session_id != ''")


def normalize_scores(scores: DataFrame) -> DataFrame:
    """Conform score rows to the credit table schema, keeping duplicates and extra columns.

    ``conv_id`` falls back to ``conversion_id`` when it is null or the column is missing. Missing
    scores default to 0, and rows that lack either id are dropped.
    """
    id_columns = [
        name for name in ("conv_id", "conversion_id") if name in scores.columns
    ]
    if not id_columns:
        raise ValueError("score rows need a conv_id or conversion_id column")
    score = col("ihc").cast("double") if "ihc" in scores.columns else lit(None)
    normalized = scores.withColumns(
        {
            "conv_id": coalesce(*(col(name).cast("string") for name in id_columns)),
            "session_id": col("session_id").cast("string"),
            "ihc": coalesce(score, lit(0.0)),
        }
    )
    return drop_blank_ids(normalized).drop("conversion_id")


def exceeds_sum_tolerance(total: Column, tolerance: float = SUM_TOLERANCE) -> Column:
    """Check whether a conversion's total credit differs from 1 by more than ``tolerance``."""
    return F.round(F.abs(total - 1), _DECIMALS) > tolerance


def sum_violations(
    credit: DataFrame, tolerance: float = SUM_TOLERANCE, within: Sequence[str] = ()
) -> DataFrame:
    """Return the conversions whose ``total_ihc`` differs from 1 by more than ``tolerance``."""
    totals = credit.groupBy(*within, "conv_id").agg(F.sum("ihc").alias("total_ihc"))
    return totals.filter(exceeds_sum_tolerance(col("total_ihc"), tolerance))


def redistribute_credit(
    credit: DataFrame, sessions: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Redistribute the credit of ``channels`` to the conversion's other sessions, pro rata.

    Credit is unchanged unless those sessions have a positive total, so every conversion keeps its
    total. Rows with no match in ``sessions`` are dropped.
    """
    session_flags = sessions.select(
        "session_id", col("channel_name").isin(*channels).alias("gives")
    )
    is_source = col("gives")
    source_total = col("given")
    target_total = col("kept")
    ihc = col("ihc")
    pairs = with_group_totals(
        credit.join(session_flags, "session_id"),
        find_hot_keys(credit, ["conv_id"]),
        given=sum_if(is_source, "ihc"),
        kept=sum_if(~is_source, "ihc"),
    )
    redistributed = when(is_source, 0.0).otherwise(
        ihc * (target_total + source_total) / target_total
    )
    new_ihc = when(F.round(target_total, _DECIMALS) > 0, redistributed).otherwise(ihc)
    return pairs.select(
        "conv_id", "session_id", ihc.alias("old_ihc"), new_ihc.alias("ihc")
    )


def diff_credit(old_credit: DataFrame, new_credit: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_credit`` into ``new_credit``."""
    joined = old_credit.selectExpr("conv_id", "session_id", "ihc AS old_ihc").join(
        new_credit.selectExpr("conv_id", "session_id", "ihc AS new_ihc"),
        ["conv_id", "session_id"],
        "full",
    )
    action = (
        when(col("old_ihc").isNull(), "insert")
        .when(col("new_ihc").isNull(), "delete")
        .otherwise("update")
    )
    return joined.filter("NOT old_ihc <=> new_ihc").select(
        "conv_id", "session_id", action.alias("action"), "old_ihc", "new_ihc"
    )
