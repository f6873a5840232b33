"""Data quality checks for the input tables and raw feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    desc,
    explode,
    expr,
    first,
    inline,
    lit,
    trim,
    when,
)

from pathcredit.functions.aggregates import sum_columns
from pathcredit.functions.instants import is_valid_date_time
from pathcredit.operators.report import with_cost, with_session_totals
from pathcredit.operators.skew import find_hot_keys, lookup_join, with_group_totals
from pathcredit.schemas import CONVERSIONS, COSTS, FLAGS, SESSIONS, TableSpec

# Sessions that match on these columns are duplicates of the same session.
SESSION_DEDUP_KEY = ("user_id", "event_date", "event_time", "channel_name")

# Conversions that match on these columns are duplicates of the same order.
CONVERSION_DEDUP_KEY = ("user_id", "conv_date", "conv_time", "revenue")


def count_violations(df: DataFrame, source_name: str, table: TableSpec) -> DataFrame:
    """Count the rows in ``df`` that violate each not-null and unique key constraint of ``table``.

    Returns one row per constraint, even if its count is 0. All counts come from a single scan.
    """
    key = ", ".join(table.key)
    checks = [
        ("not_null", column, f"count_if({column} IS NULL)") for column in table.required
    ]
    checks.append(("duplicate_key", key, f"count({key}) - count(DISTINCT {key})"))
    structs_sql = ", ".join(
        f"named_struct('rule', '{rule}', 'column_name', '{column}', 'n_rows', {count_expr})"
        for rule, column, count_expr in checks
    )
    violation_counts = df.selectExpr(f"array({structs_sql}) AS findings")
    return violation_counts.select(
        lit(source_name).alias("table_name"), inline("findings")
    )


def audit_values(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return records that violate unenforced rules or would be dropped by the joins."""
    visitors = sessions.select("user_id").distinct().withColumn("visited", lit(True))
    flagged_conversions = lookup_join(
        conversions, visitors, find_hot_keys(conversions, ["user_id"]), "left"
    )
    session_rules = {
        "empty_id": col("session_id") == "",
        "unreadable_time": ~is_valid_date_time("event_date", "event_time"),
        "bad_flag": expr(" OR ".join(f"{flag} NOT IN (0, 1)" for flag in FLAGS)),
    }
    conversion_rules = {
        "empty_id": col("conv_id") == "",
        "unreadable_time": ~is_valid_date_time("conv_date", "conv_time"),
        "unknown_user": col("visited").isNull(),
    }
    orphaned_costs = costs.join(sessions, "session_id", "left_anti")
    return (
        _find_rule_violations(sessions, SESSIONS, session_rules)
        .unionByName(
            _find_rule_violations(flagged_conversions, CONVERSIONS, conversion_rules)
        )
        .unionByName(
            _find_rule_violations(orphaned_costs, COSTS, {"unknown_session": lit(True)})
        )
    )


def find_duplicate_sessions(
    sessions: DataFrame, costs: DataFrame, credit: DataFrame
) -> DataFrame:
    """Return sessions that duplicate one with a lower id, along with their cost and credit."""
    hot_keys = find_hot_keys(sessions, SESSION_DEDUP_KEY)
    duplicates = (
        with_group_totals(sessions, hot_keys, kept_session_id=F.min("session_id"))
        .filter("session_id != kept_session_id")
        .select("session_id", "kept_session_id", "channel_name")
    )
    return with_session_totals(with_cost(duplicates, costs), credit, "ihc")


def find_duplicate_conversions(conversions: DataFrame, credit: DataFrame) -> DataFrame:
    """Return conversions that duplicate one with a lower id, along with their stored credit."""
    hot_keys = find_hot_keys(conversions, CONVERSION_DEDUP_KEY)
    with_canonical_id = with_group_totals(
        conversions, hot_keys, kept_conv_id=F.min("conv_id")
    )
    return (
        with_canonical_id.filter("conv_id != kept_conv_id")
        .join(credit.groupBy("conv_id").agg(*sum_columns("ihc")), "conv_id", "left")
        .selectExpr("conv_id", "kept_conv_id", "revenue", "coalesce(ihc, 0D) AS ihc")
    )


def find_misspelled_buyer_ids(conversions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return buyer ids that match a visitor id only after trimming and lowercasing.

    Their conversions have no journey, so their revenue is missing from reports. If several
    visitors match, the result contains the lowest id and the total number of matches.
    """
    normalized_id = expr("lower(trim(user_id))")
    visitors = sessions.select("user_id").distinct()
    visitor_lookup = visitors.groupBy(normalized_id.alias("plain_id")).agg(
        F.min("user_id").alias("matching_user_id"), count("*").alias("matching_users")
    )
    return (
        conversions.groupBy("user_id")
        .agg(count("*").alias("conversions"), *sum_columns("revenue"))
        .join(visitors, "user_id", "left_anti")
        .join(visitor_lookup, normalized_id == col("plain_id"))
        .drop("plain_id")
    )


def find_label_variants(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return channel labels that are case, padding or Unicode variants of a more frequent label.

    Reports compare labels byte for byte, so each variant appears as a separate channel.
    """
    by_label = with_cost(sessions, costs).groupBy("channel_name")
    variant_window = Window.partitionBy(collate(trim("channel_name"), "UNICODE_CI"))
    canonical_label = first("channel_name").over(
        variant_window.orderBy(desc("sessions"), "channel_name")
    )
    return (
        by_label.agg(count("*").alias("sessions"), *sum_columns("cost"))
        .withColumn("usual_name", canonical_label)
        .filter("channel_name != usual_name")
    )


def _find_rule_violations(
    df: DataFrame, table: TableSpec, rules: dict[str, Column]
) -> DataFrame:
    checks = array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    return df.select(
        lit(table.name).alias("table_name"),
        col(*table.key).alias("record_id"),
        explode(checks).alias("rule"),
    ).filter("rule IS NOT NULL")
