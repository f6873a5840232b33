"""Validate raw feed messages and deduplicate them to the latest message per key.

All functions support both batch and streaming DataFrames, except ``upsert_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from pathcredit.schemas import TableSpec


def rejection_reason(table: TableSpec) -> Column:
    """Return the reason a message is invalid for ``table``, or null if it is valid."""
    null_checks = [when(col(name).isNull(), f"null {name}") for name in table.required]
    empty_key_checks = [when(col(name) == "", f"empty {name}") for name in table.key]
    return coalesce(*null_checks, *empty_key_checks)


def filter_valid_messages(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Keep messages with no ``rejection_reason``, using a filter that allows predicate pushdown."""
    not_null_filters = [f"`{name}` IS NOT NULL" for name in table.required]
    non_empty_filters = [f"`{name}` != ''" for name in table.key]
    return messages.filter(" AND ".join(not_null_filters + non_empty_filters))


def find_invalid_messages(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Return the distinct invalid messages, with their rejection reason in ``reason``."""
    rejected = messages.withColumn("reason", rejection_reason(table)).filter(
        "reason IS NOT NULL"
    )
    return rejected.distinct()


def get_latest_per_key(
    df: DataFrame, table: TableSpec, order_by: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key of ``table``.

    Rows that tie on key and ``order_by`` must be exact duplicates. This uses an aggregate rather
    than a window, so partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    sort_key = struct(*order_by) if len(order_by) > 1 else col(*order_by)
    return df.groupBy(*table.key).agg(
        *(max_by(c, sort_key).alias(c) for c in table.values)
    )


def get_latest_valid_rows(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Return the row from the latest valid message for each key of ``table``."""
    return get_latest_per_key(filter_valid_messages(messages, table), table)


def upsert_rows(target: DataFrame, updates: DataFrame, table: TableSpec) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows that have the same key."""
    return target.join(updates, list(table.key), "left_anti").unionByName(updates)
