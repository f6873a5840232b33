"""Message volume, revision and arrival delay metrics for each feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from pathcredit.functions.aggregates import alias_columns, sum_columns
from pathcredit.functions.instants import format_epoch_day, day_of, epoch_second
from pathcredit.operators.ordered import OrderedGroups, total
from pathcredit.operators.skew import find_hot_keys, lookup_join
from pathcredit.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    SESSION_FEED,
    SESSIONS,
    TableSpec,
)
from pathcredit.sources.inputs import TableSource


def feed_lateness(
    tables: TableSource, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute message counts and delay percentiles per feed and UTC arrival date.

    Counts cover all messages, revisions and messages without an event time. A message is a
    revision if its key is already stored or appeared in an earlier message. Delay is arrival time
    minus event time; cost messages use the event time of the session's latest version.
    Percentiles are exact and are computed from a histogram partitioned into slices.
    """
    session_ts = epoch_second("event_date", "event_time")
    sessions = _messages(tables, SESSION_FEED, SESSIONS).withColumn(
        "happened", session_ts
    )
    conversions = _messages(tables, CONVERSION_FEED, CONVERSIONS).withColumn(
        "happened", epoch_second("conv_date", "conv_time")
    )
    session_versions = tables.read(SESSION_FEED).unionByName(
        tables.sessions(), allowMissingColumns=True
    )
    latest_version_ts = max_by(session_ts, struct("message_id")).alias("happened")
    costs = _messages(
        tables,
        COST_FEED,
        COSTS,
        session_versions.groupBy("session_id").agg(latest_version_ts),
    )

    received_ts = unix_seconds("received_at")
    common_columns = ("feed", "received_at", "revises", "happened")
    histogram = (
        sessions.select(*common_columns)
        .union(conversions.select(*common_columns))
        .union(costs.select(*common_columns))
        .groupBy(
            "feed",
            format_epoch_day(day_of(received_ts)).alias("date"),
            (received_ts - col("happened")).alias("delay"),
        )
        .agg(
            count("*").alias("messages"),
            count_if("revises").alias("revisions"),
            count_if(isnull("happened")).alias("untimed"),
        )
    )
    timestamped_count = col("messages") - col("untimed")
    scaled_cumulative_count = (col("shorter") + timestamped_count) * 100
    percentile_exprs = {
        f"p{percentile}_seconds": F.min(
            when(scaled_cumulative_count >= col("timed") * percentile, col("delay"))
        )
        for percentile in percentiles
    }
    return (
        OrderedGroups.in_slices(histogram, ["feed", "date"], ["delay"])
        .before(shorter=total(timestamped_count))
        .overall(timed=total(timestamped_count))
        .rows()
        .groupBy("feed", "date")
        .agg(
            *sum_columns("messages", "revisions", "untimed"),
            *alias_columns(percentile_exprs),
        )
    )


def _messages(
    tables: TableSource,
    feed: TableSpec,
    table: TableSpec,
    key_attributes: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate messages with a non-empty key, adding ``revises`` and any ``key_attributes``."""
    (key,) = table.key
    keyed_messages = tables.read(feed).filter(col(key) != "")
    stored_keys = tables.read(table).select(key, lit(True).alias("stored"))
    key_lookup = (
        keyed_messages.groupBy(key)
        .agg(F.min("message_id").alias("first"))
        .join(stored_keys, key, "left")
    )
    if key_attributes is not None:
        key_lookup = key_lookup.join(key_attributes, key, "left")
    return lookup_join(
        keyed_messages.distinct(), key_lookup, find_hot_keys(keyed_messages, [key])
    ).withColumns(
        {"feed": lit(feed.name), "revises": expr("stored OR message_id > first")}
    )
