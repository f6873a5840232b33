"""Audience metrics from mergeable sketches: reach, overlap, heavy hitters and conversion lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from pathcredit.functions.aggregates import alias_columns, sum_columns
from pathcredit.operators.journeys import SESSION_ORDER, Journeys
from pathcredit.operators.ordered import (
    OrderedGroups,
    with_global_row_number,
    count_aggregate,
    total,
)
from pathcredit.operators.report import filter_valid_dates
from pathcredit.schemas import LONG, TEXT, TableSpec
from pathcredit.workspace import checkpoint

DAILY_REACH = TableSpec(
    "channel_daily_reach",
    {
        "channel_name": TEXT,
        "date": TEXT,
        "sessions": LONG,
        "users_sketch": BinaryType(),
    },
    key=("channel_name", "date"),
)

# Log2 sketch sizes, giving standard errors of about 0.8% and 0.6%.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 15

# Maximum number of session blocks per journey and channel. This bounds the rank error of a lag
# percentile at 0.25%.
_LAG_BLOCKS = 400


def daily_reach(sessions: DataFrame) -> DataFrame:
    """Return the session count and a HyperLogLog sketch of users per channel and valid date."""
    # Hash the user id because sketches ignore empty strings.
    daily = sessions.groupBy("channel_name", col("event_date").alias("date")).agg(
        count("*").alias("sessions"),
        hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K).alias("users_sketch"),
    )
    return filter_valid_dates(daily).drop("day")


def reach_between(daily: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Roll up ``daily_reach`` to sessions and estimated users per channel. Dates are inclusive."""
    estimated_users = hll_sketch_estimate(hll_union_agg("users_sketch")).alias("users")
    daily_in_range = daily.filter(col("date").between(start_date, end_date))
    return daily_in_range.groupBy("channel_name").agg(
        *sum_columns("sessions"), estimated_users
    )


def trailing_reach(daily: DataFrame, days: int = 28) -> DataFrame:
    """Return sessions and estimated users over the trailing ``days`` per ``daily_reach`` row."""
    trailing_window = (
        Window.partitionBy("channel_name").orderBy("day").rangeBetween(1 - days, 0)
    )
    return filter_valid_dates(daily).select(
        "channel_name",
        "date",
        F.sum("sessions").over(trailing_window).alias("sessions"),
        hll_sketch_estimate(hll_union_agg("users_sketch").over(trailing_window)).alias(
            "users"
        ),
    )


def audience_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate the size of the audience union and intersection for each pair of channels.

    Sessions are aggregated to one theta sketch per channel, so only the sketches are self-joined.
    """
    sketch = theta_sketch_agg(xxhash64("user_id"), _THETA_LG_NOM_ENTRIES).alias("users")
    audiences = checkpoint(
        with_global_row_number(
            sessions.groupBy("channel_name").agg(sketch), ["channel_name"]
        )
    )
    audiences_a = audiences.selectExpr(
        "position", "channel_name AS channel_a", "users AS users_a"
    )
    audiences_b = audiences.filter("position > 1").selectExpr(
        "explode(sequence(1, position - 1)) AS position",
        "channel_name AS channel_b",
        "users AS users_b",
    )
    union_size = theta_sketch_estimate(
        theta_union("users_a", "users_b", _THETA_LG_NOM_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return (
        audiences_b.join(audiences_a, "position")
        .select(
            "channel_a",
            "channel_b",
            union_size.alias("combined_users"),
            intersection_size.alias("shared_users"),
        )
        .withColumn("shared_users", least("shared_users", "combined_users"))
    )


def heavy_users(sessions: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return exact session counts for users with at least ``1 / one_in`` of all sessions.

    A frequent-items pass yields at most ``2 * one_in`` candidates, with no false negatives. A
    second scan counts only those candidates, which avoids shuffling all user ids.
    """
    if not 1 <= one_in <= 5000:
        raise ValueError("one_in must lie between 1 and 5000")
    frequent_items = sessions.stat.freqItems(["user_id"], 1 / (2 * one_in)).toDF(
        "candidates"
    )
    candidates = frequent_items.select(explode("candidates").alias("candidate"))
    counts = (
        sessions.join(broadcast(candidates), col("user_id") == col("candidate"), "left")
        .groupBy(col("candidate").alias("user_id"))
        .agg(count("*").alias("sessions"))
    )
    total_sessions = sessions.agg(count("*")).scalar()
    return counts.filter(
        col("user_id").isNotNull() & (col("sessions") * one_in >= total_sessions)
    )


def conversion_lag(
    journeys: Journeys, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the session-conversion pair count and lag percentiles, in seconds, per channel.

    Percentiles are approximated from a histogram of weighted session blocks, so the cost stays
    linear even for a user with many sessions and many conversions.
    """
    fractions = {
        f"p{percentile}_seconds": percentile / 100 for percentile in percentiles
    }
    histogram = (
        _block_lags(journeys).groupBy("channel_name", "lag").agg(*sum_columns("weight"))
    )
    cdf = expr("(shorter + weight) / pairs")
    quantiles = {
        name: F.min(when(cdf >= q, col("lag"))) for name, q in fractions.items()
    }
    return (
        OrderedGroups.in_slices(histogram, ["channel_name"], ["lag"])
        .before(shorter=total(col("weight")))
        .overall(pairs=total(col("weight")))
        .rows()
        .groupBy("channel_name", "pairs")
        .agg(*alias_columns(quantiles))
    )


def _block_lags(journeys: Journeys) -> DataFrame:
    """Return the midpoint lag of each block of consecutive sessions, weighted by block size."""
    keys = ["user_id", "channel_name"]
    sessions = journeys.sessions.select(*keys, *SESSION_ORDER)
    ordered = OrderedGroups.of(sessions, journeys.hot_users, SESSION_ORDER).split_by(
        "channel_name"
    )
    blocks = (
        journeys.summarize(["channel_name"], sessions=count_aggregate())
        .withColumn("size", ceil(col("sessions") / _LAG_BLOCKS))
        .withColumn("start", expr("explode(sequence(1L, sessions, size))"))
        .withColumn("weight", expr("least(size, sessions - start + 1)"))
        .withColumn("middle", expr("start + weight div 2"))
    )
    numbered_sessions = ordered.numbered("middle").rows()
    lags = blocks.join(numbered_sessions, [*keys, "middle"])
    return lags.selectExpr("channel_name", "conv_ts - session_ts AS lag", "weight")
