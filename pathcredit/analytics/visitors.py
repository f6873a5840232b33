"""Visitor behavior analytics, covering both converting and non-converting users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    first,
    least,
    lit,
    min_by,
)

from pathcredit.functions.aggregates import sum_columns
from pathcredit.functions.instants import format_epoch_day, day_of, monday_of
from pathcredit.operators.journeys import (
    SESSION_ORDER,
    Journeys,
    with_conversion_ts,
    with_session_ts,
    touchpoint_struct,
)
from pathcredit.operators.ordered import OrderedGroups, max_aggregate
from pathcredit.operators.report import with_cost
from pathcredit.operators.skew import find_hot_keys, with_group_totals


def transitions(sessions: DataFrame) -> DataFrame:
    """Compute channel-to-channel transition counts, shares and mean time between sessions."""
    history = with_session_ts(sessions).select(
        "user_id", *SESSION_ORDER, "channel_name"
    )
    session_transitions = (
        OrderedGroups.of(history, find_hot_keys(sessions, ["user_id"]), SESSION_ORDER)
        .before(previous=max_aggregate(touchpoint_struct("channel_name")))
        .rows()
        .filter("previous IS NOT NULL")
        .selectExpr(
            "previous.channel_name AS from_channel",
            "channel_name AS to_channel",
            "session_ts - previous.session_ts AS gap",
        )
    )
    stats = session_transitions.groupBy("from_channel", "to_channel").agg(
        count("*").alias("transitions"), avg("gap").alias("mean_gap_seconds")
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_channel"))
    share = (col("transitions") / outgoing_total).alias("share")
    return stats.select(
        "from_channel", "to_channel", "transitions", share, "mean_gap_seconds"
    )


def funnel(journeys: Journeys) -> DataFrame:
    """Count users per entry channel and those reaching holder, closer and purchase, in order."""
    sessions = with_group_totals(
        journeys.sessions,
        journeys.hot_users,
        held_ts=F.min(expr("if(holder_engagement = 1, session_ts, NULL)")),
    )
    closer_condition = "closer_engagement = 1 AND session_ts >= held_ts"
    user_stages = sessions.groupBy("user_id").agg(
        min_by("channel_name", touchpoint_struct()).alias("channel_name"),
        F.min("held_ts").alias("held_ts"),
        expr(f"min(session_ts) FILTER (WHERE {closer_condition}) AS closing_ts"),
    )
    last_purchase = journeys.conversions.groupBy("user_id").agg(
        F.max("conv_ts").alias("conv_ts")
    )
    return (
        user_stages.join(last_purchase, "user_id", "left")
        .groupBy("channel_name")
        .agg(
            count("*").alias("users"),
            count("held_ts").alias("held"),
            count("closing_ts").alias("closing"),
            expr("count_if(conv_ts > closing_ts) AS bought"),
        )
    )


def frequency_response(
    journeys: Journeys, costs: DataFrame, max_bucket: int = 10
) -> DataFrame:
    """Compute conversion rate and spend by channel and contact count before the first purchase.

    Users with ``max_bucket`` or more contacts are grouped into a single bucket.
    """
    exposure = (
        with_cost(journeys.contacts(), costs)
        .groupBy("user_id", "bought", "channel_name")
        .agg(
            least(count("*"), lit(max_bucket)).cast("int").alias("contacts"),
            *sum_columns("cost"),
        )
    )
    return exposure.groupBy("channel_name", "contacts").agg(
        count("*").alias("users"),
        count_if("bought").alias("buyers"),
        (count_if("bought") / count("*")).alias("buy_rate"),
        *sum_columns("cost"),
    )


def cohort_value(conversions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute weekly cohort revenue by acquisition channel and first purchase week.

    Purchases are pre-aggregated by buyer and week, so window partitions have at most one row
    per week.
    """
    first_touches = (
        with_session_ts(sessions)
        .groupBy("user_id")
        .agg(F.min(touchpoint_struct("channel_name")).alias("entry"))
    )
    user_window = Window.partitionBy("user_id")
    buyer_weeks = (
        with_conversion_ts(conversions)
        .groupBy("user_id", monday_of(day_of(col("conv_ts"))).alias("week"))
        .agg(F.min("conv_ts").alias("conv_ts"), *sum_columns("revenue"))
        .withColumns(
            {
                "first_ts": F.min("conv_ts").over(user_window),
                "first_week": F.min("week").over(user_window),
            }
        )
    )
    weekly_totals = (
        buyer_weeks.join(first_touches, "user_id")
        .filter("entry.session_ts < first_ts")
        .groupBy(
            "entry.channel_name",
            format_epoch_day(col("first_week")).alias("cohort_week"),
            expr("int((week - first_week) div 7) AS week_no"),
        )
        .agg(count("*").alias("active_buyers"), *sum_columns("revenue"))
    )
    cohort_window = Window.partitionBy("channel_name", "cohort_week").orderBy("week_no")
    # Every buyer is active in week 0, so the first row gives the cohort size.
    cohort_buyers = first("active_buyers").over(cohort_window)
    return weekly_totals.select(
        "channel_name",
        "cohort_week",
        "week_no",
        cohort_buyers.alias("cohort_buyers"),
        "active_buyers",
        "revenue",
        (F.sum("revenue").over(cohort_window) / cohort_buyers).alias("value_per_buyer"),
    )
