"""Channel cost and revenue reports based on the stored attribution credit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    grouping_id,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substring,
)

from pathcredit.functions.aggregates import sum_if, sum_columns
from pathcredit.functions.instants import epoch_day, epoch_second
from pathcredit.functions.measures import ratio, return_on_ad_spend
from pathcredit.operators.journeys import with_conversion_ts
from pathcredit.operators.report import (
    AMOUNT_COLUMNS,
    CREDIT_AMOUNT_COLUMNS,
    filter_valid_dates,
    with_cost,
    with_ratios,
    with_revenue,
    with_session_totals,
)
from pathcredit.operators.skew import find_hot_keys, lookup_join, with_group_totals

ALL = "*"


def monthly_rollup(ledger: DataFrame) -> DataFrame:
    """Compute KPIs by channel and month, with subtotals for each and a grand total.

    Rolled-up dimensions are set to ``*``. Sessions are pre-aggregated, so the cube expands only the
    monthly totals to the four grouping levels.
    """
    month = substring("event_date", 1, 7).alias("month")
    monthly = ledger.groupBy("channel_name", month).agg(*sum_columns(*AMOUNT_COLUMNS))
    level = lit(["channel_month", "channel", "month", "total"])[grouping_id()]
    cube = monthly.cube("channel_name", "month").agg(
        level.alias("level"), *sum_columns(*AMOUNT_COLUMNS)
    )
    return with_ratios(
        cube.fillna(ALL).select("level", "channel_name", "month", *AMOUNT_COLUMNS)
    )


def rolling_kpis(report: DataFrame, days: int = 7) -> DataFrame:
    """Compute each channel's KPIs over the trailing ``days``, plus the previous period's ROAS."""
    channel_window = Window.partitionBy("channel_name").orderBy("day")
    trailing_window = channel_window.rangeBetween(1 - days, 0)
    previous_window = channel_window.rangeBetween(1 - 2 * days, -days)
    rolling_metrics = filter_valid_dates(report).withColumns(
        {
            **{name: F.sum(name).over(trailing_window) for name in AMOUNT_COLUMNS},
            "previous_roas": ratio(
                F.sum("ihc_revenue").over(previous_window),
                F.sum("cost").over(previous_window),
            ),
        }
    )
    return with_ratios(rolling_metrics).select(
        "channel_name", "date", *AMOUNT_COLUMNS, "cpo", "roas", "previous_roas"
    )


def view_through(ledger: DataFrame) -> DataFrame:
    """Compute KPIs by channel and touch type (ad impression or visit)."""
    touch_type = F.expr(
        "if(impression_interaction = 1, 'impression', 'visit') AS touch_type"
    )
    grouped = ledger.groupBy("channel_name", touch_type)
    return with_ratios(
        grouped.agg(count("*").alias("sessions"), *sum_columns(*AMOUNT_COLUMNS))
    )


def payback_curve(
    sessions: DataFrame,
    costs: DataFrame,
    credit: DataFrame,
    conversions: DataFrame,
    horizons: Sequence[int] = (0, 1, 3, 7, 14, 30),
) -> DataFrame:
    """Compute cumulative credit and ROAS per channel at each horizon, in days after the session."""
    by_day = with_revenue(credit, conversions, "conv_date").groupBy(
        "session_id", epoch_day("conv_date").alias("conv_day")
    )
    # Collect to an array so each session is joined once. It has at most one entry per calendar day.
    session_credit = (
        by_day.agg(*sum_columns(*CREDIT_AMOUNT_COLUMNS))
        .groupBy("session_id")
        .agg(collect_list(struct("conv_day", *CREDIT_AMOUNT_COLUMNS)).alias("earnings"))
    )
    by_delay = (
        with_cost(sessions, costs)
        .join(session_credit, "session_id", "left")
        .select("*", posexplode_outer("earnings").alias("entry", "earned"))
        .groupBy(
            "channel_name",
            (col("earned.conv_day") - epoch_day("event_date")).alias("delay"),
        )
        .agg(
            sum_if(F.expr("coalesce(entry, 0) = 0"), "cost").alias("cost"),
            *(F.sum(f"earned.{name}").alias(name) for name in CREDIT_AMOUNT_COLUMNS),
        )
    )
    within_horizon = F.expr("delay BETWEEN 0 AND horizon_days")
    return (
        by_delay.withColumn("horizon_days", explode(lit(list(horizons))))
        .groupBy("channel_name", "horizon_days")
        .agg(
            *sum_columns("cost"),
            *(
                sum_if(within_horizon, name).alias(name)
                for name in CREDIT_AMOUNT_COLUMNS
            ),
        )
        .withColumn("roas", return_on_ad_spend())
    )


def new_and_repeat_credit(
    sessions: DataFrame, costs: DataFrame, credit: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compute each channel's credit for first and repeat purchases, and its cost per new buyer."""
    flagged_conversions = with_group_totals(
        with_conversion_ts(conversions),
        find_hot_keys(conversions, ["user_id"]),
        first=F.min(struct("conv_ts", "conv_id")),
    ).withColumn("is_new", F.expr("conv_id = first.conv_id"))
    amount_exprs = {
        "new_ihc": "if(is_new, ihc, 0)",
        "new_revenue": "if(is_new, ihc_revenue, 0)",
        "repeat_ihc": "if(is_new, 0, ihc)",
        "repeat_revenue": "if(is_new, 0, ihc_revenue)",
    }
    segmented_credit = with_revenue(credit, flagged_conversions, "is_new").withColumns(
        {name: F.expr(expr) for name, expr in amount_exprs.items()}
    )
    return (
        with_session_totals(with_cost(sessions, costs), segmented_credit, *amount_exprs)
        .groupBy("channel_name")
        .agg(*sum_columns("cost", *amount_exprs))
        .withColumn("cost_per_new_buyer", ratio(col("cost"), col("new_ihc")))
    )


def unconverted_spend_by_channel(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return the count and cost of sessions with no subsequent conversion, per channel.

    A session belongs to a journey if and only if it precedes the user's last conversion.
    """
    last_conversions = (
        with_conversion_ts(conversions)
        .groupBy("user_id")
        .agg(F.max("conv_ts").alias("conv_ts"))
    )
    has_later_conversion = epoch_second("event_date", "event_time") < col("conv_ts")
    hot_users = find_hot_keys(sessions, ["user_id"])
    flagged_sessions = lookup_join(
        sessions, last_conversions, hot_users, "left"
    ).select(
        "session_id",
        "channel_name",
        (~has_later_conversion.eqNullSafe(True)).alias("idle"),
    )
    return (
        with_cost(flagged_sessions, costs)
        .groupBy("channel_name")
        .agg(
            count("*").alias("sessions"),
            *sum_columns("cost"),
            count_if("idle").alias("idle_sessions"),
            sum_if(col("idle"), "cost").alias("idle_cost"),
        )
        .withColumn("idle_share", ratio(col("idle_cost"), col("cost")))
    )


def spend_anomalies(
    daily_cost: DataFrame,
    baseline_days: int = 14,
    min_days: int = 7,
    factor: float = 3.0,
) -> DataFrame:
    """Return channel-days whose cost exceeds ``factor`` times the median of the preceding days.

    The median includes only days with sessions and requires at least ``min_days`` of them.
    """
    baseline_window = (
        Window.partitionBy("channel_name")
        .orderBy("day")
        .rangeBetween(-baseline_days, -1)
    )
    median = F.expr(
        "(get(costs, (size(costs) - 1) div 2) + get(costs, size(costs) div 2)) / 2"
    )
    return (
        filter_valid_dates(daily_cost)
        .withColumn("costs", sort_array(collect_list("cost").over(baseline_window)))
        .filter(size("costs") >= min_days)
        .select("channel_name", "date", "cost", median.alias("baseline"))
        .withColumn("ratio", ratio(col("cost"), col("baseline")))
        .filter(F.round("ratio", 6) > factor)
    )
