"""Channel-level credit under different attribution models.

The models use one aggregated row per journey and channel instead of session-level rows, so the
size of a journey's window partition is bounded by the number of channels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pathcredit.functions.aggregates import sum_columns
from pathcredit.functions.instants import DAY
from pathcredit.operators.journeys import JOURNEY_KEY, Journeys, touchpoint_struct
from pathcredit.operators.models import engagement_aggregates, partial_journey_credit
from pathcredit.operators.ordered import max_aggregate, min_aggregate, count_aggregate
from pathcredit.operators.report import (
    AMOUNT_COLUMNS,
    CREDIT_AMOUNT_COLUMNS,
    with_cost,
    with_ratios,
)
from pathcredit.operators.skew import join_hint_for
from pathcredit.schemas import CONVERSIONS
from pathcredit.workspace import materialize

CHANNEL = ("channel_name",)
SAMPLED_CONVERSIONS = replace(CONVERSIONS, name="drawn_conversions")


def compare_models(
    journeys: Journeys, sessions: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute channel KPIs under first-touch, last-touch, linear and engagement attribution."""
    journey_channels = journeys.summarize(
        CHANNEL,
        first=min_aggregate(touchpoint_struct()),
        last=max_aggregate(touchpoint_struct()),
        **engagement_aggregates(),
    )
    journey_window = Window.partitionBy(*JOURNEY_KEY)
    is_first_touch = (col("first") == F.min("first").over(journey_window)) & expr(
        "first.session_id != ''"
    )
    is_last_touch = (col("last") == F.max("last").over(journey_window)) & expr(
        "last.session_id != ''"
    )
    models = {
        "first_touch": is_first_touch.cast("double"),
        "last_touch": is_last_touch.cast("double"),
        "linear": col("credited_sessions") / F.sum("sessions").over(journey_window),
        "engagement": partial_journey_credit(journey_window),
    }
    credit = (
        journey_channels.filter("conv_id != ''")
        .withColumns(models)
        .unpivot(["channel_name", "revenue"], list(models), "model", "ihc")
        .withColumn("ihc_revenue", expr("ihc * revenue"))
        .groupBy("model", "channel_name")
        .agg(*sum_columns(*CREDIT_AMOUNT_COLUMNS))
    )
    spend = (
        with_cost(sessions, costs)
        .groupBy("channel_name")
        .agg(*sum_columns("cost"))
        .withColumn("model", explode(lit(list(models))))
    )
    joined = spend.join(credit, ["model", "channel_name"], "left").fillna(
        0.0, list(CREDIT_AMOUNT_COLUMNS)
    )
    return with_ratios(joined.select("model", "channel_name", *AMOUNT_COLUMNS))


def credit_by_lookback(
    journeys: Journeys, days: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Compute each channel's engagement credit for each lookback window in ``days``.

    A window's aggregates are those of the full journey minus those at the start of the window.
    Weights are multiples of 0.5, so the floating-point subtraction is exact.
    """
    if not days or min(days) <= 0:
        raise ValueError("lookbacks must be positive numbers of days")
    lookbacks = sorted(set(days))
    aggregates = engagement_aggregates()
    cutoffs = journeys.conversions.filter("conv_id != ''").select(
        *JOURNEY_KEY, "revenue", "conv_ts", explode(lit([0, *lookbacks])).alias("back")
    )
    cutoffs = cutoffs.withColumn(
        "conv_ts", col("conv_ts") - col("back").cast("long") * DAY
    )
    is_full_journey = col("back") == 0
    applicable_lookbacks = when(is_full_journey, lit(lookbacks)).otherwise(
        array("back")
    )
    sign = when(is_full_journey, 1).otherwise(-1)
    journey_channels = (
        journeys.for_conversions(cutoffs)
        .summarize(CHANNEL, **aggregates)
        .withColumn("lookback_days", explode(applicable_lookbacks))
        .groupBy(*JOURNEY_KEY, "revenue", "lookback_days", "channel_name")
        .agg(*(F.sum(sign * col(name)).alias(name) for name in aggregates))
    )
    return (
        journey_channels.withColumn(
            "ihc",
            partial_journey_credit(Window.partitionBy(*JOURNEY_KEY, "lookback_days")),
        )
        .filter("credited_sessions > 0")
        .withColumn("ihc_revenue", expr("ihc * revenue"))
        .groupBy("lookback_days", "channel_name")
        .agg(count("*").alias("conversions"), *sum_columns(*CREDIT_AMOUNT_COLUMNS))
    )


def shapley_values(journeys: Journeys) -> DataFrame:
    """Compute exact Shapley values, valuing a coalition by the journeys using only its channels.

    The game decomposes into one unanimity game per journey, whose value is split equally among
    that journey's channels, so there is no need to enumerate coalitions.
    """
    num_channels = count("*").over(Window.partitionBy(*JOURNEY_KEY))
    shares = journeys.summarize(CHANNEL, sessions=count_aggregate()).withColumns(
        {
            "shapley_orders": 1 / num_channels,
            "shapley_revenue": col("revenue") / num_channels,
        }
    )
    return shares.groupBy("channel_name").agg(
        *sum_columns("shapley_orders", "shapley_revenue")
    )


def channel_mixes(journeys: Journeys) -> DataFrame:
    """Return each journey's ``revenue`` and ``mix`` (session counts, sorted by channel)."""
    mix = sort_array(collect_list(struct("channel_name", "sessions")))
    journey_channels = journeys.summarize(CHANNEL, sessions=count_aggregate())
    return journey_channels.groupBy(*JOURNEY_KEY, "revenue").agg(mix.alias("mix"))


def reweighted_rates(journeys: Journeys, iterations: int = 10) -> DataFrame:
    """Fit channel weights by iteratively attributing orders in proportion to orders per session.

    Rates are initialized uniformly. Sessions outside any journey also count, so a channel that
    mostly reaches non-converting users loses weight with every iteration. The iterations run over
    distinct channel mixes rather than over all journeys.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    channels = materialize(
        journeys.sessions.groupBy("channel_name").agg(count("*").alias("sessions"))
    )
    with_join_hint = join_hint_for(channels)
    mixes = materialize(
        channel_mixes(journeys)
        .groupBy("mix")
        .agg(F.min("conv_id").alias("mix_id"), count("*").alias("journeys"))
        .select("mix_id", "journeys", inline("mix").alias("channel_name", "touches"))
        .join(with_join_hint(channels), "channel_name")
    ).repartition("mix_id")

    weight = col("touches") * col("rate")
    orders = try_divide(
        col("journeys") * weight, F.sum(weight).over(Window.partitionBy("mix_id"))
    )
    rates = channels.withColumn("rate", lit(1.0))
    for _ in range(iterations):
        rates = (
            mixes.join(
                with_join_hint(rates.select("channel_name", "rate")),
                "channel_name",
                "left",
            )
            .withColumn("orders", orders)
            .groupBy("channel_name", "sessions")
            .agg(*sum_columns("orders"))
            .withColumn("rate", col("orders") / col("sessions"))
        )
    return channels.join(rates.drop("sessions"), "channel_name", "left").fillna(0.0)


def sample_conversions(
    conversions: DataFrame, chance: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample conversions with probability ``chance``, using a deterministic hash of id and seed."""
    if not 0 < chance <= 1:
        raise ValueError("chance must be above 0 and at most 1")
    uniform = shiftrightunsigned(xxhash64("conv_id", lit(seed)), 11) / float(1 << 53)
    return conversions.filter(uniform < chance)


def estimate_channel_credit(
    sampled_journeys: Journeys, sessions: DataFrame, chance: float = 0.1
) -> DataFrame:
    """Estimate engagement credit per channel from journeys sampled with probability ``chance``.

    Returns the Horvitz-Thompson estimate of the total and its standard error under Bernoulli
    sampling.
    """
    credit = (
        sampled_journeys.summarize(CHANNEL, **engagement_aggregates())
        .filter("conv_id != ''")
        .select(
            "channel_name",
            partial_journey_credit(Window.partitionBy(*JOURNEY_KEY)).alias("ihc"),
        )
    )
    zero_credit = sessions.select("channel_name", lit(0.0).alias("ihc"))
    return (
        credit.unionByName(zero_credit)
        .groupBy("channel_name")
        .agg(
            (F.sum("ihc") / chance).alias("ihc_estimate"),
            (sqrt((1 - chance) * F.sum(col("ihc") ** 2)) / chance).alias(
                "standard_error"
            ),
        )
    )
