"""Predefined analytics queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathcredit.analytics import (
    audiences,
    channel_credit,
    journey_shapes,
    performance,
    reliability,
    visitors,
)
from pathcredit.analytics.budget import reallocate_budget
from pathcredit.analytics.markov import ChannelChain
from pathcredit.operators.journeys import Journeys
from pathcredit.operators.report import channel_report
from pathcredit.sources.inputs import Inputs
from pathcredit.sources.store import Store


def channel_report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost, credit and KPIs by channel and month, with subtotals and a grand total."""
    return performance.monthly_rollup(Inputs(spark, data_dir).ledger())


def channel_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day cost per order and ROAS per channel, with the prior week's ROAS."""
    return performance.rolling_kpis(channel_report(Inputs(spark, data_dir).ledger()))


def view_through_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each channel's cost, credit and ROAS by touch type (impression or visit)."""
    return performance.view_through(Inputs(spark, data_dir).ledger())


def channel_payback_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's cumulative ROAS at horizons of 0 to 30 days."""
    inputs = Inputs(spark, data_dir)
    return performance.payback_curve(
        inputs.sessions(), inputs.costs(), inputs.credit(), inputs.conversions()
    )


def new_and_repeat_buyer_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each channel's credit by first and repeat purchases, with cost per new buyer."""
    inputs = Inputs(spark, data_dir)
    return performance.new_and_repeat_credit(
        inputs.sessions(), inputs.costs(), inputs.credit(), inputs.conversions()
    )


def matured_channel_report(
    spark: SparkSession, data_dir: str, as_of: str = "2024-03-17"
) -> DataFrame:
    """Project 30-day ROAS per channel and day, adjusting recent days for conversion lag."""
    inputs = Inputs(spark, data_dir)
    return reliability.project_mature_revenue(
        inputs.daily_cost(),
        inputs.sessions(),
        inputs.credit(),
        inputs.conversions(),
        as_of,
    )


def channel_roas_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel ROAS with 95% confidence intervals to show noise from a few large buyers."""
    inputs = Inputs(spark, data_dir)
    return reliability.roas_confidence_intervals(
        inputs.daily_cost(), inputs.sessions(), inputs.credit(), inputs.conversions()
    )


def unconverted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's spend on sessions with no subsequent conversion."""
    inputs = Inputs(spark, data_dir)
    return performance.unconverted_spend_by_channel(
        inputs.sessions(), inputs.costs(), inputs.conversions()
    )


def channel_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a channel's spend exceeded three times its trailing median."""
    return performance.spend_anomalies(Inputs(spark, data_dir).daily_cost())


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the current budget to maximize revenue under diminishing returns."""
    return reallocate_budget(Inputs(spark, data_dir).ledger())


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-touch, last-touch, linear and built-in attribution per channel."""
    inputs = Inputs(spark, data_dir)
    return channel_credit.compare_models(
        inputs.journeys(), inputs.sessions(), inputs.costs()
    )


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute built-in credit per channel for lookback windows of 1, 7, 30 and 90 days."""
    return channel_credit.credit_by_lookback(Inputs(spark, data_dir).journeys())


def shapley_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions and revenue to channels using exact Shapley values."""
    return channel_credit.shapley_values(Inputs(spark, data_dir).journeys())


def reweighted_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit channel weights by reattributing orders by orders per session for ten iterations."""
    return channel_credit.reweighted_rates(Inputs(spark, data_dir).journeys())


def sampled_channel_credit(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate channel credit and its standard error from a stored random sample of journeys."""
    inputs = Inputs(spark, data_dir)
    sample_table = Store.scratch(spark).table(channel_credit.SAMPLED_CONVERSIONS)
    sample_table.replace(
        channel_credit.sample_conversions(inputs.conversions(), fraction)
    )
    journeys = Journeys.of(sample_table.read(), inputs.sessions())
    return channel_credit.estimate_channel_credit(journeys, inputs.sessions(), fraction)


def markov_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels by removal effect in a Markov chain of all paths."""
    return ChannelChain.fit(Inputs(spark, data_dir).journeys()).removal_effects()


def markov_channel_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate conversion probability and remaining sessions and spend by current channel."""
    inputs = Inputs(spark, data_dir)
    return ChannelChain.fit(inputs.journeys(), inputs.costs()).outlook()


def journey_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the length, channels, duration and cost of each conversion's journey."""
    inputs = Inputs(spark, data_dir)
    return journey_shapes.profile_journeys(
        inputs.journeys(), inputs.conversions(), inputs.costs()
    )


def channel_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-touch, assisted and last-touch conversions per channel."""
    return journey_shapes.channel_roles(Inputs(spark, data_dir).journeys())


def channel_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel pairs that co-occur in journeys, with their lift."""
    return journey_shapes.pair_affinity(Inputs(spark, data_dir).journeys())


def top_conversion_paths(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Return the most common channel sequences that lead to a conversion."""
    return journey_shapes.top_paths(Inputs(spark, data_dir).journeys(), top_n)


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel-to-channel transition counts, shares and mean time between sessions."""
    return visitors.transitions(Inputs(spark, data_dir).sessions())


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users reaching the holder, closer and purchase funnel stages by entry channel."""
    return visitors.funnel(Inputs(spark, data_dir).journeys())


def contact_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate and spend by channel and contact count, to set frequency caps."""
    inputs = Inputs(spark, data_dir)
    return visitors.frequency_response(inputs.journeys(), inputs.costs())


def acquisition_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort revenue by acquisition channel and first purchase week."""
    inputs = Inputs(spark, data_dir)
    return visitors.cohort_value(inputs.conversions(), inputs.sessions())


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing 28-day distinct users per channel from stored daily sketches."""
    sketch_table = Store.scratch(spark).table(audiences.DAILY_REACH)
    sketch_table.replace(audiences.daily_reach(Inputs(spark, data_dir).sessions()))
    return audiences.trailing_reach(sketch_table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user overlap for each channel pair, to identify spend on the same audience."""
    return audiences.audience_overlap(Inputs(spark, data_dir).sessions())


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (likely shared or bot user IDs) with at least 0.1% of all sessions."""
    return audiences.heavy_users(Inputs(spark, data_dir).sessions())


def approx_conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session-to-conversion lag percentiles per channel, to choose a lookback window."""
    return audiences.conversion_lag(Inputs(spark, data_dir).journeys())
