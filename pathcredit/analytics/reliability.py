"""Reliability of channel ROAS: conversion lag projections and confidence intervals."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_date, when

from pathcredit.functions.aggregates import sum_if, sum_columns
from pathcredit.functions.instants import epoch_day
from pathcredit.functions.measures import ratio, return_on_ad_spend
from pathcredit.operators.report import filter_valid_dates, with_channel, with_revenue
from pathcredit.workspace import checkpoint


def project_mature_revenue(
    daily_cost: DataFrame,
    sessions: DataFrame,
    credit: DataFrame,
    conversions: DataFrame,
    as_of: str,
    horizon_days: int = 30,
) -> DataFrame:
    """Project cumulative revenue after ``horizon_days`` for each channel and day.

    Credit is dated by session, so conversion lag understates revenue for recent days. A day's
    ``maturity`` is the fraction of revenue that the channel's fully matured days had earned at
    the same age. Age is measured up to ``as_of``, the latest scored conversion date; later
    conversions are excluded.
    """
    attributed_revenue = checkpoint(
        with_channel(with_revenue(credit, conversions, "conv_date"), sessions)
        .filter(col("conv_date") <= as_of)
        .groupBy("channel_name", "date", "conv_date")
        .agg(F.sum("ihc_revenue").alias("amount"))
        .withColumn("day", epoch_day("date"))
        .withColumn("delay", epoch_day("conv_date") - col("day"))
        .filter(col("delay").between(0, horizon_days))
    )
    age = unix_date(lit(as_of).cast("date")) - col("day")
    lag_curves = (
        attributed_revenue.filter(age >= horizon_days)
        .groupBy("channel_name", "delay")
        .agg(*sum_columns("amount"))
    )
    revenue_to_date = attributed_revenue.groupBy("channel_name", "date").agg(
        F.sum("amount").alias("revenue_so_far")
    )

    maturity = ratio(sum_if(col("delay") <= age, "amount"), F.sum("amount"))
    projected_revenue = ratio(col("revenue_so_far"), col("maturity"))
    return (
        filter_valid_dates(daily_cost)
        .join(revenue_to_date, ["channel_name", "date"], "left")
        .fillna(0.0, "revenue_so_far")
        .join(lag_curves, "channel_name", "left")
        .groupBy("channel_name", "date", "day", "cost", "revenue_so_far")
        .agg(when(age >= horizon_days, 1.0).otherwise(maturity).alias("maturity"))
        .withColumn("projected_revenue", projected_revenue)
        .withColumn("projected_roas", ratio(projected_revenue, col("cost")))
        .drop("day")
    )


def roas_confidence_intervals(
    daily_cost: DataFrame,
    sessions: DataFrame,
    credit: DataFrame,
    conversions: DataFrame,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute each channel's ROAS with a normal-approximation confidence interval.

    Buyers are assumed independent, but purchases by the same buyer are not. The variance is the
    limit of a Poisson bootstrap over buyers: the sum of squared attributed revenue per buyer.
    """
    revenue_stats = (
        with_channel(with_revenue(credit, conversions, "user_id"), sessions)
        .groupBy("channel_name", "user_id")
        .agg(F.sum("ihc_revenue").alias("amount"))
        .groupBy("channel_name")
        .agg(
            count("*").alias("buyers"),
            F.sum("amount").alias("ihc_revenue"),
            expr("sqrt(sum(amount * amount)) AS deviation"),
        )
    )
    revenue = col("ihc_revenue")
    cost = col("cost")
    margin_of_error = NormalDist().inv_cdf((1 + confidence) / 2) * col("deviation")
    roas_columns = {
        "roas": return_on_ad_spend(),
        "roas_low": ratio(revenue - margin_of_error, cost),
        "roas_high": ratio(revenue + margin_of_error, cost),
    }
    channel_cost = daily_cost.groupBy("channel_name").agg(*sum_columns("cost"))
    channel_stats = channel_cost.join(revenue_stats, "channel_name", "left").fillna(0)
    return channel_stats.withColumns(roas_columns).drop("deviation")
