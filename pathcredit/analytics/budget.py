"""Reallocation of a fixed budget across channels under diminishing returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, greatest, inline, least, sqrt

from pathcredit.functions.aggregates import sum_columns
from pathcredit.workspace import checkpoint


def reallocate_budget(
    ledger: DataFrame, floor: float = 0.5, ceiling: float = 2.0
) -> DataFrame:
    """Compute revenue-maximizing budgets, assuming revenue scales with the square root of spend.

    Each budget stays between ``floor`` and ``ceiling`` times the channel's cost, and total spend is
    unchanged. At the optimum, all channels inside their bounds have equal marginal return, so each
    budget is a shared multiplier (``level``) times ``revenue**2 / cost`` (``appetite``).
    """
    if not 0 <= floor < 1 < ceiling:
        raise ValueError("the bounds must satisfy 0 <= floor < 1 < ceiling")
    cost = col("cost")
    revenue = col("ihc_revenue")
    channels = checkpoint(
        ledger.groupBy("channel_name")
        .agg(*sum_columns("cost", "ihc_revenue"))
        .filter((cost > 0) & (revenue > 0))
        .withColumns(
            {"appetite": revenue**2 / cost, "low": cost * floor, "high": cost * ceiling}
        )
    )
    unclamped_budget = _solve_budget_multiplier(channels).scalar() * col("appetite")
    return (
        channels.withColumn("budget", greatest("low", least("high", unclamped_budget)))
        .withColumn("expected_revenue", revenue * sqrt(col("budget") / cost))
        .drop("appetite", "low", "high")
    )


def _solve_budget_multiplier(channels: DataFrame) -> DataFrame:
    """Return a single row with the multiplier at which total budget equals total cost.

    Total budget is piecewise linear in the multiplier, with a breakpoint at each channel's two
    bounds. Breakpoints are scanned in descending order, starting with all channels at the ceiling,
    so the very large ``appetite`` of a near-zero-cost channel is added last to avoid precision loss.
    """

    def build_breakpoint(bound: str, sign: int) -> Column:
        return expr(
            f"named_struct('level', {bound} / appetite, "
            f"'slope', {sign} * appetite, 'fixed', {-sign} * {bound})"
        )

    running_window = Window.orderBy(desc("level"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    breakpoints = channels.select(
        expr("(high - cost) / 2 AS headroom"),
        inline(array(build_breakpoint("high", 1), build_breakpoint("low", -1))),
    )
    overspend = (
        F.sum("headroom").over(full_window)
        + F.sum("fixed").over(running_window)
        + F.sum("slope").over(running_window) * col("level")
    )
    return (
        breakpoints.withColumn("overspend", overspend)
        .selectExpr(
            "max(struct(level, overspend)) FILTER (WHERE overspend <= 0) AS under",
            "min(struct(level, overspend)) FILTER (WHERE overspend > 0) AS above",
        )
        .selectExpr(
            "under.level + (above.level - under.level)"
            " * under.overspend / (under.overspend - above.overspend)"
        )
    )
