"""Cost, credited orders and credited revenue per session, and their totals per channel and day.

Credit is reported on the session date, not the conversion date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pathcredit.functions.aggregates import sum_columns
from pathcredit.functions.instants import epoch_day
from pathcredit.functions.measures import cost_per_order, return_on_ad_spend

AMOUNT_COLUMNS = ("cost", "ihc", "ihc_revenue")
CREDIT_AMOUNT_COLUMNS = ("ihc", "ihc_revenue")
REPORT_ORDER = ("date", "channel_name")


def with_cost(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Add ``cost`` to sessions, defaulting to 0 where it is missing or null."""
    return sessions.join(costs, "session_id", "left").withColumn(
        "cost", _coalesce_zero("cost")
    )


def with_revenue(
    credit: DataFrame, conversions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner join credit to conversions, adding ``revenue``, ``ihc_revenue`` and ``extra_columns``."""
    joined = credit.join(
        conversions.select("conv_id", "revenue", *extra_columns), "conv_id"
    )
    return joined.withColumn("ihc_revenue", expr("ihc * revenue"))


def with_channel(credit: DataFrame, sessions: DataFrame) -> DataFrame:
    """Inner join credit to sessions, adding ``channel_name`` and ``date``."""
    session_dimensions = sessions.selectExpr(
        "session_id", "channel_name", "event_date AS date"
    )
    return credit.join(session_dimensions, "session_id")


def with_session_totals(
    sessions: DataFrame, credit: DataFrame, *amount_columns: str
) -> DataFrame:
    """Add the sums of ``amount_columns`` over each session's credit rows, or 0 if it has none.

    Credit is summed per session before the join, so each session still appears exactly once.
    """
    totals = credit.groupBy("session_id").agg(*sum_columns(*amount_columns))
    joined = sessions.join(totals, "session_id", "left")
    return joined.withColumns({name: _coalesce_zero(name) for name in amount_columns})


def build_session_ledger(
    sessions: DataFrame, costs: DataFrame, credit: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return one row per session with its ``cost``, ``ihc`` and ``ihc_revenue``.

    Both session joins use the session id as the join key, so the largest table is shuffled once.
    """
    credit_with_revenue = with_revenue(credit, conversions)
    return with_session_totals(
        with_cost(sessions, costs), credit_with_revenue, *CREDIT_AMOUNT_COLUMNS
    )


def channel_report(ledger: DataFrame) -> DataFrame:
    """Aggregate the session ledger by channel and date string, including invalid dates."""
    return _sum_by_channel_day(ledger, *AMOUNT_COLUMNS)


def daily_cost(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Sum the cost of all sessions, converting or not, per channel and date."""
    return _sum_by_channel_day(with_cost(sessions, costs), "cost")


def aggregate_daily_credit(
    credit: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Sum credited orders and revenue for each channel and date that has credit rows."""
    enriched_credit = with_channel(with_revenue(credit, conversions), sessions)
    return enriched_credit.groupBy("channel_name", "date").agg(
        *sum_columns(*CREDIT_AMOUNT_COLUMNS)
    )


def filter_valid_dates(daily_totals: DataFrame) -> DataFrame:
    """Keep the rows with a valid ``date`` and add its epoch day as ``day``."""
    return daily_totals.withColumn("day", epoch_day("date")).filter("day IS NOT NULL")


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add ``cpo`` and ``roas``, each null unless its denominator is positive."""
    return totals.withColumns({"cpo": cost_per_order(), "roas": return_on_ad_spend()})


def _sum_by_channel_day(sessions: DataFrame, *amount_columns: str) -> DataFrame:
    return sessions.groupBy("channel_name", col("event_date").alias("date")).agg(
        *sum_columns(*amount_columns)
    )


def _coalesce_zero(column: str) -> Column:
    return expr(f"coalesce({column}, 0D)")
