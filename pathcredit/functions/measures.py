"""Column expressions for the built-in engagement weight and channel report KPIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, try_divide, when

# Base weight of every session, and the additional weight for each engagement flag.
BASE_WEIGHT = 1.0
FLAG_WEIGHTS = {
    "holder_engagement": 1.0,
    "closer_engagement": 2.0,
    "impression_interaction": 0.5,
}


def engagement_weight() -> Column:
    """Compute a session's weight. Null flags count as 0; other values are used as is."""
    flag_terms = " + ".join(
        f"{weight}D * coalesce({flag}, 0)" for flag, weight in FLAG_WEIGHTS.items()
    )
    return expr(f"{BASE_WEIGHT}D + {flag_terms}")


def weight_share(
    weight: Column,
    total_weight: Column,
    journey_length: Column,
    n_sessions: Column | int = 1,
) -> Column:
    """Compute the share of a journey's credit for ``n_sessions`` with a combined ``weight``.

    If ``total_weight`` is not positive, credit is split equally among ``journey_length`` sessions.
    """
    return when(total_weight > 0, weight / total_weight).otherwise(
        try_divide(lit(n_sessions), journey_length)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def cost_per_order() -> Column:
    """Compute CPO: euros spent per attributed order."""
    return ratio(col("cost"), col("ihc"))


def return_on_ad_spend() -> Column:
    """Compute ROAS: attributed revenue per euro spent."""
    return ratio(col("ihc_revenue"), col("cost"))
