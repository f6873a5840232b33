"""Attribution models that distribute one unit of credit, ``ihc``, across a journey's sessions.

Credit is computed over the whole journey. Pairs with an empty id receive their share like any
other and are dropped afterwards, because they cannot be stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from pathcredit.functions.aggregates import sum_columns
from pathcredit.functions.instants import WEEK
from pathcredit.functions.measures import engagement_weight, weight_share
from pathcredit.operators.credit import drop_blank_ids
from pathcredit.operators.journeys import Journeys, touchpoint_struct
from pathcredit.operators.ordered import (
    MergeableAggregate,
    min_aggregate,
    count_aggregate,
    total,
)
from pathcredit.operators.skew import find_hot_keys, with_group_totals
from pathcredit.operators.touchpoints import drop_blank_conversions


def _engagement_totals() -> dict[str, Column]:
    return {"total_weight": F.sum(engagement_weight()), "n_sessions": count("*")}


def _engagement_share() -> Column:
    return weight_share(engagement_weight(), col("total_weight"), col("n_sessions"))


def _with_engagement_weight(journeys: Journeys) -> Journeys:
    return journeys.over_sessions(
        journeys.sessions.withColumn("weight", engagement_weight())
    )


def engagement_scores(journeys: Journeys) -> DataFrame:
    """Score all journey pairs with the built-in model, including those with an empty id."""
    return journeys.pairs(_engagement_totals()).withColumn("ihc", _engagement_share())


def engagement_credit(journeys: Journeys) -> DataFrame:
    """Attribute credit and revenue in proportion to engagement weight (the built-in model)."""
    credit = drop_blank_ids(engagement_scores(journeys))
    return credit.withColumn("ihc_revenue", expr("ihc * revenue"))


def engagement_credit_by_session(journeys: Journeys) -> DataFrame:
    """Return each session's built-in ``ihc`` and ``ihc_revenue``, summed over all its journeys.

    A hot user with many conversions produces too many pairs to enumerate. However, each conversion
    credits all earlier sessions at one rate, per unit of weight or else per session, so a running
    sum of the rates of the conversions after a session gives the same credit without the join.
    """
    if journeys.hot_users.have_few_partners():
        return (
            engagement_credit(journeys)
            .groupBy("session_id")
            .agg(*sum_columns("ihc", "ihc_revenue"))
        )
    is_attributable = "NOT is_session AND event_id != '' AND n_sessions > 0"
    rate_per_weight = expr(
        f"if({is_attributable} AND total_weight > 0, 1 / total_weight, 0)"
    )
    rate_per_session = expr(
        f"if({is_attributable} AND total_weight <= 0, 1 / n_sessions, 0)"
    )
    revenue = col("revenue")
    return (
        _with_engagement_weight(journeys)
        .timeline(["weight"], ["revenue"])
        .before(
            total_weight=total(col("weight")), n_sessions=total(expr("int(is_session)"))
        )
        .after(
            ihc_per_weight=total(rate_per_weight),
            ihc_per_session=total(rate_per_session),
            revenue_per_weight=total(rate_per_weight * revenue),
            revenue_per_session=total(rate_per_session * revenue),
        )
        .rows()
        .filter("is_session AND event_id != ''")
        .selectExpr(
            "event_id AS session_id",
            "weight * ihc_per_weight + ihc_per_session AS ihc",
            "weight * revenue_per_weight + revenue_per_session AS ihc_revenue",
        )
    )


def engagement_aggregates() -> dict[str, MergeableAggregate]:
    """Return the aggregates over a partial journey that ``partial_journey_credit`` requires."""
    weight = engagement_weight()
    has_session_id = expr("int(session_id != '')")
    return {
        "sessions": count_aggregate(),
        "weight": total(weight),
        "credited_sessions": total(has_session_id),
        "credited_weight": total(weight * has_session_id),
    }


def partial_journey_credit(journey_window: WindowSpec) -> Column:
    """Return a partial journey's built-in credit; ``journey_window`` spans the whole journey."""
    return weight_share(
        col("credited_weight"),
        F.sum("weight").over(journey_window),
        F.sum("sessions").over(journey_window),
        col("credited_sessions"),
    )


def score_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """Apply the built-in model to rows that already have a conversion id, without deduplicating."""
    valid_touchpoints = drop_blank_conversions(touchpoints).fillna({"session_id": ""})
    hot_keys = find_hot_keys(valid_touchpoints, ["conversion_id"])
    return with_group_totals(
        valid_touchpoints, hot_keys, **_engagement_totals()
    ).withColumn("ihc", _engagement_share())


def position_credit(journeys: Journeys, end_share: float = 0.4) -> DataFrame:
    """Assign U-shaped credit, with ``end_share`` each for the first and last session.

    The middle sessions share the remainder. Journeys of one or two sessions are split equally.
    """
    if not 0 <= end_share <= 0.5:
        raise ValueError("end_share must lie between 0 and 0.5")
    pairs = journeys.pairs(
        {
            "first": F.min(touchpoint_struct()),
            "last": F.max(touchpoint_struct()),
            "n_sessions": count("*"),
        }
    )
    n_sessions = col("n_sessions")
    is_first_or_last = expr("session_id IN (first.session_id, last.session_id)")
    share = (
        when(n_sessions <= 2, 1 / n_sessions)
        .when(is_first_or_last, end_share)
        .otherwise((1 - 2 * end_share) / (n_sessions - 2))
    )
    return drop_blank_ids(pairs.withColumn("ihc", share))


def time_decay_credit(journeys: Journeys, half_life_seconds: int = WEEK) -> DataFrame:
    """Assign credit that halves with every ``half_life_seconds`` between session and purchase.

    Age is measured from the journey's last session. This gives the same shares as measuring from
    the purchase, and prevents the weights of a very old journey from all underflowing to zero.
    """
    if half_life_seconds <= 0:
        raise ValueError("half_life_seconds must be positive")
    weight = F.pow(lit(0.5), (col("last_ts") - col("session_ts")) / half_life_seconds)
    pairs = journeys.pairs(
        {"last_ts": F.max("session_ts")}, {"total_weight": F.sum(weight)}
    )
    return drop_blank_ids(pairs.withColumn("ihc", weight / col("total_weight")))


def credit_since_last_purchase(journeys: Journeys) -> DataFrame:
    """Apply the built-in model, counting each session only toward its user's next purchase."""
    weight = col("weight")
    purchase = when(~col("is_session"), struct("event_ts", "event_id"))

    def assign_to_next_purchase(events: DataFrame) -> DataFrame:
        matched_sessions = events.filter("is_session AND purchase IS NOT NULL")
        return matched_sessions.withColumn("conv_id", col("purchase.event_id"))

    assigned_sessions = (
        _with_engagement_weight(journeys)
        .timeline(["weight"])
        .after(purchase=min_aggregate(purchase))
        .transform(assign_to_next_purchase)
        .split_by("conv_id")
        .overall(total_weight=total(weight), n_sessions=count_aggregate())
        .rows()
    )
    share = weight_share(weight, col("total_weight"), col("n_sessions"))
    return drop_blank_ids(
        assigned_sessions.select(
            "conv_id", col("event_id").alias("session_id"), share.alias("ihc")
        )
    )
