"""Conversion propensity model based on session features and the user's prior history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, when

from pathcredit.functions.aggregates import alias_columns
from pathcredit.functions.instants import DAY, HOUR, WEEK
from pathcredit.learning.linear import FeatureSpace, LinearModel, join_channels
from pathcredit.operators.journeys import Journeys
from pathcredit.operators.ordered import (
    OrderedGroups,
    max_aggregate,
    min_aggregate,
    total,
)
from pathcredit.schemas import FLAGS
from pathcredit.workspace import checkpoint

# Sort order within one second: purchases as outcomes, sessions to featurize, then both as history.
# This keeps events in a session's own second from leaking into its features or label.
_OUTCOME, _SUBJECT, _HISTORY = range(3)


def session_histories(journeys: Journeys, horizon_seconds: int = WEEK) -> DataFrame:
    """Return each session with point-in-time aggregates over its user's strictly earlier events.

    The ``converted`` label is true if a purchase followed within ``horizon_seconds``.
    """
    visits = journeys.sessions.selectExpr(
        "user_id",
        "session_ts AS ts",
        f"explode(array({_SUBJECT}, {_HISTORY})) AS role",
        "session_id",
        "event_date",
        "channel_name",
        *FLAGS,
    )
    purchases = journeys.conversions.selectExpr(
        "user_id",
        "conv_ts AS ts",
        f"explode(array({_OUTCOME}, {_HISTORY})) AS role",
        "conv_id",
    )
    events = visits.unionByName(purchases, allowMissingColumns=True)
    ts, role = col("ts"), col("role")
    is_prior_visit = (role == _HISTORY) & col("session_id").isNotNull()
    is_prior_purchase = (role == _HISTORY) & col("conv_id").isNotNull()
    return (
        OrderedGroups.of(
            events, journeys.hot_users, ["ts", "role", "session_id", "conv_id"]
        )
        .before(
            visits=total(is_prior_visit.cast("int")),
            purchases=total(is_prior_purchase.cast("int")),
            last_visit=max_aggregate(when(is_prior_visit, ts)),
            last_closer=max_aggregate(
                when(is_prior_visit & (col("closer_engagement") > 0), ts)
            ),
            last_purchase=max_aggregate(when(is_prior_purchase, ts)),
        )
        .transform(lambda df: df.filter(role != _HISTORY))
        .after(next_purchase=min_aggregate(when(role == _OUTCOME, ts)))
        .rows()
        .filter(role == _SUBJECT)
        .withColumn(
            "converted", expr(f"(next_purchase - ts <= {horizon_seconds}) IS TRUE")
        )
        .drop("role", "conv_id", "next_purchase")
    )


def fit_propensity(histories: DataFrame) -> LinearModel:
    """Fit a logistic regression. The label horizon must have elapsed for all of ``histories``.

    Sessions with the same features and label are aggregated into one weighted example, so the
    training set does not grow with the number of sessions.
    """
    features = _build_features()
    example_counts = checkpoint(
        histories.groupBy("channel_name", "converted", *alias_columns(features)).count()
    )
    feature_space = FeatureSpace.of(example_counts, list(features))
    if not feature_space.has_channels:
        return LinearModel()
    train_df = join_channels(example_counts, feature_space.channels).select(
        feature_space.vector(expr("array(struct(axis, 1D AS value))")).alias(
            "features"
        ),
        col("converted").cast("double").alias("label"),
        "count",
    )
    lr_model = LogisticRegression(
        regParam=1e-3, maxIter=50, tol=1e-4, weightCol="count"
    ).fit(train_df)
    return feature_space.model(lr_model.intercept, lr_model.coefficients.toArray())


def with_probability(histories: DataFrame, model: LinearModel) -> DataFrame:
    """Add the predicted ``probability`` of a purchase within the horizon."""
    probability = 1 / (1 + exp(-model.margin(_build_features())))
    return (
        model.with_effect(histories)
        .withColumn("probability", probability)
        .drop("effect")
    )


def _build_features() -> dict[str, Column]:
    """Build binary features only, to avoid extrapolating on a shared id's unbounded history."""
    conditions = {
        **{f"has_{flag}": f"{flag} > 0" for flag in FLAGS},
        **{f"visits_from_{n}": f"visits >= {n}" for n in (1, 3, 8, 32, 512)},
        "has_bought": "purchases > 0",
        "buys_often": "purchases > 1 AND purchases * 20 > visits",
        "visited_within_hour": f"ts - last_visit <= {HOUR}",
        "visited_within_day": f"ts - last_visit <= {DAY}",
        "visited_within_week": f"ts - last_visit <= {WEEK}",
        "bought_within_week": f"ts - last_purchase <= {WEEK}",
        "still_closing": f"last_closer > greatest(ts - {WEEK}, last_purchase)",
    }
    return {
        name: expr(f"({condition}) IS TRUE") for name, condition in conditions.items()
    }
