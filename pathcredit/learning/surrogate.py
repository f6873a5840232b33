"""A local surrogate model of the external scorer, trained on the credit that it assigned.

A session's credit is modelled as its share of the journey's total weight, where each weight is
log-linear in the session's features. The total cancels in the ratio of two credits from the same
journey, so linear regression on log ratios recovers the coefficients.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, log, min_by, struct

from pathcredit.functions.instants import DAY
from pathcredit.learning.linear import FeatureSpace, LinearModel, join_channels
from pathcredit.operators.journeys import Journeys, touchpoint_struct
from pathcredit.operators.ordered import max_aggregate, min_aggregate
from pathcredit.operators.skew import find_hot_keys, with_group_totals
from pathcredit.schemas import CREDIT, FLAGS
from pathcredit.workspace import staged

_RIDGE_PENALTY = 1e-4


def fit_surrogate(journeys: Journeys, credit: DataFrame) -> LinearModel:
    """Fit on the stored credit of ``journeys``, falling back to uniform credit if there is none."""
    features = _build_features()
    fractional_credit = credit.filter("ihc > 0 AND ihc < 1")
    labelled_pairs = (
        journeys.among(
            fractional_credit,
            first=min_aggregate(touchpoint_struct()),
            last=max_aggregate(touchpoint_struct()),
        )
        .withColumns(
            {name: feature.cast("double") for name, feature in features.items()}
        )
        .select(*CREDIT.columns, "channel_name", *features)
    )
    with staged(labelled_pairs, credit.sparkSession) as pairs:
        feature_space = FeatureSpace.of(pairs, list(features))
        if not feature_space.has_channels:
            return LinearModel()
        regression = LinearRegression(
            solver="l-bfgs",
            fitIntercept=False,
            standardization=False,
            regParam=_RIDGE_PENALTY,
            weightCol="weight",
        )
        with staged(_log_ratios(pairs, feature_space), credit.sparkSession) as train_df:
            lr_model = regression.fit(train_df)
    return feature_space.model(0.0, lr_model.coefficients.toArray())


def surrogate_scores(journeys: Journeys, model: LinearModel) -> DataFrame:
    """Predict ``ihc`` for every journey pair. Scores are positive and sum to 1 per conversion."""
    weight = exp(model.margin(_build_features()))
    pairs = journeys.over_sessions(model.with_effect(journeys.sessions)).pairs(
        {"first": F.min(touchpoint_struct()), "last": F.max(touchpoint_struct())},
        {"total_weight": F.sum(weight)},
    )
    return pairs.withColumn("ihc", weight / col("total_weight"))


def _log_ratios(pairs: DataFrame, feature_space: FeatureSpace) -> DataFrame:
    """Build training examples that compare each session with an arbitrary anchor in its journey.

    Every journey has the same total weight, so that one very long journey cannot dominate the fit.
    """
    with_anchor = with_group_totals(
        join_channels(pairs, feature_space.channels),
        find_hot_keys(pairs, ["conv_id"]),
        anchor=min_by(struct("axis", "ihc", *feature_space.features), "session_id"),
        n_sessions=count("*"),
    )
    channel_contrast = (
        "array(struct(axis, 1D AS value), struct(anchor.axis, -1D AS value))"
    )
    feature_diffs = {
        name: col(name) - col("anchor")[name] for name in feature_space.features
    }
    return with_anchor.withColumns(feature_diffs).select(
        feature_space.vector(
            expr(f"if(axis = anchor.axis, array(), {channel_contrast})")
        ).alias("features"),
        log(col("ihc") / col("anchor.ihc")).alias("label"),
        (1 / col("n_sessions")).alias("weight"),
    )


def _build_features() -> dict[str, Column]:
    definitions = {
        **{f"has_{flag}": f"{flag} > 0" for flag in FLAGS},
        "opens": "session_id = first.session_id",
        "closes": "session_id = last.session_id",
        "opens_holding": "session_id = first.session_id AND holder_engagement > 0",
        "closes_closing": "session_id = last.session_id AND closer_engagement > 0",
        "holds_and_closes": "holder_engagement > 0 AND closer_engagement > 0",
        "log_days_before": f"log1p((conv_ts - session_ts) / {DAY})",
    }
    return {name: expr(definition) for name, definition in definitions.items()}
