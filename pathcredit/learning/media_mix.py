"""Media mix model that estimates each channel's contribution to daily revenue from spend alone.

Revenue is modelled as a baseline per weekday plus, for each channel, a non-negative multiple of its
spend after adstock (carry-over) and saturation. No journeys are used, which makes this an
independent check on journey attribution. Spark aggregates the tables to daily totals and fits the
hyperparameter combinations in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from pathcredit.functions.aggregates import sum_columns
from pathcredit.functions.measures import ratio
from pathcredit.operators.report import filter_valid_dates
from pathcredit.workspace import checkpoint

_HOLDOUT_FRACTION = 0.2
_SWEEPS = 200
_EPSILON = 1e-9
_FIT_SCHEMA = (
    "channel_name string, choice_error double, carry_over double, half_saturation double, "
    "modelled_revenue double, holdout_error double"
)


def media_mix(
    daily_cost: DataFrame,
    conversions: DataFrame,
    carry_overs: Sequence[float] = (0.0, 0.3, 0.5, 0.7, 0.85),
    half_saturations: Sequence[float] = (0.5, 1.0, 2.0, 4.0),
) -> DataFrame:
    """Return the cost, modelled revenue and ROAS of each paid channel.

    Carry-over is the fraction of a day's effect that persists into the next day. Half-saturation
    is the multiple of a channel's mean adstock at which it reaches half its maximum effect. A grid
    search picks the combination with the lowest validation error on the second-last 20% of days.
    ``holdout_error`` is its error on the last 20%, relative to a baseline-only model: values near
    or above 1 mean that spend explains little.
    """
    valid_costs = checkpoint(filter_valid_dates(daily_cost))
    paid_channels = (
        valid_costs.groupBy("channel_name").agg(*sum_columns("cost")).where("cost > 0")
    )
    spend = valid_costs.join(paid_channels, "channel_name", "left_semi").selectExpr(
        "channel_name", "day", "cost AS amount"
    )
    revenue = filter_valid_dates(
        conversions.withColumnRenamed("conv_date", "date")
    ).selectExpr("string(NULL) AS channel_name", "day", "revenue AS amount")
    fits = (
        spend.unionByName(revenue)
        .groupBy("channel_name", "day")
        .agg(*sum_columns("amount"))
        .withColumn("carry_over", explode(lit([float(c) for c in carry_overs])))
        .withColumn(
            "half_saturation", explode(lit([float(h) for h in half_saturations]))
        )
        .groupBy("carry_over", "half_saturation")
        .applyInPandas(_fit_response_curve, _FIT_SCHEMA)
    )
    best_fit = fits.groupBy("channel_name").agg(
        F.min(struct(*fits.columns[1:])).alias("fit")
    )
    return (
        paid_channels.join(best_fit.select("channel_name", "fit.*"), "channel_name")
        .withColumn("roas", ratio(col("modelled_revenue"), col("cost")))
        .select(
            "channel_name",
            "cost",
            "modelled_revenue",
            "roas",
            "carry_over",
            "half_saturation",
            "holdout_error",
        )
    )


def _fit_response_curve(totals: pd.DataFrame) -> pd.DataFrame:
    carry_over, half_saturation = totals[["carry_over", "half_saturation"]].iloc[0]
    days = np.unique(totals["day"])
    is_revenue = totals["channel_name"].isna()
    revenue = (
        totals[is_revenue]
        .set_index("day")["amount"]
        .reindex(days)
        .fillna(0.0)
        .to_numpy()
    )
    spend_by_channel = totals[~is_revenue].pivot(
        index="day", columns="channel_name", values="amount"
    )
    spend_by_channel = spend_by_channel.reindex(days).fillna(0.0)

    spend = spend_by_channel.to_numpy().clip(0)
    adstock = spend.copy()
    for row, gap_days in enumerate(np.diff(days), start=1):
        adstock[row] += adstock[row - 1] * carry_over**gap_days
    response = adstock / np.maximum(
        adstock + half_saturation * adstock.mean(axis=0), _EPSILON
    )
    # Rescale to euros so that each coefficient is the channel's return on ad spend.
    response *= spend.sum(axis=0) / np.maximum(response.sum(axis=0), _EPSILON)

    weekday_dummies = np.eye(7)[days % 7]
    holdout_size = int(len(days) * _HOLDOUT_FRACTION)

    def evaluate_split(features: np.ndarray, split: int) -> float:
        baseline, weights = _fit_constrained_regression(
            weekday_dummies[:split], features[:split], revenue[:split]
        )
        return np.abs(revenue - weekday_dummies @ baseline - features @ weights)[
            split:
        ][:holdout_size].sum()

    model_error, baseline_error = (
        evaluate_split(features, len(days) - holdout_size)
        for features in (response, response[:, :0])
    )
    return pd.DataFrame(
        {
            "channel_name": spend_by_channel.columns,
            "choice_error": evaluate_split(response, len(days) - 2 * holdout_size),
            "carry_over": carry_over,
            "half_saturation": half_saturation,
            "modelled_revenue": _fit_constrained_regression(
                weekday_dummies, response, revenue
            )[1]
            * response.sum(axis=0),
            "holdout_error": model_error / baseline_error if baseline_error else 1.0,
        }
    )


def _fit_constrained_regression(
    controls: np.ndarray, features: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit unconstrained coefficients for ``controls`` and non-negative ones for ``features``.

    Uses coordinate descent. The feature coefficients have a half-normal prior with a scale of half
    the overall ROAS, so channels too small to detect in daily revenue shrink towards zero.
    """
    controls_pinv = np.linalg.pinv(controls)
    design = features - controls @ (controls_pinv @ features)
    residuals = target - controls @ (controls_pinv @ target)
    prior_scale = max(target.sum(), _EPSILON) / max(features.sum(), _EPSILON) / 2
    ridge = residuals.var() / prior_scale**2 + _EPSILON
    weights = np.zeros(design.shape[1])
    hessian_diag = (design**2).sum(axis=0) + ridge
    for _ in range(_SWEEPS):
        previous_weights = weights.copy()
        for index, column in enumerate(design.T):
            neg_gradient = column @ residuals - ridge * weights[index]
            step = max(-weights[index], neg_gradient / hessian_diag[index])
            weights[index] += step
            residuals -= step * column
        if np.allclose(weights, previous_weights):
            break
    return controls_pinv @ (target - features @ weights), weights
