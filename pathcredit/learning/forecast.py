"""Daily spend forecasts per channel.

Spark aggregates the sessions into one short time series per channel and estimates the day-of-week
seasonality shared by all channels. Level and campaign cycle are then fitted separately per channel.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pathcredit.functions.aggregates import sum_columns
from pathcredit.functions.instants import format_epoch_day, weekday_of
from pathcredit.operators.report import filter_valid_dates
from pathcredit.workspace import checkpoint

_CYCLES_PER_DAY = np.linspace(1 / 45, 1 / 5, 240)
_MIN_CYCLES_SEEN = 2
_OUTLIER_DEVIATIONS = 4.0


def forecast_spend(
    daily_cost: DataFrame, through: str, days: int = 14, half_life_days: float = 90
) -> DataFrame:
    """Forecast spend for the ``days`` after ``through``, from costs up to and including that date.

    Days without sessions count as zero cost. Every channel in the history gets a row for each
    forecast day. The full history is used, with weights that halve every ``half_life_days``.
    """
    last_day = (date.fromisoformat(through) - date(1970, 1, 1)).days
    history = checkpoint(filter_valid_dates(daily_cost.where(col("date") <= through)))
    weekday_factor = _weekday_factors(history)
    future_days = np.arange(last_day + 1, last_day + days + 1)

    def forecast_channel(pdf: pd.DataFrame) -> pd.DataFrame:
        past_days = np.arange(pdf["day"].min(), last_day + 1)
        costs = pdf.set_index("day")["cost"].reindex(past_days).to_numpy()
        deseasonalized = (
            np.nan_to_num(costs, posinf=0, neginf=0)
            / weekday_factor[(past_days + 3) % 7]
        )
        weights = 0.5 ** ((last_day - past_days) / half_life_days)
        predicted = (
            _extend(past_days, deseasonalized, weights, future_days)
            * weekday_factor[(future_days + 3) % 7]
        )
        channel = pdf["channel_name"].iloc[0]
        return pd.DataFrame(
            {"channel_name": channel, "day": future_days, "cost": predicted.clip(0)}
        )

    forecasts = history.groupBy("channel_name").applyInPandas(
        forecast_channel, "channel_name string, day int, cost double"
    )
    return forecasts.select(
        "channel_name",
        format_epoch_day(col("day")).alias("date"),
        col("cost").alias("forecast_cost"),
    )


def _weekday_factors(history: DataFrame) -> np.ndarray:
    """Return the median total spend per weekday, Monday first, normalized to a mean of 1.

    Falls back to all ones if any weekday's median is missing, non-positive or non-finite.
    """
    daily_totals = history.groupBy("day").agg(*sum_columns("cost"))
    median_by_weekday = dict(
        daily_totals.groupBy(weekday_of(col("day"))).agg(F.median("cost")).collect()
    )
    medians = np.array([median_by_weekday.get(weekday, 0.0) for weekday in range(7)])
    return (
        medians / medians.mean()
        if np.all((medians > 0) & np.isfinite(medians))
        else np.ones(7)
    )


def _extend(
    past_days: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
    future_days: np.ndarray,
) -> np.ndarray:
    """Extrapolate a series as a level plus its best-fitting sinusoid.

    Falls back to the weighted median if no sinusoid improves enough on a constant fit.
    """
    norm_weights = weights / weights.sum()

    def weighted_median(series: np.ndarray) -> float:
        return np.quantile(series, 0.5, weights=norm_weights, method="inverted_cdf")

    median = weighted_median(values)
    max_deviation = _OUTLIER_DEVIATIONS * weighted_median(np.abs(values - median))
    clipped = values.clip(median - max_deviation, median + max_deviation)

    def build_design_matrix(days: np.ndarray, frequency: float) -> np.ndarray:
        angle = 2 * np.pi * frequency * (days - past_days[-1])
        return np.column_stack([np.ones(len(days)), np.sin(angle), np.cos(angle)])

    # Select by the Bayesian information criterion, counting the frequency as two parameters
    # because it is found by grid search.
    effective_n = 1 / (norm_weights @ norm_weights)
    best_error = (
        norm_weights
        @ (clipped - norm_weights @ clipped) ** 2
        * effective_n ** (-4 / effective_n)
    )
    best_forecast = np.full(len(future_days), median)
    for frequency in _CYCLES_PER_DAY[
        _CYCLES_PER_DAY * len(past_days) >= _MIN_CYCLES_SEEN
    ]:
        design = build_design_matrix(past_days, frequency)
        coefficients = np.linalg.lstsq(
            design.T * norm_weights @ design, design.T * norm_weights @ clipped
        )[0]
        error = norm_weights @ (clipped - design @ coefficients) ** 2
        if error < best_error:
            best_error = error
            best_forecast = build_design_matrix(future_days, frequency) @ coefficients
    return best_forecast
