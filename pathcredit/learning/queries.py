"""Queries that train and apply each model on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pathcredit.learning.costs import estimate_costs
from pathcredit.learning.effects import channel_odds_ratios
from pathcredit.learning.forecast import forecast_spend
from pathcredit.learning.linear import LinearModel
from pathcredit.learning.media_mix import media_mix
from pathcredit.learning.propensity import (
    fit_propensity,
    session_histories,
    with_probability,
)
from pathcredit.learning.segments import SEGMENT_PROFILES, segment_journeys
from pathcredit.learning.surrogate import fit_surrogate, surrogate_scores
from pathcredit.schemas import CREDIT
from pathcredit.sources.inputs import Inputs
from pathcredit.sources.store import Store
from pathcredit.workspace import materialize, new_scratch_path


def learn_scorer_surrogate(
    spark: SparkSession, data_dir: str, score_from: str = "2024-03-04"
) -> DataFrame:
    """Train and save a surrogate of the external scorer, then score recent conversions with it."""
    inputs = Inputs(spark, data_dir)
    journeys = inputs.journeys()
    is_recent = col("conv_date") >= score_from
    training_journeys, scoring_journeys = (
        journeys.for_conversions(journeys.conversions.filter(condition))
        for condition in (~is_recent, is_recent)
    )
    model_path = new_scratch_path(spark, "surrogate")
    fit_surrogate(training_journeys, inputs.credit()).save(spark, model_path)
    return surrogate_scores(
        scoring_journeys, LinearModel.load(spark, model_path)
    ).select(CREDIT.columns)


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    learn_through: str = "2024-02-22",
    score_from: str = "2024-03-01",
) -> DataFrame:
    """Predict the probability that each recent session's user converts within seven days."""
    is_training = col("event_date") <= learn_through
    is_scoring = col("event_date") >= score_from
    histories = session_histories(Inputs(spark, data_dir).journeys())
    histories = materialize(histories.filter(is_training | is_scoring))
    model = fit_propensity(histories.filter(is_training))
    model.save(spark, new_scratch_path(spark, "propensity"))
    scored = with_probability(histories.filter(is_scoring), model)
    return scored.select("session_id", "user_id", "probability")


def channel_conversion_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how exposure to each channel changes the odds of conversion."""
    return channel_odds_ratios(Inputs(spark, data_dir).journeys())


def journey_segments(
    spark: SparkSession, data_dir: str, segments: int = 8
) -> DataFrame:
    """Segment conversions by their journey's channel mix and save the segment profiles."""
    segmentation = segment_journeys(Inputs(spark, data_dir).journeys(), segments)
    Store.scratch(spark).table(SEGMENT_PROFILES).replace(segmentation.profiles)
    return segmentation.members


def impute_missing_costs(
    spark: SparkSession, data_dir: str, holdout_from: str = "2024-03-18"
) -> DataFrame:
    """Impute null costs, and estimate recent known costs as a holdout for validation."""
    inputs = Inputs(spark, data_dir)
    return estimate_costs(inputs.sessions(), inputs.costs(), holdout_from)


def channel_spend_forecast(
    spark: SparkSession, data_dir: str, through: str = "2024-03-17"
) -> DataFrame:
    """Forecast each channel's daily spend for the next two weeks, for budget pacing."""
    return forecast_spend(Inputs(spark, data_dir).daily_cost(), through)


def media_mix_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's revenue contribution from spend alone, to cross-check attribution."""
    inputs = Inputs(spark, data_dir)
    return media_mix(inputs.daily_cost(), inputs.conversions())
