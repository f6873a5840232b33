"""Imputation of null session costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    expr,
    greatest,
    grouping_id,
    lit,
    percentile_approx,
)

from pathcredit.operators.journeys import with_session_ts
from pathcredit.operators.skew import join_hint_for
from pathcredit.workspace import materialize

# (grouping keys, minimum number of known costs), from most to least specific. The first level
# captures days on which a channel's prices spiked.
_IMPUTATION_LEVELS = (
    (("is_impression", "channel_name", "event_date"), 20),
    (("is_impression", "channel_name"), 1),
    (("is_impression",), 1),
)


def estimate_costs(
    sessions: DataFrame, costs: DataFrame, holdout_from: str
) -> DataFrame:
    """Impute session costs with the median of the most specific group that has enough data.

    Medians use only costs dated before ``holdout_from``. The result has ``missing`` rows for null
    costs of any date, and ``holdout`` rows for the later known costs, to validate the estimates.
    """
    session_costs = with_session_ts(sessions).join(costs, "session_id")
    session_costs = session_costs.withColumn(
        "is_impression", col("impression_interaction") == 1
    )
    is_training = col("cost").isNotNull() & (col("event_date") < holdout_from)
    medians = materialize(
        session_costs.filter(is_training & (F.abs("cost") < float("inf")))
        .groupingSets(
            [keys for keys, _ in _IMPUTATION_LEVELS], *_IMPUTATION_LEVELS[0][0]
        )
        .agg(
            bit_count(grouping_id()).alias("level"),
            count("*").alias("known"),
            percentile_approx("cost", 0.5, 500).alias("price"),
        )
    )
    apply_join_hint = join_hint_for(medians)
    to_impute = session_costs.filter(~is_training)
    for level, (keys, min_samples) in enumerate(_IMPUTATION_LEVELS):
        level_medians = medians.filter(
            (col("level") == level) & (col("known") >= min_samples)
        )
        level_medians = level_medians.selectExpr(*keys, f"price AS price_{level}")
        to_impute = to_impute.join(apply_join_hint(level_medians), list(keys), "left")
    imputed_cost = coalesce(
        *(f"price_{level}" for level in range(len(_IMPUTATION_LEVELS)))
    )
    return to_impute.select(
        "session_id",
        expr("if(cost IS NULL, 'missing', 'holdout') AS role"),
        greatest(imputed_cost, lit(0.0)).alias("estimated_cost"),
    )
