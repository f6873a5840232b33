"""The effect of exposure to each channel on a user's odds of converting."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expr,
    monotonically_increasing_id,
    try_divide,
)

from pathcredit.learning.linear import FeatureSpace, join_channels
from pathcredit.operators.journeys import Journeys
from pathcredit.workspace import checkpoint, staged


def channel_odds_ratios(journeys: Journeys, l2_penalty: float = 0.0005) -> DataFrame:
    """Return each channel's exposed user count, buyer count and odds ratio.

    Only exposure before a purchase counts. The logistic regression minimizes mean log loss plus
    ``l2_penalty`` times the squared channel coefficients. Users with the same channels and label
    are aggregated into one weighted sparse vector.
    """
    contacts = (
        journeys.contacts().select("user_id", "bought", "channel_name").distinct()
    )
    with staged(contacts, contacts.sparkSession) as staged_contacts:
        feature_space = FeatureSpace.of(staged_contacts)
        patterns = checkpoint(
            join_channels(staged_contacts, feature_space.channels)
            .groupBy("user_id", col("bought").cast("double").alias("label"))
            .agg(expr("sort_array(collect_list(struct(axis, 1D AS value))) AS entries"))
            .groupBy("entries", "label")
            .agg(count("*").alias("count"))
            .withColumn("pattern", monotonically_increasing_id())
        )
    train_df = patterns.withColumn("features", feature_space.vector(col("entries")))
    label_counts = dict(patterns.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        intercept = np.inf if 1 in label_counts else -np.inf
        coefficients = np.zeros(feature_space.size)
    else:
        # Spark ML scales the L2 term by regParam / 2, so double the penalty.
        lr_model = LogisticRegression(
            regParam=2 * l2_penalty,
            standardization=False,
            weightCol="count",
            tol=1e-15,
            maxIter=500,
        ).fit(train_df)
        intercept = lr_model.intercept
        coefficients = lr_model.coefficients.toArray()

    # The solver stops once the overall gradient is small, leaving rare channels the least accurate.
    # The aggregation that counts users therefore also applies one Newton step per coefficient.
    ridge = 2 * l2_penalty * sum(label_counts.values())
    effect = col("effect")
    newton_step = try_divide(col("slope") + ridge * effect, col("curvature") + ridge)
    margin = intercept + F.sum(effect).over(Window.partitionBy("pattern"))
    return (
        patterns.select(
            "pattern", "label", "count", explode("entries.axis").alias("axis")
        )
        .join(feature_space.effects(coefficients), "axis")
        .withColumn("chance", 1 / (1 + exp(-margin)))
        .groupBy("channel_name", "effect")
        .agg(
            expr("sum(count) AS users"),
            expr("sum(count * int(label)) AS buyers"),
            expr("sum(count * (chance - label)) AS slope"),
            expr("sum(count * chance * (1 - chance)) AS curvature"),
        )
        .select(
            "channel_name",
            "users",
            "buyers",
            exp(effect - newton_step).alias("odds_ratio"),
        )
    )
