"""Segmentation of conversions by channel mix."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from pathcredit.learning.linear import FeatureSpace, join_channels
from pathcredit.operators.journeys import Journeys
from pathcredit.operators.ordered import count_aggregate
from pathcredit.schemas import DOUBLE, INT, LONG, TEXT, TableSpec
from pathcredit.workspace import checkpoint, materialize, staged

SEGMENT_PROFILES = TableSpec(
    "segment_profiles",
    {"segment": INT, "journeys": LONG, "channel_name": TEXT, "mean_share": DOUBLE},
    key=("segment", "channel_name"),
)


class Segmentation(NamedTuple):
    """The ``segment`` of each ``conv_id``, and each segment's size and mean channel mix."""

    members: DataFrame
    profiles: DataFrame


def segment_journeys(
    journeys: Journeys, num_segments: int = 8, seed: int = 1
) -> Segmentation:
    """Cluster journeys with k-means on each channel's share of their sessions.

    Channel mixes are sparse vectors over all channels. The model is fitted on the distinct mixes,
    weighted by journey count.
    """
    session_counts = journeys.summarize(["channel_name"], sessions=count_aggregate())
    share_expr = (
        "sessions / sum(sessions) OVER (PARTITION BY user_id, conv_id) AS value"
    )
    shares = session_counts.selectExpr("conv_id", "channel_name", share_expr)
    with staged(shares, shares.sparkSession) as staged_shares:
        feature_space = FeatureSpace.of(staged_shares)
        mixes = materialize(
            join_channels(staged_shares, feature_space.channels)
            .groupBy("conv_id")
            .agg(expr("sort_array(collect_list(struct(axis, value))) AS mix"))
        )
    assignments = _assign_segments(mixes, feature_space, num_segments, seed)
    return Segmentation(
        assignments.select("conv_id", "segment"),
        _build_segment_profiles(assignments, feature_space),
    )


def _assign_segments(
    mixes: DataFrame, feature_space: FeatureSpace, num_segments: int, seed: int
) -> DataFrame:
    distinct_mixes = checkpoint(
        mixes.groupBy("mix").count().sortWithinPartitions("mix")
    )
    num_distinct = distinct_mixes.count()
    if min(num_segments, num_distinct) < 2:
        return mixes.withColumn("segment", lit(0))
    features = feature_space.vector(col("mix"))
    # With few points, k-means|| initialization can yield too few centres and make the fit fail.
    kmeans = KMeans(
        k=min(num_segments, num_distinct),
        initMode="k-means||" if num_distinct > 4 * num_segments else "random",
        seed=seed,
        maxIter=30,
        weightCol="count",
        predictionCol="segment",
    )
    model = kmeans.fit(distinct_mixes.withColumn("features", features))
    return model.transform(mixes.withColumn("features", features))


def _build_segment_profiles(
    assignments: DataFrame, feature_space: FeatureSpace
) -> DataFrame:
    totals = (
        assignments.select("segment", posexplode("mix").alias("place", "part"))
        .groupBy("segment", "part.axis")
        .agg(expr("count_if(place = 0) AS counted"), expr("sum(part.value) AS shares"))
        .join(feature_space.channels, "axis")
    )
    journey_count = F.sum("counted").over(Window.partitionBy("segment"))
    return totals.select(
        "segment",
        journey_count.alias("journeys"),
        "channel_name",
        (col("shares") / journey_count).alias("mean_share"),
    )
