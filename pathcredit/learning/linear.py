"""Linear models over a few session features and a channel feature of unbounded cardinality.

Models are fitted with Spark ML on sparse vectors. Feature weights are stored as a small JSON
document and channel effects as a table, so scoring needs only a join and column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from pathcredit.operators.ordered import with_global_row_number
from pathcredit.operators.skew import find_hot_keys, fits_broadcast, lookup_join
from pathcredit.sources.files import VersionedFolder
from pathcredit.workspace import materialize


def join_channels(
    df: DataFrame, channel_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table with one row per channel, broadcasting it if it fits."""
    if fits_broadcast(channel_lookup):
        return df.join(broadcast(channel_lookup), "channel_name", how)
    return lookup_join(df, channel_lookup, find_hot_keys(df, ["channel_name"]), how)


@dataclass(frozen=True)
class FeatureSpace:
    """Feature vector layout: the named ``features``, then one index (``axis``) per channel."""

    features: tuple[str, ...]
    channels: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str] = ()) -> FeatureSpace:
        indexed = with_global_row_number(
            df.select("channel_name").distinct(), ["channel_name"]
        )
        index_expr = f"int(position - 1 + {len(features)}) AS axis"
        channels = materialize(indexed.selectExpr("channel_name", index_expr))
        return cls(tuple(features), channels, len(features) + channels.count())

    @property
    def has_channels(self) -> bool:
        return self.size > len(self.features)

    def vector(self, channel_entries: Column) -> Column:
        """Assemble a sparse vector from the feature columns and (``axis``, ``value``) structs."""
        feature_entries = (
            struct(lit(index).alias("axis"), col(name).cast("double").alias("value"))
            for index, name in enumerate(self.features)
        )
        entries = sort_array(concat(array(*feature_entries), channel_entries))
        udt_fields = {
            "type": 0,
            "size": self.size,
            "indices": entries["axis"],
            "values": entries["value"],
        }
        udt_struct = struct(
            *(lit(value).alias(name) for name, value in udt_fields.items())
        )
        # Spark SQL has no sparse vector constructor, but from_json can deserialize a VectorUDT.
        vector_schema = StructType().add("vector", VectorUDT())
        return from_json(
            concat(lit('{"vector":'), to_json(udt_struct), lit("}")), vector_schema
        )["vector"]

    def effects(self, coefficients: np.ndarray) -> DataFrame:
        """Return each channel with its coefficient as ``effect``."""
        coefficient_table = pa.table(
            {"axis": np.arange(self.size, dtype=np.int32), "effect": coefficients}
        )
        spark = self.channels.sparkSession
        return self.channels.join(spark.createDataFrame(coefficient_table), "axis")

    def model(self, intercept: float, coefficients: np.ndarray) -> LinearModel:
        weights = dict(zip(self.features, coefficients.tolist()))
        return LinearModel(
            float(intercept), weights, self.effects(coefficients).drop("axis")
        )


@dataclass(frozen=True)
class LinearModel:
    """Feature weights and per-channel effects. The default model always has a margin of 0."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    channel_effects: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load the latest model version from ``path``."""
        versions = VersionedFolder(spark, path)
        _, metadata = versions.latest()
        if metadata is None:
            raise FileNotFoundError(f"no model has been saved to {path}")
        effects = metadata["effects"] and spark.read.parquet(
            versions.resolve(metadata["effects"])
        )
        return cls(metadata["intercept"], metadata["weights"], effects)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path`` as a new version."""
        versions = VersionedFolder(spark, path)
        effects_path = None
        if self.channel_effects is not None:
            effects_path = versions.new_folder("effects")
            self.channel_effects.write.parquet(versions.resolve(effects_path))
        metadata = {
            "intercept": self.intercept,
            "weights": self.weights,
            "effects": effects_path,
        }
        versions.publish(versions.latest()[0] + 1, metadata)

    def with_effect(self, df: DataFrame) -> DataFrame:
        """Add the ``effect`` of each row's channel, defaulting to 0 for unseen channels."""
        if self.channel_effects is None:
            return df.withColumn("effect", lit(0.0))
        return join_channels(df, self.channel_effects, "left").fillna({"effect": 0.0})

    def margin(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor over ``features``. Requires an ``effect`` column."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, col("effect") + self.intercept)
