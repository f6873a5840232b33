"""Vector bin packing of training examples into sequences.

Each sequence has three limits: tokens, segments, and tokens that contribute to the loss (only the
response tokens in instruction data). Examples are hash-partitioned into shards, and each shard is
packed with the dot-product heuristic: add the example whose demand vector best aligns with the
current sequence's remaining capacity, and repeat until nothing fits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pathcredit.llm import corpus
from pathcredit.session import get_shuffle_partitions

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_TOLERANCE_FACTOR = (
    1.01  # acceptable ratio of bin count to the tightest dimension's lower bound
)


@dataclass(frozen=True)
class SequenceLimits:
    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


def pack_examples(
    examples: DataFrame,
    key_columns: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    tokens: str = "length",
    loss_tokens: str | None = None,
    shard_examples: int = 4096,
) -> DataFrame:
    """Assign each example a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``tokens`` and ``loss_tokens`` name the token count columns. If ``loss_tokens`` is omitted, all
    tokens contribute to the loss. ``key_columns`` identify an example. They determine its shard
    and break ties, so the packing does not depend on the input partitioning.

    Null or negative counts are treated as 0. An example that exceeds a limit gets its own
    sequence. Duplicate rows are all packed, and heavily skewed keys are spread across shards.
    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Empty input produces an empty result.
    """
    if min(astuple(limits)) < 1:
        raise ValueError("every limit must be at least 1")

    def to_non_negative(column: str) -> Column:
        return greatest(col(column).cast("long"), lit(0))

    examples = examples.drop(*_PLACEMENT_COLUMNS)
    items = corpus.stored(
        examples.select(
            xxhash64(*key_columns).alias("draw"),
            monotonically_increasing_id().alias("serial"),
            to_non_negative(tokens).alias("tokens"),
            to_non_negative(loss_tokens or tokens).alias("loss_tokens"),
            struct("*").alias("example"),
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("draw", "tokens", "serial")]
        )
        lengths = shard["tokens"].to_numpy()
        demands = np.stack(
            [lengths, np.ones_like(lengths), shard["loss_tokens"].to_numpy()]
        )
        sequence_ids, offsets = dot_product_packing(demands, np.array(astuple(limits)))
        sequence_ids += shard["shard"][0].as_py() << 32
        return pa.table(
            [shard["example"], sequence_ids, offsets], ["example", *_PLACEMENT_COLUMNS]
        )

    schema = (
        StructType([items.schema["example"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = (
        _assign_shards(items, shard_examples)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return packed.select("example.*", *_PLACEMENT_COLUMNS)


def dot_product_packing(
    demands: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and first-dimension offset for each column of ``demands``.

    Dimensions are scaled by their limits and weighted by total demand, so the tightest dominates.
    The plain dot product favours large examples, which works best when only one limit is binding.
    If it wastes capacity, unit-normalized demands, which balance the limits, are also tried.
    """
    scaled_demands = demands / limits[:, None]
    weighted = scaled_demands * (scaled_demands.mean(axis=1) / limits)[:, None]
    baseline = _fill_bins(demands, limits, weighted)
    if baseline[0].max() <= _TOLERANCE_FACTOR * scaled_demands.sum(axis=1).max():
        return baseline
    balanced = _fill_bins(
        demands, limits, weighted / np.linalg.norm(scaled_demands, axis=0)
    )
    return min(baseline, balanced, key=lambda packing: packing[0].max())


def _fill_bins(
    demands: np.ndarray, limits: np.ndarray, weighted_demands: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unassigned = np.ones(demands.shape[1], bool)
    bins, offsets = np.zeros((2, len(unassigned)), np.int64)
    current_bin = -1
    remaining = np.full_like(limits, -1)
    for _ in range(len(unassigned)):
        candidates = unassigned & (demands <= remaining[:, None]).all(axis=0)
        if not candidates.any():
            current_bin = current_bin + 1
            remaining = limits
            candidates = unassigned
        best = np.where(candidates, remaining @ weighted_demands, -1).argmax()
        bins[best], offsets[best], unassigned[best] = (
            current_bin,
            limits[0] - remaining[0],
            False,
        )
        remaining = remaining - demands[:, best]
    return bins, offsets


def assemble_sequences(packed: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Concatenate packed segments into one row per sequence.

    Returns ``sequence_id``, ``segment_starts`` and ``ids`` padded to ``length`` tokens. The input
    ``ids`` must use the binary encoding produced by the ``tokens`` module.
    """
    padding = lit(pad_id.to_bytes(4, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(
            expr("sort_array(collect_list(offset)) AS segment_starts"),
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        )
        .withColumn(
            "ids", rpad("ids", greatest(F.length("ids"), lit(4 * length)), padding)
        )
    )


def _assign_shards(items: DataFrame, shard_examples: int) -> DataFrame:
    """Shard items by key hash. Skewed keys are sharded by row id to avoid oversized shards."""
    n_shards = max(1, math.ceil(items.count() / shard_examples))
    skewed_keys = (
        items.groupBy("draw").count().filter(col("count") > shard_examples // 8)
    )
    shard_key = col("draw")
    if not skewed_keys.isEmpty():
        items = corpus.join_lookup(items, skewed_keys, "draw", "left")
        shard_key = when(isnull("count"), shard_key).otherwise(xxhash64("serial"))
    n_partitions = min(4 * n_shards, get_shuffle_partitions(items.sparkSession))
    return items.withColumn("shard", pmod(shard_key, lit(n_shards))).repartition(
        n_partitions, "shard"
    )
