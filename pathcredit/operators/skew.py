"""Joins and group aggregates that stay balanced under key skew.

A visitor id shared by everyone who declined tracking can account for a third of all sessions.
These few hot keys are detected by sampling. All other keys use the cheapest plan, so only hot keys
incur the cost of being spread over many tasks. Which keys count as hot never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from pathcredit.functions.aggregates import alias_columns
from pathcredit.session import get_shuffle_partitions

HOT_KEY_ROWS = "spark.pathcredit.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 << 20

_SAMPLED_ROWS_PER_HOT_KEY = 1_000
_SPLITS_PER_TASK = 4
_MAX_BROADCAST_ROWS_PER_KEY = 16


class HotKey(NamedTuple):
    """A key's hash, estimated row count and row count on the join's right side (``partners``)."""

    fingerprint: int
    rows: int
    partners: int


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` that have too many rows for one task."""

    columns: tuple[str, ...]
    keys: tuple[HotKey, ...]
    piece_rows: int
    max_pieces: int

    def __bool__(self) -> bool:
        return bool(self.keys)

    def ordinary(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return rows.filter(~self._is_hot()) if self else rows

    def heavy(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return rows.filter(self._is_hot() if self else lit(False))

    def pieces(self, rows: int | None = None) -> int:
        """Return the number of partitions for a row count, by default that of all hot keys."""
        if rows is None:
            rows = sum(key.rows + key.partners for key in self.keys)
        return max(1, min(self.max_pieces, math.ceil(rows / self.piece_rows)))

    def have_few_partners(self) -> bool:
        """Return whether every hot key has a small join fan-out."""
        return all(key.partners <= _MAX_BROADCAST_ROWS_PER_KEY for key in self.keys)

    def among_partners(self) -> HotKeys:
        """Return the subset of keys that are skewed on the right side of the join."""
        return replace(
            self, keys=tuple(key for key in self.keys if key.partners > self.piece_rows)
        )

    def aggregated(self) -> HotKeys:
        """Return the same keys with a row count of 1, for use after aggregating the left side."""
        return replace(self, keys=tuple(key._replace(rows=1) for key in self.keys))

    def _is_hot(self) -> Column:
        fingerprints = ", ".join(f"{key.fingerprint}L" for key in self.keys)
        return F.expr(f"{_fingerprint(self.columns)} IN ({fingerprints})")


def find_hot_keys(
    rows: DataFrame, key_columns: Sequence[str], partners: DataFrame | None = None
) -> HotKeys:
    """Find the keys with at least ``spark.pathcredit.hotKeyRows`` rows.

    With ``partners``, a key's size is its row count after joining the two tables. At most four
    keys per shuffle partition are returned, largest first. Any other key therefore holds at most
    a quarter of an average task's rows, and the list does not grow with the data.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
    max_partitions = _SPLITS_PER_TASK * get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)

    fingerprint = f"{_fingerprint(key_columns)} AS fingerprint"
    key_hashes = rows.selectExpr(fingerprint, "true AS own").sample(fraction, seed=1)
    if partners is not None:
        key_hashes = key_hashes.union(partners.selectExpr(fingerprint, "false AS own"))
    top_key_counts = (
        key_hashes.groupBy("fingerprint")
        .agg(
            F.expr(f"greatest(ceil(count_if(own) / {fraction}D), 1) AS rows"),
            F.expr("greatest(count_if(NOT own), 1) AS partners"),
        )
        .filter(f"double(rows) * partners >= {threshold}")
        .orderBy(F.expr("double(rows) * partners").desc())
        .take(max_partitions)
    )
    keys = tuple(HotKey(*row) for row in top_key_counts)
    return HotKeys(
        tuple(key_columns),
        keys,
        math.ceil(threshold / _SPLITS_PER_TASK),
        max_partitions,
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether a table of string and numeric columns is small enough to broadcast."""
    column_bytes = (
        coalesce(octet_length(name), lit(0)) + 16 if dtype == "string" else lit(8)
        for name, dtype in rows.dtypes
    )
    return (rows.agg(F.sum(sum(column_bytes))).first()[0] or 0) <= MAX_BROADCAST_BYTES


def join_hint_for(rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a hint for tables no larger than ``rows``: broadcast if it fits, otherwise a no-op."""
    return broadcast if fits_broadcast(rows) else lambda df: df


def lookup_join(
    rows: DataFrame, lookup: DataFrame, hot: HotKeys, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table that has one row per key.

    The rows of hot keys are not shuffled. Their lookup rows, one per hot key, are broadcast.
    """
    join_keys = list(hot.columns)
    joined = hot.ordinary(rows).join(hot.ordinary(lookup), join_keys, how)
    if not hot:
        return joined
    return joined.unionByName(
        hot.heavy(rows).join(broadcast(hot.heavy(lookup)), join_keys, how)
    )


def with_group_totals(rows: DataFrame, hot: HotKeys, **agg_exprs: Column) -> DataFrame:
    """Add fixed-size group aggregates to every row. The grouping key must not be null.

    Non-hot keys use a window. Hot keys use map-side aggregation, and the results, one per hot
    key, are broadcast back.
    """
    group_keys = list(hot.columns)
    group_window = Window.partitionBy(*group_keys)
    result = hot.ordinary(rows).withColumns(
        {name: expr.over(group_window) for name, expr in agg_exprs.items()}
    )
    if not hot:
        return result
    hot_rows = hot.heavy(rows)
    return result.unionByName(
        hot_rows.join(
            broadcast(hot_rows.groupBy(group_keys).agg(*alias_columns(agg_exprs))),
            group_keys,
        )
    )


def join_hot_keys(
    rows: DataFrame,
    partners: DataFrame,
    hot: HotKeys,
    left_id_column: str,
    right_id_column: str,
) -> DataFrame:
    """Inner join the hot-key rows of two tables.

    ``partners`` is broadcast if its exact row count per key is small. Otherwise each key is salted
    into a 2D grid: the left id hashes to a grid row and the right id to a grid column, so each pair
    matches in exactly one cell. The grid shape minimizes replication, whichever side is large.
    """
    rows = hot.heavy(rows)
    partners = hot.heavy(partners)
    if hot.have_few_partners():
        return rows.join(broadcast(partners), list(hot.columns))

    grid_rows, grid_columns = zip(*(_salt_grid_shape(hot, key) for key in hot.keys))
    fingerprints = [key.fingerprint for key in hot.keys]
    grid_shapes = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "_fingerprint": fingerprints,
                "_lines": grid_rows,
                "_columns": grid_columns,
            }
        )
    )
    salted_keys = [*hot.columns, "_line", "_column"]
    num_partitions = hot.pieces(sum(key.rows * key.partners for key in hot.keys))

    def salt_and_replicate(
        df: DataFrame, id_column: str, hashed_salt: str, exploded_salt: str
    ) -> DataFrame:
        return (
            df.join(
                broadcast(grid_shapes),
                F.expr(f"{_fingerprint(hot.columns)} = _fingerprint"),
            )
            .withColumn(hashed_salt, pmod(xxhash64(id_column), col(f"{hashed_salt}s")))
            .withColumn(
                exploded_salt, explode(sequence(lit(0), col(f"{exploded_salt}s") - 1))
            )
            .drop(*grid_shapes.columns)
            .repartition(num_partitions, *salted_keys)
        )

    left = salt_and_replicate(rows, left_id_column, "_line", "_column")
    right = salt_and_replicate(partners, right_id_column, "_column", "_line")
    return left.join(right, salted_keys).drop("_line", "_column")


def _fingerprint(key_columns: Sequence[str]) -> str:
    """Return SQL that hashes the key, so the hot key list stays small regardless of id length."""
    quoted = ", ".join(f"`{name}`" for name in key_columns)
    return f"xxhash64({quoted})"


def _salt_grid_shape(hot: HotKeys, key: HotKey) -> tuple[int, int]:
    num_cells = hot.pieces(key.rows * key.partners)
    grid_rows = min(
        num_cells, max(1, round(math.sqrt(num_cells * key.rows / key.partners)))
    )
    return grid_rows, math.ceil(num_cells / grid_rows)
