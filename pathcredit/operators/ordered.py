"""Running aggregates over ordered groups of any size.

A window processes each group in a single task. To avoid skew, hot groups are range-partitioned
into slices instead. Each slice is aggregated, the partial aggregates are accumulated across the
group, and each slice then runs its own window, seeded with one row summarizing the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, spark_partition_id

from pathcredit.functions.aggregates import alias_columns
from pathcredit.operators.skew import HotKeys
from pathcredit.workspace import materialize

# Spark collects the rows of a limit in one task. Larger limits filter on a row number instead.
MAX_TOP_ROWS = 10_000

_SLICE = "_slice"
_IS_ROW = "_is_row"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged with the same function."""

    reduce: Callable[[Column | str], Column]
    value: Column
    empty: int | None = None

    def aggregate(self) -> Column:
        return self.reduce(self.value)

    def or_empty(self, result: Column) -> Column:
        return result if self.empty is None else coalesce(result, lit(self.empty))


def total(value: Column) -> MergeableAggregate:
    """Return an aggregate for the sum of ``value``, or 0 if there are no rows."""
    return MergeableAggregate(F.sum, value, empty=0)


def count_aggregate() -> MergeableAggregate:
    """Return an aggregate for the row count."""
    return total(lit(1))


def min_aggregate(value: Column) -> MergeableAggregate:
    """Return an aggregate for the minimum non-null ``value``."""
    return MergeableAggregate(F.min, value)


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return an aggregate for the maximum non-null ``value``."""
    return MergeableAggregate(F.max, value)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must be unique per group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group by the columns of ``hot_keys`` and slice only the hot groups."""
        sliced = (
            _slice(
                hot_keys.heavy(df), [*hot_keys.columns, *order_by], hot_keys.pieces()
            )
            if hot_keys
            else None
        )
        return cls(hot_keys.columns, tuple(order_by), hot_keys.ordinary(df), sliced)

    @classmethod
    def in_slices(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_slices: int | None = None,
    ) -> OrderedGroups:
        """Slice every group. If ``keys`` is empty, the whole table is one group."""
        return cls(
            tuple(keys),
            tuple(order_by),
            None,
            _slice(df, [*keys, *order_by], num_slices),
        )

    def before(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add aggregates over the rows of the group that precede each row."""
        return self._fold(aggregates, asc)

    def after(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add aggregates over the rows of the group that follow each row."""
        return self._fold(aggregates, desc)

    def overall(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add aggregates over the whole group."""
        group_window = Window.partitionBy(*self.keys)
        agg_exprs = {name: agg.aggregate() for name, agg in aggregates.items()}
        unsliced, sliced = self.whole, self.sliced
        if unsliced is not None:
            unsliced = unsliced.withColumns(
                {name: expr.over(group_window) for name, expr in agg_exprs.items()}
            )
        if sliced is not None:
            df = materialize(sliced)
            totals = (
                df.groupBy(*self.keys, _SLICE)
                .agg(*alias_columns(agg_exprs))
                .withColumns(
                    {
                        name: agg.reduce(name).over(group_window)
                        for name, agg in aggregates.items()
                    }
                )
            )
            sliced = df.join(totals, [*self.keys, _SLICE])
        return replace(self, whole=unsliced, sliced=sliced)

    def numbered(self, column: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        counted = self.before(**{column: count_aggregate()})
        return counted.transform(lambda df: df.withColumn(column, col(column) + 1))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a transformation that filters rows or adds columns."""
        return replace(
            self,
            whole=None if self.whole is None else func(self.whole),
            sliced=None if self.sliced is None else func(self.sliced),
        )

    def split_by(self, *columns: str) -> OrderedGroups:
        """Add ``columns`` to the grouping keys. The sort order and slices stay valid."""
        return replace(self, keys=(*self.keys, *columns))

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, with the columns added so far."""
        if self.sliced is None:
            return self.whole
        sliced = self.sliced.drop(_SLICE)
        return sliced if self.whole is None else self.whole.unionByName(sliced)

    def _fold(
        self,
        aggregates: dict[str, MergeableAggregate],
        direction: Callable[[str], Column],
    ) -> OrderedGroups:
        unsliced, sliced = self.whole, self.sliced
        if unsliced is not None:
            preceding_rows = _preceding_rows_window(
                self.keys, [direction(name) for name in self.order]
            )
            unsliced = unsliced.withColumns(
                {
                    name: agg.or_empty(agg.aggregate().over(preceding_rows))
                    for name, agg in aggregates.items()
                }
            )
        if sliced is not None:
            sliced = self._fold_slices(aggregates, direction)
        return replace(self, whole=unsliced, sliced=sliced)

    def _fold_slices(
        self,
        aggregates: dict[str, MergeableAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
        df = materialize(
            self.sliced.withColumns(
                {name: agg.value for name, agg in aggregates.items()}
            )
        )
        partials = {name: agg.reduce(name) for name, agg in aggregates.items()}
        preceding_slices = _preceding_rows_window(self.keys, [direction(_SLICE)])
        seeds = (
            df.groupBy(*self.keys, _SLICE)
            .agg(*alias_columns(partials))
            .withColumns(
                {
                    name: partial.over(preceding_slices)
                    for name, partial in partials.items()
                }
            )
        )
        seed_first_order = [col(_IS_ROW), *(direction(name) for name in self.order)]
        preceding_rows = _preceding_rows_window([*self.keys, _SLICE], seed_first_order)
        return (
            df.withColumn(_IS_ROW, lit(True))
            .unionByName(
                seeds.withColumn(_IS_ROW, lit(False)), allowMissingColumns=True
            )
            .withColumns(
                {
                    name: agg.or_empty(partials[name].over(preceding_rows))
                    for name, agg in aggregates.items()
                }
            )
            .filter(_IS_ROW)
            .drop(_IS_ROW)
        )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], column: str = "position"
) -> DataFrame:
    """Add a global 1-based row number by ``order_by`` without a single-partition shuffle."""
    return OrderedGroups.in_slices(df, (), order_by).numbered(column).rows()


def get_top_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows as ranked by ``order_by``."""
    if limit <= MAX_TOP_ROWS:
        return df.orderBy(*order_by).limit(limit)
    return (
        with_global_row_number(df, order_by, "_place")
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def repartition_by_range(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by``. By default, the partition count adapts to the data size."""
    return (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )


def _slice(df: DataFrame, order_by: Sequence[str], num_slices: int | None) -> DataFrame:
    return repartition_by_range(df, order_by, num_slices).withColumn(
        _SLICE, spark_partition_id()
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
