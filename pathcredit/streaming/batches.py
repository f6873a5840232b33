"""Apply micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    nanvl,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from pathcredit.functions.aggregates import sum_columns
from pathcredit.sources.store import Store, Table
from pathcredit.workspace import staged

# Running totals are stored as decimals, so retracting an amount leaves no floating-point error.
# They are multiples of a scale factor (the unit): 1 for ordinary amounts, a power of two for very
# large ones, and the amount itself if it is not finite.
EXACT_DECIMAL = DecimalType(38, 15)
UNIT_COLUMN = "unit"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows and the commit metadata that makes writing them idempotent."""

    job: str
    batch_id: int
    rows: DataFrame

    @property
    def marks(self) -> dict[str, int]:
        return {self._mark: self.batch_id}

    def is_new_to(self, table: Table) -> bool:
        """Return False if the table already committed this batch before the job restarted."""
        last_batch_id = table.marks().get(self._mark, -1)
        if last_batch_id > self.batch_id:
            raise RuntimeError(
                f"{table.spec.name} is ahead of the checkpoint of {self.job}"
            )
        return last_batch_id < self.batch_id

    @property
    def _mark(self) -> str:
        return f"stream:{self.job}"


def create_stream_writer(stream: DataFrame, store: Store, job: str) -> DataStreamWriter:
    """Create a stream writer whose checkpoint location is inside the store."""
    return stream.writeStream.option(
        "checkpointLocation", store.path(f"_streams/{job}")
    )


def for_each_update(
    stream: DataFrame, store: Store, job: str, batch_fn: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Call ``batch_fn`` with the rows of a streaming aggregation updated by each micro-batch.

    The rows are staged first, so the stateful operators run once no matter how often the rows are
    read, and joins with stored tables have size statistics for them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df.hint("rebalance"), store.spark) as updates:
            batch_fn(MicroBatch(job, batch_id, updates))

    return (
        create_stream_writer(stream, store, job)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def upsert_updates(stream: DataFrame, store: Store, table: Table) -> DataStreamWriter:
    """Upsert a streaming aggregation into ``table``. Replaying a batch is idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)

    return (
        create_stream_writer(stream, store, table.spec.name)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def to_scaled_amounts(df: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Convert ``amount_cols`` to decimal multiples of a ``unit``, with one row per unit needed."""

    def get_unit(name: str) -> Column:
        magnitude = f"greatest(abs(double({name})), 1)"
        power = f"pow(2, 32 * least(31, floor(log2({magnitude}) / 32)))"
        return expr(f"if({magnitude} < double('inf'), {power}, {name})")

    def scale_amount(name: str) -> Column:
        scaled = nanvl(col(name) / col(UNIT_COLUMN), lit(1.0))
        return (
            when(get_unit(name) == col(UNIT_COLUMN), scaled)
            .otherwise(0)
            .cast(EXACT_DECIMAL)
        )

    exploded = df.withColumn(
        UNIT_COLUMN, explode(array_distinct(array(*map(get_unit, amount_cols))))
    )
    return exploded.withColumns({name: scale_amount(name) for name in amount_cols})


def from_scaled_amounts(totals: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Convert the scaled ``amount_cols`` back to doubles, summing across units."""
    group_cols = [
        name for name in totals.columns if name not in (*amount_cols, UNIT_COLUMN)
    ]
    agg_exprs = (
        expr(f"sum(if({name} = 0, 0, {name} * {UNIT_COLUMN})) AS {name}")
        for name in amount_cols
    )
    return totals.groupBy(group_cols).agg(*agg_exprs)


def update_totals(
    totals: DataFrame, removed: DataFrame, added: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Subtract ``removed`` from ``totals`` and add ``added``, grouping by the non-amount columns."""
    retractions = removed.withColumns({name: -col(name) for name in amount_cols})
    group_cols = [name for name in totals.columns if name not in amount_cols]
    return (
        totals.unionByName(retractions)
        .unionByName(added)
        .groupBy(group_cols)
        .agg(*sum_columns(*amount_cols))
    )


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], event_time_col: str, horizon: str | None
) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    By default state is retained indefinitely, so duplicates are dropped however late they arrive.
    A ``horizon`` such as ``"14 days"`` sets a watermark that bounds the state; rows more than that
    far behind the latest ``event_time_col`` are dropped as late data.
    """
    if horizon is None:
        return stream.dropDuplicates(list(key_cols))
    return stream.withWatermark(event_time_col, horizon).dropDuplicatesWithinWatermark(
        list(key_cols)
    )
