"""Greedy packing of whole journeys, in id order, into size-limited batches.

Each batch boundary depends on the previous one, but the packing can be parallelized with identical
results. A block (a range partition of consecutive journeys) only needs to know how many of its
leading journeys go into the batch left open by earlier blocks. Each block computes its outcome for
every possible count, the driver combines the outcomes in order from one small row per block, and
the blocks then assign batch numbers independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, spark_partition_id

from pathcredit.operators.ordered import repartition_by_range
from pathcredit.workspace import checkpoint

_BLOCK_OUTCOMES_SCHEMA = (
    "block int, journeys long, head array<long>, "
    "batches array<long>, open_journeys array<long>, open_sessions array<long>"
)


@dataclass(frozen=True)
class BatchLimits:
    """Maximum number of journeys and sessions per request.

    A journey is never split, so one that exceeds the session limit gets its own batch. A journey
    limit of zero or less puts everything into one batch; a session limit of zero or less means
    unlimited sessions.
    """

    journeys: int = 200
    sessions: int | None = 200

    def reach(
        self,
        cumulative_sessions: np.ndarray,
        start: np.ndarray,
        sessions_before: np.ndarray,
    ) -> np.ndarray:
        """Return the exclusive end index of the journeys that fit in a batch starting at ``start``.

        ``sessions_before`` is the value of ``cumulative_sessions`` just before the batch starts.
        """
        stop = np.minimum(start + self.journeys, len(cumulative_sessions))
        if self.sessions is None or self.sessions <= 0:
            return stop
        return np.minimum(
            stop,
            np.searchsorted(
                cumulative_sessions, sessions_before + self.sessions, "right"
            ),
        )


class _BlockStartState(NamedTuple):
    """The batch that is open when a block begins, and how many journeys the block adds to it."""

    open_batch: int
    carried: int


def pack_batches(
    journey_sizes: DataFrame,
    limits: BatchLimits = BatchLimits(),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based ``batch_no`` to rows of ``conversion_id`` and ``n_sessions``.

    ``num_partitions`` sets the parallelism, which by default scales with the data size. It has no
    effect on the result.
    """
    journey_sizes = journey_sizes.selectExpr(
        "conversion_id", "bigint(n_sessions) AS n_sessions"
    )
    if limits.journeys <= 0:
        return journey_sizes.withColumn("batch_no", lit(0).cast("long"))

    partitioned_sizes = repartition_by_range(
        journey_sizes, ["conversion_id"], num_partitions
    )
    sorted_sizes = checkpoint(
        partitioned_sizes.sortWithinPartitions("conversion_id").withColumn(
            "block", spark_partition_id()
        )
    )
    outcomes = _map_blocks(
        sorted_sizes.drop("conversion_id"),
        lambda block: _compute_block_outcomes(block, limits),
        _BLOCK_OUTCOMES_SCHEMA,
    )
    start_states = _resolve_block_start_states(sorted(outcomes.collect()), limits)
    schema = "conversion_id string, n_sessions long, batch_no long"
    return _map_blocks(
        sorted_sizes,
        lambda block: _assign_batch_numbers(block, start_states, limits),
        schema,
    )


def _map_blocks(
    df: DataFrame, transform: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            yield from transform(pa.Table.from_batches(non_empty_batches)).to_batches()

    return df.mapInArrow(transform_partition, schema)


def _find_next_batch_starts(
    journey_sizes: np.ndarray, limits: BatchLimits
) -> list[int]:
    """For a batch starting at each journey, return the start index of the next batch."""
    cumulative_sessions = journey_sizes.cumsum()
    indices = np.arange(len(journey_sizes))
    return np.maximum(
        indices + 1,
        limits.reach(cumulative_sessions, indices, cumulative_sessions - journey_sizes),
    ).tolist()


def _compute_block_outcomes(block: pa.Table, limits: BatchLimits) -> pa.Table:
    """Compute the batch count and last batch's size for each possible first batch boundary."""
    journey_sizes = block["n_sessions"].to_numpy()
    num_journeys = len(journey_sizes)
    next_start = _find_next_batch_starts(journey_sizes, limits)
    batch_counts = [1] * num_journeys
    last_start = list(range(num_journeys))
    for index in reversed(range(num_journeys)):
        if (next_index := next_start[index]) < num_journeys:
            batch_counts[index] = batch_counts[next_index] + 1
            last_start[index] = last_start[next_index]

    # A batch that is already open ends no later than one starting at the block's first journey.
    head = slice(next_start[0] + 1)
    open_batch_starts = np.array(last_start[head])
    session_suffix_sums = journey_sizes[::-1].cumsum()[::-1]
    return pa.table(
        {
            "block": block["block"][:1],
            "journeys": [num_journeys],
            "head": [journey_sizes[head]],
            "batches": [batch_counts[head]],
            "open_journeys": [num_journeys - open_batch_starts],
            "open_sessions": [session_suffix_sums[open_batch_starts]],
        }
    )


def _resolve_block_start_states(
    outcomes: Iterable[Row], limits: BatchLimits
) -> dict[int, _BlockStartState]:
    start_states = {}
    open_batch = -1
    open_journeys = limits.journeys
    open_sessions = 0
    for outcome in outcomes:
        carryover = int(
            limits.reach(np.cumsum(outcome.head), -open_journeys, -open_sessions)
        )
        start_states[outcome.block] = _BlockStartState(open_batch, carryover)
        if carryover == outcome.journeys:
            open_journeys = open_journeys + carryover
            open_sessions = open_sessions + sum(outcome.head)
        else:
            open_batch += outcome.batches[carryover]
            open_journeys = outcome.open_journeys[carryover]
            open_sessions = outcome.open_sessions[carryover]
    return start_states


def _assign_batch_numbers(
    block: pa.Table, start_states: dict[int, _BlockStartState], limits: BatchLimits
) -> pa.Table:
    next_start = _find_next_batch_starts(block["n_sessions"].to_numpy(), limits)
    open_batch, index = start_states[block["block"][0].as_py()]
    is_batch_start = np.zeros(len(block), dtype=np.int64)
    while index < len(block):
        is_batch_start[index] = 1
        index = next_start[index]
    return block.drop_columns("block").append_column(
        "batch_no", [open_batch + is_batch_start.cumsum()]
    )
