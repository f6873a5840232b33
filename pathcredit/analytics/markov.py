"""First-order Markov chain attribution over all user paths.

A path is the channel sequence of a user's sessions. It ends in ``won`` at the next conversion, or
in ``lost`` if none follows. Spark aggregates the paths to one row per observed transition. Each
metric is then a sparse linear system over those rows, and the systems are distributed across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from pathcredit.functions.aggregates import sum_columns
from pathcredit.functions.measures import ratio
from pathcredit.operators.journeys import EVENT_ORDER, Journeys
from pathcredit.operators.ordered import min_aggregate
from pathcredit.operators.report import with_cost
from pathcredit.workspace import checkpoint

_OUTLOOK_MEASURES = ("win_probability", "further_sessions", "further_cost")
_ZERO_THRESHOLD = 1e-9
_TOLERANCE = 1e-13
_KRYLOV_VECTORS = 60
_MAX_RESTARTS = 10_000


@dataclass(frozen=True)
class ChannelChain:
    """Transition counts from each channel to a ``next_channel``, a conversion or a drop-off."""

    steps: DataFrame

    @classmethod
    def fit(cls, journeys: Journeys, costs: DataFrame | None = None) -> ChannelChain:
        """Count the transitions in all paths. Cost defaults to 0 if ``costs`` is omitted."""
        return cls(checkpoint(_count_transitions(journeys, costs)))

    def outlook(self) -> DataFrame:
        """Return each channel's conversion probability and expected remaining sessions and cost."""
        solutions = (
            self.steps.withColumn("measure", explode(lit(list(_OUTLOOK_MEASURES))))
            .groupBy("measure")
            .applyInPandas(
                _solve_measure, "channel_name string, measure string, value double"
            )
        )
        by_channel = solutions.groupBy("channel_name").pivot(
            "measure", list(_OUTLOOK_MEASURES)
        )
        return by_channel.agg(F.max(_snap_to_zero(col("value"))))

    def removal_effects(self) -> DataFrame:
        """Return each channel's removal effect and the orders attributed in proportion to it.

        The removal effect is the share of conversions from paths that visit the channel. The expected
        number of such paths is the channel's session count divided by the expected visits per entry.
        """
        num_shards = self.steps.sparkSession.sparkContext.defaultParallelism
        effects = checkpoint(
            self.steps.selectExpr(
                "*",
                f"{num_shards} AS shares",
                f"explode(sequence(1, {num_shards})) share",
            )
            .groupBy("share")
            .applyInPandas(
                _solve_removal_effects,
                "channel_name string, wins double, effect double",
            )
            .withColumn("effect", _snap_to_zero(col("effect")))
        )
        total_conversions, total_effect = effects.agg(
            F.sum("wins"), F.sum("effect")
        ).first()
        orders = coalesce(
            ratio(col("effect") * total_conversions, lit(total_effect)), lit(0.0)
        )
        return effects.select(
            "channel_name",
            col("effect").alias("removal_effect"),
            orders.alias("orders"),
        )


def _count_transitions(journeys: Journeys, costs: DataFrame | None) -> DataFrame:
    if costs is None:
        sessions = journeys.sessions.withColumn("cost", lit(0.0))
    else:
        sessions = with_cost(journeys.sessions, costs)
    return (
        journeys.over_sessions(sessions)
        .timeline(["channel_name", "cost"])
        .after(
            upcoming=min_aggregate(struct(*EVENT_ORDER, "is_session", "channel_name"))
        )
        .rows()
        .where("is_session")
        .groupBy(
            "channel_name",
            col("upcoming.channel_name").alias("next_channel"),
            col("upcoming.is_session").eqNullSafe(False).alias("won"),
        )
        .agg(count("*").alias("steps"), *sum_columns("cost"))
    )


class _SparseChain:
    """Sparse solver that uses raw counts and excludes self-loops to keep very rare exits exact."""

    def __init__(self, steps: pd.DataFrame):
        sources, self.channels = pd.factorize(steps["channel_name"], sort=True)
        targets = self.channels.get_indexer(steps["next_channel"])
        counts = steps["steps"].to_numpy(float)
        self.sessions = np.bincount(sources, counts)
        self.wins = np.bincount(sources, counts * steps["won"])
        self.cost = np.bincount(sources, steps["cost"])
        self._exits = np.bincount(sources, counts * (sources != targets))
        is_cross_channel = (targets >= 0) & (targets != sources)
        self._sources = sources[is_cross_channel]
        self._targets = targets[is_cross_channel]
        self._counts = counts[is_cross_channel]

    def on_arrival(self, amounts: np.ndarray) -> np.ndarray:
        """Sum the target channel's amount over all transitions from each source channel."""
        return self._elsewhere(amounts) + (self.sessions - self._exits) * amounts

    def expected(self, rewards: np.ndarray) -> np.ndarray:
        """Return the expected cumulative reward starting from each channel.

        ``rewards`` holds each channel's total reward over all its sessions. The system is solved
        with restarted GMRES, which needs only matrix-vector products with the transition counts.
        """
        rhs = rewards / self._exits
        solution = np.zeros(len(rewards))
        for _ in range(_MAX_RESTARTS):
            residual = rhs - self._apply(solution)
            if np.abs(residual).max() <= _TOLERANCE * np.abs(solution).max():
                return solution
            solution += self._correction(residual)
        raise ArithmeticError("the channel chain does not converge")

    def _correction(self, residual: np.ndarray) -> np.ndarray:
        basis, basis_images = np.empty((2, _KRYLOV_VECTORS, len(residual)))
        direction = residual
        for size in range(1, _KRYLOV_VECTORS + 1):
            basis[size - 1] = direction / np.linalg.norm(direction)
            basis_images[size - 1] = direction = self._apply(basis[size - 1])
            for _ in range(2):
                direction = direction - basis[:size] @ direction @ basis[:size]
            if np.linalg.norm(direction) < _TOLERANCE:
                break
        return np.linalg.lstsq(basis_images[:size].T, residual)[0] @ basis[:size]

    def _apply(self, values: np.ndarray) -> np.ndarray:
        return values - self._elsewhere(values) / self._exits

    def _elsewhere(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._sources, self._counts * values[self._targets], len(values)
        )


def _solve_measure(steps: pd.DataFrame) -> pd.DataFrame:
    chain = _SparseChain(steps)
    measure = steps["measure"].iloc[0]
    channel_totals = chain.cost if measure == "further_cost" else chain.sessions
    is_probability = measure == "win_probability"
    rewards = (
        chain.wins
        if is_probability
        else chain.on_arrival(channel_totals / chain.sessions)
    )
    values = chain.expected(rewards)
    return pd.DataFrame(
        {"channel_name": chain.channels, "measure": measure, "value": values}
    )


def _solve_removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    chain = _SparseChain(steps)
    indices = np.arange(len(chain.channels))
    shard_indices = indices[steps["share"].iloc[0] - 1 :: steps["shares"].iloc[0]]
    expected_entries = np.array(
        [1 / chain.expected(indices == i)[i] for i in shard_indices]
    )
    effects = (
        expected_entries
        * chain.expected(chain.wins)[shard_indices]
        / max(chain.wins.sum(), 1)
    )
    return pd.DataFrame(
        {
            "channel_name": chain.channels[shard_indices],
            "wins": chain.wins[shard_indices],
            "effect": effects,
        }
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < _ZERO_THRESHOLD, 0.0).otherwise(value)
