"""Customer journeys: for each conversion, all strictly earlier sessions of the same user.

Timestamps are compared in whole seconds, and rows with invalid timestamps are excluded. There is
no lookback limit and no reset at an earlier conversion, so one session can be in many journeys.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from pathcredit.functions.aggregates import alias_columns
from pathcredit.functions.instants import (
    epoch_second,
    is_valid_date_time,
    epoch_second_unchecked,
)
from pathcredit.operators.ordered import MergeableAggregate, OrderedGroups, get_top_rows
from pathcredit.operators.skew import HotKeys, find_hot_keys, join_hot_keys, lookup_join
from pathcredit.session import get_shuffle_partitions

# Sort order of a user's sessions. Ties within a second are broken by fractional seconds, then id.
SESSION_ORDER = ("session_ts", "event_time", "session_id")

# Sort order of events in a timeline.
EVENT_ORDER = ("event_ts", "event_time", "event_id")

# The key includes user_id so that per-journey operations reuse the journey join's partitioning.
JOURNEY_KEY = ("user_id", "conv_id")

# Approximate limit, because a task holds the summaries of all its journeys in memory.
JOURNEYS_PER_TASK = 50_000


def touchpoint_struct(*columns: str) -> Column:
    """Build a session struct that sorts by ``SESSION_ORDER`` and includes ``columns``."""
    return struct(*SESSION_ORDER, *columns)


def with_session_ts(sessions: DataFrame) -> DataFrame:
    """Add ``session_ts`` in epoch seconds, dropping sessions with an invalid timestamp."""
    return _with_epoch_seconds(sessions, "event_date", "event_time", "session_ts")


def with_conversion_ts(conversions: DataFrame) -> DataFrame:
    """Add ``conv_ts`` in epoch seconds, dropping conversions with an invalid timestamp."""
    return _with_epoch_seconds(conversions, "conv_date", "conv_time", "conv_ts")


def _with_epoch_seconds(rows: DataFrame, date: str, time: str, name: str) -> DataFrame:
    return rows.filter(is_valid_date_time(date, time)).withColumn(
        name, epoch_second_unchecked(date, time)
    )


@dataclass(frozen=True)
class Selection:
    """Filters that select the conversions a job processes.

    The date bounds are inclusive and compared as strings; empty bounds are ignored.
    ``max_conversions`` then keeps the earliest rows, with invalid timestamps first and ties broken
    by id; zero or less means no limit. Conversions without sessions count toward the limit.
    """

    start_date: str | None = None
    end_date: str | None = None
    max_conversions: int | None = None

    def apply(self, conversions: DataFrame) -> DataFrame:
        if self.start_date:
            conversions = conversions.filter(col("conv_date") >= self.start_date)
        if self.end_date:
            conversions = conversions.filter(col("conv_date") <= self.end_date)
        if self.max_conversions is None or self.max_conversions <= 0:
            return conversions
        timestamped = conversions.withColumn(
            "conv_ts", epoch_second("conv_date", "conv_time")
        )
        return get_top_rows(
            timestamped, ["conv_ts", "conv_id"], self.max_conversions
        ).drop("conv_ts")


ALL_CONVERSIONS = Selection()


@dataclass(frozen=True)
class Journeys:
    """Timestamped conversions and sessions, plus the hot users with too many rows for one task.

    Use ``pairs`` for results that need one row per conversion-session pair. Otherwise use
    ``summarize`` or ``timeline``, which run in linear time even for a user with very many
    sessions and conversions.
    """

    conversions: DataFrame
    sessions: DataFrame
    hot_users: HotKeys

    @classmethod
    def of(cls, conversions: DataFrame, sessions: DataFrame) -> Journeys:
        """Build journeys from the raw tables. Runs one small job to find the hot users."""
        hot_users = find_hot_keys(sessions, ["user_id"], partners=conversions)
        return cls(
            with_conversion_ts(conversions), with_session_ts(sessions), hot_users
        )

    def for_conversions(self, conversions: DataFrame) -> Journeys:
        """Return a copy using rows derived from the current conversions, at most a few per row."""
        return replace(self, conversions=conversions)

    def over_sessions(self, sessions: DataFrame) -> Journeys:
        """Return a copy using the same timestamped sessions enriched with extra columns."""
        return replace(self, sessions=sessions)

    def started(self) -> DataFrame:
        """Return the conversions whose journey has at least one session."""
        first_seen = self.sessions.groupBy("user_id").agg(
            F.min("session_ts").alias("session_ts")
        )
        candidates = lookup_join(
            self.conversions, first_seen, self.hot_users.among_partners()
        )
        return _filter_before_conversion(candidates).drop("session_ts")

    def first(self, limit: int | None) -> Journeys:
        """Keep the ``limit`` non-empty journeys with the lowest ids; zero or less keeps all."""
        if limit is None or limit <= 0:
            return self
        return self.for_conversions(get_top_rows(self.started(), ["conv_id"], limit))

    def pairs(
        self, *agg_stages: Mapping[str, Column], numbered: bool = False
    ) -> DataFrame:
        """Return one row per conversion and journey session, with the columns of both.

        Each mapping in ``agg_stages`` defines journey-level aggregates to add as columns, and may
        reference those of earlier stages. ``numbered`` adds a 1-based ``position``.
        """
        pairs = self._ordinary_pairs()
        journey_window = Window.partitionBy(*JOURNEY_KEY)
        if numbered:
            position = row_number().over(journey_window.orderBy(*SESSION_ORDER))
            pairs = pairs.withColumn("position", position.cast("long"))
        for stage in agg_stages:
            pairs = pairs.withColumns(
                {name: agg.over(journey_window) for name, agg in stage.items()}
            )
        return (
            pairs.unionByName(self._heavy_pairs(agg_stages, numbered))
            if self.hot_users
            else pairs
        )

    def summarize(
        self, by: Sequence[str] = (), **aggs: MergeableAggregate
    ) -> DataFrame:
        """Aggregate the sessions of each non-empty journey, grouped by the columns in ``by``.

        ``aggs`` may reference session columns only. The result keeps all conversion columns. Runs
        one small job to count the conversions.
        """
        summary = self._summarize_pairs(self._spread()._ordinary_pairs(), by, aggs)
        return (
            summary.unionByName(self._heavy_summary(by, aggs))
            if self.hot_users
            else summary
        )

    def among(self, candidates: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Keep the ``candidates`` whose ``conv_id`` and ``session_id`` form a journey pair.

        Adds conversion columns, session columns and journey-level aggregates. No other pairs are
        generated.
        """
        summaries = self.summarize(**aggs).withColumnRenamed("user_id", "buyer")
        joined = lookup_join(
            candidates, summaries, find_hot_keys(candidates, ["conv_id"])
        )
        joined = lookup_join(
            joined, self.sessions, find_hot_keys(candidates, ["session_id"])
        )
        return _filter_before_conversion(joined.filter("buyer = user_id")).drop("buyer")

    def timeline(
        self,
        session_columns: Sequence[str] = (),
        conversion_columns: Sequence[str] = (),
    ) -> OrderedGroups:
        """Combine each user's sessions and conversions into one ordered sequence of events.

        ``event_id`` is the id of the session or conversion. A conversion has a null ``event_time``,
        so it sorts before sessions in the same second, which are not part of its journey.
        """
        events = _union_events(
            self.sessions, self.conversions, session_columns, conversion_columns
        )
        return OrderedGroups.of(events, self.hot_users, EVENT_ORDER)

    def contacts(self) -> DataFrame:
        """Return each user's sessions before their first conversion, or all if they have none.

        ``bought`` indicates whether the user converted.
        """
        first_conversion = self.conversions.groupBy("user_id").agg(
            F.min("conv_ts").alias("conv_ts")
        )
        sessions = lookup_join(self.sessions, first_conversion, self.hot_users, "left")
        prior_sessions = sessions.filter("conv_ts IS NULL OR session_ts < conv_ts")
        return prior_sessions.withColumn("bought", col("conv_ts").isNotNull()).drop(
            "conv_ts"
        )

    def _spread(self) -> Journeys:
        """Repartition the non-hot users based on their total number of journeys.

        Spark sizes tasks by input bytes, but summaries can need many times that much memory.
        """
        conversions, sessions = map(
            self.hot_users.ordinary, (self.conversions, self.sessions)
        )
        num_partitions = math.ceil(conversions.count() / JOURNEYS_PER_TASK)
        if num_partitions <= 1:
            return self
        num_partitions = max(
            num_partitions, get_shuffle_partitions(sessions.sparkSession)
        )
        return replace(
            self,
            conversions=conversions.repartition(num_partitions, "user_id").hint(
                "merge"
            ),
            sessions=sessions.repartition(num_partitions, "user_id"),
        )

    def _ordinary_pairs(self) -> DataFrame:
        """Build the pairs for non-hot users, who each have a bounded number of them."""
        exclude_hot = self.hot_users.ordinary
        return _filter_before_conversion(
            exclude_hot(self.conversions).join(exclude_hot(self.sessions), "user_id")
        )

    def _heavy_summary(
        self, by: Sequence[str], aggs: Mapping[str, MergeableAggregate]
    ) -> DataFrame:
        """Compute ``summarize`` for the hot users.

        With more than a few conversions per user, the number of pairs would grow quadratically.
        In that case, evaluate running aggregates over the user's history at each conversion.
        """
        hot_users = self.hot_users
        if hot_users.have_few_partners():
            return self._summarize_pairs(
                self._heavy_pairs((), numbered=False), by, aggs
            )
        keys = ["user_id", *by]
        sessions = hot_users.heavy(self.sessions).withColumns(
            {name: agg.value for name, agg in aggs.items()}
        )
        first_seen = sessions.groupBy(keys).agg(F.min("session_ts").alias("session_ts"))
        candidates = join_hot_keys(
            first_seen, self.conversions, hot_users.aggregated(), "user_id", "conv_id"
        )
        conversion_columns = [
            name for name in self.conversions.columns if name != "user_id"
        ]
        events = _union_events(
            sessions,
            _filter_before_conversion(candidates),
            [*by, *aggs],
            [*by, *conversion_columns],
        )
        return (
            OrderedGroups.in_slices(events, keys, EVENT_ORDER, hot_users.pieces())
            .before(
                **{name: replace(agg, value=col(name)) for name, agg in aggs.items()}
            )
            .rows()
            .filter("NOT is_session")
            .select(*keys, *conversion_columns, *aggs)
        )

    def _summarize_pairs(
        self,
        pairs: DataFrame,
        by: Sequence[str],
        aggs: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        agg_exprs = {name: agg.aggregate() for name, agg in aggs.items()}
        return pairs.groupBy(*self.conversions.columns, *by).agg(
            *alias_columns(agg_exprs)
        )

    def _heavy_pairs(
        self, agg_stages: Sequence[Mapping[str, Column]], numbered: bool
    ) -> DataFrame:
        """Build the pairs for the hot users.

        Aggregates are added to the conversions and positions to the sessions before the join, so
        the pairs, which can far outnumber both, are never shuffled. All of a user's journeys start
        with the same session, so a session has the same position in each of them.
        """
        hot_users = self.hot_users
        conversions, sessions = hot_users.heavy(self.conversions), hot_users.heavy(
            self.sessions
        )
        if numbered:
            ordered = OrderedGroups.in_slices(
                sessions, hot_users.columns, SESSION_ORDER, hot_users.pieces()
            )
            sessions = ordered.numbered("position").rows()

        def join_sessions(df: DataFrame) -> DataFrame:
            return _filter_before_conversion(
                join_hot_keys(sessions, df, hot_users, "session_id", "conv_id")
            )

        for stage in agg_stages:
            conversions = (
                join_sessions(conversions)
                .groupBy(conversions.columns)
                .agg(*alias_columns(stage))
            )
        return join_sessions(conversions)


def _union_events(
    sessions: DataFrame,
    conversions: DataFrame,
    session_columns: Sequence[str],
    conversion_columns: Sequence[str],
) -> DataFrame:
    session_events = sessions.selectExpr(
        "user_id",
        "session_ts AS event_ts",
        "event_time",
        "session_id AS event_id",
        "true AS is_session",
        *session_columns,
    )
    conversion_events = conversions.selectExpr(
        "user_id",
        "conv_ts AS event_ts",
        "conv_id AS event_id",
        "false AS is_session",
        *conversion_columns,
    )
    return session_events.unionByName(conversion_events, allowMissingColumns=True)


def _filter_before_conversion(candidates: DataFrame) -> DataFrame:
    return candidates.filter("session_ts < conv_ts")
