"""Incrementally rescore the conversions affected by new, late-arriving or corrected rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pathcredit.operators.feeds import (
    get_latest_per_key,
    upsert_rows,
    filter_valid_messages,
)
from pathcredit.operators.journeys import Journeys, with_conversion_ts, with_session_ts
from pathcredit.operators.models import engagement_credit
from pathcredit.schemas import CONVERSIONS, CREDIT, LONG, SESSIONS, TableSpec
from pathcredit.session import run_concurrently
from pathcredit.sources.store import StagedBatch, Store
from pathcredit.workspace import staged

_SCORED = "feeds:scored"
_MERGED = "feed:merged"


class Changes(NamedTuple):
    """Sessions and conversions to be upserted, with at most one row per key."""

    sessions: DataFrame
    conversions: DataFrame


class Feed:
    """A table updated from a message feed, with a ``message_id`` high-water mark per key.

    Only messages above their key's high-water mark are applied, so they may arrive out of order.
    """

    def __init__(self, store: Store, spec: TableSpec):
        self.table = store.table(spec)
        fields = {**spec.fields, "message_id": LONG}
        self._reached = store.table(
            replace(spec, name=f"{spec.name}_messages", fields=fields)
        )

    def merges(self) -> int:
        """Return a version number that increases with every batch marked as processed."""
        return self._reached.version()

    def stage(self, messages: DataFrame) -> StagedBatch:
        """Stage the latest valid message per key, if it is new, without applying it."""
        spec = self._reached.spec
        key_cols = list(self.table.spec.key)
        latest_df = get_latest_per_key(filter_valid_messages(messages, spec), spec)
        if self._reached.exists():
            processed_df = self._reached.read().select(
                *key_cols, col("message_id").alias("reached")
            )
            latest_df = latest_df.join(processed_df, key_cols, "left").filter(
                "(message_id <= reached) IS NOT TRUE"
            )
        return self._reached.stage(latest_df)

    def commit(self, batch: StagedBatch) -> None:
        """Apply the staged messages, then mark them as processed. This is idempotent."""
        for table in (self.table, self._reached):
            if batch.rows and table.marks().get(_MERGED) != batch.folder:
                table.commit(batch, {_MERGED: batch.folder})


def find_affected_conversions(store: Store, changes: Changes) -> DataFrame:
    """Return the post-upsert rows of conversions whose credit may be affected by ``changes``.

    Includes changed conversions and those whose journey contains the old or new version of a
    changed session. Only each user's earliest such session matters, so no journeys are built.
    """
    changed_ids = changes.sessions.select("session_id")
    old_sessions = (
        store.table(SESSIONS)
        .candidates(changed_ids)
        .join(changed_ids, "session_id", "left_semi")
    )
    session_versions = with_session_ts(changes.sessions.unionByName(old_sessions))
    earliest_df = session_versions.groupBy("user_id").agg(
        F.min("session_ts").alias("session_ts")
    )
    affected_df = with_conversion_ts(store.conversions()).join(earliest_df, "user_id")
    affected_df = affected_df.filter("session_ts < conv_ts").select(CONVERSIONS.columns)
    return upsert_rows(affected_df, changes.conversions, CONVERSIONS)


def get_buyer_sessions(
    store: Store, conversions: DataFrame, changed_sessions: DataFrame | None
) -> DataFrame:
    """Return the sessions of the users in ``conversions``, with any ``changed_sessions`` upserted.

    Other users' sessions are filtered out at the scan, before any shuffle.
    """
    stored_df = store.table(SESSIONS).read(within=conversions.select("user_id"))
    return (
        stored_df
        if changed_sessions is None
        else upsert_rows(stored_df, changed_sessions, SESSIONS)
    )


@contextmanager
def rescored(
    store: Store, conversions: DataFrame, changed_sessions: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield built-in model credit for staged ``conversions``, scanning the sessions only once."""
    with staged(
        get_buyer_sessions(store, conversions, changed_sessions), store.spark
    ) as sessions:
        yield engagement_credit(Journeys.of(conversions, sessions))


def run_incremental(
    store: Store, session_messages: DataFrame, conversion_messages: DataFrame
) -> DataFrame:
    """Apply unprocessed messages, rescore the affected conversions and return their new credit.

    The credit is committed before the feeds and records the staged batches it was computed from.
    If the job is interrupted between commits, the next call completes the feed commits.
    """
    credit_table = store.table(CREDIT)
    feeds = (Feed(store, SESSIONS), Feed(store, CONVERSIONS))
    for feed, (version, batch) in zip(feeds, credit_table.marks().get(_SCORED, ())):
        if feed.merges() == version:
            feed.commit(StagedBatch(*batch))

    batches = run_concurrently(
        store.spark, Feed.stage, feeds, (session_messages, conversion_messages)
    )
    if not any(batch.rows for batch in batches):
        return credit_table.read().limit(0)
    changes = Changes(
        *(feed.table.rows_of(batch) for feed, batch in zip(feeds, batches))
    )
    with (
        staged(find_affected_conversions(store, changes), store.spark) as affected_df,
        rescored(store, affected_df, changes.sessions) as scores,
    ):
        credit_batch = credit_table.stage(
            scores, deletes=credit_table.read(affected_df.select("conv_id"))
        )
    pending_commits = [(feed.merges(), batch) for feed, batch in zip(feeds, batches)]
    credit_table.commit(credit_batch, {_SCORED: pending_commits})
    for feed, batch in zip(feeds, batches):
        feed.commit(batch)
    return credit_table.rows_of(credit_batch)
