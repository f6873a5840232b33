"""Scheduled job that merges the feeds, updates the credit and publishes the report.

Merging marks affected conversions as stale, scoring processes them, and storing the credit clears
their stale status. Each task can therefore run independently and be retried after an interruption.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pathcredit.plans.incremental import Changes, Feed, find_affected_conversions
from pathcredit.plans.merges import quarantine_invalid_messages
from pathcredit.plans.run import AttributionRun, RunSummary
from pathcredit.plans.scorers import Scorer, builtin_scorer
from pathcredit.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    LONG,
    SESSION_FEED,
    SESSIONS,
    TEXT,
    TableSpec,
)
from pathcredit.sources.inputs import TableSource
from pathcredit.sources.store import Store

STALE_CONVERSIONS = TableSpec(
    "stale_conversions", {"conv_id": TEXT, "merge_no": LONG}, key=("conv_id",)
)

_TABLE_FEEDS = (
    (SESSIONS, SESSION_FEED),
    (CONVERSIONS, CONVERSION_FEED),
    (COSTS, COST_FEED),
)


def read_feeds(source: TableSource) -> dict[str, DataFrame]:
    """Read the session, conversion and cost feeds, keyed by target table name."""
    return {
        table_spec.name: source.read(feed_spec)
        for table_spec, feed_spec in _TABLE_FEEDS
    }


def merge_feeds(store: Store, messages: Mapping[str, DataFrame]) -> dict[str, int]:
    """Apply new messages, quarantine invalid ones and return the changed key count per table.

    The first merge into a store marks all its conversions as stale.
    """
    feeds = {spec.name: Feed(store, spec) for spec, _ in _TABLE_FEEDS}
    batches = {name: feed.stage(messages[name]) for name, feed in feeds.items()}
    changes = Changes(
        *(
            store.table(spec).rows_of(batches[spec.name])
            for spec in (SESSIONS, CONVERSIONS)
        )
    )
    stale_table = store.table(STALE_CONVERSIONS)
    if stale_table.exists():
        affected_df = find_affected_conversions(store, changes)
    else:
        affected_df = (
            store.conversions()
            .unionByName(changes.conversions)
            .select("conv_id")
            .distinct()
        )
    merge_no = stale_table.version() + 1
    stale_table.upsert(
        affected_df.withColumn("merge_no", lit(merge_no)), marks={"merge_no": merge_no}
    )
    for name, feed in feeds.items():
        quarantine_invalid_messages(store, messages[name], feed.table.spec)
        feed.commit(batches[name])
    return {name: batch.rows for name, batch in batches.items()}


def score_stale_conversions(
    run: AttributionRun, scorer: Scorer = builtin_scorer
) -> None:
    """Snapshot and score stale conversions in the run's records, without updating stored credit."""
    stale_snapshot = run.records.table(STALE_CONVERSIONS)
    if not stale_snapshot.exists():
        stale_snapshot.replace(run.store.read(STALE_CONVERSIONS))
    run.score(scorer=scorer, only=stale_snapshot.read())


def persist(run: AttributionRun) -> None:
    """Store a run's credit and delete obsolete credit rows of the stale conversions it scored.

    A conversion remains stale if it was left unscored or a later merge affected it.
    """
    stale_snapshot = run.records.table(STALE_CONVERSIONS)
    if not stale_snapshot.exists():
        return run.store_credit()
    scored_df = stale_snapshot.read().join(run.unscored(), "conv_id", "left_anti")
    run.store_credit(replacing=scored_df)
    stale_table = run.store.table(STALE_CONVERSIONS)
    stale_table.upsert(scored_df.limit(0), deletes=stale_table.read(within=scored_df))


def refresh(
    store: Store,
    messages: Mapping[str, DataFrame],
    output_dir: str,
    scorer: Scorer = builtin_scorer,
    run_id: int | None = None,
) -> RunSummary:
    """Run one full refresh cycle and export the report to ``output_dir``."""
    merge_feeds(store, messages)
    run = AttributionRun(store, run_id)
    score_stale_conversions(run, scorer)
    persist(run)
    return run.report(output_dir)
