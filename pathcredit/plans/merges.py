"""Idempotent merges of incoming rows and scores into stored tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from pathcredit.operators.credit import diff_credit, normalize_scores, sum_violations
from pathcredit.operators.feeds import (
    get_latest_valid_rows,
    find_invalid_messages,
    get_latest_per_key,
)
from pathcredit.operators.report import AMOUNT_COLUMNS, channel_report
from pathcredit.plans.reporting import rebuild_report
from pathcredit.schemas import (
    CONVERSIONS,
    COSTS,
    CREDIT,
    DOUBLE,
    LONG,
    REPORT,
    TEXT,
    TableSpec,
    feed_table_spec,
)
from pathcredit.scoring.replies import (
    DELIVERY_ORDER,
    select_best_replies,
    read_replies,
    find_rejected_runs,
    unpack_scores,
)
from pathcredit.sources.store import Store
from pathcredit.workspace import materialize, staged

REJECTED_RUNS = TableSpec(
    "rejected_scoring_runs",
    {"run_id": LONG, "unanswered_batches": LONG, "garbled_batches": LONG},
    key=("run_id",),
)
REPLAY_VIOLATIONS = TableSpec(
    "replayed_sum_violations",
    {"run_id": LONG, "conv_id": TEXT, "total_ihc": DOUBLE},
    key=("run_id", "conv_id"),
)


def quarantine_table_spec(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for ``spec``, holding invalid messages and their reasons."""
    quarantine_spec = feed_table_spec(
        f"{spec.name}_quarantine", {**spec.fields, "reason": TEXT}
    )
    return replace(quarantine_spec, key=("message_id",))


def quarantine_invalid_messages(
    store: Store, messages: DataFrame, spec: TableSpec
) -> int:
    """Quarantine messages that are invalid for ``spec`` and return the number newly added."""
    quarantine_table = store.table(quarantine_table_spec(spec))
    invalid_df = find_invalid_messages(messages, spec)
    return quarantine_table.upsert(
        invalid_df.join(quarantine_table.read(), "message_id", "left_anti")
    )


def merge_feed(store: Store, messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert the latest valid message per key into the table and quarantine invalid messages.

    Returns each upserted key with its ``action``: inserted, updated or unchanged.
    """
    key_cols = list(spec.key)
    target_table = store.table(spec)
    existing_df = target_table.read().select(
        *key_cols, struct(*spec.values).alias("before")
    )
    incoming_df = get_latest_valid_rows(messages, spec)
    quarantine_invalid_messages(store, messages, spec)
    target_table.upsert(incoming_df)
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == struct(*spec.values), "unchanged")
        .otherwise("updated")
    )
    return incoming_df.join(existing_df, key_cols, "left").select(
        *key_cols, action.alias("action")
    )


def restate_report(
    store: Store, cost_messages: DataFrame, conversion_messages: DataFrame
) -> DataFrame:
    """Merge corrected costs and revenue and rebuild the report.

    Returns the new report with the pre-merge amounts in columns prefixed with ``old_``.
    """
    old_report = channel_report(store.ledger()).withColumnsRenamed(
        {c: f"old_{c}" for c in AMOUNT_COLUMNS}
    )
    merge_feed(store, cost_messages, COSTS)
    merge_feed(store, conversion_messages, CONVERSIONS)
    rebuild_report(store)
    return store.read(REPORT).join(old_report, list(REPORT.key))


def upsert_scores(store: Store, score_messages: DataFrame) -> int:
    """Upsert the latest score per key and return the valid row count before deduplication."""
    scores = normalize_scores(score_messages)
    store.table(CREDIT).upsert(get_latest_per_key(scores, CREDIT))
    return scores.count()


def replace_scored_conversions(store: Store, score_messages: DataFrame) -> DataFrame:
    """Replace all credit rows of the conversions that received scores. Returns the change log."""
    credit_table = store.table(CREDIT)
    scores = normalize_scores(score_messages)
    with staged(scores.select("conv_id").distinct(), store.spark) as rescored_ids:
        changes = materialize(
            diff_credit(
                credit_table.read(rescored_ids), get_latest_per_key(scores, CREDIT)
            )
        )
    credit_table.upsert(
        changes.filter("action != 'delete'").withColumnRenamed("new_ihc", "ihc"),
        deletes=changes.filter("action = 'delete'"),
    )
    return changes


def replay_call_log(store: Store, call_log: DataFrame) -> int:
    """Upsert scores from logged replies, all or nothing per run. Returns the upserted row count.

    Rejected runs, and conversions whose scores do not sum to 1 within an accepted run, are
    written to separate tables.
    """
    with staged(
        select_best_replies(read_replies(call_log)), store.spark
    ) as best_replies:
        store.table(REJECTED_RUNS).replace(find_rejected_runs(best_replies))
        accepted_replies = best_replies.join(
            store.read(REJECTED_RUNS), "run_id", "left_anti"
        )
        scores = normalize_scores(unpack_scores(accepted_replies))
        store.table(REPLAY_VIOLATIONS).replace(
            sum_violations(scores, within=["run_id"])
        )
        return store.table(CREDIT).upsert(
            get_latest_per_key(scores, CREDIT, DELIVERY_ORDER)
        )
