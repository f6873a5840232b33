"""Streaming jobs that incrementally update attribution credit and the channel report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from pathcredit.functions.aggregates import sum_columns
from pathcredit.operators.credit import normalize_scores
from pathcredit.operators.feeds import (
    get_latest_valid_rows,
    get_latest_per_key,
    filter_valid_messages,
)
from pathcredit.operators.report import (
    AMOUNT_COLUMNS,
    CREDIT_AMOUNT_COLUMNS,
    daily_cost,
    with_channel,
    with_ratios,
    with_revenue,
)
from pathcredit.plans.incremental import Changes, find_affected_conversions, rescored
from pathcredit.schemas import (
    CONVERSIONS,
    CREDIT,
    DOUBLE,
    REPORT,
    SESSIONS,
    TEXT,
    TableSpec,
)
from pathcredit.sources.store import Store
from pathcredit.streaming.batches import (
    EXACT_DECIMAL,
    UNIT_COLUMN,
    MicroBatch,
    for_each_update,
    from_scaled_amounts,
    to_scaled_amounts,
    update_totals,
)
from pathcredit.workspace import staged

PURCHASE_CREDIT = replace(
    CREDIT, name="purchase_credit", fields={**CREDIT.fields, "ihc_revenue": DOUBLE}
)
JOURNEY_CREDIT = replace(
    CREDIT,
    name="journey_credit",
    fields={"conv_id": TEXT, "session_id": TEXT, "channel_name": TEXT, "ihc": DOUBLE},
)
LIVE_REPORT = TableSpec(
    "live_channel_report",
    {
        **REPORT.fields,
        **dict.fromkeys(AMOUNT_COLUMNS, EXACT_DECIMAL),
        UNIT_COLUMN: DOUBLE,
    },
    key=(*REPORT.key, UNIT_COLUMN),
)


def score_purchases(conversion_messages: DataFrame, store: Store) -> DataStreamWriter:
    """Score each new or updated conversion against the stored sessions."""
    credit_table = store.table(PURCHASE_CREDIT)

    def process_batch(batch: MicroBatch) -> None:
        with rescored(store, batch.rows) as scored_df:
            credit_table.replace_within(batch.rows.select("conv_id"), scored_df)

    conversions_df = get_latest_valid_rows(conversion_messages, CONVERSIONS)
    return for_each_update(conversions_df, store, PURCHASE_CREDIT.name, process_batch)


def track_journeys(
    session_messages: DataFrame, conversion_messages: DataFrame, store: Store
) -> DataStreamWriter:
    """Upsert streamed sessions and conversions, and update their attribution credit.

    Streaming state only tracks the latest message per ID. User history is stored in the tables,
    where it can grow to any size. A late or updated session rescores only the affected conversions.
    """

    def to_keyed_structs(messages_df: DataFrame, spec: TableSpec) -> DataFrame:
        return filter_valid_messages(messages_df, spec).select(
            "message_id", *spec.key, struct(*spec.columns).alias(spec.name)
        )

    combined_df = to_keyed_structs(session_messages, SESSIONS).unionByName(
        to_keyed_structs(conversion_messages, CONVERSIONS), allowMissingColumns=True
    )
    specs = (SESSIONS, CONVERSIONS)
    latest_df = combined_df.groupBy("session_id", "conv_id").agg(
        *(max_by(spec.name, "message_id").alias(spec.name) for spec in specs)
    )
    credit_table = store.table(JOURNEY_CREDIT)

    def process_batch(batch: MicroBatch) -> None:
        changes = Changes(
            *(
                batch.rows.filter(f"{s.key[0]} IS NOT NULL").select(f"{s.name}.*")
                for s in specs
            )
        )
        # Update credit first, because it depends on the pre-batch state of the sessions table.
        if batch.is_new_to(credit_table):
            with (
                staged(
                    find_affected_conversions(store, changes), store.spark
                ) as affected_df,
                rescored(store, affected_df, changes.sessions) as scored_df,
            ):
                credit_table.replace_within(
                    affected_df.select("conv_id"), scored_df, batch.marks
                )
        for spec, updates_df in zip(specs, changes):
            store.table(spec).upsert(updates_df)

    return for_each_update(latest_df, store, JOURNEY_CREDIT.name, process_batch)


def track_channel_report(score_messages: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert incoming scores into the credit table and apply the deltas to the report.

    The report is built in full once, when the job is first set up. From then on this job must be
    the only writer of the store's sessions, costs, conversions and credit.
    """
    credit_table = store.table(CREDIT)
    report_table = store.table(LIVE_REPORT)

    def compute_amounts(credit_df: DataFrame) -> DataFrame:
        enriched_df = with_channel(
            with_revenue(credit_df, store.conversions()), store.sessions()
        )
        return to_scaled_amounts(enriched_df.withColumn("cost", lit(0)), AMOUNT_COLUMNS)

    if not report_table.exists():
        spend_df = daily_cost(store.sessions(), store.costs())
        spend_df = to_scaled_amounts(
            spend_df.withColumns(dict.fromkeys(CREDIT_AMOUNT_COLUMNS, lit(0))),
            AMOUNT_COLUMNS,
        )
        amounts_df = spend_df.unionByName(
            compute_amounts(credit_table.read()).select(LIVE_REPORT.columns)
        )
        report_table.replace(
            amounts_df.groupBy(*LIVE_REPORT.key).agg(*sum_columns(*AMOUNT_COLUMNS))
        )

    def process_batch(batch: MicroBatch) -> None:
        # Update the report first, because it depends on the pre-batch state of the credit table.
        if batch.is_new_to(report_table):
            previous_df = credit_table.read(within=batch.rows.select(*CREDIT.key))
            combined_df = previous_df.selectExpr("*", "true AS old").union(
                batch.rows.selectExpr("*", "false")
            )
            with staged(
                compute_amounts(combined_df).select("old", *LIVE_REPORT.columns),
                store.spark,
            ) as changes_df:
                old_df, new_df = (
                    changes_df.filter(predicate).drop("old")
                    for predicate in ("old", "NOT old")
                )
                report_table.replace(
                    update_totals(report_table.read(), old_df, new_df, AMOUNT_COLUMNS),
                    batch.marks,
                )
        credit_table.upsert(batch.rows)

    scores_df = get_latest_per_key(normalize_scores(score_messages), CREDIT)
    return for_each_update(scores_df, store, LIVE_REPORT.name, process_batch)


def live_report(store: Store) -> DataFrame:
    """Read the report maintained by ``track_channel_report`` and add its ratio columns."""
    return with_ratios(from_scaled_amounts(store.read(LIVE_REPORT), AMOUNT_COLUMNS))
