"""Batch jobs, each run in a scratch store initialized from a directory of input tables.

The input directory is never modified. Each job reads back and returns what it stored or exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pathcredit.operators.journeys import Selection
from pathcredit.plans import merges
from pathcredit.plans.backfill import summarize_windows, backfill, monthly_windows
from pathcredit.plans.erasure import erase
from pathcredit.plans.incremental import run_incremental
from pathcredit.plans.refresh import read_feeds, refresh
from pathcredit.plans.repair import repair_credit, resend
from pathcredit.plans.reporting import (
    export_journeys,
    export_report,
    read_journey_export,
    read_report_export,
    rebuild_report,
)
from pathcredit.plans.run import AttributionRun, RunSummary, run_attribution
from pathcredit.plans.scorers import ServiceScorer
from pathcredit.schemas import (
    CALL_LOG,
    CONVERSION_FEED,
    COST_FEED,
    CREDIT,
    ERASURE_REQUESTS,
    INPUT_TABLES,
    REPORT,
    SCORE_FEED,
    SESSION_FEED,
    SESSIONS,
)
from pathcredit.scoring.dry_run import DRY_RUN_SERVICE
from pathcredit.scoring.monitoring import dead_letters
from pathcredit.scoring.replies import read_replies
from pathcredit.scoring.service import ScoringService
from pathcredit.sources.csv_files import with_row_number
from pathcredit.sources.inputs import Inputs
from pathcredit.sources.store import Store
from pathcredit.workspace import new_scratch_path

_EXPORTS = "exports"


def attribution_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary of an initial full run with the built-in model."""
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES)
    return _summary_row(spark, run_attribution(store, store.path(_EXPORTS)))


def attribution_run_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the built-in model in full on top of existing credit and return the exported report."""
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES, CREDIT)
    run_attribution(store, store.path(_EXPORTS))
    return read_report_export(spark, store.path(_EXPORTS))


def attribution_run_external(
    spark: SparkSession, data_dir: str, service: ScoringService = DRY_RUN_SERVICE
) -> DataFrame:
    """Return the exported report of an initial full run via ``service`` (a dry run by default)."""
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES)
    run_attribution(store, store.path(_EXPORTS), scorer=ServiceScorer(service))
    return read_report_export(spark, store.path(_EXPORTS))


def attribution_run_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2024-03-11",
    end_date: str = "2024-03-24",
) -> DataFrame:
    """Rescore the conversions in a date range and return the credit table."""
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES, CREDIT)
    run_attribution(store, store.path(_EXPORTS), Selection(start_date, end_date))
    return store.credit()


def attribution_run_capped(
    spark: SparkSession, data_dir: str, max_conversions: int = 100
) -> DataFrame:
    """Return the summary of an initial run limited by a quota to the earliest conversions."""
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES)
    selection = Selection(max_conversions=max_conversions)
    return _summary_row(spark, run_attribution(store, store.path(_EXPORTS), selection))


def attribution_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a run that was interrupted after storing its credit and return the stored report."""
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES, CREDIT)
    interrupted_run = AttributionRun(store)
    interrupted_run.score()
    interrupted_run.store_credit()

    reopened_store = Store(spark, store.root)
    run_attribution(
        reopened_store, reopened_store.path(_EXPORTS), run_id=interrupted_run.run_id
    )
    return reopened_store.read(REPORT)


def attribution_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2024-01-01",
    end_date: str = "2024-03-31",
) -> DataFrame:
    """Backfill by month, stopping and resuming after the first, and return a summary per month."""
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES)
    windows = monthly_windows(start_date, end_date)
    backfill(store, windows, max_windows=1)
    backfill(Store(spark, store.root), windows)
    return summarize_windows(store, windows)


def score_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the scoring task and return the scores it saves for the persistence task."""
    run = AttributionRun(Store.sandbox(spark, data_dir, *INPUT_TABLES))
    run.score()
    return run.scores().select(CREDIT.columns)


def rebuild_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the reporting task and return the report rebuilt from the stored credit."""
    return _create_store_with_report(spark, data_dir).read(REPORT)


def replace_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report without credit, overwrite it once credit is loaded and return the result."""
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES)
    rebuild_report(store)
    store.adopt(Inputs(spark, data_dir), [CREDIT])
    rebuild_report(store)
    return store.read(REPORT)


def scan_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report table's current folder as plain Parquet, as an external reader would."""
    return spark.read.parquet(
        *_create_store_with_report(spark, data_dir).table(REPORT).folders()
    )


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the export task and return the CSV report with rows numbered in file order."""
    store = _create_store_with_report(spark, data_dir)
    export_report(store, store.path(_EXPORTS))
    return with_row_number(read_report_export(spark, store.path(_EXPORTS)))


def export_journeys_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all journeys, unscored, as CSV for the scoring service and return the export."""
    export_dir = new_scratch_path(spark, "journeys")
    export_journeys(Inputs(spark, data_dir), export_dir)
    return read_journey_export(spark, export_dir)


def upsert_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the score feed and return the credit table."""
    store = Store.sandbox(spark, data_dir, CREDIT)
    merges.upsert_scores(store, Inputs(spark, data_dir).read(SCORE_FEED))
    return store.credit()


def replace_conversion_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge scores, delete stale credit rows of rescored conversions and return the change log."""
    store = Store.sandbox(spark, data_dir, CREDIT)
    return merges.replace_scored_conversions(
        store, Inputs(spark, data_dir).read(SCORE_FEED)
    )


def store_scoring_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged replies, all or nothing per run, and return the credit table."""
    store = Store.sandbox(spark, data_dir, CREDIT)
    merges.replay_call_log(store, Inputs(spark, data_dir).read(CALL_LOG))
    return store.credit()


def merge_session_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the session feed and return the session table with each row's merge action."""
    store = Store.sandbox(spark, data_dir, SESSIONS)
    actions = merges.merge_feed(
        store, Inputs(spark, data_dir).read(SESSION_FEED), SESSIONS
    )
    return (
        store.sessions()
        .join(actions, "session_id", "left")
        .fillna({"action": "unchanged"})
    )


def restate_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts per channel and date before and after merging corrected costs and revenue."""
    inputs = Inputs(spark, data_dir)
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES, CREDIT)
    return merges.restate_report(
        store, inputs.read(COST_FEED), inputs.read(CONVERSION_FEED)
    )


def incremental_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new credit for only the conversions affected by the session and conversion feeds."""
    inputs = Inputs(spark, data_dir)
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES, CREDIT)
    return run_incremental(
        store, inputs.read(SESSION_FEED), inputs.read(CONVERSION_FEED)
    )


def repair_stored_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore conversions with invalid or missing credit and return the credit table."""
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES, CREDIT)
    repair_credit(store)
    return store.credit()


def resend_dead_letters(
    spark: SparkSession, data_dir: str, service: ScoringService = DRY_RUN_SERVICE
) -> DataFrame:
    """Retry the conversions of all dead-letter batches and return the resulting credit."""
    dead_letters_df = dead_letters(read_replies(Inputs(spark, data_dir).read(CALL_LOG)))
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES, CREDIT)
    retry_ids = dead_letters_df.selectExpr("explode(conversion_ids) AS conv_id")
    return (
        resend(store, retry_ids, ServiceScorer(service)).scores().select(CREDIT.columns)
    )


def scheduled_report_refresh(
    spark: SparkSession, data_dir: str, second_cycle_start: str = "2024-04-08T00:00:00Z"
) -> DataFrame:
    """Run two cycles of feed merging and incremental rescoring and return the published report."""
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES)
    feeds = read_feeds(Inputs(spark, data_dir))
    in_first_cycle = col("received_at") < lit(second_cycle_start).cast("timestamp")
    for cycle_filter in (in_first_cycle, ~in_first_cycle):
        messages = {name: feed.filter(cycle_filter) for name, feed in feeds.items()}
        refresh(store, messages, store.path(_EXPORTS))
    return read_report_export(spark, store.path(_EXPORTS))


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all rows of the users who requested erasure and return the stored report."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    erase(inputs, inputs.read(ERASURE_REQUESTS), store)
    return store.read(REPORT)


def _create_store_with_report(spark: SparkSession, data_dir: str) -> Store:
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES, CREDIT)
    rebuild_report(store)
    return store


def _summary_row(spark: SparkSession, summary: RunSummary) -> DataFrame:
    counts = {
        name: value
        for name, value in vars(summary).items()
        if name.endswith(("_count", "_made"))
    }
    return spark.range(1).select(
        *(lit(value).cast("long").alias(name) for name, value in counts.items())
    )
