"""Queries that replay archived input feeds through each streaming job and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathcredit.schemas import CREDIT, INPUT_TABLES, SESSIONS, TableSpec
from pathcredit.sources.inputs import Inputs
from pathcredit.sources.store import Store
from pathcredit.streaming import alerts, credit, traffic
from pathcredit.streaming.jobs import STREAM_JOBS


def stream_session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated session messages, routed as accepted, invalid, late or future-dated."""
    store = _replay_job("session-ingest", spark, data_dir)
    return traffic.routed_sessions(store).select("message_id", "session_id", "route")


def stream_channel_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and impressions per channel and hour, allowing three days of lateness."""
    return _replay_job("hourly-traffic", spark, data_dir).read(traffic.HOURLY_TRAFFIC)


def stream_channel_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per channel and day from separate session and cost streams."""
    return traffic.daily_spend(_replay_job("daily-spend", spark, data_dir))


def stream_conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attribution credit for streamed conversions, scored against the stored sessions."""
    return _replay_job("purchase-credit", spark, data_dir, SESSIONS).read(
        credit.PURCHASE_CREDIT
    )


def stream_journey_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attribution credit for streamed conversions and sessions, updated for late data."""
    return _replay_job("journey-credit", spark, data_dir).read(credit.JOURNEY_CREDIT)


def stream_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel report with ratios, updated as scores stream into the credit table."""
    return credit.live_report(
        _replay_job("live-report", spark, data_dir, *INPUT_TABLES, CREDIT)
    )


def stream_scoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the call log into six-hour windows and flag those with a high failure rate."""
    return _replay_job("scoring-alerts", spark, data_dir).read(alerts.SCORING_ALERTS)


def _replay_job(
    job_name: str, spark: SparkSession, data_dir: str, *seed_tables: TableSpec
) -> Store:
    store = Store.sandbox(spark, data_dir, *seed_tables)
    STREAM_JOBS[job_name].replay(Inputs(spark, data_dir), store)
    return store
