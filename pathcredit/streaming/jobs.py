"""Registry of streaming jobs and their Parquet source feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pathcredit.schemas import (
    CALL_LOG,
    CONVERSION_FEED,
    COST_FEED,
    SCORE_FEED,
    SESSION_FEED,
    TableSpec,
)
from pathcredit.session import ROCKSDB_STATE_STORE_CONF, get_unset_configs, settings
from pathcredit.sources.inputs import TableSource
from pathcredit.sources.store import Store
from pathcredit.streaming import alerts, credit, traffic


@dataclass(frozen=True)
class StreamJob:
    """A job built from a store and one stream per feed, read from ``<landing_dir>/<feed name>``."""

    build: Callable[..., DataStreamWriter]
    feeds: tuple[TableSpec, ...]

    def start(
        self,
        landing_dir: str,
        store: Store,
        every: str | None = None,
        **source_options: str,
    ) -> StreamingQuery:
        """Start with RocksDB state and trigger interval ``every`` (``availableNow`` if unset)."""
        streams = (
            store.spark.readStream.schema(feed.schema)
            .options(**source_options)
            .parquet(f"{landing_dir}/{feed.name}")
            for feed in self.feeds
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with settings(
            store.spark, get_unset_configs(store.spark, ROCKSDB_STATE_STORE_CONF)
        ):
            return self.build(*streams, store).trigger(**trigger).start()

    def drain(self, landing_dir: str, store: Store, **source_options: str) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(landing_dir, store, **source_options).awaitTermination()

    def replay(self, archive: TableSource, store: Store, num_batches: int = 3) -> None:
        """Replay archived feeds in full, to backfill the job's tables or test a change.

        Messages are split randomly into batches, regardless of their order. The job stops after
        each batch and resumes from its checkpoint for the next.
        """
        landing_dir = store.path("_landing")
        feed_splits = [
            archive.read(feed).randomSplit([1.0] * num_batches, seed=1)
            for feed in self.feeds
        ]
        for batch in zip(*feed_splits):
            for feed, messages_df in zip(self.feeds, batch):
                messages_df.write.mode("append").parquet(f"{landing_dir}/{feed.name}")
            self.drain(landing_dir, store)


STREAM_JOBS = {
    "session-ingest": StreamJob(traffic.ingest_sessions, (SESSION_FEED,)),
    "hourly-traffic": StreamJob(traffic.count_hourly_traffic, (SESSION_FEED,)),
    "daily-spend": StreamJob(traffic.track_daily_spend, (SESSION_FEED, COST_FEED)),
    "purchase-credit": StreamJob(credit.score_purchases, (CONVERSION_FEED,)),
    "journey-credit": StreamJob(credit.track_journeys, (SESSION_FEED, CONVERSION_FEED)),
    "live-report": StreamJob(credit.track_channel_report, (SCORE_FEED,)),
    "scoring-alerts": StreamJob(alerts.watch_scoring_calls, (CALL_LOG,)),
}
