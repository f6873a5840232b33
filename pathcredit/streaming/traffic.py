"""Streaming jobs for session ingestion, hourly traffic and daily spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from pathcredit.functions.instants import HOUR, epoch_second
from pathcredit.operators.feeds import rejection_reason, filter_valid_messages
from pathcredit.schemas import (
    COSTS,
    DOUBLE,
    LONG,
    SESSIONS,
    TEXT,
    TableSpec,
    feed_table_spec,
)
from pathcredit.sources.inputs import read_parquet
from pathcredit.sources.store import Store
from pathcredit.streaming.batches import (
    EXACT_DECIMAL,
    UNIT_COLUMN,
    MicroBatch,
    deduplicate_stream,
    for_each_update,
    from_scaled_amounts,
    to_scaled_amounts,
    update_totals,
    upsert_updates,
    create_stream_writer,
)

# How far a session's event time may lead or lag its ingestion time.
MAX_LEAD_SECONDS = HOUR
MAX_LAG_SECONDS = 72 * HOUR

ROUTED_SESSIONS = feed_table_spec("routed_sessions", {**SESSIONS.fields, "route": TEXT})
HOURLY_TRAFFIC = TableSpec(
    "channel_hourly_traffic",
    {"channel_name": TEXT, "hour": TEXT, "sessions": LONG, "impressions": LONG},
    key=("channel_name", "hour"),
)
SESSION_SPEND = TableSpec(
    "session_spend",
    {"session_id": TEXT, "channel_name": TEXT, "date": TEXT, "cost": DOUBLE},
    key=("session_id",),
    optional=("cost",),
)
_SPEND_COLUMNS = ("sessions", "costed_sessions", "cost")
DAILY_SPEND = TableSpec(
    "channel_daily_spend",
    {
        "channel_name": TEXT,
        "date": TEXT,
        UNIT_COLUMN: DOUBLE,
        **dict.fromkeys(_SPEND_COLUMNS, EXACT_DECIMAL),
    },
    key=("channel_name", "date", UNIT_COLUMN),
)


def classify_session() -> Column:
    """Classify a session message as ``invalid``, ``future``, ``late`` or ``accepted``."""
    lead_seconds = epoch_second("event_date", "event_time") - unix_seconds(
        "received_at"
    )
    return (
        when(rejection_reason(SESSIONS).isNotNull() | lead_seconds.isNull(), "invalid")
        .when(lead_seconds > MAX_LEAD_SECONDS, "future")
        .when(lead_seconds < -MAX_LAG_SECONDS, "late")
        .otherwise("accepted")
    )


def ingest_sessions(
    messages: DataFrame, store: Store, horizon: str | None = None
) -> DataStreamWriter:
    """Deduplicate messages and append them, with all columns, to Parquet partitioned by route."""
    deduplicated_df = deduplicate_stream(
        messages, ["message_id"], "received_at", horizon
    )
    return (
        create_stream_writer(
            deduplicated_df.withColumn("route", classify_session()),
            store,
            ROUTED_SESSIONS.name,
        )
        .format("parquet")
        .partitionBy("route")
        .option("path", store.path(ROUTED_SESSIONS.name))
    )


def routed_sessions(store: Store) -> DataFrame:
    """Read the messages committed by ``ingest_sessions``."""
    return read_parquet(store.spark, store.path(ROUTED_SESSIONS.name), ROUTED_SESSIONS)


def count_hourly_traffic(
    messages: DataFrame, store: Store, horizon: str | None = None
) -> DataStreamWriter:
    """Count distinct sessions and impressions per channel and hour from accepted messages.

    Structured Streaming does not support distinct counts, so each session is first deduplicated
    to one row per group, plus a second row if any of its messages flags it as an impression.
    """
    events_df = messages.filter(classify_session() == "accepted").selectExpr(
        "received_at",
        "session_id",
        "channel_name",
        "concat(event_date, ' ', left(event_time, 2)) AS hour",
        "explode(array_distinct(array(false, impression_interaction = 1))) AS as_impression",
    )
    dedup_key = [*HOURLY_TRAFFIC.key, "session_id", "as_impression"]
    counts_df = (
        deduplicate_stream(events_df, dedup_key, "received_at", horizon)
        .groupBy(*HOURLY_TRAFFIC.key)
        .agg(
            count_if(~col("as_impression")).alias("sessions"),
            count_if("as_impression").alias("impressions"),
        )
    )
    return upsert_updates(counts_df, store, store.table(HOURLY_TRAFFIC))


def track_daily_spend(
    session_messages: DataFrame, cost_messages: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain spend per channel and day from separate session and cost streams.

    Streaming state holds one row per session with its latest channel, date and cost. When any of
    them changes, the session's old contribution is subtracted from the totals and the new one added.
    """
    session_updates_df = filter_valid_messages(session_messages, SESSIONS).selectExpr(
        "session_id", "message_id AS placed_by", "channel_name", "event_date"
    )
    cost_updates_df = filter_valid_messages(cost_messages, COSTS).selectExpr(
        "session_id", "message_id AS priced_by", "cost"
    )
    sessions_df = (
        session_updates_df.unionByName(cost_updates_df, allowMissingColumns=True)
        .groupBy("session_id")
        .agg(
            max_by("channel_name", "placed_by").alias("channel_name"),
            max_by("event_date", "placed_by").alias("date"),
            max_by("cost", "priced_by").alias("cost"),
        )
        .filter("channel_name IS NOT NULL")
    )
    session_spend_table = store.table(SESSION_SPEND)
    totals_table = store.table(DAILY_SPEND)

    def process_batch(batch: MicroBatch) -> None:
        # Update the totals first, because they depend on the pre-batch state of the sessions.
        if batch.is_new_to(totals_table):
            previous_df = session_spend_table.read(
                within=batch.rows.select("session_id")
            )
            spend_df = update_totals(
                totals_table.read(),
                _compute_spend(previous_df),
                _compute_spend(batch.rows),
                _SPEND_COLUMNS,
            )
            totals_table.replace(
                spend_df.filter("sessions > 0 OR cost != 0"), batch.marks
            )
        session_spend_table.upsert(batch.rows)

    return for_each_update(sessions_df, store, DAILY_SPEND.name, process_batch)


def daily_spend(store: Store) -> DataFrame:
    """Read the session, costed session and cost totals maintained by ``track_daily_spend``."""
    spend_df = from_scaled_amounts(store.read(DAILY_SPEND), _SPEND_COLUMNS).filter(
        "sessions > 0"
    )
    return spend_df.withColumns(
        {name: col(name).cast("long") for name in _SPEND_COLUMNS[:2]}
    )


def _compute_spend(sessions_df: DataFrame) -> DataFrame:
    amounts = {
        "sessions": lit(1),
        "costed_sessions": col("cost").isNotNull().cast("int"),
        "cost": coalesce("cost", lit(0.0)),
    }
    return to_scaled_amounts(sessions_df.withColumns(amounts), _SPEND_COLUMNS).select(
        DAILY_SPEND.columns
    )
