"""Schemas of the tables, feeds and logs that the jobs read and write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
TEXT_LIST = ArrayType(TEXT)


@dataclass(frozen=True)
class TableSpec:
    """Name, columns and constraints of a table.

    Every column is non-nullable unless it is listed in ``optional``. Parquet enforces neither
    not-null nor key constraints, so the store validates both on every write. A stored table is
    either partitioned by the ``partition_by`` columns or hashed by key into ``buckets``.
    """

    name: str
    fields: dict[str, DataType]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    buckets: int = 0

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.fields.items()]
        )

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST({name} AS {dtype.simpleString()}) AS {name}"
            for name, dtype in self.fields.items()
        ]

    @property
    def required(self) -> list[str]:
        return [name for name in self.fields if name not in self.optional]

    @property
    def values(self) -> list[str]:
        """Names of the non-key columns."""
        return [name for name in self.fields if name not in self.key]


FLAGS = ("holder_engagement", "closer_engagement", "impression_interaction")

_BUCKETS = 64

CONVERSIONS = TableSpec(
    "conversions",
    {
        "conv_id": TEXT,
        "user_id": TEXT,
        "conv_date": TEXT,
        "conv_time": TEXT,
        "revenue": DOUBLE,
    },
    key=("conv_id",),
    buckets=_BUCKETS,
)
SESSIONS = TableSpec(
    "session_sources",
    {
        "session_id": TEXT,
        "user_id": TEXT,
        "event_date": TEXT,
        "event_time": TEXT,
        "channel_name": TEXT,
        **dict.fromkeys(FLAGS, INT),
    },
    key=("session_id",),
    buckets=_BUCKETS,
)
COSTS = TableSpec(
    "session_costs",
    {"session_id": TEXT, "cost": DOUBLE},
    key=("session_id",),
    optional=("cost",),
    buckets=_BUCKETS,
)
CREDIT = TableSpec(
    "attribution_customer_journey",
    {"conv_id": TEXT, "session_id": TEXT, "ihc": DOUBLE},
    key=("conv_id", "session_id"),
    buckets=_BUCKETS,
)
REPORT = TableSpec(
    "channel_reporting",
    {
        "channel_name": TEXT,
        "date": TEXT,
        "cost": DOUBLE,
        "ihc": DOUBLE,
        "ihc_revenue": DOUBLE,
    },
    key=("channel_name", "date"),
)
INPUT_TABLES = (CONVERSIONS, SESSIONS, COSTS)
CORE_TABLES = (*INPUT_TABLES, CREDIT, REPORT)

# One row per journey and session, with the field names and order that the scoring service expects.
TOUCHPOINTS = TableSpec(
    "touchpoints",
    {
        "conversion_id": TEXT,
        "session_id": TEXT,
        "timestamp": TEXT,
        "channel_label": TEXT,
        "holder_engagement": INT,
        "closer_engagement": INT,
        "conversion": INT,
        "impression_interaction": INT,
    },
    key=("conversion_id", "session_id"),
)
UPLOADS = TableSpec(
    "touchpoint_uploads", TOUCHPOINTS.fields, optional=tuple(TOUCHPOINTS.fields)
)
CALL_LOG = TableSpec(
    "scoring_responses",
    {
        "response_id": LONG,
        "run_id": LONG,
        "batch_no": INT,
        "sent_at": TIMESTAMP,
        "latency_ms": INT,
        "conversion_ids": TEXT_LIST,
        "http_status": INT,
        "transport_error": TEXT,
        "body": TEXT,
    },
    optional=("latency_ms", "http_status", "transport_error", "body"),
)
ERASURE_REQUESTS = TableSpec(
    "erasure_requests",
    {"request_id": LONG, "user_id": TEXT, "requested_at": TIMESTAMP},
    optional=("user_id",),
)


def feed_table_spec(name: str, payload: dict[str, DataType]) -> TableSpec:
    """Build a raw feed's spec with nullable payload columns. Later messages have higher ids."""
    envelope = {"message_id": LONG, "received_at": TIMESTAMP}
    return TableSpec(name, {**envelope, **payload}, optional=tuple(payload))


SESSION_FEED = feed_table_spec("session_feed", SESSIONS.fields)
CONVERSION_FEED = feed_table_spec("conversion_feed", CONVERSIONS.fields)
COST_FEED = feed_table_spec("cost_feed", COSTS.fields)
SCORE_FEED = feed_table_spec(
    "score_feed",
    {"conv_id": TEXT, "conversion_id": TEXT, "session_id": TEXT, "ihc": DOUBLE},
)
