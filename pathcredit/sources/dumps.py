"""Load CSV and JSON dumps into a store. A single invalid record fails the whole load."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, when

from pathcredit.functions.instants import epoch_day, epoch_second
from pathcredit.operators.journeys import Selection
from pathcredit.operators.report import with_cost
from pathcredit.schemas import (
    CONVERSIONS,
    COSTS,
    DOUBLE,
    LONG,
    SESSIONS,
    TEXT,
    TableSpec,
)
from pathcredit.sources.csv_files import read_csv
from pathcredit.sources.store import ConstraintError, Store
from pathcredit.workspace import materialize

COSTED_SESSIONS = replace(
    SESSIONS, name="costed_sessions", fields={**SESSIONS.fields, "cost": DOUBLE}
)

# Partitioned by ``conv_day``, one partition per valid date. Arbitrary strings are not safe folder
# names, so all unparseable dates share one partition.
DATED_CONVERSIONS = replace(
    CONVERSIONS,
    name="dated_conversions",
    fields={**CONVERSIONS.fields, "conv_epoch": LONG, "conv_day": TEXT},
    optional=("conv_epoch",),
    partition_by=("conv_day",),
    buckets=0,
)
_INVALID_DATE_PARTITION = "unreadable"

_RAW_RECORD = "_raw_record"


def read_dump(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    file_format: str = "csv",
    **options: Any,
) -> DataFrame:
    """Parse a CSV or JSON Lines dump once, and raise if any record does not match the schema."""
    schema = spec.schema.add(_RAW_RECORD, TEXT)
    options = {
        **options,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _RAW_RECORD,
    }
    if file_format == "csv":
        records = read_csv(spark, path, schema, **options)
    elif file_format == "json":
        records = spark.read.options(**options).schema(schema).json(path)
    else:
        raise ValueError(f"a dump is csv or json, not {file_format}")
    observation = Observation()
    parsed = materialize(
        records.observe(observation, count(_RAW_RECORD).alias("malformed"))
    )
    if malformed_count := observation.get["malformed"]:
        raise ConstraintError(
            f"{spec.name}: {malformed_count} records of {path} do not fit the schema"
        )
    return parsed.drop(_RAW_RECORD)


def load_sessions(
    store: Store, sessions_csv: str, costs_json: str, **csv_options: Any
) -> int:
    """Load sessions and their costs into ``costed_sessions`` and return its row count.

    Costs are staged in a scratch table first, so those with no matching session are validated too.
    """
    sessions = read_dump(store.spark, sessions_csv, SESSIONS, **csv_options)
    costs_table = Store.scratch(store.spark).table(COSTS)
    costs_table.replace(read_dump(store.spark, costs_json, COSTS, "json"))
    return store.table(COSTED_SESSIONS).replace(with_cost(sessions, costs_table.read()))


def load_conversions(store: Store, conversions_csv: str, **csv_options: Any) -> int:
    """Load conversions with epoch seconds into a date-partitioned table and return its row count."""
    conversions = read_dump(store.spark, conversions_csv, CONVERSIONS, **csv_options)
    is_valid_date = epoch_day("conv_date").isNotNull()
    dated_conversions = conversions.withColumns(
        {
            "conv_epoch": epoch_second("conv_date", "conv_time"),
            "conv_day": when(is_valid_date, col("conv_date")).otherwise(
                _INVALID_DATE_PARTITION
            ),
        }
    )
    return store.table(DATED_CONVERSIONS).replace(dated_conversions)


def read_conversions_between(
    store: Store, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Read the loaded conversions in an inclusive date range, using partition pruning."""
    day = col("conv_day")
    in_range = lit(True)
    if start_date:
        in_range &= day >= start_date
    if end_date:
        in_range &= day <= end_date
    candidates = store.read(DATED_CONVERSIONS).filter(
        in_range | (day == _INVALID_DATE_PARTITION)
    )
    return Selection(start_date, end_date).apply(candidates).drop("conv_day")
