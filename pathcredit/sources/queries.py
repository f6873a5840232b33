"""Table scan queries and the setup task for a folder of input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pathcredit.schemas import CORE_TABLES, INPUT_TABLES, TableSpec
from pathcredit.sources.inputs import Inputs
from pathcredit.sources.store import Store


def scan_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversions (purchases) with their declared schema."""
    return Inputs(spark, data_dir).conversions()


def scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sessions (visits and ad impressions) with their declared schema."""
    return Inputs(spark, data_dir).sessions()


def scan_session_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read per-session marketing costs with their declared schema."""
    return Inputs(spark, data_dir).costs()


def scan_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the attribution credit stored by previous runs with its declared schema."""
    return Inputs(spark, data_dir).credit()


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup on a store that contains only the inputs, and describe its five tables.

    Setup precedes every pipeline run and must be idempotent, so it is called twice here.
    """
    store = Store.sandbox(spark, data_dir, *INPUT_TABLES)
    created_tables = store.ensure_tables()
    store.ensure_tables()

    def describe_table(spec: TableSpec) -> DataFrame:
        df = spark.read.parquet(*store.table(spec).folders())
        return df.select(
            lit(spec.name).alias("table_name"),
            lit(df.columns).alias("column_names"),
            count("*").alias("n_rows"),
            lit(spec.name in created_tables).alias("created"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, CORE_TABLES))
