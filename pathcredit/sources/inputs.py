"""Typed access to a set of tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from pathcredit.operators.journeys import ALL_CONVERSIONS, Journeys, Selection
from pathcredit.operators.report import daily_cost, build_session_ledger
from pathcredit.schemas import CONVERSIONS, COSTS, CREDIT, SESSIONS, TableSpec
from pathcredit.sources.files import Folder


class TableSource(ABC):
    """Base class for table sources, with convenience readers for the common tables."""

    spark: SparkSession

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current contents with its declared schema."""

    def conversions(self) -> DataFrame:
        return self.read(CONVERSIONS)

    def sessions(self) -> DataFrame:
        return self.read(SESSIONS)

    def costs(self) -> DataFrame:
        return self.read(COSTS)

    def credit(self) -> DataFrame:
        return self.read(CREDIT)

    def journeys(self, selection: Selection = ALL_CONVERSIONS) -> Journeys:
        """Build journeys for the selected conversions, skipping sessions after the end date."""
        sessions = self.sessions()
        if selection.end_date:
            sessions = sessions.filter(sessions.event_date <= selection.end_date)
        return Journeys.of(selection.apply(self.conversions()), sessions)

    def daily_cost(self) -> DataFrame:
        return daily_cost(self.sessions(), self.costs())

    def ledger(self) -> DataFrame:
        """Return every session with its cost and stored attribution credit."""
        return build_session_ledger(
            self.sessions(), self.costs(), self.credit(), self.conversions()
        )


class Inputs(TableSource):
    """A read-only folder with a Parquet file or directory ``<table>.parquet`` for each table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def has(self, spec: TableSpec) -> bool:
        return Folder(self.spark, self.folder).has(f"{spec.name}.parquet")

    def read(self, spec: TableSpec) -> DataFrame:
        return read_parquet(self.spark, self.path(spec), spec)


def read_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet table's declared columns, ignoring any extra data or partition columns."""
    return spark.read.schema(spec.schema).parquet(path).selectExpr(*spec.columns)
