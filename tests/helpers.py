"""Test helpers for creating small DataFrames, collecting task counts and injecting failures."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pathcredit.schemas import TableSpec
from pathcredit.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, spec_or_ddl: TableSpec | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = (
        spec_or_ddl.schema
        if isinstance(spec_or_ddl, TableSpec)
        else StructType.fromDDL(spec_or_ddl)
    )
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


@contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the completed task count of each stage run."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    task_counts.extend(stage.numCompletedTasks for stage in stages if stage)


@contextmanager
def stopping_before_commit(folder_name: str) -> Iterator[None]:
    """Simulate a crash after data is written to a table or export, but before it is committed."""
    original_rename = Folder.rename

    def rename_or_crash(folder: Folder, name: str, new_name: str) -> None:
        if folder.path.endswith(f"/{folder_name}/_versions") or folder_name in (
            name,
            new_name,
        ):
            raise SimulatedCrash("stopped before the commit")
        original_rename(folder, name, new_name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_or_crash)
        with pytest.raises(Exception, match="stopped before the commit"):
            yield
