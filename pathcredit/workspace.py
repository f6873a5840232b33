"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pathcredit.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Falls back to a temporary directory only in local mode, where executors share a filesystem.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pathcredit-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read the result back.

    Besides truncating the lineage, this gives the planner accurate size statistics, so a later
    join broadcasts the result only if it really is small.
    """
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, "rows"), rows.sparkSession
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but read back through ``spark`` and delete the files on exit."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder() as staging_dir:
        yield _write_and_read(rows, f"{staging_dir}/rows", spark)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, preserving partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def _write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
