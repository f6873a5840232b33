"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Streaming state has one row per message or session, so keep it on disk instead of the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Let AQE split skewed join partitions even if that introduces an extra shuffle.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def get_session(app_name: str = "pathcredit") -> SparkSession:
    """Get or create a SparkSession and apply the recommended defaults for unset configs."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in get_unset_configs(spark, SKEW_JOIN_CONF).items():
        spark.conf.set(key, value)
    return spark


def get_unset_configs(spark: SparkSession, values: Mapping[str, str]) -> dict[str, str]:
    """Return the configs in ``values`` that are not already set. None of them affect results."""
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply session configs for the ``with`` block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, job: Callable, *iterables: Iterable) -> list:
    """Map ``job`` over ``iterables``, running the independent Spark jobs in a thread pool."""
    # Apply the config once, outside the threads, so the jobs do not race to set and restore it.
    with settings(
        spark, get_unset_configs(spark, SKEW_JOIN_CONF)
    ), ThreadPoolExecutor() as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(wrap_target(job), *args) for args in zip(*iterables)]
        return [future.result() for future in futures]
