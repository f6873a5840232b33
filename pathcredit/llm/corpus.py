"""Row keys, joins and intermediate table storage shared by the corpus operators.

Ids may be null or duplicated, so the row key is a composite of the id and a hash of the text.
Operators that return per-document results include both, as ``doc_id`` and ``text_hash``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from pathcredit.operators.skew import find_hot_keys, fits_broadcast, lookup_join
from pathcredit.session import settings
from pathcredit.sources.files import Folder
from pathcredit.workspace import new_scratch_path, get_checkpoint_dir

ROW = ("doc_id", "text_hash")
ROW_SCHEMA = "doc_id long, text_hash long"

Save = Callable[[DataFrame], DataFrame]

# Within both limits, a single task is cheaper than launching one per shuffle partition.
SMALL_TABLE_BYTES = 4 << 20
SMALL_TABLE_ROWS = 1 << 16

# Upstream shuffle files are never read again once a table is written, so they can be cleaned up.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, treating null text as empty."""
    text = text_or_empty("text")
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def join_rows(
    rows: DataFrame, other: DataFrame, how: str = "inner", *extra_keys: str
) -> DataFrame:
    """Join on the row key and ``extra_keys`` using null-safe equality."""
    aliases = {name: f"other_{name}" for name in (*ROW, *extra_keys)}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``excluded_keys``, keeping all columns."""
    return join_rows(
        _wrap_in_struct(docs), excluded_keys.select(*ROW), "left_anti"
    ).select("row.*")


def select_distinct_rows(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key in ``row_keys``, keeping all columns."""
    # Using the same key type on both sides lets deduplication reuse the join's shuffle.
    key = struct(*ROW).cast(f"struct<{ROW_SCHEMA}>").alias("key")
    matched = (
        _wrap_in_struct(docs)
        .select(key, "row")
        .join(row_keys.select(key), "key", "left_semi")
    )
    return matched.dropDuplicates(["key"]).select("row.*")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per ``key``, handling skewed keys in ``rows``."""
    return lookup_join(rows, lookup, find_hot_keys(rows, [key]), how)


def join_stored_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join ``lookup`` if it fits, otherwise fall back to ``join_lookup``.

    ``lookup`` must be a materialized table of string and numeric columns.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    return join_lookup(rows, lookup, key, how)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage, so the result survives executor loss."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "corpus"))


@contextmanager
def working_tables(spark: SparkSession, coalesce_small: bool = False) -> Iterator[Save]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits.

    With ``coalesce_small``, small tables are read back as a single partition. Aggregating them or
    joining them with each other then needs no shuffle, which helps jobs with many steps.
    """
    table_ids = itertools.count()
    with Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder() as temp_dir:

        def save(rows: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(table_ids)}"
            table = _write_and_read(rows, path)
            return (
                table.coalesce(1)
                if coalesce_small and _is_broadcastable(table, path)
                else table
            )

        yield save


def _is_broadcastable(table: DataFrame, path: str) -> bool:
    size_bytes = Folder(table.sparkSession, path).size()
    return size_bytes <= SMALL_TABLE_BYTES and table.count() <= SMALL_TABLE_ROWS


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with settings(spark, _RELEASE_SHUFFLES):
        rows.write.option("parquet.block.size", 16 << 20).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Select the row key and nest the input columns in a struct to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty("text")).alias("text_hash"),
        struct("*").alias("row"),
    )
