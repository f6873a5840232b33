"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Every input partition is a leaf that sorts its digests into runs. At each level, ``fan_in``
adjacent nodes exchange and merge their runs, keeping one entry per text. A plain binomial tree
would end in a single task, so each exchange also splits every digest range into ``fan_in``
subranges: each range has its own tree, and run length stays the same at all levels. Even a text
that makes up a third of the corpus needs only one entry per leaf.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    conv,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
)

from pathcredit.llm import corpus
from pathcredit.session import get_shuffle_partitions

# Entries are sorted by signature and then priority, so the first entry for each text is kept.
_FIRST_OF_EACH_TEXT = """
    filter(sequence(0, size(run) - 1), i -> i = 0 OR run[i].signature != run[i - 1].signature)"""
_ONE_ENTRY_PER_TEXT = """
    zip_with(firsts, array_append(slice(firsts, 2, size(firsts)), size(run)), (first, next) ->
        named_struct(
            'signature', run[first].signature,
            'keeper', run[first].keeper,
            'copies', aggregate(sequence(first, next - 1), 0L, (sum, i) -> sum + run[i].copies)))"""


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    compare_texts: bool = True,
    fan_in: int = 8,
    run_length: int = 2048,
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by identical text and flag the row to keep per group.

    Entries merge only if SHA-256, byte length and an independent checksum all match. With
    ``compare_texts``, the texts in each group are also compared byte by byte, which shuffles them
    once. A mismatch fails the job, so no document is ever lost to a hash collision.

    Returns, for every input row, ``doc_id``, ``text_hash``, ``keep_id`` (the group's smallest id,
    or its largest with ``keep_largest``), ``group_size``, ``kept`` and the binary ``digest``. Null
    text is treated as empty. A null id is kept only if its group has no other id. Duplicate rows
    are all counted, and exactly one row per group is ``kept``. Other columns are ignored, and
    empty input returns an empty result.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    texts = corpus.select_texts(docs)
    with corpus.working_tables(docs.sparkSession) as save:
        signatures = save(_compute_signatures(texts, keep_largest))
        merged = _merge_tree(signatures, fan_in, run_length)
        labeled_docs = corpus.stored(
            corpus.join_lookup(signatures, merged, "signature").select(
                *corpus.ROW,
                col("keeper.doc_id").alias("keep_id"),
                col("copies").alias("group_size"),
                (col("keeper.serial") == col("claim.serial")).alias("kept"),
                col("signature.digest").alias("digest"),
            )
        )
        if (
            compare_texts
            and not save(_find_hash_collisions(texts, labeled_docs)).isEmpty()
        ):
            raise RuntimeError(
                "different texts have the same digest, length and checksum"
            )
    return labeled_docs


def drop_exact_duplicates(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Return one row of ``docs`` per distinct text, keeping all columns."""
    return corpus.select_distinct_rows(
        docs, find_exact_duplicates(docs, keep_largest).filter("kept")
    )


def _signature() -> Column:
    return struct(
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("length"),
        col("text_hash").alias("checksum"),
    )


def _compute_signatures(texts: DataFrame, keep_largest: bool) -> DataFrame:
    """Compute each row's signature, leaf node and ``claim``, a sort key whose minimum is kept."""
    sort_key = struct(
        isnull("doc_id").alias("nameless"),
        (bitwise_not("doc_id") if keep_largest else col("doc_id")).alias("rank"),
        monotonically_increasing_id().alias("serial"),
        "doc_id",
    )
    return texts.select(
        *corpus.ROW,
        _signature().alias("signature"),
        sort_key.alias("claim"),
        spark_partition_id().alias("node"),
    )


def _merge_tree(signatures: DataFrame, fan_in: int, run_length: int) -> DataFrame:
    """Reduce each signature to its minimum ``claim`` (``keeper``) and row count (``copies``)."""
    num_rows, max_node_id = signatures.agg(count("*"), F.max("node")).first()
    num_nodes = (max_node_id or 0) + 1
    target_runs = max(
        num_rows / run_length, 8 * get_shuffle_partitions(signatures.sparkSession)
    )
    num_ranges = math.ceil(target_runs / num_nodes)

    entries = signatures.groupBy("node", "signature").agg(
        F.min("claim").alias("keeper"), count("*").alias("copies")
    )
    runs = entries.groupBy(
        "node", _digest_range_index(col("signature"), num_ranges).alias("range")
    ).agg(
        sort_array(collect_list(struct("signature", "keeper", "copies"))).alias("run")
    )
    while num_nodes > 1:
        level_fan_in = min(fan_in, num_nodes)
        num_nodes = math.ceil(num_nodes / level_fan_in)
        num_ranges = num_ranges * level_fan_in
        runs = _merge_level(runs, level_fan_in, num_ranges)
    return runs.select(inline("run"))


def _merge_level(runs: DataFrame, fan_in: int, num_ranges: int) -> DataFrame:
    """Split each run into ``fan_in`` subranges, then merge each subrange across sibling nodes."""
    start = col("range") * fan_in
    subranges = runs.withColumn("range", explode(sequence(start, start + fan_in - 1)))
    parts = subranges.select(
        expr(f"node DIV {fan_in}").alias("node"),
        "range",
        F.filter(
            "run",
            lambda e: _digest_range_index(e.signature, num_ranges) == col("range"),
        ).alias("part"),
    )
    return (
        parts.filter(size("part") > 0)
        .groupBy("node", "range")
        .agg(sort_array(flatten(collect_list("part"))).alias("run"))
        .withColumn("firsts", expr(_FIRST_OF_EACH_TEXT))
        .select("node", "range", expr(_ONE_ENTRY_PER_TEXT).alias("run"))
    )


def _digest_range_index(signature: Column, num_ranges: int) -> Column:
    """Map a signature to one of ``num_ranges`` equal-width ranges of the digest space."""
    digest_prefix = conv(F.hex(substring(signature.digest, 1, 4)), 16, 10).cast("long")
    return shiftright(digest_prefix * num_ranges, 32)


def _find_hash_collisions(texts: DataFrame, labeled_docs: DataFrame) -> DataFrame:
    """Return the duplicate groups that contain more than one distinct text."""
    group_cols = ["digest", "text_hash"]
    duplicates = (
        labeled_docs.filter("group_size > 1").select("doc_id", *group_cols).distinct()
    )
    distinct_texts = (
        corpus.join_rows(texts, duplicates).select(*group_cols, "text").distinct()
    )
    return distinct_texts.groupBy(*group_cols).count().filter("count > 1")
