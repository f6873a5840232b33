"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item in a long document has a tiny Jaccard similarity, so signatures of one fixed length
would miss it. Items are therefore partitioned by size, and each partition gets bottom-k MinHash
sketches that are longer than the number of shingles its largest item may lack. A document is
sketched by all its hashes up to the largest in any item sketch. It is a candidate for an item if
the two sketches share enough values, which no document above the threshold can fail to do.
Candidates are verified on the shingles themselves. Only built-in functions run.

Items with the same words are searched for once. Shingles that many items share, such as those of
a common prompt, rank after all other hashes, so a document that quotes the prompt meets no item
that has enough words of its own.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pathcredit.llm import corpus
from pathcredit.operators.skew import find_hot_keys, join_hot_keys, join_hint_for

WORD = r"[\p{L}\p{M}\p{N}]+"

# Sketch values beyond the least that lose nothing. They keep out documents that merely share a
# stock phrase with an item.
_SPARE_VALUES = 3
# A shingle that more items than this have is a stock phrase.
_STOCK_ITEMS = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The documents (``doc_id``, ``text``) that contain a benchmark item (``item_id``, ``text``).

    Words are lower-cased runs of letters and digits. A document contains an item if it has at
    least ``threshold`` of the item's distinct shingles of ``width`` words. An item with fewer
    words must occur as a whole.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment``, once per pair however often either row is repeated. Null and wordless texts
    match nothing, null ids are reported as they are, other columns are ignored, and an empty
    table on either side gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    share = Fraction(threshold).limit_denominator(10**6)
    texts = corpus.select_texts(docs)
    with corpus.working_tables(docs.sparkSession, coalesce_small=True) as save:
        wordings = save(_tokenize_benchmark(benchmark))
        items = save(_shingle_items(wordings, width, share))
        sketches = save(_build_sketches(items, share, save))
        widths, cutoff = sketches.agg(collect_set("width"), F.max("value")).first()
        widths = sorted(widths) or [width]
        candidates = save(_candidates(texts, sketches, widths, cutoff or 0))
        shingles = save(items.select(explode("shingles").alias("shingle")).distinct())
        matches = save(_verify_candidates(texts, candidates, items, shingles, widths))
        return corpus.stored(_expand_item_ids(matches, wordings.drop("words")))


def contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """One row per row of ``docs``, with the ids of the items that ``leaks`` found in it."""
    found = leaks.groupBy(*corpus.ROW).agg(
        count("*").alias("n_items"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return corpus.join_rows(corpus.select_texts(docs), found, "left").select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item."""
    leaking = find_leaks(docs, benchmark, width, threshold).select(*corpus.ROW)
    return corpus.exclude_rows(docs, join_hint_for(leaking)(leaking))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD), 0)


def _min_required_shingles(size: str, share: Fraction) -> Column:
    """The least whole number of shingles that makes up ``share`` of a set."""
    parts, whole = share.as_integer_ratio()
    return expr(f"({size} * {parts}L + {whole - 1}) DIV {whole}")


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Each ``item_id`` with its ``words`` and with ``item``, a 128-bit hash of them."""
    key = struct(
        xxhash64("words").alias("high"), xxhash64(lit(1), "words").alias("low")
    )
    worded = benchmark.select(
        "item_id", _tokenize(corpus.text_or_empty("text")).alias("words")
    )
    return worded.filter(F.size("words") > 0).distinct().withColumn("item", key)


def _shingle_items(wordings: DataFrame, width: int, share: Fraction) -> DataFrame:
    """Each distinct item with its shingles and how many of them a document needs."""
    shingles = transform(
        sequence(lit(1), F.size("words") - col("width") + 1),
        lambda first: array_join(F.slice("words", first, col("width")), " "),
    )
    return (
        wordings.select("item", "words")
        .distinct()
        .withColumn("width", least(F.size("words"), lit(width)))
        .select("item", "width", array_distinct(shingles).alias("shingles"))
        .withColumn("size", F.size("shingles"))
        .withColumn("needed", _min_required_shingles("size", share))
    )


def _build_sketches(items: DataFrame, share: Fraction, save: corpus.Save) -> DataFrame:
    """One row per sketch value. A partition holds the sizes up to a power of two."""
    hashes = array_distinct(transform("shingles", lambda shingle: xxhash64(shingle)))
    values = items.withColumn("value", explode(hashes)).drop("shingles")
    stock = save(values.groupBy("value").count().filter(col("count") > _STOCK_ITEMS))
    length = (
        col("partition") - _min_required_shingles("partition", share) + _SPARE_VALUES
    )
    return (
        corpus.join_lookup(values, stock, "value", "left")
        .groupBy("item", "width", "size", "needed")
        .agg(
            expr(
                "sort_array(collect_list(struct(nvl(count, 0), value))).value AS ranked"
            )
        )
        .withColumn("partition", expr("shiftleft(1L, int(ceil(log2(size))))"))
        .withColumn("sketch", F.slice("ranked", 1, length.cast("int")))
        .withColumn("least_hits", F.size("sketch") - col("size") + col("needed"))
        .select(
            "item", "width", "needed", "least_hits", explode("sketch").alias("value")
        )
    )


def _explode_shingles(
    texts: DataFrame, widths: Sequence[int], encode: Callable[[Column], Column]
) -> DataFrame:
    """One row per place in a text and width, without building an array of shingles."""
    places = texts.select(*corpus.ROW, _tokenize(col("text")).alias("words")).select(
        *corpus.ROW, "words", explode(sequence(lit(0), F.size("words"))).alias("place")
    )

    def of_width(width: int) -> DataFrame:
        words = (col("words")[col("place") + step] for step in range(width))
        return places.filter(col("place") + width <= F.size("words")).select(
            *corpus.ROW,
            F.size("words").alias("n_words"),
            encode(concat_ws(" ", *words)),
        )

    return functools.reduce(DataFrame.union, map(of_width, widths))


def _candidates(
    texts: DataFrame, sketches: DataFrame, widths: Sequence[int], cutoff: int
) -> DataFrame:
    values = _explode_shingles(
        texts, widths, lambda shingle: xxhash64(shingle).alias("value")
    )
    hint = join_hint_for(sketches.select("item.*", *sketches.columns[1:]))
    return (
        values.filter(col("value") <= cutoff)
        .join(hint(sketches), "value")
        .filter("n_words >= needed")
        .groupBy(*corpus.ROW, "item", "least_hits")
        .agg(F.size(collect_set("value")).alias("hits"))
        .filter("hits >= least_hits")
        .select(*corpus.ROW, "item")
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    items: DataFrame,
    item_shingles: DataFrame,
    widths: Sequence[int],
) -> DataFrame:
    named = candidates.select(*corpus.ROW)
    suspects = corpus.join_rows(texts, join_hint_for(named)(named), "left_semi")
    present = _explode_shingles(
        suspects, widths, lambda shingle: shingle.alias("shingle")
    ).join(join_hint_for(item_shingles)(item_shingles), "shingle", "left_semi")
    sought = corpus.join_lookup(candidates, items, "item").select(
        *corpus.ROW, "item", "size", "needed", explode("shingles").alias("shingle")
    )
    return (
        corpus.join_rows(sought, present, "left_semi", "shingle")
        .groupBy(*corpus.ROW, "item", "size", "needed")
        .agg(count("*").alias("shared_shingles"))
        .filter("shared_shingles >= needed")
    )


def _expand_item_ids(matches: DataFrame, ids: DataFrame) -> DataFrame:
    """Repeat each match for all ids of its item. Documents and ids may both be very many."""
    hot = find_hot_keys(matches, ["item"], partners=ids)
    leaks = hot.ordinary(matches).join(hot.ordinary(ids), "item")
    if hot:
        leaks = leaks.unionByName(join_hot_keys(matches, ids, hot, "doc_id", "item_id"))
    return leaks.select(
        *corpus.ROW,
        "item_id",
        col("size").cast("long").alias("item_shingles"),
        "shared_shingles",
        (col("shared_shingles") / col("size")).alias("containment"),
    )
