"""Exact substring deduplication across a corpus using sharded suffix arrays.

A *window* is a substring of the minimum match length. Merging every pair of shards would be
quadratic, so each window has an *anchor*: a content-defined substring of half its length. Equal
windows have equal anchors, and anchors only determine what is sorted and merged together:

1. Count the anchors. Shard the passages around repeated anchors, co-locating similar passages.
2. Build suffix and longest common prefix (LCP) arrays per shard to find duplicates within it.
3. Emit suffixes whose anchor also occurs in other shards as sorted runs of distinct windows.
   Merge each anchor's distinct runs by binary search to find duplicates across shards.

Every duplicate is verified by comparing bytes, so hash collisions only affect performance.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    isnotnull,
    isnull,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pathcredit.llm import arrays, corpus, suffixes
from pathcredit.session import get_shuffle_partitions

_SCAN_BYTES = 1 << 17
_POSITION_MASK = (1 << 24) - 1

_ROW = dict.fromkeys(corpus.ROW, pa.int64())
_PASSAGES = pa.schema(
    _ROW
    | dict.fromkeys(("start", "anchor", "lanes"), pa.int64())
    | dict.fromkeys(("data", "uses"), pa.binary())
)
_SPANS = pa.schema(_ROW | dict.fromkeys(("start", "end"), pa.int64()))
# Rows with a null anchor are duplicate spans. The rest are runs awaiting the cross-shard merge.
_FINDINGS = pa.schema(
    _ROW
    | dict.fromkeys(("start", "end", "anchor", "lane"), pa.int64())
    | {"data": pa.binary(), "order": pa.binary(), "is_settled": pa.bool_()}
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 17,
    skew_threshold: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Texts in ``docs`` (``doc_id``, ``text``) are compared as UTF-8. Occurrences may overlap or be in
    the same document, matches never cross document boundaries, and all copies are removed. Anchors
    with at least ``skew_threshold`` occurrences are salted by window hash and merged in several
    buckets (the ``lane`` column).

    Returns ``doc_id``, ``text_hash``, ``n_bytes``, the maximal removed ``spans`` (``start``,
    ``end``) and the ``kept`` bytes for each row. Removal may split a multibyte character. Null text
    is treated as empty, and texts longer than a shard are split into overlapping passages.
    Duplicate rows count as copies of each other. Null ids are preserved, other columns are ignored,
    and empty input returns an empty result.
    """
    if not 16 <= min_bytes <= shard_bytes <= suffixes.MAX_SHARD_BYTES // 3:
        raise ValueError(
            "windows need 16 bytes, and a shard room for one but at most 699,050"
        )
    texts = corpus.select_texts(docs)
    num_partitions = get_shuffle_partitions(docs.sparkSession)

    def map_partitions(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
        return df.mapInArrow(
            lambda batches: arrays.to_batches(func(batches), schema),
            from_arrow_schema(schema),
        )

    def extract_passages(batches: arrays.Batches) -> Iterator[tuple]:
        for chunk in arrays.split_batches_by_bytes(batches, "text", _SCAN_BYTES):
            for row, occurrences in zip(
                chunk.drop_columns("uses").to_pylist(), chunk["uses"]
            ):
                matrix = np.stack(occurrences.values.flatten(), axis=1)
                yield from _passages(row, matrix, min_bytes, shard_bytes)

    def scan_shards(batches: arrays.Batches) -> Iterator[tuple]:
        for passages in _iter_shards(arrays.records(batches), shard_bytes):
            yield from _Shard(passages, min_bytes).findings(skew_threshold)

    def merge_runs(batches: arrays.Batches) -> Iterator[tuple]:
        for runs in arrays.groups(batches, "anchor", "lane"):
            yield from _merge_spans(runs, min_bytes)

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "anchor", "lane").sortWithinPartitions(
            "anchor", "lane", *corpus.ROW, "start"
        )

    with corpus.working_tables(docs.sparkSession) as save:
        occurrences = _find_repeated_anchors(texts, min_bytes, save)
        passages = map_partitions(
            corpus.join_rows(texts, occurrences), extract_passages, _PASSAGES
        )
        salted = passages.withColumn(
            "lane", pmod(xxhash64(*corpus.ROW, "start"), "lanes")
        )
        findings = save(
            map_partitions(repartition_and_sort(salted), scan_shards, _FINDINGS)
        )
        runs, duplicate_spans = _deduplicate_runs(
            findings.where(isnotnull("anchor")), save
        )
        cross_shard = map_partitions(
            repartition_and_sort(runs), merge_runs, _SPANS
        ).union(duplicate_spans)
        within_shard = findings.where(isnull("anchor")).select(*_SPANS.names)
        spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
        doc_spans = corpus.stored(
            within_shard.union(cross_shard).groupBy(*corpus.ROW).agg(spans)
        )

    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = _ROW | {
        "n_bytes": pa.int64(),
        "spans": pa.list_(span_type),
        "kept": pa.binary(),
    }
    joined = corpus.join_rows(texts, doc_spans, "left")
    return map_partitions(
        joined,
        lambda batches: map(_remove_spans, arrays.records(batches)),
        pa.schema(fields),
    )


def _find_repeated_anchors(
    texts: DataFrame, width: int, save: corpus.Save
) -> DataFrame:
    """Return each document's repeated anchors as ``uses``: first and last window, anchor, count."""

    def extract_anchors(batches: arrays.Batches) -> arrays.Batches:
        for chunk in arrays.split_batches_by_bytes(batches, "text", _SCAN_BYTES):
            for text_ids, *columns in _anchors(
                arrays.to_utf8_bytes(chunk["text"]), width
            ):
                keys = chunk.select(corpus.ROW).take(text_ids)
                names = [*corpus.ROW, "first", "last", "anchor"]
                yield pa.record_batch([*keys.columns, *columns], names)

    schema = f"{corpus.ROW_SCHEMA}, first long, last long, anchor long"
    occurrences = save(texts.mapInArrow(extract_anchors, schema))
    counts = save(occurrences.groupBy("anchor").count().where("count > 1"))
    sorted_occurrences = sort_array(
        collect_set(struct("first", "last", "anchor", "count"))
    )
    repeated = corpus.join_lookup(occurrences, counts, "anchor")
    return save(repeated.groupBy(*corpus.ROW).agg(sorted_occurrences.alias("uses")))


def _deduplicate_runs(
    runs: DataFrame, save: corpus.Save
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct runs and the spans of duplicate runs, which need no merge to confirm.

    Every shard containing a very common passage emits the same runs, which would skew the merge.
    """
    keyed = runs.withColumn("run", struct("anchor", "lane", "data", "order"))
    origin = F.first(struct(*corpus.ROW, "start", "is_settled")).alias("origin")
    grouped = save(keyed.groupBy("run").agg(origin, expr("count(*) > 1 AS has_twin")))
    duplicates = grouped.where("has_twin").select("run")
    duplicate_spans = corpus.join_lookup(
        keyed.where("NOT is_settled"), duplicates, "run"
    ).select(*_SPANS.names)
    distinct_runs = grouped.select("run.*", "origin.*", "has_twin")
    return (
        distinct_runs.withColumn("is_settled", expr("is_settled OR has_twin")),
        duplicate_spans,
    )


def _anchors(texts: Sequence[bytes], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index, first and last window, and anchor hash of ranges sharing an anchor.

    The anchor starts at the minimizer: the offset in the window's first half whose next eight
    bytes have the lowest hash.
    """
    bounds = arrays.lengths_to_offsets([len(text) for text in texts])
    words = arrays.sliding_uint64(b"".join(texts))
    num_candidates = width // 2
    num_windows = bounds[-1] - width + 1
    for low in range(0, num_windows, 2 * _SCAN_BYTES):
        high = min(num_windows, low + 2 * _SCAN_BYTES)
        minimizers = (
            arrays.mix(words[low : high + num_candidates - 1]).view(np.int64)
            & ~_POSITION_MASK
        )
        minimizers |= np.arange(len(minimizers))
        covered = 1
        while (step := min(covered, num_candidates - covered)) > 0:
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        is_start = arrays.run_starts(minimizers)
        is_start[bounds[(bounds >= low) & (bounds < high)] - low] = True
        firsts = low + np.flatnonzero(is_start)
        text_ids = bounds.searchsorted(firsts, "right") - 1
        lasts = np.minimum(
            np.append(firsts[1:], high) - 1, bounds[text_ids + 1] - width
        )
        text_ids, firsts, lasts = (
            column[firsts <= lasts] for column in (text_ids, firsts, lasts)
        )
        hashes = _hashes(
            words,
            low + (minimizers[firsts - low] & _POSITION_MASK),
            width - num_candidates + 1,
        )
        yield text_ids, firsts - bounds[text_ids], lasts - bounds[text_ids], hashes


def _hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = arrays.mix(hashes + words[starts + offset])
    return hashes.view(np.int64)


def _passages(
    row: arrays.Record, occurrences: np.ndarray, width: int, shard_bytes: int
) -> Iterator[tuple]:
    """Yield a document's passages with repeated anchors, each keyed by its minimum anchor."""
    data, (firsts, lasts, anchors, counts) = row["text"].encode(), occurrences.T
    is_start = arrays.run_starts(firsts // (shard_bytes // 4))
    is_start[1:] |= firsts[1:] > lasts[:-1] + 1
    for low, high in itertools.pairwise(
        [*np.flatnonzero(is_start).tolist(), len(occurrences)]
    ):
        start = firsts[low]
        end = lasts[high - 1] + width
        min_idx = low + anchors[low:high].argmin()
        num_buckets = 1 + counts[min_idx] * (end - start) // shard_bytes
        rebased = occurrences[low:high] - [start, start, 0, 0]
        yield *_key(row), start, anchors[min_idx], num_buckets, data[
            start:end
        ], rebased.tobytes()


def _iter_shards(
    passages: Iterable[arrays.Record], shard_bytes: int
) -> Iterator[list[arrays.Record]]:
    """Fill shards in order, allowing up to 3x the size to keep an anchor's passages together."""
    shard, size = [], 0
    for passage in passages:
        size += len(passage["data"])
        if shard and size > shard_bytes * (
            3 if passage["anchor"] == shard[-1]["anchor"] else 1
        ):
            yield shard
            shard, size = [], len(passage["data"])
        shard.append(passage)
    if shard:
        yield shard


class _Shard:
    """Concatenated passages. Windows that cross a passage boundary are ignored."""

    def __init__(self, passages: Sequence[arrays.Record], width: int):
        self._passages, self._width = passages, width
        self._data = b"".join(passage["data"] for passage in passages)
        self._bounds = arrays.lengths_to_offsets(
            [len(passage["data"]) for passage in passages]
        )
        occurrences = [
            np.frombuffer(passage["uses"], np.int64).reshape(-1, 4)
            for passage in passages
        ]
        self._owners = np.repeat(
            np.arange(len(occurrences)), [len(part) for part in occurrences]
        )
        firsts, lasts, self._anchors, self._counts = np.concatenate(occurrences).T
        windows = arrays.concat_ranges(
            firsts + self._bounds[self._owners], lasts - firsts + 1
        )
        self._use_at = np.full(len(self._data), -1, np.int32)
        self._use_at[windows] = np.repeat(np.arange(len(firsts)), lasts - firsts + 1)

    def findings(self, skew_threshold: int) -> Iterator[tuple]:
        order = suffixes.suffix_array(self._data, self._width)
        group_ids = np.cumsum(
            suffixes.lcp_array(self._data, order, self._width) < self._width
        )
        is_window = self._use_at[order] >= 0
        order = order[is_window]
        is_first = arrays.run_starts(group_ids[is_window])
        is_duplicate = np.zeros(len(self._data), bool)
        is_duplicate[order[~(is_first & np.roll(is_first, -1))]] = True
        firsts, ends = arrays.true_runs(is_duplicate)
        for span in self._spans(firsts, ends - 1):
            yield *span, None, None, None, None, None
        yield from self._open_runs(order[is_first], is_duplicate, skew_threshold)

    def _open_runs(
        self, order: np.ndarray, is_duplicate: np.ndarray, skew_threshold: int
    ) -> Iterator[tuple]:
        """Yield sorted runs of the suffixes whose anchors also occur in other shards."""
        _, inverse, local_counts = np.unique(
            self._anchors, return_inverse=True, return_counts=True
        )
        order = order[(self._counts > local_counts[inverse])[self._use_at[order]]]
        occurrence_ids = self._use_at[order].astype(np.int64)
        salts = self._counts[occurrence_ids] // skew_threshold
        hot = np.flatnonzero(salts)
        salts[hot] = _hashes(
            arrays.sliding_uint64(self._data), order[hot], self._width
        ) % (salts[hot] + 1)

        by_run = np.argsort(occurrence_ids << 32 | salts, kind="stable")
        order = order[by_run]
        occurrence_ids = occurrence_ids[by_run]
        salts = salts[by_run]
        starts = np.flatnonzero(arrays.run_starts(occurrence_ids << 32 | salts))
        firsts = np.minimum.reduceat(order, starts)
        lasts = np.maximum.reduceat(order, starts)
        resolved = np.logical_and.reduceat(is_duplicate[order], starts)
        sizes = np.diff(starts, append=len(order))
        offsets = (order - np.repeat(firsts, sizes)).astype(np.int32)
        runs = _rows(
            self._anchors[occurrence_ids[starts]],
            salts[starts],
            firsts,
            lasts,
            starts,
            sizes,
        )
        for span, run, is_resolved in zip(
            self._spans(firsts, lasts), runs, resolved.tolist()
        ):
            anchor, salt, first, last, start, size = run
            data = self._data[first : last + self._width]
            yield *span, anchor, salt, data, offsets[
                start : start + size
            ].tobytes(), is_resolved

    def _spans(self, firsts: np.ndarray, lasts: np.ndarray) -> Iterator[tuple]:
        """Map each range of windows to its document key and byte span in that document."""
        passage_ids = self._owners[self._use_at[firsts]]
        ends = lasts + self._width
        for passage_id, start, end in _rows(
            passage_ids, *(np.stack([firsts, ends]) - self._bounds[passage_ids])
        ):
            passage = self._passages[passage_id]
            yield *_key(passage), passage["start"] + start, passage["start"] + end


def _merge_spans(runs: Sequence[arrays.Record], width: int) -> Iterator[tuple]:
    """Merge sorted runs and yield the spans of windows that occur in more than one.

    Runs marked ``is_settled`` yield no span: all their windows are already known duplicates.
    """
    if len(runs) < 2 or all(run["is_settled"] for run in runs):
        return
    orders = [np.frombuffer(run["order"], np.int32) for run in runs]
    windows = [
        np.ndarray(
            len(run["data"]) - width + 1, f"S{width}", run["data"], strides=(1,)
        )[order]
        for run, order in zip(runs, orders)
    ]
    for run, order, is_shared in zip(
        runs, orders, suffixes.mark_shared_strings(windows)
    ):
        if not run["is_settled"] and is_shared.any():
            # All windows of an anchor occurrence overlap, so any subset forms a single span.
            starts = run["start"] + order[is_shared].astype(np.int64)
            yield *_key(run), starts.min(), starts.max() + width


def _remove_spans(row: arrays.Record) -> tuple:
    data, bounds = row["text"].encode(), []
    for span in row["spans"] or ():
        if bounds and span["start"] <= bounds[-1]:
            bounds[-1] = max(bounds[-1], span["end"])
        else:
            bounds += span["start"], span["end"]
    starts, ends = bounds[::2], bounds[1::2]
    remaining = b"".join(
        data[low:high] for low, high in zip([0, *ends], [*starts, len(data)])
    )
    return *_key(row), len(data), list(zip(starts, ends)), remaining


def _rows(*columns: np.ndarray) -> Iterator[tuple]:
    return zip(*(column.tolist() for column in columns))


def _key(row: arrays.Record) -> tuple:
    return row["doc_id"], row["text_hash"]
