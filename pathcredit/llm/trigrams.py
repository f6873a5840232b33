"""Regular-expression search using a trigram inverted index.

The index is partitioned by document: each row is a segment holding a batch of documents and a
posting list for every trigram in them. It is built and searched without a shuffle, frequent
trigrams cannot cause skew, and a persisted index can be reused when the rules change.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator, Sequence
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pathcredit.llm import arrays, corpus

_SEGMENT_BYTES = 1 << 20
_SEGMENT_DOCUMENTS = 256  # so that a posting fits in one byte
_MAX_ALTERNATIVES = 32


class RegexRule(NamedTuple):
    """Finds leftmost non-overlapping matches and keeps those whose ``group`` meets ``min_length``.

    Character classes and case folding in ``pattern`` use ASCII semantics.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


class TrigramQuery(NamedTuple):
    """An AND or OR over trigrams and subqueries. An empty AND matches every document."""

    needs_all: bool
    parts: tuple[TrigramQuery | bytes, ...]


FULL_SCAN = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query over lowercased UTF-8 trigrams that every matching text satisfies."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def index_documents(docs: DataFrame) -> DataFrame:
    """Index ``docs`` into segments of ``documents``, ``trigrams``, ``starts`` and ``postings``.

    The posting list of the n-th trigram is ``postings[starts[n]:starts[n + 1]]``.
    """

    def build_segments(batches: arrays.Batches) -> arrays.Batches:
        for chunk in arrays.split_batches_by_bytes(batches, "text", _SEGMENT_BYTES):
            for start in range(0, len(chunk), _SEGMENT_DOCUMENTS):
                yield _build_segment(chunk.slice(start, _SEGMENT_DOCUMENTS))

    documents_schema = f"documents array<struct<{corpus.ROW_SCHEMA}, text string>>"
    index_schema = "trigrams array<int>, starts array<int>, postings binary"
    return corpus.select_texts(docs).mapInArrow(
        build_segments, f"{documents_schema}, {index_schema}"
    )


def search(index: DataFrame, rules: Sequence[RegexRule]) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans`` (``kind``, ``start``, ``end``) per document.

    A rule runs only on the documents that its trigram query selects. Spans are code point offsets
    with an exclusive end, ordered by start and then by rule.
    """
    compiled_rules = [
        (re.compile(rule.pattern, re.ASCII), build_trigram_query(rule.pattern))
        for rule in rules
    ]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def find_spans(segment: pa.StructScalar, texts: list[str]) -> Iterator[list[tuple]]:
        spans_by_doc: list[list[tuple]] = [[] for _ in texts]
        for rule, (regex, query) in zip(rules, compiled_rules):
            for doc_index in candidates(segment, query).tolist():
                for match in regex.finditer(texts[doc_index]):
                    if (
                        match.end(rule.group) - match.start(rule.group)
                        >= rule.min_length
                    ):
                        spans_by_doc[doc_index].append((rule.kind, *match.span()))
        return (sorted(spans, key=lambda span: span[1]) for spans in spans_by_doc)

    def search_segments(batches: arrays.Batches) -> arrays.Batches:
        for batch in batches:
            for segment in batch.to_struct_array():
                documents = pa.RecordBatch.from_struct_array(
                    segment["documents"].values
                )
                spans = pa.array(
                    find_spans(segment, documents["text"].to_pylist()),
                    pa.list_(span_type),
                )
                yield documents.select(corpus.ROW).append_column("spans", spans)

    spans_schema = "spans array<struct<kind string, start long, end long>>"
    return index.mapInArrow(search_segments, f"{corpus.ROW_SCHEMA}, {spans_schema}")


def candidates(segment: pa.StructScalar, query: TrigramQuery) -> np.ndarray:
    """Return the indices of the documents in ``segment`` that satisfy ``query``."""
    trigrams, starts = (
        segment[name].values.to_numpy() for name in ("trigrams", "starts")
    )
    postings = np.frombuffer(segment["postings"].as_buffer(), np.uint8)
    all_docs_mask = (1 << len(segment["documents"])) - 1

    def evaluate(node: TrigramQuery | bytes) -> int:
        """Return a bitmask of the matching documents."""
        if isinstance(node, TrigramQuery):
            combine = int.__and__ if node.needs_all else int.__or__
            return functools.reduce(
                combine, map(evaluate, node.parts), all_docs_mask * node.needs_all
            )
        trigram_code = int.from_bytes(node)
        start, end = starts[
            trigrams.searchsorted(np.int32([trigram_code, trigram_code + 1]))
        ]
        return sum(1 << doc_index for doc_index in postings[start:end].tolist())

    bitmap = np.frombuffer(
        evaluate(query).to_bytes(_SEGMENT_DOCUMENTS // 8, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(bitmap, bitorder="little"))


def _build_segment(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Build an inverted index by sorting entries of three trigram bytes plus a document index."""
    texts = arrays.to_utf8_bytes(documents["text"])
    joined = b"\0\0".join([*texts, b"\0\0\0"]).lower()
    entries = np.ndarray(len(joined) - 3, ">u4", joined, strides=(1,)) & np.uint32(
        0xFFFFFF00
    )
    entries |= np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) + 2 for text in texts]
    )
    entries.sort()
    entries = entries[arrays.run_starts(entries)]
    starts = np.flatnonzero(arrays.run_starts(entries >> 8))
    rows = pa.StructArray.from_arrays(documents.columns, documents.schema.names)
    return pa.record_batch(
        {
            "documents": pa.ListArray.from_arrays([0, len(texts)], rows),
            "trigrams": [(entries[starts] >> 8).astype(np.int32)],
            "starts": [np.append(starts, len(entries)).astype(np.int32)],
            "postings": [entries.astype(np.uint8).tobytes()],
        }
    )


# A subexpression is represented by the set of strings it can match or, if that set is too large,
# by a trigram query.
_MatchInfo = frozenset[bytes] | TrigramQuery
_EMPTY = frozenset({b""})


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    conjuncts, literals = [], _EMPTY
    for info in (_analyze_node(*node) for node in nodes):
        if isinstance(info, TrigramQuery):
            conjuncts, literals = [*conjuncts, literals, info], _EMPTY
        elif len(literals) * len(info) > _MAX_ALTERNATIVES:
            conjuncts, literals = [*conjuncts, literals], info
        else:
            literals = frozenset(
                prefix + suffix for prefix in literals for suffix in info
            )
    if not conjuncts:
        return literals
    subqueries = map(_as_query, [*conjuncts, literals])
    return TrigramQuery(
        True, tuple(query for query in subqueries if query != FULL_SCAN)
    )


def _analyze_node(opcode: object, args: object) -> _MatchInfo:
    match opcode, args:
        case syntax.LITERAL, code:
            return frozenset({chr(code).encode().lower()})
        case syntax.RANGE, (low, high) if high - low < 8:
            return _merge_alternatives(
                [_analyze_node(syntax.LITERAL, code) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _merge_alternatives([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, body):
            return _analyze_sequence(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, body):
            return _merge_alternatives([_EMPTY, _analyze_sequence(body)])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (
            min_repeats,
            _,
            body,
        ) if min_repeats:
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return _EMPTY
    return FULL_SCAN


def _merge_alternatives(alternatives: Sequence[_MatchInfo]) -> _MatchInfo:
    if not any(isinstance(info, TrigramQuery) for info in alternatives):
        return frozenset().union(*alternatives)
    subqueries = tuple(map(_as_query, alternatives))
    return FULL_SCAN if FULL_SCAN in subqueries else TrigramQuery(False, subqueries)


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    if any(len(text) < 3 for text in known):
        return FULL_SCAN
    trigram_groups = (
        tuple(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )
    return TrigramQuery(
        False, tuple(TrigramQuery(True, trigrams) for trigrams in trigram_groups)
    )
