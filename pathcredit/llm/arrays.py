"""Arrow and NumPy helpers for the steps that run inside tasks."""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
Record = dict[str, Any]

WHITE_SPACE = b" \t\n\v\f\r"
_ROW_BYTES = 64
_BATCH_ROWS = 256


def split_batches_by_bytes(batches: Batches, column: str, limit: int) -> Batches:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, or one longer value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        chunk = np.cumsum(sizes + _ROW_BYTES) // limit
        firsts = np.flatnonzero(run_starts(chunk)).tolist()
        for first, end in itertools.pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)


def records(batches: Batches) -> Iterator[Record]:
    """The rows of a partition, converted a few at a time."""
    for batch in batches:
        for first in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(first, _BATCH_ROWS).to_pylist()


def groups(batches: Batches, *key: str) -> Iterator[list[Record]]:
    """The groups of a partition that is sorted by ``key``. The caller bounds their size."""
    for _, members in itertools.groupby(records(batches), itemgetter(*key)):
        yield list(members)


def iter_group_tables(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Like ``groups``, for rows that are better left in Arrow."""

    def pieces() -> Batches:
        for batch in batches:
            firsts = np.flatnonzero(
                run_starts(batch[key].to_numpy(zero_copy_only=False))
            ).tolist()
            for first, end in itertools.pairwise([*firsts, len(batch)]):
                yield batch.slice(first, end - first)

    for _, parts in itertools.groupby(pieces(), lambda piece: piece[key][0].as_py()):
        yield pa.Table.from_batches(parts)


def to_batches(rows: Iterable[Sequence], schema: pa.Schema) -> Batches:
    rows = iter(rows)
    while some := list(itertools.islice(rows, _BATCH_ROWS)):
        yield pa.record_batch([list(column) for column in zip(*some)], schema=schema)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Marks each element that differs from the one before it, and the first."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and exclusive end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several pieces begins when they are laid end to end, then the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """The eight bytes from each position on, and from the end, as integers padded with zeros."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one. The constants are those of the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_translation_table(separators: bytes, lower_case: bool = True) -> bytes:
    """A table for ``Words`` that splits at these ASCII bytes and may lower-case A to Z."""
    upper = string.ascii_uppercase.encode() if lower_case else b""
    return bytes.maketrans(separators + upper, b" " * len(separators) + upper.lower())


class Words:
    """The words of several texts. Those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], table: bytes):
        self._data = b" ".join(texts).translate(table)
        self._inside = np.frombuffer(self._data, np.uint8) != ord(" ")
        self._starts, ends = true_runs(self._inside)
        self._lengths = ends - self._starts
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def strings(self) -> pa.Array:
        letters = np.frombuffer(self._data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self._lengths)),
            pa.py_buffer(letters),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(self._lengths), buffers)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, taken eight bytes at a time."""
        steps = (self._lengths + 7) // 8
        skipped = 8 * concat_ranges(0, steps)
        left = (np.repeat(self._lengths, steps) - skipped).astype(np.uint64)
        parts = sliding_uint64(self._data)[np.repeat(self._starts, steps) + skipped]
        parts <<= 64 - 8 * np.minimum(left, 8)
        return np.add.reduceat(mix(mix(parts) + left), lengths_to_offsets(steps)[:-1])
