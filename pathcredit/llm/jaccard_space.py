"""Shingle sets in the Jaccard metric space, and the similarity join that runs within one task.

A set is a sorted array of 64-bit shingle hashes. Distance is one minus the Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from pathcredit.llm import arrays

Sets = Sequence[np.ndarray]

PIVOT_SAMPLE = 16
_WORDS = arrays.build_translation_table(arrays.WHITE_SPACE)
_LEAF_SETS = 32
_MATRIX_CELLS = 1 << 22
_ROUNDING_TOLERANCE = 1e-9
_LAST_BIT = 62


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = arrays.Words(texts, _WORDS)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text still forms one full shingle.
    offsets = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(words.bounds[-1] + width * (len(texts) + 1), np.uint64)
    padded[arrays.concat_ranges(offsets, word_counts)] = words.hashes()
    shingles = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        shingles = arrays.mix(shingles + padded[shift : shift - width])
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(shingles[i : i + n].view(np.int64)) for i, n in zip(offsets, sizes)
    )
    return [hashes[arrays.run_starts(hashes)] for hashes in sorted_hashes]


def intersection_sizes(sets: Sets, others: Sets | None = None) -> np.ndarray:
    """Return pairwise intersection sizes between ``sets`` and ``others`` (default: ``sets``)."""
    all_sets = [*sets, *(others or ())]
    sizes = [len(hashes) for hashes in all_sets]
    hashes = np.concatenate(all_sets)
    order = np.argsort(hashes)
    is_run_start = arrays.run_starts(hashes[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(len(all_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    counts = np.zeros((len(sets), len(others or sets)), np.int64)
    n_columns = int(is_run_start[is_shared].sum())
    step = max(1, _MATRIX_CELLS // len(all_sets))
    for start in range(0, n_columns, step):
        block = slice(*np.searchsorted(columns, [start, start + step]))
        matrix = np.zeros((len(all_sets), min(step, n_columns - start)), np.float32)
        matrix[rows[block], columns[block] - start] = 1
        counts += (matrix[: len(sets)] @ matrix[-counts.shape[1] :].T).astype(np.int64)
    if others is None:
        np.fill_diagonal(counts, sizes)
    return counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


@dataclass(frozen=True)
class JaccardSpace:
    """Jaccard metric space where two sets match if their similarity is at least ``threshold``."""

    threshold: Fraction

    @property
    def radius(self) -> float:
        return float(1 - self.threshold)

    @property
    def horizon(self) -> float:
        """Distance cap. Capped distances are still a metric, and all distant pivots tie."""
        return min(1.0, 3.5 * self.radius + 0.01)

    def slack(self, size: int) -> int:
        """Return how many of a set's ``size`` shingles may be missing from a matching set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // (self.threshold.denominator)
        )

    def compare(
        self, sets: Sets, others: Sets | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise distances and a match mask. Matching uses exact integer arithmetic."""
        overlap = intersection_sizes(sets, others)
        union = (
            np.add.outer([len(s) for s in sets], [len(s) for s in others or sets])
            - overlap
        )
        is_match = (
            overlap * self.threshold.denominator >= union * self.threshold.numerator
        )
        return 1 - overlap / union, is_match

    def choose_pivots(self, sample: Sets) -> list[int]:
        """Return the indices of the most central sets that are at least ``horizon`` apart."""
        distances, _ = self.compare(sample)
        pivots: list[int] = []
        for candidate in np.argsort(distances.sum(axis=1), kind="stable").tolist():
            if (distances[candidate, pivots] >= self.horizon).all():
                pivots.append(candidate)
        return pivots

    def regions(self, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign sets to Voronoi regions by pivot distance, returning primary and replica masks.

        A set's primary region is that of its nearest pivot, with ties going to the last pivot. By
        the triangle inequality, it can match a set in another region only if that region's pivot
        is at most two radii farther away. Sets are replicated only to later regions, so each
        cross-region pair is compared once.
        """
        capped = np.minimum(distances, self.horizon)
        region = np.arange(capped.shape[1])
        primary = region[-1] - capped[:, ::-1].argmin(axis=1, keepdims=True)
        in_window = (
            capped - capped.min(axis=1, keepdims=True)
            <= 2 * self.radius + _ROUNDING_TOLERANCE
        )
        # Only the last region holds sets farther than ``horizon`` from its pivot.
        in_range = (distances <= self.horizon + self.radius + _ROUNDING_TOLERANCE) | (
            region == region[-1]
        )
        return region == primary, in_window & in_range & (region > primary)

    def join(
        self, sets: Sets, bitmasks: np.ndarray, next_bit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Self-join a region by recursive partitioning.

        Yields the member indices and adjacency matrix of each leaf. Two sets whose replica
        bitmasks share a bit are compared in another partition and are not matched here.
        """
        if len(sets) < 2 or np.bitwise_and.reduce(bitmasks):
            return
        if len(sets) > _LEAF_SETS and next_bit <= _LAST_BIT:
            sample = sets[:: len(sets) // PIVOT_SAMPLE]
            distances, _ = self.compare(
                sets, [sample[i] for i in self.choose_pivots(sample)]
            )
            primary, replica = self.regions(distances)
            if ((primary | replica).sum(axis=0) ** 2).sum() < 0.8 * len(sets) ** 2:
                for in_region, is_replica in zip((primary | replica).T, replica.T):
                    indices = np.flatnonzero(in_region)
                    masks = bitmasks[indices] | (
                        is_replica[indices].astype(np.int64) << next_bit
                    )
                    for members, adjacency in self.join(
                        [sets[i] for i in indices], masks, next_bit + 1
                    ):
                        yield indices[members], adjacency
                return
        adjacency = self.compare(sets)[1] & (bitmasks[:, None] & bitmasks == 0)
        np.fill_diagonal(adjacency, False)
        yield np.arange(len(sets)), adjacency
