"""Per-shard suffix arrays in NumPy: construction, longest common prefixes (LCP) and merging."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np

from pathcredit.llm import arrays

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the positions in ``data`` sorted by their next ``depth`` bytes, then by position.

    Uses Larsson-Sadakane prefix doubling: each pass doubles the sorted prefix length and sorts only
    the groups that are still tied. A suffix's rank is the start index of its group.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    prefix_len = min(depth, (63 - _POSITION_BITS) // 8)
    indices = np.arange(size)
    order = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.int32)
    keys = (arrays.sliding_uint64(data, ">")[:-1] >> (64 - 8 * prefix_len)).astype(
        np.int64
    ) << _POSITION_BITS | indices
    while True:
        keys.sort()
        positions = keys & MAX_SHARD_BYTES
        if prefix_len >= depth:
            order[indices] = positions
            return order
        keys >>= _POSITION_BITS
        is_group_start = arrays.run_starts(keys)
        np.maximum.accumulate(indices * is_group_start, out=keys)
        keys += 1
        rank[positions] = keys
        tied = ~(is_group_start & np.roll(is_group_start, -1))
        # Filtering out fully sorted suffixes is only worth the cost once there are enough of them.
        if np.count_nonzero(tied) < 0.8 * len(tied):
            order[indices] = positions
            indices, positions, keys = (
                part.compress(tied) for part in (indices, positions, keys)
            )
        step = min(prefix_len, depth - prefix_len)
        for key_part in (rank[step:].take(positions), positions):
            keys <<= _POSITION_BITS
            keys |= key_part
        prefix_len += step


def lcp_array(data: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, capped at ``depth``.

    As in Kasai's algorithm, suffixes are visited in text order. When consecutive suffixes continue
    the same match, only the last of the run is compared and the other lengths are derived from it.
    """
    size = len(data)
    chars = np.frombuffer(data + b"\0", np.uint8)
    words = arrays.sliding_uint64(data)
    prev = np.full(size, size)
    prev[order[1:]] = order[:-1]
    continues_match = np.zeros(size, bool)
    continues_match[:-1] = (prev[1:] == prev[:-1] + 1) & (
        chars[: size - 1] == chars[prev[:-1]]
    )

    run_ends = np.flatnonzero(~continues_match)
    limits = np.minimum(depth, size - np.maximum(run_ends, prev[run_ends]))
    match_lengths = np.zeros(len(run_ends), np.int64)
    active = np.arange(len(run_ends))
    for offset in range(0, depth, 8):
        positions = run_ends[active]
        diff_bits = words[positions + offset] ^ words[prev[positions] + offset]
        match_lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active = active[(diff_bits == 0) & (limits[active] > offset + 8)]
    match_ends = np.repeat(
        run_ends + np.minimum(match_lengths, limits), np.diff(run_ends, prepend=-1)
    )
    return np.minimum(match_ends[order] - order, depth)


def mark_shared_strings(runs: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return a boolean mask per run marking the strings that also occur in another run.

    Each run must be a sorted array of distinct byte strings. Runs are merged pairwise by binary
    search, deduplicating at each merge.
    """
    offsets = arrays.lengths_to_offsets([len(run) for run in runs])
    is_shared = np.zeros(offsets[-1], bool)
    ids = np.arange(offsets[-1])
    queue = deque(
        (run, ids[offset : offset + len(run)]) for run, offset in zip(runs, offsets)
    )
    while len(queue) > 1:
        (left, left_ids), (right, right_ids) = queue.popleft(), queue.popleft()
        positions = left.searchsorted(right)
        is_new = left.searchsorted(right, "right") == positions
        is_shared[left_ids[positions[~is_new]]] = is_shared[right_ids[~is_new]] = True
        if queue and is_new.any():
            order = np.concatenate([positions[is_new], ids[: len(left)]]).argsort(
                kind="stable"
            )
            left = np.concatenate([right[is_new], left])[order]
            left_ids = np.concatenate([right_ids[is_new], left_ids])[order]
        queue.append((left, left_ids))
    return [is_shared[offset : offset + len(run)] for run, offset in zip(runs, offsets)]
