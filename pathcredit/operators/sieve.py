"""Scan-time Bloom filtering for joins against large key sets.

A join with too many keys to broadcast shuffles the whole table, however few rows match. A Bloom
filter takes a few bytes per key and has a bounded size, so it can be broadcast instead. It has no
false negatives, but its false positive rate rises as it fills up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from pathcredit.operators.skew import MAX_BROADCAST_BYTES

# Below this many keys, use a plain join, which Spark broadcasts automatically.
MANY_KEYS = 25_000

_KEYS_PER_WORD = 4
_MAX_WORDS = MAX_BROADCAST_BYTES // 16


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates that may match ``keys`` and definite non-matches.

    ``rows`` is not shuffled. ``num_keys`` is an estimate used only to size the Bloom filter.
    """
    dtypes = dict(rows.dtypes)
    cast_keys = ", ".join(f"CAST(`{name}` AS {dtypes[name]})" for name in keys.columns)
    key_hash = f"xxhash64({cast_keys})"
    word_index = expr(
        f"pmod({key_hash} >> 18, {min(_MAX_WORDS, num_keys // _KEYS_PER_WORD + 1)})"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def prefiltered_anti_join(rows: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
    """Anti join against roughly ``num_keys`` keys, shuffling only the rows that may match."""
    if num_keys < MANY_KEYS:
        return rows.join(keys, keys.columns, "left_anti")
    candidates, non_matches = split_by_candidate_keys(rows, keys, num_keys)
    return candidates.join(keys, keys.columns, "left_anti").unionByName(non_matches)
