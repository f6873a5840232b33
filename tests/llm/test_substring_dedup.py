import os
import random
from collections import Counter

import numpy as np
import pytest

from pathcredit.llm import arrays, suffixes
from pathcredit.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.texts import documents, mutate_text, generate_text

PASSAGE = generate_text(1, 90)
TEXTS = [
    *(
        f"{generate_text(seed, seed % 40)}{PASSAGE}{generate_text(-seed, seed % 7)}"
        for seed in range(100, 160)
    ),
    *(mutate_text(generate_text(2, 400), seed, seed) for seed in range(8)),
    *(
        f"<{seed}{generate_text(3, 200)[30 * seed :][: 195 + seed]}{seed}>"
        for seed in range(12)
    ),
    generate_text(3, 200),
    f"{generate_text(4, 60_000)} {PASSAGE}",
    f"{generate_text(5, 50)} | {generate_text(5, 50)}",
    "a" * 200,
    "b" * 201,
    "é\0ü" * 90,
    "\0" * 300,
    generate_text(6, 80)[:150],
    generate_text(6, 80)[150:],
    generate_text(6, 80),
    None,
    "",
    "short",
]
ROWS = [
    *enumerate(TEXTS),
    (None, PASSAGE),
    (3, generate_text(7, 70)),
    *[(900, generate_text(8, 70))] * 2,
]


def brute_force_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if substring_counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = True
        deduped = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), tuple(zip(*arrays.true_runs(duplicate_mask))), deduped


@pytest.mark.parametrize(
    "width, shard_bytes, lane_uses",
    [(200, 1 << 19, 2048), (200, 700, 8), (17, 2000, 30)],
)
def test_dedup_matches_brute_force_regardless_of_sharding(
    spark, every_repeat_is_hot, width, shard_bytes, lane_uses
):
    results = remove_duplicate_substrings(
        documents(spark, ROWS), width, shard_bytes, lane_uses
    ).collect()
    assert Counter(
        (r.doc_id, r.n_bytes, tuple(r.spans), r.kept) for r in results
    ) == Counter(brute_force_dedup(ROWS, width))


@pytest.mark.parametrize("depth", [3, 16, 50, 1000])
def test_suffix_and_lcp_arrays_match_brute_force(depth):
    data = bytes(random.Random(depth).choices(b"ab\xff", k=200)) * 2 + b"abab" * 30
    suffix_array = suffixes.suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda i: data[i : i + depth]
    )
    prefixes = [data[i : i + depth] for i in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert suffixes.lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
