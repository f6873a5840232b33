import random
import re

import pytest

from pathcredit.llm import decontamination
from pathcredit.llm.decontamination import contamination, decontaminate, find_leaks
from tests.helpers import create_df
from tests.llm.texts import (
    collect_row_counts,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    *(
        (i, generate_text(i, length))
        for i, length in enumerate([5, 6, 9, 14, 21, 37, 60, 200])
    ),
    (8, "Two words"),
    (9, None),
    (10, "?!"),
    (None, generate_text(11, 20)),
    (3, generate_text(3, 14)),
]


def scatter_shingles(text):
    """Return the shingles of a text, shuffled and separated by filler tokens."""
    words = text.split()
    segments = [" ".join(words[i : i + 5]) + f" gap{i}" for i in range(len(words) - 4)]
    return " ".join(random.Random(0).sample(segments, len(segments)))


DOCS = [
    *(
        (
            10 * i + edits,
            f"{generate_text(100 + i, 40)} {mutate_text(text, edits, edits)} {generate_text(edits, 3)}",
        )
        for i, text in BENCHMARK_ITEMS[:8]
        for edits in range(10)
    ),
    (
        100,
        f"{generate_text(50, 60_000)}\n{BENCHMARK_ITEMS[3][1].upper().replace(' ', ', ')}",
    ),
    (101, scatter_shingles(BENCHMARK_ITEMS[5][1])),
    (102, "TWO   words!"),
    (102, "TWO   words!"),
    (103, "words two"),
    (104, None),
    (105, ""),
    (None, generate_text(11, 20)),
    (None, "clean"),
]


def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force_contamination(percent):
    matches = set()
    shingled_docs = [
        (doc_id, {w: shingles(text, w) for w in (2, 5)}) for doc_id, text in DOCS
    ]
    for item_id, item_text in BENCHMARK_ITEMS:
        width = 5 if shingles(item_text, 5) else 2
        item_shingles = shingles(item_text, width)
        for doc_id, doc_shingles in shingled_docs:
            num_shared = len(item_shingles & doc_shingles[width])
            if item_shingles and 100 * num_shared >= percent * len(item_shingles):
                matches.add((doc_id, item_id, len(item_shingles), num_shared))
    return matches


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


@pytest.mark.parametrize("percent", [50, 80])
def test_finds_all_pairs_above_threshold(spark, every_repeat_is_hot, percent):
    leaks_df = find_leaks(
        documents(spark, DOCS), benchmark(spark), threshold=percent / 100
    )
    actual = collect_row_counts(
        leaks_df, "doc_id", "item_id", "item_shingles", "shared_shingles"
    )
    assert actual == dict.fromkeys(brute_force_contamination(percent), 1)
    assert {(100, 3), (101, 5), (102, 8), (None, None)} <= {pair[:2] for pair in actual}


def test_shared_prompt_and_duplicate_items_do_not_cause_join_fan_out(
    spark, every_repeat_is_hot, monkeypatch
):
    prompt = generate_text(70, 30)
    original_candidates = decontamination._candidates
    max_value_counts = []

    def candidates_spy(texts_df, sketches_df, *args):
        max_value_counts.append(max(collect_row_counts(sketches_df, "value").values()))
        return original_candidates(texts_df, sketches_df, *args)

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    items = [(i, f"{prompt} {generate_text(min(i, 20), 20)}") for i in range(50)]
    docs = [
        (0, prompt),
        (1, items[7][1]),
        *((i, f"{i} {items[20][1]}") for i in range(2, 12)),
    ]
    leaks_df = find_leaks(documents(spark, docs), benchmark(spark, items))
    duplicate_pairs = [
        (doc_id, item_id) for doc_id in range(2, 12) for item_id in range(20, 50)
    ]
    assert collect_row_counts(leaks_df, "doc_id", "item_id") == dict.fromkeys(
        [(1, 7), *duplicate_pairs], 1
    )
    assert max_value_counts == [1]


def test_finds_items_dominated_by_shared_prompt(spark):
    prompt = generate_text(70, 30)
    items = [(i, f"{prompt} {generate_text(i, i)}") for i in range(12)]
    leaks_df = find_leaks(documents(spark, [(0, prompt)]), benchmark(spark, items))
    assert sorted(row.item_id for row in leaks_df.collect()) == list(range(7))


def test_preserves_clean_documents(spark):
    docs_df = documents(spark, DOCS)
    clean_df = decontaminate(docs_df, benchmark(spark))
    contaminated_ids = {pair[0] for pair in brute_force_contamination(80)}
    assert clean_df.columns == docs_df.columns
    assert set(collect_row_counts(clean_df, "doc_id", "text")) == {
        row for row in DOCS if row[0] not in contaminated_ids or row[1] == "clean"
    }


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, DOCS[-8:])
    report_df = contamination(docs_df, find_leaks(docs_df, benchmark(spark, [])))
    assert collect_row_counts(report_df, "contaminated", "n_items", "containment") == {
        (False, 0, 0.0): 8
    }
    assert find_leaks(documents(spark, []), benchmark(spark)).count() == 0
