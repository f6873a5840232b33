import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from pathcredit.llm import components, corpus
from pathcredit.llm import jaccard_join as operator
from pathcredit.llm.jaccard_join import SET_LOAD, drop_near_duplicates, jaccard_join
from pathcredit.llm.jaccard_space import JaccardSpace, shingle_sets
from tests.helpers import create_df
from tests.llm.texts import collect_row_counts, documents, mutate_text, generate_text

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
LONG_TEXT = generate_text(2, 30_000)
SLIDING_WINDOW_WORDS = generate_text(3, 700).split()
TEXTS = [
    *(mutate_text(generate_text(4, 150), seed, seed % 5) for seed in range(90)),
    *(
        " ".join(SLIDING_WINDOW_WORDS[start : start + 200])
        for start in range(0, 500, 4)
    ),
    *(
        f"{generate_text(5, 60)} {generate_text(seed, seed % 12)}"
        for seed in range(100, 130)
    ),
    *(generate_text(seed, 3 + seed % 30, vocabulary=2) for seed in range(60)),
    *(generate_text(seed, 80) for seed in range(200, 220)),
    LONG_TEXT,
    mutate_text(LONG_TEXT, 1, 30),
    None,
    "",
    " \n",
    "a b",
    "A\tB",
    "a",
    "É x",
    "é x",
    "a b",
]
ROWS = [
    *enumerate(TEXTS),
    (None, "a b"),
    (None, "only"),
    (7, generate_text(9, 50)),
    *[(500, "2x")] * 2,
]


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def links(sets, percent):
    return {
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    }


def brute_force_components(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    labels, degree = list(range(len(rows))), Counter()
    for i, j in links(sets, percent):
        degree.update((i, j))
        labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [row[0] for row, other in zip(rows, labels) if other == label]
        for label in labels
    ]
    return [
        (
            row[0],
            len(sets[i]),
            min(set(member_ids[i]) - {None}, default=None),
            degree[i],
        )
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("width, percent, sets_per_task", [(3, 90, 1000), (5, 80, 12)])
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, sets_per_task
):
    docs_df = documents(spark, ROWS)
    result_df = jaccard_join(
        docs_df, width, percent / 100, region_load=sets_per_task * SET_LOAD
    )
    assert collect_row_counts(result_df, *COLUMNS) == Counter(
        brute_force_components(ROWS, width, percent)
    )


def test_pivot_pruning_preserves_components(spark, every_repeat_is_hot):
    result_df = jaccard_join(
        documents(spark, ROWS), 3, 0.9, False, region_load=20 * SET_LOAD
    )
    assert collect_row_counts(result_df, *COLUMNS[:3]) == Counter(
        row[:3] for row in brute_force_components(ROWS, 3, 90)
    )


def test_near_duplicates_of_one_document_skip_pairwise_comparison(spark, monkeypatch):
    original = generate_text(8, 150)
    rows = [
        *((seed, mutate_text(original, seed, 2)) for seed in range(600)),
        (600, original),
    ]
    join_regions = operator._join_regions
    input_row_counts = []

    def spy_join_regions(regions, space):
        input_row_counts.append(regions.count())
        return join_regions(regions, space)

    monkeypatch.setattr(operator, "_join_regions", spy_join_regions)
    result_df = jaccard_join(
        documents(spark, rows), 3, 0.9, False, region_load=20 * SET_LOAD
    )
    assert collect_row_counts(result_df, "component_id") == {(0,): len(rows)}
    assert input_row_counts[0] < len(rows)


@pytest.mark.parametrize("percent", [60, 80, 90, 97, 100])
def test_voronoi_recursion_emits_each_linked_pair_once(percent):
    texts = [text for text in TEXTS if text and text.strip() and text != LONG_TEXT]
    random.Random(percent).shuffle(texts)
    sets = shingle_sets([text.encode() for text in texts], 3)
    leaves = list(
        JaccardSpace(Fraction(percent, 100)).join(
            sets, np.zeros(len(sets), np.int64), 0
        )
    )
    pair_counts = Counter(
        tuple(members[pair])
        for members, adjacency in leaves
        for pair in np.argwhere(np.triu(adjacency))
    )
    assert pair_counts == dict.fromkeys(
        links([shingles(text, 3) for text in texts], percent), 1
    )
    assert len(leaves) > 1 or percent < 80


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    base_text = generate_text(6, 300)
    rows = [
        (4, base_text),
        (2, mutate_text(base_text, 1, 1)),
        (3, "other"),
        (3, "other"),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 3, 5, 6]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_shuffled_chain_forms_one_component(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges_df = create_df(
        spark, "a long, b long", [*itertools.pairwise(chain), (50, 51), (60, 60)]
    )
    with corpus.working_tables(spark) as materialize:
        root_by_node = dict(
            components.find_component_roots(edges_df, materialize).collect()
        )
    assert root_by_node == {**dict.fromkeys(range(1, 40), 0), 51: 50}
