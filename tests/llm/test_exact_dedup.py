import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from pathcredit.llm import corpus, exact_dedup
from pathcredit.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.texts import collect_row_counts, documents, generate_text

LONG_TEXT = generate_text(1, 100_000)
ROWS = [
    *((i, "hot" if i % 3 == 0 else f"text {i % 70}") for i in range(300)),
    (300, None),
    (301, ""),
    (302, " "),
    (303, "Hot"),
    (-5, "hot"),
    (None, "hot"),
    (None, "alone"),
    (304, LONG_TEXT),
    (305, LONG_TEXT),
    (306, LONG_TEXT + "."),
    (307, "twice"),
    (307, "twice"),
    (307, "same id"),
]


@pytest.mark.parametrize("largest, fan_in", [(False, 2), (True, 4)])
def test_merge_tree_matches_group_by_text(spark, every_repeat_is_hot, largest, fan_in):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = (max if largest else min)(
            (i for i in ids if i is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).digest()
        for index, doc_id in enumerate(ids):
            expected[
                doc_id, keep_id, len(ids), index == ids.index(keep_id), digest
            ] += 1

    docs_df = documents(spark, ROWS).repartition(7)
    result_df = find_exact_duplicates(docs_df, largest, fan_in=fan_in, run_length=8)
    assert (
        collect_row_counts(
            result_df, "doc_id", "keep_id", "group_size", "kept", "digest"
        )
        == expected
    )


def test_deduplicates_by_text_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.text or "" for row in deduplicated_df.collect()) == sorted(
        {t or "" for _, t in ROWS}
    )


def test_detects_hash_collisions(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    texts_df = corpus.select_texts(docs_df).withColumn("text_hash", lit(0))
    duplicates_df = texts_df.selectExpr(
        "doc_id", "text_hash", "X'00' AS digest", "2 AS group_size"
    )
    assert exact_dedup._find_hash_collisions(texts_df, duplicates_df).count() == 1


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
