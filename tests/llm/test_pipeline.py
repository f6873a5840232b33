import pytest

import corpus_pipeline
from pathcredit.llm import corpus, tables
from tests.helpers import create_df
from tests.llm.texts import mutate_text, generate_text, with_conflicting_columns

STORY = generate_text(1, 300)
ITEM = generate_text(2, 20)
ROWS = [
    (1, STORY, "en"),
    (2, STORY, "en"),
    (3, mutate_text(STORY, 1, 2), None),
    (4, f"{generate_text(3, 50)} {ITEM}", "en"),
    (5, generate_text(4, 40_000), "en"),
    (6, None, "en"),
    (7, "", None),
    (8, "12 34", "en"),
    *[(9, generate_text(5, 30), "en")] * 2,
    (None, generate_text(6, 30), "en"),
]


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_inputs(rows):
        docs_df = with_conflicting_columns(
            create_df(spark, "doc_id long, text string, lang string", rows)
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = create_df(spark, "item_id long, text string", [(0, ITEM)])
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_inputs


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, folder_with):
    input_dir = folder_with(ROWS)
    docs_df = input_df = tables.documents(spark, input_dir)
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = corpus.stored(stage(spark, docs_df, input_dir))
        doc_ids_by_stage[name] = sorted(row.doc_id or 0 for row in docs_df.collect())
    assert set(doc_ids_by_stage.pop("packing")) == {0, 2, 5, 9}
    assert doc_ids_by_stage == {
        "language_id": [0, 1, 2, 3, 4, 5, 9, 9],
        "exact_dedup": [0, 2, 3, 4, 5, 9],
        "jaccard_join": [0, 2, 4, 5, 9],
        "decontamination": [0, 2, 5, 9],
    }


def test_empty_input_produces_no_sequences(spark, folder_with):
    assert corpus_pipeline.run(spark, folder_with([])).count() == 0
