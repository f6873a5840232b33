"""Stages over small intermediate tables must not launch one task per shuffle partition."""

import pytest

from pathcredit.llm import corpus
from pathcredit.llm.decontamination import find_leaks
from pathcredit.llm.jaccard_join import jaccard_join
from pathcredit.session import settings
from tests.helpers import create_df, tasks_per_stage
from tests.llm.texts import documents, mutate_text, generate_text

PARTITIONS = 37
TEXT = generate_text(1, 300)
ROWS = [
    (1, TEXT),
    (2, mutate_text(TEXT, 1, 1)),
    (3, mutate_text(TEXT, 2, 1)),
    (4, generate_text(2, 300)),
]


@pytest.fixture
def many_partitions(spark, few_partitions):
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


def assert_groups(spark):
    components_df = jaccard_join(documents(spark, ROWS)).select(
        "doc_id", "component_id"
    )
    assert dict(components_df.collect()) == {1: 1, 2: 1, 3: 1, 4: 4}


def assert_leaks(spark):
    benchmark_df = create_df(spark, "item_id long, text string", [(7, ROWS[3][1])])
    leaks_df = find_leaks(documents(spark, ROWS), benchmark_df).select(
        "doc_id", "item_id"
    )
    assert leaks_df.collect() == [(4, 7)]


@pytest.mark.parametrize("job", [assert_groups, assert_leaks])
def test_few_stages_use_all_shuffle_partitions(spark, many_partitions, job):
    with tasks_per_stage(spark) as task_counts:
        job(spark)
    assert 1 <= sum(count >= PARTITIONS for count in task_counts) <= 7


@pytest.mark.parametrize("job", [assert_groups, assert_leaks])
def test_results_unchanged_without_small_table_coalescing(spark, monkeypatch, job):
    monkeypatch.setattr(corpus, "SMALL_TABLE_BYTES", 0)
    job(spark)


@pytest.mark.parametrize("bound", ["SMALL_TABLE_BYTES", "SMALL_TABLE_ROWS"])
def test_table_above_either_threshold_is_not_coalesced(spark, monkeypatch, bound):
    df = spark.range(100, numPartitions=4)
    with corpus.working_tables(spark, coalesce_small=True) as materialize:
        assert materialize(df).rdd.getNumPartitions() == 1
        monkeypatch.setattr(corpus, bound, 99)
        assert materialize(df).rdd.getNumPartitions() > 1
