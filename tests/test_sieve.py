"""Tests for prefiltered table reads when changes or lookup keys are too large to broadcast."""

import pytest

from pathcredit.operators import sieve
from pathcredit.plans.queries import scheduled_report_refresh
from pathcredit.schemas import LONG, TableSpec
from pathcredit.session import settings
from tests.comparison import assert_rows_equal
from tests.helpers import create_df

VISITS = TableSpec("visits", {"id": LONG, "owner": LONG}, key=("id",))


def create_linked_table(store, df, base_dir):
    df.write.parquet(str(base_dir / "input"))
    table = store.table(VISITS)
    table.link(str(base_dir / "input"))
    return table


def count_output_and_shuffle_rows(df):
    """Return a query's output row count and shuffled row count, excluding broadcasts."""

    def count_shuffled(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        written = metric.get().value() if metric.isDefined() else 0
        return written + sum(
            count_shuffled(children.apply(n)) for n in range(children.size())
        )

    return df.toArrow().num_rows, count_shuffled(
        df._jdf.queryExecution().executedPlan()
    )


def test_read_after_large_upsert_does_not_shuffle_unchanged_rows(
    spark, store, tmp_path
):
    table = create_linked_table(
        store, spark.range(600_000).selectExpr("id", "id AS owner"), tmp_path
    )
    table.upsert(spark.range(590_000, 620_000).selectExpr("id", "-1 AS owner"))
    owners = spark.range(30_000).toDF("owner")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        output_count, shuffle_count = count_output_and_shuffle_rows(table.read())
        assert output_count == 620_000 and 0 < shuffle_count < 100_000
        output_count, shuffle_count = count_output_and_shuffle_rows(
            table.candidates(owners)
        )
        assert 30_000 <= output_count < 45_000 and shuffle_count < 100_000


@pytest.mark.parametrize("words", [1, 1000])
def test_reads_are_correct_regardless_of_bloom_filter_saturation(
    spark, store, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MANY_KEYS", 1)
    monkeypatch.setattr(sieve, "_MAX_WORDS", words)
    unchanged = [(None, 1), (1, 1), (1, 1), (2, None), (3, 2)]
    inserted = [(n, 3) for n in range(10, 200)]
    table = create_linked_table(
        store, create_df(spark, VISITS, [*unchanged, (4, 1), (5, 1), (6, 2)]), tmp_path
    )
    table.upsert(create_df(spark, VISITS, [(4, 1), (6, 1), *inserted]))
    table.upsert(
        create_df(spark, VISITS, [(4, 2)]), deletes=create_df(spark, "id long", [(5,)])
    )
    expected = [*unchanged, (4, 2), (6, 1), *inserted]
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        expected, key=str
    )
    candidates = list(
        map(tuple, table.candidates(create_df(spark, "owner int", [(1,)])).collect())
    )
    assert set(candidates) <= set(expected)
    assert sorted((key for key, owner in candidates if owner == 1), key=str) == [
        1,
        1,
        6,
        None,
    ]


def test_bloom_filter_does_not_change_refreshed_report(
    spark, awkward_data, monkeypatch
):
    expected = scheduled_report_refresh(spark, awkward_data).collect()
    monkeypatch.setattr(sieve, "MANY_KEYS", 1)
    assert_rows_equal(
        scheduled_report_refresh(spark, awkward_data), list(map(tuple, expected))
    )
