"""Tests that hot keys are detected and distributed across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from pathcredit.operators.journeys import Selection, touchpoint_struct
from pathcredit.operators.ordered import (
    MAX_TOP_ROWS,
    OrderedGroups,
    get_top_rows,
    max_aggregate,
    min_aggregate,
    with_global_row_number,
    total,
)
from pathcredit.operators.skew import (
    HOT_KEY_ROWS,
    find_hot_keys,
    fits_broadcast,
    join_hot_keys,
    lookup_join,
    with_group_totals,
)
from pathcredit.session import settings
from pathcredit.sources.inputs import Inputs
from tests.comparison import assert_rows_equal
from tests.helpers import create_df

ROWS = [
    ("hot" if n % 3 == 0 else f"k{n % 50}", n, None if n % 7 == 0 else n % 11)
    for n in range(600)
]


@pytest.fixture
def rows(spark):
    return create_df(spark, "key string, id long, value long", ROWS)


@pytest.fixture
def hot(rows, hot_keys):
    return find_hot_keys(rows, ["key"])


@pytest.fixture
def separate_partitions(spark):
    """Disable AQE coalescing, which would reduce tables this small to a single partition."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_sampling_detects_hot_key(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    hot = find_hot_keys(df, ["key"])
    assert [key.rows for key in hot.keys] == [pytest.approx(300_000, rel=0.15)]
    assert_rows_equal(hot.heavy(df).groupBy("key").count(), [(-1, 300_000)])


def test_small_tables_have_no_hot_keys(rows):
    assert not find_hot_keys(rows, ["key"])


def test_hot_key_count_is_capped_based_on_partition_count(spark, rows):
    with settings(spark, {HOT_KEY_ROWS: "1"}):
        hot = find_hot_keys(rows, ["key"])
    assert len(hot.keys) == 32
    assert hot.keys[0].rows == 200


def test_hot_key_detection_accounts_for_join_fanout(spark, rows, hot_keys):
    right_df = create_df(spark, "key string", [("k1",)] * 5)
    hot = find_hot_keys(rows, ["key"], right_df)
    assert_rows_equal(hot.heavy(rows).select("key").distinct(), [("hot",), ("k1",)])


def test_lookup_join_and_group_totals_handle_hot_and_regular_keys(spark, rows, hot):
    labels = {"hot": 1, "k1": 2}
    joined = lookup_join(
        rows, create_df(spark, "key string, label long", labels.items()), hot, "left"
    )
    sizes = Counter(key for key, _, _ in ROWS)
    assert_rows_equal(
        with_group_totals(joined, hot, size=F.count("*")),
        [(*row, labels.get(row[0]), sizes[row[0]]) for row in ROWS],
    )


@pytest.mark.parametrize("partner_count", [1, 40, 2000])
def test_hot_key_join_emits_each_pair_once_and_balances_partitions(
    spark, hot_keys, partner_count
):
    right_df = spark.range(partner_count).selectExpr("'hot' AS key", "id AS partner")
    left_df = spark.range(600, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "id"
    )
    joined = join_hot_keys(
        left_df, right_df, find_hot_keys(left_df, ["key"], right_df), "id", "partner"
    )
    partition_sizes = joined.groupBy(spark_partition_id()).count().collect()
    pair_count = 200 * partner_count
    assert (
        sum(count for _, count in partition_sizes)
        == joined.distinct().count()
        == pair_count
    )
    assert max(count for _, count in partition_sizes) < pair_count / 4


@pytest.mark.parametrize("purchases, few", [(20, True), (None, False)])
def test_both_hot_user_strategies_match_default_plan(
    spark, awkward_data, purchases, few
):
    inputs = Inputs(spark, awkward_data)
    selection = Selection(max_conversions=purchases)
    baseline = inputs.journeys(selection)
    with settings(spark, {HOT_KEY_ROWS: "30"}):
        skew_aware = inputs.journeys(selection)
    assert (
        not baseline.hot_users
        and skew_aware.hot_users
        and skew_aware.hot_users.have_few_partners() == few
    )

    def iter_results(journeys):
        yield journeys.pairs({"n": F.count("*")}, {"top": F.max("n")}, numbered=True)
        yield journeys.summarize(
            ["channel_name"], first=min_aggregate(touchpoint_struct()), n=total(lit(1))
        )

    for actual, expected in zip(iter_results(skew_aware), iter_results(baseline)):
        assert_rows_equal(actual, expected.collect())


def test_running_aggregates_carry_across_slices(rows, hot):
    value = col("value")
    groups = OrderedGroups.of(rows, hot, ["id"])
    assert groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 20

    def get_values(key, ids):
        return [v for k, n, v in ROWS if k == key and n in ids and v is not None]

    result = (
        groups.before(so_far=total(value), peak=max_aggregate(value))
        .after(lowest=min_aggregate(value))
        .overall(everything=total(value))
    )
    assert_rows_equal(
        result.rows(),
        [
            (
                key,
                n,
                v,
                sum(get_values(key, range(n))),
                max(get_values(key, range(n)), default=None),
                min(get_values(key, range(n + 1, 600)), default=None),
                sum(get_values(key, range(600))),
            )
            for key, n, v in ROWS
        ],
    )


def test_global_row_number_follows_sort_order(rows, separate_partitions):
    numbered = with_global_row_number(rows, ["key", "id"])
    assert_rows_equal(
        numbered, [(*row, row_number) for row_number, row in enumerate(sorted(ROWS), 1)]
    )


def test_large_top_n_result_spans_multiple_partitions(spark, separate_partitions):
    limit = MAX_TOP_ROWS + 1
    top_df = get_top_rows(spark.range(2 * limit, 0, -1), ["id"], limit)
    assert_rows_equal(top_df.agg(F.count("*"), F.max("id")), [(limit, limit)])
    assert top_df.select(spark_partition_id()).distinct().count() > 1


def test_fits_broadcast_uses_byte_size_not_row_count(spark, rows):
    assert fits_broadcast(rows)
    assert not fits_broadcast(
        spark.range(400).selectExpr("repeat(string(id), 50000) AS label")
    )
