"""Tests that journey summaries scale their partition count with the number of journeys."""

from pyspark.sql.functions import spark_partition_id

from pathcredit.analytics.queries import lookback_sensitivity
from pathcredit.operators import journeys
from pathcredit.operators.ordered import count_aggregate
from tests.comparison import assert_rows_equal


def test_partition_size_stays_bounded_for_many_journeys(spark, two_partitions):
    users_df = spark.range(300_000, numPartitions=2).selectExpr("string(id) AS user_id")
    conversions_df = users_df.selectExpr(
        "*",
        "user_id AS conv_id",
        "'2024-01-02' AS conv_date",
        "'00:00:00' AS conv_time",
    )
    sessions_df = users_df.selectExpr(
        "*",
        "user_id AS session_id",
        "'2024-01-01' AS event_date",
        "'00:00:00' AS event_time",
    )
    summary_df = journeys.Journeys.of(conversions_df, sessions_df).summarize(
        sessions=count_aggregate()
    )
    with_partition_id_df = summary_df.withColumn("task", spark_partition_id())
    partition_sizes = dict(
        with_partition_id_df.groupBy("task").sum("sessions").collect()
    ).values()
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 55_000


def test_repartitioning_does_not_change_lookback_sensitivity(
    spark, awkward_data, hot_keys, monkeypatch
):
    expected_rows = lookback_sensitivity(spark, awkward_data).collect()
    monkeypatch.setattr(journeys, "JOURNEYS_PER_TASK", 10)
    assert_rows_equal(
        lookback_sensitivity(spark, awkward_data), list(map(tuple, expected_rows))
    )
