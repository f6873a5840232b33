"""Tests for physical plan properties that affect performance on large inputs."""

import contextlib
import io

import pytest

from pathcredit.catalog import all_queries
from pathcredit.operators.report import channel_report, build_session_ledger
from pathcredit.plans.incremental import get_buyer_sessions
from pathcredit.schemas import INPUT_TABLES
from pathcredit.session import settings
from pathcredit.sources.store import Store

QUERIES = all_queries()
JOURNEY_QUERIES = [
    "customer_journeys",
    "touchpoints",
    "group_journeys",
    "engagement_attribution",
    "position_based_attribution",
    "time_decay_attribution",
]


@pytest.fixture
def plan_of(spark, small_data):
    """Provide a function that returns a query's physical plan with auto-broadcast disabled."""

    def explain_query(name: str) -> str:
        output = io.StringIO()
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
        with settings(spark, conf), contextlib.redirect_stdout(output):
            QUERIES[name].run(spark, small_data).explain()
        return output.getvalue()

    return explain_query


@pytest.mark.parametrize("name", JOURNEY_QUERIES)
def test_journey_queries_reuse_join_partitioning(plan_of, name):
    assert plan_of(name).count("Exchange ") == 2


def test_report_scans_each_table_once_and_prunes_columns(plan_of):
    plan = plan_of("channel_report")
    assert plan.count("FileScan") == 4
    assert "struct<session_id:string,event_date:string,channel_name:string>" in plan
    assert "struct<conv_id:string,revenue:double>" in plan


def test_report_uses_skew_join_for_hot_conversion(spark, capsys):
    ids = spark.range(60_000, numPartitions=8)
    credit = ids.selectExpr(
        "if(id % 3 = 0, 0, id) AS conv_id", "id AS session_id", "rand(1) AS ihc"
    )
    ledger = build_session_ledger(
        ids.selectExpr("id AS session_id", "'Ads' AS channel_name", "'' AS event_date"),
        ids.selectExpr("id AS session_id", "1D AS cost"),
        credit,
        ids.selectExpr("id AS conv_id", "1D AS revenue"),
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(spark, skew_conf):
        report = channel_report(ledger)
        assert report.collect()[0].cost == 60_000
        report.explain()
    assert "SortMergeJoin(skew=true) [conv_id" in capsys.readouterr().out


def test_rescoring_filters_out_other_users_sessions_before_shuffle(
    spark, medium_data, shop, capsys
):
    store = Store.sandbox(spark, medium_data, *INPUT_TABLES)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        get_buyer_sessions(store, shop.conversions(), shop.sessions()).explain()
    plan = capsys.readouterr().out
    assert "LeftSemi, BuildRight" in plan and "hashpartitioning" not in plan


def test_date_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(conv_date,2024-03-11)" in plan_of(
        "filter_conversion_dates"
    )


@pytest.mark.parametrize(
    "name",
    ["classify_scoring_responses", "unpack_scoring_responses", "scoring_coverage_gaps"],
)
def test_reply_is_parsed_once(plan_of, name):
    assert plan_of(name).count("regexp_replace(body") == 1


@pytest.mark.parametrize(
    "name",
    [
        *JOURNEY_QUERIES,
        "attribution_model_comparison",
        "channel_transitions",
        "duplicate_sessions",
        "engagement_funnel",
        "revenue_reconciliation",
        "scoring_service_health",
        "stored_credit_audit",
    ],
)
def test_hot_key_plans_avoid_python_udfs_cross_joins_and_single_partition(
    plan_of, hot_keys, name
):
    plan = plan_of(name)
    for operator in ("Python", "Pandas", "Cartesian", "NestedLoop", "SinglePartition"):
        assert operator not in plan
