"""Tests for packing journeys into batches and writing their request bodies."""

import json
import random
from collections import defaultdict

import pytest

from pathcredit.operators.journeys import Journeys
from pathcredit.operators.sql import TOUCHPOINTS
from pathcredit.schemas import CONVERSIONS, FLAGS
from pathcredit.scoring.batching import BatchLimits, pack_batches
from pathcredit.scoring.payloads import batch_touchpoints, read_requests, write_requests
from pathcredit.scoring.queries import build_scoring_requests
from pathcredit.session import settings
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.helpers import create_df


def get_batch_numbers(spark, sizes, limits, blocks=None):
    rows = [(f"c{index:05d}", size) for index, size in enumerate(sizes)]
    journeys = create_df(spark, "conversion_id string, n_sessions long", reversed(rows))
    return [
        row.batch_no for row in sorted(pack_batches(journeys, limits, blocks).collect())
    ]


def pack_sequentially(sizes, limits):
    batches = [[]]
    for size in sizes:
        candidate = [*batches[-1], size]
        exceeds_limits = len(candidate) > limits.journeys or sum(candidate) > (
            limits.sessions or sum(candidate)
        )
        batches[-1:] = (
            [batches[-1], [size]] if exceeds_limits and batches[-1] else [candidate]
        )
    return [batch_no for batch_no, batch in enumerate(batches) for _ in batch]


@pytest.mark.parametrize(
    "sizes, limits, expected",
    [
        ([2, 1, 1], BatchLimits(2, None), [0, 0, 1]),
        ([2, 2, 1], BatchLimits(10, 3), [0, 1, 1]),
        ([2, 2, 1, 5, 1], BatchLimits(10, 3), [0, 1, 1, 2, 3]),
        ([2, 2, 1, 5, 1], BatchLimits(0, 3), [0, 0, 0, 0, 0]),
        ([500, 500, 500], BatchLimits(2, -1), [0, 0, 1]),
        ([], BatchLimits(), []),
    ],
)
def test_batches_split_on_journey_or_session_limit(spark, sizes, limits, expected):
    assert get_batch_numbers(spark, sizes, limits) == expected


@pytest.mark.parametrize(
    "limits, blocks",
    [
        (BatchLimits(), 7),
        (BatchLimits(5, 30), 16),
        (BatchLimits(1, 1), 3),
        (BatchLimits(7, None), 8),
        (BatchLimits(400, 9_000), 16),
    ],
)
def test_blockwise_packing_matches_sequential_packing(spark, limits, blocks):
    sizes = random.Random(blocks).choices(
        [1, 1, 1, 2, 3, 5, 8, 13, 30, 200, 201], k=1500
    )
    assert get_batch_numbers(spark, sizes, limits, blocks) == pack_sequentially(
        sizes, limits
    )


def test_requests_contain_complete_journeys_within_batch_limits(
    spark, awkward_data, hot_keys
):
    parsed = build_scoring_requests(spark, awkward_data)
    position_expr = "row_number() OVER (PARTITION BY conversion_id ORDER BY t.timestamp, session_id)"
    expected_sql = f"SELECT {position_expr} AS position, * FROM ({TOUCHPOINTS}) t WHERE conversion_id <> ''"
    assert_matches_sql(parsed.drop("request_id"), expected_sql, awkward_data)

    requests = defaultdict(list)
    for row in parsed.collect():
        requests[row.request_id].append(row.conversion_id)
    assert all(len(ids) <= 200 or len(set(ids)) == 1 for ids in requests.values())
    assert sum(map(len, requests.values())) / len(requests) >= 100


@pytest.mark.parametrize(
    "redistribution, passed_on",
    [
        ({"to": ["a", 1, None]}, {"to": ["a", 1, None]}),
        ('{"share": 0.5}', {"share": 0.5}),
        ({"conversion_id": "c1"}, {"conversion_id": "c1"}),
        ({}, None),
        ("[1]", None),
        ("not json", None),
    ],
)
def test_redistribution_is_included_only_if_non_empty_object(
    spark, shop, tmp_path, redistribution, passed_on
):
    batched = batch_touchpoints(shop.journeys(), BatchLimits(0))
    write_requests(batched, str(tmp_path / "out"), redistribution)
    (body,) = read_request_bodies(tmp_path / "out")
    assert len(body.pop("customer_journeys")) == 8
    assert body == ({"redistribution_parameter": passed_on} if passed_on else {})
    assert read_requests(spark, str(tmp_path / "out")).count() == 8


def read_request_bodies(output_dir):
    lines = (
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().split("\n")
    )
    return [json.loads(line) for line in lines if line]


def test_long_journey_is_written_in_full_without_materializing_as_single_value(
    spark, tmp_path
):
    sessions = spark.range(60_000).selectExpr(
        "string(100000 + id) AS session_id",
        "if(id < 2, string(id), 'long') AS user_id",
        "'2024-01-01' AS event_date",
        "'10:00:00.' || string(999999 - id) AS event_time",
        "'Ads' AS channel_name",
        *(f"0 AS {flag}" for flag in FLAGS),
    )
    conversions = [
        (user, user, "2024-01-02", "10:00:00", 1.0) for user in ("0", "1", "long")
    ]
    journeys = Journeys.of(create_df(spark, CONVERSIONS, conversions), sessions)
    write_requests(batch_touchpoints(journeys), str(tmp_path / "out"))
    sizes = sorted(
        len(body["customer_journeys"]) for body in read_request_bodies(tmp_path / "out")
    )
    assert sizes == [2, 59_998]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        journey_df = read_requests(spark, str(tmp_path / "out")).filter(
            "conversion_id = 'long'"
        )
        ordered_count_expr = "count_if(position + session_id = 160000)"
        assert_rows_equal(
            journey_df.selectExpr("count(DISTINCT request_id)", ordered_count_expr),
            [(1, 59_998)],
        )
