"""Test journeys, touchpoints, credit and the channel report against hand-computed results."""

import pytest
from pyspark.sql.functions import lit

from pathcredit.functions.instants import epoch_second, hour_text, monday_of
from pathcredit.operators import credit, models, report, touchpoints
from pathcredit.operators.journeys import Journeys, Selection
from pathcredit.schemas import CONVERSIONS, CREDIT, SESSIONS
from pathcredit.session import settings
from tests.comparison import assert_rows_equal
from tests.helpers import create_df
from tests.samples import SHOP_CREDIT, SHOP_REPORT


def build_single_journey(spark, *sessions, at=("2024-01-10", "12:00:00")):
    """Build one user's journey from (session ID, date, time, holder flag) tuples."""
    rows = [
        (session_id, "u", date, time, "Ads", holder, 0, 0)
        for session_id, date, time, holder in sessions
    ]
    conversion_df = create_df(spark, CONVERSIONS, [("c", "u", *at, 10.0)])
    return Journeys.of(conversion_df, create_df(spark, SESSIONS, rows))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_zero_padded_timestamps(spark, ansi):
    cases = [
        ("1970-01-02", "00:00:01", 86_401),
        ("1969-12-31", "23:59:59.999", -1),
        ("2024-02-29", "23:59:59.123456789012", 1_709_251_199),
        ("9999-12-31", "23:59:59", 253_402_300_799),
        ("2023-02-29", "10:00:00", None),
        ("2024-1-05", "10:00:00", None),
        (" 2024-01-05", "10:00:00", None),
        ("2024-01-05", "9:00:00", None),
        ("2024-01-05", "24:00:00", None),
        ("2024-01-05", "10:00:00\n", None),
        ("2024-01-05", None, None),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_df(spark, "d string, t string, expected long", cases)
        assert_rows_equal(df.select("d", "t", epoch_second("d", "t")), cases)


def test_date_arithmetic_handles_pre_epoch_dates(spark):
    result = spark.range(1).select(
        hour_text(lit(-1)), monday_of(lit(0)), monday_of(lit(4))
    )
    assert_rows_equal(result, [("1969-12-31 23", -3, 4)])


def test_excludes_session_in_same_second_as_conversion(spark):
    journeys = build_single_journey(
        spark,
        ("before", "2024-01-10", "11:59:59.9", 0),
        ("same", "2024-01-10", "12:00:00.1", 0),
        ("unreadable", "2024-01-09", "noon", 0),
        at=("2024-01-10", "12:00:00.9"),
    )
    assert_rows_equal(journeys.pairs().select("session_id"), [("before",)])


@pytest.mark.parametrize(
    "selection, expected",
    [
        (Selection(), "c1 c2 c3 c4"),
        (Selection("", "", 0), "c1 c2 c3 c4"),
        (Selection(max_conversions=-1), "c1 c2 c3 c4"),
        (Selection(max_conversions=2), "c1 c3"),
        (Selection(end_date="2023-09-01"), "c1 c3"),
        (Selection("2023-09-02", "2023-09-02"), "c2 c4"),
        (Selection("2023-09-02", max_conversions=1), "c4"),
    ],
)
def test_selection_applies_date_filter_before_limit(shop, selection, expected):
    selected_df = selection.apply(shop.conversions()).select("conv_id")
    assert_rows_equal(selected_df, zip(expected.split()))


def test_journey_limit_skips_conversions_without_sessions(shop):
    session_counts_df = shop.journeys().first(3).pairs().groupBy("conv_id").count()
    assert_rows_equal(session_counts_df, [("c1", 2), ("c2", 4), ("c4", 2)])


def test_touchpoints_flag_last_session_and_break_ties_by_id(shop):
    assert_rows_equal(
        touchpoints.to_touchpoints(shop.journeys()).filter("conversion_id != 'c2'"),
        [
            ("c1", "s1", "2023-08-31 10:00:00", "Email", 1, 0, 0, 0),
            ("c1", "s2", "2023-09-01 11:00:00", "Search", 0, 1, 1, 0),
            ("c4", "s6", "2023-09-02 07:00:00", "Email", 0, 0, 0, 0),
            ("c4", "s7", "2023-09-02 07:00:00", "Direct", 0, 1, 1, 0),
        ],
    )


def test_long_journeys_are_paginated(shop):
    pages = touchpoints.nest_journeys(shop.journeys(), page_size=3).filter(
        "conversion_id = 'c2'"
    )
    assert_rows_equal(
        pages.select(
            "n_sessions", "page", "touchpoints.session_id", "touchpoints.conversion"
        ),
        [(4, 0, ["s1", "s2", "s3"], [0, 0, 0]), (4, 1, ["s4"], [1])],
    )


def test_engagement_credit_and_channel_report(shop):
    credit_df = models.engagement_credit(shop.journeys()).select(CREDIT.columns)
    assert_rows_equal(credit_df, SHOP_CREDIT)
    ledger_df = report.build_session_ledger(
        shop.sessions(), shop.costs(), credit_df, shop.conversions()
    )
    assert_rows_equal(report.with_ratios(report.channel_report(ledger_df)), SHOP_REPORT)


def test_credit_is_split_equally_without_positive_weights(spark):
    journeys = build_single_journey(
        spark, ("a", "2024-01-01", "10:00:00", -1), ("b", "2024-01-02", "10:00:00", -3)
    )
    assert_rows_equal(
        models.engagement_credit(journeys).select("ihc"), [(0.5,), (0.5,)]
    )


def test_credit_is_normalized_before_dropping_empty_session_ids(spark):
    journeys = build_single_journey(
        spark, ("", "2024-01-01", "10:00:00", 2), ("b", "2024-01-02", "10:00:00", 0)
    )
    assert_rows_equal(
        models.engagement_credit(journeys).select("session_id", "ihc"), [("b", 0.25)]
    )


def test_time_decay_does_not_underflow_for_very_old_sessions(spark):
    journeys = build_single_journey(
        spark, ("a", "1970-01-01", "00:00:00", 0), ("b", "1970-01-08", "00:00:00", 0)
    )
    assert_rows_equal(
        models.time_decay_credit(journeys).select("session_id", "ihc"),
        [("a", 1 / 3), ("b", 2 / 3)],
    )


def test_normalize_scores_accepts_either_conversion_id_column(spark):
    scores_df = create_df(
        spark,
        "conversion_id string, conv_id string, session_id string, ihc double",
        [
            ("c1", None, "s1", 0.4),
            (None, "c1", "s2", 0.6),
            ("b", "a", "s3", None),
            ("b", "", "s4", 0.1),
            ("b", None, "", 0.1),
        ],
    )
    assert_rows_equal(
        credit.normalize_scores(scores_df),
        [("c1", "s1", 0.4), ("c1", "s2", 0.6), ("a", "s3", 0.0)],
    )
    ids_only_df = create_df(spark, "conversion_id long, session_id long", [(1, 2)])
    assert_rows_equal(
        credit.normalize_scores(ids_only_df).select(CREDIT.columns), [("1", "2", 0.0)]
    )


def test_sum_violations_respects_tolerance(spark):
    credit_df = create_df(
        spark,
        CREDIT,
        [("c1", "s1", 0.4), ("c1", "s2", 0.5), ("c2", "s3", 1.0), ("c3", "s4", 0.999)],
    )
    assert_rows_equal(credit.sum_violations(credit_df), [("c1", 0.9)])
    assert_rows_equal(
        credit.sum_violations(credit_df, tolerance=1e-6), [("c1", 0.9), ("c3", 0.999)]
    )
