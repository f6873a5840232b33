"""Test reports, audits and attribution rules against hand-computed results for the shop dataset."""

import pytest

from pathcredit.analytics import queries as analytics
from pathcredit.analytics.reliability import project_mature_revenue
from pathcredit.operators import queries as operators
from pathcredit.quality import queries as quality
from pathcredit.quality.uploads import screen_uploads, screened_uploads
from pathcredit.schemas import CREDIT, UPLOADS
from pathcredit.sources.inputs import Inputs
from tests.comparison import assert_rows_equal
from tests.helpers import create_df
from tests.samples import SHOP_CREDIT, messages, build_shop_tables, write_tables

SEARCH_FILTER = "channel_name = 'Search'"


@pytest.fixture
def shop_with(tmp_path):
    """Return a factory that writes the shop tables, credit and any extra rows to a directory."""

    def write_dataset(credit=SHOP_CREDIT, **extra_rows):
        tables = {**build_shop_tables(), CREDIT.name: credit}
        return write_tables(
            tmp_path,
            tables | {n: tables.get(n, []) + extra_rows[n] for n in extra_rows},
        )

    return write_dataset


def visit(session_id, user, date, channel="Search", time="10:00:00", holder=0):
    return session_id, user, date, time, channel, holder, 0, 0


def test_position_based_and_since_last_purchase_attribution(spark, shop_data):
    keys = [row[:2] for row in SHOP_CREDIT]
    shares = (0.5, 0.5, 0.4, 0.1, 0.1, 0.4, 0.5, 0.5)
    assert_rows_equal(
        operators.position_based_attribution(spark, shop_data),
        [(*key, share) for key, share in zip(keys, shares)],
    )
    assert_rows_equal(
        operators.attribution_since_last_purchase(spark, shop_data),
        [*SHOP_CREDIT[:2], ("c2", "s3", 0.3), ("c2", "s4", 0.7), *SHOP_CREDIT[6:]],
    )


def test_lookback_window_includes_boundary_session(spark, shop_data):
    assert_rows_equal(
        analytics.lookback_sensitivity(spark, shop_data).filter("lookback_days = 1"),
        [
            (1, "Search", 2, 1.7, 135.0),
            (1, "Display", 1, 0.3, 15.0),
            (1, "Email", 1, 0.25, 5.0),
            (1, "Direct", 1, 0.75, 15.0),
        ],
    )


def test_rollup_and_view_through(spark, shop_with):
    data_dir = shop_with()
    assert_rows_equal(
        analytics.channel_report_rollup(spark, data_dir).filter(
            "channel_name IN ('*', 'Search')"
        ),
        [
            ("channel_month", "Search", "2023-09", 16.0, 1.25, 92.5, 12.8, 92.5 / 16),
            ("channel", "Search", "*", 16.0, 1.25, 92.5, 12.8, 92.5 / 16),
            ("month", "*", "2023-08", 0.0, 0.6, 50.0, 0.0, None),
            ("month", "*", "2023-09", 18.5, 2.4, 120.0, 18.5 / 2.4, 120 / 18.5),
            ("total", "*", "*", 18.5, 3.0, 170.0, 18.5 / 3, 170 / 18.5),
        ],
    )
    assert_rows_equal(
        analytics.view_through_report(spark, data_dir).filter(SEARCH_FILTER),
        [
            ("Search", "visit", 2, 9.0, 0.9, 75.0, 10.0, 75 / 9),
            ("Search", "impression", 1, 7.0, 0.35, 17.5, 20.0, 2.5),
        ],
    )


def test_rolling_week_looks_back_six_days(spark, shop_with):
    data_dir = shop_with(session_sources=[visit("s10", "u9", "2023-09-08")])
    assert_rows_equal(
        analytics.channel_rolling_kpis(spark, data_dir).filter("date = '2023-09-08'"),
        [("Search", "2023-09-08", 7.0, 0.35, 17.5, 20.0, 2.5, 75 / 9)],
    )


def test_payback_curve_buyer_credit_and_unconverted_spend(spark, shop_with):
    data_dir = shop_with()
    later_rows = [
        ("Search", days, 16.0, 1.25, 92.5, 92.5 / 16) for days in (1, 3, 7, 14, 30)
    ]
    assert_rows_equal(
        analytics.channel_payback_curve(spark, data_dir).filter(SEARCH_FILTER),
        [("Search", 0, 16.0, 0.95, 77.5, 77.5 / 16), *later_rows],
    )
    assert_rows_equal(
        analytics.new_and_repeat_buyer_credit(spark, data_dir),
        [
            ("Search", 16.0, 0.6, 60.0, 0.65, 32.5, 16 / 0.6),
            ("Email", 0.0, 0.65, 45.0, 0.2, 10.0, 0.0),
            ("Display", 3.5, 0.0, 0.0, 0.15, 7.5, None),
            ("Direct", -1.0, 0.75, 15.0, 0.0, 0.0, -4 / 3),
        ],
    )
    assert_rows_equal(
        analytics.unconverted_spend(spark, data_dir),
        [
            ("Search", 3, 16.0, 1, 5.0, 5 / 16),
            ("Email", 2, 0.0, 0, 0.0, None),
            ("Display", 2, 3.5, 1, 2.0, 2 / 3.5),
            ("Direct", 2, -1.0, 1, 0.0, None),
        ],
    )


def test_anomaly_requires_week_of_history_and_spend_above_3x_median(spark, shop_with):
    costs = dict(enumerate([1.0, 1.0, 1.0, 2.0, 4.0, 4.0, 99.0, 6.0, 9.5], start=1))
    data_dir = shop_with(
        session_sources=[visit(f"d{day}", "u9", f"2023-10-0{day}") for day in costs],
        session_costs=[(f"d{day}", cost) for day, cost in costs.items()],
    )
    anomalies_df = analytics.channel_spend_anomalies(spark, data_dir)
    assert_rows_equal(anomalies_df, [("Search", "2023-10-09", 9.5, 3.0, 9.5 / 3)])


def test_transitions_funnel_and_contact_frequency(spark, shop_data):
    assert_rows_equal(
        analytics.channel_transitions(spark, shop_data),
        [
            ("Email", "Search", 1, 0.5, 90_000.0),
            ("Email", "Direct", 1, 0.5, 0.0),
            ("Search", "Display", 1, 1.0, 3_600.0),
            ("Display", "Search", 1, 0.5, 72_000.0),
            ("Display", "Direct", 1, 0.5, 86_400.0),
        ],
    )
    assert_rows_equal(
        analytics.engagement_funnel(spark, shop_data),
        [("Email", 2, 1, 1, 1), ("Search", 1, 0, 0, 0), ("Display", 1, 0, 0, 0)],
    )
    assert_rows_equal(
        analytics.contact_frequency_response(spark, shop_data),
        [
            ("Email", 1, 2, 2, 1.0, 0.0),
            ("Search", 1, 1, 1, 1.0, 4.0),
            ("Direct", 1, 2, 1, 0.5, -1.0),
            ("Display", 1, 1, 0, 0.0, 2.0),
        ],
    )


def test_cohort_value_accumulates_over_weeks(spark, shop_with):
    data_dir = shop_with(conversions=[("c5", "u3", "2023-09-11", "00:00:00", 30.0)])
    assert_rows_equal(
        analytics.acquisition_cohort_value(spark, data_dir),
        [
            ("Email", "2023-08-28", 0, 2, 2, 170.0, 85.0),
            ("Email", "2023-08-28", 2, 2, 1, 30.0, 100.0),
        ],
    )


def test_future_dated_records_do_not_mark_recent_days_as_mature(spark, shop_with):
    data_dir = shop_with(
        [*SHOP_CREDIT, ("c5", "s10", 1.0)],
        session_sources=[visit("s10", "u9", "2024-09-01", "Email")],
        conversions=[("c5", "u9", "2024-09-01", "12:00:00", 1.0)],
    )
    inputs = Inputs(spark, data_dir)
    tables = (
        inputs.daily_cost(),
        inputs.sessions(),
        inputs.credit(),
        inputs.conversions(),
    )
    assert_rows_equal(
        project_mature_revenue(*tables, as_of="2023-09-02", horizon_days=1).filter(
            SEARCH_FILTER
        ),
        [
            ("Search", "2023-09-01", 9.0, 75.0, 1.0, 75.0, 75 / 9),
            ("Search", "2023-09-02", 7.0, 17.5, 0.8, 21.875, 3.125),
        ],
    )


def test_roas_standard_error_equals_estimate_for_single_buyer(spark, shop_with):
    intervals = analytics.channel_roas_intervals(spark, shop_with()).filter(
        SEARCH_FILTER
    )
    expected = [(1, -0.96 * 92.5 / 16, 2.96 * 92.5 / 16)]
    assert_rows_equal(
        intervals.select("buyers", "roas_low", "roas_high"), expected, tolerance=1e-4
    )


def test_stored_credit_audits(spark, shop_with):
    unmatched_rows = [("c1", "s3", 0.1), ("c1", "gone", 0.2), ("gone", "s1", 1.0)]
    data_dir = shop_with(
        [("c1", "s1", 1.5), *unmatched_rows, ("c4", "s6", 0.5), ("c4", "s7", 0.5)]
    )
    assert_rows_equal(
        quality.stored_credit_audit(spark, data_dir),
        [
            ("c1", "s1", "out_of_range", 1.5),
            ("c1", "s2", "missing", None),
            ("c1", "s3", "outside_journey", 0.1),
            ("c1", "gone", "unknown_session", 0.2),
            ("gone", "s1", "unknown_conversion", 1.0),
        ],
    )
    assert_rows_equal(
        quality.credit_model_gap(spark, data_dir),
        [("Email", 2, 2.0, 0.65, (1.1 + 0.25) / 2), ("Direct", 1, 0.5, 0.75, 0.25)],
    )
    assert_rows_equal(
        quality.revenue_reconciliation(spark, data_dir),
        [
            ("2023-08-31", 1, 30.0, 0.0, 0, 0.0, 1, 30.0),
            ("2023-09-01", 1, 100.0, 160.0, 0, 0.0, 0, 0.0),
            ("2023-09-02", 2, 70.0, 20.0, 1, 50.0, 0, 0.0),
        ],
    )


def test_source_data_audits(spark, shop_with):
    data_dir = shop_with(
        session_sources=[
            visit("s1b", "u1", "2023-09-01", time="11:00:00"),
            visit("", "u9", "2023-02-30", " search", holder=2),
        ],
        conversions=[
            ("c0", "u3", "2023-09-02", "09:00:00", 20.0),
            ("c5", "U1 ", "2023-09-02", "9:00", 7.0),
        ],
    )
    assert_rows_equal(
        quality.source_value_audit(spark, data_dir),
        [
            *(
                ("session_sources", "", r)
                for r in ("empty_id", "unreadable_time", "bad_flag")
            ),
            *(("conversions", "c5", r) for r in ("unreadable_time", "unknown_user")),
            ("session_costs", "s99", "unknown_session"),
        ],
    )
    assert_rows_equal(
        quality.duplicate_sessions(spark, data_dir), [("s2", "s1b", "Search", 4.0, 0.9)]
    )
    assert_rows_equal(
        quality.duplicate_conversions(spark, data_dir), [("c4", "c0", 20.0, 1.0)]
    )
    assert_rows_equal(
        quality.misspelled_buyer_ids(spark, data_dir), [("U1 ", 1, 7.0, "u1", 1)]
    )
    assert_rows_equal(
        quality.channel_label_variants(spark, data_dir), [(" search", 1, 0.0, "Search")]
    )


def test_feed_audits(spark, shop_with):
    recent_row = visit("new", "u", "2024-03-31", time="23:59:00")
    invalid_row = visit("s1", None, "n/a")
    sessions = messages(
        visit("new", "u", "2024-03-31", time="23:00:00"), recent_row, invalid_row
    )
    costs = messages(("new", 1.0), ("s1", None), (None, 1.0))
    data_dir = shop_with(session_feed=sessions + sessions[:1], cost_feed=costs)
    assert_rows_equal(
        quality.constraint_violations(spark, data_dir).filter("n_rows > 0"),
        [
            ("session_feed", "not_null", "user_id", 1),
            ("session_feed", "duplicate_key", "session_id", 2),
            ("cost_feed", "not_null", "session_id", 1),
        ],
    )
    assert_rows_equal(
        quality.feed_lateness_monitor(spark, data_dir),
        [
            ("session_feed", "2024-04-01", 3, 2, 1, 60, 3600, 3600),
            ("cost_feed", "2024-04-01", 2, 1, 1, 60, 60, 60),
        ],
    )


def test_all_rows_of_invalid_upload_are_quarantined(spark, tmp_path):
    def make_row(conversion_id, session_id, hour, conversion_flag):
        return (
            conversion_id,
            session_id,
            f"2024-01-01 {hour}:00:00",
            "Ads",
            0,
            0,
            conversion_flag,
            0,
        )

    valid_rows = [make_row("good", "a", 10, 0), make_row("good", "b", 11, 1)]
    invalid_rows = [
        make_row("early", "a", 10, 1),
        make_row("early", "b", 11, 0),
        *[make_row(None, "a", 25, 1)] * 2,
    ]
    path = str(tmp_path / "screened")
    assert_rows_equal(
        screen_uploads(create_df(spark, UPLOADS, valid_rows + invalid_rows), path),
        [
            ("good", 2, 0, 0, 1, True),
            ("early", 2, 0, 0, 1, False),
            ("", 2, 2, 1, 2, False),
        ],
    )
    assert_rows_equal(screened_uploads(spark, path), valid_rows)
    assert_rows_equal(screened_uploads(spark, path, "quarantined"), invalid_rows)
