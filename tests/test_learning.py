"""Tests for model accuracy on holdout data and for the absence of target leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from pathcredit.learning import queries
from pathcredit.learning.costs import estimate_costs
from pathcredit.learning.forecast import forecast_spend
from pathcredit.learning.linear import LinearModel
from pathcredit.learning.media_mix import media_mix
from pathcredit.learning.propensity import fit_propensity, session_histories
from pathcredit.learning.segments import segment_journeys
from pathcredit.learning.surrogate import fit_surrogate, surrogate_scores
from pathcredit.operators.journeys import Journeys
from pathcredit.schemas import CONVERSIONS, CREDIT, SESSIONS
from pathcredit.sources.inputs import Inputs
from tests import samples
from tests.comparison import assert_rows_equal, run_reference_query
from tests.helpers import create_df

DAILY_COST_SCHEMA = "channel_name string, date string, cost double"


def day(number):
    return (date(2024, 1, 1) + timedelta(number)).isoformat()


def test_surrogate_beats_uniform_baseline_on_holdout_conversions(spark, medium_data):
    pairs = run_reference_query(
        medium_data,
        """SELECT conv_id, session_id, n_sessions, held.ihc AS truth
        FROM pairs LEFT JOIN attribution_customer_journey held USING (conv_id, session_id)
        WHERE conv_date >= '2024-03-04'""",
    )
    merged = (
        queries.learn_scorer_surrogate(spark, medium_data)
        .toPandas()
        .merge(pairs, how="outer")
    )
    assert len(merged) == len(pairs) and (merged.ihc > 0).all()
    np.testing.assert_allclose(merged.groupby("conv_id").ihc.sum(), 1)
    assert (merged.ihc - merged.truth).abs().mean() < 0.6 * (
        1 / merged.n_sessions - merged.truth
    ).abs().mean()


def test_surrogate_does_not_leak_holdout_credit(
    spark, awkward_data, hot_keys, tmp_path
):
    tables = samples.generate_edge_case_tables()
    holdout_ids = {row[0] for row in tables["conversions"] if row[2] >= "2024-03-04"}
    tables[CREDIT.name] = [
        row for row in tables[CREDIT.name] if row[0] not in holdout_ids
    ]
    expected = queries.learn_scorer_surrogate(
        spark, samples.write_tables(tmp_path, tables)
    ).collect()
    assert expected
    assert_rows_equal(
        queries.learn_scorer_surrogate(spark, awkward_data), expected, tolerance=1e-6
    )


def test_surrogate_assigns_equal_shares_without_training_credit(spark, shop):
    model = fit_surrogate(shop.journeys(), create_df(spark, CREDIT, []))
    shares = (
        surrogate_scores(shop.journeys(), model).select("conv_id", "ihc").distinct()
    )
    assert_rows_equal(shares, [("c1", 0.5), ("c2", 0.25), ("c4", 0.5)])


def test_load_returns_latest_saved_model(spark, tmp_path):
    effects = [('a "b"\n', -2.0)]
    effects_df = create_df(spark, "channel_name string, effect double", effects)
    LinearModel().save(spark, tmp_path)
    LinearModel(0.1, {"opens": 1 / 3}, effects_df).save(spark, tmp_path)
    loaded = LinearModel.load(spark, tmp_path)
    assert (loaded.intercept, loaded.weights) == (0.1, {"opens": 1 / 3})
    assert_rows_equal(loaded.channel_effects, effects)


OUTCOME_SQL = """EXISTS (FROM purchases p
    WHERE p.user_id = v.user_id AND conv_ts - session_ts BETWEEN 1 AND 604800)"""


def test_session_history_includes_only_strictly_earlier_events(
    spark, awkward_data, hot_keys
):
    expected = run_reference_query(
        awkward_data,
        f"""SELECT session_id,
            (SELECT count(*) FROM visits e
             WHERE e.user_id = v.user_id AND e.session_ts < v.session_ts),
            (SELECT count(*) FROM purchases p WHERE p.user_id = v.user_id AND conv_ts < session_ts),
            {OUTCOME_SQL}
        FROM visits v""",
    )
    histories = session_histories(Inputs(spark, awkward_data).journeys())
    assert_rows_equal(
        histories.select("session_id", "visits", "purchases", "converted"),
        expected.values.tolist(),
    )


def test_propensity_auc_and_calibration_on_holdout_sessions(spark, medium_data):
    labels = run_reference_query(
        medium_data,
        f"""SELECT session_id, user_id, event_date, {OUTCOME_SQL} AS bought
        FROM visits v WHERE event_date >= '2024-03-01'""",
    )
    merged = (
        queries.conversion_propensity(spark, medium_data)
        .toPandas()
        .merge(labels, how="outer")
    )
    assert len(merged) == len(labels) and merged.probability.between(0, 1).all()
    uncensored = merged[merged.event_date <= "2024-03-24"]
    n_positive = uncensored.bought.sum()
    n_negative = (~uncensored.bought).sum()
    positive_ranks = uncensored.probability.rank()[uncensored.bought]
    auc = (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
    assert auc > 0.65
    assert uncensored.probability.mean() == pytest.approx(
        uncensored.bought.mean(), abs=0.05
    )


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_odds_ratios_minimize_penalized_log_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exposures = run_reference_query(
        data_dir,
        """SELECT DISTINCT user_id, channel_name,
            user_id IN (SELECT user_id FROM purchases) AS bought
        FROM visits v
        ANTI JOIN purchases p ON p.user_id = v.user_id AND conv_ts <= session_ts""",
    )
    features = pd.crosstab(exposures.user_id, exposures.channel_name)
    labels = exposures.groupby("user_id").bought.first().to_numpy(float)
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0] + [0.001] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (p * (1 - p)) @ design / len(p) + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (p - labels) / len(p) + ridge @ weights
        )

    counts = features.sum().tolist(), features[labels == 1].sum().tolist()
    expected = zip(features.columns, *counts, np.exp(weights[1:]).tolist())
    assert_rows_equal(
        queries.channel_conversion_effects(spark, data_dir), expected, tolerance=1e-7
    )


def test_segments_are_compact_and_profiles_match_centroids(spark, medium_data):
    pairs = run_reference_query(medium_data, "SELECT conv_id, channel_name FROM pairs")
    mixes = pd.crosstab(pairs.conv_id, pairs.channel_name, normalize="index")
    result = segment_journeys(Inputs(spark, medium_data).journeys())
    labels = result.members.toPandas().set_index("conv_id").segment.loc[mixes.index]
    assert set(labels) == set(range(8))

    centroids = mixes.groupby(labels).mean()
    distances = ((mixes.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(mixes)), labels]
    assert assigned_distances.sum() < 0.7 * ((mixes - mixes.mean()) ** 2).sum().sum()
    assert (distances.argmin(axis=1) == labels).mean() > 0.95
    sizes = labels.value_counts()
    shares = centroids.stack()
    assert_rows_equal(
        result.profiles,
        [(s, int(sizes[s]), c, share) for (s, c), share in shares.items() if share],
    )


def test_each_mix_gets_own_segment_when_fewer_mixes_than_segments(spark, shop_data):
    assert (
        len(
            {
                row.segment
                for row in queries.journey_segments(spark, shop_data).collect()
            }
        )
        == 3
    )


def test_estimated_costs_beat_channel_mean_baseline(spark, medium_data):
    costs = run_reference_query(
        medium_data, "SELECT * FROM visits JOIN session_costs USING (session_id)"
    )
    is_training = costs.cost.notna() & (costs.event_date < "2024-03-18")
    merged = (
        queries.impute_missing_costs(spark, medium_data)
        .toPandas()
        .merge(costs[~is_training], how="outer")
    )
    assert (merged.role == np.where(merged.cost.isna(), "missing", "holdout")).all()
    assert len(merged) == (~is_training).sum() and (merged.estimated_cost >= 0).all()
    baseline = merged.channel_name.map(
        costs[is_training].groupby("channel_name").cost.mean()
    ).fillna(0)
    assert (merged.estimated_cost - merged.cost).abs().mean() < 0.85 * (
        baseline - merged.cost
    ).abs().mean()


def test_holdout_costs_do_not_affect_estimates(spark, awkward_data):
    inputs = Inputs(spark, awkward_data)
    inflated_costs = (
        inputs.costs()
        .join(inputs.sessions(), "session_id")
        .selectExpr(
            "session_id", "if(event_date >= '2024-03-01', cost + 1000, cost) AS cost"
        )
    )
    expected = estimate_costs(inputs.sessions(), inputs.costs(), "2024-03-01").collect()
    assert_rows_equal(
        estimate_costs(inputs.sessions(), inflated_costs, "2024-03-01"), expected
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_data):
    spend = Inputs(spark, medium_data).daily_cost().collect()
    cost = {(row.channel_name, row.date): row.cost for row in spend}
    forecast = queries.channel_spend_forecast(spark, medium_data).collect()
    assert {row.date for row in forecast} == {day(n) for n in range(77, 91)}
    last_week = {day(n): day(70 + n % 7) for n in range(77, 91)}
    error = sum(abs(value - cost.get((c, d), 0)) for c, d, value in forecast)
    baseline_error = sum(
        abs(cost.get((c, last_week[d]), 0) - cost.get((c, d), 0))
        for c, d, _ in forecast
    )
    assert error < 0.8 * baseline_error


def test_forecast_ignores_spikes_refunds_invalid_dates_and_future_data(spark):
    steady = [
        ("steady", day(n), 900.0 if n in (20, 30, 31) else 10.0) for n in range(32)
    ]
    edge_cases = [
        ("refunds", day(29), -5.0),
        ("ended", "2020-01-01", 5.0),
        ("later", day(30), 1.0),
        ("bad", "2023-02-30", 1.0),
    ]
    forecast = forecast_spend(
        create_df(spark, DAILY_COST_SCHEMA, steady + edge_cases),
        through=day(29),
        days=1,
    )
    assert_rows_equal(
        forecast,
        [("steady", day(30), 10.0), ("refunds", day(30), 0.0), ("ended", day(30), 0.0)],
    )


def test_media_mix_identifies_revenue_driving_channel(spark):
    rng = np.random.default_rng(3)
    spend = {name: rng.gamma(1.0, 100.0, 200) for name in ("works", "idle")}
    adstock = np.convolve(spend["works"], 0.5 ** np.arange(200))[:200]
    incremental_revenue = 900 * adstock / (adstock + adstock.mean())
    revenue = (
        500
        + 80 * (np.arange(200) % 7 > 4)
        + incremental_revenue
        + rng.normal(0, 5, 200)
    )

    costs = create_df(
        spark,
        DAILY_COST_SCHEMA,
        [(c, day(n), v) for c in spend for n, v in enumerate(spend[c])],
    )
    conversions = create_df(
        spark, "conv_date string, revenue double", zip(map(day, range(200)), revenue)
    )
    ineffective, effective = sorted(
        media_mix(costs, conversions, half_saturations=[1.0]).collect()
    )
    assert effective.modelled_revenue == pytest.approx(
        incremental_revenue.sum(), rel=0.15
    )
    assert effective.carry_over == 0.5 and effective.holdout_error < 0.3
    assert ineffective.modelled_revenue < 0.02 * incremental_revenue.sum()


def test_media_mix_hyperparameter_selection_excludes_holdout_days(spark):
    spend = np.random.default_rng(3).gamma(1.0, 100.0, 200)
    adstock = np.convolve(spend, 0.7 ** np.arange(200))[:200]
    lagged_revenue, immediate_revenue = (
        500 + 900 * x / (x + x.mean()) for x in (adstock, spend)
    )
    revenue = [*lagged_revenue[:160], *immediate_revenue[160:]]

    costs = create_df(
        spark, DAILY_COST_SCHEMA, [("ads", day(n), v) for n, v in enumerate(spend)]
    )
    conversions = create_df(
        spark, "conv_date string, revenue double", zip(map(day, range(200)), revenue)
    )
    selected = media_mix(costs, conversions, [0.0, 0.7], [1.0]).first()
    best_on_holdout = media_mix(costs, conversions, [0.0], [1.0]).first()
    assert (
        selected.carry_over == 0.7
        and selected.holdout_error > best_on_holdout.holdout_error
    )


@pytest.mark.parametrize(
    "query, column",
    [
        (queries.conversion_propensity, "probability"),
        (queries.journey_segments, "segment"),
        (queries.channel_spend_forecast, "forecast_cost"),
        (queries.media_mix_regression, "modelled_revenue"),
    ],
)
def test_results_are_finite_and_non_negative_on_edge_case_data(
    spark, awkward_data, query, column
):
    values = query(spark, awkward_data).select(col(column)).toPandas()[column]
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()


@pytest.fixture
def rare_channels(spark):
    """Build synthetic journeys with 130 frequent channels and 8 rare ones used only by buyers."""

    def make_session(session_id, user_id, channel):
        return session_id, user_id, day(0), "10:00:00", channel, 0, 0, 0

    sessions = [
        make_session(f"n{n}", f"idle{n}", f"busy{n % 130}") for n in range(130 * 30)
    ]
    sessions += [
        make_session(f"{'az'[n // 8 % 2]}{n}", f"u{n}", f"rare{n % 8}")
        for n in range(160)
    ]
    sessions += [make_session(f"m{n}", f"u{n}", "busy0") for n in range(160)]
    conversions = [(f"c{n}", f"u{n}", day(1), "10:00:00", 1.0) for n in range(160)]
    return Journeys.of(
        create_df(spark, CONVERSIONS, conversions), create_df(spark, SESSIONS, sessions)
    )


def test_rare_channels_can_define_segments(rare_channels):
    members = segment_journeys(rare_channels).members.collect()
    assert len({(int(conv_id[1:]) % 8, segment) for conv_id, segment in members}) == 8
    assert len({segment for _, segment in members}) == 8


def test_rare_channels_get_individual_effects(rare_channels):
    share_expr = "if(startswith(channel_name, 'rare'), 1, -1) * (int(substr(conv_id, 2)) % 8) / 20 + 0.5"
    credit = rare_channels.pairs().selectExpr(
        "conv_id", "session_id", f"double({share_expr}) AS ihc"
    )
    scores = surrogate_scores(rare_channels, fit_surrogate(rare_channels, credit))
    assert_rows_equal(scores.select(CREDIT.columns), credit.collect(), tolerance=0.02)

    effects = dict(
        fit_propensity(session_histories(rare_channels)).channel_effects.collect()
    )
    assert len(effects) == 138 and effects["rare7"] > effects["busy7"] + 3


def test_forecast_weights_full_history_by_half_life(spark):
    costs = create_df(
        spark,
        DAILY_COST_SCHEMA,
        [("Ads", day(n), 7.0 if n < 300 else 9.0) for n in range(430)],
    )
    for half_life_days, expected_cost in (10_000, 7.0), (30, 9.0):
        forecast = forecast_spend(costs, day(429), 1, half_life_days)
        assert_rows_equal(forecast, [("Ads", day(430), expected_cost)])


def test_media_mix_distinguishes_low_spend_channels(spark):
    spend = np.random.default_rng(4).gamma(1.0, 100.0, (55, 150))
    spend[53:] /= 2
    rows = [(f"{c}", day(n), cost) for (c, n), cost in np.ndenumerate(spend)]
    daily_revenue = zip(map(day, range(150)), 20_000 + 4 * spend[54])
    conversions = create_df(spark, "conv_date string, revenue double", daily_revenue)
    mix = media_mix(
        create_df(spark, DAILY_COST_SCHEMA, rows), conversions, [0.0], [50.0]
    )
    roas_by_channel = dict(mix.select("channel_name", "roas").collect())
    assert roas_by_channel["54"] > 3 and roas_by_channel["53"] < 0.3
