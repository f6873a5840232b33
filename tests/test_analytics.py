"""Test analytics that cannot be expressed in SQL against brute-force reference implementations."""

import itertools
import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pathcredit.analytics import audiences, channel_credit, journey_shapes, queries
from pathcredit.analytics.budget import reallocate_budget
from pathcredit.analytics.markov import ChannelChain
from pathcredit.analytics.sql import TOP_CONVERSION_PATHS
from pathcredit.functions.sql import parse_date
from pathcredit.operators.journeys import Journeys
from pathcredit.sources.inputs import Inputs
from tests.comparison import assert_matches_sql, assert_rows_equal, run_reference_query
from tests.helpers import create_df

START, WON, LOST = range(3)


def build_reference_markov_chain(data_dir):
    """Return transition probabilities, mean channel costs and the number of converting paths."""
    sessions = run_reference_query(
        data_dir,
        """SELECT user_id, channel_name, coalesce(cost, 0) AS cost,
            (SELECT first(conv_id ORDER BY conv_ts, conv_id) FROM pairs p
             WHERE p.session_id = v.session_id) AS conv_id
        FROM visits v LEFT JOIN session_costs USING (session_id)
        ORDER BY event_date, event_time, session_id""",
    )
    paths = defaultdict(list)
    transitions = defaultdict(Counter)
    for row in sessions.itertuples():
        paths[row.user_id, row.conv_id].append(row.channel_name)
    for (_, conv_id), channels in paths.items():
        for src, dst in itertools.pairwise(
            [START, *channels, LOST if conv_id is None else WON]
        ):
            transitions[src][dst] += 1
    probs = {
        src: {dst: n / counts.total() for dst, n in counts.items()}
        for src, counts in transitions.items()
    }
    num_converted = sum(conv_id is not None for _, conv_id in paths)
    return (
        probs,
        sessions.groupby("channel_name")["cost"].mean().to_dict(),
        num_converted,
    )


def compute_expected_reward(transition_probs, rewards, removed_channel=None):
    """Compute the expected future reward from each state using value iteration."""
    values = {}
    for _ in range(400):
        values = {
            src: sum(
                p * (rewards.get(dst, 0) + values.get(dst, 0))
                for dst, p in probs.items()
                if dst != removed_channel
            )
            for src, probs in transition_probs.items()
        }
    return values


def test_markov_chain_matches_value_iteration(spark, awkward_data, hot_keys):
    inputs = Inputs(spark, awkward_data)
    chain = ChannelChain.fit(inputs.journeys(), inputs.costs())
    probs, costs, num_converted = build_reference_markov_chain(awkward_data)
    conv_prob, sessions, spend = (
        compute_expected_reward(probs, r)
        for r in ({WON: 1}, dict.fromkeys(costs, 1), costs)
    )
    assert_rows_equal(
        chain.outlook(), [(c, conv_prob[c], sessions[c], spend[c]) for c in costs]
    )

    effects = {
        c: 1 - compute_expected_reward(probs, {WON: 1}, c)[START] / conv_prob[START]
        for c in costs
    }
    expected = [
        (c, effect, num_converted * effect / sum(effects.values()))
        for c, effect in effects.items()
    ]
    assert_rows_equal(chain.removal_effects(), expected)


def test_long_chain_with_low_absorption_probability_is_solved_exactly(spark):
    transitions = [(f"{n}", f"{n + 1}", False, 1, 2.0) for n in range(200)]
    transitions += [("200", "200", False, 10**9, 0.0), ("200", None, True, 1, 0.0)]
    schema = (
        "channel_name string, next_channel string, won boolean, steps long, cost double"
    )
    outlook_df = ChannelChain(create_df(spark, schema, transitions)).outlook()
    assert_rows_equal(
        outlook_df.where("channel_name = '0'"), [("0", 1.0, 1e9 + 200, 398.0)]
    )


def test_removal_effects_are_zero_without_conversions(shop):
    chain = ChannelChain.fit(Journeys.of(shop.conversions().limit(0), shop.sessions()))
    assert_rows_equal(
        chain.removal_effects(),
        [(c, 0.0, 0.0) for c in ("Email", "Search", "Display", "Direct")],
    )


def test_shapley_values_match_mean_marginal_contribution(shop):
    journeys = [
        ({"Email", "Search"}, 100),
        ({"Email", "Search", "Display"}, 50),
        ({"Email", "Direct"}, 20),
    ]
    channels = ["Email", "Search", "Display", "Direct"]

    def compute_payoff(coalition):
        return sum(
            np.array([1, revenue])
            for used, revenue in journeys
            if used <= set(coalition)
        )

    expected = dict.fromkeys(channels, np.zeros(2))
    for order in itertools.permutations(channels):
        for i, channel in enumerate(order):
            expected[channel] = (
                expected[channel]
                + (compute_payoff(order[: i + 1]) - compute_payoff(order[:i])) / 24
            )
    assert_rows_equal(
        channel_credit.shapley_values(shop.journeys()),
        [(c, *v.tolist()) for c, v in expected.items()],
    )


@pytest.mark.parametrize("count, head_steps", [(100, 2), (7, 1), (30, 3)])
def test_top_paths_ranks_and_returns_full_paths_beyond_prefix_length(
    spark, awkward_data, count, head_steps
):
    ranked_df = journey_shapes.top_paths(
        Inputs(spark, awkward_data).journeys(), count, head_steps
    )
    assert_matches_sql(
        ranked_df, f"FROM ({TOP_CONVERSION_PATHS}) WHERE rank <= {count}", awkward_data
    )


def compute_optimal_budgets(cost, revenue):
    """Compute optimal budgets by bisecting on the marginal return shared by unclipped channels."""
    low, high = 1e-30, 1e30
    for _ in range(200):
        marginal = math.sqrt(low * high)
        budgets = np.clip(revenue**2 / (4 * cost * marginal**2), cost / 2, cost * 2)
        low, high = (marginal, high) if budgets.sum() > cost.sum() else (low, marginal)
    return budgets


@pytest.mark.parametrize(
    "channels",
    [
        [(10.0, 30.0)],
        [(10.0, 20.0), (30.0, 60.0)],
        [(10.0, 1000.0), (20.0, 1.0)],
        [(100.0, 120.0), (50.0, 80.0), (70.0, 10.0), (5.0, 90.0), (0.001, 1e9)],
    ],
)
def test_reallocated_budget_is_optimal(spark, channels):
    rows = [
        (str(n), *amounts)
        for n, amounts in enumerate([*channels, (0.0, 5.0), (5.0, -1.0)])
    ]
    allocation_df = reallocate_budget(
        create_df(spark, "channel_name string, cost double, ihc_revenue double", rows)
    )
    budgets = compute_optimal_budgets(*np.array(channels).T).tolist()
    assert_rows_equal(
        allocation_df,
        [(*row, b, row[2] * math.sqrt(b / row[1])) for row, b in zip(rows, budgets)],
    )


def test_budget_reallocation_query_returns_optimal_budgets(spark, awkward_data):
    result = queries.budget_reallocation(spark, awkward_data).toPandas()
    assert len(result) > 3
    np.testing.assert_allclose(
        result.budget,
        compute_optimal_budgets(result.cost, result.ihc_revenue),
        rtol=1e-9,
    )


def test_sampled_credit_is_scaled_by_inverse_sampling_fraction(
    spark, awkward_data, hot_keys
):
    sample = channel_credit.sample_conversions(
        Inputs(spark, awkward_data).conversions(), 0.25
    ).toPandas()
    credit = run_reference_query(
        awkward_data,
        "SELECT conv_id, channel_name, sum(ihc) x FROM builtin GROUP BY ALL",
    )
    credit = credit[credit.conv_id.isin(sample.conv_id)]
    channels = run_reference_query(
        awkward_data, "SELECT DISTINCT channel_name FROM session_sources"
    ).channel_name
    credit_by_channel = {
        channel: credit.x[credit.channel_name == channel] for channel in channels
    }
    assert_rows_equal(
        queries.sampled_channel_credit(spark, awkward_data, 0.25),
        [
            (channel, 4 * float(x.sum()), math.sqrt(12 * (x**2).sum()))
            for channel, x in credit_by_channel.items()
        ],
    )


def test_sampling_selects_same_ten_percent_regardless_of_partitioning(spark):
    conversions = spark.range(50_000).selectExpr("string(id) AS conv_id")
    sample = set(channel_credit.sample_conversions(conversions).collect())
    assert len(sample) == pytest.approx(5_000, rel=0.05)
    assert (
        set(channel_credit.sample_conversions(conversions.repartition(3)).collect())
        == sample
    )


def test_rolling_reach_approximates_exact_distinct_count(spark, awkward_data):
    exact = run_reference_query(
        awkward_data,
        f""", dated AS (SELECT *, {parse_date("event_date")} AS day FROM session_sources)
        SELECT channel_name, d.event_date AS date, count(*) AS n, count(DISTINCT user_id) AS truth
        FROM (SELECT DISTINCT channel_name, event_date, day FROM dated) d
        JOIN dated s USING (channel_name)
        WHERE d.day - s.day BETWEEN 0 AND 27 GROUP BY ALL""",
    )
    joined = (
        queries.approx_channel_reach(spark, awkward_data)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert (joined.sessions == joined.n).all()
    assert ((joined.users - joined.truth).abs() <= 1).all()


def test_overlap_is_exact_for_small_audiences(spark, awkward_data):
    reference_sql = """
        WITH audiences AS (
            SELECT channel_name, list(DISTINCT user_id) AS users FROM session_sources GROUP BY 1)
        SELECT a.channel_name AS channel_a, b.channel_name AS channel_b,
            len(list_distinct(a.users || b.users)) AS combined_users,
            len(list_intersect(a.users, b.users)) AS shared_users
        FROM audiences a JOIN audiences b ON a.channel_name < b.channel_name"""
    assert_matches_sql(
        queries.approx_audience_overlap(spark, awkward_data),
        reference_sql,
        awkward_data,
    )


def test_sketches_stay_accurate_for_large_audiences(spark):
    def make_sessions(channel, date, start_id, end_id):
        users = spark.range(start_id, end_id).selectExpr("string(id) AS user_id")
        return users.withColumns(
            {"channel_name": lit(channel), "event_date": lit(date)}
        )

    sessions = make_sessions("a", "2024-01-01", 0, 200_000).union(
        make_sessions("a", "2024-01-02", 100_000, 300_000)
    )
    sessions = sessions.union(make_sessions("b", "2024-01-03", 200_000, 500_000))
    (overlap,) = audiences.audience_overlap(sessions).collect()
    assert overlap[2:] == pytest.approx((500_000, 100_000), abs=10_000)
    (reach,) = audiences.reach_between(
        audiences.daily_reach(sessions), "2024-01-01", "2024-01-02"
    ).collect()
    assert (reach.sessions, reach.users) == (400_000, pytest.approx(300_000, rel=0.03))


def assert_percentiles_within_tolerance(estimates, lags_by_channel):
    assert {row.channel_name for row in estimates} == set(lags_by_channel)
    for row in estimates:
        lags = lags_by_channel[row.channel_name]
        assert row.pairs == len(lags)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            assert (lags < estimate).mean() <= quantile + 0.005
            assert (lags <= estimate).mean() >= quantile - 0.005


@pytest.mark.parametrize("with_hot_keys", [False, True])
def test_lag_percentiles_are_within_rank_tolerance(
    spark, awkward_data, request, with_hot_keys
):
    if with_hot_keys:
        request.getfixturevalue("hot_keys")
    lags = run_reference_query(
        awkward_data, "SELECT channel_name, conv_ts - session_ts AS lag FROM pairs"
    )
    estimates = queries.approx_conversion_lag(spark, awkward_data).collect()
    assert_percentiles_within_tolerance(
        estimates, dict(list(lags.groupby("channel_name")["lag"]))
    )


def test_lag_percentiles_stay_accurate_when_hot_key_is_split_into_blocks(
    spark, hot_keys
):
    def make_events(id_prefix, seconds, date_col, time_col):
        rows = [
            (f"{n}", "u", "2024-01-01", f"{s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}")
            for n, s in enumerate(seconds)
        ]
        return create_df(
            spark,
            f"{id_prefix}_id string, user_id string, {date_col} string, {time_col} string",
            rows,
        )

    rng = np.random.default_rng(1)
    session_times = (86_399 * rng.random(5_000) ** 3).astype(int)
    conversion_times = rng.integers(86_400, size=40)
    sessions = make_events("session", session_times, "event_date", "event_time")
    sessions = sessions.withColumn("channel_name", lit("Ads"))
    journeys = Journeys.of(
        make_events("conv", conversion_times, "conv_date", "conv_time"), sessions
    )
    lags = np.subtract.outer(conversion_times, session_times)
    estimates = audiences.conversion_lag(journeys).collect()
    assert_percentiles_within_tolerance(estimates, {"Ads": lags[lags > 0]})
    without_hot_keys = replace(journeys, hot_users=replace(journeys.hot_users, keys=()))
    assert audiences.conversion_lag(without_hot_keys).collect() == estimates
