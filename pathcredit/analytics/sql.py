"""DuckDB reference SQL for the analytics queries that can be expressed in SQL."""

from pathcredit.functions.sql import (
    AMOUNTS,
    CPO,
    JOURNEYS,
    LEDGER,
    REPORT,
    ROAS,
    SESSION_ORDER,
    HAS_VALID_KEYS,
    CREDIT_TABLE,
    parse_date,
    share,
)

_DAYS = f"(SELECT *, {parse_date('date')} AS day FROM {REPORT} WHERE day IS NOT NULL)"
_CHANNEL_COST = f"(SELECT channel_name, sum(cost) AS cost FROM {LEDGER} GROUP BY ALL)"
_FIRST_SESSIONS = f"""(
    SELECT user_id, channel_name, session_ts FROM visits
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {SESSION_ORDER}) = 1)"""
_JOURNEY_CHANNELS = "(SELECT DISTINCT conv_id, revenue, channel_name FROM pairs)"

CHANNEL_REPORT_ROLLUP = f"""
WITH months AS (SELECT *, left(event_date, 7) AS month FROM {LEDGER}),
levels(level) AS (VALUES ('channel_month'), ('channel'), ('month'), ('total'))
SELECT *, {CPO}, {ROAS} FROM (
    SELECT level, if(level LIKE 'channel%', channel_name, '*') AS channel_name,
        if(level LIKE '%month', month, '*') AS month, {AMOUNTS}
    FROM months, levels GROUP BY 1, 2, 3)
"""

CHANNEL_ROLLING_KPIS = f"""
WITH days AS {_DAYS},
weeks AS (
    SELECT channel_name, d.date, (d.day - e.day) // 7 AS back,
        sum(e.cost) AS cost, sum(e.ihc) AS ihc, sum(e.ihc_revenue) AS ihc_revenue
    FROM days d JOIN days e USING (channel_name)
    WHERE d.day - e.day BETWEEN 0 AND 13 GROUP BY ALL),
rated AS (SELECT *, {CPO}, {ROAS} FROM weeks)
SELECT w.* EXCLUDE (back), p.roas AS previous_roas
FROM (FROM rated WHERE back = 0) w
LEFT JOIN (FROM rated WHERE back = 1) p USING (channel_name, date)
"""

VIEW_THROUGH_REPORT = f"""
SELECT *, {CPO}, {ROAS} FROM (
    SELECT channel_name, if(impression_interaction = 1, 'impression', 'visit') AS touch_type,
        count(*) AS sessions, {AMOUNTS}
    FROM {LEDGER} GROUP BY ALL)
"""

CHANNEL_PAYBACK_CURVE = f"""
WITH earned AS (
    SELECT channel_name, ihc, revenue, {parse_date("conv_date")} - {parse_date("event_date")} AS delay
    FROM {CREDIT_TABLE} JOIN session_sources USING (session_id) JOIN conversions USING (conv_id)),
horizons AS (SELECT *, unnest([0, 1, 3, 7, 14, 30]) AS horizon_days FROM {_CHANNEL_COST})
SELECT *, {ROAS} FROM (
    SELECT h.channel_name, horizon_days, cost, coalesce(sum(ihc), 0) AS ihc,
        coalesce(sum(ihc * revenue), 0) AS ihc_revenue
    FROM horizons h
    LEFT JOIN earned e ON e.channel_name = h.channel_name AND delay BETWEEN 0 AND horizon_days
    GROUP BY ALL)
"""

NEW_AND_REPEAT_BUYER_CREDIT = f"""
WITH {JOURNEYS},
kinds AS (
    SELECT conv_id, revenue,
        row_number() OVER (PARTITION BY user_id ORDER BY conv_ts, conv_id) = 1 AS is_new
    FROM purchases),
earned AS (
    SELECT channel_name, is_new, ihc, revenue
    FROM {CREDIT_TABLE} JOIN session_sources USING (session_id) JOIN kinds USING (conv_id))
SELECT *, CASE WHEN new_ihc > 0 THEN cost / new_ihc END AS cost_per_new_buyer FROM (
    SELECT channel_name, cost,
        sum(if(is_new, ihc, 0)) AS new_ihc, sum(if(is_new, ihc * revenue, 0)) AS new_revenue,
        sum(if(NOT is_new, ihc, 0)) AS repeat_ihc,
        sum(if(NOT is_new, ihc * revenue, 0)) AS repeat_revenue
    FROM {_CHANNEL_COST} LEFT JOIN earned USING (channel_name) GROUP BY ALL)
"""

MATURED_CHANNEL_REPORT = f"""
WITH earned AS (
    SELECT channel_name, {parse_date("event_date")} AS day, {parse_date("conv_date")} AS conv_day,
        ihc * revenue AS amount
    FROM {CREDIT_TABLE} JOIN session_sources USING (session_id) JOIN conversions USING (conv_id)
    WHERE conv_day - day BETWEEN 0 AND 30 AND conv_date <= '2024-03-17'),
settled AS (SELECT * FROM earned WHERE DATE '2024-03-17' - day >= 30),
aged AS (SELECT *, DATE '2024-03-17' - day AS age FROM {_DAYS}),
rated AS (
    SELECT channel_name, date, cost,
        (SELECT coalesce(sum(amount), 0) FROM earned e
         WHERE e.channel_name = d.channel_name AND e.day = d.day) AS revenue_so_far,
        if(age >= 30, 1, (
            SELECT sum(if(conv_day - s.day <= age, amount, 0)) / nullif(greatest(sum(amount), 0), 0)
            FROM settled s WHERE s.channel_name = d.channel_name)) AS maturity
    FROM aged d)
SELECT *, if(maturity > 0, revenue_so_far / maturity, NULL) AS projected_revenue,
    if(cost > 0, projected_revenue / cost, NULL) AS projected_roas
FROM rated
"""

CHANNEL_ROAS_INTERVALS = f"""
WITH buyers AS (
    SELECT channel_name, c.user_id, sum(ihc * revenue) AS amount
    FROM {CREDIT_TABLE} JOIN session_sources USING (session_id) JOIN conversions c USING (conv_id)
    GROUP BY ALL),
channels AS (
    SELECT channel_name, cost, count(user_id) AS buyers, coalesce(sum(amount), 0) AS ihc_revenue,
        1.959963984540054 * sqrt(coalesce(sum(amount * amount), 0)) AS margin
    FROM {_CHANNEL_COST} LEFT JOIN buyers USING (channel_name) GROUP BY ALL)
SELECT * EXCLUDE (margin), {ROAS},
    roas - margin / cost AS roas_low, roas + margin / cost AS roas_high
FROM channels
"""

UNCONVERTED_SPEND = f"""
WITH {JOURNEYS},
labelled AS (SELECT *, session_id NOT IN (SELECT session_id FROM pairs) AS idle FROM {LEDGER})
SELECT *, CASE WHEN cost > 0 THEN idle_cost / cost END AS idle_share FROM (
    SELECT channel_name, count(*) AS sessions, sum(cost) AS cost,
        count(*) FILTER (idle) AS idle_sessions, sum(if(idle, cost, 0)) AS idle_cost
    FROM labelled GROUP BY ALL)
"""

CHANNEL_SPEND_ANOMALIES = f"""
WITH days AS {_DAYS}
SELECT channel_name, d.date, d.cost, median(e.cost) AS baseline, d.cost / median(e.cost) AS ratio
FROM days d JOIN days e USING (channel_name)
WHERE d.day - e.day BETWEEN 1 AND 14
GROUP BY channel_name, d.date, d.cost
HAVING count(*) >= 7 AND baseline > 0 AND round(ratio, 6) > 3
"""

ATTRIBUTION_MODEL_COMPARISON = f"""
WITH {JOURNEYS},
models AS (
    SELECT unnest(['first_touch', 'last_touch', 'linear', 'engagement']) AS model, *
    FROM {_CHANNEL_COST}),
credited AS (
    SELECT model, channel_name, cost, revenue,
        CASE model WHEN 'first_touch' THEN (place = 1)::DOUBLE
                   WHEN 'last_touch' THEN (place = n_sessions)::DOUBLE
                   WHEN 'linear' THEN 1 / n_sessions ELSE ihc END AS credit
    FROM models LEFT JOIN builtin USING (channel_name))
SELECT *, {CPO}, {ROAS} FROM (
    SELECT model, channel_name, cost, coalesce(sum(credit), 0) AS ihc,
        coalesce(sum(credit * revenue), 0) AS ihc_revenue
    FROM credited GROUP BY ALL)
"""

LOOKBACK_SENSITIVITY = f"""
WITH {JOURNEYS},
cut AS (
    SELECT *, {share("lookback_days, conv_id")} AS credit
    FROM (SELECT *, unnest([1, 7, 30, 90]) AS lookback_days FROM pairs)
    WHERE conv_ts - session_ts <= lookback_days * 86400)
SELECT lookback_days, channel_name, count(DISTINCT conv_id) AS conversions,
    sum(credit) AS ihc, sum(credit * revenue) AS ihc_revenue
FROM cut WHERE {HAS_VALID_KEYS} GROUP BY ALL
"""

SHAPLEY_CHANNEL_ATTRIBUTION = f"""
WITH {JOURNEYS}
SELECT channel_name, sum(1 / players) AS shapley_orders, sum(revenue / players) AS shapley_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY conv_id) AS players FROM {_JOURNEY_CHANNELS}) GROUP BY ALL
"""

REWEIGHTED_CHANNEL_ATTRIBUTION = f"""
WITH RECURSIVE {JOURNEYS},
rates(iteration, channel_name, sessions, orders) AS (
    SELECT 0, channel_name, count(*), count(*)::DOUBLE FROM visits GROUP BY channel_name
    UNION ALL
    SELECT iteration + 1, channel_name, sessions, sum(if(conv_id IS NULL, 0, credit))
    FROM (
        SELECT iteration, channel_name, sessions, conv_id,
            orders / sessions / sum(orders / sessions) OVER (PARTITION BY conv_id) AS credit
        FROM rates LEFT JOIN pairs USING (channel_name) WHERE iteration < 10)
    GROUP BY iteration, channel_name, sessions)
SELECT channel_name, sessions, orders, orders / sessions AS rate FROM rates WHERE iteration = 10
"""

JOURNEY_PROFILES = f"""
WITH {JOURNEYS}
SELECT conv_id, count(session_id) AS n_sessions, count(DISTINCT channel_name) AS n_channels,
    arg_min(channel_name, place) AS first_channel, arg_max(channel_name, place) AS last_channel,
    max(conv_ts - session_ts) AS lead_seconds, coalesce(sum(cost), 0) AS journey_cost
FROM conversions LEFT JOIN pairs USING (conv_id) LEFT JOIN session_costs USING (session_id)
GROUP BY conv_id
"""

CHANNEL_ASSISTS = f"""
WITH {JOURNEYS},
roles AS (
    SELECT channel_name, conv_id, revenue, bool_or(place = 1) AS opens,
        bool_or(place = n_sessions) AS closes, bool_or(place < n_sessions) AS assists
    FROM pairs GROUP BY ALL)
SELECT channel_name, count(*) AS journeys, count(*) FILTER (opens) AS opened,
    count(*) FILTER (closes) AS closed, count(*) FILTER (assists) AS assisted,
    sum(if(assists, revenue, 0)) AS assisted_revenue, assisted / nullif(closed, 0) AS assist_ratio
FROM roles GROUP BY channel_name
"""

CHANNEL_PAIR_AFFINITY = f"""
WITH {JOURNEYS},
members AS (SELECT *, count(*) OVER (PARTITION BY channel_name) AS own FROM {_JOURNEY_CHANNELS})
SELECT a.channel_name AS channel_a, b.channel_name AS channel_b, count(*) AS journeys,
    sum(a.revenue) AS revenue,
    count(*) * (SELECT count(DISTINCT conv_id) FROM pairs) / (a.own * b.own) AS lift
FROM members a JOIN members b USING (conv_id) WHERE a.channel_name < b.channel_name
GROUP BY a.channel_name, b.channel_name, a.own, b.own
"""

TOP_CONVERSION_PATHS = f"""
WITH {JOURNEYS},
changes AS (
    SELECT * FROM pairs
    WINDOW journey AS (PARTITION BY conv_id ORDER BY place)
    QUALIFY channel_name IS DISTINCT FROM lag(channel_name) OVER journey),
paths AS (
    SELECT conv_id, revenue, list(channel_name ORDER BY place) AS path FROM changes GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS rank, path,
    count(*) AS conversions, sum(revenue) AS revenue
FROM paths GROUP BY path ORDER BY rank LIMIT 100
"""

CHANNEL_TRANSITIONS = f"""
WITH {JOURNEYS},
moves AS (
    SELECT lag(channel_name) OVER history AS from_channel, channel_name AS to_channel,
        session_ts - lag(session_ts) OVER history AS gap
    FROM visits WINDOW history AS (PARTITION BY user_id ORDER BY {SESSION_ORDER}))
SELECT from_channel, to_channel, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share, avg(gap) AS mean_gap_seconds
FROM moves WHERE from_channel IS NOT NULL GROUP BY from_channel, to_channel
"""

ENGAGEMENT_FUNNEL = f"""
WITH {JOURNEYS},
held AS (
    SELECT user_id, min(session_ts) AS held_ts FROM visits
    WHERE holder_engagement = 1 GROUP BY ALL),
closing AS (
    SELECT user_id, min(session_ts) AS closing_ts FROM visits JOIN held USING (user_id)
    WHERE closer_engagement = 1 AND session_ts >= held_ts GROUP BY ALL),
bought AS (
    SELECT user_id, min(conv_ts) AS bought_ts FROM purchases JOIN closing USING (user_id)
    WHERE conv_ts > closing_ts GROUP BY ALL)
SELECT channel_name, count(*) AS users, count(held_ts) AS held, count(closing_ts) AS closing,
    count(bought_ts) AS bought
FROM {_FIRST_SESSIONS} LEFT JOIN held USING (user_id) LEFT JOIN closing USING (user_id)
LEFT JOIN bought USING (user_id)
GROUP BY channel_name
"""

CONTACT_FREQUENCY_RESPONSE = f"""
WITH {JOURNEYS},
exposure AS (
    SELECT channel_name, user_id, first_ts, least(count(*), 10)::INT AS contacts,
        coalesce(sum(cost), 0) AS cost
    FROM visits
    LEFT JOIN (SELECT user_id, min(conv_ts) AS first_ts FROM purchases GROUP BY ALL) USING (user_id)
    LEFT JOIN session_costs USING (session_id)
    WHERE first_ts IS NULL OR session_ts < first_ts GROUP BY ALL)
SELECT channel_name, contacts, count(*) AS users, count(first_ts) AS buyers,
    count(first_ts) / count(*) AS buy_rate, sum(cost) AS cost
FROM exposure GROUP BY ALL
"""

ACQUISITION_COHORT_VALUE = f"""
WITH {JOURNEYS},
dated AS (SELECT *, date_trunc('week', conv_date::DATE)::DATE AS week FROM purchases),
members AS (
    SELECT user_id, channel_name, first_week,
        count(*) OVER (PARTITION BY channel_name, first_week) AS cohort_buyers
    FROM (SELECT user_id, min(week) AS first_week, min(conv_ts) AS first_ts FROM dated GROUP BY ALL)
    JOIN {_FIRST_SESSIONS} USING (user_id) WHERE session_ts < first_ts),
weekly AS (
    SELECT channel_name, first_week::VARCHAR AS cohort_week,
        ((week - first_week) // 7)::INT AS week_no, cohort_buyers,
        count(DISTINCT user_id) AS active_buyers, sum(revenue) AS revenue
    FROM members JOIN dated USING (user_id) GROUP BY ALL)
SELECT *, sum(revenue) OVER (PARTITION BY channel_name, cohort_week ORDER BY week_no)
    / cohort_buyers AS value_per_buyer
FROM weekly
"""

APPROX_HEAVY_USERS = """
SELECT user_id, count(*) AS sessions FROM session_sources
GROUP BY user_id HAVING count(*) * 1000 >= (SELECT count(*) FROM session_sources)
"""
