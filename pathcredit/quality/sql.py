"""DuckDB reference SQL defining the expected results of this package's queries."""

from pathcredit.functions.sql import (
    CONV_TS,
    JOURNEYS,
    LEDGER,
    SESSION_TS,
    CREDIT_TABLE,
    parse_epoch_seconds,
)
from pathcredit.schemas import CONVERSIONS, COSTS, SESSIONS

_FEEDS = {"session_feed": SESSIONS, "conversion_feed": CONVERSIONS, "cost_feed": COSTS}

CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
    f"{count_expr} AS n_rows FROM {feed}"
    for feed, table in _FEEDS.items()
    for rule, column, count_expr in [
        *(("not_null", name, f"count(*) - count({name})") for name in table.required),
        *(
            ("duplicate_key", name, f"count({name}) - count(DISTINCT {name})")
            for name in table.key
        ),
    ]
)

SOURCE_VALUE_AUDIT = f"""
SELECT 'session_sources' AS table_name, session_id AS record_id, 'empty_id' AS rule
FROM session_sources WHERE session_id = ''
UNION ALL
SELECT 'session_sources', session_id, 'unreadable_time' FROM session_sources
WHERE {SESSION_TS} IS NULL
UNION ALL
SELECT 'session_sources', session_id, 'bad_flag' FROM session_sources
WHERE NOT list_has_all([0, 1], [holder_engagement, closer_engagement, impression_interaction])
UNION ALL
SELECT 'conversions', conv_id, 'empty_id' FROM conversions WHERE conv_id = ''
UNION ALL
SELECT 'conversions', conv_id, 'unreadable_time' FROM conversions WHERE {CONV_TS} IS NULL
UNION ALL
SELECT 'conversions', conv_id, 'unknown_user'
FROM conversions ANTI JOIN session_sources USING (user_id)
UNION ALL
SELECT 'session_costs', session_id, 'unknown_session'
FROM session_costs ANTI JOIN session_sources USING (session_id)
"""

DUPLICATE_SESSIONS = f"""
WITH copies AS (
    SELECT session_id,
        min(session_id) OVER (PARTITION BY user_id, event_date, event_time, channel_name)
            AS kept_session_id,
        channel_name
    FROM session_sources QUALIFY session_id <> kept_session_id)
SELECT copies.*, coalesce(cost, 0) AS cost, coalesce(sum(ihc), 0) AS ihc
FROM copies LEFT JOIN session_costs USING (session_id) LEFT JOIN {CREDIT_TABLE} USING (session_id)
GROUP BY ALL
"""

DUPLICATE_CONVERSIONS = f"""
WITH copies AS (
    SELECT conv_id,
        min(conv_id) OVER (PARTITION BY user_id, conv_date, conv_time, revenue) AS kept_conv_id,
        revenue
    FROM conversions QUALIFY conv_id <> kept_conv_id)
SELECT copies.*, coalesce(sum(ihc), 0) AS ihc
FROM copies LEFT JOIN {CREDIT_TABLE} USING (conv_id) GROUP BY ALL
"""

MISSPELLED_BUYER_IDS = """
WITH strangers AS (
    SELECT user_id, count(*) AS conversions, sum(revenue) AS revenue
    FROM conversions ANTI JOIN session_sources USING (user_id) GROUP BY user_id)
SELECT b.*, min(s.user_id) AS matching_user_id, count(DISTINCT s.user_id) AS matching_users
FROM strangers b
JOIN session_sources s ON lower(trim(s.user_id, ' ')) = lower(trim(b.user_id, ' '))
GROUP BY ALL
"""

CHANNEL_LABEL_VARIANTS = f"""
SELECT channel_name, count(*) AS sessions, sum(cost) AS cost,
    first(channel_name) OVER (
        PARTITION BY lower(nfc_normalize(trim(channel_name, ' ')))
        ORDER BY count(*) DESC, channel_name) AS usual_name
FROM {LEDGER} GROUP BY channel_name QUALIFY channel_name <> usual_name
"""

VALIDATE_UPLOADED_JOURNEYS = f"""
WITH labelled AS (
    SELECT *, coalesce(
        conversion_id <> '' AND session_id <> '' AND channel_label IS NOT NULL
        AND holder_engagement IN (0, 1) AND closer_engagement IN (0, 1)
        AND impression_interaction IN (0, 1) AND conversion IN (0, 1)
        AND {parse_epoch_seconds("u.timestamp")} IS NOT NULL, false) AS is_good, u.timestamp AS stamp
    FROM touchpoint_uploads u)
SELECT coalesce(conversion_id, '') AS conversion_id, count(*) AS n_rows,
    count(*) FILTER (NOT is_good) AS bad_rows,
    count(session_id) - count(DISTINCT session_id) AS repeated_sessions,
    count(*) FILTER (conversion = 1) AS marks,
    bad_rows = 0 AND repeated_sessions = 0 AND marks = 1
        AND max(stamp) = max(stamp) FILTER (conversion = 1) AS valid
FROM labelled GROUP BY 1
"""

STORED_CREDIT_AUDIT = f"""
WITH {JOURNEYS}
SELECT conv_id, session_id,
    CASE WHEN conv_id NOT IN (SELECT conv_id FROM conversions) THEN 'unknown_conversion'
         WHEN session_id NOT IN (SELECT session_id FROM session_sources) THEN 'unknown_session'
         WHEN place IS NULL THEN 'outside_journey'
         WHEN held.ihc NOT BETWEEN 0 AND 1 THEN 'out_of_range' END AS problem,
    held.ihc
FROM {CREDIT_TABLE} held LEFT JOIN pairs USING (conv_id, session_id)
WHERE place IS NULL OR held.ihc NOT BETWEEN 0 AND 1
UNION ALL
SELECT conv_id, session_id, 'missing', NULL
FROM pairs ANTI JOIN {CREDIT_TABLE} USING (conv_id, session_id)
WHERE conv_id IN (SELECT conv_id FROM {CREDIT_TABLE})
"""

CREDIT_MODEL_GAP = f"""
WITH {JOURNEYS}
SELECT channel_name, count(*) AS pairs, sum(held.ihc) AS stored_ihc,
    sum(builtin.ihc) AS builtin_ihc, avg(abs(held.ihc - builtin.ihc)) AS mean_abs_gap
FROM builtin JOIN {CREDIT_TABLE} held USING (conv_id, session_id) GROUP BY channel_name
"""

REVENUE_RECONCILIATION = f"""
WITH {JOURNEYS},
reported AS (
    SELECT conv_id, sum(ihc) AS ihc
    FROM {CREDIT_TABLE} SEMI JOIN session_sources USING (session_id) GROUP BY conv_id),
labelled AS (
    SELECT *,
        CASE WHEN conv_id IN (SELECT conv_id FROM {CREDIT_TABLE}) THEN 'scored'
             WHEN conv_id IN (SELECT conv_id FROM pairs) THEN 'unscored'
             ELSE 'no_journey' END AS state
    FROM conversions LEFT JOIN reported USING (conv_id))
SELECT conv_date, count(*) AS conversions, sum(revenue) AS revenue,
    coalesce(sum(ihc * revenue), 0) AS reported_revenue,
    count(*) FILTER (state = 'unscored') AS unscored,
    sum(if(state = 'unscored', revenue, 0)) AS unscored_revenue,
    count(*) FILTER (state = 'no_journey') AS no_journey,
    sum(if(state = 'no_journey', revenue, 0)) AS no_journey_revenue
FROM labelled GROUP BY conv_date
"""

FEED_LATENESS_MONITOR = f"""
WITH visits AS (
    SELECT session_id, {SESSION_TS} AS happened
    FROM (FROM session_feed UNION ALL BY NAME FROM session_sources)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY message_id DESC NULLS LAST) = 1),
messages AS (
    SELECT 'session_feed' AS feed, message_id, received_at, session_id AS id,
        session_id IN (SELECT session_id FROM session_sources) AS held, {SESSION_TS} AS happened
    FROM session_feed
    UNION SELECT 'conversion_feed', message_id, received_at, conv_id,
        conv_id IN (SELECT conv_id FROM conversions), {CONV_TS}
    FROM conversion_feed
    UNION SELECT 'cost_feed', message_id, received_at, session_id,
        session_id IN (SELECT session_id FROM session_costs), happened
    FROM cost_feed LEFT JOIN visits USING (session_id)),
delayed AS (
    SELECT feed, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d') AS date,
        held OR message_id > min(message_id) OVER (PARTITION BY feed, id) AS revises,
        epoch_us(received_at) // 1000000 - happened AS delay
    FROM messages WHERE id <> '')
SELECT feed, date, count(*) AS messages, count(*) FILTER (revises) AS revisions,
    count(*) - count(delay) AS untimed,
    list(delay ORDER BY delay)[(count(delay) * 50 + 99) // 100] AS p50_seconds,
    list(delay ORDER BY delay)[(count(delay) * 95 + 99) // 100] AS p95_seconds,
    list(delay ORDER BY delay)[(count(delay) * 99 + 99) // 100] AS p99_seconds
FROM delayed GROUP BY feed, date
"""
