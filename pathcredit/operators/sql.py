"""DuckDB reference SQL for the queries in this package."""

from pathcredit.functions.sql import (
    CONV_TS,
    CPO,
    JOURNEYS,
    LEDGER,
    REPORT,
    ROAS,
    SCORES,
    SESSION_TS,
    HAS_VALID_KEYS,
    CREDIT_TABLE,
    WEIGHT,
    build_ledger_query,
    build_report_query,
    share,
)

_JOURNEY_COLUMNS = """conv_id, user_id, conv_date, conv_time, revenue, session_id, event_date,
    event_time, channel_name, holder_engagement, closer_engagement, impression_interaction"""

_TOUCHPOINT = """{
    'session_id': session_id, 'timestamp': event_date || ' ' || event_time,
    'channel_label': channel_name, 'holder_engagement': holder_engagement,
    'closer_engagement': closer_engagement, 'conversion': (place = n_sessions)::INT,
    'impression_interaction': impression_interaction}"""

EVENT_TIMESTAMP = f"""
SELECT session_id, event_date, event_time, {SESSION_TS} AS event_epoch FROM session_sources
"""

FILTER_CONVERSION_DATES = """
SELECT * FROM conversions WHERE conv_date BETWEEN '2024-03-11' AND '2024-03-24'
"""

EARLIEST_CONVERSIONS = f"""
SELECT * FROM conversions ORDER BY {CONV_TS} NULLS FIRST, conv_id LIMIT 100
"""

CUSTOMER_JOURNEYS = f"WITH {JOURNEYS} SELECT {_JOURNEY_COLUMNS} FROM pairs"

LIMIT_JOURNEYS = f"""
WITH {JOURNEYS}
SELECT conv_id, session_id, channel_name, place::INT AS position
FROM pairs QUALIFY dense_rank() OVER (ORDER BY conv_id) <= 100
"""

SORT_JOURNEYS = f"""
WITH {JOURNEYS}
SELECT conv_id, session_id, row_number() OVER (ORDER BY conv_id, place) AS position FROM pairs
"""

LAST_TOUCH_FLAG = f"""
WITH {JOURNEYS} SELECT {_JOURNEY_COLUMNS}, (place = n_sessions)::INT AS conversion FROM pairs
"""

TOUCHPOINTS = (
    f"WITH {JOURNEYS} SELECT conv_id AS conversion_id, unnest({_TOUCHPOINT}) FROM pairs"
)

JOURNEY_COUNTS = f"""
WITH {JOURNEYS}
SELECT count(DISTINCT nullif(conv_id, '')) AS journeys_count, count(*) AS sessions_count FROM pairs
"""

GROUP_JOURNEYS = f"""
WITH {JOURNEYS}
SELECT conv_id AS conversion_id, n_sessions, list({_TOUCHPOINT} ORDER BY place) AS touchpoints
FROM pairs WHERE conv_id <> '' GROUP BY ALL
"""

GROUP_JOURNEY_PAGES = f"""
WITH {JOURNEYS}
SELECT conv_id AS conversion_id, n_sessions, (place - 1) // 200 AS page,
    list({_TOUCHPOINT} ORDER BY place) AS touchpoints
FROM pairs WHERE conv_id <> '' GROUP BY ALL
"""

DROP_BLANK_CONVERSIONS = "SELECT * FROM touchpoint_uploads WHERE conversion_id <> ''"

ENGAGEMENT_SCORE = f"SELECT session_id, {WEIGHT} AS weight FROM session_sources"

ENGAGEMENT_ATTRIBUTION = f"""
WITH {JOURNEYS}
SELECT conv_id, session_id, channel_name, ihc, ihc * revenue AS ihc_revenue FROM builtin
"""

UNIFORM_ATTRIBUTION_FALLBACK = f"""
WITH {JOURNEYS}
SELECT conv_id, session_id, 1 / n_sessions AS ihc,
    sum(weight) OVER (PARTITION BY conv_id) AS total_weight
FROM pairs QUALIFY total_weight <= 0 AND {HAS_VALID_KEYS}
"""

SCORE_UPLOADED_TOUCHPOINTS = f"""
WITH filled AS (
    SELECT conversion_id, coalesce(session_id, '') AS session_id,
        coalesce(holder_engagement, 0) AS holder_engagement,
        coalesce(closer_engagement, 0) AS closer_engagement,
        coalesce(impression_interaction, 0) AS impression_interaction
    FROM touchpoint_uploads WHERE conversion_id <> '')
SELECT conversion_id, session_id, {share("conversion_id")} AS ihc
FROM (SELECT *, {WEIGHT} AS weight FROM filled)
"""

POSITION_BASED_ATTRIBUTION = f"""
WITH {JOURNEYS}
SELECT conv_id, session_id,
    CASE WHEN n_sessions <= 2 THEN 1 / n_sessions
         WHEN place IN (1, n_sessions) THEN 0.4
         ELSE 0.2 / (n_sessions - 2) END AS ihc
FROM builtin
"""

TIME_DECAY_ATTRIBUTION = f"""
WITH {JOURNEYS},
decayed AS (SELECT *, pow(0.5, (conv_ts - session_ts) / 604800) AS worth FROM pairs)
SELECT conv_id, session_id, worth / sum(worth) OVER (PARTITION BY conv_id) AS ihc
FROM decayed QUALIFY {HAS_VALID_KEYS}
"""

ATTRIBUTION_SINCE_LAST_PURCHASE = f"""
WITH {JOURNEYS},
claimed AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY conv_ts, conv_id) = 1)
SELECT conv_id, session_id, {share("conv_id")} AS ihc FROM claimed QUALIFY {HAS_VALID_KEYS}
"""

NORMALIZE_ATTRIBUTION = f"SELECT * FROM {SCORES}"

ATTRIBUTION_SUM_VIOLATIONS = f"""
SELECT conv_id, sum(ihc) AS total_ihc FROM {CREDIT_TABLE}
GROUP BY conv_id HAVING round(abs(sum(ihc) - 1), 9) > 0.001
"""

REDISTRIBUTE_DIRECT_CREDIT = f"""
WITH known AS (
    SELECT conv_id, session_id, ihc AS old_ihc, channel_name = 'Typed In' AS direct,
        sum(if(direct, ihc, 0)) OVER (PARTITION BY conv_id) AS given,
        sum(if(direct, 0, ihc)) OVER (PARTITION BY conv_id) AS kept
    FROM {CREDIT_TABLE} JOIN session_sources USING (session_id))
SELECT conv_id, session_id, old_ihc,
    if(round(kept, 9) > 0, if(direct, 0, old_ihc * (kept + given) / kept), old_ihc) AS ihc
FROM known
"""

SESSIONS_WITH_COST = (
    f"SELECT session_id, channel_name, event_date AS date, cost FROM {LEDGER}"
)

ATTRIBUTION_WITH_CHANNEL = f"""
SELECT session_id, conv_id, ihc, channel_name, event_date AS date
FROM {CREDIT_TABLE} JOIN session_sources USING (session_id)
"""

ATTRIBUTION_WITH_REVENUE = f"""
SELECT conv_id, session_id, ihc, revenue, ihc * revenue AS ihc_revenue
FROM {CREDIT_TABLE} JOIN conversions USING (conv_id)
"""

CHANNEL_DAILY_COST = f"SELECT channel_name, date, cost FROM {REPORT}"

CHANNEL_DAILY_ATTRIBUTION = f"""
SELECT channel_name, event_date AS date, sum(ihc) AS ihc, sum(ihc * revenue) AS ihc_revenue
FROM {CREDIT_TABLE} JOIN session_sources USING (session_id) JOIN conversions USING (conv_id)
GROUP BY ALL
"""

CHANNEL_REPORT = f"SELECT * FROM {REPORT}"

SORT_CHANNEL_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY date, channel_name) AS position FROM {REPORT}
"""

COST_PER_ORDER = f"SELECT *, {CPO} FROM {REPORT}"

RETURN_ON_AD_SPEND = f"SELECT *, {ROAS} FROM {REPORT}"

BUILTIN_CHANNEL_REPORT = f"""
WITH {JOURNEYS} SELECT *, {CPO}, {ROAS} FROM {build_report_query(build_ledger_query("builtin"))}
"""
