"""DuckDB reference SQL for the expected results of the streaming queries."""

from pathcredit.functions.sql import (
    CPO,
    NEW_CONVERSIONS,
    NEW_COSTS,
    NEW_SCORES,
    NEW_SESSIONS,
    ROAS,
    SESSION_TS,
    CREDIT_TABLE,
    build_journey_ctes,
    build_ledger_query,
    build_report_query,
    build_upsert_query,
)

_ROUTED = f"""(
    SELECT *, {SESSION_TS} - epoch_us(received_at) // 1000000 AS ahead,
        CASE WHEN ahead IS NULL OR coalesce(session_id, '') = '' OR user_id || channel_name IS NULL
                 OR holder_engagement + closer_engagement + impression_interaction IS NULL
                 THEN 'invalid'
             WHEN ahead > 3600 THEN 'future'
             WHEN ahead < -72 * 3600 THEN 'late'
             ELSE 'accepted' END AS route
    FROM session_feed)"""

STREAM_SESSION_INGEST = f"SELECT DISTINCT message_id, session_id, route FROM {_ROUTED}"

STREAM_CHANNEL_HOURLY_TRAFFIC = f"""
SELECT channel_name, event_date || ' ' || left(event_time, 2) AS hour,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (impression_interaction = 1) AS impressions
FROM {_ROUTED} WHERE route = 'accepted' GROUP BY ALL
"""

STREAM_CHANNEL_DAILY_COST = f"""
SELECT channel_name, event_date AS date, count(*) AS sessions, count(cost) AS costed_sessions,
    coalesce(sum(cost), 0) AS cost
FROM {NEW_SESSIONS} LEFT JOIN {NEW_COSTS} USING (session_id) GROUP BY ALL
"""

STREAM_CONVERSION_ATTRIBUTION = f"""
WITH {build_journey_ctes(NEW_CONVERSIONS, "session_sources")}
SELECT conv_id, session_id, ihc, ihc * revenue AS ihc_revenue FROM builtin
"""

STREAM_JOURNEY_ATTRIBUTION = f"""
WITH {build_journey_ctes(NEW_CONVERSIONS, NEW_SESSIONS)}
SELECT conv_id, session_id, channel_name, ihc FROM builtin
"""

STREAM_CHANNEL_REPORT = f"""
SELECT *, {CPO}, {ROAS}
FROM {build_report_query(build_ledger_query(build_upsert_query(CREDIT_TABLE, NEW_SCORES, "conv_id, session_id")))}
"""

STREAM_SCORING_ALERTS = """
WITH windowed AS (
    SELECT DISTINCT response_id, run_id,
        transport_error IS NOT NULL OR coalesce(http_status >= 400, true) AS failed,
        strftime(make_timestamp(epoch_us(sent_at)) - to_hours(back), '%Y-%m-%d %H') AS window_start
    FROM (SELECT *, unnest(range(6)) AS back FROM scoring_responses))
SELECT window_start, count(*) AS calls, count(*) FILTER (failed) AS failures,
    count(DISTINCT run_id) FILTER (failed) AS failed_runs,
    failures >= 2 AND failures * 5 >= calls AS alert
FROM windowed GROUP BY window_start
"""
