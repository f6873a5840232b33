"""DuckDB reference SQL for the queries in this package."""

SCAN_CONVERSIONS = "SELECT * FROM conversions"

SCAN_SESSIONS = "SELECT * FROM session_sources"

SCAN_SESSION_COSTS = "SELECT * FROM session_costs"

SCAN_ATTRIBUTION = "SELECT * FROM attribution_customer_journey"

ENSURE_TABLES = """
SELECT 'conversions' AS table_name,
    ['conv_id', 'user_id', 'conv_date', 'conv_time', 'revenue'] AS column_names,
    count(*) AS n_rows, false AS created
FROM conversions
UNION ALL
SELECT 'session_sources',
    ['session_id', 'user_id', 'event_date', 'event_time', 'channel_name',
     'holder_engagement', 'closer_engagement', 'impression_interaction'],
    count(*), false
FROM session_sources
UNION ALL
SELECT 'session_costs', ['session_id', 'cost'], count(*), false FROM session_costs
UNION ALL
SELECT 'attribution_customer_journey', ['conv_id', 'session_id', 'ihc'], 0, true
UNION ALL
SELECT 'channel_reporting', ['channel_name', 'date', 'cost', 'ihc', 'ihc_revenue'], 0, true
"""
