"""DuckDB reference SQL defining the expected results of this package's queries."""

from pathcredit.functions.sql import (
    CPO,
    JOURNEYS,
    NEW_CONVERSIONS,
    NEW_COSTS,
    NEW_SCORES,
    NEW_SESSIONS,
    REPORT,
    ROAS,
    CREDIT_TABLE,
    build_journey_ctes,
    build_ledger_query,
    build_report_query,
    build_upsert_query,
)
from pathcredit.operators.sql import (
    ATTRIBUTION_SUM_VIOLATIONS,
    BUILTIN_CHANNEL_REPORT,
    EARLIEST_CONVERSIONS,
    TOUCHPOINTS,
)
from pathcredit.quality.sql import STORED_CREDIT_AUDIT
from pathcredit.scoring.sql import REPLIES, SCORING_DEAD_LETTERS

_PAIR = "conv_id, session_id"
_MERGED_SESSIONS = build_upsert_query("session_sources", NEW_SESSIONS, "session_id")
_MERGED_CONVERSIONS = build_upsert_query("conversions", NEW_CONVERSIONS, "conv_id")
_MERGED_COSTS = build_upsert_query("session_costs", NEW_COSTS, "session_id")

_SUMMARY = """
SELECT
    (SELECT count(DISTINCT conv_id) FROM pairs WHERE conv_id <> '') AS journeys_count,
    (SELECT count(*) FROM builtin) AS attribution_rows_count,
    (SELECT count(DISTINCT (channel_name, event_date)) FROM session_sources)
        AS channel_reporting_rows_count,
    (SELECT count(*) FROM (
        SELECT conv_id FROM builtin GROUP BY conv_id HAVING abs(sum(ihc) - 1) > 0.001))
        AS violations_count,
    0::BIGINT AS api_calls_made
"""

ATTRIBUTION_RUN = f"WITH {JOURNEYS} {_SUMMARY}"

ATTRIBUTION_RUN_CAPPED = f"""
WITH earliest AS ({EARLIEST_CONVERSIONS}), {build_journey_ctes("earliest", "session_sources")} {_SUMMARY}
"""

SCORE_JOURNEYS = f"WITH {JOURNEYS} SELECT conv_id, session_id, ihc FROM builtin"

ATTRIBUTION_RUN_RESTART = f"""
WITH scored AS ({SCORE_JOURNEYS})
SELECT * FROM {build_report_query(build_ledger_query(build_upsert_query(CREDIT_TABLE, "scored", _PAIR)))}
"""

ATTRIBUTION_RUN_LOCAL = f"SELECT *, {CPO}, {ROAS} FROM ({ATTRIBUTION_RUN_RESTART})"

ATTRIBUTION_RUN_EXTERNAL = BUILTIN_CHANNEL_REPORT

ATTRIBUTION_RUN_DATE_RANGE = f"""
WITH {JOURNEYS},
scored AS (
    SELECT conv_id, session_id, ihc FROM builtin
    WHERE conv_date BETWEEN '2024-03-11' AND '2024-03-24')
SELECT * FROM {build_upsert_query(CREDIT_TABLE, "scored", _PAIR)}
"""

ATTRIBUTION_BACKFILL = f"""
WITH {JOURNEYS},
months(start_date, end_date) AS (
    VALUES ('2024-01-01', '2024-01-31'), ('2024-02-01', '2024-02-29'), ('2024-03-01', '2024-03-31'))
SELECT start_date, end_date, count(DISTINCT c.conv_id) AS conversions,
    count(DISTINCT b.conv_id) AS credited_conversions, count(b.conv_id) AS credit_rows,
    coalesce(sum(b.ihc * b.revenue), 0) AS ihc_revenue
FROM months
LEFT JOIN conversions c ON c.conv_date BETWEEN start_date AND end_date
LEFT JOIN builtin b ON b.conv_id = c.conv_id
GROUP BY start_date, end_date
"""

REBUILD_CHANNEL_REPORT = f"SELECT * FROM {REPORT}"

REPLACE_CHANNEL_REPORT = REBUILD_CHANNEL_REPORT

SCAN_CHANNEL_REPORT = REBUILD_CHANNEL_REPORT

EXPORT_REPORT_CSV = f"""
SELECT *, {CPO}, {ROAS}, row_number() OVER (ORDER BY date, channel_name) AS position FROM {REPORT}
"""

EXPORT_JOURNEYS_CSV = TOUCHPOINTS

UPSERT_ATTRIBUTION = (
    f"SELECT * FROM {build_upsert_query(CREDIT_TABLE, NEW_SCORES, _PAIR)}"
)

REPLACE_CONVERSION_CREDIT = f"""
WITH delivered AS {NEW_SCORES},
held AS (SELECT * FROM {CREDIT_TABLE} SEMI JOIN delivered USING (conv_id))
SELECT conv_id, session_id,
    CASE WHEN h.ihc IS NULL THEN 'insert' WHEN d.ihc IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    h.ihc AS old_ihc, d.ihc AS new_ihc
FROM held h FULL JOIN delivered d USING (conv_id, session_id)
WHERE h.ihc IS DISTINCT FROM d.ihc
"""

STORE_SCORING_RESPONSES = f"""
WITH {REPLIES},
batches AS (
    SELECT run_id, max(response_id) FILTER (outcome = 'ok') AS response_id
    FROM replies GROUP BY run_id, batch_no),
supplied AS (SELECT * FROM objects SEMI JOIN batches USING (response_id)),
rejected AS (
    SELECT run_id FROM batches WHERE response_id IS NULL
    UNION SELECT run_id FROM supplied WHERE ihc_text IS NOT NULL AND ihc IS NULL),
scored AS (
    SELECT coalesce(conv_id, conversion_id) AS conv_id, session_id,
        last(coalesce(ihc, 0) ORDER BY response_id, position) AS ihc
    FROM supplied ANTI JOIN rejected USING (run_id)
    WHERE coalesce(supplied.conv_id, conversion_id) <> '' AND session_id <> ''
    GROUP BY 1, 2)
SELECT * FROM {build_upsert_query(CREDIT_TABLE, "scored", _PAIR)}
"""

MERGE_SESSION_FEED = f"""
SELECT merged.*,
    CASE WHEN held.session_id IS NULL THEN 'inserted'
         WHEN held = merged THEN 'unchanged' ELSE 'updated' END AS action
FROM {_MERGED_SESSIONS} merged LEFT JOIN session_sources held ON held.session_id = merged.session_id
"""

RESTATE_CHANNEL_REPORT = f"""
SELECT restated.*, was.cost AS old_cost, was.ihc AS old_ihc, was.ihc_revenue AS old_ihc_revenue
FROM {build_report_query(build_ledger_query(CREDIT_TABLE, _MERGED_COSTS, _MERGED_CONVERSIONS))} restated
JOIN {REPORT} was USING (channel_name, date)
"""

INCREMENTAL_ATTRIBUTION = f"""
WITH earlier AS (WITH {JOURNEYS} SELECT conv_id, session_id FROM pairs),
{build_journey_ctes(_MERGED_CONVERSIONS, _MERGED_SESSIONS)},
affected AS (
    SELECT conv_id FROM {NEW_CONVERSIONS}
    UNION SELECT conv_id FROM earlier SEMI JOIN {NEW_SESSIONS} USING (session_id)
    UNION SELECT conv_id FROM pairs SEMI JOIN {NEW_SESSIONS} USING (session_id))
SELECT conv_id, session_id, ihc FROM builtin SEMI JOIN affected USING (conv_id)
"""

REPAIR_STORED_CREDIT = f"""
WITH sound AS (
    SELECT * FROM {CREDIT_TABLE}
    ANTI JOIN ({STORED_CREDIT_AUDIT}) USING (conv_id)
    ANTI JOIN ({ATTRIBUTION_SUM_VIOLATIONS}) USING (conv_id))
SELECT * FROM sound
UNION ALL
SELECT * FROM ({SCORE_JOURNEYS}) ANTI JOIN sound USING (conv_id)
"""

RESEND_DEAD_LETTERS = f"""
SELECT * FROM ({SCORE_JOURNEYS})
WHERE conv_id IN (SELECT unnest(conversion_ids) FROM ({SCORING_DEAD_LETTERS}))
"""

SCHEDULED_REPORT_REFRESH = f"""
WITH {build_journey_ctes(_MERGED_CONVERSIONS, _MERGED_SESSIONS)}
SELECT *, {CPO}, {ROAS}
FROM {build_report_query(build_ledger_query("builtin", _MERGED_COSTS, _MERGED_CONVERSIONS, _MERGED_SESSIONS))}
"""

ERASE_USERS = f"""
WITH erased AS (SELECT user_id FROM erasure_requests WHERE user_id <> ''),
kept_sessions AS (SELECT * FROM session_sources ANTI JOIN erased USING (user_id)),
kept_conversions AS (SELECT * FROM conversions ANTI JOIN erased USING (user_id))
SELECT * FROM {build_report_query(build_ledger_query(CREDIT_TABLE, "session_costs", "kept_conversions", "kept_sessions"))}
"""
