"""DuckDB reference SQL defining the expected results of this package's queries."""

from pathcredit.functions.sql import JOURNEYS

_FIRST_ARRAY = ", ".join(
    f"if(json_type(doc, '{path}') = 'ARRAY', json_extract(doc, '{path}[*]'), NULL)"
    for path in (
        "$",
        "$.attribution_customer_journey",
        "$.results",
        "$.data",
        "$.value",
    )
)

# CTEs: ``replies`` (one row per call, with its outcome) and ``objects`` (results of successful calls).
REPLIES = f"""
parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc
    FROM (SELECT DISTINCT * FROM scoring_responses)),
listed AS (
    SELECT *,
        list_filter(coalesce({_FIRST_ARRAY}, []), lambda e: json_type(e) = 'OBJECT') AS results
    FROM parsed),
replies AS (
    SELECT *,
        CASE WHEN transport_error IS NOT NULL OR http_status IS NULL THEN 'transport_error'
             WHEN http_status >= 400 THEN 'http_error'
             WHEN doc IS NULL THEN 'invalid_json'
             WHEN json_type(doc, '$.statusCode') IN ('BIGINT', 'UBIGINT')
                 AND try_cast(doc ->> '$.statusCode' AS DOUBLE) >= 400 THEN 'body_error'
             WHEN len(results) = 0 THEN 'no_results'
             ELSE 'ok' END AS outcome
    FROM listed),
objects AS (
    SELECT run_id, response_id, (place - 1)::INT AS position, element,
        element ->> 'conv_id' AS conv_id, element ->> 'conversion_id' AS conversion_id,
        element ->> 'session_id' AS session_id, element ->> 'ihc' AS ihc_text,
        try_cast(element ->> 'ihc' AS DOUBLE) AS ihc
    FROM (
        SELECT run_id, response_id, unnest(results) AS element,
            generate_subscripts(results, 1) AS place
        FROM replies WHERE outcome = 'ok'))"""

PACK_JOURNEY_BATCHES = f"""
WITH RECURSIVE {JOURNEYS},
sizes AS MATERIALIZED (
    SELECT conv_id, n_sessions, row_number() OVER (ORDER BY conv_id) AS turn
    FROM pairs WHERE conv_id <> '' AND place = 1),
packed(turn, batch_no, journeys, sessions) AS (
    SELECT turn, 0::BIGINT, 1, n_sessions FROM sizes WHERE turn = 1
    UNION ALL
    SELECT turn, batch_no + is_full::INT, if(is_full, 0, journeys) + 1,
        if(is_full, 0, sessions) + n_sessions
    FROM (
        SELECT s.turn, n_sessions, batch_no, journeys, sessions,
            journeys >= 200 OR sessions + n_sessions > 200 AS is_full
        FROM packed p JOIN sizes s ON s.turn = p.turn + 1))
SELECT conv_id AS conversion_id, n_sessions, batch_no FROM sizes JOIN packed USING (turn)
"""

SCORE_BATCHES_EXTERNAL = f"""
SELECT batch_no, count(*)::INT AS journeys, 1 AS attempt, 200 AS http_status, 'ok' AS outcome
FROM ({PACK_JOURNEY_BATCHES}) GROUP BY batch_no
"""

CLASSIFY_SCORING_RESPONSES = f"""
WITH {REPLIES}
SELECT response_id, run_id, batch_no, outcome, if(outcome = 'ok', len(results), 0) AS n_rows
FROM replies
"""

UNPACK_SCORING_RESPONSES = f"""
WITH {REPLIES} SELECT response_id, position, conv_id, conversion_id, session_id, ihc FROM objects
"""

VALIDATE_SCORING_RESPONSES = f"""
WITH {REPLIES},
typed AS (
    SELECT response_id, session_id, ihc,
        json_type(element, if(conv_id IS NULL, '$.conversion_id', '$.conv_id')) AS id_type,
        if(id_type IN ('VARCHAR', 'BIGINT', 'UBIGINT'), coalesce(conv_id, conversion_id), '') AS id,
        (id_type = 'VARCHAR' AND id <> '' AND json_type(element, '$.session_id') = 'VARCHAR'
            AND session_id <> '' AND json_type(element, '$.ihc') <> 'VARCHAR'
            AND ihc BETWEEN 0 AND 1) IS TRUE AS good
    FROM objects),
totals AS (
    SELECT response_id, id AS conv_id, count(*) AS n_rows, count(*) FILTER (NOT good) AS bad_rows,
        count(*) FILTER (good) - count(DISTINCT session_id) FILTER (good) AS repeated_sessions,
        coalesce(sum(ihc) FILTER (good), 0) AS total_ihc
    FROM typed GROUP BY response_id, id)
SELECT totals.*, list_contains(conversion_ids, conv_id) AND bad_rows + repeated_sessions = 0
    AND round(abs(total_ihc - 1), 9) <= 0.001 AS valid
FROM totals JOIN replies USING (response_id)
"""

SCORING_DEAD_LETTERS = f"""
WITH {REPLIES}
SELECT run_id, batch_no, count(*) OVER batch AS attempts, response_id AS last_response_id,
    http_status AS last_http_status, conversion_ids
FROM replies
WINDOW batch AS (PARTITION BY run_id, batch_no)
QUALIFY response_id = max(response_id) OVER batch AND NOT bool_or(outcome = 'ok') OVER batch
"""

SCORING_COVERAGE_GAPS = f"""
WITH {REPLIES},
asked AS (SELECT response_id, unnest(conversion_ids) AS conv_id FROM replies WHERE outcome = 'ok'),
answered AS (SELECT response_id, coalesce(conv_id, conversion_id) AS conv_id FROM objects),
refused AS (
    SELECT response_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (
        SELECT response_id, json_extract(doc, '$.partialFailureErrors[*]') AS entries
        FROM replies WHERE outcome = 'ok')),
gaps AS (
    SELECT response_id, entry ->> 'conversion_id' AS conv_id, 'refused' AS problem,
        entry ->> 'message' AS message, place
    FROM refused
    UNION ALL SELECT *, 'missing', NULL, NULL FROM (FROM asked EXCEPT FROM answered)
    UNION ALL SELECT *, 'unasked', NULL, NULL FROM (FROM answered EXCEPT FROM asked))
SELECT response_id, conv_id, problem, message FROM gaps WHERE conv_id <> ''
QUALIFY row_number() OVER (PARTITION BY response_id, conv_id ORDER BY place NULLS LAST) = 1
"""

SCORING_SERVICE_HEALTH = f"""
WITH {REPLIES},
dated AS (
    SELECT *, strftime(make_timestamp(epoch_us(sent_at)), '%Y-%m-%d') AS date,
        response_id > min(response_id) OVER (PARTITION BY run_id, batch_no) AS resent
    FROM replies)
SELECT date, count(*) AS calls, count(*) FILTER (outcome = 'ok') AS ok_calls,
    count(*) FILTER (resent) AS resends, sum(len(conversion_ids))::BIGINT AS journeys_sent,
    list(latency_ms ORDER BY latency_ms)[(count(latency_ms) * 50 + 99) // 100] AS p50_ms,
    list(latency_ms ORDER BY latency_ms)[(count(latency_ms) * 95 + 99) // 100] AS p95_ms
FROM dated GROUP BY date
"""
