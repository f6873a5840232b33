"""Shared SQL fragments for the DuckDB reference queries that define the expected results.

Each package keeps its reference SQL in a ``sql`` module beside its ``queries``, and the tests
compare the two. The reference queries favour simplicity over speed and are never run on Spark.
"""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"


def parse_date(expr: str) -> str:
    """Return SQL that parses a string expression as a date, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{_DATE_PATTERN}') THEN try_cast({expr} AS DATE) END"


def parse_epoch_seconds(expr: str) -> str:
    """Return SQL that parses a timestamp string to whole epoch seconds, or null if invalid."""
    epoch_seconds = f"epoch(try_cast(left({expr}, 19) AS TIMESTAMP))::BIGINT"
    return f"CASE WHEN regexp_full_match({expr}, '{_DATE_PATTERN} {_TIME_PATTERN}') THEN {epoch_seconds} END"


SESSION_TS = parse_epoch_seconds("event_date || ' ' || event_time")
CONV_TS = parse_epoch_seconds("conv_date || ' ' || conv_time")
SESSION_ORDER = "event_date, event_time, session_id"
WEIGHT = "(1 + holder_engagement + 2 * closer_engagement + impression_interaction / 2)::DOUBLE"
CPO = "CASE WHEN ihc > 0 THEN cost / ihc END AS cpo"
ROAS = "CASE WHEN cost > 0 THEN ihc_revenue / cost END AS roas"
HAS_VALID_KEYS = "conv_id <> '' AND session_id <> ''"


def share(partition_by: str) -> str:
    """Return SQL for a row's share of built-in credit within its ``partition_by`` group."""
    window = f"OVER (PARTITION BY {partition_by})"
    return f"if(sum(weight) {window} > 0, weight / sum(weight) {window}, 1 / count(*) {window})"


def build_journey_ctes(conversions: str, sessions: str) -> str:
    """Build the CTEs for ``visits``, ``purchases``, journey ``pairs`` and ``builtin`` credit."""
    return f"""
    visits AS (
        SELECT *, {SESSION_TS} AS session_ts, {WEIGHT} AS weight
        FROM {sessions} WHERE session_ts IS NOT NULL),
    purchases AS (SELECT *, {CONV_TS} AS conv_ts FROM {conversions} WHERE conv_ts IS NOT NULL),
    pairs AS (
        SELECT *,
            row_number() OVER (PARTITION BY conv_id ORDER BY {SESSION_ORDER}) AS place,
            count(*) OVER (PARTITION BY conv_id) AS n_sessions,
            {share("conv_id")} AS ihc
        FROM purchases JOIN visits USING (user_id) WHERE session_ts < conv_ts),
    builtin AS (SELECT * FROM pairs WHERE {HAS_VALID_KEYS})"""


def build_ledger_query(
    credit: str,
    costs: str = "session_costs",
    conversions: str = "conversions",
    sessions: str = "session_sources",
) -> str:
    """Build a query that returns every session with its cost and attribution credit."""
    return f"""(
    SELECT s.*, coalesce(cost, 0) AS cost, coalesce(ihc, 0) AS ihc,
        coalesce(ihc_revenue, 0) AS ihc_revenue
    FROM {sessions} s
    LEFT JOIN {costs} USING (session_id)
    LEFT JOIN (
        SELECT session_id, sum(ihc) AS ihc, sum(ihc * c.revenue) AS ihc_revenue
        FROM {credit} JOIN {conversions} c USING (conv_id) GROUP BY session_id
    ) USING (session_id))"""


AMOUNTS = "sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue"


def build_report_query(ledger: str) -> str:
    """Build a query that aggregates a ledger by channel and date."""
    return f"(SELECT channel_name, event_date AS date, {AMOUNTS} FROM {ledger} GROUP BY ALL)"


def build_latest_records_query(
    feed: str, key: str, optional: str = "received_at"
) -> str:
    """Build a query that returns the payload of the latest valid message for each key."""
    return f"""(
    SELECT * EXCLUDE (message_id, received_at) FROM {feed}
    WHERE COLUMNS(* EXCLUDE ({optional})) IS NOT NULL AND {key} <> ''
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY message_id DESC) = 1)"""


def build_upsert_query(target: str, updates: str, key: str) -> str:
    """Build a query that returns ``target`` with ``updates`` upserted on ``key``."""
    return f"(SELECT * FROM {updates} UNION ALL SELECT * FROM {target} ANTI JOIN {updates} USING ({key}))"


CREDIT_TABLE = "attribution_customer_journey"
JOURNEYS = build_journey_ctes("conversions", "session_sources")
LEDGER = build_ledger_query(CREDIT_TABLE)
REPORT = build_report_query(LEDGER)
NEW_SESSIONS = build_latest_records_query("session_feed", "session_id")
NEW_CONVERSIONS = build_latest_records_query("conversion_feed", "conv_id")
NEW_COSTS = build_latest_records_query("cost_feed", "session_id", optional="cost")
SCORES = f"""(
    SELECT * FROM (
        SELECT message_id, coalesce(conv_id, conversion_id) AS conv_id, session_id,
            coalesce(ihc, 0) AS ihc
        FROM score_feed)
    WHERE {HAS_VALID_KEYS})"""
NEW_SCORES = f"""(
    SELECT conv_id, session_id, arg_max(ihc, message_id) AS ihc FROM {SCORES} GROUP BY ALL)"""
