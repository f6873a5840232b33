"""Parse scoring service replies of any size and in any supported format.

Bodies are parsed one nesting level at a time, each level as strings, so no parsed value has to
hold the whole body. Spark returns JSON strings and other values alike as text, so every string is
prefixed with a marker before parsing. Use ``is_text`` and ``as_text`` to read the marked values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    expr,
    from_json,
    get,
    isnull,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

# Candidate keys for the result list, in priority order. The first array is used, even if empty.
RESULT_KEYS = ("attribution_customer_journey", "results", "data", "value")
SCORE_FIELDS = ("conv_id", "conversion_id", "session_id", "ihc")
REFUSAL_FIELDS = ("conversion_id", "message")

# Sort key that orders the scores of a conversion-session pair from earliest to latest delivery.
DELIVERY_ORDER = ("response_id", "position")

_STRING_MARKER = "~"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate logged calls by ``response_id``."""
    return calls.dropDuplicates(["response_id"])


def read_replies(calls: DataFrame, keep_marks: bool = False) -> DataFrame:
    """Parse the ``body`` of each logged call and add the results as columns.

    ``outcome`` is the first of ``transport_error``, ``http_error``, ``invalid_json``,
    ``body_error``, ``no_results`` and ``ok`` that applies. ``status`` is the HTTP status, or the
    body's ``statusCode`` for a body error. ``scores`` holds the result objects and ``refusals``
    the partial failures. Their fields are strings, with markers removed unless ``keep_marks``.
    """

    def extract_content(document: Column, parsed_object: Column) -> Column:
        candidates = (
            document,
            *(_get_field(parsed_object, key) for key in RESULT_KEYS),
        )
        results = coalesce(
            *(when(value.startswith("["), value) for value in candidates)
        )
        refusals = _get_field(parsed_object, "partialFailureErrors")
        return struct(
            _get_field(parsed_object, "statusCode").alias("code"),
            _parse_objects(results, SCORE_FIELDS, keep_marks).alias("scores"),
            _parse_objects(refusals, REFUSAL_FIELDS, keep_marks).alias("refusals"),
        )

    # Spark stops parsing after the first value and would accept "404 page not found". To detect
    # trailing text, wrap the body in an array that must end with a sentinel (the body's hash).
    sentinel = xxhash64("body").cast("string")
    marked = regexp_replace("body", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')

    def parse_body(wrapped: Column) -> Column:
        schema = _struct_schema((*RESULT_KEYS, "statusCode", "partialFailureErrors"))
        parsed_object = from_json(
            when(wrapped[0].startswith("{"), wrapped[0]), schema, _STRICT_JSON_OPTIONS
        )
        return when(
            get(wrapped, 1) == sentinel,
            _evaluate_once(parsed_object, lambda obj: extract_content(wrapped[0], obj)),
        )

    parsed = _evaluate_once(
        _parse_array(concat(lit("["), marked, lit(","), sentinel, lit("]"))), parse_body
    )
    code = col("parsed.code")
    outcome = (
        when(
            expr("transport_error IS NOT NULL OR http_status IS NULL"),
            "transport_error",
        )
        .when(col("http_status") >= 400, "http_error")
        .when(isnull("parsed"), "invalid_json")
        .when(is_integer(code) & (code.try_cast("double") >= 400), "body_error")
        .when(size("parsed.scores") > 0, "ok")
        .otherwise("no_results")
    )
    status = coalesce(
        when(outcome == "body_error", code.try_cast("int")), "http_status"
    )
    array_columns = {name: col("parsed")[name] for name in ("scores", "refusals")}
    parsed_calls = calls.withColumn("parsed", parsed)
    return parsed_calls.withColumns(
        {"outcome": outcome, "status": status, **array_columns}
    ).drop("parsed")


def is_text(value: Column) -> Column:
    """Check whether a marked value was a JSON string."""
    return value.startswith(_STRING_MARKER)


def is_integer(value: Column) -> Column:
    """Check whether a marked value was a JSON integer."""
    return value.rlike(r"\A-?[0-9]+\z")


def as_text(value: Column) -> Column:
    """Strip the marker from a string value, leaving the JSON text of other values unchanged."""
    return substr(value, is_text(value).cast("int") + 1)


def if_ok(value: Column | str) -> Column:
    """Return ``value`` for a successful reply, otherwise null."""
    return when(col("outcome") == "ok", col(value) if isinstance(value, str) else value)


def has_malformed_score() -> Column:
    """Check a successful reply for a non-null ``ihc`` that is not a number or numeric string."""
    return if_ok(exists("scores.ihc", lambda text: ~text.rlike(_NUMBER_PATTERN)))


def unpack_scores(replies: DataFrame) -> DataFrame:
    """Explode successful replies into one row per score, with its zero-based ``position``."""
    exploded = replies.select(
        "run_id", "response_id", posexplode(if_ok("scores")).alias("position", "score")
    )
    numeric_ihc = when(col("ihc").rlike(_NUMBER_PATTERN), col("ihc").try_cast("double"))
    return exploded.select("run_id", "response_id", "position", "score.*").withColumn(
        "ihc", numeric_ihc
    )


def select_best_replies(replies: DataFrame) -> DataFrame:
    """Return each batch's latest successful reply, or its latest reply if none succeeded."""
    reply = struct("response_id", "outcome", "scores")
    sort_key = struct(col("outcome") == "ok", "response_id")
    best_replies = replies.groupBy("run_id", "batch_no").agg(
        max_by(reply, sort_key).alias("best")
    )
    return best_replies.select("run_id", "batch_no", "best.*")


def find_rejected_runs(best_replies: DataFrame) -> DataFrame:
    """Find the runs whose scores must not be stored, given the output of ``select_best_replies``.

    A run is rejected if any of its batches has no successful reply or has a non-numeric score.
    """
    runs = best_replies.groupBy("run_id").agg(
        count_if(col("outcome") != "ok").alias("unanswered_batches"),
        count_if(has_malformed_score()).alias("garbled_batches"),
    )
    return runs.filter("unanswered_batches + garbled_batches > 0")


def _parse_array(value: Column) -> Column:
    return from_json(value, "array<string>", _STRICT_JSON_OPTIONS)


def _parse_objects(
    json_array: Column, keys: tuple[str, ...], keep_marks: bool
) -> Column:
    """Parse the top-level objects of a JSON array into structs with the given keys."""

    def extract_fields(parsed_object: Column) -> Column:
        values = {key: _get_field(parsed_object, key) for key in keys}
        return struct(
            *((v if keep_marks else as_text(v)).alias(k) for k, v in values.items())
        )

    objects_json = array_join(
        F.filter(_parse_array(json_array), lambda element: element.startswith("{")), ","
    )
    parsed = from_json(
        concat(lit("["), objects_json, lit("]")), f"array<{_struct_schema(keys)}>"
    )
    return transform(parsed, extract_fields)


def _struct_schema(keys: tuple[str, ...]) -> str:
    return f"struct<{', '.join(f'`{_STRING_MARKER}{key}`: string' for key in keys)}>"


def _get_field(parsed_object: Column, key: str) -> Column:
    return parsed_object[f"{_STRING_MARKER}{key}"]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func`` to it.

    This avoids an intermediate column, which would be copied into a row buffer.
    """
    return transform(array(value), func)[0]
