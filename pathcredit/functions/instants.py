"""Convert between date and time strings and UTC epoch days and seconds.

Using integers keeps every result independent of the Spark session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    when,
)

HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

# Zero-padded YYYY-MM-DD and HH:MM:SS with optional fractional seconds. Stricter than Spark's casts.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"


def is_valid_date_time(date_col: str, time_col: str) -> Column:
    """Check whether two string columns contain a valid calendar date and time of day."""
    return expr(
        f"{_matches(date_col, _DATE_PATTERN)} AND {_matches(time_col, _TIME_PATTERN)} AND {_epoch_day_sql(date_col)} IS NOT NULL"
    )


def is_valid_timestamp(timestamp_col: str) -> Column:
    """Check whether a string column contains a valid date and time separated by a space."""
    pattern = f"{_DATE_PATTERN} {_TIME_PATTERN}"
    return expr(
        f"{_matches(timestamp_col, pattern)} AND {_epoch_day_sql(timestamp_col)} IS NOT NULL"
    )


def epoch_day(date_col: str) -> Column:
    """Return days since 1970-01-01, or null if the date is invalid."""
    return expr(
        f"CASE WHEN {_matches(date_col, _DATE_PATTERN)} THEN {_epoch_day_sql(date_col)} END"
    )


def epoch_second_unchecked(date_col: str, time_col: str) -> Column:
    """Return whole epoch seconds for rows already validated with ``is_valid_date_time``.

    The result is non-nullable; otherwise every join on it would reparse the strings for a null
    check.
    """
    hour, minute, second = (
        f"try_cast(substr(`{time_col}`, {pos}, 2) AS int)" for pos in (1, 4, 7)
    )
    seconds_sql = f"{_epoch_day_sql(date_col)} * {DAY}L + {hour} * {HOUR} + {minute} * 60 + {second}"
    return expr(f"coalesce({seconds_sql}, 0)")


def epoch_second(date_col: str, time_col: str) -> Column:
    """Return epoch seconds with fractions truncated, or null if the date or time is invalid."""
    return when(
        is_valid_date_time(date_col, time_col),
        epoch_second_unchecked(date_col, time_col),
    )


def day_of(second: Column) -> Column:
    """Convert epoch seconds to an epoch day."""
    return floor(second / DAY).cast("int")


def weekday_of(day: Column) -> Column:
    """Return the weekday, from 0 (Monday) to 6 (Sunday). Epoch day 0 was a Thursday."""
    return pmod(day + 3, lit(7))


def monday_of(day: Column) -> Column:
    """Return the epoch day of the Monday on or before ``day``."""
    return day - weekday_of(day)


def hour_of_day(second: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return floor(pmod(second, lit(DAY)) / HOUR).cast("int")


def format_epoch_day(day: Column) -> Column:
    """Format an epoch day as ``YYYY-MM-DD``."""
    return date_from_unix_date(day).cast("string")


def hour_text(second: Column) -> Column:
    """Format epoch seconds as ``YYYY-MM-DD HH``."""
    return format_string(
        "%s %02d", format_epoch_day(day_of(second)), hour_of_day(second)
    )


def _matches(column: str, pattern: str) -> str:
    return rf"`{column}` RLIKE r'\A{pattern}\z'"


def _epoch_day_sql(column: str) -> str:
    return f"unix_date(try_cast(`{column}` AS date))"
