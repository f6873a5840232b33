"""Helpers for comparing Spark results with DuckDB results and hand-computed expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from pathcredit.functions.sql import JOURNEYS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')")
    return conn


def run_reference_query(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query that may use the ``visits``, ``purchases``, ``pairs`` and ``builtin`` CTEs."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(f"WITH {JOURNEYS} {query}").df()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def assert_rows_equal(
    result_df: DataFrame, expected: Iterable[Sequence[Any]], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (result_df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors do not misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
