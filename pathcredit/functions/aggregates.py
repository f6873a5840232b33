"""Helpers for building aggregate expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over rows matching ``condition``, counting other rows as 0."""
    return F.sum(when(condition, col(column)).otherwise(0))
