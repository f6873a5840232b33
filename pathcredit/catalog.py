"""Registry of the predefined queries in all packages, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "operators",
    "plans",
    "scoring",
    "quality",
    "analytics",
    "learning",
    "streaming",
)


class Query(NamedTuple):
    """A query function taking a SparkSession and input directory, with optional DuckDB SQL."""

    package: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Discover the public functions defined in each package's ``queries`` module."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"pathcredit.{package}.queries")
        statements = _load_sql_statements(package)
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = Query(package, member, statements.get(name.upper()))
    return queries


def _load_sql_statements(package: str) -> dict[str, str]:
    module_name = f"pathcredit.{package}.sql"
    return vars(import_module(module_name)) if find_spec(module_name) else {}
