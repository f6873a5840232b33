"""Resumable backfill that scores a long date range as a series of date-bounded runs."""

from __future__ import annotations

import calendar
import hashlib
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from pathcredit.operators.journeys import Selection
from pathcredit.plans.reporting import rebuild_report
from pathcredit.plans.run import AttributionRun
from pathcredit.plans.scorers import Scorer, builtin_scorer
from pathcredit.schemas import CREDIT
from pathcredit.sources.store import Store


class DateWindow(NamedTuple):
    """Conversion dates from ``start_date`` to ``end_date`` inclusive."""

    start_date: str
    end_date: str


def monthly_windows(start_date: str, end_date: str) -> list[DateWindow]:
    """Split a date range into windows at calendar month boundaries."""
    start = date.fromisoformat(start_date)
    range_end = date.fromisoformat(end_date)
    windows = []
    while start <= range_end:
        end = min(
            range_end,
            start.replace(day=calendar.monthrange(start.year, start.month)[1]),
        )
        windows.append(DateWindow(start.isoformat(), end.isoformat()))
        start = end + timedelta(days=1)
    return windows


def get_completed_windows(store: Store, name: str = "backfill") -> list[DateWindow]:
    """Return the windows of the named backfill whose credit has been committed."""
    return [
        DateWindow(*window)
        for window in store.table(CREDIT).marks().get(_mark(name), [])
    ]


def backfill(
    store: Store,
    windows: Sequence[DateWindow],
    scorer: Scorer = builtin_scorer,
    name: str = "backfill",
    max_windows: int | None = None,
) -> list[DateWindow]:
    """Score the pending windows of the backfill ``name`` and return any that remain.

    Each window is checkpointed in the same commit as its credit. ``max_windows`` limits the
    windows per call, e.g. to fit a nightly schedule. The report is rebuilt once all are complete.
    """
    store.ensure_tables()
    completed = get_completed_windows(store, name)
    pending = [window for window in dict.fromkeys(windows) if window not in completed]
    for window in pending[:max_windows]:
        run = AttributionRun(store, _run_id(name, window))
        run.score(Selection(*window), scorer)
        completed.append(window)
        run.store_credit(marks={_mark(name): completed})
    remaining = [window for window in pending if window not in completed]
    if not remaining:
        rebuild_report(store)
    return remaining


def summarize_windows(store: Store, windows: Sequence[DateWindow]) -> DataFrame:
    """Aggregate conversions and their stored credit per window, including empty windows."""
    window_cols = list(DateWindow._fields)
    window_array = array(
        *(
            struct(
                *(lit(bound).alias(name) for name, bound in zip(window_cols, window))
            )
            for window in dict.fromkeys(windows)
        )
    )
    matching_windows = F.filter(
        window_array, lambda w: col("conv_date").between(w["start_date"], w["end_date"])
    )
    credit_df = (
        store.credit()
        .groupBy("conv_id")
        .agg(count("*").alias("pairs"), F.sum("ihc").alias("ihc"))
    )
    totals_df = (
        store.conversions()
        .select("conv_id", "revenue", inline(matching_windows))
        .join(credit_df, "conv_id", "left")
        .groupBy(window_cols)
        .agg(
            count("*").alias("conversions"),
            count("pairs").alias("credited_conversions"),
            F.sum("pairs").alias("credit_rows"),
            F.sum(col("ihc") * col("revenue")).alias("ihc_revenue"),
        )
    )
    return (
        store.spark.range(1)
        .select(inline(window_array))
        .join(totals_df, window_cols, "left")
        .fillna(0)
    )


def _mark(name: str) -> str:
    return f"backfill:{name}"


def _run_id(name: str, window: DateWindow) -> int:
    """Derive a deterministic run id so that a resumed window reuses its paid API responses."""
    digest = hashlib.sha256(repr((name, *window)).encode()).digest()
    return int.from_bytes(digest[:7], "big")
