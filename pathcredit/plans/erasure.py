"""Delete all stored data for users who request erasure.

A store retains previous table versions, so deleting rows in place would not remove them from
disk. Instead, the remaining rows are written to a new store that replaces the old one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from pathcredit.plans.reporting import rebuild_report
from pathcredit.schemas import CONVERSIONS, CORE_TABLES, COSTS, CREDIT, SESSIONS
from pathcredit.sources.inputs import TableSource
from pathcredit.sources.store import Store
from pathcredit.workspace import staged

_log = logging.getLogger(__name__)


def erase(source: TableSource, requests: DataFrame, target: Store) -> dict[str, int]:
    """Copy ``source`` to ``target`` without the users in ``requests`` and rebuild the report.

    Drops each user's sessions, conversions and session costs, plus any credit that references
    those sessions or conversions. Remaining credit is neither rescored nor rescaled. Requests with
    a null or empty ``user_id`` are ignored. Returns the number of rows removed from each table.
    """
    if any(target.table(spec).exists() for spec in CORE_TABLES):
        raise ValueError(
            f"{target.root} has tables whose earlier versions could keep erased rows"
        )
    spark = target.spark
    sessions = source.sessions()
    conversions = source.conversions()
    with (
        staged(
            requests.filter("user_id != ''").select("user_id").distinct(), spark
        ) as user_ids,
        staged(
            sessions.join(user_ids, "user_id", "left_semi").select("session_id"), spark
        ) as session_ids,
        staged(
            conversions.join(user_ids, "user_id", "left_semi").select("conv_id"), spark
        ) as conv_ids,
    ):
        removed_counts = {}
        for spec, *erased_id_dfs in (
            (SESSIONS, user_ids),
            (CONVERSIONS, user_ids),
            (COSTS, session_ids),
            (CREDIT, session_ids, conv_ids),
        ):
            source_df = retained_df = source.read(spec)
            for ids in erased_id_dfs:
                retained_df = retained_df.join(ids, ids.columns, "left_anti")
            removed_counts[spec.name] = source_df.count() - target.table(spec).replace(
                retained_df
            )
    rebuild_report(target)
    _log.info("Rows erased: %s", removed_counts)
    return removed_counts
