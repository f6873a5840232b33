"""Repair stored credit that fails audits or is missing because the scorer never responded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pathcredit.operators.credit import sum_violations
from pathcredit.operators.journeys import Journeys
from pathcredit.operators.models import engagement_credit
from pathcredit.plans.run import AttributionRun
from pathcredit.plans.scorers import Scorer
from pathcredit.quality.credit import audit_credit
from pathcredit.schemas import CREDIT
from pathcredit.sources.inputs import TableSource
from pathcredit.sources.store import Store
from pathcredit.workspace import staged


def find_conversions_to_repair(source: TableSource) -> DataFrame:
    """Return ids of conversions whose credit is invalid, incomplete, absent or not summing to 1."""
    credit = source.credit()
    conversions = source.conversions()
    failed_audit_ids = audit_credit(credit, conversions, source.sessions()).select(
        "conv_id"
    )
    sum_violation_ids = sum_violations(credit).select("conv_id")
    unscored_ids = conversions.select("conv_id").subtract(
        credit.select("conv_id").distinct()
    )
    return failed_audit_ids.union(sum_violation_ids).union(unscored_ids).distinct()


def repair_credit(store: Store) -> None:
    """Atomically replace all credit of conversions that need repair, using the built-in model.

    Conversions with valid credit keep their paid scores. Credit for unknown conversions is deleted.
    """
    with staged(find_conversions_to_repair(store), store.spark) as repair_ids:
        conversions = store.conversions().join(repair_ids, "conv_id", "left_semi")
        rescored_df = engagement_credit(Journeys.of(conversions, store.sessions()))
        store.table(CREDIT).replace_within(repair_ids, rescored_df)


def resend(
    store: Store, retry_ids: DataFrame, scorer: Scorer, run_id: int | None = None
) -> AttributionRun:
    """Score the ``conv_id`` values in ``retry_ids`` in a separate run and store the credit.

    The ids may come from dead letters or from a run's unscored journeys. Their journeys are
    rebuilt and rebatched, so sessions that arrived since the last attempt are included.
    """
    run = AttributionRun(store, run_id)
    run.score(scorer=scorer, only=retry_ids)
    run.store_credit()
    return run
