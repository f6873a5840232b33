"""The attribution run: score journeys, store the credit, rebuild the report and export it.

Each task reads only the persisted output of upstream tasks, so an orchestrator can run it
independently. Rerunning with the same run id resumes from the last checkpoint.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from pathcredit.operators.credit import drop_blank_ids, exceeds_sum_tolerance
from pathcredit.operators.feeds import get_latest_per_key
from pathcredit.operators.journeys import ALL_CONVERSIONS, Journeys, Selection
from pathcredit.plans.reporting import export_report, rebuild_report
from pathcredit.plans.scorers import Scorer, builtin_scorer
from pathcredit.schemas import (
    CONVERSIONS,
    CREDIT,
    DOUBLE,
    INT,
    LONG,
    SESSIONS,
    TEXT,
    TableSpec,
)
from pathcredit.scoring.client import Dispatch
from pathcredit.scoring.monitoring import UNSCORED
from pathcredit.scoring.replies import DELIVERY_ORDER
from pathcredit.sources.files import VersionedFolder
from pathcredit.sources.inputs import read_parquet
from pathcredit.sources.store import Store
from pathcredit.workspace import staged

_log = logging.getLogger(__name__)

RUN_SCORES = TableSpec(
    "scores", {**CREDIT.fields, "response_id": LONG, "position": INT}
)
SUM_VIOLATIONS = TableSpec(
    "sum_violations", {"conv_id": TEXT, "total_ihc": DOUBLE}, key=("conv_id",)
)


@dataclass(frozen=True)
class RunSummary:
    """Metrics for a run. Row-level details can be large, so only their Parquet paths are included.

    ``outcomes`` counts the journeys that were scored, refused, omitted or failed.
    ``unscored_path`` is set only if at least one journey was not scored.
    """

    run_id: int
    journeys_count: int
    attribution_rows_count: int
    channel_reporting_rows_count: int
    violations_count: int
    api_calls_made: int
    outcomes: dict[str, int]
    violations_path: str
    unscored_path: str | None
    csv_path: str


class AttributionRun:
    """The tasks of a single attribution run, with its records stored under ``runs/<id>``."""

    def __init__(self, store: Store, run_id: int | None = None):
        self.store = store
        self.run_id = time.time_ns() // 1000 if run_id is None else run_id
        self.records = Store(store.spark, store.path(f"runs/{self.run_id}"))
        self._progress = VersionedFolder(
            store.spark, self.records.path(RUN_SCORES.name)
        )

    def score(
        self,
        selection: Selection = ALL_CONVERSIONS,
        scorer: Scorer = builtin_scorer,
        only: DataFrame | None = None,
    ) -> None:
        """Score the selected conversions and validate the sums. No-op if the run is already scored.

        ``only`` restricts scoring to its ``conv_id`` values and prunes other users' sessions early.
        Conversions whose scores do not sum to 1 are recorded but do not fail the run.
        """
        if self._progress.latest()[0]:
            return
        if only is None:
            return self._score(self.store.journeys(selection), scorer)
        spark = self.store.spark
        sessions_table = self.store.table(SESSIONS)
        selected_df = selection.apply(
            self.store.table(CONVERSIONS).read(only.select("conv_id"))
        )
        with (
            staged(selected_df, spark) as conversions,
            staged(
                sessions_table.candidates(conversions.select("user_id")), spark
            ) as sessions,
        ):
            self._score(Journeys.of(conversions, sessions), scorer)

    def store_credit(
        self, marks: Mapping[str, Any] | None = None, replacing: DataFrame | None = None
    ) -> None:
        """Upsert the run's latest score per key into the credit table. No-op if already stored.

        Existing rows that this run did not score are kept unless ``replacing`` contains their
        ``conv_id``.
        """
        state = self._state()
        credit_table = self.store.table(CREDIT)
        if not state["credit_stored"]:
            obsolete_df = (
                None
                if replacing is None
                else credit_table.read(replacing.select("conv_id"))
            )
            credit_table.upsert(self._credit(), obsolete_df, marks)
            self._progress.publish(2, {**state, "credit_stored": True})

    def report(self, output_dir: str) -> RunSummary:
        """Rebuild the report from the entire store, export it and return the run summary."""
        summary = RunSummary(
            run_id=self.run_id,
            channel_reporting_rows_count=rebuild_report(self.store),
            csv_path=export_report(self.store, output_dir),
            **self.counts(),
        )
        _log.info("Run %d: %s", self.run_id, summary)
        return summary

    def scores(self) -> DataFrame:
        """Return the run's score rows, including duplicates."""
        return drop_blank_ids(self._read_scores(self._state()["folder"]))

    def violations(self) -> DataFrame:
        """Return the conversions whose scores in this run do not sum to 1."""
        return self.records.read(SUM_VIOLATIONS)

    def unscored(self) -> DataFrame:
        """Return the journeys that failed or that the service refused or omitted, with reasons."""
        return self.records.read(UNSCORED)

    def journey_ledger(self) -> DataFrame:
        """Return the outcome, reason and credit totals for each journey sent to a service."""
        dispatch = Dispatch(self.records, self.run_id)
        requests_by_journey = dispatch.requests().groupBy(
            col("conversion_id").alias("conv_id"), "batch_no"
        )
        replies_by_batch = dispatch.replies().groupBy("batch_no")
        credit_totals = (
            self._credit()
            .groupBy("conv_id")
            .agg(
                F.count("*").alias("credit_rows"),
                F.max("ihc").alias("max_ihc"),
                F.sum("ihc").alias("total_ihc"),
            )
        )
        return (
            requests_by_journey.agg(F.count("*").alias("n_sessions"))
            .join(
                replies_by_batch.agg(
                    max_by("http_status", "attempt").alias("http_status")
                ),
                "batch_no",
            )
            .join(self.unscored().drop("http_status"), "conv_id", "left")
            .join(credit_totals, "conv_id", "left")
            .withColumn("off_sum", exceeds_sum_tolerance(col("total_ihc")))
            .fillna({"outcome": "scored", "credit_rows": 0, "off_sum": False})
        )

    def journey_outcomes(self) -> DataFrame:
        """Return a condensed journey ledger, with status ``dead_letter`` for failed requests."""
        status_expr = "if(outcome = 'failed', 'dead_letter', outcome) AS status"
        ledger = self.journey_ledger()
        return ledger.selectExpr(
            "conv_id", "n_sessions", status_expr, "credit_rows", "max_ihc"
        )

    def counts(self) -> dict[str, Any]:
        """Return the scoring task's metrics and the paths of its detail tables."""
        return self._state()["counts"]

    def _score(self, journeys: Journeys, scorer: Scorer) -> None:
        scores = scorer(journeys, self.run_id, self.records)
        folder = self._progress.new_folder("scores")
        scores.rows.selectExpr(*RUN_SCORES.casts).write.parquet(
            self._progress.resolve(folder)
        )

        metrics = self._check(self._read_scores(folder))
        if scores.journeys is not None:
            metrics["journeys_count"] = scores.journeys
        unscored_counts = {
            "refused": scores.refused,
            "omitted": scores.omitted,
            "failed": scores.failed,
        }
        total_unscored = sum(unscored_counts.values())
        metrics |= {
            "api_calls_made": scores.calls,
            "outcomes": {
                "scored": metrics["journeys_count"] - total_unscored,
                **unscored_counts,
            },
            "unscored_path": (
                self.records.table(UNSCORED).folders()[0] if total_unscored else None
            ),
        }
        state = {"folder": folder, "may_repeat": scores.may_repeat, "counts": metrics}
        self._progress.publish(1, {**state, "credit_stored": False})
        _log.info("Run %d scored: %s", self.run_id, metrics)

    def _check(self, scores: DataFrame) -> dict[str, Any]:
        """Count journeys and score rows and store the sum violations in a single pass."""
        totals_df = (
            scores.filter("conv_id != ''")
            .groupBy("conv_id")
            .agg(
                expr("count_if(session_id != '') AS pairs"),
                expr("sum(ihc) FILTER (WHERE session_id != '') AS total_ihc"),
            )
        )
        observation = Observation()
        violations_table = self.records.table(SUM_VIOLATIONS)
        observed_df = totals_df.observe(
            observation,
            expr("count(*) AS journeys_count"),
            expr("coalesce(sum(pairs), 0) AS attribution_rows_count"),
        )
        count = violations_table.replace(
            observed_df.filter(exceeds_sum_tolerance(col("total_ihc")))
        )
        return {
            **observation.get,
            "violations_count": count,
            "violations_path": violations_table.folders()[0],
        }

    def _credit(self) -> DataFrame:
        if self._state()["may_repeat"]:
            return get_latest_per_key(self.scores(), CREDIT, DELIVERY_ORDER)
        return self.scores()

    def _state(self) -> dict[str, Any]:
        _, state = self._progress.latest()
        if state is None:
            raise RuntimeError(f"run {self.run_id} has not been scored yet")
        return state

    def _read_scores(self, folder: str) -> DataFrame:
        return read_parquet(
            self.store.spark, self._progress.resolve(folder), RUN_SCORES
        )


def run_attribution(
    store: Store,
    output_dir: str,
    selection: Selection = ALL_CONVERSIONS,
    scorer: Scorer = builtin_scorer,
    run_id: int | None = None,
) -> RunSummary:
    """Run all tasks. Pass the ``run_id`` of an interrupted run to resume it without rescoring.

    ``selection`` only controls what is scored; the report always covers the entire store.
    """
    store.ensure_tables()
    run = AttributionRun(store, run_id)
    _log.info("Run %d: scoring %s", run.run_id, selection)
    run.score(selection, scorer)
    run.store_credit()
    return run.report(output_dir)
