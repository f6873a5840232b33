"""Scorers for an attribution run: the built-in model and an external scoring service."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pathcredit.operators.credit import normalize_scores
from pathcredit.operators.journeys import Journeys
from pathcredit.operators.models import engagement_scores
from pathcredit.scoring.batching import BatchLimits
from pathcredit.scoring.client import CallPolicy, Dispatch
from pathcredit.scoring.monitoring import (
    DEAD_LETTERS,
    UNSCORED,
    dead_letters,
    unscored_journeys,
)
from pathcredit.scoring.payloads import Redistribution
from pathcredit.scoring.replies import DELIVERY_ORDER, unpack_scores
from pathcredit.scoring.service import ScoringError, ScoringService
from pathcredit.sources.store import Store


class Scores(NamedTuple):
    """Scorer output: rows of ``conv_id``, ``session_id``, ``ihc`` and their delivery order.

    The journey counts are required only from scorers that may return no rows for a journey.
    """

    rows: DataFrame
    may_repeat: bool = True
    calls: int = 0
    journeys: int | None = None
    failed: int = 0
    refused: int = 0
    omitted: int = 0


# A scorer takes the journeys, the run id and a store for any state it needs to persist.
Scorer = Callable[[Journeys, int, Store], Scores]


def builtin_scorer(journeys: Journeys, run_id: int, records: Store) -> Scores:
    """Score journeys in Spark with the built-in engagement model."""
    scores_df = engagement_scores(journeys).withColumns(
        dict.fromkeys(DELIVERY_ORDER, lit(0))
    )
    return Scores(scores_df, may_repeat=False)


@dataclass(frozen=True)
class ServiceScorer:
    """A scorer that sends complete journeys to an external service in size-limited batches.

    Permanently failed requests are written to the run's dead-letter table. They fail the run
    before any credit is stored, unless ``keep_partial`` is set to accept partial results.
    Their journeys, and any that the service refused or omitted, are recorded for retry.
    """

    service: ScoringService
    limits: BatchLimits = BatchLimits()
    redistribution: Redistribution = None
    policy: CallPolicy = CallPolicy()
    keep_partial: bool = False

    def __call__(self, journeys: Journeys, run_id: int, records: Store) -> Scores:
        dispatch = Dispatch(records, run_id, self.policy)
        call_count, journey_count = dispatch.prepare(
            journeys, self.limits, self.redistribution
        )
        all_succeeded = dispatch.send(
            self.service, stop_at_failure=not self.keep_partial
        )
        replies, unscored_counts = dispatch.replies(), {}
        if not all_succeeded:
            call_count = replies.count()
            unscored_counts = self._record_gaps(replies, run_id, records)
        return Scores(
            normalize_scores(unpack_scores(replies)),
            True,
            call_count,
            journey_count,
            **unscored_counts,
        )

    def _record_gaps(
        self, replies: DataFrame, run_id: int, records: Store
    ) -> dict[str, int]:
        records.table(UNSCORED).replace(unscored_journeys(replies))
        failed_count = records.table(DEAD_LETTERS).replace(dead_letters(replies))
        if failed_count and not self.keep_partial:
            error_expr = (
                "concat_ws(' ', last_error, last_http_status, left(last_body, 200))"
            )
            (first_error,) = (
                records.read(DEAD_LETTERS)
                .orderBy("batch_no")
                .selectExpr(error_expr)
                .first()
            )
            raise ScoringError(
                f"{failed_count} requests of run {run_id} failed, the first with {first_error}; "
                f"see {records.path(DEAD_LETTERS.name)}"
            )
        return dict(records.read(UNSCORED).groupBy("outcome").count().collect())
