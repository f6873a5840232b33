"""Stub transport for dry runs of external scoring, with no network access or quota usage."""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

from pathcredit.functions.measures import BASE_WEIGHT, FLAG_WEIGHTS
from pathcredit.scoring.service import ScoringService


def answer_with_builtin_credit(
    url: str, headers: Mapping[str, str], body: str, timeout: float
) -> tuple[int, str]:
    """Score a request with the built-in attribution model and reply in the service's format."""
    scores = []
    touchpoints = json.loads(body)["customer_journeys"]
    for conversion_id, rows in groupby(touchpoints, itemgetter("conversion_id")):
        weights = [(row["session_id"], _weight(row)) for row in rows]
        total = sum(weight for _, weight in weights)
        scores += (
            {
                "conversion_id": conversion_id,
                "session_id": session_id,
                "ihc": weight / total if total > 0 else 1 / len(weights),
            }
            for session_id, weight in weights
        )
    return 200, json.dumps(
        {"statusCode": 200, "value": scores, "partialFailureErrors": []}
    )


def _weight(touchpoint: Mapping[str, int]) -> float:
    return BASE_WEIGHT + sum(
        touchpoint.get(flag, 0) * weight for flag, weight in FLAG_WEIGHTS.items()
    )


DRY_RUN_SERVICE = ScoringService(
    "dry-run:", "placeholder-for-dry-runs", transport=answer_with_builtin_credit
)
