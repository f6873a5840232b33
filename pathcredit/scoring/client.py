"""Send a run's scoring requests from the executors, with retries and a durable call log.

Requests are persisted before the first call and every reply is logged before it is parsed, so
recomputing a DataFrame never calls the service again. Requests are sent in waves, each logged
separately; an executor loss or a restart repeats at most the unlogged calls of one wave.
"""

from __future__ import annotations

import logging
import math
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from time import sleep, time_ns

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    every,
    expr,
    lit,
    some,
    timestamp_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from pathcredit.operators.journeys import Journeys
from pathcredit.operators.touchpoints import TOUCHPOINT_ORDER
from pathcredit.schemas import CALL_LOG, INT, LONG, TEXT, TOUCHPOINTS, TableSpec
from pathcredit.scoring.batching import BatchLimits
from pathcredit.scoring.monitoring import is_complete
from pathcredit.scoring.payloads import (
    BODY_START,
    Redistribution,
    body_end,
    batch_touchpoints,
    touchpoint_json,
)
from pathcredit.scoring.replies import (
    REFUSAL_FIELDS,
    SCORE_FIELDS,
    has_malformed_score,
    read_replies,
)
from pathcredit.scoring.service import ScoringError, ScoringService
from pathcredit.sources.files import Folder, VersionedFolder
from pathcredit.sources.inputs import read_parquet
from pathcredit.sources.store import Store

_log = logging.getLogger(__name__)

REQUESTS = TableSpec("requests", {**TOUCHPOINTS.fields, "batch_no": LONG})

# Extends the general call log schema with two columns, so the monitoring jobs work on either table.
CALLS = replace(
    CALL_LOG,
    name="calls",
    fields={**CALL_LOG.fields, "batch_no": LONG, "attempt": INT, "n_sessions": LONG},
)
REPLIES = TableSpec(
    "replies",
    {
        **CALLS.fields,
        "outcome": TEXT,
        "status": INT,
        "scores": ArrayType(
            StructType([StructField(name, TEXT) for name in SCORE_FIELDS])
        ),
        "refusals": ArrayType(
            StructType([StructField(name, TEXT) for name in REFUSAL_FIELDS])
        ),
    },
)

_CALL_RECORD = pa.schema(
    {
        "batch_no": pa.int64(),
        "attempt": pa.int32(),
        "conversion_ids": pa.list_(pa.string()),
        "n_sessions": pa.int64(),
        "sent_micros": pa.int64(),
        "latency_ms": pa.int32(),
        "http_status": pa.int32(),
        "transport_error": pa.string(),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class CallPolicy:
    """Retry and concurrency settings for calls to the scoring service.

    A request is tried up to ``max_attempts`` times, with exponential backoff starting at
    ``pause_seconds``. At most ``max_in_flight`` calls run concurrently, and ``wave_size`` requests
    are logged together.
    """

    max_attempts: int = 1
    pause_seconds: float = 1.0
    max_in_flight: int = 8
    wave_size: int = 2_000

    def __post_init__(self) -> None:
        if min(self.max_attempts, self.max_in_flight, self.wave_size) < 1:
            raise ValueError(
                "attempts, calls in flight and wave size must be at least 1"
            )


def is_transient_failure() -> Column:
    """Check for a retryable failure: a transport error, invalid JSON, or status 408, 429 or 5xx."""
    return expr(
        "outcome IN ('transport_error', 'invalid_json') OR status IN (408, 429) OR status >= 500"
    )


def is_auth_failure() -> Column:
    """Check whether the service rejected the API key. The request itself may still be valid."""
    return expr("(status IN (401, 403)) IS TRUE")


class Dispatch:
    """Manages a run's persisted requests and call log, stored together in one folder."""

    def __init__(self, store: Store, run_id: int, policy: CallPolicy = CallPolicy()):
        self._spark = store.spark
        self._folder = Folder(store.spark, store.root)
        self._plans = VersionedFolder(store.spark, store.path(REQUESTS.name))
        self._run_id = run_id
        self._policy = policy

    def prepare(
        self,
        journeys: Journeys,
        limits: BatchLimits = BatchLimits(),
        redistribution: Redistribution = None,
    ) -> tuple[int, int]:
        """Persist the requests and return the request and journey counts.

        A restarted run reuses the requests that were already persisted.
        """
        if not self._plans.latest()[0]:
            folder = self._plans.new_folder("rows")
            wave_size = self._policy.wave_size
            batched = batch_touchpoints(journeys, limits).selectExpr(
                "*", f"batch_no div {wave_size} AS wave"
            )
            observation = Observation()
            batched.hint("rebalance", "wave").observe(
                observation,
                expr("coalesce(max(batch_no) + 1, 0) AS requests"),
                expr("count_if(conversion = 1) AS journeys"),
            ).write.partitionBy("wave").parquet(self._plans.resolve(folder))
            plan = {
                "folder": folder,
                "wave_size": wave_size,
                "body_end": body_end(redistribution),
            }
            self._plans.publish(1, plan | observation.get)
        return itemgetter("requests", "journeys")(self._plans.manifest(1))

    def send(self, service: ScoringService, stop_at_failure: bool = False) -> bool:
        """Send every request that has no final reply in the log yet.

        An authentication failure raises ``ScoringError`` and leaves the requests pending. With
        ``stop_at_failure``, later waves are skipped once a request has failed, to save quota.
        Returns True if every request got a complete reply on its first attempt in this invocation.
        """
        plan = self._plans.manifest(1)
        n_waves = max(1, math.ceil(plan["requests"] / plan["wave_size"]))
        first_attempt_successes = 0
        for wave in range(n_waves):
            self._read_leftover_calls(wave)
            for retry in range(self._policy.max_attempts):
                if retry:
                    sleep(self._policy.pause_seconds * 2 ** (retry - 1))
                metrics = self._read_calls(self._call(service, wave, plan), wave)
                _log.info(
                    "Run %d, wave %d of %d: %s",
                    self._run_id,
                    wave + 1,
                    n_waves,
                    metrics,
                )
                first_attempt_successes += metrics["flawless"]
                if metrics["denied_with"]:
                    raise ScoringError(
                        f"the service rejected the key with status {metrics['denied_with']}; "
                        f"mend it and repeat run {self._run_id}"
                    )
                if not metrics["to_repeat"]:
                    break
            if stop_at_failure and wave + 1 < n_waves and self._has_failures(wave):
                break
        return first_attempt_successes == plan["requests"]

    def requests(self) -> DataFrame:
        """Return the persisted touchpoints, each with its ``batch_no``."""
        folder = self._plans.resolve(self._plans.manifest(1)["folder"])
        return read_parquet(self._spark, folder, REQUESTS)

    def calls(self) -> DataFrame:
        """Return every logged call with its raw reply."""
        return read_parquet(self._spark, self._folder.child(CALLS.name), CALLS)

    def replies(self) -> DataFrame:
        """Return every call with its parsed reply. Only failed calls retain their ``body``."""
        return read_parquet(self._spark, self._folder.child(REPLIES.name), REPLIES)

    def _logged(self, spec: TableSpec, wave: int) -> DataFrame | None:
        partition = f"{spec.name}/wave={wave}"
        if not self._folder.has(partition):
            return None
        return read_parquet(self._spark, self._folder.child(partition), spec)

    def _add_to(self, spec: TableSpec, wave: int, rows: DataFrame) -> str:
        """Write rows to a new directory in the wave's partition and return its path.

        Append mode is avoided because it could also commit a crashed application's partial output.
        """
        path = self._folder.child(f"{spec.name}/wave={wave}/pass={uuid.uuid4()}")
        rows.select(spec.columns).write.parquet(path)
        return path

    def _still_open(self, wave: int, plan: dict) -> DataFrame:
        """Return the rows of a wave's pending requests, with their next attempt number."""
        folder = self._plans.resolve(plan["folder"]) + (
            f"/wave={wave}" if plan["requests"] else ""
        )
        requests = read_parquet(self._spark, folder, REQUESTS)
        if (replies := self._logged(REPLIES, wave)) is None:
            return requests.withColumn("attempt", lit(1))
        history = replies.groupBy("batch_no").agg(
            F.max("attempt").alias("attempts"),
            every(is_transient_failure() | is_auth_failure()).alias("is_open"),
        )
        return (
            requests.join(
                broadcast(history), "batch_no", "left"
            )  # Small: one row per request in the wave
            .where("is_open IS NOT FALSE")
            .withColumn("attempt", expr("coalesce(attempts, 0) + 1"))
        )

    def _call(self, service: ScoringService, wave: int, plan: dict) -> DataFrame:
        """Send each pending request in a wave once and return the calls read back from the log."""
        post_partition = partial(
            _post_requests, service, plan["body_end"], _log.isEnabledFor(logging.INFO)
        )
        calls = (
            self._still_open(wave, plan)
            .repartition(self._policy.max_in_flight, "batch_no")
            .sortWithinPartitions("batch_no", *TOUCHPOINT_ORDER)
            .select(
                "batch_no", "attempt", "conversion_id", touchpoint_json().alias("json")
            )
            .mapInArrow(post_partition, from_arrow_schema(_CALL_RECORD))
            .withColumns(
                {
                    "response_id": expr(
                        f"(attempt - 1) * {plan['requests']}L + batch_no"
                    ),
                    "run_id": lit(self._run_id).cast("long"),
                    "sent_at": timestamp_micros("sent_micros"),
                }
            )
        )
        return read_parquet(self._spark, self._add_to(CALLS, wave, calls), CALLS)

    def _read_calls(self, calls: DataFrame, wave: int) -> dict[str, int]:
        """Parse logged replies, persist them to avoid reparsing, and return the call metrics."""
        outcome = when(has_malformed_score(), "garbled_scores").otherwise(
            col("outcome")
        )
        replies = read_replies(calls).withColumn("outcome", outcome)
        observation = Observation()
        observed = replies.withColumn(
            "body", expr("if(outcome = 'ok', NULL, body)")
        ).observe(
            observation,
            count("*").alias("calls"),
            count_if(is_complete() & (col("attempt") == 1)).alias("flawless"),
            count_if(is_transient_failure()).alias("to_repeat"),
            F.max(when(is_auth_failure(), col("status"))).alias("denied_with"),
        )
        self._add_to(REPLIES, wave, observed)
        return observation.get

    def _read_leftover_calls(self, wave: int) -> None:
        """Recover calls that an interrupted run logged but never parsed, to avoid paying twice."""
        calls = self._logged(CALLS, wave)
        replies = self._logged(REPLIES, wave)
        if calls is not None:
            unparsed = (
                calls
                if replies is None
                else calls.join(replies, "response_id", "left_anti")
            )
            self._read_calls(unparsed, wave)

    def _has_failures(self, wave: int) -> bool:
        scored = some(col("outcome") == "ok").alias("scored")
        requests = self._logged(REPLIES, wave).groupBy("batch_no").agg(scored)
        return not requests.where("NOT scored").isEmpty()


def _post_requests(
    service: ScoringService,
    ending: str,
    reports: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build each request body from its sorted rows, post it and yield a call record."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (batch_no, attempt), request_rows in groupby(rows, itemgetter(0, 1)):
        conversion_ids, touchpoints = {}, []
        for _, _, conversion_id, touchpoint in request_rows:
            conversion_ids[conversion_id] = None
            touchpoints.append(touchpoint)
        sent_micros = time_ns() // 1000
        result = service.call(f"{BODY_START}{','.join(touchpoints)}{ending}", attempt)
        if reports:
            summary = f"{len(conversion_ids)} journeys, {len(touchpoints)} sessions"
            print(
                f"Request {batch_no}, attempt {attempt}, {summary}: {result}",
                file=sys.stderr,
            )
        record = (
            batch_no,
            attempt,
            list(conversion_ids),
            len(touchpoints),
            sent_micros,
            *result,
        )
        yield pa.record_batch([[value] for value in record], schema=_CALL_RECORD)
