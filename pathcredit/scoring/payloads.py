"""Serialize touchpoints into JSON request bodies for the scoring service.

Within Spark, a request is always represented as one row per touchpoint. The rows are sorted and
streamed to the file or the transport, so a journey of any length can be sent in a single request.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    from_json,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from pathcredit.operators.journeys import Journeys
from pathcredit.operators.touchpoints import (
    TOUCHPOINT_ORDER,
    drop_blank_conversions,
    journey_sizes,
    service_fields,
)
from pathcredit.schemas import TOUCHPOINTS
from pathcredit.scoring.batching import BatchLimits, pack_batches
from pathcredit.session import get_shuffle_partitions

Redistribution = Mapping[str, Any] | str | None

BODY_START = '{"customer_journeys":['

# In files, each page of a body starts with a tab: whitespace to JSON, but a delimiter for readers.
_PAGE_TOUCHPOINTS = 1000


def batch_touchpoints(
    journeys: Journeys, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Return the touchpoints that have a conversion id, each with the ``batch_no`` of its request.

    Batch numbers are assigned to conversions before joining to sessions, so long journeys do not
    skew any join key.
    """
    packed = pack_batches(drop_blank_conversions(journey_sizes(journeys)), limits)
    batch_numbers = packed.selectExpr("conversion_id AS conv_id", "batch_no")
    batched_journeys = journeys.for_conversions(
        journeys.conversions.join(batch_numbers, "conv_id")
    )
    is_last = (
        ~lead("conversion_id").over(_request_window()).eqNullSafe(col("conversion_id"))
    )
    return (
        batched_journeys.pairs()
        .withColumns(service_fields())
        .repartition(get_shuffle_partitions(packed.sparkSession), "batch_no")
        .withColumn("conversion", is_last.cast("int"))
        .select(*TOUCHPOINTS.columns, "batch_no")
    )


def touchpoint_json() -> Column:
    return to_json(struct(*TOUCHPOINTS.columns))


def body_end(redistribution: Redistribution) -> str:
    """Build the body suffix, including ``redistribution`` only if it is a non-empty JSON object."""
    if isinstance(redistribution, str):
        try:
            redistribution = json.loads(redistribution)
        except ValueError:
            return "]}"
    if not isinstance(redistribution, Mapping) or not redistribution:
        return "]}"
    serialized = json.dumps(dict(redistribution), separators=(", ", " : "))
    return f'],"redistribution_parameter":{serialized}}}'


def write_requests(
    batched: DataFrame, path: str, redistribution: Redistribution = None
) -> None:
    """Write one request body per line, with touchpoints grouped by journey and in session order."""
    position = row_number().over(_request_window()) - 1
    fragment = concat_ws(
        "",
        when(position == 0, "\n"),
        when(position % _PAGE_TOUCHPOINTS == 0, "\t"),
        when(position == 0, BODY_START).otherwise(","),
        touchpoint_json(),
        when(
            lead("batch_no").over(_request_window()).isNull(), body_end(redistribution)
        ),
    )
    fragments = batched.withColumn("text", fragment)
    ordered = fragments.sortWithinPartitions("batch_no", *TOUCHPOINT_ORDER)
    # The writer appends a separator to every row, so use it to emit each fragment's closing brace.
    ordered.selectExpr("left(text, length(text) - 1)").write.text(path, lineSep="}")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Parse request files into touchpoints, each with its ``request_id`` and journey ``position``."""
    is_first_page = col("value").startswith(BODY_START)
    page_json = substr("value", when(is_first_page, len(BODY_START)).otherwise(1) + 1)
    pages = spark.read.text(path, lineSep="\t").select(
        from_json(concat(lit("["), page_json, lit("]")), ArrayType(TOUCHPOINTS.schema)),
        is_first_page,
        "_metadata.file_name",
        struct("_metadata.file_block_start", monotonically_increasing_id()),
    )
    request_no = count_if("opens").over(Window.partitionBy("file").orderBy("page"))
    journey_window = Window.partitionBy("file", "col.conversion_id").orderBy(
        "page", "pos"
    )
    return (
        pages.toDF("rows", "opens", "file", "page")
        .withColumn("request_id", concat_ws("#", "file", request_no))
        .select("request_id", "file", "page", posexplode("rows"))
        .select(
            "request_id", row_number().over(journey_window).alias("position"), "col.*"
        )
    )


def _request_window() -> WindowSpec:
    return Window.partitionBy("batch_no").orderBy(*TOUCHPOINT_ORDER)
