"""Convert journeys to the scoring service's touchpoint schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from pathcredit.operators.journeys import Journeys, touchpoint_struct
from pathcredit.operators.ordered import count_aggregate
from pathcredit.schemas import TOUCHPOINTS

# Sort by journey, then by session order within each journey.
TOUCHPOINT_ORDER = ("conversion_id", "timestamp", "session_id")


def flag_last_touch(journeys: Journeys) -> DataFrame:
    """Return journey pairs with ``conversion`` set to 1 on each journey's last session, else 0."""
    pairs = journeys.pairs({"last_touch": F.max(touchpoint_struct())})
    is_last = col("session_id") == col("last_touch.session_id")
    return pairs.withColumn("conversion", is_last.cast("int")).drop("last_touch")


def to_touchpoints(journeys: Journeys) -> DataFrame:
    """Return one touchpoint per conversion-session pair."""
    return (
        flag_last_touch(journeys)
        .withColumns(service_fields())
        .select(TOUCHPOINTS.columns)
    )


def drop_blank_conversions(touchpoints: DataFrame) -> DataFrame:
    """Drop touchpoints with a null or empty conversion id, which cannot receive credit."""
    return touchpoints.filter("conversion_id != ''")


def journey_sizes(journeys: Journeys) -> DataFrame:
    """Return ``n_sessions`` for each ``conversion_id`` with at least one session."""
    session_counts = journeys.summarize(n_sessions=count_aggregate())
    return session_counts.selectExpr("conv_id AS conversion_id", "n_sessions")


def count_journeys(journeys: Journeys) -> DataFrame:
    """Return one row with the counts of journeys with a conversion id and of all touchpoints."""
    return journey_sizes(journeys).selectExpr(
        "count_if(conversion_id != '') AS journeys_count",
        "coalesce(sum(n_sessions), 0) AS sessions_count",
    )


def nest_journeys(journeys: Journeys, page_size: int | None = None) -> DataFrame:
    """Collect each journey that has a conversion id into an ordered array of touchpoints.

    Each journey is one record by default. ``page_size`` limits the touchpoints per record, which
    bounds task memory. Longer journeys then span records with consecutive ``page`` numbers;
    ``n_sessions`` always counts the whole journey.
    """
    if page_size is not None and page_size < 1:
        raise ValueError("page_size must be at least 1")
    pairs = journeys.pairs({"n_sessions": count("*")}, numbered=True).filter(
        "conv_id != ''"
    )
    fields = [name for name in TOUCHPOINTS.columns if name != "conversion_id"]
    sortable_touchpoint = struct("position", struct(*fields).alias("touchpoint"))
    return (
        pairs.withColumns(service_fields())
        .withColumn("conversion", expr("int(position = n_sessions)"))
        .withColumn(
            "page", expr(f"(position - 1) div {page_size}" if page_size else "0L")
        )
        .groupBy("user_id", "conversion_id", "n_sessions", "page")
        .agg(
            sort_array(collect_list(sortable_touchpoint))["touchpoint"].alias(
                "touchpoints"
            )
        )
        .drop("user_id")
    )


def service_fields() -> dict[str, Column]:
    """Return expressions that map journey pair columns to the scoring service's field names."""
    return {
        "conversion_id": col("conv_id"),
        "timestamp": concat("event_date", lit(" "), "event_time"),
        "channel_label": col("channel_name"),
    }
