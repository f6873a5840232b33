"""Journey analytics: size profiles, channel roles, channel affinity and top conversion paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from pathcredit.analytics.channel_credit import CHANNEL, channel_mixes
from pathcredit.functions.aggregates import sum_if, sum_columns
from pathcredit.functions.measures import ratio
from pathcredit.operators.journeys import (
    EVENT_ORDER,
    JOURNEY_KEY,
    Journeys,
    touchpoint_struct,
)
from pathcredit.operators.ordered import (
    MergeableAggregate,
    max_aggregate,
    min_aggregate,
    count_aggregate,
    total,
)
from pathcredit.operators.report import with_cost
from pathcredit.operators.skew import lookup_join
from pathcredit.workspace import checkpoint, staged

_PAGE_STEPS = 10_000


def profile_journeys(
    journeys: Journeys, conversions: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return the journey length, channels, duration and cost for every row of ``conversions``."""
    journey_channels = journeys.over_sessions(
        with_cost(journeys.sessions, costs)
    ).summarize(
        CHANNEL,
        sessions=count_aggregate(),
        cost=total(col("cost")),
        first=min_aggregate(touchpoint_struct()),
        last=max_aggregate(touchpoint_struct()),
    )
    profiles = journey_channels.groupBy(*JOURNEY_KEY).agg(
        F.sum("sessions").alias("n_sessions"),
        count("*").alias("n_channels"),
        min_by("channel_name", "first").alias("first_channel"),
        max_by("channel_name", "last").alias("last_channel"),
        F.max(col("conv_ts") - col("first.session_ts")).alias("lead_seconds"),
        F.sum("cost").alias("journey_cost"),
    )
    all_profiles = conversions.select("conv_id").join(
        profiles.drop("user_id"), "conv_id", "left"
    )
    return all_profiles.fillna(0, ["n_sessions", "n_channels", "journey_cost"])


def channel_roles(journeys: Journeys) -> DataFrame:
    """Count journeys, first touches, last touches and assists per channel.

    A channel assists a journey if it has any session other than the journey's last.
    """
    journey_channels = journeys.summarize(
        CHANNEL,
        sessions=count_aggregate(),
        first=min_aggregate(touchpoint_struct()),
        last=max_aggregate(touchpoint_struct()),
    )
    journey_window = Window.partitionBy(*JOURNEY_KEY)
    roles = journey_channels.withColumns(
        {
            "opens": col("first") == F.min("first").over(journey_window),
            "closes": col("last") == F.max("last").over(journey_window),
        }
    )
    is_assist = expr("sessions > 1 OR NOT closes")
    return (
        roles.groupBy("channel_name")
        .agg(
            count("*").alias("journeys"),
            count_if("opens").alias("opened"),
            count_if("closes").alias("closed"),
            count_if(is_assist).alias("assisted"),
            sum_if(is_assist, "revenue").alias("assisted_revenue"),
        )
        .withColumn("assist_ratio", ratio(col("assisted"), col("closed")))
    )


def pair_affinity(journeys: Journeys) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of channels that share a journey.

    Journeys are pre-aggregated by channel set, so pairs are generated once per distinct set.
    """
    channel_sets = checkpoint(
        channel_mixes(journeys)
        .groupBy(col("mix.channel_name").alias("channels"))
        .agg(count("*").alias("journeys"), *sum_columns("revenue"))
    )
    exploded = channel_sets.select(
        "*", posexplode("channels").alias("place", "channel_a")
    )
    pairs = (
        exploded.withColumn(
            "channel_b", expr("explode(slice(channels, place + 2, size(channels)))")
        )
        .groupBy("channel_a", "channel_b")
        .agg(*sum_columns("journeys", "revenue"))
    )
    channel_counts = exploded.groupBy("channel_a").agg(
        F.sum("journeys").cast("double").alias("with_a")
    )
    total_journeys = channel_sets.agg(F.sum("journeys").cast("double")).scalar()
    lift = col("journeys") * total_journeys / (col("with_a") * col("with_b"))
    return (
        pairs.join(channel_counts, "channel_a")
        .join(channel_counts.toDF("channel_b", "with_b"), "channel_b")
        .select("channel_a", "channel_b", "journeys", "revenue", lift.alias("lift"))
    )


def top_paths(
    journeys: Journeys, top_n: int = 100, prefix_length: int = 256
) -> DataFrame:
    """Return the ``top_n`` channel paths by conversions, collapsing consecutive repeats.

    Paths are grouped by length and a 128-bit digest of their steps. Ties are broken on the first
    ``prefix_length`` channels, and the prefix is extended until the ranking is unambiguous. Only
    the top paths are materialized in full.
    """
    rank_order = [desc("conversions"), "path", "steps"]
    with staged(_path_events(journeys), journeys.sessions.sparkSession) as events:
        steps = events.filter("is_session").selectExpr(
            "user_id", "steps AS step", "channel_name"
        )
        paths = (
            events.filter("NOT is_session AND steps > 0")
            .groupBy("steps", "digest_a", "digest_b")
            .agg(
                expr("count(*) conversions"),
                *sum_columns("revenue"),
                expr("min(user_id) user_id"),
            )
        )
        # A user's shorter paths are prefixes of their longer ones, so ties can be broken by length.
        user_window = Window.partitionBy("user_id").orderBy(
            desc("conversions"), "steps"
        )
        ranked = paths.withColumn("place", row_number().over(user_window))
        candidates = checkpoint(ranked.filter(col("place") <= top_n))
        while True:
            with_prefix = checkpoint(
                _attach_path_steps(candidates, steps, journeys, prefix_length)
            )
            top_ranked = checkpoint(with_prefix.orderBy(*rank_order).limit(top_n))
            candidates = with_prefix.join(
                top_ranked, ["conversions", "path"], "left_semi"
            )
            ties = candidates.filter(col("steps") > prefix_length).groupBy(
                "conversions", "path"
            )
            if (
                ties.agg(count_distinct("user_id").alias("users"))
                .filter("users > 1")
                .isEmpty()
            ):
                break
            prefix_length *= 8
        top_ranked = checkpoint(_attach_path_steps(top_ranked, steps, journeys, None))
    rank = row_number().over(Window.orderBy(*rank_order)).alias("rank")
    return top_ranked.select(rank, "path", "conversions", "revenue")


def _path_events(journeys: Journeys) -> DataFrame:
    """Return channel changes and conversions, each with the count and digest of prior changes."""
    is_session = col("is_session")
    session_struct = when(is_session, struct(*EVENT_ORDER, "channel_name"))
    is_conversion_or_change = (
        "NOT is_session OR NOT previous.channel_name <=> channel_name"
    )

    def digest_aggregate(seed: int) -> MergeableAggregate:
        return MergeableAggregate(
            bit_xor, when(is_session, xxhash64(lit(seed), "steps", "channel_name"))
        )

    return (
        journeys.timeline(CHANNEL, ["revenue"])
        .before(previous=max_aggregate(session_struct))
        .transform(
            lambda events: events.filter(is_conversion_or_change).drop("previous")
        )
        .before(steps=total(is_session.cast("int")))
        .before(digest_a=digest_aggregate(1), digest_b=digest_aggregate(2))
        .rows()
        .drop(*EVENT_ORDER)
    )


def _attach_path_steps(
    paths: DataFrame, steps: DataFrame, journeys: Journeys, max_steps: int | None
) -> DataFrame:
    """Add the first ``max_steps`` steps as ``path``, collecting them in pages, once per user."""
    length = least("steps", lit(max_steps)).cast("int")
    max_lengths = paths.groupBy("user_id").agg(F.max(length).alias("wanted"))
    user_histories = (
        lookup_join(steps, max_lengths, journeys.hot_users)
        .filter("step < wanted")
        .groupBy("user_id", expr(f"step div {_PAGE_STEPS} AS page"))
        .agg(
            expr(
                "sort_array(collect_list(struct(step, channel_name))).channel_name AS part"
            )
        )
        .groupBy("user_id")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(page, part))).part) AS history"
            )
        )
    )
    with_history = paths.join(user_histories, "user_id")
    return with_history.withColumn("path", F.slice("history", 1, length)).drop(
        "history"
    )
