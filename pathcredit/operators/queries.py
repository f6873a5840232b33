"""Queries that run each journey, credit and report operator on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pathcredit.functions import measures
from pathcredit.functions.instants import epoch_second
from pathcredit.operators import credit, models, report
from pathcredit.operators import touchpoints as payload
from pathcredit.operators.journeys import SESSION_ORDER, Selection
from pathcredit.operators.ordered import with_global_row_number
from pathcredit.schemas import CONVERSIONS, CREDIT, SCORE_FEED, SESSIONS, UPLOADS
from pathcredit.sources.inputs import Inputs

JOURNEY_COLUMNS = list({**CONVERSIONS.fields, **SESSIONS.fields})


def event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each session's date and time into whole UTC epoch seconds, or null if invalid."""
    event_epoch = epoch_second("event_date", "event_time").alias("event_epoch")
    return (
        Inputs(spark, data_dir)
        .sessions()
        .select("session_id", "event_date", "event_time", event_epoch)
    )


def filter_conversion_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2024-03-11",
    end_date: str = "2024-03-24",
) -> DataFrame:
    """Return the conversions that a run over this inclusive date range would score."""
    return Selection(start_date, end_date).apply(Inputs(spark, data_dir).conversions())


def earliest_conversions(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the earliest conversions, as scored by a run capped at ``limit``."""
    return Selection(max_conversions=limit).apply(Inputs(spark, data_dir).conversions())


def customer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each conversion to every strictly earlier session of the same user."""
    return Inputs(spark, data_dir).journeys().pairs().select(JOURNEY_COLUMNS)


def limit_journeys(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` complete journeys by conversion id, for a trial upload."""
    pairs = Inputs(spark, data_dir).journeys().first(limit).pairs(numbered=True)
    return pairs.selectExpr(
        "conv_id", "session_id", "channel_name", "int(position) AS position"
    )


def sort_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journey pairs with a global row number by conversion id and session time."""
    pairs = Inputs(spark, data_dir).journeys().pairs().select("conv_id", *SESSION_ORDER)
    return with_global_row_number(pairs, pairs.columns).select(
        "conv_id", "session_id", "position"
    )


def last_touch_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journey pairs with ``conversion`` set to 1 on each journey's last session."""
    flagged = payload.flag_last_touch(Inputs(spark, data_dir).journeys())
    return flagged.select(*JOURNEY_COLUMNS, "conversion")


def touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all journeys in the scoring service's eight-field touchpoint schema."""
    return payload.to_touchpoints(Inputs(spark, data_dir).journeys())


def journey_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the journeys and touchpoints that a full run or export processes."""
    return payload.count_journeys(Inputs(spark, data_dir).journeys())


def group_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per journey with an ordered array of its touchpoints."""
    return payload.nest_journeys(Inputs(spark, data_dir).journeys()).drop("page")


def group_journey_pages(
    spark: SparkSession, data_dir: str, page_size: int = 200
) -> DataFrame:
    """Paginate each journey into bounded records, for consumers with a message size limit."""
    return payload.nest_journeys(Inputs(spark, data_dir).journeys(), page_size)


def drop_blank_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded touchpoints that have a conversion id and can therefore be scored."""
    return payload.drop_blank_conversions(Inputs(spark, data_dir).read(UPLOADS))


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's engagement weight under the built-in model."""
    weight = measures.engagement_weight().alias("weight")
    return Inputs(spark, data_dir).sessions().select("session_id", weight)


def engagement_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion and its revenue to its sessions by engagement weight."""
    scored = models.engagement_credit(Inputs(spark, data_dir).journeys())
    return scored.select("conv_id", "session_id", "channel_name", "ihc", "ihc_revenue")


def uniform_attribution_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit that is split equally because negative flags cancel out a journey's weight."""
    scored = models.engagement_credit(Inputs(spark, data_dir).journeys())
    return scored.filter("total_weight <= 0").select(*CREDIT.columns, "total_weight")


def score_uploaded_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw touchpoints uploaded by partners with the built-in model."""
    scored = models.score_touchpoints(Inputs(spark, data_dir).read(UPLOADS))
    return scored.select("conversion_id", "session_id", "ihc")


def position_based_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign U-shaped credit, with 40% each for the first and last session."""
    return models.position_credit(Inputs(spark, data_dir).journeys()).select(
        CREDIT.columns
    )


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign time-decay credit with a half-life of seven days."""
    return models.time_decay_credit(Inputs(spark, data_dir).journeys()).select(
        CREDIT.columns
    )


def attribution_since_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign built-in credit, restarting journeys at each purchase so no session counts twice."""
    return models.credit_since_last_purchase(Inputs(spark, data_dir).journeys())


def normalize_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the score feed to the credit table schema, keeping duplicates."""
    scores = credit.normalize_scores(Inputs(spark, data_dir).read(SCORE_FEED))
    return scores.select("message_id", *CREDIT.columns)


def attribution_sum_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversions whose stored credit does not sum to 1."""
    return credit.sum_violations(Inputs(spark, data_dir).credit())


def redistribute_direct_credit(
    spark: SparkSession, data_dir: str, direct_channel: str = "Typed In"
) -> DataFrame:
    """Redistribute stored credit from direct visits to the conversion's other sessions."""
    inputs = Inputs(spark, data_dir)
    return credit.redistribute_credit(
        inputs.credit(), inputs.sessions(), [direct_channel]
    )


def sessions_with_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's channel, date and cost. A missing or null cost defaults to 0."""
    inputs = Inputs(spark, data_dir)
    session_costs = report.with_cost(inputs.sessions(), inputs.costs())
    return session_costs.select(
        "session_id", "channel_name", col("event_date").alias("date"), "cost"
    )


def attribution_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join stored credit to sessions, adding the channel and date."""
    inputs = Inputs(spark, data_dir)
    return report.with_channel(inputs.credit(), inputs.sessions())


def attribution_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join stored credit to conversions, adding revenue and credited revenue."""
    inputs = Inputs(spark, data_dir)
    return report.with_revenue(inputs.credit(), inputs.conversions())


def channel_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend per channel and day."""
    return Inputs(spark, data_dir).daily_cost()


def channel_daily_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum credited orders and revenue per channel and session date."""
    inputs = Inputs(spark, data_dir)
    return report.aggregate_daily_credit(
        inputs.credit(), inputs.sessions(), inputs.conversions()
    )


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cost, credited orders and credited revenue per channel and day, using stored credit."""
    return report.channel_report(Inputs(spark, data_dir).ledger())


def sort_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel report with a global row number by date and channel."""
    return with_global_row_number(channel_report(spark, data_dir), report.REPORT_ORDER)


def cost_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel report with ``cpo``, the cost in euros per credited order."""
    return channel_report(spark, data_dir).withColumn("cpo", measures.cost_per_order())


def return_on_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel report with ``roas``, the credited revenue per euro spent."""
    return channel_report(spark, data_dir).withColumn(
        "roas", measures.return_on_ad_spend()
    )


def builtin_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel report with CPO and ROAS from built-in credit, without storing anything."""
    inputs = Inputs(spark, data_dir)
    session_credit = models.engagement_credit_by_session(inputs.journeys())
    session_costs = report.with_cost(inputs.sessions(), inputs.costs())
    ledger = report.with_session_totals(
        session_costs, session_credit, *report.CREDIT_AMOUNT_COLUMNS
    )
    return report.with_ratios(report.channel_report(ledger))
