"""Tasks that rebuild the stored channel report and export reports and journeys as CSV."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pathcredit.operators.journeys import ALL_CONVERSIONS, Selection
from pathcredit.operators.report import REPORT_ORDER, channel_report, with_ratios
from pathcredit.operators.touchpoints import TOUCHPOINT_ORDER, to_touchpoints
from pathcredit.schemas import DOUBLE, REPORT, TOUCHPOINTS
from pathcredit.sources.csv_files import publish_csv, read_csv
from pathcredit.sources.inputs import TableSource
from pathcredit.sources.store import Store

# Maps the ratio columns to their header names in the CSV export.
_RATIO_HEADERS = {"cpo": "CPO", "roas": "ROAS"}


class JourneyExport(NamedTuple):
    """An export's output path, count of journeys with a conversion id, and total row count."""

    path: str
    journeys_count: int
    sessions_count: int


def rebuild_report(store: Store) -> int:
    """Rebuild the report from all sessions and stored credit and return its row count.

    The report includes all costs but no credit for unscored conversions, so after a partial run
    cost per order is overstated and ROAS is understated.
    """
    return store.table(REPORT).replace(channel_report(store.ledger()))


def export_report(store: Store, output_dir: str) -> str:
    """Export the stored report with ratios as CSV, sorted by date and channel. Returns the path."""
    report = with_ratios(store.read(REPORT)).withColumnsRenamed(_RATIO_HEADERS)
    return publish_csv(report.orderBy(*REPORT_ORDER), output_dir).path


def read_report_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported report from ``export_dir``."""
    schema = REPORT.schema
    for header in _RATIO_HEADERS.values():
        schema.add(header, DOUBLE)
    exported_df = read_csv(spark, str(export_dir), schema)
    return exported_df.toDF(*REPORT.columns, *_RATIO_HEADERS)


def export_journeys(
    source: TableSource, output_dir: str, selection: Selection = ALL_CONVERSIONS
) -> JourneyExport:
    """Export unscored journeys in the scoring service's CSV format, without modifying any table."""
    touchpoints = to_touchpoints(source.journeys(selection)).orderBy(*TOUCHPOINT_ORDER)
    journey_count = expr("count_if(conversion = 1 AND conversion_id != '')")
    path, counts = publish_csv(touchpoints, output_dir, journeys=journey_count)
    return JourneyExport(path, counts["journeys"], counts["rows"])


def read_journey_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported journeys from ``export_dir``."""
    return read_csv(spark, str(export_dir), TOUCHPOINTS.schema)
