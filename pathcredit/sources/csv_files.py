"""Read and write portable CSV that round-trips string values unchanged."""

from __future__ import annotations

import uuid
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.types import StructType

from pathcredit.functions.aggregates import alias_columns
from pathcredit.sources.files import Folder

# RFC 4180 quoting, preserving leading and trailing whitespace. Null is an empty field and an empty
# string is "". A fixed line separator stops Spark from rewriting line breaks inside quoted values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

# By default Spark also reads "" as null. A sentinel that never occurs in the data prevents that.
_NULL_SENTINEL = "\x00no null marker\x00"

# Multiline CSV is not splittable, so one task reads a whole file. This limit keeps files small.
_ROWS_PER_FILE = 2_000_000

# Stores an export's metrics and marks its folder as safe for the next export to replace.
_EXPORT_MANIFEST = "_export.json"


class Export(NamedTuple):
    """An export's output folder and the metrics collected while writing it."""

    path: str
    counts: dict[str, Any]


def write_csv(df: DataFrame, path: str) -> None:
    """Write part files to a new folder. Each has a header, even when there are no rows."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: Any
) -> DataFrame:
    """Read CSV whose header must match ``schema``. ``options`` override the default options."""
    strict_options = {
        "multiLine": True,
        "nullValue": _NULL_SENTINEL,
        "enforceSchema": False,
    }
    reader = spark.read.options(
        **{**_CSV_OPTIONS, **strict_options, "mode": "FAILFAST", **options}
    )
    return reader.schema(schema).csv(path)


def publish_csv(df: DataFrame, folder: str, **metrics: Column) -> Export:
    """Replace ``folder`` with a CSV export of ``df``, with part file names in row order.

    The files are staged in the sibling folder ``.<name>.exports`` and replace the previous export
    only once they are complete. The previous export is archived there. Raises ``FileExistsError``
    if ``folder`` is neither empty nor an export.
    """
    target = Folder(df.sparkSession, folder)
    parent_path, _, name = target.path.rpartition("/")
    parent = Folder(df.sparkSession, f"{parent_path}/")
    if parent.has(name) and target.entries() and not target.has(_EXPORT_MANIFEST):
        raise FileExistsError(f"{target.path} holds files that are not an export")

    staging_dir = f".{name}.exports/{uuid.uuid4().hex}"
    observation = Observation()
    observed = df.observe(
        observation, count("*").alias("rows"), *alias_columns(metrics)
    )
    write_csv(observed, parent.child(staging_dir))
    Folder(df.sparkSession, parent.child(staging_dir)).create_json(
        _EXPORT_MANIFEST, observation.get
    )
    if parent.has(name):
        parent.rename(name, f"{staging_dir}-replaced")
    parent.rename(staging_dir, name)
    return Export(str(folder), observation.get)


def with_row_number(df: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to ``read_csv`` output, ordered by part file and then by row."""
    lines = df.withColumns(
        {"file": col("_metadata.file_name"), "line": monotonically_increasing_id()}
    )
    file_window = Window.orderBy(length("file"), "file")
    offsets = (
        lines.groupBy("file")
        .count()
        .select(
            "file", (F.sum("count").over(file_window) - col("count")).alias("offset")
        )
    )
    numbered = lines.withColumn(
        "row", row_number().over(Window.partitionBy("file").orderBy("line"))
    )
    return numbered.join(offsets, "file").selectExpr(
        *df.columns, "offset + row AS position"
    )
