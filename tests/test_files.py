"""Test CSV exports and the loading of CSV and JSON dumps."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from pathcredit.operators.journeys import Selection
from pathcredit.plans.reporting import (
    export_journeys,
    export_report,
    read_report_export,
)
from pathcredit.schemas import REPORT, SESSIONS, TOUCHPOINTS
from pathcredit.sources import dumps
from pathcredit.sources.csv_files import read_csv, with_row_number, write_csv
from pathcredit.sources.store import ConstraintError
from tests.comparison import assert_rows_equal
from tests.helpers import create_df, stopping_before_commit
from tests.samples import EDGE_CASE_LABELS

CONVERSION_HEADER = "conv_id,user_id,conv_date,conv_time,revenue\n"
REPORT_HEADER = "channel_name,date,cost,ihc,ihc_revenue,CPO,ROAS\n"


def list_part_files(path: str) -> list[Path]:
    return sorted(Path(path.removeprefix("file:")).glob("part-*"))


def read_part_files(path: str) -> str:
    return "".join(part.read_text() for part in list_part_files(path))


def write_dump(directory: Path, filename: str, text: str) -> str:
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


def test_csv_labels_round_trip_with_spark_and_stdlib_readers(spark, tmp_path):
    rows = [
        (label, 0.1 + 0.2) for label in [*EDGE_CASE_LABELS, "\\", '""', "a\rb", None]
    ]
    df = create_df(spark, "label string, amount double", rows)
    path = str(tmp_path / "out")
    write_csv(df.coalesce(1), path)
    assert_rows_equal(read_csv(spark, path, df.schema), rows)
    with list_part_files(path)[0].open(newline="", encoding="utf-8") as file:
        assert [label for label, _ in csv.reader(file)][1:] == [
            label or "" for label, _ in rows
        ]


def test_row_numbers_follow_part_file_order(spark, tmp_path):
    df, path = spark.range(100), str(tmp_path / "out")
    write_csv(
        df.repartitionByRange(12, desc("id")).sortWithinPartitions(desc("id")), path
    )
    assert_rows_equal(
        with_row_number(read_csv(spark, path, df.schema)),
        [(n, 100 - n) for n in range(100)],
    )


def test_report_export_replaces_previous_export_on_commit(spark, store, tmp_path):
    output_dir = str(tmp_path / "not" / "there" / "yet")
    assert read_part_files(export_report(store, output_dir)) == REPORT_HEADER

    rows = [("b", "2024-01-01", 0.0, 0.5, 2.0), ("a", "2024-01-02", 4.0, 0.0, 0.0)]
    store.table(REPORT).replace(create_df(spark, REPORT, rows))
    with stopping_before_commit("yet"):
        export_report(store, output_dir)
    assert read_report_export(spark, output_dir).count() == 0

    lines = "b,2024-01-01,0.0,0.5,2.0,0.0,\na,2024-01-02,4.0,0.0,0.0,,0.0\n"
    assert read_part_files(export_report(store, output_dir)) == REPORT_HEADER + lines
    assert (
        spark.read.csv(output_dir, header=True, recursiveFileLookup=True).count() == 2
    )
    assert list(Path(output_dir).rglob("part-*")) == list_part_files(output_dir)


def test_export_rejects_directory_with_unrelated_files(store, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="not an export"):
        export_report(store, tmp_path)
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_journeys_are_exported_in_order_and_counted(shop, tmp_path):
    export = export_journeys(shop, tmp_path, Selection(start_date="2023-09-02"))
    assert (export.journeys_count, export.sessions_count) == (2, 6)
    exported_keys = [line[:5] for line in read_part_files(export.path).splitlines()[1:]]
    assert exported_keys == ["c2,s1", "c2,s2", "c2,s3", "c2,s4", "c4,s6", "c4,s7"]

    empty_export = export_journeys(shop, tmp_path, Selection(max_conversions=1))
    assert (empty_export.journeys_count, empty_export.sessions_count) == (0, 0)
    assert read_part_files(empty_export.path) == ",".join(TOUCHPOINTS.columns) + "\n"


def test_reading_conversions_by_date_range_prunes_partitions(store, tmp_path):
    lines = (
        '"", u1 ,2024-01-01,00:00:01,1.5\nc2,u2,2024-01-02,n/a,2\nc3,u3,"",10:00:00,3\n'
    )
    assert (
        dumps.load_conversions(
            store, write_dump(tmp_path, "c.csv", CONVERSION_HEADER + lines)
        )
        == 3
    )
    first_row = ("", " u1 ", "2024-01-01", "00:00:01", 1.5, 1_704_067_201)
    undated_row = ("c3", "u3", "", "10:00:00", 3.0, None)
    assert_rows_equal(
        dumps.read_conversions_between(store),
        [first_row, ("c2", "u2", "2024-01-02", "n/a", 2.0, None), undated_row],
    )

    # Corrupt the out-of-range partition so the read fails unless it is pruned.
    for part in Path(store.root).glob("*/*/conv_day=2024-01-02/*.parquet"):
        part.write_text("not parquet")
    assert_rows_equal(
        dumps.read_conversions_between(store, end_date="2024-01-01"),
        [first_row, undated_row],
    )


# These records are intentionally invalid.
@pytest.mark.parametrize(
    "record",
    [
        "c2,u,2024-01-01,10:00:00,much",
        "c2,u,2024-01-01,10:00:00",
        "c2,u,2024-01-01,10:00:00,1,extra",
        "c2,,2024-01-01,10:00:00,1",
        "c1,u,2024-01-02,10:00:00,1",
    ],
)
def test_load_rejects_dump_with_invalid_record(store, tmp_path, record):
    path = write_dump(
        tmp_path, "c.csv", f"{CONVERSION_HEADER}c1,u,2024-01-01,10:00:00,1\n{record}\n"
    )
    with pytest.raises(ConstraintError):
        dumps.load_conversions(store, path)
    assert not store.table(dumps.DATED_CONVERSIONS).exists()


def test_load_rejects_dump_with_mismatched_header(store, tmp_path):
    path = write_dump(
        tmp_path, "c.csv", "user_id,conv_id,conv_date,conv_time,revenue\nu,c,d,t,1\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        dumps.load_conversions(store, path)


def test_sessions_are_loaded_with_their_costs(store, tmp_path):
    lines = [",".join(SESSIONS.columns), *(f"s{n},u,d,t,null,0,1,0" for n in range(3))]
    sessions_path = write_dump(tmp_path, "s.csv", "\r\n".join(lines))
    records = [
        '"session_id": "s0", "cost": -2',
        '"session_id": "s1"',
        '"session_id": "x"',
    ]
    costs_json = "".join(f"{{{record}}}\n" for record in records)
    assert (
        dumps.load_sessions(
            store,
            sessions_path,
            write_dump(tmp_path, "k.json", costs_json),
            lineSep="\r\n",
        )
        == 3
    )

    # These cost records are intentionally invalid.
    for invalid_record in (
        '{"session_id": "x"}',
        '{"cost": 1}',
        '{"session_id": "y", "cost": "high"}',
        "{",
    ):
        with pytest.raises(ConstraintError):
            dumps.load_sessions(
                store,
                sessions_path,
                write_dump(tmp_path, "k.json", costs_json + invalid_record),
                lineSep="\r\n",
            )
    loaded_df = store.read(dumps.COSTED_SESSIONS).select(
        "session_id", "channel_name", "cost"
    )
    assert_rows_equal(
        loaded_df, [("s0", "null", -2.0), ("s1", "null", 0.0), ("s2", "null", 0.0)]
    )
