import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from pathcredit.llm import queries
from pathcredit.llm.captures import archive_pages, assemble_captures
from pathcredit.llm.warc_files import read_records
from pathcredit.session import settings
from tests.helpers import create_df
from tests.llm.texts import collect_row_counts, with_conflicting_columns

DATE = "2024-01-01T00:00:00Z"
# Synthetic payload that mimics the boundary between two WARC records.
EDGE_CASE_PAYLOAD = "é\0\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 3 + "\r"


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def test_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, every_repeat_is_hot
):
    cases = [
        (5, "http://a/\r\nWARC-Type: x", EDGE_CASE_PAYLOAD, 2),
        (2, None, EDGE_CASE_PAYLOAD, None),
        (2, None, EDGE_CASE_PAYLOAD, 2),
        (None, "u", EDGE_CASE_PAYLOAD, 2),
        (6, "u", "s" * 99, None),
        (7, "u", "s" * 99, None),
        (8, "u", "é" * 50, None),
        (9, "u", "é" * 50, 8),
        (10, "", None, None),
        (11, "u", "", None),
        (-1, "u", "long " * 3_400_000, None),
    ]
    pages(spark, [case[:3] for case in cases]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = Counter()
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        ] += 1
    assert (
        collect_row_counts(queries.warc_captures(spark, str(tmp_path)), "*") == expected
    )


def test_each_record_is_a_gzip_member(spark, tmp_path):
    pages_df = pages(spark, [(1, "http://a/", EDGE_CASE_PAYLOAD)]).selectExpr(
        "*", "'GET / HTTP/1.1' AS sent"
    )
    archive_pages(pages_df, str(tmp_path / "out"), DATE, request_column="sent")
    (warc_path,) = (tmp_path / "out").glob("*.warc.gz")
    data, members = warc_path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert [m.split(b"\r\n")[2] for m in members] == [
        b"WARC-Type: request",
        b"WARC-Type: response",
        b"WARC-Type: metadata",
    ]
    (capture,) = assemble_captures(read_records(spark, str(tmp_path / "out"))).collect()
    assert capture.response.payload == EDGE_CASE_PAYLOAD.encode()
    assert capture.requests[0].http_head == "GET / HTTP/1.1"


def record(record_type, record_id, *concurrent_to):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    concurrent_headers = "".join(
        f"warc-concurrent-to: {other_id}\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID:\r\n {record_id}\r\n{concurrent_headers}"
    return f"{header}Content-Length: 2\r\n\r\n".encode() + b"\xff\n\r\n\r\n"


def test_records_are_joined_across_files_in_either_direction(spark, tmp_path):
    plain_records = [
        record("warcinfo", "i"),
        record("request", "q1", "r1"),
        record("request", "q2"),
        record("metadata", "m2", "q2"),
        record("metadata", "m1", "r2"),
        record("request", "lost"),
    ]
    gzip_records = [
        record("response", "r1", "q1"),
        record("revisit", "r2", "q2"),
        record("response", "r3"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(gzip_records + gzip_records + plain_records[:2]))
    )
    captures_df = assemble_captures(
        with_conflicting_columns(read_records(spark, str(tmp_path)))
    )
    ids_df = captures_df.selectExpr(
        "response.record_id", "requests.record_id", "metadata.record_id"
    )
    assert {row[0]: row[1:] for row in ids_df.collect()} == {
        "r1": (["q1"], []),
        "r2": (["q2"], ["m1", "m2"]),
        "r3": ([], []),
        None: (["lost"], []),
    }


def create_headers_df(spark, rows):
    schema = "record_type string, record_id string, concurrent_to array<string>"
    return with_conflicting_columns(create_df(spark, schema, rows))


def test_links_records_to_responses_transitively(spark, every_repeat_is_hot):
    chain = [("metadata", f"c{i}", [f"c{i + 1}"]) for i in range(5)]
    rows = [
        ("response", "r1", None),
        ("request", "q1", ["m1", "r1"]),
        ("metadata", "m1", ["q1"]),
        ("response", "r2", ["r1"]),
        ("metadata", "m2", ["absent", None, "r2", "r3"]),
        ("resource", "r3", ["c5"]),
        ("request", "c5", []),
        *chain,
        ("request", "q4", ["absent"]),
        ("metadata", "m4", ["q4"]),
        ("request", "q5", ["absent", "q5"]),
        ("metadata", None, ["r1"]),
        (None, "x", ["r1"]),
    ]
    captures_df = assemble_captures(create_headers_df(spark, rows)).selectExpr(
        "capture_id", "response.record_id", "requests.record_id", "metadata.record_id"
    )
    assert sorted(map(tuple, captures_df.collect())) == [
        ("m4", None, ["q4"], ["m4"]),
        ("q5", None, ["q5"], []),
        ("r1", "r1", ["q1"], ["m1"]),
        ("r2", "r2", [], ["m2"]),
        ("r3", "r3", ["c5"], ["c0", "c1", "c2", "c3", "c4"]),
    ]


def test_splits_oversized_capture_into_parts(spark, every_repeat_is_hot):
    metadata_ids = [f"m{i:03}" for i in range(300)]
    rows = [
        ("response", "hot", []),
        ("response", "calm", []),
        ("request", "q", ["calm"]),
    ]
    rows += [("metadata", record_id, ["hot"]) for record_id in metadata_ids]
    captures_df = assemble_captures(
        create_headers_df(spark, rows), part_records=50
    ).sort("capture_id", "part")
    small_capture, *parts = captures_df.collect()
    assert (
        small_capture.part,
        small_capture.response.record_id,
        len(small_capture.requests),
    ) == (0, "calm", 1)
    assert [(row.part, bool(row.response)) for row in parts] == [
        (i, i == 0) for i in range(6)
    ]
    assert (
        sorted(entry.record_id for row in parts for entry in row.metadata)
        == metadata_ids
    )
    assert max(len(row.metadata) for row in parts) < 100


@pytest.mark.parametrize("split_bytes", [7, 64])
def test_reads_uncompressed_file_across_arbitrary_split_boundaries(
    spark, tmp_path, split_bytes
):
    payloads = [EDGE_CASE_PAYLOAD.encode(), b"", b"WARWARC/WARC/", bytes(range(256))]
    header_template = "WARC/1.1\r\nWARC-Record-ID: {}\r\nContent-Length: {}\r\n\r\n"
    raw_records = (
        header_template.format(i, len(p)).encode() + p + b"\r\n\r\n"
        for i, p in enumerate(payloads)
    )
    (tmp_path / "a.warc").write_bytes(b"".join(raw_records))
    size_limit_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.sources.binaryFile.maxLength",
    )
    with settings(spark, dict.fromkeys(size_limit_keys, str(split_bytes))):
        rows = read_records(spark, str(tmp_path)).collect()
    assert [(int(row.record_id), row.payload) for row in rows] == list(
        enumerate(payloads)
    )


@pytest.mark.parametrize(
    "name, pack", [("cut.warc.gz", gzip.compress), ("cut.warc", bytes)]
)
def test_truncated_file_error_includes_file_name(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(pack(record("response", "r")[:-5]))
    with pytest.raises(Exception, match=f"{name} ends inside a record"):
        read_records(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.warc_captures(spark, str(tmp_path)).count() == 0
