"""Read and write WARC files on any file system that Spark supports.

A record is a row of ``record_id``, ``record_type``, ``target_uri``, ``date``, ``refers_to``,
``profile``, ``payload_digest``, ``content_type``, ``concurrent_to``, ``http_head`` and ``payload``.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import from_arrow_schema

from pathcredit.llm import arrays
from pathcredit.sources.files import Folder

# Maps column names to WARC 1.1 header fields.
_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD = pa.schema(
    dict.fromkeys(_FIELDS, pa.string())
    | {
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_RECORD_PREFIX = b"WARC/"
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_GZIP_WBITS = 31


def write_records(records: DataFrame, output_dir: str) -> None:
    """Write one ``.warc.gz`` file per partition to ``output_dir``, which must not exist yet.

    Each record is a separate gzip member, as archive tools expect. The output goes through
    Spark's text writer, so a failed or retried task leaves no partial file. Control characters in
    header values are percent-encoded.
    """

    def encode(batches: arrays.Batches) -> arrays.Batches:
        lines = (
            (_to_gzip_line(_serialize(record)),) for record in arrays.records(batches)
        )
        return arrays.to_batches(lines, pa.schema({"value": pa.binary()}))

    lines = records.select(*RECORD.names).mapInArrow(encode, "value binary")
    lines.select(col("value").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    folder = Folder(records.sparkSession, output_dir)
    for name, size in folder.files().items():
        if name.endswith(".txt") and size:
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records of all ``.warc.gz`` and ``.warc`` files in ``input_dir``.

    Files are streamed, so only one record has to fit in memory. Spark reads uncompressed files in
    splits, which take one shuffle to reorder; compressed files need no shuffle. A truncated or
    non-WARC file fails the job with an error that names the file.
    """

    def read_chunks(glob_pattern: str) -> DataFrame:
        return spark.read.text(
            input_dir, lineSep=_RECORD_PREFIX.decode(), pathGlobFilter=glob_pattern
        ).select(
            col("_metadata.file_path").alias("path"),
            col("value").cast("binary").alias("content"),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "place"
            ),
        )

    uncompressed = (
        read_chunks("*.warc").repartition("path").sortWithinPartitions("path", "place")
    )
    chunks = uncompressed.drop("place").union(read_chunks("*.warc.gz").drop("place"))

    def decode(batches: arrays.Batches) -> arrays.Batches:
        for path, rows in itertools.groupby(
            arrays.records(batches), itemgetter("path")
        ):
            content = _restore_delimiters(map(itemgetter("content"), rows))
            yield from arrays.to_batches(_parse_records(path, content), RECORD)

    return chunks.mapInArrow(decode, from_arrow_schema(RECORD))


def _serialize(record: arrays.Record) -> bytes:
    http_head = (
        b""
        if record["http_head"] is None
        else record["http_head"].encode() + _BLANK_LINE
    )
    block = http_head + (record["payload"] or b"")
    fields = [
        *((name, record[column]) for column, name in _FIELDS.items() if record[column]),
        *(
            ("WARC-Concurrent-To", record_id)
            for record_id in record["concurrent_to"] or ()
            if record_id
        ),
        ("Content-Length", str(len(block))),
    ]
    lines = (
        f"{name}: {_CONTROL_CHARS.sub(lambda m: quote(m[0]), value)}"
        for name, value in fields
    )
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _to_gzip_line(record: bytes) -> bytes:
    """Gzip a record and strip the final zero byte, which the writer restores as the line separator.

    That is the most significant byte of the record's length. If it is nonzero, an empty gzip
    member is appended first.
    """
    member = zlib.compress(record, 1, _GZIP_WBITS)
    return (member + zlib.compress(b"", 1, _GZIP_WBITS) if member[-1] else member)[:-1]


def _restore_delimiters(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Restore the ``WARC/`` delimiters and append a blank line in case the last record lacks it."""
    yield next(chunks)
    yield from (_RECORD_PREFIX + chunk for chunk in chunks)
    yield _BLANK_LINE


def _parse_records(path: str, chunks: Iterable[bytes]) -> Iterator[tuple]:
    """Parse records by their ``Content-Length``, so payloads may safely contain delimiters."""
    buffer = bytearray()
    fields = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None:
                while buffer.startswith(b"\r\n"):
                    del buffer[:2]
                if (header_end := buffer.find(_BLANK_LINE)) < 0:
                    break
                fields, content_length = _parse_header(
                    path, buffer[:header_end].decode(errors="replace")
                )
                del buffer[: header_end + len(_BLANK_LINE)]
            if len(buffer) < content_length + len(_BLANK_LINE):
                break
            yield _build_record(fields, bytes(buffer[:content_length]))
            del buffer[:content_length]
            fields = None
    if fields is not None or buffer.strip():
        raise ValueError(f"{path} ends inside a record")


def _parse_header(path: str, text: str) -> tuple[dict[str, list[str]], int]:
    version, *lines = text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    fields: dict[str, list[str]] = {}
    for line in lines:
        name, _, value = line.partition(":")
        fields.setdefault(name.lower(), []).append(value.strip())
    content_length = fields.get("content-length", [""])[0]
    if not version.startswith("WARC/") or not content_length.isdecimal():
        raise ValueError(f"{path} has no WARC header where one is due")
    return fields, int(content_length)


def _build_record(fields: dict[str, list[str]], block: bytes) -> tuple:
    values = {
        column: fields.get(name.lower(), [None])[0] for column, name in _FIELDS.items()
    }
    http_head = None
    if (values["content_type"] or "").startswith("application/http"):
        raw_head, _, block = block.partition(_BLANK_LINE)
        http_head = raw_head.decode(errors="replace")
    return *values.values(), fields.get("warc-concurrent-to", []), http_head, block
