"""Convert pages to WARC records, and group WARC records into one nested row per capture.

A crawler logs one fetch as several records, possibly in different files: the request, the response
and metadata. ``WARC-Concurrent-To`` fields link them, in either direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pathcredit.llm import components, corpus
from pathcredit.llm.warc_files import RECORD, write_records
from pathcredit.operators.skew import fits_broadcast

# WARC profile URI for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RESPONSE_TYPES = ("response", "revisit", "resource")


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    date: str,
    request_column: str | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a capture dated ``date``.

    A capture consists of a response with the UTF-8 HTML, a metadata record with the page id, and a
    request if ``request_column`` holds its HTTP head. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the one with the smallest id is stored, and the others
    are written as revisit records that reference it.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and null ids sort last.
    Duplicate rows are separate captures, one of which holds the response. Other columns are
    ignored, and empty input produces a directory with no archives.
    """
    payload = corpus.text_or_empty("html").cast("binary")
    request = col(request_column) if request_column else lit(None)
    capture_key = concat_ws(" ", lit(output_dir), monotonically_increasing_id())
    with corpus.working_tables(pages.sparkSession) as save:
        keyed_pages = save(
            pages.select(
                "page_id",
                coalesce("url", lit("about:blank")).alias("url"),
                request.cast("string").alias("request"),
                payload.alias("payload"),
                sha2(payload, 256).alias("digest"),
                length(payload).alias("length"),
                md5(capture_key).alias("capture"),
            )
        )
        first_page = F.min(struct(isnull("page_id"), "page_id", "capture"))
        originals = save(
            keyed_pages.where(col("length") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(first_page.capture.alias("original"), count("*").alias("copies"))
            .where("copies > 1")
        )
        if fits_broadcast(originals):
            captures = keyed_pages.join(broadcast(originals), "digest", "left")
        else:
            captures = corpus.join_lookup(keyed_pages, originals, "digest", "left")
        records = captures.select(inline(_build_capture_records(date)))
        write_records(
            records.where("record_type != 'request' OR http_head IS NOT NULL"),
            output_dir,
        )


def assemble_captures(records: DataFrame, part_records: int = 1024) -> DataFrame:
    """Group WARC records into one row per capture.

    Returns ``capture_id``, ``part``, ``response``, ``requests`` and ``metadata``. ``response`` is
    a response, revisit or resource record; ``requests`` and ``metadata`` are arrays sorted by
    record id. Each record is a struct of all input columns, so drop or hash the payloads first to
    avoid shuffling them. ``records`` is scanned twice.

    A request or metadata record is assigned to a response it is directly linked to, in either
    direction, or else to one reachable through other records. The smallest id breaks ties. Records
    linked only to each other form a capture with a null ``response``. ``part`` is 0, except that a
    capture with more than ``part_records`` request and metadata records overflows into parts 1, 2
    and so on, each with about that many records and no response.

    Duplicate records count once. Records of other types, records without an id and references to
    missing records are ignored. Empty input returns an empty result.
    """
    if part_records < 1:
        raise ValueError("a part needs room for a record")
    is_response = col("record_type").isin(*_RESPONSE_TYPES)
    is_capture_record = is_response | col("record_type").isin("request", "metadata")
    records = records.where(is_capture_record & isnotnull("record_id"))
    with corpus.working_tables(records.sparkSession) as save:
        headers = save(
            records.select("record_id", is_response.alias("is_answer"), "concurrent_to")
        )
        assignments = corpus.stored(_owners(headers, save))

    def collect_by_type(*types: str) -> Column:
        collected = collect_list(when(col("record_type").isin(*types), col("record")))
        return array_sort(
            collected, lambda a, b: when(a.record_id < b.record_id, -1).otherwise(1)
        )

    return (
        records.select("record_id", "record_type", struct("*").alias("record"))
        .dropDuplicates(["record_id"])
        .join(_split_large_captures(assignments, part_records), "record_id", "left")
        .groupBy(
            expr("nvl(capture_id, record_id) AS capture_id"),
            expr("nvl(part, 0) AS part"),
        )
        .agg(
            get(collect_by_type(*_RESPONSE_TYPES), 0).alias("response"),
            collect_by_type("request").alias("requests"),
            collect_by_type("metadata").alias("metadata"),
        )
    )


def extract_page_id(payload: Column) -> Column:
    """Extract the page id from the payload of a metadata record written by ``archive_pages``."""
    return regexp_extract(payload.cast("string"), r"^page-id: (-?\d+)", 1).try_cast(
        "long"
    )


def _owners(headers: DataFrame, save: corpus.Save) -> DataFrame:
    """Map ``record_id`` to ``capture_id`` for request and metadata records that have a link."""
    existing_records = headers.groupBy(col("record_id").alias("other")).agg(
        F.max("is_answer").alias("to_answer")
    )
    refs = headers.select(
        "record_id", "is_answer", explode("concurrent_to").alias("other")
    )
    src_cols = ("record_id", "is_answer")
    dst_cols = ("other", "to_answer")
    links = save(
        corpus.join_lookup(refs, existing_records, "other").select(*src_cols, *dst_cols)
    )
    links = links.union(links.select(*dst_cols, *src_cols)).where("NOT is_answer")
    resolved = (
        links.where("to_answer")
        .groupBy("record_id")
        .agg(F.min("other").alias("capture_id"))
    )
    indirect_links = links.where("NOT to_answer").select("record_id", "other")
    if indirect_links.isEmpty():
        return resolved
    resolved = save(resolved)
    return resolved.union(_resolve_indirect_links(indirect_links, resolved, save))


def _resolve_indirect_links(
    links: DataFrame, resolved: DataFrame, save: corpus.Save
) -> DataFrame:
    """Assign a capture to records that have no direct link to a response.

    Each connected component of such records takes the smallest adjacent capture id, or its own
    root id if there is none.
    """
    unresolved = corpus.join_lookup(links, resolved, "record_id", "left").where(
        "capture_id IS NULL"
    )
    unresolved = save(unresolved.select("record_id", "other"))
    unresolved = save(
        corpus.join_lookup(
            unresolved, resolved.toDF("other", "capture_id"), "other", "left"
        )
    )
    roots = components.find_component_roots(
        unresolved.where("capture_id IS NULL").select("record_id", "other"), save
    )
    members = save(
        unresolved.groupBy(col("record_id").alias("node"))
        .agg(F.min("capture_id").alias("touched"))
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    root_captures = members.groupBy("root").agg(
        expr("nvl(min(touched), root) AS capture_id")
    )
    return corpus.join_lookup(members, root_captures, "root").select(
        "node", "capture_id"
    )


def _split_large_captures(assignments: DataFrame, part_records: int) -> DataFrame:
    """Add a ``part`` column that buckets the records of oversized captures by record id hash."""
    oversized = corpus.stored(
        assignments.groupBy("capture_id").count().where(f"count > {part_records}")
    )
    if oversized.isEmpty():
        return assignments.withColumn("part", lit(0).cast("long"))
    part = pmod(xxhash64("record_id"), ceil(col("count") / part_records))
    return corpus.join_lookup(assignments, oversized, "capture_id", "left").withColumn(
        "part", part
    )


def _record_id(capture_col: str, record_index: int) -> Column:
    """Build a UUID URN from a capture's hash, with ``record_index`` as the last digit."""
    segments = [
        substring(capture_col, pos, n)
        for pos, n in ((1, 8), (9, 4), (13, 3), (16, 3), (19, 11))
    ]
    prefixes = map(lit, ("<urn:uuid:", "-", "-8", "-8", "-"))
    return concat(
        *(part for pair in zip(prefixes, segments) for part in pair),
        lit(f"{record_index}>"),
    )


def _build_capture_records(date: str) -> Column:
    is_revisit = coalesce(col("original") != col("capture"), lit(False))

    def build_record(record_index: int, **values: Column | str) -> Column:
        values.update(
            record_id=_record_id("capture", record_index),
            target_uri=col("url"),
            date=date,
        )
        fields = from_arrow_schema(RECORD)
        return struct(
            *(lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in fields)
        )

    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    response = build_record(
        0,
        record_type=when(is_revisit, "revisit").otherwise("response"),
        refers_to=when(is_revisit, _record_id("original", 0)),
        profile=when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        payload_digest=concat(lit("sha256:"), "digest"),
        content_type="application/http; msgtype=response",
        http_head=concat(lit(header_prefix), "length"),
        payload=when(~is_revisit, col("payload")),
    )
    request = build_record(
        1,
        record_type="request",
        concurrent_to=array(_record_id("capture", 0)),
        content_type="application/http; msgtype=request",
        http_head=col("request"),
    )
    metadata = build_record(
        2,
        record_type="metadata",
        concurrent_to=array(_record_id("capture", 0)),
        content_type="application/warc-fields",
        payload=concat(lit("page-id: "), "page_id", lit("\r\n")),
    )
    return array(request, response, metadata)
