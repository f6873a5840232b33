"""Predefined corpus queries. Each applies one operator to a full table in ``data_dir``."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from pathcredit.llm import corpus, tables
from pathcredit.llm.captures import archive_pages, assemble_captures, extract_page_id
from pathcredit.llm.decontamination import contamination, find_leaks
from pathcredit.llm.exact_dedup import find_exact_duplicates
from pathcredit.llm.jaccard_join import jaccard_join
from pathcredit.llm.language import fit_language_model
from pathcredit.llm.license_scan import find_licenses
from pathcredit.llm.license_texts import BASE_PHRASES
from pathcredit.llm.packing import SequenceLimits, pack_examples
from pathcredit.llm.secret_scan import BASE_RULES, find_secrets
from pathcredit.llm.site_templates import extract_main_text
from pathcredit.llm.substring_dedup import remove_duplicate_substrings
from pathcredit.llm.tokens import token_pieces
from pathcredit.llm.warc_files import read_records
from pathcredit.sources.files import Folder
from pathcredit.workspace import get_checkpoint_dir

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items with at least 80% five-word shingle containment in each document."""
    docs = tables.documents(spark, data_dir)
    return contamination(docs, find_leaks(docs, tables.benchmark(spark, data_dir)))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in 2,048-token training sequences."""
    return packing_plan(tables.documents(spark, data_dir))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack documents, listing each chunk with a checksum of its token ids."""
    limits = SequenceLimits()
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    chunks = token_pieces(docs, tokenizer_path, limits.tokens, END_OF_DOCUMENT).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_examples(chunks, ["doc_id", "start", "ids_crc32"], limits)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    duplicates = find_exact_duplicates(
        tables.documents(spark, data_dir), keep_largest=True
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.9 on three-word shingles."""
    docs = tables.documents(spark, data_dir)
    components = jaccard_join(docs, width=3, threshold=0.9, count_links=False)
    return components.select("doc_id", "n_shingles", "component_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    articles = extract_main_text(tables.pages(spark, data_dir))
    return articles.withColumn("n_chars", length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's suspected credential spans, with a match count per base rule."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_secrets(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and its highest template coverage."""
    base_spans = F.filter("spans", lambda span: span.template < len(BASE_PHRASES))

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans.label)), ",")

    return find_licenses(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans.start).alias("first_word"),
        array_max(base_spans.start).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings repeated anywhere in the corpus."""
    return remove_duplicate_substrings(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and list the captures."""
    return archive_listing(tables.pages(spark, data_dir))


def archive_listing(pages: DataFrame, request_column: str | None = None) -> DataFrame:
    """Return each page's record type, payload size and digest after a temporary WARC round trip."""
    spark = pages.sparkSession
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = col("payload")
    is_metadata = col("record_type") == "metadata"
    with Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder() as temp_dir:
        archive_pages(pages, f"{temp_dir}/warc", now, request_column)
        records = corpus.stored(
            read_records(spark, f"{temp_dir}/warc").select(
                *("record_id", "record_type", "concurrent_to", "refers_to"),
                when(is_metadata, extract_page_id(payload)).alias("page_id"),
                when(~is_metadata, length(payload).cast("long")).alias("payload_bytes"),
                when(~is_metadata, sha2(payload, 256)).alias("payload_digest"),
            )
        )
    payload_cols = ("payload_bytes", "payload_digest")
    captures = corpus.stored(
        assemble_captures(records).select(
            get("metadata", 0).page_id.alias("page_id"),
            *(
                f"response.{name}"
                for name in (*payload_cols, "record_type", "refers_to", "record_id")
            ),
        )
    )
    responses = captures.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original", *payload_cols
    )
    revisits = captures.filter("record_type = 'revisit'").drop(*payload_cols)
    output_cols = ("page_id", *payload_cols, "record_type")
    return responses.selectExpr(*output_cols, "bigint(NULL) AS refers_to").union(
        corpus.join_lookup(revisits, originals, "refers_to", "left").select(
            *output_cols, "original"
        )
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = tables.documents(spark, data_dir)
    prediction = fit_language_model(docs.filter(~is_held_out)).identify()
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")
