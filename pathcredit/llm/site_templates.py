"""Extract the main text of web pages by removing boilerplate shared across a site.

The first pass hashes every element subtree of every page and counts the hashes per host. A host's
frequent subtrees form its template. The second pass removes them from each page, along with
elements marked up as menus, ads or comments, and returns the remaining text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lower,
    regexp_extract,
    sort_array,
)

from pathcredit.llm import arrays, corpus
from pathcredit.llm.markup import Page
from pathcredit.operators.skew import MAX_BROADCAST_BYTES

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"


def site_templates(
    pages: DataFrame, min_pages: int = 3, min_fraction: float = 0.01
) -> DataFrame:
    """Return each ``host`` that has a template, with its subtree hashes as ``template``.

    A template subtree must appear on at least ``min_pages`` and ``min_fraction`` of the host's
    pages, which bounds the template at ``1 / min_fraction`` times the average page size. Pages are
    deduplicated by text so that a frequently copied article is not mistaken for a template.
    """
    schema = pa.schema(
        {"host": pa.string(), "page": pa.int64(), "subtrees": pa.list_(pa.int64())}
    )

    def hash_subtrees(batches: arrays.Batches) -> arrays.Batches:
        parsed = ((row["host"], Page(row["html"])) for row in arrays.records(batches))
        hashed = (
            (host, page.root.subtree, sorted(page.subtrees())) for host, page in parsed
        )
        return arrays.to_batches(hashed, schema)

    with corpus.working_tables(pages.sparkSession) as save:
        distinct_pages = save(
            pages.select(_host(), corpus.text_or_empty("html").alias("html"))
            .filter(col("host") != "")
            .mapInArrow(hash_subtrees, "host string, page long, subtrees array<long>")
            .distinct()
        )
        frequent_subtrees = save(
            distinct_pages.select("host", explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .agg(count("*").alias("pages"))
            .filter(col("pages") >= min_pages)
        )
        host_counts = save(
            distinct_pages.groupBy("host").count().filter(col("count") >= min_pages)
        )
        return corpus.stored(
            corpus.join_lookup(frequent_subtrees, host_counts, "host")
            .filter(col("pages") >= min_fraction * col("count"))
            .groupBy("host")
            .agg(sort_array(collect_list("subtree")).alias("template"))
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's ``html``.

    By default, ``templates`` are learned from ``pages``. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are separated by a blank line.

    Pages with no HTML or no article yield empty text. Pages without a parseable URL have no
    template and are cleaned using markup alone. If articles tie on length, the first is used.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns
    an empty result.
    """
    if templates is None:
        templates = site_templates(pages)
    df = pages.select(
        "page_id", "url", _host(), corpus.text_or_empty("html").alias("html")
    )
    size_bytes = templates.selectExpr(
        "sum(8 * size(template) + octet_length(host) + 32)"
    ).first()[0]
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        df = df.join(broadcast(templates), "host", "left")
    else:
        df = corpus.join_lookup(df, templates, "host", "left")

    def extract_text(batches: arrays.Batches) -> arrays.Batches:
        for chunk in arrays.split_batches_by_bytes(batches, "html", 1 << 20):
            inputs = zip(chunk["html"].to_pylist(), chunk["template"].to_pylist())
            texts = [
                Page(html).main_text(set(template or ())) for html, template in inputs
            ]
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    return df.mapInArrow(
        extract_text, df.selectExpr("page_id", "url", "html AS text").schema
    )


def _host() -> Column:
    return lower(regexp_extract(corpus.text_or_empty("url"), _HOST, 1)).alias("host")
