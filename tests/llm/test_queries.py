"""Compare the built-in corpus queries with simple reference implementations."""

import hashlib
import html
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pathcredit.llm import queries, sql, tables
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.test_substring_dedup import brute_force_dedup as without_repeats
from tests.llm.texts import generate_edge_case_texts


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, medium_data, tmp_path_factory):
    if request.param == "sample":
        return medium_data
    path = tmp_path_factory.mktemp("corpus")
    texts = generate_edge_case_texts(seed=1)
    ids = range(-5, len(texts) - 5)
    items = ["under the MIT license", "cc by nc under the mit license", "漢", "", None]
    for name, columns in {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {"page_id": ids, "url": texts[::-1], "html": texts},
        "benchmark": {"item_id": range(len(items)), "text": items},
    }.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = tables.documents(spark, folder).collect()
    return {row.doc_id: row.text or "" for row in rows}


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_decontamination",
        "exact_duplicates",
        "jaccard_components",
        "warc_captures",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    result_df = getattr(queries, name)(spark, folder)
    assert_matches_sql(result_df, getattr(sql, name.upper()), folder)


def test_every_token_is_packed_once(spark, folder, texts, tokenizer_dir):
    encode = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER}").encode
    token_ids = {
        i: [*encode(text, add_special_tokens=False).ids, 1] for i, text in texts.items()
    }
    chunks = queries.sequence_packing(spark, folder).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(chunks):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        doc_offsets[doc_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 2048


def test_packing_has_low_padding_overhead(spark, medium_data):
    packed_df = queries.sequence_packing(spark, medium_data)
    num_tokens, num_sequences = packed_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens > 0.995 * 2048 * num_sequences


def test_extracts_full_article_without_boilerplate(spark, medium_data):
    expected = []
    for page_id, url, page_html in tables.pages(spark, medium_data).collect():
        article = (page_html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_main_text(spark, medium_data), expected)


def test_secret_counts_and_digests_match_reference(spark, folder, texts):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    expected = []
    for doc_id, text in texts.items():
        spans_per_rule = [
            [
                (kind, *m.span())
                for m in re.finditer(pattern, text)
                if len(m[1]) >= min_length
            ]
            for kind, (pattern, min_length) in rules.items()
        ]
        spans = sorted(sum(spans_per_rule, []), key=lambda span: span[1])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *map(len, spans_per_rule),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert_rows_equal(queries.secret_spans(spark, folder).drop("spans"), expected)


def test_license_labels_match_reference(spark, folder, texts):
    phrases = {
        "mit": b"under the mit license",
        "apache-2": b"apache license version 2",
        "cc-by-nc": b"cc by nc",
    }
    expected = []
    for doc_id, text in texts.items():
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        matches = {
            offset: label
            for label, phrase in phrases.items()
            for offset in range(len(words))
            if b" ".join(words[offset : offset + len(phrase.split())]) == phrase
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        expected.append(
            (doc_id, len(words), *match_stats, ",".join(sorted(set(matches.values()))))
        )
    labels_df = queries.license_labels(spark, folder)
    assert_rows_equal(labels_df.drop("labels", "score"), expected)
    for row in labels_df.filter("n_base > 0").collect():
        assert row.score == 1 and set(row.base_labels.split(",")) <= set(
            row.labels.split(",")
        )


def test_repeated_passages_match_brute_force(spark, folder, texts):
    expected = (
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, num_bytes, spans, deduped in without_repeats(texts.items(), 200)
    )
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)
