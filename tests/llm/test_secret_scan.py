import random
import re
from collections import Counter

import pyarrow as pa

from pathcredit.llm import trigrams
from pathcredit.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from tests.llm.texts import documents, generate_text

# All credentials in this module are fake.
HEX = "0123456789abcdef" * 2
ROWS = [
    (1, f'🙂 API_KEY" : "{HEX}" passwd=short Secret=longenough'),
    (2, "AKIA" + "X" * 12 + " AKIA" + "X" * 11 + f" {HEX[1:]}"),
    (3, "token=token = abcdefghij paſſword=abcdefghij"),
    (4, f"{generate_text(1, 300_000)} ghp_{'z' * 36} ftp://me:madeup@host"),
    (5, "-----BEGIN RSA PRIVATE KEY-----"),
    (5, "-----BEGIN RSA PRIVATE KEY-----"),
    (None, HEX),
    (6, None),
    (7, ""),
    *((i, "x" if i % 97 else "password:12345678") for i in range(100, 1000)),
]


def brute_force_scan(text):
    return sorted(
        (
            (rule.kind, *match.span())
            for rule in BASE_RULES + FORMAT_RULES
            for match in re.finditer(rule.pattern, text or "", re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        ),
        key=lambda span: span[1],
    )


def find_trigram_candidates(pattern, texts):
    segment = trigrams._build_segment(
        pa.record_batch({"text": texts})
    ).to_struct_array()[0]
    return set(
        trigrams.candidates(segment, trigrams.build_trigram_query(pattern)).tolist()
    )


def test_indexed_search_matches_full_scan(spark):
    actual = [
        (r.doc_id, tuple(r.spans))
        for r in find_secrets(documents(spark, ROWS)).collect()
    ]
    assert Counter(actual) == Counter(
        (i, tuple(brute_force_scan(text))) for i, text in ROWS
    )
    spans_by_doc = dict(actual)
    assert spans_by_doc[1] == (("assign", 2, 46), ("hex", 14, 46), ("assign", 61, 78))
    assert spans_by_doc[2] == (("access", 0, 16),)
    assert spans_by_doc[3] == ()
    assert [span.kind for span in spans_by_doc[4]] == ["github", "url_password"]


def test_query_prunes_candidates_only_when_trigrams_are_required():
    texts = ["no such thing", "my ApiKey", "a secret", "AKIA", "api key"]
    assignment_pattern, access_key_pattern, hex_pattern = (
        rule.pattern for rule in BASE_RULES
    )
    assert find_trigram_candidates(assignment_pattern, texts) == {1, 2}
    assert find_trigram_candidates(access_key_pattern, texts) == {3}
    assert trigrams.build_trigram_query(hex_pattern) == trigrams.FULL_SCAN
    assert find_trigram_candidates(hex_pattern, texts) == {0, 1, 2, 3, 4}
    assert not any(
        find_trigram_candidates(rule.pattern, texts) for rule in FORMAT_RULES
    )


def test_trigram_queries_have_no_false_negatives():
    rng = random.Random(0)
    atoms = "a b A é ab ba [ab] [^a] [a-c] . \\w (?:ab|b) (a|) (?:aab|bé+a) (?i:Ab)"
    atoms += " (?=a)\\w (?<!a)b"
    texts = ["".join(rng.choices("abAé", k=rng.randrange(12))) for _ in range(250)]
    for _ in range(500):
        parts = rng.choices(atoms.split(), k=rng.randint(1, 5))
        quantifiers = rng.choices(
            ["", "", "", "?", "*", "+", "{2}", "{0,2}", "+?", "{4,}"], k=5
        )
        pattern = "".join(
            part + quantifier for part, quantifier in zip(parts, quantifiers)
        )
        matching_ids = {
            i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
        }
        assert matching_ids <= find_trigram_candidates(pattern, texts), pattern


def test_persisted_index_supports_new_rules(spark, tmp_path):
    trigrams.index_documents(documents(spark, ROWS[:3])).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    matches_df = trigrams.search(
        index_df, [trigrams.RegexRule("word", "longe?nough")]
    ).filter("size(spans) > 0")
    assert [row.doc_id for row in matches_df.collect()] == [1]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).count() == 0
