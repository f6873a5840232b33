"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit

from tests.helpers import create_df

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "row",
    "key",
    "node",
    "count",
    "size",
    "kept",
    "score",
    "spans",
    "host",
)

# Characters and phrases that exercise edge cases in the jobs. The credentials are fake.
_EDGE_CASE_FRAGMENTS = (
    *" \t\n\r\x0b\x0c\x00\x1c\x7f\x85\xa0\u2028\ufeff\u0301\u212a.,:='\"_-/+aZ7ſİßΣ漢🙂",
    "PassWord",
    "api_key = ",
    "toKen:'",
    "ſecret=",
    "AKIA",
    "AKIA0123456789AB",
    "0123456789abcdef",
    "0123456789abcdef" * 2,
    "Under the MIT license",
    " cc by nc ",
    "CC-BY-",
    "NC",
    "<|endoftext|>",
    " Apache License, Version 2",
    " under the ",
    " mit license ",
    "WARC/1.1\r\n\r\n",
)


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def generate_edge_case_texts(seed):
    """Generate random and periodic texts, plus duplicates, near-duplicates and substrings."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 5, 30, 300], k=200)
    texts = ["".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=length)) for length in lengths]
    texts += [unit * n for unit in ("\0", "é", "ab ") for n in (66, 100, 101, 200, 700)]
    texts += ["x" * 200, "y" * 201]
    for text in rng.choices(texts, k=80):
        offset = rng.randrange(len(text))
        mutated = text[:offset] + rng.choice(_EDGE_CASE_FRAGMENTS) + text[offset:]
        texts += [
            rng.choice([text, text.upper(), mutated, text[offset : offset + 190]])
        ]
    return [*texts, None, "", " ", None]


def documents(spark, rows):
    """Create a multi-partition DataFrame of ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df):
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))
    )


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))
