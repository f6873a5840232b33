import random

import pytest

from pathcredit.llm.license_scan import find_licenses
from pathcredit.llm.license_texts import NOTICES, Template
from pathcredit.llm.suffix_automaton import SuffixAutomaton
from tests.llm.texts import documents, generate_text

NOTICE_TEXT_BY_LABEL = {notice.label: notice.text for notice in NOTICES}


def run_license_scan(spark, texts, **options):
    result_df = find_licenses(documents(spark, list(enumerate(texts))), **options)
    return result_df.orderBy("doc_id").collect()


def test_matching_statistics_equal_brute_force():
    rng = random.Random(0)
    for _ in range(60):
        text, *patterns = (
            bytes(rng.choices(b"abc", k=rng.randint(1, 25))) for _ in range(4)
        )
        automaton = SuffixAutomaton(patterns)
        for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
            expected = {}
            for pattern_id, pattern in enumerate(patterns):
                if match := next(
                    text[i:end] for i in range(end + 1) if text[i:end] in pattern
                ):
                    end_offsets = [
                        n
                        for n in range(len(pattern) + 1)
                        if pattern[:n].endswith(match)
                    ]
                    expected[pattern_id] = (len(match), end_offsets)
            assert automaton.occurrences(state, length, 1) == expected


def test_distinguishes_similar_license_notices(spark):
    results = run_license_scan(
        spark,
        [
            f"{generate_text(1, 30)} {text} {generate_text(2, 30)}"
            for text in NOTICE_TEXT_BY_LABEL.values()
        ],
    )
    assert [{span.label for span in row.spans} for row in results] == [
        {label} for label in NOTICE_TEXT_BY_LABEL
    ]
    assert all(
        (row.spans[0].start, row.spans[0].coverage) == (30, 1) for row in results
    )


def test_matches_are_chained_across_edits_but_not_across_long_gaps(spark):
    words = NOTICE_TEXT_BY_LABEL["mit"].split()
    edited = (
        " ".join(words)
        .replace("any person", "any Example Ltd client")
        .replace("merge, ", "")
    )
    with_gap = " ".join([*words[:45], generate_text(3, 50), *words[45:]])
    reordered = " ".join([*words[45:], *words[:45]])
    matched_row, *unmatched_rows = run_license_scan(
        spark, [f"{edited} {generate_text(4, 200_000)} {edited}", with_gap, reordered]
    )
    assert [span.label for span in matched_row.spans] == ["mit", "mit"]
    assert matched_row.spans[0].coverage == pytest.approx(0.98, abs=0.01)
    assert (matched_row.spans[0].start, matched_row.spans[1].end) == (
        0,
        matched_row.n_words,
    )
    assert [row.spans for row in unmatched_rows] == [[], []]


def test_phrases_match_only_exact_words_at_every_occurrence(spark):
    texts = ["é cc-BY_nc; cc by ncé cc\nby nc", "under the MIT", "license", None, ""]
    results = run_license_scan(spark, texts)
    assert [row.n_words for row in results] == [10, 3, 1, 0, 0]
    assert [[span.start for span in row.spans] for row in results] == [
        [1, 7],
        [],
        [],
        [],
        [],
    ]
    (row,) = run_license_scan(
        spark, ["la la la"], templates=[Template("song", "la la", True)]
    )
    assert [span.start for span in row.spans] == [0, 1]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assert find_licenses(documents(spark, [(None, "cc by nc")] * 2)).count() == 2
    assert find_licenses(documents(spark, [])).count() == 0
