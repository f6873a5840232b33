"""Detect license notices in documents with a word-level suffix automaton over all templates.

Each document is streamed through the automaton, which reports the longest match ending at each
word. Long matches that advance in both the document and a template are chained, so a notice is
detected even if names were filled in or words were changed. The scan requires no shuffle.
"""

from __future__ import annotations

import itertools
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pathcredit.llm import arrays, corpus
from pathcredit.llm.license_texts import TEMPLATES, Template
from pathcredit.llm.suffix_automaton import SuffixAutomaton

_WORDS = arrays.build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_SPAN = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "coverage": pa.float64(),
    }
)


class _MatchChain(NamedTuple):
    """One or more chained matches between a document and a template.

    Document words ``start`` to ``end`` match ``covered`` template words before ``template_end``.
    """

    start: int
    end: int
    template: int
    template_end: int
    covered: int


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return ``n_words`` and the license ``spans`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
    span has ``start`` and ``end`` word offsets, the ``template`` index, its ``label`` and its
    ``coverage``. Every exact occurrence of a phrase is a span. Other templates must reach
    ``min_coverage`` using matches of at least ``min_match`` words, at most ``max_gap`` words apart.
    When such spans overlap, the one with the most matched words is kept, with ties broken by
    higher coverage and then by lower template index.

    Null or empty texts have no words, and long texts are scanned in full. Duplicate rows and null
    ids are kept, other columns are ignored, and empty input produces an empty result.
    """
    scanner = _Scanner(templates, min_match, max_gap, min_coverage)

    def scan_batches(batches: arrays.Batches) -> arrays.Batches:
        for chunk in arrays.split_batches_by_bytes(batches, "text", 1 << 20):
            words = arrays.Words(arrays.to_utf8_bytes(chunk["text"]), _WORDS)
            spans = pa.array(map(scanner.spans, scanner.tokens(words)), pa.list_(_SPAN))
            with_counts = chunk.select(corpus.ROW).append_column(
                "n_words", np.diff(words.bounds)
            )
            yield with_counts.append_column("spans", spans)

    spans_ddl = "spans array<struct<start long, end long, template int, label string, coverage double>>"
    return corpus.select_texts(docs).mapInArrow(
        scan_batches, f"{corpus.ROW_SCHEMA}, n_words long, {spans_ddl}"
    )


class _Scanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self._templates = templates
        self._max_gap = max_gap
        self._min_match = min_match
        self._min_coverage = min_coverage
        words = arrays.Words([template.text.encode() for template in templates], _WORDS)
        self._sizes = np.diff(words.bounds).tolist()
        self._least = min([min_match, *self._sizes])
        if self._least < 1:
            raise ValueError("templates and matches need at least one word")
        self._vocabulary = pc.unique(words.strings())
        self._automaton = SuffixAutomaton(
            [tokens.tolist() for tokens in self.tokens(words)]
        )

    def tokens(self, words: arrays.Words) -> list[np.ndarray]:
        """Encode each text as token ids, using -1 for words outside the template vocabulary."""
        token_ids = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        return [token_ids[start:end] for start, end in itertools.pairwise(words.bounds)]

    def spans(self, tokens: np.ndarray) -> list[tuple]:
        phrases, matches_by_template = [], defaultdict(list)
        for match in self._matches(tokens):
            if self._templates[match.template].is_phrase:
                phrases += [match] * (self._coverage(match) == 1)
            elif match.covered >= min(self._min_match, self._sizes[match.template]):
                matches_by_template[match.template].append(match)
        chains = (
            c for matches in matches_by_template.values() for c in self._chains(matches)
        )
        notices = self._best_of(
            c for c in chains if self._coverage(c) >= self._min_coverage
        )
        return [
            (
                c.start,
                c.end,
                c.template,
                self._templates[c.template].label,
                self._coverage(c),
            )
            for c in sorted(phrases + notices)
        ]

    def _matches(self, tokens: np.ndarray) -> Iterator[_MatchChain]:
        """Yield the exact matches between ``tokens`` and the templates.

        An unknown word resets the automaton, so only long enough runs of known words are scanned.
        """
        starts, ends = arrays.true_runs(tokens >= 0)
        long_enough = ends - starts >= self._least
        for run_start, run_end in zip(
            starts[long_enough].tolist(), ends[long_enough].tolist()
        ):
            statistics = self._automaton.matching_statistics(
                tokens[run_start:run_end].tolist()
            )
            for end, (state, max_length) in enumerate(statistics, run_start + 1):
                if max_length >= self._least:
                    occurrences = self._automaton.occurrences(
                        state, max_length, self._least
                    )
                    for template, (length, template_ends) in occurrences.items():
                        for template_end in template_ends:
                            yield _MatchChain(
                                end - length, end, template, template_end, length
                            )

    def _chains(self, matches: Iterable[_MatchChain]) -> Iterable[_MatchChain]:
        """Append each match to the best chain ending within ``max_gap`` of it in both texts."""
        active: deque[_MatchChain] = deque()
        best_by_start: dict[int, _MatchChain] = {}
        maximal = {
            (match.start, match.end - match.template_end): match for match in matches
        }
        for match in sorted(maximal.values()):
            while active and active[0].end + self._max_gap < match.start:
                active.popleft()
            best = match
            for chain in active:
                deltas = (
                    match.end - chain.end,
                    match.template_end - chain.template_end,
                )
                covered = chain.covered + min(match.covered, *deltas)
                can_extend = (
                    min(deltas) > 0 and max(deltas) - match.covered <= self._max_gap
                )
                if can_extend and covered > best.covered:
                    best = match._replace(start=chain.start, covered=covered)
            active.append(best)
            if best.covered >= best_by_start.get(best.start, best).covered:
                best_by_start[best.start] = best
        return best_by_start.values()

    def _best_of(self, chains: Iterable[_MatchChain]) -> list[_MatchChain]:
        selected: list[_MatchChain] = []
        for chain in sorted(chains):
            overlapping = (
                [selected.pop()] if selected and selected[-1].end > chain.start else []
            )
            candidates = [*overlapping, chain]
            selected.append(
                max(
                    candidates,
                    key=lambda c: (c.covered, self._coverage(c), -c.template),
                )
            )
        return selected

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self._sizes[chain.template]
