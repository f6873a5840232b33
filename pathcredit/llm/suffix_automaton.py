"""A generalized suffix automaton that matches any substring of a set of token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        # End positions of each state's substrings, keyed by sequence index.
        self._ends: list[dict[int, list[int]]] = [{} for _ in self._moves]
        for sequence_id, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state > 0:
                    self._ends[state].setdefault(sequence_id, []).append(end)
                    state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[int, tuple[int, list[int]]]:
        """Return the length and end positions of the match's longest suffix in each sequence.

        Suffixes shorter than ``min_length`` are omitted.
        """
        matches: dict[int, tuple[int, list[int]]] = {}
        while length >= min_length:
            for sequence_id, ends in self._ends[state].items():
                matches.setdefault(sequence_id, (length, ends))
            state = self._link[state]
            length = self._longest[state]
        return matches

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state after ``token``, cloning it if it also represents longer substrings."""
        target = self._moves[state][token]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._add(dict(self._moves[target]), self._link[target], max_length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
