"""A generalised suffix automaton over words (Blumer et al., 1987), used to find the patterns' n-grams in a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Pattern(NamedTuple):
    """A word sequence to search for. Each match of ``window`` consecutive ``words`` is reported under ``name``."""

    name: Hashable
    words: Sequence[bytes]
    window: int


class SuffixAutomaton:
    """The minimal automaton accepting every word-level substring of the patterns. Its size is linear in their length.

    A state represents substrings with the same end positions: all suffixes of its longest substring that are longer
    than the longest substring of its suffix link's target.
    """

    def __init__(self, patterns: Sequence[Pattern]):
        self._edges: list[dict[bytes, int]] = [{}]
        self._links, self._longest = [-1], [0]
        for pattern in patterns:
            state = 0
            for word in pattern.words:
                state = self._extend(state, word)
        self._windows = self._windows_by_state(patterns)

    def longest_matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the exclusive end, length and state of the longest match at each position where a match ends."""
        edges = self._edges
        suffix_links = self._links
        max_lengths = self._longest
        vocabulary, state, length = edges[0], 0, 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in edges[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = edges[state][word]
            length += 1
            yield end, length, state

    def windows_in(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the start, end and pattern names of every matching window, ordered by end position."""
        windows = self._windows
        for end, length, state in self.longest_matches(words):
            for window_size, names in windows[state]:
                if window_size <= length:
                    yield end - window_size, end, names

    def _extend(self, last_state: int, word: bytes) -> int:
        """Get or create the state whose longest substring is that of ``last_state`` followed by ``word``."""
        if word in self._edges[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Follow a transition, first cloning the target state if it also represents longer substrings."""
        target = self._edges[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._edges[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._edges[state][word] == target:
            self._edges[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, edges: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._edges.append(edges)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._edges) - 1

    def _windows_by_state(
        self, patterns: Sequence[Pattern]
    ) -> list[tuple[tuple[int, frozenset], ...]]:
        """Return, per state, the size and pattern names of every window that is a suffix of its longest substring."""
        direct_matches = defaultdict(lambda: defaultdict(set))
        for name, words, window_size in patterns:
            state = 0
            for length, word in enumerate(words, 1):
                state = self._edges[state][word]
                while self._longest[self._links[state]] >= window_size:
                    state = self._links[state]
                if length >= window_size:
                    direct_matches[state][window_size].add(name)
        windows, interned = [()] * len(self._edges), {}
        for state in sorted(range(1, len(windows)), key=self._longest.__getitem__):
            entries = (
                (window_size, frozenset(names))
                for window_size, names in direct_matches.pop(state, {}).items()
            )
            windows[state] = windows[self._links[state]] + tuple(
                interned.setdefault(entry, entry) for entry in entries
            )
        return windows
