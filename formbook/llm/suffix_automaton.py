"""A generalized suffix automaton over sequences of words (Blumer et al., 1985)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple


class Item(NamedTuple):
    """A word sequence to search for. Any window of ``size`` consecutive words counts as a match."""

    item_id: str
    size: int
    words: Sequence[int]


class SuffixAutomaton:
    """An automaton that matches every substring (contiguous word sequence) of the items.

    Each state represents the substrings that share the same end positions. These are suffixes of one another:
    the longest has ``longest[state]`` words, and the suffix link ``link[state]`` points to the state of the
    longest suffix outside this set.
    """

    def __init__(self, items: Sequence[Item]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for item in items:
            reduce(self._extend, item.words, 0)
        self.items: dict[tuple[int, int], set[str]] = defaultdict(set)
        for item in items:
            for state in self._window_states(item.words, item.size):
                self.items[state, item.size].add(item.item_id)
        self.windows = self._windows_by_state()

    def _extend(self, last: int, word: int) -> int:
        """Extend the automaton with ``word`` from state ``last`` and return the resulting state."""
        if word in self.moves[last]:
            return self._split_off(last, word)
        state = self._new_state({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split_off(last, word)
        return state

    def _split_off(self, source: int, word: int) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``word``, cloning a state if needed."""
        target = self.moves[source][word]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.longest[source] + 1
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(word) == target:
            self.moves[source][word] = clone
            source = self.link[source]
        return clone

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _window_states(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        state = 0
        for end, word in enumerate(sequence, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= size:
                state = self.link[state]
            if end >= size:
                yield state

    def _windows_by_state(self) -> list[tuple[tuple[int, int], ...]]:
        """Return, for each state, the windows that are suffixes of its longest substring."""
        windows = [()] * len(self.moves)
        for state, size in self.items:
            windows[state] += ((state, size),)
        for state in sorted(range(1, len(windows)), key=self.longest.__getitem__):
            windows[state] += windows[self.link[state]]
        return windows

    def occurrences(
        self, sequence: Iterable[int]
    ) -> Iterator[tuple[int, tuple[int, int]]]:
        """Stream words while tracking the longest match, and yield (exclusive end index, window) for each match."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        windows = self.windows
        state = match_length = 0
        for end, word in enumerate(sequence, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if state := transitions[state].get(word, 0):
                match_length += 1
                yield from (
                    (end, window)
                    for window in windows[state]
                    if window[1] <= match_length
                )

    def scan(self, sequence: Iterable[int]) -> tuple[list[list[int]], set[str]]:
        """Return the merged ``[start, end)`` word spans of all matching windows and the ids of the matched items."""
        spans, matched_windows = [], set()
        for end, window in self.occurrences(sequence):
            start = end - window[1]
            while spans and start <= spans[-1][1]:
                start = min(start, spans.pop()[0])
            spans.append([start, end])
            matched_windows.add(window)
        return spans, set().union(*map(self.items.get, matched_windows))
