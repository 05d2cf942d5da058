"""Generalised suffix automaton for substring matching against multiple token sequences."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` tokens at ``start`` in the text and ``offset`` in the template."""

    template: int
    start: int
    offset: int
    length: int


class SuffixAutomaton:
    """Automaton whose states group substrings with the same set of end positions (``ends``)."""

    def __init__(self, templates: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for tokens in templates:
            state = 0
            for token in tokens:
                state = self._extend(state, token)

        self.ends: list[set[tuple[int, int]]] = [set() for _ in self.moves]
        for template_id, tokens in enumerate(templates):
            for end, (state, _) in enumerate(self.matching_statistics(tokens), 1):
                while state > 0:
                    self.ends[state].add((template_id, end))
                    state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest suffix in any template after each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, tokens: Iterable[int], min_length: int, start_index: int = 0
    ) -> list[Match]:
        """Return maximal matches of at least ``min_length`` tokens, indexed from ``start_index``."""
        lengths = {}
        for text_end, (state, length) in enumerate(
            self.matching_statistics(tokens), start_index + 1
        ):
            seen_ends = set()
            while length >= min_length:
                for template_id, template_end in self.ends[state] - seen_ends:
                    lengths[template_id, text_end - length, template_end - length] = (
                        length
                    )
                seen_ends = self.ends[state]
                state = self.link[state]
                length = self.longest[state]
        return [Match(*position, length) for position, length in lengths.items()]

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._follow(state, token)
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token], state = new_state, self.link[state]
        if state >= 0:
            self.link[new_state] = self._follow(state, token)
        return new_state

    def _follow(self, state: int, token: int) -> int:
        """Return the transition target, cloning it unless it is one token longer than ``state``."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        transitions = dict(self.moves[target])
        clone = self._add_state(transitions, self.link[target], self.longest[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token], state = clone, self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
