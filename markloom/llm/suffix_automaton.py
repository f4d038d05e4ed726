"""A generalised suffix automaton: the smallest automaton that accepts every substring of a set of token sequences.

Built online as in Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` tokens, beginning at ``start`` in the text and at ``template_start`` in the template."""

    template: int
    start: int
    template_start: int
    length: int


class SuffixAutomaton:
    """Each state represents the template substrings with the same end positions. State 0 is the empty string."""

    def __init__(self, templates: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        prefixes = []
        for template_id, tokens in enumerate(templates):
            state = 0
            for end, token in enumerate(tokens, 1):
                state = self._extend(state, token)
                prefixes.append((state, template_id, end))
        # End positions (endpos) of each state's substrings, keyed by template.
        self._ends: list[dict[int, list[int]]] = [{} for _ in self._moves]
        for state, template_id, end in prefixes:
            while state > 0:
                self._ends[state].setdefault(template_id, []).append(end)
                state = self._links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest template substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, tokens: Iterable[int], min_length: int, offset: int = 0
    ) -> list[Match]:
        """Return matches of at least ``min_length`` tokens not contained in a longer match of the same template.

        Text positions start at ``offset``.
        """
        match_lengths = {}
        for text_end, (state, length) in enumerate(
            self.matching_statistics(tokens), offset + 1
        ):
            # Follow suffix links: a template without the longest match may still contain a shorter suffix of it.
            seen_templates: dict[int, list[int]] = {}
            while length >= min_length:
                for template_id in self._ends[state].keys() - seen_templates.keys():
                    for template_end in self._ends[state][template_id]:
                        match_lengths[
                            template_id, text_end - length, template_end - length
                        ] = length
                seen_templates = self._ends[state]
                state = self._links[state]
                length = self._longest[state]
        return [Match(*key, length) for key, length in match_lengths.items()]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state(self._longest[last] + 1, {}, 0)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, dict(self._moves[target]), self._links[target]
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, max_length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self._longest.append(max_length)
        self._moves.append(transitions)
        self._links.append(suffix_link)
        return len(self._moves) - 1
