"""A suffix automaton that matches any contiguous word sequence from a set of templates."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import reduce

ROOT_STATE = 0


class SuffixAutomaton:
    """A generalised suffix automaton (Blumer et al., 1985), linear in the size of the templates.

    Attributes:
        finals: For each template, the state reached after consuming all of its words.
        ends: For each state, the end positions of its word sequences, as (template index, word count).
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self._moves: list[dict] = [{}]
        self._link, self._longest = [-1], [0]
        self.finals = [reduce(self._extend, words, ROOT_STATE) for words in templates]

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for template_index, words in enumerate(templates):
            for state, length in self.matching_statistics(words):
                for suffix in self.suffixes(state):
                    self.ends[suffix].append((template_index, length))

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and every state along its suffix links, excluding the root."""
        while state != ROOT_STATE:
            yield state
            state = self._link[state]

    def matching_statistics(
        self, words: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest template substring that ends at each word."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        vocabulary = transitions[ROOT_STATE]
        state = ROOT_STATE
        length = 0
        for word in words:
            if word in vocabulary:
                while word not in transitions[state]:
                    state = suffix_links[state]
                    length = max_lengths[state]
                state = transitions[state][word]
                length = length + 1
            else:
                state, length = ROOT_STATE, 0
            yield state, length

    def _extend(self, state: int, word: Hashable) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, ROOT_STATE, self._longest[state] + 1)
        while state >= ROOT_STATE and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= ROOT_STATE:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: Hashable) -> int:
        """Return a transition's target state, cloning it if it also represents longer sequences."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= ROOT_STATE and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
