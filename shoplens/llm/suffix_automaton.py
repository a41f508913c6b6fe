"""A suffix automaton that matches every word-level substring of a set of templates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, takewhile
from operator import itemgetter

ROOT_STATE = 0


class SuffixAutomaton:
    """A generalised suffix automaton (Blumer et al., 1987) over an alphabet of words.

    A state represents the substrings that share the same end positions in the templates. Its
    suffix link points to the state of their longest suffix that also occurs elsewhere.
    """

    def __init__(self, templates: Sequence[Sequence[bytes]]) -> None:
        self.edges: list[dict[bytes, int]] = [{}]
        self.links = [-1]
        self.longest = [0]
        for words in templates:
            state = ROOT_STATE
            for word in words:
                state = self._extend(state, word)

        # Per state: its end positions, and the templates that occur in full as one of its suffixes.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.edges]
        self.completed: list[list[int]] = [[] for _ in self.edges]
        for template_id, words in enumerate(templates):
            for stop, state, _ in self.matching_statistics(words):
                if stop == len(words):
                    self.completed[state].append(template_id)
                for suffix_state in self._chain(state):
                    self.ends[suffix_state].append((template_id, stop))
        for state in sorted(range(1, len(self.edges)), key=self.longest.__getitem__):
            self.completed[state] += self.completed[self.links[state]]

    def matching_statistics(
        self, words: Iterable[bytes], at_least: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (stop, state, length) for the longest template substring ending at each word.

        Matches shorter than ``at_least`` are skipped. Runs in time linear in the number of words.
        """
        edges = self.edges
        links = self.links
        max_lengths = self.longest
        vocabulary = edges[ROOT_STATE]
        state = length = 0
        for stop, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in edges[state]:
                state = links[state]
                length = max_lengths[state]
            state = edges[state][word]
            length += 1
            if length >= at_least:
                yield stop, state, length

    def anchors(self, state: int, at_least: int) -> list[tuple[int, int, int]]:
        """Return the longest suffix of ``state`` in each template, if it occurs there exactly once.

        Each anchor is a (template id, stop, length) tuple with a length of ``at_least`` or more.
        """
        longest_matches: dict[int, list[tuple[int, int, int]]] = {}
        for suffix_state in takewhile(
            lambda s: self.longest[s] >= at_least, self._chain(state)
        ):
            for template_id, positions in groupby(
                self.ends[suffix_state], key=itemgetter(0)
            ):
                if template_id not in longest_matches:
                    longest_matches[template_id] = [
                        (*pos, self.longest[suffix_state]) for pos in positions
                    ]
        return [anchor for anchor, *others in longest_matches.values() if not others]

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self.edges[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, ROOT_STATE, self.longest[last_state] + 1)
        for state in self._chain(last_state):
            if word in self.edges[state]:
                self.links[new_state] = self._exact_successor(state, word)
                break
            self.edges[state][word] = new_state
        return new_state

    def _exact_successor(self, source: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``source`` followed by ``word``.

        Clones the transition's target if no such state exists yet.
        """
        target = self.edges[source][word]
        if self.longest[target] == self.longest[source] + 1:
            return target
        edges = dict(self.edges[target])
        clone = self._add_state(edges, self.links[target], self.longest[source] + 1)
        self.links[target] = clone
        for state in self._chain(source):
            if self.edges[state].get(word) != target:
                break
            self.edges[state][word] = clone
        return clone

    def _add_state(
        self, edges: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self.edges.append(edges)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.edges) - 1

    def _chain(self, state: int) -> Iterator[int]:
        while state >= ROOT_STATE:
            yield state
            state = self.links[state]
