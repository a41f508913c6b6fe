"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

The text's hash index is built once and reused across patterns, so the cost of each match scales
with the length of the pattern rather than the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

from shoplens.llm.arrays import polynomial_hashes


class Tile(NamedTuple):
    """A contiguous token match between a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


class Tiler:
    """Matches patterns against a single text using greedy string tiling."""

    def __init__(self, text: Sequence[int]) -> None:
        self._text = np.asarray(text, np.int64)
        self._tokens = self._text.tolist()
        self._tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def tiles(self, pattern: Sequence[int], min_match: int) -> list[Tile]:
        """Return tiles of at least ``min_match`` tokens, greedily taking the longest unmarked match.

        Tiles never overlap and may appear in any order in the text. Ties are broken by position in
        the pattern, then in the text. The search length starts near the pattern length and is
        halved on each pass.
        """
        pattern = np.asarray(pattern, np.int64)
        coverage = _TileCoverage(pattern.tolist(), self._tokens)
        for shift in reversed(range((len(pattern) // min_match).bit_length())):
            search_length = min_match << shift
            if len(pattern) - len(coverage.in_text) >= search_length:
                self._mark_matches(pattern, search_length, coverage)
        return sorted(coverage.tiles)

    def _mark_matches(
        self, pattern: np.ndarray, search_length: int, coverage: _TileCoverage
    ) -> None:
        """Mark all remaining matches of at least ``search_length`` tokens, longest first.

        A match cannot include a pattern window that is absent from the text, which bounds its
        length. Start positions are prioritized by that upper bound, and requeued with their actual
        length if the match is shorter.
        """
        text_hashes, text_starts = self._table(search_length)
        pattern_hashes = _hash_windows(pattern, search_length)
        left, right = (
            np.searchsorted(text_hashes, pattern_hashes, side)
            for side in ("left", "right")
        )
        hits = np.flatnonzero(left < right)
        misses = np.flatnonzero(left == right)
        max_lengths = (
            np.append(misses, len(pattern_hashes))[np.searchsorted(misses, hits)]
            - hits
            + search_length
            - 1
        )
        heap = list(zip((-max_lengths).tolist(), hits.tolist()))
        heapify(heap)
        while heap:
            neg_length, start = heappop(heap)
            match = coverage.longest(
                start, map(int, text_starts[left[start] : right[start]]), -neg_length
            )
            if match.length == -neg_length:
                coverage.add(match)
            elif match.length >= search_length:
                heappush(heap, (-match.length, start))

    def _table(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's sorted window hashes and their start positions, cached by window size."""
        if window_size not in self._tables:
            hashes = _hash_windows(self._text, window_size)
            starts = np.argsort(hashes, kind="stable")
            self._tables[window_size] = hashes[starts], starts
        return self._tables[window_size]


class _TileCoverage:
    """Tracks the tiles found for one pattern and the tokens they cover."""

    def __init__(self, pattern: list[int], text: list[int]) -> None:
        self.pattern, self.text = pattern, text
        self.in_pattern = bytearray(len(pattern)) + b"\x01"
        self.in_text: set[int] = set()
        self.tiles: list[Tile] = []

    def longest(
        self, pattern_start: int, text_starts: Iterable[int], max_length: int
    ) -> Tile:
        """Return the first longest unmarked match at ``pattern_start`` among ``text_starts``."""
        pattern = self.pattern
        text = self.text
        best = Tile(pattern_start, 0, 0)
        max_length = min(
            max_length, self.in_pattern.index(1, pattern_start) - pattern_start
        )
        for text_start in text_starts:
            limit = min(max_length, len(text) - text_start)
            if best.length >= limit:
                break
            if pattern[pattern_start + best.length] != text[text_start + best.length]:
                continue
            length = 0
            while (
                length < limit
                and pattern[pattern_start + length] == text[text_start + length]
            ):
                if text_start + length in self.in_text:
                    break
                length += 1
            if length > best.length:
                best = Tile(pattern_start, text_start, length)
        return best

    def add(self, tile: Tile) -> None:
        """Record a tile and mark its tokens as covered."""
        pattern_start, text_start, length = tile
        self.in_pattern[pattern_start : pattern_start + length] = b"\x01" * length
        self.in_text.update(range(text_start, text_start + length))
        self.tiles.append(tile)


def _hash_windows(tokens: np.ndarray, window_size: int) -> np.ndarray:
    starts = np.arange(len(tokens) - window_size + 1)
    return polynomial_hashes(tokens.view(np.uint64), starts, starts + window_size)
