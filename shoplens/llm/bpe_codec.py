"""A backtracking BPE encoder for a single piece of text, and the matching decoder.

A token sequence equals the output of the merges if and only if every adjacent pair is
*compatible*: encoding just their bytes gives the same two tokens. Instead of applying the merges,
the encoder therefore takes the longest token compatible with its predecessor, and backtracks at a
dead end. Dead ends are memoized, so the running time is linear in the length of the piece.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np

from shoplens.llm import arrays

# Maximum number of entries in the LRU cache of pair compatibility checks.
PAIR_TABLE_SIZE = 1 << 16


class BacktrackingEncoder:
    """Encodes bytes using the given merges, which are pairs of token ids in priority order."""

    def __init__(
        self, tokens: Mapping[int, bytes], merges: Sequence[tuple[int, int]]
    ) -> None:
        token_ids = {content: token for token, content in tokens.items()}
        self._sizes = {token: len(content) for token, content in tokens.items()}
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}

        # Map each reachable token to the merge that produces it: (rank, left, right).
        self._origins = {
            token_ids[bytes([byte])]: (-1, None, None) for byte in range(256)
        }
        for rank, (left, right) in enumerate(merges):
            if {left, right} <= self._origins.keys() and self._stay_apart(
                left, right, rank
            ):
                self._origins.setdefault(
                    token_ids[tokens[left] + tokens[right]], (rank, left, right)
                )
        self._compatible = lru_cache(PAIR_TABLE_SIZE)(self._stay_apart)

        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._next_shorter: dict[int, int | None] = {}
        for token in self._origins:
            content = tokens[token]
            self._matcher.add_word(content.decode("latin-1"), token)
            prefixes = (
                token_ids.get(content[:size]) for size in range(len(content) - 1, 0, -1)
            )
            self._next_shorter[token] = next(
                (p for p in prefixes if p in self._origins), None
            )
        self._matcher.make_automaton()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids that applying the merges to the piece would produce."""
        sizes = self._sizes
        longest_match: list[int | None] = [None] * (len(piece) + 1)
        for end_index, token in self._matcher.iter(piece.decode("latin-1")):
            longest_match[end_index + 1 - sizes[token]] = token

        dead_ends = bytearray(len(piece) + 1)
        encoded: list[int] = []
        position, token = 0, longest_match[0]
        while position < len(piece):
            if token is None:
                dead_ends[position] = True
                position -= sizes[encoded[-1]]
                token = self._next_shorter[encoded.pop()]
            elif dead_ends[position + sizes[token]] or (
                encoded and not self._compatible(encoded[-1], token)
            ):
                token = self._next_shorter[token]
            else:
                encoded.append(token)
                position += sizes[token]
                token = longest_match[position]
        return encoded

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary of two tokens.

        The tokens' merges are undone in reverse order. At each step, the two subtokens at the
        boundary must not have a merge that takes priority over the one just undone.
        """
        while self._ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # When the same merge applies at two positions, the leftmost is applied first.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class OffsetDecoder:
    """Decodes token ids using a flat byte array and an offset table indexed by id."""

    def __init__(self, tokens: Mapping[int, bytes]) -> None:
        # The last entry is an empty sentinel for out-of-vocabulary ids.
        contents = [tokens.get(token, b"") for token in range(max(tokens) + 2)]
        self._unknown = len(contents) - 1
        self._bytes = np.frombuffer(b"".join(contents), np.uint8)
        self._offsets = arrays.sizes_to_offsets(
            np.array([len(content) for content in contents])
        )

    def decode(
        self, ids: np.ndarray, list_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the decoded bytes, and ``list_offsets`` converted to byte offsets."""
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown).astype(
            np.int64
        )
        starts = self._offsets[ids]
        stops = self._offsets[ids + 1]
        return (
            self._bytes[arrays.concat_ranges(starts, stops)],
            arrays.sizes_to_offsets(stops - starts)[list_offsets],
        )
