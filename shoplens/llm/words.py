"""Vectorized tokenization of texts in any script into lowercased, hashed words."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from shoplens.llm.arrays import combine_hashes, sizes_to_offsets, polynomial_hashes

CodePointRanges = tuple[tuple[int, int], ...]

# Approximate number of characters per block, chosen to fit in the CPU cache.
BLOCK_CHARS = 1 << 18

# Han ideographs are written without spaces, so each counts as a word.
IDEOGRAPH_RANGES = (
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)

# Thai, Lao, Myanmar, Khmer and kana are also written without spaces, but are phonetic scripts.
UNSPACED_LETTER_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0xFF66, 0xFF9F),
)

# Unicode planes above this code point contain no letters, digits or combining accents.
LETTER_PLANES_END = 0x40000

_WHITESPACE_PATTERN = re.compile(r"\s")


@dataclass(frozen=True)
class WordBlock:
    """The tokenized words from one block of a batch of texts."""

    symbols: np.ndarray  # lowercased code points, with 0 for separators
    starts: np.ndarray  # start offset of each word in symbols
    stops: np.ndarray
    rows: np.ndarray  # index of each word's source text
    positions: np.ndarray  # character offset of each word in its source text
    hashes: np.ndarray


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def split_words(
    texts: Sequence[str], with_digits: bool, alone: CodePointRanges = IDEOGRAPH_RANGES
) -> Iterator[WordBlock]:
    """Tokenize texts, in order, into runs of letters, combining marks and optionally digits.

    Characters in the ``alone`` ranges are treated as single-character words.
    """
    joined = "\n".join(["", *texts, ""])
    text_starts = 1 + sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
    symbol_table = _build_symbol_table(with_digits)
    is_standalone = in_ranges(alone)
    block_start = 0
    while block_start < len(joined) - 1:
        block_end = _WHITESPACE_PATTERN.search(
            joined, min(block_start + BLOCK_CHARS, len(joined) - 1)
        ).end()
        symbols = symbol_table.take(to_code_points(joined[block_start:block_end]))
        is_word_char = symbols != 0
        is_joinable = is_word_char & ~is_standalone.take(symbols)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        stops = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        words_per_text = np.diff(np.searchsorted(starts, text_starts - block_start))
        rows = np.repeat(np.arange(len(texts)), words_per_text)
        positions = block_start + starts - text_starts[rows]
        hashes = combine_hashes(polynomial_hashes(symbols, starts, stops))
        yield WordBlock(symbols, starts, stops, rows, positions, hashes)
        block_start = block_end - 1


@cache
def major_categories() -> np.ndarray:
    """Return a lookup table from code point to the first letter of its Unicode category."""
    categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(LETTER_PLANES_END)
    )
    return np.frombuffer(categories.ljust(sys.maxunicode + 1, "C").encode(), "S1")


@cache
def in_ranges(ranges: CodePointRanges) -> np.ndarray:
    """Return a boolean mask of the code points that fall within the inclusive ranges."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for first, last in ranges:
        mask[first : last + 1] = True
    return mask


@cache
def _build_symbol_table(with_digits: bool) -> np.ndarray:
    word_categories = [b"L", b"M", b"N"] if with_digits else [b"L", b"M"]
    code_points = np.flatnonzero(np.isin(major_categories(), word_categories))
    symbol_table = np.zeros(sys.maxunicode + 1, np.uint32)
    symbol_table[code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()
    ]
    return symbol_table
