"""Exact per-language counts of words, and of phrases that extend given stems by one word.

Each count takes one pass over the texts. Batches are pre-aggregated before the shuffle, so even a
phrase that makes up a third of the corpus produces only one row per batch.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, lit
from xxhash import xxh64_intdigest

from shoplens.llm import arrays
from shoplens.llm.bit_filter import broadcast_filter, might_contain
from shoplens.llm.corpus import store
from shoplens.llm.workers import Batches, Columns, map_batches, release_memory

# All of these bytes delimit words. BREAKS also delimit segments, which phrases cannot cross.
SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"

SCAN_BYTES = 4 << 20

COUNT_SCHEMA = "lang string, phrase string, count long"

_SEPARATOR_PATTERN = re.compile(b"[%b]" % (SPACES + BREAKS))

IN_WORD, SPACE, BREAK = range(3)
_BYTE_CLASSES = bytes(
    BREAK if b in BREAKS else SPACE if b in SPACES else IN_WORD for b in range(256)
)


@dataclass(frozen=True)
class PhraseFilter:
    """A fixed-size bit filter of phrases, along with their distinct lengths in words."""

    bits: Broadcast[np.ndarray]
    sizes: Collection[int]


@dataclass(frozen=True)
class _WordBatch:
    """A batch of consecutive lowercased words, each with its segment id and language."""

    words: pa.Array
    pieces: np.ndarray
    langs: pa.DictionaryArray
    n_old: int  # leading words that overlap the previous batch; phrases within them are already counted

    def places(self, size: int) -> np.ndarray:
        """Return a mask of the ``size``-word windows that lie within a single segment."""
        return (
            self.pieces[: max(len(self.pieces) - size + 1, 0)]
            == self.pieces[size - 1 :]
        )

    def hashes(self, max_size: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each size from 1 to ``max_size`` with the (language, n-gram) hash at each position."""
        word_hashes = _hash_strings(self.words.dictionary_encode())
        ngram_hashes = _hash_strings(self.langs)
        for size in range(1, max_size + 1):
            last_word_hashes = word_hashes[size - 1 :]
            ngram_hashes = arrays.combine_hashes(
                ngram_hashes[: len(last_word_hashes)], last_word_hashes
            )
            yield size, ngram_hashes

    def counted(self, starts: np.ndarray, size: int) -> Columns:
        """Count the ``size``-word phrases that begin at ``starts``, per language."""
        starts = starts[starts + max(size, 1) > self.n_old]
        word_cols = [self.words.take(starts + offset) for offset in range(size)]
        phrases = (
            pc.binary_join_element_wise(*word_cols, " ")
            if size
            else pa.repeat("", len(starts))
        )
        occurrences = pa.table(
            {"lang": self.langs.indices.take(starts), "phrase": phrases}
        )
        groups = occurrences.group_by(occurrences.column_names, use_threads=False)
        counts = groups.aggregate([([], "count_all")])
        lang, phrase, count = (column.combine_chunks() for column in counts.columns)
        return {
            "lang": self.langs.dictionary.take(lang),
            "phrase": phrase,
            "count": count,
        }


def count_words(texts: DataFrame, min_count: int) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for frequent words. The empty phrase holds the total."""
    return _aggregate_frequent_phrases(
        map_batches(_append_terminator(texts), _count_words, COUNT_SCHEMA), min_count
    )


def build_phrase_filter(phrases: DataFrame) -> PhraseFilter:
    """Build a membership filter of (``lang``, ``phrase``) pairs. False positives are possible."""
    texts = _append_terminator(phrases.selectExpr("lang", "phrase AS text"))
    hashes_df = store(map_batches(texts, _hash_phrases, "size int, hash long"))
    sizes = hashes_df.agg(collect_set("size")).first()[0]
    return PhraseFilter(broadcast_filter(hashes_df.select("hash")), sizes)


def count_extensions(
    texts: DataFrame, stems: PhraseFilter, parts: PhraseFilter, min_count: int
) -> DataFrame:
    """Count the frequent phrases formed by prepending or appending a word to one of the ``stems``.

    ``parts`` holds all frequent phrases of one length. It is used to prune candidates, since any
    prefix or suffix of a frequent phrase must also be frequent. False positives in the filters may
    admit extra phrases, but they apply equally to every occurrence, so all counts are exact.
    """
    count_fn = partial(_count_extensions, stems=stems, parts=parts)
    return _aggregate_frequent_phrases(
        map_batches(_append_terminator(texts), count_fn, COUNT_SCHEMA), min_count
    )


def _append_terminator(texts: DataFrame) -> DataFrame:
    """Append a newline to each text so that words and phrases cannot span two texts."""
    return texts.select("lang", concat("text", lit("\n")).alias("text"))


def _aggregate_frequent_phrases(counts_df: DataFrame, min_count: int) -> DataFrame:
    totals_df = counts_df.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return store(totals_df.where(col("count") >= min_count))


def _tokenize_batches(
    batches: Batches, n_bytes: int, overlap: int = 0
) -> Iterator[_WordBatch]:
    """Tokenize texts in chunks of about ``n_bytes``, which may end partway through a text.

    Each chunk begins with up to ``overlap`` words carried over from the previous one.
    """
    for batch in batches:
        data, offsets = arrays.flatten_bytes(pc.ascii_lower(batch["text"]))
        langs = batch["lang"].dictionary_encode()
        start = stop = n_overlap = 0
        while stop < len(data):
            release_memory()
            stop = _SEPARATOR_PATTERN.search(
                data, min(stop + n_bytes, len(data) - 1)
            ).end()
            starts, words, segment_ids = _split_words_and_segments(data[start:stop])
            words_per_text = np.diff(np.searchsorted(starts, offsets - start))
            yield _WordBatch(
                words,
                segment_ids,
                langs.take(np.repeat(range(len(langs)), words_per_text)),
                n_overlap,
            )
            n_overlap = min(overlap, len(starts))
            start = start + starts[-n_overlap] if n_overlap else stop


def _split_words_and_segments(
    data: np.ndarray,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each word's start offset, text and segment id (the number of preceding breaks)."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_word_byte = byte_classes == IN_WORD
    starts, stops = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    words = arrays.to_binary_array(
        data[is_word_byte], arrays.sizes_to_offsets(stops - starts)
    )
    segment_starts = np.searchsorted(starts, np.flatnonzero(byte_classes == BREAK))
    segment_ids = np.cumsum(np.bincount(segment_starts, minlength=len(starts) + 1)[:-1])
    return starts, words.view(pa.string()), segment_ids


def _hash_strings(strings: pa.DictionaryArray) -> np.ndarray:
    unique_values = strings.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, unique_values), np.uint64).take(
        strings.indices.to_numpy()
    )


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch in _tokenize_batches(batches, SCAN_BYTES):
        for size in (0, 1):
            yield batch.counted(np.arange(len(batch.words)), size)


def _hash_phrases(batches: Batches) -> Iterator[Columns]:
    for batch in _tokenize_batches(batches, sys.maxsize):
        starts, stops = arrays.find_runs(batch.pieces)
        for size, hashes in batch.hashes((stops - starts).max(initial=0)):
            phrase_hashes = hashes[starts[stops - starts == size]]
            yield {
                "size": np.full(len(phrase_hashes), size, np.int32),
                "hash": phrase_hashes.view(np.int64),
            }


def _count_extensions(
    batches: Batches, stems: PhraseFilter, parts: PhraseFilter
) -> Iterator[Columns]:
    max_stem_size = max(stems.sizes, default=0)
    for batch in _tokenize_batches(batches, SCAN_BYTES, max_stem_size):
        for size, hashes in batch.hashes(max_stem_size):
            if size in parts.sizes:
                is_part = might_contain(parts.bits.value, hashes)
            if size in stems.sizes:
                is_stem = might_contain(stems.bits.value, hashes)
                is_candidate = (is_stem[:-1] | is_stem[1:]) & batch.places(size + 1)
                is_candidate &= (
                    is_part[: len(is_candidate)]
                    & is_part[len(is_part) - len(is_candidate) :]
                )
                yield batch.counted(np.flatnonzero(is_candidate), size + 1)
