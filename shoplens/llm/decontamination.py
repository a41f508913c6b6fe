"""Benchmark contamination detection that is robust to sentence reordering.

A *seed* is a word n-gram whose length is the minimum match length. Documents and benchmark items
are joined on their seeds. Each pair that shares enough seeds is aligned with greedy string tiling,
and its coverage is the fraction of the item's words covered by tiles.

Every tile consists of shared seeds, so a fixed-size bit filter can reduce each document to an
*excerpt*: the words in seeds that may occur in the benchmark. No raw text is shuffled. An excerpt
is compared with its candidate items in blocks at least as long as the excerpt, so even for a page
that contains an entire benchmark, the cost is bounded by the size of the items.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    isnull,
    min_by,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from shoplens.functions.joins import lookup
from shoplens.llm import arrays
from shoplens.llm.bit_filter import broadcast_filter, might_contain
from shoplens.llm.corpus import (
    doc_order,
    select_with_doc_key,
    store,
    sanitize_text,
    exclude_documents,
)
from shoplens.llm.tiling import Tiler
from shoplens.llm.words import (
    IDEOGRAPH_RANGES,
    UNSPACED_LETTER_RANGES,
    in_ranges,
    split_words,
)
from shoplens.llm.workers import Batches, Columns, map_batches, split_batches_by_size
from shoplens.sources.scratch import keeps_only_result

MIN_MATCH_WORDS = 4
MIN_COVERAGE = 0.5

# In scripts without spaces each letter counts as a word, so the minimum tile length scales by this.
LETTERS_PER_WORD = 4

# Shorter items can appear in a longer text by chance, so they are not evidence of contamination.
MIN_QUOTED_WORDS = 3

# Seeds in more items than this are boilerplate, and are left out of the join if no match is lost.
COMMON_SEED_ITEMS = 16

# A document's candidate items are bucketed into blocks of max(this, excerpt length) words.
BLOCK_WORDS = 1 << 15

SCAN_BYTES = 1 << 20

MATCH_SCHEMA = (
    "doc_id long, doc_key long, item_id long, coverage double, "
    "tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


class _WordBatch(NamedTuple):
    """The tokenized words of a batch of texts."""

    rows: np.ndarray
    hashes: np.ndarray
    initials: np.ndarray

    def seeds(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every seed of ``size`` words."""
        n_seeds = max(len(self.rows) - size + 1, 0)
        seeds = arrays.combine_hashes(
            *(self.hashes[offset : offset + n_seeds] for offset in range(size))
        )
        starts = np.flatnonzero(self.rows[:n_seeds] == self.rows[size - 1 :])
        return starts, seeds[starts].view(np.int64)

    def by_row(
        self, values: np.ndarray, word_indices: np.ndarray, n_rows: int
    ) -> pa.Array:
        """Group the ``values`` for the given words into one list per text, in word order."""
        order = np.argsort(word_indices, kind="stable")
        return arrays.to_list_array(
            values[order], self.rows[word_indices[order]], n_rows
        )


@keeps_only_result
def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find every document-item pair whose tiles cover at least ``min_coverage`` of the item.

    Returns ``doc_id``, ``doc_key``, ``item_id``, ``coverage`` and the ``tiles`` of at least
    ``min_match`` words, with positions given as word indices. Words are case-insensitive runs of
    letters and digits, or single characters in scripts without spaces. If most of an item's words
    are letters of a script such as Thai or kana, its minimum tile length is four times larger. An
    item shorter than one tile must match in full, and an item under three words must also make up
    the entire document.

    Null texts and texts without words never match, on either side; long texts are not truncated.
    Duplicate rows count once, null is treated as a regular id, and other columns are ignored.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    item_texts = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    )
    items = map_batches(
        item_texts.distinct().withColumn("item_key", xxhash64("item_id", "text")),
        partial(_parse_benchmark_items, min_match=min_match),
        "item_key long, item_id long, seed_size int, item_words array<long>, seeds array<long>",
    )
    items = store(items.where("size(seeds) > 0"))
    extract_excerpts = partial(
        _extract_excerpts,
        seed_sizes=items.agg(collect_set("seed_size")).first()[0] or [min_match],
        min_quoted=min(MIN_QUOTED_WORDS, min_match),
        seed_filter=broadcast_filter(items.select(explode("seeds"))),
    )
    excerpts = map_batches(
        select_with_doc_key(docs, sanitize_text().alias("text")),
        extract_excerpts,
        "doc_id long, doc_key long, seeds array<long>, words array<long>, places array<int>",
    )
    excerpts = store(excerpts)
    pairs = store(_find_candidate_pairs(excerpts, items, min_coverage))
    blocks = _build_comparison_blocks(
        pairs, excerpts.drop("seeds"), items.drop("seeds")
    )
    return map_batches(blocks, _tile_blocks, MATCH_SCHEMA).where(
        col("coverage") >= min_coverage
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``item_id`` and ``coverage`` per input row.

    ``item_id`` is the highest-coverage item from ``benchmark_matches``, with ties broken by the
    smallest id. Clean documents have a null ``item_id`` and coverage 0. If the benchmark is empty,
    all documents are clean. Empty input returns no rows.
    """
    matches = benchmark_matches(docs, benchmark, min_match, min_coverage)
    per_document = matches.groupBy("doc_key", doc_order()).agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    joined = select_with_doc_key(docs, doc_order()).join(
        per_document, ["doc_key", "doc_order"], "left"
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "item_id",
        "zeroifnull(coverage) AS coverage",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the documents found by ``benchmark_matches``, preserving all columns."""
    return exclude_documents(
        docs, benchmark_matches(docs, benchmark, min_match, min_coverage)
    )


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_coverage: float
) -> DataFrame:
    """Return the document-item pairs whose shared seeds could reach ``min_coverage``.

    If an item's boilerplate seeds alone cannot reach the threshold, any matching pair must share
    another seed. In that case they are excluded from the join, and every document is credited with
    the words they cover.
    """
    seeds = items.selectExpr(
        "item_key",
        "seed_size",
        "size(item_words) AS n_words",
        "posexplode(seeds) AS (place, seed)",
    )
    seed_frequencies = seeds.groupBy("seed").agg(
        count_distinct("item_key").alias("n_items")
    )
    seeds = store(lookup(seeds, seed_frequencies, "seed", "inner"))
    is_common = col("n_items") > COMMON_SEED_ITEMS
    boilerplate_credits = (
        seeds.where(is_common)
        .selectExpr("*", "explode(sequence(place, place + seed_size - 1)) AS word")
        .groupBy("item_key", "n_words")
        .agg(count_distinct("word").alias("credit"))
        .where(col("credit") / col("n_words") < min_coverage)
    )
    item_seeds = (
        seeds.join(boilerplate_credits, ["item_key", "n_words"], "left")
        .where(~is_common | isnull("credit"))
        .groupBy("seed", "item_key", "n_words", zeroifnull("credit").alias("credit"))
        .agg(F.sum("seed_size").alias("words"))
    )
    doc_seeds = excerpts.selectExpr("doc_key", "explode(array_distinct(seeds)) AS seed")
    return (
        lookup(doc_seeds, store(item_seeds), "seed", "inner")
        .groupBy("doc_key", "item_key", "n_words", "credit")
        .agg(F.sum("words").alias("words"))
        .where((col("words") + col("credit")) / col("n_words") >= min_coverage)
        .select("doc_key", "item_key", "n_words")
    )


def _build_comparison_blocks(
    pairs: DataFrame, excerpts: DataFrame, items: DataFrame
) -> DataFrame:
    """Bucket each document's candidate ``items`` into blocks, and replicate its excerpt to each."""
    word_totals = pairs.groupBy("doc_key").agg(F.sum("n_words").alias("load"))
    n_blocks = f"ceil(load / greatest(size(words), {BLOCK_WORDS})) AS n_blocks"
    candidate_excerpts = lookup(excerpts, word_totals, "doc_key", "inner").selectExpr(
        "*", n_blocks
    )
    candidate_excerpts = store(candidate_excerpts.distinct())
    pairs_with_n_blocks = lookup(
        pairs, candidate_excerpts.select("doc_key", "n_blocks"), "doc_key", "inner"
    )
    blocks = (
        lookup(pairs_with_n_blocks, items, "item_key", "inner", keys_from=pairs)
        .groupBy("doc_key", pmod("item_key", "n_blocks").alias("block"))
        .agg(collect_list(struct("item_id", "seed_size", "item_words")).alias("items"))
    )
    replicated = candidate_excerpts.selectExpr(
        "*", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    return replicated.join(blocks.hint("merge"), ["doc_key", "block"])


def _tokenize(texts: pa.Array) -> _WordBatch:
    casefolded = [text.casefold() for text in texts.to_pylist()]
    blocks = split_words(
        casefolded, with_digits=True, alone=IDEOGRAPH_RANGES + UNSPACED_LETTER_RANGES
    )
    columns = [
        (block.rows, block.hashes, block.symbols[block.starts]) for block in blocks
    ]
    return _WordBatch(*map(np.concatenate, zip(*columns)))


def _parse_benchmark_items(batches: Batches, min_match: int) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, "text", SCAN_BYTES):
        words = _tokenize(batch["text"])
        n_words = np.bincount(words.rows, minlength=batch.num_rows)
        is_letter = in_ranges(UNSPACED_LETTER_RANGES)[words.initials]
        is_unspaced_script = (
            2 * np.bincount(words.rows[is_letter], minlength=batch.num_rows) > n_words
        )
        seed_sizes = np.minimum(
            min_match * np.where(is_unspaced_script, LETTERS_PER_WORD, 1), n_words
        )
        seeds_by_size = []
        for size in np.unique(np.maximum(seed_sizes, 1)).tolist():
            starts, seeds = words.seeds(size)
            seeds_by_size.append(
                np.stack([seeds, starts])[:, seed_sizes[words.rows[starts]] == size]
            )
        hashes = words.hashes.view(np.int64)
        yield {
            "item_key": batch["item_key"],
            "item_id": batch["item_id"],
            "seed_size": seed_sizes,
            "item_words": arrays.to_list_array(hashes, words.rows, batch.num_rows),
            "seeds": words.by_row(*np.hstack(seeds_by_size), batch.num_rows),
        }


def _extract_excerpts(
    batches: Batches,
    seed_sizes: Sequence[int],
    min_quoted: int,
    seed_filter: Broadcast[np.ndarray],
) -> Iterator[Columns]:
    """Yield the seeds that pass the filter and their words, skipping documents that have none."""
    for batch in split_batches_by_size(batches, "text", SCAN_BYTES):
        words, hits = _tokenize(batch["text"]), []
        for size in seed_sizes:
            starts, seeds = words.seeds(size)
            is_hit = might_contain(seed_filter.value, seeds)
            if size < min_quoted:
                is_hit &= np.bincount(words.rows)[words.rows[starts]] == size
            hits.append([seeds[is_hit], starts[is_hit], starts[is_hit] + size])
        seeds, starts, stops = np.hstack(hits)
        word_indices = np.unique(arrays.concat_ranges(starts, stops))
        positions = word_indices - np.searchsorted(words.rows, words.rows[word_indices])
        columns = {
            "doc_id": batch["doc_id"],
            "doc_key": batch["doc_key"],
            "seeds": words.by_row(seeds, starts, batch.num_rows),
            "words": words.by_row(
                words.hashes[word_indices].view(np.int64), word_indices, batch.num_rows
            ),
            "places": words.by_row(positions, word_indices, batch.num_rows),
        }
        rows_with_seeds = np.unique(words.rows[starts])
        yield {name: column.take(rows_with_seeds) for name, column in columns.items()}


def _tile_blocks(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        coverages, all_tiles = [], []
        for excerpt, excerpt_positions, items in zip(
            batch["words"], batch["places"], batch["items"]
        ):
            words, positions = (
                excerpt.values.to_numpy(),
                excerpt_positions.values.to_numpy(),
            )
            # Insert a zero sentinel wherever the excerpt omits words, so no tile spans a gap.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            tiler, positions = (
                Tiler(np.insert(words, gaps, 0)),
                np.insert(positions, gaps, 0).tolist(),
            )
            _, seed_sizes, patterns = items.values.flatten()
            for seed_size, pattern in zip(seed_sizes.to_pylist(), patterns):
                tiles = tiler.tiles(pattern.values.to_numpy(), seed_size)
                coverages.append(sum(tile.length for tile in tiles) / len(pattern))
                all_tiles.append(
                    [
                        (item_start, positions[excerpt_start], length)
                        for item_start, excerpt_start, length in tiles
                    ]
                )
        rows = np.repeat(
            np.arange(batch.num_rows), batch["items"].value_lengths().to_numpy()
        )
        yield {
            **{name: batch[name].take(rows) for name in ("doc_id", "doc_key")},
            "item_id": batch["items"].flatten().field("item_id"),
            "coverage": coverages,
            "tiles": all_tiles,
        }
