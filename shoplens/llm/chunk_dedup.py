"""Passage-level deduplication using content-defined chunking.

Texts are split at local minima of a gear rolling hash. A boundary depends only on the surrounding
bytes, so a passage produces the same chunks regardless of its position, and an insertion changes
only the adjacent chunks. Chunks are matched by digest alone, and the digests are shuffled once.
Only texts that may have spans to remove are also shuffled, to join them with their byte ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoplens.llm import arrays
from shoplens.llm.corpus import doc_order, select_with_doc_key, store, text_bytes
from shoplens.llm.spans import remove_spans
from shoplens.llm.workers import (
    Batches,
    Columns,
    map_batches,
    columns_to_numpy,
    split_batches_by_size,
)
from shoplens.sources.scratch import keeps_only_result

# A fixed pseudo-random number per byte value. For each byte, the hash shifts left by one bit and
# adds the table entry, so a 16-bit hash depends only on the last 16 bytes.
GEAR_TABLE = np.frombuffer(shake_128(b"gear").digest(512), "<u2")
GEAR_WINDOW_BYTES = 16

# Text without local minima, such as one repeated word, is split every (factor * reach) bytes.
MAX_CHUNK_SIZE_FACTOR = 16

SCAN_BYTES = 1 << 18

# The content key identifies a chunk; the position columns order its occurrences.
CONTENT_KEY_COLS = ("digest", "digest_tail", "size")
POSITION_COLS = ("doc_order", "doc_key", "start")
FLAGGED_CHUNK_SCHEMA = (
    "digest long, digest_tail int, size int, "
    "doc_order long, doc_key long, start int, is_later boolean"
)


def remove_repeated_chunks(
    docs: DataFrame, reach: int = 16, min_bytes: int = 100
) -> DataFrame:
    """Remove runs of duplicate chunks that span at least ``min_bytes``.

    A chunk is a duplicate if it occurs in a document with a smaller id, or earlier in the same
    document. Chunks average ``2 * reach`` bytes and never split a character; partial chunks at
    either end of a repeated passage are kept. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, the ``removed`` byte ranges and the remaining ``text``.

    Null and empty texts are returned as empty, and long texts are not truncated. Duplicate rows
    count as one document and are not deduplicated against each other. Null ids sort last, texts
    sharing an id are ordered by hash, other columns are ignored, and empty input returns no rows.
    """
    if reach < 4:
        raise ValueError(
            "reach must be at least 4 bytes, the length of the longest character"
        )
    texts = select_with_doc_key(docs, text_bytes().alias("text"))
    deduplicated = remove_spans(texts, _find_duplicate_chunks(texts, reach), min_bytes)
    return deduplicated.withColumn("text", col("kept").cast("string")).drop("kept")


def compute_chunk_digests(texts: DataFrame, reach: int) -> DataFrame:
    """Return each chunk's document, ``start``, ``size`` and 96-bit digest (in two columns)."""
    chunks = map_batches(
        texts.select(doc_order(), "doc_key", "text"),
        partial(_chunk_batches, reach=reach),
        "doc_order long, doc_key long, start int, chunk binary",
    )
    return chunks.selectExpr(
        "doc_key",
        "doc_order",
        "start",
        "length(chunk) AS size",
        "xxhash64(chunk) AS digest",
        "hash(chunk) AS digest_tail",
    )


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, reach: int
) -> np.ndarray:
    """Return the chunk boundaries of the texts in ``data``, which are delimited by ``offsets``."""
    block_minima = [
        _find_local_minima(data, block_start, reach)
        for block_start in range(0, len(data), SCAN_BYTES)
    ]
    minima = np.concatenate([offsets[:0], *block_minima])
    rows = np.searchsorted(offsets, minima, "right") - 1
    # A minimum is valid only if it does not depend on bytes from an adjacent text.
    is_valid = (minima - reach - GEAR_WINDOW_BYTES + 1 >= offsets[rows]) & (
        minima + reach < offsets[rows + 1]
    )
    boundaries = _merge_boundaries(offsets, minima[is_valid] + 1, data)

    max_chunk_size = MAX_CHUNK_SIZE_FACTOR * reach
    n_forced = np.maximum(np.diff(boundaries) - reach, 0) // max_chunk_size
    steps = arrays.concat_ranges(np.ones_like(n_forced), n_forced + 1)
    return _merge_boundaries(
        boundaries, np.repeat(boundaries[:-1], n_forced) + max_chunk_size * steps, data
    )


@keeps_only_result
def _find_duplicate_chunks(texts: DataFrame, reach: int) -> DataFrame:
    """Return the chunks whose digest also occurs at an earlier position.

    Each partition is deduplicated locally first, and only the earliest occurrence of each digest is
    shuffled. This limits skew: even a very common chunk contributes at most one row per partition.
    """
    flagged = store(
        _flag_partition_duplicates(
            compute_chunk_digests(texts, reach), keep_earliest=True
        )
    )
    global_duplicates = _flag_partition_duplicates(
        flagged.where("NOT is_later").repartition("digest"), keep_earliest=False
    )
    duplicates = flagged.where("is_later").unionByName(global_duplicates)
    return duplicates.selectExpr(
        "doc_order", "doc_key", "start", "start + size AS stop"
    )


def _flag_partition_duplicates(chunks: DataFrame, keep_earliest: bool) -> DataFrame:
    """Return each partition's distinct rows, with ``is_later`` marking repeats of a chunk in it."""
    sorted_chunks = chunks.select(
        *CONTENT_KEY_COLS, *POSITION_COLS
    ).sortWithinPartitions(*CONTENT_KEY_COLS, *POSITION_COLS)
    return map_batches(
        sorted_chunks,
        partial(_flag_duplicates_in_batches, keep_earliest=keep_earliest),
        FLAGGED_CHUNK_SCHEMA,
    )


def _flag_duplicates_in_batches(
    batches: Batches, keep_earliest: bool
) -> Iterator[Columns]:
    """Compare each sorted chunk with the previous one, carrying only one row between batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        is_earliest = arrays.run_start_mask(*columns_to_numpy(rows, *CONTENT_KEY_COLS))[
            len(carryover) :
        ]
        is_later = (
            ~is_earliest
            & arrays.run_start_mask(*columns_to_numpy(rows, *POSITION_COLS))[
                len(carryover) :
            ]
        )
        keep_mask = is_later | is_earliest if keep_earliest else is_later
        columns = {
            name: batch[name].filter(keep_mask)
            for name in CONTENT_KEY_COLS + POSITION_COLS
        }
        yield {**columns, "is_later": is_later[keep_mask]}
        carryover = [batch[-1:]]


def _chunk_batches(batches: Batches, reach: int) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, "text", SCAN_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        boundaries = find_chunk_boundaries(data, offsets, reach)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        yield {
            "doc_order": batch["doc_order"].take(rows),
            "doc_key": batch["doc_key"].take(rows),
            "start": boundaries[:-1] - offsets[rows],
            "chunk": arrays.to_binary_array(data, boundaries),
        }


def _find_local_minima(data: np.ndarray, block_start: int, reach: int) -> np.ndarray:
    """Return the offsets in a block whose gear hash is the leftmost minimum within ``reach``."""
    hashes = GEAR_TABLE.take(
        data[block_start : block_start + SCAN_BYTES + 2 * reach + GEAR_WINDOW_BYTES - 1]
    )
    # Double the window each step: its hash is the first half's hash, shifted, plus the second's.
    width = 1
    while width < GEAR_WINDOW_BYTES:
        hashes = (hashes[:-width] << width) + hashes[width:]
        width *= 2
    window_min = arrays.sliding_min(hashes, reach)
    centers = hashes[reach:-reach]
    is_minimum = (centers < window_min[: len(centers)]) & (
        centers <= window_min[reach + 1 :]
    )
    return block_start + GEAR_WINDOW_BYTES - 1 + reach + np.flatnonzero(is_minimum)


def _merge_boundaries(
    boundaries: np.ndarray, cuts: np.ndarray, data: np.ndarray
) -> np.ndarray:
    """Merge ``cuts`` into sorted, unique boundaries, advancing each to a UTF-8 character start."""
    for _ in range(3):
        cuts = cuts + (data[cuts] & 0xC0 == 0x80)
    merged = np.sort(np.concatenate([boundaries, cuts]))
    return merged[arrays.run_start_mask(merged)]
