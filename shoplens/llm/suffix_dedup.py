"""Exact substring deduplication using per-shard suffix arrays.

A *window* is a fixed-length byte substring of a document. Its *anchor* (minimizer) is the minimum
hash of its byte n-grams, so identical windows have identical anchors. The pipeline has four stages:

1. Count the anchors. Windows with a unique anchor cannot be duplicates and are never sorted.
2. Partition the remaining text segments into shards. Use each shard's suffix array and longest
   common prefix (LCP) array to find duplicate windows within the shard.
3. Repartition each shard's distinct windows by anchor, preserving suffix order, then merge the
   sorted runs from all shards by binary search to find cross-shard duplicates.
4. Remove the duplicate spans.

Hashes are only used to route the work. Every removal is confirmed by a byte-level comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    pmod,
    struct,
    xxhash64,
)

from shoplens.functions.joins import lookup
from shoplens.llm import arrays
from shoplens.llm.corpus import doc_order, select_with_doc_key, store, text_bytes
from shoplens.llm.spans import remove_spans
from shoplens.llm.suffix_array import compute_lcp_array, merge_runs, build_suffix_array
from shoplens.llm.workers import (
    Batches,
    Columns,
    map_batches,
    columns_to_numpy,
    split_batches_by_size,
)
from shoplens.sources.scratch import keeps_only_result

MIN_LENGTH, MAX_LENGTH = 8, 4096

# Bytes of text a task scans, sorts and merges at a time, and the maximum segment size in a shard.
SCAN_BYTES = 1 << 15
SHARD_BYTES = 1 << 19
MERGE_BYTES = 1 << 18
SEGMENT_BYTES = 1 << 16

# Anchors above this count are hot keys: their segments are salted and their windows routed by content.
HOT_ANCHOR_THRESHOLD = 2048

POSITION_SCHEMA = "doc_order long, doc_key long, start int"
SEGMENT_SCHEMA = (
    f"{POSITION_SCHEMA}, text binary, anchor long, count long, hot array<long>"
)
SPAN_SCHEMA = f"{POSITION_SCHEMA}, stop int"
SORTED_RUN_SCHEMA = f"{SPAN_SCHEMA}, anchor long, text binary, suffixes array<short>"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor, as byte offsets into a batch."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, hot_count: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by document id, then by offset. Substrings may overlap, never cross
    documents, and are matched against the original input. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` ranges, and the ``kept`` bytes,
    which may begin or end mid-character. ``hot_count`` only affects partitioning.

    Nothing is removed from null or empty texts, or those shorter than ``length``. Long texts are
    split across shards. Duplicate rows count as one document and are not matched against each
    other. Null ids sort last, texts with the same id are ordered by hash, other columns are
    ignored, and empty input returns no rows.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from {MIN_LENGTH} to {MAX_LENGTH} bytes")
    texts = select_with_doc_key(docs, text_bytes().alias("text"))
    return remove_spans(texts, _find_duplicate_spans(texts, length, hot_count))


@keeps_only_result
def _find_duplicate_spans(texts: DataFrame, length: int, hot_count: int) -> DataFrame:
    candidates = texts.join(
        _find_shared_anchors(texts, length).hint("merge"), "doc_key"
    )
    segments = map_batches(
        candidates.select(doc_order(), "doc_key", "text", "shared"),
        partial(_extract_candidate_segments, length=length, hot_count=hot_count),
        SEGMENT_SCHEMA,
    )
    # Copies of a passage usually share their minimum anchor, which co-locates them in one shard.
    salt = pmod("doc_key", ceil(col("count") * F.length("text") / SEGMENT_BYTES))
    shards = segments.repartition("anchor", salt).sortWithinPartitions("anchor")
    shard_results = store(
        map_batches(shards, partial(_sort_shards, length=length), SORTED_RUN_SCHEMA)
    )

    route = coalesce("anchor", xxhash64("text"))
    runs = (
        shard_results.where("text IS NOT NULL")
        .withColumn("route", route)
        .drop("anchor", "stop")
    )
    routed_runs = runs.repartition("route").sortWithinPartitions("route")
    cross_shard_spans = map_batches(
        routed_runs, partial(_merge_shards, length=length), SPAN_SCHEMA
    )
    return (
        shard_results.where("text IS NULL")
        .select(cross_shard_spans.columns)
        .union(store(cross_shard_spans))
    )


@keeps_only_result
def _find_shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's anchors that occur more than once in the corpus, with their counts."""
    doc_anchors = store(
        map_batches(
            texts.select("doc_key", "text"),
            partial(_extract_anchors, length=length),
            "doc_key long, anchor long, count long",
        )
    )
    shared_anchors = (
        doc_anchors.groupBy("anchor")
        .agg(F.sum("count").alias("count"))
        .where("count > 1")
    )
    shared_doc_anchors = lookup(
        doc_anchors.drop("count"), store(shared_anchors), "anchor", "inner"
    )
    anchor_set = collect_set(struct("anchor", "count")).alias("shared")
    return store(shared_doc_anchors.groupBy("doc_key").agg(anchor_set))


def _extract_anchors(batches: Batches, length: int) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, "text", SHARD_BYTES):
        anchor_runs = _compute_window_anchors(
            *arrays.flatten_bytes(batch["text"]), length
        )
        run_starts, run_ends = arrays.find_runs(anchor_runs.rows, anchor_runs.anchors)
        yield {
            "doc_key": batch["doc_key"].take(anchor_runs.rows[run_starts]),
            "anchor": anchor_runs.anchors[run_starts],
            "count": run_ends - run_starts,
        }


def _extract_candidate_segments(
    batches: Batches, length: int, hot_count: int
) -> Iterator[Columns]:
    """Yield the text segments in which every window has a shared anchor."""
    for batch in split_batches_by_size(batches, "text", SHARD_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        anchor_runs = _compute_window_anchors(data, offsets, length)
        shared_anchors, shared_counts = (
            field.to_numpy() for field in batch["shared"].flatten().flatten()
        )
        shared_anchors, first_idx = np.unique(shared_anchors, return_index=True)
        anchor_idx = np.searchsorted(shared_anchors, anchor_runs.anchors)
        is_shared = shared_anchors.take(anchor_idx, mode="clip") == anchor_runs.anchors
        rows, starts, stops, anchors, anchor_idx = (
            field[is_shared] for field in (*anchor_runs, anchor_idx)
        )
        counts = shared_counts[first_idx]

        run_starts, run_ends = arrays.find_consecutive_runs(
            np.flatnonzero(is_shared), rows, (starts - offsets[rows]) // SEGMENT_BYTES
        )
        segment_ids = np.repeat(np.arange(len(run_starts)), run_ends - run_starts)
        min_anchor_idx = np.minimum.reduceat(anchor_idx, run_starts)
        is_hot = counts[anchor_idx] > hot_count
        yield {
            **_build_position_columns(
                batch, rows[run_starts], starts[run_starts] - offsets[rows[run_starts]]
            ),
            "text": arrays.extract_byte_ranges(
                data, starts[run_starts], stops[run_ends - 1] + length - 1
            ),
            "anchor": shared_anchors[min_anchor_idx],
            "count": counts[min_anchor_idx],
            "hot": arrays.to_list_array(
                anchors[is_hot], segment_ids[is_hot], len(run_starts)
            ),
        }


def _sort_shards(batches: Batches, length: int) -> Iterator[Columns]:
    """Yield each shard's internal duplicate spans, then its distinct windows as sorted runs."""
    for shard in split_batches_by_size(batches, "text", SHARD_BYTES):
        data, offsets = arrays.flatten_bytes(shard["text"])
        doc_orders, doc_keys, segment_starts = columns_to_numpy(
            shard, "doc_order", "doc_key", "start"
        )
        shifts = segment_starts - offsets[:-1]
        row_by_byte = np.repeat(np.arange(shard.num_rows), np.diff(offsets))

        suffix_array = build_suffix_array(data, length)
        prefix_ids = np.cumsum(compute_lcp_array(data, suffix_array, length) < length)
        is_window = suffix_array + length <= offsets[1:][row_by_byte[suffix_array]]
        windows = suffix_array[is_window]
        run_starts, run_ends = arrays.find_runs(prefix_ids[is_window])
        base_positions = (arrays.dense_ranks(doc_orders, doc_keys) << 32) + shifts
        positions = base_positions[row_by_byte[windows]] + windows
        is_duplicate = positions > np.repeat(
            np.minimum.reduceat(positions, run_starts), run_ends - run_starts
        )

        duplicates = np.sort(windows[is_duplicate])
        run_starts, run_ends = arrays.find_consecutive_runs(duplicates)
        rows = row_by_byte[duplicates[run_starts]]
        yield {
            **_build_position_columns(
                shard, rows, duplicates[run_starts] + shifts[rows]
            ),
            "stop": duplicates[run_ends - 1] + shifts[rows] + length,
            **dict.fromkeys(("anchor", "text", "suffixes"), [None] * len(rows)),
        }
        yield _pack_sorted_runs(shard, windows[~is_duplicate], length)


def _pack_sorted_runs(
    shard: pa.RecordBatch, windows: np.ndarray, length: int
) -> Columns:
    """Pack suffix-ordered windows into runs of adjacent windows that share an anchor.

    Overlapping bytes are stored once per run. A window with a hot anchor forms its own run with a
    null anchor, so that it is routed by content instead.
    """
    data, offsets = arrays.flatten_bytes(shard["text"])
    anchor_runs = _compute_window_anchors(data, offsets, length)
    is_hot = np.isin(anchor_runs.anchors, shard["hot"].flatten().to_numpy())
    window_starts = np.sort(windows)
    anchor_idx = np.searchsorted(anchor_runs.starts, window_starts, "right") - 1
    run_starts, run_ends = arrays.find_consecutive_runs(
        window_starts, anchor_idx, window_starts * is_hot[anchor_idx]
    )
    starts = window_starts[run_starts]
    stops = window_starts[run_ends - 1] + length
    anchor_idx = anchor_idx[run_starts]
    run_by_byte = np.zeros(len(data), np.int64)
    run_by_byte[window_starts] = np.repeat(
        np.arange(len(run_starts)), run_ends - run_starts
    )
    sort_keys = np.sort(run_by_byte[windows] << 32 | np.arange(len(windows)))
    run_ids = sort_keys >> 32
    windows_by_run = windows[sort_keys & 0xFFFFFFFF]
    rows = anchor_runs.rows[anchor_idx]
    shifts = shard["start"].to_numpy()[rows] - offsets[rows]
    return {
        **_build_position_columns(shard, rows, starts + shifts),
        "stop": stops + shifts,
        "anchor": pa.array(anchor_runs.anchors[anchor_idx], mask=is_hot[anchor_idx]),
        "text": arrays.extract_byte_ranges(data, starts, stops),
        "suffixes": arrays.to_list_array(
            (windows_by_run - starts[run_ids]).astype(np.int16), run_ids, len(rows)
        ),
    }


def _merge_shards(batches: Batches, length: int) -> Iterator[Columns]:
    """Yield the spans that duplicate a window in another shard.

    Only the merged run for the last routing key is carried over between batches, so each window is
    held in memory once, regardless of how many shards contain it.
    """
    carryover = None
    for batch in split_batches_by_size(
        map(_filter_merge_candidates, batches), "text", MERGE_BYTES
    ):
        data, offsets = arrays.flatten_bytes(batch["text"])
        suffixes, run_offsets = arrays.flatten_lists(batch["suffixes"])
        run_ids = np.repeat(np.arange(batch.num_rows), np.diff(run_offsets))
        column_names = ("route", "doc_order", "doc_key", "start")
        windows = {name: batch[name].to_numpy()[run_ids] for name in column_names}
        windows["start"] += suffixes
        windows["run"] = run_ids
        windows["text"] = sliding_window_view(data, length)[offsets[run_ids] + suffixes]
        if carryover:
            windows = {
                name: np.concatenate([carryover[name], windows[name]])
                for name in windows
            }

        doc_ranks = arrays.dense_ranks(windows["doc_order"], windows["doc_key"])
        positions = doc_ranks << 32 | windows["start"]
        merged, duplicates = merge_runs(
            windows["text"], windows["route"], windows["run"], positions
        )
        last_route_idx = merged[windows["route"][merged] == windows["route"][-1]]
        carryover = {name: column[last_route_idx] for name, column in windows.items()}
        carryover["run"][:] = -1

        duplicates = duplicates[np.argsort(positions[duplicates])]
        run_starts, run_ends = arrays.find_consecutive_runs(positions[duplicates])
        yield {
            **{
                name: windows[name][duplicates[run_starts]]
                for name in ("doc_order", "doc_key", "start")
            },
            "stop": windows["start"][duplicates[run_ends - 1]] + length,
        }


def _filter_merge_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep runs that share a routing key, plus boundary runs that may match in another batch."""
    route_changes = np.diff(batch["route"].to_numpy()) != 0
    is_singleton = np.append(False, route_changes) & np.append(route_changes, False)
    return batch.filter(~is_singleton)


def _compute_window_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> _AnchorRuns:
    """Compute anchors for all windows that do not cross a text boundary in ``offsets``."""
    n_windows = len(data) - length + 1
    blocks = [
        _scan(data, block_start, length)
        for block_start in range(0, n_windows, SCAN_BYTES)
    ]
    starts, anchor_positions, anchors = np.hstack([np.zeros((3, 0), np.int64), *blocks])
    is_run_start = arrays.run_start_mask(anchor_positions)
    starts = starts[is_run_start]
    anchors = anchors[is_run_start]
    stops = np.append(starts[1:], n_windows)

    low, high = offsets[:-1], offsets[1:] - length + 1
    rows = np.flatnonzero(low < high)
    first_idx = np.searchsorted(starts, low[rows], "right") - 1
    end_idx = np.searchsorted(starts, high[rows])
    rows = np.repeat(rows, end_idx - first_idx)
    run_idx = arrays.concat_ranges(first_idx, end_idx)
    clipped_bounds = np.maximum(starts[run_idx], low[rows]), np.minimum(
        stops[run_idx], high[rows]
    )
    return _AnchorRuns(rows, *clipped_bounds, anchors[run_idx])


def _scan(data: np.ndarray, block_start: int, length: int) -> np.ndarray:
    """Return the window offset, anchor position and anchor hash at each anchor change in a block."""
    gram_bytes = 8 * min(max(length // 32, 1), 3)
    block = data[block_start : block_start + SCAN_BYTES + length - 1]
    words = arrays.sliding_uint64_view(block)
    n_grams = len(block) - gram_bytes + 1
    hashes = arrays.combine_hashes(
        *(words[i : i + n_grams] for i in range(0, gram_bytes, 8))
    )
    hashes = hashes.view(np.int64)
    # Pack the position into the low bits so the minimum also gives its index (leftmost on ties).
    position_mask = 2 * SCAN_BYTES - 1
    packed_hashes = hashes & ~position_mask | np.arange(n_grams)
    window_minima = arrays.sliding_min(packed_hashes, length - gram_bytes + 1)
    run_starts = np.flatnonzero(arrays.run_start_mask(window_minima))
    anchor_positions = window_minima[run_starts] & position_mask
    return np.stack(
        [
            block_start + run_starts,
            block_start + anchor_positions,
            hashes[anchor_positions],
        ]
    )


def _build_position_columns(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray
) -> Columns:
    doc_columns = {name: batch[name].take(rows) for name in ("doc_order", "doc_key")}
    return {**doc_columns, "start": starts}
