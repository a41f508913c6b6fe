"""Remove byte ranges from documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct

from shoplens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
)
from shoplens.llm.bit_filter import FILTER_BITS, might_contain_expr
from shoplens.llm.corpus import doc_order, store
from shoplens.llm.workers import Batches, Columns, map_batches

RANGES_TYPE = "array<struct<start: long, stop: long>>"
REMOVED_RANGES_SCHEMA = f"doc_key long, doc_order long, removed {RANGES_TYPE}"
TRIMMED_TEXT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, removed {RANGES_TYPE}, kept binary"
)

# Above this many affected texts, the key filter is too saturated to justify a second scan.
MAX_FILTERED_TEXTS = 2**FILTER_BITS


def remove_spans(texts: DataFrame, spans: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Merge each text's spans and remove the resulting ranges of at least ``min_bytes`` bytes.

    ``texts`` has ``doc_id``, ``doc_key`` and binary ``text``. ``spans`` has ``doc_order``,
    ``doc_key``, ``start`` and ``stop``, and its ranges may overlap or repeat. The merged ranges are
    materialized first, so that a bit filter can let unaffected texts skip the shuffle.
    """
    spans_by_text = spans.groupBy("doc_key", "doc_order").agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    merged = map_batches(
        spans_by_text,
        partial(_find_long_runs, min_bytes=min_bytes),
        REMOVED_RANGES_SCHEMA,
    )
    removals = store(merged.where("size(removed) > 0"))
    is_candidate = lit(True)
    if removals.count() <= MAX_FILTERED_TEXTS:
        is_candidate = might_contain_expr(removals.select("doc_key"), col("doc_key"))

    candidates = texts.where(is_candidate).select("*", doc_order())
    # Force a sort-merge join: the optimizer may underestimate large arrays and broadcast them.
    joined = candidates.join(removals.hint("merge"), ["doc_key", "doc_order"], "left")
    trimmed = map_batches(
        joined.select("doc_id", "text", "removed"), _remove_ranges, TRIMMED_TEXT_SCHEMA
    )
    unchanged = texts.where(~is_candidate).selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "0L AS n_removed",
        f"CAST(array() AS {RANGES_TYPE}) AS removed",
        "text AS kept",
    )
    return trimmed.unionByName(unchanged)


def _find_long_runs(batches: Batches, min_bytes: int) -> Iterator[Columns]:
    for batch in batches:
        rows, starts, stops = _merge_overlapping_spans(batch["spans"])
        is_long_enough = stops - starts >= min_bytes
        runs = pa.StructArray.from_arrays([starts, stops], ["start", "stop"]).filter(
            is_long_enough
        )
        yield {
            "doc_key": batch["doc_key"],
            "doc_order": batch["doc_order"],
            "removed": to_list_array(runs, rows[is_long_enough], batch.num_rows),
        }


def _remove_ranges(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        rows, starts, stops = _merge_overlapping_spans(batch["removed"])
        boundaries = (offsets[rows, None] + np.column_stack([starts, stops])).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        n_removed = np.bincount(rows, stops - starts, batch.num_rows).astype(np.int64)
        removed = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "removed": to_list_array(removed, rows, batch.num_rows),
            "kept": to_binary_array(
                data[keep_mask], offsets - sizes_to_offsets(n_removed)
            ),
        }


def _merge_overlapping_spans(
    spans: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, returning the row index, start and stop of each."""
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    # Pack the row index into the high bits so that all rows are merged in a single pass.
    starts, stops = (
        np.sort(rows << 32 | field.to_numpy()) for field in spans.flatten().flatten()
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF
