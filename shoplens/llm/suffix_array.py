"""Build the suffix array and LCP array of a shard, and merge sorted runs of suffixes."""

from __future__ import annotations

import numpy as np

from shoplens.llm.arrays import sliding_uint64_view, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
RANK_BITS = 21
MAX_SHARD_BYTES = (1 << RANK_BITS) - 1

# The initial sort compares this many bytes, using nine bits each so that end-of-text sorts first.
INITIAL_SORT_DEPTH = 4

# Kasai's algorithm is sequential, so it is vectorized across lanes of this length. The length is
# odd because a power-of-two stride would make the lanes compete for the same cache lines.
LANE_BYTES = 151


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses the prefix doubling of Larsson and Sadakane (2007): each group of tied suffixes is refined
    by the rank of the bytes that follow, and singleton groups are skipped in later rounds.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds {MAX_SHARD_BYTES} bytes at most, not {size}")
    symbols = np.pad(text.astype(np.int64) + 1, (0, INITIAL_SORT_DEPTH))
    keys = np.zeros(size, np.int64)
    for shift in range(INITIAL_SORT_DEPTH):
        keys = keys << 9 | symbols[shift : shift + size]
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    sorted_depth = INITIAL_SORT_DEPTH
    while True:
        # Once groups are small the keys are nearly sorted, which only the stable sort exploits.
        packed = keys << RANK_BITS | suffixes
        packed.sort(stable=sorted_depth > 2 * INITIAL_SORT_DEPTH)
        suffix_array[slots] = suffixes = packed & MAX_SHARD_BYTES
        is_group_start = run_start_mask(packed >> RANK_BITS)
        if sorted_depth >= depth or is_group_start.all():
            return suffix_array
        rank[suffixes] = group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = group_ranks[is_tied] << RANK_BITS | rank.take(
            suffixes + sorted_depth, mode="clip"
        )
        sorted_depth *= 2


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, capped at ``limit``.

    As in Kasai et al. (2001), suffixes are visited in text order, and each comparison resumes from
    the previous LCP minus one. The result is in ``suffix_array`` order.
    """
    size = len(text)
    words = sliding_uint64_view(np.pad(text, (0, 8)))
    rank = np.full(size + 2, -1, np.int32)
    rank[suffix_array] = np.arange(size, dtype=np.int32)
    predecessors = np.append(size, suffix_array).take(rank[:size])
    # Suffixes tied to the sorted depth may swap order one byte later; the LCP then restarts at 0.
    is_order_preserved = rank.take(predecessors + 1) < rank[1:-1]
    lengths = np.zeros(size, np.min_scalar_type(limit))
    carried_lcp = np.zeros(size // LANE_BYTES + 1, np.int64)
    for step in range(min(LANE_BYTES, size)):
        lanes = slice(step, size, LANE_BYTES)
        starts = np.arange(step, size, LANE_BYTES)
        prev_starts = predecessors[lanes].copy()
        max_lcp = np.minimum(limit, size - np.maximum(starts, prev_starts))
        lcp = carried_lcp[: len(starts)]
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            matched = lcp[active]
            diff_bits = words.take(starts[active] + matched) ^ words.take(
                prev_starts[active] + matched
            )
            matched += np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
            lcp[active] = matched
            active = active[(diff_bits == 0) & (matched < max_lcp[active])]
        lengths[lanes] = lcp = np.minimum(lcp, max_lcp)
        carried_lcp = np.maximum(lcp - 1, 0) * is_order_preserved[lanes]
    return lengths.take(suffix_array)


def merge_runs(
    strings: np.ndarray,
    group_ids: np.ndarray,
    run_ids: np.ndarray,
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's sorted runs of distinct strings pairwise, using binary search.

    ``strings`` has one row of bytes per string, with groups and their runs contiguous. Equal
    strings are deduplicated by keeping the smallest position. Returns the indices of the retained
    rows, as one sorted run per group, and of the duplicates dropped for a smaller position.
    """
    rows = np.arange(len(strings))
    merged, duplicates = [rows[:0]], [rows[:0]]
    while len(rows):
        run_ids = np.cumsum(run_start_mask(run_ids))
        is_group_start = run_start_mask(group_ids[rows])
        group_index = np.cumsum(is_group_start) - 1
        run_index = run_ids - run_ids[is_group_start][group_index]
        needs_merge = (np.bincount(group_index, run_index) > 0)[group_index]
        merged.append(rows[~needs_merge])
        is_left = needs_merge & (run_index % 2 == 0)
        is_right = run_index % 2 == 1
        left = rows[is_left]
        left_pair_ids = run_ids[is_left]
        right = rows[is_right]
        right_pair_ids = run_ids[is_right] - 1
        left_keys = _build_sort_keys(left_pair_ids, strings[left])
        right_keys = _build_sort_keys(right_pair_ids, strings[right])
        slots = np.searchsorted(left_keys, right_keys)
        is_new = left_keys.take(slots, mode="clip") != right_keys
        existing = left[slots[~is_new]]
        incoming = right[~is_new]
        duplicates += [
            existing[positions[incoming] < positions[existing]],
            incoming[positions[existing] < positions[incoming]],
        ]
        left[slots[~is_new]] = np.where(
            positions[incoming] < positions[existing], incoming, existing
        )
        rows = np.insert(left, slots[is_new], right[is_new])
        run_ids = np.insert(left_pair_ids, slots[is_new], right_pair_ids[is_new])
    return np.concatenate(merged), np.concatenate(duplicates)


def _build_sort_keys(pair_ids: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Prefix each string with the id of its run pair, so one binary search covers all pairs."""
    keys = np.hstack([pair_ids.astype(">u4").view(np.uint8).reshape(-1, 4), strings])
    return keys.view(f"S{keys.shape[1]}").ravel()
