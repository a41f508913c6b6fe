"""Vectorized run, range and window operations on flat arrays, for processing texts in batches."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets."""
    large_binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping ranges of ``data`` as an Arrow binary array."""
    content = data.tobytes()
    slices = map(slice, starts.tolist(), stops.tolist())
    return pa.array([content[byte_range] for byte_range in slices], pa.binary())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists, and their offsets."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group values into ``n_rows`` lists by ``row_indices``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of elements with equal keys."""
    boundaries = np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))
    return boundaries[:-1], boundaries[1:]


def find_consecutive_runs(
    values: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``find_runs``, but also require ``values`` to increment by one within a run."""
    return find_runs(values - np.arange(len(values)), *keys)


def dense_ranks(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based dense rank, with the first key as the primary sort key."""
    order = np.lexsort(keys[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(*(key[order] for key in keys))) - 1
    return ranks


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def combine_hashes(*parts: np.ndarray) -> np.ndarray:
    """Combine equal-length unsigned arrays element-wise into 64-bit hashes."""
    hashes = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        hashes += part
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def polynomial_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute Karp-Rabin hashes of ranges of unsigned values, using prefix sums."""
    powers, inverse_powers = _power_tables(len(values).bit_length())
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
    return (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word at every byte offset except the last seven."""
    return np.ndarray(
        (len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)
    ).copy()


@cache
def _power_tables(bits: int) -> tuple[np.ndarray, ...]:
    bases = (int(HASH_MULTIPLIER), pow(int(HASH_MULTIPLIER), -1, 2**64))
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)
