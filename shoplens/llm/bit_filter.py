"""A bounded-size, single-hash Bloom filter for testing membership of 64-bit hashes.

There are no false negatives, and a fuller filter only has a higher false positive rate. It is
useful as a prefilter before an exact check, and stays safe to broadcast at any table size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    expr,
    getbit,
    shiftright,
    shiftrightunsigned,
    substring,
)

from shoplens.sources.scratch import materialize

# A filter has at most 2^26 bits, or 8 MB.
FILTER_BITS = 26

BITS_PER_HASH = 32


def broadcast_filter(hashes_df: DataFrame) -> Broadcast[np.ndarray]:
    """Broadcast a filter of a single-column DataFrame, for ``might_contain`` in Python workers."""
    return hashes_df.sparkSession.sparkContext.broadcast(
        _build_bitset(hashes_df).view(np.uint8)
    )


def might_contain_expr(hashes_df: DataFrame, hash_col: Column) -> Column:
    """Test whether ``hash_col`` might be in a single-column DataFrame, without a Python UDF.

    The filter is shipped with the query plan, so it is sized to the materialized table's row count.
    """
    n_bits = min((BITS_PER_HASH * (hashes_df.count() + 1)).bit_length(), FILTER_BITS)
    bitset_table = pa.table({"bytes": [_build_bitset(hashes_df, n_bits).tobytes()]})
    bitset_col = materialize(
        hashes_df.sparkSession.createDataFrame(bitset_table)
    ).scalar()
    bit_index = shiftrightunsigned(hash_col, 64 - n_bits).cast("int")
    byte = conv(
        F.hex(substring(bitset_col, shiftright(bit_index, 3) + 1, 1)), 16, 10
    ).cast("int")
    return getbit(byte, bit_index % 8) == 1


def might_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that might be in the filter."""
    bit_indices = (hashes.view(np.int64) >> (64 - FILTER_BITS)) & (2**FILTER_BITS - 1)
    return (
        bitset.take(bit_indices >> 3) >> (bit_indices & 7).astype(np.uint8)
    ) & 1 == 1


def _build_bitset(hashes_df: DataFrame, n_bits: int = FILTER_BITS) -> np.ndarray:
    """Build a bitset with a bit set for each ``n_bits``-bit hash prefix in the DataFrame."""
    bits_df = hashes_df.toDF("hash").selectExpr(
        f"shiftrightunsigned(hash, {64 - n_bits}) AS bit"
    )
    by_word = bits_df.groupBy(expr("bit DIV 64").alias("cell"))
    words = by_word.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bitset = np.zeros(2**n_bits // 64, "<i8")
    bitset[words["cell"].to_numpy()] = words["bits"].to_numpy()
    return bitset
