"""Utilities for running NumPy code on size-bounded Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.llm.arrays import find_runs
from shoplens.session import apply_default_config
from shoplens.sources import filesystem
from shoplens.sources.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

# Keep batches small because text takes many times more memory as word and hash arrays.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to executors, which may not have it."""
    apply_default_config(spark, ARROW_BATCH_CONF)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            archive_path = filesystem.join_path(
                create_scratch_folder(spark, "code"), "shoplens-workers.zip"
            )
            filesystem.write_bytes(spark, archive_path, _zip_library())
            spark.sparkContext.addPyFile(archive_path)
            _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty Arrow batches.

    ``func`` must yield mappings from column name to array or list.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        release_memory()
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def release_memory() -> None:
    """Return unused memory to the OS, since Arrow and NumPy cannot reuse each other's freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def iter_slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices of ``texts`` that each span at most ``max_bytes``, excluding their last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return map(slice, *find_runs((np.cumsum(sizes) - sizes) // max_bytes))


def split_batches_by_size(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``max_bytes`` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices_by_size(batch[column], max_bytes)
    )


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches."""
    carryover = None
    for batch in batches:
        combined = batch if carryover is None else pa.concat_batches([carryover, batch])
        last_group_start = find_runs(*columns_to_numpy(combined, key))[0][-1]
        carryover = combined[last_group_start:]
        if last_group_start:
            yield combined[:last_group_start]
    if carryover is not None:
        yield carryover


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    return buffer.getvalue()
