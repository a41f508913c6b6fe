"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import get_shuffle_partitions
from shoplens.sources.filesystem import TempFolder

Arguments = ParamSpec("Arguments")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Scratch tables registered with the innermost active ``scratch_scope``.
_scoped_tables: ContextVar[list[TempFolder] | None] = ContextVar(
    "scoped_tables", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out, and then uses the temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    return _create_temp_folder(spark, purpose).path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer accurate size
    statistics, so it is broadcast only when it is small. The table is deleted when the enclosing
    ``scratch_scope`` exits, or else on application exit. A partition column becomes the last column.
    """
    spark = rows.sparkSession
    folder = _create_temp_folder(spark, "rows")
    if (tables := _scoped_tables.get()) is not None:
        tables.append(folder)
    rows.write.mode("append").parquet(folder.path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_buckets(
    rows: DataFrame, partitions: int | None, keys: Sequence[str]
) -> DataFrame:
    """Materialize a DataFrame into at least ``partitions`` buckets, or unbucketed if None.

    Downstream joins and aggregations on the keys read one bucket per task and avoid a shuffle.
    Bucketing metadata lives in the catalog, so the table is registered there until it is loaded.
    """
    if not partitions:
        return materialize(rows)
    spark = rows.sparkSession
    table_name = f"shoplens_rows_{uuid4().hex}"
    folder = _create_temp_folder(spark, "rows")
    if (tables := _scoped_tables.get()) is not None:
        tables.append(folder)
    num_buckets = get_bucket_count(spark, partitions)
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    try:
        writer.saveAsTable(table_name, "parquet", path=folder.path, compression="zstd")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def get_bucket_count(spark: SparkSession, partitions: int) -> int:
    """Return at least the shuffle partition count, as joins use, to avoid reshuffling joined rows."""
    return max(partitions, get_shuffle_partitions(spark))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables that ``materialize`` created within the block when it exits."""
    tables: list[TempFolder] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.discard()


def keeps_only_result(
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to eagerly materialize its result and delete its other scratch tables."""

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, build(*args, **kwargs))

    return wrapper


def _create_temp_folder(spark: SparkSession, purpose: str) -> TempFolder:
    folder = TempFolder(spark, shared_folder(spark), f"shoplens-{purpose}")
    folder.discard_on_exit()
    return folder
