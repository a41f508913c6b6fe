"""Read tables as file streams and merge streams into stored tables."""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Callable, Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.sizing import estimate_size_bytes
from shoplens.session import default_settings
from shoplens.sources import filesystem
from shoplens.sources.files import conform_to_schema, read_parquet, table_path
from shoplens.sources.filesystem import TempFolder, join_path
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.streaming.merge_table import CombineFn, MergeTable

Trigger = Mapping[str, object]

# Process all available data, then stop. ``{"processingTime": "5 minutes"}`` keeps a stream running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Rows can be arbitrarily late, so state never expires and must be stored on disk, not on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A micro-batch reads whole files up to this total size, which bounds reprocessing after a failure.
BATCH_BYTES = 64 << 30

# Minimum number of micro-batches per replay, and maximum number of rows per replay file.
REPLAY_BATCHES = 3
REPLAY_FILE_ROWS = 5_000_000

_config_lock = threading.Lock()


def read_feed(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that land in a folder, cast to the declared schema of a raw table.

    All files must use the same column types, which are inferred from the existing files.
    """
    declared_schema, folder = RAW_SCHEMAS[table_name], str(folder)
    has_files = any(
        name[0] not in "._" for name in filesystem.list_entry_names(spark, folder)
    )
    file_schema = spark.read.parquet(folder).schema if has_files else declared_schema
    reader = spark.readStream.schema(file_schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return conform_to_schema(reader.parquet(folder), declared_schema)


def replay_table(
    spark: SparkSession,
    raw_dir: str,
    table_name: str,
    work_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a static raw table as a stream of size-bounded micro-batches, as in a backfill.

    A file cannot span micro-batches, so the table is first staged as smaller files in ``work_dir``.
    Later calls reuse those files to resume, and raise ``ValueError`` if the table has changed.
    """
    path = table_path(raw_dir, table_name)
    manifest_path = join_path(work_dir, "replay", f"{table_name}.json")
    source_df = read_parquet(spark, path)
    file_listing = repr(
        (sorted(source_df.inputFiles()), estimate_size_bytes(source_df))
    )
    fingerprint = sha256(file_listing.encode()).hexdigest()
    if not filesystem.exists(spark, manifest_path):
        df = read_parquet(spark, path, RAW_SCHEMAS[table_name])
        staging_folder = TempFolder(spark, join_path(work_dir, "replay"), table_name)
        rows_per_file = min(math.ceil(df.count() / REPLAY_BATCHES), REPLAY_FILE_ROWS)
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
            staging_folder.path
        )
        filesystem.create_text(
            spark,
            manifest_path,
            json.dumps({"source": fingerprint, "folder": staging_folder.name}),
        )
    manifest = json.loads(filesystem.read_text(spark, manifest_path))
    if manifest["source"] != fingerprint:
        raise ValueError(f"{path} has changed since its replay into {work_dir} began")
    folder = join_path(work_dir, "replay", manifest["folder"])
    size_bytes = estimate_size_bytes(
        spark.read.schema(RAW_SCHEMAS[table_name]).parquet(folder)
    )
    return read_feed(
        spark, folder, table_name, min(size_bytes // REPLAY_BATCHES + 1, batch_bytes)
    )


def merge_stream(
    stream: DataFrame,
    table: MergeTable,
    reduce_batch: Callable[[DataFrame], DataFrame],
    combine: CombineFn,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that reduces each micro-batch to its changes and merges them into a table.

    The checkpoint is stored inside the table's folder, so the two are always kept or deleted
    together, and restarting on the same folder resumes from the checkpoint.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(str(batch_id), reduce_batch(batch_df), combine)

    # The query copies the state store config on start, so it only needs to be set until then.
    with _config_lock, default_settings(table.spark, STATE_STORE_CONFIG):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", join_path(table.path, "checkpoint"))
            .foreachBatch(merge_batch)
            .trigger(**trigger)
            .start()
        )
