"""A Parquet table with exactly-once batch merges."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.sources import filesystem
from shoplens.sources.files import MissingTableError
from shoplens.sources.filesystem import TempFolder, join_path

logger = logging.getLogger(__name__)

PARTITION_COLUMN = "part"

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class _CommitMetadata:
    """Contents of a commit file: schema, partition expression and each partition's data folder."""

    schema: dict
    partitioning: str
    folders: dict[str, str]


class MergeTable:
    """A partitioned copy-on-write table in which each batch rewrites only the affected partitions.

    Rewritten partitions go to a new folder, then a small commit file publishes them and records the
    batch. A failure before the commit leaves the table unchanged; a batch retried after the commit
    is skipped. Assumes a single writer at a time.

    ``partitioning`` is a non-null integer SQL expression with at most a few thousand distinct
    values. It is only needed to create the table and is then read from the commit metadata.
    """

    def __init__(self, spark: SparkSession, path: str, partitioning: str = "0") -> None:
        self.spark = spark
        self.path = str(path)
        self._initial_partitioning = partitioning
        self._written: list[TempFolder] = []

    @cached_property
    def applied_batches(self) -> list[str]:
        """IDs of the merged batches, in commit order. Loaded once, then updated by ``merge``."""
        return self._committed_batches()

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        version = self._version_after(self._committed_batches())
        if version is None:
            raise MissingTableError(f"No batch has been merged into {self.path} yet")
        return self._scan(version, version.folders)

    def superseded_folders(self) -> list[str]:
        """List data folders that the table no longer references, for a retention policy to delete.

        A writer cleans up only its own folders, so those from earlier runs remain. Call this only
        while no writer is running.
        """
        version = self._version_after(self._committed_batches())
        active_folders = set(version.folders.values()) if version else set()
        names = filesystem.list_entry_names(self.spark, join_path(self.path, "data"))
        return [
            join_path(self.path, "data", name)
            for name in names
            if name not in active_folders
        ]

    def merge(self, batch_id: str, changes: DataFrame, combine: CombineFn) -> None:
        """Rewrite the partitions affected by ``changes`` with ``combine(existing, changes)``."""
        base_version = self._version_after(self.applied_batches) or _CommitMetadata(
            changes.schema.jsonValue(), self._initial_partitioning, {}
        )
        partition_expr = f"string({base_version.partitioning}) AS {PARTITION_COLUMN}"
        changes.persist()
        try:
            # A stateful query must consume its micro-batch even if the merge is then skipped.
            affected_parts = {
                row[0]
                for row in changes.selectExpr(partition_expr).distinct().collect()
            }
            if batch_id in self.applied_batches:
                logger.info("Batch %s is already in %s", batch_id, self.path)
                return
            merged_df = combine(self._scan(base_version, affected_parts), changes)
            rewritten = (
                self._write(merged_df.selectExpr("*", partition_expr))
                if affected_parts
                else {}
            )
        finally:
            changes.unpersist()
        unchanged = {
            part: folder
            for part, folder in base_version.folders.items()
            if part not in affected_parts
        }
        new_version = _CommitMetadata(
            merged_df.schema.jsonValue(),
            base_version.partitioning,
            unchanged | rewritten,
        )
        commit_path = self._commit_file(len(self.applied_batches), batch_id)
        filesystem.create_text(self.spark, commit_path, json.dumps(vars(new_version)))
        self.applied_batches.append(batch_id)
        logger.info(
            "Merged batch %s into %d partition(s) of %s",
            batch_id,
            len(affected_parts),
            self.path,
        )
        self._discard_unused(
            {*base_version.folders.values(), *new_version.folders.values()}
        )

    def _commit_file(self, commit_number: int, batch_id: str) -> str:
        return join_path(self.path, "commits", f"{commit_number:010d}_{batch_id}.json")

    def _committed_batches(self) -> list[str]:
        names = filesystem.list_entry_names(self.spark, join_path(self.path, "commits"))
        return [
            match[1]
            for name in names
            if (match := re.fullmatch(r"\d+_(.+)\.json", name))
        ]

    def _version_after(self, batch_ids: list[str]) -> _CommitMetadata | None:
        if not batch_ids:
            return None
        commit_path = self._commit_file(len(batch_ids) - 1, batch_ids[-1])
        return _CommitMetadata(
            **json.loads(filesystem.read_text(self.spark, commit_path))
        )

    def _scan(self, version: _CommitMetadata, parts: Collection[str]) -> DataFrame:
        paths = [
            join_path(self.path, "data", folder, f"{PARTITION_COLUMN}={part}")
            for part, folder in version.folders.items()
            if part in parts
        ]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = TempFolder(self.spark, join_path(self.path, "data"), "merge")
        self._written.append(folder)
        writer = (
            df.hint("rebalance", PARTITION_COLUMN)
            .write.mode("append")
            .partitionBy(PARTITION_COLUMN)
        )
        writer.parquet(folder.path, compression="zstd")
        names = filesystem.list_entry_names(self.spark, folder.path)
        prefix = f"{PARTITION_COLUMN}="
        return {
            name.removeprefix(prefix): folder.name
            for name in names
            if name.startswith(prefix)
        }

    def _discard_unused(self, active_folders: set[str]) -> None:
        """Delete this writer's folders that neither of the last two versions references."""
        for folder in [
            folder for folder in self._written if folder.name not in active_folders
        ]:
            folder.discard()
            self._written.remove(folder)
