"""Size checks based on Spark's plan statistics, which require no scan of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import get_shuffle_partitions

# Minimum ratio of in-memory size (in a task's sorts and hash tables) to Parquet size.
MEMORY_EXPANSION_FACTOR = 64

# The same ratio for CSV, which is about four times as large as Parquet.
CSV_EXPANSION_FACTOR = MEMORY_EXPANSION_FACTOR // 4

# Beyond this many partitions, tracking shuffle blocks costs more than letting tasks spill.
MAX_PARTITIONS = 50_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an overestimate after joins."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def fits_in_task_memory(rows: DataFrame) -> bool:
    """Return whether a hash table of all the rows fits in one task's memory."""
    return estimate_size_bytes(rows) * MEMORY_EXPANSION_FACTOR <= get_max_split_bytes(
        rows.sparkSession
    )


def estimate_partitions(
    *dfs: DataFrame, expansion: int = MEMORY_EXPANSION_FACTOR
) -> int | None:
    """Estimate the partition count needed for each partition to fit in task memory.

    By default, Spark splits scans and coalesces shuffle partitions by compressed size, so a task
    that keeps state per order or line uses more memory as the input grows. This estimate scales
    with the largest source table. Returns None if one partition per core is sufficient.
    """
    spark = dfs[0].sparkSession
    n_partitions = (
        max(map(_largest_scan_bytes, dfs)) * expansion // get_max_split_bytes(spark)
    )
    if n_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return None
    return min(n_partitions, max(MAX_PARTITIONS, get_shuffle_partitions(spark)))


def estimate_join_partitions(fact_df: DataFrame, dimension_df: DataFrame) -> int | None:
    """Return ``estimate_partitions`` for the fact table, or None if a broadcast join applies."""
    return None if can_broadcast(dimension_df) else estimate_partitions(fact_df)


def get_max_split_bytes(spark: SparkSession) -> int:
    """The most of a file that one task should read: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Estimate the input split size for a scan of ``total_bytes``."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    return min(
        get_max_split_bytes(spark), sql_conf.filesOpenCostInBytes() + bytes_per_core
    )


def _largest_scan_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the plan's largest source, ignoring those of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return max((size for size in sizes if size < default_size), default=0)
