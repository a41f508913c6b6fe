"""CSV and Parquet readers and writers for individual tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from functools import lru_cache, partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.functions.expressions import to_aliased_columns, quoted
from shoplens.session import run_concurrently
from shoplens.sources import filesystem
from shoplens.sources.csv_records import (
    SCAN_ORDER,
    has_multiline_records,
    is_splittable,
    needs_parallel_read,
    parse_records,
    read_records,
)

logger = logging.getLogger(__name__)

# RFC 4180 quoting, preserving leading and trailing whitespace and microsecond precision.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Cap file size so exports can be read in parallel without scanning for multiline values.
CSV_ROWS_PER_FILE = 2_000_000

# Written to a Parquet table's folder last, so it also serves as a completion marker.
SCHEMA_FILE = "_schema.json"


class MissingTableError(FileNotFoundError):
    """Raised when a table or a folder of tables is missing or only partially written."""


class MissingColumnError(ValueError):
    """Raised when a stored table is missing columns declared in its schema."""


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return a table's path under ``folder``, which may be a file or a folder of part files."""
    return filesystem.join_path(folder, f"{name}.{file_format}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = True,
    position: str | None = None,
) -> DataFrame:
    """Read CSV with a header row, treating empty fields as null and splitting large files.

    With a schema, columns are matched by name, and a missing column or malformed value raises an
    error. Without one, types are inferred in an extra pass. ``position`` names an optional extra
    column that sorts rows by file name, then by position within the file.

    Large files are first scanned for multiline values. If any are found and a file exceeds the
    maximum split size, the lines are staged in a scratch table. If no value contains a line break,
    pass ``line_breaks=False`` to skip the scan.
    """
    if not filesystem.exists(spark, path):
        raise MissingTableError(f"Missing table {path}")
    header = _csv_reader(spark).csv(path).columns
    file_schema = None
    if schema is not None:
        _require_columns(path, schema, header)
        declared_types = {field.name: field.dataType for field in schema}
        column_types = [declared_types.get(name, StringType()) for name in header]
        file_schema = StructType(list(map(StructField, header, column_types)))
        line_breaks = line_breaks and StringType() in column_types
    can_split = not line_breaks or is_splittable(spark, path)
    use_multiline = line_breaks and (
        not can_split or has_multiline_records(spark, path)
    )
    if use_multiline and can_split and needs_parallel_read(spark, path):
        df = parse_records(read_records(spark, path), header, file_schema, CSV_DIALECT)
    else:
        options = (
            {"inferSchema": True} if file_schema is None else {"enforceSchema": False}
        )
        parsed = _csv_reader(spark).csv(
            path, file_schema, multiLine=use_multiline, **options
        )
        df = parsed.select(struct("*"), struct(*to_aliased_columns(**SCAN_ORDER)))
    data_cols = [
        col("fields")[name].alias(name) for name in (schema.names if schema else header)
    ]
    position_cols = [col("position").alias(position)] if position else []
    return df.toDF("fields", "position").select(*data_cols, *position_cols)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, overwriting any previous export."""
    rows.write.mode("overwrite").options(
        **CSV_DIALECT,
        emptyValue="",
        timestampNTZFormat=CSV_TIMESTAMP_FORMAT,
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
    ).csv(path)
    logger.info("Exported %s", path)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet from any producer; with a schema, require its columns and cast to its types."""
    version = filesystem.get_path_version(spark, path)
    if version is None:
        raise MissingTableError(f"Missing table {path}")
    # Bypass the cache on object stores that report no modification time or size for folders.
    stored_schema = (
        _get_cached_schema(spark, path, version)
        if any(version)
        else _get_stored_schema(spark, path)
    )
    df = spark.read.schema(stored_schema).parquet(path)
    if schema is None or stored_schema == schema:
        return df
    _require_columns(path, schema, stored_schema.names)
    return conform_to_schema(df, schema)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in schema order and cast to the declared types."""
    return rows.selectExpr(
        *(
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def store_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ZSTD-compressed Parquet and return the stored table."""
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    filesystem.create_text(
        spark, filesystem.join_path(path, SCHEMA_FILE), rows.schema.json()
    )
    logger.info("Stored %s", path)
    return _read_with_schema(spark, path, rows.schema)


def store_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write multiple tables to one folder concurrently."""
    write_actions = {
        name: partial(store_table, df, table_path(folder, name))
        for name, df in tables.items()
    }
    return run_concurrently(spark, write_actions)


def load_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``store_table``, raising if the write did not complete."""
    schema_path = filesystem.join_path(path, SCHEMA_FILE)
    if not filesystem.exists(spark, schema_path):
        raise MissingTableError(
            f"Table {path} is missing or was not written to the end"
        )
    schema = StructType.fromJson(json.loads(filesystem.read_text(spark, schema_path)))
    return _read_with_schema(spark, path, schema)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**CSV_DIALECT, mode="FAILFAST")


def _read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    # Spark moves partition columns to the end, so restore the declared column order.
    return df if df.columns == schema.names else df.select(*map(quoted, schema.names))


def _get_stored_schema(spark: SparkSession, path: str) -> StructType:
    if filesystem.has_uncommitted_write(spark, path):
        raise MissingTableError(
            f"Table {path} is being written, or was not written to the end"
        )
    return spark.read.parquet(path).schema


@lru_cache(maxsize=256)
def _get_cached_schema(
    spark: SparkSession, path: str, version: tuple[int, int]
) -> StructType:
    """Return the schema, cached per table version since reading a footer triggers a Spark job."""
    return _get_stored_schema(spark, path)


def _require_columns(
    path: str, schema: StructType, actual_columns: Sequence[str]
) -> None:
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise MissingColumnError(
            f"Table {path} lacks the column(s) {', '.join(missing)}"
        )
