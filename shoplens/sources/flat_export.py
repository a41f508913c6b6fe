"""Reader for the shop system's flat CSV export, which uses some different table and column names."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.functions.joins import detect_hot_keys, maybe_repartition
from shoplens.functions.ranking import sort_rows
from shoplens.functions.sizing import CSV_EXPANSION_FACTOR, estimate_partitions
from shoplens.functions.windows import over
from shoplens.session import run_concurrently
from shoplens.sources.dataset import Dataset
from shoplens.sources.files import conform_to_schema, read_csv, table_path
from shoplens.sources.schemas import RAW_SCHEMAS, REPORTED_SALES_SCHEMA, build_schema

# Map warehouse table and column names to their export names, where they differ.
EXPORT_FILE_NAMES = {
    "shop_orders": "orders",
    "order_returns": "returns",
    "postal_areas": "geography",
    "daily_sales": "sales",
}
EXPORT_COLUMN_NAMES = {
    "web_traffic": {"traffic_date": "date"},
    "daily_sales": {"sales_date": "Date", "revenue": "Revenue", "cogs": "COGS"},
}
GENERATED_COLUMNS = ("line_no", "loaded_at")

POSITION_COLUMN = "_position"


def load_flat_export(
    spark: SparkSession, folder: str, line_breaks: bool = True
) -> Dataset:
    """Load the export as raw tables plus reported daily sales, splitting large files across tasks.

    Line items are numbered within each order by file position, and orders get the load timestamp.
    If no value contains a newline, set ``line_breaks=False`` to save a pass over large files.
    """
    schemas = {**RAW_SCHEMAS, "daily_sales": REPORTED_SALES_SCHEMA}
    read_tasks = {
        name: partial(_read_export_table, spark, folder, name, schema, line_breaks)
        for name, schema in schemas.items()
    }
    return Dataset(run_concurrently(spark, read_tasks))


def _read_export_table(
    spark: SparkSession, folder: str, name: str, schema: StructType, line_breaks: bool
) -> DataFrame:
    columns = [column for column in schema.names if column not in GENERATED_COLUMNS]
    column_mapping = EXPORT_COLUMN_NAMES.get(name, {})
    export_types = {
        column_mapping.get(column, column): schema[column].dataType
        for column in columns
    }
    path = table_path(folder, EXPORT_FILE_NAMES.get(name, name), "csv")
    csv_df = read_csv(
        spark, path, build_schema(**export_types), line_breaks, POSITION_COLUMN
    )
    df = csv_df.toDF(*columns, POSITION_COLUMN)
    if "line_no" in schema.names:
        df = _add_line_numbers(df)
    return conform_to_schema(
        df.selectExpr("*", "localtimestamp() AS loaded_at"), schema
    )


def _add_line_numbers(items: DataFrame) -> DataFrame:
    """Add ``line_no`` in one shuffle, or via a distributed sort if ``order_id`` has hot keys."""
    partitions = estimate_partitions(items, expansion=CSV_EXPANSION_FACTOR)
    if detect_hot_keys(items, "order_id", partitions):
        return sort_rows(items, [POSITION_COLUMN], by=["order_id"]).running_totals(
            line_no="1"
        )
    line_no_expr = f"row_number() {over(['order_id'], POSITION_COLUMN)} AS line_no"
    return maybe_repartition(items, partitions, "order_id").selectExpr(
        "*", line_no_expr
    )
