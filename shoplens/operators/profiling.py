"""Data profiling for arbitrary tables: row counts, nulls, duplicates and cardinality."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from shoplens.functions.expressions import (
    indicator,
    bucketize,
    literal,
    to_aliased_columns,
    percent,
    quoted,
    total,
)
from shoplens.functions.frames import create_literal_df, union_by_name, union_with_label

# Distinct counts above which a string column is classified as high or medium cardinality.
CARDINALITY_THRESHOLDS = (("HIGH", 50), ("MEDIUM", 10))


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, columns, nulls and exact duplicate rows per table, and add a ``TOTAL`` row."""
    table_stats = union_with_label(
        "table_name", {name: compute_table_stats(df) for name, df in tables.items()}
    )
    sum_exprs = {name: f"sum({name})" for name in table_stats.columns[1:]}
    return (
        table_stats.rollup("table_name")
        .agg(*to_aliased_columns(**sum_exprs))
        .fillna({"table_name": "TOTAL"})
    )


def compute_table_stats(df: DataFrame) -> DataFrame:
    """Return a one-row summary of a table's row, column, null and duplicate counts.

    ``duplicate_rows`` excludes the first occurrence of each row.
    """
    columns = [quoted(name) for name in df.columns]
    null_count_exprs = [total(f"IF({name} IS NULL, _copies, 0)") for name in columns]
    distinct_rows = df.groupBy(*columns).agg(*to_aliased_columns(_copies="count(*)"))
    return distinct_rows.agg(
        *to_aliased_columns(
            row_count=total("_copies"),
            column_count=str(len(columns)),
            null_cells=" + ".join(null_count_exprs),
            columns_with_nulls=" + ".join(
                indicator(f"{expr} > 0") for expr in null_count_exprs
            ),
            duplicate_rows=total("_copies - 1"),
        )
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Compute each column's null count and percentage in one pass, shuffling only partial counts."""
    renamed = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    non_null_counts_sql = ", ".join(f"count({name})" for name in renamed.columns)
    counts = renamed.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
    )
    return counts.selectExpr("row_count", "posexplode(filled) AS (position, n)").select(
        *to_aliased_columns(
            column_name=f"array({', '.join(map(literal, df.columns))})[position]",
            null_count="row_count - n",
            null_pct=percent("row_count - n", "row_count"),
        )
    )


def summarize_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the columns that contain nulls, with the null percentage rounded to two decimals."""
    null_counts = union_with_label(
        "table_name", {name: count_nulls(df) for name, df in tables.items()}
    )
    return null_counts.where("null_count > 0").withColumn(
        "null_pct", bround("null_pct", 2)
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each column's type, nulls, exact distinct count, cardinality class and sample value."""
    cardinality = bucketize("distinct_count", CARDINALITY_THRESHOLDS, "LOW")
    return _compute_column_stats(tables).selectExpr(
        "table_name",
        "column_name",
        "data_type",
        "row_count - null_count AS non_null_count",
        "null_count",
        f"{percent('null_count', 'row_count')} AS null_pct",
        "distinct_count",
        f"IF(data_type = 'string', {cardinality}, NULL) AS cardinality",
        "sample_value",
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column control totals to detect values lost or altered during a load.

    Uses the total length for strings, the minimum and maximum for dates, and the sum for numeric
    columns other than identifiers.
    """
    non_id_sum = F.expr(
        "IF(column_name = 'zip' OR endswith(column_name, '_id'), NULL, number_sum)"
    )
    return (
        _compute_column_stats(tables)
        .withColumn("number_sum", non_id_sum)
        .drop("data_type", "sample_value")
    )


def compute_numeric_totals(df: DataFrame) -> DataFrame:
    """Compute the row count, null count and sum of absolute values per numeric column.

    Returns one row per numeric column even if the table is empty.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    totals_sql = ", ".join(
        f"struct({literal(name)} AS column_name, count(*) AS row_count, "
        f"count(*) - count({quoted(name)}) AS null_count, "
        f"{total(f'abs(double({quoted(name)}))')} AS abs_sum)"
        for name in numeric_cols
    )
    return df.selectExpr(f"array({totals_sql}) AS totals").selectExpr("inline(totals)")


def _compute_column_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute all column statistics from a single count of each column's distinct values.

    Columns of the same data type share one shuffle across all tables, and each column of a
    columnar table is scanned once. Values are partially aggregated before the shuffle, so neither
    a frequent value nor a large table causes task skew.
    """
    column_metadata = []
    dfs_by_type = defaultdict(list)
    for table_name, df in tables.items():
        columns_by_type = defaultdict(list)
        for field in df.schema:
            columns_by_type[field.dataType].append(field.name)
        for data_type, names in columns_by_type.items():
            unpivoted = df.selectExpr(
                f"posexplode(array({', '.join(map(quoted, names))}))"
            )
            id_offset = len(column_metadata)
            dfs_by_type[data_type].append(
                unpivoted.selectExpr(f"pos + {id_offset} AS id", "col AS value")
            )
            column_metadata += [
                (id_offset + position, table_name, name, data_type.simpleString())
                for position, name in enumerate(names)
            ]
    stats = union_by_name(
        _aggregate_cell_stats(union_by_name(dfs), data_type)
        for data_type, dfs in dfs_by_type.items()
    )
    metadata_df = create_literal_df(
        stats.sparkSession,
        column_metadata,
        "id int, table_name string, column_name string, data_type string",
    )
    column_stats = metadata_df.join(stats, "id", "left").drop("id")
    return column_stats.fillna(0, ["row_count", "null_count", "distinct_count"])


def _aggregate_cell_stats(cells: DataFrame, data_type: DataType) -> DataFrame:
    def aggregate_if_type(expected_type: type[DataType], agg_expr: str) -> str:
        return agg_expr if isinstance(data_type, expected_type) else "NULL"

    return (
        cells.groupBy("id", "value")
        .count()
        .groupBy("id")
        .agg(
            *to_aliased_columns(
                row_count="sum(count)",
                null_count="sum(IF(value IS NULL, count, 0))",
                distinct_count="count(value)",
                sample_value="string(min(value))",
                text_length=f"bigint({aggregate_if_type(StringType, 'sum(length(value) * count)')})",
                number_sum=f"double({aggregate_if_type(NumericType, 'sum(double(value) * count)')})",
                min_date=f"date({aggregate_if_type(DateType, 'min(value)')})",
                max_date=f"date({aggregate_if_type(DateType, 'max(value)')})",
            )
        )
    )
