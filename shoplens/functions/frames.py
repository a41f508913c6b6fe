"""Helpers for creating, reshaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, asc_nulls_last, expr, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from shoplens.functions.expressions import round_for_comparison, literal, quoted


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, adding a leading column that identifies the source of each row."""
    return union_by_name(
        df.selectExpr(f"{literal(label)} AS {label_col}", "*")
        for label, df in dfs_by_label.items()
    )


def merge_scalar_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Merge single-row aggregates with different columns into one row, without a join."""
    columns = [name for df in aggregate_dfs for name in df.columns]
    return union_by_name(aggregate_dfs).selectExpr(
        *(f"max({name}) AS {name}" for name in columns)
    )


def unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot dimension columns into ``dimension`` and ``label`` rows, dropping null labels.

    All dimensions can then be aggregated in a single pass. Unlike ``unpivot``, this preserves the
    input's partitioning information, which can avoid a shuffle in that aggregation.
    """
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in dimensions)
    stacked_df = df.selectExpr(
        "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, label)"
    )
    return stacked_df.drop(*dimensions).where("label IS NOT NULL")


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], name_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows with the name in ``name_col`` and a double ``value``.

    ``unpivot`` compiles one projection per column, which is slow for hundreds of columns. This
    needs only one projection.
    """
    exploded_values = posexplode(array(*map(quoted, columns)).cast("array<double>"))
    name_expr = f"array({', '.join(map(literal, columns))})[pos] AS {name_col}"
    return df.select(*keep, exploded_values).selectExpr(
        *keep, name_expr, "col AS value"
    )


def get_top_k_groups(
    groups_df: DataFrame, group_col: str, measure: str, k: int, ascending: bool = False
) -> DataFrame:
    """Return the ``k`` groups with the highest or lowest measure; ties go to the lowest group key."""
    rounded_measure = expr(round_for_comparison(measure))
    sort_order = rounded_measure.asc() if ascending else rounded_measure.desc()
    return (
        groups_df.where(f"{measure} IS NOT NULL")
        .orderBy(sort_order, asc_nulls_last(group_col))
        .limit(k)
    )


def select_for_report(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), casting decimals to doubles for reporting."""
    decimal_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
    return df.selectExpr(
        *(
            (
                f"double({quoted(name)}) AS {quoted(name)}"
                if name in decimal_cols
                else quoted(name)
            )
            for name in columns or df.columns
        )
    )
