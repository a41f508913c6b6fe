"""CSV ingestion of the shop's tables, with control totals for reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.expressions import to_aliased_columns
from shoplens.functions.frames import unpivot_numeric, union_with_label
from shoplens.operators.profiling import compute_control_totals
from shoplens.plans.outputs import resolve_output_folder
from shoplens.session import run_concurrently
from shoplens.sources.dataset import Dataset, load_dataset
from shoplens.sources.files import store_tables
from shoplens.sources.flat_export import load_flat_export
from shoplens.sources.scratch import keeps_only_result, materialize, scratch_scope

LINE_AMOUNT_COLUMNS = ("quantity", "unit_price", "discount_amount")


@scratch_scope()
def import_flat_export(
    spark: SparkSession, export_dir: str, raw_dir: str, line_breaks: bool = True
) -> DataFrame:
    """Ingest the shop system's flat CSV export into a raw layer and return per-column control totals.

    ``position_sum`` weights each line's amounts by its assigned line number, so it detects lines
    numbered out of order. A missing file or column fails the job before any table is overwritten.
    """
    tables = load_flat_export(spark, export_dir, line_breaks)
    stored_tables = store_tables(
        spark, tables, resolve_output_folder(spark, export_dir, raw_dir, "raw")
    )
    weighted_aggs = {
        name: f"sum(decimal(line_no) * {name})" for name in LINE_AMOUNT_COLUMNS
    }
    weighted_sums = unpivot_numeric(
        stored_tables["order_items"].agg(*to_aliased_columns(**weighted_aggs)),
        LINE_AMOUNT_COLUMNS,
        "column_name",
    )
    position_sums = union_with_label(
        "table_name", {"order_items": weighted_sums.toDF("column_name", "position_sum")}
    )
    control_totals = compute_control_totals(
        {name: df.drop("loaded_at") for name, df in stored_tables.items()}
    )
    return control_totals.join(position_sums, ["table_name", "column_name"], "left")


def csv_control_totals(
    spark: SparkSession, csv_dir: str, layer: str = "raw", line_breaks: bool = True
) -> DataFrame:
    """Load a folder of CSV tables with their declared schemas and return per-column control totals.

    A missing table, missing column or malformed value fails the job.
    """
    data = load_dataset(spark, csv_dir, layer, "csv", line_breaks=line_breaks)
    return parsed_control_totals(spark, data)


@keeps_only_result
def parsed_control_totals(
    spark: SparkSession, data: Dataset, skip: Sequence[str] = ()
) -> DataFrame:
    """Compute control totals of CSV tables, materializing each to avoid reparsing per data type."""

    def materialize_table(name: str) -> DataFrame:
        return materialize(data[name].drop(*skip))

    return compute_control_totals(
        run_concurrently(
            spark, {name: partial(materialize_table, name) for name in data}
        )
    )
