"""Root cause analysis of losses at the order level, with rollups by cause and by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.frames import select_for_report
from shoplens.operators import losses
from shoplens.plans.outputs import resolve_output_folder
from shoplens.sources.dataset import load_dataset
from shoplens.sources.files import store_table, store_tables, table_path


def diagnose_losses(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each dispatched order's profit contribution, with the cause of any loss.

    Overwrites ``orders.parquet``, then aggregates it into ``losses_by_cause.parquet`` (losses per
    cause) and ``loss_days.parquet`` (loss-making days).
    """
    contributions = losses.order_contributions(load_dataset(spark, raw_dir))
    folder = resolve_output_folder(spark, raw_dir, output_dir, "losses")
    orders = store_table(contributions, table_path(folder, "orders"))
    summary_funcs = (losses.losses_by_cause, losses.loss_days)
    store_tables(spark, {func.__name__: func(orders) for func in summary_funcs}, folder)
    return select_for_report(orders)
