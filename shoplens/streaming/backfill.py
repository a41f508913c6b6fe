"""Backfill the incremental tables by replaying a raw layer's history in batches."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import pairwise
from statistics import median_low

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from shoplens.functions.expressions import literal
from shoplens.functions.frames import select_for_report
from shoplens.functions.sizing import estimate_size_bytes
from shoplens.operators.cleaning import finalize_cart_aggregates
from shoplens.operators.sales import filter_through_date
from shoplens.plans.outputs import resolve_output_folder
from shoplens.sources.dataset import load_dataset
from shoplens.sources.scratch import materialize, scratch_scope
from shoplens.streaming import live_tables
from shoplens.streaming.category_sales import (
    Batch,
    CategorySalesTable,
    aggregate_sales_by_customer,
)
from shoplens.streaming.feeds import BATCH_BYTES, replay_table
from shoplens.streaming.merge_table import MergeTable

MONTHLY_BATCHES_FROM = date(2022, 10, 1)

MIN_PARTITIONS = 8
PARTITION_BYTES = 1 << 30

# Number of quantile intervals used to estimate order ID density.
ID_QUANTILES = 16


@scratch_scope()
def incremental_sales_upsert(
    spark: SparkSession,
    raw_dir: str,
    table_dir: str | None = None,
    monthly_from: date = MONTHLY_BATCHES_FROM,
    last_batch: date = date.max,
) -> DataFrame:
    """Upsert new orders into the daily category sales table and return the table.

    Orders are batched by load month, so late-arriving orders update earlier dates. All orders
    loaded before ``monthly_from`` form the first batch. Orders that are already merged are not
    reprocessed, and a partially loaded month resumes where it stopped.
    """
    raw = load_dataset(spark, raw_dir)
    sales = CategorySalesTable(
        spark, resolve_output_folder(spark, raw_dir, table_dir, "category-sales")
    )
    first_month = (monthly_from - timedelta(days=1)).replace(day=1)
    month_expr = (
        f"greatest(trunc(date(loaded_at), 'month'), {literal(first_month)}) AS month"
    )
    pending_orders = filter_through_date(
        sales.unmerged(raw.shop_orders).selectExpr("*", month_expr), "month", last_batch
    )
    bounds = pending_orders.groupBy("month").agg(
        F.max("loaded_at"), F.min("order_id"), F.max("order_id")
    )
    batches = sorted(
        Batch(month, loaded_at or datetime.min, *ids)
        for month, loaded_at, *ids in bounds.collect()
    )
    if not batches and not sales.table.applied_batches:
        batches = [Batch(first_month, datetime.min, 0, 0)]
    if batches:
        # Aggregate all pending batches in a single pass over the line items.
        items = filter_items_for_batches(batches, raw.order_items)
        staged_sales = materialize(
            aggregate_sales_by_customer(pending_orders, items, raw.products, ["month"]),
            "month",
        )
        for batch in batches:
            batch_sales = staged_sales.where(f"month = {literal(batch.month)}").drop(
                "month"
            )
            sales.apply(batch, pending_orders, batch_sales)
    return select_for_report(sales.table.read())


def stream_daily_orders(
    spark: SparkSession,
    raw_dir: str,
    table_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream all orders into a daily order count table and return it. Resumes on rerun."""
    folder = resolve_output_folder(spark, raw_dir, table_dir, "daily-orders")
    orders = replay_table(spark, raw_dir, "shop_orders", folder, batch_bytes)
    live_tables.maintain_daily_orders(orders, folder).awaitTermination()
    return MergeTable(spark, folder).read()


def stream_daily_returns(
    spark: SparkSession,
    raw_dir: str,
    table_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream all returns into a table of daily category totals and return it. Resumes on rerun."""
    folder = resolve_output_folder(spark, raw_dir, table_dir, "daily-returns")
    returns = replay_table(spark, raw_dir, "order_returns", folder, batch_bytes)
    products = load_dataset(spark, raw_dir).products
    live_tables.maintain_daily_returns(returns, products, folder).awaitTermination()
    return select_for_report(MergeTable(spark, folder).read())


def stream_cart_merge(
    spark: SparkSession,
    raw_dir: str,
    table_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream all line items into a merged cart table and return it. Resumes on rerun."""
    folder = resolve_output_folder(spark, raw_dir, table_dir, "merged-carts")
    items = replay_table(spark, raw_dir, "order_items", folder, batch_bytes)
    ids_per_partition = estimate_ids_per_partition(
        load_dataset(spark, raw_dir).order_items
    )
    live_tables.maintain_merged_carts(
        items, folder, ids_per_partition
    ).awaitTermination()
    return select_for_report(finalize_cart_aggregates(MergeTable(spark, folder).read()))


def stream_ghost_shipments(
    spark: SparkSession,
    raw_dir: str,
    table_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream orders and shipments into a table of open anomalies and return it. Resumes on rerun."""
    folder = resolve_output_folder(spark, raw_dir, table_dir, "anomalies")
    streams = [
        replay_table(spark, raw_dir, name, folder, batch_bytes)
        for name in ("shop_orders", "shipments")
    ]
    ids_per_partition = estimate_ids_per_partition(
        load_dataset(spark, raw_dir).shop_orders
    )
    live_tables.maintain_fulfilment_anomalies(
        *streams, folder, ids_per_partition
    ).awaitTermination()
    return MergeTable(spark, folder).read()


def filter_items_for_batches(batches: list[Batch], items: DataFrame) -> DataFrame:
    """Filter line items to the batches' order ID range so that the scan can skip older files."""
    min_order_id = min(batch.first_order_id for batch in batches)
    max_order_id = max(batch.last_order_id for batch in batches)
    return items.where(col("order_id").between(min_order_id, max_order_id))


def estimate_ids_per_partition(df: DataFrame) -> int:
    """Estimate the order ID range width that splits a table into reasonably sized partitions.

    The estimate uses the median gap between ID quantiles, which is robust to outliers.
    """
    probabilities = [i / ID_QUANTILES for i in range(ID_QUANTILES + 1)]
    quantiles = df.select(percentile_approx("order_id", probabilities)).first()[0]
    if quantiles is None:
        return live_tables.IDS_PER_PARTITION
    id_span = ID_QUANTILES * median_low(high - low for low, high in pairwise(quantiles))
    target_partitions = max(MIN_PARTITIONS, estimate_size_bytes(df) // PARTITION_BYTES)
    return max(1024, id_span // min(target_partitions, live_tables.MAX_PARTITIONS) + 1)
