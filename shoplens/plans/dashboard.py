"""Precomputed tables shared by all dashboard pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.expressions import indicator, to_aliased_columns, total
from shoplens.functions.frames import union_with_label
from shoplens.operators import sales, sketches
from shoplens.operators.cleaning import flag_loss_days, add_first_order_date
from shoplens.plans.outputs import resolve_output_folder
from shoplens.sources.dataset import Dataset, load_dataset
from shoplens.sources.files import (
    load_stored_table,
    store_table,
    store_tables,
    table_path,
)

# Maps each shared table to the column or expression summed for its control total.
CONTROL_TOTAL_COLUMNS = {
    "orders": "total_amount",
    "orders_delivered": "total_amount",
    "order_items": "item_revenue",
    "daily_sales": "revenue",
    "shipments": "delivery_time",
    "customers": indicator("true_signup_date < signup_date"),
}


def prepare_dashboard_data(
    spark: SparkSession, raw_dir: str, dashboard_dir: str | None = None
) -> DataFrame:
    """Write the six shared tables, overwriting existing ones, and return their control totals."""
    raw = load_dataset(spark, raw_dir)
    folder = resolve_output_folder(spark, raw_dir, dashboard_dir, "dashboard")
    derived_tables = {
        "orders": sales.enrich_orders(raw),
        "order_items": sales.compute_line_economics(raw.order_items, raw.products),
        "daily_sales": flag_loss_days(sales.daily_sales(raw)),
        "shipments": sales.add_delivery_time(raw.shipments),
        "customers": add_first_order_date(raw.customers, raw.shop_orders),
    }
    stored_tables = store_tables(spark, derived_tables, folder)
    delivered_orders = stored_tables["orders"].where("is_delivered = 1")
    stored_tables["orders_delivered"] = store_table(
        delivered_orders, table_path(folder, "orders_delivered")
    )
    control_totals = {
        name: stored_tables[name].agg(
            *to_aliased_columns(
                row_count="count(*)", control_total=f"double({total(expr)})"
            )
        )
        for name, expr in CONTROL_TOTAL_COLUMNS.items()
    }
    return union_with_label("table_name", control_totals)


def load_dashboard_data(spark: SparkSession, dashboard_dir: str) -> Dataset:
    """Load the stored shared tables as a ``Dataset``."""
    paths = {name: table_path(dashboard_dir, name) for name in CONTROL_TOTAL_COLUMNS}
    return Dataset(
        {name: partial(load_stored_table, spark, path) for name, path in paths.items()}
    )


def overlay_shared_tables(raw: Dataset, shared: Dataset) -> Dataset:
    """Build the input for dashboard reports: the shared tables, falling back to raw for the rest.

    Operators reuse precomputed amount, location, period and duration columns when present.
    """
    tables = {
        "shop_orders" if name == "orders" else name: shared[name] for name in shared
    }
    return raw.replace(**tables)


def approx_active_customers(
    spark: SparkSession, raw_dir: str, dashboard_dir: str | None = None
) -> DataFrame:
    """Write daily buyer sketches and use them to estimate distinct buyers per day, month and year."""
    daily_sketches = sketches.build_daily_buyer_sketches(
        load_dataset(spark, raw_dir).shop_orders
    )
    folder = resolve_output_folder(spark, raw_dir, dashboard_dir, "dashboard")
    return sketches.active_customers(
        store_table(daily_sketches, table_path(folder, "daily_buyers"))
    )
