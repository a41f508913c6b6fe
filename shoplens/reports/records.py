"""Record-level reports with cleaned values, quality flags and derived metrics."""

from datetime import date

from pyspark.sql import DataFrame

from shoplens.functions.frames import select_for_report
from shoplens.operators import cleaning, sales
from shoplens.periods import TRAIN_END
from shoplens.reports.inputs import report
from shoplens.sources.dataset import Dataset


@report
def flag_order_anomalies(data: Dataset) -> DataFrame:
    """Flag orders that are missing an expected refund, return record or shipment record."""
    return cleaning.flag_order_anomalies(data).drop("loaded_at")


@report
def repair_signup_dates(data: Dataset) -> DataFrame:
    """Backdate late signups to the customer's first order, keeping the original date for audit."""
    return cleaning.repair_signup_dates(data.customers, data.shop_orders)


@report
def merge_cart_lines(data: Dataset) -> DataFrame:
    """Merge order lines into one row per order and product."""
    merged = cleaning.merge_cart_lines(data.order_items)
    return select_for_report(merged.drop("source_rows"))


@report
def inventory_health(data: Dataset) -> DataFrame:
    """Score inventory snapshots from 0 to 100 and flag simultaneous stockout and overstock."""
    return cleaning.flag_conflicting_stock_status(
        cleaning.add_inventory_health_index(data.inventory)
    )


@report
def daily_sales_ledger(data: Dataset) -> DataFrame:
    """Return daily revenue, cost, profit and margin, with loss-making days flagged."""
    return select_for_report(cleaning.flag_loss_days(sales.daily_sales(data)))


@report
def enrich_orders(data: Dataset) -> DataFrame:
    """Enrich orders with paid amount, calendar fields, region and delivery time."""
    excluded_cols = (
        "zip",
        "payment_method",
        "device_type",
        "order_source",
        "loaded_at",
    )
    return select_for_report(sales.enrich_orders(data).drop(*excluded_cols))


@report
def line_economics(data: Dataset) -> DataFrame:
    """Compute net revenue, profit and discount rate for each order line."""
    return select_for_report(
        sales.compute_line_economics(data.order_items, data.products),
        "order_id",
        "line_no",
        "product_id",
        "item_revenue",
        "item_profit",
        "discount_rate",
        "is_discounted",
    )


@report
def delivered_lines(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Return delivered training-period order lines with gross revenue, cost and profit."""
    return select_for_report(
        sales.delivered_lines(data, train_end, with_products=True),
        "order_id",
        "line_no",
        "product_id",
        "order_date",
        "customer_id",
        "category",
        "segment",
        "quantity",
        "revenue",
        "cogs",
        "profit",
    )


@report
def order_economics(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute revenue, cost, profit, units and margin per delivered training-period order."""
    lines = sales.costed_lines(data, train_end)
    return select_for_report(sales.order_economics(lines))
