"""Data quality rules that repair or flag raw records. Suspect rows are flagged, never dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoplens.functions.expressions import (
    clip,
    indicator,
    to_aliased_columns,
    is_in,
    round_half_even,
    total,
)
from shoplens.functions.frames import union_by_name
from shoplens.functions.joins import repartition_if_large, with_match_flag
from shoplens.operators.sales import daily_sales, add_sales_margins
from shoplens.sources.dataset import Dataset
from shoplens.sources.schemas import CLEANED_SCHEMAS

DISPATCHED_STATUSES = ("shipped", "delivered", "returned")
CATEGORY_DEFAULTS = {"applicable_category": "All Categories"}

UNREFUNDED_FLAG_SQL = indicator(
    "order_status = 'cancelled' AND _paid AND NOT _returned"
)
MISSING_RETURN_FLAG_SQL = indicator("order_status = 'returned' AND NOT _returned")

CART_KEY = ("order_id", "product_id")
CART_ATTRIBUTES = ("unit_price", "promo_id", "promo_id_2")

# Days-of-supply score out of 25: 0 below 7 days, rising to 25 for 30 to 90 days, then falling
# linearly to 5 at 365 days. A null value also scores 5.
SUPPLY_SCORE_SQL = """
    CASE WHEN days_of_supply < 7 THEN 0
         WHEN days_of_supply < 30 THEN 25 * (days_of_supply - 7) / 23
         WHEN days_of_supply <= 90 THEN 25
         WHEN days_of_supply <= 365 THEN 25 - 20 * (days_of_supply - 90) / 275
         ELSE 5
    END"""


def flag_unrefunded(
    orders: DataFrame, payments: DataFrame, returns: DataFrame
) -> DataFrame:
    """Add ``is_unrefunded`` for cancelled, paid orders that have no return record."""
    return _add_return_anomaly_flags(orders, payments, returns).drop(
        "missing_return_data"
    )


def flag_missing_returns(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``missing_return_data`` for returned orders that have no return record."""
    return with_match_flag(orders, returns, "order_id", "_returned").selectExpr(
        *orders.columns, f"{MISSING_RETURN_FLAG_SQL} AS missing_return_data"
    )


def flag_ghost_shipments(
    orders: DataFrame,
    shipments: DataFrame,
    statuses: Sequence[str] = DISPATCHED_STATUSES,
) -> DataFrame:
    """Add ``ghost_shipment`` for orders in a dispatched status that have no shipment record."""
    flag_sql = indicator(f"{is_in('order_status', statuses)} AND NOT _shipped")
    return with_match_flag(orders, shipments, "order_id", "_shipped").selectExpr(
        *orders.columns, f"{flag_sql} AS ghost_shipment"
    )


def flag_order_anomalies(
    data: Dataset, statuses: Sequence[str] = DISPATCHED_STATUSES
) -> DataFrame:
    """Return orders with all three anomaly flags. The joins share the ``order_id`` partitioning."""
    orders = _add_return_anomaly_flags(
        data.shop_orders, data.payments, data.order_returns
    )
    return flag_ghost_shipments(orders, data.shipments, statuses)


def flag_loss_days(sales: DataFrame) -> DataFrame:
    """Add margins to daily sales, and ``is_loss_leader_day`` where cost exceeded revenue."""
    return add_sales_margins(sales).select(
        "*", *to_aliased_columns(is_loss_leader_day=indicator("gross_profit < 0"))
    )


def add_inventory_health_index(inventory: DataFrame) -> DataFrame:
    """Add ``inventory_health_index``, from 0 to 100.

    The index weights four components equally: no stockout, no overstock, fill rate and days of
    supply. It is null if any of the first three is null.
    """
    availability_sql = (
        f"2D - stockout_flag - overstock_flag + {clip('fill_rate', 0, 1)}"
    )
    index_sql = round_half_even(f"25 * ({availability_sql}) + {SUPPLY_SCORE_SQL}", 1)
    return inventory.select("*", *to_aliased_columns(inventory_health_index=index_sql))


def flag_conflicting_stock_status(inventory: DataFrame) -> DataFrame:
    """Add ``dual_flag_anomaly`` for rows flagged as both out of stock and overstocked."""
    flag_sql = indicator("stockout_flag = 1 AND overstock_flag = 1")
    return inventory.select("*", *to_aliased_columns(dual_flag_anomaly=flag_sql))


def add_first_order_date(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``first_order_date`` and ``true_signup_date``, the signup date capped at the first order.

    A null signup date stays null. Input that already has these columns is returned unchanged.
    """
    if "true_signup_date" in customers.columns:
        return customers
    first_orders = orders.groupBy("customer_id").agg(
        *to_aliased_columns(first_order_date="min(order_date)")
    )
    capped_signup_sql = (
        "IF(first_order_date < signup_date, first_order_date, signup_date)"
    )
    return customers.join(first_orders, "customer_id", "left").select(
        "*", *to_aliased_columns(true_signup_date=capped_signup_sql)
    )


def repair_signup_dates(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cap ``signup_date`` at the first order date, keeping the raw ``signup_date_original``."""
    repaired = add_first_order_date(customers, orders).withColumns(
        {
            "signup_date": col("true_signup_date"),
            "signup_date_original": col("signup_date"),
        }
    )
    return repaired.drop("first_order_date", "true_signup_date")


def merge_cart_lines(items: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Merge duplicate lines into one row per order and product, counting the ``source_rows``.

    Quantities and discounts are summed. The price and each promotion column independently take
    their first non-null value, ordered by ``order_by``.
    """
    merged = merge_partial_cart_aggregates(
        to_partial_cart_aggregates(repartition_if_large(items, "order_id"), order_by)
    )
    return finalize_cart_aggregates(merged)


def to_partial_cart_aggregates(
    items: DataFrame, order_by: str = "line_no"
) -> DataFrame:
    """Convert raw lines to partial aggregates that can be merged incrementally, in any order.

    Each attribute gets a ``<name>_at`` column with its ``order_by`` position, which is null when
    the attribute is null.
    """
    position_exprs = {
        f"{name}_at": f"IF({name} IS NULL, NULL, {order_by})"
        for name in CART_ATTRIBUTES
    }
    return items.select(
        *CART_KEY,
        "quantity",
        "discount_amount",
        *CART_ATTRIBUTES,
        *to_aliased_columns(source_rows="1L", **position_exprs),
    )


def merge_partial_cart_aggregates(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial cart aggregates into one row per order and product."""
    return partial_aggs.groupBy(*CART_KEY).agg(
        *to_aliased_columns(
            source_rows="sum(source_rows)",
            quantity="sum(quantity)",
            discount_amount=f"CAST({total('discount_amount')} AS DECIMAL(38, 4))",
            **{name: f"min_by({name}, {name}_at)" for name in CART_ATTRIBUTES},
            **{f"{name}_at": f"min({name}_at)" for name in CART_ATTRIBUTES},
        )
    )


def finalize_cart_aggregates(merged_aggs: DataFrame) -> DataFrame:
    """Project merged cart aggregates onto the cleaned ``order_items`` schema."""
    return merged_aggs.select(*CLEANED_SCHEMAS["order_items"].names)


def fill_null_categories(
    df: DataFrame, defaults: Mapping[str, str] = CATEGORY_DEFAULTS
) -> DataFrame:
    """Fill nulls in categorical columns with per-column defaults."""
    return df.fillna(dict(defaults))


def clean_tables(raw: Dataset) -> Dataset:
    """Build the cleaned layer by applying every rule. Tables without rules are left unchanged."""
    return raw.replace(
        shop_orders=flag_order_anomalies(raw),
        order_items=merge_cart_lines(raw.order_items),
        customers=repair_signup_dates(raw.customers, raw.shop_orders),
        inventory=flag_conflicting_stock_status(
            add_inventory_health_index(raw.inventory)
        ),
        promotions=fill_null_categories(raw.promotions),
        daily_sales=flag_loss_days(daily_sales(raw)),
    )


def build_cleaning_report(raw: Dataset, cleaned: Dataset) -> DataFrame:
    """Count the rows each rule checked and affected, based on the flag and audit columns it set."""

    def count_rule_rows(
        df: DataFrame, seen_sql: str = "1", **affected_exprs: str
    ) -> DataFrame:
        sum_exprs = {rule: total(expr) for rule, expr in affected_exprs.items()}
        counts = df.agg(*to_aliased_columns(rows_seen=total(seen_sql), **sum_exprs))
        return counts.unpivot(
            "rows_seen", list(affected_exprs), "rule_name", "rows_touched"
        )

    order_flags = ("is_unrefunded", "missing_return_data", "ghost_shipment")
    rule_counts = [
        count_rule_rows(cleaned.shop_orders, **{name: name for name in order_flags}),
        count_rule_rows(cleaned.daily_sales, is_loss_leader_day="is_loss_leader_day"),
        count_rule_rows(
            cleaned.inventory,
            inventory_health_index=indicator("inventory_health_index IS NOT NULL"),
            dual_flag_anomaly="dual_flag_anomaly",
        ),
        count_rule_rows(
            cleaned.customers,
            signup_date=indicator("signup_date < signup_date_original"),
        ),
        count_rule_rows(
            cleaned.order_items,
            "source_rows",
            cart_merge="IF(source_rows > 1, source_rows, 0)",
        ),
        count_rule_rows(
            raw.promotions, applicable_category=indicator("applicable_category IS NULL")
        ),
    ]
    return union_by_name(rule_counts).select("rule_name", "rows_seen", "rows_touched")


def _add_return_anomaly_flags(
    orders: DataFrame, payments: DataFrame, returns: DataFrame
) -> DataFrame:
    """Add ``is_unrefunded`` and ``missing_return_data`` using a single join to ``returns``."""
    with_paid_flag = with_match_flag(orders, payments, "order_id", "_paid")
    return with_match_flag(with_paid_flag, returns, "order_id", "_returned").select(
        *orders.columns,
        *to_aliased_columns(
            is_unrefunded=UNREFUNDED_FLAG_SQL,
            missing_return_data=MISSING_RETURN_FLAG_SQL,
        ),
    )
