"""Queries for the ten standard business questions.

Ranking queries return the top ``k`` groups with their ``value``, in rank order. Null keys form
their own group unless the query excludes them, and ties are broken by ascending group key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoplens.functions.expressions import (
    mean,
    to_aliased_columns,
    is_in,
    percent,
    safe_divide,
)
from shoplens.functions.frames import union_by_name, union_with_label, get_top_k_groups
from shoplens.functions.joins import lookup
from shoplens.operators.customers import count_order_gaps
from shoplens.operators.sales import NET_REVENUE_SQL, aggregate_by_order

STANDARD_SIZES = ("S", "M", "L", "XL")


def median_order_gap(orders: DataFrame) -> DataFrame:
    """Compute the median number of days between a customer's consecutive orders."""
    return count_order_gaps(orders).selectExpr(
        "percentile(gap_days, 0.5, n_gaps) AS value"
    )


def top_margin_segment(products: DataFrame, k: int = 1) -> DataFrame:
    """Find the segment with the highest mean list margin, as a fraction of the price."""
    return _find_top_k_groups(
        products, "segment", f"avg({safe_divide('price - cogs', 'price')})", k
    )


def top_return_reason(
    returns: DataFrame, products: DataFrame, category: str = "Streetwear", k: int = 1
) -> DataFrame:
    """Find the most frequent return reason for products in ``category``."""
    category_products = products.where(col("category") == category).select("product_id")
    category_returns = lookup(returns, category_products, "product_id", "left_semi")
    return _find_top_k_groups(category_returns, "return_reason", "count(*)", k)


def lowest_bounce_source(web_traffic: DataFrame, k: int = 1) -> DataFrame:
    """Find the traffic source with the lowest mean bounce rate."""
    return _find_top_k_groups(
        web_traffic, "traffic_source", "avg(bounce_rate)", k, lowest=True
    )


def promo_line_share(items: DataFrame) -> DataFrame:
    """Compute the percentage of order lines sold under a promotion."""
    return items.agg(*to_aliased_columns(value=percent("count(promo_id)", "count(*)")))


def top_age_group(customers: DataFrame, orders: DataFrame, k: int = 1) -> DataFrame:
    """Find the non-null age group with the most orders per customer, among customers with orders."""
    with_age_group = customers.where("age_group IS NOT NULL")
    with_orders = with_age_group.join(
        orders.groupBy("customer_id").count(), "customer_id"
    )
    return _find_top_k_groups(with_orders, "age_group", mean("count"), k)


def top_revenue_region(
    orders: DataFrame, items: DataFrame, postal_areas: DataFrame, k: int = 1
) -> DataFrame:
    """Find the delivery region with the highest net revenue, excluding cancelled orders."""
    revenue_by_zip = (
        aggregate_by_order(items, net_revenue=NET_REVENUE_SQL)
        .join(orders.where("order_status <> 'cancelled'"), "order_id")
        .groupBy("zip")
        .agg(*to_aliased_columns(net_revenue="sum(net_revenue)"))
    )
    return _find_top_k_groups(
        revenue_by_zip.join(postal_areas, "zip"), "region", "sum(net_revenue)", k
    )


def top_cancelled_payment_method(orders: DataFrame, k: int = 1) -> DataFrame:
    """Find the most common payment method among cancelled orders."""
    return _find_top_k_groups(
        orders.where("order_status = 'cancelled'"), "payment_method", "count(*)", k
    )


def top_return_rate_size(
    returns: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sizes: Sequence[str] = STANDARD_SIZES,
    k: int = 1,
) -> DataFrame:
    """Find the size with the most returns per order line, among sizes with both returns and sales."""
    events = [
        returns.selectExpr("product_id", "1 AS returned"),
        items.selectExpr("product_id", "1 AS sold"),
    ]
    product_counts = (
        union_by_name(events)
        .groupBy("product_id")
        .agg(*to_aliased_columns(returned="sum(returned)", sold="sum(sold)"))
        .join(products.where(is_in("size", sizes)), "product_id")
    )
    return _find_top_k_groups(
        product_counts, "size", safe_divide("sum(returned)", "sum(sold)"), k
    )


def top_installment_plan(payments: DataFrame, k: int = 1) -> DataFrame:
    """Find the instalment count with the highest mean payment value."""
    return _find_top_k_groups(payments, "installments", mean("payment_value"), k)


def build_answer_summary(results: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the results into one row per question, with its ``answer`` and ``value``.

    Each result must contain at most one row.
    """

    def to_answer_row(result: DataFrame) -> DataFrame:
        answer_sql = (
            "NULL" if result.columns == ["value"] else f"max({result.columns[0]})"
        )
        return result.selectExpr(
            f"string({answer_sql}) AS answer", "double(max(value)) AS value"
        )

    return union_with_label(
        "question", {name: to_answer_row(result) for name, result in results.items()}
    )


def _find_top_k_groups(
    df: DataFrame, group_col: str, agg_expr: str, k: int, lowest: bool = False
) -> DataFrame:
    return get_top_k_groups(
        df.groupBy(group_col).agg(*to_aliased_columns(value=agg_expr)),
        group_col,
        "value",
        k,
        lowest,
    )
