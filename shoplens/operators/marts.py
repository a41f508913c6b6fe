"""Four denormalized data marts for analysts, at order line, return, review and daily grain.

Every join is a left join to a table with one row per key, so each mart preserves its base rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoplens.functions.expressions import (
    indicator,
    mean,
    to_aliased_columns,
    percent,
    safe_divide,
    total,
)
from shoplens.functions.frames import union_with_label
from shoplens.functions.joins import lookup, maybe_repartition, repartition_if_large
from shoplens.functions.sizing import can_broadcast, estimate_partitions
from shoplens.functions.windows import is_first_in_group
from shoplens.operators.sales import (
    DELIVERY_DAYS_SQL,
    GROSS_REVENUE_SQL,
    build_booked_lines,
    daily_sales,
    deduplicate_shipments,
)
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import get_bucket_count, materialize_buckets

ORDER_STATUSES = ("delivered", "cancelled", "returned", "shipped", "pending")
PRODUCT_LABELS = ("product_name", "category", "segment", "size", "color")

# Daily measures that default to 0 rather than null on days with no source rows.
ZERO_FILL_COLUMNS = (
    "daily_returns",
    "daily_return_qty",
    "daily_refund_amount",
    "daily_shipments",
    "total_shipping_fee",
)

CONTROL_TOTAL_TYPES = {
    "unique_orders": "bigint",
    "unique_products": "bigint",
    "unique_customers": "bigint",
    "min_date": "date",
    "max_date": "date",
    "avg_rating": "double",
    "total_revenue": "double",
}
CONTROL_TOTALS = {
    "transaction_master": {
        "unique_orders": "count(DISTINCT order_id)",
        "unique_products": "count(DISTINCT product_id)",
        "unique_customers": "count(DISTINCT customer_id)",
        "min_date": "min(order_date)",
        "max_date": "max(order_date)",
    },
    "returns_enriched": {"unique_orders": "count(DISTINCT order_id)"},
    "reviews_enriched": {"avg_rating": "round(avg(rating), 2)"},
    "daily_summary": {
        "min_date": "min(sales_date)",
        "max_date": "max(sales_date)",
        "total_revenue": "round(sum(revenue))",
    },
}


def materialize_bucketed_orders(data: Dataset) -> Dataset:
    """Materialize orders joined to customers and bucketed by ``order_id`` as ``buyers_orders``.

    The line, return and review marts all join to this table, so none reshuffles the full orders.
    A duplicate customer record duplicates that customer's orders; ``_first_match`` flags one copy.
    Small datasets are returned unchanged.
    """
    partitions = estimate_partitions(data.order_items)
    if not partitions:
        return data
    first_match_columns = to_aliased_columns(
        _first_match=is_first_in_group("signup_date", ["customer_id"])
    )
    orders = _get_orders_with_customers(
        data.replace(customers=data.customers.select("*", *first_match_columns))
    )
    bucketed_orders = materialize_buckets(
        orders.drop("loaded_at"), partitions, ["order_id"]
    )
    return data.replace(buyers_orders=bucketed_orders)


def transaction_master(data: Dataset) -> DataFrame:
    """Enrich order lines with order, customer, location, product, payment, shipment and promo data.

    The payment and the shipping fee are order-level values repeated on each line, so they
    must not be summed here. ``order_dow`` has Sunday as 0.

    Order attributes are joined at order grain first. The lines are then shuffled at most
    twice, by product and by order, and the broadcast dimensions are joined after that.
    """
    items = data.order_items
    partitions = estimate_partitions(items)
    if "buyers_orders" in data:
        partitions = get_bucket_count(items.sparkSession, partitions)
    lines = _lookup_if_large(items, _get_product_dim(data), "product_id")
    orders = _build_order_details(data, partitions)
    lines = lookup(lines, orders, "order_id", keys_from=items, partitions=partitions)
    lines = _join_broadcast_dims(lines, data)
    for prefix, join_key in (("promo1", "promo_id"), ("promo2", "promo_id_2")):
        promo_dim = data.promotions.selectExpr(
            f"promo_id AS {join_key}",
            f"promo_name AS {prefix}_name",
            f"promo_type AS {prefix}_type",
            f"discount_value AS {prefix}_discount_value",
        )
        lines = lookup(lines, promo_dim, join_key, keys_from=items)
    return lines.selectExpr(
        *(name for name in items.columns if name != "source_rows"),
        "order_date",
        "customer_id",
        "zip",
        "order_status",
        "order_payment_method",
        "device_type",
        "order_source",
        "customer_signup_date",
        "gender",
        "age_group",
        "acquisition_channel",
        "city",
        "region",
        "district",
        *PRODUCT_LABELS,
        "list_price",
        "cogs",
        "payment_value",
        "installments",
        "ship_date",
        "delivery_date",
        "shipping_fee",
        "promo1_name",
        "promo1_type",
        "promo1_discount_value",
        "promo2_name",
        "promo2_type",
        "promo2_discount_value",
        f"{GROSS_REVENUE_SQL} AS line_revenue",
        "quantity * cogs AS line_cogs",
        "line_revenue - line_cogs AS gross_profit",
        f"IF(line_revenue > 0, {safe_divide('gross_profit', 'line_revenue')}, 0) AS gross_margin",
        "datediff(ship_date, order_date) AS processing_days",
        f"{DELIVERY_DAYS_SQL} AS delivery_days",
        "year(order_date) AS order_year",
        "month(order_date) AS order_month",
        "quarter(order_date) AS order_quarter",
        "dayofweek(order_date) - 1 AS order_dow",
    )


def returns_enriched(data: Dataset) -> DataFrame:
    """Enrich each return with its order, that order's buyer and delivery location, and its product."""
    returns = data.order_returns
    enriched = _lookup_if_large(returns, _get_product_dim(data), "product_id")
    if "buyers_orders" in data:
        enriched = lookup(enriched, data.buyers_orders, "order_id", keys_from=returns)
    else:
        enriched = lookup(
            enriched, _get_orders_with_location(data), "order_id", keys_from=returns
        )
        # Few orders have a return, so join customers to the returns rather than to all orders.
        enriched = lookup(
            enriched, _get_customer_dim(data), "customer_id", keys_from=data.shop_orders
        )
    return _join_broadcast_dims(enriched, data).selectExpr(
        *returns.columns,
        "order_date",
        "customer_id",
        "order_status",
        "device_type",
        "order_source",
        "gender",
        "age_group",
        "region",
        "city",
        *PRODUCT_LABELS,
        "list_price",
        "cogs",
        "datediff(return_date, order_date) AS days_to_return",
    )


def reviews_enriched(data: Dataset) -> DataFrame:
    """Enrich reviews with order, delivery location, product and author, who may not be the buyer."""
    reviews = data.reviews
    # Join customers first: they add fewer columns than products to carry through later shuffles.
    enriched = lookup(reviews, _get_customer_dim(data), "customer_id")
    enriched = _lookup_if_large(
        enriched, _get_product_dim(data), "product_id", keys_from=reviews
    )
    if "buyers_orders" in data:
        orders = data.buyers_orders.where("_first_match IS NOT FALSE").drop(
            *_get_customer_dim(data).columns
        )
    else:
        orders = _get_orders_with_location(data).drop("customer_id")
    enriched = lookup(enriched, orders, "order_id", keys_from=reviews)
    return _join_broadcast_dims(enriched, data).selectExpr(
        *reviews.columns,
        "order_date",
        "device_type",
        "order_source",
        "gender",
        "age_group",
        "region",
        "city",
        *PRODUCT_LABELS,
        "datediff(review_date, order_date) AS days_to_review",
    )


def daily_orders(orders: DataFrame) -> DataFrame:
    """Count orders, distinct customers and orders in each status per order date."""
    status_count_exprs = {
        f"{status}_orders": f"count_if(order_status = '{status}')"
        for status in ORDER_STATUSES
    }
    return _aggregate_by_day(
        orders,
        "order_date",
        total_orders="count(*)",
        unique_customers="count(DISTINCT customer_id)",
        **status_count_exprs,
    )


def aggregate_daily_items(lines: DataFrame) -> DataFrame:
    """Aggregate units, revenue, cost, discounts, products and promotions per order date of costed lines."""
    # Derived amounts are twice as wide as their inputs, so compute them after the shuffle.
    projected_lines = lines.selectExpr(
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
        "unit_cost",
        "discount_amount",
        "promo_id IS NOT NULL AS has_promo",
    )
    return _aggregate_by_day(
        maybe_repartition(
            projected_lines, estimate_partitions(lines), "order_date", "product_id"
        ),
        "order_date",
        total_items_sold="sum(quantity)",
        total_item_revenue=f"sum({GROSS_REVENUE_SQL})",
        total_item_cogs=total("quantity * unit_cost"),
        total_discount="sum(discount_amount)",
        avg_discount_per_line=mean("discount_amount"),
        unique_products_sold="count(DISTINCT product_id)",
        promo_lines="count_if(has_promo)",
        total_lines="count(*)",
        promo_pct=percent("count_if(has_promo)", "count(*)"),
    )


def aggregate_daily_traffic(web_traffic: DataFrame) -> DataFrame:
    """Sum sessions, visitors and views per date, with unweighted mean bounce rate and duration."""
    return _aggregate_by_day(
        web_traffic,
        "traffic_date",
        total_sessions="sum(sessions)",
        total_visitors="sum(unique_visitors)",
        total_page_views="sum(page_views)",
        avg_bounce_rate="avg(bounce_rate)",
        avg_session_duration="avg(avg_session_duration_sec)",
    )


def daily_returns(returns: DataFrame) -> DataFrame:
    """Aggregate return count, returned units and refunds per return date."""
    return _aggregate_by_day(
        returns,
        "return_date",
        daily_returns="count(*)",
        daily_return_qty="sum(return_quantity)",
        daily_refund_amount="sum(refund_amount)",
    )


def daily_shipments(shipments: DataFrame) -> DataFrame:
    """Aggregate shipment count and mean and total shipping fee per ship date."""
    return _aggregate_by_day(
        shipments,
        "ship_date",
        daily_shipments="count(*)",
        avg_shipping_fee=mean("shipping_fee"),
        total_shipping_fee="sum(shipping_fee)",
    )


def aggregate_daily_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the mean payment value and mean number of instalments per order date."""
    return _aggregate_by_day(
        payments.join(orders.select("order_id", "order_date"), "order_id"),
        "order_date",
        avg_payment_value=mean("payment_value"),
        avg_installments=mean("installments"),
    )


def aggregate_inventory_snapshots(inventory: DataFrame) -> DataFrame:
    """Aggregate stock, movements, flagged product counts and mean rates per ``snapshot_date``."""
    return inventory.groupBy("snapshot_date").agg(
        *to_aliased_columns(
            inv_total_stock="sum(stock_on_hand)",
            inv_total_received="sum(units_received)",
            inv_total_sold="sum(units_sold)",
            inv_avg_fill_rate="avg(fill_rate)",
            inv_avg_stockout_days=mean("stockout_days"),
            inv_products_stockout="sum(stockout_flag)",
            inv_products_overstock="sum(overstock_flag)",
            inv_avg_sell_through="avg(sell_through_rate)",
        )
    )


def join_prior_month_snapshot(days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Left join each day to the snapshot dated exactly on the last day of the previous month."""
    with_snapshot_date = days.selectExpr(
        "*", "date_sub(trunc(sales_date, 'month'), 1) AS snapshot_date"
    )
    return with_snapshot_date.join(snapshots, "snapshot_date", "left").drop(
        "snapshot_date"
    )


def daily_summary(data: Dataset) -> DataFrame:
    """Summarize orders, lines, traffic, returns, shipments, payments and stock per day with sales.

    Each fact table is aggregated to daily grain first, so these joins move only one row per
    day. ``day_of_week`` has Sunday as 0, and weeks are ISO weeks.
    """
    item_metrics = aggregate_daily_items(build_booked_lines(data))
    if "daily_sales" in data:
        daily_df = daily_sales(data).join(item_metrics, "sales_date", "left")
    else:
        daily_df = item_metrics.selectExpr(
            "*", "total_item_revenue AS revenue", "total_item_cogs AS cogs"
        )
    order_metrics = daily_orders(data.shop_orders)
    activity_dfs = [
        aggregate_daily_traffic(data.web_traffic),
        daily_returns(data.order_returns),
        daily_shipments(data.shipments),
        aggregate_daily_payments(data.payments, data.shop_orders),
    ]
    for metric_df in (order_metrics, *activity_dfs):
        daily_df = daily_df.join(metric_df, "sales_date", "left")
    inventory_metrics = aggregate_inventory_snapshots(data.inventory).drop(
        "inv_total_sold"
    )
    metric_dfs = (
        order_metrics,
        item_metrics.drop("total_item_cogs"),
        *activity_dfs,
        inventory_metrics,
    )
    return (
        join_prior_month_snapshot(daily_df, inventory_metrics)
        .fillna(0, ZERO_FILL_COLUMNS)
        .selectExpr(
            "sales_date",
            "revenue",
            "cogs",
            "revenue - cogs AS gross_profit",
            "year(sales_date) AS year",
            "month(sales_date) AS month",
            "quarter(sales_date) AS quarter",
            "dayofweek(sales_date) - 1 AS day_of_week",
            "dayofyear(sales_date) AS day_of_year",
            "weekofyear(sales_date) AS week_of_year",
            f"{indicator('weekday(sales_date) >= 5')} AS is_weekend",
            *(column for metric_df in metric_dfs for column in metric_df.columns[1:]),
        )
    )


def summarize_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per mart; a total that does not apply to a mart is null."""

    def compute_control_totals(name: str, rows: DataFrame) -> DataFrame:
        total_exprs = {
            column: f"CAST({CONTROL_TOTALS[name].get(column, 'NULL')} AS {data_type})"
            for column, data_type in CONTROL_TOTAL_TYPES.items()
        }
        return rows.agg(*to_aliased_columns(row_count="count(*)", **total_exprs))

    return union_with_label(
        "mart",
        {
            name: compute_control_totals(name, mart_df)
            for name, mart_df in marts.items()
        },
    )


def _aggregate_by_day(rows: DataFrame, date: str, **agg_exprs: str) -> DataFrame:
    return rows.groupBy(*to_aliased_columns(sales_date=date)).agg(
        *to_aliased_columns(**agg_exprs)
    )


def _get_product_dim(data: Dataset) -> DataFrame:
    return data.products.withColumnRenamed("price", "list_price")


def _get_customer_dim(data: Dataset) -> DataFrame:
    return data.customers.drop("zip").withColumnRenamed(
        "signup_date", "customer_signup_date"
    )


def _lookup_if_large(
    rows: DataFrame, labels: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Join a dimension only if it is too large to broadcast; ``_join_broadcast_dims`` joins the rest."""
    return (
        rows
        if can_broadcast(labels)
        else lookup(rows, labels, key, keys_from=keys_from)
    )


def _join_broadcast_dims(rows: DataFrame, data: Dataset) -> DataFrame:
    """Join broadcastable location and product dimensions, keeping their strings out of shuffles."""
    for join_key, dim_df in (
        ("zip", data.postal_areas),
        ("product_id", _get_product_dim(data)),
    ):
        if can_broadcast(dim_df):
            rows = rows.join(dim_df, join_key, "left")
    return rows


def _get_orders_with_location(data: Dataset) -> DataFrame:
    return _lookup_if_large(data.shop_orders, data.postal_areas, "zip")


def _get_orders_with_customers(data: Dataset) -> DataFrame:
    return lookup(
        _get_orders_with_location(data),
        _get_customer_dim(data),
        "customer_id",
        keys_from=data.shop_orders,
    )


def _build_order_details(data: Dataset, partitions: int | None) -> DataFrame:
    if "buyers_orders" in data:
        orders = data.buyers_orders
    else:
        orders = maybe_repartition(
            _get_orders_with_customers(data), partitions, "order_id"
        )
    unique_shipments = deduplicate_shipments(
        repartition_if_large(data.shipments, "order_id", partitions=partitions)
    )
    # Join on order_id last so the result is already partitioned for the join to the order lines.
    return (
        orders.withColumnRenamed("payment_method", "order_payment_method")
        .join(unique_shipments, "order_id", "left")
        .join(data.payments.drop("payment_method"), "order_id", "left")
    )
