"""Top-level KPIs, each set built by merging independent single-row aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.functions.expressions import (
    clip,
    mean,
    to_aliased_columns,
    percent,
    total,
)
from shoplens.functions.frames import merge_scalar_aggregates
from shoplens.operators.sales import (
    join_item_costs,
    daily_sales,
    add_delivery_time,
    derived_column_sql,
    mean_unit_margin_sql,
    join_order_payments,
    aggregate_by_product,
    get_sold_items,
    line_aggregate_sql,
)
from shoplens.sources.dataset import Dataset

# Revenue at which the revenue score reaches its maximum of 100.
REVENUE_TARGET = 10_000_000_000


def executive_kpis(data: Dataset) -> DataFrame:
    """Compute paid revenue, orders, buyers, margin, return rate, delivery time and repeat rate.

    The return rate counts return rows per order, and the repeat rate is relative to buyers.
    """
    order_kpis = join_order_payments(
        data.shop_orders, data.payments, keep_unpaid=True
    ).agg(
        *to_aliased_columns(
            revenue=total("total_amount"), n_orders="count(*)", aov=mean("total_amount")
        )
    )
    if "customer_totals" in data:
        customer_totals = data.customer_totals
    else:
        customer_totals = data.shop_orders.groupBy("customer_id").agg(
            *to_aliased_columns(n_orders="count(*)")
        )
    buyer_kpis = customer_totals.where("customer_id IS NOT NULL").agg(
        *to_aliased_columns(
            buyers="count(*)",
            repeat_rate_pct=percent("count_if(n_orders > 1)", "count(*)"),
        )
    )
    margin_kpis = daily_sales(data).agg(
        *to_aliased_columns(
            gross_margin_pct=f"avg({percent('revenue - cogs', 'revenue')})"
        )
    )
    delivery_kpis = add_delivery_time(data.shipments).agg(
        *to_aliased_columns(
            avg_delivery_days="avg(delivery_time)",
            median_delivery_days="median(delivery_time)",
        )
    )
    return_kpis = data.order_returns.selectExpr("count(*) AS n_returns")
    return merge_scalar_aggregates(
        order_kpis, buyer_kpis, margin_kpis, delivery_kpis, return_kpis
    ).selectExpr(
        "revenue",
        "n_orders",
        "buyers",
        "aov",
        "gross_margin_pct",
        f"{percent('n_returns', 'n_orders')} AS return_rate_pct",
        "avg_delivery_days",
        "median_delivery_days",
        "repeat_rate_pct",
    )


def build_health_scorecard(kpis: DataFrame) -> DataFrame:
    """Add five health scores to the executive KPIs, where 100 is good.

    The delivery score is 100 at three days and is not capped, so faster delivery exceeds 100.
    """
    return kpis.select(
        "*",
        *to_aliased_columns(
            revenue_score=clip(percent("revenue", str(REVENUE_TARGET)), 0, 100),
            margin_score="gross_margin_pct",
            retention_score=clip("3 * repeat_rate_pct", high=100),
            operations_score=clip("100 - 5 * return_rate_pct", low=0),
            delivery_score=clip("130 - 10 * avg_delivery_days", low=0),
        ),
    )


def compute_acquisition_kpis(data: Dataset) -> DataFrame:
    """Compute customer and channel counts, and mean sessions and bounce rate per traffic record."""
    return merge_scalar_aggregates(
        data.customers.agg(
            *to_aliased_columns(
                n_customers="count(*)", n_channels="count(DISTINCT acquisition_channel)"
            )
        ),
        data.web_traffic.agg(
            *to_aliased_columns(
                avg_sessions="avg(sessions)", avg_bounce_rate="avg(bounce_rate)"
            )
        ),
    )


def compute_product_kpis(data: Dataset) -> DataFrame:
    """Compute product and category counts, net revenue and mean unit margin over all order lines."""
    items = join_item_costs(get_sold_items(data), data.products)
    net_revenue_expr = total(derived_column_sql(items, "item_revenue"))
    return merge_scalar_aggregates(
        data.products.agg(
            *to_aliased_columns(
                n_products="count(*)", n_categories="count(DISTINCT category)"
            )
        ),
        items.agg(
            *to_aliased_columns(
                net_revenue=net_revenue_expr,
                avg_unit_margin_pct=mean_unit_margin_sql(items),
            )
        ),
    )


def compute_operations_kpis(data: Dataset) -> DataFrame:
    """Compute order count, percentage with status ``returned``, mean delivery days and mean rating."""
    returned_pct_expr = percent("count_if(order_status = 'returned')", "count(*)")
    return merge_scalar_aggregates(
        data.shop_orders.agg(
            *to_aliased_columns(
                n_orders="count(*)", returned_order_pct=returned_pct_expr
            )
        ),
        add_delivery_time(data.shipments).agg(
            *to_aliased_columns(avg_delivery_days="avg(delivery_time)")
        ),
        data.reviews.agg(*to_aliased_columns(avg_rating=mean("rating"))),
    )


def profit_waterfall(data: Dataset) -> DataFrame:
    """Build five signed waterfall steps from gross revenue to net profit, across all order statuses."""
    items = get_sold_items(data)
    product_agg_exprs = {
        "revenue": line_aggregate_sql(items, "gross_revenue"),
        "units": "sum(quantity)",
        "discount": "sum(discount_amount)",
    }
    sales_totals = aggregate_by_product(
        items, data.products, ["unit_cost"], **product_agg_exprs
    ).agg(
        *to_aliased_columns(
            gross_revenue=total("revenue"),
            cogs=f"-{total('units * unit_cost')}",
            discounts=f"-{total('discount')}",
        )
    )
    shipping_total = data.shipments.agg(
        *to_aliased_columns(shipping=f"-{total('shipping_fee')}")
    )
    amounts = merge_scalar_aggregates(sales_totals, shipping_total)
    amounts = amounts.selectExpr("*", f"{' + '.join(amounts.columns)} AS net_profit")
    steps_sql = ", ".join(
        f"struct('{name}' AS step, {step_order} AS step_order, {name} AS amount)"
        for step_order, name in enumerate(amounts.columns, start=1)
    )
    return amounts.selectExpr(f"inline(array({steps_sql}))")
