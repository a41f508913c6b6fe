"""Promotion performance, discount elasticity and payment method analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoplens.functions.expressions import (
    round_for_comparison,
    bucketize,
    mean,
    to_aliased_columns,
    percent,
    percent_change,
    safe_divide,
    total,
)
from shoplens.functions.frames import unpivot_dimensions
from shoplens.functions.joins import aggregate_by_key, lookup
from shoplens.functions.sizing import estimate_join_partitions, estimate_partitions
from shoplens.functions.windows import over, share_pct
from shoplens.operators.sales import (
    GROSS_REVENUE_SQL,
    get_delivered_orders,
    derived_column_sql,
    build_sales_lines,
)
from shoplens.sources.dataset import Dataset

# Percentage profit change that a discount must exceed for each verdict; otherwise it is a "loss".
VERDICT_THRESHOLDS = (("good", 0), ("risky", -20))


def promo_usage(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate order lines with and without a promotion, per group.

    ``lines`` must already include product costs. An order with both kinds of line is counted in
    both rows.
    """
    usage = lines.groupBy(
        *by, *to_aliased_columns(has_promo="promo_id IS NOT NULL")
    ).agg(
        *to_aliased_columns(
            n_lines="count(*)",
            n_orders="count(DISTINCT order_id)",
            second_promo_lines="count(promo_id_2)",
            units="sum(quantity)",
            avg_quantity=mean("quantity"),
            revenue="sum(revenue)",
            avg_revenue=mean("revenue"),
            total_discount=total("discount_amount"),
            avg_discount=mean("discount_amount"),
            profit=total("revenue - cogs"),
        )
    )
    leading_cols = [*by, "has_promo", "n_lines"]
    line_share = to_aliased_columns(line_pct=share_pct("n_lines", by))
    return usage.select(*leading_cols, *line_share, *usage.columns[len(leading_cols) :])


def compute_promo_usage_by_scope(
    items: DataFrame, delivered_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute promotion usage for two scopes in one pass.

    The ``all`` scope uses net revenue and the ``delivered`` scope uses gross revenue.
    """
    order_scopes = delivered_orders.selectExpr(
        "order_id", "'delivered' AS narrow_scope"
    )
    sales_lines = build_sales_lines(items, products=products, labels=())
    lines = lookup(
        sales_lines,
        order_scopes,
        "order_id",
        keys_from=items,
        partitions=estimate_partitions(items),
    )
    scoped_lines = lines.drop("revenue").selectExpr(
        "*", "stack(2, 'all', narrow_scope) AS scope"
    )
    revenue_sql = f"IF(scope = 'all', {derived_column_sql(items, 'item_revenue')}, {GROSS_REVENUE_SQL}) AS revenue"
    return promo_usage(
        scoped_lines.where("scope IS NOT NULL").selectExpr("*", revenue_sql), ["scope"]
    )


def promotion_performance(
    lines: DataFrame, promotions: DataFrame, k: int = 10
) -> DataFrame:
    """Compute revenue, discount and profit for each promotion type and the top ``k`` campaign names.

    Lines are pre-aggregated by ``promo_id``, so the join processes one row per promotion.
    """
    promo_totals = lines.groupBy("promo_id").agg(
        *to_aliased_columns(
            units="sum(quantity)",
            revenue="sum(revenue)",
            discount=total("discount_amount"),
            discounted_lines="count(discount_amount)",
            profit=total("profit"),
        )
    )
    group_metrics = (
        unpivot_dimensions(
            promo_totals.join(promotions, "promo_id"), ["promo_type", "promo_name"]
        )
        .groupBy("dimension", "label")
        .agg(
            *to_aliased_columns(
                units="sum(units)",
                revenue="sum(revenue)",
                total_discount="sum(discount)",
                avg_discount=safe_divide("sum(discount)", "sum(discounted_lines)"),
                profit="sum(profit)",
                discount_rate_pct=percent(
                    "sum(discount)", "sum(revenue) + sum(discount)"
                ),
            )
        )
    )
    rank = to_aliased_columns(
        revenue_rank=f"row_number() {over(['dimension'], 'revenue DESC, label')}"
    )
    ranked = group_metrics.select(
        "dimension", "label", *rank, *group_metrics.columns[2:]
    )
    return ranked.where(f"dimension = 'promo_type' OR revenue_rank <= {k}")


def discount_response(
    items: DataFrame, orders: DataFrame, products: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Compare demand, margin and profit per category and discount level to a no-discount baseline.

    The baseline (level 0) contains the lines sold without a promotion. Lines with non-percentage
    promotions are excluded, as are categories with no baseline. Demand is the mean daily order
    count over the days with at least one sale at that level.
    """
    promo_levels = promotions.where("promo_type = 'percentage'").selectExpr(
        "promo_id", "coalesce(discount_value, 0) AS promo_level"
    )
    dated_orders = orders.where("order_date IS NOT NULL")
    # Join discount levels first: a later shuffle on promo_id would undo the partitioning by order.
    items_with_level = lookup(
        items,
        promo_levels,
        "promo_id",
        partitions=estimate_join_partitions(items, promo_levels),
    )
    eligible_items = items_with_level.where(
        "promo_id IS NULL OR promo_level IS NOT NULL"
    )
    lines = (
        build_sales_lines(
            eligible_items,
            dated_orders,
            products,
            labels=["category"],
            keep_salt=True,
            keys_from=items,
        )
        .where("category IS NOT NULL")
        .select("*", *to_aliased_columns(discount_level="coalesce(promo_level, 0)"))
    )
    daily_keys = ["category", "order_date", "discount_level"]
    agg_exprs = {
        "lines": "count(*)",
        "costed_lines": "count(profit)",
        "revenue": "sum(revenue)",
        "profit": total("profit"),
    }
    level_metrics = (
        aggregate_by_key(
            lines, "order_id", estimate_partitions(items), daily_keys, **agg_exprs
        )
        .groupBy(*daily_keys)
        .agg(
            *to_aliased_columns(
                orders="count(order_id)", **{name: f"sum({name})" for name in agg_exprs}
            )
        )
        .groupBy("category", "discount_level")
        .agg(
            *to_aliased_columns(
                n_lines="sum(lines)",
                demand="avg(orders)",
                line_profit=safe_divide("sum(profit)", "sum(costed_lines)"),
                revenue="sum(revenue)",
                profit="sum(profit)",
            )
        )
        .selectExpr(
            "*", f"IF(revenue > 0, {percent('profit', 'revenue')}, 0) AS margin"
        )
    )
    baseline_exprs = {
        f"base_{name}": f"max(IF(discount_level = 0, {name}, NULL)) {over(['category'])}"
        for name in ("demand", "margin", "line_profit")
    }
    profit_change = percent_change("line_profit", "base_line_profit")
    return (
        level_metrics.select("*", *to_aliased_columns(**baseline_exprs))
        .where("base_demand IS NOT NULL")
        .select(
            "category",
            "discount_level",
            "n_lines",
            "revenue",
            "profit",
            *to_aliased_columns(
                order_lift_pct=percent_change("demand", "base_demand"),
                elasticity=safe_divide("order_lift_pct", "discount_level"),
                promo_margin_pct="margin",
                margin_erosion_pp="margin - base_margin",
                profit_change_pct=f"IF(base_line_profit > 0, {profit_change}, 0)",
            ),
        )
    )


def delivered_discount_response(data: Dataset) -> DataFrame:
    """Compute ``discount_response`` over all delivered orders in the dataset."""
    orders = get_delivered_orders(data, through=None)
    return discount_response(data.order_items, orders, data.products, data.promotions)


def price_elasticity(response: DataFrame, min_lines: int = 30) -> DataFrame:
    """Filter ``discount_response`` to discounted levels with enough lines for a reliable estimate."""
    return response.where(_is_measurable_discount_sql(min_lines)).drop(
        "revenue", "profit"
    )


def discount_scenarios(
    response: DataFrame, levels: Sequence[int] = (5, 10, 15, 20), min_lines: int = 30
) -> DataFrame:
    """Project revenue and profit per category and discount from the category's mean elasticity.

    Categories with no measurable discount level get null projections and a null verdict.
    """
    margin = percent("profit", "revenue")
    volume_factor = "(1 + order_lift_pct / 100)"
    return (
        response.groupBy("category")
        .agg(
            *to_aliased_columns(
                elasticity=f"avg(IF({_is_measurable_discount_sql(min_lines)}, elasticity, NULL))",
                base_margin_pct=f"max(IF(discount_level = 0, {margin}, NULL))",
            )
        )
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, levels))})) AS discount_pct"
        )
        .select(
            "category",
            "discount_pct",
            "elasticity",
            "base_margin_pct",
            *to_aliased_columns(
                order_lift_pct="elasticity * discount_pct",
                revenue_change_pct=f"{volume_factor} * (100 - discount_pct) - 100",
                new_margin_pct="base_margin_pct - discount_pct",
                profit_change_pct=percent_change(
                    f"{volume_factor} * new_margin_pct", "base_margin_pct"
                ),
                verdict=bucketize(
                    round_for_comparison("profit_change_pct"),
                    VERDICT_THRESHOLDS,
                    "loss",
                ),
            ),
        )
    )


def summarize_payment_methods(payments: DataFrame) -> DataFrame:
    """Compute the payment count, mean value and mean number of instalments per payment method."""
    return (
        payments.where("payment_method IS NOT NULL")
        .groupBy("payment_method")
        .agg(
            *to_aliased_columns(
                n_payments="count(*)",
                avg_value=mean("payment_value"),
                avg_installments=mean("installments"),
            )
        )
    )


def _is_measurable_discount_sql(min_lines: int) -> str:
    return f"discount_level > 0 AND n_lines >= {min_lines}"
