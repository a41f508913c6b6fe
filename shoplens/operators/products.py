"""Product analytics: pricing, top sellers, revenue concentration and inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shoplens.functions.expressions import (
    case_when,
    null_as_false,
    mean,
    to_aliased_columns,
    percent,
    total,
)
from shoplens.functions.frames import unpivot_dimensions, get_top_k_groups
from shoplens.functions.joins import lookup, join_group_totals
from shoplens.functions.ranking import sort_rows
from shoplens.functions.windows import (
    Timeline,
    at_or_above_mean,
    month_number,
    over,
    share_pct,
)
from shoplens.operators.sales import (
    join_item_costs,
    derived_column_sql,
    mean_unit_margin_sql,
    aggregate_by_product,
)
from shoplens.operators.timeseries import add_moving_average
from shoplens.sources.scratch import materialize

# Inclusive upper bound on cumulative revenue percentage per class; remaining products are "C".
ABC_THRESHOLDS = (("A", 80), ("B", 95))

# Approximate maximum number of colours collected into one row when building the size-colour grid.
PALETTE_COLORS = 1000


def add_product_margins(products: DataFrame) -> DataFrame:
    """Add the per-unit list ``margin`` and ``margin_pct``, which is null when the price is 0."""
    margin_cols = to_aliased_columns(
        margin="price - cogs", margin_pct=percent("price - cogs", "price")
    )
    return products.select("*", *margin_cols)


def summarize_segment_pricing(products: DataFrame) -> DataFrame:
    """Compute the mean list price, cost and margin per segment, including unsold products."""
    return (
        add_product_margins(products)
        .where("segment IS NOT NULL")
        .groupBy("segment")
        .agg(
            *to_aliased_columns(
                n_products="count(*)",
                **{
                    f"avg_{name}": mean(name)
                    for name in ("price", "cogs", "margin", "margin_pct")
                },
            )
        )
    )


def product_group_performance(
    lines: DataFrame, by: Sequence[str] = ("category", "segment")
) -> DataFrame:
    """Compute gross revenue, volume, profit and margin per value of each ``by`` dimension.

    ``lines`` must already include product costs.
    """
    group_metrics = (
        unpivot_dimensions(lines, by)
        .groupBy("dimension", "label")
        .agg(
            *to_aliased_columns(
                revenue="sum(revenue)",
                units="sum(quantity)",
                n_orders="count(DISTINCT order_id)",
                avg_unit_price=mean("unit_price"),
                profit=total("profit"),
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                revenue_pct=share_pct("revenue", ["dimension"]),
                margin_pct=percent("profit", "revenue"),
            ),
        )
    )
    return _add_relative_performance(group_metrics, "margin_pct", ["dimension"])


def category_mix(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute net revenue share and mean unit margin per category across all order lines."""
    category_metrics = (
        join_item_costs(items, products, ["category"])
        .where("category IS NOT NULL")
        .groupBy("category")
        .agg(
            *to_aliased_columns(
                revenue=f"sum({derived_column_sql(items, 'item_revenue')})",
                units="sum(quantity)",
                n_products="count(DISTINCT product_id)",
                avg_margin_pct=mean_unit_margin_sql(items),
            )
        )
        .select("*", *to_aliased_columns(revenue_pct=share_pct("revenue")))
    )
    return _add_relative_performance(category_metrics, "avg_margin_pct")


def compute_category_trend(lines: DataFrame, top: int = 5) -> DataFrame:
    """Compute monthly revenue and its three-month moving average for the ``top`` categories.

    The moving average skips months without sales.
    """
    monthly_revenue = materialize(
        lines.where("category IS NOT NULL")
        .groupBy(
            "category", *to_aliased_columns(month_start="trunc(order_date, 'month')")
        )
        .agg(*to_aliased_columns(revenue="sum(revenue)"))
    )
    category_totals = monthly_revenue.groupBy("category").agg(
        *to_aliased_columns(overall="sum(revenue)")
    )
    top_categories = get_top_k_groups(
        category_totals, "category", "overall", top
    ).selectExpr(
        "category",
        f"row_number() {over(order='overall DESC, category')} AS category_rank",
    )
    ranked = monthly_revenue.join(top_categories, "category").select(
        "category", "month_start", "category_rank", "revenue"
    )
    return add_moving_average(
        ranked, Timeline("month_start", ["category"]), "revenue", 3
    )


def pareto_concentration(lines: DataFrame, cutoff: float = 80) -> DataFrame:
    """Return a one-row summary of the top sellers within ``cutoff`` percent of cumulative revenue."""
    within_cutoff = _within_cumulative_share_sql(cutoff)
    product_revenue = lines.groupBy("product_id").agg(
        *to_aliased_columns(revenue="sum(revenue)")
    )
    return _rank_by_revenue(product_revenue).agg(
        *to_aliased_columns(
            products_sold="count(*)",
            total_revenue=total("revenue"),
            core_products=f"count_if({within_cutoff})",
            core_revenue=total(f"IF({within_cutoff}, revenue, NULL)"),
            core_product_pct=percent(f"count_if({within_cutoff})", "count(*)"),
        )
    )


def flag_top_sellers(sold: DataFrame, cutoff: float = 80) -> DataFrame:
    """Add ``is_top_seller`` to materialized revenue per ``product_id`` and ``order_date``.

    The flag is true if the product was a core product, as defined by ``pareto_concentration``,
    as of the start of the month.
    """
    with_month = sold.select("*", *to_aliased_columns(month=month_number("order_date")))
    timeline = Timeline("month", ["product_id"])
    monthly_revenue = with_month.groupBy("product_id", "month").agg(
        *to_aliased_columns(own="sum(revenue)")
    )
    prior_revenue = (
        join_group_totals(
            monthly_revenue, with_month.selectExpr("max(month) AS final_month")
        )
        .select(
            "*",
            *to_aliased_columns(
                revenue=f"sum(own) {timeline.ordered}",
                last=f"coalesce({timeline.lag('month', -1)}, final_month)",
            ),
        )
        .where("month < last")
        .selectExpr(
            "product_id",
            "revenue",
            "last",
            "explode(sequence(month + 1, last)) AS month",
        )
    )
    # The join below only needs the rank for the month of each product's next sale.
    ranked = _rank_by_revenue(prior_revenue, ["month"]).where("month = last")
    top_sellers = ranked.where(_within_cumulative_share_sql(cutoff)).selectExpr(
        "product_id", "month", "true AS is_core"
    )
    flagged = with_month.join(top_sellers, ["product_id", "month"], "left")
    return flagged.select(
        *sold.columns, *to_aliased_columns(is_top_seller=null_as_false("is_core"))
    )


def abc_classes(items: DataFrame, products: DataFrame) -> DataFrame:
    """Rank sold products by net revenue and assign ABC classes by cumulative revenue share."""
    net_revenue_sql = f"sum({derived_column_sql(items, 'item_revenue')})"
    product_revenue = aggregate_by_product(
        items, products, ["category", "segment"], revenue=net_revenue_sql
    )
    rules = [
        (label, _within_cumulative_share_sql(threshold))
        for label, threshold in ABC_THRESHOLDS
    ]
    return _rank_by_revenue(product_revenue).select(
        "product_id",
        "category",
        "segment",
        "revenue",
        *to_aliased_columns(
            revenue_rank="rank",
            rank_pct=percent("rank", "rank_end"),
            cumulative_pct=percent("cumulative", "cumulative_end"),
            abc_class=case_when(rules, "C"),
        ),
    )


def summarize_abc_classes(classified_products: DataFrame) -> DataFrame:
    """Compute the product count, revenue and their percentage shares per ABC class."""
    share_cols = to_aliased_columns(
        class_product_pct=share_pct("n_products"),
        class_revenue_pct=share_pct("revenue"),
    )
    return (
        classified_products.groupBy("abc_class")
        .agg(*to_aliased_columns(n_products="count(*)", revenue="sum(revenue)"))
        .select("*", *share_cols)
    )


def compute_size_color_gaps(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sell-through and stockout rates for every size and colour combination.

    Combinations without inventory snapshots are filled with 0.
    """
    variants = products.select("product_id", "size", "color").dropna()
    variant_stats = materialize(
        lookup(inventory, variants, "product_id", "inner")
        .groupBy("size", "color")
        .agg(
            *to_aliased_columns(
                n="count(*)",
                sell_through="avg(sell_through_rate)",
                stockout="avg(stockout_flag)",
            )
        )
    )
    n_buckets = variant_stats.select("color").distinct().count() // PALETTE_COLORS + 1
    color_buckets = variant_stats.groupBy(
        *to_aliased_columns(palette=f"pmod(hash(color), {n_buckets})")
    ).agg(*to_aliased_columns(colors="collect_set(color)"))
    grid = (
        variant_stats.select("size")
        .distinct()
        .selectExpr("size", f"explode(sequence(0, {n_buckets - 1})) AS palette")
        .join(color_buckets.hint("merge"), "palette")
        .selectExpr("size", "explode(colors) AS color")
    )
    return grid.join(variant_stats, ["size", "color"], "left").select(
        "size",
        "color",
        *to_aliased_columns(
            n_snapshots="coalesce(n, 0)",
            avg_sell_through="IF(n IS NULL, 0, sell_through)",
            stockout_rate="IF(n IS NULL, 0, stockout)",
        ),
    )


def inventory_bullwhip(inventory: DataFrame) -> DataFrame:
    """Return a one-row summary of bullwhip product-months and total reorder alerts.

    A bullwhip product-month has both a stockout and an overstock.
    """
    return (
        inventory.groupBy(
            "product_id", *to_aliased_columns(month="trunc(snapshot_date, 'month')")
        )
        .agg(
            *to_aliased_columns(
                whipped="max(stockout_flag) = 1 AND max(overstock_flag) = 1",
                reorders="sum(reorder_flag)",
            )
        )
        .agg(
            *to_aliased_columns(
                product_months="count(*)",
                bullwhip_months="count_if(whipped)",
                bullwhip_pct=percent("count_if(whipped)", "count(*)"),
                reorder_flags=total("reorders"),
            )
        )
    )


def _add_relative_performance(
    group_metrics: DataFrame, margin: str, by: Sequence[str] = ()
) -> DataFrame:
    flag_cols = to_aliased_columns(
        high_share=at_or_above_mean("revenue_pct", by),
        high_margin=at_or_above_mean(margin, by),
    )
    return group_metrics.select("*", *flag_cols)


def _rank_by_revenue(product_revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    sorted_rows = sort_rows(product_revenue, [desc("revenue"), "product_id"], by)
    return sorted_rows.running_totals(rank="1", cumulative="revenue")


def _within_cumulative_share_sql(threshold: float) -> str:
    """Build a division-free SQL predicate for a cumulative share of at most ``threshold`` percent."""
    excess = f"100 * cumulative - {threshold} * cumulative_end"
    return (
        f"IF(cumulative_end > 0, {excess} <= 0, cumulative_end < 0 AND {excess} >= 0)"
    )
