"""Product sales, margin and inventory reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shoplens.functions.frames import select_for_report
from shoplens.operators import baskets, marts, products, sales
from shoplens.periods import TRAIN_END
from shoplens.reports.inputs import report
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import keeps_only_result


@report
def product_margins(data: Dataset) -> DataFrame:
    """Return each product's list-price margin, per unit and as a percentage."""
    return select_for_report(
        products.add_product_margins(data.products),
        "product_id",
        "category",
        "segment",
        "price",
        "cogs",
        "margin",
        "margin_pct",
    )


@report
def segment_pricing(data: Dataset) -> DataFrame:
    """Summarize list price, cost and margin by product segment."""
    return products.summarize_segment_pricing(data.products)


@report
def product_group_performance(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Summarize delivered training revenue, volume, profit and margin by category and segment."""
    lines = sales.delivered_lines(data, train_end, with_products=True)
    return select_for_report(products.product_group_performance(lines))


@report
def category_trend(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute smoothed monthly training-period revenue for the top five categories."""
    lines = sales.delivered_lines(data, train_end, with_products=True)
    return select_for_report(products.compute_category_trend(lines))


@report
def category_mix(data: Dataset) -> DataFrame:
    """Compare net revenue share with unit margin per category, across all order lines."""
    return select_for_report(
        products.category_mix(sales.get_sold_items(data), data.products)
    )


@report
def pareto_concentration(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute how many products account for 80% of delivered training-period revenue."""
    lines = sales.delivered_lines(data, train_end)
    return select_for_report(products.pareto_concentration(lines))


@report
def abc_classes(data: Dataset) -> DataFrame:
    """Rank sold products by net revenue and add their ABC class and class-level shares."""
    classified = products.abc_classes(sales.get_sold_items(data), data.products)
    share_cols = ["class_product_pct", "class_revenue_pct"]
    class_shares = broadcast(
        products.summarize_abc_classes(classified).select("abc_class", *share_cols)
    )
    return select_for_report(
        classified.join(class_shares, "abc_class"), *classified.columns, *share_cols
    )


@report
def abc_summary(data: Dataset) -> DataFrame:
    """Summarize product count, net revenue and the share of each by ABC class."""
    return select_for_report(
        products.summarize_abc_classes(
            products.abc_classes(data.order_items, data.products)
        )
    )


@report
@keeps_only_result
def market_basket_pairs(data: Dataset) -> DataFrame:
    """Find cross-sell product pairs that co-occur in at least three delivered orders."""
    lines = sales.delivered_lines(data, train_end=None)
    return baskets.compute_basket_pairs(lines)


@report
def size_color_gaps(data: Dataset) -> DataFrame:
    """Compute sell-through and stockout rates for each size and color combination."""
    return products.compute_size_color_gaps(data.inventory, data.products)


@report
def inventory_bullwhip(data: Dataset) -> DataFrame:
    """Report product-months with both a stockout and an overstock, plus reorder alerts."""
    return products.inventory_bullwhip(data.inventory)


@report
def inventory_snapshots(data: Dataset) -> DataFrame:
    """Aggregate stock levels, movements, flagged products and mean rates per inventory snapshot."""
    return marts.aggregate_inventory_snapshots(data.inventory)
