"""Returns, delivery speed and their effect on ratings and fees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoplens.functions.expressions import mean, to_aliased_columns, safe_divide, total
from shoplens.functions.frames import (
    unpivot_dimensions,
    create_literal_df,
    union_by_name,
)
from shoplens.functions.joins import lookup, repartition_if_large
from shoplens.functions.quantiles import compute_distribution_quantiles
from shoplens.functions.ranking import sort_rows
from shoplens.operators.sales import (
    add_delivery_time,
    derived_column_sql,
    deduplicate_shipments,
    join_order_payments,
)
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import materialize

SIZE_REASON_CONDITION = "return_reason RLIKE '(?i)size'"

# Delivery speed bands as (label, min days, max days), with inclusive bounds.
DELIVERY_SPEED_BANDS = (
    ("Fast", 0, 2),
    ("Normal", 3, 5),
    ("Slow", 6, 10),
    ("Very Slow", 11, 100),
)


def returns_by_category(
    returns: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate returns and the net value of matching order lines, per category and in ``total``.

    A return counts once for each line with the same order and product, or once if none matches.
    Pair counts are computed by multiplying each side's row count, which avoids join fan-out.
    """
    partitioned_items = repartition_if_large(items, "order_id", "product_id")
    line_totals = partitioned_items.groupBy("order_id", "product_id").agg(
        *to_aliased_columns(
            lines="count(*)", value=f"sum({derived_column_sql(items, 'item_revenue')})"
        )
    )
    return_totals = (
        lookup(returns, products.select("product_id", "category"), "product_id")
        .groupBy("order_id", "product_id", "category", "return_quantity")
        .agg(
            *to_aliased_columns(
                n="count(*)",
                refunded="sum(refund_amount)",
                refunds="count(refund_amount)",
            )
        )
    )
    totals_by_quantity = materialize(
        return_totals.join(line_totals, ["order_id", "product_id"], "left")
        .selectExpr(
            "*", "explode(array('total', concat('category:', category))) AS scope"
        )
        .where("scope IS NOT NULL")
        .groupBy("scope", "return_quantity")
        .agg(
            *to_aliased_columns(
                pairs="sum(n * coalesce(lines, 1))",
                lost="sum(n * value)",
                weight="sum(n)",
                refunded="sum(refunded)",
                refunds="sum(refunds)",
            )
        )
    )
    quantities = totals_by_quantity.selectExpr(
        "scope", "bigint(return_quantity) AS value", "weight"
    )
    medians = compute_distribution_quantiles(
        sort_rows(quantities.dropna(), ["value"], ["scope"]), median=0.5
    )
    total_placeholder = create_literal_df(
        returns.sparkSession, [("total",)], "scope string"
    )
    return (
        union_by_name([totals_by_quantity, medians, total_placeholder])
        .groupBy("scope")
        .agg(
            *to_aliased_columns(
                return_count=total("pairs"),
                value_lost=total("lost"),
                return_rows=total("weight"),
                median_quantity="double(max(median))",
                avg_refund=safe_divide("sum(refunded)", "sum(refunds)"),
            )
        )
    )


def count_wrong_size_returns(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Sum returned units per product size where the reason contains "size" (case-insensitive)."""
    return (
        returns.where(SIZE_REASON_CONDITION)
        .groupBy("product_id")
        .agg(*to_aliased_columns(units=total("return_quantity")))
        .join(products.where("size IS NOT NULL"), "product_id")
        .groupBy("size")
        .agg(*to_aliased_columns(returned_units="sum(units)"))
    )


def compute_rating_by_delivery_time(
    shipments: DataFrame, reviews: DataFrame, max_days: int = 30, min_ratings: int = 5
) -> DataFrame:
    """Compute the mean rating per delivery time in days, for groups with at least ``min_ratings``.

    Every shipment row of an order, including duplicates, is paired with every rating of that order.
    Both sides are pre-aggregated by order, so duplicates act as weights without join fan-out.
    """
    shipments_by_order = (
        add_delivery_time(shipments)
        .where(f"delivery_time BETWEEN 0 AND {max_days}")
        .groupBy("order_id")
        .agg(
            *to_aliased_columns(delivery_days="max(delivery_time)", parcels="count(*)")
        )
    )
    ratings_by_order = (
        reviews.where("rating IS NOT NULL")
        .groupBy("order_id")
        .agg(*to_aliased_columns(ratings="count(*)", stars="double(sum(rating))"))
    )
    return (
        shipments_by_order.join(ratings_by_order, "order_id")
        .groupBy("delivery_days")
        .agg(
            *to_aliased_columns(
                n_ratings="sum(parcels * ratings)",
                avg_rating=safe_divide(
                    "sum(parcels * stars)", "sum(parcels * ratings)"
                ),
            )
        )
        .where(f"n_ratings >= {min_ratings}")
    )


def compute_region_performance(data: Dataset) -> DataFrame:
    """Compute order count, paid revenue and mean delivery days per delivery region."""
    delivery_by_order = (
        add_delivery_time(data.shipments)
        .groupBy("order_id")
        .agg(
            *to_aliased_columns(
                days="sum(delivery_time)", parcels="count(delivery_time)"
            )
        )
    )
    return (
        join_order_payments(
            _get_orders_with_region(data), data.payments, keep_unpaid=True
        )
        .join(delivery_by_order, "order_id", "left")
        .groupBy("region")
        .agg(
            *to_aliased_columns(
                n_orders="count(*)",
                revenue=total("total_amount"),
                avg_delivery_days=safe_divide("sum(days)", "sum(parcels)"),
            )
        )
    )


def shipping_fee_by_speed(data: Dataset) -> DataFrame:
    """Count orders with a region and average their fee per speed band, including empty bands."""
    indexed_bands = list(enumerate(DELIVERY_SPEED_BANDS, start=1))
    when_clauses = " ".join(
        f"WHEN delivery_time BETWEEN {min_days} AND {max_days} THEN {band_order}"
        for band_order, (_, min_days, max_days) in indexed_bands
    )
    fees_by_band = (
        add_delivery_time(deduplicate_shipments(data.shipments))
        .join(_get_orders_with_region(data), "order_id", "left_semi")
        .groupBy(*to_aliased_columns(band_order=f"CASE {when_clauses} END"))
        .agg(*to_aliased_columns(n_orders="count(*)", avg_fee=mean("shipping_fee")))
    )
    band_rows = [(label, band_order) for band_order, (label, _, _) in indexed_bands]
    bands = create_literal_df(
        fees_by_band.sparkSession, band_rows, "speed_band string, band_order int"
    )
    return bands.join(fees_by_band, "band_order", "left").selectExpr(
        "speed_band", "band_order", "coalesce(n_orders, 0) AS n_orders", "avg_fee"
    )


def build_after_sales_scorecard(
    lines: DataFrame,
    returns: DataFrame,
    reviews: DataFrame,
    dimensions: Sequence[str] = ("product_id", "region", "age_group"),
) -> DataFrame:
    """Aggregate sales, returns, the top return reason and the mean rating per dimension value.

    The line, return and review marts are unioned rather than joined to avoid fan-out, and one
    aggregation covers all dimensions. Ties for the top reason are broken in ascending sort order.
    """
    dimension_exprs = [f"string({name}) AS {name}" for name in dimensions]
    event_dfs = [
        lines.selectExpr(*dimension_exprs, "1 AS n_lines", "quantity AS units_sold"),
        returns.selectExpr(
            *dimension_exprs,
            "return_reason",
            "1 AS n_returns",
            "return_quantity AS returned_units",
            "refund_amount AS refunds",
        ),
        reviews.selectExpr(*dimension_exprs, "1 AS n_reviews", "rating"),
    ]
    additive_columns = (
        "n_lines",
        "units_sold",
        "n_returns",
        "returned_units",
        "refunds",
        "n_reviews",
    )
    sum_exprs = {name: total(name) for name in additive_columns}
    reason_sort_key = (
        "IF(return_reason IS NULL, NULL, struct(-n_returns, return_reason))"
    )
    return (
        unpivot_dimensions(union_by_name(event_dfs), dimensions)
        .groupBy("dimension", "label", "return_reason")
        .agg(
            *to_aliased_columns(
                **sum_exprs, stars="sum(rating)", ratings="count(rating)"
            )
        )
        .groupBy("dimension", "label")
        .agg(
            *to_aliased_columns(
                **sum_exprs,
                return_rate=safe_divide(sum_exprs["n_returns"], sum_exprs["n_lines"]),
                top_return_reason=f"min_by(return_reason, {reason_sort_key})",
                avg_rating=safe_divide("sum(stars)", "sum(ratings)"),
            )
        )
    )


def _get_orders_with_region(data: Dataset) -> DataFrame:
    """Return orders with a known delivery region, skipping the join if the column already exists."""
    if "region" in data.shop_orders.columns:
        return data.shop_orders.where("region IS NOT NULL")
    regions = data.postal_areas.where("region IS NOT NULL").select("zip", "region")
    return lookup(data.shop_orders, regions, "zip", "inner")
