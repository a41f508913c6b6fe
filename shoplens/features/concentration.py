"""Point-in-time features for the concentration of daily sales in top customers and products.

Both groups are recomputed for each month from earlier orders only, which avoids look-ahead leakage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.features.daily import DATE_COL, SHOP_TIMELINE, ratio_or_zero
from shoplens.functions.calendar import fill_gaps
from shoplens.functions.expressions import null_as_false, to_aliased_columns, is_in
from shoplens.operators.customers import (
    build_daily_purchase_history,
    add_point_in_time_rfm_scores,
)
from shoplens.operators.products import flag_top_sellers
from shoplens.operators.sales import build_sales_lines
from shoplens.session import run_concurrently
from shoplens.sources.scratch import materialize

VIP_SEGMENTS = ("Champions", "Loyal")

CONCENTRATION_MEASURES = (
    "vip_buyer_ratio",
    "vip_revenue_ratio",
    "top_seller_ratio",
    "avg_recency",
)


def build_concentration_features(
    orders: DataFrame, items: DataFrame, window: int = 7
) -> DataFrame:
    """Return four daily concentration measures and their trailing means.

    The measures are the VIP share of identified buyers, the VIP share of gross revenue, the top
    sellers' share of gross revenue, and the mean days since the buyers' previous purchase. Each is
    0 where undefined. The result covers every day from the first to the last with order lines.
    ``orders`` must not contain null order dates.
    """

    def aggregate_buyer_measures() -> DataFrame:
        is_vip = null_as_false(is_in("segment", VIP_SEGMENTS))
        scored_df = add_point_in_time_rfm_scores(
            materialize(build_daily_purchase_history(orders, items))
        )
        return (
            scored_df.where("revenue IS NOT NULL")
            .groupBy("order_date")
            .agg(
                *to_aliased_columns(
                    vip_buyer_ratio=ratio_or_zero(
                        f"count_if({is_vip})", "count(customer_id)"
                    ),
                    vip_revenue_ratio=_revenue_share_sql(is_vip),
                    avg_recency="coalesce(avg(days_since_purchase), 0)",
                )
            )
        )

    def aggregate_product_measures() -> DataFrame:
        grouped_sales = build_sales_lines(items, orders).groupBy(
            "product_id", "order_date"
        )
        flagged_df = flag_top_sellers(
            materialize(grouped_sales.agg(*to_aliased_columns(revenue="sum(revenue)")))
        )
        share_aggs = to_aliased_columns(
            top_seller_ratio=_revenue_share_sql("is_top_seller")
        )
        return flagged_df.groupBy("order_date").agg(*share_aggs)

    results = run_concurrently(
        orders.sparkSession,
        {"buyers": aggregate_buyer_measures, "products": aggregate_product_measures},
    )
    daily_df = results["buyers"].join(results["products"], "order_date")
    mean_exprs = {
        f"{name}_ma_{window}": SHOP_TIMELINE.past_mean(name, window)
        for name in CONCENTRATION_MEASURES
    }
    filled_df = fill_gaps(
        daily_df.selectExpr(f"order_date AS {DATE_COL}", *CONCENTRATION_MEASURES),
        SHOP_TIMELINE,
    )
    return filled_df.select("*", *to_aliased_columns(**mean_exprs))


def _revenue_share_sql(condition: str) -> str:
    return ratio_or_zero(f"sum(IF({condition}, revenue, NULL))", "sum(revenue)")
