"""Forecast features for per-product daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.features import history
from shoplens.features.daily import DATE_COL
from shoplens.functions.calendar import fill_gaps
from shoplens.functions.expressions import to_aliased_columns, total
from shoplens.functions.frames import union_by_name
from shoplens.functions.windows import Timeline
from shoplens.session import get_shuffle_partitions

PRODUCT_TIMELINE = Timeline(DATE_COL, ("product_id",))


def build_product_series_features(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build daily lag, rolling, EWM and stock features per product, from its first to last sale.

    Only days with a sale or an inventory snapshot are shuffled. The far more numerous empty days
    are gap-filled afterwards within each product's partition and go through a single window.
    """
    events_df = history.add_ewm_levels(
        _build_product_events(lines, inventory), PRODUCT_TIMELINE, "revenue"
    )
    forward_fill_cols = [
        name for name in events_df.columns if name not in ("revenue", "units")
    ]
    daily_df = fill_gaps(events_df, PRODUCT_TIMELINE, carry=forward_fill_cols)
    daily_df = history.add_lag_features(
        daily_df, PRODUCT_TIMELINE, ["revenue"], (1, 7, 30, 365)
    )
    daily_df = history.add_rolling_features(
        daily_df, PRODUCT_TIMELINE, ["revenue"], (7, 30), ["ma"]
    )
    daily_df = history.add_rolling_features(
        daily_df, PRODUCT_TIMELINE, ["revenue"], (30,), ["std"]
    )
    daily_df = history.convert_levels_to_ewm_features(
        daily_df, PRODUCT_TIMELINE, "revenue"
    )
    return daily_df.select(
        *(name for name in daily_df.columns if name != "stock_lag1"), "stock_lag1"
    )


def _build_product_events(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each product's days with a sale or stock update, between its first and last sale."""
    sales_df = lines.groupBy(
        "product_id", *to_aliased_columns(**{DATE_COL: "order_date"})
    ).agg(*to_aliased_columns(revenue="double(sum(revenue))", units="sum(quantity)"))
    snapshots_df = inventory.groupBy(
        "product_id", *to_aliased_columns(**{DATE_COL: "date_add(snapshot_date, 1)"})
    ).agg(*to_aliased_columns(stock=total("stock_on_hand")))
    sale_date = f"IF(units IS NULL, NULL, {DATE_COL})"
    first_sale, last_sale = (
        f"{agg_fn}({sale_date}) {PRODUCT_TIMELINE.whole}" for agg_fn in ("min", "max")
    )
    events_df = (
        union_by_name([sales_df, snapshots_df])
        .repartition(get_shuffle_partitions(lines.sparkSession), "product_id")
        .groupBy("product_id", DATE_COL)
        .agg(
            *to_aliased_columns(
                **{name: f"max({name})" for name in ("revenue", "units", "stock")}
            )
        )
        .select(
            "product_id",
            DATE_COL,
            *to_aliased_columns(
                on_sale=f"{DATE_COL} >= {first_sale} AND {DATE_COL} <= {last_sale}",
                revenue="coalesce(revenue, 0)",
                units="coalesce(units, 0)",
                stock_lag1=f"coalesce(last(stock, true) {PRODUCT_TIMELINE.rows(None, 0)}, 0)",
            ),
        )
    )
    return events_df.where("on_sale").drop("on_sale")
