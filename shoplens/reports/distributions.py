"""Frequency, distribution, outlier and correlation reports."""

from datetime import date

from pyspark.sql import DataFrame

from shoplens.features.daily import DATE_COL, build_daily_base
from shoplens.functions.expressions import indicator, to_aliased_columns, percent
from shoplens.functions.frames import (
    create_literal_df,
    select_for_report,
    union_with_label,
)
from shoplens.operators import sales, sketches, statistics
from shoplens.operators.cleaning import fill_null_categories
from shoplens.operators.products import add_product_margins
from shoplens.operators.timeseries import aggregate_daily_visits
from shoplens.periods import TRAIN_END
from shoplens.reports.inputs import report
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import materialize

TOP_CITIES = 10


@report
def value_counts(data: Dataset) -> DataFrame:
    """Compute value counts and shares for the main categorical columns and the top ten cities."""
    count_values = statistics.value_counts
    order_cols = ["order_status", "payment_method", "device_type", "order_source"]
    customers = fill_null_categories(data.customers, {"age_group": "Unknown"})
    counts = {
        "products": count_values(data.products, ["category", "segment", "size"]),
        "postal_areas": count_values(
            data.postal_areas, ["region", "city"], top={"city": TOP_CITIES}
        ),
        "shop_orders": count_values(data.shop_orders, order_cols),
        "order_returns": count_values(data.order_returns, ["return_reason"]),
        "customers": count_values(customers, ["age_group"]),
    }
    return union_with_label("table_name", counts)


@report
def age_groups(data: Dataset) -> DataFrame:
    """Return the distinct customer age groups, including null."""
    return statistics.get_distinct_values(data.customers, "age_group")


@report
def catalogue_statistics(data: Dataset) -> DataFrame:
    """Compute summary statistics for product list price, cost and margin."""
    products = add_product_margins(data.products)
    return statistics.describe_numeric(
        products, ["price", "cogs", "margin", "margin_pct"]
    )


@report
def catalogue_histograms(data: Dataset) -> DataFrame:
    """Compute histograms of product list price, cost and margin percentage."""
    products = add_product_margins(data.products)
    measures = ("price", "cogs", "margin_pct")
    histograms = {
        name: statistics.compute_histogram(products, name, bins=30) for name in measures
    }
    return union_with_label("measure", histograms).withColumnRenamed("n", "n_products")


@report
def order_measure_statistics(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute summary statistics, skewness and log-transform advice for delivered training orders."""
    measures = ["revenue", "units", "cogs", "profit", "margin_pct"]
    orders = materialize(
        select_for_report(_training_orders(data, train_end), *measures)
    )
    summary_df = statistics.describe_numeric(orders, measures)
    return summary_df.join(statistics.profile_skewness(orders, measures), "measure")


@report
def order_value_histograms(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute histograms of delivered order revenue, log revenue and units, and all paid amounts."""
    orders = materialize(
        sales.delivered_lines(data, train_end)
        .groupBy("order_id")
        .agg(*to_aliased_columns(revenue="sum(revenue)", units="sum(quantity)"))
        .selectExpr("revenue", "log1p(revenue) AS log_revenue", "units")
    )
    amounts = materialize(
        sales.join_order_payments(data.shop_orders, data.payments).select(
            "total_amount"
        )
    )
    histograms = {
        "revenue": statistics.compute_histogram(orders, "revenue"),
        "log_revenue": statistics.compute_histogram(orders, "log_revenue"),
        "units": statistics.compute_histogram(orders, "units", bins=None),
        "paid_amount": statistics.compute_histogram(amounts, "total_amount"),
    }
    return union_with_label("measure", histograms).withColumnRenamed("n", "n_orders")


@report
def order_margin_histogram(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute a histogram of margin percentage for delivered training orders."""
    margins = materialize(_training_orders(data, train_end).select("margin_pct"))
    return statistics.compute_histogram(margins, "margin_pct").withColumnRenamed(
        "n", "n_orders"
    )


@report
def paid_amount_box_stats(data: Dataset) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of paid order amounts, overall and per year."""
    amounts = _expand_by_period(
        sales.join_order_payments(data.shop_orders, data.payments)
    )
    box_stats = statistics.compute_boxplot_stats(amounts, "total_amount", ["period"])
    # Always include the overall row, even if there are no paid orders.
    overall_df = create_literal_df(box_stats.sparkSession, [("all",)], "period string")
    joined_df = box_stats.join(overall_df, "period", "full")
    filled_df = joined_df.fillna(0, ["n", "low_outliers", "high_outliers"])
    return select_for_report(filled_df.withColumnRenamed("n", "n_orders"))


@report
def paid_amount_outliers(data: Dataset) -> DataFrame:
    """Return paid orders whose amount is outside the overall IQR fences."""
    output_cols = [
        "order_id",
        "order_date",
        "customer_id",
        "order_status",
        "total_amount",
    ]
    orders = materialize(
        sales.join_order_payments(data.shop_orders, data.payments).select(output_cols)
    )
    outliers = statistics.flag_iqr_outliers(orders, "total_amount").where(
        "is_iqr_outlier"
    )
    fence_cols = to_aliased_columns(
        side="IF(total_amount < lower_bound, 'low', 'high')",
        lower_fence="lower_bound",
        upper_fence="upper_bound",
    )
    return select_for_report(outliers.select(*output_cols, *fence_cols))


@report
def approx_paid_quantiles(data: Dataset) -> DataFrame:
    """Approximate the quartiles and p99 of paid order amounts in one pass, overall and per year."""
    amounts = _expand_by_period(
        sales.join_order_payments(data.shop_orders, data.payments)
    )
    quantiles = sketches.compute_approx_quantiles(
        amounts, "total_amount", by=["period"]
    )
    return quantiles.selectExpr(
        "period", "percentile", "n AS n_orders", "value AS amount"
    )


@report
def top_outlier_orders(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Return the ten highest-revenue IQR outliers among delivered training orders."""
    measures = ["revenue", "units", "total_discount", "margin_pct"]
    orders = _training_orders(data, train_end).select("order_id", *measures)
    top_outliers = statistics.find_top_outliers(
        materialize(orders), "revenue", "order_id"
    )
    return select_for_report(
        top_outliers.withColumnRenamed("rank", "revenue_rank"),
        "order_id",
        "revenue_rank",
        *measures,
        "upper_bound",
        "outlier_count",
    )


@report
def daily_revenue_outliers(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Flag IQR and z-score outliers among training days with positive delivered revenue."""
    daily_df = materialize(
        _days_with_revenue(data, train_end).select("order_date", "revenue")
    )
    return select_for_report(
        statistics.flag_iqr_outliers(
            statistics.flag_zscore_outliers(daily_df, "revenue"), "revenue"
        ),
        "order_date",
        "revenue",
        "lower_bound",
        "upper_bound",
        "is_iqr_outlier",
        "z_score",
        "is_z_outlier",
    )


@report
def daily_revenue_box_stats(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute box plot statistics of daily delivered revenue, overall and per year.

    The overall row covers only days with positive revenue; the yearly rows cover every day.
    """
    daily_df = _expand_by_period(
        sales.aggregate_daily_revenue(sales.delivered_lines(data, train_end))
    )
    filtered_df = daily_df.where("period <> 'all' OR revenue > 0")
    box_stats = statistics.compute_boxplot_stats(filtered_df, "revenue", ["period"])
    return select_for_report(box_stats.withColumnRenamed("n", "n_days"))


@report
def daily_revenue_histogram(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute a histogram of daily delivered revenue for training days with positive revenue."""
    daily_df = materialize(_days_with_revenue(data, train_end).select("revenue"))
    return statistics.compute_histogram(daily_df, "revenue").withColumnRenamed(
        "n", "n_days"
    )


@report
def daily_correlation_matrix(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute pairwise correlations of thirteen daily sales, traffic and calendar measures."""
    daily_df = build_daily_base(sales.costed_lines(data, train_end, keep_salt=True))
    measures_df = daily_df.join(
        aggregate_daily_visits(data.web_traffic, DATE_COL), DATE_COL, "left"
    ).select(
        "revenue",
        "cogs",
        "profit",
        "items_sold",
        "n_orders",
        "avg_discount",
        "promo_rate",
        "aov",
        *to_aliased_columns(
            margin_pct=f"IF(revenue > 0, {percent('profit', 'revenue')}, 0)",
            total_visits="coalesce(visits, 0)",
            dow=f"weekday({DATE_COL})",
            month=f"month({DATE_COL})",
            is_weekend=indicator(f"weekday({DATE_COL}) >= 5"),
        ),
    )
    return statistics.compute_correlation_matrix(measures_df, measures_df.columns)


@report
def revenue_linear_fits(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Fit separate linear regressions of daily delivered revenue on order count and units sold."""
    daily_df = _days_with_revenue(data, train_end)
    fits = statistics.fit_linear_regression(
        daily_df, ["n_orders", "items_sold"], "revenue"
    )
    return fits.withColumnRenamed("n", "n_days")


def _training_orders(data: Dataset, train_end: date) -> DataFrame:
    return sales.order_economics(sales.costed_lines(data, train_end))


def _days_with_revenue(data: Dataset, train_end: date) -> DataFrame:
    lines = sales.delivered_lines(data, train_end)
    return sales.aggregate_daily_revenue(lines, dense=False).where("revenue > 0")


def _expand_by_period(rows: DataFrame) -> DataFrame:
    """Emit each row once with period ``all`` and once with its order year, if not null."""
    year_expr = sales.derived_column_sql(rows, "order_year")
    period_expr = f"stack(2, 'all', lpad(string({year_expr}), 4, '0')) AS period"
    return rows.selectExpr("*", period_expr).where("period IS NOT NULL")
