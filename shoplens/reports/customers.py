"""Customer segmentation, acquisition and retention reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from shoplens.functions.frames import select_for_report, union_with_label
from shoplens.operators import customers, sales, statistics
from shoplens.periods import TRAIN_END
from shoplens.reports.inputs import report
from shoplens.session import run_concurrently
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import materialize


@report
def rfm_scores(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute RFM scores for training-period buyers and segment them by total score."""
    totals = data.get(sales.get_cutoff_table_name("delivered_totals", train_end))
    return select_for_report(
        customers.rfm_scores(data.shop_orders, data.order_items, train_end, totals)
    )


@report
def rfm_rule_segments(data: Dataset) -> DataFrame:
    """Return each buyer's three-digit RFM code and rule-based marketing segment."""
    totals = data.get("customer_totals")
    return select_for_report(
        customers.rfm_rule_segments(data.shop_orders, data.payments, totals)
    )


@report
def rfm_segment_summary(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Summarize size, purchase behaviour and revenue share per segment for both RFM schemes."""
    schemes = {
        "score": partial(
            customers.rfm_scores, data.shop_orders, data.order_items, train_end
        ),
        "rule": partial(customers.rfm_rule_segments, data.shop_orders, data.payments),
    }
    segments_by_scheme = run_concurrently(data.shop_orders.sparkSession, schemes)
    summaries = {
        scheme: customers.summarize_rfm_segments(df)
        for scheme, df in segments_by_scheme.items()
    }
    return select_for_report(union_with_label("scheme", summaries))


@report
def rfm_statistics(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute summary statistics for the RFM measures of training-period buyers."""
    rfm_df = materialize(
        customers.compute_rfm_measures(data.shop_orders, data.order_items, train_end)
    )
    return statistics.describe_numeric(rfm_df, ["recency", "frequency", "monetary"])


@report
def cohort_retention(data: Dataset) -> DataFrame:
    """Compute the retention rate of each monthly cohort of paying buyers in each later month."""
    return customers.compute_cohort_retention(
        sales.join_order_payments(data.shop_orders, data.payments)
    )


@report
def delivered_cohort_retention(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute cohort retention for delivered training orders, the input to ``retention_curve``."""
    orders = sales.filter_delivered_orders(data.shop_orders, train_end)
    return customers.compute_cohort_retention(orders)


@report
def retention_curve(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute the average retention of delivered-order cohorts over their first year."""
    return customers.compute_retention_curve(
        delivered_cohort_retention.on(data, train_end)
    )


@report
def repurchase_intervals(data: Dataset) -> DataFrame:
    """Summarize the time between a customer's consecutive orders and the share within 90 days."""
    return customers.compute_repurchase_intervals(data.shop_orders)


@report
def customer_profile(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Aggregate training-period buyers and revenue by gender, age group, channel and home region."""
    return select_for_report(customers.customer_profile(data, train_end))


@report
def demographic_revenue(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute delivered training revenue and revenue share by known gender and age group."""
    lines = sales.delivered_lines(data, train_end)
    return select_for_report(
        customers.compute_revenue_by_demographic(lines, data.customers)
    )


@report
def channel_scorecard(data: Dataset) -> DataFrame:
    """Summarize buyers, orders and payments by acquisition channel."""
    orders = data.shop_orders
    totals = data.get("customer_totals")
    return select_for_report(
        customers.channel_scorecard(data.customers, orders, data.payments, totals)
    )


@report
def source_device_scorecard(data: Dataset) -> DataFrame:
    """Report orders, order value and revenue share by source and device, with source quadrants."""
    return select_for_report(
        customers.build_source_device_scorecard(data.shop_orders, data.payments)
    )
