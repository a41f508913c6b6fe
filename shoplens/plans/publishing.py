"""Jobs that compute sets of reports from a shared dataset and write each report by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoplens.features.daily import (
    drop_warmup,
    unpivot_features,
    materialize_daily_features,
)
from shoplens.functions.frames import union_with_label
from shoplens.operators.customers import customer_totals, delivered_totals
from shoplens.operators.initiatives import initiative_sizing
from shoplens.operators.profiling import compute_numeric_totals
from shoplens.operators.promotions import delivered_discount_response
from shoplens.operators.sales import (
    get_cutoff_table_name,
    product_sales,
    materialize_delivered_lines,
)
from shoplens.periods import REVIEW_DATE
from shoplens.plans.dashboard import (
    load_dashboard_data,
    prepare_dashboard_data,
    overlay_shared_tables,
)
from shoplens.plans.layers import write_cleaned_layer
from shoplens.plans.outputs import resolve_output_folder, validate_output_names
from shoplens.reports import (
    customers,
    distributions,
    fulfilment,
    overview,
    products,
    promotions,
    quality,
    records,
    trends,
)
from shoplens.reports.inputs import with_raw_columns
from shoplens.session import run_concurrently
from shoplens.sources.dataset import Dataset, load_dataset
from shoplens.sources.files import load_stored_table, store_table, table_path
from shoplens.sources.filesystem import join_path
from shoplens.sources.schemas import LAYER_SCHEMAS
from shoplens.sources.scratch import materialize, scratch_scope


class CommonStep(NamedTuple):
    """A shared intermediate result that reports look up by name in the dataset, if present."""

    build: Callable[[Dataset], DataFrame]
    readers: set[str]
    stores_itself: bool = False


DASHBOARD_PAGES = {
    "data quality": (quality.signup_anomaly_profile, distributions.value_counts),
    "business pulse": (
        trends.monthly_profit_growth,
        overview.profit_waterfall,
        trends.classical_decomposition,
        trends.revenue_spikes,
        trends.volume_vs_aov,
    ),
    "acquisition": (
        customers.channel_scorecard,
        customers.source_device_scorecard,
        trends.monthly_traffic,
    ),
    "products": (
        products.abc_classes,
        products.category_mix,
        products.size_color_gaps,
        fulfilment.wrong_size_returns,
    ),
    "sales": (
        distributions.order_value_histograms,
        distributions.paid_amount_box_stats,
        promotions.promo_usage,
        promotions.price_elasticity,
        promotions.discount_scenarios,
        promotions.payment_method_summary,
    ),
    "operations": (
        fulfilment.returns_by_category,
        fulfilment.rating_by_delivery_time,
        fulfilment.region_performance,
        fulfilment.shipping_fee_by_speed,
    ),
    "retention": (
        customers.cohort_retention,
        customers.rfm_rule_segments,
        customers.repurchase_intervals,
    ),
    "summary": (
        overview.dashboard_kpis,
        overview.executive_kpis,
        overview.initiative_sizing,
        overview.rice_ranking,
    ),
}
DASHBOARD_REPORTS = {
    report.__name__: report.on for page in DASHBOARD_PAGES.values() for report in page
}

# Steps run in this order, so a step can depend on earlier ones.
DASHBOARD_STEPS = {
    "product_sales": CommonStep(
        product_sales,
        {
            "profit_waterfall",
            "abc_classes",
            "category_mix",
            "dashboard_kpis",
            "initiative_sizing",
        },
    ),
    "customer_totals": CommonStep(
        customer_totals,
        {"channel_scorecard", "rfm_rule_segments", "dashboard_kpis", "executive_kpis"},
    ),
    "discount_response": CommonStep(
        delivered_discount_response, {"price_elasticity", "discount_scenarios"}
    ),
    "initiative_sizing": CommonStep(
        initiative_sizing, {"initiative_sizing", "rice_ranking"}
    ),
}


def _long_feature_table(data: Dataset, train_end: date) -> DataFrame:
    return unpivot_features(drop_warmup(materialize_daily_features(data, train_end)))


ANALYSIS_REPORTS = {
    report.__name__: report.on
    for report in (
        trends.revenue_trend,
        trends.calendar_profile,
        distributions.daily_revenue_outliers,
        trends.monthly_order_rates,
        records.order_economics,
        customers.customer_profile,
        customers.rfm_scores,
        customers.retention_curve,
        products.product_group_performance,
        products.pareto_concentration,
        promotions.promotion_performance,
    )
} | {"forecast_feature_table": _long_feature_table}


def _build_analysis_steps(train_end: date) -> dict[str, CommonStep]:
    delivered_lines_readers = {
        "revenue_trend",
        "calendar_profile",
        "daily_revenue_outliers",
        "monthly_order_rates",
        "order_economics",
        "product_group_performance",
        "pareto_concentration",
        "promotion_performance",
        "forecast_feature_table",
    }
    return {
        get_cutoff_table_name("delivered_lines", train_end): CommonStep(
            lambda data: materialize_delivered_lines(data, train_end),
            delivered_lines_readers,
            stores_itself=True,
        ),
        get_cutoff_table_name("delivered_totals", train_end): CommonStep(
            lambda data: delivered_totals(
                data.shop_orders, data.order_items, train_end
            ),
            {"customer_profile", "rfm_scores"},
        ),
    }


@scratch_scope()
def publish_dashboard(
    spark: SparkSession,
    raw_dir: str,
    dashboard_dir: str | None = None,
    names: Sequence[str] = tuple(DASHBOARD_REPORTS),
    prepare: bool = True,
) -> DataFrame:
    """Write the named dashboard reports (all by default) and return their control totals.

    Shared tables are computed once and reused across reports. If ``prepare`` is false, the reports
    read the shared tables that a previous run wrote to the output directory.
    """
    validate_output_names("report", names, DASHBOARD_REPORTS)
    folder = resolve_output_folder(spark, raw_dir, dashboard_dir, "dashboard")
    if prepare:
        prepare_dashboard_data(spark, raw_dir, folder)
    data = overlay_shared_tables(
        load_dataset(spark, raw_dir), load_dashboard_data(spark, folder)
    )
    data = _materialize_common_steps(data, DASHBOARD_STEPS, names)
    return _write_reports(
        spark, {name: partial(DASHBOARD_REPORTS[name], data) for name in names}, folder
    )


@scratch_scope()
def analyse_as_of(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    train_end: date = REVIEW_DATE,
    layer: str = "cleaned",
    names: Sequence[str] = tuple(ANALYSIS_REPORTS),
) -> DataFrame:
    """Write the analysis reports as of an inclusive cutoff date and return their control totals.

    If ``layer`` is ``"cleaned"``, the raw tables are first cleaned and written to the output
    directory.
    """
    validate_output_names("report", names, ANALYSIS_REPORTS)
    validate_output_names("layer", [layer], LAYER_SCHEMAS)
    folder = resolve_output_folder(spark, raw_dir, output_dir, "analysis")
    data = load_dataset(spark, raw_dir)
    if layer == "cleaned":
        data = with_raw_columns(
            write_cleaned_layer(spark, data, join_path(folder, "cleaned"))
        )
    data = _materialize_common_steps(data, _build_analysis_steps(train_end), names)
    reports = {name: partial(ANALYSIS_REPORTS[name], data, train_end) for name in names}
    return _write_reports(spark, reports, folder)


def load_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a report from the output directory of the dashboard or analysis job."""
    return load_stored_table(spark, _report_path(folder, name))


def _materialize_common_steps(
    data: Dataset, steps: Mapping[str, CommonStep], names: Sequence[str]
) -> Dataset:
    """Add each step used by more than one requested report to the dataset as a scratch table."""
    for name, step in steps.items():
        if len(step.readers.intersection(names)) > 1:
            df = step.build(data)
            data = data.replace(**{name: df if step.stores_itself else materialize(df)})
    return data


def _write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], folder: str
) -> DataFrame:
    @scratch_scope()
    def write_report(name: str) -> DataFrame:
        return compute_numeric_totals(
            store_table(reports[name](), _report_path(folder, name))
        )

    return union_with_label(
        "report",
        run_concurrently(
            spark, {name: partial(write_report, name) for name in reports}
        ),
    )


def _report_path(folder: str, name: str) -> str:
    return table_path(join_path(folder, "reports"), name)
