"""Registry of the reports and jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoplens.plans import (
    dashboard,
    diagnosis,
    forecasts,
    layers,
    publishing,
    training,
    warehouse,
)
from shoplens.reports import (
    customers,
    distributions,
    features,
    fulfilment,
    overview,
    products,
    promotions,
    quality,
    records,
    trends,
)
from shoplens.streaming import backfill

# Takes a SparkSession and a data directory, plus optional arguments.
DataFrameFunction = Callable[..., DataFrame]

REPORT_MODULES = (
    records,
    quality,
    distributions,
    trends,
    customers,
    products,
    promotions,
    fulfilment,
    overview,
    features,
)

JOBS = (
    layers.audit_dataset,
    layers.clean_dataset,
    layers.export_cleaned_csv,
    layers.validate_dataset,
    warehouse.transaction_master,
    warehouse.returns_enriched,
    warehouse.reviews_enriched,
    warehouse.daily_summary,
    warehouse.build_marts,
    warehouse.refresh_warehouse,
    warehouse.after_sales_scorecard,
    diagnosis.diagnose_losses,
    dashboard.prepare_dashboard_data,
    dashboard.approx_active_customers,
    publishing.publish_dashboard,
    publishing.analyse_as_of,
    training.temporal_split,
    training.forecast_feature_table,
    forecasts.revenue_forecast,
    forecasts.next_day_revenue_model,
    forecasts.category_region_forecast,
    forecasts.forecast_feature_importance,
    forecasts.tuned_forecast_ensemble,
    backfill.incremental_sales_upsert,
    backfill.stream_daily_orders,
    backfill.stream_daily_returns,
    backfill.stream_cart_merge,
    backfill.stream_ghost_shipments,
)


def get_available_reports() -> dict[str, DataFrameFunction]:
    """Return all reports, keyed by name. Reports write only to scratch tables."""
    return {
        name: report
        for module in REPORT_MODULES
        for name, report in vars(module).items()
        if inspect.isfunction(report)
        and report.__module__ == module.__name__
        and name[0] != "_"
    }


def get_available_jobs() -> dict[str, DataFrameFunction]:
    """Return all jobs that read the raw layer, keyed by name."""
    return {job.__name__: job for job in JOBS}
