"""Data quality reports on the completeness and consistency of the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.frames import select_for_report
from shoplens.operators import audit, profiling, sales
from shoplens.reports.inputs import layer_report, report
from shoplens.sources.dataset import Dataset, load_dataset
from shoplens.sources.files import read_parquet, table_path
from shoplens.sources.schemas import REPORTED_SALES_SCHEMA


@layer_report
def table_overview(data: Dataset) -> DataFrame:
    """Summarize the size, null count and exact duplicate rows of each table, with totals."""
    return profiling.table_overview(data)


@layer_report
def column_profile(data: Dataset) -> DataFrame:
    """Profile each column's type, null and distinct counts, cardinality class and sample value."""
    return profiling.column_profile(data)


@layer_report
def missing_values(data: Dataset) -> DataFrame:
    """List the columns that contain nulls, using a single lightweight scan per table."""
    return profiling.summarize_missing_values(data)


@report
def key_integrity_audit(data: Dataset) -> DataFrame:
    """Check for duplicate primary keys and orphaned foreign keys."""
    return audit.key_integrity_audit(data)


@report
def business_rule_audit(data: Dataset) -> DataFrame:
    """Check for business rule and value range violations."""
    return audit.business_rule_audit(data)


@report
def chronology_audit(data: Dataset) -> DataFrame:
    """Report out-of-order event dates and lead times to shipment, delivery, return and review."""
    return audit.chronology_audit(data)


@report
def signup_anomaly_profile(data: Dataset) -> DataFrame:
    """Count customers who ordered before signing up, and profile time to first order."""
    return audit.profile_signup_anomalies(data.customers, data.shop_orders)


def reconcile_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported daily sales with the gross, net and paid revenue of each day's orders.

    Reported figures come from the raw ``daily_sales`` table, falling back to ``reported_sales``.
    """
    data = load_dataset(spark, data_dir)
    if "daily_sales" in data:
        reported_sales = data.daily_sales
    else:
        path = table_path(data_dir, "reported_sales")
        reported_sales = read_parquet(spark, path, REPORTED_SALES_SCHEMA)
    return select_for_report(sales.reconcile_daily_sales(data, reported_sales))
