"""End-to-end tests for every report and job on typical, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from shoplens.catalog import get_available_jobs, get_available_reports
from shoplens.definitions import get_sql_definition
from tests.comparison import (
    FORBIDDEN_OPERATORS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)
from tests.made_up_shop import write_shop

CATALOG = get_available_jobs() | get_available_reports()

# Queries that return a fixed set of rows, even when the input tables are empty.
FIXED_ROW_COUNTS = {
    "analyse_as_of": 63,
    "audit_dataset": 37,
    "build_marts": 4,
    "business_rule_audit": 8,
    "catalogue_questions": 5,
    "catalogue_statistics": 4,
    "chronology_audit": 4,
    "clean_dataset": 9,
    "column_profile": 86,
    "dashboard_kpis": 1,
    "executive_kpis": 1,
    "export_cleaned_csv": 95,
    "feature_catalogue": 164,
    "feature_families": 9,
    "forecast_feature_importance": 147,
    "initiative_sizing": 10,
    "inventory_bullwhip": 1,
    "key_integrity_audit": 13,
    "losses_by_cause": 4,
    "next_day_revenue_model": 365,
    "order_measure_statistics": 5,
    "order_questions": 5,
    "paid_amount_box_stats": 1,
    "pareto_concentration": 1,
    "prepare_dashboard_data": 6,
    "profit_waterfall": 5,
    "publish_dashboard": 161,
    "refresh_warehouse": 18,
    "returns_by_category": 1,
    "revenue_forecast": 913,
    "revenue_linear_fits": 2,
    "rfm_statistics": 3,
    "rice_ranking": 10,
    "shipping_fee_by_speed": 4,
    "table_overview": 13,
    "temporal_split": 8,
    "traffic_cross_correlation": 61,
    "tuned_forecast_ensemble": 913,
    "validate_dataset": 36,
}


class QueryResult(NamedTuple):
    rows: pa.Table
    plan: str


def submit_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit the selected tests' queries to a thread pool.

    Running them sequentially on small datasets would leave cores idle.
    """
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)

    def run_query(name: str) -> QueryResult:
        result_df = CATALOG[name](spark, data_dir)
        return QueryResult(result_df.toArrow(), get_physical_plan(result_df))

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_shop(request, spark, shop_dir):
    yield from submit_selected_queries(request, spark, shop_dir)


@pytest.fixture(scope="module")
def on_unruly_shop(request, shuffling_spark, unruly_dir):
    yield from submit_selected_queries(request, shuffling_spark, unruly_dir)


@pytest.fixture(scope="module")
def on_empty_shop(request, spark, tmp_path_factory):
    yield from submit_selected_queries(
        request, spark, write_shop(tmp_path_factory.mktemp("empty"), {})
    )


def assert_matches_reference(name: str, result: QueryResult, data_dir: str) -> None:
    assert result.rows.num_rows > 0
    assert [
        operator for operator in FORBIDDEN_OPERATORS if operator in result.plan
    ] == []
    if sql := get_sql_definition(name):
        assert_same_rows(result.rows, run_sql(sql, data_dir))


@pytest.mark.parametrize("name", CATALOG)
def test_matches_sql_definition(name, on_shop, shop_dir):
    assert_matches_reference(name, on_shop[name].result(), shop_dir)


@pytest.mark.parametrize("name", CATALOG)
def test_matches_sql_definition_on_edge_cases_without_broadcasts(
    name, on_unruly_shop, unruly_dir
):
    assert_matches_reference(name, on_unruly_shop[name].result(), unruly_dir)


@pytest.mark.parametrize("name", CATALOG)
def test_runs_on_empty_tables(name, on_empty_shop):
    assert on_empty_shop[name].result().rows.num_rows == FIXED_ROW_COUNTS.get(name, 0)
