"""Test the report publishing jobs against each report's SQL definition."""

from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplens import Dataset, load_dataset
from shoplens.definitions import get_sql_definition
from shoplens.operators import sales
from shoplens.plans import dashboard, publishing
from shoplens.reports import customers, fulfilment, overview
from shoplens.session import run_concurrently
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up_shop import STORED_SCHEMAS

DELIVERED_ORDER_REPORTS = (
    "order_value_histograms",
    "promo_usage",
    "price_elasticity",
    "discount_scenarios",
    "initiative_sizing",
    "rice_ranking",
)


@pytest.fixture(scope="module")
def published(spark, unruly_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("dashboard"))
    return output_dir, collect_sorted_rows(
        publishing.publish_dashboard(spark, unruly_dir, output_dir)
    )


@pytest.fixture(scope="module")
def analysed(spark, unruly_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("analysis"))
    return output_dir, collect_sorted_rows(
        publishing.analyse_as_of(spark, unruly_dir, output_dir)
    )


@pytest.fixture(scope="module")
def cleaned_by_sql(unruly_dir, tmp_path_factory):
    """Copy the raw tables in `unruly_dir`, merging cart lines and repairing signup dates in SQL."""
    output_dir = tmp_path_factory.mktemp("cleaned")
    cleaning_queries = {
        "order_items": f"SELECT 1 AS line_no, * FROM ({get_sql_definition('merge_cart_lines')})",
        "customers": get_sql_definition("repair_signup_dates"),
    }
    for name in STORED_SCHEMAS:
        table = run_sql(f"FROM {name}", unruly_dir)
        if name in cleaning_queries:
            table = (
                run_sql(cleaning_queries[name], unruly_dir)
                .select(table.column_names)
                .cast(table.schema)
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_stored(spark, output_dir, totals, name, expected):
    assert_same_rows(
        publishing.load_report(spark, output_dir, name).toArrow(), expected
    )
    numeric_columns = {
        column: expected[column]
        for column in sorted(expected.column_names)
        if pa.types.is_integer(expected[column].type)
        or pa.types.is_floating(expected[column].type)
    }
    assert [row[1:] for row in totals if row[0] == name] == [
        (
            column,
            len(values),
            values.null_count,
            pytest.approx(np.abs(values.drop_null()).sum()),
        )
        for column, values in numeric_columns.items()
    ]


@pytest.mark.parametrize("name", publishing.DASHBOARD_REPORTS)
def test_reports_from_shared_tables_match_sql_on_raw_tables(
    spark, unruly_dir, published, name
):
    assert_stored(
        spark, *published, name, run_sql(get_sql_definition(name), unruly_dir)
    )


@pytest.fixture(scope="module")
def without_sources(spark, unruly_dir, published):
    """Run every dashboard report without the inputs needed to recompute stored columns."""
    raw = load_dataset(spark, unruly_dir)
    raw_only_tables = (
        "promotions",
        "order_returns",
        "reviews",
        "inventory",
        "web_traffic",
    )
    pruned_raw = Dataset({name: raw[name] for name in raw_only_tables}).replace(
        payments=raw.payments.drop("order_id"),
        postal_areas=raw.postal_areas.drop("zip"),
        products=raw.products.drop("cogs"),
    )
    shared = dashboard.load_dashboard_data(spark, published[0])
    shared = shared.replace(
        orders=shared.orders.drop("is_delivered"),
        orders_delivered=shared.orders_delivered.drop("order_status"),
        shipments=shared.shipments.drop("ship_date", "delivery_date"),
    )
    data = dashboard.overlay_shared_tables(pruned_raw, shared)

    def run_report(report):
        accessed_tables = set()

        def load_table(name):
            accessed_tables.add(name)
            return data[name]

        tracked_data = Dataset({name: partial(load_table, name) for name in data})
        return report(tracked_data).toArrow(), accessed_tables

    tasks = {
        name: partial(run_report, report)
        for name, report in publishing.DASHBOARD_REPORTS.items()
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sales, "DERIVATIONS", {})
        return run_concurrently(spark, tasks)


@pytest.mark.parametrize("name", publishing.DASHBOARD_REPORTS)
def test_reports_do_not_recompute_shared_tables(
    spark, published, without_sources, name
):
    result, accessed_tables = without_sources[name]
    assert_same_rows(
        result, publishing.load_report(spark, published[0], name).toArrow()
    )
    assert ("postal_areas" in accessed_tables) == (name == "value_counts")
    assert ("orders_delivered" in accessed_tables) == (name in DELIVERED_ORDER_REPORTS)


@pytest.mark.parametrize(
    ("report", "raw_tables"),
    [
        (overview.executive_kpis, {"order_returns.parquet"}),
        (overview.profit_waterfall, set()),
        (fulfilment.region_performance, set()),
        (fulfilment.shipping_fee_by_speed, set()),
    ],
)
def test_reports_scan_raw_files_only_for_data_missing_from_shared_tables(
    spark, unruly_dir, published, report, raw_tables
):
    shared = dashboard.load_dashboard_data(spark, published[0])
    df = report.on(
        dashboard.overlay_shared_tables(load_dataset(spark, unruly_dir), shared)
    )
    assert {
        file.split("/")[-2] for file in df.inputFiles() if unruly_dir in file
    } == raw_tables


def test_single_report_can_be_republished(spark, unruly_dir, published):
    output_dir, totals = published
    rerun_df = publishing.publish_dashboard(
        spark, unruly_dir, output_dir, ["profit_waterfall"], False
    )
    assert collect_sorted_rows(rerun_df) == [
        row for row in totals if row[0] == "profit_waterfall"
    ]
    with pytest.raises(ValueError, match="Unknown report profit"):
        publishing.publish_dashboard(spark, unruly_dir, output_dir, ["profit"])


@pytest.mark.parametrize("name", publishing.ANALYSIS_REPORTS)
def test_analyses_use_cutoff_date_and_cleaned_layer(
    spark, analysed, cleaned_by_sql, name
):
    sql = get_sql_definition(name).replace("2021-12-31", "2022-06-30")
    assert_stored(spark, *analysed, name, run_sql(sql, cleaned_by_sql))


def test_standalone_report_matches_analysis_with_same_layer_and_cutoff(spark, analysed):
    output_dir, _ = analysed
    standalone_df = customers.rfm_scores(
        spark, f"{output_dir}/cleaned", "cleaned", train_end=date(2022, 6, 30)
    )
    assert collect_sorted_rows(standalone_df) == collect_sorted_rows(
        publishing.load_report(spark, output_dir, "rfm_scores")
    )
