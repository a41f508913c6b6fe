"""Jobs compute once what several of their outputs need, and store the same rows for it."""

import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from shoplens import load_dataset
from shoplens.operators import customers, initiatives, promotions, sales
from shoplens.periods import REVIEW_DATE, TRAIN_END
from shoplens.plans import dashboard, publishing, warehouse
from shoplens.session import run_concurrently
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.made_up_shop import generate_edge_case_shop, write_shop


@pytest.fixture(scope="module")
def repeating_dir(tmp_path_factory):
    """The made-up unruly shop, in which ids that should be unique are repeated too."""
    shop = generate_edge_case_shop()
    changes = {
        "products": {"cogs": None},
        "customers": {"gender": None},
        "shop_orders": {"customer_id": None},
        "payments": {},
    }
    for name, change in changes.items():
        shop[name] = [*shop[name], *(row | change for row in shop[name][::7])]
    return write_shop(tmp_path_factory.mktemp("repeating"), shop, files=3)


def count_calls(monkeypatch, *functions):
    calls = Counter()

    def counted(function, *args, **options):
        calls[function.__name__] += 1
        return function(*args, **options)

    for module, name in functions:
        monkeypatch.setattr(module, name, partial(counted, getattr(module, name)))
    return calls


def track_scanned_tables(monkeypatch):
    """Per report that gets stored, the tables that its last step scans."""
    sources, store_table = {}, publishing.store_table

    def store(rows, path):
        sources[Path(path).stem] = {
            Path(file).parent.stem for file in rows.inputFiles()
        }
        return store_table(rows, path)

    monkeypatch.setattr(publishing, "store_table", store)
    return sources


def list_scratch_tables(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("shoplens-rows*"))


def assert_matches_standalone_reports(spark, folder, reports, *arguments):
    def compare(name):
        stored = publishing.load_report(spark, folder, name)
        assert_same_rows(stored.toArrow(), reports[name](*arguments).toArrow())

    run_concurrently(spark, {name: partial(compare, name) for name in reports})


def test_the_dashboard_takes_each_common_step_once(
    spark, repeating_dir, tmp_path, monkeypatch
):
    on_products = ["profit_waterfall", "category_mix", "dashboard_kpis"]
    names = [
        *on_products,
        "abc_classes",
        "channel_scorecard",
        "rfm_rule_segments",
        "executive_kpis",
        "price_elasticity",
        "discount_scenarios",
        "initiative_sizing",
        "rice_ranking",
    ]
    calls = count_calls(
        monkeypatch,
        (customers, "_customer_totals"),
        (promotions, "discount_response"),
        (initiatives, "initiative_facts"),
    )
    sources = track_scanned_tables(monkeypatch)
    earlier = list_scratch_tables(spark)
    folder = str(tmp_path)
    publishing.publish_dashboard(spark, repeating_dir, folder, names)
    assert calls == {
        "_customer_totals": 1,
        "discount_response": 1,
        "initiative_facts": 1,
    }
    assert [name for name in on_products if "order_items" in sources[name]] == []
    assert list_scratch_tables(spark) == earlier

    shared = dashboard.load_dashboard_data(spark, folder)
    data = dashboard.overlay_shared_tables(load_dataset(spark, repeating_dir), shared)
    reports = {name: publishing.DASHBOARD_REPORTS[name] for name in names}
    assert_matches_standalone_reports(spark, folder, reports, data)


def small_task_session(spark, folder):
    """A session without broadcasts, whose tasks have room for an eighth of the shop's lines."""
    line_bytes = sum(
        file.stat().st_size for file in Path(folder).glob("order_items.parquet/*")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 8 * line_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def test_the_analysis_joins_lines_to_orders_once(
    spark, repeating_dir, tmp_path, monkeypatch
):
    session = small_task_session(spark, repeating_dir)
    folder = str(tmp_path)
    calls = count_calls(
        monkeypatch, (sales, "lookup"), (customers, "_with_gross_revenue")
    )
    earlier = list_scratch_tables(spark)
    publishing.analyse_as_of(session, repeating_dir, folder, layer="raw")
    assert calls == {"lookup": 2, "_with_gross_revenue": 1}
    assert list_scratch_tables(spark) == earlier and session.catalog.listTables() == []

    data = load_dataset(spark, repeating_dir)
    assert_matches_standalone_reports(
        spark, folder, publishing.ANALYSIS_REPORTS, data, REVIEW_DATE
    )


def test_stored_lines_are_summed_per_order_in_place_and_serve_one_date(
    spark, repeating_dir
):
    data = load_dataset(small_task_session(spark, repeating_dir), repeating_dir)
    sizes = data.order_items.groupBy("order_id").count()
    giants = [row.order_id for row in sizes.where("count > 50").collect()]
    data = data.replace(
        order_items=data.order_items.where(~data.order_items.order_id.isin(giants))
    )
    name = sales.get_cutoff_table_name("delivered_lines", TRAIN_END)
    stored = data.replace(**{name: sales.materialize_delivered_lines(data, TRAIN_END)})
    for day in (TRAIN_END, REVIEW_DATE):
        orders, alone = (
            sales.order_economics(sales.costed_lines(d, day)) for d in (stored, data)
        )
        assert ("Exchange" not in get_physical_plan(orders)) == (day == TRAIN_END)
        assert_same_rows(orders.toArrow(), alone.toArrow())


def test_the_row_marts_share_one_join_of_the_orders(
    spark, repeating_dir, tmp_path, monkeypatch
):
    plans, store_table = {}, warehouse.store_table

    def store(rows, path, *layout):
        plans[Path(path).stem] = get_physical_plan(rows)
        return store_table(rows, path, *layout)

    monkeypatch.setattr(warehouse, "store_table", store)
    session = small_task_session(spark, repeating_dir)
    earlier = list_scratch_tables(spark)
    warehouse.build_marts(
        session, repeating_dir, str(tmp_path), warehouse.ROW_LEVEL_MARTS
    )
    assert list_scratch_tables(spark) == earlier
    for name in warehouse.ROW_LEVEL_MARTS:
        [scan] = re.findall(r"FileScan .*order_source#.*", plans[name])
        assert "Bucketed: " in scan
        alone = warehouse.MARTS[name](load_dataset(spark, repeating_dir))
        assert collect_sorted_rows(
            warehouse.load_mart(spark, str(tmp_path), name)
        ) == collect_sorted_rows(alone)
