"""Check that larger inputs increase task count rather than task size, without affecting results."""

import re
from collections import Counter
from pathlib import Path

import pytest

from shoplens import load_dataset
from shoplens.catalog import get_available_jobs, get_available_reports
from shoplens.definitions import get_sql_definition
from shoplens.functions import joins
from shoplens.operators import audit, fulfilment, losses, marts
from shoplens.plans.publishing import analyse_as_of, load_report
from shoplens.reports import distributions
from shoplens.sources import flat_export
from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.streaming.category_sales import aggregate_sales_by_customer
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up_shop import generate_edge_case_shop, write_shop

CATALOG = get_available_reports() | get_available_jobs()
DEFAULT_PARTITIONS = 2


@pytest.fixture(scope="module")
def shops(tmp_path_factory):
    """Write two synthetic shops without hot order keys, the second four times as large."""

    def write_unskewed_shop(n_orders):
        shop = generate_edge_case_shop(n_orders=n_orders)
        hot_keys = dict(
            Counter(line["order_id"] for line in shop["order_items"]).most_common(2)
        )
        tables = {
            name: [row for row in rows if row.get("order_id") not in hot_keys]
            for name, rows in shop.items()
        }
        return write_shop(tmp_path_factory.mktemp("shop"), tables)

    return write_unskewed_shop(2000), write_unskewed_shop(8000)


@pytest.fixture(scope="module")
def skewed_shops(tmp_path_factory):
    """Write the same two shops with their hot order keys included."""
    shops = (generate_edge_case_shop(n_orders=n_orders) for n_orders in (2000, 8000))
    return [write_shop(tmp_path_factory.mktemp("skewed"), shop) for shop in shops]


@pytest.fixture
def tight(spark, shops):
    """Return a session that sizes tasks to about a quarter of the smaller shop's order lines."""
    line_bytes = sum(
        file.stat().st_size for file in Path(shops[0]).glob("order_items.parquet/*")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 16 * line_bytes)
    session.conf.set("spark.sql.shuffle.partitions", DEFAULT_PARTITIONS)
    return session


def assert_partitions_grow(dfs, key="order_id"):
    shuffle_pattern = rf"Exchange hashpartitioning\([^)]*\b{key}#[^)]*, (\d+)\)"
    small, large = (
        min(map(int, re.findall(shuffle_pattern, get_physical_plan(df))), default=0)
        for df in dfs
    )
    assert small > DEFAULT_PARTITIONS and large >= 3 * small


def assert_matches_reference(session, name, unskewed_dir, skewed_dir):
    """Compare with the reference SQL, with auto-broadcast on for unskewed data, off for skewed."""
    for data_dir, broadcast_threshold in ((unskewed_dir, "10m"), (skewed_dir, "-1")):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        result = CATALOG[name](session, data_dir).toArrow()
        assert_same_rows(result, run_sql(get_sql_definition(name), data_dir))


def test_repartition_splits_hot_key_and_preserves_group_counts(spark):
    df = spark.range(60_000).selectExpr("IF(id % 2 = 0, -1, id) AS key", "id")
    repartitioned_df = joins.repartition_if_large(df, "key", partitions=16)
    partition_sizes = (
        repartitioned_df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
    )
    assert max(collect_sorted_rows(partition_sizes, "count")) < (15_000,)
    assert collect_sorted_rows(
        repartitioned_df.groupBy("key").count().where("count > 1")
    ) == [(-1, 30_000)]


def test_repartition_skips_small_or_unknown_size_inputs(spark):
    for df in (spark.range(100), spark.createDataFrame([(1,)], "id long")):
        assert joins.repartition_if_large(df, "id") is df


def test_sales_by_customer_partitions_scale_with_input(tight, shops, unruly_dir):
    datasets = [load_dataset(tight, shop) for shop in shops]
    sales_dfs = [
        aggregate_sales_by_customer(raw.shop_orders, raw.order_items, raw.products)
        for raw in datasets
    ]
    assert_partitions_grow(sales_dfs, "customer_id")
    assert_matches_reference(tight, "incremental_sales_upsert", shops[0], unruly_dir)


@pytest.mark.parametrize(
    "name",
    [
        "loss_days",
        "promo_usage",
        "order_economics",
        "product_group_performance",
        "losses_by_cause",
        "daily_base_features",
        "daily_correlation_matrix",
        "discount_scenarios",
        "price_elasticity",
    ],
)
def test_order_shuffle_partitions_scale_with_input(name, tight, shops, unruly_dir):
    assert_partitions_grow(CATALOG[name](tight, shop) for shop in shops)
    assert_matches_reference(tight, name, shops[1], unruly_dir)


def test_diagnose_losses_file_count_scales_with_input(tight, shops):
    small, large = (
        len(CATALOG["diagnose_losses"](tight, shop).inputFiles()) for shop in shops
    )
    assert small > DEFAULT_PARTITIONS and large >= 3 * small


def test_analysis_parallelizes_cart_merge_and_order_aggregation(tight, shops, tmp_path):
    analyse_as_of(tight, shops[1], str(tmp_path), names=["order_economics"])
    lines = load_dataset(tight, str(tmp_path / "cleaned"), "cleaned").order_items
    orders = load_report(tight, str(tmp_path), "order_economics")
    assert (
        min(len(lines.inputFiles()), len(orders.inputFiles())) > 3 * DEFAULT_PARTITIONS
    )


def test_cart_merge_partitions_scale_with_input(tight, shops, unruly_dir):
    assert_partitions_grow(CATALOG["merge_cart_lines"](tight, shop) for shop in shops)
    assert_matches_reference(tight, "merge_cart_lines", shops[1], unruly_dir)


def test_transaction_master_partitions_scale_with_input(tight, shops, unruly_dir):
    assert_partitions_grow(
        marts.transaction_master(load_dataset(tight, shop)) for shop in shops
    )
    assert_matches_reference(tight, "transaction_master", shops[0], unruly_dir)


def get_final_join_keys(df):
    return re.findall(r"\w+Join \[([a-z_0-9]+)#", get_physical_plan(df))


def test_transaction_master_joins_orders_before_dimension_tables(tight, shops):
    join_keys = get_final_join_keys(
        marts.transaction_master(load_dataset(tight, shops[0]))
    )
    assert join_keys[:5] == ["promo_id_2", "promo_id", "product_id", "zip", "order_id"]


def capture_first_materialized(monkeypatch, module, build_fn):
    """Run `build_fn` and return the first DataFrame that `module` passes to `materialize`."""
    captured, materialize = [], module.materialize
    with monkeypatch.context() as patch:
        patch.setattr(
            module, "materialize", lambda df: captured.append(df) or materialize(df)
        )
        build_fn()
    return captured[0]


def test_returns_by_category_partitions_scale_with_input(
    tight, shops, unruly_dir, monkeypatch
):
    def capture_order_products(shop):
        report = CATALOG["returns_by_category"]
        return capture_first_materialized(
            monkeypatch, fulfilment, lambda: report(tight, shop)
        )

    small_plan, large_plan = (
        get_physical_plan(capture_order_products(shop)) for shop in shops
    )
    pattern = (
        r"hashpartitioning\(order_id\S+, product_id\S+, (\d+)\), REPARTITION_BY_NUM"
    )
    [small_partitions], [large_partitions] = re.findall(
        pattern, small_plan
    ), re.findall(pattern, large_plan)
    assert int(large_partitions) >= 3 * int(small_partitions)
    assert_matches_reference(tight, "returns_by_category", shops[1], unruly_dir)


def test_daily_product_partitions_scale_with_input(tight, shops, unruly_dir):
    daily_dfs = [marts.daily_summary(load_dataset(tight, shop)) for shop in shops]
    assert_partitions_grow(daily_dfs, "product_id")
    assert_matches_reference(tight, "daily_summary", shops[0], unruly_dir)


@pytest.mark.parametrize(
    ("name", "large_tables"),
    [
        ("returns_enriched", ["customer_id", "order_id"]),
        ("reviews_enriched", ["order_id", "customer_id"]),
    ],
)
def test_returns_and_reviews_join_orders_before_lookup_tables(
    name, large_tables, tight, shops, unruly_dir
):
    mart = getattr(marts, name)(load_dataset(tight, shops[0]))
    assert get_final_join_keys(mart) == ["product_id", "zip", *large_tables]
    assert_matches_reference(tight, name, shops[0], unruly_dir)


def test_key_check_partitions_scale_with_input(tight, shops, unruly_dir):
    datasets = [load_dataset(tight, shop) for shop in shops]
    assert_partitions_grow(
        audit.check_unique_keys(data.order_items, ["order_id", "product_id"])
        for data in datasets
    )
    assert_partitions_grow(
        joins.with_match_flag(
            data.shop_orders, data.order_items, "order_id", "has_lines"
        )
        for data in datasets
    )
    assert_matches_reference(tight, "business_rule_audit", shops[1], unruly_dir)


@pytest.mark.parametrize(
    "name",
    [
        "top_outlier_orders",
        "order_measure_statistics",
    ],
)
def test_order_measure_partitions_scale_with_input(
    name, tight, shops, unruly_dir, monkeypatch
):
    def capture_order_measures(shop):
        return capture_first_materialized(
            monkeypatch, distributions, lambda: CATALOG[name](tight, shop)
        )

    assert_partitions_grow(map(capture_order_measures, shops))
    assert_matches_reference(tight, name, shops[1], unruly_dir)


@pytest.mark.parametrize("n_orders", [2, 1500])
def test_export_line_numbering_uses_one_shuffle_unless_skewed(
    n_orders, tight, tmp_path
):
    # Synthetic order lines; product_id is the row's index in the file.
    header = (
        "order_id,product_id,quantity,unit_price,discount_amount,promo_id,promo_id_2\n"
    )
    body = "".join(f"{index % n_orders},{index},1,5,0,,\n" for index in range(6000))
    (tmp_path / "order_items.csv").write_text(header + body)
    lines = flat_export._read_export_table(
        tight, str(tmp_path), "order_items", RAW_SCHEMAS["order_items"], True
    )
    assert (get_physical_plan(lines).count("Exchange") == 1) == (n_orders == 1500)
    expected = [(index, index // n_orders + 1) for index in range(6000)]
    assert collect_sorted_rows(lines, "product_id", "line_no") == expected


def assert_product_join_scales(session, name, shops):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    small_df, large_df = (CATALOG[name](session, shop) for shop in shops)
    assert_partitions_grow([small_df, large_df], "product_id")
    assert_same_rows(small_df.toArrow(), run_sql(get_sql_definition(name), shops[0]))


def test_product_group_join_scales_without_broadcast(tight, shops):
    assert_product_join_scales(tight, "product_group_performance", shops)


def test_small_product_table_is_joined_without_shuffle(tight, shops):
    plan = get_physical_plan(CATALOG["product_group_performance"](tight, shops[1]))
    assert "hashpartitioning(product_id" not in plan


def test_losses_product_join_scales_without_broadcast(tight, shops):
    assert_product_join_scales(tight, "losses_by_cause", shops)


@pytest.mark.parametrize("name", ["daily_base_features", "daily_correlation_matrix"])
def test_daily_customer_partitions_scale_with_input(name, tight, shops):
    assert_partitions_grow(
        (CATALOG[name](tight, shop) for shop in shops), "customer_id"
    )


@pytest.mark.parametrize("name", ["discount_scenarios", "price_elasticity"])
def test_discount_product_join_scales_without_broadcast(name, tight, shops):
    assert_product_join_scales(tight, name, shops)


def test_loss_partitions_scale_with_skewed_input(tight, skewed_shops):
    datasets = [load_dataset(tight, shop) for shop in skewed_shops]
    assert_partitions_grow(map(losses.order_contributions, datasets))
    assert_matches_reference(tight, "diagnose_losses", *skewed_shops)


def test_salted_aggregation_deduplicates_within_hot_key(tight):
    df = tight.range(40_000, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, NULL, id % 20000) AS key",
        "CAST(id % 20000 AS decimal(9, 2)) AS amount",
    )
    totals = joins.aggregate_distinct_by_key(
        df, "key", n="count(*)", amount="sum(amount)"
    )
    assert "_salt" in get_physical_plan(totals)
    assert totals.dtypes == [
        ("key", "bigint"),
        ("n", "bigint"),
        ("amount", "decimal(19,2)"),
    ]
    unskewed_rows = [(key, 1, key) for key in range(1, 20_000, 2)]
    assert collect_sorted_rows(totals) == [
        *unskewed_rows,
        (None, 10_000, sum(range(0, 20_000, 2))),
    ]


def assert_orders_use_sort_merge_join(df):
    assert re.findall(r"(\w+Join) \[order_id#", get_physical_plan(df)) == [
        "SortMergeJoin"
    ]


def test_losses_use_sort_merge_join_for_large_orders_table(tight, shops):
    assert_orders_use_sort_merge_join(
        losses.order_contributions(load_dataset(tight, shops[1]))
    )


@pytest.mark.parametrize(
    "name", ["daily_correlation_matrix", "daily_base_features", "demand_features"]
)
def test_daily_report_partitions_scale_with_skewed_input(name, tight, skewed_shops):
    assert_partitions_grow(CATALOG[name](tight, shop) for shop in skewed_shops)
    assert_matches_reference(tight, name, *skewed_shops)


def test_daily_correlation_uses_sort_merge_join_for_large_orders_table(tight, shops):
    assert_orders_use_sort_merge_join(
        CATALOG["daily_correlation_matrix"](tight, shops[1])
    )


@pytest.mark.parametrize("name", ["discount_scenarios", "price_elasticity"])
def test_discount_partitions_scale_with_skewed_input(name, tight, skewed_shops):
    assert_partitions_grow(CATALOG[name](tight, shop) for shop in skewed_shops)
    assert_matches_reference(tight, name, *skewed_shops)


def test_price_elasticity_partitions_scale_without_broadcast(tight, shops):
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    reports = [CATALOG["price_elasticity"](tight, shop) for shop in shops]
    for key in ("promo_id", "order_id"):
        assert_partitions_grow(reports, key)


def test_price_elasticity_uses_sort_merge_join_for_large_orders_table(tight, shops):
    assert_orders_use_sort_merge_join(CATALOG["price_elasticity"](tight, shops[1]))


def test_daily_summary_prunes_amounts_and_promo_ids_before_shuffle(tight, shops):
    plan = get_physical_plan(marts.daily_summary(load_dataset(tight, shops[0])))
    shuffle_input = re.search(
        r"hashpartitioning\(order_date\S+, product_id.*\n(.*)", plan
    )[1]
    assert "AS has_promo" in shuffle_input and not re.search(
        r"\b(revenue|cogs)#", shuffle_input
    )


def test_reviews_join_customers_before_products_without_broadcast(tight, shops):
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_keys = get_final_join_keys(
        marts.reviews_enriched(load_dataset(tight, shops[0]))
    )
    assert join_keys[:3] == ["order_id", "product_id", "customer_id"]
