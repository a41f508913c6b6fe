"""Test scans and shuffles in physical plans when every table is too large to broadcast."""

import re

import pytest

from shoplens import load_dataset
from shoplens.functions import joins
from shoplens.operators import cleaning, marts, products, sales
from shoplens.plans.warehouse import MARTS
from tests.comparison import FORBIDDEN_OPERATORS, get_physical_plan


def many_partition_session(spark, broadcast_limit=-1):
    """Create a session with enough shuffle partitions to make the top product a hot key."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    session.conf.set("spark.sql.shuffle.partitions", 24)
    return session


@pytest.fixture(scope="module")
def data(spark, shop_dir):
    return load_dataset(many_partition_session(spark), shop_dir)


def get_shuffle_keys(df) -> list[str]:
    matches = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df)
    )
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


def test_daily_revenue_uses_column_pruning_and_predicate_pushdown(data, capsys):
    sales.aggregate_daily_revenue(sales.delivered_lines(data)).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(order_status,delivered)" in plan
    assert "LessThanOrEqual(order_date,2021-12-31)" in plan
    assert "struct<order_id:bigint,quantity:int,unit_price:decimal(18,4)>" in plan
    assert plan.count("ReadSchema") == 2


def test_order_flags_shuffle_orders_once(data):
    # Expect one shuffle for the orders and one for each of the three key sets.
    assert get_shuffle_keys(cleaning.flag_order_anomalies(data)) == ["order_id"] * 4


def test_order_totals_reuse_join_partitioning(data):
    totals_df = sales.order_economics(sales.delivered_lines(data, with_products=True))
    assert get_shuffle_keys(totals_df) == ["order_id"] * 2 + ["product_id, _salt"] * 2


def test_distinct_order_count_per_product_group_adds_no_shuffle(data):
    groups_df = products.product_group_performance(
        sales.delivered_lines(data, with_products=True)
    )
    assert [keys for keys in get_shuffle_keys(groups_df) if "order_id" in keys] == [
        "order_id"
    ] * 2


def test_daily_summary_partially_aggregates_before_unsalted_product_shuffle(data):
    summary_df = marts.daily_summary(data)
    product_shuffles = [
        keys for keys in get_shuffle_keys(summary_df) if "product_id" in keys
    ]
    assert product_shuffles == ["order_date, product_id"] + ["product_id, _salt"] * 2
    child_node = re.search(
        r"hashpartitioning\(order_date\S+, product_id.*\n(.*)",
        get_physical_plan(summary_df),
    )[1]
    assert "partial_sum" in child_node


def test_daily_sales_aggregates_per_order_before_joining_orders(data):
    keys = get_shuffle_keys(sales.daily_sales(data))
    assert keys == ["order_date"] + ["order_id"] * 2 + ["product_id, _salt"] * 2
    assert "category" not in get_physical_plan(sales.daily_sales(data))


def test_training_table_joins_orders_once(data):
    lines_df = sales.temporal_split(data)["train"].order_items
    assert (
        get_shuffle_keys(lines_df) == ["order_id"] * 2
        and "order_date" in lines_df.columns
    )


def test_promotions_are_joined_after_last_shuffle(spark, shop_dir):
    plan = get_physical_plan(
        marts.transaction_master(
            load_dataset(many_partition_session(spark, 5000), shop_dir)
        )
    )
    final_join_keys = re.findall(r"\w+Join \[([a-z_0-9]+)#", plan)[:3]
    assert final_join_keys == ["promo_id_2", "promo_id", "order_id"]


@pytest.mark.parametrize("broadcast_limit", [1000, 2000, 3000, 4000, 6000, 12_000])
def test_salted_joins_are_never_broadcast(spark, shop_dir, broadcast_limit):
    dataset = load_dataset(many_partition_session(spark, broadcast_limit), shop_dir)
    plan = get_physical_plan(
        sales.delivered_lines(dataset, with_products=True).select("cogs")
    )
    assert not re.search(r"BroadcastHashJoin.*_salt", plan)
    assert "_salt" in plan or broadcast_limit > 4000


def test_hot_key_detection_runs_once_per_job(spark, shop_dir, monkeypatch):
    probed_keys, original_fn = [], joins._large_shares
    monkeypatch.setattr(
        joins,
        "_large_shares",
        lambda df, key: probed_keys.append(key) or original_fn(df, key),
    )
    dataset = load_dataset(many_partition_session(spark), shop_dir)
    for build in (marts.daily_summary, sales.daily_sales, sales.costed_lines):
        build(dataset)
    assert sorted(probed_keys) == ["order_id", "product_id"]


def test_job_output_plans_have_no_cartesian_products(data):
    output_dfs = [
        *(build(data) for build in MARTS.values()),
        *cleaning.clean_tables(data).values(),
    ]
    output_dfs += sales.temporal_split(data)["train"].values()
    assert [
        op
        for df in output_dfs
        for op in FORBIDDEN_OPERATORS
        if op in get_physical_plan(df)
    ] == []
