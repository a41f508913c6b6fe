from datetime import date

import pytest
from pyspark.sql.functions import expr

from shoplens import Dataset
from shoplens.functions.frames import create_literal_df
from shoplens.operators import audit, cleaning
from shoplens.operators.validation import CHECKS, build_validation_report
from shoplens.sources.schemas import CLEANED_SCHEMAS
from shoplens.sources.scratch import materialize
from tests.comparison import collect_column, collect_sorted_rows
from tests.made_up_shop import DIRTY_SHOP, make_dataset, records, table


def test_flags_order_anomalies(spark):
    statuses = ["cancelled"] * 3 + ["returned", "returned", "Delivered", None]
    data = make_dataset(
        spark,
        shop_orders=records("order_id order_status", *enumerate(statuses)),
        payments=records("order_id payment_value", (0, 0), (1, 5), (6, 5)),
        order_returns=records("order_id", (1,), (1,), (4,)),
        shipments=records("order_id", (4,), (4,), (99,)),
    )
    columns = ("order_id", "is_unrefunded", "missing_return_data", "ghost_shipment")
    assert collect_sorted_rows(cleaning.flag_order_anomalies(data), *columns) == [
        (0, 1, 0, 0),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 1, 1),
        (4, 0, 0, 0),
        (5, 0, 0, 0),
        (6, 0, 0, 0),
    ]
    violations = dict(
        collect_sorted_rows(audit.business_rule_audit(data), "rule_name", "violations")
    )
    assert (violations["ghost_return"], violations["ghost_delivery"]) == (1, 0)


def test_break_even_day_is_not_flagged_as_loss(spark):
    daily_sales = [
        (date(2020, 1, 1), 100, 100),
        (date(2020, 1, 2), 100, 101),
        (date(2020, 1, 3), 0, 0),
    ]
    flagged_df = cleaning.flag_loss_days(
        create_literal_df(spark, daily_sales, "sales_date date, revenue int, cogs int")
    )
    assert collect_column(flagged_df, "is_loss_leader_day", by="sales_date") == [
        0,
        1,
        0,
    ]
    assert collect_column(flagged_df, "gross_margin", by="sales_date") == [
        0,
        -0.01,
        None,
    ]


def test_inventory_health_index_depends_on_days_of_supply(spark):
    days_of_supply = (6, 7, 18.5, 30, 90, 227.5, 365, 600, None)
    snapshots = [
        (product_id, days, 1.0, 0, 0) for product_id, days in enumerate(days_of_supply)
    ]
    columns = "product_id days_of_supply fill_rate stockout_flag overstock_flag"
    inventory_df = table(
        spark,
        "inventory",
        columns,
        *snapshots,
        (98, 30, 7.0, 1, 1),
        (99, 30, None, 0, 0)
    )
    scores = collect_column(
        cleaning.add_inventory_health_index(inventory_df),
        "inventory_health_index",
        "product_id",
    )
    assert scores == [75, 75, 87.5, 100, 100, 90, 80, 80, 80, 50, None]


def test_repairs_signup_date_only_when_non_null_and_after_first_order(spark):
    signups = [(1, "2020-03-10"), (2, "2020-03-10"), (3, None), (4, "2020-01-01")]
    customers_df = table(spark, "customers", "customer_id signup_date", *signups)
    orders = [(1, "2020-03-01"), (1, None), (3, "2020-03-01"), (4, "2020-03-01")]
    repaired_df = cleaning.repair_signup_dates(
        customers_df, table(spark, "shop_orders", "customer_id order_date", *orders)
    )
    dates = collect_column(repaired_df, "signup_date", by="customer_id")
    assert dates == [date(2020, 3, 1), date(2020, 3, 10), None, date(2020, 1, 1)]
    assert collect_column(repaired_df, "signup_date_original", by="customer_id")[
        0
    ] == date(2020, 3, 10)


def test_merge_cart_lines_uses_first_non_null_attributes(spark):
    columns = "order_id product_id line_no quantity unit_price discount_amount promo_id"
    lines = [
        (1, 1, 3, 1, 14, None, "A"),
        (1, 1, 2, 2, 12, 3, "B"),
        (1, 1, 1, 1, 10, 0, None),
    ]
    merged_df = cleaning.merge_cart_lines(table(spark, "order_items", columns, *lines))
    assert collect_sorted_rows(merged_df) == [(1, 1, 3, 4, 10, 3, "B", None)]


def test_null_parent_key_does_not_mask_orphan_records(spark):
    child_df = create_literal_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    parent_df = create_literal_df(spark, [(2,), (2,), (None,)], "key int")
    assert collect_sorted_rows(audit.check_foreign_key(child_df, parent_df, "key")) == [
        (4, 1, 2)
    ]


def test_invalid_dates_count_as_violations(spark):
    df = create_literal_df(
        spark, [("2020-02-29",), ("2021-02-29",), ("soon",), (None,)], "day string"
    )
    assert (
        audit.check_rules(df, bad=audit.invalid_date_sql("day")).first().violations == 3
    )


@pytest.fixture(scope="module")
def layers(spark):
    raw = make_dataset(spark, **DIRTY_SHOP)
    return raw, Dataset(
        {name: materialize(df) for name, df in cleaning.clean_tables(raw).items()}
    )


def test_cleaned_tables_match_declared_schemas(layers):
    _, cleaned = layers
    expected = {name: schema.simpleString() for name, schema in CLEANED_SCHEMAS.items()}
    assert {name: df.schema.simpleString() for name, df in cleaned.items()} == expected


def test_all_checks_pass_after_cleaning(spark, layers):
    raw, cleaned = layers
    assert (
        collect_sorted_rows(build_validation_report(spark, cleaned, raw), "passed")
        == [(True,)] * 18
    )


# Synthetic corruptions of the cleaned layer, each designed to make the corresponding check fail.
CORRUPTIONS = {
    "I.1a": ("shop_orders", "is_unrefunded", "0"),
    "I.1b": ("shop_orders", "is_unrefunded", "0"),
    "I.2a": ("shop_orders", "missing_return_data", "0"),
    "I.2b": ("shop_orders", "missing_return_data", "0"),
    "I.3a": ("daily_sales", "is_loss_leader_day", "0"),
    "I.3b": ("daily_sales", "is_loss_leader_day", "0"),
    "II.1a": ("shop_orders", "ghost_shipment", "0"),
    "II.1b": ("shop_orders", "ghost_shipment", "0"),
    "II.2a": ("inventory", "inventory_health_index", "double(NULL)"),
    "II.2b": ("inventory", "inventory_health_index", "100.1"),
    "II.2c": ("inventory", "dual_flag_anomaly", "0"),
    "III.1a": ("customers", "signup_date", "signup_date_original"),
    "III.1b": ("customers", "signup_date_original", "date(NULL)"),
    "III.2": ("order_items", "order_id", "1"),
    "III.3": ("promotions", "applicable_category", "string(NULL)"),
    "IV.1": ("order_items", "product_id", "explode(array(1, 2))"),
    "IV.2": ("daily_sales", "gross_profit", "gross_profit + 0.02"),
    "IV.3": ("order_items", "order_id", "order_id + 100"),
}


@pytest.mark.parametrize("check", CHECKS, ids=lambda check: check.check_id)
def test_each_check_detects_corrupted_data(spark, layers, check):
    raw, cleaned = layers
    name, column, expression = CORRUPTIONS[check.check_id]
    corrupted = cleaned.replace(
        **{name: cleaned[name].withColumn(column, expr(expression))}
    )
    report_df = build_validation_report(spark, corrupted, raw, [check])
    assert collect_sorted_rows(report_df, "passed", "error") == [(False, None)]


def test_check_error_does_not_affect_other_checks(spark, layers):
    raw, cleaned = layers
    corrupted = cleaned.replace(
        shop_orders=cleaned.shop_orders.drop("ghost_shipment"),
        inventory=cleaned.inventory.withColumn(
            "dual_flag_anomaly", expr("int(raise_error('bad'))")
        ),
    )
    affected_check_ids = ("II.1a", "II.1b", "II.2c")
    failures_df = build_validation_report(spark, corrupted, raw).where("NOT passed")
    assert dict(collect_sorted_rows(failures_df, "check_id", "value")) == dict.fromkeys(
        affected_check_ids
    )
