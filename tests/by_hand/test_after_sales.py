"""Tests for sales reconciliation and the after-sales scorecard on a three-order dataset."""

from datetime import date

import pytest

from shoplens.plans.warehouse import after_sales_scorecard
from shoplens.reports.quality import reconcile_daily_sales
from tests.comparison import assert_rows
from tests.made_up_shop import records, write_shop

DAYS = [date(2021, 6, day) for day in (1, 2, 3, 4)]

SHOP = {
    "products": records("product_id cogs", (1, 4)),
    "postal_areas": records("zip region", (1, "West")),
    "customers": records("customer_id age_group", (1, "25-34"), (2, "55+")),
    "shop_orders": records(
        "order_id order_date customer_id zip",
        (1, DAYS[0], 1, 1),
        (2, DAYS[1], None, 1),
        (3, DAYS[2], 2, None),
    ),
    "order_items": records(
        "order_id product_id quantity unit_price discount_amount",
        (1, 1, 2, 10, 3),
        (1, 7, 1, 5, None),
        (2, 1, 1, 10, None),
    ),
    "payments": records("order_id payment_value", (1, 22), (3, 6)),
    "reported_sales": records(
        "sales_date revenue cogs",
        (DAYS[0], 25.01, 7.99),
        (DAYS[1], 10, 4.0101),
        (DAYS[3], 9, None),
    ),
    "order_returns": records(
        "return_id order_id product_id return_reason return_quantity refund_amount",
        ("R1", 1, 1, "wrong size", 1, 10),
        ("R2", 1, 1, "damaged", 1, None),
        ("R3", 2, 8, None, None, 2),
    ),
    "reviews": records(
        "review_id order_id product_id customer_id rating",
        ("V1", 1, 1, 1, 2),
        ("V2", 1, 1, 2, 5),
        ("V3", 1, 7, 1, None),
    ),
}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("raw"), SHOP)


def test_reconciliation_tolerance_is_one_cent_inclusive(spark, raw_dir):
    assert_rows(
        reconcile_daily_sales(spark, raw_dir),
        (DAYS[0], 25.01, 7.99, 25, 22, 8, 22, 0.01, -0.01, "matched"),
        (DAYS[1], 10, 4.0101, 10, 10, 4, 0, 0, 0.0101, "differs"),
        (DAYS[2], None, None, 0, 0, 0, 6, None, None, "unreported"),
        (DAYS[3], 9, None, 0, 0, 0, 0, 9, None, "unreported"),
    )


def test_scorecard_attributes_reviews_to_author_and_breaks_reason_ties_by_name(
    spark, raw_dir
):
    assert_rows(
        after_sales_scorecard(spark, raw_dir),
        ("age_group", "25-34", 2, 3, 2, 2, 10, 2, 1, "damaged", 2),
        ("age_group", "55+", 0, 0, 0, 0, 0, 1, None, None, 5),
        ("product_id", "1", 2, 3, 2, 2, 10, 2, 1, "damaged", 3.5),
        ("product_id", "7", 1, 1, 0, 0, 0, 1, 0, None, None),
        ("product_id", "8", 0, 0, 1, 0, 2, 0, None, None, None),
        ("region", "West", 3, 4, 3, 2, 12, 3, 1, "damaged", 3.5),
    )
