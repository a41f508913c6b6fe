"""Product report tests on five products: regular, free, null cost, loss-making, uncategorized."""

from datetime import date

import pytest

from shoplens.reports import products
from shoplens.reports.records import order_economics
from tests.comparison import assert_rows
from tests.made_up_shop import make_dataset, records

SHOP = {
    "products": records(
        "product_id category segment price cogs",
        (1, "Tops", "Basic", 10, 4),
        (2, "Tops", "Basic", 0, 2),
        (3, "Shoes", "Basic", 20, None),
        (4, "Bags", "Luxe", 10, 15),
        (5, None, None, 5, 1),
    ),
    "shop_orders": records(
        "order_id order_date order_status",
        (1, "2021-01-31", "delivered"),
        (2, "2021-02-01", "delivered"),
        (3, "2021-05-09", "delivered"),
        (4, "2021-01-02", "delivered"),
    ),
    "order_items": records(
        "order_id product_id quantity unit_price discount_amount",
        (1, 1, 2, 10, 5),
        (1, 5, 1, 15, None),
        (2, 1, 1, 8, 0),
        (2, 4, 1, 10, None),
        (3, 1, 1, 2, None),
        (3, 3, 1, 50, None),
        (4, 2, 1, 0, None),
    ),
    "inventory": records(
        "snapshot_date product_id stockout_flag overstock_flag reorder_flag",
        ("2021-01-29", 1, 1, 0, 1),
        ("2021-01-31", 1, None, 1, None),
        *[("2021-02-28", 1, 1, 0, 1)] * 2,
        ("2021-02-28", 2, 0, 1, 0),
        ("2021-01-31", 99, 1, 1, 0),
        ("2021-01-31", 99, 2, 1, 0),
    ),
}


@pytest.fixture(scope="module")
def shop(spark):
    return make_dataset(spark, **SHOP)


def test_segment_pricing_averages_ignore_nulls_per_column(shop):
    assert_rows(
        products.segment_pricing.on(shop),
        ("Basic", 3, 10, 3, 2, 60),
        ("Luxe", 1, 10, 15, -5, -50),
    )


def test_null_cost_adds_no_profit_and_mean_share_threshold_is_inclusive(shop):
    assert_rows(
        products.product_group_performance.on(shop),
        ("category", "Bags", 10, 1, 1, 10, -5, 100 / 9, -50, False, False),
        ("category", "Shoes", 50, 1, 1, 50, 0, 500 / 9, 0, True, True),
        ("category", "Tops", 30, 5, 4, 5, 12, 100 / 3, 40, True, True),
        ("segment", "Basic", 80, 6, 4, 14, 12, 800 / 9, 15, True, True),
        ("segment", "Luxe", 10, 1, 1, 10, -5, 100 / 9, -50, False, False),
    )


def test_category_trend_moving_average_skips_months_without_sales(shop):
    assert_rows(
        products.category_trend.on(shop),
        ("Bags", date(2021, 2, 1), 3, 10, None),
        ("Shoes", date(2021, 5, 1), 1, 50, None),
        ("Tops", date(2021, 1, 1), 2, 20, None),
        ("Tops", date(2021, 2, 1), 2, 8, None),
        ("Tops", date(2021, 5, 1), 2, 2, 10),
    )


def test_category_mix_uses_net_revenue_and_excludes_free_items_from_margin(shop):
    assert_rows(
        products.category_mix.on(shop),
        ("Bags", 10, 1, 1, -50, 1000 / 85, False, False),
        ("Shoes", 50, 1, 1, None, 5000 / 85, True, False),
        ("Tops", 25, 5, 2, (60 + 50 - 100) / 3, 2500 / 85, False, True),
    )


def test_abc_classes_for_cumulative_shares_50_75_90_and_100(shop):
    assert_rows(
        products.abc_summary.on(shop),
        ("A", 2, 75, 40, 75),
        ("B", 1, 15, 20, 15),
        ("C", 2, 10, 40, 10),
    )


def test_order_economics_handles_null_cost_and_zero_revenue(shop):
    assert_rows(
        order_economics.on(shop),
        (1, 35, 9, 26, 3, 2, 5, 2600 / 35),
        (2, 18, 19, -1, 2, 2, 0, -100 / 18),
        (3, 52, 4, -2, 2, 2, 0, -200 / 52),
        (4, 0, 2, -2, 1, 1, 0, None),
    )


def test_bullwhip_combines_stockout_and_overstock_flags_across_rows(shop):
    assert_rows(products.inventory_bullwhip.on(shop), (4, 1, 25, 3))
