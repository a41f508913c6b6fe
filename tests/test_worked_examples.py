"""Check results on a small synthetic shop against hand-calculated expected values."""

from datetime import date

import pytest
from pytest import approx

from shoplens.features.per_product import build_product_series_features
from shoplens.functions.frames import create_literal_df, get_top_k_groups
from shoplens.operators import initiatives, profiling, promotions, sales
from shoplens.reports import customers, features, fulfilment, overview, quality
from tests.comparison import collect_sorted_rows
from tests.made_up_shop import make_dataset, records

# (Gross revenue, cost) by order: 1 = (30, 12), 2 = (0, 4), 3 = (18, 8), 4 = (20, unknown).
# Order 5 has no order lines.
SHOP = {
    "products": records(
        "product_id category segment size price cogs",
        (1, "Streetwear", "Basic", "M", 10, 4),
        (2, "Office Wear", "Active", "L", 20, 8),
        (3, "streetwear", None, "S", 0, None),
    ),
    "customers": records(
        "customer_id age_group acquisition_channel",
        (1, "25-34", "ads"),
        (2, "18-24", "ads"),
        (3, None, None),
        (4, "55+", "mail"),
    ),
    "postal_areas": records("zip region", (1, "West"), (2, "East")),
    "promotions": records(
        "promo_id promo_type discount_value", ("P", "percentage", 10.0)
    ),
    "shop_orders": records(
        "order_id order_date customer_id zip order_status payment_method",
        (1, "2020-01-30", 1, 1, "delivered", "card"),
        (2, "2020-01-31", 2, 2, "delivered", "card"),
        (3, "2020-02-02", 1, 2, "delivered", "cash"),
        (4, "2020-03-01", 2, 2, "cancelled", None),
        (5, None, None, None, "returned", "cash"),
    ),
    "order_items": records(
        "order_id product_id quantity unit_price discount_amount promo_id",
        (1, 1, 2, 10, None, None),
        (1, 1, 1, 10, 0, None),
        (2, 1, 1, 0, None, None),
        (3, 1, 2, 9, 2, "P"),
        (4, 3, 1, 20, None, None),
    ),
    "payments": records(
        "order_id payment_value installments",
        (1, 30, 3),
        (2, 0, 1),
        (3, 16, 1),
        (9, 30, None),
    ),
    "shipments": records(
        "order_id ship_date delivery_date shipping_fee",
        (1, "2020-01-29", "2020-01-31", 2),
        (2, "2020-02-02", "2020-02-07", None),
        (3, "2020-02-08", None, 1),
    ),
    "order_returns": records(
        "return_id order_id product_id return_date return_reason return_quantity refund_amount",
        ("R1", 1, 1, "2020-02-09", "wrong SIZE", 1, 10),
        ("R2", 3, 1, None, "defective", 2, None),
        ("R3", 1, 7, "2020-01-29", None, None, 4),
    ),
    "reviews": records(
        "review_id order_id product_id rating", ("V1", 1, 1, 5), ("V2", 2, 1, None)
    ),
    "inventory": records(
        "snapshot_date product_id stock_on_hand",
        ("2020-01-31", 1, 6),
        ("2020-01-31", 1, 1),
    ),
    "web_traffic": records(
        "traffic_date traffic_source sessions bounce_rate",
        ("2020-01-30", "social", 10, 0.25),
        ("2020-01-30", None, None, 0.25),
        ("2020-01-31", "ads", 30, 0.7),
    ),
}


@pytest.fixture(scope="module")
def shop(spark):
    return make_dataset(spark, **SHOP)


def test_executive_kpis(shop):
    # Revenue is zero on order 2's date, so that day is excluded from the average margin.
    margin = (60 + 100 * 10 / 18 + 100) / 3
    metrics = (46, 5, 2, 46 / 3, margin, 60, 3.5, 3.5, 100)
    scores = (46e-8, margin, 100, 0, 95)
    assert collect_sorted_rows(overview.executive_kpis.on(shop)) == [
        approx((*metrics, *scores))
    ]


def test_dashboard_kpis(shop):
    acquisition = (4, 2, 20, 0.4)
    merchandise = (3, 3, 66, (60 + 60 + 100 * 5 / 9) / 3)
    operations = (5, 20, 3.5, 5)
    retention = (50, 11.5)
    expected = (*acquisition, *merchandise, *operations, *retention)
    assert collect_sorted_rows(overview.dashboard_kpis.on(shop)) == [approx(expected)]


def test_profit_waterfall(shop):
    steps = collect_sorted_rows(
        overview.profit_waterfall.on(shop), "step_order", "amount"
    )
    assert steps == [(1, 68), (2, -24), (3, -2), (4, -3), (5, 39)]


def test_order_questions_with_tie_breaking(shop):
    assert collect_sorted_rows(overview.order_questions.on(shop)) == [
        ("median_order_gap", None, (3 + 30) / 2),
        ("top_age_group", "18-24", 2),
        ("top_cancelled_payment_method", None, 1),
        ("top_installment_plan", "3", 30),
        ("top_revenue_region", "West", 30),
    ]


def test_catalogue_questions_with_tie_breaking(shop):
    assert collect_sorted_rows(overview.catalogue_questions.on(shop)) == [
        ("lowest_bounce_source", "social", 0.25),
        ("promo_line_share", None, 20),
        ("top_margin_segment", "Active", 0.6),
        ("top_return_rate_size", "M", 0.5),
        ("top_return_reason", "defective", 1),
    ]


@pytest.mark.parametrize("lowest", [False, True])
def test_top_k_treats_values_within_floating_point_error_as_tied(spark, lowest):
    values = sorted([0.3, 0.1 + 0.2], reverse=lowest)
    groups = create_literal_df(spark, zip("ab", values), "name string, value double")
    assert collect_sorted_rows(
        get_top_k_groups(groups, "name", "value", 1, lowest), "name"
    ) == [("a",)]


def test_table_overview_and_column_profile(spark):
    rows = [("a", None), ("a", None), ("a", None), ("A", 1), ("", 1)]
    tables = {
        "filled": create_literal_df(spark, rows, "label string, n int"),
        "vacant": create_literal_df(spark, [], "day date"),
    }
    assert collect_sorted_rows(profiling.table_overview(tables)) == [
        ("TOTAL", 5, 3, 3, 1, 2),
        ("filled", 5, 2, 3, 1, 2),
        ("vacant", 0, 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(profiling.column_profile(tables)) == [
        ("filled", "label", "string", 5, 0, 0, 3, "LOW", ""),
        ("filled", "n", "int", 2, 3, 60, 1, None, "1"),
        ("vacant", "day", "date", 0, 0, None, 0, None, None),
    ]


def test_cohort_retention_counts_paid_orders_only(shop):
    january = date(2020, 1, 1)
    assert collect_sorted_rows(customers.cohort_retention.on(shop)) == [
        (january, 0, 2, 2, 100, True),
        (january, 1, 1, 2, 50, True),
    ]


def test_discount_response(shop):
    items = shop.order_items
    orders = sales.filter_delivered_orders(shop.shop_orders)
    response = promotions.discount_response(
        items, orders, shop.products, shop.promotions
    )
    # Full price: line profits of 12, 6 and -4 on revenue of 30. At 10% off: profit of 10 on 18.
    margin = 100 * 10 / 18
    full_price_margin = 100 * 14 / 30
    expected = (
        10,
        1,
        0,
        0,
        margin,
        margin - full_price_margin,
        100 * (10 / (14 / 3) - 1),
    )
    [(category, *metrics)] = collect_sorted_rows(
        promotions.price_elasticity(response, min_lines=1)
    )
    assert (category, metrics) == ("Streetwear", approx(expected))


def test_initiative_sizing(shop):
    actual = {
        name: metrics
        for name, *metrics in collect_sorted_rows(overview.initiative_sizing.on(shop))
    }
    assert actual == {
        "size_guide": approx([1 / 3, 10]),
        "logistics": approx([1 / 3, 2.3]),
        "loyalty": approx([1 / 2, 6.9]),
        "win_back": [0, 0],
        "fewer_vouchers": approx([1 / 5, 0.6]),
        "cross_sell": approx([0.5, 1.38]),
        "landing_pages": approx([0.4, 1.84]),
        "drop_slow_products": approx([1 / 3, 0]),
        "instalments": approx([1 / 5, 3]),
        "delivery_target": approx([1 / 5, 0]),
    }


def test_rice_ranking_with_equal_reach_and_tied_scores(spark):
    impacts = {
        "fewer_vouchers": 0.0,
        "instalments": 1.0,
        "logistics": 9.0,
        "cross_sell": 0.25,
    }
    rows = [(name, 0.5, impact) for name, impact in impacts.items()]
    sizing = create_literal_df(
        spark, rows, "initiative string, reach double, impact double"
    )
    assert collect_sorted_rows(initiatives.rice_ranking(sizing)) == [
        ("cross_sell", 5, 1.2, 0.7, 4, 1.05, 4),
        ("fewer_vouchers", 5, 1, 1.0, 2, 2.5, 2),
        ("instalments", 5, 2, 0.5, 2, 2.5, 3),
        ("logistics", 5, 10, 0.9, 7, 6.43, 1),
    ]


def test_returns_by_category(shop):
    assert collect_sorted_rows(fulfilment.returns_by_category.on(shop)) == [
        ("category:Streetwear", 3, 46, 2, 1.5, 10),
        ("total", 4, 46, 3, 1.5, 7),
    ]


def test_chronology_audit(shop):
    assert collect_sorted_rows(quality.chronology_audit.on(shop)) == [
        ("order_to_return", 2, 1, 4.5, 4.5, 10),
        ("order_to_review", 0, 0, None, None, None),
        ("order_to_ship", 3, 1, approx(7 / 3), 2, 6),
        ("ship_to_delivery", 2, 0, 3.5, 3.5, 5),
    ]


def test_product_series_features(shop):
    series = build_product_series_features(sales.delivered_lines(shop), shop.inventory)
    columns = (
        "revenue",
        "revenue_lag_1",
        "revenue_ma_7",
        "revenue_std_30",
        "revenue_ewm_7",
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(series, "feature_date", *columns, "stock_lag1")
    ] == [
        (30, None, None, None, None, 0),
        approx((0, 30, 30, None, 30, 0)),
        approx((0, 0, 15, 450**0.5, 22.5, 7)),
        approx((18, 0, 10, 300**0.5, 16.875, 7)),
    ]


def test_mix_shares_normalize_labels_and_skip_zero_revenue_days(spark):
    lines = [(1, 1, 1, 10), (1, 2, 1, 20), (1, 3, 1, 10), (2, 1, 1, 0), (3, 2, 1, 5)]
    tables = {
        **SHOP,
        "order_items": records("order_id product_id quantity unit_price", *lines),
    }
    actual = collect_sorted_rows(
        features.mix_share_features.on(make_dataset(spark, **tables))
    )
    first_day_shares = {
        "cat_share_office_wear": 1 / 2,
        "cat_share_streetwear": 1 / 2,
        "seg_share_active": 2 / 3,
        "seg_share_basic": 1 / 3,
    }
    expected = [
        *dict.fromkeys(first_day_shares).items(),
        *3 * list(first_day_shares.items()),
    ]
    assert [row[1:] for row in actual] == expected
