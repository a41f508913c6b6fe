"""Promotion report tests with a duplicate name, an unknown ID and ten small campaigns, two tied."""

from shoplens.reports import promotions
from tests.comparison import assert_rows
from tests.made_up_shop import make_dataset, records

LINE_COLUMNS = (
    "order_id product_id quantity unit_price discount_amount promo_id promo_id_2"
)
WEEKLY_PRICES = {
    f"Week {week:02}": price for week, price in enumerate([*range(19, 11, -1), 5, 5], 1)
}

SHOP = {
    "products": records("product_id cogs", (1, 4), (2, None)),
    "promotions": records(
        "promo_id promo_name promo_type",
        ("P1", "Spring", "percentage"),
        ("P2", "Spring", "fixed"),
        ("P3", "Unused", "gift"),
        *((name, name, "percentage") for name in reversed(WEEKLY_PRICES)),
    ),
    "shop_orders": records(
        "order_id order_date order_status",
        (1, "2021-05-01", "delivered"),
        (2, "2021-12-31", "delivered"),
        (3, "2022-01-01", "delivered"),
    ),
    "order_items": records(
        LINE_COLUMNS,
        (1, 1, 2, 10, 4, "P1", "P2"),
        (1, 1, 1, 10, None, None, None),
        (2, 2, 1, 20, None, "P2", None),
        (2, 1, 1, 5, 1, "unknown", None),
        (3, 1, 3, 10, 6, "P1", None),
    ),
}


def test_promo_usage_reports_gross_revenue_for_delivered_lines_and_net_for_all(spark):
    assert_rows(
        promotions.promo_usage.on(make_dataset(spark, **SHOP)),
        ("all", False, 1, 20, 1, 0, 1, 1, 10, 10, 0, None, 6),
        ("all", True, 4, 80, 3, 1, 7, 1.75, 64, 16, 11, 11 / 3, 20),
        ("delivered", False, 1, 25, 1, 0, 1, 1, 10, 10, 0, None, 6),
        ("delivered", True, 3, 75, 2, 1, 4, 4 / 3, 45, 15, 5, 2.5, 13),
    )


def test_promotion_performance_groups_by_name_and_breaks_top_ten_ties_by_name(spark):
    weekly_items = records(
        LINE_COLUMNS,
        *((1, 1, 1, price, None, name, None) for name, price in WEEKLY_PRICES.items()),
    )
    shop = make_dataset(
        spark, **{**SHOP, "order_items": SHOP["order_items"] + weekly_items}
    )
    assert_rows(
        promotions.promotion_performance.on(shop),
        ("promo_name", "Spring", 1, 3, 40, 4, 4, 12, 400 / 44),
        *(
            ("promo_name", name, rank, 1, price, 0, None, price - 4, 0)
            for rank, (name, price) in zip(range(2, 11), WEEKLY_PRICES.items())
        ),
        ("promo_type", "fixed", 2, 1, 20, 0, None, 0, 0),
        ("promo_type", "percentage", 1, 12, 154, 4, 4, 106, 400 / 158),
    )


def test_payment_method_summary_includes_zero_amounts_and_ignores_null_installments(
    spark,
):
    payments = records(
        "order_id payment_method payment_value installments",
        (1, "card", 30, 6),
        (2, "card", 0, 1),
        (3, "card", 15, None),
        (4, "Card", 8, None),
        (5, None, 99, 1),
    )
    assert_rows(
        promotions.payment_method_summary.on(make_dataset(spark, payments=payments)),
        ("Card", 1, 8, None),
        ("card", 3, 15, 3.5),
    )
