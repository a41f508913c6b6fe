"""Tests for the customer reports.

The dataset has three customers with delivered orders, one with a cancelled order, one with no
orders, and two guest orders.
"""

import pytest

from shoplens.reports import customers
from tests.comparison import assert_rows
from tests.made_up_shop import make_dataset, records

SHOP = {
    "postal_areas": records("zip region", (1, "West"), (2, "East")),
    "customers": records(
        "customer_id gender age_group acquisition_channel zip",
        (1, "F", "25-34", "ads", 1),
        (2, None, "25-34", "ads", 9),
        (3, "Unknown", None, "mail", 1),
        (4, "M", "55+", None, 2),
        (5, "F", "18-24", "radio", 2),
    ),
    "shop_orders": records(
        "order_id customer_id order_date order_status order_source device_type",
        (1, 1, "2021-01-05", "delivered", "web", "phone"),
        (2, 2, "2021-01-20", "delivered", "web", "phone"),
        (3, 1, "2021-02-01", "delivered", "web", "desk"),
        (4, 3, "2021-02-10", "delivered", "app", "desk"),
        (5, 3, "2021-04-10", "delivered", "app", None),
        (6, 1, "2021-03-31", "delivered", "shop", "phone"),
        (7, 4, "2021-03-01", "cancelled", None, "phone"),
        (8, None, "2021-01-01", "delivered", "shop", "phone"),
        (9, None, "2022-01-01", "pending", "kiosk", None),
    ),
    "order_items": records(
        "order_id quantity unit_price",
        (1, 1, 10),
        (2, 3, 10),
        (3, 1, 20),
        (4, 1, 40),
        (7, 1, 99),
        (8, 1, 50),
    ),
    "payments": records(
        "order_id payment_value", (1, 10), (2, 30), (4, 40), (5, 20), (6, 10), (8, 10)
    ),
}


@pytest.fixture(scope="module")
def shop(spark):
    return make_dataset(spark, **SHOP)


def test_rfm_summary_aggregates_segments_within_each_scheme(shop):
    # RFM scores for customers 1-3: 3+4+1, 1+1+2, 4+2+4. RFM codes for 1-4: 332, 113, 424, 211.
    assert_rows(
        customers.rfm_segment_summary.on(shop),
        ("rule", "Hibernating / Lost", 2, 326, 1, 15, 30, 50, 3000 / 110),
        ("rule", "Loyal Customers", 2, 271, 2.5, 40, 80, 50, 8000 / 110),
        ("score", "At Risk", 1, 345, 1, 30, 30, 100 / 3, 30),
        ("score", "Champions", 1, 265, 2, 40, 40, 100 / 3, 40),
        ("score", "Loyal", 1, 275, 3, 30, 30, 100 / 3, 30),
    )


def test_retention_curve_skips_cohorts_with_no_orders_at_offset(shop):
    assert_rows(
        customers.retention_curve.on(shop), (0, 2, 1), (1, 1, 0.5), (2, 2, 0.75)
    )


def test_customer_profile_groups_nulls_as_unknown_and_excludes_guests(shop):
    assert_rows(
        customers.customer_profile.on(shop),
        ("acquisition_channel", "Unknown", 1, 0),
        ("acquisition_channel", "ads", 2, 60),
        ("acquisition_channel", "mail", 1, 40),
        ("age_group", "25-34", 2, 60),
        ("age_group", "55+", 1, 0),
        ("age_group", "Unknown", 1, 40),
        ("gender", "F", 1, 30),
        ("gender", "M", 1, 0),
        ("gender", "Unknown", 2, 70),
        ("region", "East", 1, 0),
        ("region", "West", 2, 70),
    )


def test_demographic_revenue_shares_exclude_nulls(shop):
    assert_rows(
        customers.demographic_revenue.on(shop),
        ("age_group", "25-34", 60, 100),
        ("gender", "F", 30, 300 / 7),
        ("gender", "Unknown", 40, 400 / 7),
    )


def test_channel_scorecard_counts_only_customers_with_purchases(shop):
    assert_rows(
        customers.channel_scorecard.on(shop),
        ("ads", 2, 2, 25, 50, 500 / 11),
        ("mail", 1, 2, 60, 60, 600 / 11),
    )


def test_order_source_equal_to_mean_is_classified_as_high(shop):
    # Across order sources, the mean order count is 2 and the mean order value is 20.
    assert_rows(
        customers.source_device_scorecard.on(shop),
        ("device_type", "desk", 2, 40, 40, 40, None),
        ("device_type", "phone", 5, 15, 60, 60, None),
        ("order_source", "app", 2, 30, 60, 50, "Stars"),
        ("order_source", "kiosk", 1, None, 0, 0, "Review"),
        ("order_source", "shop", 2, 10, 20, 100 / 6, "Cash Cow"),
        ("order_source", "web", 3, 20, 40, 100 / 3, "Stars"),
    )
