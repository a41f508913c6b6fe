"""Daily feature tests on ten days spanning a quarter end, with sales on days 1, 2, 4 and 10."""

from datetime import date

import pytest
from pytest import approx

from shoplens.features import catalogue, daily
from shoplens.functions.calendar import build_date_range
from shoplens.reports import features
from tests.comparison import collect_sorted_rows
from tests.made_up_shop import make_dataset, records

SHOP = {
    "products": records(
        "product_id category segment", (1, "Street Wear", "Basic"), (2, "Office", None)
    ),
    "customers": records(
        "customer_id signup_date",
        (1, "2021-03-30"),
        (2, "2021-03-01"),
        (3, "2021-04-01"),
        (4, "2021-04-01"),
    ),
    "shop_orders": records(
        "order_id order_date customer_id order_status",
        (1, "2021-03-30", 1, "delivered"),
        (2, "2021-03-30", None, "delivered"),
        (3, "2021-03-31", 1, "delivered"),
        (4, "2021-03-31", 2, "delivered"),
        (5, "2021-04-01", 3, "cancelled"),
        (6, "2021-04-02", 3, "delivered"),
        (7, "2021-04-08", 1, "delivered"),
        (8, "2021-04-09", 1, "delivered"),
    ),
    "order_items": records(
        "order_id product_id quantity unit_price promo_id",
        (1, 1, 2, 10, "A"),
        (1, 2, 1, 20, None),
        (2, 1, 1, 30, None),
        (3, 1, 1, 8, "unknown"),
        (4, 2, 1, 12, None),
        (5, 1, 1, 50, "A"),
        (6, 1, 1, 6, None),
        (7, 1, 1, 99, None),
    ),
    "web_traffic": records(
        "traffic_date sessions",
        ("2021-03-29", 1000),
        *[("2021-03-30", 10)] * 2,
        ("2021-03-31", None),
        ("2021-04-01", 7),
    ),
    "promotions": records(
        "promo_id start_date end_date",
        ("A", "2021-03-01", "2021-03-31"),
        ("B", "2021-03-31", "2021-04-01"),
        ("reversed", "2021-04-05", "2021-03-01"),
        ("endless", "2021-03-01", None),
    ),
    "inventory": records(
        "snapshot_date product_id stock_on_hand",
        ("2021-02-28", 1, 5),
        ("2021-02-28", 2, 6),
        ("2021-03-31", 1, 4),
        ("2021-03-31", 2, None),
    ),
}


@pytest.fixture(scope="module")
def shop(spark):
    return make_dataset(spark, **SHOP)


def test_calendar_and_fourier_features_include_days_without_sales(shop):
    rows = collect_sorted_rows(features.calendar_features.on(shop))
    assert len(rows) == 10
    assert [rows[index][:14] for index in (1, 2, 4, 9)] == [
        (date(2021, 3, 31), 2021, 3, 1, 2, 31, 90, 13, 0, 0, 1, 0, 1, 5),
        (date(2021, 4, 1), 2021, 4, 2, 3, 1, 91, 13, 0, 1, 0, 1, 0, 1),
        (date(2021, 4, 3), 2021, 4, 2, 5, 3, 93, 13, 1, 0, 0, 0, 0, 1),
        (date(2021, 4, 8), 2021, 4, 2, 3, 8, 98, 14, 0, 0, 0, 0, 0, 2),
    ]
    yearly = (0.99999, 0.00538, 0.01075, -0.99994, -0.99987, -0.01613)
    weekly = (0.43388, -0.90097, -0.78183, 0.62349)
    monthly = (0.20495, 0.97877, 0.40120, 0.91599)
    assert rows[2][18:] == approx(yearly + weekly + monthly, abs=1e-5)


def test_event_and_season_date_boundaries(spark):
    dates_df = build_date_range(
        spark, date(2021, 1, 1), date(2021, 12, 31), daily.DATE_COL
    )
    rows = sorted(daily.add_date_features(dates_df).collect())

    def get_transitions(column):
        changed_rows = (
            row for prev, row in zip(rows, rows[1:]) if row[column] != prev[column]
        )
        return [(row.month, row.day_of_month, row[column]) for row in changed_rows]

    assert get_transitions("is_tet_season") == [(1, 15, 1), (2, 16, 0)]
    assert get_transitions("is_1111") == [(11, 9, 1), (11, 14, 0)]
    assert get_transitions("is_1212") == [(12, 10, 1), (12, 15, 0)]
    assert get_transitions("season") == [
        (3, 1, "hot_rainy"),
        (9, 1, "cool"),
        (12, 1, "cold"),
    ]
    assert [row.week_of_year for row in rows[:4]] == [53, 53, 53, 1]


def test_demand_features_average_prior_days_with_zero_filled_gaps(shop):
    rows = [row[1:] for row in collect_sorted_rows(features.demand_features.on(shop))]
    assert rows[0] == (None,) * 8
    assert rows[1] == approx((20, 1 / 3, 1 / 3, 1, 1, 1, 1, 2 / 3))
    assert rows[2] == approx((15, 5 / 12, 5 / 12, 1.5, 1.5, 0.5, 0.5, 7 / 12))
    assert rows[4] == approx((9, 5 / 24, 5 / 24, 1, 1, 0.75, 0.75, 13 / 24))
    assert rows[9] == approx((6 / 7, 0, 5 / 54, 1 / 7, 4 / 9, 2 / 7, 3 / 9, 1 / 7))


def test_external_signal_features_use_only_dates_in_series_range(shop):
    rows = [
        row[1:]
        for row in collect_sorted_rows(features.external_signal_features.on(shop))
    ]
    assert rows[0] == (*[None] * 6, 1, None, None, None)
    assert rows[1] == (20, None, 20, 20, 20, 1, 2, 1, 11, 11)
    assert rows[3] == approx((7, 20, 9, 9, 9, 1, 0, 1, 4, 19 / 3))
    assert rows[9] == approx((0, 0, 1, 3, 3, 1 / 3, 0, 0, 4, 4))


def test_feature_table_counts_distinct_orders_and_catalogue_lists_families(shop):
    features_df = daily.materialize_daily_features(shop)
    rows = collect_sorted_rows(
        features_df, daily.DATE_COL, "n_orders", "n_customers", "cat_share_street_wear"
    )
    assert [row[1:] for row in rows[:2]] == [(2, 1, None), (2, 2, approx(50 / 70))]
    catalogue_df = catalogue.feature_catalogue(features_df, warmup_days=4)
    assert set(collect_sorted_rows(catalogue_df)) >= {
        ("season", None, None, 0, 0, 0),
        ("revenue_lag_7", "Lag", 52, 7, 70, 2),
        ("revenue_pct_change_1", "Lag", 52, 7, 70, 5),
        ("revenue_std_3", "Rolling", 52, 2, 20, 0),
        ("promo_rate", "Target & Base", 11, 0, 0, 0),
        ("promo_rate_ma_7", "External", 12, 1, 10, 0),
        ("avg_price_sold_ma7", "Product Mix", 4, 1, 10, 0),
    }
    assert dict(
        collect_sorted_rows(catalogue.count_features_by_family(catalogue_df))
    ) == {
        "Target & Base": 11,
        "Calendar": 16,
        "Fourier": 14,
        "Lag": 52,
        "Rolling": 52,
        "Product Mix": 4,
        "External": 12,
        "Customer": 5,
        "TOTAL": 166,
    }
