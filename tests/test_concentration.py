"""Tests for customer and product concentration features on synthetic data."""

import random
from datetime import date, timedelta

from pytest import approx

from shoplens.features.concentration import CONCENTRATION_MEASURES
from shoplens.functions.frames import create_literal_df
from shoplens.functions.ranking import sort_rows
from shoplens.operators import customers
from shoplens.reports.features import concentration_features
from shoplens.sources.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.made_up_shop import make_dataset, records

# Each tuple is an order with at most one line: (date, customer, product, revenue). At the end of
# January, the four customers have RFM scores 3, 6, 9 and 12; product 1 has exactly 80% of revenue.
SALES = [
    ("2021-01-28", 1, 2, 5),
    ("2021-01-29", 2, 2, 15),
    ("2021-01-30", 3, 1, 30),
    ("2021-01-31", 4, 1, 50),
    ("2021-02-01", 4, 2, 10),
    ("2021-02-01", 4, 1, 10),
    ("2021-02-01", 1, 1, 20),
    ("2021-02-01", 5, 2, 25),
    ("2021-02-01", None, 1, 15),
    ("2021-02-02", 3, None, None),
    ("2021-02-03", 3, 2, 0),
]


def make_shop(spark, sales):
    indexed_sales = list(enumerate(sales))
    orders = [
        (order_id, order_date, customer_id, "delivered")
        for order_id, (order_date, customer_id, _, _) in indexed_sales
    ]
    lines = [
        (order_id, product_id, 1, price)
        for order_id, (_, _, product_id, price) in indexed_sales
        if product_id
    ]
    return make_dataset(
        spark,
        shop_orders=records("order_id order_date customer_id order_status", *orders),
        order_items=records("order_id product_id quantity unit_price", *lines),
    )


def test_daily_concentration_uses_prior_months_without_leakage(spark):
    future_sales = [("2021-02-04", 1, 2, 9000), ("2021-03-01", 2, 3, 9000)]
    rows = sorted(
        concentration_features.on(make_shop(spark, SALES + future_sales)).collect()
    )
    assert [row.feature_date for row in rows] == [
        date(2021, 1, 28) + timedelta(offset) for offset in range(33)
    ]
    assert [
        tuple(row[name] for name in CONCENTRATION_MEASURES) for row in rows[:7]
    ] == [
        *[(0, 0, 0, 0)] * 4,
        (approx(1 / 3), 20 / 80, 45 / 80, (1 + 4) / 2),
        (0, 0, 0, 0),
        (1, 0, 0, 4),
    ]
    assert rows[0][5:] == (None,) * 4
    assert rows[6][5:] == approx((1 / 3 / 6, 20 / 80 / 6, 45 / 80 / 6, 2.5 / 6))
    assert rows[12].avg_recency_ma_7 == approx((4 + 3) / 7)


def test_point_in_time_segments_match_rfm_scores_at_prior_month_end(shuffling_spark):
    rng = random.Random(0)
    sales = [
        (date(2020, 11, 1) + timedelta(rng.randrange(150)), rng.randrange(40), 1, price)
        for price in rng.choices([0, 5, 5, 20], k=150)
    ]
    dataset = make_shop(shuffling_spark, sales)
    history_df = materialize(
        customers.build_daily_purchase_history(dataset.shop_orders, dataset.order_items)
    )
    actual = collect_sorted_rows(
        customers.add_point_in_time_rfm_scores(history_df),
        "order_date",
        "customer_id",
        "segment",
    )
    for month_start in (date(2021, 1, 1), date(2021, 3, 1)):
        scores_df = customers.rfm_scores(
            dataset.shop_orders, dataset.order_items, month_start - timedelta(1)
        )
        expected_segments = dict(
            collect_sorted_rows(scores_df, "customer_id", "segment")
        )
        month_rows = [row[1:] for row in actual if row[0].replace(day=1) == month_start]
        assert month_rows == [
            (customer_id, expected_segments.get(customer_id))
            for customer_id, _ in month_rows
        ]
        assert len({segment for _, segment in month_rows}) > 3


def test_rank_lookup_per_period_matches_full_sort(shuffling_spark):
    rng = random.Random(1)
    rows = [
        (key, *sorted(rng.choices(range(9), k=2)))
        for key in rng.sample(range(999), 200)
    ]
    intervals_df = create_literal_df(
        shuffling_spark, rows, "key int, since int, till int"
    )
    actual_df = sort_rows(intervals_df, ["key"]).at_places_per_period(
        ["0", "seen_end div 2"], "since", "till"
    )
    expected = []
    for period in range(9):
        keys = sorted(key for key, start, end in rows if start <= period <= end)
        expected += [
            (period, keys[0], len(keys)),
            (period, keys[len(keys) // 2], len(keys)),
        ]
    assert collect_sorted_rows(actual_df, "period", "key", "seen_end") == expected
