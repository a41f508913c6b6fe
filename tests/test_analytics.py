"""Hand-computed test cases for the customer, product, promotion, fulfilment and scoring operators."""

import random
from collections import Counter
from itertools import combinations

import pytest

from shoplens.functions.frames import create_literal_df
from shoplens.operators import (
    baskets,
    customers,
    fulfilment,
    initiatives,
    products,
    promotions,
)
from tests.comparison import collect_column, collect_sorted_rows
from tests.made_up_shop import make_dataset, records, table

ORDER_COLUMNS = "order_id customer_id order_date order_status"
LINE_COLUMNS = "order_id product_id quantity unit_price"


def test_rfm_scores_use_interpolated_quartiles(shuffling_spark):
    orders = [(i, i, "2021-06-01", "delivered") for i in range(6)]
    lines = [(i, 1, 1, 60 - i) for i in range(6)]
    scores_df = customers.rfm_scores(
        table(shuffling_spark, "shop_orders", ORDER_COLUMNS, *orders),
        table(shuffling_spark, "order_items", LINE_COLUMNS, *lines),
    )
    _, recency, frequency, monetary = zip(
        *collect_sorted_rows(scores_df, "customer_id", "r_score", "f_score", "m_score"),
        strict=True,
    )
    assert recency == (1,) * 6
    assert frequency == (1, 1, 2, 3, 4, 4)
    assert monetary == (4, 4, 3, 2, 1, 1)


def test_single_customer_gets_lowest_rfm_scores(spark):
    orders = [
        (1, 1, "2021-12-30", "delivered"),
        (2, None, "2022-01-09", None),
        (3, 2, None, None),
    ]
    data = make_dataset(spark, shop_orders=records(ORDER_COLUMNS, *orders))
    scores_df = customers.rfm_scores(data.shop_orders, data.order_items)
    assert collect_sorted_rows(
        scores_df, "recency", "monetary", "rfm_score", "segment"
    ) == [(1, 0, 3, "Lost")]
    segments_df = customers.rfm_rule_segments(data.shop_orders, data.payments)
    assert collect_sorted_rows(segments_df, "recency", "rfm_code") == [(10, "111")]


def test_same_day_orders_have_zero_repurchase_interval(spark):
    days = ["2020-01-01"] * 3 + ["2020-01-11", "2022-01-01", None]
    orders_df = table(
        spark, "shop_orders", "customer_id order_date", *((1, day) for day in days)
    )
    assert collect_sorted_rows(customers.compute_repurchase_intervals(orders_df)) == [
        (0, 2, 4, 75),
        (10, 1, 4, 75),
    ]


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [
        ((80, 15, 5), "ABC"),
        ((90, 10), "BC"),
        ((0.7, 0.1, 0.1, 0.1), "AABC"),
        ((5, -5), "CC"),
    ],
)
def test_abc_thresholds_are_inclusive_and_exact(spark, revenues, classes):
    lines = [(1, product_id, 1, revenue) for product_id, revenue in enumerate(revenues)]
    data = make_dataset(spark, order_items=records(LINE_COLUMNS, *lines))
    classified_df = products.abc_classes(data.order_items, data.products)
    assert (
        "".join(collect_column(classified_df, "abc_class", by="revenue_rank"))
        == classes
    )


@pytest.mark.parametrize(("min_orders", "block_size"), [(3, 4), (1, 3)])
def test_basket_pairs_match_brute_force_when_split_into_blocks(
    shuffling_spark, min_orders, block_size
):
    rng = random.Random(5)
    carts = [
        rng.choices(range(40), k=size) for size in (90, 70, 30, 12, *[1, 2, 3, 5] * 8)
    ]
    lines = [
        (order_id, product_id)
        for order_id, cart in enumerate(carts)
        for product_id in cart
    ]
    pair_counts = Counter(
        pair for cart in carts for pair in combinations(sorted(set(cart)), 2)
    )
    pairs_df = baskets.compute_basket_pairs(
        table(shuffling_spark, "order_items", "order_id product_id", *lines),
        min_orders,
        block_size,
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_orders
    )
    assert (
        collect_sorted_rows(pairs_df, "product_a", "product_b", "pair_orders")
        == expected
    )


def test_large_basket_is_fully_counted_without_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr(
        "0L AS order_id", "id AS product_id"
    )
    small_baskets_df = create_literal_df(
        spark, [(1, 5), (1, 9), (2, 5), (2, 9)], "order_id long, product_id long"
    )
    assert collect_sorted_rows(
        baskets.compute_basket_pairs(large_basket_df.union(small_baskets_df))
    ) == [(5, 9, 3, 3, 3, 1, 1, 1, 1)]


def test_discount_scenarios(spark):
    levels = [
        ("A", 0.0, 5, 100, 40, None),
        ("A", 10.0, 30, 90, 9, 2.0),
        ("B", 0.0, 5, 100, 40, None),
    ]
    columns = (
        "category string, discount_level double, n_lines int, revenue int, profit int"
    )
    response_df = create_literal_df(spark, levels, f"{columns}, elasticity double")
    with_elasticity, without_elasticity = collect_sorted_rows(
        promotions.discount_scenarios(response_df, levels=[10])
    )
    assert with_elasticity == pytest.approx(("A", 10, 2, 40, 20, 8, 30, -10, "risky"))
    assert without_elasticity == ("B", 10, None, 40, None, None, 30, None, None)


def test_speed_band_boundaries(spark):
    delivery_dates = ["03-31", "04-01", "04-03", "04-04", "04-11", "04-12", "07-11"]
    shipments = [
        (order_id, "2020-04-01", f"2020-{day}")
        for order_id, day in enumerate(delivery_dates)
    ]
    data = make_dataset(
        spark,
        postal_areas=records("zip region", (1, "West")),
        shop_orders=records("order_id zip", *((order_id, 1) for order_id in range(7))),
        shipments=records("order_id ship_date delivery_date", *shipments, *shipments),
    )
    bands_df = fulfilment.shipping_fee_by_speed(data)
    assert collect_column(bands_df, "n_orders", by="band_order") == [2, 1, 1, 1]


def test_duplicate_join_keys_multiply_counts_without_row_explosion(spark):
    def duplicate_rows(df):
        return df.selectExpr("*", "explode(sequence(1, 100000))").drop("col")

    shipments_df = table(
        spark,
        "shipments",
        "order_id ship_date delivery_date",
        (1, "2020-04-01", "2020-04-03"),
    )
    reviews_df = table(spark, "reviews", "order_id rating", (1, 4))
    ratings_df = fulfilment.compute_rating_by_delivery_time(
        duplicate_rows(shipments_df), duplicate_rows(reviews_df)
    )
    assert collect_sorted_rows(ratings_df) == [(2, 10**10, 4)]


@pytest.mark.parametrize(
    ("values", "scores"), [([0, 5, 10], [1, 5.5, 10]), ([3, 3], [5, 5])]
)
def test_minmax_scale(spark, values, scores):
    df = create_literal_df(spark, [(value,) for value in values], "x int")
    assert (
        collect_column(initiatives.minmax_scale(df, ["x"]), "x_score", by="x") == scores
    )


def test_size_color_grid_is_complete_across_color_buckets(shuffling_spark, monkeypatch):
    monkeypatch.setattr(products, "PALETTE_COLORS", 2)
    variants = [(key, "SM"[key % 2], f"shade {key}") for key in range(7)]
    products_df = table(shuffling_spark, "products", "product_id size color", *variants)
    snapshots = [("2021-01-31", key) for key in range(7)]
    inventory_df = table(
        shuffling_spark, "inventory", "snapshot_date product_id", *snapshots
    )
    grid = collect_sorted_rows(
        products.compute_size_color_gaps(inventory_df, products_df),
        "size",
        "color",
        "n_snapshots",
    )
    assert grid == [
        (size, color, size == variant_size)
        for size in "MS"
        for _, variant_size, color in variants
    ]


def test_median_return_quantity_is_weighted_across_buckets(shuffling_spark):
    quantities = [*range(1, 101), *[2**31 - 1] * 20, None]
    returns = [(str(key), key, 1, quantity) for key, quantity in enumerate(quantities)]
    returns += [("unstated", 0, 2, None)]
    columns = "return_id order_id product_id return_quantity"
    summary_df = fulfilment.returns_by_category(
        table(shuffling_spark, "order_returns", columns, *returns),
        table(shuffling_spark, "order_items", LINE_COLUMNS),
        table(shuffling_spark, "products", "product_id category", (1, "A"), (2, "B")),
    )
    assert collect_sorted_rows(
        summary_df, "scope", "return_rows", "median_quantity"
    ) == [
        ("category:A", 121, 60.5),
        ("category:B", 1, None),
        ("total", 122, 60.5),
    ]
