"""Test counts, outliers, correlations and monthly metrics on ties, constants and zero divisors."""

from datetime import date

from shoplens.functions.frames import create_literal_df
from shoplens.operators import profiling, statistics
from shoplens.reports import distributions, quality, trends
from tests.comparison import assert_rows, collect_sorted_rows
from tests.made_up_shop import make_dataset, records

JANUARY, FEBRUARY, APRIL = (date(2021, month, 1) for month in (1, 2, 4))

# Nine amounts with Q1 = 10 and Q3 = 14, so the IQR outlier bounds are 4 and 20.
ORDER_AMOUNTS = dict(enumerate([50, 3, 4, 10, 11, 12, 14, 50, 12], 1))
NINE_ORDER_SHOP = {
    "products": records("product_id cogs", (1, 5)),
    "shop_orders": records(
        "order_id order_date order_status",
        *((key, JANUARY, "delivered") for key in ORDER_AMOUNTS),
    ),
    "order_items": records(
        "order_id product_id quantity unit_price",
        *((key, key, 1, amount) for key, amount in ORDER_AMOUNTS.items()),
    ),
    "payments": records("order_id payment_value", *ORDER_AMOUNTS.items(), (99, 5000)),
}


def test_value_counts_drop_nulls_and_break_top_city_ties_by_name(spark):
    postal_areas = records("zip city", *enumerate([*"kjihgfedcba", "k", None]))
    customers = records(
        "customer_id age_group", (1, None), (2, "Unknown"), (3, "55+"), (4, "55+ ")
    )
    assert_rows(
        distributions.value_counts.on(
            make_dataset(spark, postal_areas=postal_areas, customers=customers)
        ),
        ("customers", "age_group", "55+", 1, 25),
        ("customers", "age_group", "55+ ", 1, 25),
        ("customers", "age_group", "Unknown", 2, 50),
        *(("postal_areas", "city", city, 1, 100 / 12) for city in "abcdefghi"),
        ("postal_areas", "city", "k", 2, 200 / 12),
    )


def test_outliers_exclude_boundary_values_and_break_ties_by_order_id(spark):
    shop = make_dataset(spark, **NINE_ORDER_SHOP)
    assert_rows(
        distributions.top_outlier_orders.on(shop),
        (1, 1, 50, 1, 0, 90, 20, 3),
        (2, 3, 3, 1, 0, 0, 20, 3),
        (8, 2, 50, 1, 0, 0, 20, 3),
    )
    assert_rows(
        distributions.paid_amount_outliers.on(shop),
        (1, JANUARY, None, "delivered", 50, "high", 4, 20),
        (2, JANUARY, None, "delivered", 3, "low", 4, 20),
        (8, JANUARY, None, "delivered", 50, "high", 4, 20),
    )


def test_correlations_exclude_constant_columns_and_break_ties_by_name(spark):
    columns = (
        [1, 2, 3, 4],
        [1, 3, 2, 4],
        [4, 2, 3, 1],
        [7] * 4,
        [1, 3, 4, 2],
        [1, 3, 2, None],
    )
    schema = "target int, up int, down int, flat int, faint int, gappy int"
    df = create_literal_df(spark, zip(*columns), schema)
    assert_rows(
        statistics.compute_correlation_matrix(df, ["target", "down", "flat"]),
        ("down", "down", 1),
        ("down", "target", -0.8),
        ("target", "down", -0.8),
        ("target", "target", 1),
    )
    assert_rows(
        statistics.rank_target_correlations(df, "target"),
        ("down", 1, -0.8, "Strong"),
        ("faint", 4, 0.4, "Weak"),
        ("gappy", 3, 0.5, "Moderate"),
        ("up", 2, 0.8, "Strong"),
    )


def test_null_statuses_are_excluded_from_monthly_rates_but_counted_in_overall_loss_rate(
    spark,
):
    statuses = ["delivered", "cancelled", "returned", "Cancelled"]
    orders = [(key, JANUARY, status) for key, status in enumerate(statuses)]
    orders += [
        *((key, FEBRUARY, None) for key in range(4, 16)),
        (16, "2022-01-01", "cancelled"),
    ]
    shop = make_dataset(
        spark,
        shop_orders=records("order_id order_date order_status", *orders),
        order_items=records("order_id promo_id", (0, "P"), (0, None), (1, "P")),
    )
    # One order in sixteen is 6.25%, which half-even rounding turns into 6.2.
    assert_rows(
        trends.monthly_order_rates.on(shop),
        (JANUARY, 4, 25, 25, 50, 12.4),
        (FEBRUARY, 0, None, None, None, 12.4),
    )


def test_overall_bounce_rate_is_mean_of_monthly_rates(spark):
    traffic = records(
        "traffic_date sessions bounce_rate",
        (JANUARY, 10, 0.2),
        ("2021-01-31", 5, 0.4),
        (FEBRUARY, None, None),
        (APRIL, 1, -1.0),
    )
    assert_rows(
        trends.monthly_traffic.on(make_dataset(spark, web_traffic=traffic)),
        (JANUARY, 15, 0.3, -0.35),
        (FEBRUARY, 0, None, -0.35),
        (APRIL, 1, -1, -0.35),
    )


def test_unpaid_orders_lower_aov_and_constant_volume_gives_null_regression(spark):
    orders = records(
        "order_id order_date", *enumerate([JANUARY, *[FEBRUARY] * 2, *[APRIL] * 3])
    )
    payments = records("order_id payment_value", (0, 30), (1, 24), (9, 500))
    assert_rows(
        trends.volume_vs_aov.on(
            make_dataset(spark, shop_orders=orders, payments=payments)
        ),
        (JANUARY, 1, 30, 30, -15, 44),
        (FEBRUARY, 2, 24, 12, -15, 44),
        (APRIL, 3, 0, 0, -15, 44),
    )
    assert_rows(
        trends.volume_vs_aov.on(
            make_dataset(spark, shop_orders=orders[:2], payments=payments)
        ),
        (JANUARY, 1, 30, 30, None, None),
        (FEBRUARY, 1, 24, 24, None, None),
    )


def test_missing_value_summary_lists_only_columns_with_nulls(spark):
    rows = [(1, None, None), (2, "", None), (3, "null", None)]
    df = create_literal_df(spark, rows, "full int, some string, never date")
    assert_rows(
        profiling.summarize_missing_values({"small": df, "empty": df.limit(0)}),
        ("small", "never", 3, 100),
        ("small", "some", 1, 33.33),
    )


def test_order_before_signup_has_zero_lag_and_anomaly_rate_covers_all_customers(spark):
    signup_dates = [
        FEBRUARY,
        JANUARY,
        JANUARY,
        JANUARY,
        None,
        JANUARY,
        JANUARY,
        JANUARY,
    ]
    first_order_dates = [JANUARY, JANUARY, "2021-01-03", "2021-04-11", JANUARY]
    shop = make_dataset(
        spark,
        customers=records("customer_id signup_date", *enumerate(signup_dates)),
        shop_orders=records(
            "customer_id order_date",
            *enumerate(first_order_dates),
            (2, APRIL),
            (5, None),
        ),
    )
    bin_counts = {0: 2, 1: 1, 49: 1}
    assert collect_sorted_rows(quality.signup_anomaly_profile.on(shop)) == [
        (bin_id, 2 * bin_id, 2 * bin_id + 2, bin_counts.get(bin_id, 0), 12.5)
        for bin_id in range(50)
    ]
