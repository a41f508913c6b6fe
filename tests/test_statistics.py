import numpy as np
import pandas as pd
import pytest

from shoplens.functions.frames import create_literal_df
from shoplens.operators import sketches, statistics
from shoplens.plans.dashboard import approx_active_customers
from shoplens.reports.distributions import approx_paid_quantiles
from tests.comparison import collect_column, collect_sorted_rows, run_sql


def make_numeric_df(spark, values, data_type="double"):
    return create_literal_df(spark, list(enumerate(values)), f"id int, x {data_type}")


@pytest.fixture(scope="module")
def sample():
    return pd.Series(np.random.default_rng(1).lognormal(3, 1, 501))


def test_summary_statistics_and_skewness_match_pandas(shuffling_spark, sample):
    df = make_numeric_df(shuffling_spark, [*sample, None])
    _, *summary_stats = statistics.describe_numeric(df, ["x"]).first()
    assert summary_stats == pytest.approx(list(sample.describe()))
    skew = statistics.profile_skewness(df, ["x"]).first()
    assert skew.skewness == pytest.approx(sample.skew())
    assert skew.log_skewness == pytest.approx(np.log1p(sample).skew())
    assert (skew.shape, skew.log_advised) == ("Right-skewed", True)


@pytest.mark.parametrize("values", [[0.1] * 5, [1.0, 2.0], []])
def test_skewness_is_null_for_constant_or_fewer_than_three_values(spark, values):
    assert collect_sorted_rows(
        statistics.profile_skewness(make_numeric_df(spark, values), ["x"])
    ) == [("x", *[None] * 4)]


def test_histogram_matches_numpy(spark, sample):
    counts, edges = np.histogram(sample, 30)
    histogram_df = statistics.compute_histogram(make_numeric_df(spark, sample), "x", 30)
    assert collect_column(histogram_df, "n", by="bin") == list(counts)
    assert collect_column(histogram_df, "bin_high", by="bin") == pytest.approx(
        edges[1:]
    )


def test_histogram_edge_cases(spark):
    assert collect_sorted_rows(
        statistics.compute_histogram(make_numeric_df(spark, [3.0, 3.0]), "x")
    ) == [(0, 3, 3, 2)]
    boundary_histogram_df = statistics.compute_histogram(
        make_numeric_df(spark, range(0, 351, 7), "int"), "x"
    )
    assert collect_column(boundary_histogram_df, "n", by="bin") == [1] * 49 + [2]


def test_unit_width_histogram_has_one_bin_per_integer_over_wide_range(spark):
    histogram_df = statistics.compute_histogram(
        make_numeric_df(spark, [-2, 150_000, 150_000], "int"), "x", bins=None
    )
    assert histogram_df.count() == 150_003
    assert collect_sorted_rows(histogram_df.where("n > 0")) == [
        (0, -2, -1, 1),
        (150_002, 150_000, 150_001, 2),
    ]


def test_value_on_iqr_boundary_is_not_an_outlier(spark):
    df = make_numeric_df(spark, [-2, 2, 2, 3, 3, 3, 4, 4, 7], "int")
    assert collect_sorted_rows(
        statistics.flag_iqr_outliers(df, "x").where("is_iqr_outlier"), "x"
    ) == [(-2,)]
    stats = statistics.compute_boxplot_stats(df, "x").first()
    assert (
        stats.whisker_low,
        stats.whisker_high,
        stats.low_outliers,
        stats.high_outliers,
    ) == (2, 7, 1, 0)


def test_z_score_is_null_for_constant_column(spark):
    scored_df = statistics.flag_zscore_outliers(make_numeric_df(spark, [0.1] * 3), "x")
    assert set(collect_sorted_rows(scored_df, "z_score", "is_z_outlier")) == {
        (None, False)
    }


def test_fits_linear_regression_per_group(spark):
    df = spark.range(20).selectExpr(
        "id % 2 AS side", "IF(side = 0, id, 1) AS x", "3 * id + 4 AS y"
    )
    fits = collect_sorted_rows(
        statistics.fit_linear_regression(df, ["x"], "y", ["side"]),
        "side",
        "slope",
        "intercept",
    )
    assert fits == [pytest.approx((0, 3, 4)), (1, None, None)]


def test_approximate_quantiles_are_within_rank_error(spark, unruly_dir):
    sql = """SELECT year(order_date)::VARCHAR AS year, payment_value::DOUBLE AS amount
             FROM shop_orders JOIN payments USING (order_id)"""
    payments = run_sql(sql, unruly_dir).to_pandas()
    result = collect_sorted_rows(approx_paid_quantiles(spark, unruly_dir))
    assert len(result) == 4 * (1 + payments["year"].nunique())
    for period, percentile, n, amount in result:
        values = (
            payments["amount"]
            if period == "all"
            else payments["amount"][payments["year"] == period]
        )
        rank = n * percentile / 100
        tolerance = 0.001 * n + 1
        assert n == len(values) and amount in set(values)
        assert (values < amount).sum() <= rank + tolerance and (
            values <= amount
        ).sum() >= rank - tolerance


def test_sketches_stay_accurate_at_high_cardinality(spark):
    orders_df = spark.range(400_000, numPartitions=8).selectExpr(
        "id",
        "id % 150001 AS customer_id",
        "date_add(DATE '2020-01-01', int(id % 4)) AS order_date",
    )
    for n, percentile, value in collect_sorted_rows(
        sketches.compute_approx_quantiles(orders_df, "id")
    ):
        assert value == pytest.approx(n * percentile / 100, abs=0.001 * n)
    daily_sketches_df = sketches.build_daily_buyer_sketches(orders_df)
    assert daily_sketches_df.selectExpr("max(length(buyers))").first()[0] < 17_000
    monthly_row = sketches.active_customers(daily_sketches_df, ["month"]).first()
    assert monthly_row.active_customers == pytest.approx(150_001, rel=0.05)


def test_approx_active_customers_are_close_to_exact_counts(spark, shop_dir):
    sql = """SELECT grain, date_trunc(grain, order_date)::DATE,
                    count(*), count(DISTINCT customer_id)
             FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM shop_orders)
             WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    exact = [tuple(row.values()) for row in run_sql(sql, shop_dir).to_pylist()]
    estimated = collect_sorted_rows(approx_active_customers(spark, shop_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )
