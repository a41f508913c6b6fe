from datetime import date, timedelta

import numpy as np
import pytest

from shoplens.functions.frames import create_literal_df
from shoplens.functions.loess import loess, stl
from shoplens.functions.windows import Timeline
from shoplens.operators import decomposition, timeseries
from shoplens.reports import trends
from tests.comparison import collect_column, collect_sorted_rows, run_sql

SEASONAL_PATTERN = np.array(
    [-30, -20, -5, 10, 40, 25, 15, -5, -15, -20, 10, -5], dtype=float
)


def make_trend_and_seasonality(months: int) -> tuple[np.ndarray, np.ndarray]:
    return 500 + 3.0 * np.arange(months), np.resize(SEASONAL_PATTERN, months)


def make_monthly_df(spark, **series):
    rows = [
        (name, date(2017 + index // 12, index % 12 + 1, 1), float(value))
        for name, values in series.items()
        for index, value in enumerate(values)
        if value is not None
    ]
    return create_literal_df(
        spark, rows, "series string, month_start date, revenue double"
    )


def test_loess_matches_weighted_linear_regression_at_each_point():
    rng = np.random.default_rng(2)
    values = rng.normal(size=15)
    weights = rng.uniform(0.2, 1, 15)
    positions = np.arange(15)
    eval_points = np.arange(-1, 16)
    for point, smoothed in zip(
        eval_points, loess(values, weights, 7, eval_points), strict=True
    ):
        distance = np.abs(positions - point)
        tricube_weights = (1 - np.minimum(distance / np.sort(distance)[6], 1) ** 3) ** 3
        coefficients = np.polyfit(
            positions, values, 1, w=np.sqrt(tricube_weights * weights)
        )
        assert smoothed == pytest.approx(np.polyval(coefficients, point))


@pytest.mark.parametrize("months", [24, 25, 35, 60, 131])
def test_stl_recovers_known_trend_and_seasonality(months):
    true_trend, true_seasonal = make_trend_and_seasonality(months)
    trend, seasonal = stl(true_trend + true_seasonal, 12)
    assert trend == pytest.approx(true_trend, abs=1e-6)
    assert seasonal == pytest.approx(true_seasonal, abs=1e-6)


def test_robust_stl_trend_resists_outlier():
    trend, seasonal = make_trend_and_seasonality(120)
    values = trend + seasonal + np.random.default_rng(3).normal(size=120)
    values[55] += 900
    assert np.abs(stl(values, 12)[0] - trend).max() < 3
    assert np.abs(stl(values, 12, robust=False)[0] - trend).max() > 30


def test_series_are_decomposed_independently(spark):
    trend, seasonal = make_trend_and_seasonality(36)
    sparse = [7, *[None] * 28, 9]
    monthly_df = make_monthly_df(
        spark, clean=trend + seasonal, short=trend[:23], sparse=sparse, idle=[0] * 24
    )
    result = (
        decomposition.decompose_stl(monthly_df).toPandas().sort_values("month_start")
    )
    assert result.groupby("series").size().to_dict() == {
        "clean": 36,
        "sparse": 30,
        "idle": 24,
    }
    assert list(result.trend + result.seasonal + result.residual) == pytest.approx(
        list(result.revenue)
    )
    assert list(result[result.series == "clean"].trend) == pytest.approx(trend)


def test_stl_components_match_revenue_totals_and_reported_strength(spark, unruly_dir):
    components = trends.stl_decomposition(spark, unruly_dir).toPandas()
    sql = """SELECT series, sum(quantity * unit_price)::DOUBLE
             FROM (SELECT *, unnest(['total', 'category:' || category, 'city:' || city]) AS series
                   FROM order_items JOIN shop_orders USING (order_id)
                   LEFT JOIN products USING (product_id) LEFT JOIN postal_areas USING (zip))
             WHERE order_status = 'delivered' AND year(order_date) < 2022 AND series IS NOT NULL
             GROUP BY series HAVING date_diff('month', min(order_date), max(order_date)) >= 23"""
    totals = dict(row.values() for row in run_sql(sql, unruly_dir).to_pylist())
    reconstructed = (
        (components.trend + components.seasonal + components.residual)
        .groupby(components.series)
        .sum()
    )
    assert reconstructed.to_dict() == pytest.approx(totals)

    strength = trends.seasonality_strength(spark, unruly_dir).toPandas()
    for name, series in components.groupby("series"):
        reported = strength[strength.series == name].set_index("calendar_month")
        means = series.groupby(
            series.month_start.map(lambda day: day.month)
        ).seasonal.mean()
        assert reported.seasonal_mean.to_dict() == pytest.approx(means.to_dict())
        assert list(reported.index[reported.is_peak]) == [means.idxmax()]
        assert list(reported.index[reported.is_trough]) == [means.idxmin()]
        for component in ("seasonal", "trend"):
            expected = max(
                0,
                1 - series.residual.var() / (series[component] + series.residual).var(),
            )
            assert list(reported[f"{component}_strength"]) == pytest.approx(
                [expected] * 12
            )


def test_classical_decomposition_keeps_only_complete_positive_series(spark):
    values = 200 * np.resize(1 + SEASONAL_PATTERN / 100, 30)
    monthly_df = make_monthly_df(
        spark, good=values, gap=[*values, None, 5], zero=[*values, 0], short=values[:23]
    )
    result = (
        decomposition.decompose_classical(monthly_df)
        .toPandas()
        .sort_values("month_start")
    )
    assert set(result.series) == {"good"}
    assert list(result.seasonal) == pytest.approx(values / 200)
    assert list(result.trend.dropna()) == pytest.approx([200] * 18)


def test_cross_correlation_reports_leading_traffic_as_negative_lag_per_series(spark):
    signal = np.random.default_rng(4).uniform(1, 9, 100).tolist()
    rows = [
        (lead, date(2020, 1, 1) + timedelta(day), signal[day], signal[day - lead])
        for lead in (-2, 3)
        for day in range(5, 95)
    ]
    daily_df = create_literal_df(
        spark, rows, "lead int, day date, visits double, revenue double"
    )
    result = timeseries.compute_cross_correlation(
        daily_df, Timeline("day", ["lead"]), "visits", "revenue", 5
    )
    assert collect_sorted_rows(result.where("is_best"), "lead", "lag_days") == [
        (-2, 2),
        (3, -3),
    ]


def test_even_centered_window_includes_extra_preceding_row(spark):
    smoothed = timeseries.add_centered_moving_average(
        make_monthly_df(spark, a=[1, 2, 3, 4, 9]), Timeline("month_start"), "revenue", 4
    )
    assert collect_column(smoothed, "centered_ma_4", by="month_start") == [
        None,
        None,
        2.5,
        4.5,
        None,
    ]
