"""Tests for forecast accuracy on holdout data and for leakage, by perturbing future data."""

from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shoplens.forecasting import horizon
from shoplens.forecasting.monthly import forecast_monthly_revenue
from shoplens.forecasting.next_day import NextDayModel
from shoplens.functions.frames import create_literal_df
from shoplens.periods import HISTORY_END, TRAIN_END, VALIDATION_START
from shoplens.plans import forecasts
from shoplens.session import run_concurrently
from shoplens.sources.schemas import RAW_SCHEMAS
from tests.comparison import collect_sorted_rows, run_sql
from tests.made_up_shop import records, table, write_shop

CHANGED_FROM = date(2022, 6, 15)
YEAR_2022 = pd.date_range("2022-01-01", "2022-12-31").date

LINES_SQL = """SELECT order_date, order_status, category, region,
                  (quantity * unit_price)::DOUBLE AS revenue, (quantity * cogs)::DOUBLE AS cogs
           FROM order_items JOIN shop_orders USING (order_id)
           LEFT JOIN products USING (product_id) LEFT JOIN postal_areas USING (zip)
           WHERE order_date IS NOT NULL"""


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def aggregate_daily(lines: pd.DataFrame) -> pd.DataFrame:
    all_dates = pd.date_range("2021-01-01", "2022-12-31").date
    return (
        lines.groupby("order_date")[["revenue", "cogs"]]
        .sum()
        .reindex(all_dates, fill_value=0)
    )


@pytest.fixture(scope="module")
def lines(shop_dir):
    return run_sql(LINES_SQL, shop_dir).to_pandas()


@pytest.fixture(scope="module")
def altered_dir(shop_dir, tmp_path_factory):
    """Copy the dataset, multiplying quantities by 10 from the middle of the validation year."""
    output_dir = tmp_path_factory.mktemp("altered")
    factor_expr = f"if(order_date >= '{CHANGED_FROM}', 10, 1)"
    scaled_items_sql = f"""SELECT i.* REPLACE ({factor_expr} * quantity AS quantity)
                  FROM order_items i LEFT JOIN shop_orders USING (order_id)"""
    for name in RAW_SCHEMAS:
        sql = scaled_items_sql if name == "order_items" else f"FROM {name}"
        pq.write_table(run_sql(sql, shop_dir), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def both_runs(spark, shop_dir, altered_dir):
    def run(job, *output_dirs, by=("forecast_date",)):
        runs = {
            "real": partial(job, spark, shop_dir, *output_dirs),
            "altered": partial(job, spark, altered_dir),
        }
        results = run_concurrently(spark, runs).values()
        return [df.toPandas().set_index(list(by)).sort_index() for df in results]

    return run


def read_stored_rmse(output_dir: Path) -> dict[str, float]:
    errors_pdf = pd.read_parquet(output_dir / "validation_errors.parquet")
    return errors_pdf.set_index("forecast").rmse.to_dict()


@pytest.mark.parametrize(
    "job", [forecasts.revenue_forecast, forecasts.tuned_forecast_ensemble]
)
def test_long_horizon_forecast_beats_prior_year_baseline_without_leakage(
    job, both_runs, lines, tmp_path
):
    result_pdf, altered_pdf = both_runs(job, str(tmp_path))
    validation_pdf = result_pdf[result_pdf.split_name == "validation"]
    daily_pdf = aggregate_daily(lines)
    assert list(validation_pdf.index) == list(YEAR_2022)
    for target in ("revenue", "cogs"):
        actual = daily_pdf[target][YEAR_2022]
        forecast_col = f"forecast_{target}"
        forecast_rmse = rmse(actual, validation_pdf[forecast_col])
        assert list(validation_pdf[f"actual_{target}"]) == pytest.approx(list(actual))
        assert forecast_rmse < rmse(actual, daily_pdf[target].shift(364)[YEAR_2022])
        assert read_stored_rmse(tmp_path)[forecast_col] == pytest.approx(forecast_rmse)
        assert (
            np.isfinite(result_pdf[forecast_col]).all()
            and (result_pdf[forecast_col] >= 0).all()
        )
        assert list(altered_pdf[forecast_col][YEAR_2022]) == list(
            validation_pdf[forecast_col]
        )
    assert (
        altered_pdf.forecast_revenue.iloc[365:].sum()
        > 2 * result_pdf.forecast_revenue.iloc[365:].sum()
    )

    [csv_path] = (tmp_path / "forecast.csv").glob("*.csv")
    exported_pdf = pd.read_csv(csv_path)
    assert list(exported_pdf.columns) == ["Date", "Revenue", "COGS"]
    assert list(exported_pdf.Date) == list(
        pd.date_range("2023-01-01", "2024-07-01").astype(str)
    )
    if job is forecasts.tuned_forecast_ensemble:
        trials_pdf = pd.read_parquet(tmp_path / "tuning.parquet")
        assert set(trials_pdf.index[trials_pdf.weight > 0]) == set(
            trials_pdf.groupby("family").rmse.idxmin()
        )
        assert trials_pdf.weight.sum() == pytest.approx(1)


def test_next_day_model_beats_prior_week_baseline_without_leakage(
    both_runs, lines, tmp_path
):
    result_pdf, altered_pdf = both_runs(forecasts.next_day_revenue_model, str(tmp_path))
    revenue = aggregate_daily(lines[lines.order_status == "delivered"]).revenue
    assert list(result_pdf.actual_revenue) == pytest.approx(list(revenue[YEAR_2022]))
    assert list(result_pdf.baseline_revenue) == pytest.approx(
        list(revenue.shift(7)[YEAR_2022])
    )
    rmse_by_forecast = {
        name: rmse(result_pdf.actual_revenue, result_pdf[name])
        for name in result_pdf.columns[1:]
    }
    assert (
        rmse_by_forecast["predicted_revenue"]
        <= 0.9 * rmse_by_forecast["baseline_revenue"]
    )
    assert read_stored_rmse(tmp_path) == pytest.approx(rmse_by_forecast)
    is_unchanged = result_pdf.predicted_revenue == altered_pdf.predicted_revenue
    assert is_unchanged.loc[:CHANGED_FROM].all() and not is_unchanged.iloc[-1]


def test_pruned_model_keeps_top_features_and_preserves_accuracy(
    spark, shop_dir, tmp_path
):
    importance_df = forecasts.forecast_feature_importance(
        spark, shop_dir, str(tmp_path)
    )
    ranked_pdf = importance_df.toPandas().sort_values("feature_rank")
    assert ranked_pdf.importance.sum() == pytest.approx(1)
    assert ranked_pdf.importance.round(9).is_monotonic_decreasing
    assert (
        ranked_pdf.is_kept.is_monotonic_decreasing
        and 0 < ranked_pdf.is_kept.mean() < 0.7
    )
    assert not {"revenue", "aov", "revenue_diff_1"} & set(ranked_pdf.feature)
    assert (ranked_pdf.rmse_kept_features < 1.05 * ranked_pdf.rmse_all_features).all()
    saved_model = NextDayModel.load(spark, str(tmp_path / "model"))
    assert set(saved_model.predictors) == set(ranked_pdf.feature[ranked_pdf.is_kept])


def test_feature_importance_ranks_signal_above_noise(spark):
    train_df = spark.range(300).selectExpr(
        "date_add(DATE '2020-01-01', int(id)) AS feature_date",
        "rand(1) AS cause",
        "1000 * rand(2) AS noise",
        "50 + 80 * cause AS revenue",
    )
    model = NextDayModel.fit(train_df, ["noise", "cause"])
    contributions = dict(
        collect_sorted_rows(model.contributions(train_df), "feature", "contribution")
    )
    assert contributions["cause"] > 10 * contributions["noise"]


def test_monthly_forecasts_beat_both_baselines_without_leakage(both_runs, lines):
    keys = ("category", "region", "month_start")
    result_pdf, altered_pdf = both_runs(forecasts.category_region_forecast, by=keys)
    delivered_pdf = lines[lines.order_status == "delivered"]

    def aggregate_monthly(year_offset: int) -> pd.Series:
        month_start = delivered_pdf.order_date.map(
            lambda day: date(day.year + year_offset, day.month, 1)
        )
        totals = (
            delivered_pdf.assign(month_start=month_start)
            .groupby(list(keys))
            .revenue.sum()
        )
        return totals.reindex(result_pdf.index, fill_value=0)

    prior_year_revenue = aggregate_monthly(1)
    baselines = (
        prior_year_revenue,
        prior_year_revenue.groupby(["category", "region"]).transform("mean"),
    )
    assert list(result_pdf.actual_revenue) == pytest.approx(list(aggregate_monthly(0)))
    assert rmse(aggregate_monthly(0), result_pdf.forecast_revenue) < min(
        rmse(aggregate_monthly(0), baseline) for baseline in baselines
    )
    assert list(result_pdf.forecast_revenue) == list(altered_pdf.forecast_revenue)


def test_annual_forecast_for_single_month_series_equals_observed_total(spark):
    rows = [
        ("new", date(2021, 12, 1), 30),
        ("late", date(2022, 2, 1), 9),
        ("owed", date(2021, 1, 1), -5),
    ]
    monthly_df = create_literal_df(
        spark, rows, "name string, month_start date, revenue int"
    )
    forecast_df = forecast_monthly_revenue(monthly_df, ["name"], date(2021, 12, 31))
    annual_pdf = (
        forecast_df.toPandas()
        .groupby("name")
        .forecast_revenue.agg(["size", "sum", "min"])
    )
    assert annual_pdf.to_dict("split")["data"] == [[12, 30, 0], [12, 0, 0]]
    assert list(annual_pdf.index) == ["new", "owed"]


def generate_daily_sales(history_days: int) -> pd.Series:
    """Generate noisy daily revenue through 2022 with weekly seasonality and 11 November peaks."""
    dates = pd.date_range(end=HISTORY_END, periods=history_days + 365)
    base_revenue = (
        100
        + 30 * (dates.weekday >= 5)
        + np.random.default_rng(0).integers(-20, 21, len(dates))
    )
    return pd.Series(
        base_revenue * np.where((dates.month == 11) & (dates.day == 11), 9, 1),
        dates.date,
    )


@pytest.mark.parametrize("history_days", [360, 370, 729, 730])
def test_seasonal_model_trains_on_full_history_and_forecasts_annual_peak(
    spark, history_days
):
    revenue = generate_daily_sales(history_days)
    sales_df = create_literal_df(
        spark,
        zip(revenue.index, revenue, revenue),
        "sales_date date, revenue long, cogs long",
    )
    empty_promotions_df = table(spark, "promotions", "promo_id")
    calendar_df = horizon.build_planning_calendar(
        sales_df, empty_promotions_df, VALIDATION_START, HISTORY_END
    )
    dataset = horizon.ForecastDataset.at(calendar_df, "revenue", TRAIN_END)
    assert dataset.days.where("label IS NOT NULL").count() == history_days
    forecast = pd.Series(
        dict(collect_sorted_rows(dataset.forecast(horizon.build_seasonal_model())))
    )
    train_revenue = revenue[:history_days]
    peaks = train_revenue[train_revenue > 5 * train_revenue.mean()]
    assert forecast[date(2022, 11, 11)] == pytest.approx(peaks.mean(), rel=0.05)
    assert rmse(revenue[YEAR_2022], forecast) < 0.5 * revenue[YEAR_2022].std()


@pytest.mark.parametrize("history_days", [360, 370])
def test_next_day_model_beats_baseline_with_about_one_year_of_history(
    spark, tmp_path, history_days
):
    revenue = generate_daily_sales(history_days)
    orders = (
        (order_id, order_date, "delivered")
        for order_id, order_date in enumerate(revenue.index)
    )
    order_lines = ((order_id, amount, 1) for order_id, amount in enumerate(revenue))
    shop = {
        "shop_orders": records("order_id order_date order_status", *orders),
        "order_items": records("order_id unit_price quantity", *order_lines),
    }
    forecasts.next_day_revenue_model(
        spark, write_shop(tmp_path / "raw", shop), f"{tmp_path}/model"
    )
    rmse_by_forecast = read_stored_rmse(tmp_path / "model")
    assert (
        rmse_by_forecast["predicted_revenue"]
        <= 0.9 * rmse_by_forecast["baseline_revenue"]
    )
