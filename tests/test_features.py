from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from shoplens import load_dataset
from shoplens.features import daily, history
from shoplens.features.daily import DATE_COL, SHOP_TIMELINE
from shoplens.functions.calendar import build_date_range
from shoplens.functions.frames import create_literal_df
from shoplens.functions.windows import Timeline
from shoplens.plans.training import export_feature_table
from tests.comparison import collect_column, collect_sorted_rows
from tests.made_up_shop import table

START_DATE = date(2020, 1, 1)


def make_series_df(spark, **series):
    rows = [
        (name, START_DATE + timedelta(offset), float(value))
        for name, values in series.items()
        for offset, value in enumerate(values)
    ]
    return create_literal_df(spark, rows, f"name string, {DATE_COL} date, x double")


def test_history_features_match_hand_computed_values(spark):
    df = make_series_df(spark, a=[10, 20, 0, 40])
    df = history.add_rolling_features(
        history.add_change_features(df, SHOP_TIMELINE, "x"), SHOP_TIMELINE, ["x"], [3]
    )
    result = (
        history.add_ewm_features(df, SHOP_TIMELINE, "x")
        .orderBy(DATE_COL)
        .toArrow()
        .to_pydict()
    )
    assert result["x_pct_change_1"] == [None, 1, -1, None]
    assert result["x_ma_3"] == [None, 10, 15, 10]
    assert result["x_std_3"] == pytest.approx([None, None, 7.0711, 10], abs=1e-4)
    assert result["x_ewm_7"] == pytest.approx([None, 10, 12.5, 9.375])


def test_ewm_features_match_pandas_across_blocks(spark):
    rng = np.random.default_rng(6)
    spans = (2, 7, 30, 365)
    series = {"long": rng.uniform(0, 1e15, 9000), "short": rng.uniform(0, 1, 3)}
    df = history.add_ewm_features(
        make_series_df(spark, **series), Timeline(DATE_COL, ["name"]), "x", spans
    )
    for _, group_pdf in df.toPandas().sort_values(DATE_COL).groupby("name"):
        for span in spans:
            expected = group_pdf["x"].shift().ewm(span=span, adjust=False).mean()
            np.testing.assert_allclose(group_pdf[f"x_ewm_{span}"], expected, rtol=1e-11)


def test_promotion_date_ranges_are_inclusive(spark):
    valid_ranges = [("2020-01-01", "2020-01-03"), ("2020-01-03", "2020-01-04")]
    invalid_ranges = [("2020-01-04", "2020-01-02"), ("2020-01-01", None)]
    promotions_df = table(
        spark, "promotions", "start_date end_date", *valid_ranges, *invalid_ranges
    )
    df = daily.add_active_promotion_features(
        build_date_range(spark, START_DATE, date(2020, 1, 5), DATE_COL), promotions_df
    )
    assert collect_column(df, "n_active_promos", by=DATE_COL) == [1, 1, 2, 1, 0]


def test_stock_is_forward_filled_from_snapshot_before_series_start(spark):
    inventory_df = table(
        spark, "inventory", "snapshot_date stock_on_hand", ("2020-01-31", 40)
    )
    df = daily.add_stock_features(
        build_date_range(spark, date(2020, 3, 30), date(2020, 3, 31), DATE_COL),
        inventory_df,
    )
    assert collect_column(df, "total_stock_lag1", by=DATE_COL) == [None, 40]


def test_week_starts_on_monday(spark):
    sunday_df = daily.add_date_features(
        build_date_range(spark, date(2023, 1, 1), date(2023, 1, 1), DATE_COL)
    )
    assert collect_sorted_rows(
        sunday_df, "day_of_week", "week_of_year", "is_quarter_start"
    ) == [(6, 52, 1)]


@pytest.fixture(scope="module")
def exported(spark, unruly_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("features")
    return output_dir, export_feature_table(
        spark, unruly_dir, str(output_dir), date(2020, 12, 31), 30
    )


def test_export_writes_wide_table_and_null_counts_including_warmup(exported):
    output_dir, features_df = exported
    [csv_path] = (output_dir / "daily_features.csv").glob("*.csv")
    exported_pdf = pd.read_csv(csv_path)
    assert list(exported_pdf.columns) == features_df.columns
    assert list(exported_pdf[DATE_COL]) == [
        str(day) for (day,) in collect_sorted_rows(features_df, DATE_COL)
    ]
    assert exported_pdf["revenue_lag_365"].isna().sum() == 365 - 31
    null_counts_pdf = pd.read_parquet(output_dir / "features.parquet").set_index(
        "feature"
    )
    assert null_counts_pdf.null_count["revenue_lag_365"] == 365


def test_sales_do_not_affect_predictors_until_next_day(spark, unruly_dir, exported):
    dataset = load_dataset(spark, unruly_dir)
    changed_day = date(2020, 11, 11)
    inflated_items_df = dataset.order_items.withColumn(
        "quantity", expr("IF(order_id = 1, 50, quantity)")
    )
    altered_features_df = daily.materialize_daily_features(
        dataset.replace(order_items=inflated_items_df), date(2020, 12, 31)
    )
    original_pdf, altered_pdf = (
        df.toPandas().set_index(DATE_COL).sort_index()[daily.get_predictor_columns(df)]
        for df in (exported[1], daily.drop_warmup(altered_features_df, 30))
    )
    pd.testing.assert_frame_equal(
        original_pdf.loc[:changed_day], altered_pdf.loc[:changed_day]
    )
    next_day = changed_day + timedelta(1)
    assert original_pdf.revenue_lag_1[next_day] != altered_pdf.revenue_lag_1[next_day]
