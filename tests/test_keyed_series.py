"""Test that operators return the same result for a series whether run alone or grouped by key."""

import pytest

from shoplens import load_dataset
from shoplens.features import daily
from shoplens.functions.frames import select_for_report
from shoplens.functions.windows import Timeline
from shoplens.operators import decomposition, sales, timeseries
from shoplens.sources.scratch import materialize
from tests.comparison import assert_same_rows


def trend(lines, keys):
    return timeseries.revenue_trend(sales.aggregate_daily_revenue(lines, keys), keys)


def weekday_profile(lines, keys):
    return timeseries.calendar_profile(sales.aggregate_daily_revenue(lines, keys), keys)


def sales_days(lines, keys):
    daily_df = sales.aggregate_daily_revenue(lines, keys, dense=False)
    return daily_df.withColumnRenamed("order_date", "sales_date")


def monthly_growth(lines, keys):
    return timeseries.add_monthly_growth(
        timeseries.aggregate_monthly_profit(sales_days(lines, keys), keys), keys
    )


def spikes(lines, keys):
    flagged_df = timeseries.flag_revenue_spikes(sales_days(lines, keys), keys=keys)
    return timeseries.add_event_day_lift(flagged_df, keys=keys)


def components(lines, keys):
    return decomposition.decompose_stl(monthly_growth(lines, keys), keys)


def lagged(lines, keys):
    return daily.add_sales_lag_features(
        daily.build_daily_base(lines, keys), Timeline(daily.DATE_COL, keys)
    )


@pytest.fixture(scope="module")
def lines(spark, unruly_dir):
    return materialize(
        sales.delivered_lines(load_dataset(spark, unruly_dir), with_products=True)
    )


@pytest.mark.parametrize(
    "operator", [trend, weekday_profile, monthly_growth, spikes, components, lagged]
)
def test_series_are_computed_independently(lines, operator):
    category_filter = "category = 'Streetwear'"
    keyed_df = operator(lines, ["category"]).where(category_filter).drop("category")
    expected = select_for_report(operator(lines.where(category_filter), [])).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(select_for_report(keyed_df).toArrow(), expected)
