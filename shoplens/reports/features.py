"""Forecast feature reports on delivered training-period sales, by feature family."""

from datetime import date

from pyspark.sql import DataFrame

from shoplens.features import catalogue, concentration, daily, per_product
from shoplens.features.daily import DATE_COL
from shoplens.functions.frames import select_for_report
from shoplens.operators.sales import costed_lines, delivered_lines, get_delivered_orders
from shoplens.operators.statistics import rank_target_correlations
from shoplens.periods import TRAIN_END
from shoplens.reports.inputs import report
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import materialize


@report
def daily_base_features(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Build the gap-filled daily series of sales measures that the other features derive from."""
    lines = costed_lines(data, train_end, keep_salt=True)
    return select_for_report(
        daily.build_daily_base(lines), DATE_COL, *daily.BASE_MEASURES
    )


@report
def calendar_features(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Build calendar, shopping-event and cyclical features for each training day."""
    return daily.add_date_features(
        daily.build_date_spine(delivered_lines(data, train_end))
    )


@report
def lag_features(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute lagged values and changes of the daily sales measures."""
    days = daily.build_daily_volume(delivered_lines(data, train_end))
    return _select_new_features(days, daily.add_sales_lag_features(days))


@report
def rolling_features(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute rolling, expanding and exponentially weighted statistics of past daily sales."""
    days = daily.build_daily_volume(delivered_lines(data, train_end))
    return _select_new_features(days, daily.add_sales_rolling_features(days))


@report
def mix_share_features(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute the trailing-week revenue share of each category and segment for each day."""
    lines = delivered_lines(data, train_end, with_products=True)
    return daily.build_mix_share_features(materialize(daily.build_daily_mix(lines)))


@report
def demand_features(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute recent selling price, promotion usage, active buyers, signups and first purchases."""
    days = daily.build_daily_base(delivered_lines(data, train_end, keep_salt=True))
    return _select_new_features(days, daily.demand_features(days, data.customers))


@report
def external_signal_features(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Build web traffic, active promotion and forward-filled inventory features per training day."""
    days = daily.build_date_spine(delivered_lines(data, train_end))
    return daily.add_external_signal_features(days, data)


@report
def concentration_features(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute daily concentration in the top customers and products to date, and buyer recency."""
    return concentration.build_concentration_features(
        get_delivered_orders(data, train_end), data.order_items
    )


@report
def feature_target_correlations(
    data: Dataset, train_end: date = TRAIN_END
) -> DataFrame:
    """Return the thirty features most correlated with daily revenue, excluding the warm-up year."""
    features_df = daily.materialize_daily_features(data, train_end)
    return rank_target_correlations(daily.drop_warmup(features_df), "revenue")


@report
def feature_catalogue(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """List each column of the feature table with its family, family size and null count."""
    return catalogue.feature_catalogue(daily.build_daily_features(data, train_end))


@report
def feature_families(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Count the features in each family and in total."""
    return catalogue.count_features_by_family(feature_catalogue.on(data, train_end))


@report
def product_series_features(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Build lag, rolling, weighted and inventory features for each product's daily series."""
    return per_product.build_product_series_features(
        delivered_lines(data, train_end), data.inventory
    )


def _select_new_features(days: DataFrame, features_df: DataFrame) -> DataFrame:
    """Select the date and the appended feature columns, dropping the input measures."""
    return select_for_report(
        features_df, DATE_COL, *features_df.columns[len(days.columns) :]
    )
