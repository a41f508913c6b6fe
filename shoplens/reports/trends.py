"""Time series reports on sales, orders, signups and web traffic."""

from datetime import date

from pyspark.sql import DataFrame

from shoplens.functions.frames import select_for_report
from shoplens.functions.joins import lookup
from shoplens.functions.windows import Timeline
from shoplens.operators import decomposition, sales, timeseries
from shoplens.operators.autocorrelation import compute_autocorrelation
from shoplens.operators.stationarity import run_stationarity_tests
from shoplens.periods import TRAIN_END
from shoplens.reports.inputs import report
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import materialize


@report
def revenue_trend(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Sum delivered training sales by day, month and year, with moving averages and YoY growth."""
    lines = sales.costed_lines(data, train_end)
    return select_for_report(
        timeseries.revenue_trend(sales.aggregate_daily_revenue(lines))
    )


@report
def revenue_by_year_and_month(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Pivot delivered training-period revenue into year rows and month columns for a heat map."""
    lines = sales.delivered_lines(data, train_end)
    return select_for_report(
        timeseries.pivot_year_by_month(sales.aggregate_daily_revenue(lines), "revenue")
    )


@report
def monthly_profit_growth(data: Dataset) -> DataFrame:
    """Compute monthly revenue, cost, profit and margin, with MoM and YoY growth."""
    monthly_profit = timeseries.aggregate_monthly_profit(sales.daily_sales(data))
    return select_for_report(timeseries.add_monthly_growth(monthly_profit))


@report
def classical_decomposition(data: Dataset) -> DataFrame:
    """Run multiplicative seasonal decomposition on monthly revenue, overall and by category."""
    lines = sales.build_booked_lines(data, labels=["category"])
    monthly_series = decomposition.build_monthly_series(lines, ["category"])
    return select_for_report(decomposition.decompose_classical(monthly_series))


@report
def stl_decomposition(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Run robust additive STL on monthly training revenue: overall, by category and by city."""
    return decomposition.decompose_stl(_training_series(data, train_end))


@report
def revenue_autocorrelation(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute the ACF and PACF of each monthly series, for selecting forecast model orders."""
    return compute_autocorrelation(_training_series(data, train_end))


@report
def revenue_stationarity(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Test each monthly series for stationarity and suggest a differencing order for forecasts."""
    return run_stationarity_tests(_training_series(data, train_end))


@report
def seasonality_strength(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute trend and seasonal strength, peak and trough for each decomposed series."""
    components = materialize(stl_decomposition.on(data, train_end))
    strength = decomposition.compute_decomposition_strength(components)
    return decomposition.compute_seasonal_profile(components).join(strength, "series")


@report
def calendar_profile(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute mean daily training-period revenue by weekday, day of month and week of month."""
    lines = sales.delivered_lines(data, train_end)
    return timeseries.calendar_profile(sales.aggregate_daily_revenue(lines))


@report
def revenue_spikes(data: Dataset) -> DataFrame:
    """Flag the top revenue days and compute the lift from the 11 November and 12 December sales."""
    daily_sales = sales.daily_sales(data, with_cost=False)
    smoothed = timeseries.add_moving_average(
        daily_sales, Timeline("sales_date"), "revenue", 30
    )
    return select_for_report(
        timeseries.add_event_day_lift(timeseries.flag_revenue_spikes(smoothed))
    )


@report
def traffic_cross_correlation(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Cross-correlate daily traffic and delivered revenue; a negative lag means traffic leads."""
    revenue = sales.aggregate_daily_revenue(
        sales.delivered_lines(data, train_end), dense=False
    )
    daily_metrics = revenue.join(
        timeseries.aggregate_daily_visits(data.web_traffic, "order_date"), "order_date"
    )
    return timeseries.compute_cross_correlation(
        daily_metrics, Timeline("order_date"), "visits", "revenue"
    )


@report
def volume_vs_aov(data: Dataset) -> DataFrame:
    """Compare monthly order volume with paid average order value (AOV), including a linear fit."""
    return select_for_report(
        timeseries.compare_volume_to_aov(data.shop_orders, data.payments)
    )


@report
def monthly_order_rates(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Compute monthly cancellation, return and promotion rates for the training period."""
    lines = sales.delivered_lines(data, train_end)
    return timeseries.monthly_order_rates(
        data.shop_orders, data.order_items, train_end, lines
    )


@report
def monthly_signups(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Count monthly signups of training-period buyers, with a three-month moving average."""
    return timeseries.monthly_signups(data.customers, data.shop_orders, train_end)


@report
def monthly_traffic(data: Dataset) -> DataFrame:
    """Aggregate monthly web sessions and bounce rate, compared with the long-run mean."""
    return timeseries.aggregate_monthly_traffic(data.web_traffic)


def _training_series(data: Dataset, train_end: date) -> DataFrame:
    """Build monthly delivered revenue series: overall, by category and by city."""
    city_lookup = data.postal_areas.select("zip", "city")
    orders = lookup(
        sales.filter_delivered_orders(data.shop_orders, train_end), city_lookup, "zip"
    )
    lines = sales.build_sales_lines(
        data.order_items, orders, data.products, carry=["city"], labels=["category"]
    )
    return decomposition.build_monthly_series(lines, ["category", "city"])
