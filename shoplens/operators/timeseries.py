"""Trends, growth and calendar effects.

Facts are first aggregated to one row per day or month, which bounds the size of each window
partition. Operators that take a ``Timeline`` or ``keys`` process one series per key in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shoplens.functions.calendar import fill_gaps, explode_by_grain
from shoplens.functions.expressions import (
    round_for_comparison,
    correlation,
    null_as_false,
    mean,
    to_aliased_columns,
    percent,
    percent_change,
    safe_divide,
    round_half_even,
    total,
)
from shoplens.functions.frames import unpivot_dimensions
from shoplens.functions.joins import join_group_totals
from shoplens.functions.windows import (
    Timeline,
    at_or_above_mean,
    is_first_in_group,
    over,
)
from shoplens.operators.sales import (
    buyers,
    filter_through_date,
    filter_delivered_orders,
    derived_column_sql,
    join_order_payments,
    build_sales_lines,
)
from shoplens.operators.statistics import fit_linear_regression
from shoplens.periods import TRAIN_END

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# (month, day) of the two major shopping events.
EVENT_DAYS = ((11, 11), (12, 12))
NOTABLE_LIFT_THRESHOLD = 1.5


def resample(series: DataFrame, timeline: Timeline, grains: Sequence[str]) -> DataFrame:
    """Sum a daily series per ``grain`` and ``period_start``, for several grains in one pass."""
    measures = [
        name for name in series.columns if name not in (timeline.date, *timeline.keys)
    ]
    return (
        explode_by_grain(series, timeline.date, grains)
        .groupBy(*timeline.keys, "grain", "period_start")
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in measures}))
    )


def pivot_year_by_month(
    daily: DataFrame, measure: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum a daily measure and pivot it to one row per year and one column per month."""
    month_aggs = {
        name: f"sum(IF(month(order_date) = {month}, {measure}, NULL))"
        for month, name in enumerate(MONTHS, start=1)
    }
    return daily.groupBy(*keys, *to_aliased_columns(year="year(order_date)")).agg(
        *to_aliased_columns(**month_aggs)
    )


def add_moving_average(
    series: DataFrame, timeline: Timeline, measure: str, n: int
) -> DataFrame:
    """Add ``ma_<n>``, the trailing ``n``-row moving average; null until the window is full."""
    return series.selectExpr("*", f"{timeline.full_mean(measure, 1 - n, 0)} AS ma_{n}")


def add_centered_moving_average(
    series: DataFrame, timeline: Timeline, measure: str, n: int
) -> DataFrame:
    """Add ``centered_ma_<n>`` over full windows only; an even ``n`` has one extra preceding row."""
    average = timeline.full_mean(measure, -(n // 2), (n - 1) // 2)
    return series.selectExpr("*", f"{average} AS centered_ma_{n}")


def add_growth_rate(
    series: DataFrame, timeline: Timeline, measure: str, output_col: str
) -> DataFrame:
    """Add the percentage change from the previous row; null if that value is missing or 0."""
    return series.selectExpr(
        "*", f"{percent_change(measure, timeline.lag(measure, 1))} AS {output_col}"
    )


def revenue_trend(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Resample a dense daily series by day, month and year, with trend metrics for each grain.

    Daily rows get centered 30 and 90-day moving averages, monthly rows a trailing 3-month moving
    average, and yearly rows a growth rate.
    """
    periods = resample(daily, Timeline("order_date", keys), ("day", "month", "year"))
    timeline = Timeline("period_start", [*keys, "grain"])
    trend = add_centered_moving_average(periods, timeline, "revenue", 30)
    trend = add_centered_moving_average(trend, timeline, "revenue", 90)
    trend = add_growth_rate(
        add_moving_average(trend, timeline, "revenue", 3),
        timeline,
        "revenue",
        "growth_pct",
    )
    grain_by_metric = {
        "centered_ma_30": "day",
        "centered_ma_90": "day",
        "ma_3": "month",
        "growth_pct": "year",
    }
    metric_exprs = {
        name: f"IF(grain = '{grain}', {name}, NULL)"
        for name, grain in grain_by_metric.items()
    }
    return trend.select(*periods.columns, *to_aliased_columns(**metric_exprs))


def aggregate_monthly_profit(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute monthly profit and margin, and flag months at or above the mean monthly margin."""
    monthly = sales.groupBy(
        *keys, *to_aliased_columns(month_start="trunc(sales_date, 'month')")
    ).agg(*to_aliased_columns(revenue=total("revenue"), cogs=total("cogs")))
    margin = percent("revenue - cogs", "revenue")
    return monthly.select(
        "*",
        *to_aliased_columns(
            gross_profit="revenue - cogs",
            margin_pct=margin,
            margin_at_or_above_mean=at_or_above_mean(margin, keys),
        ),
    )


def add_monthly_growth(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add month-over-month (against the previous available month) and year-over-year revenue growth."""
    timeline = Timeline("month_start", keys)
    prior_year_revenue = f"max(revenue) {timeline.months(-12, -12)}"
    yoy_growth = f"IF({prior_year_revenue} > 0, {percent_change('revenue', prior_year_revenue)}, NULL)"
    return add_growth_rate(monthly, timeline, "revenue", "mom_pct").select(
        "*", *to_aliased_columns(yoy_pct=yoy_growth)
    )


def calendar_profile(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute mean daily revenue per weekday (Monday is 0), day of month and week of month.

    Flags the best and worst slot of each dimension and adds the ratio between them.
    """
    dimension_exprs = {
        "day_of_week": "weekday(order_date)",
        "day_of_month": "day(order_date)",
        "week_of_month": "int((day(order_date) - 1) div 7 + 1)",
    }
    group_cols = [*keys, "dimension"]
    rounded_revenue = round_for_comparison("avg_revenue")
    return (
        unpivot_dimensions(
            daily.select(*keys, "revenue", *to_aliased_columns(**dimension_exprs)),
            list(dimension_exprs),
        )
        .groupBy(*group_cols, *to_aliased_columns(slot="label"))
        .agg(*to_aliased_columns(n_days="count(*)", avg_revenue=mean("revenue")))
        .select(
            "*",
            *to_aliased_columns(
                is_best=is_first_in_group(f"{rounded_revenue} DESC, slot", group_cols),
                is_worst=is_first_in_group(f"{rounded_revenue}, slot", group_cols),
                best_to_worst=safe_divide(
                    f"max(avg_revenue) {over(group_cols)}",
                    f"min(avg_revenue) {over(group_cols)}",
                ),
            ),
        )
    )


def flag_revenue_spikes(
    sales: DataFrame, quantile: float = 0.99, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_spike``, true when daily revenue is at or above the series' exact ``quantile``."""
    threshold = f"percentile(double(revenue), {quantile}) {over(keys)}"
    return sales.select(
        "*",
        *to_aliased_columns(is_spike=null_as_false(f"double(revenue) >= {threshold}")),
    )


def add_event_day_lift(
    sales: DataFrame,
    event_days: Sequence[tuple[int, int]] = EVENT_DAYS,
    radius: int = 7,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``event_lift`` on event days: revenue divided by the mean within ``radius`` days."""
    window = Timeline("sales_date", keys).days(-radius, radius)
    baseline = safe_divide(f"sum(revenue) {window}", f"count(revenue) {window}")
    is_event = " OR ".join(
        f"(month(sales_date) = {month} AND day(sales_date) = {day})"
        for month, day in event_days
    )
    lift = f"IF({is_event}, IF({baseline} > 0, {safe_divide('revenue', baseline)}, 0), NULL)"
    is_notable = null_as_false(
        f"{round_for_comparison('event_lift')} > {NOTABLE_LIFT_THRESHOLD}"
    )
    return sales.select("*", *to_aliased_columns(event_lift=lift)).select(
        "*", *to_aliased_columns(is_notable_event=is_notable)
    )


def aggregate_daily_visits(web_traffic: DataFrame, date_alias: str) -> DataFrame:
    """Sum sessions per day as ``visits``."""
    by_day = web_traffic.groupBy(*to_aliased_columns(**{date_alias: "traffic_date"}))
    return by_day.agg(*to_aliased_columns(visits=total("sessions")))


def compute_cross_correlation(
    series: DataFrame, timeline: Timeline, x: str, y: str, max_lag: int = 30
) -> DataFrame:
    """For each ``lag_days``, compute the correlation of y with x that many rows later.

    A negative lag therefore means that x leads. Only rows where both values are positive are used,
    and lags are counted in those rows. ``is_best`` flags the largest signed correlation.
    """
    lags = range(-max_lag, max_lag + 1)
    lag_exprs = ", ".join(timeline.lag("x", -lag) for lag in lags)
    keys = timeline.keys
    by_lag = (
        series.where(f"{x} > 0 AND {y} > 0")
        .selectExpr(*keys, timeline.date, f"double({x}) AS x", f"double({y}) AS y")
        .selectExpr(*keys, "y", f"array({lag_exprs}) AS shifted")
        .selectExpr(*keys, "y", "posexplode(shifted) AS (position, x)")
        .groupBy(*keys, *to_aliased_columns(lag_days=f"position - {max_lag}"))
        .agg(*to_aliased_columns(n_pairs="count(x)", correlation=correlation("x", "y")))
    )
    if not keys:
        lag_range = series.sparkSession.range(lags.start, lags.stop, numPartitions=1)
        all_lags = lag_range.selectExpr("int(id) AS lag_days").join(
            by_lag, "lag_days", "left"
        )
        by_lag = all_lags.fillna(0, ["n_pairs"])
    is_best = is_first_in_group(
        f"{round_for_comparison('correlation')} DESC, lag_days", keys
    )
    return by_lag.select(
        "*", *to_aliased_columns(is_best=f"{is_best} AND correlation IS NOT NULL")
    )


def compute_monthly_status_rates(orders: DataFrame) -> DataFrame:
    """Compute monthly cancellation and return percentages among orders with a non-null status.

    ``overall_lost_pct`` sums the two percentages over all orders, each rounded to one decimal.
    """

    def overall_pct(count_col: str) -> str:
        return round_half_even(
            percent(f"sum({count_col}) {over()}", f"sum(orders) {over()}"), 1
        )

    return (
        orders.groupBy(*to_aliased_columns(month_start="trunc(order_date, 'month')"))
        .agg(
            *to_aliased_columns(
                orders="count(*)",
                n_orders="count(order_status)",
                cancelled="count_if(order_status = 'cancelled')",
                returned="count_if(order_status = 'returned')",
            )
        )
        .select(
            "month_start",
            "n_orders",
            *to_aliased_columns(
                cancelled_pct=percent("cancelled", "n_orders"),
                returned_pct=percent("returned", "n_orders"),
                overall_lost_pct=f"{overall_pct('cancelled')} + {overall_pct('returned')}",
            ),
        )
    )


def compute_monthly_promo_rate(lines: DataFrame) -> DataFrame:
    """Compute the monthly percentage of order lines sold under a promotion."""
    return lines.groupBy(
        *to_aliased_columns(month_start="trunc(order_date, 'month')")
    ).agg(*to_aliased_columns(promo_line_pct=percent("count(promo_id)", "count(*)")))


def monthly_order_rates(
    orders: DataFrame,
    items: DataFrame,
    train_end: date = TRAIN_END,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Compute status rates of all orders and the promotion rate of delivered lines per training month.

    Pass precomputed delivered ``lines`` to avoid repeating the join.
    """
    if lines is None:
        lines = build_sales_lines(items, filter_delivered_orders(orders, train_end))
    promo_rates = compute_monthly_promo_rate(lines)
    status_rates = compute_monthly_status_rates(
        filter_through_date(orders, "order_date", train_end)
    )
    return status_rates.join(promo_rates, "month_start", "left").select(
        "month_start",
        "n_orders",
        "cancelled_pct",
        "returned_pct",
        "promo_line_pct",
        "overall_lost_pct",
    )


def monthly_signups(
    customers: DataFrame, orders: DataFrame, train_end: date = TRAIN_END
) -> DataFrame:
    """Count monthly signups of training-period buyers, zero-filled, with a 3-month moving average."""
    train_customers = filter_through_date(customers, "signup_date", train_end)
    monthly = (
        buyers(train_customers, filter_through_date(orders, "order_date", train_end))
        .groupBy(*to_aliased_columns(month_start="trunc(signup_date, 'month')"))
        .agg(*to_aliased_columns(signups="count(*)"))
    )
    timeline = Timeline("month_start")
    return add_moving_average(
        fill_gaps(monthly, timeline, "month"), timeline, "signups", 3
    )


def aggregate_monthly_traffic(
    web_traffic: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sessions and mean bounce rate by month, and add the mean of the monthly rates."""
    return (
        web_traffic.groupBy(
            *keys, *to_aliased_columns(month_start="trunc(traffic_date, 'month')")
        )
        .agg(
            *to_aliased_columns(
                sessions=total("sessions"), avg_bounce_rate="avg(bounce_rate)"
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                overall_bounce_rate=f"avg(avg_bounce_rate) {over(keys)}"
            ),
        )
    )


def compare_volume_to_aov(
    orders: DataFrame, payments: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly order count, paid revenue and average order value, and regress AOV on count."""
    monthly = (
        join_order_payments(
            orders.where("order_date IS NOT NULL"), payments, keep_unpaid=True
        )
        .groupBy(
            *keys,
            *to_aliased_columns(month_start=derived_column_sql(orders, "order_month")),
        )
        .agg(
            *to_aliased_columns(
                n_orders="count(*)",
                revenue=total("total_amount"),
                aov=safe_divide(total("total_amount"), "count(*)"),
            )
        )
    )
    regression = fit_linear_regression(monthly, ["n_orders"], "aov", keys).drop(
        "predictor", "n"
    )
    return join_group_totals(monthly, regression, keys)
