"""Autocorrelation (ACF) and partial autocorrelation (PACF) for multiple monthly time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoplens.functions.calendar import fill_gaps
from shoplens.functions.expressions import (
    clip,
    mean,
    to_aliased_columns,
    has_multiple_values,
)
from shoplens.functions.windows import Timeline


def build_differenced_series(
    monthly_df: DataFrame, keys: Sequence[str], min_months: int
) -> DataFrame:
    """Return one row per monthly revenue series and differencing order (``differences``, 0 to 2).

    Each row has ``n_values``, a ``varies`` flag for non-constant series, and two small arrays: the
    exact ``amounts`` and their ``deviations`` from the mean. Missing months are filled with 0, and
    series shorter than ``min_months`` are dropped.
    """
    timeline = Timeline("month_start", keys)
    lag_1, lag_2 = (timeline.lag("revenue", offset) for offset in (1, 2))
    differences_sql = f"revenue, revenue - {lag_1}, revenue - 2 * {lag_1} + {lag_2}"
    sorted_values_sql = "array_sort(collect_list(struct(month_start, value))).value"
    return (
        fill_gaps(monthly_df.select(*keys, "month_start", "revenue"), timeline, "month")
        .selectExpr(
            "*",
            f"array({differences_sql}) AS versions",
            f"count(*) {timeline.whole} AS length",
        )
        .where(f"length >= {min_months}")
        .selectExpr(
            *keys, "month_start", "posexplode(versions) AS (differences, value)"
        )
        .where("value IS NOT NULL")
        .groupBy(*keys, "differences")
        .agg(
            *to_aliased_columns(
                n_values="count(*)",
                varies=has_multiple_values("value"),
                amounts=sorted_values_sql,
                deviations=f"transform({sorted_values_sql}, amount -> double(amount) - {mean('value')})",
            )
        )
    )


def lagged_product_sum_sql(lag: str) -> str:
    """Return SQL for the sum of products of ``deviations`` that are ``lag`` months apart."""
    lagged_sql = f"slice(deviations, 1, n_values - {lag})"
    return _dot_product_sql(lagged_sql, f"slice(deviations, {lag} + 1, n_values)")


def compute_autocorrelation(
    monthly_df: DataFrame,
    keys: Sequence[str] = ("series",),
    max_lag: int = 36,
    min_months: int = 24,
) -> DataFrame:
    """Compute ``acf`` and ``pacf`` per lag for each series from ``build_differenced_series``.

    Both are null for a constant series.
    """
    series_df = build_differenced_series(monthly_df, keys, min_months)
    acf_sql = f"IF(varies, try_divide({lagged_product_sum_sql('lag')}, {lagged_product_sum_sql('0')}), NULL)"
    lags_sql = f"sequence(1, int(least({max_lag}, n_values - 1)))"
    return (
        series_df.selectExpr("*", f"transform({lags_sql}, lag -> {acf_sql}) AS rho")
        .selectExpr("*", "explode(sequence(1, size(rho))) AS lag_months")
        .selectExpr(
            "*", f"IF(varies, {_durbin_levinson_sql('lag_months')}, NULL) AS pacf"
        )
        .select(
            *keys,
            "differences",
            "lag_months",
            "n_values",
            *to_aliased_columns(
                acf=clip("rho[lag_months - 1]", -1, 1), pacf=clip("pacf", -1, 1)
            ),
        )
    )


def _durbin_levinson_sql(order: str) -> str:
    """Return SQL that solves the Yule-Walker equations on ``rho`` by Durbin-Levinson recursion."""
    previous_rho = "slice(rho, 1, step - 1)"
    numerator = f"rho[step - 1] - {_dot_product_sql('phi', f'reverse({previous_rho})')}"
    reflection_coeff = (
        f"try_divide({numerator}, 1 - {_dot_product_sql('phi', previous_rho)})"
    )
    updated_phi = "array_append(zip_with(phi, reverse(phi), (own, mirror) -> own - new * mirror), new)"
    step_lambda = (
        f"(phi, step) -> transform(array({reflection_coeff}), new -> {updated_phi})[0]"
    )
    initial_phi = "CAST(array() AS array<double>)"
    return (
        f"element_at(aggregate(sequence(1, {order}), {initial_phi}, {step_lambda}), -1)"
    )


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (sum, term) -> sum + term)"
