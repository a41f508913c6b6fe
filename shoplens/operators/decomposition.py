"""Decomposition of multiple monthly time series into trend, seasonal and residual components."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplens.functions import loess
from shoplens.functions.calendar import fill_gaps
from shoplens.functions.expressions import to_aliased_columns, safe_divide
from shoplens.functions.windows import Timeline, is_first_in_group, month_number, over
from shoplens.operators.sales import derived_column_sql
from shoplens.session import get_shuffle_partitions

# Serialize the small loess module with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(loess)

COMPONENTS = ("trend", "seasonal", "residual")
STRONG_COMPONENT_THRESHOLD = 0.64


def build_monthly_series(lines: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Aggregate monthly revenue for the ``total`` and ``<column>:<value>`` series in one pass."""
    series_names_sql = ", ".join(
        [
            "'total'",
            *(f"concat('{label_col}:', {label_col})" for label_col in label_cols),
        ]
    )
    return (
        lines.groupBy(
            *label_cols,
            *to_aliased_columns(month_start=derived_column_sql(lines, "order_month")),
        )
        .agg(*to_aliased_columns(revenue="sum(revenue)"))
        .selectExpr(
            f"explode(array({series_names_sql})) AS series", "month_start", "revenue"
        )
        .where("series IS NOT NULL")
        .groupBy("series", "month_start")
        .agg(*to_aliased_columns(revenue="sum(revenue)"))
    )


def decompose_classical(
    monthly_df: DataFrame, keys: Sequence[str] = ("series",), period: int = 12
) -> DataFrame:
    """Apply classical multiplicative decomposition: revenue = trend * seasonal * residual.

    The trend is a centred moving average over one period, so it is null at both ends. Seasonal
    factors are normalized to a mean of 1. Series that are shorter than two periods, or have a
    missing or non-positive month, are dropped.
    """
    timeline = Timeline("month_start", keys)
    half_period = period // 2
    month_index = month_number("month_start")
    series_window = timeline.whole
    moving_averages = [
        timeline.full_mean("revenue", -half_period, period - half_period - 1)
    ]
    moving_averages.append(
        timeline.full_mean("revenue", half_period + 1 - period, half_period)
    )
    trend_df = monthly_df.select(
        *keys,
        "month_start",
        "revenue",
        *to_aliased_columns(
            trend=f"({' + '.join(moving_averages)}) / 2",
            age=f"{month_index} - min({month_index}) {series_window}",
            span=f"max({month_index}) {series_window} - min({month_index}) {series_window} + 1",
            positive=f"count(IF(revenue > 0, 1, NULL)) {series_window}",
        ),
    ).where(f"span >= {2 * period} AND positive = span")
    season_window = over([*keys, f"age % {period}"])
    mean_factor_sql = f"avg(IF(age < {period}, factor, NULL)) {series_window}"
    return (
        trend_df.selectExpr(
            "*", f"avg({safe_divide('revenue', 'trend')}) {season_window} AS factor"
        )
        .selectExpr("*", f"{safe_divide('factor', mean_factor_sql)} AS seasonal")
        .selectExpr("*", f"{safe_divide('revenue', 'trend * seasonal')} AS residual")
        .select(*keys, "month_start", "revenue", *COMPONENTS)
    )


def decompose_stl(
    monthly_df: DataFrame,
    keys: Sequence[str] = ("series",),
    period: int = 12,
    robust: bool = True,
) -> DataFrame:
    """Apply additive STL decomposition: revenue = trend + seasonal + residual.

    Missing months are filled with 0, and series shorter than two periods are dropped. Series are
    partitioned by key, and each is fitted independently in memory.
    """
    if keys:
        # Fitting is CPU-heavy for the data size, so set the partition count to stop AQE coalescing.
        monthly_df = monthly_df.repartition(
            get_shuffle_partitions(monthly_df.sparkSession), *keys
        )
    timeline = Timeline("month_start", keys)
    series_df = fill_gaps(
        monthly_df.select(*keys, "month_start", "revenue"), timeline, "month"
    )
    series_df = series_df.selectExpr(*keys, "month_start", "double(revenue) AS revenue")
    schema = StructType(
        [*series_df.schema, *(StructField(name, DoubleType()) for name in COMPONENTS)]
    )
    fit_stl = loess.stl

    def decompose_series(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < 2 * period:
            return pd.DataFrame()
        pdf = pdf.sort_values("month_start")
        values = pdf["revenue"].to_numpy()
        trend, seasonal = fit_stl(values, period, robust=robust)
        return pdf.assign(
            trend=trend, seasonal=seasonal, residual=values - trend - seasonal
        )

    return series_df.groupBy(*keys).applyInPandas(decompose_series, schema)


def compute_decomposition_strength(
    parts: DataFrame, keys: Sequence[str] = ("series",)
) -> DataFrame:
    """Compute additive trend and seasonal strength per series, as variance explained (0 to 1)."""

    def build_strength_sql(component: str) -> str:
        unexplained_ratio = safe_divide(
            "var_pop(residual)", f"var_pop({component} + residual)"
        )
        return f"greatest(0, 1 - {unexplained_ratio})"

    return parts.groupBy(*keys).agg(
        *to_aliased_columns(
            seasonal_strength=build_strength_sql("seasonal"),
            trend_strength=build_strength_sql("trend"),
            strong_season=f"{build_strength_sql('seasonal')} > {STRONG_COMPONENT_THRESHOLD}",
            strong_trend=f"{build_strength_sql('trend')} > {STRONG_COMPONENT_THRESHOLD}",
        )
    )


def compute_seasonal_profile(
    parts: DataFrame, keys: Sequence[str] = ("series",)
) -> DataFrame:
    """Average the seasonal component per series and calendar month, flagging peak and trough."""
    return (
        parts.groupBy(*keys, *to_aliased_columns(calendar_month="month(month_start)"))
        .agg(*to_aliased_columns(n_months="count(*)", seasonal_mean="avg(seasonal)"))
        .select(
            "*",
            *to_aliased_columns(
                is_peak=is_first_in_group("seasonal_mean DESC, calendar_month", keys),
                is_trough=is_first_in_group("seasonal_mean, calendar_month", keys),
            ),
        )
    )
