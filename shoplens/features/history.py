"""Lag, rolling and exponentially weighted features over a gap-free time series.

All features share the partitioning and ordering of the series. Only those from
``add_change_features`` use the current row's value; the rest can predict it without target leakage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoplens.functions.expressions import to_aliased_columns, safe_divide
from shoplens.functions.windows import Timeline, over

LAGS = (1, 2, 3, 7, 14, 21, 28, 30, 60, 90, 365)
ROLLING_WINDOWS = (3, 7, 14, 30, 60, 90)
EWM_SPANS = (7, 30)
SEASONAL_LAGS = {
    "same_dow_last_week": 7,
    "same_dom_last_month": 30,
    "same_day_last_year": 365,
}
ROLLING_STATISTICS = {"ma": "avg", "std": "stddev_samp", "min": "min", "max": "max"}


def add_lag_features(
    df: DataFrame,
    timeline: Timeline,
    measures: Sequence[str],
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Add ``<measure>_lag_<k>``, which is null for the first ``k`` rows of each series."""
    lag_exprs = {
        f"{name}_lag_{k}": timeline.lag(name, k) for name in measures for k in lags
    }
    return df.select("*", *to_aliased_columns(**lag_exprs))


def add_seasonal_lag_features(
    df: DataFrame, timeline: Timeline, measure: str
) -> DataFrame:
    """Add weekly, monthly and yearly lags of the measure, named as in ``SEASONAL_LAGS``."""
    lag_exprs = {
        f"{measure}_{name}": timeline.lag(measure, k)
        for name, k in SEASONAL_LAGS.items()
    }
    return df.select("*", *to_aliased_columns(**lag_exprs))


def add_change_features(
    df: DataFrame,
    timeline: Timeline,
    measure: str,
    diff_lags: Sequence[int] = (1, 7, 30),
    pct_change_lags: Sequence[int] = (1, 7),
) -> DataFrame:
    """Add differences and fractional changes from earlier rows; both use the current value."""

    def diff_sql(k: int) -> str:
        return f"{measure} - {timeline.lag(measure, k)}"

    change_exprs = {f"{measure}_diff_{k}": diff_sql(k) for k in diff_lags}
    for k in pct_change_lags:
        change_exprs[f"{measure}_pct_change_{k}"] = safe_divide(
            diff_sql(k), timeline.lag(measure, k)
        )
    return df.select("*", *to_aliased_columns(**change_exprs))


def add_rolling_features(
    df: DataFrame,
    timeline: Timeline,
    measures: Sequence[str],
    windows: Sequence[int] = ROLLING_WINDOWS,
    statistics: Sequence[str] = ("ma", "std"),
) -> DataFrame:
    """Add ``<measure>_<statistic>_<w>`` over up to ``w`` preceding rows, excluding the current row.

    Supported statistics are ``ma``, ``std`` (sample standard deviation, which requires two rows),
    ``min`` and ``max``.
    """
    # Cast only decimals, because Spark collapses adjacent windows only over plain columns.
    dtypes = dict(df.dtypes)
    input_exprs = {
        name: f"double({name})" if "decimal" in dtypes[name] else name
        for name in measures
    }
    rolling_exprs = {
        f"{name}_{stat}_{w}": f"{ROLLING_STATISTICS[stat]}({expr}) {timeline.rows(-w, -1)}"
        for name, expr in input_exprs.items()
        for w in windows
        for stat in statistics
    }
    return df.select("*", *to_aliased_columns(**rolling_exprs))


def add_expanding_mean(df: DataFrame, timeline: Timeline, measure: str) -> DataFrame:
    """Add ``<measure>_expanding_mean`` over all preceding rows."""
    mean_expr = f"avg(double({measure})) {timeline.rows(None, -1)}"
    return df.selectExpr("*", f"{mean_expr} AS {measure}_expanding_mean")


def add_ewm_features(
    df: DataFrame, timeline: Timeline, measure: str, spans: Sequence[int] = EWM_SPANS
) -> DataFrame:
    """Add ``<measure>_ewm_<span>``, the exponentially weighted mean of all preceding days."""
    levels_df = add_ewm_levels(df, timeline, measure, spans)
    return convert_levels_to_ewm_features(levels_df, timeline, measure, spans)


def add_ewm_levels(
    df: DataFrame, timeline: Timeline, measure: str, spans: Sequence[int] = EWM_SPANS
) -> DataFrame:
    """Add ``level_<span>``, the EWM including the current row, and its date as ``level_date``.

    The series may be sparse; missing days count as 0.

    The recurrence ``y[t] = d * y[t-1] + (1 - d) * x[t]`` is seeded with the first value. It unrolls
    into ``d**t`` times a running sum of terms scaled by ``d**-t``, which a window computes in
    constant time per row. To avoid overflow, the sum restarts in fixed-length blocks of days, and
    each block carries over the previous block's total. Older blocks have a weight below 1e-27 and
    are ignored.
    """
    if min(spans) <= 1:
        raise ValueError("A span must be above 1")
    block_exprs, level_exprs = {}, {}
    for span in spans:
        rate = _decay_rate(span)
        # Quantize the block size coarsely so that similar spans share one window.
        block_size = 2 * 8 ** math.floor(math.log(250 / rate, 8))
        block_col = f"_block_{block_size}"
        offset = f"(_age % {block_size})"
        term = f"IF(_age = 0, 1, 2 / {span + 1}) * double({measure}) * exp({rate}D * {offset})"
        current_block_window = Timeline(
            timeline.date, [*timeline.keys, block_col]
        ).rows(None, 0)
        prev_block_window = over(
            timeline.keys, block_col, "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
        )
        carryover = f"exp(-{rate}D * {block_size}) * coalesce(sum({term}) {prev_block_window}, 0)"
        block_exprs[block_col] = f"_age div {block_size}"
        running_sum = f"sum({term}) {current_block_window} + {carryover}"
        level_exprs[f"level_{span}"] = f"exp(-{rate}D * {offset}) * ({running_sum})"
    age_exprs = {
        "_age": f"datediff({timeline.date}, min({timeline.date}) {timeline.whole})"
    }
    for exprs in (age_exprs, block_exprs, {"level_date": timeline.date, **level_exprs}):
        df = df.select("*", *to_aliased_columns(**exprs))
    return df.drop(*age_exprs, *block_exprs)


def convert_levels_to_ewm_features(
    df: DataFrame, timeline: Timeline, measure: str, spans: Sequence[int] = EWM_SPANS
) -> DataFrame:
    """Replace the ``add_ewm_levels`` columns, which may be forward-filled, with EWM features."""
    gap_days = f"datediff({timeline.date}, {timeline.lag('level_date', 1)}) - 1"
    ewm_exprs = {
        f"{measure}_ewm_{span}": (
            f"{timeline.lag(f'level_{span}', 1)} * exp(-{_decay_rate(span)}D * ({gap_days}))"
        )
        for span in spans
    }
    return df.select("*", *to_aliased_columns(**ewm_exprs)).drop(
        "level_date", *(f"level_{s}" for s in spans)
    )


def _decay_rate(span: int) -> float:
    return math.log((span + 1) / (span - 1))
