"""Stationarity tests and recommended differencing order for monthly time series."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shoplens.functions import unit_root
from shoplens.functions.expressions import null_as_false, to_aliased_columns
from shoplens.functions.windows import over
from shoplens.operators.autocorrelation import (
    build_differenced_series,
    lagged_product_sum_sql,
)

# Pickle the small solver module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(unit_root)

# Asymptotic 5% critical values for both tests, for a series with a constant and no trend.
ADF_CRITICAL_VALUE = -2.86
KPSS_CRITICAL_VALUE = 0.463


def run_stationarity_tests(
    monthly_df: DataFrame, keys: Sequence[str] = ("series",), min_months: int = 24
) -> DataFrame:
    """Run the ADF and KPSS tests on monthly revenue at differencing orders 0, 1 and 2.

    ``is_stationary`` is true if the augmented Dickey-Fuller test rejects a unit root and the KPSS
    test does not reject level stationarity. ``advised_differences`` is the lowest order at which
    the series is stationary, or null if there is none. An undefined statistic, e.g. for a constant
    series, is null and fails its test. Missing months are treated as 0, and series shorter than
    ``min_months`` are excluded.
    """

    @arrow_udf("double")
    def dickey_fuller_udf(series: pa.Array, n_lags: pa.Array) -> pa.Array:
        adf_stats = map(unit_root.dickey_fuller, series.to_pylist(), n_lags.to_pylist())
        return pa.array(adf_stats, pa.float64())

    is_stationary_sql = (
        f"adf_stat < {ADF_CRITICAL_VALUE} AND kpss_stat < {KPSS_CRITICAL_VALUE}"
    )
    return (
        build_differenced_series(monthly_df, keys, min_months)
        .select(
            "*",
            *to_aliased_columns(n_lags="int(floor(4 * sqrt(sqrt(n_values / 100))))"),
        )
        .withColumn("adf_stat", dickey_fuller_udf("amounts", "n_lags"))
        .select(
            *keys,
            "differences",
            "n_values",
            "n_lags",
            "adf_stat",
            *to_aliased_columns(kpss_stat=_kpss_statistic_sql()),
        )
        .select(
            "*", *to_aliased_columns(is_stationary=null_as_false(is_stationary_sql))
        )
        .select(
            "*",
            *to_aliased_columns(
                advised_differences=f"min(IF(is_stationary, differences, NULL)) {over(keys)}"
            ),
        )
    )


def _kpss_statistic_sql() -> str:
    """Return the SQL for the KPSS statistic.

    The sum of squared partial sums of the deviations is normalized by their long-run variance,
    estimated with a Bartlett kernel.
    """
    merge_sql = "array(sums[0] + deviation, sums[1] + pow(sums[0] + deviation, 2))"
    squared_partial_sums = (
        f"aggregate(deviations, array(0D, 0D), (sums, deviation) -> {merge_sql})[1]"
    )
    weighted_lag_term = f"IF(lag = 0, 1, 2) * (1 - lag / (n_lags + 1)) * {lagged_product_sum_sql('lag')}"
    scaled_long_run_variance = f"aggregate(sequence(0, n_lags), 0D, (so_far, lag) -> so_far + {weighted_lag_term})"
    return f"IF(varies, try_divide({squared_partial_sums}, n_values * {scaled_long_run_variance}), NULL)"
