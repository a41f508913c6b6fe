"""Approximate quantiles and distinct counts using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoplens.functions.calendar import explode_by_grain
from shoplens.functions.expressions import to_aliased_columns

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error under 1%.
HLL_PRECISION_BITS = 14


def compute_approx_quantiles(
    df: DataFrame,
    column: str,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    by: Sequence[str] = (),
    accuracy: int = 5000,
) -> DataFrame:
    """Return the approximate ``value`` and exact count ``n`` per group and ``percentile``.

    The rank error is at most ``n / accuracy``. Runs in a single pass and shuffles only sketches.
    """
    fractions_sql = ", ".join(str(percentile / 100) for percentile in percentiles)
    percentiles_sql = ", ".join(map(str, percentiles))
    estimates_sql = (
        f"percentile_approx(double({column}), array({fractions_sql}), {accuracy})"
    )
    return (
        df.groupBy(*by)
        .agg(*to_aliased_columns(n=f"count({column})", estimates=estimates_sql))
        .selectExpr(
            *by,
            "n",
            f"explode(map_from_arrays(array({percentiles_sql}), estimates)) AS (percentile, value)",
        )
    )


def build_daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer IDs per order date."""
    return (
        orders.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("order_date")
        .agg(
            *to_aliased_columns(
                n_orders="count(*)",
                buyers=f"hll_sketch_agg(customer_id, {HLL_PRECISION_BITS})",
            )
        )
    )


def active_customers(
    sketches: DataFrame, grains: Sequence[str] = ("day", "month", "year")
) -> DataFrame:
    """Estimate distinct buyers per period by merging daily sketches, without rescanning orders."""
    return (
        explode_by_grain(sketches, "order_date", grains)
        .groupBy("grain", "period_start")
        .agg(
            *to_aliased_columns(
                n_orders="sum(n_orders)",
                active_customers="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
    )
