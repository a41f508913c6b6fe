"""Exact quantiles that scale to any number of values.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. That suits day
counts and daily series, whose cardinality is bounded by the calendar, but not amounts per order
or customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from shoplens.functions.expressions import to_aliased_columns
from shoplens.functions.ranking import SortedRows, sort_rows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_value_distribution(
    rows: DataFrame, value: str, by: Sequence[str] = (), **measures: str
) -> SortedRows:
    """Return the sorted distinct non-null values as ``value``, with their counts as ``weight``.

    Counts are pre-aggregated before the shuffle, so a heavily skewed value costs only one row.
    ``measures`` are additional aggregates to compute per value.
    """
    value_counts = (
        rows.where(f"{value} IS NOT NULL")
        .groupBy(*by, *to_aliased_columns(value=value))
        .agg(*to_aliased_columns(weight="count(*)", **measures))
    )
    return sort_rows(value_counts, ["value"], by)


def compute_distribution_quantiles(
    distribution: SortedRows, **probabilities: float
) -> DataFrame:
    """Return the count ``n`` and one quantile per keyword argument for each group.

    Quantile p is at position p * (n - 1) in the sorted values, with linear interpolation. Decimal
    and integer values are interpolated in decimal arithmetic. p may have up to four decimal places.
    """
    positions, quantiles = [], {}
    for name, probability in probabilities.items():
        numer, denom = Decimal(str(probability)).as_integer_ratio()
        if not 0 <= numer <= denom or 10_000 % denom:
            raise ValueError(
                f"{name} must lie between 0 and 1, with at most four decimals"
            )
        bounds = [
            f"({numer} * (seen_end - 1) + {offset}) div {denom}"
            for offset in (0, denom - 1)
        ]
        lower, upper = (
            f"min(IF(seen > {position}, value, NULL))" for position in bounds
        )
        fraction = (
            f"int({numer} * (max(seen_end) - 1) % {denom}) * {1 / Decimal(denom):f}"
        )
        quantiles[name] = f"{lower} + ({upper} - {lower}) * ({fraction})"
        positions += bounds
    return (
        distribution.at_places(positions, "weight")
        .groupBy(*distribution.by)
        .agg(*to_aliased_columns(n="coalesce(max(seen_end), 0)", **quantiles))
    )


def compute_exact_quantiles(
    rows: DataFrame, value: str, by: Sequence[str] = (), **probabilities: float
) -> DataFrame:
    """Return each group's non-null count ``n`` and one exact quantile per keyword argument."""
    return compute_distribution_quantiles(
        compute_value_distribution(rows, value, by), **probabilities
    )
