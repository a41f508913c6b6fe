"""Seasonal forecasts for any number of monthly series, computed with DataFrame aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shoplens.functions.expressions import literal, to_aliased_columns, safe_divide
from shoplens.functions.joins import join_group_totals
from shoplens.functions.windows import month_number
from shoplens.operators.sales import filter_through_date

MONTHS = range(1, 13)

# Weight, in years of data, of the pooled seasonal profile when blended with a series' own profile.
SEASONALITY_YEARS = 6


def forecast_monthly_revenue(
    monthly_df: DataFrame, keys: Sequence[str], train_end: date, horizon: int = 12
) -> DataFrame:
    """Return ``forecast_revenue`` per series for the ``horizon`` months after ``train_end``.

    Each series' trailing twelve-month revenue is allocated by each calendar month's average share
    of annual revenue. Seasonality estimates are unreliable for short or sparse series, so they are
    shrunk toward the profile pooled across all series.
    """
    years_back = (
        f"({month_number(literal(train_end))} - {month_number('month_start')}) div 12"
    )
    clipped_revenue = "greatest(revenue, 0)"
    monthly_sums = {
        f"m{m}": f"sum(IF(month(month_start) = {m}, {clipped_revenue}, 0))"
        for m in MONTHS
    }
    yearly_df = (
        filter_through_date(monthly_df, "month_start", train_end)
        .groupBy(*keys, *to_aliased_columns(age=years_back))
        .agg(*to_aliased_columns(whole=f"sum({clipped_revenue})", **monthly_sums))
    )
    monthly_shares = ", ".join(
        f"coalesce(avg({safe_divide(name, 'whole')}), 1 / 12)" for name in monthly_sums
    )
    pooled_profile_df = (
        yearly_df.groupBy("age")
        .agg(
            *to_aliased_columns(
                **{name: f"sum({name})" for name in ("whole", *monthly_sums)}
            )
        )
        .agg(*to_aliased_columns(pooled=f"array({monthly_shares})"))
    )
    series_profiles_df = yearly_df.groupBy(*keys).agg(
        *to_aliased_columns(
            own=f"array({monthly_shares})",
            evidence="count_if(whole > 0)",
            last_year="sum(IF(age = 0, whole, 0))",
        )
    )
    month_index = "[month(month_start) - 1]"
    blended_share = f"(evidence * own{month_index} + {SEASONALITY_YEARS} * pooled{month_index}) / (evidence + {SEASONALITY_YEARS})"
    return (
        join_group_totals(series_profiles_df, pooled_profile_df)
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS step")
        .selectExpr(
            *keys,
            f"add_months(trunc({literal(train_end)}, 'month'), step) AS month_start",
            f"round(double(last_year) * {blended_share}, 4) AS forecast_revenue",
        )
    )
