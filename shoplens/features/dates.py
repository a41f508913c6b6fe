"""Features derived from the date alone, and therefore available for any future date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoplens.functions.expressions import case_when, indicator, to_aliased_columns

# (season, start month, end month), inclusive; all other months are "cold".
SEASONS = (("hot_rainy", 3, 8), ("cool", 9, 11))

# Inclusive (start, end) dates of each shopping event, encoded as month * 100 + day.
SHOPPING_EVENTS = {
    "is_tet_season": (115, 215),
    "is_1111": (1109, 1113),
    "is_1212": (1210, 1214),
}

# Cycle name -> (SQL function for the position in the cycle, period in days, number of harmonics).
FOURIER_CYCLES = {
    "yearly": ("dayofyear", 365.25, 3),
    "weekly": ("weekday", 7, 2),
    "monthly": ("day", 30.44, 2),
}


def add_calendar_features(df: DataFrame, date_col: str = "feature_date") -> DataFrame:
    """Add date parts and period boundary flags. Monday is 0, and weeks are ISO weeks."""
    return df.select(
        "*",
        *to_aliased_columns(
            year=f"year({date_col})",
            month=f"month({date_col})",
            quarter=f"quarter({date_col})",
            day_of_week=f"weekday({date_col})",
            day_of_month=f"day({date_col})",
            day_of_year=f"dayofyear({date_col})",
            week_of_year=f"weekofyear({date_col})",
            is_weekend=indicator(f"weekday({date_col}) >= 5"),
            is_month_start=indicator(f"day({date_col}) = 1"),
            is_month_end=indicator(f"{date_col} = last_day({date_col})"),
            is_quarter_start=indicator(f"{date_col} = trunc({date_col}, 'quarter')"),
            is_quarter_end=indicator(
                f"{date_col} = last_day({date_col}) AND month({date_col}) % 3 = 0"
            ),
            week_of_month=f"int((day({date_col}) - 1) div 7 + 1)",
        ),
    )


def add_event_features(df: DataFrame, date_col: str = "feature_date") -> DataFrame:
    """Add the ``season`` column and a flag for each shopping event."""
    season_cases = [
        (name, f"month({date_col}) BETWEEN {start} AND {end}")
        for name, start, end in SEASONS
    ]
    event_flags = {
        name: indicator(
            f"month({date_col}) * 100 + day({date_col}) BETWEEN {start} AND {end}"
        )
        for name, (start, end) in SHOPPING_EVENTS.items()
    }
    return df.select(
        "*", *to_aliased_columns(season=case_when(season_cases, "cold"), **event_flags)
    )


def add_fourier_features(
    df: DataFrame,
    date_col: str = "feature_date",
    cycles: Mapping[str, tuple[str, float, int]] = FOURIER_CYCLES,
) -> DataFrame:
    """Add ``<cycle>_sin_<k>`` and ``<cycle>_cos_<k>`` so a linear model can fit seasonality."""
    fourier_terms = {
        f"{cycle}_{trig_fn}_{k}": f"{trig_fn}(2 * pi() * {k} * {position_fn}({date_col}) / {period})"
        for cycle, (position_fn, period, harmonics) in cycles.items()
        for k in range(1, harmonics + 1)
        for trig_fn in ("sin", "cos")
    }
    return df.select("*", *to_aliased_columns(**fourier_terms))
