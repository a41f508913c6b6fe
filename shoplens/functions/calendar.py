"""Time series helpers for date ranges, period expansion, gap filling and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.expressions import literal, to_aliased_columns
from shoplens.functions.frames import union_by_name
from shoplens.functions.windows import Timeline, month_number


def build_date_range(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.selectExpr(
        f"date_add({literal(start_date)}, int(id)) AS {date_col}"
    )


def explode_by_grain(df: DataFrame, date_col: str, grains: Sequence[str]) -> DataFrame:
    """Emit each row once per ``grain``, with the first day of its period as ``period_start``.

    Supported grains are ``day``, ``week``, ``month``, ``quarter`` and ``year``.
    """
    stack_args = ", ".join(
        f"{literal(grain)}, "
        + (date_col if grain == "day" else f"trunc({date_col}, {literal(grain)})")
        for grain in grains
    )
    return df.selectExpr(
        "*", f"stack({len(grains)}, {stack_args}) AS (grain, period_start)"
    )


def fill_gaps(
    series_df: DataFrame,
    timeline: Timeline,
    grain: str = "day",
    carry: Sequence[str] = (),
    through: date | None = None,
) -> DataFrame:
    """Add the missing days or months between the first and last row of each series.

    Measures are 0 on the added rows, except those in ``carry``, which are forward-filled.
    ``through`` extends every series to that date. Each row is exploded to fill the gap after it,
    so the input is scanned once and the larger output needs no further shuffle.
    """
    to_period_index, add_func = {
        "day": (lambda day: f"unix_date({day})", "date_add"),
        "month": (month_number, "add_months"),
    }[grain]
    current_index = to_period_index(timeline.date)
    end_index = (
        f"greatest({current_index}, {to_period_index(literal(through))})"
        if through
        else current_index
    )
    gaps_df = series_df.selectExpr(
        "*",
        f"coalesce(lead({current_index}) {timeline.ordered} - 1, {end_index}) - {current_index} AS _gap",
    )

    def build_fill_expr(name: str) -> str:
        if name == timeline.date:
            return f"{add_func}({name}, _step)"
        return (
            name
            if name in timeline.keys or name in carry
            else f"IF(_step = 0, {name}, 0)"
        )

    exploded_df = gaps_df.selectExpr("*", "explode(sequence(0, _gap)) AS _step")
    return exploded_df.select(
        *to_aliased_columns(
            **{name: build_fill_expr(name) for name in series_df.columns}
        )
    )


def as_of_join(
    left_df: DataFrame, right_df: DataFrame, timeline: Timeline
) -> DataFrame:
    """Join each left row to the latest right row dated on or before it, or nulls if there is none.

    Both sides must have at most one row per key and date, which allows a union and a window to
    replace a range join.
    """
    join_cols = [*timeline.keys, timeline.date]
    value_cols = ", ".join(name for name in right_df.columns if name not in join_cols)
    combined_df = union_by_name(
        [left_df, right_df.selectExpr(*join_cols, f"struct({value_cols}) AS _reading")]
    )
    # The default window frame includes all rows with the same date, so same-day values match.
    filled_df = combined_df.selectExpr(
        "*", f"last(_reading, true) {timeline.ordered} AS _latest"
    )
    return (
        filled_df.where("_reading IS NULL")
        .select("*", "_latest.*")
        .drop("_reading", "_latest")
    )
