"""Window expressions over aggregated rows: time series and low-cardinality labels.

These windows move a whole series or label set into one partition. They are meant for data already
aggregated to one row per day, month or label. To rank customers, products or orders, use
``shoplens.functions.ranking`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from shoplens.functions.expressions import (
    round_for_comparison,
    null_as_false,
    percent,
    safe_divide,
)


def over(by: Sequence[str] = (), order: str = "", frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    order_clause = f"ORDER BY {order}" if order else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def share_pct(value: str, by: Sequence[str] = ()) -> str:
    """Return SQL for a value as a percentage of its group total."""
    return percent(value, f"sum({value}) {over(by)}")


def at_or_above_mean(value: str, by: Sequence[str] = ()) -> str:
    """Return SQL testing whether a value is at least its unweighted group mean; false for null."""
    return null_as_false(
        round_for_comparison(f"double({value}) - avg(double({value})) {over(by)}")
        + " >= 0"
    )


def is_first_in_group(order: str, by: Sequence[str] = ()) -> str:
    """Return SQL that is true only for the first row of each group, sorted by ``order``."""
    return f"row_number() {over(by, order)} = 1"


@dataclass(frozen=True)
class Timeline:
    """Window builder for long-format time series: one per ``keys`` value, one row per ``date``."""

    date: str
    keys: Sequence[str] = ()

    @property
    def whole(self) -> str:
        """A window over the entire series."""
        return over(self.keys)

    @property
    def ordered(self) -> str:
        """A window over the series in date order."""
        return over(self.keys, self.date)

    def rows(self, start: int | None, end: int) -> str:
        """Return a window over row offsets ``start`` through ``end``; a None start is unbounded."""
        lower_bound = (
            "UNBOUNDED PRECEDING" if start is None else _frame_bound_sql(start)
        )
        return over(
            self.keys,
            self.date,
            f"ROWS BETWEEN {lower_bound} AND {_frame_bound_sql(end)}",
        )

    def days(self, start: int, end: int) -> str:
        """Return a range window over calendar day offsets ``start`` through ``end``."""
        frame = f"RANGE BETWEEN {_frame_bound_sql(start)} AND {_frame_bound_sql(end)}"
        return over(self.keys, f"unix_date({self.date})", frame)

    def months(self, start: int, end: int) -> str:
        """Return a range window over calendar month offsets ``start`` through ``end``."""
        frame = f"RANGE BETWEEN {_frame_bound_sql(start)} AND {_frame_bound_sql(end)}"
        return over(self.keys, month_number(self.date), frame)

    def lag(self, value: str, offset: int) -> str:
        """Return SQL for the value ``offset`` rows earlier, or later if ``offset`` is negative."""
        return f"lag({value}, {offset}) {self.ordered}"

    def past_mean(self, value: str, length: int) -> str:
        """Return SQL for the trailing mean of up to ``length`` rows, excluding the current row."""
        return f"avg(double({value})) {self.rows(-length, -1)}"

    def full_mean(self, value: str, start: int, end: int) -> str:
        """Return SQL for a rolling mean that is null unless the frame is full and has no nulls."""
        window = self.rows(start, end)
        length = end - start + 1
        average = safe_divide(f"sum({value}) {window}", str(length))
        return f"IF(count({value}) {window} = {length}, {average}, NULL)"


def month_number(date: str) -> str:
    """Return SQL for a date's month index, where consecutive months differ by 1."""
    return f"(year({date}) * 12 + month({date}))"


def month_start(month_index: str) -> str:
    """Return SQL for the first day of the month with the given ``month_number``."""
    return f"add_months(DATE '0001-01-01', {month_index} - 13)"


def _frame_bound_sql(offset: int) -> str:
    if offset == 0:
        return "CURRENT ROW"
    return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"
