"""Distributed ranks and running totals that avoid a single-partition window.

Rows are range-partitioned on the sort key into slices of similar size. Each slice is ranked
independently, then offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, spark_partition_id

from shoplens.functions.expressions import to_aliased_columns
from shoplens.functions.joins import join_group_totals
from shoplens.functions.windows import Timeline
from shoplens.sources.scratch import materialize

SLICE_COL = "_slice"


@dataclass(frozen=True)
class SortedRows:
    """Materialized rows, range-partitioned into slices by group and sort key."""

    slices: DataFrame
    order_by: Sequence[Column | str]
    by: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The rows without the slice column, for further passes that need no ordering."""
        return self.slices.drop(SLICE_COL)

    def running_totals(self, **amounts: str) -> DataFrame:
        """Add an inclusive running total per keyword, and its group total as ``<name>_end``.

        An amount of ``"1"`` gives the rank and the row count. Amounts must not be null.
        """
        return self._accumulate(amounts, self._offsets(amounts))

    def at_places(self, positions: Sequence[str], weight: str = "1") -> DataFrame:
        """Return the rows at the given zero-based sort positions, with ``seen`` and ``seen_end``.

        A row spans ``weight`` positions, and ``seen`` is the running total of the weights.
        Positions are SQL expressions over the total weight, ``seen_end``. Only the few slices
        that contain a requested position are sorted.
        """
        ranked_df = self._accumulate(
            {"seen": weight}, self._slices_holding(positions, weight)
        )
        return ranked_df.where(
            _range_contains_any(positions, f"seen - {weight}", "seen")
        )

    def at_places_per_period(
        self, positions: Sequence[str], first_col: str, last_col: str
    ) -> DataFrame:
        """Apply ``at_places`` to the rows that are active in each ``period``.

        Periods are integers, and ``first_col`` and ``last_col`` hold a row's inclusive range. To
        avoid exploding every row by period, only the per-slice counts and the few slices that
        contain a requested position are replicated.
        """
        by = [*self.by, "period"]
        span_counts = self.slices.groupBy(
            *self.by, SLICE_COL, first_col, last_col
        ).count()
        period_counts = span_counts.selectExpr(
            "*", f"explode(sequence({first_col}, {last_col})) AS period"
        )
        offsets = materialize(
            SortedRows(period_counts, self.order_by, by)._slices_holding(
                positions, "count"
            )
        )
        replicated_df = self.slices.join(
            offsets.select(*by, SLICE_COL), [*self.by, SLICE_COL]
        )
        active = SortedRows(
            replicated_df.where(f"period BETWEEN {first_col} AND {last_col}"),
            self.order_by,
            by,
        )
        ranked_df = active._accumulate({"seen": "1"}, offsets)
        return ranked_df.where(_range_contains_any(positions, "seen - 1", "seen"))

    def _slices_holding(self, positions: Sequence[str], weight: str) -> DataFrame:
        offsets = self._offsets({"seen": weight})
        return offsets.where(
            _range_contains_any(positions, "_before_seen", "_before_seen + _own_seen")
        )

    def _offsets(self, amounts: Mapping[str, str]) -> DataFrame:
        """Return each slice's subtotal, the sum of the preceding slices and the group total."""
        slice_order = Timeline(SLICE_COL, self.by)
        offset_exprs = {}
        for name in amounts:
            preceding_sum = f"sum(_own_{name}) {slice_order.rows(None, -1)}"
            offset_exprs[f"_before_{name}"] = f"coalesce({preceding_sum}, 0)"
            offset_exprs[f"{name}_end"] = f"sum(_own_{name}) {slice_order.whole}"
        sum_exprs = {
            f"_own_{name}": f"sum({amount})" for name, amount in amounts.items()
        }
        slice_totals = self.slices.groupBy(*self.by, SLICE_COL).agg(
            *to_aliased_columns(**sum_exprs)
        )
        return slice_totals.select("*", *to_aliased_columns(**offset_exprs))

    def _accumulate(self, amounts: Mapping[str, str], offsets: DataFrame) -> DataFrame:
        slice_window = (
            Window.partitionBy(*self.by, SLICE_COL)
            .orderBy(*self.order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running_cols = [
            (expr(f"sum({amount})").over(slice_window) + col(f"_before_{name}")).alias(
                name
            )
            for name, amount in amounts.items()
        ]
        joined_df = join_group_totals(
            self.slices, materialize(offsets), [*self.by, SLICE_COL]
        )
        return joined_df.select(
            *self.rows.columns, *running_cols, *(f"{name}_end" for name in amounts)
        )


def sort_rows(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> SortedRows:
    """Range-partition rows on ``order_by``, which must be unique within each ``by`` group.

    A unique tiebreaker column also lets a long run of equal values be split across slices.
    Materializing the slices fixes their boundaries, which Spark would otherwise resample per pass.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by).withColumn(
        SLICE_COL, spark_partition_id()
    )
    return SortedRows(materialize(partitioned_df), order_by, by)


def _range_contains_any(positions: Sequence[str], start: str, end: str) -> str:
    return " OR ".join(
        f"({start} <= {position} AND {position} < {end})" for position in positions
    )
