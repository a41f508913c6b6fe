"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pytest import approx

from tests.made_up_shop import STORED_SCHEMAS

# Physical operators that perform a cross or nested-loop join, or run row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in STORED_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with floats equal to nine digits."""
    assert actual.column_names == expected.column_names
    for name in actual.column_names:
        assert actual[name].type == expected[name].type, name
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null() == expected[name].is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-7,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, using rounded float columns only as tiebreakers."""
    exact_cols, float_cols = {}, {}
    for name in table.column_names:
        if pa.types.is_floating(table[name].type):
            float_cols[name] = np.round(table[name].to_numpy(), 5)
        else:
            exact_cols[name] = table[name]
    sort_keys = pa.table(
        {**exact_cols, **float_cols, "_row": np.arange(table.num_rows)}
    )
    return table.take(
        sort_keys.sort_by([(name, "ascending") for name in sort_keys.column_names])[
            "_row"
        ]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the sorted rows match ``expected``, with floats equal to six digits."""
    assert collect_sorted_rows(df) == list(map(approx, expected))


def collect_column(df: DataFrame, column: str, by: str) -> list:
    """Collect the values of ``column``, ordered by the ``by`` column."""
    return [value for _, value in collect_sorted_rows(df, by, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
