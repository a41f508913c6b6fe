"""Feature vector assembly and evaluation metrics shared by the forecasting models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit, transform

from shoplens.functions.expressions import (
    literal,
    to_aliased_columns,
    quoted,
    safe_divide,
)


def assemble_feature_vector(rows: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column for Spark ML, filling nulls with 0."""
    # Some column names are derived from product labels, so avoid interpolating them into SQL.
    feature_array = array(*map(quoted, predictors)).cast("array<double>")
    filled_array = transform(feature_array, lambda value: coalesce(value, lit(0.0)))
    return rows.withColumn("features", array_to_vector(filled_array))


def compute_forecast_metrics(rows: DataFrame, **actual_by_forecast: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared for each ``forecast_column="actual_column"`` keyword."""
    stack_args = ", ".join(
        f"{literal(name)}, {name}, {actual}"
        for name, actual in actual_by_forecast.items()
    )
    mse = "avg(pow(predicted - actual, 2))"
    return (
        rows.selectExpr(
            f"stack({len(actual_by_forecast)}, {stack_args}) AS (forecast, predicted, actual)"
        )
        .where("actual IS NOT NULL")
        .groupBy("forecast")
        .agg(
            *to_aliased_columns(
                n="count(*)",
                rmse=f"sqrt({mse})",
                mae="avg(abs(predicted - actual))",
                r2=f"1 - {safe_divide(mse, 'var_pop(actual)')}",
            )
        )
    )
