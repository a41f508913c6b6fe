"""Select and blend long-horizon forecast models based on backtest performance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoplens.features.daily import DATE_COL
from shoplens.forecasting.horizon import (
    TARGETS,
    ForecastDataset,
    ShapeModel,
    build_autoregressive_model,
    build_seasonal_model,
    build_random_forest_model,
)
from shoplens.functions.expressions import literal, to_aliased_columns
from shoplens.functions.frames import union_by_name
from shoplens.session import run_concurrently
from shoplens.sources.scratch import materialize

FOLD_DURATION = timedelta(days=365)


class Trial(NamedTuple):
    """A candidate model, its cross-validation RMSE and its ensemble weight (0 if not selected)."""

    model: ShapeModel
    rmse: float
    weight: float


def get_default_candidates() -> list[ShapeModel]:
    """Return a low- and a high-complexity candidate for each of the three model families."""
    return [
        *(build_random_forest_model(depth) for depth in (4, 7)),
        *(build_seasonal_model(harmonics) for harmonics in (3, 8)),
        *(build_autoregressive_model(penalty) for penalty in (0.5, 0.01)),
    ]


def tune_ensemble(
    calendar_df: DataFrame,
    train_end: date,
    candidates: Sequence[ShapeModel],
    num_folds: int = 2,
) -> list[Trial]:
    """Backtest the candidates on revenue for the last ``num_folds`` years before ``train_end``.

    Each fold trains only on data before its validation year. The best candidate in each family
    joins the ensemble, weighted by the inverse of its mean squared error.
    """
    spark = calendar_df.sparkSession
    cutoffs = [train_end - FOLD_DURATION * fold for fold in range(1, num_folds + 1)]
    dataset_tasks = {
        cutoff: partial(ForecastDataset.at, calendar_df, "revenue", cutoff)
        for cutoff in cutoffs
    }
    datasets = run_concurrently(spark, dataset_tasks)
    forecast_tasks = {
        (index, cutoff): partial(datasets[cutoff].forecast, model)
        for (index, model), cutoff in product(enumerate(candidates), cutoffs)
    }
    forecasts_df = union_by_name(
        df.where(f"{DATE_COL} <= {literal(cutoff + FOLD_DURATION)}").selectExpr(
            "*", f"{index} AS candidate"
        )
        for (index, cutoff), df in run_concurrently(spark, forecast_tasks).items()
    )
    # Cast to single precision to drop the trailing digits, which depend on summation order.
    scores_df = (
        forecasts_df.join(calendar_df.select(DATE_COL, "revenue"), DATE_COL)
        .groupBy("candidate")
        .agg(*to_aliased_columns(rmse="float(sqrt(avg(pow(forecast - revenue, 2))))"))
    )
    rmse_by_index = dict.fromkeys(range(len(candidates)), 0.0) | dict(
        scores_df.collect()
    )

    best_by_family: dict[str, int] = {}
    for index in sorted(rmse_by_index, key=rmse_by_index.get):
        best_by_family.setdefault(candidates[index].family, index)
    inverse_mse = {
        index: 1 / max(rmse_by_index[index], 1e-9) ** 2
        for index in best_by_family.values()
    }
    return [
        Trial(
            model,
            rmse_by_index[index],
            inverse_mse.get(index, 0) / sum(inverse_mse.values()),
        )
        for index, model in enumerate(candidates)
    ]


def blend_forecasts(
    calendar_df: DataFrame,
    members: Sequence[tuple[ShapeModel, float]],
    train_end: date,
    history_end: date,
) -> DataFrame:
    """Return the weighted ensemble forecast of revenue and COGS for each day after ``train_end``.

    Days through ``history_end`` form the ``validation`` split, forecast from ``train_end``. Later
    days form the ``test`` split, forecast from ``history_end``. The result also includes the
    revenue forecast of each ensemble member (one per family).
    """
    spark = calendar_df.sparkSession
    is_historical = f"{DATE_COL} <= {literal(history_end)}"
    split_filters = {train_end: is_historical, history_end: f"NOT {is_historical}"}
    dataset_tasks = {
        key: partial(ForecastDataset.at, calendar_df, *key)
        for key in product(TARGETS, split_filters)
    }
    datasets = run_concurrently(spark, dataset_tasks)
    forecast_tasks = {
        (f"{model.family}_{target}", cutoff): partial(dataset.forecast, model)
        for model, _ in members
        for (target, cutoff), dataset in datasets.items()
    }
    forecast_dfs = [
        df.where(split_filters[cutoff]).withColumnRenamed("forecast", name)
        for (name, cutoff), df in run_concurrently(spark, forecast_tasks).items()
    ]
    actuals_df = calendar_df.where(
        f"{DATE_COL} > {literal(train_end)} AND {is_historical}"
    ).select(DATE_COL, *TARGETS)

    def build_weighted_sum(target: str) -> str:
        return " + ".join(
            f"{weight}D * max({model.family}_{target})" for model, weight in members
        )

    agg_columns = to_aliased_columns(
        split_name=f"IF({is_historical}, 'validation', 'test')",
        **{f"actual_{target}": f"max({target})" for target in TARGETS},
        **{f"forecast_{target}": build_weighted_sum(target) for target in TARGETS},
        **{
            f"{model.family}_revenue": f"max({model.family}_revenue)"
            for model, _ in members
        },
    )
    daily_df = (
        union_by_name([actuals_df, *forecast_dfs]).groupBy(DATE_COL).agg(*agg_columns)
    )
    return materialize(daily_df.withColumnRenamed(DATE_COL, "forecast_date"))
