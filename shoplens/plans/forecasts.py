"""Forecast jobs: train on earlier history, validate on the holdout period and write the results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoplens.features.daily import (
    DATE_COL,
    materialize_daily_features,
    get_predictor_columns,
)
from shoplens.forecasting import ensemble, horizon
from shoplens.forecasting.fitting import compute_forecast_metrics
from shoplens.forecasting.monthly import forecast_monthly_revenue
from shoplens.forecasting.next_day import NextDayModel, rank_feature_importance
from shoplens.functions.calendar import build_date_range
from shoplens.functions.expressions import literal, to_aliased_columns
from shoplens.functions.frames import create_literal_df, merge_scalar_aggregates
from shoplens.functions.joins import lookup, join_group_totals
from shoplens.operators.sales import (
    daily_sales,
    filter_through_date,
    filter_delivered_orders,
    build_sales_lines,
)
from shoplens.periods import FORECAST_DAYS, HISTORY_END, TRAIN_END
from shoplens.plans.outputs import resolve_output_folder
from shoplens.sources.dataset import load_dataset
from shoplens.sources.files import store_table, table_path, write_csv
from shoplens.sources.filesystem import join_path
from shoplens.sources.scratch import materialize, scratch_scope

VALIDATION_ERRORS_TABLE = "validation_errors"
ONE_DAY = timedelta(days=1)


@scratch_scope()
def revenue_forecast(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    train_end: date = TRAIN_END,
    history_end: date = HISTORY_END,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast daily revenue and cost for the days after ``history_end``, with a backtest.

    The ``validation`` rows come from a model trained through ``train_end``, and the ``test`` rows
    from one retrained on the full history. The job writes the validation error metrics and exports
    the test rows to ``forecast.csv``.
    """
    folder = resolve_output_folder(spark, raw_dir, output_dir, "forecast")
    calendar = _build_planning_calendar(
        spark, raw_dir, train_end, history_end + timedelta(days)
    )
    forecasts = ensemble.blend_forecasts(
        calendar, [(horizon.build_seasonal_model(), 1.0)], train_end, history_end
    )
    return _write_forecasts(forecasts, folder, ["forecast_revenue"]).drop(
        "seasonal_revenue"
    )


@scratch_scope()
def tuned_forecast_ensemble(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    train_end: date = TRAIN_END,
    history_end: date = HISTORY_END,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast like ``revenue_forecast``, with an ensemble of tree, seasonal and autoregressive models.

    Hyperparameters and weights are tuned on years before ``train_end``, so the validation rows are
    an out-of-sample test of the whole procedure. Each member's revenue forecast is returned with the
    ensemble's, and the scores of all candidates are written to ``tuning.parquet``.
    """
    folder = resolve_output_folder(spark, raw_dir, output_dir, "ensemble")
    calendar = _build_planning_calendar(
        spark, raw_dir, train_end, history_end + timedelta(days)
    )
    trials = ensemble.tune_ensemble(
        calendar, train_end, ensemble.get_default_candidates()
    )
    scores = create_literal_df(
        spark,
        [
            (model.family, model.settings, rmse, weight)
            for model, rmse, weight in trials
        ],
        "family string, settings string, rmse double, weight double",
    )
    store_table(scores.coalesce(1), table_path(folder, "tuning"))
    members = [(model, weight) for model, _, weight in trials if weight]
    forecasts = ensemble.blend_forecasts(calendar, members, train_end, history_end)
    member_forecast_cols = [f"{model.family}_revenue" for model, _ in members]
    return _write_forecasts(
        forecasts, folder, ["forecast_revenue", *member_forecast_cols]
    )


@scratch_scope()
def next_day_revenue_model(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    train_end: date = TRAIN_END,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Train and save a one-day-ahead revenue model, and return its validation predictions.

    The baseline is the revenue from a week earlier. Error metrics are written for both.
    """
    folder = resolve_output_folder(spark, raw_dir, output_dir, "next-day")
    train_df, validation_df = _split_feature_table(
        spark, raw_dir, train_end, history_end
    )
    NextDayModel.fit(train_df, get_predictor_columns(train_df)).save(
        spark, join_path(folder, "model")
    )
    predictions = NextDayModel.load(spark, join_path(folder, "model")).predict(
        validation_df
    )
    date_spine = build_date_range(spark, train_end + ONE_DAY, history_end, DATE_COL)
    daily_predictions = date_spine.join(predictions, DATE_COL, "left").select(
        *to_aliased_columns(
            forecast_date=DATE_COL,
            actual_revenue="coalesce(revenue, 0)",
            baseline_revenue="coalesce(revenue_lag_7, 0)",
            predicted_revenue="coalesce(predicted_revenue, 0)",
        )
    )
    result = store_table(daily_predictions, table_path(folder, "predictions"))
    actual_cols = dict.fromkeys(
        ("predicted_revenue", "baseline_revenue"), "actual_revenue"
    )
    store_table(
        compute_forecast_metrics(result, **actual_cols),
        table_path(folder, VALIDATION_ERRORS_TABLE),
    )
    return result


@scratch_scope()
def forecast_feature_importance(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    train_end: date = TRAIN_END,
    history_end: date = HISTORY_END,
    keep_share: float = 0.8,
) -> DataFrame:
    """Rank the next-day model's features by importance and prune the least important.

    Selects the top features whose cumulative importance reaches ``keep_share``, and saves a model
    refitted on them. Every row includes the validation RMSE before and after pruning.
    """
    folder = resolve_output_folder(spark, raw_dir, output_dir, "importance")
    train_df, validation_df = _split_feature_table(
        spark, raw_dir, train_end, history_end
    )
    full_model = NextDayModel.fit(train_df, get_predictor_columns(train_df))
    ranked_features = materialize(
        rank_feature_importance(full_model.contributions(train_df), keep_share)
    )
    selected_features = [
        row.feature
        for row in ranked_features.where("is_kept").select("feature").collect()
    ]
    pruned_model = NextDayModel.fit(train_df, sorted(selected_features))
    pruned_model.save(spark, join_path(folder, "model"))
    rmse_dfs = [
        compute_forecast_metrics(
            model.predict(validation_df), predicted_revenue="revenue"
        ).selectExpr(f"rmse AS {name}")
        for name, model in (
            ("rmse_all_features", full_model),
            ("rmse_kept_features", pruned_model),
        )
    ]
    report = join_group_totals(ranked_features, merge_scalar_aggregates(*rmse_dfs))
    return store_table(report, table_path(folder, "feature_importance"))


def category_region_forecast(
    spark: SparkSession, raw_dir: str, train_end: date = TRAIN_END, months: int = 12
) -> DataFrame:
    """Forecast monthly delivered revenue per category and region, and join the actuals."""
    dataset = load_dataset(spark, raw_dir)
    keys = ["category", "region"]
    delivered_orders = filter_delivered_orders(dataset.shop_orders, through=None).where(
        "order_date IS NOT NULL"
    )
    orders = lookup(
        delivered_orders, dataset.postal_areas.select("zip", "region"), "zip", "inner"
    )
    actuals = materialize(
        build_sales_lines(
            dataset.order_items, orders, dataset.products, carry=["region"]
        )
        .dropna(subset=keys)
        .groupBy(*keys, *to_aliased_columns(month_start="trunc(order_date, 'month')"))
        .agg(*to_aliased_columns(revenue="sum(revenue)"))
    )
    forecast = forecast_monthly_revenue(actuals, keys, train_end, months)
    return forecast.join(actuals, [*keys, "month_start"], "left").selectExpr(
        *keys,
        "month_start",
        "double(coalesce(revenue, 0)) AS actual_revenue",
        "forecast_revenue",
    )


def _build_planning_calendar(
    spark: SparkSession, raw_dir: str, train_end: date, forecast_end: date
) -> DataFrame:
    dataset = load_dataset(spark, raw_dir)
    return horizon.build_planning_calendar(
        daily_sales(dataset), dataset.promotions, train_end + ONE_DAY, forecast_end
    )


def _write_forecasts(
    forecasts: DataFrame, folder: str, revenue_columns: Sequence[str]
) -> DataFrame:
    forecasts = store_table(forecasts, table_path(folder, "predictions"))
    actual_cols = dict.fromkeys(revenue_columns, "actual_revenue") | {
        "forecast_cogs": "actual_cogs"
    }
    test_df = forecasts.where("split_name = 'test'").select(
        *to_aliased_columns(
            Date="forecast_date", Revenue="forecast_revenue", COGS="forecast_cogs"
        )
    )
    store_table(
        compute_forecast_metrics(forecasts, **actual_cols),
        table_path(folder, VALIDATION_ERRORS_TABLE),
    )
    sorted_df = test_df.coalesce(1).sortWithinPartitions("Date")
    write_csv(sorted_df, table_path(folder, "forecast", "csv"))
    return forecasts


def _split_feature_table(
    spark: SparkSession, raw_dir: str, train_end: date, history_end: date
) -> tuple[DataFrame, DataFrame]:
    """Split the feature table into training (all days through ``train_end``) and validation sets."""
    features = materialize_daily_features(
        load_dataset(spark, raw_dir), history_end, prolong=True
    )
    return filter_through_date(features, DATE_COL, train_end), features.where(
        f"{DATE_COL} > {literal(train_end)}"
    )
