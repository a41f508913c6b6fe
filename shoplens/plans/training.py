"""Jobs that prepare modelling data: the temporal train/validation split and the feature table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplens.features.catalogue import feature_catalogue
from shoplens.features.daily import (
    DATE_COL,
    WARMUP_DAYS,
    build_daily_features,
    drop_warmup,
    unpivot_features,
)
from shoplens.functions.expressions import literal, to_aliased_columns
from shoplens.functions.frames import union_by_name
from shoplens.operators import sales
from shoplens.periods import TRAIN_END, VALIDATION_START
from shoplens.plans.outputs import resolve_output_folder
from shoplens.session import run_concurrently
from shoplens.sources.dataset import load_dataset
from shoplens.sources.files import store_table, store_tables, table_path, write_csv
from shoplens.sources.filesystem import join_path
from shoplens.sources.scratch import scratch_scope

# Date column of each table in the split; tables not listed here use their order's date.
SPLIT_DATE_COLUMNS = {
    "shop_orders": "order_date",
    "customers": "signup_date",
    "web_traffic": "traffic_date",
    "inventory": "snapshot_date",
}


def temporal_split(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    train_end: date = TRAIN_END,
    validation_start: date = VALIDATION_START,
) -> DataFrame:
    """Write the ``train`` and ``validation`` tables and return their row counts and date ranges."""
    splits = sales.temporal_split(
        load_dataset(spark, raw_dir), train_end, validation_start
    )
    folder = resolve_output_folder(spark, raw_dir, output_dir, "split")
    write_tasks = {
        split: partial(store_tables, spark, tables, join_path(folder, split))
        for split, tables in splits.items()
    }
    return union_by_name(
        _summarize_split(split, name, df)
        for split, tables in run_concurrently(spark, write_tasks).items()
        for name, df in tables.items()
    )


@scratch_scope()
def export_feature_table(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    train_end: date = TRAIN_END,
    warmup_days: int = WARMUP_DAYS,
) -> DataFrame:
    """Export the wide training table as ``daily_features.csv``, and return it.

    The warm-up days are dropped only after lags and windows have seen them. The table before that
    is stored as ``all_days.parquet``, and each feature's family and nulls as ``features.parquet``.
    """
    folder = resolve_output_folder(spark, raw_dir, output_dir, "features")
    features = build_daily_features(load_dataset(spark, raw_dir), train_end)
    all_days_df = store_table(features, table_path(folder, "all_days"))
    training_df = drop_warmup(all_days_df, warmup_days)
    sorted_df = training_df.coalesce(1).sortWithinPartitions(DATE_COL)
    catalogue = feature_catalogue(all_days_df, warmup_days)
    write_tasks = {
        "export": partial(
            write_csv, sorted_df, table_path(folder, "daily_features", "csv")
        ),
        "catalogue": partial(store_table, catalogue, table_path(folder, "features")),
    }
    run_concurrently(spark, write_tasks)
    return training_df


def forecast_feature_table(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    train_end: date = TRAIN_END,
    warmup_days: int = WARMUP_DAYS,
) -> DataFrame:
    """Export the wide training table and return it unpivoted to one row per day and feature.

    The wide table has a column per category and segment, whereas the long format has a fixed
    schema.
    """
    return unpivot_features(
        export_feature_table(spark, raw_dir, output_dir, train_end, warmup_days)
    )


def _summarize_split(split: str, name: str, df: DataFrame) -> DataFrame:
    date_col = SPLIT_DATE_COLUMNS.get(name, "order_date")
    return df.select(
        *to_aliased_columns(
            table_name=literal(name),
            split_name=literal(split),
            row_count="count(*)",
            first_date=f"min({date_col})",
            last_date=f"max({date_col})",
        )
    )
