"""Decorators that let a report read from a raw or cleaned data directory, or a loaded dataset."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.dataset import Dataset, load_dataset
from shoplens.sources.schemas import RAW_SCHEMAS

Report = Callable[..., DataFrame]


def report(compute: Report) -> Report:
    """Wrap ``compute(data, **options)`` as ``report(spark, data_dir, layer, **options)``.

    ``compute`` receives only the raw schema's columns, regardless of ``layer``. The undecorated
    function is exposed as the ``on`` attribute for callers that already have a dataset.
    """
    return _make_folder_report(compute, with_raw_columns)


def layer_report(compute: Report) -> Report:
    """Like ``report``, but pass ``compute`` every column stored in the layer."""
    return _make_folder_report(compute, lambda data: data)


def with_raw_columns(data: Dataset) -> Dataset:
    """Project each table onto its raw schema, dropping the flag columns added by cleaning.

    Merged order lines have no line number, so their ``line_no`` is null.
    """

    def select_raw_columns(name: str) -> DataFrame:
        df, schema = data[name], RAW_SCHEMAS.get(name)
        if schema is None or df.columns == schema.names:
            return df
        if name == "order_items" and "line_no" not in df.columns:
            df = df.selectExpr("*", "int(NULL) AS line_no")
        return df.select(schema.names)

    return Dataset({name: partial(select_raw_columns, name) for name in data})


def _make_folder_report(
    compute: Report, transform: Callable[[Dataset], Dataset]
) -> Report:
    def wrapper(
        spark: SparkSession, data_dir: str, layer: str = "raw", **options: object
    ) -> DataFrame:
        return compute(transform(load_dataset(spark, data_dir, layer)), **options)

    *common_params, _ = inspect.signature(wrapper).parameters.values()
    _, *report_params = inspect.signature(compute).parameters.values()
    keyword_params = [param.replace(kind=param.KEYWORD_ONLY) for param in report_params]
    wrapper = wraps(compute)(wrapper)
    wrapper.__signature__ = inspect.Signature(
        [*common_params, *keyword_params], return_annotation=DataFrame
    )
    wrapper.on = compute
    return wrapper
