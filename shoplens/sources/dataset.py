"""The shop's tables as a collection of lazily loaded DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import run_concurrently
from shoplens.sources import filesystem
from shoplens.sources.files import (
    MissingTableError,
    read_csv,
    read_parquet,
    table_path,
    write_csv,
)
from shoplens.sources.schemas import LAYER_SCHEMAS, REPORTED_SALES_SCHEMA

READERS = {"parquet": read_parquet, "csv": read_csv}


class Dataset(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames, accessed as ``data["payments"]`` or ``data.payments``.

    A table may be given as a loader function, which is called on first access. A job therefore
    lists files and validates schemas only for the tables it uses.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> None:
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        table = self._tables[name]
        if not isinstance(table, DataFrame):
            table = self._tables[name] = table()
        return table

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(f"The dataset has no table {name}")
        return self[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> Dataset:
        """Return a copy with the given tables replaced or added."""
        return Dataset({**self._tables, **tables})

    def create_views(self) -> None:
        """Register every table as a temporary view, for use in ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)


def load_dataset(
    spark: SparkSession,
    folder: str,
    layer: str = "raw",
    file_format: str | None = None,
    strict: bool = True,
    line_breaks: bool = True,
) -> Dataset:
    """Lazily load a folder of ``<table>.parquet`` or ``<table>.csv`` using the layer's schemas.

    If ``file_format`` is omitted, it is detected from the orders table. A missing table or column
    raises an error naming it when the table is first accessed. With ``strict=False``, schemas are
    not enforced and tables keep their source columns. If no CSV value contains a line break, pass
    ``line_breaks=False`` to skip an extra scan of large files.
    """
    if layer not in LAYER_SCHEMAS:
        raise ValueError(
            f"Unknown layer {layer!r}; choose from {', '.join(LAYER_SCHEMAS)}"
        )
    if not filesystem.exists(spark, folder):
        raise MissingTableError(
            f"The folder of the {layer} layer does not exist: {folder}"
        )
    file_format = file_format or _detect_format(spark, folder)
    if file_format not in READERS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(READERS)}"
        )
    schemas = dict(LAYER_SCHEMAS[layer])
    if filesystem.exists(spark, table_path(folder, "daily_sales", file_format)):
        schemas.setdefault("daily_sales", REPORTED_SALES_SCHEMA)

    def read_table(name: str) -> DataFrame:
        path = table_path(folder, name, file_format)
        options = {"line_breaks": line_breaks} if file_format == "csv" else {}
        return READERS[file_format](
            spark, path, schemas[name] if strict else None, **options
        )

    # Scratch tables backing a CSV table must live as long as the dataset, not just its first use.
    load_context = copy_context()
    return Dataset(
        {
            name: lambda name=name: load_context.copy().run(read_table, name)
            for name in schemas
        }
    )


def export_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each table as a folder of CSV files with headers, readable by ``load_dataset``."""
    write_actions = {
        name: partial(write_csv, df, table_path(folder, name, "csv"))
        for name, df in tables.items()
    }
    run_concurrently(spark, write_actions)


def _detect_format(spark: SparkSession, folder: str) -> str:
    for file_format in READERS:
        if filesystem.exists(spark, table_path(folder, "shop_orders", file_format)):
            return file_format
    return "parquet"
