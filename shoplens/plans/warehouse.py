"""Building the marts, alone or as the last stage of a full warehouse refresh."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.expressions import literal, to_aliased_columns
from shoplens.functions.frames import select_for_report, union_by_name
from shoplens.operators import fulfilment, marts
from shoplens.operators.sales import GROSS_REVENUE_SQL
from shoplens.plans.layers import VALIDATION_REPORT, validate_layer, write_cleaned_layer
from shoplens.plans.outputs import resolve_output_folder, validate_output_names
from shoplens.session import run_concurrently
from shoplens.sources import filesystem
from shoplens.sources.dataset import Dataset, load_dataset
from shoplens.sources.files import load_stored_table, store_table, table_path
from shoplens.sources.schemas import CLEANED_SCHEMAS
from shoplens.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

MARTS: dict[str, Callable[[Dataset], DataFrame]] = {
    "transaction_master": marts.transaction_master,
    "returns_enriched": marts.returns_enriched,
    "reviews_enriched": marts.reviews_enriched,
    "daily_summary": marts.daily_summary,
}
ROW_LEVEL_MARTS = ("transaction_master", "returns_enriched", "reviews_enriched")

# How each output that carries revenue states it, for reconciling the stages.
REVENUE_EXPR_BY_TABLE = {
    "order_items": GROSS_REVENUE_SQL,
    "daily_sales": "revenue",
    "transaction_master": GROSS_REVENUE_SQL,
    "daily_summary": "revenue",
}


def store_mart(data: Dataset, name: str, marts_dir: str) -> DataFrame:
    """Build one mart in place of its earlier build, and return it as stored.

    The line mart is partitioned by order year and sorted by date, so that queries on recent days
    skip the rest. The daily mart is one small file in date order.
    """
    rows = MARTS[name](data)
    path = table_path(marts_dir, name)
    if name == "daily_summary":
        rows = rows.repartition(1).sortWithinPartitions("sales_date")
    if name == "transaction_master":
        by_date = rows.sortWithinPartitions("order_year", "order_date")
        return store_table(by_date, path, ["order_year"])
    return store_table(rows, path)


@scratch_scope()
def store_marts(
    spark: SparkSession,
    data: Dataset,
    marts_dir: str,
    names: Sequence[str] = tuple(MARTS),
) -> dict[str, DataFrame]:
    """Build several marts at the same time; the line mart shares its orders with the row marts."""
    if (
        "transaction_master" in names
        and len(set(names).intersection(ROW_LEVEL_MARTS)) > 1
    ):
        data = marts.materialize_bucketed_orders(data)
    return run_concurrently(
        spark, {name: partial(store_mart, data, name, marts_dir) for name in names}
    )


def load_mart(spark: SparkSession, marts_dir: str, name: str) -> DataFrame:
    """Read a stored mart by name."""
    validate_output_names("mart", [name], MARTS)
    return load_stored_table(spark, table_path(marts_dir, name))


def build_marts(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    names: Sequence[str] = tuple(MARTS),
    layer: str = "raw",
) -> DataFrame:
    """Build all marts or the named ones from a layer, and return their control totals."""
    validate_output_names("mart", names, MARTS)
    data = load_dataset(spark, data_dir, layer)
    folder = resolve_output_folder(spark, data_dir, marts_dir, "marts")
    return marts.summarize_marts(store_marts(spark, data, folder, names))


def transaction_master(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Build and return the mart of order lines with everything known about each."""
    return _build_single_mart(spark, raw_dir, marts_dir, "transaction_master")


def returns_enriched(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Build and return the mart of returns with their order, buyer, place and product."""
    return _build_single_mart(spark, raw_dir, marts_dir, "returns_enriched")


def reviews_enriched(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Build and return the mart of reviews with their order, author, place and product."""
    return _build_single_mart(spark, raw_dir, marts_dir, "reviews_enriched")


def daily_summary(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Build and return the mart with the whole business on one row per day."""
    return _build_single_mart(spark, raw_dir, marts_dir, "daily_summary")


def after_sales_scorecard(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Build the three row marts, and show returns and ratings per product, region and age group."""
    folder = resolve_output_folder(spark, raw_dir, marts_dir, "marts")
    store_marts(spark, load_dataset(spark, raw_dir), folder, ROW_LEVEL_MARTS)
    return scorecard_from_marts(spark, folder)


def scorecard_from_marts(spark: SparkSession, marts_dir: str) -> DataFrame:
    """From stored marts: which products, regions and age groups return most, why, and ratings."""
    stored = (load_mart(spark, marts_dir, name) for name in ROW_LEVEL_MARTS)
    return select_for_report(fulfilment.build_after_sales_scorecard(*stored))


def refresh_warehouse(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Clean, validate, then build the marts from the cleaned layer; return a row per output.

    A failed check is reported but does not stop the marts. Every stage replaces its own tables, so
    a run that was stopped at any point can simply be repeated. Given the same ``run_id``, the
    repeat skips the stages that had finished.
    """
    folder = resolve_output_folder(spark, raw_dir, warehouse_dir, "warehouse")
    cleaned_dir, marts_dir = (
        resolve_output_folder(
            spark, raw_dir, filesystem.join_path(folder, layer), layer
        )
        for layer in ("cleaned", "marts")
    )
    report_path = table_path(folder, VALIDATION_REPORT)

    def clean() -> None:
        write_cleaned_layer(spark, load_dataset(spark, raw_dir), cleaned_dir)

    def validate() -> None:
        store_table(
            validate_layer(spark, cleaned_dir, raw_dir).coalesce(1), report_path
        )

    def build() -> None:
        store_marts(spark, load_dataset(spark, cleaned_dir, "cleaned"), marts_dir)

    _run_stages(
        spark,
        filesystem.join_path(folder, "_progress"),
        run_id,
        [clean, validate, build],
    )

    failures = load_stored_table(spark, report_path).where("NOT passed")
    outputs = [
        *(
            _summarize_output(
                "clean", name, load_stored_table(spark, table_path(cleaned_dir, name))
            )
            for name in CLEANED_SCHEMAS
        ),
        _summarize_output("validate", "failed_checks", failures),
        *(
            _summarize_output("marts", name, load_mart(spark, marts_dir, name))
            for name in MARTS
        ),
    ]
    return union_by_name(outputs)


def _run_stages(
    spark: SparkSession,
    progress_file: str,
    run_id: str | None,
    stages: Sequence[Callable[[], None]],
) -> None:
    """Run stages in order, noting after each how far this run has come.

    The note is claimed before anything is written, so an older run cannot be resumed on top of a
    newer one's tables.
    """

    def note(finished: int) -> None:
        filesystem.write_text(
            spark, progress_file, f"{finished} stages of {run_id or ''}"
        )

    skipped = 0
    if run_id and filesystem.exists(spark, progress_file):
        count, _, owner = filesystem.read_text(spark, progress_file).partition(
            " stages of "
        )
        skipped = int(count) if owner == run_id else 0
    note(skipped)
    for number, stage in enumerate(stages[skipped:], start=skipped + 1):
        logger.info("Stage %d of %d: %s", number, len(stages), stage.__name__)
        stage()
        note(number)


def _summarize_output(stage: str, name: str, rows: DataFrame) -> DataFrame:
    revenue = (
        f"sum({REVENUE_EXPR_BY_TABLE[name]})"
        if name in REVENUE_EXPR_BY_TABLE
        else "NULL"
    )
    return rows.select(
        *to_aliased_columns(
            stage=literal(stage),
            output_name=literal(name),
            row_count="count(*)",
            revenue=f"double({revenue})",
        )
    )


def _build_single_mart(
    spark: SparkSession, raw_dir: str, marts_dir: str | None, name: str
) -> DataFrame:
    raw = load_dataset(spark, raw_dir)
    return select_for_report(
        store_mart(raw, name, resolve_output_folder(spark, raw_dir, marts_dir, "marts"))
    )
