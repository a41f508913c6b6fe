"""Jobs that audit the raw layer, write the cleaned layer and validate either one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.expressions import to_aliased_columns
from shoplens.functions.frames import union_with_label
from shoplens.operators import audit, profiling
from shoplens.operators.cleaning import clean_tables, build_cleaning_report
from shoplens.operators.validation import build_validation_report
from shoplens.plans.ingest import parsed_control_totals
from shoplens.plans.outputs import resolve_output_folder
from shoplens.session import run_concurrently
from shoplens.sources.dataset import Dataset, export_csv, load_dataset
from shoplens.sources.files import store_table, store_tables, table_path
from shoplens.sources.filesystem import join_path

VALIDATION_REPORT = "validation_report"

# A folder holds the cleaned layer in one format only, so a stale copy cannot shadow a newer one.
CLEANED_PURPOSE_BY_FORMAT = {"parquet": "cleaned", "csv": "cleaned-csv"}

# Metadata columns, and columns derived from others in the same row.
CONTROL_TOTAL_EXCLUDED_COLUMNS = (
    "loaded_at",
    "source_rows",
    "month_start",
    "gross_margin",
)


def audit_dataset(
    spark: SparkSession, raw_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Write the five audit reports for the raw tables and return their combined findings.

    Findings never fail the job, and the input is not modified.
    """
    raw = load_dataset(spark, raw_dir)
    audits = {
        "table_overview": profiling.table_overview(raw),
        "column_profile": profiling.column_profile(raw),
        "key_integrity": audit.key_integrity_audit(raw),
        "business_rules": audit.business_rule_audit(raw),
        "chronology": audit.chronology_audit(raw),
    }
    stored_audits = store_tables(
        spark, audits, resolve_output_folder(spark, raw_dir, report_dir, "audit")
    )

    def select_findings(
        audit_name: str, subject_expr: str, count_col: str, condition: str = "true"
    ) -> DataFrame:
        return (
            stored_audits[audit_name]
            .where(condition)
            .select(*to_aliased_columns(subject=subject_expr, findings=count_col))
        )

    qualified_column = "concat(table_name, '.', column_name)"
    sections = {
        "duplicate_rows": select_findings(
            "table_overview", "table_name", "duplicate_rows", "table_name <> 'TOTAL'"
        ),
        "missing_values": select_findings(
            "column_profile", qualified_column, "null_count", "null_count > 0"
        ),
        "primary_key": select_findings(
            "key_integrity", qualified_column, "bad_rows", "check_type = 'primary'"
        ),
        "foreign_key": select_findings(
            "key_integrity", qualified_column, "bad_keys", "check_type = 'foreign'"
        ),
        "business_rule": select_findings("business_rules", "rule_name", "violations"),
        "chronology": select_findings("chronology", "step", "out_of_order"),
    }
    return union_with_label("section", sections)


def write_cleaned_layer(
    spark: SparkSession, raw: Dataset, cleaned_dir: str, file_format: str = "parquet"
) -> Dataset:
    """Write all thirteen tables of the cleaned layer and return them as read back from storage."""
    if file_format == "csv":
        export_csv(spark, clean_tables(raw), cleaned_dir)
        return load_dataset(spark, cleaned_dir, "cleaned", file_format)
    return Dataset(store_tables(spark, clean_tables(raw), cleaned_dir))


def clean_dataset(
    spark: SparkSession,
    raw_dir: str,
    cleaned_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write a self-contained cleaned layer and report the rows affected by each rule.

    The output is Parquet or CSV. The job is idempotent: the raw layer is not modified, and a rerun
    overwrites the cleaned tables with the same rows.
    """
    if file_format not in CLEANED_PURPOSE_BY_FORMAT:
        raise ValueError(f"Unknown format {file_format!r}; choose parquet or csv")
    raw = load_dataset(spark, raw_dir)
    folder = resolve_output_folder(
        spark, raw_dir, cleaned_dir, CLEANED_PURPOSE_BY_FORMAT[file_format]
    )
    return build_cleaning_report(
        raw, write_cleaned_layer(spark, raw, folder, file_format)
    )


def export_cleaned_csv(
    spark: SparkSession, raw_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Export the cleaned layer as CSV and return control totals computed from the written files."""
    folder = resolve_output_folder(
        spark, raw_dir, csv_dir, CLEANED_PURPOSE_BY_FORMAT["csv"]
    )
    cleaned = write_cleaned_layer(spark, load_dataset(spark, raw_dir), folder, "csv")
    return parsed_control_totals(spark, cleaned, skip=CONTROL_TOTAL_EXCLUDED_COLUMNS)


def validate_layer(spark: SparkSession, layer_dir: str, raw_dir: str) -> DataFrame:
    """Run the post-cleaning checks on a stored layer and return one row per check.

    Schemas are not enforced on load, so a missing column fails only the checks that use it.
    """
    layer = load_dataset(spark, layer_dir, "cleaned", strict=False)
    return build_validation_report(spark, layer, load_dataset(spark, raw_dir))


def validate_dataset(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the data, then validate the raw and cleaned layers for a before-and-after comparison."""
    folder = resolve_output_folder(spark, raw_dir, output_dir, "validation")
    layer_dirs = {"cleaned": join_path(folder, "cleaned"), "raw": raw_dir}
    write_cleaned_layer(spark, load_dataset(spark, raw_dir), layer_dirs["cleaned"])
    tasks = {
        name: partial(validate_layer, spark, path, raw_dir)
        for name, path in layer_dirs.items()
    }
    report = union_with_label("layer", run_concurrently(spark, tasks)).coalesce(1)
    stored_report = store_table(report, table_path(folder, VALIDATION_REPORT))
    return stored_report.select("layer", "check_id", "value", "passed")
