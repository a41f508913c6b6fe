from datetime import date
from functools import partial
from pathlib import Path

import pandas as pd
import pytest

from shoplens import cli, load_dataset
from shoplens.plans import dashboard, forecasts, layers, publishing, training, warehouse
from shoplens.sources import scratch
from shoplens.streaming.backfill import incremental_sales_upsert
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.made_up_shop import DIRTY_SHOP, write_shop


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    data_dir = write_shop(tmp_path_factory.mktemp("raw"), DIRTY_SHOP)
    mtimes = get_file_mtimes(data_dir)
    yield data_dir
    assert get_file_mtimes(data_dir) == mtimes, "a job changed the raw layer"


@pytest.fixture(scope="module")
def refreshed(spark, raw_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warehouse")
    return output_dir, collect_sorted_rows(
        warehouse.refresh_warehouse(spark, raw_dir, str(output_dir))
    )


def test_marts_are_built_from_cleaned_layer(spark, refreshed):
    output_dir, report = refreshed
    assert ("validate", "failed_checks", 0, None) in report
    assert ("marts", "transaction_master", 2, 25) in report
    assert ("marts", "daily_summary", 2, 27) in report
    lines_df = warehouse.load_mart(
        spark, str(output_dir / "marts"), "transaction_master"
    )
    sunday = date(2020, 1, 5)
    assert collect_sorted_rows(lines_df, "order_dow", "customer_signup_date") == [
        (0, sunday),
        (2, sunday),
    ]
    assert "PartitionFilters: [isnotnull(order_year" in get_physical_plan(
        lines_df.where("order_year = 2020")
    )


def test_daily_mart_uses_only_previous_month_closing_stock(spark, refreshed):
    daily_df = warehouse.load_mart(spark, str(refreshed[0] / "marts"), "daily_summary")
    assert collect_sorted_rows(daily_df, "inv_total_stock") == [(None,), (None,)]


def test_failed_refresh_resumes_and_skips_completed_stages(
    spark, raw_dir, refreshed, tmp_path, monkeypatch
):
    def build_failing_mart(data):
        return data.order_items.selectExpr(
            "string(raise_error('made-up outage')) AS never"
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setitem(warehouse.MARTS, "reviews_enriched", build_failing_mart)
        warehouse.refresh_warehouse(spark, raw_dir, str(tmp_path), run_id="monday")
    with pytest.raises(FileNotFoundError):
        warehouse.load_mart(spark, str(tmp_path / "marts"), "reviews_enriched")

    cleaned_mtimes = get_file_mtimes(tmp_path / "cleaned")
    resumed_df = warehouse.refresh_warehouse(
        spark, raw_dir, str(tmp_path), run_id="monday"
    )
    assert collect_sorted_rows(resumed_df) == refreshed[1]
    assert get_file_mtimes(tmp_path / "cleaned") == cleaned_mtimes

    rerun_df = warehouse.refresh_warehouse(
        spark, raw_dir, str(tmp_path), run_id="tuesday"
    )
    assert collect_sorted_rows(rerun_df) == refreshed[1]
    assert get_file_mtimes(tmp_path / "cleaned") != cleaned_mtimes


def test_rebuilding_one_mart_leaves_others_unchanged(spark, refreshed):
    cleaned_dir = refreshed[0] / "cleaned"
    marts_dir = refreshed[0] / "marts"
    mtimes = {
        name: get_file_mtimes(marts_dir / f"{name}.parquet") for name in warehouse.MARTS
    }
    totals_df = warehouse.build_marts(
        spark, str(cleaned_dir), str(marts_dir), ["daily_summary"], "cleaned"
    )
    assert collect_sorted_rows(totals_df, "mart", "row_count", "total_revenue") == [
        ("daily_summary", 2, 27)
    ]
    changed = [
        name
        for name in mtimes
        if get_file_mtimes(marts_dir / f"{name}.parquet") != mtimes[name]
    ]
    assert changed == ["daily_summary"]


def test_rejects_unknown_mart_before_writing(spark, raw_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown mart sales"):
        warehouse.build_marts(spark, raw_dir, str(tmp_path), ["daily_summary", "sales"])
    assert not get_file_mtimes(tmp_path)


def test_rejects_output_dir_with_unrelated_data(spark, raw_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="holds other data"):
        layers.clean_dataset(spark, raw_dir, str(tmp_path))


def test_job_cannot_overwrite_output_of_another_job(spark, raw_dir, refreshed):
    with pytest.raises(ValueError, match="holds other data"):
        dashboard.prepare_dashboard_data(spark, raw_dir, str(refreshed[0] / "cleaned"))


def test_cleaning_cannot_overwrite_raw_layer(spark, raw_dir):
    with pytest.raises(ValueError, match="overwrite the input"):
        layers.clean_dataset(spark, raw_dir, raw_dir)


def test_dashboard_tables_are_stored_by_name_and_overwritten(
    spark, raw_dir, unruly_dir, tmp_path
):
    for source_dir in (unruly_dir, raw_dir):
        dashboard.prepare_dashboard_data(spark, source_dir, str(tmp_path))
    tables = dashboard.load_dashboard_data(spark, str(tmp_path))
    assert len(tables) == 6
    assert collect_sorted_rows(tables.customers, "true_signup_date") == [
        (date(2020, 1, 5),)
    ]


def test_temporal_split_respects_cutoff_dates_and_preserves_columns(
    spark, raw_dir, tmp_path
):
    training.temporal_split(
        spark, raw_dir, str(tmp_path), date(2020, 1, 5), date(2020, 3, 31)
    )
    train, validation = (
        load_dataset(spark, str(tmp_path / split)) for split in ("train", "validation")
    )
    assert (
        collect_sorted_rows(train.order_items)
        == collect_sorted_rows(load_dataset(spark, raw_dir).order_items)[:2]
    )
    assert collect_sorted_rows(validation.shop_orders, "order_id") == [(2,)]
    assert train.inventory.isEmpty()


def test_validation_and_marts_accept_csv_cleaned_layer(spark, raw_dir, tmp_path):
    csv_dir = str(tmp_path / "csv")
    report = collect_sorted_rows(
        layers.clean_dataset(spark, raw_dir, csv_dir, file_format="csv")
    )
    assert report == collect_sorted_rows(layers.clean_dataset(spark, raw_dir))
    layers.export_cleaned_csv(spark, raw_dir, csv_dir)
    assert len(list(Path(csv_dir).glob("*.csv"))) == 13
    assert layers.validate_layer(spark, csv_dir, raw_dir).where("NOT passed").isEmpty()
    totals_df = warehouse.build_marts(
        spark, csv_dir, names=["daily_summary"], layer="cleaned"
    )
    assert collect_sorted_rows(totals_df, "row_count", "total_revenue") == [(2, 27)]


@pytest.mark.parametrize(
    "job",
    [
        training.forecast_feature_table,
        forecasts.revenue_forecast,
        incremental_sales_upsert,
        partial(publishing.publish_dashboard, names=["abc_classes"]),
    ],
)
def test_job_cleans_up_scratch_tables(spark, raw_dir, tmp_path, monkeypatch, job):
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    job(spark, raw_dir, str(tmp_path / "output")).collect()
    assert list((tmp_path / "shared").iterdir()) == []


def test_report_command_accepts_layer_and_cutoff_date(refreshed, tmp_path):
    options = [
        "--layer",
        "cleaned",
        "--train-end",
        "2020-02-29",
        "--save-to",
        f"{tmp_path}/t.csv",
    ]
    assert cli.main(["monthly_signups", str(refreshed[0] / "cleaned"), *options]) == 0
    [output_file] = (tmp_path / "t.csv").glob("*.csv")
    assert pd.read_csv(output_file).iloc[:, :2].values.tolist() == [["2020-01-01", 1]]


def test_validation_command_exit_codes(raw_dir, refreshed, capsys):
    assert cli.main(["validate_layer", str(refreshed[0] / "cleaned"), raw_dir]) == 0
    assert cli.main(["validate_layer", raw_dir, raw_dir]) == cli.EXIT_CHECKS_FAILED
    assert (
        cli.main(["validate_layer", f"{raw_dir}/nowhere", raw_dir])
        == cli.EXIT_BAD_INPUT
    )
    assert "does not exist" in capsys.readouterr().err


def test_command_passes_options_and_saves_result(spark, raw_dir, tmp_path):
    options = ["--marts-dir", str(tmp_path / "marts"), "--names", "returns_enriched"]
    assert (
        cli.main(
            ["build_marts", raw_dir, *options, "--save-to", str(tmp_path / "t.csv")]
        )
        == 0
    )
    assert [path.name for path in tmp_path.glob("marts/*.parquet")] == [
        "returns_enriched.parquet"
    ]
    [output_file] = (tmp_path / "t.csv").glob("*.csv")
    assert list(pd.read_csv(output_file)["mart"]) == ["returns_enriched"]


def test_help_lists_commands():
    assert "pareto_concentration" in cli.build_parser().format_help()
