from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from shoplens import load_dataset
from shoplens.operators.sales import daily_sales
from shoplens.plans.ingest import import_flat_export
from shoplens.sources import filesystem, scratch
from shoplens.sources.dataset import export_csv
from shoplens.sources.files import (
    SCHEMA_FILE,
    MissingColumnError,
    MissingTableError,
    load_stored_table,
    read_csv,
    store_table,
)
from shoplens.sources.flat_export import GENERATED_COLUMNS, EXPORT_FILE_NAMES
from shoplens.sources.schemas import RAW_SCHEMAS
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.made_up_shop import table

# Synthetic review titles covering CSV parsing edge cases.
EDGE_CASE_STRINGS = (
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "\r",
    " padded ",
    "null",
    "N/A",
    "#1",
    "\t",
    "😀 Đẹp",
    None,
)


def test_csv_round_trip_preserves_strings_and_microseconds(spark, tmp_path):
    titles = [(f"V{index}", title) for index, title in enumerate(EDGE_CASE_STRINGS * 2)]
    tables = {
        "reviews": table(
            spark, "reviews", "review_id review_title", *titles, ("blank", "")
        ),
        "shop_orders": table(
            spark, "shop_orders", "loaded_at", ("2022-03-27 02:30:00.000001",)
        ),
    }
    export_csv(spark, tables, str(tmp_path))
    loaded = load_dataset(spark, str(tmp_path))
    assert dict(
        collect_sorted_rows(loaded.reviews, "review_id", "review_title")
    ) == dict(titles, blank=None)
    assert loaded.shop_orders.collect() == tables["shop_orders"].collect()
    assert loaded.reviews.schema == RAW_SCHEMAS["reviews"]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    csv_path = tmp_path / "areas.csv"
    csv_path.write_text(
        "﻿district,note,region,city,zip\r\nD1,x,West,,7\r\n", encoding="utf-8"
    )
    areas_df = read_csv(spark, str(csv_path), RAW_SCHEMAS["postal_areas"])
    assert collect_sorted_rows(areas_df) == [(7, None, "West", "D1")]


def test_csv_types_are_inferred_without_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("day,n\n2022-01-31,4\n")
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "t.csv"))) == [
        (date(2022, 1, 31), 4)
    ]


def test_csv_type_mismatch_raises(spark, tmp_path):
    (tmp_path / "t.csv").write_text("zip,city,region,district\nseven,A,B,C\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "t.csv"), RAW_SCHEMAS["postal_areas"]).collect()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_errors_identify_missing_tables_and_columns(spark, tmp_path, file_format):
    incomplete_df = table(spark, "postal_areas", "zip", (1,)).drop("region")
    incomplete_df.write.save(
        str(tmp_path / f"postal_areas.{file_format}"), file_format, header=True
    )
    data = load_dataset(spark, str(tmp_path), file_format=file_format)
    with pytest.raises(MissingColumnError, match="postal_areas.*region"):
        data["postal_areas"]
    with pytest.raises(MissingTableError, match="payments"):
        data["payments"]


def test_parquet_columns_are_cast_to_declared_schema(spark, tmp_path):
    sql = "SELECT 2 AS installments, 9.5D AS payment_value, 1 AS order_id, 'x' AS payment_method"
    spark.sql(sql).write.parquet(str(tmp_path / "payments.parquet"))
    assert collect_sorted_rows(load_dataset(spark, str(tmp_path)).payments) == [
        (1, "x", Decimal("9.5"), 2)
    ]


def test_tables_can_be_queried_as_views(spark, shop_dir):
    data = load_dataset(spark, shop_dir)
    data.create_views()
    assert (
        spark.sql("SELECT count(*) FROM promotions").first()[0]
        == data.promotions.count()
    )


def test_store_table_overwrites_and_preserves_column_order(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    store_table(spark.sql("SELECT 2020 AS year, 'old' AS label"), path, ["year"])
    store_table(spark.sql("SELECT int(NULL) AS year, 'new' AS label"), path, ["year"])
    assert collect_sorted_rows(load_stored_table(spark, path)) == [(None, "new")]
    assert list(tmp_path.glob("t.parquet/*/*.zstd.parquet"))


def test_rejects_partially_written_table(spark, tmp_path):
    store_table(spark.range(3), str(tmp_path / "t"))
    (tmp_path / "t" / SCHEMA_FILE).unlink()
    with pytest.raises(MissingTableError):
        load_stored_table(spark, str(tmp_path / "t"))


def test_rejects_table_with_uncommitted_write(spark, tmp_path):
    (tmp_path / "payments.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(MissingTableError, match="being written"):
        load_dataset(spark, str(tmp_path))["payments"]


def test_rejects_output_path_that_would_overwrite_input(spark, tmp_path):
    raw_dir = f"{tmp_path}/raw"
    for output_dir in (
        raw_dir,
        f"file:{raw_dir}/",
        str(tmp_path),
        f"{tmp_path}/x/../raw",
    ):
        with pytest.raises(ValueError, match="overwrite the input"):
            filesystem.validate_output_path(spark, raw_dir, output_dir)
    filesystem.validate_output_path(spark, raw_dir, f"{tmp_path}/ra")


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    filesystem.create_text(spark, str(tmp_path / "note"), "first")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, str(tmp_path / "note"), "second")
    assert filesystem.read_text(spark, str(tmp_path / "note")) == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = scratch.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        file.startswith(checkpoint_dir.as_uri())
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_imports_flat_export_as_raw_layer(shuffling_spark, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    content = {"order_items": "1,30,1,9.5,0,,\n2,10,1,5,0,,\n1,20,2,4,0,,\n"}
    for name, schema in RAW_SCHEMAS.items():
        header = ",".join(
            column for column in schema.names if column not in GENERATED_COLUMNS
        )
        text = header.replace("traffic_date", "date") + "\n" + content.get(name, "")
        (export_dir / f"{EXPORT_FILE_NAMES.get(name, name)}.csv").write_text(text)
    (export_dir / "sales.csv").write_text("Date,Revenue,COGS\n2022-01-01,100.5,60\n")

    import_flat_export(shuffling_spark, str(export_dir), str(tmp_path / "raw"))
    raw = load_dataset(shuffling_spark, str(tmp_path / "raw"))
    numbered_lines = collect_sorted_rows(
        raw.order_items, "order_id", "line_no", "product_id"
    )
    assert numbered_lines == [(1, 1, 30), (1, 2, 20), (2, 1, 10)]
    assert collect_sorted_rows(daily_sales(raw)) == [
        (date(2022, 1, 1), Decimal("100.5"), 60)
    ]

    (export_dir / "sales.csv").unlink()
    with pytest.raises(MissingTableError, match="sales.csv"):
        import_flat_export(shuffling_spark, str(export_dir), str(tmp_path / "raw"))


def test_csv_without_multiline_records_is_split_across_partitions(spark, tmp_path):
    lines = [f"{key},card,9.5,1" for key in range(2000)]
    header = ",".join(RAW_SCHEMAS["payments"].names)
    (tmp_path / "payments.csv").write_text("\n".join([header, *lines]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    autodetected_df, single_line_df = dfs = [
        load_dataset(
            session, str(tmp_path), file_format="csv", line_breaks=line_breaks
        ).payments
        for line_breaks in (True, False)
    ]
    partition_counts = [
        df.selectExpr("spark_partition_id()").distinct().count() for df in dfs
    ]
    assert partition_counts == [4, 4] and "Exchange" not in get_physical_plan(
        autodetected_df
    )
    assert (
        collect_sorted_rows(autodetected_df)
        == collect_sorted_rows(single_line_df)
        == [(key, "card", 9.5, 1) for key in range(2000)]
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope():
        [inner_file] = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert not filesystem.exists(spark, inner_file) and outer_df.count() == 2
