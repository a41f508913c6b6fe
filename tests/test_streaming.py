from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoplens import load_dataset
from shoplens.functions.frames import create_literal_df
from shoplens.sources import filesystem
from shoplens.streaming import backfill, live_tables
from shoplens.streaming.category_sales import Batch, CategorySalesTable
from shoplens.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    STATE_STORE_CONFIG,
    read_feed,
)
from shoplens.streaming.merge_table import MergeTable
from tests.comparison import collect_sorted_rows
from tests.made_up_shop import make_arrow_table, records, table, write_shop


def append_feed_file(
    base_dir: Path, table_name: str, columns: str, *rows: tuple
) -> None:
    """Write the rows to a new Parquet file in the table's feed directory."""
    feed_dir = base_dir / table_name
    feed_dir.mkdir(exist_ok=True)
    file = feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table_name, records(columns, *rows)), file)


@pytest.fixture(params=["before", "after"])
def stop_at_next_commit(request, monkeypatch):
    """Arms one made-up outage, just before or just after a table's commit file is written."""
    create_text = filesystem.create_text

    def fail_once(*args):
        monkeypatch.undo()
        if request.param == "after":
            create_text(*args)
        raise OSError("made-up outage")

    def patched_create_text(spark, path, text):
        (fail_once if "/commits/" in path else create_text)(spark, path, text)

    return lambda: monkeypatch.setattr(filesystem, "create_text", patched_create_text)


def test_merge_rewrites_only_affected_partitions_and_skips_applied_batches(
    spark, tmp_path
):
    counters = MergeTable(spark, str(tmp_path), "key div 10")

    def merge(batch_id, *rows):
        counters.merge(
            batch_id,
            create_literal_df(spark, rows, "key int, n int"),
            live_tables.make_additive_merge("key"),
        )

    merge("a", (1, 1), (25, 1))
    [untouched_file] = [
        file for file in counters.read().inputFiles() if "part=2" in file
    ]
    for batch_id in "bcdeb":
        merge(batch_id, (1, 10))
    merge("idle")
    assert collect_sorted_rows(counters.read()) == [(1, 41), (25, 1)]
    assert counters.applied_batches == ["a", "b", "c", "d", "e", "idle"]
    assert untouched_file in counters.read().inputFiles()
    assert len(list((tmp_path / "data").iterdir())) == 2
    assert counters.superseded_folders() == []
    merge("f", (25, 1))
    assert counters.superseded_folders() == [
        str(Path(urlparse(untouched_file).path).parents[1])
    ]


def test_daily_orders_recover_from_failure_and_count_late_customers_once(
    spark, tmp_path, stop_at_next_commit
):
    columns = "order_date customer_id order_status loaded_at"
    target = str(tmp_path / "table")

    def run_stream():
        feed = read_feed(spark, str(tmp_path / "shop_orders"), "shop_orders")
        live_tables.maintain_daily_orders(feed, target).awaitTermination()

    append_feed_file(
        tmp_path,
        "shop_orders",
        columns,
        ("2020-01-01", 7, "shipped", "2020-01-02 23:59:00"),
    )
    run_stream()
    late_orders = [
        ("2020-01-01", customer_id, None, "2023-01-01 00:00:00")
        for customer_id in (7, 8, None)
    ]
    append_feed_file(tmp_path, "shop_orders", columns, *late_orders)
    stop_at_next_commit()
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_stream()
    run_stream()
    count_columns = (
        "total_orders",
        "unique_customers",
        "shipped_orders",
        "late_orders",
    )
    assert collect_sorted_rows(MergeTable(spark, target).read(), *count_columns) == [
        (4, 2, 1, 3)
    ]
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_CONFIG)


def test_stream_deduplication_uses_partial_aggregation_before_shuffle(
    spark, tmp_path, capsys
):
    append_feed_file(tmp_path, "shipments", "order_id", *[(1,)] * 500)
    deduped_df = live_tables.deduplicate_stream(
        read_feed(spark, f"{tmp_path}/shipments", "shipments")
    )
    query = (
        deduped_df.writeStream.format("noop")
        .outputMode("update")
        .trigger(**AVAILABLE_NOW_TRIGGER)
        .start()
    )
    query.awaitTermination()
    query.explain()
    assert "partial_min" in capsys.readouterr().out.partition("Exchange")[2]
    assert query.lastProgress.sink.numOutputRows == 1


def test_daily_returns_deduplicate_across_restarts(spark, tmp_path):
    columns = "return_id product_id return_date refund_amount"
    target = str(tmp_path / "table")
    products = table(spark, "products", "product_id category", (1, "Knitwear"))
    first_return = ("R1", 1, "2020-01-01", 5)
    for batch_rows in (
        [first_return, first_return],
        [first_return, ("R2", 9, "2020-01-01", None)],
    ):
        append_feed_file(tmp_path, "order_returns", columns, *batch_rows)
        feed = read_feed(spark, str(tmp_path / "order_returns"), "order_returns")
        live_tables.maintain_daily_returns(feed, products, target).awaitTermination()
    actual = collect_sorted_rows(
        MergeTable(spark, target).read(), "category", "n_returns", "refund_amount"
    )
    assert actual == [("Knitwear", 1, 5), ("Unknown", 1, 0)]


def test_cart_merge_prefers_lower_line_no_arriving_after_restart(
    spark, tmp_path, stop_at_next_commit
):
    columns = "order_id product_id line_no quantity unit_price promo_id"
    target = str(tmp_path / "table")

    def run_stream():
        feed = read_feed(spark, str(tmp_path / "order_items"), "order_items")
        live_tables.maintain_merged_carts(feed, target).awaitTermination()

    append_feed_file(tmp_path, "order_items", columns, (1, 1, 2, 2, 12, "B"))
    run_stream()
    append_feed_file(
        tmp_path, "order_items", columns, (1, 1, 1, 1, 10, None), (1, 1, 2, 2, 12, "B")
    )
    stop_at_next_commit()
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_stream()
    run_stream()
    merged_df = MergeTable(spark, target).read()
    assert collect_sorted_rows(
        merged_df, "source_rows", "quantity", "unit_price", "promo_id"
    ) == [(3, 5, 10, "B")]


def test_late_arriving_rows_resolve_anomalies(spark, tmp_path):
    target = str(tmp_path / "table")

    def ingest_and_collect_anomalies(orders, shipments):
        append_feed_file(
            tmp_path, "shop_orders", "order_id order_status order_date", *orders
        )
        append_feed_file(tmp_path, "shipments", "order_id ship_date", *shipments)
        feeds = [
            read_feed(spark, str(tmp_path / name), name)
            for name in ("shop_orders", "shipments")
        ]
        live_tables.maintain_fulfilment_anomalies(*feeds, target, 1).awaitTermination()
        return collect_sorted_rows(
            MergeTable(spark, target).read(), "order_id", "anomaly"
        )

    early_shipments = [(2, "2020-01-05"), (3, "2020-01-05")]
    assert ingest_and_collect_anomalies(
        [(1, "shipped", "2020-01-01")], early_shipments
    ) == [
        (1, "ghost_shipment"),
        (2, "unknown_order"),
        (3, "unknown_order"),
    ]
    late_orders = [(2, None, None), (3, "pending", "2020-01-06")]
    assert ingest_and_collect_anomalies(late_orders, [(1, None), *early_shipments]) == [
        (3, "shipped_before_order")
    ]


def test_category_sales_resume_and_count_returning_customer_once(
    spark, tmp_path, stop_at_next_commit
):
    loads = [
        (1, 7, "2022-03-01 00:00:00"),
        (2, 7, "2022-10-01 00:00:00"),
        (3, 8, "2022-12-31 23:00:00"),
    ]
    orders = [
        (order_id, customer_id, loaded_at, "2022-03-01")
        for order_id, customer_id, loaded_at in loads
    ]
    shop = {
        "shop_orders": records("order_id customer_id loaded_at order_date", *orders),
        "order_items": records(
            "order_id quantity unit_price", (1, 1, 10), (2, 2, 10), (3, 3, 10)
        ),
    }
    raw_dir = write_shop(tmp_path / "raw", shop)
    target = str(tmp_path / "table")
    stop_at_next_commit()
    with pytest.raises(OSError, match="made-up outage"):
        backfill.incremental_sales_upsert(spark, raw_dir, target)
    partial_df = backfill.incremental_sales_upsert(
        spark, raw_dir, target, last_batch=date(2022, 11, 1)
    )
    assert collect_sorted_rows(partial_df, "n_orders", "n_customers") == [(2, 1)]
    for _ in range(2):
        result_df = backfill.incremental_sales_upsert(spark, raw_dir, target)
        assert collect_sorted_rows(result_df) == [
            (date(2022, 3, 1), "Unknown", 60, 6, 3, 2, date(2022, 12, 1))
        ]
    applied_batches = CategorySalesTable(spark, target).table.applied_batches
    assert [batch_id[:10] for batch_id in applied_batches] == [
        "2022-09-01",
        "2022-10-01",
        "2022-12-01",
    ]


def test_next_upsert_completes_partially_loaded_month(spark, tmp_path):
    loads = [(1, 7, "03"), (2, 8, "14"), (3, 9, "14"), (4, 7, "20"), (5, None, "31")]
    orders = [
        (key, customer_id, f"2022-12-{day} 08:00:00", "2022-12-01")
        for key, customer_id, day in loads
    ]
    lines = records(
        "order_id quantity unit_price", *((key, key, 10) for key in range(1, 6))
    )
    for n_loaded, expected in (
        (2, (30, 3, 2, 2)),
        (3, (60, 6, 3, 3)),
        (5, (150, 15, 5, 3)),
    ):
        loaded_orders = records(
            "order_id customer_id loaded_at order_date", *orders[:n_loaded]
        )
        shop = {"shop_orders": loaded_orders, "order_items": lines}
        raw_dir = write_shop(tmp_path / str(n_loaded), shop)
        actual = collect_sorted_rows(
            backfill.incremental_sales_upsert(spark, raw_dir, str(tmp_path / "table"))
        )
        assert actual == [(date(2022, 12, 1), "Unknown", *expected, date(2022, 12, 1))]
    assert actual == collect_sorted_rows(
        backfill.incremental_sales_upsert(spark, raw_dir)
    )


def test_batch_order_id_range_is_pushed_down_to_order_items_scan(
    spark, shop_dir, capsys
):
    batch = Batch(date(2022, 12, 1), datetime(2022, 12, 9), 15_000, 15_900)
    backfill.filter_items_for_batches(
        [batch], load_dataset(spark, shop_dir).order_items
    ).explain("formatted")
    pushed_filters = capsys.readouterr().out.partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(order_id,15000), LessThanOrEqual(order_id,15900)"
        in pushed_filters
    )


@pytest.mark.parametrize("files", [1, 3])
def test_replay_casting_and_batching_are_independent_of_file_count(
    spark, tmp_path, files
):
    lines = [(line_no % 2, 1, line_no, 2, 10) for line_no in range(12)]
    shop = {
        "order_items": records(
            "order_id product_id line_no quantity unit_price", *lines
        )
    }
    raw_dir = write_shop(tmp_path / "raw", shop, files)
    target = str(tmp_path / "table")
    for file in Path(raw_dir, "order_items.parquet").iterdir():
        arrow_table = pq.read_table(file)
        pq.write_table(
            arrow_table.set_column(
                3, "quantity", arrow_table["quantity"].cast("int64")
            ),
            file,
        )
    merged_df = backfill.stream_cart_merge(spark, raw_dir, target)
    assert collect_sorted_rows(merged_df, "order_id", "source_rows", "quantity") == [
        (0, 6, 12),
        (1, 6, 12),
    ]
    assert MergeTable(spark, target).applied_batches == ["0", "1", "2"]


def test_failed_replay_resumes_but_rejects_changed_source(
    spark, tmp_path, stop_at_next_commit
):
    orders = records("order_id order_date", *((key, "2020-01-01") for key in range(2)))
    raw_dir, other_dir = (
        write_shop(tmp_path / name, {"shop_orders": orders}) for name in "ab"
    )
    stop_at_next_commit()
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        backfill.stream_daily_orders(spark, raw_dir, str(tmp_path / "table"))
    resumed_df = backfill.stream_daily_orders(spark, raw_dir, str(tmp_path / "table"))
    assert collect_sorted_rows(resumed_df, "total_orders") == [(2,)]
    with pytest.raises(ValueError, match="has changed"):
        backfill.stream_daily_orders(spark, other_dir, str(tmp_path / "table"))


def test_micro_batches_respect_byte_limit(spark, tmp_path):
    for key in range(4):
        append_feed_file(tmp_path, "shipments", "order_id", (key,))
    feed = read_feed(spark, f"{tmp_path}/shipments", "shipments", batch_bytes=1)
    query = feed.writeStream.format("noop").trigger(**AVAILABLE_NOW_TRIGGER).start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1] * 4


def test_ids_per_partition_estimate_ignores_outlier_id(spark):
    ids_df = spark.range(80_000).union(spark.range(10**12, 10**12 + 1)).toDF("order_id")
    assert backfill.estimate_ids_per_partition(ids_df) == pytest.approx(
        10_000, rel=0.01
    )
