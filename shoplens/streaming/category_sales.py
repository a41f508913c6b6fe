"""Daily sales per category, updated incrementally from batches of orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.expressions import literal, to_aliased_columns
from shoplens.functions.joins import maybe_repartition
from shoplens.functions.sizing import estimate_partitions
from shoplens.operators.sales import build_sales_lines
from shoplens.sources.files import store_table
from shoplens.sources.filesystem import join_path
from shoplens.streaming.live_tables import make_additive_merge
from shoplens.streaming.merge_table import MergeTable

KEY_COLUMNS = ("sales_date", "category")


def aggregate_sales_by_customer(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate gross revenue, units and orders by date, category and customer.

    ``extra_keys`` lists additional order columns to group by.
    """
    # A batch holds few of the orders, so join them first to filter items before the product lookup.
    dated_orders = orders.where("order_date IS NOT NULL")
    lines = build_sales_lines(
        items, dated_orders, products, carry=extra_keys, joined_last="product_id"
    )
    key_columns = to_aliased_columns(
        sales_date="order_date", category="coalesce(category, 'Unknown')"
    )
    keyed_df = lines.select(
        *key_columns, "customer_id", *extra_keys, "order_id", "revenue", "quantity"
    )
    # There are nearly as many groups as rows, so map-side aggregation would not shrink the shuffle.
    partitioned_df = maybe_repartition(
        keyed_df, estimate_partitions(items), *KEY_COLUMNS, "customer_id"
    )
    return partitioned_df.groupBy(*KEY_COLUMNS, "customer_id", *extra_keys).agg(
        *to_aliased_columns(
            revenue="sum(revenue)",
            units="sum(quantity)",
            n_orders="count(DISTINCT order_id)",
        )
    )


class Batch(NamedTuple):
    """The orders loaded within one month, excluding any that a previous run already merged."""

    month: date
    loaded_through: datetime
    first_order_id: int
    last_order_id: int

    @property
    def name(self) -> str:
        """The filesystem-safe batch ID recorded in the table's commit log."""
        timestamp = self.loaded_through.isoformat().replace(":", "_")
        return f"{self.month}_from_{self.first_order_id}_through_{timestamp}"


class CategorySalesTable:
    """Incremental table of revenue, units, orders and distinct customers per date and category.

    Each order belongs to one batch, so most measures are additive. A customer can appear in several
    batches, so each batch also stores the customers first seen for a date and category, and adds
    only those to the distinct count.

    Each commit records its batch's maximum ``loaded_at`` as a high-water mark, along with the orders
    loaded at that timestamp, so a later run processes exactly the remaining orders, even mid-month.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, "year(sales_date)")

    def unmerged(self, orders: DataFrame) -> DataFrame:
        """Return the orders that are not merged yet, assuming ``loaded_at`` never decreases."""
        load_times = {
            batch_id: datetime.fromisoformat(
                batch_id.partition("_through_")[2].replace("_", ":")
            )
            for batch_id in self.table.applied_batches
        }
        if not load_times:
            return orders
        high_water_mark = max(load_times.values())
        paths = [
            self._last_orders(batch_id)
            for batch_id in load_times
            if load_times[batch_id] == high_water_mark
        ]
        merged_ids = self.table.spark.read.schema("order_id bigint").parquet(*paths)
        return orders.where(f"loaded_at >= {literal(high_water_mark)}").join(
            merged_ids, "order_id", "left_anti"
        )

    def apply(self, batch: Batch, orders: DataFrame, sales: DataFrame) -> None:
        """Merge a batch's ``aggregate_sales_by_customer`` output. Reapplying a batch is a no-op.

        ``sales`` is read more than once, so it should be materialized or checkpointed.
        """
        batch_id = batch.name
        applied_batches = self.table.applied_batches
        if batch_id in applied_batches:
            return
        last_orders = orders.where(f"loaded_at = {literal(batch.loaded_through)}")
        store_table(last_orders.select("order_id"), self._last_orders(batch_id))
        new_customers = store_table(
            self._unseen_buyers(sales, applied_batches), self._buyers(batch_id)
        )
        combine = make_additive_merge(*KEY_COLUMNS, last_batch="max(last_batch)")
        changes = combine(
            sales.drop("customer_id"),
            new_customers.selectExpr(*KEY_COLUMNS, "1 AS n_customers"),
        )
        tagged_changes = changes.select(
            "*", *to_aliased_columns(last_batch=literal(batch.month))
        )
        self.table.merge(batch_id, tagged_changes, combine)

    def _unseen_buyers(
        self, sales: DataFrame, applied_batches: Sequence[str]
    ) -> DataFrame:
        customers = sales.where("customer_id IS NOT NULL").select(
            *KEY_COLUMNS, "customer_id"
        )
        min_date = (
            applied_batches and customers.selectExpr("min(sales_date)").first()[0]
        )
        if min_date:
            seen_df = self.table.spark.read.schema(customers.schema).parquet(
                *map(self._buyers, applied_batches)
            )
            recent_df = seen_df.where(f"sales_date >= {literal(min_date)}")
            customers = customers.join(recent_df, customers.columns, "left_anti")
        # Sort by date so that later batches can skip the row groups of older dates.
        return customers.sortWithinPartitions("sales_date")

    def _buyers(self, batch_id: str) -> str:
        return join_path(self.table.path, "buyers", batch_id)

    def _last_orders(self, batch_id: str) -> str:
        return join_path(self.table.path, "last_orders", batch_id)
