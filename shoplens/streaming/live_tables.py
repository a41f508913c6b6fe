"""Streaming queries that maintain daily totals, merged carts and open anomalies.

No query uses a watermark: late rows always count toward their event date, so the results are
independent of batch size, arrival order and restarts. Read the tables with ``MergeTable.read``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.expressions import indicator, to_aliased_columns, is_in, total
from shoplens.functions.frames import union_by_name
from shoplens.operators.cleaning import (
    DISPATCHED_STATUSES,
    to_partial_cart_aggregates,
    merge_partial_cart_aggregates,
)
from shoplens.operators.marts import ORDER_STATUSES
from shoplens.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, merge_stream
from shoplens.streaming.merge_table import CombineFn, MergeTable

IDS_PER_PARTITION = 1 << 24
MAX_PARTITIONS = 4096


def order_range_partition_expr(ids_per_partition: int = IDS_PER_PARTITION) -> str:
    """Return SQL that partitions by order ID range, so that recent orders touch few partitions."""
    return f"pmod(order_id div {ids_per_partition}, {MAX_PARTITIONS})"


def make_additive_merge(*keys: str, **agg_overrides: str) -> CombineFn:
    """Return a merge function that sums every column by key, except those in ``agg_overrides``."""

    def combine(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return _aggregate_by_keys(
            union_by_name([existing, changes]), *keys, **agg_overrides
        )

    return combine


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an aggregation combines
    them map-side. New rows are identified by the batch timestamp, which is stable across retries.
    """
    timestamped_df = stream.selectExpr("*", "current_timestamp() AS _batch")
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        *to_aliased_columns(_is_new="min(_batch) = max(_batch)")
    )
    return flagged_df.where("_is_new").drop("_is_new")


def maintain_daily_orders(
    orders: DataFrame, table_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain daily counts of orders, exact distinct customers, statuses and late arrivals.

    State is keyed by order date and customer, which avoids skew even if one date dominates.
    """
    dated_orders = orders.where("order_date IS NOT NULL")
    counters = dated_orders.select(
        "order_date",
        *to_aliased_columns(
            total_orders="1",
            unique_customers="0",
            **{
                f"{status}_orders": indicator(f"order_status = '{status}'")
                for status in ORDER_STATUSES
            },
            late_orders=indicator("datediff(date(loaded_at), order_date) > 1"),
        ),
    )
    new_customers = deduplicate_stream(
        dated_orders.select("order_date", "customer_id").dropna()
    )
    return merge_stream(
        union_by_name(
            [counters, new_customers.selectExpr("order_date", "1 AS unique_customers")]
        ),
        MergeTable(orders.sparkSession, table_dir, "year(order_date)"),
        lambda batch_df: _aggregate_by_keys(batch_df, "order_date"),
        make_additive_merge("order_date"),
        trigger,
    )


def maintain_daily_returns(
    returns: DataFrame,
    products: DataFrame,
    table_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain returns, units and refunds per date and category, deduplicating resent returns."""

    def aggregate_by_category(batch_df: DataFrame) -> DataFrame:
        counters = batch_df.selectExpr(
            "return_date",
            "product_id",
            "1 AS n_returns",
            "return_quantity AS returned_units",
            "refund_amount",
        )
        # Pre-aggregate so that the join sees one row per product and date, regardless of skew.
        enriched_df = _aggregate_by_keys(counters, "return_date", "product_id").join(
            products.select("product_id", "category"), "product_id", "left"
        )
        categorized_df = enriched_df.drop("product_id").fillna({"category": "Unknown"})
        return _aggregate_by_keys(categorized_df, "return_date", "category")

    return merge_stream(
        deduplicate_stream(
            returns.where("return_date IS NOT NULL").drop("order_id", "return_reason")
        ),
        MergeTable(returns.sparkSession, table_dir, "year(return_date)"),
        aggregate_by_category,
        make_additive_merge("return_date", "category"),
        trigger,
    )


def maintain_merged_carts(
    items: DataFrame,
    table_dir: str,
    ids_per_partition: int = IDS_PER_PARTITION,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain one merged line item per order and product.

    The table is the only state. It stores the line number of each price and promotion, so an
    earlier line takes precedence even if it arrives out of order.
    """
    return merge_stream(
        items,
        MergeTable(
            items.sparkSession, table_dir, order_range_partition_expr(ids_per_partition)
        ),
        lambda batch_df: merge_partial_cart_aggregates(
            to_partial_cart_aggregates(batch_df)
        ),
        lambda existing, changes: merge_partial_cart_aggregates(
            union_by_name([existing, changes])
        ),
        trigger,
    )


def maintain_fulfilment_anomalies(
    orders: DataFrame,
    shipments: DataFrame,
    table_dir: str,
    ids_per_partition: int = IDS_PER_PARTITION,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain a table of orders with a missing or premature shipment, and of orphan shipments.

    Both streams are aggregated into one state row per order, regardless of arrival order. Each
    change to that row inserts, updates or deletes the order's anomaly record.
    """
    needs_shipment = indicator(is_in("order_status", DISPATCHED_STATUSES))
    streams = [
        orders.selectExpr(
            "order_id", "order_date", f"{needs_shipment} AS needs_parcel"
        ),
        shipments.selectExpr("order_id", "ship_date", "1 AS has_parcel"),
    ]
    state_columns = ("order_date", "ship_date", "needs_parcel", "has_parcel")
    agg_exprs = {name: f"max({name})" for name in state_columns}
    order_state = (
        union_by_name(streams).groupBy("order_id").agg(*to_aliased_columns(**agg_exprs))
    )
    anomaly_expr = """
        CASE WHEN needs_parcel IS NULL THEN 'unknown_order'
             WHEN needs_parcel = 1 AND has_parcel IS NULL THEN 'ghost_shipment'
             WHEN ship_date < order_date THEN 'shipped_before_order'
        END AS anomaly"""

    def merge_anomalies(existing: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = existing.join(changes, "order_id", "left_anti")
        return union_by_name([unchanged_df, changes.where("anomaly IS NOT NULL")])

    return merge_stream(
        order_state,
        MergeTable(
            orders.sparkSession,
            table_dir,
            order_range_partition_expr(ids_per_partition),
        ),
        lambda batch_df: batch_df.selectExpr(
            "order_id", anomaly_expr, "order_date", "ship_date"
        ),
        merge_anomalies,
        trigger,
    )


def _aggregate_by_keys(rows: DataFrame, *keys: str, **agg_overrides: str) -> DataFrame:
    agg_exprs = {
        name: agg_overrides.get(name, total(name))
        for name in rows.columns
        if name not in keys
    }
    return rows.groupBy(*keys).agg(*to_aliased_columns(**agg_exprs))
