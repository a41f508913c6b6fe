"""Market basket analysis: association metrics for products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoplens.functions.expressions import to_aliased_columns
from shoplens.functions.frames import union_by_name, get_top_k_groups
from shoplens.functions.joins import lookup, join_group_totals
from shoplens.session import get_shuffle_partitions
from shoplens.sources.scratch import materialize


def compute_basket_pairs(
    lines: DataFrame, min_orders: int = 3, block_size: int = 256
) -> DataFrame:
    """Compute support, confidence and lift for product pairs in at least ``min_orders`` orders.

    Counts are exact and no basket is truncated. Three optimizations prevent a large basket from
    causing quadratic work in a single task:

    * Products in fewer than ``min_orders`` baskets cannot form a frequent pair and are pruned.
    * The ``min_orders - 1`` largest oversized baskets are excluded from pair generation. A frequent
      pair must also occur in another basket, so their counts can be added afterwards by lookup.
    * The remaining baskets are split into blocks of about ``block_size`` products, and each pair of
      blocks is processed independently.
    """
    basket_items = materialize(lines.select("order_id", "product_id").distinct())
    basket_sizes = basket_items.groupBy("order_id").agg(
        *to_aliased_columns(size="count(*)")
    )
    frequent_products = (
        basket_items.groupBy("product_id").count().where(f"count >= {min_orders}")
    )

    oversized_baskets = get_top_k_groups(
        basket_sizes.where(f"size > {block_size}"), "order_id", "size", min_orders - 1
    )
    excluded_order_ids = [row.order_id for row in oversized_baskets.collect()]
    included_baskets = basket_sizes.where(
        (col("size") > 1) & ~col("order_id").isin(excluded_order_ids)
    )
    candidates = lookup(
        basket_items, frequent_products.select("product_id"), "product_id", "left_semi"
    )
    candidates = lookup(
        candidates, included_baskets, "order_id", "inner", keys_from=basket_items
    )
    pairs = _count_pairs(candidates, block_size)
    if excluded_order_ids:
        pairs = _add_excluded_basket_counts(
            materialize(pairs),
            basket_items.where(col("order_id").isin(excluded_order_ids)),
        )

    frequent_pairs = pairs = materialize(pairs.where(f"pair_orders >= {min_orders}"))
    for side in "ab":
        product_counts = frequent_products.selectExpr(
            f"product_id AS product_{side}", f"count AS orders_{side}"
        )
        pairs = lookup(
            pairs, product_counts, f"product_{side}", "inner", keys_from=frequent_pairs
        )
    return join_group_totals(
        pairs, basket_sizes.selectExpr("count(*) AS baskets")
    ).select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        *to_aliased_columns(
            support="pair_orders / baskets",
            confidence_a_to_b="pair_orders / orders_a",
            confidence_b_to_a="pair_orders / orders_b",
            lift="double(pair_orders) * baskets / (double(orders_a) * orders_b)",
        ),
    )


def _count_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    blocks = (
        basket_items.selectExpr("*", f"ceil(size / {block_size}) AS n_blocks")
        .groupBy(
            "order_id",
            "n_blocks",
            *to_aliased_columns(block="pmod(xxhash64(product_id), n_blocks)"),
        )
        .agg(*to_aliased_columns(products="collect_list(product_id)"))
    )
    within_block_pairs = blocks.selectExpr(
        "products", "posexplode(products) AS (i, one)"
    ).selectExpr("one", "explode(slice(products, 1, i)) AS other")

    def replicate_blocks(
        products_col: str, block_col: str, other_block_col: str, other_blocks_sql: str
    ) -> DataFrame:
        block_pairs = blocks.where("n_blocks > 1").selectExpr(
            "order_id",
            f"products AS {products_col}",
            f"block AS {block_col}",
            f"{other_blocks_sql} AS {other_block_col}",
        )
        num_partitions = get_shuffle_partitions(basket_items.sparkSession)
        return block_pairs.where("low < high").repartition(
            num_partitions, "order_id", "low", "high"
        )

    low_blocks = replicate_blocks(
        "ones", "low", "high", "explode(sequence(block, n_blocks - 1))"
    )
    high_blocks = replicate_blocks(
        "others", "high", "low", "explode(sequence(0, block))"
    )
    cross_block_pairs = (
        low_blocks.join(high_blocks, ["order_id", "low", "high"])
        .selectExpr("explode(ones) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
    )
    return (
        union_by_name([within_block_pairs, cross_block_pairs])
        .groupBy(
            *to_aliased_columns(
                product_a="least(one, other)", product_b="greatest(one, other)"
            )
        )
        .agg(*to_aliased_columns(pair_orders="count(*)"))
    )


def _add_excluded_basket_counts(
    pair_counts: DataFrame, excluded_items: DataFrame
) -> DataFrame:
    """Add to each pair's count the excluded baskets (only a few) that contain both products."""
    baskets_by_product = excluded_items.groupBy("product_id").agg(
        *to_aliased_columns(baskets="collect_list(order_id)")
    )
    pairs = pair_counts
    for side in "ab":
        side_baskets = baskets_by_product.selectExpr(
            f"product_id AS product_{side}", f"baskets AS baskets_{side}"
        )
        pairs = lookup(pairs, side_baskets, f"product_{side}", keys_from=pair_counts)
    shared_count_sql = "coalesce(array_size(array_intersect(baskets_a, baskets_b)), 0)"
    return pairs.selectExpr(
        "product_a", "product_b", f"pair_orders + {shared_count_sql} AS pair_orders"
    )
