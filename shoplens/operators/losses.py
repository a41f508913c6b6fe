"""Contribution margin of dispatched orders after COGS, shipping and refunds, with loss attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.functions.expressions import (
    case_when,
    literal,
    to_aliased_columns,
    is_in,
    total,
)
from shoplens.functions.frames import create_literal_df, union_by_name
from shoplens.functions.joins import (
    prepare_join_dimension,
    aggregate_distinct_by_key,
    lookup,
)
from shoplens.functions.sizing import estimate_join_partitions, estimate_partitions
from shoplens.functions.windows import share_pct
from shoplens.operators.cleaning import DISPATCHED_STATUSES
from shoplens.operators.sales import GROSS_REVENUE_SQL
from shoplens.sources.dataset import Dataset

# A loss is attributed to the first cost that makes the order unprofitable, falling back to refunds.
LOSS_CAUSE_RULES = (
    ("pricing", "revenue + discounts < cogs"),
    ("promotion", "revenue < cogs"),
    ("shipping", "revenue < cogs + shipping"),
)
FALLBACK_LOSS_CAUSE = "returns"
LOSS_CAUSES = (*dict(LOSS_CAUSE_RULES), FALLBACK_LOSS_CAUSE)

AMOUNT_COLUMNS = ("revenue", "discounts", "cogs", "shipping", "refunds")


def order_contributions(data: Dataset) -> DataFrame:
    """Compute amounts, ``contribution`` and any ``loss_cause`` for each dispatched order with lines.

    Revenue is gross, at prices that already reflect promotions, and COGS includes returned goods.
    Lines, shipments and returns are deduplicated, and null amounts count as 0. The three inputs
    are unioned and summed rather than joined to avoid fan-out.
    """
    unit_costs = data.products.selectExpr("product_id", "cogs AS unit_cost")
    partitions = estimate_join_partitions(data.order_items, unit_costs)
    items_with_cost = lookup(
        data.order_items, unit_costs, "product_id", partitions=partitions
    )
    lines = items_with_cost.drop("promo_id", "promo_id_2")
    returns = data.order_returns.selectExpr(
        "order_id", "return_id", "refund_amount AS refunds"
    )
    shipping_fees = data.shipments.selectExpr("order_id", "shipping_fee AS shipping")
    # The totals stay partitioned by order_id, which also bounds the task size of the join to orders.
    order_totals = aggregate_distinct_by_key(
        union_by_name([lines, shipping_fees, returns]),
        "order_id",
        keys_from=data.order_items,
        revenue=total(GROSS_REVENUE_SQL),
        discounts=total("discount_amount"),
        cogs=total("quantity * unit_cost"),
        shipping=total("shipping"),
        refunds=total("refunds"),
        n_lines=f"count({GROSS_REVENUE_SQL})",
    )
    dispatched_orders = data.shop_orders.where(
        is_in("order_status", DISPATCHED_STATUSES)
    )
    order_dates = dispatched_orders.select("order_id", "order_date")
    orders = prepare_join_dimension(
        order_dates, "order_id", estimate_partitions(order_totals)
    )
    return orders.join(order_totals.where("n_lines > 0"), "order_id").select(
        "order_id",
        "order_date",
        *AMOUNT_COLUMNS,
        *to_aliased_columns(
            contribution="revenue - cogs - shipping - refunds",
            loss_cause=f"IF(contribution < 0, {case_when(LOSS_CAUSE_RULES, FALLBACK_LOSS_CAUSE)}, NULL)",
        ),
    )


def losses_by_cause(contributions: DataFrame) -> DataFrame:
    """Compute order count, ``loss`` as a positive sum, and loss share for each of the four causes."""
    causes = create_literal_df(
        contributions.sparkSession, zip(LOSS_CAUSES), "loss_cause string"
    )
    return (
        union_by_name([contributions.where("loss_cause IS NOT NULL"), causes])
        .groupBy("loss_cause")
        .agg(
            *to_aliased_columns(n_orders="count(order_id)", loss=total("-contribution"))
        )
        .select("*", *to_aliased_columns(loss_pct=share_pct("loss")))
    )


def loss_days(contributions: DataFrame) -> DataFrame:
    """Return days with a negative total contribution, with unprofitable orders' losses by cause.

    Orders with a null ``order_date`` are excluded.
    """
    loss_exprs = {
        f"{cause}_loss": total(
            f"IF(loss_cause = {literal(cause)}, -contribution, NULL)"
        )
        for cause in LOSS_CAUSES
    }
    return (
        contributions.where("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(
            *to_aliased_columns(
                n_orders="count(*)",
                losing_orders="count(loss_cause)",
                contribution="sum(contribution)",
                **loss_exprs,
            )
        )
        .where("contribution < 0")
    )
