"""Estimate the reach and impact of improvement initiatives and rank them by RICE score."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoplens.functions.expressions import (
    literal,
    to_aliased_columns,
    safe_divide,
    round_half_even,
    total,
)
from shoplens.functions.frames import (
    create_literal_df,
    merge_scalar_aggregates,
    union_with_label,
)
from shoplens.functions.joins import join_group_totals
from shoplens.functions.quantiles import (
    compute_distribution_quantiles,
    compute_value_distribution,
)
from shoplens.functions.windows import over
from shoplens.operators.fulfilment import SIZE_REASON_CONDITION
from shoplens.operators.sales import (
    get_delivered_orders,
    add_delivery_time,
    join_order_payments,
    aggregate_by_product,
    get_sold_items,
    line_aggregate_sql,
)
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import materialize


class Initiative(NamedTuple):
    """RICE inputs for an initiative. Reach and impact are SQL expressions over ``initiative_facts``."""

    name: str
    reach: str
    impact: str
    confidence: float
    effort: int


# Default initiatives. Their uplift factors, confidence and effort are planning assumptions.
INITIATIVES = (
    Initiative(
        "size_guide", safe_divide("size_returns", "n_returns"), "size_refunds", 0.9, 3
    ),
    Initiative(
        "logistics",
        safe_divide("slow_shipments", "n_shipments"),
        "0.05 * revenue",
        0.9,
        7,
    ),
    Initiative(
        "loyalty",
        safe_divide("top_buyers", "all_buyers"),
        "0.15 * top_buyers_stake",
        1.0,
        5,
    ),
    Initiative(
        "win_back",
        safe_divide("mid_buyers", "all_buyers"),
        "0.10 * mid_buyers_stake",
        0.8,
        3,
    ),
    Initiative(
        "fewer_vouchers",
        safe_divide("promo_lines", "n_lines"),
        "0.30 * discounts",
        1.0,
        2,
    ),
    Initiative("cross_sell", "0.5", "0.03 * revenue", 0.7, 4),
    Initiative("landing_pages", "bounce_rate", "0.10 * bounce_rate * revenue", 0.5, 6),
    Initiative(
        "drop_slow_products",
        safe_divide("laggards", "n_products"),
        "laggards_stake",
        0.8,
        2,
    ),
    Initiative(
        "instalments",
        safe_divide("big_orders", "n_orders"),
        "0.10 * big_orders_stake",
        0.5,
        2,
    ),
    Initiative(
        "delivery_target",
        safe_divide("slow_orders", "n_orders"),
        "slow_orders_stake",
        0.9,
        8,
    ),
)

# Target groups are defined by percentiles of buyer spend, units per product and paid amounts.
PERCENTILES = {"p20": 0.2, "p50": 0.5, "p75": 0.75, "p80": 0.8}
TARGET_GROUPS = {
    "all_buyers": "measure = 'spend'",
    "top_buyers": "measure = 'spend' AND value > p80",
    "mid_buyers": "measure = 'spend' AND value > p20 AND value <= p50",
    "laggards": "measure = 'units' AND value <= p20",
    "big_orders": "measure = 'amount' AND value >= p75",
}


def initiative_facts(data: Dataset) -> DataFrame:
    """Return a single row with all the aggregates used to size the initiatives."""
    orders = join_order_payments(data.shop_orders, data.payments, keep_unpaid=True)
    items = get_sold_items(data)
    return merge_scalar_aggregates(
        data.shop_orders.agg(*to_aliased_columns(n_orders="count(*)")),
        data.products.agg(*to_aliased_columns(n_products="count(*)")),
        data.web_traffic.agg(*to_aliased_columns(bounce_rate="avg(bounce_rate)")),
        items.agg(
            *to_aliased_columns(
                n_lines=line_aggregate_sql(items, "n_lines"),
                promo_lines=line_aggregate_sql(items, "promo_lines"),
                discounts=total("discount_amount"),
            )
        ),
        data.order_returns.agg(
            *to_aliased_columns(
                n_returns="count(*)",
                size_returns=f"count_if({SIZE_REASON_CONDITION})",
                size_refunds=total(f"IF({SIZE_REASON_CONDITION}, refund_amount, NULL)"),
            )
        ),
        _summarize_slow_deliveries(add_delivery_time(data.shipments), orders),
        _summarize_target_groups(data, orders),
    )


def initiative_sizing(
    data: Dataset, initiatives: Sequence[Initiative] = INITIATIVES
) -> DataFrame:
    """Estimate each initiative's reach, as a fraction of the business, and its monetary impact."""
    structs_sql = ", ".join(
        f"struct({literal(initiative.name)} AS initiative,"
        f" coalesce(double({initiative.reach}), 0) AS reach,"
        f" coalesce(double({initiative.impact}), 0) AS impact)"
        for initiative in initiatives
    )
    return initiative_facts(data).selectExpr(f"inline(array({structs_sql}))")


def minmax_scale(
    rows: DataFrame, columns: Sequence[str], low: int = 1, high: int = 10
) -> DataFrame:
    """Add ``<column>_score`` scaled to ``low..high``; constant columns get the floored midpoint."""
    min_max_exprs = {
        f"_{agg_func}_{name}": f"{agg_func}({name})"
        for name in columns
        for agg_func in ("min", "max")
    }

    def build_score_sql(name: str) -> str:
        normalized = safe_divide(f"{name} - _min_{name}", f"_max_{name} - _min_{name}")
        scaled = f"{low} + {high - low} * {normalized}"
        return f"IF(_min_{name} = _max_{name}, {(low + high) // 2}, {scaled})"

    score_exprs = {f"{name}_score": build_score_sql(name) for name in columns}
    return join_group_totals(
        rows, rows.agg(*to_aliased_columns(**min_max_exprs))
    ).select(*rows.columns, *to_aliased_columns(**score_exprs))


def rice_ranking(
    sizing: DataFrame, initiatives: Sequence[Initiative] = INITIATIVES
) -> DataFrame:
    """Rank sized initiatives by RICE score: reach * impact * confidence / effort."""
    assumptions = create_literal_df(
        sizing.sparkSession,
        [
            (initiative.name, initiative.confidence, initiative.effort)
            for initiative in initiatives
        ],
        "initiative string, confidence double, effort int",
    )
    score_exprs = {
        name: round_half_even(name, 1) for name in ("reach_score", "impact_score")
    }
    rice_expr = round_half_even("reach_score * impact_score * confidence / effort", 2)
    return (
        minmax_scale(sizing, ["reach", "impact"])
        .select("initiative", *to_aliased_columns(**score_exprs))
        .join(assumptions, "initiative")
        .select("*", *to_aliased_columns(rice=rice_expr))
        .select(
            "*",
            *to_aliased_columns(
                priority=f"row_number() {over(order='rice DESC, initiative')}"
            ),
        )
    )


def _summarize_slow_deliveries(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the shipments slower than the median and sum the amounts paid for their orders."""
    delivery_stats = shipments.agg(
        *to_aliased_columns(n_shipments="count(*)", median_days="median(delivery_time)")
    )
    slow_totals = (
        join_group_totals(shipments, delivery_stats.select("median_days"))
        .where("delivery_time > median_days")
        .groupBy("order_id")
        .count()
        .join(
            orders.selectExpr("order_id", "total_amount", "true AS known"),
            "order_id",
            "left",
        )
        .agg(
            *to_aliased_columns(
                slow_shipments=total("count"),
                slow_orders=total("IF(known, count, 0)"),
                slow_orders_stake=total("count * total_amount"),
            )
        )
    )
    return merge_scalar_aggregates(delivery_stats.select("n_shipments"), slow_totals)


def _summarize_target_groups(data: Dataset, orders: DataFrame) -> DataFrame:
    """Compute each target group's size and monetary value. The three distributions share one sort."""
    customer_spend = (
        join_order_payments(
            get_delivered_orders(data, through=None), data.payments, keep_unpaid=True
        )
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*to_aliased_columns(value=total("total_amount")))
        .selectExpr("value", "value AS stake")
    )
    product_sales = aggregate_by_product(
        get_sold_items(data), data.products, ["unit_cost"], value="sum(quantity)"
    )
    product_units = product_sales.selectExpr("value", "unit_cost AS stake")
    order_amounts = orders.selectExpr("total_amount AS value", "total_amount AS stake")
    measure_values = union_with_label(
        "measure",
        {"spend": customer_spend, "units": product_units, "amount": order_amounts},
    )
    distribution = compute_value_distribution(
        measure_values, "value", ["measure"], stake="sum(stake)"
    )
    quantiles = materialize(compute_distribution_quantiles(distribution, **PERCENTILES))
    with_quantiles = join_group_totals(distribution.rows, quantiles, ["measure"])
    sum_exprs = {"revenue": total("IF(measure = 'amount', stake, NULL)")}
    for group, condition in TARGET_GROUPS.items():
        sum_exprs[group] = total(f"IF({condition}, weight, NULL)")
        sum_exprs[f"{group}_stake"] = total(f"IF({condition}, stake, NULL)")
    return with_quantiles.agg(*to_aliased_columns(**sum_exprs))
