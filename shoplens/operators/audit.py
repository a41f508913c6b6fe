"""Data quality checks on the raw tables: key integrity, business rules and event chronology."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoplens.functions.expressions import (
    literal,
    to_aliased_columns,
    percent,
    safe_divide,
    total,
)
from shoplens.functions.frames import create_literal_df, union_by_name, union_with_label
from shoplens.functions.joins import (
    lookup,
    repartition_if_large,
    with_match_flag,
    join_group_totals,
)
from shoplens.operators.cleaning import (
    CART_KEY,
    flag_order_anomalies,
    add_first_order_date,
)
from shoplens.operators.sales import DELIVERY_DAYS_SQL
from shoplens.operators.statistics import compute_histogram
from shoplens.sources.dataset import Dataset
from shoplens.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from shoplens.sources.scratch import materialize

# Steps measured from the order date, mapped to the table and column holding their end date.
ORDER_EVENTS = {
    "order_to_ship": ("shipments", "ship_date"),
    "order_to_return": ("order_returns", "return_date"),
    "order_to_review": ("reviews", "review_date"),
}


def check_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting duplicate keys (``bad_keys``) and their extra rows (``bad_rows``).

    Nulls are treated as a single key value.
    """
    return (
        repartition_if_large(df, *keys)
        .groupBy(*keys)
        .count()
        .agg(
            *to_aliased_columns(
                row_count=total("count"),
                bad_keys="count_if(count > 1)",
                bad_rows=total("count - 1"),
            )
        )
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row counting orphaned keys (``bad_keys``) and their child rows (``bad_rows``).

    Null keys are not counted as orphans. The child is pre-aggregated by key to avoid join skew.
    """
    is_orphan = f"{key} IS NOT NULL AND NOT known"
    return with_match_flag(child.groupBy(key).count(), parent, key, "known").agg(
        *to_aliased_columns(
            row_count=total("count"),
            bad_keys=f"count_if({is_orphan})",
            bad_rows=total(f"IF({is_orphan}, count, 0)"),
        )
    )


def check_rules(df: DataFrame, **violation_conditions: str) -> DataFrame:
    """Return one row per named condition, counting its ``violations`` out of ``table_rows``."""
    count_exprs = {
        rule: f"count_if({condition})"
        for rule, condition in violation_conditions.items()
    }
    counts = df.agg(*to_aliased_columns(table_rows="count(*)", **count_exprs))
    return counts.unpivot(
        "table_rows", list(violation_conditions), "rule_name", "violations"
    )


def out_of_range_sql(column: str, low: float, high: float) -> str:
    """Build a ``check_rules`` condition that matches values outside an inclusive range."""
    return f"{column} NOT BETWEEN {low} AND {high}"


def invalid_date_sql(column: str) -> str:
    """Build a ``check_rules`` condition that matches null or unparseable dates."""
    return f"try_cast({column} AS DATE) IS NULL"


def key_integrity_audit(data: Dataset) -> DataFrame:
    """Check every declared primary key for duplicates and every foreign key for orphans."""

    def add_labels(result: DataFrame, *labels: str) -> DataFrame:
        label_columns = ("check_type", "table_name", "column_name")
        return result.select(
            *to_aliased_columns(
                **dict(zip(label_columns, map(literal, labels), strict=True))
            ),
            "*",
        )

    primary_key_checks = [
        add_labels(check_unique_keys(data[table], [key]), "primary", table, key)
        for table, key in PRIMARY_KEYS.items()
    ]
    foreign_key_checks = [
        add_labels(
            check_foreign_key(data[table], data[parent], key), "foreign", table, key
        )
        for table, key, parent in FOREIGN_KEYS
    ]
    return union_by_name(primary_key_checks + foreign_key_checks)


def business_rule_audit(data: Dataset) -> DataFrame:
    """Report business and range rule violations as a count and a percentage of each table's rows.

    A returned order without a shipment may be reported as ``ghost_return``, but never as
    ``ghost_delivery``.
    """
    flagged_orders = flag_order_anomalies(data, statuses=("shipped", "delivered"))
    signups = data.customers.select("customer_id", "signup_date")
    orders = lookup(flagged_orders, signups, "customer_id", keys_from=data.shop_orders)
    cart_key_check = check_unique_keys(data.order_items, CART_KEY)
    rule_checks = [
        check_rules(
            orders,
            order_before_signup="order_date < signup_date",
            unrefunded_cancellation="is_unrefunded = 1",
            ghost_return="missing_return_data = 1",
            ghost_delivery="ghost_shipment = 1",
            invalid_order_date=invalid_date_sql("order_date"),
        ),
        cart_key_check.select(
            *to_aliased_columns(
                rule_name="'split_cart_line'",
                violations="bad_keys",
                table_rows="row_count",
            )
        ),
        check_rules(data.products, cost_not_below_price="cogs >= price"),
        check_rules(
            data.web_traffic,
            bounce_rate_out_of_range=out_of_range_sql("bounce_rate", 0, 1),
        ),
    ]
    return union_by_name(rule_checks).select(
        "rule_name",
        "violations",
        "table_rows",
        *to_aliased_columns(violation_pct=percent("violations", "table_rows")),
    )


def compute_lead_times(data: Dataset) -> DataFrame:
    """Return the signed lead time in ``days`` per ``step`` for each shipment, return and review."""
    events = union_with_label(
        "step",
        {
            step: data[table].selectExpr("order_id", f"{column} AS event_date")
            for step, (table, column) in ORDER_EVENTS.items()
        },
    )
    order_dates = data.shop_orders.select("order_id", "order_date")
    order_lead_times = lookup(events, order_dates, "order_id", "inner").selectExpr(
        "step", "datediff(event_date, order_date) AS days"
    )
    transit_times = data.shipments.selectExpr(
        "'ship_to_delivery' AS step", f"{DELIVERY_DAYS_SQL} AS days"
    )
    return union_by_name([order_lead_times, transit_times]).where("days IS NOT NULL")


def chronology_audit(data: Dataset) -> DataFrame:
    """Report the out-of-order event count and the mean, median and maximum lead time per step.

    The median is computed from a frequency table, which stays small because lead times in days
    have low cardinality.
    """
    steps = [(step,) for step in (*ORDER_EVENTS, "ship_to_delivery")]
    summary = (
        compute_lead_times(data)
        .groupBy("step", "days")
        .count()
        .groupBy("step")
        .agg(
            *to_aliased_columns(
                measured="sum(count)",
                out_of_order="sum(IF(days < 0, count, 0))",
                mean_days=safe_divide("sum(days * count)", "sum(count)"),
                median_days="percentile(days, 0.5, count)",
                max_days="max(days)",
            )
        )
    )
    all_steps = create_literal_df(summary.sparkSession, steps, "step string")
    return all_steps.join(summary, "step", "left").fillna(
        0, ["measured", "out_of_order"]
    )


def profile_signup_anomalies(
    customers: DataFrame, orders: DataFrame, bins: int = 50
) -> DataFrame:
    """Return a histogram of the days from corrected signup date to first order.

    ``anomaly_pct`` is the percentage of all customers who ordered before their recorded signup date.
    """
    lag_counts = materialize(
        add_first_order_date(customers, orders)
        .groupBy(
            *to_aliased_columns(wait="datediff(first_order_date, true_signup_date)")
        )
        .agg(
            *to_aliased_columns(
                customers="count(*)", early="count_if(first_order_date < signup_date)"
            )
        )
    )
    anomaly_rate = lag_counts.agg(
        *to_aliased_columns(anomaly_pct=percent("sum(early)", "sum(customers)"))
    )
    histogram = compute_histogram(lag_counts, "wait", bins, weight="customers")
    return join_group_totals(
        histogram.withColumnRenamed("n", "n_customers"), anomaly_rate
    )
