"""Post-cleaning data quality checks. Each rule is reimplemented independently of the cleaning code."""

from __future__ import annotations

import logging
import operator
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from shoplens.functions.frames import create_literal_df, merge_scalar_aggregates
from shoplens.functions.joins import lookup, repartition_if_large, with_match_flag
from shoplens.session import run_concurrently
from shoplens.sources.dataset import Dataset
from shoplens.sources.files import MissingColumnError, MissingTableError

logger = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "check_id string, description string, value bigint, passed boolean, error string"
)
PROFIT_TOLERANCE = 0.01

# Exceptions raised for a missing table, a missing column or an unreadable file.
CHECK_ERRORS = (
    KeyError,
    MissingTableError,
    MissingColumnError,
    PySparkException,
    Py4JJavaError,
)

CheckSource = Callable[[Dataset, Dataset], DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality check that counts the rows matching a condition.

    ``subject`` is a table name, or a function that builds a DataFrame from the layer being validated
    and the raw layer. The check passes if the count is 0, or above 0 when ``expects_rows`` is set.
    """

    check_id: str
    description: str
    subject: str | CheckSource
    condition: Callable[[DataFrame], Column]
    expects_rows: bool = False


def _make_orders_source(*tables: str) -> CheckSource:
    def add_match_flags(layer: Dataset, raw: Dataset) -> DataFrame:
        orders = layer.shop_orders
        for name in tables:
            orders = with_match_flag(orders, layer[name], "order_id", f"in_{name}")
        return orders

    return add_match_flags


def _join_signup_dates(layer: Dataset, raw: Dataset) -> DataFrame:
    signups = layer.customers.select("customer_id", "signup_date")
    return lookup(layer.shop_orders, signups, "customer_id", "inner")


def _count_rows_per_cart_key(layer: Dataset, raw: Dataset) -> DataFrame:
    return (
        repartition_if_large(layer.order_items, "order_id")
        .groupBy("order_id", "product_id")
        .count()
    )


def _compare_line_counts(layer: Dataset, raw: Dataset) -> DataFrame:
    return merge_scalar_aggregates(
        layer.order_items.selectExpr("count(*) AS lines"),
        raw.order_items.selectExpr("count(*) AS raw_lines"),
    )


def _find_orphan_lines(layer: Dataset, raw: Dataset) -> DataFrame:
    return lookup(
        layer.order_items, layer.shop_orders.select("order_id"), "order_id", "left_anti"
    )


def _make_flag_set_check(check_id: str, table: str, column: str) -> Check:
    description = f"Some row of {table} has {column} set"
    return Check(check_id, description, table, lambda df: df[column] == 1, True)


def _make_column_populated_check(check_id: str, table: str, column: str) -> Check:
    description = f"Some row of {table} has a value in {column}"
    return Check(check_id, description, table, lambda df: df[column].isNotNull(), True)


# The derived columns exist and are populated. Data with no anomalies fails the flag checks.
PRESENCE_CHECKS = (
    _make_flag_set_check("I.1a", "shop_orders", "is_unrefunded"),
    _make_flag_set_check("I.2a", "shop_orders", "missing_return_data"),
    _make_flag_set_check("I.3a", "daily_sales", "is_loss_leader_day"),
    _make_flag_set_check("II.1a", "shop_orders", "ghost_shipment"),
    _make_column_populated_check("II.2a", "inventory", "inventory_health_index"),
    _make_flag_set_check("II.2c", "inventory", "dual_flag_anomaly"),
    _make_column_populated_check("III.1b", "customers", "signup_date_original"),
)

# No false negatives: no row matches a flag's rule while the flag is 0.
COMPLETENESS_CHECKS = (
    Check(
        "I.1b",
        "Every paid cancellation without a return is flagged",
        _make_orders_source("payments", "order_returns"),
        lambda df: (df["is_unrefunded"] == 0)
        & expr("order_status = 'cancelled' AND in_payments AND NOT in_order_returns"),
    ),
    Check(
        "I.2b",
        "Every returned order without a return is flagged",
        _make_orders_source("order_returns"),
        lambda df: (df["missing_return_data"] == 0)
        & expr("order_status = 'returned' AND NOT in_order_returns"),
    ),
    Check(
        "I.3b",
        "Every loss-making day is flagged",
        "daily_sales",
        lambda df: (df["is_loss_leader_day"] == 0) & (df["revenue"] < df["cogs"]),
    ),
    Check(
        "II.1b",
        "Every dispatched order without a shipment is flagged",
        _make_orders_source("shipments"),
        lambda df: (df["ghost_shipment"] == 0)
        & expr(
            "order_status IN ('shipped', 'delivered', 'returned') AND NOT in_shipments"
        ),
    ),
)

# The cleaned data is internally consistent and reconciles with the raw layer.
CONSISTENCY_CHECKS = (
    Check(
        "II.2b",
        "Health indexes lie between 0 and 100",
        "inventory",
        lambda df: ~df["inventory_health_index"].between(0, 100),
    ),
    Check(
        "III.1a",
        "Customers sign up before they order",
        _join_signup_dates,
        lambda df: df["order_date"] < df["signup_date"],
    ),
    Check(
        "III.2",
        "An order holds each product on one line",
        _count_rows_per_cart_key,
        lambda df: df["count"] > 1,
    ),
    Check(
        "III.3",
        "Every promotion names its category",
        "promotions",
        lambda df: df["applicable_category"].isNull(),
    ),
    Check(
        "IV.1",
        "Merging carts left fewer lines than the raw layer has",
        _compare_line_counts,
        lambda df: df["lines"] >= df["raw_lines"],
    ),
    Check(
        "IV.2",
        "Daily profit agrees with revenue and cost",
        "daily_sales",
        lambda df: F.abs(df["revenue"] - df["cogs"] - df["gross_profit"])
        > PROFIT_TOLERANCE,
    ),
    Check(
        "IV.3",
        "Every line belongs to an order",
        _find_orphan_lines,
        lambda df: lit(True),
    ),
)

CHECKS = (*PRESENCE_CHECKS, *COMPLETENESS_CHECKS, *CONSISTENCY_CHECKS)


def build_validation_report(
    spark: SparkSession, layer: Dataset, raw: Dataset, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Run the checks eagerly and return one row per check.

    Checks with the same ``subject`` share a single scan. A check that cannot run is reported as
    failed, with a null value and an ``error``, and does not affect the others.
    """
    checks_by_subject = defaultdict(list)
    for check in checks:
        checks_by_subject[check.subject].append(check)
    tasks = {
        subject: partial(_run_checks, group, layer, raw)
        for subject, group in checks_by_subject.items()
    }
    results = [row for rows in run_concurrently(spark, tasks).values() for row in rows]
    return create_literal_df(
        spark, sorted(results, key=lambda row: row[0]), REPORT_SCHEMA
    )


def _run_checks(checks: Sequence[Check], layer: Dataset, raw: Dataset) -> list[tuple]:
    subject = checks[0].subject
    try:
        df = layer[subject] if isinstance(subject, str) else subject(layer, raw)
        conditions = [check.condition(df) for check in checks]
        # The filter does not change the counts, but Spark can push it down below the joins.
        matching_df = df.where(reduce(operator.or_, conditions))
        [counts] = matching_df.agg(*map(count_if, conditions)).collect()
    except CHECK_ERRORS as error:
        if len(checks) > 1:
            return [row for check in checks for row in _run_checks([check], layer, raw)]
        reason = str(error).splitlines()[0]
        logger.info("Check %s could not run: %s", checks[0].check_id, reason)
        return [(checks[0].check_id, checks[0].description, None, False, reason)]
    return [
        (
            check.check_id,
            check.description,
            count,
            (count > 0) == check.expects_rows,
            None,
        )
        for check, count in zip(checks, counts, strict=True)
    ]
