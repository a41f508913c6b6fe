"""Sales metrics at line, order and daily grain, used as input by most analyses.

There are three revenue definitions, and each operator states which one it uses:

* gross: ``quantity * unit_price``
* net: gross minus the line's discount
* paid: the order's ``payment_value``

Duplicate rows are counted, and statuses are matched exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoplens.functions.calendar import fill_gaps
from shoplens.functions.expressions import (
    case_when,
    indicator,
    literal,
    to_aliased_columns,
    percent,
    safe_divide,
    total,
)
from shoplens.functions.frames import union_by_name
from shoplens.functions.joins import lookup, maybe_repartition
from shoplens.functions.sizing import estimate_join_partitions, estimate_partitions
from shoplens.functions.windows import Timeline, is_first_in_group
from shoplens.periods import TRAIN_END, VALIDATION_START
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import materialize_buckets

GROSS_REVENUE_SQL = "(quantity * unit_price)"
NET_REVENUE_SQL = "(quantity * unit_price - coalesce(discount_amount, 0))"
UNIT_MARGIN_PCT_SQL = percent("unit_price - unit_cost", "unit_price")
DELIVERY_DAYS_SQL = "datediff(delivery_date, ship_date)"

PRODUCT_GROUP_COLUMNS = ("category", "segment")

# Derived columns stored in prepared tables, mapped to the SQL that computes them from raw rows.
DERIVATIONS = {
    "item_revenue": NET_REVENUE_SQL,
    "delivery_time": DELIVERY_DAYS_SQL,
    "order_month": "trunc(order_date, 'month')",
    "order_year": "year(order_date)",
}

# Columns stored in ``product_sales``, mapped to their aggregate SQL over costed lines.
LINE_AGGREGATES = {
    "n_lines": "count(*)",
    "promo_lines": "count(promo_id)",
    "gross_revenue": total(GROSS_REVENUE_SQL),
    "unit_margins": total(UNIT_MARGIN_PCT_SQL),
    "margin_lines": f"count({UNIT_MARGIN_PCT_SQL})",
}

# Maximum absolute difference at which reported and computed amounts still match.
MONEY_TOLERANCE = 0.01


def derived_column_sql(rows: DataFrame, name: str) -> str:
    """Return the SQL for a ``DERIVATIONS`` entry, or the column name if it already exists."""
    return name if name in rows.columns else DERIVATIONS[name]


def line_aggregate_sql(rows: DataFrame, name: str) -> str:
    """Return the SQL for a ``LINE_AGGREGATES`` entry, over order lines or ``product_sales``."""
    return total(name) if name in rows.columns else LINE_AGGREGATES[name]


def mean_unit_margin_sql(rows: DataFrame) -> str:
    """Return the SQL for the mean margin percentage per line, over lines or ``product_sales``."""
    return safe_divide(
        line_aggregate_sql(rows, "unit_margins"),
        line_aggregate_sql(rows, "margin_lines"),
    )


def filter_delivered_orders(
    orders: DataFrame, through: date | None = TRAIN_END
) -> DataFrame:
    """Return delivered orders dated on or before ``through``.

    If ``through`` is None, return all delivered orders, including those with a null date.
    """
    is_prepared = "is_delivered" in orders.columns
    delivered_df = orders.where(
        "is_delivered = 1" if is_prepared else "order_status = 'delivered'"
    )
    return (
        filter_through_date(delivered_df, "order_date", through)
        if through
        else delivered_df
    )


def get_delivered_orders(data: Dataset, through: date | None = TRAIN_END) -> DataFrame:
    """Apply ``filter_delivered_orders`` to a dataset, preferring its ``orders_delivered`` table."""
    table_name = "orders_delivered" if "orders_delivered" in data else "shop_orders"
    return filter_delivered_orders(data[table_name], through)


def filter_through_date(rows: DataFrame, column: str, last: date) -> DataFrame:
    """Return the rows where ``column`` is on or before ``last``."""
    return rows.where(f"{column} <= {literal(last)}")


def build_sales_lines(
    items: DataFrame,
    orders: DataFrame | None = None,
    products: DataFrame | None = None,
    carry: Sequence[str] = (),
    joined_last: str = "order_id",
    labels: Sequence[str] = PRODUCT_GROUP_COLUMNS,
    keep_salt: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return order lines with gross ``revenue``, optionally joined to products and orders.

    Passing ``products`` adds the ``labels`` columns, ``unit_cost``, ``cogs`` and ``profit``, which
    are null for unmatched products. The join is skipped for prepared lines that already have
    ``unit_cost``. Passing ``orders`` keeps only the lines of those orders and adds ``order_date``,
    ``customer_id`` and the columns in ``carry``.

    Large inputs stay partitioned by the ``joined_last`` key (``order_id`` or ``product_id``), so
    sums and distinct counts on that key need no further shuffle. Both joins scale their partition
    count with the input to keep partition size bounded. With ``keep_salt``, the last join retains
    the salt column for skewed keys, for use by ``aggregate_by_key``. If ``items`` is the result of
    a join, pass its source table as ``keys_from``, as in ``lookup``.
    """
    joins = {}
    amount_exprs = {"revenue": GROSS_REVENUE_SQL}
    if products is not None:
        if "unit_cost" not in items.columns:
            product_dim = products.selectExpr(
                "product_id", *labels, "cogs AS unit_cost"
            )
            joins["product_id"] = (product_dim, "left")
        amount_exprs |= {
            "cogs": "quantity * unit_cost",
            "profit": "quantity * (unit_price - unit_cost)",
        }
    if orders is not None:
        order_headers = orders.selectExpr(
            "order_id", "order_date", "customer_id", *carry
        )
        joins["order_id"] = (order_headers, "inner")
    lines = items
    source_df = items if keys_from is None else keys_from
    for join_key in sorted(joins, key=lambda key: key == joined_last):
        dim_df, how = joins[join_key]
        is_order_join = join_key == "order_id"
        num_partitions = (
            estimate_partitions(source_df)
            if is_order_join
            else estimate_join_partitions(source_df, dim_df)
        )
        should_keep_salt = keep_salt and join_key == joined_last
        lines = lookup(
            lines,
            dim_df,
            join_key,
            how,
            source_df,
            num_partitions,
            keep_salt=should_keep_salt,
        )
    # Derive the amounts after the shuffles, since they are twice as wide as their input columns.
    return lines.select("*", *to_aliased_columns(**amount_exprs))


def delivered_lines(
    data: Dataset,
    train_end: date | None = TRAIN_END,
    with_products: bool = False,
    labels: Sequence[str] = PRODUCT_GROUP_COLUMNS,
    keep_salt: bool = False,
) -> DataFrame:
    """Return the lines of delivered orders up to the end of the training period.

    Reuses the output of ``materialize_delivered_lines`` if the dataset has it for the same cutoff
    date, which avoids repeating the joins.
    """
    products = data.products if with_products else None
    materialized_df = data.get(get_cutoff_table_name("delivered_lines", train_end))
    if materialized_df is None:
        orders = get_delivered_orders(data, train_end)
        return build_sales_lines(
            data.order_items, orders, products, labels=labels, keep_salt=keep_salt
        )
    if not with_products:
        materialized_df = materialized_df.where("_first_match IS NOT FALSE").drop(
            "unit_cost", *PRODUCT_GROUP_COLUMNS
        )
    if "_salt" in materialized_df.columns and not keep_salt:
        # Without the salt Spark ignores bucketing, so a task would hold all orders in an input split.
        num_partitions = estimate_partitions(data.order_items)
        materialized_df = maybe_repartition(
            materialized_df, num_partitions, "order_id", "_salt"
        ).drop("_salt")
    return build_sales_lines(materialized_df.drop("_first_match"), products=products)


def materialize_delivered_lines(
    data: Dataset, train_end: date | None = TRAIN_END
) -> DataFrame:
    """Materialize ``delivered_lines`` for reuse, in a scratch table bucketed by order.

    Duplicate product rows fan out the join. ``_first_match`` flags one copy of each line, so
    consumers that do not need products can deduplicate. Amount columns are not stored; each
    consumer derives them.
    """
    flagged_products = data.products.select(
        "*", *to_aliased_columns(_first_match=is_first_in_group("cogs", ["product_id"]))
    )
    labels = [*PRODUCT_GROUP_COLUMNS, "_first_match"]
    lines = delivered_lines(
        data.replace(products=flagged_products),
        train_end,
        with_products=True,
        labels=labels,
        keep_salt=True,
    )
    bucket_keys = [name for name in ("order_id", "_salt") if name in lines.columns]
    pruned_df = lines.drop(*build_financial_aggs(lines), "line_no", "promo_id_2")
    return materialize_buckets(
        pruned_df, estimate_partitions(data.order_items), bucket_keys
    )


def get_cutoff_table_name(table: str, through: date | None) -> str:
    """Return the dataset key of a derived table that is valid for a single cutoff date."""
    return f"{table}_through_{through}"


def costed_lines(
    data: Dataset, train_end: date | None = TRAIN_END, keep_salt: bool = False
) -> DataFrame:
    """Return delivered lines with cost and profit, omitting product labels for a cheaper join."""
    return delivered_lines(
        data, train_end, with_products=True, labels=(), keep_salt=keep_salt
    )


def build_booked_lines(data: Dataset, labels: Sequence[str] = ()) -> DataFrame:
    """Return lines with cost and profit for all orders with a date, regardless of status."""
    orders = data.shop_orders.where("order_date IS NOT NULL")
    extra_columns = [name for name in orders.columns if name == "order_month"]
    return build_sales_lines(
        data.order_items, orders, data.products, extra_columns, "product_id", labels
    )


def join_order_payments(
    orders: DataFrame, payments: DataFrame, keep_unpaid: bool = False
) -> DataFrame:
    """Add the paid amount to orders as ``total_amount``.

    Unpaid orders are dropped, or kept with a null amount if ``keep_unpaid`` is set. The join is
    skipped for prepared orders that already have the column.
    """
    if "total_amount" in orders.columns:
        return orders if keep_unpaid else orders.where("total_amount IS NOT NULL")
    paid_amounts = payments.selectExpr("order_id", "payment_value AS total_amount")
    return orders.join(paid_amounts, "order_id", "left" if keep_unpaid else "inner")


def aggregate_by_order(lines: DataFrame, **amounts: str) -> DataFrame:
    """Sum the amounts per order, so that a later join to orders has fewer rows and no skew."""
    sum_exprs = {name: total(amount) for name, amount in amounts.items()}
    return lines.groupBy("order_id").agg(*to_aliased_columns(**sum_exprs))


def aggregate_by_product(
    items: DataFrame, products: DataFrame, carry: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate lines per product, including the label or ``unit_cost`` columns in ``carry``.

    Products are joined after aggregation to avoid skew. The join is skipped for prepared lines.
    """
    if "unit_cost" in items.columns:
        return items.groupBy("product_id", *carry).agg(
            *to_aliased_columns(**aggregates)
        )
    product_dim = products.withColumnRenamed("cogs", "unit_cost").select(
        "product_id", *carry
    )
    product_totals = items.groupBy("product_id").agg(*to_aliased_columns(**aggregates))
    return product_totals.join(product_dim, "product_id", "left")


def product_sales(data: Dataset) -> DataFrame:
    """Pre-aggregate costed lines per product, for analyses that need no order-level detail."""
    lines = build_sales_lines(data.order_items, products=data.products)
    sum_exprs = {
        "quantity": "sum(quantity)",
        "discount_amount": "sum(discount_amount)",
        "item_revenue": f"sum({derived_column_sql(lines, 'item_revenue')})",
    }
    return aggregate_by_product(
        lines,
        data.products,
        [*PRODUCT_GROUP_COLUMNS, "unit_cost"],
        **sum_exprs,
        **LINE_AGGREGATES,
    )


def get_sold_items(data: Dataset) -> DataFrame:
    """Return the dataset's ``product_sales`` table, falling back to ``order_items``."""
    return data["product_sales" if "product_sales" in data else "order_items"]


def join_item_costs(
    items: DataFrame, products: DataFrame, labels: Sequence[str] = ()
) -> DataFrame:
    """Add cost and labels to ``get_sold_items`` output; per-product aggregates already have them."""
    is_aggregated = LINE_AGGREGATES.keys() <= set(items.columns)
    return (
        items
        if is_aggregated
        else build_sales_lines(items, products=products, labels=labels)
    )


def deduplicate_shipments(shipments: DataFrame) -> DataFrame:
    """Keep one shipment per order; additional rows for an order are treated as duplicates."""
    return shipments.dropDuplicates(["order_id"])


def buyers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the customers who placed at least one of the given orders."""
    return customers.join(
        orders.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def daily_sales(data: Dataset, with_cost: bool = True) -> DataFrame:
    """Return shop-wide ``revenue`` and ``cogs`` per ``sales_date``, omitting days without sales.

    The dataset's ``daily_sales`` table is used as is, if present. Otherwise gross revenue is
    summed over the lines of all order statuses, and unknown costs are treated as 0.
    """
    measures = ["revenue", "cogs"] if with_cost else ["revenue"]
    if "daily_sales" in data:
        return data.daily_sales.select("sales_date", *measures)
    lines = build_sales_lines(
        data.order_items, products=data.products if with_cost else None, labels=()
    )
    return (
        aggregate_by_order(lines, **{name: name for name in measures})
        .join(data.shop_orders.where("order_date IS NOT NULL"), "order_id")
        .groupBy(*to_aliased_columns(sales_date="order_date"))
        .agg(*to_aliased_columns(**{name: total(name) for name in measures}))
    )


def reconcile_daily_sales(data: Dataset, reported: DataFrame) -> DataFrame:
    """Compare reported daily revenue and cost with the orders' gross, net and paid revenue.

    The status is ``unreported`` if either reported figure is missing, ``matched`` if both are
    within a cent of the lines' gross revenue and cost, and ``differs`` otherwise.
    """
    lines = build_sales_lines(data.order_items, products=data.products, labels=())
    order_totals = aggregate_by_order(
        lines, gross_revenue="revenue", net_revenue=NET_REVENUE_SQL, line_cogs="cogs"
    )
    dated_orders = data.shop_orders.where("order_date IS NOT NULL")
    orders = join_order_payments(dated_orders, data.payments, keep_unpaid=True).join(
        order_totals, "order_id", "left"
    )
    source_dfs = [orders.withColumnRenamed("order_date", "sales_date"), reported]
    within_tolerance = f"greatest(abs(revenue_gap), abs(cogs_gap)) <= {MONEY_TOLERANCE}"
    status_cases = [
        ("unreported", "revenue_gap IS NULL OR cogs_gap IS NULL"),
        ("matched", within_tolerance),
    ]
    return (
        union_by_name(source_dfs)
        .groupBy("sales_date")
        .agg(
            *to_aliased_columns(
                reported_revenue="max(revenue)",
                reported_cogs="max(cogs)",
                **{name: total(name) for name in order_totals.columns[1:]},
                paid_revenue=total("total_amount"),
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                revenue_gap="reported_revenue - gross_revenue",
                cogs_gap="reported_cogs - line_cogs",
                status=case_when(status_cases, "differs"),
            ),
        )
    )


def add_sales_margins(sales: DataFrame) -> DataFrame:
    """Add month, gross profit and gross margin to daily sales; margin is null at zero revenue."""
    return sales.selectExpr(
        "sales_date",
        "trunc(sales_date, 'month') AS month_start",
        "revenue",
        "cogs",
        "revenue - cogs AS gross_profit",
        f"{safe_divide('revenue - cogs', 'revenue')} AS gross_margin",
    )


def build_financial_aggs(lines: DataFrame) -> dict[str, str]:
    """Return sum expressions for revenue, and for cost and profit if products were joined."""
    return {
        name: total(name)
        for name in ("revenue", "cogs", "profit")
        if name in lines.columns
    }


def aggregate_daily_revenue(
    lines: DataFrame, keys: Sequence[str] = (), dense: bool = True
) -> DataFrame:
    """Aggregate revenue, units and distinct orders per ``order_date``.

    Cost and profit are included if available, and both exclude lines with unknown cost. With
    ``dense``, missing days between the first and last date of each series are filled with zeros.
    """
    financial_aggs = build_financial_aggs(lines)
    daily_df = lines.groupBy(*keys, "order_date").agg(
        *to_aliased_columns(
            **financial_aggs,
            items_sold="sum(quantity)",
            n_orders="count(DISTINCT order_id)",
        )
    )
    return fill_gaps(daily_df, Timeline("order_date", keys)) if dense else daily_df


def order_economics(lines: DataFrame) -> DataFrame:
    """Compute per-order revenue, cost, profit, units, product count, discount and margin.

    Expects costed lines as input.
    """
    return lines.groupBy("order_id").agg(
        *to_aliased_columns(
            revenue=total("revenue"),
            cogs=total("cogs"),
            profit=total("profit"),
            units="sum(quantity)",
            n_products="count(DISTINCT product_id)",
            total_discount=total("discount_amount"),
            margin_pct=percent(total("profit"), "sum(revenue)"),
        )
    )


def compute_line_economics(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add product labels, net revenue, profit and discount rate to each order line."""
    return build_sales_lines(items, products=products).select(
        *items.columns,
        "category",
        "segment",
        "unit_cost",
        *to_aliased_columns(
            item_revenue=NET_REVENUE_SQL,
            item_profit=f"{NET_REVENUE_SQL} - cogs",
            discount_rate=safe_divide("coalesce(discount_amount, 0)", "revenue"),
            is_discounted=indicator("discount_amount > 0"),
        ),
    )


def add_delivery_time(shipments: DataFrame) -> DataFrame:
    """Add ``delivery_time``, the signed number of days from ship date to delivery date."""
    return shipments.withColumn(
        "delivery_time", expr(derived_column_sql(shipments, "delivery_time"))
    )


def enrich_orders(data: Dataset) -> DataFrame:
    """Add paid amount, calendar fields (Monday is 0), location and delivery time to each order."""
    orders = data.shop_orders
    delivery_times = add_delivery_time(deduplicate_shipments(data.shipments)).select(
        "order_id", "delivery_time"
    )
    joined_df = join_order_payments(orders, data.payments, keep_unpaid=True).join(
        delivery_times, "order_id", "left"
    )
    locations = data.postal_areas.select("zip", "region", "district")
    return lookup(joined_df, locations, "zip", keys_from=orders).select(
        *orders.columns,
        "total_amount",
        *to_aliased_columns(
            order_month=DERIVATIONS["order_month"],
            order_quarter="quarter(order_date)",
            order_year=DERIVATIONS["order_year"],
            day_of_week="weekday(order_date)",
            is_weekend=indicator("weekday(order_date) >= 5"),
            is_delivered=indicator("order_status = 'delivered'"),
        ),
        "region",
        "district",
        "delivery_time",
    )


def temporal_split(
    data: Dataset,
    train_end: date = TRAIN_END,
    validation_start: date = VALIDATION_START,
) -> dict[str, Dataset]:
    """Split the data by date into ``train`` and ``validation`` datasets.

    Lines, payments and shipments are inner-joined to the training orders, adding ``order_date``.
    Customers are limited to those with a training order, while traffic and inventory are filtered
    on their own date columns. The validation set contains only orders. Orders with a null date
    are excluded from both sets.
    """
    orders = filter_through_date(data.shop_orders, "order_date", train_end)
    order_dates = orders.select("order_id", "order_date")
    child_tables = {
        name: lookup(data[name], order_dates, "order_id", "inner")
        for name in ("order_items", "payments", "shipments")
    }
    train_tables = {
        "shop_orders": orders,
        **child_tables,
        "customers": buyers(data.customers, orders),
        "web_traffic": filter_through_date(data.web_traffic, "traffic_date", train_end),
        "inventory": filter_through_date(data.inventory, "snapshot_date", train_end),
    }
    validation_orders = data.shop_orders.where(
        f"order_date >= {literal(validation_start)}"
    )
    return {
        "train": Dataset(train_tables),
        "validation": Dataset({"shop_orders": validation_orders}),
    }
