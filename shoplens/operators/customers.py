"""Customer analytics: RFM segmentation, cohort retention, repeat purchases and acquisition.

Orders are pre-aggregated per customer, or per customer and date, before any window or join. This
limits data skew: even a customer with a third of all orders contributes at most one row per date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from shoplens.functions.expressions import (
    case_when,
    indicator,
    literal,
    mean,
    to_aliased_columns,
    percent,
    safe_divide,
    total,
)
from shoplens.functions.frames import unpivot_dimensions, merge_scalar_aggregates
from shoplens.functions.joins import lookup, join_group_totals
from shoplens.functions.quantiles import compute_exact_quantiles
from shoplens.functions.ranking import SortedRows, sort_rows
from shoplens.functions.windows import (
    Timeline,
    at_or_above_mean,
    month_number,
    month_start,
    over,
    share_pct,
)
from shoplens.operators.cleaning import fill_null_categories
from shoplens.operators.sales import (
    get_cutoff_table_name,
    filter_through_date,
    filter_delivered_orders,
    derived_column_sql,
    join_order_payments,
    build_sales_lines,
)
from shoplens.periods import TRAIN_END
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import materialize

DEMOGRAPHIC_COLUMNS = ("gender", "age_group", "acquisition_channel")

# Minimum, quartiles and maximum: the edges of four equal-frequency bins.
QUARTILE_EDGES = (0, 0.25, 0.5, 0.75, 1)

# Positions of the three quartiles in the sort order, and the measures that are scored by rank.
QUARTILE_POSITION_EXPRS = tuple(
    f"{quartile} * (seen_end - 1) div 4" for quartile in (1, 2, 3)
)
RANKED_SCORE_COLUMNS = {"frequency": "f_score", "monetary": "m_score"}

# Segments by the sum of the three RFM scores; lower sums default to "Lost".
SCORE_SEGMENTS = (
    ("Champions", "rfm_score >= 10"),
    ("Loyal", "rfm_score >= 8"),
    ("Potential", "rfm_score >= 6"),
    ("At Risk", "rfm_score >= 4"),
)

# Rule-based marketing segments. The first match applies; the default is "Hibernating / Lost".
RULE_SEGMENTS = (
    ("Champions", "r_score >= 3 AND f_score >= 3 AND m_score >= 3"),
    ("Loyal Customers", "r_score >= 3 AND f_score >= 2"),
    ("Recent/New", "r_score >= 3"),
    ("At Risk", "f_score >= 3"),
)


def delivered_totals(
    orders: DataFrame, items: DataFrame, as_of: date = TRAIN_END
) -> DataFrame:
    """Return the latest date, count and gross revenue of each customer's delivered orders.

    Every customer with an order up to ``as_of`` gets a row, even if none was delivered.
    """
    placed_orders = filter_through_date(orders, "order_date", as_of).select(
        "order_id",
        "customer_id",
        *to_aliased_columns(sold="IF(order_status = 'delivered', order_date, NULL)"),
    )
    return (
        _with_gross_revenue(placed_orders, items)
        .groupBy("customer_id")
        .agg(
            *to_aliased_columns(
                last_order="max(sold)",
                frequency="count(sold)",
                revenue=total("IF(sold IS NULL, NULL, revenue)"),
            )
        )
    )


def compute_rfm_measures(
    orders: DataFrame,
    items: DataFrame,
    as_of: date = TRAIN_END,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Compute recency in days, frequency and gross spend per customer with delivered orders.

    Pass precomputed ``delivered_totals`` for the same ``as_of`` date as ``totals`` to reuse them.
    """
    if totals is None:
        totals = delivered_totals(filter_delivered_orders(orders, as_of), items, as_of)
    return totals.where("customer_id IS NOT NULL AND frequency > 0").selectExpr(
        "customer_id",
        f"datediff({literal(as_of)}, last_order) AS recency",
        "frequency",
        "revenue AS monetary",
    )


def rfm_scores(
    orders: DataFrame,
    items: DataFrame,
    as_of: date = TRAIN_END,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Score each customer with delivered orders from 1 to 4 on recency, frequency and gross spend.

    Recency is binned by value. Frequency and spend are binned by rank, with ties broken by customer
    ID, so the bins are equally sized even when most buyers ordered once. This needs no per-row
    rank: each buyer is compared with the three buyers at the quartile cutoffs.
    """
    measures = compute_rfm_measures(orders, items, as_of, totals)
    sorted_measures = _sort_by_ranked_measures(measures)
    buyers = sorted_measures.rows.where("measure = 'frequency'")
    cutoffs = sorted_measures.at_places(QUARTILE_POSITION_EXPRS).agg(
        *_build_quartile_cutoff_aggs()
    )
    thresholds = merge_scalar_aggregates(cutoffs, _compute_recency_edges(buyers))
    return join_group_totals(buyers, thresholds).select(
        *measures.columns, *_build_rfm_score_columns()
    )


def build_daily_purchase_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return gross ``revenue`` and purchase history per customer and ``order_date``.

    ``revenue`` is null on days without order lines. ``before`` and ``after`` are snapshots of the
    customer's last order date, order count and spend at the start and end of ``month``.
    ``next_month`` is the month of the next order, and ``days_since_purchase`` counts from the
    previous day with order lines. Guests share a null ``customer_id`` and have null history.
    """
    timeline = Timeline("order_date", ["customer_id"])

    def build_snapshot_sql(frame_end: str) -> str:
        window = over(
            timeline.keys, "month", f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        )
        return (
            f"struct(max(order_date) {window} AS last_order, sum(n_orders) {window} AS frequency,"
            f" coalesce(sum(revenue) {window}, 0) AS monetary)"
        )

    last_purchase_sql = (
        f"max(IF(revenue IS NULL, NULL, order_date)) {timeline.rows(None, -1)}"
    )
    history_exprs = {
        "before": build_snapshot_sql("1 PRECEDING"),
        "after": build_snapshot_sql("CURRENT ROW"),
        "next_month": timeline.lag("month", -1),
        "days_since_purchase": f"datediff(order_date, {last_purchase_sql})",
    }
    non_guest_exprs = {
        name: f"IF(customer_id IS NULL, NULL, {sql})"
        for name, sql in history_exprs.items()
    }
    return (
        _with_gross_revenue(orders, items)
        .groupBy("customer_id", "order_date")
        .agg(*to_aliased_columns(n_orders="count(*)", revenue="sum(revenue)"))
        .select("*", *to_aliased_columns(month=month_number("order_date")))
        .select("*", *to_aliased_columns(**non_guest_exprs))
    )


def add_point_in_time_rfm_scores(days: DataFrame) -> DataFrame:
    """Add each customer's ``segment``, as defined by ``rfm_scores``, as of the start of the month.

    ``days`` is the materialized output of ``build_daily_purchase_history``. The segment is null for
    guests and for customers who are new that month. A customer's snapshot stays valid until their
    next month with orders, so a single sort of the snapshots gives the quartiles for all months
    without replicating each customer per month.
    """
    snapshots = (
        join_group_totals(days, days.selectExpr("max(month) AS final_month"))
        .select(
            "*",
            *to_aliased_columns(
                first="month + 1", last="coalesce(next_month, final_month)"
            ),
        )
        .where("customer_id IS NOT NULL AND first <= last")
        .select("customer_id", "first", "last", "after.*")
    )
    quartile_rows = _sort_by_ranked_measures(
        snapshots.drop("last_order")
    ).at_places_per_period(QUARTILE_POSITION_EXPRS, "first", "last")
    cutoffs = quartile_rows.groupBy(*to_aliased_columns(month="period")).agg(
        *_build_quartile_cutoff_aggs()
    )
    recency_sql = f"datediff({month_start('month')}, last_order) - 1"
    recency_edges = (
        snapshots.groupBy("last_order", "first", "last")
        .count()
        .selectExpr("*", "explode(sequence(first, last)) AS month")
        .groupBy("month")
        .agg(
            *to_aliased_columns(
                recency_edges=f"percentile({recency_sql}, array{QUARTILE_EDGES}, count)"
            )
        )
    )
    scored = (
        lookup(days, materialize(cutoffs.join(recency_edges, "month")), "month")
        .select("*", "before.*")
        .select("*", *to_aliased_columns(recency=recency_sql))
        .select("*", *_build_rfm_score_columns())
    )
    return scored.select(
        *days.columns, *to_aliased_columns(segment="IF(frequency > 0, segment, NULL)")
    )


def customer_totals(data: Dataset) -> DataFrame:
    """Return order count, paid spend and last order date per customer, for reuse as ``totals``."""
    return _customer_totals(data.shop_orders, data.payments)


def rfm_rule_segments(
    orders: DataFrame, payments: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Assign each buyer a three-digit RFM code, based on paid spend, and a rule-based segment.

    All order statuses are included. Recency is relative to the latest order date in the table.
    """
    customers = (
        materialize(_customer_totals(orders, payments)) if totals is None else totals
    )
    measures = (
        join_group_totals(
            customers, customers.selectExpr("max(last_order) AS latest_order")
        )
        .where("customer_id IS NOT NULL AND last_order IS NOT NULL")
        .selectExpr(
            "customer_id",
            "datediff(latest_order, last_order) AS recency",
            "n_orders AS frequency",
            "spend AS monetary",
        )
    )
    edge_quantiles = {
        f"edge_{index}": quantile for index, quantile in enumerate(QUARTILE_EDGES)
    }
    monetary_edges = compute_exact_quantiles(
        measures, "monetary", **edge_quantiles
    ).selectExpr(f"array({', '.join(edge_quantiles)}) AS monetary_edges")
    return join_group_totals(
        measures,
        merge_scalar_aggregates(_compute_recency_edges(measures), monetary_edges),
    ).selectExpr(
        *measures.columns,
        f"{_quartile_score_sql('recency', reverse=True)} AS r_score",
        "int(IF(frequency > 4, 4, least(frequency, 3))) AS f_score",
        f"{_quartile_score_sql('monetary')} AS m_score",
        "concat(string(r_score), string(f_score), string(m_score)) AS rfm_code",
        f"{case_when(RULE_SEGMENTS, 'Hibernating / Lost')} AS segment",
    )


def summarize_rfm_segments(segmented: DataFrame) -> DataFrame:
    """Summarize size, mean RFM measures and revenue share per segment, for either segmentation."""
    return (
        segmented.groupBy("segment")
        .agg(
            *to_aliased_columns(
                n_customers="count(*)",
                avg_recency=mean("recency"),
                avg_frequency=mean("frequency"),
                avg_monetary=mean("monetary"),
                total_monetary="sum(monetary)",
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                customer_pct=share_pct("n_customers"),
                revenue_pct=share_pct("total_monetary"),
            ),
        )
    )


def compute_cohort_retention(orders: DataFrame, last_n: int = 12) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Month offsets with no active customers have no row. ``is_recent_cohort`` flags the latest
    ``last_n`` cohorts.
    """
    offset_sql = f"{month_number('month')} - {month_number('cohort_month')}"
    cohort_size_sql = f"max(active_customers) {over(['cohort_month'])}"
    return (
        _filter_dated_customer_orders(orders)
        .selectExpr(
            "customer_id", f"{derived_column_sql(orders, 'order_month')} AS month"
        )
        .distinct()
        .selectExpr("month", f"min(month) {over(['customer_id'])} AS cohort_month")
        .groupBy("cohort_month", *to_aliased_columns(month_offset=offset_sql))
        .agg(*to_aliased_columns(active_customers="count(*)"))
        .select(
            "*",
            *to_aliased_columns(
                cohort_size=cohort_size_sql,
                retention_pct=percent("active_customers", cohort_size_sql),
                is_recent_cohort=f"dense_rank() {over(order='cohort_month DESC')} <= {last_n}",
            ),
        )
    )


def compute_retention_curve(cohorts: DataFrame, periods: int = 13) -> DataFrame:
    """Compute the unweighted mean retention across cohorts per month offset, as a fraction.

    A cohort with no orders at an offset is excluded from that mean rather than counted as 0, so the
    curve is biased upward when cohorts are small.
    """
    return (
        cohorts.where(f"month_offset < {periods}")
        .groupBy("month_offset")
        .agg(
            *to_aliased_columns(
                n_cohorts="count(*)",
                avg_retention="avg(active_customers / cohort_size)",
            )
        )
    )


def count_order_gaps(orders: DataFrame) -> DataFrame:
    """Return a histogram of the number of days between a customer's consecutive orders."""
    next_order_sql = Timeline("order_date", ["customer_id"]).lag("order_date", -1)
    return (
        _filter_dated_customer_orders(orders)
        .groupBy("customer_id", "order_date")
        .count()
        .selectExpr(
            "count - 1 AS same_day",
            f"datediff({next_order_sql}, order_date) AS until_next",
        )
        .selectExpr("stack(2, 0, same_day, until_next, 1L) AS (gap_days, n_gaps)")
        .where("gap_days IS NOT NULL AND n_gaps > 0")
        .groupBy("gap_days")
        .agg(*to_aliased_columns(n_gaps="sum(n_gaps)"))
    )


def compute_repurchase_intervals(
    orders: DataFrame, within_days: int = 90, max_gap_days: int = 365
) -> DataFrame:
    """Return the distribution of order gaps up to ``max_gap_days``, with totals over all gaps."""
    total_gaps_sql = f"sum(n_gaps) {over()}"
    short_gaps_sql = f"sum(IF(gap_days <= {within_days}, n_gaps, 0)) {over()}"
    summary_exprs = {
        "total_gaps": total_gaps_sql,
        f"within_{within_days}_pct": percent(short_gaps_sql, total_gaps_sql),
    }
    return (
        count_order_gaps(orders)
        .select("*", *to_aliased_columns(**summary_exprs))
        .where(f"gap_days <= {max_gap_days}")
    )


def compute_customer_value_kpis(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row with the repeat rate and mean paid revenue over all registered customers."""
    totals = _customer_totals(orders, payments) if totals is None else totals
    purchase_stats = totals.agg(
        *to_aliased_columns(
            repeaters="count_if(customer_id IS NOT NULL AND n_orders > 1)",
            revenue=total("spend"),
        )
    )
    return merge_scalar_aggregates(
        purchase_stats, customers.selectExpr("count(*) AS registered")
    ).select(
        *to_aliased_columns(
            repeat_customer_pct=percent("repeaters", "registered"),
            avg_lifetime_value=safe_divide("revenue", "registered"),
        )
    )


def customer_profile(data: Dataset, train_end: date = TRAIN_END) -> DataFrame:
    """Aggregate training-period buyers and delivered gross revenue by demographic and region."""
    spend = data.get(get_cutoff_table_name("delivered_totals", train_end))
    if spend is None:
        spend = delivered_totals(data.shop_orders, data.order_items, train_end)
    regions = data.postal_areas.select("zip", "region")
    buyers = lookup(data.customers, regions, "zip").join(spend, "customer_id")
    filled_buyers = fill_null_categories(
        buyers, dict.fromkeys(DEMOGRAPHIC_COLUMNS, "Unknown")
    )
    return (
        unpivot_dimensions(filled_buyers, [*DEMOGRAPHIC_COLUMNS, "region"])
        .groupBy("dimension", "label")
        .agg(*to_aliased_columns(buyers="count(*)", revenue="sum(revenue)"))
    )


def compute_revenue_by_demographic(
    lines: DataFrame,
    customers: DataFrame,
    dimensions: Sequence[str] = ("gender", "age_group"),
) -> DataFrame:
    """Compute gross revenue and revenue share per demographic value, excluding missing values."""
    spend = lines.groupBy("customer_id").agg(
        *to_aliased_columns(revenue="sum(revenue)")
    )
    return (
        unpivot_dimensions(customers.join(spend, "customer_id"), dimensions)
        .groupBy("dimension", "label")
        .agg(*to_aliased_columns(revenue="sum(revenue)"))
        .select(
            "*", *to_aliased_columns(revenue_pct=share_pct("revenue", ["dimension"]))
        )
    )


def channel_scorecard(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return buyer count, mean orders, mean spend and revenue share per acquisition channel."""
    totals = _customer_totals(orders, payments) if totals is None else totals
    return (
        customers.where("acquisition_channel IS NOT NULL")
        .join(totals, "customer_id")
        .groupBy("acquisition_channel")
        .agg(
            *to_aliased_columns(
                buyers="count(*)",
                avg_orders=mean("n_orders"),
                avg_spend=mean("spend"),
                revenue="sum(spend)",
            )
        )
        .select("*", *to_aliased_columns(revenue_pct=share_pct("revenue")))
    )


def build_source_device_scorecard(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return order count, average order value (AOV) and revenue share per source and per device.

    AOV is based on paid amounts. Sources are also assigned a quadrant, based on whether their order
    count and AOV are at or above the mean across all sources.
    """
    is_high_volume, is_high_value = (
        at_or_above_mean(name, ["dimension"]) for name in ("n_orders", "aov")
    )
    quadrant_rules = (
        ("Stars", f"{is_high_volume} AND {is_high_value}"),
        ("Growth", is_high_value),
        ("Cash Cow", is_high_volume),
    )
    quadrant_sql = (
        f"IF(dimension = 'order_source', {case_when(quadrant_rules, 'Review')}, NULL)"
    )
    order_payments = join_order_payments(orders, payments, keep_unpaid=True)
    return (
        unpivot_dimensions(order_payments, ["order_source", "device_type"])
        .groupBy("dimension", "label")
        .agg(
            *to_aliased_columns(
                n_orders="count(*)",
                aov=mean("total_amount"),
                revenue=total("total_amount"),
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                revenue_pct=share_pct("revenue", ["dimension"]), quadrant=quadrant_sql
            ),
        )
    )


def _filter_dated_customer_orders(orders: DataFrame) -> DataFrame:
    return orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")


def _with_gross_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    order_revenue = (
        build_sales_lines(items)
        .groupBy("order_id")
        .agg(*to_aliased_columns(revenue="sum(revenue)"))
    )
    return orders.join(order_revenue, "order_id", "left")


def _customer_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return order count, paid spend and last order date per customer; guests share a null key."""
    return (
        join_order_payments(orders, payments, keep_unpaid=True)
        .groupBy("customer_id")
        .agg(
            *to_aliased_columns(
                n_orders="count(*)",
                spend=total("total_amount"),
                last_order="max(order_date)",
            )
        )
    )


def _sort_by_ranked_measures(buyers: DataFrame) -> SortedRows:
    unpivot_sql = (
        "explode(map('frequency', frequency, 'monetary', monetary)) AS (measure, value)"
    )
    return sort_rows(
        buyers.selectExpr("*", unpivot_sql), ["value", "customer_id"], by=["measure"]
    )


def _build_quartile_cutoff_aggs() -> list[Column]:
    """Build aggregates that collect the sort key at each quartile of each ranked measure."""
    cutoff_exprs = {}
    for measure in RANKED_SCORE_COLUMNS:
        sort_key = f"struct({measure}, customer_id)"
        quartile_exprs = (
            f"min(IF(measure = '{measure}' AND seen > {position}, {sort_key}, NULL))"
            for position in QUARTILE_POSITION_EXPRS
        )
        cutoff_exprs[f"{measure}_cuts"] = f"array({', '.join(quartile_exprs)})"
    return to_aliased_columns(**cutoff_exprs)


def _build_rfm_score_columns() -> list[Column]:
    """Build the three RFM scores, their sum and the segment from the cutoffs and recency edges."""
    score_exprs = {}
    for measure, score_col in RANKED_SCORE_COLUMNS.items():
        sort_key = f"struct({measure}, customer_id)"
        above_cutoff_flags = (
            indicator(f"{measure}_cuts[{index}] < {sort_key}") for index in range(3)
        )
        score_exprs[score_col] = f"1 + {' + '.join(above_cutoff_flags)}"
    return to_aliased_columns(
        r_score=_quartile_score_sql("recency", reverse=True),
        **score_exprs,
        rfm_score="r_score + f_score + m_score",
        segment=case_when(SCORE_SEGMENTS, "Lost"),
    )


def _compute_recency_edges(measures: DataFrame) -> DataFrame:
    # Recency in days has low cardinality, so the built-in exact percentile needs little memory.
    return measures.selectExpr(
        f"percentile(recency, array{QUARTILE_EDGES}) AS recency_edges"
    )


def _quartile_score_sql(measure: str, reverse: bool = False) -> str:
    """Return SQL that bins a value from 1 to 4 by ``<measure>_edges``; always 1 if edges repeat."""
    edges_col = f"{measure}_edges"
    edges_below_sql = " + ".join(
        indicator(f"{edges_col}[{index}] < {measure}") for index in (1, 2, 3)
    )
    score_sql = f"4 - ({edges_below_sql})" if reverse else f"1 + {edges_below_sql}"
    has_distinct_edges = " AND ".join(
        f"{edges_col}[{index}] < {edges_col}[{index + 1}]" for index in range(4)
    )
    return f"IF({has_distinct_edges}, {score_sql}, 1)"
