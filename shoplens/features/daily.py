"""The shop's daily training series and the wide feature table built from it.

Fact tables are aggregated to daily grain first, so all later windows and joins scale with the
number of days rather than the number of fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoplens.features import history
from shoplens.features.dates import (
    add_calendar_features,
    add_event_features,
    add_fourier_features,
)
from shoplens.functions.calendar import as_of_join, fill_gaps
from shoplens.functions.expressions import (
    indicator,
    literal,
    lowercase,
    to_aliased_columns,
    safe_divide,
    total,
)
from shoplens.functions.frames import (
    unpivot_dimensions,
    unpivot_numeric,
    select_for_report,
)
from shoplens.functions.joins import (
    aggregate_by_key,
    maybe_repartition,
    join_group_totals,
)
from shoplens.functions.sizing import estimate_partitions
from shoplens.functions.windows import Timeline, over
from shoplens.operators.sales import (
    aggregate_daily_revenue,
    delivered_lines,
    build_financial_aggs,
)
from shoplens.operators.timeseries import aggregate_daily_visits
from shoplens.periods import TRAIN_END
from shoplens.session import run_concurrently
from shoplens.sources.dataset import Dataset
from shoplens.sources.scratch import materialize

DATE_COL = "feature_date"
SHOP_TIMELINE = Timeline(DATE_COL)
WARMUP_DAYS = 365

BASE_MEASURES = (
    "revenue",
    "cogs",
    "profit",
    "items_sold",
    "n_orders",
    "n_customers",
    "avg_discount",
    "total_discount",
    "promo_rate",
    "aov",
    "items_per_order",
)
DEMAND_MEASURES = ("avg_price_sold", "new_customer_ratio")
SAME_DAY_CHANGE_PREFIXES = ("revenue_diff_", "revenue_pct_change_")
MIX_PREFIXES = {"category": "cat_share_", "segment": "seg_share_"}


def build_date_spine(lines: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last order date in ``lines``."""
    return fill_gaps(
        lines.selectExpr(f"order_date AS {DATE_COL}").distinct(), SHOP_TIMELINE
    )


def build_daily_volume(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return gap-filled daily revenue, units, orders and AOV; cheaper than ``build_daily_base``."""
    daily_df = aggregate_daily_revenue(lines, keys).withColumnRenamed(
        "order_date", DATE_COL
    )
    return daily_df.select(
        "*", *to_aliased_columns(aov=ratio_or_zero("revenue", "n_orders"))
    )


def build_daily_base(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the gap-filled daily series of base and demand measures, which are never null.

    Cost and profit are included if present in ``lines``. ``new_customer_ratio`` is the fraction of
    lines ordered on the customer's first purchase date. If ``lines`` was built with ``keep_salt``,
    task size stays bounded even when a single order is heavily skewed.
    """
    daily_df = _aggregate_daily_counts(lines, keys, **_additive_aggregates(lines))
    return fill_gaps(
        daily_df.select(*keys, DATE_COL, *_build_measure_columns(daily_df)),
        Timeline(DATE_COL, keys),
    )


def add_date_features(df: DataFrame) -> DataFrame:
    """Add all calendar, shopping-event and Fourier features."""
    return add_fourier_features(
        add_event_features(add_calendar_features(df, DATE_COL), DATE_COL), DATE_COL
    )


def add_sales_lag_features(
    df: DataFrame, timeline: Timeline = SHOP_TIMELINE
) -> DataFrame:
    """Add the standard lags of the sales measures and the revenue change features."""
    df = history.add_lag_features(
        df, timeline, ("revenue", "n_orders", "items_sold", "aov")
    )
    df = history.add_seasonal_lag_features(df, timeline, "revenue")
    return history.add_change_features(df, timeline, "revenue")


def add_sales_rolling_features(
    df: DataFrame, timeline: Timeline = SHOP_TIMELINE
) -> DataFrame:
    """Add the standard rolling, expanding and exponentially weighted statistics of past sales."""
    all_statistics = tuple(history.ROLLING_STATISTICS)
    df = history.add_rolling_features(
        df, timeline, ["revenue"], statistics=all_statistics
    )
    df = history.add_rolling_features(df, timeline, ["n_orders", "items_sold"])
    df = history.add_expanding_mean(df, timeline, "revenue")
    df = history.add_ewm_features(df, timeline, "revenue")
    return df.select(
        "*",
        *to_aliased_columns(
            revenue_cv_30=safe_divide("revenue_std_30", "revenue_ma_30")
        ),
    )


def demand_features(
    base_df: DataFrame, customers: DataFrame, timeline: Timeline = SHOP_TIMELINE
) -> DataFrame:
    """Add trailing means of price, promo rate, active customers, signups and new-customer ratio."""
    signups_df = customers.groupBy(
        *to_aliased_columns(**{DATE_COL: "signup_date"})
    ).agg(*to_aliased_columns(signups="count(*)"))
    measures = {
        "promo_rate": "promo_rate",
        "active_customers": "n_customers",
        "new_signups": "coalesce(signups, 0)",
    }
    mean_exprs = {
        f"{name}_ma_{w}": timeline.past_mean(expr, w)
        for name, expr in measures.items()
        for w in (7, 30)
    }
    return base_df.join(signups_df, DATE_COL, "left").select(
        *base_df.columns,
        *to_aliased_columns(
            avg_price_sold_ma7=timeline.past_mean("avg_price_sold", 7),
            **mean_exprs,
            new_customer_ratio_ma7=timeline.past_mean("new_customer_ratio", 7),
        ),
    )


def add_traffic_features(
    df: DataFrame, traffic: DataFrame, timeline: Timeline = SHOP_TIMELINE
) -> DataFrame:
    """Add lags and trailing means of web sessions, and the ratio of the 7-day to 30-day mean."""
    df = df.join(aggregate_daily_visits(traffic, DATE_COL), DATE_COL, "left")
    df = df.selectExpr("*", "coalesce(visits, 0) AS web_visits")
    df = history.add_lag_features(df, timeline, ["web_visits"], (1, 3))
    df = history.add_rolling_features(df, timeline, ["web_visits"], (7, 14, 30), ["ma"])
    trend_ratio = safe_divide("web_visits_ma_7", "web_visits_ma_30")
    return df.select("*", *to_aliased_columns(web_trend_ratio=trend_ratio)).drop(
        "visits", "web_visits"
    )


def compute_running_promotion_totals(
    promotions: DataFrame, **amounts: str
) -> DataFrame:
    """Sum each ``amounts`` expression over active promotions, on every date the sum can change.

    Each promotion contributes a positive delta on its start date and a negative delta the day after
    its end date, so the cost is independent of its duration. Promotions with a null date or a start
    date after the end date are ignored.
    """
    deltas_df = (
        promotions.where("start_date <= end_date")
        .selectExpr(
            "*",
            f"stack(2, start_date, 1, date_add(end_date, 1), -1) AS ({DATE_COL}, step)",
        )
        .groupBy(DATE_COL)
        .agg(
            *to_aliased_columns(
                **{
                    name: total(f"step * ({amount})")
                    for name, amount in amounts.items()
                }
            )
        )
    )
    return deltas_df.select(
        DATE_COL,
        *to_aliased_columns(
            **{name: f"sum({name}) {SHOP_TIMELINE.ordered}" for name in amounts}
        ),
    )


def add_active_promotion_features(df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add the number of active promotions on each day and on the previous day."""
    df = as_of_join(
        df, compute_running_promotion_totals(promotions, running="1"), SHOP_TIMELINE
    )
    active_count = "coalesce(running, 0)"
    count_cols = to_aliased_columns(
        n_active_promos=active_count,
        n_active_promos_lag1=SHOP_TIMELINE.lag(active_count, 1),
    )
    return df.select("*", *count_cols).drop("running")


def add_stock_features(
    df: DataFrame, inventory: DataFrame, timeline: Timeline = SHOP_TIMELINE
) -> DataFrame:
    """Add the 1-day lag and 7-day trailing mean of stock, forward-filled between snapshots."""
    snapshots_df = inventory.groupBy(
        *timeline.keys, *to_aliased_columns(**{DATE_COL: "snapshot_date"})
    ).agg(*to_aliased_columns(stock=total("stock_on_hand")))
    stock_expr = "coalesce(stock, 0)"
    stock_cols = to_aliased_columns(
        total_stock_lag1=timeline.lag(stock_expr, 1),
        stock_ma_7=timeline.past_mean(stock_expr, 7),
    )
    return as_of_join(df, snapshots_df, timeline).select("*", *stock_cols).drop("stock")


def add_external_signal_features(df: DataFrame, data: Dataset) -> DataFrame:
    """Add the traffic, promotion and stock features."""
    df = add_active_promotion_features(
        add_traffic_features(df, data.web_traffic), data.promotions
    )
    return add_stock_features(df, data.inventory)


def build_daily_mix(lines: DataFrame, **sum_exprs: str) -> DataFrame:
    """Aggregate revenue and any additional ``sum_exprs`` by day, category and segment."""
    grouped = lines.groupBy(
        *to_aliased_columns(**{DATE_COL: "order_date"}), *MIX_PREFIXES
    )
    return grouped.agg(*to_aliased_columns(**{"revenue": "sum(revenue)", **sum_exprs}))


def build_mix_share_features(
    mix_df: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Return each label's 7-day trailing mean revenue share, as ``feature`` and ``value``.

    The result covers every day of the ``build_daily_mix`` output and extends to ``end_date`` if
    given. Labels that differ only in case or in spaces versus underscores are merged. A label with
    no sales has a share of 0, while days with no revenue are excluded from the mean.
    """
    feature_name_exprs = {
        dimension: f"concat('{prefix}', replace({lowercase(dimension)}, ' ', '_'))"
        for dimension, prefix in MIX_PREFIXES.items()
    }
    revenue_df = (
        unpivot_dimensions(
            mix_df.select(
                DATE_COL, "revenue", *to_aliased_columns(**feature_name_exprs)
            ),
            list(feature_name_exprs),
        )
        .groupBy(DATE_COL, "dimension", *to_aliased_columns(feature="label"))
        .agg(*to_aliased_columns(revenue="sum(revenue)"))
    )
    end_date_expr = literal(end_date) if end_date else f"max({DATE_COL})"
    date_range_df = mix_df.selectExpr(
        f"min({DATE_COL}) AS first", f"{end_date_expr} AS last"
    )
    spine_df = join_group_totals(
        revenue_df.select("dimension", "feature").distinct(), date_range_df
    ).selectExpr(
        "dimension", "feature", f"explode(sequence(first, last)) AS {DATE_COL}"
    )
    share_expr = safe_divide(
        "coalesce(revenue, 0)", f"sum(revenue) {over([DATE_COL, 'dimension'])}"
    )
    return (
        spine_df.join(revenue_df, [DATE_COL, "dimension", "feature"], "left")
        .selectExpr(DATE_COL, "feature", f"{share_expr} AS share")
        .select(
            DATE_COL,
            "feature",
            *to_aliased_columns(
                value=Timeline(DATE_COL, ["feature"]).past_mean("share", 7)
            ),
        )
    )


def build_daily_features(
    data: Dataset, train_end: date = TRAIN_END, prolong: bool = False
) -> DataFrame:
    """Build the wide table of daily features for delivered sales through ``train_end``.

    The table has a column for each category and segment with sales. With ``prolong``, it extends to
    ``train_end`` even if sales end earlier. Amounts are aggregated directly by day and label, so
    only counts are shuffled by customer. The largest feature families are added last, to the joined
    daily rows.
    """
    end_date = train_end if prolong else None
    lines = delivered_lines(data, train_end, with_products=True)
    sum_exprs = _additive_aggregates(lines)

    def build_totals_and_shares() -> tuple[DataFrame, DataFrame]:
        mix_df = materialize(build_daily_mix(lines, **sum_exprs))
        totals_df = mix_df.groupBy(DATE_COL).agg(
            *to_aliased_columns(**{name: f"sum({name})" for name in sum_exprs})
        )
        shares_df = materialize(build_mix_share_features(mix_df, end_date))
        return select_for_report(totals_df), shares_df.groupBy(DATE_COL).pivot(
            "feature"
        ).max("value")

    def build_counts_and_signals() -> tuple[DataFrame, list[str]]:
        salted_lines = delivered_lines(data, train_end, keep_salt=True)
        counts_df = fill_gaps(
            _aggregate_daily_counts(salted_lines), SHOP_TIMELINE, through=end_date
        )
        signals_df = materialize(add_external_signal_features(counts_df, data))
        return signals_df, signals_df.columns[len(counts_df.columns) :]

    tasks = {"mix": build_totals_and_shares, "days": build_counts_and_signals}
    (totals_df, shares_df), (daily_df, signal_cols) = run_concurrently(
        lines.sparkSession, tasks
    ).values()
    daily_df = daily_df.join(totals_df, DATE_COL, "left")
    demand_df = demand_features(
        daily_df.select(DATE_COL, *_build_measure_columns(daily_df), *signal_cols),
        data.customers,
    )
    base_df = demand_df.select(
        *demand_df.drop(*DEMAND_MEASURES, *signal_cols).columns, *signal_cols
    )
    features_df = add_date_features(
        add_sales_rolling_features(add_sales_lag_features(base_df))
    )
    return features_df.join(shares_df, DATE_COL, "left")


def materialize_daily_features(
    data: Dataset, train_end: date = TRAIN_END, prolong: bool = False
) -> DataFrame:
    """Materialize the output of ``build_daily_features`` for callers that read it repeatedly."""
    return materialize(build_daily_features(data, train_end, prolong))


def unpivot_features(features_df: DataFrame) -> DataFrame:
    """Unpivot a wide feature table to a fixed schema with one row per day and feature."""
    feature_cols = [name for name in features_df.columns if name != DATE_COL]
    numeric_df = features_df.withColumns(
        {"_season": col("season"), "season": F.expr("double(NULL)")}
    )
    return unpivot_numeric(
        numeric_df, feature_cols, "feature", keep=[DATE_COL, "_season"]
    ).selectExpr(
        DATE_COL,
        "feature",
        "value",
        "IF(feature = 'season', _season, NULL) AS text_value",
    )


def drop_warmup(features_df: DataFrame, warmup_days: int = WARMUP_DAYS) -> DataFrame:
    """Keep rows more than ``warmup_days`` after the first date, once all lags are populated."""
    with_first_date_df = join_group_totals(
        features_df, features_df.selectExpr(f"min({DATE_COL}) AS _first")
    )
    return with_first_date_df.where(
        f"datediff({DATE_COL}, _first) > {warmup_days}"
    ).drop("_first")


def get_predictor_columns(features_df: DataFrame) -> list[str]:
    """Return the numeric feature columns that do not leak same-day sales."""
    derived_cols = [
        name
        for name in features_df.columns
        if name not in (DATE_COL, "season", *BASE_MEASURES)
    ]
    return [
        name for name in derived_cols if not name.startswith(SAME_DAY_CHANGE_PREFIXES)
    ]


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that is 0 when undefined, since daily measures must not be null."""
    return f"coalesce({safe_divide(numerator, denominator)}, 0)"


def _additive_aggregates(lines: DataFrame) -> dict[str, str]:
    """Return the aggregate expressions that can be summed over any grouping of a day's lines."""
    return {
        **build_financial_aggs(lines),
        "quantity": "sum(quantity)",
        "prices": "sum(unit_price)",
        "discount": "sum(discount_amount)",
        "discount_lines": "count(discount_amount)",
        "promo_lines": "count(promo_id)",
    }


def _aggregate_daily_counts(
    lines: DataFrame, keys: Sequence[str] = (), **sum_exprs: str
) -> DataFrame:
    """Count daily orders, lines, buyers and new-customer lines, and aggregate any ``sum_exprs``.

    Few customers order twice in a day, so the customer-day aggregation uses the same number of
    partitions as the order-level aggregation.
    """
    customer_day_keys = [*keys, "order_date", "customer_id"]
    num_partitions = estimate_partitions(lines)
    order_totals_df = aggregate_by_key(
        lines,
        "order_id",
        num_partitions,
        customer_day_keys,
        **sum_exprs,
        lines="count(*)",
    )
    orders_df = order_totals_df.select(
        "*", *to_aliased_columns(orders=indicator("order_id IS NOT NULL"))
    )
    rollup_aggs = to_aliased_columns(
        **{name: f"sum({name})" for name in (*sum_exprs, "orders", "lines")}
    )
    first_order_date = f"min(order_date) {over([*keys, 'customer_id'])}"
    return (
        maybe_repartition(orders_df, num_partitions, *customer_day_keys)
        .groupBy(*customer_day_keys)
        .agg(*rollup_aggs)
        .selectExpr(
            "*",
            f"customer_id IS NOT NULL AND order_date = {first_order_date} AS is_new",
        )
        .groupBy(*keys, *to_aliased_columns(**{DATE_COL: "order_date"}))
        .agg(
            *rollup_aggs,
            *to_aliased_columns(
                buyers="count(customer_id)", new_lines="sum(IF(is_new, lines, 0))"
            ),
        )
    )


def _build_measure_columns(daily_df: DataFrame) -> list[Column]:
    """Derive base and demand measures from the daily additive aggregates and counts."""
    return to_aliased_columns(
        **{name: f"coalesce({name}, 0)" for name in build_financial_aggs(daily_df)},
        items_sold="coalesce(quantity, 0)",
        n_orders="orders",
        n_customers="buyers",
        avg_discount=ratio_or_zero("discount", "discount_lines"),
        total_discount="coalesce(discount, 0)",
        promo_rate=ratio_or_zero("promo_lines", "lines"),
        aov=ratio_or_zero("revenue", "orders"),
        items_per_order=ratio_or_zero("quantity", "orders"),
        avg_price_sold=ratio_or_zero("prices", "lines"),
        new_customer_ratio=ratio_or_zero("new_lines", "lines"),
    )
