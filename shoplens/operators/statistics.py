"""Descriptive statistics, outlier detection, correlation and regression for any DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc
from pyspark.sql.types import DoubleType, FloatType, NumericType

from shoplens.functions.expressions import (
    round_for_comparison,
    correlation,
    bucketize,
    null_as_false,
    literal,
    mean,
    to_aliased_columns,
    safe_divide,
    total,
    has_multiple_values,
)
from shoplens.functions.frames import unpivot_dimensions, unpivot_numeric, union_by_name
from shoplens.functions.joins import join_group_totals
from shoplens.functions.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    compute_distribution_quantiles,
    compute_value_distribution,
)
from shoplens.functions.windows import over
from shoplens.sources.scratch import materialize

# Lower skewness bound for each shape label, and the upper bound for recommending a log transform.
SKEW_THRESHOLDS = (("Right-skewed", 1), ("Moderate", 0.5))
MAX_ACCEPTABLE_SKEW = 0.5

# Lower bound on the absolute correlation for each strength label.
CORRELATION_THRESHOLDS = (("Strong", 0.7), ("Moderate", 0.4))

# Empty histogram bins are generated in chunks of this size to avoid a large array in a single row.
BINS_PER_RUN = 65_536


def value_counts(
    rows: DataFrame, columns: Sequence[str], top: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the count and percentage of each non-null value in the given columns.

    ``top`` maps a column name to the number of most frequent values to keep for it. Percentages
    are computed before this limit is applied.
    """
    counts = (
        unpivot_dimensions(rows.select(*columns), columns)
        .groupBy(*to_aliased_columns(column_name="dimension"), "label")
        .agg(*to_aliased_columns(row_count="count(*)"))
    )
    column_totals = counts.groupBy("column_name").agg(
        *to_aliased_columns(counted="sum(row_count)")
    )
    # Safe to broadcast: the totals have at most one row per requested column.
    frequencies = counts.join(broadcast(column_totals), "column_name").selectExpr(
        "column_name", "label", "row_count", "100 * row_count / counted AS pct"
    )
    if not top:
        return frequencies
    top_k_dfs = [
        frequencies.where(col("column_name") == name)
        .orderBy(desc("row_count"), "label")
        .limit(k)
        for name, k in top.items()
    ]
    return union_by_name(
        [frequencies.where(~col("column_name").isin(list(top))), *top_k_dfs]
    )


def get_distinct_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return rows.select(column).distinct()


def describe_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, exact quartiles and max per column."""
    summary_stats = _aggregate_per_column(
        rows,
        columns,
        n="count({0})",
        mean=mean("{0}"),
        stddev=f"IF({has_multiple_values('{0}')} OR count({{0}}) < 2, stddev_samp({{0}}), 0)",
        minimum="double(min({0}))",
        maximum="double(max({0}))",
    )
    unpivoted_df = unpivot_numeric(rows, columns, "measure")
    quartiles = compute_exact_quantiles(unpivoted_df, "value", ["measure"], **QUARTILES)
    return summary_stats.join(quartiles.drop("n"), "measure", "left").select(
        "measure", "n", "mean", "stddev", "minimum", *QUARTILES, "maximum"
    )


def profile_skewness(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's sample skewness of x and ln(1 + x), and whether to log-transform it."""

    def sample_skewness_sql(value_sql: str) -> str:
        n = "double(count({0}))"
        adjusted_skewness = f"skewness({value_sql}) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
        return (
            f"IF({n} > 2 AND {has_multiple_values('{0}')}, {adjusted_skewness}, NULL)"
        )

    skewness_df = _aggregate_per_column(
        rows,
        columns,
        skewness=sample_skewness_sql("double({0})"),
        log_skewness=f"IF(min({{0}}) > -1, {sample_skewness_sql('log1p({0})')}, NULL)",
    )
    return skewness_df.select(
        "*",
        *to_aliased_columns(
            shape=bucketize("skewness", SKEW_THRESHOLDS, "Symmetric"),
            log_advised=f"abs(log_skewness) < {MAX_ACCEPTABLE_SKEW}",
        ),
    )


def compute_histogram(
    rows: DataFrame, column: str, bins: int | None = 50, weight: str = "1"
) -> DataFrame:
    """Return the count ``n`` per bin over the column's range, including empty bins.

    Bins are equal-width and left-closed; the last bin also includes the maximum. Decimals and
    integers are binned using exact arithmetic. With ``bins=None``, each integer gets its own bin.
    """
    values = rows.selectExpr(f"{column} AS value", f"{weight} AS weight").where(
        "value IS NOT NULL"
    )
    bounds = values.selectExpr("min(value) AS low", "max(value) AS high")
    if bins is None:
        last_bin = "high - low"
        bin_width = "1"
        bin_index = "value - low"
    else:
        last_bin = f"IF(high > low, {bins - 1}, 0)"
        bin_width = f"double(high - low) / {bins}"
        if isinstance(values.schema["value"].dataType, DoubleType | FloatType):
            # The epsilon stops floating-point error from moving a value on an edge to the bin below.
            raw_index = f"floor((value - low) / (high - low) * {bins} + 5e-12)"
        else:
            raw_index = f"((value - low) * {bins}L) div (high - low)"
        bin_index = f"IF(high > low, least({raw_index}, {bins - 1}), 0)"
    bin_type = "bigint" if bins is None else "int"
    binned_df = join_group_totals(values, bounds).selectExpr(
        f"{bin_type}({bin_index}) AS bin", "weight"
    )
    empty_bins = (
        bounds.where("low IS NOT NULL")
        .selectExpr(f"bigint({last_bin}) AS last")
        .selectExpr("last", f"explode(sequence(0, last, {BINS_PER_RUN})) AS first")
        .selectExpr(
            f"explode(sequence(first, least(first + {BINS_PER_RUN - 1}, last))) AS bin"
        )
        .selectExpr(f"{bin_type}(bin) AS bin", "0 AS weight")
    )
    counts = (
        union_by_name([binned_df, empty_bins])
        .groupBy("bin")
        .agg(*to_aliased_columns(n="sum(weight)"))
    )
    return join_group_totals(counts, bounds).selectExpr(
        "bin",
        f"double(low) + bin * {bin_width} AS bin_low",
        f"double(low) + (bin + 1) * {bin_width} AS bin_high",
        "n",
    )


def compute_boxplot_stats(
    rows: DataFrame, column: str, by: Sequence[str] = (), k: float = 1.5
) -> DataFrame:
    """Return count, mean, exact quartiles, whiskers and outlier counts per group.

    The whiskers extend to the most extreme values within ``k`` interquartile ranges of the box.
    """
    distribution = compute_value_distribution(rows, column, by)
    iqr_bounds = materialize(
        _add_iqr_bounds(compute_distribution_quantiles(distribution, **QUARTILES), k)
    )
    inlier_sql = "IF(value BETWEEN lower_bound AND upper_bound, value, NULL)"
    return (
        join_group_totals(distribution.rows, iqr_bounds, by)
        .groupBy(*by)
        .agg(
            *to_aliased_columns(
                n=total("weight"),
                mean=safe_divide("sum(value * weight)", "sum(weight)"),
                **{name: f"max({name})" for name in QUARTILES},
                whisker_low=f"min({inlier_sql})",
                whisker_high=f"max({inlier_sql})",
                low_outliers=total("IF(value < lower_bound, weight, 0)"),
                high_outliers=total("IF(value > upper_bound, weight, 0)"),
            )
        )
    )


def flag_iqr_outliers(rows: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Add bounds ``k`` interquartile ranges outside the quartiles, and ``is_iqr_outlier``."""
    iqr_bounds = _add_iqr_bounds(compute_exact_quantiles(rows, column, **QUARTILES), k)
    with_bounds_df = join_group_totals(
        rows, iqr_bounds.select("lower_bound", "upper_bound")
    )
    is_outlier_sql = null_as_false(f"{column} NOT BETWEEN lower_bound AND upper_bound")
    return with_bounds_df.select(
        "*", *to_aliased_columns(is_iqr_outlier=is_outlier_sql)
    )


def flag_zscore_outliers(
    rows: DataFrame, column: str, threshold: float = 3
) -> DataFrame:
    """Add ``z_score``, based on the population standard deviation, and ``is_z_outlier``."""
    stddev_sql = f"IF({has_multiple_values(column)}, stddev_pop({column}), 0)"
    moments = rows.agg(*to_aliased_columns(_mean=mean(column), _deviation=stddev_sql))
    zscore_columns = to_aliased_columns(
        z_score=safe_divide(f"{column} - _mean", "_deviation"),
        is_z_outlier=null_as_false(
            f"{round_for_comparison('abs(z_score)')} > {threshold}"
        ),
    )
    return (
        join_group_totals(rows, moments)
        .select("*", *zscore_columns)
        .drop("_mean", "_deviation")
    )


def find_top_outliers(rows: DataFrame, column: str, key: str, k: int = 10) -> DataFrame:
    """Return the ``k`` largest IQR outliers with their ``rank`` and the total ``outlier_count``."""
    distribution = compute_value_distribution(rows, column)
    iqr_bounds = _add_iqr_bounds(
        compute_distribution_quantiles(distribution, **QUARTILES), 1.5
    )
    outlier_stats = join_group_totals(distribution.rows, iqr_bounds).agg(
        *to_aliased_columns(
            lower_bound="max(lower_bound)",
            upper_bound="max(upper_bound)",
            outlier_count="sum(IF(value BETWEEN lower_bound AND upper_bound, 0, weight))",
        )
    )
    return (
        join_group_totals(rows, outlier_stats)
        .where(f"{column} NOT BETWEEN lower_bound AND upper_bound")
        .orderBy(desc(column), key)
        .limit(k)
        .selectExpr("*", f"row_number() {over(order=f'{column} DESC, {key}')} AS rank")
    )


def compute_correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return Pearson's r for each ordered column pair in long format, excluding constant columns."""
    map_entries = ", ".join(f"{literal(name)}, double({name})" for name in columns)
    return (
        rows.selectExpr(f"map({map_entries}) AS cells")
        .selectExpr("cells", "explode(cells) AS (measure_a, a)")
        .selectExpr("measure_a", "a", "explode(cells) AS (measure_b, b)")
        .groupBy("measure_a", "measure_b")
        .agg(*to_aliased_columns(correlation=correlation("a", "b")))
        .where("correlation IS NOT NULL")
    )


def rank_target_correlations(rows: DataFrame, target: str, k: int = 30) -> DataFrame:
    """Return the ``k`` numeric columns most correlated with the target, with rank and strength."""
    features = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType) and field.name != target
    ]
    abs_correlation = round_for_comparison("abs(correlation)")
    return (
        unpivot_numeric(rows, features, "feature", keep=[target])
        .groupBy("feature")
        .agg(*to_aliased_columns(correlation=correlation("value", f"double({target})")))
        .where("correlation IS NOT NULL")
        .select(
            "feature",
            *to_aliased_columns(
                feature_rank=f"row_number() {over(order=f'{abs_correlation} DESC, feature')}"
            ),
            "correlation",
            *to_aliased_columns(
                strength=bucketize(abs_correlation, CORRELATION_THRESHOLDS, "Weak")
            ),
        )
        .where(f"feature_rank <= {k}")
    )


def fit_linear_regression(
    rows: DataFrame, predictors: Sequence[str], y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a univariate least-squares regression of ``y`` per group and ``predictor``.

    ``n`` is the number of points used. Slope and intercept are null for a constant predictor.
    """
    regr_args = f"double({y}), double({{0}})"
    has_variance = has_multiple_values(f"IF({y} IS NULL, NULL, {{0}})")
    return _aggregate_per_column(
        rows,
        predictors,
        by,
        n=f"regr_count({regr_args})",
        slope=f"IF({has_variance}, regr_slope({regr_args}), NULL)",
        intercept=f"IF({has_variance}, regr_intercept({regr_args}), NULL)",
    ).withColumnRenamed("measure", "predictor")


def _add_iqr_bounds(quartiles: DataFrame, k: float) -> DataFrame:
    return quartiles.select(
        "*",
        *to_aliased_columns(
            lower_bound=f"q1 - {k} * (q3 - q1)", upper_bound=f"q3 + {k} * (q3 - q1)"
        ),
    )


def _aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    **agg_templates: str,
) -> DataFrame:
    """Aggregate all columns in a single pass, returning one row per group and column.

    ``{0}`` in each aggregate template is a placeholder for the column name.
    """

    def build_struct_sql(column: str) -> str:
        fields = (
            f"{template.format(column)} AS {name}"
            for name, template in agg_templates.items()
        )
        return f"struct({literal(column)} AS measure, {', '.join(fields)})"

    aggregated_df = rows.groupBy(*by).agg(
        *to_aliased_columns(
            records=f"array({', '.join(map(build_struct_sql, columns))})"
        )
    )
    return aggregated_df.selectExpr(*by, "inline(records)")
