"""Forecast shop-wide daily sales over a horizon of a year or more.

A forecast is the product of a level and a shape. The level is the mean of the last training year,
extrapolated with damped growth. The shape is the ratio of a day's sales to its yearly level, and
is learned from features known in advance: the calendar, the promotion schedule and prior years.
Training uses every day of the history, and sales and forecasts are clipped only at zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from shoplens.features.daily import (
    DATE_COL,
    SHOP_TIMELINE,
    compute_running_promotion_totals,
)
from shoplens.features.dates import add_fourier_features
from shoplens.forecasting.fitting import assemble_feature_vector
from shoplens.functions.calendar import as_of_join, build_date_range, fill_gaps
from shoplens.functions.expressions import (
    clip,
    literal,
    to_aliased_columns,
    safe_divide,
    total,
)
from shoplens.functions.frames import union_by_name
from shoplens.functions.joins import join_group_totals
from shoplens.functions.windows import Timeline, over
from shoplens.operators.sales import filter_through_date
from shoplens.operators.timeseries import EVENT_DAYS
from shoplens.sources.scratch import materialize

TARGETS = ("revenue", "cogs")

FOURIER_CYCLES = {
    "yearly": ("dayofyear", 365.25, 8),
    "weekly": ("weekday", 7, 3),
    "monthly": ("day", 30.44, 2),
}
EVENT_FLAGS = {f"is_event_{month}_{day}": (month, day) for month, day in EVENT_DAYS}

# Scales a once-a-year flag to unit variance. At 1, regularization would flatten the event's peak.
EVENT_FLAG_SIZE = 19

# Daily promotion features: active promotion count and summed shop-wide percentage discounts.
PROMOTION_SIGNALS = {
    "running_promotions": "1",
    "shop_discount": (
        "IF(promo_type = 'percentage' AND coalesce(applicable_category, 'All Categories')"
        " = 'All Categories', discount_value, 0)"
    ),
}

# Fraction of the median annual growth rate applied when projecting the level.
GROWTH_DAMPING = 0.5

# Each day is weighted by its yearly level, as if the model were fitted on sales instead of shapes.
WEIGHT_COL = "exposure"


@dataclass(frozen=True)
class ShapeModel:
    """A model specification for the daily shape: an estimator and its feature columns."""

    family: str
    settings: str
    estimator: Estimator
    predictors: Sequence[str]


def build_seasonal_model(harmonics: int = 5, reg_param: float = 0.01) -> ShapeModel:
    """Build a Poisson regression with multiplicative season, weekday, event and promotion effects."""
    fourier_cols = [
        f"{cycle}_{trig_func}_{k}"
        for cycle, (_, _, max_harmonics) in FOURIER_CYCLES.items()
        for k in range(1, min(harmonics, max_harmonics) + 1)
        for trig_func in ("sin", "cos")
    ]
    estimator = GeneralizedLinearRegression(
        family="poisson", regParam=reg_param, tol=1e-3, weightCol=WEIGHT_COL
    )
    predictors = [*fourier_cols, *EVENT_FLAGS, *PROMOTION_SIGNALS]
    return ShapeModel("seasonal", f"harmonics={harmonics}", estimator, predictors)


def build_random_forest_model(max_depth: int = 6, num_trees: int = 30) -> ShapeModel:
    """Build a random forest to capture step changes and interactions that Fourier terms miss."""
    estimator = RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.6",
        seed=0,
    ).setWeightCol(WEIGHT_COL)
    predictors = [
        "day_of_year",
        "day_of_month",
        "day_of_week",
        *EVENT_FLAGS,
        *PROMOTION_SIGNALS,
    ]
    return ShapeModel("tree", f"depth={max_depth}", estimator, predictors)


def build_autoregressive_model(reg_param: float = 0.1) -> ShapeModel:
    """Build a ridge regression on the shape from the same period in prior years."""
    estimator = LinearRegression(
        regParam=reg_param, solver="normal", weightCol=WEIGHT_COL
    )
    predictors = ["same_weekday", "same_date", "same_fortnight", "usual_weekday"]
    return ShapeModel("autoregressive", f"penalty={reg_param}", estimator, predictors)


def build_planning_calendar(
    sales_df: DataFrame,
    promotions_df: DataFrame,
    forecast_start: date,
    forecast_end: date,
) -> DataFrame:
    """Build daily sales and known-in-advance features from the first sale to ``forecast_end``.

    Days without sales are filled with 0. For years with no promotions scheduled yet, promotion
    features are imputed with the average for the same calendar date. These features are
    log-scaled because each additional campaign or discount point has diminishing returns.
    """
    anchor_df = build_date_range(
        sales_df.sparkSession, forecast_start, forecast_start, DATE_COL
    )
    history_df = filter_through_date(
        sales_df.withColumnRenamed("sales_date", DATE_COL), DATE_COL, forecast_end
    )
    daily_df = (
        union_by_name([history_df, anchor_df])
        .groupBy(DATE_COL)
        .agg(
            *to_aliased_columns(**{name: f"double({total(name)})" for name in TARGETS})
        )
    )
    schedule_df = compute_running_promotion_totals(promotions_df, **PROMOTION_SIGNALS)
    daily_df = as_of_join(
        fill_gaps(daily_df, SHOP_TIMELINE, through=forecast_end),
        schedule_df,
        SHOP_TIMELINE,
    )
    daily_df = join_group_totals(
        daily_df, promotions_df.selectExpr("year(max(start_date)) AS planned_year")
    )

    def impute_promotion_signal(name: str) -> str:
        planned = (
            f"IF(year({DATE_COL}) <= planned_year, asinh(coalesce({name}, 0)), NULL)"
        )
        return f"coalesce({planned}, avg({planned}) {over([f'month({DATE_COL})', f'day({DATE_COL})'])}, 0)"

    event_exprs = {
        name: f"IF(month({DATE_COL}) = {month} AND day({DATE_COL}) = {day}, {EVENT_FLAG_SIZE}, 0)"
        for name, (month, day) in EVENT_FLAGS.items()
    }
    feature_cols = to_aliased_columns(
        day_of_year=f"dayofyear({DATE_COL})",
        day_of_month=f"day({DATE_COL})",
        day_of_week=f"weekday({DATE_COL})",
        **event_exprs,
        **{name: impute_promotion_signal(name) for name in PROMOTION_SIGNALS},
    )
    return materialize(
        add_fourier_features(
            daily_df.select(DATE_COL, *TARGETS, *feature_cols), DATE_COL, FOURIER_CYCLES
        )
    )


@dataclass(frozen=True)
class ForecastDataset:
    """A snapshot of the planning calendar as of ``train_end``, prepared for one target.

    Later sales are masked before any features are derived, to prevent data leakage.
    """

    days: DataFrame
    train_end: date

    @classmethod
    def at(
        cls, calendar_df: DataFrame, target: str, train_end: date
    ) -> ForecastDataset:
        """Build the dataset by decomposing the target into yearly levels and a daily shape."""
        years_back = f"floor(datediff({literal(train_end)}, {DATE_COL}) / 365)"
        masked_df = calendar_df.selectExpr(
            "*",
            f"{years_back} AS age",
            f"IF(age >= 0, {clip(target, 0)}, NULL) AS known",
        ).drop(*TARGETS)
        # The mean of a partial year at the start of the history would be biased by seasonality,
        # so use the mean of the first 365 days as its level.
        first_year_mean = (
            f"avg(IF(day_number <= 365, known, NULL)) {SHOP_TIMELINE.whole}"
        )
        level = f"IF(age = max(age) {SHOP_TIMELINE.whole}, {first_year_mean}, avg(known) {over(['age'])})"
        numbered_df = masked_df.selectExpr(
            "*", f"row_number() {SHOP_TIMELINE.ordered} AS day_number"
        )
        labeled_df = numbered_df.selectExpr("*", f"{level} AS level").selectExpr(
            "*",
            f"{safe_divide('known', 'level')} AS label",
            f"{safe_divide('level', f'avg(level) {SHOP_TIMELINE.whole}')} AS {WEIGHT_COL}",
        )
        daily_df = _add_prior_year_features(_add_projected_level(labeled_df, train_end))
        return cls(
            materialize(daily_df.coalesce(1).sortWithinPartitions(DATE_COL)), train_end
        )

    def forecast(self, model: ShapeModel) -> DataFrame:
        """Fit the model and return a non-negative ``forecast`` for each day after ``train_end``."""
        features_df = assemble_feature_vector(self.days, model.predictors)
        train_df = features_df.where("label IS NOT NULL")
        future_df = features_df.where("age < 0")
        if train_df.isEmpty():
            return future_df.selectExpr(DATE_COL, "0D AS forecast")
        shape = clip("nanvl(prediction, 1)", 0)
        predictions_df = model.estimator.fit(train_df).transform(future_df)
        return predictions_df.selectExpr(
            DATE_COL, f"{shape} * future_level AS forecast"
        )


def _add_projected_level(daily_df: DataFrame, train_end: date) -> DataFrame:
    """Add ``future_level``, the last yearly level extrapolated with damped growth.

    Growth is relative to the mean of both years, so it is defined even after a year with no sales.
    """
    prior_level = SHOP_TIMELINE.lag("level", 365)
    yoy_growth = safe_divide(f"2 * (level - {prior_level})", f"level + {prior_level}")
    damped_growth = (
        f"{GROWTH_DAMPING} * coalesce(percentile(growth, 0.5) {SHOP_TIMELINE.whole}, 0)"
    )
    last_level = f"max(IF(age = 0, level, 0)) {SHOP_TIMELINE.whole}"
    years_ahead = f"(datediff({DATE_COL}, {literal(train_end)}) / 365 + 0.5)"
    future_level = f"{last_level} * pow(1 + {damped_growth}, {years_ahead})"
    return daily_df.selectExpr("*", f"{yoy_growth} AS growth").selectExpr(
        "*", f"{future_level} AS future_level"
    )


def _add_prior_year_features(daily_df: DataFrame) -> DataFrame:
    """Add shape averages lagged by about a year, so they are available at long horizons."""

    def build_lagged_mean(value: str, *partition_by: str, lag: int = 1) -> str:
        return f"coalesce(avg({value}) {Timeline(DATE_COL, partition_by).rows(None, -lag)}, 1)"

    day_of_cycle = f"pmod(unix_date({DATE_COL}), 364)"
    return daily_df.selectExpr(
        "*", f"avg(label) {SHOP_TIMELINE.rows(-7, 6)} AS fortnight"
    ).select(
        "*",
        *to_aliased_columns(
            same_weekday=build_lagged_mean("label", day_of_cycle),
            same_fortnight=build_lagged_mean("fortnight", day_of_cycle),
            same_date=build_lagged_mean("label", f"month({DATE_COL})", "day_of_month"),
            usual_weekday=build_lagged_mean("label", "day_of_week", lag=52),
        ),
    )
