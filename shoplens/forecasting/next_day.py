"""Predict next-day delivered revenue from the daily feature table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from shoplens.features.daily import DATE_COL
from shoplens.forecasting.fitting import assemble_feature_vector
from shoplens.functions.expressions import (
    clip,
    round_for_comparison,
    to_aliased_columns,
    safe_divide,
)
from shoplens.functions.frames import create_literal_df, unpivot_numeric, union_by_name
from shoplens.functions.windows import over
from shoplens.sources.filesystem import join_path, read_text, write_text

# Ridge penalty relative to the standard deviation of revenue. There are many highly correlated
# features, so strong regularization is needed.
RIDGE_PENALTY = 0.5


@dataclass(frozen=True)
class NextDayModel:
    """A fitted ridge regression and its feature columns."""

    regression: LinearRegressionModel
    predictors: Sequence[str]

    @classmethod
    def fit(cls, train_df: DataFrame, predictors: Sequence[str]) -> NextDayModel:
        """Fit on rows of the feature table. If the input is empty, the model predicts 0."""
        # A fixed row order makes floating-point sums, and therefore the model, deterministic.
        labeled_df = (
            train_df.selectExpr("*", "revenue AS label")
            .coalesce(1)
            .sortWithinPartitions(DATE_COL)
        )
        label_stddev = labeled_df.selectExpr("float(stddev_pop(label))").first()[0]
        if label_stddev is None:
            labeled_df = union_by_name(
                [labeled_df, labeled_df.selectExpr("double(count(*)) AS label")]
            )
        estimator = LinearRegression(
            regParam=RIDGE_PENALTY * (label_stddev or 1), solver="normal"
        )
        regression = estimator.fit(assemble_feature_vector(labeled_df, predictors))
        return cls(regression, list(predictors))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NextDayModel:
        """Load a model written by ``save``."""
        metadata = json.loads(read_text(spark, join_path(path, "predictors.json")))
        return cls(
            LinearRegressionModel.load(join_path(path, "regression")),
            metadata["predictors"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its predictor names, overwriting any existing model at ``path``."""
        self.regression.write().overwrite().save(join_path(path, "regression"))
        metadata = {"predictors": self.predictors}
        write_text(spark, join_path(path, "predictors.json"), json.dumps(metadata))

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add a non-negative ``predicted_revenue`` column to the feature table."""
        scored_df = self.regression.transform(
            assemble_feature_vector(features_df, self.predictors)
        )
        prediction_cols = to_aliased_columns(predicted_revenue=clip("prediction", 0))
        return scored_df.select("*", *prediction_cols).drop("features", "prediction")

    def contributions(self, features_df: DataFrame) -> DataFrame:
        """Return each feature's coefficient and contribution (absolute coefficient times stddev)."""
        coefficients_df = create_literal_df(
            features_df.sparkSession,
            zip(
                self.predictors,
                self.regression.coefficients.toArray().tolist(),
                strict=True,
            ),
            "feature string, coefficient double",
        )
        stddev_df = (
            unpivot_numeric(features_df, self.predictors, "feature")
            .groupBy("feature")
            .agg(*to_aliased_columns(deviation="stddev_pop(coalesce(value, 0))"))
        )
        return coefficients_df.join(stddev_df, "feature", "left").selectExpr(
            "feature",
            "coefficient",
            "abs(coefficient) * coalesce(deviation, 0) AS contribution",
        )


def rank_feature_importance(
    contributions_df: DataFrame, cumulative_threshold: float
) -> DataFrame:
    """Rank features by ``importance``, their share of the total contribution.

    The top features needed to reach ``cumulative_threshold`` are flagged with ``is_kept``.
    """
    share = safe_divide("contribution", f"sum(contribution) {over()}")
    rank_window = over(order=f"{round_for_comparison('importance')} DESC, feature")
    return (
        contributions_df.selectExpr("*", f"coalesce({share}, 0) AS importance")
        .selectExpr(
            "feature",
            f"row_number() {rank_window} AS feature_rank",
            "coefficient",
            "contribution",
            "importance",
            f"sum(importance) {rank_window} AS cumulative_importance",
        )
        .selectExpr(
            "*",
            f"cumulative_importance - importance < {cumulative_threshold} AS is_kept",
        )
    )
