"""Train and evaluate models that predict the prevalence of one disease from a set of social factors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.scores import mean_absolute_error, r_squared
from coverlake.operators.forest import Forest, ForestSettings, fit_forest
from coverlake.operators.linear import LinearModel, fit_linear, compute_group_moments
from coverlake.operators.rows import all_not_null
from coverlake.operators.splitting import assign_contiguous_folds, holdout_condition
from coverlake.schemas.inputs import PREDICTORS, PRIMARY_TARGET
from coverlake.session import together
from coverlake.sources.literals import create_local_df
from coverlake.sources.scratch import materialize


@dataclass(frozen=True)
class ModelSettings:
    test_share: float = 0.25
    split_seed: int = 42
    folds: int = 5
    forest: ForestSettings = ForestSettings()


@dataclass(frozen=True)
class HoldoutScore:
    """Evaluation metrics on the holdout set. The metrics are None if there are no training rows to fit a model."""

    train_rows: int
    test_rows: int
    r2: float | None
    mae: float | None


class Experiment:
    """The complete cases, train/test split and fitted models for one target and its predictors.

    Properties are computed lazily and cached, so reports share the same fitted models. The split is by tract
    rather than by row, so duplicate rows for a tract cannot leak between the training and test sets.
    """

    def __init__(
        self,
        features: DataFrame,
        predictors: Sequence[str] = PREDICTORS,
        target: str = PRIMARY_TARGET,
        settings: ModelSettings = ModelSettings(),
    ) -> None:
        self.spark = features.sparkSession
        self.features = features
        self.predictors = list(predictors)
        self.target = target
        self.settings = settings
        self.is_usable = all_not_null([*predictors, target])

    @cached_property
    def rows(self) -> DataFrame:
        """The complete cases: rows where the target and all predictors are non-null."""
        return materialize(
            self.features.filter(self.is_usable).select(
                "tract_fips", *self.predictors, self.target
            )
        )

    @cached_property
    def is_test(self) -> Column:
        return holdout_condition(
            self.rows, "tract_fips", self.settings.test_share, self.settings.split_seed
        )

    @cached_property
    def sizes(self) -> tuple[int, int]:
        """The training and test row counts."""
        return tuple(
            self.rows.agg(F.count_if(~self.is_test), F.count_if(self.is_test)).first()
        )

    @cached_property
    def train(self) -> DataFrame:
        return self.rows.filter(~self.is_test)

    @cached_property
    def test(self) -> DataFrame:
        return self.rows.filter(self.is_test)

    @cached_property
    def linear(self) -> LinearModel | None:
        return fit_linear(self.train, self.predictors, self.target)

    @cached_property
    def forest(self) -> Forest | None:
        return fit_forest(
            self.train, self.predictors, self.target, self.settings.forest
        )

    def predict_linear(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the linear model's predictions, or return an empty DataFrame if no model could be fitted."""
        return (
            df.withColumn(output_col, self.linear.prediction())
            if self.linear
            else _empty_predictions(df, output_col)
        )

    def predict_forest(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the random forest's predictions, or return an empty DataFrame if no model could be fitted."""
        return (
            self.forest.predict(df, output_col)
            if self.forest
            else _empty_predictions(df, output_col)
        )

    @cached_property
    def linear_score(self) -> HoldoutScore:
        return self._score(self.predict_linear(self.test, "predicted"))

    @cached_property
    def forest_score(self) -> HoldoutScore:
        return self._score(self.predict_forest(self.test, "predicted"))

    def split(self) -> DataFrame:
        """Return the train/test assignment and usable row count for each tract with complete cases."""
        split_label = F.when(self.is_test, "test").otherwise("train").alias("split")
        return (
            self.rows.groupBy("tract_fips")
            .count()
            .select("tract_fips", split_label, F.col("count").alias("usable_rows"))
        )

    def metrics(self) -> DataFrame:
        """Return a single row of test-set metrics for both models."""
        sizes = self.sizes
        linear_score, forest_score = together(
            self.spark, lambda: self.linear_score, lambda: self.forest_score
        )
        return create_local_df(
            self.spark,
            [
                (
                    *sizes,
                    linear_score.r2,
                    linear_score.mae,
                    forest_score.r2,
                    forest_score.mae,
                )
            ],
            """train_rows BIGINT, test_rows BIGINT, linear_r2 DOUBLE, linear_mae DOUBLE,
            forest_r2 DOUBLE, forest_mae DOUBLE""",
        )

    def residuals(self) -> DataFrame:
        """Return the random forest's prediction and residual for each test row."""
        return self.predict_forest(self.test, "predicted").selectExpr(
            "tract_fips",
            f"{self.target} AS actual",
            "predicted",
            f"{self.target} - predicted AS residual",
        )

    def coefficients(self) -> DataFrame:
        """Return the linear model's coefficients in ascending order. Slopes are standardized for comparability."""
        terms = self.linear.coefficients() if self.linear else {}
        sorted_terms = sorted(terms.items(), key=lambda term: term[::-1])
        return create_local_df(
            self.spark, sorted_terms, "term STRING, coefficient DOUBLE"
        )

    def importances(self, top_n: int = 5) -> DataFrame:
        """Rank the predictors by random forest feature importance and flag the ``top_n`` highest."""
        scores = self.forest.importances() if self.forest else {}
        ranked = sorted(scores, key=lambda name: (-scores[name], name))
        return create_local_df(
            self.spark,
            [
                (name, scores[name], rank, rank <= top_n)
                for rank, name in enumerate(ranked, start=1)
            ],
            "predictor STRING, importance DOUBLE, importance_rank INT, is_top_driver BOOLEAN",
        )

    def cross_validation(self) -> DataFrame:
        """Cross-validate the linear model on contiguous folds of all complete cases and return R-squared per fold.

        Scaling and fitting use only the training folds. Tract FIPS codes are prefixed with the county code, so
        unshuffled folds measure how well the model generalizes to other regions.
        """
        schema = "fold INT, test_rows BIGINT, r2 DOUBLE, mean_r2 DOUBLE, std_r2 DOUBLE"
        folds_df = assign_contiguous_folds(self.rows, self.settings.folds)
        moments = compute_group_moments(
            folds_df, "fold", self.predictors, self.target, weight="weight"
        )
        if len(moments) < self.settings.folds:
            return create_local_df(self.spark, [], schema)
        scores = {
            fold: moments[fold].r2(
                reduce(
                    add, (moments[other] for other in sorted(moments) if other != fold)
                ).fit()
            )
            for fold in sorted(moments)
        }
        valid_scores = [score for score in scores.values() if score is not None]
        summary_stats = (
            (fmean(valid_scores), pstdev(valid_scores))
            if valid_scores
            else (None, None)
        )
        rows = [
            (fold, int(moments[fold].weight), r2, *summary_stats)
            for fold, r2 in scores.items()
        ]
        return create_local_df(self.spark, rows, schema)

    def _score(self, predictions: DataFrame) -> HoldoutScore:
        scores = predictions.agg(
            r_squared(self.target, "predicted"),
            mean_absolute_error(self.target, "predicted"),
        )
        return HoldoutScore(*self.sizes, *scores.first())


def _empty_predictions(df: DataFrame, output_col: str) -> DataFrame:
    return df.withColumn(output_col, F.lit(None).cast("double")).filter("false")
