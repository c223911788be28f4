"""Reproducible random forest regression with MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.operators.scaling import double_literal
from coverlake.session import together
from coverlake.sources.scratch import materialize

# MLlib does the bookkeeping for all nodes of a forest on one thread. Trees are independent, so fitting several
# subforests concurrently gives the same model in a third of the time.
_TREES_PER_SUBFOREST = 25
# Each partition shuffles its own statistics for every node: hundreds of MB per forest, regardless of row count. So
# fill a few partitions before adding more. Each partition runs one task per subforest, which keeps the cores busy.
_BASE_PARTITIONS = 3
_SMALL_PARTITION_ROWS = 20_000
_MAX_PARTITION_ROWS = 500_000
# Labels are rounded to multiples of 1 / _LABEL_STEPS, so sums are exact and tied splits resolve deterministically.
_LABEL_STEPS = 1024


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Every split considers all predictors, and ``max_depth`` bounds the model size regardless of the data size.

    Predictors are split only at their quantiles. If all trees shared the same bin boundaries, a tenth of the
    importance could shift to a correlated predictor by chance. The first subforest therefore uses ``bins``
    quantiles, and each subsequent subforest uses one more.
    """

    trees: int = 200
    max_depth: int = 8
    min_leaf_rows: int = 5
    bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """An ensemble of subforests (``groves``) that predict the target's offset from ``centre``."""

    predictors: Sequence[str]
    groves: Sequence[RandomForestRegressionModel]
    centre: float
    lowest: float
    highest: float

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the mean prediction of all trees, clamped to the target's range in the training data."""
        scored_df = VectorAssembler(
            inputCols=list(self.predictors), outputCol="_features"
        ).transform(df)
        for model in self.groves:
            scored_df = model.transform(scored_df)
        sum_sql = " + ".join(
            f"{model.getNumTrees} * {model.getPredictionCol()}" for model in self.groves
        )
        mean_sql = f"{double_literal(self.centre)} + ({sum_sql}) / {sum(model.getNumTrees for model in self.groves)}"
        prediction_sql = f"least(greatest({mean_sql}, {double_literal(self.lowest)}), {double_literal(self.highest)})"
        return scored_df.select(
            *df.columns, F.expr(prediction_sql).alias(output_column)
        )

    def importances(self) -> dict[str, float]:
        """Return each predictor's share of the squared-error reduction, averaged over trees with at least one split."""
        totals = sum(
            model.featureImportances.toArray()
            * sum(tree.numNodes > 1 for tree in model.trees)
            for model in self.groves
        )
        return dict(
            zip(self.predictors, (totals / (totals.sum() or 1.0)).tolist(), strict=True)
        )


def fit_forest(
    df: DataFrame,
    predictors: Sequence[str],
    target: str,
    settings: ForestSettings = ForestSettings(),
) -> Forest | None:
    """Fit a random forest, or return None if ``df`` is empty. The input is read twice and must not contain nulls.

    The model is independent of input order and partitioning: the bootstrap is seeded per partition, so rows are
    first repartitioned and sorted by value. Duplicate rows are collapsed into one weighted row.
    """
    num_rows, mean, target_min, target_max = df.agg(
        F.count("*"), F.avg(target), F.min(target), F.max(target)
    ).first()
    if num_rows == 0:
        return None
    # Centre the labels: a tree with an empty bootstrap sample predicts zero, which is harmless only if that is the mean.
    centre = round(mean * _LABEL_STEPS) / _LABEL_STEPS
    label = F.expr(
        f"rint({target} * {_LABEL_STEPS}) / {_LABEL_STEPS} - {double_literal(centre)} AS _label"
    )
    partitioned_df = (
        df.groupBy(*predictors, label)
        .agg(F.expr("DOUBLE(count(*)) AS _weight"))
        .repartition(_choose_num_partitions(num_rows), *predictors, "_label")
        .sortWithinPartitions(*predictors, "_label")
    )
    assembled_df = VectorAssembler(
        inputCols=list(predictors), outputCol="_features"
    ).transform(partitioned_df)
    train_df = materialize(assembled_df.select("_features", "_label", "_weight"))

    def fit_subforest(first_tree: int) -> RandomForestRegressionModel:
        return RandomForestRegressor(
            featuresCol="_features",
            labelCol="_label",
            weightCol="_weight",
            predictionCol=f"_grove_{first_tree}",
            numTrees=min(_TREES_PER_SUBFOREST, settings.trees - first_tree),
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.bins + first_tree // _TREES_PER_SUBFOREST,
            featureSubsetStrategy="all",
            seed=int(
                np.random.default_rng([settings.seed, first_tree]).integers(2**62)
            ),
        ).fit(train_df)

    fit_jobs = [
        partial(fit_subforest, first_tree)
        for first_tree in range(0, settings.trees, _TREES_PER_SUBFOREST)
    ]
    return Forest(
        predictors, together(df.sparkSession, *fit_jobs), centre, target_min, target_max
    )


def _choose_num_partitions(num_rows: int) -> int:
    min_partitions = min(math.ceil(num_rows / _SMALL_PARTITION_ROWS), _BASE_PARTITIONS)
    return max(min_partitions, math.ceil(num_rows / _MAX_PARTITION_ROWS))
