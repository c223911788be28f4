"""End-to-end study pipeline: build the feature file, write the reports and export the county tiers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.operators import statistics
from coverlake.plans.study import tiers
from coverlake.plans.study.experiment import Experiment, ModelSettings
from coverlake.plans.study.features import (
    TRACT_FEATURES,
    build_tract_features,
    with_air_quality,
)
from coverlake.schemas import Table
from coverlake.schemas.inputs import (
    AQI_COUNTY,
    COUNTY,
    PLACES_TRACT,
    PREDICTORS,
    PRIMARY_TARGET,
    PROTECTED_ATTRIBUTES,
    SVI_TRACT,
    TARGETS,
)
from coverlake.schemas.risk import COUNTY_RISK_TIER
from coverlake.session import together
from coverlake.sources.csv_files import read_csv, write_csv
from coverlake.sources.inputs import InputTables
from coverlake.sources.literals import create_local_df
from coverlake.sources.scratch import materialize
from coverlake.sources.store import TableStore

HISTOGRAM_BINS = 45

# From least to most restrictive: A has all features, B excludes minority status and language, C is the
# production set, and D also excludes age.
FEATURE_SETS = {
    "A": (*PREDICTORS, *PROTECTED_ATTRIBUTES),
    "B": (*PREDICTORS, "ep_disabl", "ep_sngpnt"),
    "C": PREDICTORS,
    "D": tuple(name for name in PREDICTORS if name not in ("ep_age65", "ep_age17")),
}

# Training one random forest already saturates the executors. A second uses the idle time between stages.
MAX_CONCURRENT_FORESTS = 2
_SCORE_SCHEMA = "tracts BIGINT, test_rows BIGINT, r2 DOUBLE, mae DOUBLE"


class Study:
    """Runs experiments on one feature table. Each combination of predictors and target is fitted once and cached."""

    def __init__(
        self, features_df: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> None:
        self.spark = features_df.sparkSession
        self.features = materialize(features_df)
        self.settings = settings
        self._experiments: dict[tuple[str, ...], Experiment] = {}

    def experiment(
        self, predictors: Sequence[str] = PREDICTORS, target: str = PRIMARY_TARGET
    ) -> Experiment:
        cache_key = (target, *predictors)
        if cache_key not in self._experiments:
            self._experiments[cache_key] = Experiment(
                self.features, predictors, target, self.settings
            )
        return self._experiments[cache_key]

    def counts(self, svi_df: DataFrame) -> DataFrame:
        """Return a single row with the row counts after each data preparation stage."""
        is_usable = self.experiment().is_usable
        is_test = self.experiment().is_test
        counts_df = self.features.agg(
            F.count("*").alias("feature_rows"),
            F.count_distinct("tract_fips").alias("tracts"),
            F.count_distinct("county_fips").alias("counties"),
            F.count_if(is_usable).alias("usable_rows"),
            F.count_if(~is_usable).alias("dropped_rows"),
            F.count_if(is_usable & ~is_test).alias("train_rows"),
            F.count_if(is_usable & is_test).alias("test_rows"),
        )
        return counts_df.select(
            svi_df.select(F.count("*")).scalar().alias("svi_rows"), "*"
        )

    def scores_by_target(self) -> DataFrame:
        """Return random forest scores for each condition on the production predictors, highest R2 first."""
        scores = self._forest_scores(
            [self.experiment(target=target) for target in TARGETS]
        )
        rows = [(target, *score) for target, score in zip(TARGETS, scores, strict=True)]
        report_df = create_local_df(self.spark, rows, f"target STRING, {_SCORE_SCHEMA}")
        return report_df.orderBy(F.desc_nulls_last("r2"), "target")

    def fairness_ablation(self) -> DataFrame:
        """Evaluate the diabetes random forest per feature set to measure the cost of excluding protected attributes."""
        scores = self._forest_scores(
            [self.experiment(predictors) for predictors in FEATURE_SETS.values()]
        )
        rows = [
            (name, len(FEATURE_SETS[name]), *score)
            for name, score in zip(FEATURE_SETS, scores, strict=True)
        ]
        return create_local_df(
            self.spark, rows, f"feature_set STRING, n_features INT, {_SCORE_SCHEMA}"
        )

    def _forest_scores(self, experiments: Sequence[Experiment]) -> list[tuple]:
        def evaluate_forest(experiment: Experiment) -> tuple:
            score = experiment.forest_score
            r2 = None if score.r2 is None else round(score.r2, 3)
            mae = None if score.mae is None else round(score.mae, 2)
            return score.train_rows + score.test_rows, score.test_rows, r2, mae

        tasks = [partial(evaluate_forest, experiment) for experiment in experiments]
        return together(self.spark, *tasks, at_once=MAX_CONCURRENT_FORESTS)


def build_full_features(inputs: InputTables) -> DataFrame:
    """Build the full feature table from the SVI, PLACES and air quality feeds."""
    return with_air_quality(
        build_tract_features(inputs[SVI_TRACT], inputs[PLACES_TRACT]),
        inputs[AQI_COUNTY],
        inputs[COUNTY],
    )


def describe_target(experiment: Experiment) -> DataFrame:
    return statistics.describe(experiment.rows, experiment.target).select(
        F.lit(experiment.target).alias("target"), "*"
    )


def target_histogram(experiment: Experiment) -> DataFrame:
    return statistics.compute_histogram(
        experiment.rows, experiment.target, HISTOGRAM_BINS
    )


def compute_factor_correlations(features_df: DataFrame) -> DataFrame:
    """Compute the pairwise correlation between each social factor, allowed or protected, and each disease."""
    return statistics.compute_correlations(
        features_df, [*PREDICTORS, *PROTECTED_ATTRIBUTES], TARGETS
    ).select(
        F.col("x").alias("predictor"),
        F.col("y").alias("target"),
        F.col("x").isin(*PROTECTED_ATTRIBUTES).alias("is_protected"),
        "row_count",
        "correlation",
    )


def run_study(
    inputs: InputTables, output_folder: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Run the study, write its outputs to a new folder, and return the tiers read back from the export.

    The outputs are ``tract_features.csv`` (the input to all later steps), ``county_risk_tiers.csv`` and the
    ``reports`` table store.
    """
    svi_df = inputs[SVI_TRACT]
    spark = svi_df.sparkSession
    features_path = f"{output_folder}/tract_features.csv"
    tiers_path = f"{output_folder}/county_risk_tiers.csv"
    write_csv(build_full_features(inputs), features_path)
    study = Study(
        read_csv(spark, features_path, TRACT_FEATURES.schema, multiline=True), settings
    )
    diabetes_experiment = study.experiment()

    with TableStore(spark, f"{output_folder}/reports").transaction() as transaction:

        def save_report(name: str, report_df: DataFrame) -> None:
            transaction.replace(Table(name), report_df)

        def run_exploratory_analysis() -> None:
            save_report("describe_target", describe_target(diabetes_experiment))
            save_report("target_histogram", target_histogram(diabetes_experiment))
            save_report("cross_validate", diabetes_experiment.cross_validation())

        def evaluate_models() -> None:
            save_report("multi_target_scores", study.scores_by_target())
            save_report("fairness_ablation", study.fairness_ablation())
            save_report("regression_metrics", diabetes_experiment.metrics())
            save_report("forest_residuals", diabetes_experiment.residuals())
            save_report("linear_coefficients", diabetes_experiment.coefficients())
            save_report("feature_importances", diabetes_experiment.importances())

        def cluster_counties() -> None:
            county_points = tiers.CountyPoints.for_study(study.features)
            tiered_df = county_points.tiered()
            save_report("elbow_scan", county_points.elbow())
            save_report("tier_profile", tiers.tier_profile(tiered_df))
            save_report(
                "highest_tier_counties", tiers.rank_highest_tier_counties(tiered_df)
            )
            save_report(
                "county_tier_positions", tiers.compute_tier_positions(tiered_df)
            )
            write_csv(tiers.select_tier_columns(tiered_df), tiers_path)

        save_report("dataset_counts", study.counts(svi_df))
        together(spark, run_exploratory_analysis, evaluate_models, cluster_counties)
    return read_csv(spark, tiers_path, COUNTY_RISK_TIER.schema, multiline=True)
