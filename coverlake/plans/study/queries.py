"""Entry points for the full study and its individual steps, each reading from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from coverlake.operators.kmeans import KMeansSettings
from coverlake.operators.rows import all_not_null
from coverlake.operators.scaling import Scaler
from coverlake.plans.study import fairness, features, markets, study, tiers
from coverlake.plans.study.experiment import Experiment
from coverlake.schemas import Table
from coverlake.schemas.inputs import (
    COUNTY,
    PLACES_TRACT,
    PREDICTORS,
    PRIMARY_TARGET,
    SVI_TRACT,
)
from coverlake.schemas.risk import COUNTY_RISK_TIER
from coverlake.sources.inputs import InputTables, parquet_path
from coverlake.sources.scratch import materialize, new_scratch_path
from coverlake.sources.store import TableStore

TRACT_PREDICTION = Table(
    "tract_prediction",
    "tract_fips STRING, county_fips STRING, actual DOUBLE, linear_predicted DOUBLE, forest_predicted DOUBLE",
)

# With this many points, some always lie on a cluster boundary, so treat small centroid shifts as convergence.
_TRACT_CLUSTERING = KMeansSettings(tolerance=1e-4)


def pivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot tract prevalence to one column per measure."""
    return features.pivot_measures(InputTables.in_folder(spark, folder)[PLACES_TRACT])


def tract_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the feature table: cleaned social factors, disease targets and county air quality."""
    store = TableStore.scratch(spark, "features")
    store.replace(
        features.TRACT_FEATURES,
        study.build_full_features(InputTables.in_folder(spark, folder)),
    )
    return store.read(features.TRACT_FEATURES)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the usable tracts into 75% training and 25% test sets."""
    return _build_diabetes_experiment(spark, folder).split()


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tract rows remaining after each data preparation stage."""
    return study.Study(_build_features(spark, folder)).counts(
        InputTables.in_folder(spark, folder)[SVI_TRACT]
    )


def describe_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for diabetes prevalence across the usable tracts, with exact quartiles."""
    return study.describe_target(_build_diabetes_experiment(spark, folder))


def target_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count the usable tracts in equal-width bins of diabetes prevalence."""
    return study.target_histogram(_build_diabetes_experiment(spark, folder))


def predictor_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between each social factor and each disease."""
    return study.compute_factor_correlations(_build_features(spark, folder))


def county_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute predictor and target means per county, over all tracts and over complete tracts only."""
    return tiers.compute_means_by_scope(_build_features(spark, folder))


def standardize_predictors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allowed predictors as z-scores for every usable tract."""
    usable_df = _build_diabetes_experiment(spark, folder).rows
    return usable_df.withColumns(Scaler.fit(usable_df, PREDICTORS).z_scores()).select(
        "tract_fips", *PREDICTORS
    )


def linear_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return each predictor's coefficient in the linear diabetes model."""
    return _build_diabetes_experiment(spark, folder).coefficients()


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the linear model and the random forest on the holdout set."""
    return _build_diabetes_experiment(spark, folder).metrics()


def forest_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the random forest's prediction and residual for every holdout tract."""
    return _build_diabetes_experiment(spark, folder).residuals()


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate the linear model on five contiguous folds of tracts."""
    return _build_diabetes_experiment(spark, folder).cross_validation()


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the predictors by feature importance in the diabetes random forest."""
    return _build_diabetes_experiment(spark, folder).importances()


def multi_target_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a random forest for each of the seven conditions, using the same predictors."""
    return study.Study(_build_features(spark, folder)).scores_by_target()


def fairness_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the accuracy lost by excluding the protected attributes, and then age as well."""
    return study.Study(_build_features(spark, folder)).fairness_ablation()


def residual_fairness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the production random forest underpredicts diabetes where a protected group's share is high."""
    return fairness.summarize_residuals_by_group(
        study.Study(_build_features(spark, folder)).experiment()
    )


def score_tracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return both models' predictions for every tract with complete predictors, labeled or not."""
    complete_df = _build_features(spark, folder, how="left").filter(
        all_not_null(["tract_fips", *PREDICTORS])
    )
    tracts_df = materialize(
        complete_df.select("tract_fips", "county_fips", *PREDICTORS, PRIMARY_TARGET)
    )
    experiment = Experiment(tracts_df)
    scored_df = experiment.predict_forest(
        experiment.predict_linear(tracts_df, "linear_predicted"), "forest_predicted"
    )
    store = TableStore.scratch(spark, "predictions")
    store.replace(
        TRACT_PREDICTION, scored_df.withColumnRenamed(PRIMARY_TARGET, "actual")
    )
    return store.read(TRACT_PREDICTION)


def prevention_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Write tract predictions for all seven conditions, and rank the conditions in each county by excess cases."""
    predictions_df = markets.predict_conditions(
        study.Study(_build_features(spark, folder, how="left"))
    )
    store = TableStore.scratch(spark, "predictions")
    store.replace(markets.CONDITION_PREDICTION, predictions_df)
    return markets.rank_markets(store.read(markets.CONDITION_PREDICTION))


def elbow_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the within-cluster sum of squares for 2 to 8 county clusters."""
    return tiers.CountyPoints.for_study(_build_features(spark, folder)).elbow()


def cluster_tracts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the tracts into four risk tiers, for planning below county level."""
    tiered_df = tiers.assign_tiers(
        _build_diabetes_experiment(spark, folder).rows,
        PREDICTORS,
        ["tract_fips"],
        settings=_TRACT_CLUSTERING,
    )
    return tiered_df.select(
        "tract_fips", PRIMARY_TARGET, "risk_tier", "squared_distance"
    )


def tier_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean disease, poverty and uninsured rates for each of the study's tiers."""
    return tiers.tier_profile(
        tiers.CountyPoints.for_study(_build_features(spark, folder)).tiered()
    )


def highest_tier_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the counties in the study's highest tier by descending diabetes prevalence."""
    return tiers.rank_highest_tier_counties(
        tiers.CountyPoints.for_study(_build_features(spark, folder)).tiered()
    )


def county_tier_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each county's poverty rate, diabetes rate and tier, with that tier's diabetes range."""
    store = TableStore.scratch(spark, "reports")
    report_table = Table("county_tier_positions")
    store.replace(
        report_table,
        tiers.compute_tier_positions(
            tiers.CountyPoints.for_study(_build_features(spark, folder)).tiered()
        ),
    )
    return store.read(report_table)


def county_risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on the allowed predictors present in the tract feeds, and return the published tier table."""
    raw_svi_df = spark.read.parquet(parquet_path(folder, SVI_TRACT))
    store = TableStore.scratch(spark, "tiers")
    with store.transaction() as transaction:
        tiers.retrain(
            transaction,
            InputTables.in_folder(spark, folder).replacing({SVI_TRACT: raw_svi_df}),
        )
    return store.read(COUNTY_RISK_TIER)


def tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the county count and mean diabetes prevalence for each published tier."""
    return tiers.summarize_tiers(
        publish_tier_table(TableStore.scratch(spark, "tiers"), folder)
    )


def publish_tier_table(store: TableStore, folder: str) -> DataFrame:
    """Publish the tier table for downstream reports and read it back. Tiers do not depend on the random forest."""
    with store.transaction() as transaction:
        tiers.publish_tiers(
            transaction,
            _build_features(store.spark, folder),
            InputTables.in_folder(store.spark, folder)[COUNTY],
        )
    return store.read(COUNTY_RISK_TIER)


def prevalence_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full study and return the exported county tiers."""
    return study.run_study(
        InputTables.in_folder(spark, folder), new_scratch_path(spark, "study")
    )


def _build_features(spark: SparkSession, folder: str, how: str = "inner") -> DataFrame:
    inputs = InputTables.in_folder(spark, folder)
    return features.build_tract_features(inputs[SVI_TRACT], inputs[PLACES_TRACT], how)


def _build_diabetes_experiment(spark: SparkSession, folder: str) -> Experiment:
    return Experiment(_build_features(spark, folder))
