"""Risk tiers: clusters of areas with similar social factors, ranked by diabetes prevalence.

Disease rates are not clustering features. They are only used to rank the resulting clusters.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.numbers import exact_ratio, round_scaled
from coverlake.operators.joins import lookup_join
from coverlake.operators.kmeans import KMeansSettings, fit_kmeans
from coverlake.operators.ordering import number_rows
from coverlake.operators.rows import all_not_null
from coverlake.plans.study.experiment import Experiment, ModelSettings, HoldoutScore
from coverlake.plans.study.features import get_allowed_predictors, build_tract_features
from coverlake.schemas.inputs import (
    COUNTY,
    PLACES_TRACT,
    PRIMARY_TARGET,
    SVI_TRACT,
    TARGETS,
)
from coverlake.schemas.risk import (
    COUNTY_RISK_TIER,
    FOREST_SCORE,
    PRIOR_COUNTY_RISK_TIER,
)
from coverlake.session import together
from coverlake.sources.inputs import InputTables
from coverlake.sources.literals import create_local_df
from coverlake.sources.scratch import materialize
from coverlake.sources.store import Transaction

log = logging.getLogger(__name__)

NUM_TIERS = 4
ELBOW_RANGE = range(2, 9)
STUDY_COUNTY_KEY = ["county_fips", "county_name"]

# Round means to this precision before comparing them; further digits depend on floating-point summation order.
_STABLE_DECIMAL_PLACES = 10


def compute_area_means(features_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute unweighted predictor and target means per area, dropping areas where any predictor mean is null.

    Also adds ``<target>_published`` for each target: its exact mean, rounded half to even to 2 decimal places.
    """
    predictors = get_allowed_predictors(features_df.columns)
    agg_exprs = [
        "count(*) AS row_count",
        *(f"avg({name}) AS {name}" for name in (*predictors, *TARGETS)),
        *(f"sum(CAST({name} AS DECIMAL(14,5))) AS {name}_sum" for name in TARGETS),
        *(f"count({name}) AS {name}_count" for name in TARGETS),
    ]
    areas_df = (
        features_df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
    )
    published_cols = [
        exact_ratio(f"{name}_sum", f"{name}_count", 2, half_even=True)
        .cast("decimal(14,2)")
        .alias(f"{name}_published")
        for name in TARGETS
    ]
    return areas_df.filter(all_not_null(predictors)).select(
        *keys, "row_count", *predictors, *TARGETS, *published_cols
    )


def compute_means_by_scope(features_df: DataFrame) -> DataFrame:
    """Compute county means over 'all' rows and over 'complete' rows only, to show the impact of missing values."""
    predictors = get_allowed_predictors(features_df.columns)
    scopes = F.when(
        all_not_null([*predictors, PRIMARY_TARGET]), F.lit(["all", "complete"])
    ).otherwise(F.lit(["all"]))
    means_df = compute_area_means(
        features_df.withColumn("row_scope", F.explode(scopes)),
        ["row_scope", "county_fips"],
    )
    return means_df.select(
        "row_scope", "county_fips", "row_count", *predictors, *TARGETS
    )


def assign_tiers(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    keys: Sequence[str],
    num_tiers: int = NUM_TIERS,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Add each point's ``risk_tier`` and its ``squared_distance`` to the tier centroid in z-score space.

    Clusters are numbered from 1 by ascending mean diabetes prevalence (nulls last), with ties broken by minimum key.
    ``points_df`` is scanned several times, so materialize it first.
    """
    models_by_k = fit_kmeans(points_df, feature_cols, [num_tiers], settings)
    if not models_by_k:
        return points_df.selectExpr(
            "*", "INT(NULL) AS risk_tier", "DOUBLE(NULL) AS squared_distance"
        )
    (model,) = models_by_k.values()
    clustered_df = model.assign(points_df, "_cluster")
    cluster_stats_df = clustered_df.groupBy("_cluster").agg(
        F.coalesce(
            F.round(F.avg(PRIMARY_TARGET), _STABLE_DECIMAL_PLACES), F.lit(math.inf)
        ).alias("burden"),
        F.min(F.struct(*keys)).alias("lowest_key"),
        F.expr(
            f"array({', '.join(f'avg({z})' for z in model.scaler.z_sql())}) AS mean"
        ),
    )
    ranked_clusters = sorted(
        cluster_stats_df.collect(),
        key=lambda cluster: (cluster.burden, cluster.lowest_key),
    )
    tier = F.array_position(
        F.lit([cluster["_cluster"] for cluster in ranked_clusters]), F.col("_cluster")
    ).cast("int")
    distance = F.element_at(
        model.squared_distances(cluster.mean for cluster in ranked_clusters),
        F.col("risk_tier"),
    )
    return (
        clustered_df.withColumn("risk_tier", tier)
        .withColumn("squared_distance", distance)
        .drop("_cluster")
    )


class CountyPoints:
    """County-level means, materialized once as the input to k-means clustering."""

    def __init__(
        self,
        features_df: DataFrame,
        keys: Sequence[str],
        settings: KMeansSettings = KMeansSettings(),
    ) -> None:
        self.keys = list(keys)
        self.settings = settings
        rounded_cols = {
            f"_{name}": F.round(name, _STABLE_DECIMAL_PLACES)
            for name in get_allowed_predictors(features_df.columns)
        }
        self._coordinates = list(rounded_cols)
        self._points = materialize(
            compute_area_means(features_df, keys).withColumns(rounded_cols)
        )

    @classmethod
    def for_study(cls, features_df: DataFrame) -> CountyPoints:
        """Build the study's county means from all rows, including incomplete ones, using the feed's county names."""
        return cls(
            features_df.filter("county_fips <> '' AND county_name <> ''"),
            STUDY_COUNTY_KEY,
        )

    @classmethod
    def for_publishing(cls, features_df: DataFrame) -> CountyPoints:
        """Build county means for the published tier table from rows with all predictors and the primary target."""
        is_usable = all_not_null(
            [*get_allowed_predictors(features_df.columns), PRIMARY_TARGET]
        )
        return cls(features_df.filter(is_usable), ["county_fips"])

    def tiered(self, num_tiers: int = NUM_TIERS) -> DataFrame:
        """Return each county's means and ``risk_tier``."""
        tiered_df = assign_tiers(
            self._points, self._coordinates, self.keys, num_tiers, self.settings
        )
        return tiered_df.drop("squared_distance", *self._coordinates)

    def elbow(self, k_values: Iterable[int] = ELBOW_RANGE) -> DataFrame:
        """Compute the within-cluster sum of squares (inertia) for each k. Tiers beyond the elbow add little."""
        k_values = list(k_values)
        models_by_k = fit_kmeans(
            self._points, self._coordinates, k_values, self.settings
        )
        rows = [
            (k, models_by_k[k].points, models_by_k[k].inertia)
            for k in k_values
            if k in models_by_k
        ]
        return create_local_df(
            self._points.sparkSession, rows, "k INT, counties BIGINT, inertia DOUBLE"
        )


def select_tier_columns(tiered_df: DataFrame) -> DataFrame:
    """Project tiered counties onto the tier table schema. The input must include ``county_name``."""
    rate_exprs = [f"{target}_published AS {target}" for target in TARGETS]
    return tiered_df.selectExpr("county_fips", "county_name", "risk_tier", *rate_exprs)


def publish_tiers(
    transaction: Transaction, features_df: DataFrame, county_df: DataFrame
) -> int:
    """Overwrite the tier table, saving the prior version. Counties missing from ``county_df`` get a null name."""
    if transaction.has(COUNTY_RISK_TIER):
        transaction.replace(PRIOR_COUNTY_RISK_TIER, transaction.read(COUNTY_RISK_TIER))
    tiered_df = CountyPoints.for_publishing(features_df).tiered()
    enriched_df = tiered_df.join(
        county_df.select("county_fips", "county_name"), "county_fips", "left"
    )
    return transaction.replace(COUNTY_RISK_TIER, select_tier_columns(enriched_df))


def retrain(
    transaction: Transaction,
    inputs: InputTables,
    settings: ModelSettings = ModelSettings(),
) -> HoldoutScore:
    """Publish new tiers from the tract feeds, retrain the diabetes random forest and record its holdout score."""
    features_df = materialize(
        build_tract_features(inputs[SVI_TRACT], inputs[PLACES_TRACT])
    )
    experiment = Experiment(
        features_df, get_allowed_predictors(features_df.columns), settings=settings
    )
    score, _ = together(
        transaction.spark,
        lambda: experiment.forest_score,
        lambda: publish_tiers(transaction, features_df, inputs[COUNTY]),
    )
    log.info("retrained the forest: %s", score)
    score_rows = [
        (experiment.predictors, score.train_rows, score.test_rows, score.r2, score.mae)
    ]
    transaction.append(
        FOREST_SCORE,
        create_local_df(transaction.spark, score_rows, FOREST_SCORE.schema[1:]),
    )
    return score


def tier_profile(tiered_df: DataFrame) -> DataFrame:
    """Return the county count and mean disease, poverty and uninsured rates for each tier."""
    source_cols = {
        "diabetes": "diabetes",
        "obesity": "obesity",
        "high_bp": "bphigh",
        "poverty": "ep_pov150",
        "uninsured": "ep_uninsur",
    }
    mean_cols = [
        round_scaled(F.avg(column), 2).alias(name)
        for name, column in source_cols.items()
    ]
    return (
        tiered_df.groupBy("risk_tier")
        .agg(F.count("*").alias("counties"), *mean_cols)
        .orderBy("risk_tier")
    )


def summarize_tiers(published_tiers_df: DataFrame) -> DataFrame:
    """Return the county count and mean published diabetes rate for each tier."""
    totals_df = published_tiers_df.groupBy("risk_tier").agg(
        F.count("*").alias("counties"),
        F.sum("diabetes").alias("total"),
        F.count("diabetes").alias("rated"),
    )
    avg_diabetes = (
        exact_ratio("total", "rated", 2).cast("decimal(14,2)").alias("avg_diabetes")
    )
    return totals_df.select("risk_tier", "counties", avg_diabetes).orderBy("risk_tier")


def compute_tier_positions(tiered_df: DataFrame) -> DataFrame:
    """Return each county's poverty and diabetes rates, with the minimum and maximum diabetes rate in its tier."""
    range_cols = [
        F.min("diabetes").alias("tier_min_diabetes"),
        F.max("diabetes").alias("tier_max_diabetes"),
    ]
    ranges_df = tiered_df.groupBy("risk_tier").agg(*range_cols)
    joined_df = lookup_join(tiered_df, ranges_df, "risk_tier")
    return joined_df.select(
        *STUDY_COUNTY_KEY, "risk_tier", "ep_pov150", "diabetes", *ranges_df.columns[1:]
    )


def rank_highest_tier_counties(tiered_df: DataFrame) -> DataFrame:
    """Rank all counties in the highest tier by descending diabetes prevalence."""
    top_tier_df = tiered_df.filter(
        F.col("risk_tier") == tiered_df.select(F.max("risk_tier")).scalar()
    )
    projected_df = top_tier_df.selectExpr(
        *STUDY_COUNTY_KEY, "risk_tier", "diabetes", "ep_pov150", "-diabetes AS falling"
    )
    ranked_df = number_rows(
        projected_df, ["falling", *STUDY_COUNTY_KEY], "list_position"
    ).drop("falling")
    return ranked_df.withColumn("list_position", F.col("list_position").cast("int"))
