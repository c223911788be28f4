"""County indicator queries over a folder of feed tables."""

from pyspark.sql import DataFrame, SparkSession

from coverlake.plans.indicators import profile, rollups
from coverlake.plans.lake.catalog import match_feed_sources
from coverlake.schemas.inputs import (
    AQI_COUNTY,
    COUNTY,
    LAKE_ASSET,
    PLACES_TRACT,
    SVI_TRACT,
)
from coverlake.schemas.risk import COUNTY_RISK_PROFILE, GEO_HEALTH_INDICATOR
from coverlake.sources.inputs import InputTables
from coverlake.sources.store import TableStore


def svi_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Return the population-weighted social vulnerability of each county."""
    inputs = InputTables.in_folder(spark, folder)
    return rollups.build_svi_indicator(inputs[SVI_TRACT], inputs[COUNTY])


def places_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Return population-weighted prevalence per county, measure and year."""
    inputs = InputTables.in_folder(spark, folder)
    return rollups.build_places_indicator(inputs[PLACES_TRACT], inputs[COUNTY])


def aqi_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual air quality, joined to counties by name."""
    inputs = InputTables.in_folder(spark, folder)
    return rollups.build_aqi_indicator(inputs[AQI_COUNTY], inputs[COUNTY])


def rebuild_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Build the indicator table twice and return it. The rebuild overwrites the rows instead of duplicating them."""
    inputs = InputTables.in_folder(spark, folder)
    store = TableStore.scratch(spark, "indicators")
    source_ids = dict(
        match_feed_sources(inputs[LAKE_ASSET]).select("feed", "source_id").collect()
    )
    for _ in ("build", "rebuild"):
        with store.transaction() as transaction:
            rollups.rebuild_indicators(transaction, inputs, source_ids)
    return store.read(GEO_HEALTH_INDICATOR).select(
        "indicator_id", "feed", "source_id", *rollups.INDICATOR_COLUMNS
    )


def county_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return the wide profile of every county."""
    inputs = InputTables.in_folder(spark, folder)
    store = TableStore.scratch(spark, "profile")
    store.replace(
        COUNTY_RISK_PROFILE,
        profile.build_county_profile(
            rollups.build_all_indicators(inputs), inputs[COUNTY]
        ),
    )
    return store.read(COUNTY_RISK_PROFILE)


def indicator_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year-over-year change in each county measure, ranked to show where health is getting worse."""
    return profile.compute_yearly_trends(places_indicator(spark, folder))


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quartiles of tract prevalence per measure and year."""
    return profile.estimate_measure_quartiles(
        InputTables.in_folder(spark, folder)[PLACES_TRACT]
    )
