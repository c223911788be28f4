"""Aggregate feed rows into the long-format county indicator table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.numbers import SUPPRESSED, exact_ratio, null_if_suppressed
from coverlake.operators.joins import lookup_join, union_all
from coverlake.schemas.inputs import (
    AQI_COUNTY,
    COUNTY,
    FEEDS,
    HOME_STATE_FIPS,
    PLACES_TRACT,
    SVI_TRACT,
)
from coverlake.schemas.risk import GEO_HEALTH_INDICATOR
from coverlake.sources.inputs import InputTables
from coverlake.sources.store import Transaction

log = logging.getLogger(__name__)

INDICATOR_COLUMNS = [
    "county_id",
    "indicator_code",
    "indicator_name",
    "measure_year",
    "value_numeric",
    "unit",
]
INDICATOR_SORT_COLUMNS = ["county_id", "indicator_code", "measure_year"]

# Code, name and unit for the two single-measure feeds.
SVI_OVERALL = (
    "SVI_OVERALL",
    "Overall Social Vulnerability Index (percentile rank)",
    "percentile",
)
AQI_MEDIAN = ("AQI_MEDIAN", "Median Air Quality Index", "AQI")
# The SVI feed has no year column.
SVI_RELEASE_YEAR = 2025


def weighted_sums(value_col: str) -> list[Column]:
    """Return the numerator and denominator of a population-weighted mean, ignoring rows without a population."""
    weight = null_if_suppressed("total_pop")
    return [
        F.sum(F.col(value_col) * weight).alias("weighted_sum"),
        F.coalesce(F.sum(weight), F.lit(0)).alias("population"),
    ]


def weighted_mean(scale: int) -> Column:
    """Return the exactly rounded mean from ``weighted_sums``, or null on zero population or decimal overflow."""
    return (
        exact_ratio("weighted_sum", "population", scale)
        .try_cast("decimal(14,5)")
        .alias("value_numeric")
    )


def join_county_id(df: DataFrame, county: DataFrame) -> DataFrame:
    """Add ``county_id`` to rows already aggregated by ``county_fips``, dropping rows with no matching county."""
    return df.join(county.select("county_fips", "county_id"), "county_fips")


def build_svi_indicator(
    svi: DataFrame, county: DataFrame, year: int = SVI_RELEASE_YEAR
) -> DataFrame:
    """Compute each county's population-weighted overall SVI rank, rounded to 4 decimal places."""
    sums = (
        svi.filter(F.col("rpl_themes") != SUPPRESSED)
        .groupBy("county_fips")
        .agg(*weighted_sums("rpl_themes"))
    )
    values = join_county_id(sums, county).select("county_id", weighted_mean(4))
    return _with_indicator_labels(
        values.withColumn("measure_year", F.lit(year).cast("smallint")), *SVI_OVERALL
    )


def filter_valid_measurements(places: DataFrame) -> DataFrame:
    """Keep prevalence rows that have a measure id and whose year and value are neither null nor suppressed."""
    return places.filter(
        f"measure_id IS NOT NULL AND measure_year <> {SUPPRESSED} AND data_value <> {SUPPRESSED}"
    )


def build_places_indicator(places: DataFrame, county: DataFrame) -> DataFrame:
    """Compute population-weighted prevalence per county, measure and year, rounded to 2 decimal places."""
    keys = ["county_fips", "measure_id", "measure_year"]
    # max() on a string column would force a sort aggregate over all tract rows. Grouping by the strings first
    # keeps that pass a hash aggregate, and leaves only a few label variants per key for the second pass.
    partial_sums = (
        filter_valid_measurements(places)
        .groupBy(*keys, "measure_name", "unit")
        .agg(*weighted_sums("data_value"))
    )
    sums = partial_sums.groupBy(*keys).agg(
        F.sum("weighted_sum").alias("weighted_sum"),
        F.sum("population").alias("population"),
        F.max("measure_name").alias("indicator_name"),
        F.max("unit").alias("unit"),
    )
    values = join_county_id(sums, county).withColumnRenamed(
        "measure_id", "indicator_code"
    )
    return values.withColumn("value_numeric", weighted_mean(2)).select(
        *INDICATOR_COLUMNS
    )


def build_aqi_indicator(
    aqi: DataFrame, county: DataFrame, home_state_fips: str = HOME_STATE_FIPS
) -> DataFrame:
    """Build one indicator per valid AQI row, including revisions.

    The feed identifies home-state counties by name, without the 'County' suffix.
    """
    home_counties = county.filter(F.col("state_fips") == home_state_fips).select(
        "county_name", "county_id"
    )
    valid_aqi = aqi.filter(
        f"measure_year <> {SUPPRESSED} AND median_aqi <> {SUPPRESSED}"
    ).select(
        F.concat("county_name", F.lit(" County")).alias("county_name"),
        "measure_year",
        F.col("median_aqi").try_cast("decimal(14,5)").alias("value_numeric"),
    )
    return _with_indicator_labels(
        lookup_join(valid_aqi, home_counties, "county_name"), *AQI_MEDIAN
    )


def build_all_indicators(inputs: InputTables) -> DataFrame:
    """Union the indicators of all three feeds without deduplicating, tagging each row with its ``feed``."""
    county = inputs[COUNTY]
    by_feed = {
        "SVI": build_svi_indicator(inputs[SVI_TRACT], county),
        "PLACES": build_places_indicator(inputs[PLACES_TRACT], county),
        "AQI": build_aqi_indicator(inputs[AQI_COUNTY], county),
    }
    return union_all(df.withColumn("feed", F.lit(feed)) for feed, df in by_feed.items())


def rebuild_indicators(
    transaction: Transaction, inputs: InputTables, source_ids: dict[str, int | None]
) -> dict[str, int]:
    """Overwrite the indicator table, tagging rows with their feed's catalog id, and return the row count per feed.

    Rows are sorted by lookup key, so single-county reads benefit from file skipping.
    """
    source_id = F.coalesce(
        *[F.when(F.col("feed") == feed, F.lit(source_ids.get(feed))) for feed in FEEDS]
    )
    indicators = build_all_indicators(inputs).withColumn("source_id", source_id)
    transaction.replace(
        GEO_HEALTH_INDICATOR, indicators.orderBy(*INDICATOR_SORT_COLUMNS)
    )
    counts = dict.fromkeys(FEEDS, 0) | dict(
        transaction.read(GEO_HEALTH_INDICATOR).groupBy("feed").count().collect()
    )
    log.info("indicator rows by feed: %s", counts)
    return counts


def _with_indicator_labels(df: DataFrame, code: str, name: str, unit: str) -> DataFrame:
    labels = {
        "indicator_code": F.lit(code),
        "indicator_name": F.lit(name),
        "unit": F.lit(unit),
    }
    return df.withColumns(labels).select(*INDICATOR_COLUMNS)
