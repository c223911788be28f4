"""County indicator views: wide county profiles, yearly trends and tract-level distributions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlake.plans.indicators.rollups import filter_valid_measurements

# Maps each indicator code to its profile column.
PROFILE_COLUMNS = {
    "DIABETES": "diabetes_pct",
    "OBESITY": "obesity_pct",
    "BPHIGH": "high_bp_pct",
    "CHD": "chd_pct",
    "STROKE": "stroke_pct",
    "COPD": "copd_pct",
    "CANCER": "cancer_pct",
    "CSMOKING": "smoking_pct",
    "LPA": "no_phys_activity_pct",
    "SVI_OVERALL": "svi_overall",
    "AQI_MEDIAN": "aqi_median",
    "AQI_UNHEALTHY_DAYS": "aqi_unhealthy_days",
}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def build_county_profile(indicators: DataFrame, county: DataFrame) -> DataFrame:
    """Pivot indicators to one row per county, with each measure's maximum across all years.

    ``indicator_count`` is the number of indicator rows aggregated, and defaults to 1 for a county with none.
    """
    max_exprs = [
        F.expr(f"max(IF(indicator_code = '{code}', value_numeric, NULL)) AS {name}")
        for code, name in PROFILE_COLUMNS.items()
    ]
    measures = indicators.groupBy("county_id").agg(
        *max_exprs,
        F.max("measure_year").alias("latest_measure_year"),
        F.count("*").alias("indicator_count"),
    )
    counties = county.select("county_id", "county_fips", "county_name", "state_code")
    return counties.join(measures, "county_id", "left").fillna({"indicator_count": 1})


def compute_yearly_trends(indicators: DataFrame) -> DataFrame:
    """Compute each value's change since the county's previous year with data, and rank counties by the increase.

    The windows run over aggregated rows: the years of one series, and the counties of one measure and year.
    """
    series_window = Window.partitionBy("county_id", "indicator_code").orderBy(
        "measure_year"
    )
    rank_window = Window.partitionBy("indicator_code", "measure_year").orderBy(
        F.desc_nulls_last("value_change")
    )
    changes = indicators.filter("value_numeric IS NOT NULL").select(
        "county_id",
        "indicator_code",
        "measure_year",
        "value_numeric",
        F.lag("measure_year").over(series_window).alias("previous_year"),
        (F.col("value_numeric") - F.lag("value_numeric").over(series_window)).alias(
            "value_change"
        ),
    )
    return changes.withColumn(
        "rise_rank", F.when(F.isnotnull("value_change"), F.rank().over(rank_window))
    )


def estimate_measure_quartiles(places: DataFrame) -> DataFrame:
    """Return min, max and approximate quartiles of tract prevalence per measure and year, using mergeable sketches."""
    summary = (
        filter_valid_measurements(places)
        .groupBy("measure_id", "measure_year")
        .agg(
            F.count("*").alias("value_count"),
            F.min("data_value").alias("min_value"),
            F.percentile_approx(
                "data_value", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
            ).alias("quartiles"),
            F.max("data_value").alias("max_value"),
        )
    )
    quartiles = ["quartiles[0] AS p25", "quartiles[1] AS p50", "quartiles[2] AS p75"]
    return summary.selectExpr(
        "measure_id",
        "measure_year",
        "value_count",
        "min_value",
        *quartiles,
        "max_value",
    )
