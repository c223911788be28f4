"""Build the tract-level feature table.

Predictors come from the Social Vulnerability Index (SVI) feed and targets from the PLACES prevalence feed. The
published prevalence values are themselves model estimates, so they are never used as predictors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.numbers import SUPPRESSED, to_finite_double, null_if_suppressed
from coverlake.operators.joins import lookup_join
from coverlake.plans.indicators.rollups import build_aqi_indicator
from coverlake.schemas import Table
from coverlake.schemas.inputs import MEASURES, PREDICTORS, PROTECTED_ATTRIBUTES, TARGETS

TRACT_FEATURES = Table(
    "tract_features",
    "tract_fips STRING, county_fips STRING, county_name STRING, total_pop INT, "
    + ", ".join(
        f"{name} DOUBLE"
        for name in (*PREDICTORS, *PROTECTED_ATTRIBUTES, *TARGETS, "median_aqi")
    ),
)

# Multiplying a decimal(14,5) by this scale gives an integer with an absolute value below _VALUE_RANGE.
_FIXED_POINT_SCALE = 10**5
_VALUE_RANGE = 10**14
_MAX_YEAR_SENTINEL = 2**15


def get_allowed_predictors(columns: Sequence[str]) -> list[str]:
    """Return the production predictors present in ``columns``. Protected attributes are never included."""
    predictors = [name for name in PREDICTORS if name in columns]
    if not predictors:
        raise ValueError("the table has none of the allowed predictors")
    return predictors


def pivot_measures(places: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Pivot to one row per tract with data, taking each measure's minimum value from its earliest year."""
    # Pack year and value into one integer that preserves (year, value) ordering. This lets min() use a hash
    # aggregate, whereas min() over a struct would sort the whole feed.
    year_sql = f"IF(measure_year <> {SUPPRESSED}, measure_year, {_MAX_YEAR_SENTINEL})"
    packed_sql = f"{year_sql} * {2 * _VALUE_RANGE}L + BIGINT(rint(DOUBLE(data_value) * {_FIXED_POINT_SCALE})) + {_VALUE_RANGE}L"
    valid_df = places.filter(
        f"tract_fips IS NOT NULL AND measure_id IS NOT NULL AND data_value <> {SUPPRESSED}"
    )
    packed_df = valid_df.selectExpr(
        "tract_fips", "lower(measure_id) AS measure", f"{packed_sql} AS packed"
    )

    def build_earliest_value_sql(measure: str) -> str:
        min_packed_sql = f"min(IF(measure = '{measure}', packed, NULL))"
        return f"(pmod({min_packed_sql}, {2 * _VALUE_RANGE}L) - {_VALUE_RANGE}L) / {_FIXED_POINT_SCALE}D AS {measure}"

    return packed_df.groupBy("tract_fips").agg(
        *[F.expr(build_earliest_value_sql(measure)) for measure in measures]
    )


def clean_social_factors(svi: DataFrame) -> DataFrame:
    """Select the available SVI columns and normalize missing numeric values to null."""
    factors = [
        name for name in (*PREDICTORS, *PROTECTED_ATTRIBUTES) if name in svi.columns
    ]
    cleaned_columns = {
        "total_pop": null_if_suppressed("total_pop"),
        **{name: to_finite_double(name) for name in factors},
    }
    return svi.select(
        "tract_fips", "county_fips", "county_name", *cleaned_columns
    ).withColumns(cleaned_columns)


def build_tract_features(
    svi: DataFrame, places: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join SVI rows to their tract's targets without deduplicating. ``how='left'`` keeps tracts with no PLACES data."""
    return lookup_join(
        clean_social_factors(svi), pivot_measures(places, TARGETS), "tract_fips", how
    )


def with_air_quality(
    features: DataFrame, aqi: DataFrame, county: DataFrame
) -> DataFrame:
    """Add ``median_aqi`` from each county's latest year, taking the highest value if there are multiple revisions."""
    latest_aqi = (
        F.max(F.struct("measure_year", "value_numeric"))["value_numeric"]
        .cast("double")
        .alias("median_aqi")
    )
    county_aqi = (
        build_aqi_indicator(aqi, county)
        .groupBy("county_id")
        .agg(latest_aqi)
        .join(county, "county_id")
    )
    joined = lookup_join(
        features, county_aqi.select("county_fips", "median_aqi"), "county_fips", "left"
    )
    return joined.select(*features.columns, "median_aqi")
