"""DuckDB reference queries for the county indicators."""

from decimal import Decimal

from coverlake.plans.indicators.profile import PROFILE_COLUMNS
from coverlake.plans.lake.sql import CATALOG_LOOKUP


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that divides a decimal with up to 5 decimal places by an integer.

    The result is rounded half away from zero using integer arithmetic.
    """
    dividend = f"(({numerator}) * 100000)::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT * 100000, 0)"
    unscaled = f"((2 * abs({dividend}) * {10**scale} + abs({divisor})) // (2 * abs({divisor})))"
    return f"((sign({dividend}) * sign({divisor}) * {unscaled})::DECIMAL(20,0) * {Decimal(1).scaleb(-scale):f})"


def _weighted_mean(value_col: str, scale: int) -> str:
    weight = "nullif(total_pop, -999)"
    mean = rounded_ratio(
        f"sum({value_col}::DECIMAL(28,5) * {weight})", f"sum({weight})", scale
    )
    return f"try_cast({mean} AS DECIMAL(14,5))"


_PROFILE_CODES = ", ".join(
    f"'{code}' AS {name}" for code, name in PROFILE_COLUMNS.items()
)

INDICATORS = f"""
svi_values AS (
    SELECT county_id, 'SVI_OVERALL' AS indicator_code,
           'Overall Social Vulnerability Index (percentile rank)' AS indicator_name, 2025::SMALLINT AS measure_year,
           {_weighted_mean("rpl_themes", 4)} AS value_numeric, 'percentile' AS unit
    FROM svi_tract JOIN county USING (county_fips) WHERE rpl_themes <> -999 GROUP BY county_id
),
measurements AS (
    SELECT * FROM places_tract WHERE measure_id IS NOT NULL AND measure_year <> -999 AND data_value <> -999
),
places_values AS (
    SELECT county_id, measure_id AS indicator_code, max(measure_name) AS indicator_name, measure_year,
           {_weighted_mean("data_value", 2)} AS value_numeric, max(unit) AS unit
    FROM measurements JOIN county USING (county_fips) GROUP BY county_id, measure_id, measure_year
),
aqi_values AS (
    SELECT county_id, 'AQI_MEDIAN' AS indicator_code, 'Median Air Quality Index' AS indicator_name, measure_year,
           median_aqi::DECIMAL(14,5) AS value_numeric, 'AQI' AS unit
    FROM aqi_county a JOIN county c ON c.county_name = a.county_name || ' County' AND c.state_fips = '36'
    WHERE median_aqi <> -999 AND measure_year <> -999
),
indicators AS (
    SELECT 'SVI' AS feed, * FROM svi_values
    UNION ALL SELECT 'PLACES', * FROM places_values
    UNION ALL SELECT 'AQI', * FROM aqi_values
),
highest AS (
    PIVOT indicators ON indicator_code IN ({_PROFILE_CODES}) USING max(value_numeric) GROUP BY county_id
),
coverage AS (SELECT county_id, max(measure_year) AS latest, count(*) AS n FROM indicators GROUP BY county_id),
profiles AS (
    SELECT county_id, county_fips, county_name, state_code, highest.* EXCLUDE (county_id),
           latest AS latest_measure_year, coalesce(n, 1) AS indicator_count
    FROM county LEFT JOIN highest USING (county_id) LEFT JOIN coverage USING (county_id)
)"""

SVI_INDICATOR = f"WITH {INDICATORS} SELECT * FROM svi_values"
PLACES_INDICATOR = f"WITH {INDICATORS} SELECT * FROM places_values"
AQI_INDICATOR = f"WITH {INDICATORS} SELECT * FROM aqi_values"
COUNTY_RISK_PROFILE = f"WITH {INDICATORS} SELECT * FROM profiles"

# Excludes the generated surrogate key.
REBUILD_INDICATORS = f"""WITH {INDICATORS}
SELECT feed, source_id, indicators.* EXCLUDE (feed) FROM indicators JOIN ({CATALOG_LOOKUP}) USING (feed)"""

INDICATOR_TRENDS = f"""WITH {INDICATORS},
valued AS (
    SELECT county_id, indicator_code, measure_year, value_numeric FROM places_values WHERE value_numeric IS NOT NULL
),
changes AS (
    SELECT this.*, prior.measure_year AS previous_year,
           (this.value_numeric - prior.value_numeric)::DECIMAL(15,5) AS value_change
    FROM valued this ASOF LEFT JOIN valued prior ON this.county_id = prior.county_id
        AND this.indicator_code = prior.indicator_code AND this.measure_year > prior.measure_year
)
SELECT *, CASE WHEN value_change IS NOT NULL THEN
    rank() OVER (PARTITION BY indicator_code, measure_year ORDER BY value_change DESC NULLS LAST) END::INT AS rise_rank
FROM changes"""

# The sorted input values for the approximate quartiles.
MEASURE_VALUES = f"""WITH {INDICATORS}
SELECT measure_id, measure_year, list(data_value ORDER BY data_value) AS sorted_values
FROM measurements GROUP BY 1, 2"""
