"""DuckDB SQL for the study's data preparation and descriptive statistics."""

from coverlake.plans.indicators.sql import INDICATORS
from coverlake.schemas.inputs import MEASURES, PREDICTORS, PROTECTED_ATTRIBUTES, TARGETS


def _expand_template(
    template: str, columns: tuple[str, ...], separator: str = ", "
) -> str:
    return separator.join(template.replace("@", column) for column in columns)


FEATURES = f"""
first_values AS (
    SELECT tract_fips, lower(measure_id) AS measure, data_value::DOUBLE AS value FROM places_tract
    WHERE tract_fips IS NOT NULL AND measure_id IS NOT NULL AND data_value <> -999
    QUALIFY row_number() OVER (PARTITION BY tract_fips, measure ORDER BY nullif(measure_year, -999), data_value) = 1
),
pivoted AS (
    SELECT tract_fips, {_expand_template("max(value) FILTER (measure = '@') AS @", MEASURES)} FROM first_values GROUP BY tract_fips
),
features AS (
    SELECT tract_fips, county_fips, county_name, nullif(total_pop, -999) AS total_pop,
           {_expand_template("CASE WHEN isfinite(@) AND @ <> -999 THEN @ END AS @", PREDICTORS + PROTECTED_ATTRIBUTES)}, {_expand_template("@", TARGETS)}
    FROM svi_tract JOIN pivoted USING (tract_fips)
),
usable AS (SELECT * FROM features WHERE diabetes IS NOT NULL AND {_expand_template("@ IS NOT NULL", PREDICTORS, " AND ")}),
sides AS (
    SELECT tract_fips,
           CASE WHEN row_number() OVER (ORDER BY md5('42:' || tract_fips), tract_fips) <= ceil(count(*) OVER () / 4)
                THEN 'test' ELSE 'train' END AS split,
           count(*) AS usable_rows
    FROM usable GROUP BY tract_fips
)"""

PIVOT_MEASURES = f"WITH {FEATURES} SELECT * FROM pivoted"

TRACT_FEATURES = f"""WITH {FEATURES}, {INDICATORS},
air AS (
    SELECT county_fips, last(value_numeric ORDER BY measure_year, value_numeric)::DOUBLE AS median_aqi
    FROM aqi_values JOIN county USING (county_id) GROUP BY county_fips
)
SELECT features.*, median_aqi FROM features LEFT JOIN air USING (county_fips)"""

HOLDOUT_SPLIT = f"WITH {FEATURES} SELECT * FROM sides"

# Rows used for model training and evaluation, in cross-validation fold order.
USABLE_ROWS = f"""WITH {FEATURES}
SELECT usable.*, split FROM usable JOIN sides USING (tract_fips) ORDER BY tract_fips, {_expand_template("@", PREDICTORS)}"""

DATASET_COUNTS = f"""WITH {FEATURES}
SELECT (SELECT count(*) FROM svi_tract) AS svi_rows, count(*) AS feature_rows, count(DISTINCT tract_fips) AS tracts,
       count(DISTINCT county_fips) AS counties, (SELECT count(*) FROM usable) AS usable_rows,
       count(*) - (SELECT count(*) FROM usable) AS dropped_rows,
       (SELECT coalesce(sum(usable_rows), 0)::BIGINT FROM sides WHERE split = 'train') AS train_rows,
       (SELECT coalesce(sum(usable_rows), 0)::BIGINT FROM sides WHERE split = 'test') AS test_rows
FROM features"""

DESCRIBE_TARGET = f"""WITH {FEATURES}
SELECT 'diabetes' AS target, count(*) AS value_count, avg(diabetes) AS mean_value, stddev_samp(diabetes) AS std_value,
       min(diabetes) AS min_value, quantile_cont(diabetes, 0.25) AS p25, quantile_cont(diabetes, 0.5) AS p50,
       quantile_cont(diabetes, 0.75) AS p75, max(diabetes) AS max_value
FROM usable"""

TARGET_HISTOGRAM = f"""WITH {FEATURES},
extent AS (
    SELECT IF(min(diabetes) = max(diabetes), 0.5, 0)::DOUBLE AS margin, min(diabetes) - margin AS low,
           max(diabetes) + margin AS high
    FROM usable HAVING count(*) > 0
),
bins AS (
    SELECT bin_no::INT AS bin_no, low + bin_no * ((high - low) / 45) AS left_edge,
           IF(bin_no = 44, high, low + (bin_no + 1) * ((high - low) / 45)) AS right_edge
    FROM (SELECT *, unnest(range(45)) AS bin_no FROM extent)
)
SELECT bin_no, left_edge, right_edge, count(diabetes) AS row_count
FROM bins LEFT JOIN usable ON diabetes >= left_edge AND (diabetes < right_edge OR bin_no = 44) GROUP BY 1, 2, 3"""

PREDICTOR_CORRELATIONS = f"WITH {FEATURES}\n" + "\nUNION ALL ".join(
    f"""SELECT '{x}' AS predictor, '{y}' AS target, {x in PROTECTED_ATTRIBUTES} AS is_protected, count(*) AS row_count,
        CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS correlation
    FROM features WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x in PREDICTORS + PROTECTED_ATTRIBUTES
    for y in TARGETS
)

COUNTY_MEANS = f"""WITH {FEATURES}
SELECT row_scope, county_fips, count(*) AS row_count, {_expand_template("avg(@) AS @", PREDICTORS + TARGETS)}
FROM (SELECT 'all' AS row_scope, * FROM features UNION ALL SELECT 'complete', * FROM usable) scoped
WHERE county_fips IS NOT NULL GROUP BY 1, 2 HAVING {_expand_template("count(scoped.@) > 0", PREDICTORS, " AND ")}"""

_Z_SCORE = "IF(min(@) OVER () = max(@) OVER (), 0, (@ - avg(@) OVER ()) / stddev_pop(@) OVER ()) AS @"

STANDARDIZE_PREDICTORS = f"WITH {FEATURES} SELECT tract_fips, {_expand_template(_Z_SCORE, PREDICTORS)} FROM usable"
