from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from coverlake.plans.indicators import profile, queries, rollups, sql
from coverlake.schemas.inputs import AQI_COUNTY, COUNTY, PLACES_TRACT, SVI_TRACT
from tests.examples import COUNTIES, make_measurement
from tests.support import (
    assert_valid_surrogate_keys,
    assert_matches_sql,
    row_multiset,
    query,
    make_table_df,
)


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        (queries.svi_indicator, sql.SVI_INDICATOR),
        (queries.places_indicator, sql.PLACES_INDICATOR),
        (queries.aqi_indicator, sql.AQI_INDICATOR),
        (queries.county_risk_profile, sql.COUNTY_RISK_PROFILE),
        (queries.indicator_trends, sql.INDICATOR_TRENDS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_indicators_match_sql(spark, rough_folder, run, expected):
    assert assert_matches_sql(run(spark, rough_folder), rough_folder, expected)


def test_rebuild_matches_sql_and_assigns_ids_in_sort_order(
    spark, rough_folder, many_tasks
):
    result_df = queries.rebuild_indicators(spark, rough_folder)
    rows = assert_matches_sql(
        result_df, rough_folder, sql.REBUILD_INDICATORS, ["indicator_id"]
    )
    assert_valid_surrogate_keys(rows, "indicator_id")
    sort_keys = [
        [row[name] for name in rollups.INDICATOR_SORT_COLUMNS]
        for row in sorted(rows, key=lambda r: r["indicator_id"])
    ]
    assert sort_keys == sorted(sort_keys)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, rough_folder):
    estimates = {
        row[:2]: row
        for row in queries.approx_measure_quantiles(spark, rough_folder).collect()
    }
    groups = query(rough_folder, sql.MEASURE_VALUES).to_pylist()
    assert len(groups) == len(estimates)
    for group in groups:
        actual = estimates[group["measure_id"], group["measure_year"]]
        values = group["sorted_values"]
        assert (actual.value_count, actual.min_value, actual.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in (
            (0.25, actual.p25),
            (0.5, actual.p50),
            (0.75, actual.p75),
        ):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values)


def test_svi_indicator_is_population_weighted():
    tracts = [
        ("36001", "0.2", 100),
        ("36001", "0.8", 300),
        ("36001", None, 600),
        ("36001", "0.9", -999),
        ("36002", "0.5", 0),
        ("36003", "-999", 50),
        ("99999", "0.5", 50),
    ]
    svi_rows = [
        {"county_fips": fips, "rpl_themes": rank and Decimal(rank), "total_pop": n}
        for fips, rank, n in tracts
    ]
    indicator_df = rollups.build_svi_indicator(
        make_table_df(SVI_TRACT, svi_rows), make_table_df(COUNTY, COUNTIES)
    )
    assert set(row_multiset(indicator_df, "county_id", "value_numeric")) == {
        (7, Decimal("0.65")),
        (3, None),
    }


def test_aqi_indicator_joins_all_home_state_counties_with_matching_name():
    rows = [
        {"county_name": name, "measure_year": 2025, "median_aqi": 40}
        for name in ("Ash", "Birch", "ASH", None)
    ]
    indicator_df = rollups.build_aqi_indicator(
        make_table_df(AQI_COUNTY, rows), make_table_df(COUNTY, COUNTIES)
    )
    assert row_multiset(indicator_df, "county_id") == {7: 1, 5: 1, 3: 1}


def test_county_profile_uses_max_value_across_years():
    places = [
        make_measurement("t1", 12, measure_year=2023),
        make_measurement("t1", 10, measure_year=2024),
    ]
    places += [
        make_measurement("t1", n, measure_id=code)
        for n, code in enumerate(["BPHIGH", "CSMOKING", "LPA", "Obesity"])
    ]
    county_df = make_table_df(COUNTY, COUNTIES)
    profile_df = profile.build_county_profile(
        rollups.build_places_indicator(make_table_df(PLACES_TRACT, places), county_df),
        county_df,
    )
    measure_columns = [
        "diabetes_pct",
        "high_bp_pct",
        "smoking_pct",
        "no_phys_activity_pct",
        "obesity_pct",
    ]
    assert row_multiset(
        profile_df, *measure_columns, "latest_measure_year", "indicator_count"
    ) == {
        (12, 0, 1, 2, None, 2024, 6): 1,
        (None, None, None, None, None, None, 1): 3,
    }
