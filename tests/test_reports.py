from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from coverlake.plans.cycle import run_cycle
from coverlake.plans.indicators import profile, rollups
from coverlake.plans.quoting.policies import issue_policies
from coverlake.plans.reports import business, claims, exposure, forecast, queries, sql
from coverlake.plans.warehouse.books import StagedBook, StoredBook
from coverlake.plans.warehouse.load import WarehouseLoad, load_warehouse
from coverlake.plans.warehouse.sql import BOOK
from coverlake.schemas.inputs import APPLICATIONS, COUNTY, FEEDS
from coverlake.sources.csv_files import write_csv
from coverlake.sources.inputs import InputTables
from tests.examples import (
    COUNTIES,
    PLANS,
    make_application,
    make_claim,
    make_county,
    make_measurement,
    make_patient,
    make_clustered_feeds,
)
from tests.support import assert_matches_sql, row_multiset, make_df, query, write_inputs


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        (queries.tier_exposure, sql.TIER_EXPOSURE),
        (queries.county_exposure, sql.COUNTY_EXPOSURE),
        (queries.member_vs_public_prevalence, sql.MEMBER_VS_PUBLIC_PREVALENCE),
        (queries.active_book, sql.ACTIVE_BOOK),
        (queries.account_loss_ratio, sql.ACCOUNT_LOSS_RATIO),
        (queries.member_year_claims, sql.MEMBER_YEAR_CLAIMS),
        (queries.latest_member_claims, sql.LATEST_MEMBER_CLAIMS),
        (queries.provider_claim_totals, sql.PROVIDER_CLAIM_TOTALS),
        (queries.condition_claim_burden, sql.CONDITION_CLAIM_BURDEN),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_match_sql(spark, rough_folder, rough_tiers, run, expected):
    assert assert_matches_sql(
        run(spark, rough_folder), rough_folder, expected, county_risk_tier=rough_tiers
    )


def test_reports_from_loaded_warehouse_match_sql(
    spark, rough_folder, rough_tiers, tmp_path
):
    store = load_warehouse(spark, rough_folder, str(tmp_path))
    inputs = InputTables.in_folder(spark, rough_folder)
    book = StoredBook(store.snapshot())
    indicators_df = rollups.build_all_indicators(inputs)
    latest_claims_df = claims.get_latest_claims(book)
    reports = {
        sql.TIER_EXPOSURE: exposure.tier_exposure(book, rough_tiers, 2025),
        sql.COUNTY_EXPOSURE: exposure.compute_county_exposure(
            book, profile.build_county_profile(indicators_df, inputs[COUNTY]), 2025
        ),
        sql.MEMBER_VS_PUBLIC_PREVALENCE: exposure.compare_member_prevalence(
            book, indicators_df, queries.CENSUS_DATE
        ),
        sql.MEMBER_YEAR_CLAIMS: claims.summarize_member_year_claims(book, 2025).drop(
            "member_id"
        ),
        sql.LATEST_MEMBER_CLAIMS: book.with_source_id(latest_claims_df).select(
            "legacy_customer_id", *latest_claims_df.columns[1:]
        ),
        sql.PROVIDER_CLAIM_TOTALS: claims.aggregate_provider_totals(book),
        sql.CONDITION_CLAIM_BURDEN: claims.compute_condition_burden(book),
    }
    WarehouseLoad(inputs, store).listed_plans()
    with store.transaction() as transaction:
        issue_policies(transaction, inputs[APPLICATIONS])
    updated_book = StoredBook(store.snapshot())
    reports[sql.ACTIVE_BOOK] = exposure.summarize_active_contracts(
        updated_book.contracts, updated_book.accounts, queries.YEAR_END
    )
    reports[sql.ACCOUNT_LOSS_RATIO] = business.account_loss_ratio(
        updated_book, queries.EARNED_THROUGH
    )
    for expected, report_df in reports.items():
        assert_matches_sql(
            report_df, rough_folder, expected, county_risk_tier=rough_tiers
        )


def test_approx_members_per_diagnosis_are_within_five_percent(spark, rough_folder):
    approx_counts = {
        row[:2]: row
        for row in queries.approx_members_per_diagnosis(spark, rough_folder).collect()
    }
    exact_counts = query(rough_folder, sql.MEMBERS_PER_DIAGNOSIS).to_pylist()
    assert len(exact_counts) == len(approx_counts)
    for expected in exact_counts:
        actual = approx_counts[expected["code"], expected["service_year"]]
        assert actual.diagnosis_rows == expected["diagnosis_rows"]
        assert (
            1
            <= actual.approx_members
            == pytest.approx(expected["members"], rel=0.05, abs=2)
        )


def test_tier_mean_is_weighted_by_claim_count(spark, tmp_path):
    patients = [
        make_patient("p1"),
        make_patient("p2", county_fips="36002", zip5="10002"),
    ]
    staged_claims = [
        make_claim("c1"),
        make_claim("c2"),
        make_claim("c3"),
        make_claim("c4", "p2", service_year=2024),
    ]
    input_dir = write_inputs(
        tmp_path, county=COUNTIES, stg_patient=patients, stg_claim=staged_claims
    )
    tiers_df = make_df(
        "county_fips STRING, risk_tier INT, diabetes DECIMAL(14,2)",
        [("36001", 1, 10), ("36002", 1, 14)],
    )
    assert exposure.tier_exposure(
        StagedBook(InputTables.in_folder(spark, input_dir)), tiers_df, 2025
    ).collect() == [(1, 2, 3, 11)]


def make_growing_claims_book(last_year_factor=1):
    """Build input rows for 40 counties whose annual claim counts grow by their diabetes rate, with 60 paid per claim."""
    counties = [make_county(n + 1, f"36{n:03d}", f"County {n}") for n in range(40)]
    patients, staged_claims, measurements = [], [], []
    for n, fips in enumerate(row["county_fips"] for row in counties):
        patients.append(make_patient(f"p{n}", county_fips=fips, zip5=fips))
        measurements.append(make_measurement("t", n % 5, county_fips=fips))
        for year in range(3):
            claim_date = date(2026, 6, 30) - timedelta(365 * (2 - year))
            claim_count = (3 + n % 7 + year * (n % 5)) * (
                last_year_factor if year == 2 else 1
            )
            date_fields = {
                "claim_date": claim_date,
                "received_at": datetime(2026, 6, 30),
            }
            staged_claims += [
                make_claim(f"c{n}-{year}-{k}", f"p{n}", **date_fields)
                for k in range(claim_count)
            ]
    staged_claims.append(make_claim("misdated", "p0", claim_date=date(2099, 1, 1)))
    return {
        "county": counties,
        "stg_patient": patients,
        "stg_claim": staged_claims,
        "places_tract": measurements,
    }


def unpenalized_forecast(spark, input_dir, book):
    inputs = InputTables.in_folder(spark, write_inputs(input_dir, **book))
    settings = forecast.ForecastSettings(prior_counties=0)
    return sorted(
        forecast.forecast_claim_cost(
            StagedBook(inputs), rollups.build_all_indicators(inputs), settings
        ).collect()
    )


def test_forecast_extrapolates_synthetic_trend_and_backtest_has_no_data_leakage(
    spark, tmp_path
):
    forecasts = unpenalized_forecast(spark, tmp_path / "a", make_growing_claims_book())
    expected = [3 + n % 7 + 3 * (n % 5) for n in range(40)]
    assert [row.forecast_claims for row in forecasts] == expected
    assert [row.forecast_paid for row in forecasts] == [
        60 * count for count in expected
    ]
    assert {(row.forecast_from, row.forecast_to) for row in forecasts} == {
        (date(2026, 7, 1), date(2027, 6, 30))
    }
    assert all(row.backtest_paid == row.last_year_paid for row in forecasts)

    perturbed_book = make_growing_claims_book(3)
    perturbed_book["places_tract"] += [
        make_measurement("t", n, county_fips=f"36{n:03d}", measure_year=2025)
        for n in range(40)
    ]
    perturbed_forecasts = unpenalized_forecast(spark, tmp_path / "b", perturbed_book)
    assert [row.backtest_paid for row in perturbed_forecasts] == [
        row.backtest_paid for row in forecasts
    ]


def test_cost_forecast_outperforms_prior_year_baseline(spark, sample_folder):
    forecast_pdf = queries.claim_cost_forecast(spark, sample_folder).toPandas()
    for metric in ("routine_paid", "paid"):
        actual, backtest, baseline = (
            forecast_pdf[f"{prefix}_{metric}"]
            for prefix in ("last_year", "backtest", "year_before")
        )
        assert np.abs(backtest - actual).mean() < np.abs(baseline - actual).mean()


def test_large_claim_excess_is_pooled_across_book(spark, tmp_path):
    book = make_growing_claims_book()
    book["stg_claim"][0]["paid_amount"] = Decimal(5_000_000)
    forecasts = unpenalized_forecast(spark, tmp_path, book)
    excess_per_claim = (5_000_000 - 25_000) / (len(book["stg_claim"]) - 1)
    for row in forecasts:
        pooled_excess = float(row.forecast_paid - row.forecast_routine_paid)
        assert pooled_excess == pytest.approx(
            row.forecast_claims * excess_per_claim, abs=0.02
        )


def test_forecast_reconciles_with_member_and_last_year_claim_totals(
    spark, rough_folder
):
    forecasts = queries.claim_cost_forecast(spark, rough_folder).collect()
    totals_sql = f"""WITH {BOOK} SELECT (SELECT count(*) FROM members) AS members, count(*) AS last_year_claims,
        sum(paid_amount) AS last_year_paid
        FROM claims WHERE DATE '{forecasts[0].forecast_from}' - claim_date BETWEEN 1 AND 365"""
    (totals,) = query(rough_folder, totals_sql).to_pylist()
    assert {name: sum(row[name] for row in forecasts) for name in totals} == totals
    assert [
        row.last_year_claims > 0 for row in forecasts if row.county_fips is None
    ] == [True]


def test_forecast_uses_indicators_with_only_four_counties(spark, tmp_path):
    book = make_growing_claims_book()
    book["stg_patient"] = book["stg_patient"][4:8]
    with_indicators, without_indicators = (
        row_multiset(
            queries.claim_cost_forecast(spark, write_inputs(tmp_path / name, **inputs)),
            "forecast_paid",
        )
        for name, inputs in {"a": book, "b": book | {"places_tract": []}}.items()
    )
    assert with_indicators != without_indicators


def test_cycle_combines_group_and_direct_contracts_in_book_of_business(
    spark, store, tmp_path
):
    relocated_patient = make_patient(
        "p2", dob=date(1990, 1, 1), county_fips="36003", zip5="10003"
    )
    rows_by_table = {
        "stg_patient": [
            make_patient("p1"),
            make_patient("p2"),
            relocated_patient,
            make_patient("no address", zip5=None),
        ],
        "stg_claim": [
            make_claim("c1"),
            make_claim("c2", "p2"),
            make_claim("c3", "no address"),
            make_claim("c4", service_year=2024),
        ],
        "applications": [
            make_application(1),
            make_application(2, zip5="99999"),
            make_application(3, plan_id=9),
        ],
    }
    input_dir = write_inputs(
        tmp_path / "inputs",
        county=COUNTIES,
        plan_list=PLANS,
        **rows_by_table,
        **make_clustered_feeds(),
    )
    feed_paths = {feed: f"{tmp_path}/{feed}.csv" for feed in FEEDS}
    for feed, table in FEEDS.items():
        write_csv(InputTables.in_folder(spark, input_dir)[table], feed_paths[feed])
    assert (
        run_cycle(
            spark,
            input_dir,
            feed_paths,
            f"{input_dir}/applications.parquet",
            store.root,
        ).count()
        == 3
    )
    report_df = business.book_of_business(store.snapshot(), 2025)
    assert row_multiset(report_df.where("diabetes_pct IS NULL"), "county_fips") == {
        None: 2
    }
    assert set(row_multiset(report_df.drop("diabetes_pct"))) == {
        ("36001", "GROUP_BILL", 2, 1, 5400, 1, 60),
        ("36003", "GROUP_BILL", 4, 1, 5400, 1, 60),
        (None, "GROUP_BILL", None, 1, 5400, 1, 60),
        ("36001", "DIRECT_BILL", 2, 1, 4560, 0, 0),
        (None, "DIRECT_BILL", None, 1, 4560, 0, 0),
    }
