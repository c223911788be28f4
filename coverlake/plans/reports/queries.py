"""Report queries that run directly on a folder of raw inputs, without loading a warehouse first."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverlake.operators.joins import with_min_value
from coverlake.plans.indicators import profile, rollups
from coverlake.plans.quoting import policies, rating
from coverlake.plans.reports import business, claims, exposure, forecast
from coverlake.plans.study.queries import publish_tier_table
from coverlake.plans.warehouse.books import StagedBook
from coverlake.schemas.inputs import APPLICATIONS, COUNTY, PLACES_TRACT, PLAN_LIST
from coverlake.session import together
from coverlake.sources.inputs import InputTables
from coverlake.sources.store import TableStore

# The latest closed service year, its end date, and the as-of date of the current prevalence census.
REPORT_YEAR = 2025
YEAR_END = date(2025, 12, 31)
CENSUS_DATE = date(2026, 7, 1)
# The end of the last month for which premium has been earned.
EARNED_THROUGH = date(2026, 6, 30)


def tier_exposure(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Cluster counties into risk tiers, publish the tier table, and count members and annual claims per tier."""
    book = _book(spark, folder)
    store = TableStore.scratch(spark, "tiers")
    tiers, _ = together(
        spark, lambda: publish_tier_table(store, folder), lambda: book.member_keys
    )
    return exposure.tier_exposure(book, tiers, year)


def county_exposure(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each county's member count and annual claim totals, joined to its public-health profile."""
    book = _book(spark, folder)
    county_profile = profile.build_county_profile(
        rollups.build_all_indicators(book.inputs), book.inputs[COUNTY]
    )
    return exposure.compute_county_exposure(book, county_profile, year)


def member_vs_public_prevalence(
    spark: SparkSession, folder: str, as_of: date = CENSUS_DATE
) -> DataFrame:
    """Compare chronic disease prevalence among members with each county's published prevalence."""
    book = _book(spark, folder)
    indicators = rollups.build_places_indicator(
        book.inputs[PLACES_TRACT], book.inputs[COUNTY]
    )
    return exposure.compare_member_prevalence(book, indicators, as_of)


def active_book(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Summarize in-force group and direct contracts and their monthly premium by account and effective date."""
    book = _book(spark, folder)
    issuable_quotes = policies.filter_issuable_quotes(
        rating.deduplicate_applications(
            rating.quote_applications(book.inputs[APPLICATIONS])
        ),
        book.inputs[PLAN_LIST],
    )
    direct_contracts = with_min_value(
        issuable_quotes.withColumns(policies.direct_contract_columns()),
        book.accounts,
        "account_id",
    )
    columns = ["account_id", "effective_date", "in_force_flag", "modal_premium"]
    return exposure.summarize_active_contracts(
        book.contracts.select(*columns).unionByName(direct_contracts.select(*columns)),
        book.accounts,
        as_of,
    )


def account_loss_ratio(
    spark: SparkSession, folder: str, through: date = EARNED_THROUGH
) -> DataFrame:
    """Compute the loss ratio (paid claims over earned premium) by employer account and year."""
    return business.account_loss_ratio(_book(spark, folder), through)


def member_year_claims(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each member's claim totals for the year, including members with no claims."""
    return claims.summarize_member_year_claims(_book(spark, folder), year).drop(
        "member_id"
    )


def latest_member_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's five most recent claims."""
    return claims.get_latest_claims(_book(spark, folder)).withColumnRenamed(
        "member_id", "legacy_customer_id"
    )


def provider_claim_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate claim counts, member counts and claim amounts by provider and service year."""
    return claims.aggregate_provider_totals(_book(spark, folder))


def condition_claim_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annual claim burden for each chronic condition family."""
    return claims.compute_condition_burden(_book(spark, folder))


def approx_members_per_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct member count per diagnosis, by year and across all years."""
    return claims.estimate_members_per_diagnosis(_book(spark, folder))


def claim_cost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each county's claims and payments for the next twelve months, with a backtest on the last twelve."""
    book = _book(spark, folder)
    return forecast.forecast_claim_cost(book, rollups.build_all_indicators(book.inputs))


def _book(spark: SparkSession, folder: str) -> StagedBook:
    return StagedBook(InputTables.in_folder(spark, folder))
