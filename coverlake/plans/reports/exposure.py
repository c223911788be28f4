"""Geographic exposure reports that compare the book of business with public-health data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.numbers import exact_ratio, sum_money
from coverlake.operators.joins import lookup_join
from coverlake.plans.reports.claims import aggregate_member_year_totals
from coverlake.plans.warehouse.books import Book
from coverlake.plans.warehouse.rules import ACTIVE
from coverlake.schemas.inputs import TARGETS


def tier_exposure(book: Book, tiers: DataFrame, year: int) -> DataFrame:
    """Compute the member count, annual claim count and mean county diabetes prevalence per risk tier.

    A claim is counted once per member address. The mean is weighted by those claims, and each address of a member
    with no claims has a weight of one. Per-member claim and address counts are multiplied to avoid join fan-out.
    """
    tiered_addresses = lookup_join(
        book.addresses,
        tiers.select("county_fips", "risk_tier", "diabetes"),
        "county_fips",
    )
    member_tiers = tiered_addresses.groupBy("member_id", "risk_tier").agg(
        F.count("*").alias("addresses"),
        F.sum("diabetes").alias("rate_sum"),
        F.count("diabetes").alias("rated"),
    )
    member_exposure = member_tiers.join(
        aggregate_member_year_totals(book, year), "member_id", "left"
    )
    totals = member_exposure.groupBy("risk_tier").agg(
        F.count("*").alias("members"),
        F.expr("sum(addresses * coalesce(claims, 0)) AS claims"),
        F.expr("sum(rate_sum * coalesce(claims, 1)) AS rate_sum"),
        F.expr("sum(rated * coalesce(claims, 1)) AS rated"),
    )
    mean = (
        exact_ratio("rate_sum", "rated", 1)
        .cast("decimal(14,1)")
        .alias("tier_diabetes_pct")
    )
    return totals.select(
        "risk_tier", "members", F.col("claims").alias(f"claims_{year}"), mean
    ).orderBy("risk_tier")


def compute_county_exposure(book: Book, profile: DataFrame, year: int) -> DataFrame:
    """Return each county's members, annual claims, payments and health profile. Claims count once per address."""
    address_counts = book.addresses.groupBy("member_id", "county_id").agg(
        F.count("*").alias("addresses")
    )
    member_exposure = address_counts.join(
        aggregate_member_year_totals(book, year), "member_id", "left"
    )
    totals = member_exposure.groupBy("county_id").agg(
        F.count("*").alias("members"),
        F.expr("sum(addresses * coalesce(claims, 0))").alias(f"claims_{year}"),
        sum_money("addresses * paid_amount").alias(f"paid_{year}"),
    )
    return totals.join(profile, "county_id", "left").select(
        "county_fips",
        "county_name",
        *totals.columns[1:],
        "diabetes_pct",
        "svi_overall",
        "aqi_median",
    )


def compare_member_prevalence(
    book: Book, indicators: DataFrame, as_of: date
) -> DataFrame:
    """Compare prevalence among living members with the latest published prevalence, by county and disease."""
    diseases = [target.upper() for target in TARGETS]
    as_of_sql = f"DATE '{as_of.isoformat()}'"
    living_members = book.members.filter(
        f"deceased_date IS NULL OR deceased_date > {as_of_sql}"
    ).select("member_id")
    condition_flags = (
        book.conditions.filter(
            F.col("is_chronic") & F.col("condition_family").isin(*diseases)
        )
        .filter(
            f"(onset_date IS NULL OR onset_date <= {as_of_sql}) AND (resolved_date IS NULL OR resolved_date > {as_of_sql})"
        )
        .groupBy("member_id")
        .agg(
            *[
                F.expr(f"bool_or(condition_family = '{name}') AS {name}")
                for name in diseases
            ]
        )
    )
    member_counties = book.addresses.select(
        "member_id", "county_id", "county_fips"
    ).distinct()
    county_counts = (
        member_counties.join(living_members, "member_id")
        .join(condition_flags, "member_id", "left")
        .groupBy("county_id", "county_fips")
        .agg(
            F.count("*").alias("members"),
            *[F.count_if(name).alias(name) for name in diseases],
        )
        .unpivot(
            ["county_id", "county_fips", "members"], diseases, "measure_id", "affected"
        )
    )
    public_prevalence = (
        indicators.filter("value_numeric IS NOT NULL")
        .groupBy("county_id", F.col("indicator_code").alias("measure_id"))
        .agg(F.max_by("value_numeric", "measure_year").alias("public_pct"))
    )
    member_pct = (
        exact_ratio("(100 * affected)", "members", 2)
        .cast("decimal(5,2)")
        .alias("member_pct")
    )
    return county_counts.join(
        public_prevalence, ["county_id", "measure_id"], "left"
    ).select(
        "county_fips", "measure_id", "members", "affected", member_pct, "public_pct"
    )


def summarize_active_contracts(
    contracts: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Count contracts in force on ``as_of`` and sum their monthly premium, by active account and effective date."""
    in_force = contracts.filter(
        F.col("in_force_flag") & (F.col("effective_date") <= as_of)
    )
    totals = in_force.groupBy("account_id", "effective_date").agg(
        F.count("*").alias("contracts"),
        sum_money("modal_premium", precision=22).alias("monthly_premium"),
    )
    return lookup_join(
        totals, accounts.filter(F.col("status") == ACTIVE), "account_id"
    ).select(
        "county_fips",
        "effective_date",
        "account_name",
        "zip5",
        "contracts",
        "monthly_premium",
    )
