"""Validation, pricing and underwriting of applications.

Applications are evaluated as of their submission date, so delayed runs and reruns produce the same result.
Pricing and underwriting depend only on age. The county risk tier is used only to recommend riders.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.dates import age_in_years
from coverlake.functions.numbers import sum_money
from coverlake.operators.joins import lookup_join
from coverlake.operators.rows import find_existing_matches
from coverlake.schemas.inputs import APPLICATIONS, SEXES


@dataclass(frozen=True)
class RateBook:
    """Rating and underwriting parameters for the individual product."""

    base_monthly_premium: Decimal = Decimal("380.00")
    # Age bands as (inclusive minimum age, base premium multiplier) pairs.
    age_factors: tuple[tuple[int, Decimal], ...] = (
        (0, Decimal("0.85")),
        (30, Decimal("1.00")),
        (40, Decimal("1.25")),
        (50, Decimal("1.60")),
        (60, Decimal("2.10")),
    )
    referral_age: int = 70
    earliest_birth: date = date(1920, 1, 1)
    rider_tier: int = 3


def deduplicate_applications(applications: DataFrame) -> DataFrame:
    """Deduplicate by ``application_id``. The intake queue may redeliver a record, but always with identical values."""
    return applications.dropDuplicates(["application_id"])


def filter_new_applications(applications: DataFrame, processed: DataFrame) -> DataFrame:
    """Deduplicate the applications and exclude those whose ID is already in ``processed``."""
    existing = find_existing_matches(processed, applications, APPLICATIONS.key)
    return deduplicate_applications(applications).join(
        existing, "application_id", "left_anti"
    )


def quote_applications(
    applications: DataFrame, rates: RateBook = RateBook()
) -> DataFrame:
    """Add ``quote_date``, ``decision``, and either a ``reject_reason`` or the age, age factor and premiums.

    The decision is REJECTED if validation fails, REFERRED at or above the referral age, and APPROVED otherwise.
    Rows are evaluated independently, so this also works on streaming DataFrames.
    """
    with_quote_date = applications.withColumn(
        "quote_date", F.col("submitted_at").cast("date")
    )
    validated = with_quote_date.withColumn("reject_reason", _reject_reason(rates))
    with_age = validated.withColumn(
        "age", F.when(F.isnull("reject_reason"), age_in_years("dob", "quote_date"))
    )
    age = F.col("age")
    age_factor = F.coalesce(
        *[
            F.when(age >= min_age, factor)
            for min_age, factor in sorted(rates.age_factors, reverse=True)
        ]
    )
    decision = (
        F.when(age >= rates.referral_age, "REFERRED")
        .when(age.isNotNull(), "APPROVED")
        .otherwise("REJECTED")
    )
    return (
        with_age.withColumns(
            {"age_factor": age_factor.cast("decimal(3,2)"), "decision": decision}
        )
        .withColumn(
            "monthly_premium",
            (F.col("age_factor") * rates.base_monthly_premium).cast("decimal(12,2)"),
        )
        .withColumn(
            "annual_premium", (F.col("monthly_premium") * 12).cast("decimal(12,2)")
        )
    )


def with_primary_county(applications: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Left join the ZIP and primary county columns, which are null for unmatched ZIPs."""
    return lookup_join(applications, zip_codes, "zip5", "left")


def with_rider_advisory(
    quotes_with_county: DataFrame, tiers: DataFrame, rates: RateBook = RateBook()
) -> DataFrame:
    """Add the county's risk tier, its diabetes and obesity rates, and the ``offer_riders`` flag for wellness riders."""
    enriched_quotes = lookup_join(
        quotes_with_county,
        tiers.select("county_fips", "risk_tier", "diabetes", "obesity"),
        "county_fips",
        "left",
    )
    return enriched_quotes.withColumn(
        "offer_riders", F.coalesce(F.col("risk_tier") >= rates.rider_tier, F.lit(False))
    )


def build_application_outcomes(quotes: DataFrame, *detail_columns: str) -> DataFrame:
    """Select each application's decision, reject reason and detail columns. Details are null if it was rejected."""
    detail_exprs = [
        f"IF(reject_reason IS NULL, {name}, NULL) AS {name}" for name in detail_columns
    ]
    return quotes.selectExpr(
        "application_id", "decision", "reject_reason", *detail_exprs
    )


def decision_totals(premium_column: str) -> list[Column]:
    """Return aggregate expressions for the application count, the count per decision and the total approved premium."""
    return [
        F.count("*").alias("submitted"),
        *[
            F.expr(f"count_if(decision = '{decision}') AS {decision.lower()}")
            for decision in ("REJECTED", "REFERRED", "APPROVED")
        ],
        sum_money(
            f"IF(decision = 'APPROVED', {premium_column}, NULL)", precision=22
        ).alias(premium_column),
    ]


def build_quote_funnel(quotes_with_county: DataFrame) -> DataFrame:
    """Aggregate application counts, decisions and new annual premium by month and county."""
    month = F.trunc("quote_date", "month").alias("quote_month")
    return quotes_with_county.groupBy(month, "county_fips").agg(
        *decision_totals("annual_premium")
    )


def _reject_reason(rates: RateBook) -> Column:
    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return (
        F.when(
            is_false_or_null(F.expr("first_name <> '' AND last_name <> ''")),
            "MISSING_NAME",
        )
        .when(is_false_or_null(F.expr("zip5 <> ''")), "MISSING_ZIP")
        .when(F.length("zip5") > 5, "BAD_ZIP")
        .when(
            is_false_or_null(
                F.col("dob").between(rates.earliest_birth, F.col("quote_date"))
            ),
            "BAD_DOB",
        )
        .when(is_false_or_null(F.col("sex").isin(*SEXES)), "BAD_SEX")
    )
