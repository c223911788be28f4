"""Premium versus claims reports, by county and by employer account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.numbers import exact_ratio, sum_money
from coverlake.operators.joins import lookup_join
from coverlake.operators.rows import first_per_key
from coverlake.plans.warehouse.books import Book, StoredBook
from coverlake.plans.warehouse.rules import GROUP_BILL
from coverlake.schemas.risk import COUNTY_RISK_PROFILE, COUNTY_RISK_TIER
from coverlake.sources.store import Snapshot


def book_of_business(snapshot: Snapshot, year: int) -> DataFrame:
    """Aggregate all contracts, their premium and the year's claims by county and billing method, with county risk.

    Each contract is counted once, at its insured member's latest address. The county is null if there is no address.
    """
    book = StoredBook(snapshot)
    addresses = book.addresses.select(
        "member_id",
        (-F.unix_date("effective_from")).alias("age"),
        "zip5",
        "county_fips",
    )
    latest_addresses = first_per_key(addresses, ["member_id"], ["age", "zip5"])
    claims = book.claims.filter(F.col("service_year") == year).groupBy("contract_id")
    claims = claims.agg(
        F.count("*").alias("claims"), F.sum("paid_amount").alias("paid")
    )
    contracts = lookup_join(
        book.insured_contracts.join(claims, "contract_id", "left"),
        latest_addresses,
        "member_id",
        "left",
    )
    totals = contracts.groupBy("county_fips", "billing_method").agg(
        F.count("*").alias("contracts"),
        sum_money("12 * modal_premium").alias("annual_premium"),
        F.expr("coalesce(sum(claims), 0)").alias(f"claims_{year}"),
        sum_money("paid").alias(f"paid_{year}"),
    )
    with_risk = totals.join(
        book.read(COUNTY_RISK_TIER).select("county_fips", "risk_tier"),
        "county_fips",
        "left",
    )
    with_risk = with_risk.join(
        book.read(COUNTY_RISK_PROFILE).select("county_fips", "diabetes_pct"),
        "county_fips",
        "left",
    )
    return with_risk.select(
        *totals.columns[:2], "risk_tier", "diabetes_pct", *totals.columns[2:]
    )


def account_loss_ratio(book: Book, end_date: date) -> DataFrame:
    """Compute annual earned premium, paid claims and loss ratio for each account's group contracts up to ``end_date``.

    A contract earns premium for a month if its member is alive on the first day of that month. Claims are counted by
    service year regardless of status, including those dated after the member's death.
    """
    deceased_dates = book.members.select("member_id", "deceased_date")
    contracts = lookup_join(
        book.insured_contracts.filter(F.col("billing_method") == GROUP_BILL),
        deceased_dates,
        "member_id",
    )
    first_month = _month_index(F.col("effective_date"))
    last_month = _month_index(F.least("deceased_date", F.lit(end_date)))
    year_start = 12 * F.col("service_year")
    earned_months = F.greatest(
        F.least(last_month, year_start + 11) - F.greatest(first_month, year_start) + 1,
        F.lit(0),
    )
    earned_premium = (
        contracts.filter(F.col("effective_date") <= end_date)
        .withColumn(
            "service_year",
            F.explode(F.sequence(F.year("effective_date"), F.lit(end_date.year))),
        )
        .withColumn("months", earned_months)
        .groupBy(
            "account_id", F.col("service_year").cast("smallint").alias("service_year")
        )
        .agg(
            F.sum("months").alias("member_months"),
            sum_money("months * modal_premium").alias("earned_premium"),
        )
    )
    member_claims = book.claims.groupBy("member_id", "service_year")
    member_claims = member_claims.agg(
        F.count("*").alias("claims"), F.sum("paid_amount").alias("paid_amount")
    )
    account_claims = (
        lookup_join(
            member_claims, contracts.select("member_id", "account_id"), "member_id"
        )
        .groupBy("account_id", "service_year")
        .agg(
            F.sum("claims").alias("claims"),
            sum_money("paid_amount").alias("paid_amount"),
        )
    )
    yearly_totals = earned_premium.join(
        account_claims, ["account_id", "service_year"], "left"
    ).fillna(0, ["claims", "paid_amount"])
    loss_ratio = (
        exact_ratio("paid_amount", "earned_premium", 4)
        .cast("decimal(24,4)")
        .alias("loss_ratio")
    )
    with_account = lookup_join(
        yearly_totals,
        book.accounts.select("account_id", "county_fips", "account_name"),
        "account_id",
    )
    return with_account.select(
        "county_fips",
        "service_year",
        "account_name",
        *yearly_totals.columns[2:],
        loss_ratio,
    )


def _month_index(date_column: Column) -> Column:
    return 12 * F.year(date_column) + F.month(date_column) - 1
