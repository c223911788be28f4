"""Policy issuance for approved applications."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.identifiers import contract_number
from coverlake.functions.numbers import sum_money
from coverlake.operators.joins import lookup_join
from coverlake.operators.ordering import number_rows
from coverlake.operators.rows import find_existing_matches
from coverlake.plans.quoting import rating
from coverlake.plans.quoting.rating import RateBook
from coverlake.plans.warehouse.books import StoredBook
from coverlake.plans.warehouse.rules import ACTIVE, INSURED
from coverlake.schemas import Table
from coverlake.schemas import warehouse as tables
from coverlake.schemas.inputs import APPLICATIONS
from coverlake.schemas.risk import COUNTY_RISK_TIER
from coverlake.session import together
from coverlake.sources.scratch import materialize
from coverlake.sources.store import Snapshot, TableStore, Transaction

log = logging.getLogger(__name__)

DIRECT_PREFIX = "QTE-"


def direct_contract_columns() -> dict[str, Column]:
    """Return the column expressions that derive a direct contract from an approved quote."""
    return {
        "status": F.lit(ACTIVE),
        "coverage_type": F.lit("INDIVIDUAL"),
        "billing_method": F.lit("DIRECT_BILL"),
        "modal_premium": F.col("monthly_premium"),
        "effective_date": F.col("quote_date"),
        "in_force_flag": F.lit(True),
    }


def filter_issuable_quotes(quotes: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the approved quotes whose ``plan_id`` exists in ``plans``."""
    return lookup_join(
        quotes.filter("decision = 'APPROVED'"),
        plans.select("plan_id"),
        "plan_id",
        "left_semi",
    )


def issue_policies(
    transaction: Transaction, applications: DataFrame, rates: RateBook = RateBook()
) -> int:
    """Quote and deduplicate the applications, then issue policies with ``issue_quotes``."""
    return issue_quotes(
        transaction,
        materialize(
            rating.deduplicate_applications(
                rating.quote_applications(applications, rates)
            )
        ),
    )


def issue_quotes(transaction: Transaction, quotes: DataFrame) -> int:
    """Insert member, contract, party and premium rows for each approved quote that has no policy yet.

    An address is added if the ZIP is known. All writes, including the record of issued applications, share the
    caller's transaction, so a failed or replayed batch still issues each policy exactly once.
    Approved quotes for unlisted plans are skipped and recorded in ``unlisted_plan_application``.
    Direct contracts are assigned to the lowest ``account_id``; if no account exists, nothing is issued.
    """
    book = StoredBook(transaction)
    (account_id,) = book.read(tables.ACCOUNT).agg(F.min("account_id")).first()
    if account_id is None:
        log.warning("no account exists, so no policy can be issued")
        return 0

    already_issued = find_existing_matches(
        book.read(tables.ISSUED_APPLICATION), quotes, APPLICATIONS.key
    )
    new_quotes = quotes.filter("decision = 'APPROVED'").join(
        already_issued, "application_id", "left_anti"
    )
    unlisted_quotes = lookup_join(new_quotes, book.listed_plans, "plan_id", "left_anti")
    quotes_with_county = rating.with_primary_county(
        filter_issuable_quotes(new_quotes, book.listed_plans),
        book.zip_codes.select("zip5", "zip_id", "county_name"),
    )
    # Number and materialize the batch once. All surrogate keys derive from the row number, so the writes need no joins.
    identity_tables = (
        tables.MEMBER,
        tables.MEMBER_ADDRESS,
        tables.CONTRACT,
        tables.CONTRACT_PREMIUM,
    )
    policies = number_rows(quotes_with_county, None, "policy_no").withColumns(
        {
            table.identity: F.col("policy_no") + transaction.last_key(table)
            for table in identity_tables
        }
    )
    writes = [
        partial(transaction.append, table, df)
        for table, df in _build_policy_rows(policies, account_id).items()
    ]
    write_unlisted = partial(
        transaction.insert_absent, tables.UNLISTED_PLAN_APPLICATION, unlisted_quotes
    )
    issued_count, *_, unlisted_count = together(
        transaction.spark, *writes, write_unlisted
    )
    if unlisted_count:
        log.warning(
            "%d approved applications chose a plan that is not listed, and got no policy",
            unlisted_count,
        )
    return issued_count


def get_issued_policies(snapshot: Snapshot) -> DataFrame:
    """Return each issued application joined to its member, address, contract, party and premium."""
    read = snapshot.read
    issued = snapshot.read(tables.ISSUED_APPLICATION)
    # Filter first: a bulk-loaded member may have any number of addresses, and the outer join cannot split that skew.
    issued_addresses = find_existing_matches(
        read(tables.MEMBER_ADDRESS), issued, ["member_id"]
    )
    addresses = lookup_join(issued_addresses, read(tables.ZIP_CODE), "zip_id")
    contracts = lookup_join(
        read(tables.CONTRACT),
        read(tables.ACCOUNT).select("account_id", "account_name"),
        "account_id",
    )
    return (
        issued.join(read(tables.MEMBER), "member_id")
        .join(addresses, "member_id", "left")
        .join(contracts, "contract_id")
        .join(
            read(tables.CONTRACT_PARTY).select("contract_id", "party_role"),
            "contract_id",
        )
        .join(read(tables.CONTRACT_PREMIUM), "contract_id")
        .selectExpr(
            "application_id",
            "member_id",
            "contract_id",
            "contract_number",
            "cust_last_name AS last_name",
            "cust_first_name AS first_name",
            "cust_dob AS dob",
            "sex",
            "address_line1",
            "city",
            "zip5",
            "plan_id",
            "account_name",
            "status",
            "coverage_type",
            "billing_method",
            "in_force_flag",
            "modal_premium",
            "annualized_premium",
            "premium_code",
            "party_role",
            "effective_date",
        )
    )


def quote_to_policy(
    spark: SparkSession,
    applications_path: str,
    warehouse_folder: str,
    rates: RateBook = RateBook(),
) -> DataFrame:
    """Read applications from Parquet, issue policies into the warehouse, and return one outcome per application.

    Referred and rejected applications are not written to the warehouse. An unknown ZIP does not block issuance.
    """
    applications = spark.read.schema(APPLICATIONS.schema).parquet(applications_path)
    store = TableStore.existing(spark, warehouse_folder)
    quotes = materialize(
        rating.deduplicate_applications(rating.quote_applications(applications, rates))
    )
    with store.transaction() as transaction:
        issue_quotes(transaction, quotes)

    book = StoredBook(store.snapshot())
    issued = book.read(tables.ISSUED_APPLICATION).withColumn(
        "contract_number", contract_number(DIRECT_PREFIX)
    )
    quotes = quotes.join(issued, "application_id", "left")
    enriched_quotes = rating.with_rider_advisory(
        rating.with_primary_county(quotes, book.zip_codes),
        book.read(COUNTY_RISK_TIER),
        rates,
    )
    detail_columns = [
        "county_fips",
        "risk_tier",
        "offer_riders",
        "age",
        "monthly_premium",
        "member_id",
        "contract_number",
    ]
    return rating.build_application_outcomes(enriched_quotes, *detail_columns)


def summarize_plan_sales(
    quotes: DataFrame, policies: DataFrame, plans: DataFrame
) -> DataFrame:
    """Aggregate applications, direct policies and premium for each plan that is listed or has an application."""
    application_counts = quotes.groupBy("plan_id").agg(
        F.count("*").alias("submitted"),
        F.count_if(F.col("decision") == "APPROVED").alias("approved"),
    )
    policy_totals = policies.groupBy("plan_id").agg(
        F.count("*").alias("policies"),
        sum_money("modal_premium", precision=22).alias("monthly_premium"),
        sum_money("annualized_premium", precision=22).alias("annual_premium"),
    )
    listed_plans = plans.select("plan_id", "plan_name", F.lit(True).alias("known_plan"))
    return (
        listed_plans.join(application_counts, "plan_id", "full")
        .join(policy_totals, "plan_id", "left")
        .fillna(0)
        .fillna(False)
    )


def _build_policy_rows(policies: DataFrame, account_id: int) -> dict[Table, DataFrame]:
    identifier_columns = {
        "contract_number": contract_number(DIRECT_PREFIX),
        "account_id": F.lit(account_id),
    }
    return {
        tables.ISSUED_APPLICATION: policies,
        tables.MEMBER: policies.selectExpr(
            "member_id",
            "last_name AS cust_last_name",
            "first_name AS cust_first_name",
            "dob AS cust_dob",
            "sex",
        ),
        tables.MEMBER_ADDRESS: policies.filter("zip_id IS NOT NULL").selectExpr(
            "address_id",
            "member_id",
            "address AS address_line1",
            "county_name AS city",
            "zip_id",
            "quote_date AS effective_from",
        ),
        tables.CONTRACT: policies.withColumns(
            {**identifier_columns, **direct_contract_columns()}
        ),
        tables.CONTRACT_PARTY: policies.selectExpr(
            "contract_id",
            "member_id",
            f"'{INSURED}' AS party_role",
            "quote_date AS effective_from",
        ),
        tables.CONTRACT_PREMIUM: policies.selectExpr(
            "premium_id",
            "contract_id",
            "'BASE' AS premium_code",
            "annual_premium AS annualized_premium",
            "quote_date AS process_date",
            "quote_date AS app_sign_date",
        ),
    }
