"""Queries that load a folder of extracts into an empty warehouse and read back the results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.operators.joins import lookup_join
from coverlake.plans.warehouse import audit, claim_batches, rules
from coverlake.plans.warehouse.books import StagedBook, StoredBook
from coverlake.plans.warehouse.load import FULL_LOAD, WarehouseLoad, load_warehouse
from coverlake.schemas import warehouse as tables
from coverlake.schemas.inputs import STG_CLAIM
from coverlake.sources.inputs import InputTables
from coverlake.sources.scratch import new_scratch_path
from coverlake.sources.store import TableStore

# The historical batch ends at the cutover. The next batch overlaps it by a quarter to capture late-arriving claims.
CUTOVER_DATE = date(2025, 1, 1)
OVERLAP_START_DATE = date(2024, 10, 1)


def create_scratch_load(spark: SparkSession, folder: str) -> WarehouseLoad:
    """Create a ``WarehouseLoad`` that reads the folder's extracts and writes to an empty scratch warehouse."""
    return WarehouseLoad(
        InputTables.in_folder(spark, folder), TableStore.scratch(spark, "warehouse")
    )


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all fifteen tables and report row, orphan row and duplicate key counts for each."""
    return audit.build_integrity_report(
        load_warehouse(spark, folder, new_scratch_path(spark, "warehouse")).snapshot()
    )


def load_zip_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the home-state ZIPs from patient addresses, each with one primary county."""
    load = create_scratch_load(spark, folder)
    load.geography()
    zips = _book(load).zip_codes
    return zips.selectExpr(
        "zip5", "zip_id", "county_id AS primary_county_id", "county_fips", "state_id"
    )


def load_members(spark: SparkSession, folder: str) -> DataFrame:
    """Load one member per source id, with gapless surrogate keys starting at 1."""
    load = create_scratch_load(spark, folder)
    load.members()
    return _book(load).members.select(
        "legacy_customer_id",
        "member_id",
        "cust_last_name",
        "cust_first_name",
        "cust_middle_initial",
        "cust_dob",
        "sex",
        "deceased_date",
    )


def load_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Load effective-dated member addresses, each mapped to a county by ZIP."""
    load = create_scratch_load(spark, folder)
    load.together(load.geography, load.members)
    load.addresses()
    book = _book(load)
    return book.with_source_id(book.addresses).select(
        "legacy_customer_id",
        "zip5",
        "effective_from",
        "address_id",
        "address_line1",
        "city",
        "county_fips",
        "county_name",
    )


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load one regional employer account for each county that is the primary county of a ZIP."""
    load = create_scratch_load(spark, folder)
    load.territories()
    return _book(load).accounts.select(
        "county_fips",
        "account_id",
        "account_name",
        "company_code",
        "location_city",
        "zip5",
        "status",
    )


def load_account_members(spark: SparkSession, folder: str) -> DataFrame:
    """Load one account enrolment per member for each county in their staged rows."""
    load = create_scratch_load(spark, folder)
    load.together(load.territories, load.members)
    load.account_members()
    book = _book(load)
    enrolled = lookup_join(
        book.with_source_id(book.read(tables.ACCOUNT_MEMBER)),
        book.accounts,
        "account_id",
    )
    return enrolled.select(
        "legacy_customer_id", "county_fips", "account_name", "effective_from"
    )


def load_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load each enrolled member's group contract and return it with its plan and insured party."""
    load = create_scratch_load(spark, folder)
    load.covered_members()
    book = _book(load)
    plans = (
        book.read(tables.PRODUCT_PLAN)
        .drop("description")
        .join(book.read(tables.PRODUCT), "product_id")
    )
    contracts = book.with_source_id(
        book.contracts.join(book.read(tables.CONTRACT_PARTY), "contract_id")
    )
    contracts_with_county = lookup_join(
        contracts, book.accounts.select("account_id", "county_fips"), "account_id"
    )
    return lookup_join(contracts_with_county, plans, "plan_id").select(
        "legacy_customer_id",
        "member_id",
        "contract_id",
        "contract_number",
        "county_fips",
        "plan_code",
        "series_name",
        "line_of_business",
        "status",
        "coverage_type",
        "billing_method",
        "modal_premium",
        "deductible_amount",
        "oop_maximum",
        "in_force_flag",
        "party_role",
        "effective_date",
    )


def load_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Load one provider per National Provider Identifier (NPI)."""
    load = create_scratch_load(spark, folder)
    load.providers()
    return _book(load).providers.select("npi", "provider_id", "provider_name", "is_aco")


def load_diagnosis_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Load one row per diagnosis code."""
    load = create_scratch_load(spark, folder)
    load.diagnosis_codes()
    return _book(load).diagnosis_codes.select(
        "code",
        "diagnosis_code_id",
        "code_system",
        "short_desc",
        "is_chronic",
        "condition_family",
    )


def load_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Load claims for members with a contract, deduplicated by claim number and year, with the provider if known."""
    load = create_scratch_load(spark, folder)
    load.together(load.covered_members, load.providers)
    load.claims()
    return get_stored_claims(_book(load))


def get_stored_claims(book: StoredBook) -> DataFrame:
    """Return stored claims with the member's source id and the provider's NPI."""
    return book.with_source_id(book.provider_claims).select(
        "claim_number",
        "service_year",
        "claim_id",
        "legacy_customer_id",
        "npi",
        "claim_date",
        "status",
        "billed_amount",
        "allowed_amount",
        "paid_amount",
    )


def rejected_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the staged claim rows that a load rejects and return them with their rejection reasons."""
    validated = StagedBook(InputTables.in_folder(spark, folder)).judged_claims
    rejected = rules.filter_rejected(rules.flag_duplicate_claims(validated))
    store = TableStore.scratch(spark, "quarantine")
    quarantine = tables.QUARANTINE_TABLES[STG_CLAIM]
    store.replace(quarantine, rejected.withColumn("load_name", F.lit(FULL_LOAD)))
    return store.read(quarantine).drop("load_name")


def load_claim_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the claim diagnoses that match a loaded claim and a known diagnosis code."""
    book = _book(_load_claims_with_diagnoses(spark, folder))
    return book.with_source_id(
        book.diagnosed_with(book.diagnosis_codes.select("code"))
    ).select(
        "claim_number", "service_year", "code", "sequence_number", "legacy_customer_id"
    )


def load_chronic_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Load members' chronic conditions with their onset and resolution dates."""
    load = create_scratch_load(spark, folder)
    load.together(load.members, load.diagnosis_codes)
    load.chronic_conditions()
    book = _book(load)
    return book.with_source_id(book.conditions).select(
        "legacy_customer_id",
        "code",
        "onset_date",
        "condition_id",
        "resolved_date",
        "confidence",
        "derived_from",
    )


def append_new_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Load historical claims, an overlapping incremental batch and then a full replay, and report on each batch."""
    load = create_scratch_load(spark, folder)
    load.together(load.covered_members, load.providers)
    claims = load.inputs[STG_CLAIM]
    received_at = F.col("received_at")
    batches = [
        claims.filter(received_at < CUTOVER_DATE),
        claims.filter(received_at >= OVERLAP_START_DATE),
        claims,
    ]
    return claim_batches.load_batches(batches, load.inputs, load.store)


def partition_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Load claims and their diagnoses partitioned by service year, and report per-partition statistics."""
    return audit.build_partition_report(
        _load_claims_with_diagnoses(spark, folder).store.snapshot()
    )


def assign_claim_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign gapless surrogate keys to historical claims and then to later claims, preserving existing keys."""
    claims = InputTables.in_folder(spark, folder)[STG_CLAIM]
    received_at = F.col("received_at")
    store = TableStore.scratch(spark, "claim-keys")
    claim_batches.register_claim_keys(
        claims.filter(received_at < CUTOVER_DATE), 1, store
    )
    claim_batches.register_claim_keys(
        claims.filter(received_at >= CUTOVER_DATE), 2, store
    )
    return store.read(claim_batches.CLAIM_KEYS)


def _load_claims_with_diagnoses(spark: SparkSession, folder: str) -> WarehouseLoad:
    load = create_scratch_load(spark, folder)
    load.together(load.covered_members, load.providers, load.diagnosis_codes)
    load.claims()
    load.claim_diagnoses()
    return load


def _book(load: WarehouseLoad) -> StoredBook:
    return StoredBook(load.store.snapshot())
