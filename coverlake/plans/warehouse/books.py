"""Reporting views of the book of business, backed by either a loaded warehouse or the staged extracts.

Both classes expose the same DataFrames, so every report can run on either:

==================  ================================================================================
members             member_id, legacy_customer_id, deceased_date
zip_codes           zip5 and the columns of its primary county
addresses           member_id, zip5, effective_from and the columns of the ZIP's primary county
accounts            account_id, account_name, status, zip5, county_id, county_fips
contracts           account_id, effective_date, in_force_flag, modal_premium
insured_contracts   contracts columns, plus billing_method and the member_id of the insured
providers           npi, provider_name
diagnosis_codes     code, is_chronic, condition_family
claims              claim_number, service_year, member_id, claim_date, status and the three amounts
provider_claims     claims columns, plus npi
conditions          member_id, code, is_chronic, condition_family, onset_date, resolved_date
diagnosed_with()    one row per claim, code and sequence_number, with the claim and code columns
==================  ================================================================================
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.identifiers import claim_number
from coverlake.operators.joins import BROADCAST_ROWS, lookup_join
from coverlake.operators.rows import find_existing_matches
from coverlake.plans.warehouse import rules
from coverlake.plans.warehouse.rules import GroupTerms
from coverlake.schemas import warehouse as tables
from coverlake.schemas.inputs import (
    COUNTY,
    STG_CHRONIC,
    STG_CLAIM,
    STG_CLAIMDX,
    STG_DXCODE,
    STG_PATIENT,
    STG_PROVIDER,
)
from coverlake.sources.inputs import InputTables
from coverlake.sources.scratch import materialize
from coverlake.sources.store import Snapshot


class StagedBook:
    """Views equivalent to loading the extracts into an empty warehouse, computed without writing any tables.

    Natural keys replace surrogate keys: the source ID is the ``member_id`` and the county ID is the ``account_id``.
    """

    def __init__(self, inputs: InputTables, terms: GroupTerms = GroupTerms()) -> None:
        self.inputs = inputs
        self.terms = terms

    @cached_property
    def members(self) -> DataFrame:
        return rules.members(self.inputs[STG_PATIENT]).withColumn(
            "member_id", F.col("legacy_customer_id")
        )

    @cached_property
    def member_keys(self) -> DataFrame:
        return self._coverage.drop("contract_id")

    @cached_property
    def zip_codes(self) -> DataFrame:
        return rules.zip_codes(
            self.inputs[STG_PATIENT], self.inputs[COUNTY], self.terms.home_state_fips
        )

    @cached_property
    def addresses(self) -> DataFrame:
        return rules.addresses(
            self.inputs[STG_PATIENT], self.member_keys, self.zip_codes
        )

    @cached_property
    def accounts(self) -> DataFrame:
        return rules.accounts(self.zip_codes, self.terms).withColumn(
            "account_id", F.col("county_id")
        )

    @cached_property
    def contracts(self) -> DataFrame:
        enrolled_df = self._member_accounts.filter("account_id IS NOT NULL")
        return enrolled_df.withColumns(rules.group_contract_columns(self.terms))

    @cached_property
    def insured_contracts(self) -> DataFrame:
        return self.contracts.withColumnRenamed("source_patient_id", "member_id")

    @cached_property
    def providers(self) -> DataFrame:
        return rules.providers(self.inputs[STG_PROVIDER])

    @cached_property
    def diagnosis_codes(self) -> DataFrame:
        return rules.diagnosis_codes(self.inputs[STG_DXCODE])

    @cached_property
    def judged_claims(self) -> DataFrame:
        """All staged claim rows, each with its rejection ``reason``, if any."""
        return rules.judge_claims(self.inputs[STG_CLAIM], self._coverage).drop(
            "member_id", "contract_id"
        )

    @cached_property
    def claims(self) -> DataFrame:
        return rules.deduplicate_claims(self.judged_claims).withColumnRenamed(
            "source_patient_id", "member_id"
        )

    @cached_property
    def provider_claims(self) -> DataFrame:
        return rules.with_provider(
            self.claims, self.inputs[STG_PROVIDER], self.providers.select("npi")
        )

    @cached_property
    def conditions(self) -> DataFrame:
        return rules.conditions(
            self.inputs[STG_CHRONIC], self.member_keys, self.diagnosis_codes
        )

    def diagnosed_with(self, codes_df: DataFrame) -> DataFrame:
        """Join claims to their diagnoses in ``codes_df``, a subset of the rows and columns of ``diagnosis_codes``."""
        return rules.claim_diagnoses(self.inputs[STG_CLAIMDX], self.claims, codes_df)

    @cached_property
    def _coverage(self) -> DataFrame:
        keys_df = self._member_accounts.select(
            "source_patient_id", "source_patient_id", "account_id"
        )
        return keys_df.toDF("source_patient_id", "member_id", "contract_id")

    @cached_property
    def _member_accounts(self) -> DataFrame:
        """Each member with the lowest ``account_id`` they are enrolled in, if any. Materialized once for reuse."""
        county_accounts_df = self.zip_codes.selectExpr(
            "county_fips", "county_id AS account_id"
        ).distinct()
        patients_df = lookup_join(
            rules.validate_patients(self.inputs[STG_PATIENT]),
            county_accounts_df,
            "county_fips",
            "left",
        )
        return materialize(
            patients_df.groupBy("source_patient_id")
            .agg(
                F.bool_or(F.isnull("reason")).alias("is_member"),
                F.min("account_id").alias("account_id"),
            )
            .filter("is_member")
            .drop("is_member")
        )


class StoredBook:
    """Views over the tables in one warehouse snapshot, joined on their surrogate keys."""

    def __init__(self, snapshot: Snapshot) -> None:
        self.read = snapshot.read
        # Member keys are contiguous, so the last key gives the row count.
        self._many_members = snapshot.last_key(tables.MEMBER) > BROADCAST_ROWS

    def per_member(self, df: DataFrame) -> DataFrame:
        """Add a sort-merge join hint to a member-level DataFrame if there are too many members to broadcast."""
        return df.hint("merge") if self._many_members else df

    @cached_property
    def members(self) -> DataFrame:
        return self.read(tables.MEMBER)

    @cached_property
    def member_keys(self) -> DataFrame:
        """Source ID to ``member_id`` mapping. Excludes members created from a quote, who have no source ID."""
        loaded_members_df = self.members.filter("legacy_customer_id IS NOT NULL")
        return self.per_member(
            loaded_members_df.selectExpr(
                "legacy_customer_id AS source_patient_id", "member_id"
            )
        )

    @cached_property
    def zip_codes(self) -> DataFrame:
        zips_df = self.read(tables.ZIP_CODE).selectExpr(
            "zip_id", "zip5", "primary_county_id AS county_id", "state_id"
        )
        return lookup_join(zips_df, self._county.drop("state_id"), "county_id")

    @cached_property
    def addresses(self) -> DataFrame:
        return lookup_join(self.read(tables.MEMBER_ADDRESS), self.zip_codes, "zip_id")

    @cached_property
    def accounts(self) -> DataFrame:
        zips_df = self.read(tables.ZIP_CODE).select("zip_id", "zip5")
        accounts_with_zip_df = lookup_join(
            self.read(tables.ACCOUNT), zips_df, "zip_id", "left"
        )
        return lookup_join(
            accounts_with_zip_df,
            self._county.select("county_id", "county_fips"),
            "county_id",
            "left",
        )

    @cached_property
    def contracts(self) -> DataFrame:
        return self.read(tables.CONTRACT)

    @cached_property
    def insured_contracts(self) -> DataFrame:
        insured_df = self.read(tables.CONTRACT_PARTY).filter(
            F.col("party_role") == rules.INSURED
        )
        first_insured_df = insured_df.groupBy("contract_id").agg(
            F.min("member_id").alias("member_id")
        )
        return self.contracts.join(first_insured_df, "contract_id", "left")

    @cached_property
    def listed_plans(self) -> DataFrame:
        """The plans available to applicants."""
        return (
            self.read(tables.PRODUCT_PLAN)
            .filter("is_listed")
            .select("plan_id", "plan_name")
        )

    @cached_property
    def coverage(self) -> DataFrame:
        """Each member loaded from an extract, with the lowest ``contract_id`` that insures them, if any."""
        insured_df = self.read(tables.CONTRACT_PARTY).filter(
            F.col("party_role") == rules.INSURED
        )
        first_contract_df = insured_df.groupBy("member_id").agg(
            F.min("contract_id").alias("contract_id")
        )
        return self.per_member(
            self.member_keys.join(first_contract_df, "member_id", "left")
        )

    @cached_property
    def providers(self) -> DataFrame:
        return self.read(tables.PROVIDER)

    @cached_property
    def diagnosis_codes(self) -> DataFrame:
        return self.read(tables.DIAGNOSIS_CODE).filter(
            F.col("code_system") == rules.CODE_SYSTEM
        )

    @cached_property
    def code_keys(self) -> DataFrame:
        return self.diagnosis_codes.select("code", "diagnosis_code_id")

    @cached_property
    def claims(self) -> DataFrame:
        return self.read(tables.CLAIM)

    def claims_among(self, staged_df: DataFrame) -> DataFrame:
        """Return the stored claims whose claim key matches a row in ``staged_df``."""
        return find_existing_matches(
            self.claims,
            staged_df.withColumn("claim_number", claim_number()),
            rules.CLAIM_KEY,
        )

    @cached_property
    def provider_claims(self) -> DataFrame:
        return lookup_join(
            self.claims,
            self.providers.select("provider_id", "npi"),
            "provider_id",
            "left",
        )

    @cached_property
    def conditions(self) -> DataFrame:
        return lookup_join(
            self.read(tables.CHRONIC_CONDITION),
            self.diagnosis_codes,
            "diagnosis_code_id",
        )

    def diagnosed_with(self, codes_df: DataFrame) -> DataFrame:
        """Join claims to their diagnoses in ``codes_df``, a subset of the rows and columns of ``diagnosis_codes``."""
        codes_with_id_df = codes_df.drop("diagnosis_code_id").join(
            self.code_keys, "code"
        )
        diagnoses_df = lookup_join(
            self.read(tables.CLAIM_DIAGNOSIS), codes_with_id_df, "diagnosis_code_id"
        )
        return lookup_join(diagnoses_df, self.claims, ["claim_id", "service_year"])

    def with_source_id(self, df: DataFrame) -> DataFrame:
        """Add the ``legacy_customer_id`` of each row's member."""
        return lookup_join(
            df, self.members.select("member_id", "legacy_customer_id"), "member_id"
        )

    @cached_property
    def _county(self) -> DataFrame:
        return self.read(COUNTY)


Book = StagedBook | StoredBook
