"""Validation and transformation rules that map staged rows to warehouse rows.

Rules join on natural keys and pass through any other columns of the parent DataFrame. The same rule therefore
works for loads, where parents are stored tables with surrogate keys, and for reports run directly on the extracts.
String matching is always exact. Deduplication keeps the first row, sorted by columns in schema order, nulls last.

``judge_claims`` and the ``validate_`` functions add a rejection ``reason`` column, which is null for valid rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.identifiers import claim_number
from coverlake.operators.joins import lookup_join
from coverlake.operators.rows import all_not_null, first_per_key, flag_first
from coverlake.schemas.inputs import (
    CLAIM_STATUSES,
    HOME_STATE_FIPS,
    SEXES,
    STG_CHRONIC,
    STG_CLAIM,
    STG_CLAIMDX,
    STG_DXCODE,
    STG_PATIENT,
    STG_PROVIDER,
)

# Sentinel, default and code values used by the load.
UNKNOWN_ZIP = "00000"
UNDATED_ADDRESS_START = date(2000, 1, 1)
CODE_SYSTEM = "SNOMED"
CONDITION_ORIGIN = "SYNTHEA_CONDITIONS"
ACTIVE = "ACTIVE"
INSURED = "INSURED"
GROUP_BILL = "GROUP_BILL"
DUPLICATE = "DUPLICATE"

CLAIM_KEY = ["claim_number", "service_year"]
# Sort order for deduplicating claims: keep the earliest received submission.
SUBMISSION_ORDER = [
    "received_at",
    "source_claim_id",
    "source_patient_id",
    "source_provider_id",
    "claim_date",
    "status",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
]


@dataclass(frozen=True)
class GroupTerms:
    """Terms of the employer group product in which loaded members are enrolled."""

    home_state_fips: str = HOME_STATE_FIPS
    company_code: str = "SYN"
    account_suffix: str = " Regional Employer Group"
    line_of_business: str = "HEALTH"
    series_name: str = "NY-GROUP-2022"
    plan_name: str = "NY Group Health Standard"
    plan_code: str = "NYGHS"
    contract_prefix: str = "SYN-"
    start: date = date(2022, 1, 1)
    monthly_premium: Decimal = Decimal("450.00")
    deductible: Decimal = Decimal("1500.00")
    out_of_pocket_maximum: Decimal = Decimal("6000.00")


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL")


def zip_codes(
    patients: DataFrame, county: DataFrame, home_state_fips: str = HOME_STATE_FIPS
) -> DataFrame:
    """Return each home-state ``zip5`` joined to its primary county, the one with the lowest id in its staged rows."""
    in_state = county.filter(F.col("state_fips") == home_state_fips)
    staged = patients.filter(F.col("zip5") != UNKNOWN_ZIP).select("zip5", "county_fips")
    zip_counties = lookup_join(
        staged, in_state.select("county_fips", "county_id"), "county_fips"
    )
    return lookup_join(
        zip_counties.groupBy("zip5").agg(F.min("county_id").alias("county_id")),
        in_state,
        "county_id",
    )


def validate_patients(patients: DataFrame) -> DataFrame:
    invalid_sex = ~F.col("sex").isin(*SEXES)
    return patients.withColumn(
        "reason",
        _missing_field_reason(STG_PATIENT.required).when(invalid_sex, "BAD_SEX"),
    )


def members(patients: DataFrame) -> DataFrame:
    """Return one member per source id with a valid row. Ids sharing a name and birth date are not merged."""
    return first_per_key(
        filter_accepted(validate_patients(patients)),
        ["source_patient_id"],
        STG_PATIENT.columns,
    ).selectExpr(
        "source_patient_id AS legacy_customer_id",
        "last_name AS cust_last_name",
        "first_name AS cust_first_name",
        "middle_initial AS cust_middle_initial",
        "dob AS cust_dob",
        "sex",
        "deceased_date",
    )


def addresses(
    patients: DataFrame, member_keys: DataFrame, zips: DataFrame
) -> DataFrame:
    """Return one address per member, known ZIP and start date. Addresses are effective from the date of birth."""
    dated = patients.withColumn(
        "effective_from", F.coalesce("dob", F.lit(UNDATED_ADDRESS_START))
    )
    deduped = first_per_key(
        dated, ["source_patient_id", "zip5", "effective_from"], STG_PATIENT.columns
    ).selectExpr(
        "source_patient_id",
        "zip5",
        "effective_from",
        "address1 AS address_line1",
        "city",
    )
    return lookup_join(
        lookup_join(deduped, zips, "zip5"), member_keys, "source_patient_id"
    )


def accounts(zips: DataFrame, terms: GroupTerms) -> DataFrame:
    """Return one employer account for each county that is the primary county of a ZIP, located at its lowest ZIP."""
    return first_per_key(zips, ["county_id"], ["zip5"]).withColumns(
        {
            "account_name": F.concat("county_name", F.lit(terms.account_suffix)),
            "company_code": F.lit(terms.company_code),
            "location_city": F.col("county_name"),
            "status": F.lit(ACTIVE),
        }
    )


def build_enrolments(
    patients: DataFrame, member_keys: DataFrame, account_keys: DataFrame
) -> DataFrame:
    """Join each member to the account of every county in their staged rows, by FIPS code rather than county name."""
    staged = patients.select("source_patient_id", "county_fips").distinct()
    return lookup_join(
        lookup_join(staged, account_keys, "county_fips"),
        member_keys,
        "source_patient_id",
    )


def group_contract_columns(terms: GroupTerms) -> dict[str, Column]:
    """Return the literal columns shared by all group contracts."""
    values = {
        "status": ACTIVE,
        "coverage_type": "INDIVIDUAL",
        "billing_method": GROUP_BILL,
        "modal_premium": terms.monthly_premium,
        "effective_date": terms.start,
        "in_force_flag": True,
        "deductible_amount": terms.deductible,
        "oop_maximum": terms.out_of_pocket_maximum,
    }
    return {name: F.lit(value) for name, value in values.items()}


def validate_providers(staged: DataFrame) -> DataFrame:
    return staged.withColumn("reason", _missing_field_reason(STG_PROVIDER.required))


def providers(staged: DataFrame) -> DataFrame:
    """Deduplicate valid providers by NPI, keeping the name that sorts first."""
    return (
        filter_accepted(validate_providers(staged))
        .groupBy("npi")
        .agg(F.min("provider_name").alias("provider_name"))
    )


def with_provider(
    claims: DataFrame, staged_providers: DataFrame, known_providers: DataFrame
) -> DataFrame:
    """Left join each claim to the known provider with the lowest ``npi`` staged for its source provider id."""
    npi_lookup = lookup_join(
        staged_providers.select("source_provider_id", "npi"), known_providers, "npi"
    )
    return lookup_join(
        claims,
        first_per_key(npi_lookup, ["source_provider_id"], ["npi"]),
        "source_provider_id",
        "left",
    )


def validate_diagnosis_codes(codes: DataFrame) -> DataFrame:
    return codes.withColumn("reason", _missing_field_reason(STG_DXCODE.required))


def diagnosis_codes(staged: DataFrame) -> DataFrame:
    """Deduplicate valid diagnosis codes and convert an empty ``condition_family`` to null."""
    return first_per_key(
        filter_accepted(validate_diagnosis_codes(staged)), ["code"], STG_DXCODE.columns
    ).withColumns(
        {
            "code_system": F.lit(CODE_SYSTEM),
            "condition_family": F.nullif("condition_family", F.lit("")),
        }
    )


def judge_claims(claims: DataFrame, coverage: DataFrame) -> DataFrame:
    """Validate staged claims, adding ``claim_number`` and a rejection ``reason``.

    ``coverage`` must have one row per member, with ``source_patient_id``, ``member_id`` and a nullable ``contract_id``.
    """
    reason = (
        _missing_field_reason(["source_claim_id", "service_year", "claim_date"])
        .when(F.isnull("status") | ~F.col("status").isin(*CLAIM_STATUSES), "BAD_STATUS")
        .when(F.isnull("member_id"), "UNKNOWN_MEMBER")
        .when(F.isnull("contract_id"), "NO_CONTRACT")
    )
    with_coverage = lookup_join(claims, coverage, "source_patient_id", "left")
    return with_coverage.withColumns({"claim_number": claim_number(), "reason": reason})


def deduplicate_claims(validated: DataFrame) -> DataFrame:
    """Return the earliest valid submission for each claim number and service year."""
    return first_per_key(filter_accepted(validated), CLAIM_KEY, SUBMISSION_ORDER)


def flag_duplicate_claims(validated: DataFrame) -> DataFrame:
    """Flag all valid submissions after the first for each claim key as DUPLICATE, including exact copies."""
    ranked = flag_first(
        validated, CLAIM_KEY, SUBMISSION_ORDER, F.isnull("reason"), "_counts"
    )
    return ranked.withColumn(
        "reason", F.coalesce("reason", F.when(~F.col("_counts"), DUPLICATE))
    ).drop("_counts")


def flag_duplicates_against_stored(
    ranked: DataFrame, stored_claims: DataFrame
) -> DataFrame:
    """Look up each accepted submission's stored ``claim_id`` and flag it as DUPLICATE if the stored claim differs.

    Submissions are compared by hash, so their columns are shuffled only if they are used downstream.
    """
    digest = _submission_digest()
    existing = stored_claims.select(
        *CLAIM_KEY, "claim_id", digest.alias("_stored"), F.lit(-1).alias("_lane")
    )
    # Rejected rows need no match, so salt their join key with the partition id to avoid skew on hot keys.
    salt = F.when(F.isnull("reason"), -1).otherwise(F.spark_partition_id())
    incoming = ranked.withColumns({"_lane": salt, "_offered": digest})
    joined = lookup_join(incoming, existing, [*CLAIM_KEY, "_lane"], "left")
    reason = F.coalesce(
        "reason", F.when(F.col("_offered") != F.col("_stored"), DUPLICATE)
    )
    return joined.withColumn("reason", reason).drop("_lane", "_offered", "_stored")


def validate_claim_diagnoses(
    staged: DataFrame, claims: DataFrame, codes: DataFrame
) -> DataFrame:
    """Validate staged claim diagnoses. ``claims`` must be unique by claim key, and ``codes`` by code."""
    with_claim_number = staged.withColumn("claim_number", claim_number())
    with_codes = lookup_join(
        with_claim_number, codes.withColumn("_code", F.lit(True)), "code", "left"
    )
    joined = lookup_join(
        with_codes, claims.withColumn("_claim", F.lit(True)), CLAIM_KEY, "left"
    )
    reason = (
        _missing_field_reason(STG_CLAIMDX.required)
        .when(F.isnull("_claim"), "UNKNOWN_CLAIM")
        .when(F.isnull("_code"), "UNKNOWN_CODE")
    )
    return joined.withColumn("reason", reason).drop("_claim", "_code")


def claim_diagnoses(
    staged: DataFrame, claims: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return one row per loaded claim, known diagnosis code and sequence number."""
    complete = staged.filter(all_not_null(STG_CLAIMDX.required)).withColumn(
        "claim_number", claim_number()
    )
    with_codes = lookup_join(complete.drop("source_claim_id"), codes, "code").distinct()
    return lookup_join(with_codes, claims, CLAIM_KEY)


def validate_conditions(
    staged: DataFrame, member_keys: DataFrame, codes: DataFrame
) -> DataFrame:
    with_codes = lookup_join(
        staged, codes.withColumn("_code", F.lit(True)), "code", "left"
    )
    joined = lookup_join(with_codes, member_keys, "source_patient_id", "left")
    reason = (
        _missing_field_reason(STG_CHRONIC.required)
        .when(F.isnull("member_id"), "UNKNOWN_MEMBER")
        .when(F.isnull("_code"), "UNKNOWN_CODE")
    )
    return joined.withColumn("reason", reason).drop("_code")


def conditions(
    staged: DataFrame, member_keys: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return one condition per member, known diagnosis code and onset date."""
    episodes = merge_condition_episodes(
        staged, ["source_patient_id", "code", "onset_date"]
    )
    return lookup_join(
        lookup_join(episodes, codes, "code"), member_keys, "source_patient_id"
    )


def merge_condition_episodes(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Aggregate to one condition per key, keeping the earliest ``resolved_date``."""
    merged = df.groupBy(*key_columns).agg(F.min("resolved_date").alias("resolved_date"))
    return merged.withColumns(
        {"confidence": F.lit(Decimal("1.000")), "derived_from": F.lit(CONDITION_ORIGIN)}
    )


def _submission_digest() -> Column:
    """Return a submission's SHA-256 hash, truncated to 128 bits.

    Values are length-prefixed so that field boundaries and nulls are unambiguous.
    """
    values = [
        F.col(name).cast(STG_CLAIM.schema[name].dataType).cast("string")
        for name in SUBMISSION_ORDER
    ]
    fields = [F.concat_ws(":", F.octet_length(value), value) for value in values]
    return F.unhex(F.substring(F.sha2(F.concat_ws(",", *fields), 256), 1, 32))


def _missing_field_reason(required_columns: list[str]) -> Column:
    return F.when(~all_not_null(required_columns), "MISSING_FIELD")
