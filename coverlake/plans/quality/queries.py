"""Data quality reports for a folder of raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from coverlake.operators import constraints, profiling
from coverlake.plans.quality import claims, identity
from coverlake.plans.quoting import rating
from coverlake.plans.warehouse.books import StagedBook
from coverlake.schemas.inputs import (
    APPLICATIONS,
    COUNTY,
    EXTRACTS,
    FEEDS,
    LAKE_ASSET,
    PLACES_TRACT,
    STG_CHRONIC,
    STG_CLAIM,
    STG_CLAIMDX,
    STG_PATIENT,
    SVI_TRACT,
)
from coverlake.sources.inputs import InputTables


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys in the extracts and feeds that would violate a unique constraint."""
    keyed_tables = [table for table in (*EXTRACTS, *FEEDS.values()) if table.key]
    return constraints.find_duplicate_keys(
        keyed_tables, InputTables.in_folder(spark, folder).by_name(keyed_tables)
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in the extracts, tract feeds and lake assets."""
    tables = [*EXTRACTS, SVI_TRACT, PLACES_TRACT, LAKE_ASSET]
    return constraints.find_orphan_keys(
        tables, InputTables.in_folder(spark, folder).by_name([*tables, COUNTY])
    )


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each not-null, length and allowed-value rule in the extracts."""
    return constraints.count_domain_violations(
        EXTRACTS, InputTables.in_folder(spark, folder).by_name(EXTRACTS)
    )


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exact profile of every column in the large staged tables."""
    large_tables = [STG_PATIENT, STG_CLAIM, STG_CLAIMDX, STG_CHRONIC, PLACES_TRACT]
    return profiling.exact_profile(
        InputTables.in_folder(spark, folder).by_name(large_tables)
    )


def approx_table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every staged column in a single pass, using approximate distinct counts."""
    return profiling.approximate_profile(
        InputTables.in_folder(spark, folder).by_name([*EXTRACTS, *FEEDS.values()])
    )


def claim_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staged claim rows and billed amounts with loaded, duplicate and rejected totals per service year."""
    return claims.reconcile_claims(
        StagedBook(InputTables.in_folder(spark, folder)).judged_claims
    )


def claim_number_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct source claims whose ids collide when truncated to a claim number."""
    return claims.find_claim_number_collisions(
        InputTables.in_folder(spark, folder)[STG_CLAIM]
    )


def member_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group source patient ids that refer to the same person."""
    return identity.resolve_identity_groups(
        InputTables.in_folder(spark, folder)[STG_PATIENT]
    )


def returning_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Find applications from existing members or previous applicants."""
    inputs = InputTables.in_folder(spark, folder)
    quotes = rating.deduplicate_applications(
        rating.quote_applications(inputs[APPLICATIONS])
    )
    returning = identity.find_returning_applicants(quotes, StagedBook(inputs).members)
    return returning.withColumnRenamed("first_member_id", "legacy_customer_id")
