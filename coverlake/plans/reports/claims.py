"""Claims reports by member, provider and diagnosis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.numbers import sum_money
from coverlake.operators.joins import lookup_join
from coverlake.operators.profiling import SKETCH_BITS
from coverlake.plans.warehouse.books import Book

AMOUNT_COLUMNS = ("billed_amount", "allowed_amount", "paid_amount")


def aggregate_member_year_totals(book: Book, year: int) -> DataFrame:
    """Return the claim count, total amounts and last claim date for each member with claims in the service year."""
    return (
        book.claims.filter(F.col("service_year") == year)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("claims"),
            *_sum_amounts(*AMOUNT_COLUMNS),
            F.max("claim_date").alias("last_claim_date"),
        )
    )


def summarize_member_year_claims(book: Book, year: int) -> DataFrame:
    """Return the service year's claim totals for every member, with zeros for members without claims."""
    members = book.members.select("member_id", "legacy_customer_id")
    zero_filled_columns = {
        name: F.coalesce(name, F.lit(0)) for name in ("claims", *AMOUNT_COLUMNS)
    }
    return members.join(
        aggregate_member_year_totals(book, year), "member_id", "left"
    ).withColumns(zero_filled_columns)


def get_latest_claims(book: Book, limit: int = 5) -> DataFrame:
    """Return each member's ``limit`` most recent claims, ranked newest first, with the member's total claim count."""
    recency_window = Window.partitionBy("member_id").orderBy(
        F.desc("claim_date"), "claim_number", "service_year"
    )
    # Spark applies the rank filter in each task before the shuffle, so a member with many claims shuffles few rows.
    # Counting in the same window would disable that optimization.
    latest_claims = book.claims.withColumn(
        "recency", F.row_number().over(recency_window)
    ).filter(F.col("recency") <= limit)
    claim_counts = book.claims.groupBy("member_id").agg(
        F.count("*").alias("member_claims")
    )
    return latest_claims.join(claim_counts, "member_id").select(
        "member_id",
        "recency",
        "claim_number",
        "service_year",
        "claim_date",
        "status",
        "paid_amount",
        "member_claims",
    )


def aggregate_provider_totals(book: Book) -> DataFrame:
    """Aggregate claims, members and amounts by provider and service year. Null providers form one group per year."""
    totals = book.provider_claims.groupBy("npi", "service_year").agg(
        F.count("*").alias("claims"),
        F.count_if(F.col("status") == "DENIED").alias("denied_claims"),
        F.count_distinct("member_id").alias("members"),
        *_sum_amounts(*AMOUNT_COLUMNS),
    )
    with_provider = lookup_join(
        totals, book.providers.select("npi", "provider_name"), "npi", "left"
    )
    return with_provider.select(
        "npi",
        "service_year",
        "provider_name",
        "claims",
        "denied_claims",
        "members",
        *AMOUNT_COLUMNS,
    )


def compute_condition_burden(book: Book) -> DataFrame:
    """Aggregate claims, members and amounts by chronic condition family and year, counting a claim once per family."""
    chronic_codes = book.diagnosis_codes.filter(
        "is_chronic AND condition_family IS NOT NULL"
    )
    columns = [
        "condition_family",
        "service_year",
        "claim_number",
        "member_id",
        "billed_amount",
        "paid_amount",
    ]
    claims = (
        book.diagnosed_with(chronic_codes.select("code", "condition_family"))
        .select(*columns)
        .distinct()
    )
    return claims.groupBy("condition_family", "service_year").agg(
        F.count("*").alias("claims"),
        F.count_distinct("member_id").alias("members"),
        *_sum_amounts("billed_amount", "paid_amount"),
    )


def estimate_members_per_diagnosis(book: Book) -> DataFrame:
    """Estimate distinct members per diagnosis and service year. Rows with a null year hold the all-years total.

    The total merges the yearly HyperLogLog sketches, so claims are scanned once and members are not double-counted.
    """
    yearly_sketches = (
        book.diagnosed_with(book.diagnosis_codes.select("code"))
        .groupBy("code", "service_year")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("member_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    with_rollup_rows = yearly_sketches.withColumn(
        "service_year", F.expr("explode(array(service_year, NULL))")
    )
    return with_rollup_rows.groupBy("code", "service_year").agg(
        F.sum("rows").alias("diagnosis_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_members"),
    )


def _sum_amounts(*amount_columns: str) -> list[Column]:
    return [sum_money(name).alias(name) for name in amount_columns]
