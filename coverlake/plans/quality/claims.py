"""Reconciliation checks that account for every claim and billed amount in the load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.identifiers import claim_number
from coverlake.functions.numbers import sum_money
from coverlake.operators.joins import lookup_join
from coverlake.operators.rows import all_not_null, sort_key
from coverlake.plans.warehouse.rules import CLAIM_KEY, SUBMISSION_ORDER
from coverlake.schemas.inputs import STG_CLAIM


def reconcile_claims(validated_claims: DataFrame) -> DataFrame:
    """Break down staged row counts and billed amounts per service year into loaded, duplicate and rejected.

    All four totals come from one scan: the aggregation that sums a claim's submissions also selects the loaded one.
    """
    # Rejected rows need no deduplication, so they share a null key and form a single group per year.
    claim_key = F.when(F.isnull("reason"), F.col("claim_number")).alias("claim")
    loaded_submission = F.min(F.when(F.isnull("reason"), sort_key(SUBMISSION_ORDER)))
    claim_totals = validated_claims.groupBy("service_year", claim_key).agg(
        F.count("*").alias("submissions"),
        sum_money("billed_amount").alias("billed"),
        F.coalesce(loaded_submission["billed_amount"], F.lit(0)).alias("winner_billed"),
    )
    return claim_totals.groupBy("service_year").agg(
        F.sum("submissions").alias("staged_rows"),
        F.count("claim").alias("loaded_rows"),
        F.expr("sum(IF(claim IS NULL, 0, submissions - 1)) AS duplicate_rows"),
        F.expr("sum(IF(claim IS NULL, submissions, 0)) AS rejected_rows"),
        sum_money("billed").alias("staged_billed"),
        sum_money("winner_billed").alias("loaded_billed"),
        sum_money("IF(claim IS NULL, 0, billed - winner_billed)").alias(
            "duplicate_billed"
        ),
        sum_money("IF(claim IS NULL, billed, 0)").alias("rejected_billed"),
    )


def find_claim_number_collisions(claims: DataFrame) -> DataFrame:
    """Find claim numbers shared by multiple source ids in a service year, which would merge distinct claims."""
    keyed_claims = claims.filter(all_not_null(STG_CLAIM.key)).withColumn(
        "claim_number", claim_number()
    )
    # Collisions are rare, so detect them with min/max and run the two distinct counts only on colliding keys.
    id_bounds = [
        F.min("source_claim_id").alias("lowest_id"),
        F.max("source_claim_id").alias("highest_id"),
    ]
    colliding_keys = (
        keyed_claims.groupBy(*CLAIM_KEY)
        .agg(*id_bounds)
        .filter("lowest_id < highest_id")
    )
    return (
        lookup_join(keyed_claims, colliding_keys, CLAIM_KEY, "left_semi")
        .groupBy(*CLAIM_KEY)
        .agg(
            F.count_distinct("source_claim_id").alias("source_ids"),
            F.count("*").alias("staged_rows"),
            F.count_distinct("source_patient_id").alias("patients"),
            *id_bounds,
        )
    )
