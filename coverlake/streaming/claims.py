"""Streaming ingestion of claims into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverlake.operators.marks import with_flags
from coverlake.operators.ordering import number_rows
from coverlake.operators.rows import sort_key
from coverlake.plans.warehouse import rules
from coverlake.plans.warehouse.books import StoredBook
from coverlake.schemas.inputs import STG_CLAIM
from coverlake.schemas.warehouse import CLAIM, CONTRACT_PARTY, MEMBER, QUARANTINE_TABLES
from coverlake.session import together
from coverlake.sources.scratch import materialize, materialize_as_parquet
from coverlake.sources.store import TableStore, Transaction
from coverlake.streaming.batches import start_transactional_stream


def start_claim_load_stream(
    claims: DataFrame,
    staged_providers: DataFrame,
    warehouse: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Merge submissions into the claim table of a warehouse that already contains members, contracts and providers.

    The result matches a single batch load of all submissions, regardless of arrival order.
    """
    coverage_cache: dict[tuple, DataFrame] = {}

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        cache_key = (*transaction.folders(MEMBER), *transaction.folders(CONTRACT_PARTY))
        if cache_key not in coverage_cache:
            coverage_cache.clear()
            book = StoredBook(transaction)
            coverage_cache[cache_key] = book.per_member(
                materialize_as_parquet(book.coverage, "coverage")
            )
        merge_claims(
            transaction,
            materialize(rules.judge_claims(batch_df, coverage_cache[cache_key])),
            staged_providers,
        )

    return start_transactional_stream(
        claims, warehouse, "claim_load", write_batch, every=every
    )


def merge_claims(
    transaction: Transaction, validated_df: DataFrame, staged_providers: DataFrame
) -> None:
    """Insert new claims and update existing ones from higher-priority submissions, preserving ``claim_id``.

    Rejected rows are quarantined. Only rows from the batch are written, and only resubmitted claims
    are compared across all columns.
    """
    book = StoredBook(transaction)
    submission_sort_key = sort_key(rules.SUBMISSION_ORDER)
    matched_ids = book.claims_among(validated_df).select(
        "claim_id", F.lit(True).alias("_met")
    )
    resubmitted_df = with_flags(book.claims, matched_ids, "claim_id").filter("_met")
    existing_df = resubmitted_df.select(
        *rules.CLAIM_KEY, "claim_id", submission_sort_key.alias("_stored")
    )
    joined_df = rules.deduplicate_claims(validated_df).join(
        existing_df, rules.CLAIM_KEY, "left"
    )
    changes_df = joined_df.filter(
        F.isnull("claim_id") | (submission_sort_key < F.col("_stored"))
    ).drop("_stored")
    enriched_df = rules.with_provider(
        changes_df, staged_providers, book.providers.select("npi", "provider_id")
    )
    rejected_df = rules.filter_rejected(validated_df).withColumn(
        "load_name", F.lit("stream")
    )

    def write_changes() -> None:
        # Use consecutive keys: the default skips billions of values per write, which would exhaust the key range.
        numbered_df = number_rows(
            enriched_df, None, "_next_id", after=transaction.last_key(CLAIM)
        )
        inserts_df = numbered_df.filter("claim_id IS NULL").withColumn(
            "claim_id", F.col("_next_id")
        )
        transaction.append(CLAIM, inserts_df, regroup=False)
        transaction.upsert(CLAIM, numbered_df.filter("claim_id IS NOT NULL"))

    def write_rejected() -> None:
        transaction.append(QUARANTINE_TABLES[STG_CLAIM], rejected_df, regroup=False)

    together(transaction.spark, write_changes, write_rejected)
