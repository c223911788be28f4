"""Streaming job that maintains the latest fingerprint of each data lake file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverlake.operators.rows import find_existing_matches
from coverlake.plans.lake.fingerprints import (
    DELIVERY_ORDER,
    compute_file_fingerprints,
    filter_usable_deliveries,
)
from coverlake.schemas import Table
from coverlake.sources.store import TableStore, Transaction
from coverlake.streaming.batches import start_transactional_stream

FILE_FINGERPRINT = Table(
    "file_fingerprint",
    """storage_uri STRING NOT NULL, deliveries BIGINT, versions BIGINT, ever_changed BOOLEAN, checksum_sha256 STRING,
    row_count BIGINT, last_checked_at TIMESTAMP_NTZ, last_asset_id BIGINT""",
    key=["storage_uri"],
)

# One row per batch, path and content version. An array column would grow too large for frequently changing paths.
FILE_VERSION = Table(
    "file_version",
    """storage_uri STRING NOT NULL, checksum_sha256 STRING NOT NULL, row_count BIGINT, deliveries BIGINT,
    ingested_at TIMESTAMP_NTZ, asset_id BIGINT""",
)


def start_file_fingerprint_stream(
    assets: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``file_fingerprint``. Late deliveries are counted but never overwrite newer ones."""
    deliveries = compute_file_fingerprints(filter_usable_deliveries(assets)).select(
        "storage_uri", "checksum_sha256", "row_count", *DELIVERY_ORDER
    )
    return start_transactional_stream(
        deliveries, store, "file_fingerprints", _merge_deliveries, every=every
    )


def _merge_deliveries(transaction: Transaction, deliveries: DataFrame) -> None:
    """Append the batch to the version history, then recompute and upsert the fingerprints of the affected paths."""
    versions = deliveries.groupBy("storage_uri", "checksum_sha256", "row_count").agg(
        F.count("*").alias("deliveries"),
        F.max(F.struct(*DELIVERY_ORDER)).alias("latest"),
    )
    transaction.append(FILE_VERSION, versions.select("*", "latest.*"))

    history = find_existing_matches(
        transaction.read(FILE_VERSION), transaction.added(FILE_VERSION), ["storage_uri"]
    )
    path_stats = history.groupBy("storage_uri").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count_distinct("checksum_sha256").alias("versions"),
        F.max(F.struct(*DELIVERY_ORDER, "checksum_sha256", "row_count")).alias(
            "latest"
        ),
    )
    fingerprints = path_stats.selectExpr(
        "*", "versions > 1 AS ever_changed", "latest.*"
    )
    column_mapping = {"ingested_at": "last_checked_at", "asset_id": "last_asset_id"}
    transaction.upsert(
        FILE_FINGERPRINT, fingerprints.withColumnsRenamed(column_mapping)
    )
