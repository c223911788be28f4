"""Content fingerprints of delivered files. Changes are detected by comparing content, never timestamps."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.content import checksum, data_row_count
from coverlake.operators.ordering import with_previous_value
from coverlake.operators.rows import last_per_key, upsert_rows
from coverlake.schemas.risk import SOURCE_FINGERPRINT
from coverlake.session import register_module_by_value
from coverlake.sources.store import Transaction

register_module_by_value(__name__)

# Order deliveries by ingestion time, with the asset id as a tiebreaker.
DELIVERY_ORDER = ["ingested_at", "asset_id"]
REFRESH_STATUSES = ("NEW", "CHANGED")

_RUN_LENGTH = 100_000
_SOURCE_TOTALS = ("files", "byte_size", "row_count")


def filter_usable_deliveries(assets: DataFrame) -> DataFrame:
    """Keep deliveries that have a registered source and non-null file content."""
    return assets.filter("source_id IS NOT NULL AND file_bytes IS NOT NULL")


def compute_file_fingerprints(assets: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with its checksum, size and row count to avoid shuffling file content."""
    return assets.withColumns(
        {
            "checksum_sha256": checksum("file_bytes"),
            "byte_size": F.octet_length("file_bytes").cast("bigint"),
            "row_count": data_row_count("file_bytes"),
        }
    ).drop("file_bytes")


def change_status() -> Column:
    """Derive a file's change status from its ``checksum_sha256``, ``source_id`` and ``prior_checksum``."""
    return (
        F.when(F.isnull("checksum_sha256"), "MISSING")
        .when(F.isnull("source_id"), "UNREGISTERED")
        .when(F.isnull("prior_checksum"), "NEW")
        .when(F.col("checksum_sha256") != F.col("prior_checksum"), "CHANGED")
        .otherwise("UNCHANGED")
    )


def classify_deliveries(assets: DataFrame) -> DataFrame:
    """Classify each delivery by comparing its checksum with the previous usable delivery at the same path."""
    deliveries = compute_file_fingerprints(assets).selectExpr(
        "storage_uri",
        *DELIVERY_ORDER,
        "source_id",
        "checksum_sha256",
        "IF(source_id IS NULL, NULL, checksum_sha256) AS usable_checksum",
    )
    with_prior = with_previous_value(
        deliveries, "storage_uri", DELIVERY_ORDER, "usable_checksum", "prior_checksum"
    )
    return with_prior.withColumn("status", change_status()).select(
        "asset_id",
        "storage_uri",
        "status",
        "checksum_sha256",
        "prior_checksum",
        F.col("status").isin(*REFRESH_STATUSES).alias("needs_refresh"),
    )


def compute_source_fingerprints(
    assets: DataFrame, run_length: int = _RUN_LENGTH
) -> DataFrame:
    """Compute one checksum per source: the SHA-256 of the sorted checksums of its latest files.

    Files are hashed and their checksums sorted in parallel, in runs bucketed by hex prefix. Distinct checksums are
    uniformly distributed, so a long enough prefix keeps each run near or below ``run_length``. Only the final step
    is sequential: a single task streams a source's sorted runs through the hash.
    """
    prefix_length = max(math.ceil(math.log(max(assets.count(), 1) / run_length, 16)), 1)
    files = assets.filter("file_bytes IS NOT NULL").select(
        "source_name", "storage_uri", *DELIVERY_ORDER, "file_bytes"
    )
    latest = last_per_key(
        compute_file_fingerprints(files), ["source_name", "storage_uri"], DELIVERY_ORDER
    )
    sum_exprs = [F.sum(name).alias(name) for name in _SOURCE_TOTALS]
    runs = (
        latest.withColumn("files", F.lit(1))
        .groupBy("source_name", "checksum_sha256")
        .agg(*sum_exprs)
        .groupBy(
            "source_name",
            F.substring("checksum_sha256", 1, prefix_length).alias("leading"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("checksum_sha256", "files"))).alias(
                "run"
            ),
            *sum_exprs,
        )
        .withColumns(
            {
                "checksums": F.array_join("run.checksum_sha256", ""),
                "copies": F.col("run.files"),
            }
        )
        .drop("run")
    )
    sorted_runs = runs.repartition("source_name").sortWithinPartitions(
        "source_name", "leading"
    )
    return sorted_runs.mapInArrow(
        _hash_sorted_runs,
        "source_name STRING, checksum_sha256 STRING, files BIGINT, byte_size BIGINT, row_count BIGINT",
    )


def _hash_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    all_runs = (run for batch in batches for run in batch.to_struct_array())
    for source, runs in groupby(all_runs, key=lambda run: run["source_name"].as_py()):
        digest, totals = hashlib.sha256(), Counter()
        for run in runs:
            checksums = np.frombuffer(run["checksums"].as_buffer(), "S64")
            end_offsets = np.cumsum(run["copies"].values)
            # A checksum can have any number of duplicates, so expand them in chunks to bound memory usage.
            for start in range(0, end_offsets[-1], _RUN_LENGTH):
                chunk_indices = np.arange(
                    start, min(start + _RUN_LENGTH, end_offsets[-1])
                )
                digest.update(
                    checksums[np.searchsorted(end_offsets, chunk_indices, side="right")]
                )
            totals.update({name: run[name].as_py() for name in _SOURCE_TOTALS})
        yield pa.RecordBatch.from_pylist(
            [{"source_name": source, "checksum_sha256": digest.hexdigest(), **totals}]
        )


def latest_by_source(assets: DataFrame) -> DataFrame:
    """Return each source's earliest path and latest fingerprint among the usable deliveries in a batch."""
    by_source = compute_file_fingerprints(filter_usable_deliveries(assets)).groupBy(
        "source_id"
    )
    return by_source.agg(
        F.min(F.struct(*DELIVERY_ORDER, "storage_uri")).alias("first"),
        F.max(F.struct(*DELIVERY_ORDER, "checksum_sha256", "row_count")).alias("last"),
    ).selectExpr(
        "source_id",
        "first.storage_uri AS file_path",
        "last.checksum_sha256",
        "last.row_count",
        "last.ingested_at AS last_checked_at",
    )


def upsert_source_fingerprints(
    transaction: Transaction, fingerprints: DataFrame
) -> None:
    """Upsert source fingerprints, preserving the original ``file_path`` of existing sources."""
    update_columns = ["checksum_sha256", "row_count", "last_checked_at"]
    existing = transaction.read(SOURCE_FINGERPRINT)
    merged = upsert_rows(
        existing,
        SOURCE_FINGERPRINT.conform(fingerprints),
        SOURCE_FINGERPRINT.key,
        update_columns,
    )
    transaction.replace(SOURCE_FINGERPRINT, merged)
