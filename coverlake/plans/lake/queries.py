"""Jobs that process the lake deliveries in an input folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.documents import allow_duplicate_json_keys
from coverlake.operators.joins import lookup_join
from coverlake.plans.lake import catalog, documents, feed_files, fingerprints
from coverlake.plans.lake.assets import index_assets, load_lab_results
from coverlake.plans.warehouse.books import StoredBook
from coverlake.plans.warehouse.queries import create_scratch_load
from coverlake.schemas.inputs import LAKE_ASSET
from coverlake.schemas.risk import SOURCE_FINGERPRINT, STAGED_FEEDS
from coverlake.schemas.warehouse import (
    CLINICAL_OBSERVATION,
    DATA_SOURCE_CATALOG,
    UNSTRUCTURED_ASSET,
)
from coverlake.sources.inputs import InputTables
from coverlake.sources.store import TableStore

# Deliveries before this date form the backlog; the rest form the first incremental batch.
BACKLOG_CUTOFF_DATE = date(2026, 1, 1)


def stage_svi_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the latest social-vulnerability files into a typed staging table."""
    return _stage_and_read_feed(spark, folder, "SVI")


def stage_places_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the latest disease-prevalence files into a typed staging table."""
    return _stage_and_read_feed(spark, folder, "PLACES")


def stage_aqi_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the latest air-quality files into a typed staging table."""
    return _stage_and_read_feed(spark, folder, "AQI")


def file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the content hash, size and row count of every delivered file."""
    files = _read_assets(spark, folder).filter("file_bytes IS NOT NULL")
    return fingerprints.compute_file_fingerprints(
        files.select("asset_id", "storage_uri", "file_bytes")
    )


def feed_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one content hash per source, which changes whenever any of its files changes."""
    return fingerprints.compute_source_fingerprints(_read_assets(spark, folder))


def catalog_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the catalog id of each public-health feed."""
    return catalog.match_feed_sources(_read_assets(spark, folder))


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each delivery as missing, unregistered, new, changed or unchanged."""
    return fingerprints.classify_deliveries(_read_assets(spark, folder))


def upsert_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the backlog, then the incremental batch, and return the stored fingerprint of each source."""
    assets = _read_assets(spark, folder)
    store = TableStore.scratch(spark, "fingerprints")
    in_backlog = F.col("ingested_at") < BACKLOG_CUTOFF_DATE
    for batch in (assets.filter(in_backlog), assets.filter(~in_backlog)):
        with store.transaction() as transaction:
            fingerprints.upsert_source_fingerprints(
                transaction, fingerprints.latest_by_source(batch)
            )
    return store.read(SOURCE_FINGERPRINT)


def asset_json_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents with lab results, a follow-up flag or an abnormal result."""
    allow_duplicate_json_keys(spark)
    return documents.search_documents(_read_assets(spark, folder))


def load_lake_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Index usable deliveries in the warehouse and join each to its catalog source and any member and claim."""
    load = create_scratch_load(spark, folder)
    load.together(load.covered_members, load.providers)
    load.claims()
    index_assets(load.inputs[LAKE_ASSET], load.store)

    book = StoredBook(load.store.snapshot())
    sources = book.read(DATA_SOURCE_CATALOG).select("source_id", "source_name")
    assets = lookup_join(book.read(UNSTRUCTURED_ASSET), sources, "source_id")
    with_members = lookup_join(
        assets,
        book.members.select("member_id", "legacy_customer_id"),
        "member_id",
        "left",
    )
    return lookup_join(
        with_members, book.claims.select("claim_id", "claim_number"), "claim_id", "left"
    ).selectExpr(
        "asset_id",
        "asset_class",
        "source_name",
        "legacy_customer_id",
        "claim_number",
        "service_year",
        "byte_size",
        "checksum_sha256",
        "contains_phi",
        "parsed_data IS NOT NULL AS has_json",
    )


def load_lab_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Load lab results from member documents as clinical observations, deduplicated across deliveries."""
    load = create_scratch_load(spark, folder)
    load.members()
    index_assets(load.inputs[LAKE_ASSET], load.store)
    load_lab_results(load.store)
    book = StoredBook(load.store.snapshot())
    return book.with_source_id(book.read(CLINICAL_OBSERVATION)).select(
        "legacy_customer_id",
        "storage_uri",
        "code",
        "value_numeric",
        "unit",
        "is_abnormal",
        "observed_at",
        "is_current",
    )


def _stage_and_read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    store = TableStore.scratch(spark, "staging")
    feed_files.stage_feed(_read_assets(spark, folder), feed, store)
    return store.read(STAGED_FEEDS[feed])


def _read_assets(spark: SparkSession, folder: str) -> DataFrame:
    return InputTables.in_folder(spark, folder)[LAKE_ASSET]
