"""Index data lake files in the warehouse and load the lab results they contain.

The files stay in the lake. The warehouse stores their metadata and extracted JSON, linked to members and claims.
Each step writes only new or changed rows, and documents and members can arrive in either order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.documents import (
    allow_duplicate_json_keys,
    get_boolean,
    get_number,
    parse_document,
    get_string,
)
from coverlake.functions.identifiers import claim_number
from coverlake.operators.joins import lookup_join
from coverlake.operators.rows import filter_new_rows
from coverlake.plans.lake.fingerprints import (
    DELIVERY_ORDER,
    compute_file_fingerprints,
    filter_usable_deliveries,
)
from coverlake.plans.warehouse.books import StoredBook
from coverlake.plans.warehouse.rules import CLAIM_KEY
from coverlake.schemas.warehouse import (
    CLINICAL_OBSERVATION,
    DATA_SOURCE_CATALOG,
    UNSTRUCTURED_ASSET,
)
from coverlake.session import together
from coverlake.sources.scratch import materialize
from coverlake.sources.store import TableStore

# A file that references a patient or claim contains protected health information, even if the reference is unresolved.
_HAS_PATIENT_OR_CLAIM = "source_patient_id IS NOT NULL OR source_claim_id IS NOT NULL"
_HAS_UNRESOLVED_REFERENCE = "isnull(member_id) AND isnotnull(source_patient_id) OR isnull(claim_id) AND isnotnull(source_claim_id)"
_LAB_TEST_KEY = ["member_id", "storage_uri", "code"]
_REFERENCE_COLUMNS = ["member_id", "claim_id", "contract_id", "service_year"]


def index_assets(assets: DataFrame, warehouse: TableStore) -> int:
    """Index usable deliveries, catalog their sources by ``source_id``, and return the number of new deliveries.

    A delivery whose patient or claim is not in the warehouse is stored with a null foreign key, which is backfilled
    on the first run after the record arrives. Raises ``ValueError`` if a source id was manually registered under a
    different name.
    """
    allow_duplicate_json_keys(warehouse.spark)
    with warehouse.transaction() as transaction:
        book = StoredBook(transaction)
        new_sources = _find_new_sources(assets, book.read(DATA_SOURCE_CATALOG))
        stored = book.read(UNSTRUCTURED_ASSET)
        if transaction.folders(UNSTRUCTURED_ASSET):
            unresolved = stored.filter(_HAS_UNRESOLVED_REFERENCE).withColumn(
                "_before", F.struct(*_REFERENCE_COLUMNS)
            )
            relinked = _linked(materialize(unresolved.drop(*_REFERENCE_COLUMNS)), book)
            transaction.upsert(
                UNSTRUCTURED_ASSET,
                relinked.filter(F.struct(*_REFERENCE_COLUMNS) != F.col("_before")),
            )

        deliveries = filter_usable_deliveries(assets).withColumnRenamed(
            "service_year", "source_service_year"
        )
        new_assets = _linked(
            filter_new_rows(
                compute_file_fingerprints(deliveries), stored, UNSTRUCTURED_ASSET.key
            ),
            book,
        ).withColumns(
            {
                "contains_phi": F.expr(_HAS_PATIENT_OR_CLAIM),
                "parsed_data": parse_document("parsed_data"),
            }
        )
        inserted_count, _ = together(
            warehouse.spark,
            lambda: transaction.append(UNSTRUCTURED_ASSET, new_assets),
            lambda: transaction.append(DATA_SOURCE_CATALOG, new_sources),
        )
    return inserted_count


def load_lab_results(warehouse: TableStore) -> int:
    """Load lab results from members' indexed documents as clinical observations, and return the number inserted.

    Results without a test name are skipped. Each result is dated by the first delivery that contained it, so a
    redelivered document adds only edited results. The last value reported for a test in a document is flagged
    ``is_current``. An abnormal flag that is neither true nor false becomes null.
    """
    key = CLINICAL_OBSERVATION.key
    with warehouse.transaction() as transaction:
        documents = transaction.read(UNSTRUCTURED_ASSET).filter("member_id IS NOT NULL")
        exploded = F.posexplode(
            F.try_variant_get("parsed_data", "$.results", "array<variant>")
        ).alias("place", "result")
        results = documents.select("*", exploded).withColumns(
            {
                "code": get_string("result", "$.test"),
                "value_numeric": get_number("result", "$.value", "decimal(14,4)"),
                "unit": get_string("result", "$.unit"),
                "is_abnormal": get_boolean("result", "$.abnormal"),
            }
        )
        agg_exprs = [
            F.min("ingested_at").alias("observed_at"),
            F.max(F.struct(*DELIVERY_ORDER, "place")).alias("last"),
        ]
        values = materialize(
            results.filter("code IS NOT NULL").groupBy(*key).agg(*agg_exprs)
        )
        latest = values.groupBy(*_LAB_TEST_KEY).agg(F.max("last").alias("latest"))
        values = lookup_join(values, latest, _LAB_TEST_KEY).withColumn(
            "is_current", F.col("last") == F.col("latest")
        )

        state = F.struct("observed_at", "is_current")
        stored = transaction.read(CLINICAL_OBSERVATION)
        stored = stored.select(
            F.struct(*key).alias("_key"), "observation_id", state.alias("_state")
        )
        joined = values.join(stored, F.struct(*key) == F.col("_key"), "left")
        changes = materialize(joined.filter(~state.eqNullSafe(F.col("_state"))))
        transaction.upsert(
            CLINICAL_OBSERVATION, changes.filter("observation_id IS NOT NULL")
        )
        return transaction.append(
            CLINICAL_OBSERVATION, changes.filter("observation_id IS NULL")
        )


def _linked(assets: DataFrame, book: StoredBook) -> DataFrame:
    keyed = assets.withColumns(
        {"claim_number": claim_number(), "service_year": F.col("source_service_year")}
    )
    claims = book.claims_among(keyed).select(*CLAIM_KEY, "claim_id", "contract_id")
    linked = lookup_join(
        lookup_join(keyed, book.member_keys, "source_patient_id", "left"),
        claims,
        CLAIM_KEY,
        "left",
    )
    return linked.withColumn(
        "service_year", F.when(F.isnotnull("claim_id"), F.col("service_year"))
    )


def _find_new_sources(assets: DataFrame, catalog: DataFrame) -> DataFrame:
    manual_sources = catalog.filter("lake_path IS NOT NULL").selectExpr(
        "source_id", "source_name AS registered"
    )
    sources = materialize(
        lookup_join(
            assets.filter("source_id IS NOT NULL"), manual_sources, "source_id", "left"
        )
        .groupBy("source_id")
        .agg(
            F.min("source_name").alias("source_name"),
            F.bool_or(F.expr(_HAS_PATIENT_OR_CLAIM)).alias("contains_phi"),
            F.bool_or(F.col("source_name") == F.col("registered")).alias("agrees"),
        )
    )
    if conflict := sources.filter("NOT agrees").first():
        raise ValueError(
            f"source {conflict.source_id} is {conflict.source_name!r} in the lake, but not in the catalog"
        )
    return filter_new_rows(sources, catalog, ["source_id"])
