"""Incremental batch loading of claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.identifiers import claim_number
from coverlake.functions.numbers import sum_money
from coverlake.operators.joins import union_all
from coverlake.operators.ordering import number_rows
from coverlake.operators.rows import all_not_null, filter_new_rows
from coverlake.plans.warehouse import rules
from coverlake.plans.warehouse.load import WarehouseLoad
from coverlake.schemas import Table
from coverlake.schemas.inputs import STG_CLAIM
from coverlake.schemas.warehouse import CLAIM
from coverlake.sources.inputs import InputTables
from coverlake.sources.store import TableStore

CLAIM_KEYS = Table(
    "claim_key",
    """claim_number VARCHAR(24) NOT NULL, service_year SMALLINT NOT NULL, batch_no INT NOT NULL,
    claim_id BIGINT NOT NULL""",
    identity="claim_id",
    key=rules.CLAIM_KEY,
)


def load_batches(
    batches: Sequence[DataFrame], inputs: InputTables, store: TableStore
) -> DataFrame:
    """Load possibly overlapping batches of staged claims in order and return one report row per batch.

    Each row holds the batch's input, loadable and inserted row counts, plus the claim table's row count and
    total billed amount after that batch.
    """
    reports = []
    for batch_no, batch in enumerate(batches, start=1):
        load = WarehouseLoad(
            inputs.replacing({STG_CLAIM: batch}), store, name=f"batch-{batch_no}"
        )
        validated = load.judge_claims()
        inserted_count = load.store_claims(validated)
        totals = F.struct(
            F.count("*").alias("rows"), sum_money("billed_amount").alias("billed")
        )
        batch_counts = validated.selectExpr(
            f"{batch_no} AS batch_no",
            "count(*) AS offered_rows",
            f"count_if(reason IS NULL OR reason = '{rules.DUPLICATE}') AS loadable_rows",
            f"{inserted_count}L AS inserted_rows",
        )
        reports.append(
            batch_counts.withColumn("total", store.read(CLAIM).select(totals).scalar())
        )
    return union_all(reports).selectExpr(
        "* EXCEPT (total)", "total.rows AS total_rows", "total.billed AS total_billed"
    )


def register_claim_keys(claims: DataFrame, batch_no: int, store: TableStore) -> int:
    """Assign sequential surrogate keys to a batch's new claims, ordered by service year and claim number."""
    batch_keys = claims.filter(all_not_null(STG_CLAIM.key)).select(
        claim_number().alias("claim_number"), "service_year"
    )
    with store.transaction() as transaction:
        new_keys = filter_new_rows(
            batch_keys.distinct(), transaction.read(CLAIM_KEYS), CLAIM_KEYS.key
        )
        numbered = number_rows(
            new_keys,
            ["service_year", "claim_number"],
            "claim_id",
            transaction.last_key(CLAIM_KEYS),
        )
        return transaction.append(
            CLAIM_KEYS, numbered.withColumn("batch_no", F.lit(batch_no))
        )
