"""Test upper bounds on the bytes that jobs shuffle or return to the driver. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from coverlake.operators.forest import ForestSettings, fit_forest
from coverlake.operators.marks import with_flags
from coverlake.operators.rows import flag_first
from coverlake.plans.warehouse import rules
from coverlake.plans.warehouse.books import StoredBook
from coverlake.plans.warehouse.load import WarehouseLoad
from coverlake.schemas import Table
from coverlake.schemas import warehouse as tables
from coverlake.schemas.inputs import STG_CLAIM, STG_PROVIDER
from coverlake.sources.inputs import InputTables
from coverlake.streaming.claims import merge_claims
from tests.examples import make_claim
from tests.support import row_multiset, make_df, make_table_df
from tests.traffic import measure_data_transfer

# Generates a 512-character string that compresses poorly.
WIDE_TEXT_EXPR = (
    f"concat({', '.join(f'sha2(STRING(4 * id + {n}), 512)' for n in range(4))})"
)


@pytest.fixture
def insure(spark, store):
    """Return a function that inserts ``count`` members with contracts. Source IDs are MD5 hashes of 0, 1, 2, etc."""

    def insert_members(count):
        key_exprs = [
            "id + 1 AS member_id",
            "id + 1 AS contract_id",
            "md5(STRING(id)) AS legacy_customer_id",
        ]
        for table in (tables.MEMBER, tables.CONTRACT_PARTY):
            store.append(
                table,
                spark.range(count).selectExpr(*key_exprs, "'INSURED' AS party_role"),
            )

    return insert_members


def make_staged_claims(ids_df, **expressions):
    """Build one staged claim per ``id``, each assigned to one of the first ten members."""
    key_exprs = {
        "source_claim_id": "STRING(id)",
        "source_patient_id": "md5(STRING(id % 10))",
    }
    expressions = {**key_exprs, "received_at": "'2025-03-05'", **expressions}
    defaults = {name: F.lit(value) for name, value in make_claim(None).items()}
    return STG_CLAIM.conform(
        ids_df.withColumns(
            defaults | {name: F.expr(sql) for name, sql in expressions.items()}
        )
    )


def make_warehouse_load(claims_df, store):
    return WarehouseLoad(
        InputTables(
            lambda table: claims_df if table is STG_CLAIM else make_table_df(table, [])
        ),
        store,
    )


def test_forest_shuffle_size_grows_sublinearly_with_row_count(spark):
    def measure_shuffle_bytes(row_count):
        df = spark.range(row_count).selectExpr(
            *[f"DOUBLE(hash(id % 6000, '{name}')) AS {name}" for name in "abc"]
        )
        with measure_data_transfer(spark) as transfer_bytes:
            fit_forest(
                df.selectExpr("*", "(a + b + c) / 1e9 AS y"),
                list("abc"),
                "y",
                ForestSettings(trees=10),
            )
        return transfer_bytes["shuffled"]

    assert measure_shuffle_bytes(600_000) < 1.5 * measure_shuffle_bytes(60_000)


def test_with_flags_sets_flags_only_on_matching_rows():
    ids = [None, -1, 0, 1, 63, 64, 127, 2**33, 2**33 + 63]
    flags = [
        (-1, True, None),
        (63, True, False),
        (63, False, True),
        (64, None, None),
        (2**33, False, True),
    ]
    flagged_df = with_flags(
        make_df("n BIGINT", [(n,) for n in ids]),
        make_df("n BIGINT, a BOOLEAN, b BOOLEAN", flags),
        "n",
    )
    assert row_multiset(flagged_df) == {
        (n, n in (-1, 63), n in (63, 2**33)): 1 for n in ids
    }


def test_flag_first_shuffles_full_rows_only_for_duplicate_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = spark.range(20_000).selectExpr(
        "id % 19900 AS k", "id", f"{WIDE_TEXT_EXPR} AS text"
    )
    with measure_data_transfer(spark) as transfer_bytes:
        flagged = flag_first(df, ["k"], ["id"], F.lit(True), "first").toPandas()
    assert len(flagged) == 20_000 and sorted(flagged.id[~flagged["first"]]) == list(
        range(19_900, 20_000)
    )
    assert transfer_bytes["shuffled"] < 100 * 20_000


def test_insert_absent_joins_large_batch_to_existing_keys_in_one_shuffle(
    spark, store, many_tasks
):
    table = Table("texts", "text STRING", key=["text"])
    df = spark.range(60_000).selectExpr(
        "IF(id = 0, NULL, sha2(STRING(id), 256)) AS text", "id"
    )
    store.append(table, df.where("id < 59000"))
    with measure_data_transfer(
        spark
    ) as transfer_bytes, store.transaction() as transaction:
        assert transaction.insert_absent(table, df) == 1000
    assert transfer_bytes["shuffled"] < 3 * 64 * 60_000


def test_large_member_key_set_is_not_collected_for_broadcast(spark, store, insure):
    insure(120_000)
    with measure_data_transfer(spark) as transfer_bytes:
        assert (
            make_warehouse_load(make_staged_claims(spark.range(100)), store).claims()
            == 100
        )
    assert transfer_bytes["returned"] < 16 * 120_000


def test_resubmitted_claims_are_compared_on_all_columns_without_shuffling_full_rows(
    spark, store, insure, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    insure(10)
    make_warehouse_load(
        make_staged_claims(spark.range(60_000), source_provider_id=WIDE_TEXT_EXPR),
        store,
    ).claims()
    overrides = {
        "received_at": "TIMESTAMP_NTZ '2025-03-05 00:00:00' + INT(id = 1) * INTERVAL 1 MICROSECOND",
        "allowed_amount": "IF(id = 2, 60, NULL)",
        "paid_amount": "IF(id = 2, NULL, 60)",
    }
    with measure_data_transfer(spark) as transfer_bytes:
        assert (
            make_warehouse_load(
                make_staged_claims(
                    spark.range(60_003), source_provider_id=WIDE_TEXT_EXPR, **overrides
                ),
                store,
            ).claims()
            == 3
        )
    rejected = row_multiset(
        store.read(tables.QUARANTINE_TABLES[STG_CLAIM]), "source_claim_id", "reason"
    )
    assert rejected == {("1", "DUPLICATE"): 1, ("2", "DUPLICATE"): 1}
    assert transfer_bytes["shuffled"] < 256 * 60_000


def test_micro_batch_merge_shuffles_only_keys_for_unchanged_claims(
    spark, store, insure, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    insure(10)
    existing_df = make_staged_claims(
        spark.range(20_000), source_provider_id=WIDE_TEXT_EXPR
    )
    store.append(
        tables.CLAIM, existing_df.withColumn("claim_number", F.col("source_claim_id"))
    )
    batch_df = make_staged_claims(
        spark.range(19_990, 22_000), received_at="'2025-03-02'", status="'DENIED'"
    )
    with measure_data_transfer(
        spark
    ) as transfer_bytes, store.transaction() as transaction:
        validated_df = rules.judge_claims(batch_df, StoredBook(transaction).coverage)
        merge_claims(transaction, validated_df, make_table_df(STG_PROVIDER, []))
    assert row_multiset(store.read(tables.CLAIM), "status") == {
        "PAID": 19_990,
        "DENIED": 2010,
    }
    assert transfer_bytes["shuffled"] < 200 * 20_000
