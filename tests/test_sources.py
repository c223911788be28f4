import math
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from coverlake.schemas import Table
from coverlake.session import together
from coverlake.sources import scratch
from coverlake.sources.csv_files import read_csv, write_csv
from coverlake.sources.jdbc import read_jdbc
from coverlake.sources.store import ConcurrentModificationError, TableStore
from tests.support import row_multiset, make_df

NOTE_TABLE = Table(
    "note",
    "note_id BIGINT, name VARCHAR(5), year SMALLINT, text STRING, open BOOLEAN",
    identity="note_id",
    key=["name", "year"],
    partition_by="year",
    defaults={"open": "true"},
)
SCHEMALESS_TABLE = Table("free")


def make_notes_df(*rows):
    return make_df("name STRING, year INT, text STRING", rows)


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    string_values = [
        None,
        "",
        " ",
        " a ",
        "007",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "\n",
        "a\r\nb",
        "\r",
        "#",
        "\\N",
        "﻿𠮷",
        "\0",
    ]
    typed_values = (
        date(1, 1, 1),
        datetime(2025, 3, 9, 2, 30, 0, 123456),
        Decimal("-0.10"),
        0.1 + 0.2,
        -math.inf,
        True,
    )
    df = make_df(
        "a STRING, day DATE, at TIMESTAMP_NTZ, amount DECIMAL(14,2), x DOUBLE, y DOUBLE, flag BOOLEAN, z STRING",
        [
            (None,) * 8,
            *((a, *typed_values, z) for a, z in product(string_values, repeat=2)),
        ],
    )
    write_csv(df, str(tmp_path / "t.csv"))
    assert row_multiset(
        read_csv(spark, str(tmp_path / "t.csv"), df.schema, multiline=True)
    ) == row_multiset(df)
    with pytest.raises(AnalysisException):
        write_csv(df, str(tmp_path / "t.csv"))


def test_csv_columns_resolve_by_name(spark, tmp_path):
    schema = make_df("code STRING, n INT", []).schema
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbfn,extra,code\r\n5,x,01\r\n6,y,02")
    assert set(row_multiset(read_csv(spark, str(tmp_path), schema))) == {
        ("01", 5),
        ("02", 6),
    }
    with pytest.raises(ValueError, match="lacks the columns other"):
        read_csv(spark, str(tmp_path), make_df("other INT", []).schema)
    (tmp_path / "b.csv").write_text("code,extra,n\n03,z,7\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), schema).collect()


@pytest.mark.parametrize("line", ["5,x", "5,x,01,more", '5,x,"two\nlines"'])
def test_csv_read_fails_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"n,extra,code\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), make_df("n INT", []).schema).collect()


def test_partitioned_jdbc_read_returns_all_rows(spark):
    # Use an embedded in-memory Derby database, which is only accessible from this process.
    url = "jdbc:derby:memory:source;create=true"
    source_df = make_df("K INT, V INT", [(None, -1), *((n, n) for n in range(50))])
    source_df.coalesce(1).write.jdbc(url, "NUMBERS")
    partitioned_df = read_jdbc(spark, url, "NUMBERS", split_by="K", connections=4)
    assert len(row_multiset(partitioned_df.select(F.spark_partition_id()))) == 4
    assert (
        row_multiset(partitioned_df)
        == row_multiset(read_jdbc(spark, url, "NUMBERS"))
        == row_multiset(source_df)
    )


def test_append_applies_defaults_schema_and_increasing_surrogate_keys(store):
    assert (
        store.read(NOTE_TABLE).schema.simpleString() == NOTE_TABLE.schema.simpleString()
        and store.read(NOTE_TABLE).isEmpty()
    )
    assert (
        store.append(NOTE_TABLE, make_notes_df(("a", 2024, "x"), ("b", 2025, "y"))) == 2
    )
    assert store.append(NOTE_TABLE, make_notes_df()) == 0
    assert store.append(NOTE_TABLE, make_notes_df(("c", 2025, "z"))) == 1
    stored_df = TableStore(store.spark, store.root).read(NOTE_TABLE)
    keys = dict(stored_df.select("name", "note_id").collect())
    assert stored_df.schema == NOTE_TABLE.schema and row_multiset(
        stored_df, "open"
    ) == {True: 3}
    assert (
        0 < keys["a"] < keys["b"] < keys["c"] == store.snapshot().last_key(NOTE_TABLE)
    )


def test_null_key_is_reinserted_only_under_sql_unique_semantics(store):
    notes_df = make_notes_df(("a", 2024, "x"), (None, 2024, "y"))
    with store.transaction() as transaction:
        assert [
            transaction.insert_absent(NOTE_TABLE, notes_df, as_unique_key=sql_semantics)
            for sql_semantics in (False, False, True)
        ] == [2, 0, 1]


def test_failed_transaction_commits_no_changes(store):
    store.replace(SCHEMALESS_TABLE, make_df("v INT", [(1,)]))
    with pytest.raises(
        Exception, match="cut short"
    ), store.transaction() as transaction:
        transaction.append(NOTE_TABLE, make_notes_df(("a", 2024, "x")))
        assert (
            transaction.read(NOTE_TABLE).count() == 1
            and store.read(NOTE_TABLE).isEmpty()
        )
        transaction.replace(
            SCHEMALESS_TABLE,
            store.spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('cut short')) AS v"
            ),
        )
    reader = TableStore(store.spark, store.root)
    assert reader.read(NOTE_TABLE).isEmpty() and row_multiset(
        reader.read(SCHEMALESS_TABLE)
    ) == {1: 1}


def test_table_remains_readable_when_overwritten_from_itself(store):
    store.replace(SCHEMALESS_TABLE, make_df("v INT", [(0,)]))
    initial_df = store.read(SCHEMALESS_TABLE)
    reader = TableStore(store.spark, store.root)
    for expected in range(1, 7):
        store.replace(
            SCHEMALESS_TABLE, store.read(SCHEMALESS_TABLE).selectExpr("v + 1 AS v")
        )
        assert row_multiset(
            TableStore(store.spark, store.root).read(SCHEMALESS_TABLE)
        ) == {expected: 1}
    assert row_multiset(initial_df) == {0: 1} and row_multiset(
        reader.read(SCHEMALESS_TABLE)
    ) == {6: 1}


def test_write_from_stale_snapshot_raises_concurrent_modification_error(store):
    with pytest.raises(ConcurrentModificationError), store.transaction() as transaction:
        TableStore(store.spark, store.root).append(
            NOTE_TABLE, make_notes_df(("other", 2024, "x"))
        )
        transaction.append(NOTE_TABLE, make_notes_df(("mine", 2024, "x")))
    assert row_multiset(store.read(NOTE_TABLE), "name") == {"other": 1}


def test_partition_overwrite_and_upsert_preserve_unaffected_files(store):
    store.append(
        NOTE_TABLE,
        make_notes_df(
            ("a", 2023, "old"),
            ("b", 2024, "old"),
            ("c", 2025, "old"),
            ("d", 2025, "old"),
        ),
    )
    unaffected_files = {
        path for path in store.read(NOTE_TABLE).inputFiles() if "year=2023" in path
    }
    updated_key, unchanged_key = (
        store.read(NOTE_TABLE).filter(F.col("name") == name).first().note_id
        for name in "cd"
    )
    changes_df = make_notes_df(("c", 2025, "new"), ("f", 2026, "new")).withColumn(
        "note_id", F.when(F.expr("name = 'c'"), updated_key)
    )
    with store.transaction() as transaction:
        transaction.replace_partition(
            NOTE_TABLE, 2024, make_notes_df(("e", 2024, "new"), ("stray", 2023, "new"))
        )
        transaction.upsert(NOTE_TABLE, changes_df)
    stored_df = store.read(NOTE_TABLE)
    assert sorted(row_multiset(stored_df, "name", "text").elements()) == list(
        zip("acdef", ["old", "new", "old", "new", "new"])
    )
    assert unaffected_files <= set(stored_df.inputFiles())
    assert (
        stored_df.filter("name = 'd'").first().note_id == unchanged_key
        and max(row_multiset(stored_df, "note_id").values()) == 1
    )


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = scratch.materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(scratch.new_scratch_path(spark, "x")).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_all_parallel_actions_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count()))
    assert results == [5]
