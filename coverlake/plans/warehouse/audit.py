"""Data quality audits for stored warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.operators.constraints import count_rows_and_duplicates, find_orphan_keys
from coverlake.operators.joins import union_all
from coverlake.schemas import Table
from coverlake.schemas.inputs import COUNTY
from coverlake.schemas.warehouse import (
    ALL_TABLES,
    CLAIM,
    CLAIM_DIAGNOSIS,
    LOADED_TABLES,
)
from coverlake.sources.literals import create_local_df
from coverlake.sources.store import Snapshot

# Service years reported individually. Other years are rare, so they are grouped together.
REPORTED_YEARS = range(2022, 2027)


def build_integrity_report(
    snapshot: Snapshot, tables: Sequence[Table] = LOADED_TABLES
) -> DataFrame:
    """Count the rows, orphaned foreign key references and duplicate keys in each table."""
    required_tables = {table.name for table in tables} | {
        key.parent for table in tables for key in table.foreign_keys
    }
    dfs_by_table = {
        table.name: snapshot.read(table)
        for table in (COUNTY, *ALL_TABLES)
        if table.name in required_tables
    }
    metric_dfs = [
        create_local_df(
            snapshot.spark, [(table.name,) for table in tables], "table_name STRING"
        ),
        count_rows_and_duplicates(tables, dfs_by_table),
        find_orphan_keys(tables, dfs_by_table).selectExpr(
            "child_table AS table_name", "orphan_rows"
        ),
    ]
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("row_count", "orphan_rows", "duplicate_keys")
    ]
    return union_all(metric_dfs, fill_missing=True).groupBy("table_name").agg(*totals)


def build_partition_report(
    snapshot: Snapshot, years: Sequence[int] = REPORTED_YEARS
) -> DataFrame:
    """Count rows and distinct claims per service year in both claim tables, grouping unlisted years as 'default'.

    Each partition is read with its own year filter, so partition pruning skips all other files.
    """
    year_col = F.col("service_year")
    partition_filters = {str(year): year_col == year for year in years} | {
        "default": ~year_col.isin(*years)
    }
    dfs_by_table = {
        table.name: snapshot.read(table) for table in (CLAIM, CLAIM_DIAGNOSIS)
    }
    table_partitions = list(product(dfs_by_table, partition_filters))
    partition_dfs = [
        dfs_by_table[table]
        .filter(partition_filters[partition])
        .select(
            F.lit(table).alias("table_name"),
            F.lit(partition).alias("partition_name"),
            "claim_id",
            year_col,
        )
        for table, partition in table_partitions
    ]
    placeholders_df = create_local_df(
        snapshot.spark, table_partitions, "table_name STRING, partition_name STRING"
    )
    combined_df = union_all(
        [union_all(partition_dfs), placeholders_df], fill_missing=True
    )
    return combined_df.groupBy("table_name", "partition_name").agg(
        F.count("claim_id").alias("row_count"),
        F.count_distinct("claim_id", "service_year").alias("claims"),
        F.min("service_year").alias("min_year"),
        F.max("service_year").alias("max_year"),
    )


def compare_snapshots(
    snapshots: Sequence[Snapshot], tables: Sequence[Table] = LOADED_TABLES
) -> DataFrame:
    """Return each table's ``row_counts`` across successive snapshots, and how many rows were updated or deleted."""

    def build_row_hash_sql(table: Table) -> str:
        # xxhash64 skips nulls, so hash a null indicator for each column as well.
        return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in table.columns)}) AS digest"

    hashes_df = union_all(
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            build_row_hash_sql(table),
            f"{n} AS snapshot_no",
        )
        for table in tables
        for n, snapshot in enumerate(snapshots)
    )
    count_cols = [f"seen_{n}" for n in range(len(snapshots))]
    hash_counts_df = hashes_df.groupBy("table_name", "digest").agg(
        *[
            F.expr(f"count_if(snapshot_no = {n}) AS {name}")
            for n, name in enumerate(count_cols)
        ]
    )
    row_counts_sql = ", ".join(f"coalesce(sum({name}), 0)" for name in count_cols)
    changed_rows_sql = " + ".join(
        [
            "0L",
            *(
                f"greatest({before} - {after}, 0)"
                for before, after in pairwise(count_cols)
            ),
        ]
    )
    table_names_df = create_local_df(
        hashes_df.sparkSession, [(table.name,) for table in tables], "table_name STRING"
    )
    return (
        union_all([hash_counts_df, table_names_df], fill_missing=True)
        .groupBy("table_name")
        .agg(
            F.expr(f"array({row_counts_sql}) AS row_counts"),
            F.expr(f"sum({changed_rows_sql}) AS changed_rows"),
        )
    )
