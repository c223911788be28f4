"""Parquet tables with atomic multi-table transactions.

Every write is an ordinary ``DataFrame.write.parquet`` into a new directory. A small JSON commit file then lists
the directories that make up each table, and readers see only those::

    <root>/claim/write_id=<id>/service_year=2025/part-....parquet
    <root>/_commits/0000000007.json

A failed job therefore exposes no partial writes, and an existing DataFrame stays valid while its table is
overwritten. Files are never deleted. Only one process may write to a store at a time.
"""

from __future__ import annotations

import json
import logging
import threading
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from coverlake.operators.rows import (
    filter_new_rows,
    prefilter_existing,
    drop_key_conflicts,
)
from coverlake.schemas import Table
from coverlake.sources.files import HadoopFileSystem
from coverlake.sources.literals import create_empty_df
from coverlake.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

_WRITE_ID_COLUMN = "write_id"
_EMPTY_TABLE_METADATA = {"schema": None, "folders": [], "revisions": [], "last_key": 0}


class ConcurrentModificationError(RuntimeError):
    """A table changed between the start of a transaction and its commit. Nothing was committed."""


class Snapshot:
    """A read-only view of a store's tables as of one commit."""

    def __init__(self, store: TableStore, state: dict) -> None:
        self.store = store
        self.spark = store.spark
        self._tables: dict[str, dict] = dict(state["tables"])
        self._progress: dict[str, int] = dict(state["progress"])

    def read(self, table: Table) -> DataFrame:
        """Return the latest revision of each row. A declared table that was never written is empty."""
        folders = self.folders(table)
        revisions = self._entry(table)["revisions"]
        base_df = self._scan(
            table,
            [folder for folder in folders if _parse_write_id(folder) not in revisions],
        )
        if not (
            revision_folders := [
                folder for folder in folders if _parse_write_id(folder) in revisions
            ]
        ):
            return base_df
        latest_row = F.max_by(
            F.struct(*base_df.columns),
            F.array_position(F.lit(revisions), F.col(_WRITE_ID_COLUMN)),
        )
        revisions_df = self._scan(table, revision_folders, _WRITE_ID_COLUMN)
        latest_df = revisions_df.groupBy(*table.row_key).agg(latest_row.alias("_row"))
        latest_df = latest_df.select(
            [
                name if name in table.row_key else f"_row.{name}"
                for name in base_df.columns
            ]
        )
        return latest_df.unionByName(
            base_df.join(revisions_df, table.row_key, "left_anti")
        )

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def folders(self, table: Table) -> list[str]:
        """Return the table's data directories, relative to the table root."""
        return self._entry(table)["folders"]

    def last_key(self, table: Table) -> int:
        """Return the highest identity key ever assigned in the table, or 0 if there is none."""
        return self._entry(table)["last_key"]

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of the stream's last committed micro-batch, or -1 if there is none."""
        return self._progress.get(stream_name, -1)

    def _entry(self, table: Table) -> dict:
        return self._tables.get(table.name, _EMPTY_TABLE_METADATA)

    def _scan(
        self, table: Table, folders: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        metadata = self._entry(table)
        schema = (
            StructType.fromJson(metadata["schema"])
            if metadata["schema"]
            else table.schema
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        base_path = f"{self.store.root}/{table.name}"
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_WRITE_ID_COLUMN, StringType())])
        )
        df = reader.option("basePath", base_path).parquet(
            *[f"{base_path}/{folder}" for folder in folders]
        )
        return df.selectExpr(*schema.names, *extra_columns)


class Transaction(Snapshot):
    """Writes that commit atomically. A transaction reads its own writes and may write different tables in parallel."""

    def __init__(self, store: TableStore, state: dict) -> None:
        super().__init__(store, state)
        self._start = Snapshot(store, state)

    def added(self, table: Table) -> DataFrame:
        """Return the rows that this transaction has written to the table."""
        initial_folders = set(self._start.folders(table))
        return self._scan(
            table,
            [folder for folder in self.folders(table) if folder not in initial_folders],
        )

    def append(self, table: Table, df: DataFrame, *, regroup: bool = True) -> int:
        """Append rows and return the number written.

        Rows without an identity key are assigned monotonically increasing keys above all previous ones. These keys
        have gaps, which avoids a shuffle; use ``operators.ordering.number_rows`` for consecutive keys.

        With ``regroup=False`` the rows are not rebalanced by the partition column, so each task writes one file per
        table partition that it has rows for. This suits wide rows and few partitions.
        """
        return self._write(table, df, keep=self.folders(table), regroup=regroup)

    def insert_absent(
        self,
        table: Table,
        df: DataFrame,
        order_by: str | None = None,
        *,
        as_unique_key: bool = False,
    ) -> int:
        """Insert rows with a new natural key, deduplicated on that key, and return the number written.

        ``as_unique_key`` uses SQL semantics: keys may repeat in the input, and a key containing a null is always new.
        """
        existing_df = self.read(table)
        if self.folders(table):
            df = materialize(table.conform(df))
            existing_df = prefilter_existing(existing_df, df, table.key)
        new_df = (drop_key_conflicts if as_unique_key else filter_new_rows)(
            df, existing_df, table.key
        )
        return self.append(table, new_df.orderBy(order_by) if order_by else new_df)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table and return the number of rows written."""
        return self._write(table, df, keep=[])

    def replace_partition(self, table: Table, value: int | str, df: DataFrame) -> int:
        """Overwrite one partition with the matching rows of ``df``. No other partition is read or written."""
        partition_suffix = f"/{table.partition_by}={value}"
        other_folders = [
            folder
            for folder in self.folders(table)
            if not unquote(folder).endswith(partition_suffix)
        ]
        return self._write(
            table,
            df.filter(F.col(table.partition_by) == value),
            keep=other_folders,
            regroup=False,
        )

    def upsert(self, table: Table, df: DataFrame) -> int:
        """Upsert rows by ``row_key`` using merge-on-read, and return the number written.

        Existing data is not read or rewritten. ``TableStore.compact`` merges the revisions into the base data.
        """
        previous_folder_count = len(self.folders(table))
        row_count = self.append(table, df)
        if row_count and previous_folder_count:
            metadata = self._entry(table)
            self._tables[table.name] = {
                **metadata,
                "revisions": [
                    *metadata["revisions"],
                    _parse_write_id(metadata["folders"][-1]),
                ],
            }
        return row_count

    def record_batch(self, stream_name: str, batch_id: int) -> None:
        """Record a stream's micro-batch ID in this transaction so that a replay can be skipped."""
        self._progress[stream_name] = batch_id

    def _write(
        self, table: Table, df: DataFrame, keep: Sequence[str], *, regroup: bool = True
    ) -> int:
        df = table.conform(df)
        if table.partition_by and regroup:
            # Rebalance to avoid writing one file per task per partition. Spark still splits large partitions.
            df = df.hint("rebalance", table.partition_by)
        last_key = self.last_key(table)
        metrics = [F.expr("count(*) AS row_count")]
        if table.identity:
            identity_expr = f"coalesce({table.identity}, {last_key + 1}L + monotonically_increasing_id())"
            df = df.withColumn(table.identity, F.expr(identity_expr))
            metrics.append(F.expr(f"max({table.identity}) AS last_key"))
        observation = Observation()
        folders = self.store.write_folder(table, df.observe(observation, *metrics))
        write_stats = observation.get
        self._tables[table.name] = {
            "schema": None if table.ddl else df.schema.jsonValue(),
            "folders": [*keep, *(folders if write_stats["row_count"] else [])],
            "revisions": self._entry(table)["revisions"] if keep else [],
            "last_key": max(last_key, write_stats.get("last_key") or 0),
        }
        log.info("%s: wrote %d rows", table.name, write_stats["row_count"])
        return write_stats["row_count"]


class TableStore:
    """A directory of tables on any file system that supports atomic rename."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._lock = threading.RLock()
        self._version = 0
        self._state: dict = {"tables": {}, "progress": {}}

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> TableStore:
        """Open an existing store. Raise if it has no tables, so a mistyped path is not read as an empty store."""
        store = cls(spark, root)
        if not store._latest()["tables"]:
            raise FileNotFoundError(f"no tables are stored in {root}")
        return store

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> TableStore:
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Read related tables from one snapshot for a consistent view."""
        return Snapshot(self, self._latest())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits without an exception."""
        start_state = self._latest()
        transaction = Transaction(self, start_state)
        yield transaction
        self._commit(
            start_state,
            {"tables": transaction._tables, "progress": transaction._progress},
        )

    def append(self, table: Table, df: DataFrame) -> int:
        with self.transaction() as transaction:
            return transaction.append(table, df)

    def replace(self, table: Table, df: DataFrame) -> int:
        with self.transaction() as transaction:
            return transaction.replace(table, df)

    def compact(self, table: Table) -> int:
        """Rewrite a table into evenly sized files, merging its revisions and preserving its keys."""
        with self.transaction() as transaction:
            df = transaction.read(table)
            return transaction.replace(
                table, df if table.partition_by else df.hint("rebalance")
            )

    def write_folder(self, table: Table, df: DataFrame) -> list[str]:
        """Write rows to a new, uncommitted directory and return its relative path or those of its partitions."""
        folder = f"{_WRITE_ID_COLUMN}={uuid4().hex}"
        path = f"{self.root}/{table.name}/{folder}"
        if table.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, [table.partition_by, *table.sort_by])
            )
        df.write.parquet(path, partitionBy=table.partition_by, compression="zstd")
        if table.partition_by is None:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in self._files.names(path)
            if name.startswith(f"{table.partition_by}=")
        ]

    def _commit(self, start_state: dict, end_state: dict) -> None:
        with self._lock:
            state = {
                section: dict(entries) for section, entries in self._latest().items()
            }
            for section, entries in end_state.items():
                for name, entry in entries.items():
                    if entry == start_state[section].get(name):
                        continue
                    if state[section].get(name) != start_state[section].get(name):
                        raise ConcurrentModificationError(name)
                    state[section][name] = entry
            if state != self._state:
                self._files.create_text(
                    self._commit_path(self._version + 1), json.dumps(state)
                )
                self._version, self._state = self._version + 1, state

    def _latest(self) -> dict:
        """Return the latest committed state. Versions are consecutive, so binary search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        with self._lock:
            offset = 1
            while not is_missing(self._version + offset):
                offset *= 2
            if offset > 1:
                self._version += bisect_left(
                    range(self._version + 1, self._version + offset),
                    True,
                    key=is_missing,
                )
                self._state = json.loads(
                    self._files.read_text(self._commit_path(self._version))
                )
            return self._state

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"


def _parse_write_id(folder: str) -> str:
    return folder.removeprefix(f"{_WRITE_ID_COLUMN}=").partition("/")[0]
