"""Source-agnostic access to the raw input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from coverlake.schemas import Table


class InputTables:
    """Raw input DataFrames keyed by table definition, e.g. ``inputs[STG_CLAIM]``. Each is created on first access."""

    def __init__(self, read_table: Callable[[Table], DataFrame]) -> None:
        self._read = read_table
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, input_dir: str) -> InputTables:
        """Read tables from ``<input_dir>/<name>.parquet`` using their declared schemas."""
        return cls(
            lambda table: spark.read.schema(table.schema).parquet(
                parquet_path(input_dir, table)
            )
        )

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._read(table)
        return self._opened[table]

    def by_name(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        return {table.name: self[table] for table in tables}

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> InputTables:
        """Return a new ``InputTables`` with the given tables overridden."""
        return InputTables(
            lambda table: overrides[table] if table in overrides else self[table]
        )


def parquet_path(directory: str, table: Table) -> str:
    return f"{str(directory).rstrip('/')}/{table.name}.parquet"
