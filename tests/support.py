"""Helpers for building small test inputs and comparing results with reference SQL."""

import math
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverlake.schemas import Table
from coverlake.schemas.inputs import (
    APPLICATIONS,
    COUNTY,
    EXTRACTS,
    FEEDS,
    LAKE_ASSET,
    PLAN_LIST,
)
from coverlake.sources.literals import create_local_df

INPUT_TABLES = (COUNTY, *EXTRACTS, *FEEDS.values(), APPLICATIONS, PLAN_LIST, LAKE_ASSET)


def make_df(schema: StructType | str, rows) -> DataFrame:
    return create_local_df(SparkSession.active(), rows, schema)


def make_table_df(table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns missing from a row default to null."""
    return make_df(
        table.schema, [[row.get(name) for name in table.columns] for row in rows]
    )


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_inputs(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for table in INPUT_TABLES:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples, or of scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()
    )


def connect_duckdb(folder: str, **extra_views: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``folder`` and each extra DataFrame."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(folder) / f"{table.name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    for name, df in extra_views.items():
        connection.register(name, df.toArrow())
    return connection


def query(folder: str, sql: str, **extra_views: DataFrame) -> pa.Table:
    return connect_duckdb(folder, **extra_views).sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, folder: str, sql: str, generated=(), **extra_views: DataFrame
) -> list[dict]:
    """Assert that ``result`` matches the query's schema and rows, ignoring ``generated`` columns, and return its rows."""
    actual = result.toArrow()
    expected = query(folder, sql, **extra_views)
    comparable = actual.drop_columns(list(generated))
    assert [(f.name, f.type) for f in comparable.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert comparable.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(comparable), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return actual.to_pylist()


def assert_valid_surrogate_keys(rows: list[dict], column: str) -> None:
    keys = [row[column] for row in rows]
    assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)


def get_initial_plan(df: DataFrame) -> str:
    """Return the current physical plan without executing the query."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_initial_plan(df).split("== Initial Plan ==")[0]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*table.to_pydict().values(), strict=True), key=sort_key)


def _values_match(a: object, b: object) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )
