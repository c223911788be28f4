"""Helpers for passing a caller's columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["key_high", "key_low"]


def content_key(*values: Column | str) -> dict[str, Column]:
    """Return a 128-bit hash of the values as the two non-null ``KEY_COLUMNS``."""
    return {
        name: F.xxhash64(F.lit(seed), *values) for seed, name in enumerate(KEY_COLUMNS)
    }


def named(**columns: Column | str) -> list[Column]:
    """Alias each column, given as a ``Column`` or by name, to its keyword."""
    return [
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def stash_columns(rows: DataFrame, /, **working_columns: Column | str) -> DataFrame:
    """Rename the input columns by position to avoid collisions, then append an operator's working columns."""
    positional_names = [f"_{index}" for index in range(len(rows.columns))]
    return rows.select("*", *named(**working_columns)).toDF(
        *positional_names, *working_columns
    )


def restore_columns(
    stashed_df: DataFrame, rows: DataFrame, /, **results: Column | str
) -> DataFrame:
    """Undo ``stash_columns(rows)`` and add the result columns, replacing any input column of the same name."""
    result_columns = dict(zip(map(str.lower, results), named(**results)))
    restored_columns = [
        result_columns.pop(name.lower(), F.col(f"_{index}").alias(name))
        for index, name in enumerate(rows.columns)
    ]
    return stashed_df.select(*restored_columns, *result_columns.values())
