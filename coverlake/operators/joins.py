"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark estimates a stored table's size from its compressed files, so it may broadcast millions of keys. When the row
# count is known, tables above this threshold use a shuffle join instead.
BROADCAST_ROWS = 50_000


def lookup_join(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a dimension table with few rows per key.

    Spark broadcasts the dimension if its measured size allows. Otherwise adaptive query execution splits a hot key
    across tasks, but only if both sides are shuffled for this join alone: not if the dimension was just grouped by
    the key, nor if the result is grouped by it next. Adding a hash of the key to the join condition stops Spark
    from reusing such a partitioning, so the skew join optimization can always apply.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    for key in join_keys:
        if df.schema[key].dataType != dimension.schema[key].dataType:
            raise TypeError(f"the two sides of a lookup have different types in {key}")
    aliases = {key: f"_matched_{key}" for key in join_keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    hash_condition = F.xxhash64(*join_keys) == F.xxhash64(*aliases.values())
    reordered_df = df.select(
        *join_keys, *(name for name in df.columns if name not in join_keys)
    )
    return reordered_df.join(
        dimension.withColumnsRenamed(aliases), [*key_conditions, hash_condition], how
    ).drop(*aliases.values())


def lowest(df: DataFrame, column: str) -> Column:
    """Return the column's minimum as a scalar subquery, which is null if ``df`` is empty."""
    return df.select(F.min(column)).scalar()


def with_min_value(df: DataFrame, source: DataFrame, column: str) -> DataFrame:
    """Add the minimum of ``column`` in ``source`` to every row. The result is empty if ``source`` is empty."""
    return df.withColumn(column, lowest(source, column)).filter(
        F.col(column).isNotNull()
    )


def union_all(frames: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. ``fill_missing`` fills missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        frames,
    )
