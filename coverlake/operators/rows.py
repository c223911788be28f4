"""Null filtering, deduplication by key, matching against stored rows, and upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.operators.joins import BROADCAST_ROWS, lookup_join, union_all
from coverlake.operators.marks import ROW_ID, with_flags, with_row_ids


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def sort_key(order_by: Sequence[str]) -> Column:
    """Return a struct that sorts like ``ORDER BY`` on the columns, ascending with nulls last."""
    return F.expr(
        "struct("
        + ", ".join(f"`{name}` IS NULL AS `_no_{name}`, `{name}`" for name in order_by)
        + ")"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key by ``order_by``, nulls last, breaking ties on the remaining columns in order.

    Uses an aggregate rather than a window, so partial aggregation leaves one row per key and task before the shuffle.
    """
    sort_cols = _order_with_tiebreakers(rows, keys, order_by)
    if not sort_cols:
        return rows.distinct()
    return _unpack_row_struct(
        rows.groupBy(*keys).agg(F.min(sort_key(sort_cols)).alias("_row")),
        rows.columns,
        keys,
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, nulls first, breaking ties on the remaining columns."""
    latest = F.max(F.struct(*_order_with_tiebreakers(rows, keys, order_by))).alias(
        "_row"
    )
    return _unpack_row_struct(rows.groupBy(*keys).agg(latest), rows.columns, keys)


def flag_first(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    output_col: str,
) -> DataFrame:
    """Keep all rows and flag the one per key that ``first_per_key`` would select from those matching ``condition``.

    Keys are counted first so that only duplicates are ranked. A single window over the key would send a hot key to one
    task, so ranking has two stages: within each input partition, then across the partitions' top rows. For rows with
    a unique key, only a key hash and a row id are shuffled.
    """
    is_eligible = condition.eqNullSafe(True)
    indexed = with_row_ids(rows)
    key_hashes = indexed.filter(is_eligible).select(
        ROW_ID, F.xxhash64(*keys).alias("_entry")
    )
    dup_keys = (
        key_hashes.groupBy("_entry")
        .agg(F.count("*").alias("_rivals"))
        .filter("_rivals > 1")
    )
    dup_flags = lookup_join(key_hashes, dup_keys, "_entry", "left_semi").select(
        ROW_ID, F.lit(True).alias("_contested")
    )
    candidates = with_flags(
        indexed.filter(is_eligible).withColumn("_heat", F.spark_partition_id()),
        dup_flags,
    )
    duplicates = candidates.filter("_contested")

    sort_exprs = map(F.asc_nulls_last, _order_with_tiebreakers(rows, keys, order_by))
    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*sort_exprs))
        == 1
    )
    locally_ranked = duplicates.withColumn(
        "_heat", F.when(is_first, None).otherwise(F.col("_heat"))
    )
    parts = [
        (locally_ranked, F.isnull("_heat") & is_first),
        (candidates.filter("NOT _contested"), F.lit(True)),
        (indexed.filter(~is_eligible), F.lit(False)),
    ]
    return union_all(
        part.select(*rows.columns, flag.alias(output_col)) for part, flag in parts
    )


def find_existing_matches(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in the batch (null-safe). Use this to prune a large table before a join.

    An outer or anti join cannot broadcast the batch, so it would shuffle the table. This semi join broadcasts the
    batch keys whenever Spark considers them small enough, in which case the table is only scanned.
    """
    batch_keys = (
        batch.select(*keys).distinct().toDF(*(f"_wanted_{key}" for key in keys))
    )
    conditions = [
        F.col(key).eqNullSafe(F.col(alias))
        for key, alias in zip(keys, batch_keys.columns, strict=True)
    ]
    return stored.join(batch_keys, conditions, "left_semi")


def prefilter_existing(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``find_existing_matches`` for a small batch, or all stored rows with a sort-merge hint for a large one.

    Prefiltering for a large batch would add an extra shuffle of both sides.
    """
    return (
        find_existing_matches(stored, batch, keys)
        if batch.count() <= BROADCAST_ROWS
        else stored.hint("merge")
    )


def filter_new_rows(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``stored``, using a null-safe anti join."""
    stored_keys = stored.selectExpr(*[f"`{key}` AS `_stored_{key}`" for key in keys])
    return rows.join(
        stored_keys,
        F.expr(" AND ".join(f"`{key}` <=> `_stored_{key}`" for key in keys)),
        "left_anti",
    )


def drop_key_conflicts(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply SQL unique constraint semantics: keep the first row per new key and all rows with a null in the key."""
    has_key = all_not_null(keys)
    return filter_new_rows(
        first_per_key(rows.filter(has_key), keys), stored, keys
    ).unionByName(rows.filter(~has_key))


def upsert_rows(
    stored: DataFrame, rows: DataFrame, keys: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Return ``stored`` with new keys inserted and ``update_cols`` updated on matches. Expects one row per key."""
    existing = stored.select(*keys, F.struct(*stored.columns).alias("_old"))
    incoming = rows.select(*keys, F.struct(*stored.columns).alias("_new"))

    def build_merge_sql(name: str) -> str:
        preferred, fallback = (
            ("_new", "_old") if name in update_cols else ("_old", "_new")
        )
        return f"IF({preferred} IS NULL, {fallback}.`{name}`, {preferred}.`{name}`) AS `{name}`"

    return existing.join(incoming, list(keys), "full").selectExpr(
        *map(build_merge_sql, stored.columns)
    )


def _order_with_tiebreakers(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [
        name for name in dict.fromkeys([*order_by, *rows.columns]) if name not in keys
    ]


def _unpack_row_struct(
    grouped: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    return grouped.selectExpr(
        *[f"`{name}`" if name in keys else f"_row.`{name}`" for name in columns]
    )
