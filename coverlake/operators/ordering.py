"""Row numbers, running totals and previous values over a total order, without a single-partition window.

Each operator range-partitions the rows into evenly sized partitions and checkpoints them so that the sampled
boundaries are fixed. One summary row per partition then supplies the offset or value to carry into later ones.
Many ties on the sort key cause skew: count duplicate rows first and use ``with_running_total``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.sources.literals import create_local_df
from coverlake.sources.scratch import materialize

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str] | None, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. No shuffle is needed without ``order_by``."""
    partitioned = _range_partition(df, order_by)
    offset = _partition_prefix_sum(partitioned, F.count("*"))
    return partitioned.withColumn(
        output_col, offset + F.col("_place") + (after + 1)
    ).drop("_block", "_place")


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer column, including the current row."""
    partitioned = _range_partition(df, order_by)
    window = (
        Window.partitionBy("_block")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = _partition_prefix_sum(partitioned, F.sum(value_col)) + F.sum(
        value_col
    ).over(window)
    return partitioned.withColumn(output_col, total).drop("_block", "_place")


def with_previous_value(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the last non-null value from preceding rows with the same non-null key. Safe for skewed keys."""
    partitioned = _range_partition(df, [key, *order_by])
    last_non_null = F.max(
        F.when(F.col(value_col).isNotNull(), F.struct("_place", key, value_col))
    )
    # Rows are sorted by key, so only the last non-null value before a partition can carry over into it.
    carryover_rows, latest = [], None
    for partition_id, partition_last in sorted(
        partitioned.groupBy("_block").agg(last_non_null).collect()
    ):
        if latest:
            carryover_rows.append((partition_id, latest[key], latest[value_col]))
        latest = partition_last or latest
    schema = partitioned.select(
        "_block", key, F.col(value_col).alias("_inherited")
    ).schema
    carryover_df = create_local_df(df.sparkSession, carryover_rows, schema)
    window = (
        Window.partitionBy("_block", key)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = F.coalesce(
        F.last(value_col, ignorenulls=True).over(window), "_inherited"
    )
    return partitioned.join(carryover_df, ["_block", key], "left").select(
        *df.columns, previous.alias(output_col)
    )


def _range_partition(df: DataFrame, order_by: Sequence[str] | None) -> DataFrame:
    ordered = df.orderBy(*map(F.asc_nulls_last, order_by)) if order_by else df
    row_offset = F.monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS)
    return materialize(
        ordered.withColumns({"_block": F.spark_partition_id(), "_place": row_offset})
    )


def _partition_prefix_sum(partitioned: DataFrame, agg_expr: Column) -> Column:
    totals = dict(partitioned.groupBy("_block").agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_block]")
