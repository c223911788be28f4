"""Exact and approximate column profiling for whole tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, TimestampNTZType, TimestampType

from coverlake.operators.joins import union_all
from coverlake.operators.stacking import ColumnGroup, ColumnGroupStack
from coverlake.sources.literals import create_local_df

# A HyperLogLog sketch of 2^14 registers takes 16 KB and has a standard error below 1%.
SKETCH_BITS = 14


def exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and exact distinct counts, plus its min and max as strings.

    All metrics are derived from value counts, so all columns share one scan and one shuffle.
    """
    groups = [
        ColumnGroup(table, (column,))
        for table, df in tables.items()
        for column in df.columns
    ]
    stack = ColumnGroupStack(tables, groups)

    def aggregate_as_text(agg_func: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *[
                _as_text(agg_func(slot), data_type)
                for slot, data_type in stack.slots.items()
            ]
        )

    value_counts = stack.rows.groupBy(*stack.rows.columns).count()
    metrics = value_counts.groupBy("pick").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(IF(filled, 0, count))").alias("null_count"),
        F.count_if("filled").alias("distinct_count"),
        aggregate_as_text(F.min).alias("min_value"),
        aggregate_as_text(F.max).alias("max_value"),
    )
    labels = [
        (index, group.table, *group.columns) for index, group in enumerate(groups)
    ]
    labels_df = create_local_df(
        metrics.sparkSession, labels, "pick INT, table_name STRING, column_name STRING"
    )
    return labels_df.join(metrics, "pick", "left").drop("pick").fillna(0)


def approximate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and approximate distinct counts in one pass, without shuffling input rows."""

    def build_summary_sql(table: str, field: StructField) -> str:
        column = f"`{field.name}`"
        # Hash first to support every data type and to count empty strings, which the sketch would skip.
        sketch = f"hll_sketch_agg(CASE WHEN {column} IS NOT NULL THEN xxhash64({column}) END, {SKETCH_BITS})"
        return f"""struct('{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, hll_sketch_estimate({sketch}) AS approx_distinct)"""

    summaries = [
        df.selectExpr(
            f"array({', '.join(build_summary_sql(table, field) for field in df.schema)}) AS columns"
        )
        for table, df in tables.items()
    ]
    return union_all(summaries).select(F.inline("columns"))


def _as_text(value: Column, data_type: DataType) -> Column:
    """Cast to string, dropping fractional seconds from timestamps.

    Avoids ``date_format``, which would shift a timestamp that falls in a DST gap of the session time zone.
    """
    text = value.cast("string")
    return (
        F.substring_index(text, ".", 1)
        if isinstance(data_type, (TimestampType, TimestampNTZType))
        else text
    )
