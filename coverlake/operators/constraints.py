"""Data quality checks for the constraints a database would enforce: unique keys, foreign keys and value domains.

Each check takes the table definitions to validate and a name-to-DataFrame mapping of those tables and their parents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.operators.joins import union_all
from coverlake.operators.rows import all_not_null
from coverlake.operators.stacking import ColumnGroup, ColumnGroupStack
from coverlake.schemas import Table

Frames = Mapping[str, DataFrame]


def find_duplicate_keys(tables: Sequence[Table], frames: Frames) -> DataFrame:
    """Return each duplicated natural key with its total and distinct row counts. Keys containing nulls are ignored."""

    def find_table_duplicates(table: Table) -> DataFrame:
        df = frames[table.name].filter(all_not_null(table.key))
        distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        counts = distinct_df.groupBy(*table.key).agg(
            F.expr("sum(_copies) AS _rows"), F.expr("count(*) AS _versions")
        )
        return counts.filter("_rows > 1").select(
            F.lit(table.name).alias("table_name"),
            F.concat_ws("|", *table.key).alias("key_value"),
            F.col("_rows").alias("row_count"),
            F.col("_versions").alias("distinct_rows"),
        )

    return union_all(map(find_table_duplicates, tables))


def count_rows_and_duplicates(tables: Sequence[Table], frames: Frames) -> DataFrame:
    """Count the rows and the duplicated identity and natural key values of each non-empty table."""
    # The empty key puts all rows in one group, which gives the table's row count.
    column_groups = [
        ColumnGroup(table.name, tuple(key))
        for table in tables
        for key in ([], *table.unique_keys)
    ]
    stack = ColumnGroupStack(frames, column_groups)
    counts = stack.rows.filter("filled").groupBy("pick", *stack.slots).count()
    is_key = stack.by_pick([bool(group.columns) for group in column_groups])
    return counts.groupBy(
        stack.by_pick([group.table for group in column_groups]).alias("table_name")
    ).agg(
        F.sum(F.when(~is_key, F.col("count"))).alias("row_count"),
        F.count_if(is_key & (F.col("count") > 1)).alias("duplicate_keys"),
    )


def find_orphan_keys(tables: Sequence[Table], frames: Frames) -> DataFrame:
    """Return each foreign key value that has no parent row, with its row count. Keys containing nulls are ignored.

    A parent key and the foreign keys referencing it form a ``family``, with the parent at position (``place``) 0.
    A single aggregation counts rows per key value and position. This avoids a join, and hot keys are partially
    aggregated before the shuffle.
    """
    families: dict[ColumnGroup, list[ColumnGroup]] = {}
    for table in tables:
        for foreign_key in table.foreign_keys:
            parent = ColumnGroup(foreign_key.parent, tuple(foreign_key.parent_columns))
            families.setdefault(parent, [parent]).append(
                ColumnGroup(table.name, tuple(foreign_key.columns))
            )
    members = [
        (i, pos, group)
        for i, family in enumerate(families.values())
        for pos, group in enumerate(family)
    ]
    family_ids, positions, column_groups = zip(*members, strict=True)

    stack = ColumnGroupStack(frames, column_groups)
    counts = (
        stack.rows.filter("filled")
        .withColumns(
            {"family": stack.by_pick(family_ids), "place": stack.by_pick(positions)}
        )
        .groupBy("family", *stack.slots)
        .agg(
            F.array(
                *[
                    F.count_if(F.col("place") == pos)
                    for pos in range(max(positions) + 1)
                ]
            ).alias("rows")
        )
    )
    key_strings = F.array(
        *[F.concat_ws("|", *stack.slots_of[parent]) for parent in families]
    )
    orphans = counts.filter("rows[0] = 0").select(
        "family",
        key_strings[F.col("family")].alias("key_value"),
        F.posexplode("rows").alias("place", "orphan_rows"),
    )
    parent_indices = F.lit([i for i, pos in enumerate(positions) if pos == 0])
    return (
        orphans.filter("orphan_rows > 0")
        .withColumn("pick", parent_indices[F.col("family")] + F.col("place"))
        .select(
            stack.by_pick([group.table for group in column_groups]).alias(
                "child_table"
            ),
            stack.by_pick([group.columns[0] for group in column_groups]).alias(
                "child_column"
            ),
            "key_value",
            "orphan_rows",
        )
    )


def build_domain_rules(table: Table) -> dict[tuple[str, str], Column]:
    """Map each column and rule ('required', 'length' or 'label') to a predicate that is true for violating rows."""
    return {
        **{(name, "required"): F.isnull(name) for name in table.required},
        **{
            (name, "length"): F.length(name) > limit
            for name, limit in table.max_lengths.items()
        },
        **{
            (name, "label"): ~F.col(name).isin(*labels)
            for name, labels in table.labels.items()
        },
    }


def count_domain_violations(tables: Sequence[Table], frames: Frames) -> DataFrame:
    """Count the violating rows per column and rule, in a single pass over each table."""

    def count_table_violations(table: Table) -> DataFrame:
        rules = build_domain_rules(table)
        counts = frames[table.name].agg(
            F.array(*map(F.count_if, rules.values())).alias("counts")
        )
        row_exprs = [
            f"('{table.name}', '{column}', '{rule}', counts[{i}])"
            for i, (column, rule) in enumerate(rules)
        ]
        unpivoted_df = counts.selectExpr(f"inline(array({', '.join(row_exprs)}))")
        return unpivoted_df.toDF("table_name", "column_name", "rule_name", "violations")

    return union_all(map(count_table_violations, tables))
