"""Unpivot columns or keys from multiple tables into one long table, so a single shuffle can count all values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType

from coverlake.operators.joins import union_all


class ColumnGroup(NamedTuple):
    """Columns of one table that are analyzed together."""

    table: str
    columns: tuple[str, ...]


class ColumnGroupStack:
    """A long-format table with one row per column group and source row. Each table is scanned once.

    Each row holds its group index (``pick``), whether all its values are non-null (``filled``), and the values in
    ``slots``. Slots are typed columns shared across groups, so nothing is cast to string and keys with matching
    types use the same slots.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], groups: Sequence[ColumnGroup]
    ) -> None:
        self._picks = list(groups)
        self._slots: dict[tuple[DataType, int], str] = {}
        self.slots_of = {
            group: self._place(tables[group.table], group.columns) for group in groups
        }
        self.slots = {name: data_type for (data_type, _), name in self._slots.items()}
        table_names = dict.fromkeys(group.table for group in groups)
        self.rows = union_all(
            self._stack(tables[table], table) for table in table_names
        )

    def by_pick(self, values: Sequence[object]) -> Column:
        """Return a column that looks up ``values`` by each row's group index."""
        return F.lit(list(values))[F.col("pick")]

    def _place(self, df: DataFrame, columns: Sequence[str]) -> list[str]:
        """Assign the n-th column of each type to the n-th slot of that type. Integral types are widened to long."""
        type_counts, slots = Counter(), []
        for data_type in (df.schema[name].dataType for name in columns):
            slot_type = LongType() if isinstance(data_type, IntegralType) else data_type
            type_counts[slot_type] += 1
            slots.append(
                self._slots.setdefault(
                    (slot_type, type_counts[slot_type]), f"slot_{len(self._slots)}"
                )
            )
        return slots

    def _stack(self, df: DataFrame, table: str) -> DataFrame:
        def build_entry_sql(index: int, group: ColumnGroup) -> str:
            cols = {
                slot: f"`{name}`"
                for slot, name in zip(self.slots_of[group], group.columns, strict=True)
            }
            not_null_sql = (
                " AND ".join(f"{column} IS NOT NULL" for column in cols.values())
                or "true"
            )
            values = [
                f"CAST({cols.get(slot, 'NULL')} AS {dtype.simpleString()})"
                for slot, dtype in self.slots.items()
            ]
            return ", ".join([str(index), not_null_sql, *values])

        entries = [
            build_entry_sql(index, group)
            for index, group in enumerate(self._picks)
            if group.table == table
        ]
        return df.selectExpr(f"stack({len(entries)}, {', '.join(entries)})").toDF(
            "pick", "filled", *self.slots
        )
