"""Classes for defining table schemas and constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType, VarcharType


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key to a parent table. The referenced columns have the same names unless ``named`` is set."""

    parent: str
    columns: Sequence[str]
    named: Sequence[str] | None = None

    @property
    def parent_columns(self) -> Sequence[str]:
        return self.named or self.columns


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    Parquet does not enforce constraints, so the loads must satisfy them and ``operators.constraints``
    checks for violations. A table without ``ddl`` takes its schema from the DataFrame written to it.

    Attributes:
        key: The natural key, used to determine whether a row already exists.
        identity: A surrogate key column, generated on insert.
        partition_by: The partition column, with one directory per value.
        sort_by: The sort order within each file, which enables data skipping on lookups.
        defaults: Default SQL expressions for columns omitted on write.
        labels: The allowed values for each categorical column.
    """

    name: str
    ddl: str | None = None
    key: Sequence[str] = ()
    identity: str | None = None
    foreign_keys: Sequence[ForeignKey] = ()
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @cached_property
    def _declared(self) -> StructType:
        if self.ddl is None:
            raise LookupError(
                f"table {self.name} declares no columns and has not been written"
            )
        return StructType.fromDDL(self.ddl)

    @cached_property
    def schema(self) -> StructType:
        """The storage schema: ``VARCHAR`` becomes ``STRING``, and every column is nullable."""
        return StructType(
            [
                StructField(
                    f.name, StringType() if f.name in self.max_lengths else f.dataType
                )
                for f in self._declared
            ]
        )

    @cached_property
    def columns(self) -> list[str]:
        return self._declared.names

    @cached_property
    def required(self) -> list[str]:
        return [f.name for f in self._declared if not f.nullable]

    @cached_property
    def max_lengths(self) -> dict[str, int]:
        return {
            f.name: f.dataType.length
            for f in self._declared
            if isinstance(f.dataType, VarcharType)
        }

    @property
    def unique_keys(self) -> list[Sequence[str]]:
        return [
            key for key in ([self.identity] if self.identity else [], self.key) if key
        ]

    @property
    def row_key(self) -> list[str]:
        """The columns that identify a row across updates: the surrogate or natural key, plus any partition column."""
        key_columns = [self.identity] if self.identity else self.key
        return list(dict.fromkeys(filter(None, [*key_columns, self.partition_by])))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns, filling missing columns with their default or null."""
        if self.ddl is None:
            return df
        exprs = {**self.defaults, **{name: f"`{name}`" for name in df.columns}}
        return df.selectExpr(
            *[
                f"CAST({exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            ]
        )
