"""Read relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    split_by: str | None = None,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a database table over JDBC, with predicate pushdown and column pruning.

    Unless the table is small, set ``split_by`` to an integer or date column to partition the read across
    parallel connections. Rows with a null partition column are included. The JDBC driver jar must be on the
    classpath. ``table`` and ``split_by`` are interpolated into SQL without escaping.
    """

    def read(**options: object) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(url=url, **(properties or {}), **options)
            .load()
        )

    if split_by is not None:
        lower, upper = read(
            query=f"SELECT min({split_by}) AS low, max({split_by}) AS high FROM {table}"
        ).first()
        if lower is not None:
            return read(
                dbtable=table,
                partitionColumn=split_by,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=connections,
            )
    return read(dbtable=table)
