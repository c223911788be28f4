"""Helpers for grouping near duplicates by connected component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.operators.joins import lookup_join


def with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``. An isolated node is its own component."""
    return lookup_join(nodes_df, components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def with_component_min(
    nodes_df: DataFrame, components_df: DataFrame, column: str
) -> DataFrame:
    """Add ``least``, the minimum of ``column`` over each ``node``'s connected component."""
    linked_df = nodes_df.select("node", column).join(components_df, "node")
    component_min_df = linked_df.groupBy("component").agg(F.min(column).alias("least"))
    node_min_df = lookup_join(components_df, component_min_df, "component").select(
        "node", "least"
    )
    return nodes_df.join(node_min_df, "node", "left").withColumn(
        "least", F.coalesce("least", column)
    )
