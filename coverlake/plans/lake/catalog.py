"""Lookup and registration of sources in the data source catalog."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.operators.joins import union_all
from coverlake.schemas.inputs import FEEDS
from coverlake.schemas.warehouse import DATA_SOURCE_CATALOG
from coverlake.sources.literals import create_local_df
from coverlake.sources.store import TableStore

# SQL ``LIKE`` pattern that matches each feed's source names in the catalog.
SOURCE_PATTERNS: Mapping[str, str] = {feed: f"{feed}%" for feed in FEEDS}

FIRST_GENERATED_SOURCE_ID = 10**12


def match_feed_sources(
    catalog: DataFrame, patterns: Mapping[str, str] = SOURCE_PATTERNS
) -> DataFrame:
    """Return the minimum ``source_id`` and distinct id count of the sources matching each feed's name pattern.

    ``catalog`` is any DataFrame with ``source_id`` and ``source_name`` columns. Unregistered feeds get a null id.
    """
    feeds = F.array(
        *[
            F.when(F.col("source_name").like(pattern), feed)
            for feed, pattern in patterns.items()
        ]
    )
    registered = catalog.filter("source_id IS NOT NULL")
    matches = registered.select(
        F.explode(F.array_compact(feeds)).alias("feed"), "source_id"
    )
    all_feeds = create_local_df(
        catalog.sparkSession, [(feed,) for feed in patterns], "feed STRING"
    )
    return (
        union_all([matches, all_feeds], fill_missing=True)
        .groupBy("feed")
        .agg(
            F.min("source_id").alias("source_id"),
            F.count_distinct("source_id").alias("matching_sources"),
        )
    )


def get_feed_source_ids(
    catalog: DataFrame, patterns: Mapping[str, str] = SOURCE_PATTERNS
) -> dict[str, int | None]:
    """Map each feed to the source id that ``match_feed_sources`` would return, using a single aggregation."""
    min_ids = [
        F.min(F.when(F.col("source_name").like(pattern), F.col("source_id")))
        for pattern in patterns.values()
    ]
    return dict(zip(patterns, catalog.agg(*min_ids).first(), strict=True))


def register_sources(
    store: TableStore,
    paths: Mapping[str, str],
    lake_ids: Mapping[str, int] | None = None,
) -> int:
    """Add the sources in ``paths`` (name to lake path) to the stored catalog, skipping names already registered.

    Sources that also deliver through the lake should reuse their lake id, passed in ``lake_ids``. Raises
    ``ValueError`` if an id belongs to another source. The remaining sources get sequential ids starting at
    ``FIRST_GENERATED_SOURCE_ID``, well above the lake's id range.
    """
    with store.transaction() as transaction:
        catalog, lake_ids = transaction.read(DATA_SOURCE_CATALOG), lake_ids or {}
        matches_name_or_id = F.col("source_name").isin(list(paths)) | F.col(
            "source_id"
        ).isin(list(lake_ids.values()))
        names_by_id = dict(
            catalog.filter(matches_name_or_id)
            .select("source_id", "source_name")
            .collect()
        )
        generated_ids = count(
            max(
                transaction.last_key(DATA_SOURCE_CATALOG) + 1, FIRST_GENERATED_SOURCE_ID
            )
        )
        rows = []
        for name in sorted(set(paths) - set(names_by_id.values())):
            source_id = lake_ids[name] if name in lake_ids else next(generated_ids)
            if names_by_id.setdefault(source_id, name) != name:
                raise ValueError(
                    f"source {source_id} is catalogued as {names_by_id[source_id]!r}, not as {name!r}"
                )
            rows.append((source_id, name, paths[name]))
        new_sources = create_local_df(
            store.spark, rows, "source_id BIGINT, source_name STRING, lake_path STRING"
        )
        return transaction.append(DATA_SOURCE_CATALOG, new_sources.coalesce(1))
