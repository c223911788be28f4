"""Refresh pipeline driven by feed change detection.

Staging tables, outputs and fingerprints are published in a single commit, with fingerprints written last. Readers
see the previous outputs until the commit. If a refresh fails midway, the next run detects the same change.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coverlake.plans.indicators.profile import build_county_profile
from coverlake.plans.indicators.rollups import rebuild_indicators
from coverlake.plans.lake.catalog import SOURCE_PATTERNS, get_feed_source_ids
from coverlake.plans.lake.fingerprints import REFRESH_STATUSES
from coverlake.plans.refresh.content import FeedSummary, summarize_feeds
from coverlake.plans.refresh.restage import restage_feed
from coverlake.plans.study.experiment import ModelSettings, HoldoutScore
from coverlake.plans.study.tiers import retrain
from coverlake.schemas.inputs import COUNTY, FEEDS
from coverlake.schemas.risk import (
    COUNTY_RISK_PROFILE,
    GEO_HEALTH_INDICATOR,
    SOURCE_FINGERPRINT,
    STAGED_FEEDS,
)
from coverlake.schemas.warehouse import DATA_SOURCE_CATALOG
from coverlake.session import together
from coverlake.sources.inputs import InputTables
from coverlake.sources.literals import create_empty_df, create_local_df
from coverlake.sources.store import Snapshot, TableStore, Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Feed statuses and metrics from a refresh run. ``status`` is NO_CHANGE or SUCCESS."""

    status: str
    feeds: Mapping[str, str]
    restaged: list[str] = field(default_factory=list)
    quarantined_lines: Mapping[str, int] = field(default_factory=dict)
    indicator_rows: Mapping[str, int] = field(default_factory=dict)
    forest: HoldoutScore | None = None


@dataclass(frozen=True)
class FeedCheck:
    """A feed's content summary, catalog source ID and stored fingerprint. Each is None if it does not exist."""

    feed: str
    path: str
    content: FeedSummary | None
    source_id: int | None
    stored: Row | None

    @property
    def status(self) -> str:
        if self.content is None:
            return "MISSING"
        if self.source_id is None:
            return "UNREGISTERED"
        if self.stored is None:
            return "NEW"
        return (
            "UNCHANGED"
            if self.stored.checksum_sha256 == self.content.checksum_sha256
            else "CHANGED"
        )


def refresh(
    store: TableStore,
    feed_paths: Mapping[str, str],
    county: DataFrame,
    *,
    force: bool = False,
    multiline: bool = False,
    patterns: Mapping[str, str] = SOURCE_PATTERNS,
    settings: ModelSettings = ModelSettings(),
) -> RefreshResult:
    """Restage changed feeds and, if there are any, rebuild the indicators, profiles and tiers.

    Args:
        feed_paths: CSV file or directory for each of 'SVI', 'PLACES' and 'AQI'. A feed that is missing, or not in
            the store's catalog, is skipped and keeps its staging table and fingerprint.
        force: Restage all feeds and rebuild even when none has changed.
        multiline: Whether fields may contain line breaks. If true, each file is read by a single task.
        patterns: ``LIKE`` pattern matching each feed's name in the catalog.
    """
    with store.transaction() as transaction:
        checks = check_feeds(transaction, feed_paths, patterns)
        statuses = {check.feed: check.status for check in checks}
        log.info("feeds: %s", statuses)
        available = [
            check for check in checks if check.status not in ("MISSING", "UNREGISTERED")
        ]
        changed = [check for check in available if check.status in REFRESH_STATUSES]
        result = RefreshResult("NO_CHANGE", statuses)
        if changed or force:
            quarantined_counts = _restage_feeds(
                transaction, changed or available, multiline
            )
            metrics = _rebuild_outputs(
                transaction,
                county,
                {check.feed: check.source_id for check in checks},
                settings,
            )
            result = RefreshResult(
                "SUCCESS",
                statuses,
                sorted(quarantined_counts),
                quarantined_counts,
                *metrics,
            )
        _record_checks(transaction, available)
    return result


def check_feeds(
    snapshot: Snapshot, feed_paths: Mapping[str, str], patterns: Mapping[str, str]
) -> list[FeedCheck]:
    """Hash the feeds while concurrently loading their source IDs and stored fingerprints."""

    def load_stored_state() -> tuple[dict[str, int | None], dict[int, Row]]:
        source_ids = get_feed_source_ids(snapshot.read(DATA_SOURCE_CATALOG), patterns)
        fingerprints = snapshot.read(SOURCE_FINGERPRINT).filter(
            F.col("source_id").isin(*source_ids.values())
        )
        return source_ids, {row.source_id: row for row in fingerprints.collect()}

    summaries, (source_ids, fingerprints) = together(
        snapshot.spark,
        partial(summarize_feeds, snapshot.spark, feed_paths),
        load_stored_state,
    )
    return [
        FeedCheck(
            feed,
            path,
            summaries.get(feed),
            source_ids[feed],
            fingerprints.get(source_ids[feed]),
        )
        for feed, path in feed_paths.items()
    ]


def _restage_feeds(
    transaction: Transaction, checks: list[FeedCheck], multiline: bool
) -> dict[str, int]:
    steps = {
        c.feed: partial(
            restage_feed, transaction, c.feed, c.path, c.content.headers, multiline
        )
        for c in checks
    }
    return dict(zip(steps, together(transaction.spark, *steps.values()), strict=True))


def _rebuild_outputs(
    transaction: Transaction,
    county: DataFrame,
    source_ids: dict[str, int | None],
    settings: ModelSettings,
) -> list:
    """Rebuild all outputs from staging. Return the indicator row count per feed and the random forest holdout score."""
    spark = transaction.spark
    input_dfs = {COUNTY: county}
    for feed, table in FEEDS.items():
        staging_table = STAGED_FEEDS[feed]
        input_dfs[table] = (
            transaction.read(staging_table)
            if transaction.has(staging_table)
            else create_empty_df(spark, table.schema)
        )
    inputs = InputTables(input_dfs.__getitem__)

    def rebuild_aggregates() -> dict[str, int]:
        row_counts = rebuild_indicators(transaction, inputs, source_ids)
        transaction.replace(
            COUNTY_RISK_PROFILE,
            build_county_profile(transaction.read(GEO_HEALTH_INDICATOR), county),
        )
        return row_counts

    return together(
        spark, rebuild_aggregates, lambda: retrain(transaction, inputs, settings)
    )


def _record_checks(transaction: Transaction, checks: list[FeedCheck]) -> None:
    """Upsert the fingerprints and check timestamp in a single write. Existing sources keep their original path."""
    rows = {}
    for check in checks:
        path = check.stored.file_path if check.stored else check.path
        rows[check.source_id] = (
            check.source_id,
            path,
            check.content.checksum_sha256,
            check.content.row_count,
        )
    updates = create_local_df(
        transaction.spark, rows.values(), SOURCE_FINGERPRINT.schema[:4]
    )
    updates = updates.withColumn(
        "last_checked_at", F.expr("convert_timezone('UTC', localtimestamp())")
    )
    other_fingerprints = transaction.read(SOURCE_FINGERPRINT).filter(
        ~F.col("source_id").isin(list(rows))
    )
    transaction.replace(
        SOURCE_FINGERPRINT, other_fingerprints.unionByName(updates).coalesce(1)
    )
