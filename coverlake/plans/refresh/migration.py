"""County risk tier migration between consecutive feed releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.schemas.risk import COUNTY_RISK_TIER, PRIOR_COUNTY_RISK_TIER
from coverlake.sources.store import Snapshot

_TIER_MOVEMENT_SQL = """CASE WHEN old_tier IS NULL THEN 'NEW' WHEN new_tier IS NULL THEN 'DROPPED'
    WHEN new_tier > old_tier THEN 'UP' WHEN new_tier < old_tier THEN 'DOWN' ELSE 'SAME' END"""


def compute_tier_migration(snapshot: Snapshot, addresses: DataFrame) -> DataFrame:
    """Return the ``movement`` and affected member count for every county in the current or prior tier table.

    ``addresses`` must contain ``member_id`` and ``county_fips``. A member is counted once in each county where they
    have an address. If tiers have been published only once, every county is reported as SAME.
    """

    def select_tier_columns(prefix: str, df: DataFrame) -> DataFrame:
        column_names = [
            "county_fips",
            f"{prefix}_name",
            f"{prefix}_tier",
            f"{prefix}_diabetes",
        ]
        return df.select("county_fips", "county_name", "risk_tier", "diabetes").toDF(
            *column_names
        )

    prior_table = (
        PRIOR_COUNTY_RISK_TIER
        if snapshot.has(PRIOR_COUNTY_RISK_TIER)
        else COUNTY_RISK_TIER
    )
    old_tiers = select_tier_columns("old", snapshot.read(prior_table))
    new_tiers = select_tier_columns("new", snapshot.read(COUNTY_RISK_TIER))
    member_counts = addresses.groupBy("county_fips").agg(
        F.count_distinct("member_id").alias("members")
    )
    counties = (
        old_tiers.join(new_tiers, "county_fips", "full")
        .join(member_counts, "county_fips", "left")
        .fillna(0, ["members"])
    )
    return counties.withColumn("movement", F.expr(_TIER_MOVEMENT_SQL)).selectExpr(
        "county_fips",
        "coalesce(new_name, old_name) AS county_name",
        "old_tier",
        "new_tier",
        "old_diabetes",
        "new_diabetes",
        "movement",
        "members",
        "IF(movement = 'SAME', 0, members) AS affected_members",
    )
