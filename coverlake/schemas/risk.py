"""Output and state tables for the risk refresh."""

from coverlake.schemas.inputs import FEEDS, TARGETS
from coverlake.schemas.table import ForeignKey, Table

_CATALOG_FK = ForeignKey("data_source_catalog", ["source_id"])

# Staged feeds have no fixed schema, because a release may omit some predictors.
STAGED_FEEDS = {feed: Table(f"staging_{table.name}") for feed, table in FEEDS.items()}

QUARANTINED_LINES = {
    feed: Table(
        f"quarantine_{table.name}", "storage_uri STRING, line STRING, reason STRING"
    )
    for feed, table in FEEDS.items()
}

GEO_HEALTH_INDICATOR = Table(
    "geo_health_indicator",
    """indicator_id BIGINT NOT NULL, feed STRING NOT NULL, source_id BIGINT, county_id BIGINT NOT NULL,
    indicator_code VARCHAR(60) NOT NULL, indicator_name VARCHAR(160), measure_year SMALLINT NOT NULL,
    value_numeric DECIMAL(14,5), confidence_low DECIMAL(14,5), confidence_high DECIMAL(14,5), unit VARCHAR(30)""",
    identity="indicator_id",
    foreign_keys=[ForeignKey("county", ["county_id"]), _CATALOG_FK],
)

COUNTY_RISK_PROFILE = Table("county_risk_profile", key=["county_id"])

COUNTY_RISK_TIER = Table(
    "county_risk_tier",
    "county_fips STRING NOT NULL, county_name STRING, risk_tier INT NOT NULL, "
    + ", ".join(f"{target} DECIMAL(14,2)" for target in TARGETS),
    key=["county_fips"],
)

# The previously published risk tiers.
PRIOR_COUNTY_RISK_TIER = Table(
    "prior_county_risk_tier", COUNTY_RISK_TIER.ddl, key=["county_fips"]
)

# Holdout metrics for each retrained random forest, used to track model drift across refreshes.
FOREST_SCORE = Table(
    "forest_score",
    """trained_at TIMESTAMP NOT NULL, predictors ARRAY<STRING>, train_rows BIGINT, test_rows BIGINT,
    r2 DOUBLE, mae DOUBLE""",
    defaults={"trained_at": "current_timestamp()"},
)

SOURCE_FINGERPRINT = Table(
    "source_fingerprint",
    """source_id BIGINT NOT NULL, file_path VARCHAR(400) NOT NULL, checksum_sha256 VARCHAR(64) NOT NULL,
    row_count BIGINT, last_checked_at TIMESTAMP_NTZ NOT NULL""",
    key=["source_id"],
    foreign_keys=[_CATALOG_FK],
)
