import codecs
import csv
from pathlib import Path

import pytest

from coverlake.operators.forest import ForestSettings
from coverlake.plans.lake.catalog import register_sources
from coverlake.plans.refresh.content import summarize_feeds
from coverlake.plans.refresh.migration import compute_tier_migration
from coverlake.plans.refresh.refresh import refresh
from coverlake.plans.refresh.restage import restage_feed
from coverlake.plans.study.experiment import ModelSettings
from coverlake.schemas import risk
from coverlake.schemas.inputs import COUNTY, PREDICTORS
from tests.examples import COUNTIES, make_clustered_feeds
from tests.failures import FailBeforeCommitStore
from tests.support import row_multiset, make_df, make_table_df

AQI_CSV = b"county_name,year,median_aqi\r\nBirch,2025,40"


def write_feed(path, rows, without=()):
    with open(path, "w", newline="") as file:
        writer = csv.DictWriter(
            file,
            [name for name in rows[0] if name not in without],
            extrasaction="ignore",
        )
        writer.writeheader()
        writer.writerows(rows)


@pytest.fixture
def paths(tmp_path):
    paths = {feed: str(tmp_path / f"{feed}.csv") for feed in ("SVI", "PLACES", "AQI")}
    write_feed(paths["SVI"], make_clustered_feeds()["svi_tract"])
    write_feed(paths["PLACES"], make_clustered_feeds()["places_tract"])
    Path(paths["AQI"]).write_bytes(AQI_CSV)
    return paths


def run(store, paths, **options):
    settings = ModelSettings(forest=ForestSettings(trees=10))
    return refresh(
        store, paths, make_table_df(COUNTY, COUNTIES), settings=settings, **options
    )


def restage_aqi(store, path, multiline=False):
    headers = summarize_feeds(store.spark, {"AQI": str(path)})["AQI"].headers
    with store.transaction() as transaction:
        return restage_feed(transaction, "AQI", str(path), headers, multiline)


def read_median_aqi(store):
    return (
        store.read(risk.COUNTY_RISK_PROFILE).filter("county_id = 3").first().aqi_median
    )


def test_refresh_restages_only_when_content_changes_or_forced(store, paths):
    register_sources(store, paths)
    first_run = run(store, paths)
    assert (first_run.status, first_run.restaged) == (
        "SUCCESS",
        ["AQI", "PLACES", "SVI"],
    )
    assert (
        first_run.indicator_rows == {"SVI": 3, "PLACES": 21, "AQI": 1}
        and first_run.forest.r2 > 0.9
    )
    tiers = row_multiset(
        store.read(risk.COUNTY_RISK_TIER), "county_fips", "county_name", "risk_tier"
    )
    assert len(tiers) == 12 and {("36000", None, 1), ("36003", "Ash County", 4)} <= set(
        tiers
    )

    initial_snapshot = store.snapshot()
    Path(paths["AQI"]).write_bytes(AQI_CSV)
    assert run(store, paths).status == "NO_CHANGE"
    assert store.snapshot().folders(risk.COUNTY_RISK_TIER) == initial_snapshot.folders(
        risk.COUNTY_RISK_TIER
    )
    check_timestamps = [
        row_multiset(reader.read(risk.SOURCE_FINGERPRINT), "last_checked_at")
        for reader in (initial_snapshot, store)
    ]
    assert max(check_timestamps[0]) < min(check_timestamps[1])

    Path(paths["AQI"]).write_bytes(AQI_CSV + b"\r\nBirch,2024,55")
    assert (
        run(store, paths, force=True).restaged == ["AQI"]
        and read_median_aqi(store) == 55
    )
    assert run(store, paths, force=True).restaged == ["AQI", "PLACES", "SVI"]
    assert (
        store.read(risk.GEO_HEALTH_INDICATOR).count() == 26
        and store.read(risk.FOREST_SCORE).count() == 3
    )


def test_failed_refresh_recovers_on_retry_and_missing_feed_retains_rows(store, paths):
    register_sources(store, paths)
    run(store, paths)
    Path(paths["AQI"]).write_bytes(AQI_CSV.replace(b"40", b"60"))
    with pytest.raises(OSError, match="outage"):
        run(FailBeforeCommitStore(store, risk.COUNTY_RISK_TIER), paths)
    assert read_median_aqi(store) == 40
    assert run(store, paths).restaged == ["AQI"] and read_median_aqi(store) == 60

    forced_run = run(store, {**paths, "AQI": paths["AQI"] + ".absent"}, force=True)
    assert forced_run.feeds["AQI"] == "MISSING" and forced_run.restaged == [
        "PLACES",
        "SVI",
    ]
    assert (
        read_median_aqi(store) == 60
        and store.read(risk.SOURCE_FINGERPRINT).count() == 3
    )


def test_refresh_skips_unregistered_feed_and_excludes_missing_predictor(store, paths):
    register_sources(store, {"SVI 2022": paths["SVI"], "PLACES 2024": paths["PLACES"]})
    write_feed(paths["SVI"], make_clustered_feeds()["svi_tract"], without=["ep_noint"])
    result = run(store, paths)
    assert result.feeds["AQI"] == "UNREGISTERED" and read_median_aqi(store) is None
    assert store.read(risk.FOREST_SCORE).first().predictors == list(PREDICTORS[:-1])
    assert row_multiset(store.read(risk.COUNTY_RISK_TIER), "risk_tier") == {
        1: 3,
        2: 3,
        3: 3,
        4: 3,
    }


def test_fingerprint_detects_byte_and_order_changes_regardless_of_partitioning(
    spark, tmp_path, configure
):
    lines = b"header\n" + b"".join(b"row %d\n" % n for n in range(2000))
    variants = {
        "one": AQI_CSV,
        "large": lines,
        "edited": lines.replace(b"row 7\n", b"row 8\n"),
        "swapped": lines.replace(b"row 7\nrow 8\n", b"row 8\nrow 7\n"),
        "unended": lines[:-1],
        "marked": codecs.BOM_UTF8 + lines[:-1],
        "crlf": lines.replace(b"\n", b"\r\n"),
        "latin": b"h\n\xe9\n",
        "other latin": b"h\n\xe8\n",
        "empty": b"",
    }
    for name, content in (
        variants
        | {"a/1.csv": AQI_CSV, "a/2.csv": lines, "b/x.csv": lines, "b/y.csv": AQI_CSV}
    ).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    paths = {name: str(tmp_path / name) for name in (*variants, "a", "b", "absent")}

    summaries = summarize_feeds(spark, paths)
    assert all(
        summaries[name].row_count == max(content.count(b"\n") - 1, 0)
        for name, content in variants.items()
    )
    assert (
        "absent" not in summaries
        and summaries["a"].checksum_sha256 == summaries["b"].checksum_sha256
    )
    assert (
        len({summary.checksum_sha256 for summary in summaries.values()})
        == len(variants) + 1
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "99",
        }
    )
    assert summarize_feeds(spark, paths) == summaries


@pytest.mark.parametrize("multiline", [False, True])
def test_columns_resolve_by_file_header_and_malformed_lines_are_quarantined(
    store, tmp_path, multiline
):
    feed_dir = tmp_path / "air feed"
    feed_dir.mkdir()
    (feed_dir / "a.csv").write_bytes(
        codecs.BOM_UTF8
        + AQI_CSV
        + b'\r\nAsh,2025,1,204\r\nAsh,2025\r\n\r\n"Elm, East",,7\r\n'
    )
    (feed_dir / "b.csv").write_text(
        "\nmedian_aqi,note,county_name\n55,x,Oak\n11,5,x,Oak\n"
    )
    assert restage_aqi(store, feed_dir, multiline) == 3
    staged = row_multiset(
        store.read(risk.STAGED_FEEDS["AQI"]),
        "county_name",
        "measure_year",
        "median_aqi",
    )
    assert staged == {
        ("Birch", 2025, 40): 1,
        ("Elm, East", None, 7): 1,
        ("Oak", None, 55): 1,
    }
    quarantined = store.read(risk.QUARANTINED_LINES["AQI"]).collect()
    assert {
        (row.storage_uri[-5:], row.line.strip(), row.reason) for row in quarantined
    } == {
        ("a.csv", "Ash,2025,1,204", "FIELD_COUNT"),
        ("a.csv", "Ash,2025", "FIELD_COUNT"),
        ("b.csv", "11,5,x,Oak", "FIELD_COUNT"),
    }
    (tmp_path / "mended.csv").write_bytes(AQI_CSV)
    assert (
        restage_aqi(store, tmp_path / "mended.csv") == 0
        and store.read(risk.QUARANTINED_LINES["AQI"]).isEmpty()
    )


def test_large_feed_file_is_split_across_partitions(store, paths, configure):
    register_sources(store, paths)
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    run(store, paths)
    staged_df = store.read(risk.STAGED_FEEDS["PLACES"])
    assert len(staged_df.inputFiles()) > 4 and staged_df.count() == len(
        make_clustered_feeds()["places_tract"]
    )


def test_new_feed_release_migrates_counties_between_tiers(store, paths):
    addresses_df = make_df(
        "member_id INT, county_fips STRING",
        [(1, "36001"), (1, "36001"), (1, "36002"), (2, "36002")],
    )
    svi_rows = make_clustered_feeds()["svi_tract"]

    def refresh_and_collect_migrations(rows):
        write_feed(paths["SVI"], rows)
        run(store, paths)
        return {
            row.county_fips: row
            for row in compute_tier_migration(store.snapshot(), addresses_df).collect()
        }

    register_sources(store, paths)
    assert {
        row.movement for row in refresh_and_collect_migrations(svi_rows[8:]).values()
    } == {"SAME"}
    shifts = {"36001": 15, "36007": -15}
    shifted_rows = [
        row
        | {name: row[name] + shifts.get(row["county_fips"], 0) for name in PREDICTORS}
        for row in svi_rows[:-8]
    ]
    migrations = refresh_and_collect_migrations(shifted_rows)
    tier_changes = {
        fips: row.movement for fips, row in migrations.items() if row.movement != "SAME"
    }
    assert len(migrations) == 12 and tier_changes == {
        "36000": "NEW",
        "36001": "UP",
        "36007": "DOWN",
        "36011": "DROPPED",
    }
    assert [migrations[fips][-2:] for fips in ("36001", "36002", "36003")] == [
        (1, 1),
        (2, 0),
        (0, 0),
    ]
