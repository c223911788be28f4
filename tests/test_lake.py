import csv
import hashlib
from collections import Counter
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql.types import DecimalType, DoubleType, StringType

from coverlake.plans.lake import catalog, feed_files, fingerprints, queries, sql
from coverlake.plans.lake.assets import index_assets, load_lab_results
from coverlake.schemas.inputs import FEED_HEADERS, FEEDS, LAKE_ASSET
from coverlake.schemas.risk import QUARANTINED_LINES, SOURCE_FINGERPRINT, STAGED_FEEDS
from coverlake.schemas.warehouse import (
    CLAIM,
    CLINICAL_OBSERVATION,
    DATA_SOURCE_CATALOG,
    MEMBER,
    UNSTRUCTURED_ASSET,
)
from tests.examples import make_asset
from tests.failures import FailBeforeCommitStore
from tests.support import assert_matches_sql, row_multiset, query, make_table_df


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        (queries.file_fingerprints, sql.FILE_FINGERPRINTS),
        (queries.feed_fingerprints, sql.FEED_FINGERPRINTS),
        (queries.catalog_lookup, sql.CATALOG_LOOKUP),
        (queries.detect_changes, sql.DETECT_CHANGES),
        (queries.upsert_fingerprints, sql.UPSERT_FINGERPRINTS),
        (queries.asset_json_search, sql.ASSET_JSON_SEARCH),
        (queries.load_lake_assets, sql.LOAD_LAKE_ASSETS),
        (queries.load_lab_observations, sql.LOAD_LAB_OBSERVATIONS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_sql(spark, rough_folder, many_tasks, run, expected):
    assert assert_matches_sql(run(spark, rough_folder), rough_folder, expected)


def parse_cell(text, data_type):
    if not text or data_type == StringType():
        return text or None
    try:
        number = Decimal(text)
    except InvalidOperation:
        return None
    if not number.is_finite() or number == -999:
        return None
    if data_type == DoubleType():
        return float(number)
    return (
        number
        if number
        == round(number, data_type.scale if isinstance(data_type, DecimalType) else 0)
        else None
    )


@pytest.mark.parametrize(
    ("feed", "run"),
    [
        ("SVI", queries.stage_svi_files),
        ("PLACES", queries.stage_places_files),
        ("AQI", queries.stage_aqi_files),
    ],
)
def test_staged_feeds_match_csv_module(spark, rough_folder, feed, run):
    deliveries = query(
        rough_folder, "FROM lake_asset ORDER BY ingested_at, asset_id"
    ).to_pylist()
    latest_content_by_uri = {
        row["storage_uri"]: row["file_bytes"]
        for row in deliveries
        if row["source_name"].startswith(feed)
        and None not in (row["source_id"], row["file_bytes"])
    }
    expected = Counter()
    for uri, content in latest_content_by_uri.items():
        header, *lines = [
            *filter(
                None, csv.reader(content.decode("utf-8-sig", "replace").splitlines())
            ),
            [],
        ]
        for record in (
            dict(zip(header, line)) for line in lines if len(line) == len(header)
        ):
            values = [
                parse_cell(record.get(FEED_HEADERS.get(f.name, f.name)), f.dataType)
                for f in FEEDS[feed].schema
            ]
            expected[uri, *values] += 1
    assert expected and row_multiset(run(spark, rough_folder)) == expected


def test_stages_only_latest_file_and_quarantines_malformed_lines(store):
    # Synthetic CSV with intentionally malformed lines.
    latest_content = b'\xef\xbb\xbf"year",note,county_name\r\n 2025 ,x,"Ash, East"\r\n\r\nshort\r\n1,2,3,4\r\nn/a,,'
    assets = [
        make_asset(1, b"county_name\nOld\n"),
        make_asset(2, latest_content),
        make_asset(3, None),
        make_asset(4, b"county_name\nUnregistered\n", source_id=None),
        make_asset(5, b"", storage_uri="lake/empty.csv"),
        make_asset(6, b"county_name", storage_uri="lake/header.csv"),
        make_asset(
            7,
            b"county_name\nOther\n",
            storage_uri="lake/other.csv",
            source_name="Old AQI",
        ),
    ]
    for _ in range(2):
        assert (
            feed_files.stage_feed(make_table_df(LAKE_ASSET, assets), "AQI", store) == 2
        )
    staged_rows = row_multiset(
        store.read(STAGED_FEEDS["AQI"]), "county_name", "measure_year", "median_aqi"
    )
    assert staged_rows == {("Ash, East", 2025, None): 1, (None, None, None): 1}
    assert row_multiset(store.read(QUARANTINED_LINES["AQI"]), "line") == {
        "short": 1,
        "1,2,3,4": 1,
    }


def test_change_detection_depends_only_on_file_content():
    contents = [None, b"", b"", b"other", b"", b"new", None, b""]
    assets = [
        make_asset(n, content, source_id=None if n == 3 else 1)
        for n, content in enumerate(contents)
    ]
    statuses = [
        row.status
        for row in sorted(
            fingerprints.classify_deliveries(
                make_table_df(LAKE_ASSET, assets)
            ).collect()
        )
    ]
    assert statuses == [
        "MISSING",
        "NEW",
        "UNCHANGED",
        "UNREGISTERED",
        "UNCHANGED",
        "CHANGED",
        "MISSING",
        "CHANGED",
    ]


def test_source_checksum_includes_duplicates_and_is_independent_of_chunk_size(spark):
    content_expr = "CAST(STRING(least(id, 300)) AS BINARY) AS file_bytes"
    columns = [
        "id AS asset_id",
        "'s' AS source_name",
        "STRING(id) AS storage_uri",
        "0 AS ingested_at",
        content_expr,
    ]
    checksums = sorted(
        hashlib.sha256(b"%d" % min(n, 300)).hexdigest() for n in range(120_000)
    )
    expected = hashlib.sha256("".join(checksums).encode()).hexdigest()
    for chunk_size in (10, 10**6):
        result_df = fingerprints.compute_source_fingerprints(
            spark.range(120_000).selectExpr(*columns), chunk_size
        )
        assert row_multiset(result_df, "checksum_sha256", "files", "row_count") == {
            (expected, 120_000, 0): 1
        }


def test_fingerprint_upsert_preserves_original_path_and_rolls_back_on_failure(store):
    def upsert_and_read(target_store, *assets):
        with target_store.transaction() as transaction:
            fingerprints.upsert_source_fingerprints(
                transaction,
                fingerprints.latest_by_source(make_table_df(LAKE_ASSET, assets)),
            )
        return row_multiset(
            store.read(SOURCE_FINGERPRINT), "source_id", "file_path", "row_count"
        )

    moved_asset = make_asset(
        3, b"h\n1\n2\n", storage_uri="lake/moved.csv", ingested_at=datetime(2026, 2, 1)
    )
    initial_state = upsert_and_read(
        store, make_asset(1, b"h\n1\n"), make_asset(2, b"", source_id=2)
    )
    with pytest.raises(OSError, match="outage"):
        upsert_and_read(FailBeforeCommitStore(store, SOURCE_FINGERPRINT), moved_asset)
    assert upsert_and_read(store) == initial_state
    assert (
        upsert_and_read(store, moved_asset)
        == upsert_and_read(store, moved_asset)
        == {(1, "lake/a.csv", 2): 1, (2, "lake/a.csv", 0): 1}
    )


def test_register_sources_skips_existing_sources(store):
    assert catalog.register_sources(store, {"SVI release": "a", "SVI mirror": "b"}) == 2
    assert (
        catalog.register_sources(store, {"SVI release": "moved", "Old AQI": "c"}) == 1
    )
    matches = row_multiset(catalog.match_feed_sources(store.read(DATA_SOURCE_CATALOG)))
    assert set(matches) == {
        ("SVI", catalog.FIRST_GENERATED_SOURCE_ID, 2),
        ("PLACES", None, 0),
        ("AQI", None, 0),
    }


def test_catalog_preserves_source_names_and_rejects_conflicts(store):
    catalog.register_sources(
        store, {"SVI release": "a", "AQI summary": "b"}, lake_ids={"AQI summary": 3}
    )
    index_assets(
        make_table_df(
            LAKE_ASSET,
            [make_asset(1, b"", source_name="Notes"), make_asset(2, b"", source_id=3)],
        ),
        store,
    )
    names_by_id = dict(
        store.read(DATA_SOURCE_CATALOG).select("source_id", "source_name").collect()
    )
    assert names_by_id == {
        1: "Notes",
        3: "AQI summary",
        catalog.FIRST_GENERATED_SOURCE_ID: "SVI release",
    }
    with pytest.raises(ValueError, match="catalogued as 'Notes'"):
        catalog.register_sources(store, {"Other": "c"}, lake_ids={"Other": 1})
    with pytest.raises(ValueError, match="'Old AQI' in the lake"):
        index_assets(
            make_table_df(
                LAKE_ASSET, [make_asset(3, b"", source_id=3, source_name="Old AQI")]
            ),
            store,
        )


def test_documents_are_linked_to_late_arriving_member_and_claim(store):
    source_keys = {
        "source_patient_id": "p1",
        "source_claim_id": "c1",
        "service_year": 2025,
    }
    documents_df = make_table_df(
        LAKE_ASSET,
        [
            make_asset(
                1, b"scan", parsed_data='{"results": [{"test": "a"}]}', **source_keys
            )
        ],
    )

    def ingest_and_get_links():
        index_assets(documents_df, store)
        load_lab_results(store)
        (foreign_keys,) = (
            store.read(UNSTRUCTURED_ASSET)
            .select("member_id", "claim_id", "service_year")
            .collect()
        )
        return *foreign_keys, store.read(CLINICAL_OBSERVATION).count()

    assert ingest_and_get_links() == (None, None, None, 0)
    store.append(
        MEMBER, make_table_df(MEMBER, [{"member_id": 4, "legacy_customer_id": "p1"}])
    )
    assert ingest_and_get_links() == (4, None, None, 1)
    store.append(
        CLAIM,
        make_table_df(
            CLAIM, [{"claim_id": 9, "claim_number": "c1", "service_year": 2025}]
        ),
    )
    assert ingest_and_get_links() == ingest_and_get_links() == (4, 9, 2025, 1)
    assert len(store.snapshot().folders(UNSTRUCTURED_ASSET)) == 3


def test_redelivered_lab_report_adds_only_new_or_changed_results(store):
    # Synthetic lab results, including intentionally malformed JSON.
    glucose_json = '{"test": "sugar", "value": 5.5, "unit": "mmol/l", "abnormal": true}'
    wrong_types_json = '{"test": "iron", "value": "7", "unit": 1, "abnormal": "true"}, {"test": 3}, 4, null'

    def make_report(asset_id, results, patient_id="p1"):
        document = {
            "parsed_data": f'{{"results": [{results}]}}',
            "source_patient_id": patient_id,
        }
        return make_asset(
            asset_id, b"scan", ingested_at=datetime(2025, 1, asset_id), **document
        )

    def ingest(*reports):
        return index_assets(
            make_table_df(LAKE_ASSET, reports), store
        ), load_lab_results(store)

    store.append(MEMBER, make_table_df(MEMBER, [{"legacy_customer_id": "p1"}]))
    assert ingest(
        make_report(1, glucose_json),
        make_report(2, glucose_json, "stranger"),
        make_report(3, "{"),
    ) == (3, 1)
    assert ingest(
        make_report(1, glucose_json),
        make_report(4, f"{glucose_json}, {wrong_types_json}"),
    ) == (1, 1)
    observations_df = store.read(CLINICAL_OBSERVATION)
    assert set(
        row_multiset(
            observations_df,
            "code",
            "value_numeric",
            "unit",
            "is_abnormal",
            "observed_at",
        )
    ) == {
        ("sugar", Decimal("5.5"), "mmol/l", True, datetime(2025, 1, 1)),
        ("iron", None, None, None, datetime(2025, 1, 4)),
    }
    assert row_multiset(
        store.read(DATA_SOURCE_CATALOG), "source_id", "contains_phi"
    ) == {(1, True): 1}

    assert ingest(make_report(5, glucose_json.replace("5.5", "6.5"))) == (1, 1)
    glucose_df = store.read(CLINICAL_OBSERVATION).filter("code = 'sugar'")
    assert row_multiset(glucose_df, "value_numeric", "is_current") == {
        (Decimal("5.5"), False): 1,
        (Decimal("6.5"), True): 1,
    }
