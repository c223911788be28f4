import hashlib
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coverlake.plans.quoting.policies import get_issued_policies
from coverlake.plans.warehouse.load import WarehouseLoad
from coverlake.schemas import warehouse as tables
from coverlake.schemas.inputs import (
    APPLICATIONS,
    COUNTY,
    LAKE_ASSET,
    PLACES_TRACT,
    STG_CLAIM,
    STG_PROVIDER,
)
from coverlake.sources.inputs import InputTables
from coverlake.sources.store import TableStore
from coverlake.streaming import applications, claims, files, indicators
from coverlake.streaming.batches import read_file_stream
from tests.examples import (
    COUNTIES,
    PLANS,
    make_application,
    make_asset,
    make_claim,
    make_measurement,
    make_patient,
)
from tests.failures import FailBeforeCommitStore, FailAfterCommitStore
from tests.support import row_multiset, make_df, make_table_df, write_inputs, write_rows

LATE_TIMESTAMP = datetime(2025, 1, 1)
APPLICATION_BATCHES = [
    [
        make_application(1),
        make_application(1),
        make_application(2, dob=date(1940, 1, 1)),
    ],
    [
        make_application(3, sex="?"),
        make_application(1),
        make_application(4, zip5="99999"),
    ],
    [
        make_application(4, zip5="99999"),
        make_application(5, submitted_at=LATE_TIMESTAMP),
    ],
]


@pytest.fixture
def rough_ride(spark, store, tmp_path):
    """Return a function that streams three micro-batches with injected failures.

    The second batch fails mid-write and the third right after its commit. The query is restarted after each failure.
    """

    def run_with_failures(table, batches, start_stream, failing_table):
        landing_dir = tmp_path / "landing"

        def process_available_files(target_store):
            start_stream(
                read_file_stream(spark, table, str(landing_dir), files_per_batch=1),
                target_store,
            ).awaitTermination()

        failing_stores = [
            None,
            FailBeforeCommitStore(store, failing_table),
            FailAfterCommitStore(store),
        ]
        for rows, failing_store in zip(batches, failing_stores, strict=True):
            path = landing_dir / f"{uuid4().hex}.parquet"
            write_rows(path, table, rows)
            if failing_store:
                # A late-arriving file may have a much older modification time than files already processed.
                os.utime(path, (LATE_TIMESTAMP.timestamp(), LATE_TIMESTAMP.timestamp()))
                with pytest.raises(StreamingQueryException, match="outage"):
                    process_available_files(failing_store)
            process_available_files(TableStore(spark, store.root))

    return run_with_failures


@pytest.fixture
def warehouse(spark, store, tmp_path):
    patients = [make_patient("p1"), make_patient("p2")]
    input_dir = write_inputs(
        tmp_path / "extracts", county=COUNTIES, stg_patient=patients, plan_list=PLANS
    )
    WarehouseLoad(InputTables.in_folder(spark, input_dir), store).ready_to_sell()
    return store


def test_each_application_is_quoted_exactly_once(store, rough_ride):
    zip_lookup_df = make_df("zip5 STRING, county_fips STRING", [("10001", "36001")])
    table = applications.QUOTE_OUTCOME
    rough_ride(
        APPLICATIONS,
        APPLICATION_BATCHES,
        lambda stream_df, target_store: applications.start_quote_stream(
            stream_df, zip_lookup_df, target_store
        ),
        table,
    )
    assert sorted(store.read(table).collect()) == [
        (1, "APPROVED", None, "36001", 35, 380),
        (2, "REFERRED", None, "36001", 86, 798),
        (3, "REJECTED", "BAD_SEX", None, None, None),
        (4, "APPROVED", None, None, 35, 380),
        (5, "APPROVED", None, "36001", 34, 380),
    ]


def test_daily_totals_count_late_and_duplicate_applications_once(store, rough_ride):
    rough_ride(
        APPLICATIONS,
        APPLICATION_BATCHES,
        applications.start_daily_quotes_stream,
        applications.DAILY_QUOTES,
    )
    totals = sorted(store.read(applications.DAILY_QUOTES).collect())
    assert totals == [
        (LATE_TIMESTAMP.date(), 1, 1, 0, 0, 1, 380),
        (date(2026, 2, 28), 1, 4, 1, 1, 2, 760),
    ]


def test_policies_are_issued_exactly_once_with_sequential_surrogate_keys(
    warehouse, rough_ride
):
    rough_ride(
        APPLICATIONS,
        APPLICATION_BATCHES,
        applications.start_policy_issuance_stream,
        tables.CONTRACT_PREMIUM,
    )
    issued = row_multiset(
        get_issued_policies(warehouse.snapshot()), "application_id", "member_id", "zip5"
    )
    assert issued == {(1, 3, "10001"): 1, (4, 4, None): 1, (5, 5, "10001"): 1}
    assert (
        warehouse.read(tables.MEMBER).count()
        == warehouse.read(tables.CONTRACT).count()
        == 5
    )


def test_late_arriving_earlier_submission_replaces_stored_claim(warehouse, rough_ride):
    earlier_claim = make_claim(
        "c1", "p2", received_at=datetime(2025, 3, 2), billed_amount=Decimal(1)
    )
    later_claim = make_claim(
        "c2", received_at=datetime(2025, 9, 1), billed_amount=Decimal(2)
    )
    batches = [
        [make_claim("c1"), make_claim("c2"), make_claim("c3", service_year=2024)],
        [earlier_claim, later_claim, make_claim("c4", "nobody")],
        [
            earlier_claim,
            make_claim("c1"),
            make_claim("c5", status="?"),
            make_claim("c6"),
        ],
    ]
    key_history = []

    def start_stream(stream_df, target_store):
        key_history.append(
            dict(
                warehouse.read(tables.CLAIM)
                .select("claim_number", "claim_id")
                .collect()
            )
        )
        return claims.start_claim_load_stream(
            stream_df, make_table_df(STG_PROVIDER, []), target_store
        )

    rough_ride(STG_CLAIM, batches, start_stream, tables.CLAIM)
    stored_claims = sorted(
        warehouse.read(tables.CLAIM)
        .select("claim_number", "source_patient_id", "billed_amount")
        .collect()
    )
    assert stored_claims == [
        ("c1", "p2", 1),
        ("c2", "p1", 100),
        ("c3", "p1", 100),
        ("c6", "p1", 100),
    ]
    assert (
        len(key_history[1]) == 3
        and key_history[1].items() < key_history[-1].items()
        and len(set(key_history[-1].values())) == 4
    )
    assert row_multiset(
        warehouse.read(tables.QUARANTINE_TABLES[STG_CLAIM]), "reason"
    ) == {"UNKNOWN_MEMBER": 1, "BAD_STATUS": 1}


def test_rows_written_scale_with_batch_size_not_table_size(spark, warehouse, tmp_path):
    for n in range(10):
        late_claims = [
            make_claim(f"c{prior_batch}-0", received_at=datetime(2025, 2, 20 - n))
            for prior_batch in range(n)
        ]
        write_rows(
            tmp_path / f"landing/{n}.parquet",
            STG_CLAIM,
            [*(make_claim(f"c{n}-{k}") for k in range(30)), *late_claims],
        )
        os.utime(
            tmp_path / f"landing/{n}.parquet", (LATE_TIMESTAMP.timestamp() + n,) * 2
        )
    stream_df = read_file_stream(
        spark, STG_CLAIM, str(tmp_path / "landing"), files_per_batch=1
    )
    claims.start_claim_load_stream(
        stream_df, make_table_df(STG_PROVIDER, []), warehouse
    ).awaitTermination()
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.root, "claim").rglob("*.parquet")
    )
    assert rows_written == 300 + sum(range(10))
    assert row_multiset(warehouse.read(tables.CLAIM), "received_at") == {
        datetime(2025, 3, 5): 291,
        datetime(2025, 2, 11): 9,
    }


def test_late_arriving_file_is_counted_without_replacing_latest_fingerprint(
    store, rough_ride
):
    latest_ingested_at = datetime(2026, 1, 1)
    batches = [
        [
            make_asset(5, b"h\nnew\n", ingested_at=latest_ingested_at),
            make_asset(6, b"same", storage_uri="b"),
            make_asset(7, None),
        ],
        [
            make_asset(9, b"old"),
            make_asset(4, b"tie", ingested_at=latest_ingested_at),
            make_asset(8, b"x", storage_uri="c", source_id=None),
        ],
        [make_asset(1, b"old"), make_asset(2, b"same", storage_uri="b")],
    ]
    rough_ride(
        LAKE_ASSET, batches, files.start_file_fingerprint_stream, files.FILE_FINGERPRINT
    )
    assert sorted(store.read(files.FILE_FINGERPRINT).collect()) == [
        (
            "b",
            2,
            1,
            False,
            hashlib.sha256(b"same").hexdigest(),
            0,
            datetime(2025, 1, 1),
            6,
        ),
        (
            "lake/a.csv",
            4,
            3,
            True,
            hashlib.sha256(b"h\nnew\n").hexdigest(),
            1,
            latest_ingested_at,
            5,
        ),
    ]


def test_live_prevalence_is_rounded_after_aggregating_all_batches(store, rough_ride):
    county_df = make_table_df(COUNTY, COUNTIES)
    table = indicators.LIVE_PREVALENCE
    batches = [
        [
            make_measurement("t1", "1.004"),
            make_measurement("t9", 5, county_fips="36002", total_pop=-999),
        ],
        [make_measurement("t2", "1.004"), make_measurement("t3", -999)],
        [
            make_measurement("t4", "1.007"),
            make_measurement("t5", 5, county_fips="99999"),
        ],
    ]
    rough_ride(
        PLACES_TRACT,
        batches,
        lambda stream_df, target_store: indicators.start_prevalence_stream(
            stream_df, county_df, target_store
        ),
        table,
    )
    prevalence_rows = sorted(store.read(table).collect())
    assert prevalence_rows == [
        (3, "DIABETES", 2023, 1, 0, None),
        (7, "DIABETES", 2023, 3, 300, Decimal("1.01")),
    ]
