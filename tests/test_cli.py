"""End-to-end CLI tests that run the commands in initial setup order on a small shared warehouse."""

from datetime import date

import pytest

from coverlake.cli import main
from coverlake.plans.reports.stored import StoredReports
from coverlake.plans.warehouse.load import load_name
from coverlake.schemas import warehouse as tables
from coverlake.schemas.inputs import APPLICATIONS, EXTRACTS, FEEDS, STG_CLAIM
from coverlake.sources.csv_files import write_csv
from coverlake.sources.inputs import InputTables
from coverlake.sources.store import TableStore
from tests.examples import (
    COUNTIES,
    PLANS,
    make_application,
    make_asset,
    make_claim,
    make_patient,
    make_clustered_feeds,
)
from tests.support import row_multiset, write_inputs, write_rows

INPUTS = {
    "county": COUNTIES,
    "plan_list": PLANS,
    "stg_patient": [
        make_patient("p1"),
        make_patient("p2", county_fips="36003", zip5="10003"),
    ],
    "stg_claim": [make_claim("c1"), make_claim("c2"), make_claim("c9", "nobody")],
    "stg_dxcode": [{"code": "01", "is_chronic": True, "condition_family": "DIABETES"}],
    "stg_claimdx": [
        {
            "source_claim_id": "c1",
            "service_year": 2025,
            "code": "01",
            "sequence_number": 1,
        }
    ],
    "applications": [
        make_application(1, zip5="10003"),
        make_application(2, dob=date(1940, 1, 1)),
    ],
    "lake_asset": [
        make_asset(
            1,
            b"scan",
            source_id=41,
            source_patient_id="p1",
            parsed_data='{"results": [{"test": "a"}]}',
        )
    ],
    **make_clustered_feeds(),
}


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a directory with ``inputs``, their ``csv`` exports, and a staged, loaded and refreshed ``warehouse``."""
    base_dir = tmp_path_factory.mktemp("operation")
    inputs = InputTables.in_folder(spark, write_inputs(base_dir / "inputs", **INPUTS))
    for table in (*EXTRACTS, *FEEDS.values()):
        write_csv(inputs[table], f"{base_dir}/csv/{table.name}.csv")
    main(["stage", f"{base_dir}/csv", f"{base_dir}/warehouse"])
    main(["load", f"{base_dir}/inputs", f"{base_dir}/warehouse", "--staged"])
    main(["list-plans", f"{base_dir}/inputs", f"{base_dir}/warehouse"])
    main(["audit", f"{base_dir}/warehouse", "--output", f"{base_dir}/audit"])
    for feed, table in FEEDS.items():
        main(
            [
                "register",
                f"{base_dir}/warehouse",
                f"Agency {feed} release",
                f"{base_dir}/csv/{table.name}.csv",
            ]
        )
    run_refresh(base_dir)
    return base_dir


def run_refresh(base_dir):
    feed_args = [
        f"--{feed.lower()}={base_dir}/csv/{table.name}.csv"
        for feed, table in FEEDS.items()
    ]
    source_args = [f"--{feed.lower()}-source=Agency {feed}%" for feed in FEEDS]
    main(
        [
            "refresh",
            f"{base_dir}/inputs",
            f"{base_dir}/warehouse",
            *feed_args,
            *source_args,
        ]
    )


def test_load_passes_audit_and_second_refresh_is_noop(spark, home, capsys):
    assert row_multiset(
        spark.read.parquet(f"{home}/audit"), "orphan_rows", "duplicate_keys"
    ) == {(0, 0): 15}
    run_refresh(home)
    assert capsys.readouterr().out == "NO_CHANGE\n"


def test_rejected_rows_are_quarantined_with_load_name(spark, home):
    rejected_df = TableStore(spark, f"{home}/warehouse").read(
        tables.QUARANTINE_TABLES[STG_CLAIM]
    )
    assert row_multiset(rejected_df, "reason", "load_name") == {
        ("UNKNOWN_MEMBER", load_name(f"{home}/inputs")): 1
    }


def test_all_reports_run_on_stored_tables(spark, home):
    rows_by_report = {}
    for name in StoredReports.names():
        main(
            [
                "report",
                f"{home}/warehouse",
                name,
                "--as-of",
                "2026-01-15",
                "--output",
                f"{home}/{name}",
            ]
        )
        rows_by_report[name] = spark.read.parquet(f"{home}/{name}").collect()
    assert all(rows_by_report.values())
    assert [row[:3] for row in rows_by_report["tier_exposure"]][0] == (2, 1, 2)
    assert sorted(rows_by_report["plans"]) == [(1, "Standard"), (5, "Standard")]


def test_ingests_applications_claims_and_documents(spark, home):
    warehouse_path = f"{home}/warehouse"
    main(
        [
            "quote",
            f"{home}/inputs/applications.parquet",
            warehouse_path,
            "--output",
            f"{home}/outcomes",
        ]
    )
    outcomes = row_multiset(
        spark.read.parquet(f"{home}/outcomes"),
        "decision",
        "offer_riders",
        "contract_number",
    )
    assert set(outcomes) == {
        ("APPROVED", True, "QTE-00000003"),
        ("REFERRED", False, None),
    }

    write_rows(
        home / "intake/1.parquet",
        APPLICATIONS,
        [make_application(1, zip5="10003"), make_application(3, zip5="10003")],
    )
    write_rows(
        home / "submissions/1.parquet",
        STG_CLAIM,
        [make_claim("c2"), make_claim("c3", service_year=2026)],
    )
    main(["follow-applications", f"{home}/intake", warehouse_path])
    main(["follow-claims", f"{home}/submissions", f"{home}/inputs", warehouse_path])
    main(["index-lake", f"{home}/inputs", warehouse_path])
    main(["compact", warehouse_path, "member"])

    store = TableStore(spark, warehouse_path)
    assert row_multiset(store.read(tables.MEMBER), "member_id") == dict.fromkeys(
        [1, 2, 3, 4], 1
    )
    assert len(store.snapshot().folders(tables.MEMBER)) == 1
    assert row_multiset(store.read(tables.CLAIM), "claim_number") == {
        "c1": 1,
        "c2": 1,
        "c3": 1,
    }
    assert row_multiset(store.read(tables.CLINICAL_OBSERVATION), "code") == {"a": 1}


def test_unknown_report_name_fails_fast(capsys):
    with pytest.raises(SystemExit):
        main(["report", "anywhere", "names"])
    assert "tier_exposure" in capsys.readouterr().err


def test_nonexistent_warehouse_path_raises(home):
    with pytest.raises(FileNotFoundError, match="no tables"):
        main(["quote", f"{home}/inputs/applications.parquet", f"{home}/warehuose"])
