from datetime import date, datetime
from decimal import Decimal

import pytest

from coverlake.plans.warehouse import audit, queries, rules, sql, staging
from coverlake.plans.warehouse.books import StagedBook, StoredBook
from coverlake.plans.warehouse.load import WarehouseLoad, load_name, load_warehouse
from coverlake.schemas import warehouse as tables
from coverlake.schemas.inputs import (
    EXTRACTS,
    STG_CHRONIC,
    STG_CLAIM,
    STG_CLAIMDX,
    STG_PATIENT,
)
from coverlake.sources.csv_files import write_csv
from coverlake.sources.inputs import InputTables
from tests.examples import COUNTIES, make_claim, make_patient
from tests.failures import FailBeforeCommitStore
from tests.support import (
    assert_valid_surrogate_keys,
    assert_matches_sql,
    row_multiset,
    make_table_df,
    write_inputs,
)

MAX_LENGTH_CLAIM_NUMBER = "c" * 24

SMALL_INPUTS = {
    "county": COUNTIES,
    "stg_patient": [
        make_patient("p1"),
        make_patient("p1", zip5="10002", dob=None),
        make_patient("p2", county_fips="36002", zip5="10002"),
        make_patient("no account", county_fips="36003", zip5="10002"),
        make_patient("away", county_fips="09001", zip5="06001"),
        make_patient("bad sex", sex="X", zip5="00000"),
        make_patient(None),
    ],
    "stg_provider": [
        {"source_provider_id": "d1", "npi": "02", "provider_name": "Zed"},
        {"source_provider_id": "d1", "npi": "01", "provider_name": None},
        {"source_provider_id": "d2", "npi": "02", "provider_name": "Abe"},
    ],
    "stg_dxcode": [
        {"code": "01", "is_chronic": True, "condition_family": ""},
        {"code": "02"},
    ],
    "stg_claim": [
        make_claim(f"{MAX_LENGTH_CLAIM_NUMBER}-a", source_provider_id="d1"),
        make_claim(f"{MAX_LENGTH_CLAIM_NUMBER}-a", source_provider_id="d1"),
        make_claim(
            f"{MAX_LENGTH_CLAIM_NUMBER}-b", "p2", received_at=datetime(2025, 4, 1)
        ),
        make_claim(
            f"{MAX_LENGTH_CLAIM_NUMBER}-b",
            "p2",
            service_year=2024,
            source_provider_id="unknown",
        ),
        make_claim("c3", "no account"),
        make_claim("c4", "nobody"),
        make_claim("c5", status="paid"),
        make_claim("c6", claim_date=None, status=None),
    ],
    "stg_claimdx": [
        *[
            {
                "source_claim_id": f"{MAX_LENGTH_CLAIM_NUMBER}-z",
                "service_year": 2025,
                "code": "01",
                "sequence_number": 1,
            }
        ]
        * 2,
        {
            "source_claim_id": MAX_LENGTH_CLAIM_NUMBER,
            "service_year": 2023,
            "code": "01",
            "sequence_number": 1,
        },
        {
            "source_claim_id": MAX_LENGTH_CLAIM_NUMBER,
            "service_year": 2025,
            "code": "02",
            "sequence_number": 1,
        },
        {
            "source_claim_id": MAX_LENGTH_CLAIM_NUMBER,
            "service_year": 2025,
            "code": "01",
        },
    ],
    "stg_chronic": [
        {"source_patient_id": "away", "code": "01"},
        {"source_patient_id": "away", "code": "01", "resolved_date": date(2020, 1, 1)},
        {"source_patient_id": "bad sex", "code": "01"},
    ],
}


@pytest.fixture(scope="module")
def small_folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("extracts"), **SMALL_INPUTS)


@pytest.mark.parametrize(
    ("run", "expected", "identities"),
    [
        (queries.warehouse_load, sql.WAREHOUSE_LOAD, []),
        (queries.load_addresses, sql.LOAD_ADDRESSES, ["address_id"]),
        (queries.load_account_members, sql.LOAD_ACCOUNT_MEMBERS, []),
        (queries.load_providers, sql.LOAD_PROVIDERS, ["provider_id"]),
        (queries.load_diagnosis_codes, sql.LOAD_DIAGNOSIS_CODES, ["diagnosis_code_id"]),
        (queries.load_claims, sql.LOAD_CLAIMS, ["claim_id"]),
        (queries.rejected_claims, sql.REJECTED_CLAIMS, []),
        (queries.load_claim_diagnoses, sql.LOAD_CLAIM_DIAGNOSES, []),
        (
            queries.load_chronic_conditions,
            sql.LOAD_CHRONIC_CONDITIONS,
            ["condition_id"],
        ),
        (queries.append_new_claims, sql.APPEND_NEW_CLAIMS, []),
        (queries.partition_claims, sql.PARTITION_CLAIMS, []),
        (queries.assign_claim_keys, sql.ASSIGN_CLAIM_KEYS, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_loads_match_sql(spark, rough_folder, run, expected, identities):
    rows = assert_matches_sql(
        run(spark, rough_folder), rough_folder, expected, identities
    )
    for key_column in identities:
        assert_valid_surrogate_keys(rows, key_column)


def test_member_keys_have_no_gaps(spark, rough_folder, many_tasks):
    rows = assert_matches_sql(
        queries.load_members(spark, rough_folder),
        rough_folder,
        sql.LOAD_MEMBERS,
        ["member_id"],
    )
    assert sorted(row["member_id"] for row in rows) == list(range(1, len(rows) + 1))


def test_zip_and_account_surrogate_keys_follow_natural_key_order(
    spark, rough_folder, many_tasks
):
    zips = assert_matches_sql(
        queries.load_zip_codes(spark, rough_folder),
        rough_folder,
        sql.LOAD_ZIP_CODES,
        ["zip_id"],
    )
    assert_valid_surrogate_keys(zips, "zip_id")
    assert sorted(zips, key=lambda row: row["zip_id"]) == sorted(
        zips, key=lambda row: row["zip5"]
    )

    accounts_df = queries.load_accounts(spark, rough_folder)
    accounts = assert_matches_sql(
        accounts_df, rough_folder, sql.LOAD_ACCOUNTS, ["account_id"]
    )
    assert_valid_surrogate_keys(accounts, "account_id")
    county_id_by_fips = {row["county_fips"]: row["primary_county_id"] for row in zips}
    county_ids = [
        county_id_by_fips[row["county_fips"]]
        for row in sorted(accounts, key=lambda row: row["account_id"])
    ]
    assert county_ids == sorted(county_ids)


def test_contract_numbers_contain_zero_padded_member_id(spark, rough_folder):
    generated_columns = ["member_id", "contract_id", "contract_number"]
    rows = assert_matches_sql(
        queries.load_contracts(spark, rough_folder),
        rough_folder,
        sql.LOAD_CONTRACTS,
        generated_columns,
    )
    assert_valid_surrogate_keys(rows, "contract_id")
    assert all(row["contract_number"] == f"SYN-{row['member_id']:08d}" for row in rows)


def test_load_rules_match_manually_verified_results(spark, small_folder):
    book = StagedBook(InputTables.in_folder(spark, small_folder))
    assert set(row_multiset(book.zip_codes, "zip5", "county_id")) == {
        ("10001", 7),
        ("10002", 3),
    }
    assert set(row_multiset(book.members, "member_id")) == {
        "p1",
        "p2",
        "no account",
        "away",
    }
    assert set(
        row_multiset(
            book.addresses.filter("member_id = 'p1'"), "county_fips", "effective_from"
        )
    ) == {
        ("36001", date(1980, 1, 1)),
        ("36002", date(2000, 1, 1)),
    }
    assert set(
        row_multiset(
            book.provider_claims, "claim_number", "service_year", "member_id", "npi"
        )
    ) == {
        (MAX_LENGTH_CLAIM_NUMBER, 2025, "p1", "02"),
        (MAX_LENGTH_CLAIM_NUMBER, 2024, "p2", None),
    }
    expected_reasons = {
        "DUPLICATE": 2,
        "NO_CONTRACT": 1,
        "UNKNOWN_MEMBER": 1,
        "BAD_STATUS": 1,
        "MISSING_FIELD": 1,
    }
    assert row_multiset(rules.flag_duplicate_claims(book.judged_claims), "reason") == {
        None: 2,
        **expected_reasons,
    }
    conditions = row_multiset(
        book.conditions, "onset_date", "resolved_date", "condition_family"
    )
    assert conditions == {(None, date(2020, 1, 1), None): 1}


def test_rerun_completes_failed_load_and_is_idempotent(spark, small_folder, store):
    with pytest.raises(OSError, match="outage"):
        failing_store = FailBeforeCommitStore(store, tables.CLAIM)
        WarehouseLoad(
            InputTables.in_folder(spark, small_folder),
            failing_store,
            name=load_name(small_folder),
        ).run()
    snapshots = [
        store.snapshot(),
        *(load_warehouse(spark, small_folder, store.root).snapshot() for _ in range(2)),
    ]

    history = {
        row.table_name: row for row in audit.compare_snapshots(snapshots).collect()
    }
    expected_counts = {
        "claim": [0, 2, 2],
        "claim_diagnosis": [0, 1, 1],
        "chronic_condition": [0, 1, 1],
    }
    assert len(history) == 15 and not any(row.changed_rows for row in history.values())
    assert {
        name: row.row_counts
        for name, row in history.items()
        if len(set(row.row_counts)) > 1
    } == expected_counts

    def count_rejection_reasons(staging_table):
        return row_multiset(
            store.read(tables.QUARANTINE_TABLES[staging_table]), "reason"
        )

    assert count_rejection_reasons(STG_PATIENT) == {"MISSING_FIELD": 2, "BAD_SEX": 1}
    assert count_rejection_reasons(STG_CLAIM).total() == 6
    assert count_rejection_reasons(STG_CLAIMDX) == {
        "UNKNOWN_CLAIM": 1,
        "UNKNOWN_CODE": 1,
        "MISSING_FIELD": 1,
    }
    assert count_rejection_reasons(STG_CHRONIC) == {"UNKNOWN_MEMBER": 1}
    key_stats_df = store.read(tables.TABLE_STATISTICS).filter(
        "table_name = 'member' AND column_name = 'member_id'"
    )
    assert row_multiset(key_stats_df, "row_count", "approx_distinct") == {(4, 4): 1}
    assert snapshots[1].folders(tables.TABLE_STATISTICS) == snapshots[2].folders(
        tables.TABLE_STATISTICS
    )


def test_input_dirs_with_same_basename_keep_separate_quarantine_rows(
    spark, store, tmp_path
):
    for year, patients in {
        2025: [make_patient(None)] * 2,
        2026: [make_patient("p1", sex="X"), make_patient("p2")],
    }.items():
        input_dir = write_inputs(
            tmp_path / f"{year}/raw", county=COUNTIES, stg_patient=patients
        )
        load_warehouse(spark, input_dir, store.root)
    assert row_multiset(
        store.read(tables.QUARANTINE_TABLES[STG_PATIENT]), "reason"
    ) == {"MISSING_FIELD": 2, "BAD_SEX": 1}
    table_stats = row_multiset(
        store.read(tables.TABLE_STATISTICS), "table_name", "row_count"
    )
    assert len(table_stats) == 15 and table_stats["member", 1] == len(
        tables.MEMBER.columns
    )


def test_incremental_load_appends_without_modifying_existing_rows(
    spark, small_folder, store
):
    inputs = InputTables.in_folder(spark, small_folder)
    new_extracts = {
        STG_PATIENT: make_table_df(
            STG_PATIENT, [make_patient("p1", last_name="Renamed"), make_patient("p9")]
        ),
        STG_CLAIM: make_table_df(
            STG_CLAIM,
            [
                make_claim("c7", "p2"),
                make_claim("c8", "p9"),
                make_claim(MAX_LENGTH_CLAIM_NUMBER, paid_amount=Decimal(1)),
            ],
        ),
    }
    snapshots = []
    for load in (
        WarehouseLoad(inputs, store),
        WarehouseLoad(inputs.replacing(new_extracts), store, name="May: 2nd"),
    ):
        load.together(load.covered_members, load.providers)
        load.claims()
        snapshots.append(store.snapshot())

    book = StoredBook(snapshots[-1])
    assert row_multiset(audit.compare_snapshots(snapshots), "changed_rows") == {0: 15}
    assert book.members.filter("legacy_customer_id = 'p9'").first().member_id == 5
    assert row_multiset(book.claims, "claim_number") == {
        MAX_LENGTH_CLAIM_NUMBER: 2,
        "c7": 1,
        "c8": 1,
    }
    load.claims()
    assert row_multiset(
        store.read(tables.QUARANTINE_TABLES[STG_CLAIM]), "load_name"
    ) == {"full": 6, "May: 2nd": 1}


def test_audits_detect_integrity_violations_and_changed_rows(store):
    parties = [
        {
            "contract_id": 1,
            "member_id": 1,
            "party_role": "INSURED",
            "effective_from": date(2022, 1, 1),
        }
    ] * 2
    store.append(tables.MEMBER, make_table_df(tables.MEMBER, [{"member_id": 1}]))
    store.append(tables.CONTRACT_PARTY, make_table_df(tables.CONTRACT_PARTY, parties))
    initial_snapshot = store.snapshot()
    report_df = audit.build_integrity_report(
        initial_snapshot, [tables.MEMBER, tables.CONTRACT_PARTY, tables.CLAIM]
    )
    assert set(row_multiset(report_df)) == {
        ("member", 1, 0, 0),
        ("contract_party", 2, 2, 1),
        ("claim", 0, 0, 0),
    }
    store.replace(tables.MEMBER, make_table_df(tables.MEMBER, [{"member_id": 2}]))
    assert audit.compare_snapshots(
        [initial_snapshot, store.snapshot()], [tables.MEMBER]
    ).first() == ("member", [1, 1], 1)


def test_csv_staging_round_trip_is_lossless(spark, rough_folder, store, tmp_path):
    inputs = InputTables.in_folder(spark, rough_folder)
    for table in EXTRACTS:
        write_csv(inputs[table], f"{tmp_path}/csv/{table.name}.csv")
    staging.load_staging_tables(f"{tmp_path}/csv", store, multiline=True)
    row_counts = staging.load_staging_tables(f"{tmp_path}/csv", store, multiline=True)
    for table in EXTRACTS:
        assert row_multiset(store.read(table)) == row_multiset(inputs[table])
    assert (
        dict(
            staging.compute_control_totals(store.snapshot())
            .select("table_name", "row_count")
            .collect()
        )
        == row_counts
    )
