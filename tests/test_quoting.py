from datetime import date

import pytest

from coverlake.plans.quoting import policies, queries, rating, sql
from coverlake.plans.warehouse import audit
from coverlake.plans.warehouse.load import WarehouseLoad
from coverlake.schemas import warehouse as tables
from coverlake.schemas.inputs import APPLICATIONS, PLAN_LIST
from coverlake.sources.inputs import InputTables
from tests.examples import COUNTIES, PLANS, make_application, make_patient
from tests.failures import FailBeforeCommitStore
from tests.support import (
    assert_valid_surrogate_keys,
    assert_matches_sql,
    row_multiset,
    make_df,
    query,
    make_table_df,
    write_inputs,
)

POLICY_TABLES = [
    tables.MEMBER,
    tables.MEMBER_ADDRESS,
    tables.CONTRACT,
    tables.CONTRACT_PARTY,
    tables.CONTRACT_PREMIUM,
]


def collect_quotes(*overrides):
    applications = [make_application(n, **fields) for n, fields in enumerate(overrides)]
    return rating.quote_applications(
        make_table_df(APPLICATIONS, applications)
    ).collect()


def run_policy_issuance(store, *applications):
    with store.transaction() as transaction:
        return policies.issue_policies(
            transaction, make_table_df(APPLICATIONS, applications)
        )


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        (queries.validate_applications, sql.VALIDATE_APPLICATIONS),
        (queries.resolve_county, sql.RESOLVE_COUNTY),
        (queries.rate_quotes, sql.RATE_QUOTES),
        (queries.rider_advisory, sql.RIDER_ADVISORY),
        (queries.quote_funnel, sql.QUOTE_FUNNEL),
        (queries.plan_sales, sql.PLAN_SALES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_quotes_match_sql(spark, rough_folder, rough_tiers, run, expected):
    assert assert_matches_sql(
        run(spark, rough_folder), rough_folder, expected, county_risk_tier=rough_tiers
    )


@pytest.mark.parametrize(
    ("run", "expected", "generated"),
    [
        (
            queries.issue_policies,
            sql.ISSUE_POLICIES,
            ["member_id", "contract_id", "contract_number"],
        ),
        (
            queries.quote_to_policy,
            sql.QUOTE_TO_POLICY,
            ["member_id", "contract_number"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_issued_policies_match_approved_applications(
    spark, rough_folder, rough_tiers, run, expected, generated
):
    rows = assert_matches_sql(
        run(spark, rough_folder),
        rough_folder,
        expected,
        generated,
        county_risk_tier=rough_tiers,
    )
    issued = [row for row in rows if row["contract_number"] or row["member_id"]]
    eligible_ids = query(rough_folder, sql.ISSUE_POLICIES)["application_id"].to_pylist()
    assert sorted(row["application_id"] for row in issued) == sorted(eligible_ids)
    assert_valid_surrogate_keys(issued, "member_id")
    assert all(
        row["contract_number"] == f"QTE-{row['member_id']:08d}" for row in issued
    )


def test_premiums_and_decisions_at_age_band_boundaries():
    ages = [0, 29, 30, 39, 40, 50, 59, 60, 69, 70]
    quotes = collect_quotes(*({"dob": date(2026 - age, 2, 28)} for age in ages))
    assert [row.age for row in quotes] == ages
    assert [row.monthly_premium for row in quotes] == [
        323,
        323,
        380,
        380,
        475,
        608,
        608,
        798,
        798,
        798,
    ]
    assert all(row.annual_premium == 12 * row.monthly_premium for row in quotes)
    assert [row.decision for row in quotes] == ["APPROVED"] * 9 + ["REFERRED"]


def test_sex_plan_and_location_do_not_affect_premium_or_decision():
    quotes = collect_quotes(
        {},
        {"sex": "M"},
        {"sex": "U"},
        {"plan_id": 9},
        {"zip5": "99999"},
        {"address": None},
    )
    assert {(row.monthly_premium, row.decision) for row in quotes} == {
        (380, "APPROVED")
    }


def test_reject_reason_is_first_failed_validation_rule():
    cases = [
        ({"first_name": "", "zip5": None}, "MISSING_NAME"),
        ({"last_name": None}, "MISSING_NAME"),
        ({"zip5": "", "dob": None}, "MISSING_ZIP"),
        ({"zip5": "100011"}, "BAD_ZIP"),
        ({"dob": date(1919, 12, 31), "sex": "f"}, "BAD_DOB"),
        ({"dob": date(2026, 3, 1)}, "BAD_DOB"),
        ({"sex": None}, "BAD_SEX"),
        ({"first_name": " ", "zip5": "𠮷" * 5, "dob": date(1920, 1, 1)}, None),
    ]
    assert [
        row.reject_reason for row in collect_quotes(*(fields for fields, _ in cases))
    ] == [reason for _, reason in cases]


def test_riders_are_offered_from_risk_tier_three():
    tiers_df = make_df(
        "county_fips STRING, risk_tier INT, diabetes INT, obesity INT",
        [("a", 2, 0, 0), ("b", 3, 0, 0)],
    )
    advisory_df = rating.with_rider_advisory(
        make_df("county_fips STRING", [("a",), ("b",), ("c",), (None,)]), tiers_df
    )
    offers = dict(advisory_df.select("county_fips", "offer_riders").collect())
    assert offers == {"a": False, "b": True, "c": False, None: False}


def test_no_policy_is_issued_without_an_account(store):
    assert (
        run_policy_issuance(store, make_application(1)) == 0
        and store.read(tables.MEMBER).isEmpty()
    )


def test_policy_issuance_is_atomic_and_idempotent(spark, store, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        county=COUNTIES,
        stg_patient=[make_patient("p1"), make_patient("p2")],
        plan_list=PLANS,
    )
    WarehouseLoad(InputTables.in_folder(spark, input_dir), store).ready_to_sell()
    batch = [
        make_application(1),
        make_application(1),
        make_application(2, dob=date(1940, 1, 1)),
        make_application(3, sex="?"),
    ]
    snapshots = [store.snapshot()]
    with pytest.raises(OSError, match="outage"):
        run_policy_issuance(FailBeforeCommitStore(store, tables.CONTRACT_PARTY), *batch)
    snapshots.append(store.snapshot())
    assert [
        run_policy_issuance(store, *batch),
        run_policy_issuance(store, *batch),
        run_policy_issuance(store, *batch, make_application(4, zip5="99999")),
    ] == [1, 0, 1]
    snapshots.append(store.snapshot())

    history = audit.compare_snapshots(snapshots, POLICY_TABLES).collect()
    assert {row.table_name: (*row.row_counts, row.changed_rows) for row in history} == {
        "member": (2, 2, 4, 0),
        "member_address": (0, 0, 1, 0),
        "contract": (2, 2, 4, 0),
        "contract_party": (2, 2, 4, 0),
        "contract_premium": (0, 0, 2, 0),
    }
    assert row_multiset(
        audit.build_integrity_report(snapshots[-1], POLICY_TABLES),
        "orphan_rows",
        "duplicate_keys",
    ) == {(0, 0): 5}
    issued = row_multiset(
        policies.get_issued_policies(snapshots[-1]),
        "application_id",
        "contract_number",
        "city",
    )
    assert set(issued) == {(1, "QTE-00000003", "Ash County"), (4, "QTE-00000004", None)}


def test_unlisted_plan_application_is_reported_and_issued_only_after_plan_is_listed(
    spark, store, tmp_path
):
    inputs = InputTables.in_folder(
        spark, write_inputs(tmp_path, county=COUNTIES, stg_patient=[make_patient("p1")])
    )

    def load_plans(*plans):
        return WarehouseLoad(
            inputs.replacing({PLAN_LIST: make_table_df(PLAN_LIST, plans)}), store
        ).listed_plans()

    WarehouseLoad(inputs, store).covered_members()
    batch = [
        make_application(1),
        make_application(2, plan_id=5),
        make_application(3, plan_id=9),
        make_application(4, plan_id=9, sex="?"),
    ]
    assert run_policy_issuance(store, *batch) == 0
    assert [
        load_plans(*PLANS),
        load_plans(*PLANS),
        run_policy_issuance(store, *batch),
    ] == [2, 0, 2]
    assert row_multiset(
        store.read(tables.UNLISTED_PLAN_APPLICATION), "application_id"
    ) == {1: 1, 2: 1, 3: 1}
    report_df = audit.build_integrity_report(
        store.snapshot(), [tables.CONTRACT, tables.PRODUCT_PLAN]
    )
    assert set(row_multiset(report_df)) == {
        ("contract", 3, 0, 0),
        ("product_plan", 2, 0, 0),
    }
    with pytest.raises(ValueError, match="plan 5 is stored as 0005"):
        load_plans({**PLANS[1], "plan_code": "other"})
