import pytest

from coverlake.plans.quality import identity, queries, sql
from coverlake.schemas.inputs import STG_PATIENT
from tests.examples import make_patient
from tests.support import assert_matches_sql, row_multiset, query, make_table_df


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        (queries.check_unique, sql.CHECK_UNIQUE),
        (queries.check_foreign_keys, sql.CHECK_FOREIGN_KEYS),
        (queries.check_domains, sql.CHECK_DOMAINS),
        (queries.table_stats, sql.TABLE_STATS),
        (queries.claim_reconciliation, sql.CLAIM_RECONCILIATION),
        (queries.claim_number_collisions, sql.CLAIM_NUMBER_COLLISIONS),
        (queries.member_identity_groups, sql.MEMBER_IDENTITY_GROUPS),
        (queries.returning_applicants, sql.RETURNING_APPLICANTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_match_sql(spark, rough_folder, run, expected):
    assert assert_matches_sql(run(spark, rough_folder), rough_folder, expected)


def test_approx_distinct_counts_are_within_five_percent(spark, rough_folder):
    approx_stats = {
        row[:2]: row
        for row in queries.approx_table_stats(spark, rough_folder).collect()
    }
    exact_stats = query(rough_folder, sql.STAGED_COLUMN_STATS).to_pylist()
    assert len(approx_stats) == len(exact_stats)
    for expected in exact_stats:
        actual = approx_stats[expected["table_name"], expected["column_name"]]
        assert (actual.row_count, actual.null_count) == (
            expected["row_count"],
            expected["null_count"],
        )
        assert actual.approx_distinct == pytest.approx(
            expected["distinct_count"], rel=0.05, abs=2
        )


def test_identity_resolution_links_name_changes_but_does_not_match_nulls():
    patients = [
        make_patient("c", last_name="Oak"),
        make_patient("b", last_name="Oak"),
        make_patient("b", last_name="Elm"),
        make_patient("a", last_name="Elm"),
        make_patient("other initial", last_name="Elm", middle_initial=""),
        make_patient("other case", last_name="ELM"),
        make_patient(None, last_name="Elm"),
        make_patient("undated 1", last_name="Elm", dob=None),
        make_patient("undated 2", last_name="Elm", dob=None),
    ]
    singletons = {
        (patient_id, patient_id, 1)
        for patient_id in ("other initial", "other case", "undated 1", "undated 2")
    }
    assert set(
        row_multiset(
            identity.resolve_identity_groups(make_table_df(STG_PATIENT, patients))
        )
    ) == singletons | {(patient_id, "a", 3) for patient_id in "abc"}
