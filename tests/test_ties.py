"""Test tie-breaking on small, random, low-cardinality tables where nearly every row has a tie or a key collision.

All test data is synthetic.
"""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from coverlake.plans.indicators import queries as indicators
from coverlake.plans.indicators import sql as indicator_sql
from coverlake.plans.lake import queries as lake
from coverlake.plans.lake import sql as lake_sql
from coverlake.plans.quality import queries as quality
from coverlake.plans.quality import sql as quality_sql
from coverlake.plans.reports import queries as reports
from coverlake.plans.reports import sql as report_sql
from coverlake.plans.study import queries as study
from coverlake.plans.study import sql as study_sql
from coverlake.plans.warehouse import queries as warehouse
from coverlake.plans.warehouse import sql as warehouse_sql
from coverlake.schemas.inputs import EXTRACTS, FEEDS, LAKE_ASSET
from tests.examples import COUNTIES
from tests.roughen import NON_NULL_COLUMNS
from tests.support import assert_matches_sql, write_inputs

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = ["", " ", "a", "A", "a|b", "Ｚ", "𠮷"]
MAX_LENGTH_CLAIM_NUMBER = "𠮷" * 24

VALUES_BY_TYPE = {
    "string": TEXTS,
    "short": [2024, 2025, 2025, -999],
    "integer": [0, 1, 3, -1, -999],
    "decimal": [Decimal(text) for text in ("0.01", "0.10", "1", "-2.55", "-999")],
    "double": [1.0, 2.5, 0.0, -0.0, float("nan"), -999.0],
    "boolean": [True, True, False],
    "date": [date(2025, 1, 1), date(2026, 7, 1), date(2026, 7, 2)],
    "timestamp_ntz": [
        datetime(2024, 12, 31, 23, 59, 59),
        datetime(2025, 1, 1),
        datetime(2026, 1, 1),
    ],
    "binary": [b"", b"\n", b"a\nb\n"],
}

VALUES_BY_COLUMN = {
    "source_patient_id": [*TEXTS, *"pqrstuvw"],
    "source_claim_id": [
        MAX_LENGTH_CLAIM_NUMBER,
        MAX_LENGTH_CLAIM_NUMBER + "a",
        MAX_LENGTH_CLAIM_NUMBER + "b",
        *TEXTS,
        *"cdefghijk",
    ],
    "county_fips": [row["county_fips"] for row in COUNTIES] + [""],
    "county_name": ["Ash", "Birch", "Ash County"],
    "zip5": ["00000", *TEXTS, *"0123456789"],
    "sex": ["M", "F", "U", "x"],
    "status": ["PAID", "DENIED", "PENDING", "paid"],
    "measure_id": [
        "DIABETES",
        "diabetes",
        "CHD ",
        "SVI_OVERALL",
        "AQI_UNHEALTHY_DAYS",
        "",
    ],
    "condition_family": ["DIABETES", "CHD", "diabetes", "", " "],
}


@pytest.fixture(scope="module")
def tied_folder(tmp_path_factory):
    rng = random.Random(0)

    def generate_value(table, field):
        if (
            field.name not in NON_NULL_COLUMNS.get(table.name, ())
            and rng.random() < 0.1
        ):
            return None
        return rng.choice(
            VALUES_BY_COLUMN.get(field.name)
            or VALUES_BY_TYPE.get(field.dataType.typeName(), [1, 2, 3])
        )

    def generate_rows(table):
        base_rows = [
            {field.name: generate_value(table, field) for field in table.schema}
            for _ in range(100)
        ]
        return base_rows + rng.choices(base_rows, k=20)

    tables = {
        table.name: generate_rows(table) for table in (*EXTRACTS, *FEEDS.values())
    }
    assets = [{**row, "asset_id": n} for n, row in enumerate(generate_rows(LAKE_ASSET))]
    return write_inputs(
        tmp_path_factory.mktemp("ties"), county=COUNTIES, lake_asset=assets, **tables
    )


@pytest.mark.parametrize(
    ("run", "expected", "generated"),
    [
        (warehouse.load_members, warehouse_sql.LOAD_MEMBERS, ["member_id"]),
        (warehouse.load_addresses, warehouse_sql.LOAD_ADDRESSES, ["address_id"]),
        (warehouse.rejected_claims, warehouse_sql.REJECTED_CLAIMS, []),
        (quality.check_unique, quality_sql.CHECK_UNIQUE, []),
        (quality.check_foreign_keys, quality_sql.CHECK_FOREIGN_KEYS, []),
        (quality.claim_reconciliation, quality_sql.CLAIM_RECONCILIATION, []),
        (lake.detect_changes, lake_sql.DETECT_CHANGES, []),
        (lake.upsert_fingerprints, lake_sql.UPSERT_FINGERPRINTS, []),
        (indicators.county_risk_profile, indicator_sql.COUNTY_RISK_PROFILE, []),
        (indicators.indicator_trends, indicator_sql.INDICATOR_TRENDS, []),
        (study.tract_features, study_sql.TRACT_FEATURES, []),
        (reports.latest_member_claims, report_sql.LATEST_MEMBER_CLAIMS, []),
        (reports.provider_claim_totals, report_sql.PROVIDER_CLAIM_TOTALS, []),
        (
            reports.member_vs_public_prevalence,
            report_sql.MEMBER_VS_PUBLIC_PREVALENCE,
            [],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_tie_breaking_matches_sql(spark, tied_folder, run, expected, generated):
    assert assert_matches_sql(run(spark, tied_folder), tied_folder, expected, generated)
