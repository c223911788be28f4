"""DuckDB SQL equivalents of the data quality reports."""

from coverlake.plans.quoting.sql import QUOTES
from coverlake.plans.warehouse.sql import BOOK

_UNION = "\nUNION ALL\n"

_UNIQUE_KEYS = {
    "stg_patient": "source_patient_id",
    "stg_provider": "npi",
    "stg_dxcode": "code",
    "stg_claim": "source_claim_id, service_year",
    "stg_claimdx": "source_claim_id, service_year, code, sequence_number",
    "svi_tract": "tract_fips",
    "places_tract": "tract_fips, measure_id, measure_year",
    "aqi_county": "county_name, measure_year",
}

# (child table, foreign key columns, parent table)
_FOREIGN_KEYS = [
    ("stg_patient", "county_fips", "county"),
    ("svi_tract", "county_fips", "county"),
    ("places_tract", "county_fips", "county"),
    ("places_tract", "tract_fips", "svi_tract"),
    ("stg_claim", "source_patient_id", "stg_patient"),
    ("stg_chronic", "source_patient_id", "stg_patient"),
    ("lake_asset", "source_patient_id", "stg_patient"),
    ("stg_claim", "source_provider_id", "stg_provider"),
    ("stg_claimdx", "code", "stg_dxcode"),
    ("stg_chronic", "code", "stg_dxcode"),
    ("stg_claimdx", "source_claim_id, service_year", "stg_claim"),
    ("lake_asset", "source_claim_id, service_year", "stg_claim"),
]

_REQUIRED_COLUMNS = {
    "stg_patient": ["source_patient_id", "last_name", "first_name", "dob"],
    "stg_provider": ["npi", "provider_name"],
    "stg_claim": [
        "source_claim_id",
        "source_patient_id",
        "service_year",
        "claim_date",
        "status",
    ],
    "stg_claimdx": ["source_claim_id", "service_year", "code", "sequence_number"],
    "stg_dxcode": ["code", "is_chronic"],
    "stg_chronic": ["source_patient_id", "code"],
}

_MAX_LENGTHS = {
    "stg_patient": {
        "source_patient_id": 40,
        "last_name": 60,
        "first_name": 60,
        "middle_initial": 1,
        "sex": 1,
        "county_fips": 5,
        "zip5": 5,
        "city": 80,
        "address1": 120,
    },
    "stg_provider": {"source_provider_id": 40, "npi": 10, "provider_name": 160},
    "stg_claim": {
        "source_claim_id": 40,
        "source_patient_id": 40,
        "source_provider_id": 40,
        "status": 20,
    },
    "stg_claimdx": {"source_claim_id": 40, "code": 20},
    "stg_dxcode": {"code": 20, "short_desc": 200, "condition_family": 60},
    "stg_chronic": {"source_patient_id": 40, "code": 20},
}

# (table, column, rule name, violation predicate)
_DOMAIN_RULES = [
    *(
        (table, column, "required", f"{column} IS NULL")
        for table in _REQUIRED_COLUMNS
        for column in _REQUIRED_COLUMNS[table]
    ),
    *(
        (table, name, "length", f"length({name}) > {n}")
        for table in _MAX_LENGTHS
        for name, n in _MAX_LENGTHS[table].items()
    ),
    ("stg_patient", "sex", "label", "sex NOT IN ('M', 'F', 'U')"),
    (
        "stg_claim",
        "status",
        "label",
        "status NOT IN ('SUBMITTED', 'PENDING', 'PAID', 'DENIED')",
    ),
]


def _concat_key_sql(columns: str) -> str:
    return columns.replace(", ", " || '|' || ")


def _column_profile_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, name AS column_name, unnest(value) FROM (UNPIVOT (
        SELECT struct_pack(
            row_count := count(*), null_count := count(*) - count(COLUMNS(*)),
            distinct_count := count(DISTINCT COLUMNS(*)),
            min_value := left(min(COLUMNS(*))::VARCHAR, IF(typeof(min(COLUMNS(*))) = 'TIMESTAMP', 19, 2147483647)),
            max_value := left(max(COLUMNS(*))::VARCHAR, IF(typeof(max(COLUMNS(*))) = 'TIMESTAMP', 19, 2147483647))
        ) FROM {table}) ON COLUMNS(*))"""


CHECK_UNIQUE = _UNION.join(
    f"""SELECT '{table}' AS table_name, {_concat_key_sql(key)} AS key_value, count(*) AS row_count,
        count(DISTINCT t) AS distinct_rows
    FROM {table} t GROUP BY {key} HAVING key_value IS NOT NULL AND count(*) > 1"""
    for table, key in _UNIQUE_KEYS.items()
)

CHECK_FOREIGN_KEYS = _UNION.join(
    f"""SELECT '{child}' AS child_table, '{key.split(",")[0]}' AS child_column, {_concat_key_sql(key)} AS key_value,
        count(*) AS orphan_rows
    FROM {child} ANTI JOIN {parent} USING ({key}) GROUP BY {key} HAVING key_value IS NOT NULL"""
    for child, key, parent in _FOREIGN_KEYS
)

CHECK_DOMAINS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, count(*) AS violations
    FROM {table} WHERE {violation_predicate}"""
    for table, column, rule, violation_predicate in _DOMAIN_RULES
)

TABLE_STATS = _UNION.join(
    map(
        _column_profile_sql,
        ["stg_patient", "stg_claim", "stg_claimdx", "stg_chronic", "places_tract"],
    )
)

# Exact values of the statistics that the approximate profile estimates.
STAGED_COLUMN_STATS = _UNION.join(
    map(
        _column_profile_sql,
        [*_REQUIRED_COLUMNS, "svi_tract", "places_tract", "aqi_county"],
    )
)

CLAIM_RECONCILIATION = f"""WITH {BOOK}
SELECT service_year, count(*) AS staged_rows, count(*) FILTER (reason IS NULL) AS loaded_rows,
       count(*) FILTER (reason = 'DUPLICATE') AS duplicate_rows, count(defect) AS rejected_rows,
       coalesce(sum(billed_amount), 0)::DECIMAL(24,2) AS staged_billed,
       coalesce(sum(billed_amount) FILTER (reason IS NULL), 0)::DECIMAL(24,2) AS loaded_billed,
       coalesce(sum(billed_amount) FILTER (reason = 'DUPLICATE'), 0)::DECIMAL(24,2) AS duplicate_billed,
       coalesce(sum(billed_amount) FILTER (defect IS NOT NULL), 0)::DECIMAL(24,2) AS rejected_billed
FROM judged GROUP BY service_year"""

CLAIM_NUMBER_COLLISIONS = """
SELECT left(source_claim_id, 24) AS claim_number, service_year, count(DISTINCT source_claim_id) AS source_ids,
       count(*) AS staged_rows, count(DISTINCT source_patient_id) AS patients,
       min(source_claim_id) AS lowest_id, max(source_claim_id) AS highest_id
FROM stg_claim WHERE service_year IS NOT NULL GROUP BY 1, 2 HAVING source_ids > 1"""

MEMBER_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT source_patient_id AS a,
           min(source_patient_id) OVER (PARTITION BY last_name, first_name, middle_initial, dob) AS b
    FROM stg_patient
    WHERE source_patient_id IS NOT NULL AND last_name IS NOT NULL AND first_name IS NOT NULL AND dob IS NOT NULL
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(id, label) AS (
    SELECT DISTINCT source_patient_id, source_patient_id FROM stg_patient WHERE source_patient_id IS NOT NULL
    UNION
    SELECT b, label FROM reached JOIN both_ways ON a = id WHERE label < b
)
SELECT id AS source_patient_id, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM reached GROUP BY id"""

RETURNING_APPLICANTS = f"""WITH {BOOK}, {QUOTES},
known AS (SELECT last_name, first_name, dob, count(*) AS n, min(source_patient_id) AS id FROM members GROUP BY ALL)
SELECT application_id, coalesce(n, 0) AS matching_members, id AS legacy_customer_id,
       count(*) OVER person AS applications,
       first_value(application_id) OVER (person ORDER BY submitted_at, application_id) AS first_application_id
FROM quotes LEFT JOIN known USING (last_name, first_name, dob) WHERE reject_reason IS NULL
WINDOW person AS (PARTITION BY last_name, first_name, dob)
QUALIFY matching_members > 0 OR application_id <> first_application_id"""
