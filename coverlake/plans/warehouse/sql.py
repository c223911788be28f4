"""DuckDB SQL equivalents of the warehouse loads. Surrogate keys are omitted unless their order is deterministic."""

BOOK = """
zips AS (
    SELECT p.zip5, c.* FROM stg_patient p JOIN county c USING (county_fips)
    WHERE p.zip5 <> '00000' AND c.state_fips = '36'
    QUALIFY row_number() OVER (PARTITION BY p.zip5 ORDER BY c.county_id) = 1
),
members AS (
    SELECT * FROM stg_patient
    WHERE source_patient_id IS NOT NULL AND last_name IS NOT NULL AND first_name IS NOT NULL AND dob IS NOT NULL
      AND coalesce(sex, 'U') IN ('M', 'F', 'U')
    QUALIFY row_number() OVER (
        PARTITION BY source_patient_id
        ORDER BY last_name, first_name, middle_initial, dob, sex, county_fips, zip5, city, address1, deceased_date) = 1
),
addresses AS (
    SELECT p.source_patient_id AS legacy_customer_id, p.zip5, coalesce(p.dob, DATE '2000-01-01') AS effective_from,
           p.address1 AS address_line1, p.city, z.county_fips, z.county_name
    FROM stg_patient p JOIN zips z USING (zip5) SEMI JOIN members USING (source_patient_id)
    QUALIFY row_number() OVER (
        PARTITION BY p.source_patient_id, p.zip5, effective_from
        ORDER BY last_name, first_name, middle_initial, dob, sex, p.county_fips, city, address1, deceased_date) = 1
),
accounts AS (
    SELECT county_id, county_fips, county_name || ' Regional Employer Group' AS account_name,
           county_name AS location_city, min(zip5) AS zip5
    FROM zips GROUP BY county_id, county_fips, county_name
),
enrolments AS (
    SELECT DISTINCT source_patient_id, a.*
    FROM stg_patient JOIN accounts a USING (county_fips) SEMI JOIN members USING (source_patient_id)
),
contracts AS (
    SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY source_patient_id ORDER BY county_id) = 1
),
providers AS (
    SELECT npi, min(provider_name) AS provider_name FROM stg_provider
    WHERE npi IS NOT NULL AND provider_name IS NOT NULL GROUP BY npi
),
codes AS (
    SELECT code, short_desc, is_chronic, nullif(d.condition_family, '') AS condition_family FROM stg_dxcode d
    WHERE code IS NOT NULL AND is_chronic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY short_desc, is_chronic, d.condition_family) = 1
),
checked AS (
    SELECT c.*, left(source_claim_id, 24) AS claim_number,
           CASE WHEN source_claim_id IS NULL OR service_year IS NULL OR claim_date IS NULL THEN 'MISSING_FIELD'
                WHEN coalesce(status, '') NOT IN ('SUBMITTED', 'PENDING', 'PAID', 'DENIED') THEN 'BAD_STATUS'
                WHEN m.source_patient_id IS NULL THEN 'UNKNOWN_MEMBER'
                WHEN k.source_patient_id IS NULL THEN 'NO_CONTRACT' END AS defect
    FROM stg_claim c
    LEFT JOIN members m ON m.source_patient_id = c.source_patient_id
    LEFT JOIN contracts k ON k.source_patient_id = c.source_patient_id
),
judged AS (
    SELECT *, coalesce(defect, CASE WHEN row_number() OVER (
        PARTITION BY defect, claim_number, service_year
        ORDER BY received_at, source_claim_id, source_patient_id, source_provider_id, claim_date, status,
                 billed_amount, allowed_amount, paid_amount) > 1 THEN 'DUPLICATE' END) AS reason
    FROM checked
),
claims AS (SELECT *, source_patient_id AS legacy_customer_id FROM judged WHERE reason IS NULL),
provider_claims AS (
    SELECT claims.*, npi FROM claims LEFT JOIN (
        SELECT source_provider_id, min(npi) AS npi FROM stg_provider SEMI JOIN providers USING (npi) GROUP BY 1
    ) USING (source_provider_id)
),
diagnoses AS (
    SELECT DISTINCT c.claim_number, c.service_year, d.code, d.sequence_number, c.legacy_customer_id
    FROM stg_claimdx d
    JOIN claims c ON c.claim_number = left(d.source_claim_id, 24) AND c.service_year = d.service_year
    SEMI JOIN codes USING (code)
    WHERE d.sequence_number IS NOT NULL
),
conditions AS (
    SELECT source_patient_id AS legacy_customer_id, code, onset_date, min(resolved_date) AS resolved_date
    FROM stg_chronic SEMI JOIN members USING (source_patient_id) SEMI JOIN codes USING (code) GROUP BY 1, 2, 3
)"""

# Maps each warehouse table to the relation in BOOK with the same grain and row count.
_ROW_SOURCE_BY_TABLE = {
    "zip_code": "zips",
    "member": "members",
    "member_address": "addresses",
    "provider": "providers",
    "diagnosis_code": "codes",
    "product": "range(1)",
    "product_plan": "range(1)",
    "product_rider": "range(1)",
    "account": "accounts",
    "account_member": "enrolments",
    "contract": "contracts",
    "contract_party": "contracts",
    "claim": "claims",
    "claim_diagnosis": "diagnoses",
    "chronic_condition": "conditions",
}

WAREHOUSE_LOAD = f"WITH {BOOK}\n" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, 0::BIGINT AS orphan_rows, 0::BIGINT AS duplicate_keys
    FROM {relation}"""
    for table, relation in _ROW_SOURCE_BY_TABLE.items()
)

LOAD_ZIP_CODES = f"WITH {BOOK} SELECT zip5, county_id AS primary_county_id, county_fips, state_id FROM zips"

LOAD_MEMBERS = f"""WITH {BOOK}
SELECT source_patient_id AS legacy_customer_id, last_name AS cust_last_name, first_name AS cust_first_name,
       middle_initial AS cust_middle_initial, dob AS cust_dob, sex, deceased_date
FROM members"""

LOAD_ADDRESSES = f"WITH {BOOK} SELECT * FROM addresses"

LOAD_ACCOUNTS = f"""WITH {BOOK}
SELECT county_fips, account_name, 'SYN' AS company_code, location_city, zip5, 'ACTIVE' AS status FROM accounts"""

LOAD_ACCOUNT_MEMBERS = f"""WITH {BOOK}
SELECT source_patient_id AS legacy_customer_id, county_fips, account_name, DATE '2022-01-01' AS effective_from
FROM enrolments"""

LOAD_CONTRACTS = f"""WITH {BOOK}
SELECT source_patient_id AS legacy_customer_id, county_fips, 'NYGHS' AS plan_code, 'NY-GROUP-2022' AS series_name,
       'HEALTH' AS line_of_business, 'ACTIVE' AS status, 'INDIVIDUAL' AS coverage_type, 'GROUP_BILL' AS billing_method,
       450::DECIMAL(12,2) AS modal_premium, 1500::DECIMAL(12,2) AS deductible_amount,
       6000::DECIMAL(12,2) AS oop_maximum, true AS in_force_flag, 'INSURED' AS party_role,
       DATE '2022-01-01' AS effective_date
FROM contracts"""

LOAD_PROVIDERS = f"WITH {BOOK} SELECT *, false AS is_aco FROM providers"

LOAD_DIAGNOSIS_CODES = (
    f"WITH {BOOK} SELECT code, 'SNOMED' AS code_system, * EXCLUDE (code) FROM codes"
)

LOAD_CLAIMS = f"""WITH {BOOK}
SELECT claim_number, service_year, legacy_customer_id, npi, claim_date, status, billed_amount, allowed_amount,
       paid_amount
FROM provider_claims"""

REJECTED_CLAIMS = f"WITH {BOOK} SELECT * EXCLUDE (claim_number, defect) FROM judged WHERE reason IS NOT NULL"

LOAD_CLAIM_DIAGNOSES = f"WITH {BOOK} SELECT * FROM diagnoses"

LOAD_CHRONIC_CONDITIONS = f"""WITH {BOOK}
SELECT *, 1::DECIMAL(4,3) AS confidence, 'SYNTHEA_CONDITIONS' AS derived_from FROM conditions"""

APPEND_NEW_CLAIMS = f"""WITH {BOOK}
SELECT 1 AS batch_no, count(*) AS offered_rows, count(*) FILTER (defect IS NULL) AS loadable_rows,
       count(*) FILTER (reason IS NULL) AS inserted_rows, count(*) FILTER (reason IS NULL) AS total_rows,
       coalesce(sum(billed_amount) FILTER (reason IS NULL), 0)::DECIMAL(24,2) AS total_billed
FROM judged WHERE received_at < '2025-01-01'
UNION ALL
SELECT 2, count(*) FILTER (received_at >= '2024-10-01'),
       count(*) FILTER (received_at >= '2024-10-01' AND defect IS NULL),
       count(*) FILTER (received_at >= '2025-01-01' AND reason IS NULL), count(*) FILTER (reason IS NULL),
       coalesce(sum(billed_amount) FILTER (reason IS NULL), 0)::DECIMAL(24,2)
FROM judged
UNION ALL
SELECT 3, count(*), count(*) FILTER (defect IS NULL), 0, count(*) FILTER (reason IS NULL),
       coalesce(sum(billed_amount) FILTER (reason IS NULL), 0)::DECIMAL(24,2)
FROM judged"""

PARTITION_CLAIMS = f"""WITH {BOOK},
stored AS (
    SELECT *, CASE WHEN service_year BETWEEN 2022 AND 2026 THEN service_year::VARCHAR ELSE 'default' END partition_name
    FROM (SELECT 'claim' AS table_name, claim_number, service_year FROM claims
          UNION ALL SELECT 'claim_diagnosis', claim_number, service_year FROM diagnoses)
),
expected AS (
    SELECT table_name, unnest(['2022', '2023', '2024', '2025', '2026', 'default']) AS partition_name
    FROM (VALUES ('claim'), ('claim_diagnosis')) t(table_name)
)
SELECT table_name, partition_name, count(claim_number) AS row_count,
       count(DISTINCT service_year || '|' || claim_number) AS claims,
       min(service_year) AS min_year, max(service_year) AS max_year
FROM expected LEFT JOIN stored USING (table_name, partition_name) GROUP BY 1, 2"""

ASSIGN_CLAIM_KEYS = """
SELECT *, row_number() OVER (ORDER BY batch_no, service_year, claim_number) AS claim_id FROM (
    SELECT left(source_claim_id, 24) AS claim_number, service_year,
           CASE WHEN min(received_at) < '2025-01-01' THEN 1 ELSE 2 END AS batch_no
    FROM stg_claim WHERE source_claim_id IS NOT NULL AND service_year IS NOT NULL GROUP BY 1, 2)"""
