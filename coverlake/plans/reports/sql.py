"""DuckDB SQL versions of the reports. Risk tiers are read from the ``county_risk_tier`` table."""

from coverlake.plans.indicators.sql import INDICATORS, rounded_ratio
from coverlake.plans.quoting.sql import QUOTES
from coverlake.plans.warehouse.sql import BOOK

_ADDRESS_CLAIMS = """
address_claims AS (
    SELECT * FROM addresses LEFT JOIN (FROM claims WHERE service_year = 2025) USING (legacy_customer_id)
)"""


def _sum_amounts_sql(*columns: str) -> str:
    return ", ".join(
        f"coalesce(sum({name}), 0)::DECIMAL(24,2) AS {name}" for name in columns
    )


TIER_EXPOSURE = f"""WITH {BOOK}, {_ADDRESS_CLAIMS}
SELECT risk_tier, count(DISTINCT legacy_customer_id) AS members, count(claim_number) AS claims_2025,
       {rounded_ratio("sum(diabetes)", "count(diabetes)", 1)}::DECIMAL(14,1) AS tier_diabetes_pct
FROM address_claims JOIN county_risk_tier USING (county_fips) GROUP BY risk_tier"""

COUNTY_EXPOSURE = f"""WITH {BOOK}, {INDICATORS}, {_ADDRESS_CLAIMS}
SELECT county_fips, profiles.county_name, count(DISTINCT legacy_customer_id) AS members,
       count(claim_number) AS claims_2025, coalesce(sum(paid_amount), 0)::DECIMAL(24,2) AS paid_2025,
       diabetes_pct, svi_overall, aqi_median
FROM address_claims JOIN profiles USING (county_fips) GROUP BY ALL"""

MEMBER_VS_PUBLIC_PREVALENCE = f"""WITH {BOOK}, {INDICATORS},
residents AS (
    SELECT DISTINCT legacy_customer_id, addresses.county_fips,
           unnest(['DIABETES', 'OBESITY', 'BPHIGH', 'CHD', 'STROKE', 'COPD', 'CANCER']) AS measure_id
    FROM addresses JOIN members ON source_patient_id = legacy_customer_id
    WHERE coalesce(deceased_date > DATE '2026-07-01', true)
),
ill AS (
    SELECT DISTINCT legacy_customer_id, condition_family AS measure_id, true AS has_it
    FROM conditions JOIN codes USING (code)
    WHERE is_chronic AND coalesce(onset_date <= DATE '2026-07-01', true)
      AND coalesce(resolved_date > DATE '2026-07-01', true)
),
published AS (
    SELECT county_fips, indicator_code AS measure_id, arg_max(value_numeric, measure_year) AS public_pct
    FROM places_values JOIN county USING (county_id) WHERE value_numeric IS NOT NULL GROUP BY 1, 2
)
SELECT county_fips, measure_id, count(*) AS members, count(has_it) AS affected,
       {rounded_ratio("100 * count(has_it)", "count(*)", 2)}::DECIMAL(5,2) AS member_pct, public_pct
FROM residents LEFT JOIN ill USING (legacy_customer_id, measure_id) LEFT JOIN published USING (county_fips, measure_id)
GROUP BY county_fips, measure_id, public_pct"""

ACTIVE_BOOK = f"""WITH {BOOK}, {QUOTES},
in_force AS (
    SELECT county_id, DATE '2022-01-01' AS effective_date, 450 AS premium FROM contracts
    UNION ALL
    SELECT (SELECT min(county_id) FROM accounts), quote_date, monthly_premium
    FROM quotes SEMI JOIN plan_list USING (plan_id)
    WHERE decision = 'APPROVED' AND quote_date <= DATE '2025-12-31'
)
SELECT county_fips, effective_date, account_name, zip5, count(*) AS contracts,
       sum(premium)::DECIMAL(22,2) AS monthly_premium
FROM in_force JOIN accounts USING (county_id) GROUP BY ALL"""

ACCOUNT_LOSS_RATIO = f"""WITH {BOOK},
months AS (
    SELECT contracts.county_fips, account_name, deceased_date,
           unnest(generate_series(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS first_day
    FROM contracts JOIN members USING (source_patient_id)
),
earned AS (
    SELECT county_fips, year(first_day)::SMALLINT AS service_year, account_name,
           count(*) FILTER (coalesce(deceased_date >= first_day, true)) AS member_months,
           (450 * member_months)::DECIMAL(24,2) AS earned_premium
    FROM months GROUP BY 1, 2, 3
),
totals AS (
    SELECT earned.*, count(claim_number) AS claims, {_sum_amounts_sql("paid_amount")}
    FROM earned LEFT JOIN (FROM claims JOIN contracts USING (source_patient_id)) USING (county_fips, service_year)
    GROUP BY ALL
)
SELECT *, {rounded_ratio("paid_amount", "earned_premium", 4)}::DECIMAL(24,4) AS loss_ratio FROM totals"""

MEMBER_YEAR_CLAIMS = f"""WITH {BOOK}
SELECT source_patient_id AS legacy_customer_id, count(claim_number) AS claims,
       {_sum_amounts_sql("billed_amount", "allowed_amount", "paid_amount")}, max(claim_date) AS last_claim_date
FROM members LEFT JOIN (FROM claims WHERE service_year = 2025) USING (source_patient_id) GROUP BY 1"""

LATEST_MEMBER_CLAIMS = f"""WITH {BOOK}
SELECT legacy_customer_id,
       row_number() OVER (member ORDER BY claim_date DESC, claim_number, service_year)::INT AS recency,
       claim_number, service_year, claim_date, status, paid_amount, count(*) OVER member AS member_claims
FROM claims WINDOW member AS (PARTITION BY legacy_customer_id) QUALIFY recency <= 5"""

PROVIDER_CLAIM_TOTALS = f"""WITH {BOOK}
SELECT npi, service_year, provider_name, count(*) AS claims, count(*) FILTER (status = 'DENIED') AS denied_claims,
       count(DISTINCT legacy_customer_id) AS members, {_sum_amounts_sql("billed_amount", "allowed_amount", "paid_amount")}
FROM provider_claims LEFT JOIN providers USING (npi) GROUP BY 1, 2, 3"""

CONDITION_CLAIM_BURDEN = f"""WITH {BOOK},
families AS (
    SELECT DISTINCT claim_number, service_year, condition_family FROM diagnoses JOIN codes USING (code)
    WHERE is_chronic AND condition_family IS NOT NULL
)
SELECT condition_family, service_year, count(*) AS claims, count(DISTINCT legacy_customer_id) AS members,
       {_sum_amounts_sql("billed_amount", "paid_amount")}
FROM families JOIN claims USING (claim_number, service_year) GROUP BY 1, 2"""

# Exact distinct counts that the sketches approximate.
MEMBERS_PER_DIAGNOSIS = f"""WITH {BOOK}
SELECT code, service_year, count(*) AS diagnosis_rows, count(DISTINCT legacy_customer_id) AS members
FROM diagnoses GROUP BY GROUPING SETS ((code, service_year), (code))"""
