"""DuckDB SQL for the quote and policy queries, without generated keys. Tiers are read from ``county_risk_tier``."""

from coverlake.plans.warehouse.sql import BOOK

QUOTES = """
validated AS (
    SELECT DISTINCT *, submitted_at::DATE AS quote_date,
           CASE WHEN coalesce(first_name, '') = '' OR coalesce(last_name, '') = '' THEN 'MISSING_NAME'
                WHEN coalesce(zip5, '') = '' THEN 'MISSING_ZIP'
                WHEN length(zip5) > 5 THEN 'BAD_ZIP'
                WHEN dob IS NULL OR dob < DATE '1920-01-01' OR dob > submitted_at::DATE THEN 'BAD_DOB'
                WHEN coalesce(sex, '') NOT IN ('M', 'F', 'U') THEN 'BAD_SEX' END AS reject_reason
    FROM applications
),
aged AS (
    SELECT *, CASE WHEN reject_reason IS NULL THEN
        (strftime(quote_date, '%Y%m%d')::INT - strftime(dob, '%Y%m%d')::INT) // 10000 END AS age
    FROM validated
),
bands(from_age, to_age, age_factor) AS (
    VALUES (0, 29, 0.85), (30, 39, 1.00), (40, 49, 1.25), (50, 59, 1.60), (60, 9999, 2.10)
),
quotes AS (
    SELECT aged.*, age_factor, (380 * age_factor)::DECIMAL(12,2) AS monthly_premium,
           (4560 * age_factor)::DECIMAL(12,2) AS annual_premium,
           CASE WHEN age < 70 THEN 'APPROVED' WHEN age >= 70 THEN 'REFERRED' ELSE 'REJECTED' END AS decision
    FROM aged LEFT JOIN bands ON age BETWEEN from_age AND to_age
)"""

QUOTES_WITH_COUNTY = (
    f"{BOOK}, {QUOTES}, located AS (SELECT * FROM quotes LEFT JOIN zips USING (zip5))"
)

VALIDATE_APPLICATIONS = f"""WITH {QUOTES}
SELECT application_id, reject_reason IS NULL AS is_valid, reject_reason FROM quotes"""

RESOLVE_COUNTY = f"""WITH {QUOTES_WITH_COUNTY}
SELECT application_id, zip5, county_id IS NOT NULL AS resolved, county_id, county_fips, county_name, state_code
FROM located"""

RATE_QUOTES = f"""WITH {QUOTES}
SELECT application_id, quote_date, age, age_factor, monthly_premium, annual_premium, decision
FROM quotes WHERE reject_reason IS NULL"""

RIDER_ADVISORY = f"""WITH {QUOTES_WITH_COUNTY}
SELECT application_id, county_fips, located.county_name, risk_tier, diabetes, obesity,
       coalesce(risk_tier, 0) >= 3 AS offer_riders
FROM located LEFT JOIN county_risk_tier USING (county_fips) WHERE reject_reason IS NULL"""

QUOTE_FUNNEL = f"""WITH {QUOTES_WITH_COUNTY}
SELECT date_trunc('month', quote_date)::DATE AS quote_month, county_fips, count(*) AS submitted,
       count(reject_reason) AS rejected, count(*) FILTER (decision = 'REFERRED') AS referred,
       count(*) FILTER (decision = 'APPROVED') AS approved,
       coalesce(sum(annual_premium) FILTER (decision = 'APPROVED'), 0)::DECIMAL(22,2) AS annual_premium
FROM located GROUP BY 1, 2"""

ISSUE_POLICIES = f"""WITH {QUOTES_WITH_COUNTY}
SELECT application_id, last_name, first_name, dob, sex, IF(county_id IS NULL, NULL, address) AS address_line1,
       county_name AS city, IF(county_id IS NULL, NULL, zip5) AS zip5, plan_id,
       (SELECT arg_min(account_name, county_id) FROM accounts) AS account_name, 'ACTIVE' AS status,
       'INDIVIDUAL' AS coverage_type, 'DIRECT_BILL' AS billing_method, true AS in_force_flag,
       monthly_premium AS modal_premium, annual_premium AS annualized_premium, 'BASE' AS premium_code,
       'INSURED' AS party_role, quote_date AS effective_date
FROM located SEMI JOIN plan_list USING (plan_id) WHERE decision = 'APPROVED' AND EXISTS (FROM accounts)"""

QUOTE_TO_POLICY = f"""WITH {QUOTES_WITH_COUNTY}
SELECT application_id, decision, reject_reason, county_fips, risk_tier, coalesce(risk_tier, 0) >= 3 AS offer_riders,
       age, monthly_premium
FROM located LEFT JOIN county_risk_tier USING (county_fips) WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT application_id, decision, reject_reason FROM located WHERE reject_reason IS NOT NULL"""

PLAN_SALES = f"""WITH {QUOTES}
SELECT plan_id, plan_name, plan_name IS NOT NULL AS known_plan, count(quotes.application_id) AS submitted,
       count(*) FILTER (decision = 'APPROVED') AS approved, count(modal_premium) AS policies,
       coalesce(sum(modal_premium), 0)::DECIMAL(22,2) AS monthly_premium,
       coalesce(sum(annualized_premium), 0)::DECIMAL(22,2) AS annual_premium
FROM quotes LEFT JOIN (SELECT * EXCLUDE (plan_id) FROM ({ISSUE_POLICIES})) USING (application_id)
FULL JOIN plan_list USING (plan_id) GROUP BY 1, 2"""
