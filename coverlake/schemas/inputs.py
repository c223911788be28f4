"""Raw input schemas: counties, the six extracts, the three public-health feeds, applications, plans and lake files.

``NOT NULL``, length limits, allowed values and keys describe the warehouse's constraints. Raw rows may violate
any of them, and the data quality jobs report the violations.
"""

from coverlake.schemas.table import ForeignKey, Table

HOME_STATE_FIPS = "36"
SEXES = ("M", "F", "U")
CLAIM_STATUSES = ("SUBMITTED", "PENDING", "PAID", "DENIED")

# Social vulnerability features allowed in production models, as percentages of a tract's population or households.
PREDICTORS = (
    "ep_pov150",
    "ep_unemp",
    "ep_hburd",
    "ep_nohsdp",
    "ep_uninsur",
    "ep_age65",
    "ep_age17",
    "ep_crowd",
    "ep_noveh",
    "ep_noint",
)
# Minority, limited-English, disability and single-parent percentages: protected attributes or proxies for them.
PROTECTED_ATTRIBUTES = ("ep_minrty", "ep_limeng", "ep_disabl", "ep_sngpnt")
# Chronic conditions that the models predict, and all measures in the prevalence feed.
TARGETS = ("diabetes", "obesity", "bphigh", "chd", "stroke", "copd", "cancer")
PRIMARY_TARGET = "diabetes"
MEASURES = (*TARGETS, "csmoking", "lpa", "sleep")

COUNTY = Table(
    "county",
    """county_id BIGINT NOT NULL, county_fips VARCHAR(5) NOT NULL, county_name VARCHAR(80) NOT NULL,
    state_id BIGINT NOT NULL, state_code VARCHAR(2) NOT NULL, state_fips VARCHAR(2) NOT NULL,
    state_name VARCHAR(80) NOT NULL""",
    identity="county_id",
    key=["county_fips"],
)

_COUNTY_FK = ForeignKey("county", ["county_fips"])
_PATIENT_FK = ForeignKey("stg_patient", ["source_patient_id"])
_CLAIM_FK = ForeignKey("stg_claim", ["source_claim_id", "service_year"])
_DIAGNOSIS_CODE_FK = ForeignKey("stg_dxcode", ["code"])

STG_PATIENT = Table(
    "stg_patient",
    """source_patient_id VARCHAR(40) NOT NULL, last_name VARCHAR(60) NOT NULL, first_name VARCHAR(60) NOT NULL,
    middle_initial VARCHAR(1), dob DATE NOT NULL, sex VARCHAR(1), county_fips VARCHAR(5), zip5 VARCHAR(5),
    city VARCHAR(80), address1 VARCHAR(120), deceased_date DATE""",
    key=["source_patient_id"],
    foreign_keys=[_COUNTY_FK],
    labels={"sex": SEXES},
)

STG_PROVIDER = Table(
    "stg_provider",
    "source_provider_id VARCHAR(40), npi VARCHAR(10) NOT NULL, provider_name VARCHAR(160) NOT NULL",
    key=["npi"],
)

STG_CLAIM = Table(
    "stg_claim",
    """source_claim_id VARCHAR(40) NOT NULL, source_patient_id VARCHAR(40) NOT NULL, source_provider_id VARCHAR(40),
    service_year SMALLINT NOT NULL, claim_date DATE NOT NULL, status VARCHAR(20) NOT NULL,
    billed_amount DECIMAL(14,2), allowed_amount DECIMAL(14,2), paid_amount DECIMAL(14,2),
    received_at TIMESTAMP_NTZ""",
    key=["source_claim_id", "service_year"],
    foreign_keys=[_PATIENT_FK, ForeignKey("stg_provider", ["source_provider_id"])],
    labels={"status": CLAIM_STATUSES},
)

STG_CLAIMDX = Table(
    "stg_claimdx",
    """source_claim_id VARCHAR(40) NOT NULL, service_year SMALLINT NOT NULL, code VARCHAR(20) NOT NULL,
    sequence_number SMALLINT NOT NULL""",
    key=["source_claim_id", "service_year", "code", "sequence_number"],
    foreign_keys=[_CLAIM_FK, _DIAGNOSIS_CODE_FK],
)

STG_DXCODE = Table(
    "stg_dxcode",
    "code VARCHAR(20) NOT NULL, short_desc VARCHAR(200), is_chronic BOOLEAN NOT NULL, condition_family VARCHAR(60)",
    key=["code"],
)

STG_CHRONIC = Table(
    "stg_chronic",
    "source_patient_id VARCHAR(40) NOT NULL, code VARCHAR(20) NOT NULL, onset_date DATE, resolved_date DATE",
    foreign_keys=[_PATIENT_FK, _DIAGNOSIS_CODE_FK],
)

SVI_TRACT = Table(
    "svi_tract",
    "tract_fips STRING, county_fips STRING, county_name STRING, total_pop INT, rpl_themes DECIMAL(14,5), "
    + ", ".join(f"{name} DOUBLE" for name in (*PREDICTORS, *PROTECTED_ATTRIBUTES)),
    key=["tract_fips"],
    foreign_keys=[_COUNTY_FK],
)

PLACES_TRACT = Table(
    "places_tract",
    """tract_fips STRING, county_fips STRING, measure_id STRING, measure_name STRING, unit STRING,
    measure_year SMALLINT, data_value DECIMAL(14,5), total_pop INT""",
    key=["tract_fips", "measure_id", "measure_year"],
    foreign_keys=[_COUNTY_FK, ForeignKey("svi_tract", ["tract_fips"])],
)

AQI_COUNTY = Table(
    "aqi_county",
    """county_name STRING, measure_year SMALLINT, median_aqi INT, max_aqi INT, good_days INT, unhealthy_days INT,
    very_unhealthy_days INT, hazardous_days INT, days_pm25 INT, days_ozone INT""",
    key=["county_name", "measure_year"],
)

APPLICATIONS = Table(
    "applications",
    """application_id BIGINT NOT NULL, submitted_at TIMESTAMP_NTZ NOT NULL, first_name STRING, last_name STRING,
    dob DATE, sex STRING, address STRING, zip5 STRING, plan_id BIGINT NOT NULL""",
    key=["application_id"],
)

PLAN_LIST = Table(
    "plan_list",
    """plan_id BIGINT NOT NULL, plan_name VARCHAR(60) NOT NULL, plan_code VARCHAR(20) NOT NULL,
    series_name VARCHAR(60) NOT NULL""",
    key=["plan_id"],
)

LAKE_ASSET = Table(
    "lake_asset",
    """asset_id BIGINT NOT NULL, asset_class STRING NOT NULL, source_id BIGINT, source_name STRING NOT NULL,
    source_patient_id STRING, source_claim_id STRING, service_year SMALLINT, storage_uri STRING NOT NULL,
    media_type STRING, ingested_at TIMESTAMP_NTZ NOT NULL, parsed_data STRING, file_bytes BINARY""",
    key=["asset_id"],
    foreign_keys=[_PATIENT_FK, _CLAIM_FK],
)

EXTRACTS = (STG_PATIENT, STG_PROVIDER, STG_CLAIM, STG_CLAIMDX, STG_DXCODE, STG_CHRONIC)

FEEDS = {"SVI": SVI_TRACT, "PLACES": PLACES_TRACT, "AQI": AQI_COUNTY}
# Maps column names to feed file headers where the two differ.
FEED_HEADERS = {"measure_year": "year"}
