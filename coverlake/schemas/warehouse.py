"""Normalized warehouse schemas: geography, members, products, contracts, claims and lake documents."""

from coverlake.schemas.inputs import CLAIM_STATUSES, EXTRACTS, SEXES
from coverlake.schemas.table import ForeignKey, Table

_ACCOUNT_FK = ForeignKey("account", ["account_id"])
_CLAIM_FK = ForeignKey("claim", ["claim_id", "service_year"])
_DIAGNOSIS_CODE_FK = ForeignKey("diagnosis_code", ["diagnosis_code_id"])
_CONTRACT_FK = ForeignKey("contract", ["contract_id"])
_MEMBER_FK = ForeignKey("member", ["member_id"])
_PLAN_FK = ForeignKey("product_plan", ["plan_id"])
_RIDER_FK = ForeignKey("product_rider", ["rider_id"])
_ZIP_FK = ForeignKey("zip_code", ["zip_id"])

ZIP_CODE = Table(
    "zip_code",
    "zip_id BIGINT NOT NULL, zip5 VARCHAR(5) NOT NULL, primary_county_id BIGINT, state_id BIGINT NOT NULL",
    identity="zip_id",
    key=["zip5"],
    foreign_keys=[
        ForeignKey("county", ["primary_county_id"], named=["county_id"]),
        ForeignKey("county", ["state_id"]),
    ],
)

MEMBER = Table(
    "member",
    """member_id BIGINT NOT NULL, cust_last_name VARCHAR(60) NOT NULL, cust_first_name VARCHAR(60) NOT NULL,
    cust_middle_initial VARCHAR(1), cust_suffix VARCHAR(10), cust_dob DATE NOT NULL, legacy_customer_id VARCHAR(40),
    ssn_tin_hash VARCHAR(64), sex STRING, email_address VARCHAR(120), preferred_language VARCHAR(40),
    deceased_date DATE, created_at TIMESTAMP NOT NULL""",
    identity="member_id",
    key=["legacy_customer_id"],
    defaults={"created_at": "current_timestamp()"},
    labels={"sex": SEXES},
)

MEMBER_ADDRESS = Table(
    "member_address",
    """address_id BIGINT NOT NULL, member_id BIGINT NOT NULL, address_line1 VARCHAR(120), address_line2 VARCHAR(120),
    city VARCHAR(80), zip_id BIGINT, effective_from DATE NOT NULL, effective_to DATE""",
    identity="address_id",
    key=["member_id", "zip_id", "effective_from"],
    foreign_keys=[_MEMBER_FK, _ZIP_FK],
)

MEMBER_RELATION = Table(
    "member_relation",
    """member_id BIGINT NOT NULL, related_member_id BIGINT NOT NULL, relation STRING NOT NULL,
    effective_from DATE NOT NULL, effective_to DATE""",
    key=["member_id", "related_member_id", "relation", "effective_from"],
    foreign_keys=[
        _MEMBER_FK,
        ForeignKey("member", ["related_member_id"], named=["member_id"]),
    ],
)

PROVIDER = Table(
    "provider",
    """provider_id BIGINT NOT NULL, npi VARCHAR(10) NOT NULL, provider_name VARCHAR(160) NOT NULL,
    taxonomy_code VARCHAR(20), specialty VARCHAR(80), zip_id BIGINT, is_aco BOOLEAN NOT NULL""",
    identity="provider_id",
    key=["npi"],
    foreign_keys=[_ZIP_FK],
    defaults={"is_aco": "false"},
)

DIAGNOSIS_CODE = Table(
    "diagnosis_code",
    """diagnosis_code_id BIGINT NOT NULL, code_system STRING NOT NULL, code VARCHAR(20) NOT NULL,
    short_desc VARCHAR(200), long_desc VARCHAR(500), is_chronic BOOLEAN NOT NULL, condition_family VARCHAR(60)""",
    identity="diagnosis_code_id",
    key=["code_system", "code"],
    defaults={"is_chronic": "false"},
)

PRODUCT = Table(
    "product",
    "product_id BIGINT NOT NULL, line_of_business VARCHAR(40) NOT NULL, description VARCHAR(200)",
    identity="product_id",
    key=["line_of_business"],
)

PRODUCT_PLAN = Table(
    "product_plan",
    """plan_id BIGINT NOT NULL, product_id BIGINT NOT NULL, series_name VARCHAR(60) NOT NULL,
    plan_name VARCHAR(60) NOT NULL, plan_code VARCHAR(20), description VARCHAR(200),
    ratebook_location_code VARCHAR(20), is_listed BOOLEAN NOT NULL""",
    identity="plan_id",
    foreign_keys=[ForeignKey("product", ["product_id"])],
    defaults={"is_listed": "false"},
)

PRODUCT_RIDER = Table(
    "product_rider",
    """rider_id BIGINT NOT NULL, plan_id BIGINT NOT NULL, rider_name VARCHAR(60) NOT NULL, description VARCHAR(200),
    annualized_premium DECIMAL(12,2)""",
    identity="rider_id",
    key=["plan_id", "rider_name"],
    foreign_keys=[_PLAN_FK],
)

ACCOUNT = Table(
    "account",
    """account_id BIGINT NOT NULL, account_name VARCHAR(120) NOT NULL, account_name2 VARCHAR(120),
    company_code VARCHAR(10) NOT NULL, tax_id_number VARCHAR(20), group_number VARCHAR(20),
    location_address1 VARCHAR(120), location_city VARCHAR(80), zip_id BIGINT, county_id BIGINT,
    number_of_employees INT, sic_code VARCHAR(8), industry_description VARCHAR(160), status STRING NOT NULL,
    status_date DATE, plan_year_start_date DATE, plan_year_end_date DATE, annualized_premium DECIMAL(14,2),
    total_policy_count INT""",
    identity="account_id",
    key=["company_code", "county_id"],
    foreign_keys=[_ZIP_FK, ForeignKey("county", ["county_id"])],
    defaults={"status": "'ACTIVE'"},
)

ACCOUNT_MEMBER = Table(
    "account_member",
    """account_id BIGINT NOT NULL, member_id BIGINT NOT NULL, effective_from DATE NOT NULL, effective_to DATE,
    department_name VARCHAR(80)""",
    key=["account_id", "member_id", "effective_from"],
    foreign_keys=[_ACCOUNT_FK, _MEMBER_FK],
)

CONTRACT = Table(
    "contract",
    """contract_id BIGINT NOT NULL, contract_number VARCHAR(24) NOT NULL, plan_id BIGINT NOT NULL,
    account_id BIGINT NOT NULL, status STRING NOT NULL, coverage_type VARCHAR(40), billing_method VARCHAR(40),
    modal_premium DECIMAL(12,2), effective_date DATE NOT NULL, expiration_date DATE, in_force_flag BOOLEAN NOT NULL,
    deductible_amount DECIMAL(12,2), oop_maximum DECIMAL(12,2)""",
    identity="contract_id",
    key=["contract_number"],
    foreign_keys=[_PLAN_FK, _ACCOUNT_FK],
    defaults={"status": "'ACTIVE'", "in_force_flag": "true"},
)

CONTRACT_PARTY = Table(
    "contract_party",
    """contract_id BIGINT NOT NULL, member_id BIGINT NOT NULL, party_role STRING NOT NULL,
    effective_from DATE NOT NULL, effective_to DATE""",
    key=["contract_id", "member_id", "party_role", "effective_from"],
    foreign_keys=[_CONTRACT_FK, _MEMBER_FK],
)

CONTRACT_BENEFIT = Table(
    "contract_benefit",
    "contract_id BIGINT NOT NULL, rider_id BIGINT NOT NULL, policy_count_contribution DECIMAL(6,3)",
    key=["contract_id", "rider_id"],
    foreign_keys=[_CONTRACT_FK, _RIDER_FK],
)

CONTRACT_PREMIUM = Table(
    "contract_premium",
    """premium_id BIGINT NOT NULL, contract_id BIGINT NOT NULL, rider_id BIGINT, premium_code VARCHAR(20),
    annualized_premium DECIMAL(12,2), process_date DATE, app_sign_date DATE""",
    identity="premium_id",
    foreign_keys=[_CONTRACT_FK, _RIDER_FK],
)

# Maps applications to issued policies. Makes issuance idempotent when an application is redelivered.
ISSUED_APPLICATION = Table(
    "issued_application",
    "application_id BIGINT NOT NULL, member_id BIGINT NOT NULL, contract_id BIGINT NOT NULL",
    key=["application_id"],
    foreign_keys=[_MEMBER_FK, _CONTRACT_FK],
)

# Approved applications with no policy issued, because the selected plan was not on the plan list at the time.
UNLISTED_PLAN_APPLICATION = Table(
    "unlisted_plan_application",
    "application_id BIGINT NOT NULL, plan_id BIGINT NOT NULL, submitted_at TIMESTAMP_NTZ NOT NULL",
    key=["application_id"],
)

# The last four columns identify the source submission, so late-arriving submissions can be ranked against it.
CLAIM = Table(
    "claim",
    """claim_id BIGINT NOT NULL, service_year SMALLINT NOT NULL, claim_number VARCHAR(24) NOT NULL,
    contract_id BIGINT NOT NULL, member_id BIGINT NOT NULL, provider_id BIGINT, claim_date DATE NOT NULL,
    admission_date DATE, discharge_date DATE, settlement_date DATE, status STRING NOT NULL,
    billed_amount DECIMAL(14,2), allowed_amount DECIMAL(14,2), paid_amount DECIMAL(14,2),
    is_readmission BOOLEAN NOT NULL, source_claim_id STRING, source_patient_id STRING, source_provider_id STRING,
    received_at TIMESTAMP_NTZ""",
    identity="claim_id",
    key=["claim_number", "service_year"],
    foreign_keys=[_CONTRACT_FK, _MEMBER_FK, ForeignKey("provider", ["provider_id"])],
    partition_by="service_year",
    sort_by=["member_id", "claim_date"],
    defaults={"status": "'SUBMITTED'", "is_readmission": "false"},
    labels={"status": CLAIM_STATUSES},
)

CLAIM_LINE = Table(
    "claim_line",
    """claim_line_id BIGINT NOT NULL, claim_id BIGINT NOT NULL, service_year SMALLINT NOT NULL,
    line_number SMALLINT NOT NULL, procedure_system STRING, procedure_code VARCHAR(12), revenue_code VARCHAR(8),
    service_from DATE, service_to DATE, units DECIMAL(10,2), billed_amount DECIMAL(14,2),
    allowed_amount DECIMAL(14,2), paid_amount DECIMAL(14,2), place_of_service VARCHAR(8)""",
    identity="claim_line_id",
    key=["claim_id", "line_number", "service_year"],
    foreign_keys=[_CLAIM_FK],
    partition_by="service_year",
)

CLAIM_DIAGNOSIS = Table(
    "claim_diagnosis",
    """claim_id BIGINT NOT NULL, service_year SMALLINT NOT NULL, diagnosis_code_id BIGINT NOT NULL,
    sequence_number SMALLINT NOT NULL, poa_indicator VARCHAR(1)""",
    key=["claim_id", "diagnosis_code_id", "sequence_number", "service_year"],
    foreign_keys=[_CLAIM_FK, _DIAGNOSIS_CODE_FK],
    partition_by="service_year",
    sort_by=["diagnosis_code_id", "claim_id"],
)

CHRONIC_CONDITION = Table(
    "chronic_condition",
    """condition_id BIGINT NOT NULL, member_id BIGINT NOT NULL, diagnosis_code_id BIGINT NOT NULL, onset_date DATE,
    resolved_date DATE, confidence DECIMAL(4,3), derived_from VARCHAR(40), asserted_at TIMESTAMP NOT NULL""",
    identity="condition_id",
    key=["member_id", "diagnosis_code_id", "onset_date"],
    foreign_keys=[_MEMBER_FK, _DIAGNOSIS_CODE_FK],
    defaults={"asserted_at": "current_timestamp()"},
)

CLINICAL_OBSERVATION = Table(
    "clinical_observation",
    """observation_id BIGINT NOT NULL, member_id BIGINT NOT NULL, observed_at TIMESTAMP_NTZ NOT NULL,
    code_system STRING, code VARCHAR(20), display_name VARCHAR(120), value_numeric DECIMAL(14,4),
    value_text VARCHAR(200), unit VARCHAR(30), is_abnormal BOOLEAN, source_system VARCHAR(60),
    storage_uri VARCHAR(600), is_current BOOLEAN""",
    identity="observation_id",
    key=["member_id", "storage_uri", "code", "value_numeric", "unit", "is_abnormal"],
    foreign_keys=[_MEMBER_FK],
)

DATA_SOURCE_CATALOG = Table(
    "data_source_catalog",
    """source_id BIGINT NOT NULL, source_name VARCHAR(80) NOT NULL, source_url VARCHAR(400), publisher VARCHAR(120),
    license VARCHAR(120), lake_zone VARCHAR(10) NOT NULL, lake_path VARCHAR(400), grain VARCHAR(120),
    refresh_cadence VARCHAR(40), row_count BIGINT, contains_phi BOOLEAN NOT NULL, quality_status STRING NOT NULL,
    steward VARCHAR(80), last_ingested_at TIMESTAMP_NTZ, notes STRING""",
    identity="source_id",
    defaults={
        "lake_zone": "'bronze'",
        "contains_phi": "false",
        "quality_status": "'RAW'",
    },
)

# The last three columns hold the file's source keys, so it can be linked to a late-arriving member or claim.
UNSTRUCTURED_ASSET = Table(
    "unstructured_asset",
    """asset_id BIGINT NOT NULL, asset_class STRING NOT NULL, source_id BIGINT NOT NULL, member_id BIGINT,
    contract_id BIGINT, claim_id BIGINT, service_year SMALLINT, storage_uri VARCHAR(600) NOT NULL,
    media_type VARCHAR(60), byte_size BIGINT, checksum_sha256 VARCHAR(64), captured_at TIMESTAMP_NTZ,
    ingested_at TIMESTAMP_NTZ NOT NULL, retention_class VARCHAR(20) NOT NULL, contains_phi BOOLEAN NOT NULL,
    lineage_batch_id VARCHAR(60), parsed_data VARIANT, source_patient_id STRING, source_claim_id STRING,
    source_service_year SMALLINT""",
    key=["asset_id"],
    foreign_keys=[
        ForeignKey("data_source_catalog", ["source_id"]),
        _MEMBER_FK,
        _CONTRACT_FK,
        _CLAIM_FK,
    ],
    defaults={
        "ingested_at": "localtimestamp()",
        "retention_class": "'STANDARD'",
        "contains_phi": "false",
    },
)

# Tables populated by loading the six extracts.
LOADED_TABLES = (
    ZIP_CODE,
    MEMBER,
    MEMBER_ADDRESS,
    PROVIDER,
    DIAGNOSIS_CODE,
    PRODUCT,
    PRODUCT_PLAN,
    PRODUCT_RIDER,
    ACCOUNT,
    ACCOUNT_MEMBER,
    CONTRACT,
    CONTRACT_PARTY,
    CLAIM,
    CLAIM_DIAGNOSIS,
    CHRONIC_CONDITION,
)

ALL_TABLES = (
    *LOADED_TABLES,
    MEMBER_RELATION,
    CONTRACT_BENEFIT,
    CONTRACT_PREMIUM,
    ISSUED_APPLICATION,
    UNLISTED_PLAN_APPLICATION,
    CLAIM_LINE,
    CLINICAL_OBSERVATION,
    DATA_SOURCE_CATALOG,
    UNSTRUCTURED_ASSET,
)

# Rejected rows from each extract, as staged. A load overwrites only its own load_name partition.
QUARANTINE_TABLES = {
    extract: Table(
        f"quarantine_{extract.name}",
        f"{extract.ddl}, reason STRING, load_name STRING",
        partition_by="load_name",
    )
    for extract in EXTRACTS
}

TABLE_STATISTICS = Table("table_statistics")
