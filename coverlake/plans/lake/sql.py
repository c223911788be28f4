"""DuckDB SQL equivalents of the lake jobs."""

from coverlake.plans.warehouse.sql import BOOK

DELIVERIES = """
deliveries AS (
    SELECT * EXCLUDE (file_bytes), sha256(file_bytes) AS checksum_sha256, octet_length(file_bytes) AS byte_size,
           greatest(len([byte FOR byte IN regexp_extract_all(hex(file_bytes), '..') IF byte = '0A']) - 1, 0) row_count
    FROM lake_asset
)"""

FILE_FINGERPRINTS = f"""WITH {DELIVERIES}
SELECT asset_id, storage_uri, checksum_sha256, byte_size, row_count FROM deliveries WHERE byte_size IS NOT NULL"""

FEED_FINGERPRINTS = f"""WITH {DELIVERIES},
current_files AS (
    SELECT * FROM deliveries WHERE byte_size IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_name, storage_uri ORDER BY ingested_at DESC, asset_id DESC) = 1
)
SELECT source_name, sha256(string_agg(checksum_sha256, '' ORDER BY checksum_sha256)) AS checksum_sha256,
       count(*) AS files, sum(byte_size)::BIGINT AS byte_size, sum(row_count)::BIGINT AS row_count
FROM current_files GROUP BY source_name"""

CATALOG_LOOKUP = """
SELECT feed, min(source_id) AS source_id, count(DISTINCT source_id) AS matching_sources
FROM (VALUES ('SVI'), ('PLACES'), ('AQI')) feeds(feed) LEFT JOIN lake_asset ON starts_with(source_name, feed)
GROUP BY feed"""

DETECT_CHANGES = f"""WITH {DELIVERIES},
compared AS (
    SELECT *, last_value(CASE WHEN source_id IS NOT NULL THEN checksum_sha256 END IGNORE NULLS) OVER (
        PARTITION BY storage_uri ORDER BY ingested_at, asset_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS prior_checksum FROM deliveries
)
SELECT asset_id, storage_uri,
       CASE WHEN checksum_sha256 IS NULL THEN 'MISSING' WHEN source_id IS NULL THEN 'UNREGISTERED'
            WHEN prior_checksum IS NULL THEN 'NEW' WHEN prior_checksum <> checksum_sha256 THEN 'CHANGED'
            ELSE 'UNCHANGED' END AS status,
       checksum_sha256, prior_checksum, status IN ('NEW', 'CHANGED') AS needs_refresh
FROM compared"""

UPSERT_FINGERPRINTS = f"""WITH {DELIVERIES}
SELECT source_id, first(storage_uri ORDER BY ingested_at, asset_id) AS file_path,
       last(checksum_sha256 ORDER BY ingested_at, asset_id) AS checksum_sha256,
       last(row_count ORDER BY ingested_at, asset_id) AS row_count, max(ingested_at) AS last_checked_at
FROM deliveries WHERE source_id IS NOT NULL AND byte_size IS NOT NULL GROUP BY source_id"""

# DuckDB uses the first occurrence of a duplicate JSON key, so this query assumes documents have no duplicate keys.
ASSET_JSON_SEARCH = """
WITH documents AS (SELECT *, CASE WHEN json_valid(parsed_data) THEN parsed_data END::JSON AS doc FROM lake_asset)
SELECT asset_id, 'has_results' AS search_name, asset_class, storage_uri FROM documents
WHERE json_exists(doc, '$.results')
UNION ALL
SELECT asset_id, 'follow_up', asset_class, storage_uri FROM documents
WHERE json_extract(doc, '$.flags.follow_up')::VARCHAR = 'true'
UNION ALL
SELECT asset_id, 'abnormal_result', asset_class, storage_uri FROM documents
WHERE list_contains(json_extract(doc, '$.results[*].abnormal')::VARCHAR[], 'true')"""

LOAD_LAKE_ASSETS = f"""WITH {BOOK}, {DELIVERIES},
sources AS (SELECT source_id, min(source_name) AS source_name FROM lake_asset GROUP BY source_id)
SELECT asset_id, asset_class, sources.source_name, m.source_patient_id AS legacy_customer_id, c.claim_number,
       c.service_year, byte_size, checksum_sha256,
       coalesce(d.source_patient_id, d.source_claim_id) IS NOT NULL AS contains_phi,
       coalesce(json_valid(parsed_data), false) AS has_json
FROM deliveries d JOIN sources USING (source_id)
LEFT JOIN members m ON m.source_patient_id = d.source_patient_id
LEFT JOIN claims c ON c.claim_number = left(d.source_claim_id, 24) AND c.service_year = d.service_year
WHERE byte_size IS NOT NULL"""

LOAD_LAB_OBSERVATIONS = f"""WITH {BOOK},
reports AS (
    SELECT *, json_extract(CASE WHEN json_valid(parsed_data) THEN parsed_data END, '$.results[*]') AS listed
    FROM lake_asset SEMI JOIN members USING (source_patient_id) WHERE source_id IS NOT NULL AND file_bytes IS NOT NULL
),
results AS (SELECT *, unnest(listed) AS result, generate_subscripts(listed, 1) AS place FROM reports),
named AS (
    SELECT *, result ->> 'test' AS code, row_number() OVER (
        PARTITION BY source_patient_id, storage_uri, result ->> 'test'
        ORDER BY ingested_at DESC, asset_id DESC, place DESC) AS recency
    FROM results WHERE json_type(result, 'test') = 'VARCHAR'
)
SELECT source_patient_id AS legacy_customer_id, storage_uri, code,
       try_cast((result -> 'value')::VARCHAR AS DECIMAL(14,4)) AS value_numeric,
       CASE WHEN json_type(result, 'unit') = 'VARCHAR' THEN result ->> 'unit' END AS unit,
       CASE (result -> 'abnormal')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS is_abnormal,
       min(ingested_at) AS observed_at, min(recency) = 1 AS is_current
FROM named GROUP BY ALL"""
