-- Every broker message with its route, in DuckDB SQL over the envelopes table: the payload
-- read as UTF-8 JSON (one object; exact, case-sensitive names; mistyped fields null), valid
-- when transaction_id is present, conforming when the raw table's rules hold.
WITH raw AS (
    SELECT "partition", "offset", "timestamp" AS kafka_timestamp, key, TRY(decode(value)) AS t
    FROM envelopes
), valid_json AS (
    SELECT *, CASE WHEN json_valid(t) THEN t END AS j
    FROM raw
), obj AS (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
    FROM valid_json
), fields AS (
    SELECT "partition", "offset", kafka_timestamp, key,
        CASE WHEN coalesce(json_type(o, '$.transaction_id'), 'NULL') <> 'NULL'
             THEN json_extract_string(o, '$.transaction_id') END AS transaction_id,
        CASE WHEN json_type(o, '$.amount_cents') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(o, '$.amount_cents') AS BIGINT) END AS amount_cents,
        CASE WHEN coalesce(json_type(o, '$.account_id'), 'NULL') <> 'NULL'
             THEN json_extract_string(o, '$.account_id') END AS account_id,
        CASE WHEN coalesce(json_type(o, '$.currency'), 'NULL') <> 'NULL'
             THEN upper(trim(json_extract_string(o, '$.currency'), ' ')) END AS currency,
        CASE WHEN coalesce(json_type(o, '$.merchant_id'), 'NULL') <> 'NULL'
             THEN json_extract_string(o, '$.merchant_id') END AS merchant_id,
        CASE WHEN coalesce(json_type(o, '$.merchant_category_code'), 'NULL') <> 'NULL'
             THEN json_extract_string(o, '$.merchant_category_code') END AS merchant_category_code,
        CASE WHEN coalesce(json_type(o, '$.event_type'), 'NULL') <> 'NULL'
             THEN json_extract_string(o, '$.event_type') END AS event_type,
        CASE WHEN coalesce(json_type(o, '$.card_last_four'), 'NULL') <> 'NULL'
             THEN json_extract_string(o, '$.card_last_four') END AS card_last_four,
        CASE WHEN coalesce(json_type(o, '$.event_timestamp'), 'NULL') <> 'NULL'
             THEN json_extract_string(o, '$.event_timestamp') END AS event_timestamp,
        CASE WHEN json_type(o, '$.metadata') = 'OBJECT'
                  AND coalesce(json_type(o, '$.metadata.device_fingerprint'), 'NULL') <> 'NULL'
             THEN json_extract_string(o, '$.metadata.device_fingerprint') END AS device_fingerprint,
        CASE WHEN json_type(o, '$.metadata') = 'OBJECT'
                  AND coalesce(json_type(o, '$.metadata.original_transaction_id'), 'NULL') <> 'NULL'
             THEN json_extract_string(o, '$.metadata.original_transaction_id') END AS original_transaction_id
    FROM obj
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp
                                ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_ts
    FROM fields
), routed AS (
    SELECT *,
        transaction_id IS NOT NULL AS is_valid,
        transaction_id IS NOT NULL AND event_ts IS NOT NULL AND amount_cents IS NOT NULL AND currency IS NOT NULL
            AND merchant_id IS NOT NULL AND merchant_category_code IS NOT NULL AND event_type IS NOT NULL
            AND length(transaction_id) <= 36 AND length(currency) <= 3 AND length(merchant_id) <= 50
            AND length(merchant_category_code) <= 4 AND length(event_type) <= 30
            AND coalesce(length(card_last_four) <= 4, true) AS is_conforming
    FROM timed
)
