-- Staging candidates and the current row per transaction id, in DuckDB SQL, continuing the
-- routing statement (which ends in ``routed``) with the landing_files table. Needs the token
-- expression for account ids substituted for {account_token}.
, stream_candidates AS (
    SELECT transaction_id,
           CASE WHEN account_id IS NULL OR account_id = '' THEN '' ELSE {account_token} END AS account_id_token,
           amount_cents, currency, merchant_id, merchant_category_code, event_type, event_ts, device_fingerprint, original_transaction_id,
           'stream' AS source, kafka_timestamp AT TIME ZONE 'UTC' AS arrived_at,
           "partition" AS kafka_partition, "offset" AS kafka_offset,
           NULL::VARCHAR AS source_file, NULL::BIGINT AS file_row_number
    FROM routed
    WHERE is_conforming
), versions AS (
    SELECT DISTINCT path, landed_at AT TIME ZONE 'UTC' AS landed_at, body FROM landing_files
), shaped AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type FROM versions
), array_records AS (
    SELECT path, landed_at, unnest(json_extract(body, '$[*]')) AS r, generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
    FROM shaped
    WHERE body_type = 'ARRAY'
), array_files AS (
    SELECT path, landed_at FROM array_records GROUP BY 1, 2 HAVING bool_and(json_type(r) = 'OBJECT')
), line_items AS (
    SELECT path, landed_at, unnest(string_split(body, chr(10))) AS line, generate_subscripts(string_split(body, chr(10)), 1) AS idx
    FROM shaped
    WHERE body_type IS DISTINCT FROM 'ARRAY'
), lines AS (
    SELECT path, landed_at, line, row_number() OVER (PARTITION BY path, landed_at ORDER BY idx) AS pos
    FROM line_items
    WHERE trim(regexp_replace(line, '\s+', ' ', 'g')) <> ''
), line_checked AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj FROM lines
), line_files AS (
    SELECT path, landed_at FROM line_checked GROUP BY 1, 2 HAVING bool_and(is_obj)
), records AS (
    SELECT a.path, a.landed_at, a.pos, a.r::VARCHAR AS o FROM array_records a JOIN array_files USING (path, landed_at)
    UNION ALL
    SELECT l.path, l.landed_at, l.pos, l.line AS o FROM line_checked l JOIN line_files USING (path, landed_at)
), record_fields AS (
    SELECT path, landed_at, pos,
        CASE WHEN coalesce(json_type(o, '$.transaction_id'), 'NULL') <> 'NULL' THEN json_extract_string(o, '$.transaction_id') END AS transaction_id,
        CASE WHEN coalesce(json_type(o, '$.account_id_token'), 'NULL') <> 'NULL' THEN json_extract_string(o, '$.account_id_token') END AS account_id_token,
        CASE WHEN json_type(o, '$.amount_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.amount_cents') AS BIGINT)
             WHEN json_type(o, '$.amount_cents') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.amount_cents'), '-?\d{1,19}')
             THEN TRY_CAST(json_extract_string(o, '$.amount_cents') AS BIGINT) END AS amount_cents,
        CASE WHEN coalesce(json_type(o, '$.currency'), 'NULL') <> 'NULL' THEN upper(trim(json_extract_string(o, '$.currency'), ' ')) END AS currency,
        CASE WHEN coalesce(json_type(o, '$.merchant_id'), 'NULL') <> 'NULL' THEN json_extract_string(o, '$.merchant_id') END AS merchant_id,
        CASE WHEN coalesce(json_type(o, '$.merchant_category_code'), 'NULL') <> 'NULL' THEN json_extract_string(o, '$.merchant_category_code') END AS merchant_category_code,
        CASE WHEN coalesce(json_type(o, '$.event_type'), 'NULL') <> 'NULL' THEN json_extract_string(o, '$.event_type') END AS event_type,
        CASE WHEN coalesce(json_type(o, '$.card_last_four'), 'NULL') <> 'NULL' THEN json_extract_string(o, '$.card_last_four') END AS card_last_four,
        CASE WHEN coalesce(json_type(o, '$.event_timestamp'), 'NULL') <> 'NULL' THEN json_extract_string(o, '$.event_timestamp') END AS event_timestamp,
        CASE WHEN json_type(o, '$.metadata') = 'OBJECT' THEN json_extract(o, '$.metadata')
             WHEN json_type(o, '$.metadata') = 'VARCHAR' AND json_valid(json_extract_string(o, '$.metadata'))
             THEN json_extract_string(o, '$.metadata')::JSON END AS meta
    FROM records
), record_timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp
                                ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_ts
    FROM record_fields
), record_devices AS (
    SELECT *,
        CASE WHEN json_type(meta) = 'OBJECT' AND coalesce(json_type(meta, '$.device_fingerprint'), 'NULL') <> 'NULL'
             THEN json_extract_string(meta, '$.device_fingerprint') END AS device_fingerprint,
        CASE WHEN json_type(meta) = 'OBJECT' AND coalesce(json_type(meta, '$.original_transaction_id'), 'NULL') <> 'NULL'
             THEN json_extract_string(meta, '$.original_transaction_id') END AS original_transaction_id
    FROM record_timed
), file_candidates AS (
    SELECT transaction_id, account_id_token, amount_cents, currency, merchant_id, merchant_category_code, event_type, event_ts,
           device_fingerprint, original_transaction_id, 'file' AS source, landed_at AS arrived_at, NULL::INTEGER AS kafka_partition, NULL::BIGINT AS kafka_offset,
           path AS source_file, pos::BIGINT AS file_row_number
    FROM record_devices
    WHERE transaction_id IS NOT NULL AND account_id_token IS NOT NULL AND account_id_token <> ''
      AND event_ts IS NOT NULL AND amount_cents IS NOT NULL AND currency IS NOT NULL AND merchant_id IS NOT NULL
      AND merchant_category_code IS NOT NULL AND event_type IS NOT NULL
      AND length(transaction_id) <= 36 AND length(currency) <= 3 AND length(merchant_id) <= 50
      AND length(merchant_category_code) <= 4 AND length(event_type) <= 30 AND coalesce(length(card_last_four) <= 4, true)
), candidates AS (
    SELECT * FROM stream_candidates UNION ALL SELECT * FROM file_candidates
), stg AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY arrived_at DESC, (source = 'stream') DESC, kafka_partition DESC NULLS LAST, kafka_offset DESC NULLS LAST,
                     source_file DESC NULLS LAST, file_row_number DESC NULLS LAST) AS rn
        FROM candidates
    ) WHERE rn = 1
)
