-- Account signals, rule features and rule scores in DuckDB SQL over a relation ``base``
-- (transaction_id, account_id_token, event_ts, merchant_id, merchant_category_code,
-- amount_cents, device_fingerprint, ...) and the accounts and merchants tables.
, accounts_now AS (
    SELECT account_id_token, upper(trim(card_country)) AS card_country FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id_token ORDER BY updated_at DESC) AS rn FROM accounts
    ) WHERE rn = 1
), merchants_now AS (
    SELECT merchant_id, upper(trim(merchant_country)) AS merchant_country FROM (
        SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY onboarded_at DESC) AS rn FROM merchants
    ) WHERE rn = 1
), hist AS (
    SELECT b.*,
        CASE WHEN account_id_token <> '' THEN lag(event_ts) OVER acct END AS previous_txn_timestamp,
        CASE WHEN account_id_token <> '' THEN lag(device_fingerprint) OVER acct END AS previous_device,
        CASE WHEN account_id_token <> '' THEN row_number() OVER (
            PARTITION BY account_id_token, merchant_id ORDER BY event_ts, transaction_id) = 1 END AS is_new_merchant,
        CASE WHEN account_id_token <> '' THEN count(*) OVER recent END AS velocity_5min,
        CASE WHEN account_id_token <> '' THEN sum(amount_cents) OVER recent END AS velocity_amount_5min
    FROM base b
    WINDOW acct AS (PARTITION BY account_id_token ORDER BY event_ts, transaction_id),
           recent AS (PARTITION BY account_id_token ORDER BY event_ts RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND CURRENT ROW)
), signals AS (
    SELECT h.*, a.card_country, m.merchant_country,
        velocity_5min >= 5 AS is_high_velocity,
        CASE WHEN account_id_token <> '' THEN coalesce(device_fingerprint IS NOT NULL AND previous_device IS NOT NULL
                                                       AND device_fingerprint <> previous_device, false) END AS device_fingerprint_changed,
        CASE merchant_category_code
            WHEN '5411' THEN 'GROCERY' WHEN '5812' THEN 'RESTAURANT' WHEN '5541' THEN 'GAS_STATION'
            WHEN '4111' THEN 'TRANSPORTATION' WHEN '5912' THEN 'PHARMACY' WHEN '5732' THEN 'ELECTRONICS'
            WHEN '7011' THEN 'HOTEL' WHEN '4511' THEN 'AIRLINE' WHEN '5999' THEN 'MISC_RETAIL' WHEN '6011' THEN 'ATM_CASH'
            ELSE 'OTHER' END AS mcc_category
    FROM hist h LEFT JOIN accounts_now a USING (account_id_token) LEFT JOIN merchants_now m USING (merchant_id)
), features AS (
    SELECT *,
        amount_cents >= 50000 AS is_high_risk_amount,
        card_country <> merchant_country AS is_cross_border,
        CAST(hour(event_ts) AS INTEGER) AS txn_hour_utc,
        hour(event_ts) BETWEEN 1 AND 5 AS is_night_transaction,
        CASE mcc_category
            WHEN 'GROCERY' THEN 0.10::DOUBLE WHEN 'RESTAURANT' THEN 0.15::DOUBLE WHEN 'GAS_STATION' THEN 0.20::DOUBLE
            WHEN 'PHARMACY' THEN 0.10::DOUBLE WHEN 'HOTEL' THEN 0.25::DOUBLE WHEN 'AIRLINE' THEN 0.30::DOUBLE
            WHEN 'MISC_RETAIL' THEN 0.40::DOUBLE WHEN 'ATM_CASH' THEN 0.70::DOUBLE WHEN 'GAMBLING' THEN 0.90::DOUBLE
            WHEN 'CRYPTO' THEN 0.85::DOUBLE ELSE 0.30::DOUBLE END AS mcc_risk_score,
        CASE WHEN previous_txn_timestamp IS NULL THEN 999.0::DOUBLE
             ELSE (floor(epoch(event_ts)) - floor(epoch(previous_txn_timestamp)))::DOUBLE / 86400.0::DOUBLE END AS days_since_last_txn
    FROM signals
), scored AS (
    SELECT *,
        least(1.0::DOUBLE,
              CASE WHEN is_high_risk_amount THEN 0.25::DOUBLE ELSE 0.0::DOUBLE END
            + CASE WHEN is_cross_border THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
            + CASE WHEN is_night_transaction THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
            + CASE WHEN is_new_merchant THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END
            + CASE WHEN days_since_last_txn < 0.01 THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
            + 0.30::DOUBLE * mcc_risk_score) AS fraud_score
    FROM features
), labelled AS (
    SELECT *,
        CASE WHEN fraud_score >= 0.95 THEN 'BLOCK' WHEN fraud_score >= 0.75 THEN 'REVIEW' ELSE 'ALLOW' END AS fraud_label,
        'rule_based_v1' AS fraud_model_version
    FROM scored
)
