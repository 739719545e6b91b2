"""Fraud report jobs over the fact table: merchant risk, account velocity and hourly fraud alerts.

Each job takes the stored fact table, or builds the fact rows (staging, signals, rule scores) of a folder
of source tables, and aggregates them with the operators of ``cardlane.operators.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlane.operators import attacks, reports
from cardlane.plans.fraud import STAGED_SCORES_SQL, current_facts
from cardlane.plans.staging import STAGING_SQL, write_staging
from cardlane.session import job_dir, prepare


def merchant_risk_profile(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Per merchant: volume, cardholders, cross-border and chargeback shares, mean fraud score,
    blocked and review counts, for merchant monitoring."""
    prepare(spark)
    return reports.merchant_risk(current_facts(spark, folder, job_dir(spark, "merchant_risk_profile"), key))


def account_velocity_report(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Accounts whose five-minute velocity reached the suspicious count, with their windows and
    amounts, for analyst review."""
    prepare(spark)
    return reports.velocity_accounts(current_facts(spark, folder, job_dir(spark, "account_velocity_report"), key))


def hourly_fraud_alerts(spark: SparkSession, folder: str, threshold: float = 3.0, key=None) -> DataFrame:
    """Hours whose BLOCK and REVIEW count rose ``threshold`` standard deviations above the
    preceding 24 hours, to alert on fraud bursts."""
    prepare(spark)
    return reports.fraud_alerts(current_facts(spark, folder, job_dir(spark, "hourly_fraud_alerts"), key), threshold)


def card_testing_attacks(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Attacks in which many accounts send tiny authorisations to one merchant within minutes, and the
    large payments of these accounts in the day after. Online payments come from the gateway's files."""
    prepare(spark)
    out = out or job_dir(spark, "card_testing_attacks")
    return attacks.card_testing(write_staging(spark, folder, out, key, feeds=("landing_files", "gateway_files")))


# Card-testing attacks in DuckDB SQL over envelopes, landing_files and gateway_files.
CARD_TESTING_ATTACKS_SQL = STAGING_SQL.replace("FROM landing_files", """FROM (
        SELECT path, landed_at, body FROM landing_files UNION ALL SELECT path, landed_at, body FROM gateway_files)""") + """
, authorised AS (
    SELECT * FROM stg WHERE upper(trim(event_type)) = 'AUTHORIZATION' AND account_id_token <> ''
), tries AS (
    SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY merchant_id ORDER BY event_ts) > INTERVAL 300 SECONDS, true) AS begins
    FROM authorised WHERE amount_cents BETWEEN 0 AND 200
), series AS (
    SELECT *, max(event_ts) FILTER (WHERE begins) OVER (PARTITION BY merchant_id ORDER BY event_ts) AS attack_start FROM tries
), accounts AS (
    SELECT merchant_id, attack_start, account_id_token, count(*) AS tries, max(event_ts) AS last_try,
           count(*) OVER (PARTITION BY merchant_id, attack_start) AS attack_accounts
    FROM series GROUP BY merchant_id, attack_start, account_id_token
)
SELECT merchant_id, attack_start, account_id_token, attack_accounts, tries,
       (SELECT count(*) FROM authorised p WHERE p.account_id_token = a.account_id_token AND p.amount_cents >= 50000
        AND p.event_ts > a.last_try AND p.event_ts <= a.last_try + INTERVAL 24 HOURS) AS large_payments
FROM accounts a WHERE attack_accounts >= 5
"""

# Merchant risk profile over the staged and scored transactions in DuckDB SQL.
MERCHANT_RISK_PROFILE_SQL = STAGED_SCORES_SQL + """
SELECT merchant_id, count(*) AS transactions,
       count(DISTINCT account_id_token) FILTER (WHERE account_id_token <> '') AS cardholders,
       CAST(CAST(coalesce(sum(amount_cents) FILTER (WHERE currency = 'USD'), 0) AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) AS volume_usd,
       100.0::DOUBLE * count(*) FILTER (WHERE is_cross_border) / count(*) AS cross_border_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE upper(trim(event_type)) = 'CHARGEBACK') / count(*) AS chargeback_pct,
       avg(fraud_score) AS avg_fraud_score,
       count(*) FILTER (WHERE fraud_label = 'BLOCK') AS blocked,
       count(*) FILTER (WHERE fraud_label = 'REVIEW') AS review_queue
FROM labelled
GROUP BY merchant_id
"""

# Accounts that reached the suspicious five-minute velocity, in DuckDB SQL.
ACCOUNT_VELOCITY_REPORT_SQL = STAGED_SCORES_SQL + """
SELECT account_id_token, count(*) AS flagged_transactions,
       max(velocity_5min) AS max_velocity_5min, max(velocity_amount_5min) AS max_velocity_amount_5min,
       min(event_ts) AS first_flagged_at, max(event_ts) AS last_flagged_at,
       sum(amount_cents) AS flagged_amount_cents,
       count(*) FILTER (WHERE fraud_label = 'BLOCK') AS blocked
FROM labelled
WHERE is_high_velocity
GROUP BY account_id_token
"""

# Hourly flagged counts against the preceding 24 hours, in DuckDB SQL.
HOURLY_FRAUD_ALERTS_SQL = STAGED_SCORES_SQL + """
, counts AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS transactions,
           count(*) FILTER (WHERE fraud_label IN ('BLOCK', 'REVIEW')) AS flagged,
           count(*) FILTER (WHERE fraud_label = 'BLOCK') AS blocked
    FROM labelled GROUP BY 1
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counts
), series AS (
    SELECT h.hour_start, coalesce(c.transactions, 0) AS transactions, coalesce(c.flagged, 0) AS flagged,
           coalesce(c.blocked, 0) AS blocked
    FROM hours h LEFT JOIN counts c USING (hour_start)
), stats AS (
    SELECT *, avg(flagged) OVER w AS baseline_mean, stddev_samp(flagged) OVER w AS baseline_stddev
    FROM series
    WINDOW w AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT hour_start, transactions, flagged, blocked, baseline_mean, baseline_stddev,
       CASE WHEN baseline_stddev IS NOT NULL AND baseline_stddev <> 0 THEN (flagged - baseline_mean) / baseline_stddev END AS z_score,
       coalesce(CASE WHEN baseline_stddev IS NOT NULL AND baseline_stddev <> 0 THEN (flagged - baseline_mean) / baseline_stddev END >= 3, false) AS is_alert
FROM stats
"""
