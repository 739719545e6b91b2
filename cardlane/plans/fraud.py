"""Fraud scoring jobs, the intermediate and fact layers, and the marts over them."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlane.operators import ingest, scoring, signals
from cardlane.operators.staging import STG_COLUMNS
from cardlane import settings
from cardlane.plans.ingest import ROUTING_SQL, classified_envelopes, hmac_sql
from cardlane.plans.staging import STAGING_SQL, current_transactions, write_staging
from cardlane.session import job_dir, prepare
from cardlane.sources import sinks, tables
from cardlane.sources.dated import DatedTable

log = logging.getLogger(__name__)

SCORE_COLUMNS = [
    "transaction_id", "account_id_token", "event_ts", "event_date", "amount_cents", "mcc_category", "card_country",
    "merchant_country", "previous_txn_timestamp", "is_new_merchant", "is_high_risk_amount", "is_cross_border",
    "txn_hour_utc", "is_night_transaction", "mcc_risk_score", "days_since_last_txn", "fraud_score", "fraud_label",
    "fraud_model_version",
]
FCT_COLUMNS = STG_COLUMNS + [
    "card_country", "merchant_country", "previous_txn_timestamp", "is_new_merchant", "velocity_5min",
    "velocity_amount_5min", "is_high_velocity", "device_fingerprint", "device_fingerprint_changed",
    "is_high_risk_amount", "is_cross_border", "txn_hour_utc", "is_night_transaction", "mcc_risk_score",
    "days_since_last_txn", "fraud_score", "fraud_label", "fraud_model_version", "triggered_rules",
]


def dimensions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    accounts = tables.current_accounts(tables.read(spark, folder, "accounts", ["account_id_token", "card_country", "updated_at"]))
    merchants = tables.current_merchants(
        tables.read(spark, folder, "merchants", ["merchant_id", "merchant_country", "onboarded_at"])
    )
    return accounts, merchants


def write_raw(spark: SparkSession, folder: str, out: str, key=None) -> DataFrame:
    """Deduplicated raw rows written partitioned by event_date and read back."""
    path = f"{out}/raw_transactions"
    raw = ingest.dedup_raw(ingest.raw_rows(classified_envelopes(spark, folder, key)))
    return sinks.write_table(raw, path, ["event_date"]).select(*ingest.RAW_COLUMNS)


CATEGORY_RISK_CONF = "spark.cardlane.categoryRiskPath"


def category_risks(spark: SparkSession) -> dict[str, float] | None:
    """Calibrated risk per merchant category from the lookup that the session setting
    ``spark.cardlane.categoryRiskPath`` names; None (the built-in scores) without it. The lookup has
    a row for each of the fixed categories at most."""
    path = spark.conf.get(CATEGORY_RISK_CONF, None)
    return {r.mcc_category: r.risk_score for r in spark.read.parquet(path).collect()} if path else None


def score(
    df: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Features, then the model saved at ``model_path`` when it loads, else the rules.

    A model that fails to load is reported with a warning and the rules are used instead.
    """
    featured = scoring.with_features(df, category_risks(df.sparkSession))
    if model_path:
        from cardlane.operators import model as fraud_model

        loaded = fraud_model.load(model_path)
        if loaded is not None:
            return fraud_model.with_model_score(featured, *loaded)
        log.warning("fraud model at %s did not load; scoring with rules", model_path)
    return scoring.with_rule_score(featured)


MODEL_PATH_CONF = "spark.cardlane.fraudModelPath"


def configured_model(spark: SparkSession, model_path: str | None = None) -> str | None:
    """The model to score with: the argument, else the session setting
    ``spark.cardlane.fraudModelPath``, else none (rules)."""
    return model_path or spark.conf.get(MODEL_PATH_CONF, None) or None


def scored_transactions(
    spark: SparkSession, folder: str, out: str, key=None, model_path: str | None = None, rules_only: bool = False
) -> DataFrame:
    model_path = None if rules_only else configured_model(spark, model_path)
    raw = write_raw(spark, folder, out, key)
    accounts, merchants = dimensions(spark, folder)
    with_hist = signals.with_signals(raw, accounts, merchants)
    return score(with_hist, model_path)


def score_transactions(spark: SparkSession, folder: str, model_path: str | None = None, out: str | None = None, key=None) -> DataFrame:
    """The scoring job: deduplicated, enriched broker transactions with countries, history,
    six rule features, a capped weighted score, a label and the model version."""
    prepare(spark)
    out = out or job_dir(spark, "score_transactions")
    return scored_transactions(spark, folder, out, key, model_path).select(*SCORE_COLUMNS)


def fraud_summary(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Totals blocked and sent to review, block rate and mean score over scored transactions."""
    prepare(spark)
    out = job_dir(spark, "fraud_summary")
    return scoring.summary(score_transactions(spark, folder, out=out, key=key))


def daily_fraud_summary(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """The fraud summary per event date."""
    prepare(spark)
    out = job_dir(spark, "daily_fraud_summary")
    return scoring.summary(score_transactions(spark, folder, out=out, key=key), by=["event_date"])


def route_decisions(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Route scored transactions to pass-through, review queue or decline; each route is
    written as its own output (``route=PASS|REVIEW_QUEUE|DECLINE``)."""
    prepare(spark)
    out = job_dir(spark, "route_decisions")
    scored = score_transactions(spark, folder, out=out, key=key)
    return sinks.write_table(scoring.routes(scored), f"{out}/routes", ["route"]).select("transaction_id", "fraud_label", "fraud_score", "route")


def rule_backtest(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Fraud rate among labelled transactions for each rule decision."""
    prepare(spark)
    out = job_dir(spark, "rule_backtest")
    labels = tables.read(spark, folder, "fraud_labels", ["transaction_id", "is_fraud", "labeled_at"])
    return scoring.backtest(score_transactions(spark, folder, out=out, key=key), labels)


def int_transaction_signals(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Intermediate layer: per staged transaction, countries, previous transaction, new
    merchant, five-minute velocity and device change."""
    prepare(spark)
    out = out or job_dir(spark, "int_transaction_signals")
    stg = write_staging(spark, folder, out, key)
    accounts, merchants = dimensions(spark, folder)
    return signals.with_signals(stg, accounts, merchants).select(*signals.SIGNAL_COLUMNS)


def fct_frame(spark: SparkSession, folder: str, out: str, key=None) -> DataFrame:
    stg = write_staging(spark, folder, out, key)
    accounts, merchants = dimensions(spark, folder)
    return scoring.with_rule_score(scoring.with_features(signals.with_signals(stg, accounts, merchants), category_risks(spark))).select(*FCT_COLUMNS)


def current_facts(spark: SparkSession, folder: str, out: str, key=None) -> DataFrame:
    """Fact rows for a report: the stored table if the session's settings name one, else built here."""
    table = DatedTable.configured(spark)
    return table.read(spark).select(*FCT_COLUMNS) if table else fct_frame(spark, folder, out, key)


def write_fct(spark: SparkSession, folder: str, out: str, key=None) -> DataFrame:
    return sinks.write_table(fct_frame(spark, folder, out, key), f"{out}/fct_transactions", ["event_date"]).select(*FCT_COLUMNS)


def fct_transactions(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Fact table: every staged transaction with signals, features, score, label and fired rules."""
    prepare(spark)
    out = out or job_dir(spark, "fct_transactions")
    return write_fct(spark, folder, out, key)


def _usd(col: str = "amount_dollars"):
    return F.when(F.col("currency") == "USD", F.col(col))


def monthly_compliance(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Per calendar month: transactions, distinct cardholders, US-dollar volume, dispute rate."""
    prepare(spark)
    stg = current_transactions(spark, folder, job_dir(spark, "monthly_compliance"), key)
    month = F.trunc(F.to_date(F.col("event_ts")), "month").alias("event_month")
    holder = F.when(F.col("account_id_token") != "", F.col("account_id_token"))
    chargeback = F.upper(F.trim(F.col("event_type"))) == "CHARGEBACK"
    agg = stg.groupBy(month).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(holder).alias("cardholders"),
        F.coalesce(F.sum(_usd()), F.lit(0)).cast("decimal(38,2)").alias("volume_usd"),
        F.count_if(chargeback).alias("_cb"),
    )
    return agg.select(
        "event_month", "transactions", "cardholders", "volume_usd",
        (F.lit(100.0) * F.col("_cb") / F.col("transactions")).alias("dispute_rate"),
    )


def executive_kpis(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Per event date: transactions, active accounts, US-dollar volume, average ticket, block rate."""
    prepare(spark)
    fct = current_facts(spark, folder, job_dir(spark, "executive_kpis"), key)
    holder = F.when(F.col("account_id_token") != "", F.col("account_id_token"))
    agg = fct.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(holder).alias("active_accounts"),
        F.coalesce(F.sum(_usd()), F.lit(0)).cast("decimal(38,2)").alias("volume_usd"),
        F.count_if(F.col("currency") == "USD").alias("_usd_rows"),
        F.count_if(F.col("fraud_label") == "BLOCK").alias("_blocked"),
    )
    avg_ticket = F.when(F.col("_usd_rows") > 0, scoring.half_up(F.col("volume_usd"), F.col("_usd_rows"), 2))
    rate = scoring.half_up(100 * F.col("_blocked"), F.col("transactions"), 4)
    return agg.select(
        "event_date", "transactions", "active_accounts", "volume_usd",
        avg_ticket.cast("decimal(38,2)").alias("avg_ticket_usd"),
        rate.cast("double").alias("block_rate_pct"),
    )


def monthly_cardholders_approx(spark: SparkSession, folder: str, rsd: float = 0.01, key=None) -> DataFrame:
    """Per month: exact transactions and an HyperLogLog++ estimate of distinct cardholders.

    The sketch aggregates partially on every task and merges small fixed-size states, so its
    cost does not depend on how many cardholders there are; ``rsd`` is its relative error.
    """
    prepare(spark)
    stg = current_transactions(spark, folder, job_dir(spark, "monthly_cardholders_approx"), key)
    month = F.trunc(F.to_date(F.col("event_ts")), "month").alias("event_month")
    holder = F.when(F.col("account_id_token") != "", F.col("account_id_token"))
    return stg.groupBy(month).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct(holder, rsd).alias("cardholders_approx"),
    )


def _sql(name: str) -> str:
    with open(os.path.join(os.path.dirname(__file__), name)) as f:
        return f.read()


_SCORING = _sql("scoring.sql")
_TOKEN = hmac_sql("account_id", settings.PUBLIC_TEST_KEY)

# Scores of the deduplicated broker transactions in DuckDB SQL (a WITH clause ending in ``labelled``).
RAW_SCORES_SQL = ROUTING_SQL + f"""
, base AS (
    SELECT transaction_id, CASE WHEN account_id IS NULL OR account_id = '' THEN '' ELSE {_TOKEN} END AS account_id_token,
           event_ts, CAST(event_ts AS DATE) AS event_date, merchant_id, merchant_category_code, amount_cents,
           device_fingerprint, currency, event_type
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "partition", "offset") AS rn FROM routed WHERE is_conforming)
    WHERE rn = 1
)
""" + _SCORING

# Scores of the staged transactions in DuckDB SQL (a WITH clause ending in ``labelled``).
STAGED_SCORES_SQL = STAGING_SQL + """
, base AS (
    SELECT transaction_id, account_id_token, event_ts, CAST(event_ts AS DATE) AS event_date, merchant_id,
           merchant_category_code, amount_cents, device_fingerprint, currency, event_type
    FROM stg
)
""" + _SCORING

# The scoring job's rows in DuckDB SQL.
SCORE_TRANSACTIONS_SQL = RAW_SCORES_SQL + """
SELECT transaction_id, account_id_token, event_ts, event_date, amount_cents, mcc_category, card_country, merchant_country,
       previous_txn_timestamp, is_new_merchant, is_high_risk_amount, is_cross_border, txn_hour_utc, is_night_transaction,
       mcc_risk_score, days_since_last_txn, fraud_score, fraud_label, fraud_model_version
FROM labelled
"""

# Fraud summary of the scoring job in DuckDB SQL.
FRAUD_SUMMARY_SQL = RAW_SCORES_SQL + """
SELECT count(*) AS total_transactions,
       count(*) FILTER (WHERE fraud_label = 'BLOCK') AS blocked,
       count(*) FILTER (WHERE fraud_label = 'REVIEW') AS review_queue,
       ((2000000 * count(*) FILTER (WHERE fraud_label = 'BLOCK')::HUGEINT + greatest(count(*), 1))
           // (2 * greatest(count(*), 1)))::DOUBLE / 10000 AS block_rate_pct,
       ((2 * coalesce(sum(round(fraud_score * 1e10)::HUGEINT), 0) + greatest(count(*), 1) * 1000000)
           // (2 * greatest(count(*), 1) * 1000000))::DOUBLE / 10000 AS avg_fraud_score
FROM labelled
"""

# Daily fraud summary of the scoring job in DuckDB SQL.
DAILY_FRAUD_SUMMARY_SQL = RAW_SCORES_SQL + """
SELECT event_date,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE fraud_label = 'BLOCK') AS blocked,
       count(*) FILTER (WHERE fraud_label = 'REVIEW') AS review_queue,
       ((2000000 * count(*) FILTER (WHERE fraud_label = 'BLOCK')::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS block_rate_pct,
       ((2 * sum(round(fraud_score * 1e10)::HUGEINT) + count(*) * 1000000) // (2 * count(*) * 1000000))::DOUBLE / 10000 AS avg_fraud_score
FROM labelled
GROUP BY event_date
"""

# Routes of the scored transactions in DuckDB SQL.
ROUTE_DECISIONS_SQL = RAW_SCORES_SQL + """
SELECT transaction_id, fraud_label, fraud_score,
       CASE fraud_label WHEN 'ALLOW' THEN 'PASS' WHEN 'REVIEW' THEN 'REVIEW_QUEUE' ELSE 'DECLINE' END AS route
FROM labelled
"""

# Rule back-test against fraud outcomes in DuckDB SQL.
RULE_BACKTEST_SQL = RAW_SCORES_SQL + """
, outcomes AS (
    SELECT transaction_id, is_fraud FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY labeled_at DESC, is_fraud DESC) AS rn FROM fraud_labels
    ) WHERE rn = 1
), counts AS (
    SELECT l.fraud_label, count(*) AS transactions, count(o.is_fraud) AS labelled, count(*) FILTER (WHERE o.is_fraud) AS fraud
    FROM labelled l LEFT JOIN outcomes o USING (transaction_id)
    GROUP BY 1
)
SELECT k.fraud_label, coalesce(c.transactions, 0) AS transactions, coalesce(c.labelled, 0) AS labelled, coalesce(c.fraud, 0) AS fraud,
       CASE WHEN coalesce(c.labelled, 0) > 0 THEN 100.0::DOUBLE * c.fraud / c.labelled END AS fraud_rate_pct
FROM (VALUES ('ALLOW'), ('REVIEW'), ('BLOCK')) AS k(fraud_label) LEFT JOIN counts c USING (fraud_label)
"""

# Per-transaction signals of the staged transactions in DuckDB SQL.
INT_TRANSACTION_SIGNALS_SQL = STAGED_SCORES_SQL + """
SELECT transaction_id, account_id_token, event_ts, merchant_id, amount_cents, card_country, merchant_country,
       previous_txn_timestamp, is_new_merchant, velocity_5min, velocity_amount_5min, is_high_velocity,
       device_fingerprint, device_fingerprint_changed
FROM labelled
"""

# Daily executive figures over the staged and scored transactions in DuckDB SQL.
EXECUTIVE_KPIS_SQL = STAGED_SCORES_SQL + """
, daily AS (
    SELECT event_date, count(*) AS transactions,
           count(DISTINCT account_id_token) FILTER (WHERE account_id_token <> '') AS active_accounts,
           CAST(coalesce(sum(amount_cents) FILTER (WHERE currency = 'USD'), 0) AS DECIMAL(38, 0)) / 100 AS usd,
           count(*) FILTER (WHERE currency = 'USD') AS usd_rows,
           count(*) FILTER (WHERE fraud_label = 'BLOCK') AS blocked
    FROM labelled
    GROUP BY event_date
)
SELECT event_date, transactions, active_accounts, CAST(usd AS DECIMAL(38, 2)) AS volume_usd,
       CASE WHEN usd_rows > 0 THEN CAST(round(CAST(usd AS DECIMAL(38, 2)) / usd_rows, 2) AS DECIMAL(38, 2)) END AS avg_ticket_usd,
       ((2000000 * blocked::HUGEINT + transactions) // (2 * transactions))::DOUBLE / 10000 AS block_rate_pct
FROM daily
"""
