"""Fraud reports over fact rows: merchant risk, account velocity and hourly fraud alerts.

The aggregates are partial on every task before the shuffle, so a merchant or account holding
a large share of all rows is reduced map-side and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlane.operators.monitor import against_preceding, every_hour

FLAGGED_LABELS = ("BLOCK", "REVIEW")
BASELINE_HOURS = 24


def _holder():
    return F.when(F.col("account_id_token") != "", F.col("account_id_token"))


def merchant_risk(fct: DataFrame) -> DataFrame:
    """Per merchant: transactions, distinct cardholders, US-dollar volume, cross-border and
    chargeback shares, mean fraud score and the blocked and review counts.

    Distinct cardholders are counted by a two-level aggregate (merchant and cardholder first),
    so a merchant with many cardholders spreads over many tasks.
    """
    chargeback = F.upper(F.trim(F.col("event_type"))) == "CHARGEBACK"
    agg = fct.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(_holder()).alias("cardholders"),
        F.coalesce(F.sum(F.when(F.col("currency") == "USD", F.col("amount_dollars"))), F.lit(0))
        .cast("decimal(38,2)")
        .alias("volume_usd"),
        F.count_if(F.col("is_cross_border")).alias("_cross_border"),
        F.count_if(chargeback).alias("_chargebacks"),
        F.avg("fraud_score").alias("avg_fraud_score"),
        F.count_if(F.col("fraud_label") == "BLOCK").alias("blocked"),
        F.count_if(F.col("fraud_label") == "REVIEW").alias("review_queue"),
    )
    return agg.select(
        "merchant_id", "transactions", "cardholders", "volume_usd",
        (F.lit(100.0) * F.col("_cross_border") / F.col("transactions")).alias("cross_border_pct"),
        (F.lit(100.0) * F.col("_chargebacks") / F.col("transactions")).alias("chargeback_pct"),
        "avg_fraud_score", "blocked", "review_queue",
    )


def velocity_accounts(fct: DataFrame) -> DataFrame:
    """Accounts whose five-minute velocity reached the suspicious count, for analyst review.

    One row per account: how many of its transactions closed a suspicious window, the largest
    window count and amount, the first and last such transaction, their total amount and how
    many of them were blocked.
    """
    flagged = fct.filter(F.col("is_high_velocity"))
    return flagged.groupBy("account_id_token").agg(
        F.count(F.lit(1)).alias("flagged_transactions"),
        F.max("velocity_5min").alias("max_velocity_5min"),
        F.max("velocity_amount_5min").alias("max_velocity_amount_5min"),
        F.min("event_ts").alias("first_flagged_at"),
        F.max("event_ts").alias("last_flagged_at"),
        F.sum("amount_cents").alias("flagged_amount_cents"),
        F.count_if(F.col("fraud_label") == "BLOCK").alias("blocked"),
    )


def fraud_alerts(fct: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per hour of event time: transactions, those labelled BLOCK or REVIEW, and whether the
    flagged count rose ``threshold`` standard deviations above the preceding 24 hours.

    Hours without transactions count as 0.
    """
    hour = F.floor(F.unix_seconds("event_ts") / 3600).cast("bigint")
    counts = fct.groupBy(hour.alias("h")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("fraud_label").isin(*FLAGGED_LABELS)).alias("flagged"),
        F.count_if(F.col("fraud_label") == "BLOCK").alias("blocked"),
    )
    series = every_hour(counts, ["transactions", "flagged", "blocked"])
    stats = against_preceding(series, "flagged", BASELINE_HOURS)
    return stats.select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"),
        "transactions", "flagged", "blocked", "baseline_mean", "baseline_stddev", "z_score",
        F.coalesce(F.col("z_score") >= F.lit(threshold), F.lit(False)).alias("is_alert"),
    )
