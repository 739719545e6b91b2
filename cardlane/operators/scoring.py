"""Fraud features, rule scoring, labels, routing and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlane import settings
from cardlane.functions import risk

FEATURE_COLUMNS = [
    "is_high_risk_amount", "is_cross_border", "txn_hour_utc", "is_night_transaction", "mcc_risk_score",
    "days_since_last_txn",
]
# Model inputs, in order; flags enter as 0/1 with null as 0.
MODEL_FEATURES = [
    "amount_cents", "is_high_risk_amount", "is_cross_border", "is_night_transaction", "mcc_risk_score",
    "days_since_last_txn", "is_new_merchant",
]
ROUTES = {"ALLOW": "PASS", "REVIEW": "REVIEW_QUEUE", "BLOCK": "DECLINE"}


def with_features(df: DataFrame, risks: dict[str, float] | None = None) -> DataFrame:
    """The six rule features from amount, countries, event time, category and previous time.
    ``risks`` replaces the risk scores per merchant category."""
    hour = risk.hour_utc(F.col("event_ts"))
    return df.withColumns(
        {
            "is_high_risk_amount": risk.high_risk_amount(F.col("amount_cents")),
            "is_cross_border": risk.cross_border(F.col("card_country"), F.col("merchant_country")),
            "txn_hour_utc": hour,
            "is_night_transaction": risk.night(hour),
            "mcc_risk_score": risk.category_risk(F.col("mcc_category"), risks),
            "days_since_last_txn": risk.days_since(F.col("event_ts"), F.col("previous_txn_timestamp")),
        }
    )


def with_rule_score(df: DataFrame, weights=None, block: float = settings.BLOCK_THRESHOLD, review: float = settings.REVIEW_THRESHOLD) -> DataFrame:
    """Weighted rule score capped at 1.0, its label, the version stamp and the fired rules."""
    scored = df.withColumn("fraud_score", risk.rule_score(weights))
    return scored.withColumns(
        {
            "fraud_label": risk.fraud_label(F.col("fraud_score"), block, review),
            "fraud_model_version": F.lit(settings.RULE_MODEL_VERSION),
            "triggered_rules": risk.triggered_rules(weights),
        }
    )


def model_inputs(df: DataFrame, prefix: str = "_f_") -> tuple[DataFrame, list[str]]:
    """Model features as extra double columns (``prefix`` + name), flags 0/1 with null as 0,
    in model order; returns the frame and the input column names."""
    names = [prefix + n for n in MODEL_FEATURES]
    cols = {prefix + n: F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in MODEL_FEATURES}
    return df.withColumns(cols), names


def half_up(part: Column, whole: Column, places: int) -> Column:
    """``part / whole`` rounded half up, in whole numbers: a quotient that was rounded before would
    be rounded twice. ``whole`` is positive."""
    twice = F.abs(part).cast("decimal(28,10)") * F.lit(2 * 10**places) + whole
    steps = F.call_function("div", twice, 2 * whole)
    return F.signum(part).cast("decimal(1,0)") * steps / F.lit(10**places)


def summary(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Totals, blocked, review queue, block rate (percent) and mean score, rounded half up to
    four places; zeros when there are no rows (global form)."""
    aggs = [
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("fraud_label") == "BLOCK").alias("blocked"),
        F.count_if(F.col("fraud_label") == "REVIEW").alias("review_queue"),
        F.sum(F.col("fraud_score").cast("decimal(20,10)")).alias("_score_sum"),
    ]
    grouped = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    total = F.col("total_transactions")
    rate = half_up(100 * F.col("blocked"), F.greatest(total, F.lit(1)), 4)
    mean = half_up(F.coalesce("_score_sum", F.lit(0)), F.greatest(total, F.lit(1)), 4)
    return grouped.select(
        *(by or []),
        "total_transactions", "blocked", "review_queue",
        rate.cast("double").alias("block_rate_pct"),
        mean.cast("double").alias("avg_fraud_score"),
    )


def routes(scored: DataFrame) -> DataFrame:
    m = F.create_map(*[x for k, v in ROUTES.items() for x in (F.lit(k), F.lit(v))])
    return scored.select("transaction_id", "fraud_label", "fraud_score", F.element_at(m, F.col("fraud_label")).alias("route"))


def outcomes(labels: DataFrame) -> DataFrame:
    """Outcome per transaction: ``is_fraud`` of its latest label row; on a tie, true wins."""
    latest = labels.groupBy("transaction_id").agg(F.max(F.struct("labeled_at", "is_fraud")).alias("_l"))
    return latest.select("transaction_id", F.col("_l.is_fraud").alias("is_fraud"))


def backtest(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Fraud rate among labelled transactions for each label; all three labels always present."""
    joined = scored.select("transaction_id", "fraud_label").join(outcomes(labels), "transaction_id", "left")
    counts = joined.groupBy("fraud_label").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("is_fraud").alias("labelled"),
        F.count_if(F.col("is_fraud")).alias("fraud"),
    )
    spark = scored.sparkSession
    all_labels = spark.createDataFrame([(lbl,) for lbl in ("ALLOW", "REVIEW", "BLOCK")], "fraud_label string")
    out = all_labels.join(F.broadcast(counts), "fraud_label", "left").select(
        "fraud_label",
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        F.coalesce("labelled", F.lit(0)).alias("labelled"),
        F.coalesce("fraud", F.lit(0)).alias("fraud"),
    )
    return out.withColumn(
        "fraud_rate_pct",
        F.when(F.col("labelled") > 0, F.lit(100.0) * F.col("fraud") / F.col("labelled")),
    )
