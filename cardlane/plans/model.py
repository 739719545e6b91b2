"""Fraud model jobs: training with a time-based hold-out, model scoring, rule recalibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlane.functions.events import event_time
from cardlane.operators import drift
from cardlane.operators import model as fraud_model
from cardlane.plans.fraud import RAW_SCORES_SQL, SCORE_COLUMNS, score, scored_transactions
from cardlane.session import job_dir, prepare
from cardlane.sources import sinks, tables

HOLDOUT_FROM = "2026-01-15 00:00:00"


def _scores(spark: SparkSession, folder: str, out: str, key=None) -> DataFrame:
    """Rule scores written once under ``out`` and read back."""
    path = f"{out}/scores"
    scored = scored_transactions(spark, folder, out, key, rules_only=True).select(*SCORE_COLUMNS)
    return sinks.write_table(scored, path, ["event_date"]).select(*SCORE_COLUMNS)


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "fraud_labels", ["transaction_id", "is_fraud", "labeled_at"])


def train(
    spark: SparkSession,
    folder: str,
    out: str,
    holdout_from: str = HOLDOUT_FROM,
    key=None,
    scored: DataFrame | None = None,
) -> tuple[DataFrame, str]:
    """Fit on labelled transactions before ``holdout_from``, test on the rest, save the model.

    ``scored`` is the written rule-scored table when the caller already has it; otherwise it is
    built here. Returns the one-row report and the saved model's path.
    """
    if scored is None:
        scored = _scores(spark, folder, out, key)
    data = fraud_model.labelled(scored, _labels(spark, folder)).persist()
    cut = event_time(F.lit(holdout_from))
    train_df = data.filter(F.col("event_ts") < cut)
    test_df = data.filter(F.col("event_ts") >= cut)
    counts = data.agg(
        F.count_if(F.col("event_ts") < cut).alias("train_rows"),
        F.count_if(F.col("event_ts") >= cut).alias("test_rows"),
        F.count_if((F.col("event_ts") >= cut) & (F.col("label") == 1.0)).alias("test_fraud"),
        F.count_if((F.col("event_ts") < cut) & (F.col("label") == 1.0)).alias("train_fraud"),
    ).first()
    path = f"{out}/models/{fraud_model.MODEL_NAME}"
    auc = None
    if counts.train_rows and 0 < counts.train_fraud < counts.train_rows:
        model = fraud_model.fit(train_df)
        fraud_model.save(model, path)
        auc = fraud_model.auc(model, test_df) if counts.test_rows else None
    data.unpersist()
    report = spark.createDataFrame(
        [(fraud_model.MODEL_NAME, counts.train_rows, counts.test_rows, counts.test_fraud, auc)],
        "model_version string, train_rows bigint, test_rows bigint, test_fraud bigint, test_auc double",
    )
    return report, path


def train_fraud_model(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Train the fraud model on labelled outcomes with a time-based hold-out; saves the model
    under its version name for the scorer."""
    prepare(spark)
    report, _ = train(spark, folder, out or job_dir(spark, "train_fraud_model"), key=key)
    return report


def model_score(spark: SparkSession, folder: str, model_path: str | None = None, out: str | None = None, key=None) -> DataFrame:
    """Score transactions with a trained model (trained here when no path is given); the
    labels follow the same thresholds, and the rules take over when no model loads."""
    prepare(spark)
    out = out or job_dir(spark, "model_score")
    # The rule-scored table is written once and serves both training and scoring.
    scored = _scores(spark, folder, out, key)
    if model_path is None:
        _, model_path = train(spark, folder, out, key=key, scored=scored)
    rescored = score(scored.drop("fraud_score", "fraud_label", "fraud_model_version"), model_path)
    return rescored.select("transaction_id", "fraud_score", "fraud_label", "fraud_model_version")


def calibrate_rule_weights(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Recalibrate rule weights and label thresholds against labelled outcomes."""
    prepare(spark)
    out = out or job_dir(spark, "calibrate_rule_weights")
    return fraud_model.calibrate(_scores(spark, folder, out, key), _labels(spark, folder))


def feature_drift(spark: SparkSession, folder: str, trained_until: str = HOLDOUT_FROM, out: str | None = None, key=None) -> DataFrame:
    """Weekly drift of the model's inputs from its training period, to know when to retrain it."""
    prepare(spark)
    out = out or job_dir(spark, "feature_drift")
    return drift.feature_drift(_scores(spark, folder, out, key), event_time(F.lit(trained_until)))


# Drift per model feature and week in DuckDB SQL.
FEATURE_DRIFT_SQL = RAW_SCORES_SQL + """
, inputs AS (
    SELECT CASE WHEN event_ts >= TIMESTAMP '2026-01-15' THEN date_trunc('week', event_ts)::DATE END AS week_start,
           unnest(['amount_cents', 'is_high_risk_amount', 'is_cross_border', 'is_night_transaction', 'mcc_risk_score', 'days_since_last_txn', 'is_new_merchant']) AS feature,
           coalesce(unnest([amount_cents::DOUBLE, is_high_risk_amount::INT, is_cross_border::INT, is_night_transaction::INT, mcc_risk_score, days_since_last_txn, is_new_merchant::INT]), 0) AS value
    FROM labelled
), sorted AS (
    SELECT feature, list(value ORDER BY value) AS v FROM inputs WHERE week_start IS NULL GROUP BY feature
), binned AS (
    SELECT i.feature, week_start, len([k for k in range(1, 10) if v[k * len(v) // 10 + 1] < value]) AS bin
    FROM inputs i LEFT JOIN sorted s ON s.feature = i.feature
), shares AS (
    SELECT feature, week_start, n, b.bin, greatest(len([x for x in bins if x = b.bin]) / n, 0.0001) AS share
    FROM (SELECT feature, week_start, count(*) AS n, list(bin) AS bins FROM binned GROUP BY ALL), range(10) b(bin)
)
SELECT w.feature, w.week_start, any_value(w.n), sum((w.share - t.share) * ln(w.share / t.share)) AS psi, coalesce(psi >= 0.2, false)
FROM shares w LEFT JOIN shares t ON t.feature = w.feature AND t.bin = w.bin AND t.week_start IS NULL
WHERE w.week_start IS NOT NULL
GROUP BY w.feature, w.week_start
"""
