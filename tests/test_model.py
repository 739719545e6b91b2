import datetime as dt
import random

from pyspark.sql import functions as F

from cardlane.operators import model as fraud_model
from cardlane.operators import scoring
from cardlane.plans.fraud import score
from cardlane.session import job_dir


def featured_rows(spark, n=400, seed=9):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        fraud = rnd.random() < 0.3
        cents = rnd.randint(60_000, 200_000) if fraud else rnd.randint(100, 40_000)
        ts = dt.datetime(2026, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 40))
        rows.append((f"t{i}", cents, "US", "FR" if fraud and rnd.random() < 0.7 else "US", ts, None,
                     rnd.random() < 0.5, rnd.choice(["GROCERY", "ATM_CASH"]), fraud))
    df = spark.createDataFrame(
        rows,
        "transaction_id string, amount_cents bigint, card_country string, merchant_country string, event_ts timestamp, "
        "previous_txn_timestamp timestamp, is_new_merchant boolean, mcc_category string, is_fraud boolean",
    )
    return scoring.with_features(df)


def test_missing_model_falls_back_to_rules(spark):
    df = featured_rows(spark, 20).drop("is_fraud")
    scored = score(df, "/nonexistent/model/path")
    assert {r.fraud_model_version for r in scored.collect()} == {"rule_based_v1"}


def test_trained_model_scores_and_labels(spark):
    featured = featured_rows(spark)
    labels = featured.select("transaction_id", "is_fraud", F.col("event_ts").alias("labeled_at"))
    data = fraud_model.labelled(featured.drop("is_fraud"), labels)
    model = fraud_model.fit(data.filter(F.col("event_ts") < "2026-01-30"), max_iter=10)
    auc = fraud_model.auc(model, data.filter(F.col("event_ts") >= "2026-01-30"))
    assert auc is not None and auc >= 0.8
    path = f"{job_dir(spark, 'model-test')}/fraud_gbt_test"
    fraud_model.save(model, path)
    scored = score(featured.drop("is_fraud"), path).collect()
    assert {r.fraud_model_version for r in scored} == {"fraud_gbt_test"}
    assert all(0.0 <= r.fraud_score <= 1.0 for r in scored)
    for r in scored:
        want = "BLOCK" if r.fraud_score >= 0.95 else "REVIEW" if r.fraud_score >= 0.75 else "ALLOW"
        assert r.fraud_label == want
    by_features = {}
    for r in scored:
        k = (r.amount_cents, r.is_high_risk_amount, r.is_cross_border, r.is_night_transaction, r.mcc_risk_score,
             r.days_since_last_txn, r.is_new_merchant)
        by_features.setdefault(k, set()).add(r.fraud_score)
    assert all(len(v) == 1 for v in by_features.values())


def test_single_class_gives_no_auc(spark):
    featured = featured_rows(spark, 50)
    labels = featured.select("transaction_id", F.lit(False).alias("is_fraud"), F.col("event_ts").alias("labeled_at"))
    data = fraud_model.labelled(featured.drop("is_fraud"), labels)
    model = fraud_model.fit(featured_rows(spark, 100).withColumn("label", F.col("is_fraud").cast("double")), max_iter=3)
    assert fraud_model.auc(model, data) is None


def test_model_named_in_configuration(spark):
    from cardlane.plans.fraud import MODEL_PATH_CONF, configured_model

    assert configured_model(spark, "/explicit") == "/explicit"
    spark.conf.set(MODEL_PATH_CONF, "/from/settings")
    try:
        assert configured_model(spark) == "/from/settings"
        df = featured_rows(spark, 10).drop("is_fraud")
        assert {r.fraud_model_version for r in score(df, configured_model(spark)).collect()} == {"rule_based_v1"}
    finally:
        spark.conf.unset(MODEL_PATH_CONF)
    assert configured_model(spark) is None
