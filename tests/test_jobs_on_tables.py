"""Whole jobs on the small sample tables and on the table copy with nulls and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from cardlane.plans import fraud, ingest, staging


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_backfill_laws(spark, folder):
    raw = ingest.raw_backfill(spark, folder)
    audit = ingest.dedup_audit(spark, folder).first()
    assert raw.count() == raw.select("transaction_id").distinct().count() == audit.rows_kept
    assert audit.messages == audit.parse_failures + audit.constraint_violations + audit.conforming
    env = spark.read.parquet(f"{folder}/envelopes.parquet")
    raw_ids = {(r.key or b"").decode("utf-8", "replace").strip() for r in env.select("key").collect()} - {""}
    leaked = raw.filter(F.col("account_id_token").isin(list(raw_ids)) | (F.col("account_id") != "[TOKENIZED]"))
    assert leaked.count() == 0
    dlq = ingest.dead_letter_queue(spark, folder)
    assert dlq.count() == audit.parse_failures + audit.constraint_violations
    assert dlq.filter(F.col("kafka_key_token").isin(list(raw_ids))).count() == 0


def test_summary_laws(spark, folder):
    total = fraud.fraud_summary(spark, folder).first()
    daily = fraud.daily_fraud_summary(spark, folder).agg(
        F.sum("total_transactions"), F.sum("blocked"), F.sum("review_queue")
    ).first()
    assert tuple(daily) == (total.total_transactions, total.blocked, total.review_queue)
    routes = {r.route: r["count"] for r in fraud.route_decisions(spark, folder).groupBy("route").count().collect()}
    assert routes.get("DECLINE", 0) == total.blocked and routes.get("REVIEW_QUEUE", 0) == total.review_queue
    scored = fraud.score_transactions(spark, folder)
    bad = scored.filter((F.col("fraud_score") < 0.03) | (F.col("fraud_score") > 1) | F.col("fraud_score").isin(0.75, 0.95))
    assert bad.count() == 0


def test_staging_laws(spark, folder):
    stg = staging.stg_transactions(spark, folder)
    assert stg.count() == stg.select("transaction_id").distinct().count()
    merged = staging.merge_late(spark, folder)
    assert sorted(map(tuple, merged.drop("metadata").collect())) == sorted(map(tuple, stg.drop("metadata").collect()))
    report = staging.retention(spark, folder).collect()
    expired = [r.event_date for r in report if r.expired]
    kept = [r.event_date for r in report if not r.expired]
    assert not expired or not kept or max(expired) < min(kept)
    assert sum(r.row_count for r in report) == stg.count()
