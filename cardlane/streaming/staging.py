"""Continuous staging: each micro-batch upserts its transactions into the staging table.

Candidates from both streams (broker messages and landing files) are ranked as in the batch
build. Each micro-batch appends its highest-ranking candidate of each transaction to a change log
keyed by batch id (a retry rewrites its own rows); the staging table is the change of every id that
ranks highest, whichever batch or query wrote it. So a late or corrected arrival replaces a row only
when it ranks higher, and the stream keeps no state that grows with the number of transactions.
Readers can compact the log into a snapshot at any time with ``snapshot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlane.operators import ingest, staging
from cardlane.sources import landing
from cardlane.sources.sinks import job_key
from cardlane.streaming.batches import batch_tasks, start_query, write_batch


def envelope_candidates(envelopes: DataFrame, key=None) -> DataFrame:
    k, native = job_key(key)
    return staging.stream_candidates(ingest.classify(envelopes, k, native).filter("is_conforming"))


def notification_candidates(notifications: DataFrame) -> DataFrame:
    exploded = landing.explode_files(notifications.select("path", "landed_at", "body"))
    return staging.file_candidates(landing.loaded_rows(landing.record_rows(exploded)))


class ChangeLogWriter:
    """``foreachBatch`` handler: the batch's highest-ranking candidate of each transaction."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, candidates: DataFrame, batch_id: int) -> None:
        write_batch(staging.latest_per_transaction(candidates).select(*staging.CANDIDATE_COLUMNS), f"{self.root}/changes", batch_id)


def start(envelopes: DataFrame, notifications: DataFrame, root: str, checkpoint: str, key=None, trigger: dict | None = None):
    """One query over both streams; ``trigger`` defaults to every 10 seconds."""
    spark = envelopes.sparkSession
    # A micro-batch may arrive as one file, which one task would parse alone.
    envelopes, notifications = (df.repartition(batch_tasks(spark)) for df in (envelopes, notifications))
    candidates = envelope_candidates(envelopes, key).unionByName(notification_candidates(notifications))
    return start_query(candidates.writeStream.foreachBatch(ChangeLogWriter(root)), spark, checkpoint, trigger)


def current(spark: SparkSession, root: str) -> DataFrame:
    """The staging table: the highest-ranking change of every transaction id."""
    return staging.staging(spark.read.parquet(f"{root}/changes"))


def snapshot(spark: SparkSession, root: str, out: str) -> None:
    """Compact the change log into a staging snapshot partitioned by event_date at ``out``."""
    current(spark, root).write.mode("overwrite").partitionBy("event_date").parquet(out)
