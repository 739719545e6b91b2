"""Streaming ingest: broker messages to the append-only raw table and the dead-letter queue."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlane import settings
from cardlane.operators import ingest
from cardlane.sources.sinks import as_messages, job_key
from cardlane.sources.warehouse import WarehouseTable
from cardlane.streaming.batches import LOAD_ID, load_number, path_exists, read_batches, spread_batch, start_query, write_batch


class IngestBatchWriter:
    """``foreachBatch`` handler of the ingest stream.

    Per micro-batch: parse and route every message once, keep one row per transaction id
    within the batch (lowest partition, offset), append the rows to ``{root}/raw`` partitioned
    by event_date, the dead letters to ``{root}/dead_letters`` (and as messages to the broker when
    ``kafka_options`` are given), and one ledger row. All writes are keyed by the batch id, so a
    retried batch replaces its own output; empty batches write nothing. The raw account id is
    dropped before anything is written. With a ``warehouse`` table, the batch's rows are appended to
    that, too; a retried batch adds what is missing there.
    """

    def __init__(self, root: str, key=None, kafka_options: dict | None = None, warehouse: WarehouseTable | None = None):
        self.root = root
        self.warehouse = warehouse
        self.key, self.native = job_key(key)
        self.kafka_options = kafka_options

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        loaded_at = F.timestamp_micros(F.lit(int(time.time() * 1_000_000)))
        routed = ingest.classify(spread_batch(batch), self.key, self.native, ingested_at=loaded_at).persist()
        try:
            if routed.isEmpty():
                return
            raw = ingest.raw_rows(routed)
            kept = ingest.dedup_raw(raw)
            write_batch(kept, f"{self.root}/raw", batch_id, ["event_date"])
            if self.warehouse:
                self._append_to_warehouse(kept, batch_id)
            dead = ingest.dead_letters(routed, self.key, self.native)
            write_batch(dead, f"{self.root}/dead_letters", batch_id)
            if self.kafka_options:
                as_messages(dead, "kafka_key_token", settings.DLQ_TOPIC).write.format("kafka").options(**self.kafka_options).save()
            counts = ingest.dedup_counts(routed).select(
                F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
                F.col("messages").alias("rows_in"),
                "conforming",
                "rows_kept",
                "duplicates_dropped",
                (F.col("parse_failures") + F.col("constraint_violations")).alias("dead_letters"),
                loaded_at.alias("loaded_at"),
            )
            write_batch(counts, f"{self.root}/ledger", batch_id)
        finally:
            routed.unpersist()


    def _append_to_warehouse(self, kept: DataFrame, batch_id: int) -> None:
        spark, number = kept.sparkSession, load_number(kept.sparkSession, batch_id)
        this_batch = F.col(LOAD_ID) == number
        schema = kept.withColumn(LOAD_ID, F.lit(number)).schema
        rows = spark.read.schema(schema).parquet(f"{self.root}/raw").where(this_batch)
        self.warehouse.create(spark, schema)
        self.warehouse.append_missing(rows, ["kafka_partition", "kafka_offset"], scope=this_batch)


def start(envelopes: DataFrame, root: str, checkpoint: str, key=None, trigger: dict | None = None,
          kafka_options: dict | None = None, warehouse: WarehouseTable | None = None):
    """Start the ingest stream; ``trigger`` defaults to one micro-batch every 10 seconds."""
    writer = envelopes.writeStream.foreachBatch(IngestBatchWriter(root, key, kafka_options, warehouse))
    return start_query(writer, envelopes.sparkSession, checkpoint, trigger)


def raw_table(spark: SparkSession, root: str) -> DataFrame:
    rows = read_batches(spark, f"{root}/raw")
    return (ingest.no_rows(spark) if rows is None else rows).select(*ingest.RAW_COLUMNS)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per written batch: rows in, kept, dropped, with running rows and batch counts in the order of
    writing. (A stream that starts with a new checkpoint numbers its batches from 0 again.)"""
    if not path_exists(spark, f"{root}/ledger"):
        return spark.createDataFrame([], "batch_id bigint, rows_in bigint, rows_kept bigint, duplicates_dropped bigint, running_rows bigint, running_batches bigint")
    w = Window.orderBy("loaded_at", "batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return spark.read.parquet(f"{root}/ledger").drop(LOAD_ID).select(
        "batch_id", "rows_in", "rows_kept", "duplicates_dropped",
        F.sum("rows_kept").over(w).alias("running_rows"),
        F.count(F.lit(1)).over(w).alias("running_batches"),
    )
