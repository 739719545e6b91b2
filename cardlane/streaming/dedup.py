"""Stream deduplication across micro-batches within a time horizon.

A transaction id that reaches the broker again within the horizon is a repeat, whatever micro-batches
the two arrive in. Kept rows are stored by the hour of their broker time, and each batch looks up its
ids in the hours around its own messages only. So the work per batch doesn't grow with the stream's
age, and a partition that lags behind the others by any time loses nothing: no watermark drops rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlane.operators import ingest
from cardlane.sources.sinks import job_key
from cardlane.streaming.batches import LOAD_ID, read_batches, spread_batch, start_query, write_batch

HORIZON_SECONDS = 600
ARRIVAL_HOUR = "arrival_hour"
KNOWN_COLUMNS = f"transaction_id string, kafka_timestamp timestamp, {ARRIVAL_HOUR} bigint, {LOAD_ID} bigint"


def hour_number(seconds: F.Column) -> F.Column:
    return F.floor(seconds / 3600).cast("bigint")


def first_within(rows: DataFrame, seconds: int) -> DataFrame:
    """``rows`` (transaction_id, kafka_timestamp and others) without those that follow another row of
    their id by at most ``seconds``."""
    order = [c for c in ("kafka_timestamp", "kafka_partition", "kafka_offset") if c in rows.columns]
    before = F.lag(F.unix_micros("kafka_timestamp")).over(Window.partitionBy("transaction_id").orderBy(*order))
    gap = F.unix_micros("kafka_timestamp") - before
    return rows.withColumn("_gap", gap).where(F.col("_gap").isNull() | (F.col("_gap") > seconds * 1_000_000)).drop("_gap")


class DedupBatchWriter:
    """``foreachBatch`` handler: writes the batch's rows that are no repeats to ``path``. A retried
    batch replaces its own rows."""

    def __init__(self, path: str, seconds: int = HORIZON_SECONDS):
        self.path = path
        self.seconds = seconds

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        arrived = F.unix_seconds("kafka_timestamp")
        rows = first_within(rows, self.seconds).withColumn(ARRIVAL_HOUR, hour_number(arrived)).persist()
        try:
            around = F.sequence(hour_number(arrived - self.seconds), hour_number(arrived + self.seconds))
            # A trigger takes a bounded number of messages, so the hours around them are few.
            hours = [r.hour for r in rows.select(F.explode(around).alias("hour")).distinct().collect()]
            folders = [f"{ARRIVAL_HOUR}={hour}" for hour in hours]
            earlier = read_batches(rows.sparkSession, self.path, KNOWN_COLUMNS, batch_id, folders) if hours else None
            if earlier is not None:
                known = earlier.select("transaction_id", F.unix_micros("kafka_timestamp").alias("known_at"))
                apart = F.abs(F.unix_micros("kafka_timestamp") - F.col("known_at"))
                same = (F.col("r.transaction_id") == F.col("k.transaction_id")) & (apart <= self.seconds * 1_000_000)
                fresh = rows.alias("r").join(known.alias("k"), same, "left_anti")
            else:
                fresh = rows
            write_batch(fresh, self.path, batch_id, [ARRIVAL_HOUR])
        finally:
            rows.unpersist()


class TransactionDedupWriter(DedupBatchWriter):
    """The same for a batch of broker messages, of which conforming transactions are kept."""

    def __init__(self, path: str, key=None, seconds: int = HORIZON_SECONDS):
        super().__init__(path, seconds)
        self.key, self.native = job_key(key)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        routed = ingest.classify(spread_batch(batch), self.key, self.native).filter("is_conforming")
        super().__call__(routed.select(*ingest.RAW_COLUMNS, "kafka_timestamp"), batch_id)


def start(envelopes: DataFrame, out: str, checkpoint: str, key=None, seconds: int = HORIZON_SECONDS, trigger: dict | None = None):
    """Conforming transactions, deduplicated within the horizon, as a Parquet table at ``out``."""
    writer = envelopes.writeStream.foreachBatch(TransactionDedupWriter(out, key, seconds))
    return start_query(writer, envelopes.sparkSession, checkpoint, trigger)


def read(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out)
    return (ingest.no_rows(spark) if rows is None else rows).select(*ingest.RAW_COLUMNS)
