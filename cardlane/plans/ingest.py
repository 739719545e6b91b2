"""Batch ingest jobs over archived broker messages."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlane import settings
from cardlane.operators import ingest
from cardlane.session import job_dir, prepare
from cardlane.sources import sinks, tables
from cardlane.sources.warehouse import WarehouseTable


def classified_envelopes(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Every archived message with its route, tokenized under the job key."""
    k, native = sinks.job_key(key)
    return ingest.classify(tables.envelopes(spark, folder), k, native)


def raw_backfill(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Rebuild the raw transaction table in one batch from archived broker messages.

    Parses and validates every message, tokenizes the account id, enriches, keeps one row per
    transaction id (the lowest partition and offset) and writes the table partitioned by
    ``event_date``, replacing the previous build. Dead letters go to their own table. The parse
    runs once: the routed messages are persisted for the two writes.
    """
    prepare(spark)
    out = out or job_dir(spark, "raw_backfill")
    k, native = sinks.job_key(key)
    routed = ingest.classify(tables.envelopes(spark, folder), k, native).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw = ingest.dedup_raw(ingest.raw_rows(routed))
        stored = sinks.write_table(raw, f"{out}/raw_transactions", ["event_date"])
        sinks.write_table(ingest.dead_letters(routed, k, native), f"{out}/dead_letters", mode="overwrite")
    finally:
        routed.unpersist()
    return stored.select(*ingest.RAW_COLUMNS)


def raw_table(path: str) -> WarehouseTable:
    """The raw table stored at ``path``, for jobs that add to it."""
    return WarehouseTable(options={"path": path}, partition_by=("event_date",))


#: What names a raw row for good: its message, and the partition that holds it.
RAW_KEY = ["event_date", "kafka_partition", "kafka_offset"]


def binary_ingest(spark: SparkSession, folder: str, out: str | None = None, key=None, raw_path: str | None = None) -> DataFrame:
    """Load the events that producers sent as binary records into the raw table at ``raw_path``.

    The JSON jobs leave these messages to this one. One row per transaction id among them is
    appended (the lowest partition and offset), unless the table has that message already, so a
    rerun adds nothing. Records that don't decode or break the table's rules go to the dead letters.
    Returns the rows that the table holds of these messages.
    """
    prepare(spark)
    out = out or job_dir(spark, "binary_ingest")
    k, native = sinks.job_key(key)
    routed = ingest.classify_binary(tables.envelopes(spark, folder), k, native).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = sinks.write_table(ingest.dedup_raw(ingest.raw_rows(routed)), f"{out}/loaded", ["event_date"]).select(*ingest.RAW_COLUMNS)
        sinks.write_table(ingest.dead_letters(routed, k, native), f"{out}/dead_letters")
    finally:
        routed.unpersist()
    table = raw_table(raw_path or f"{out}/raw_transactions")
    table.create(spark, rows.schema)
    table.append_missing(rows, RAW_KEY)
    return table.read(spark, rows.schema).join(rows.select(*RAW_KEY), RAW_KEY, "left_semi").select(*ingest.RAW_COLUMNS)


def dead_letter_queue(spark: SparkSession, folder: str, out: str | None = None, key=None, kafka_options: dict | None = None) -> DataFrame:
    """Dead letters of the archived messages, with reason and coordinates, keyed by key token.

    Each dead letter is also rendered as a topic message (its record as JSON) and sent to the
    dead-letter topic when broker options are given, or to an outbox table otherwise.
    """
    prepare(spark)
    out = out or job_dir(spark, "dead_letter_queue")
    k, native = sinks.job_key(key)
    dlq = ingest.dead_letters(classified_envelopes(spark, folder, key), k, native)
    sinks.write_table(dlq, f"{out}/dead_letters", mode="overwrite")
    stored = spark.read.parquet(f"{out}/dead_letters")
    sinks.publish(sinks.as_messages(stored, "kafka_key_token", settings.DLQ_TOPIC), kafka_options, f"{out}/dlq_outbox")
    return stored.select(*ingest.DLQ_COLUMNS)


def dedup_audit(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Audit of a batch load: messages in, dead letters by reason, conforming, kept and dropped."""
    prepare(spark)
    return ingest.dedup_counts(classified_envelopes(spark, folder, key))


def dlq_rate(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Daily dead-letter rate of broker messages against the 0.01% target."""
    prepare(spark)
    routed = classified_envelopes(spark, folder, key)
    daily = routed.groupBy(F.to_date("kafka_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("dlq_reason").isNotNull()).alias("dead_letters"),
        F.count_if(F.col("dlq_reason") == settings.PARSE_FAILURE).alias("parse_failures"),
    )
    rate = F.lit(100.0) * F.col("dead_letters") / F.col("messages")
    return daily.select(
        "day", "messages", "dead_letters", "parse_failures",
        rate.alias("dlq_rate_pct"),
        (rate > F.lit(settings.DLQ_RATE_TARGET_PCT)).alias("breach"),
    )


def _sql(name: str) -> str:
    with open(os.path.join(os.path.dirname(__file__), name)) as f:
        return f.read()


# Message routing in DuckDB SQL (a WITH clause ending in ``routed``), shared by the checks below.
ROUTING_SQL = _sql("routing.sql")

# Daily dead-letter rate in DuckDB SQL over the envelopes table.
DLQ_RATE_SQL = ROUTING_SQL + """
SELECT CAST(kafka_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS messages,
       count(*) FILTER (WHERE NOT is_conforming) AS dead_letters,
       count(*) FILTER (WHERE NOT is_valid) AS parse_failures,
       100.0::DOUBLE * count(*) FILTER (WHERE NOT is_conforming) / count(*) AS dlq_rate_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE NOT is_conforming) / count(*) > 0.01 AS breach
FROM routed
GROUP BY 1
"""

# Batch ingest audit in DuckDB SQL over the envelopes table.
DEDUP_AUDIT_SQL = ROUTING_SQL + """
SELECT count(*) AS messages,
       count(*) FILTER (WHERE NOT is_valid) AS parse_failures,
       count(*) FILTER (WHERE is_valid AND NOT is_conforming) AS constraint_violations,
       count(*) FILTER (WHERE is_conforming) AS conforming,
       count(DISTINCT transaction_id) FILTER (WHERE is_conforming) AS rows_kept,
       count(*) FILTER (WHERE is_conforming) - count(DISTINCT transaction_id) FILTER (WHERE is_conforming) AS duplicates_dropped
FROM routed
"""


def hmac_sql(text: str, key: str) -> str:
    """HMAC-SHA256 of a UTF-8 text expression as lowercase hex, in DuckDB SQL (RFC 2104 from two
    sha256 calls); the pads are derived from ``key`` here, so use it only for public keys."""
    k = key.encode("utf-8")
    k = k.ljust(64, b"\x00")
    inner = "".join(f"\\x{b ^ 0x36:02x}" for b in k)
    outer = "".join(f"\\x{b ^ 0x5C:02x}" for b in k)
    inner_digest = f"unhex(sha256('{inner}'::BLOB || encode({text})))"
    return f"sha256('{outer}'::BLOB || {inner_digest})"


# Dead letters in DuckDB SQL over the envelopes table, keyed by the token of the message key
# under the public test key.
DEAD_LETTER_QUEUE_SQL = ROUTING_SQL + f"""
SELECT CASE WHEN key IS NULL OR octet_length(key) = 0 THEN '' ELSE {hmac_sql("decode(key)", settings.PUBLIC_TEST_KEY)} END AS kafka_key_token,
       kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp,
       CASE WHEN NOT is_valid THEN 'PARSE_FAILURE' ELSE 'CONSTRAINT_VIOLATION' END AS dlq_reason,
       "partition", "offset"
FROM routed
WHERE NOT is_conforming
"""
