"""Jobs on individual events: schema versions, card-number scrubbing, republishing, replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlane import settings
from cardlane.functions.events import VARIANT_EVENT_SCHEMA, metadata_variant
from cardlane.operators import events, ingest
from cardlane.operators.catalog import field_catalog
from cardlane.plans.ingest import RAW_KEY, raw_table
from cardlane.session import job_dir, prepare
from cardlane.sources import avro, sinks, tables


def schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new event versions read together under the newer schema."""
    prepare(spark)
    return events.evolved(tables.envelopes(spark, folder))


def tokenize_card(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Card numbers leaked into event metadata, replaced by deterministic tokens."""
    prepare(spark)
    k, native = sinks.job_key(key)
    return events.scrub_card_numbers(tables.envelopes(spark, folder), k, native)


def publish_events(spark: SparkSession, folder: str, out: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Republish valid events as canonical JSON keyed by account id, with defaults filled.

    Events missing a required field go to a reject table naming those fields; an audit
    row counts published and rejected events. Messages are keyed by account id so the broker
    keeps each account's order.
    """
    prepare(spark)
    out = out or job_dir(spark, "publish_events")
    evs = events.publishable(tables.envelopes(spark, folder)).persist()
    try:
        sinks.write_table(events.publish_messages(evs), f"{out}/messages", mode="overwrite")
        sinks.write_table(events.publish_rejects(evs), f"{out}/rejects", mode="overwrite")
        sinks.write_table(events.publish_audit(evs), f"{out}/audit", mode="overwrite")
    finally:
        evs.unpersist()
    messages = spark.read.parquet(f"{out}/messages")
    if kafka_options:
        sinks.publish(messages.select("key", "value", F.lit(settings.EVENTS_TOPIC).alias("topic")), kafka_options)
    return messages.select("partition", "offset", "key", "value")


def dlq_replay(spark: SparkSession, folder: str, out: str | None = None, key=None, raw_path: str | None = None) -> DataFrame:
    """Replay parse-failure dead letters after the parser fix.

    The messages that fail to parse are repaired and parsed again. Recovered rows are appended to the
    raw table at ``raw_path`` as the backfill enriches them, unless it has them already; the rest
    stay dead, and so do those that now parse but break the table's rules. Replaying twice gives the
    same rows.
    """
    prepare(spark)
    out = out or job_dir(spark, "dlq_replay")
    k, native = sinks.job_key(key)
    env = tables.envelopes(spark, folder)
    # One look at each payload tells the dead letters, so they need no second search in the archive.
    dead = env.filter(~ingest.is_valid_payload(F.col("value")))
    repaired = dead.withColumn("value", F.encode(events.repair_payload(F.col("value")), "UTF-8"))
    routed = ingest.classify(repaired, k, native).persist()
    try:
        rows = sinks.write_table(ingest.dedup_raw(ingest.raw_rows(routed)), f"{out}/recovered", ["event_date"]).select(*ingest.RAW_COLUMNS)
        sinks.write_table(routed.filter(~F.col("is_conforming")).select("partition", "offset", "kafka_timestamp", "dlq_reason"), f"{out}/still_dead", mode="overwrite")
        sinks.write_table(
            routed.select("partition", "offset", F.col("is_valid").alias("replayed"),
                          F.when(F.col("is_valid"), F.col("transaction_id")).alias("transaction_id")),
            f"{out}/replay", mode="overwrite",
        )
    finally:
        routed.unpersist()
    table = raw_table(raw_path or f"{out}/raw_transactions")
    table.create(spark, rows.schema)
    table.append_missing(rows, RAW_KEY)
    return spark.read.parquet(f"{out}/replay")


def avro_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the messages producers framed as binary records, by schema id, into event rows."""
    prepare(spark)
    return avro.decode(tables.envelopes(spark, folder))


def avro_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise publishable events as framed binary records with schema id 101."""
    prepare(spark)
    evs = events.publishable(tables.envelopes(spark, folder)).filter(F.size("violations") == 0)
    return evs.select("partition", "offset", avro.encode(evs).alias("value"))


def metadata_catalog(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Which metadata fields producers really send, with their types and period.

    The raw table is stored with its metadata as a semi-structured value instead of text, so that this
    and later readers get at single fields without parsing text again.
    """
    prepare(spark)
    out = out or job_dir(spark, "metadata_catalog")
    k, native = sinks.job_key(key)
    raw = ingest.raw_rows(ingest.classify(tables.envelopes(spark, folder), k, native, schema=VARIANT_EVENT_SCHEMA))
    stored = ingest.dedup_raw(raw).withColumn("metadata", metadata_variant(F.col("metadata")))
    table = sinks.write_table(stored, f"{out}/raw_transactions", ["event_date"])
    return field_catalog(table, "metadata", ["kafka_partition", "kafka_offset"], "event_ts")
