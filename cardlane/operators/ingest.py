"""Broker messages to raw-table rows and dead letters.

``classify`` parses every message once and decides its route: valid messages that keep the
raw table's rules become raw rows, everything else a dead letter with a reason. The same
function serves the batch backfill and each streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane import settings
from cardlane.functions import events as ev
from cardlane.functions.tokens import account_token, token
from cardlane.sources import avro

RAW_COLUMNS = [
    "transaction_id", "account_id_token", "account_id", "amount_cents", "amount_dollars", "currency",
    "merchant_id", "merchant_category_code", "mcc_category", "event_type", "event_ts", "event_date",
    "card_last_four", "is_international", "is_high_value", "metadata", "kafka_partition", "kafka_offset",
    "ingested_at",
]
DLQ_COLUMNS = ["kafka_key_token", "kafka_timestamp", "dlq_reason", "partition", "offset"]


def parse_envelopes(envelopes: DataFrame, schema=ev.EVENT_SCHEMA) -> DataFrame:
    """Coordinates, broker time, the key as text, the parsed payload struct ``data`` and
    ``well_formed`` (the payload is one complete JSON object)."""
    text = ev.utf8_text(F.col("value"))
    return envelopes.select(
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        ev.utf8_text(F.col("key")).alias("kafka_key"),
        ev.evaluate_once(ev.parse_event(text, schema)).alias("data"),
        ev.evaluate_once(ev.is_json_object(text)).alias("well_formed"),
    )


def is_valid_payload(value: Column) -> Column:
    """Whether a message's payload is a valid event: one complete JSON object with a transaction id."""
    text = ev.utf8_text(value)
    named = F.from_json(text, T.StructType([ev.EVENT_SCHEMA["transaction_id"]]), ev.STRICT_JSON)["transaction_id"]
    return F.coalesce(named.isNotNull(), F.lit(False)) & ev.is_json_object(text)


def conforms(df: DataFrame | None = None) -> Column:
    """The raw table's rules: required columns present and text within its maximum length."""
    cond = F.lit(True)
    for name in settings.REQUIRED_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    for name, limit in settings.MAX_LENGTHS.items():
        cond = cond & F.coalesce(F.length(F.col(name)) <= F.lit(limit), F.lit(True))
    return cond


def enrich_columns(ingested_at: Column | None = None) -> list[Column]:
    """Raw-table columns from flat event columns, minus the token and the broker coordinates."""
    ts = ev.event_time(F.col("event_timestamp"))
    return [
        F.col("transaction_id"),
        F.lit(settings.MASKED_ACCOUNT_ID).alias("account_id"),
        F.col("amount_cents"),
        ev.amount_dollars(F.col("amount_cents")).alias("amount_dollars"),
        ev.normalize_currency(F.col("currency")).alias("currency"),
        F.col("merchant_id"),
        F.col("merchant_category_code"),
        ev.mcc_category(F.col("merchant_category_code")).alias("mcc_category"),
        F.col("event_type"),
        ts.alias("event_ts"),
        F.to_date(ts).alias("event_date"),
        F.col("card_last_four"),
        F.coalesce(F.col("is_international"), F.lit(False)).alias("is_international"),
        ev.high_value(F.col("amount_cents")).alias("is_high_value"),
        ev.metadata_json(F.col("metadata")).alias("metadata"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
    ]


def classify(
    envelopes: DataFrame,
    key: str | bytes | None = None,
    native: bool = False,
    ingested_at: Column | None = None,
    schema: T.StructType = ev.EVENT_SCHEMA,
) -> DataFrame:
    """Every message with its route.

    Columns: the raw-table columns, ``partition``, ``offset``, ``kafka_timestamp``, ``kafka_key``
    (raw key text; never written), ``is_valid``, ``is_conforming`` and ``dlq_reason`` (null for
    conforming rows). Valid means the payload is one complete JSON object with a non-null
    ``transaction_id``.
    """
    parsed = parse_envelopes(envelopes, schema)
    flat = parsed.select("partition", "offset", "kafka_timestamp", "kafka_key", "well_formed", "data.*")
    return route(flat.withColumn("is_valid", F.col("transaction_id").isNotNull() & F.col("well_formed")), key, native, ingested_at)


def classify_binary(envelopes: DataFrame, key: str | bytes | None = None, native: bool = False, ingested_at: Column | None = None) -> DataFrame:
    """The messages framed as binary records with their route, as ``classify`` gives it for JSON.
    Every record that decodes is valid; an empty text in it is a value, not a null."""
    messages = envelopes.select(
        "partition", "offset", F.col("timestamp").alias("kafka_timestamp"), ev.utf8_text(F.col("key")).alias("kafka_key"), "value"
    )
    return route(avro.decoded_events(messages).withColumnRenamed("decoded", "is_valid"), key, native, ingested_at)


def route(events: DataFrame, key: str | bytes | None = None, native: bool = False, ingested_at: Column | None = None) -> DataFrame:
    """Parsed events (coordinates, ``kafka_timestamp``, ``kafka_key``, ``is_valid`` and the event
    fields) to the columns that ``classify`` describes."""
    enriched = events.select(
        "partition",
        "offset",
        "kafka_timestamp",
        "kafka_key",
        "is_valid",
        F.when(F.col("is_valid"), account_token(F.col("account_id"), key, native)).alias("account_id_token"),
        *enrich_columns(ingested_at),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
    )
    ok = F.col("is_valid") & conforms()
    return enriched.withColumns(
        {
            "is_conforming": ok,
            "dlq_reason": F.when(~F.col("is_valid"), F.lit(settings.PARSE_FAILURE)).when(
                ~ok, F.lit(settings.CONSTRAINT_VIOLATION)
            ),
        }
    )


def raw_rows(classified: DataFrame) -> DataFrame:
    """Conforming messages as raw-table rows (before deduplication)."""
    return classified.filter("is_conforming").select(*RAW_COLUMNS)


def no_rows(spark: SparkSession) -> DataFrame:
    """A raw table without rows, for streams that have not written any yet."""
    messages = spark.createDataFrame([], "key binary, value binary, partition int, offset bigint, timestamp timestamp")
    return raw_rows(classify(messages, settings.PUBLIC_TEST_KEY, native=True))


def dead_letters(classified: DataFrame, key: str | bytes | None = None, native: bool = False) -> DataFrame:
    """Dead-letter rows keyed by the token of the message key; the raw key is dropped here."""
    return classified.filter(F.col("dlq_reason").isNotNull()).select(
        token(F.col("kafka_key"), key, native).alias("kafka_key_token"),
        "kafka_timestamp",
        "dlq_reason",
        "partition",
        "offset",
    )


def keep_first(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the lowest by ``order`` (ties broken by every listed column).

    Written as ``row_number() == 1`` so Spark plans a partial group limit before the shuffle:
    a key repeated many times is cut to one row per input partition map-side.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def dedup_raw(raw: DataFrame) -> DataFrame:
    """One raw row per transaction id: the lowest (partition, offset)."""
    return keep_first(raw, "transaction_id", ["kafka_partition", "kafka_offset"])


def dedup_counts(classified: DataFrame) -> DataFrame:
    """One-row audit of a load: messages, dead letters by reason, conforming rows, kept and dropped.

    Distinct ids are counted exactly; Spark rewrites the distinct count into a two-level
    aggregate (ids, then totals), both partial, so no task sees all ids.
    """
    totals = classified.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("dlq_reason") == settings.PARSE_FAILURE).alias("parse_failures"),
        F.count_if(F.col("dlq_reason") == settings.CONSTRAINT_VIOLATION).alias("constraint_violations"),
        F.count_if(F.col("is_conforming")).alias("conforming"),
        F.count_distinct(F.when(F.col("is_conforming"), F.col("transaction_id"))).alias("rows_kept"),
    )
    return totals.select(
        "messages",
        "parse_failures",
        "constraint_violations",
        "conforming",
        "rows_kept",
        (F.col("conforming") - F.col("rows_kept")).alias("duplicates_dropped"),
    )
