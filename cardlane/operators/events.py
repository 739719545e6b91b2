"""Event-level operators: schema versions, leaked card numbers, republishing, dead-letter replay."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane import settings
from cardlane.functions import events as ev
from cardlane.functions.tokens import card_token
from cardlane.operators.ingest import keep_first

EVOLVED_COLUMNS = ["partition", "offset", *ev.EVENT_FIELDS, "schema_version", "wallet_type"]
PUBLISH_REQUIRED = {
    "account_id": lambda c: c.isNotNull() & (c != F.lit("")),
    "merchant_id": lambda c: c.isNotNull() & (c != F.lit("")),
    "amount_cents": lambda c: c.isNotNull(),
}


def parsed_v2(envelopes: DataFrame) -> DataFrame:
    """Coordinates, broker time, key text and the payload under the newer event version;
    fields are null unless the payload is one complete JSON object."""
    text = ev.utf8_text(F.col("value"))
    parsed = ev.evaluate_once(F.when(ev.is_json_object(text), ev.parse_event(text, ev.EVENT_SCHEMA_V2)))
    return envelopes.select(
        "partition", "offset", F.col("timestamp").alias("kafka_timestamp"),
        ev.utf8_text(F.col("key")).alias("kafka_key"),
        parsed.alias("data"),
    ).select("partition", "offset", "kafka_timestamp", "kafka_key", "data.*")


def evolved(envelopes: DataFrame) -> DataFrame:
    """Valid messages of both event versions under the newer schema; a missing, null or
    mistyped ``schema_version`` is 1, a missing ``wallet_type`` null."""
    rows = parsed_v2(envelopes).filter(F.col("transaction_id").isNotNull())
    return rows.withColumn("schema_version", F.coalesce(F.col("schema_version"), F.lit(1))).select(*EVOLVED_COLUMNS)


def scrub_card_numbers(envelopes: DataFrame, key, native: bool = False) -> DataFrame:
    """Valid messages whose metadata holds ``card_number``: its token and the metadata without it."""
    rows = parsed_v2(envelopes).filter(F.col("transaction_id").isNotNull())
    rows = rows.filter(F.array_contains(F.map_keys(F.coalesce(F.col("metadata"), F.create_map().cast(ev.METADATA_TYPE))), "card_number"))
    return rows.select(
        "partition", "offset",
        card_token(F.col("metadata")["card_number"], key, native).alias("card_number_token"),
        F.to_json(F.map_filter("metadata", lambda k, v: k != F.lit("card_number"))).alias("metadata_scrubbed"),
    )


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text with six fraction digits and no offset (session time zone is UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def complete_events(events: DataFrame, now: Column | None = None, new_ids: bool = True) -> DataFrame:
    """Complete partial event records before publishing: a random UUID where the id is
    missing (when ``new_ids``), the clock ``now`` (default: the current time) as ISO-8601 UTC
    where the event time is missing, and the event defaults for the other optional fields.
    Passing ``now`` and ``new_ids=False`` makes the result repeatable."""
    clock = iso_utc(now if now is not None else F.current_timestamp())
    d = settings.EVENT_DEFAULTS
    filled = {
        "currency": F.coalesce("currency", F.lit(d["currency"])),
        "merchant_category_code": F.coalesce("merchant_category_code", F.lit(d["merchant_category_code"])),
        "event_type": F.coalesce("event_type", F.lit(d["event_type"])),
        "card_last_four": F.coalesce("card_last_four", F.lit(d["card_last_four"])),
        "is_international": F.coalesce("is_international", F.lit(d["is_international"])),
        "metadata": F.coalesce("metadata", F.create_map().cast(ev.METADATA_TYPE)),
        "event_timestamp": F.coalesce("event_timestamp", clock),
    }
    if new_ids:
        filled["transaction_id"] = F.coalesce("transaction_id", F.expr("uuid()"))
    return events.withColumns(filled)


def publishable(envelopes: DataFrame) -> DataFrame:
    """Valid messages, one per transaction id (lowest partition, offset), defaults filled, with
    ``violations``: the required fields each event lacks (empty when it may be published)."""
    rows = parsed_v2(envelopes).filter(F.col("transaction_id").isNotNull())
    rows = keep_first(rows, "transaction_id", ["partition", "offset"])
    rows = complete_events(rows, now=F.col("kafka_timestamp"), new_ids=False)
    checks = [F.when(~check(F.col(name)), F.lit(name)) for name, check in PUBLISH_REQUIRED.items()]
    return rows.withColumn("violations", F.array_compact(F.array(*checks)))


def publish_messages(events: DataFrame) -> DataFrame:
    """Events with every required field as messages keyed by account id: canonical JSON of the 11 fields."""
    ok = events.filter(F.size("violations") == 0)
    return ok.select(
        "partition", "offset", F.col("account_id").alias("key"),
        F.to_json(F.struct(*ev.EVENT_FIELDS)).alias("value"),
    )


def publish_rejects(events: DataFrame) -> DataFrame:
    return events.filter(F.size("violations") > 0).select("partition", "offset", "transaction_id", "violations")


def publish_audit(events: DataFrame) -> DataFrame:
    return events.agg(
        F.count_if(F.size("violations") == 0).alias("published"),
        F.count_if(F.size("violations") > 0).alias("rejected"),
    )


def _repair_one(raw):
    if raw is None:
        return None
    try:
        value = json.loads(bytes(raw).decode("utf-8"))
    except (ValueError, TypeError):
        return None
    if isinstance(value, list) and len(value) == 1 and isinstance(value[0], dict):
        value = value[0]
    if not isinstance(value, dict):
        return None
    return json.dumps({str(k).lower(): v for k, v in value.items()})


@F.pandas_udf(T.StringType())
def repair_payload(payloads: pd.Series) -> pd.Series:
    """The parser fix under test, on binary payloads: a JSON object gets lower-case top-level
    names; a one-object array is unwrapped first. Anything else stays unrepaired (null)."""
    return payloads.map(_repair_one)
