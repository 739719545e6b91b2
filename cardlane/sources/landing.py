"""Staged landing files: bodies to records, and records to raw-table rows.

A body is either a JSON array of objects or JSON objects one per line. Records take the
account token as sent (the feed is tokenized upstream). A body that is neither loads nothing
and is quarantined as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane import settings
from cardlane.functions import events as ev
from cardlane.operators.ingest import conforms, enrich_columns

LANDING_COLUMNS = [
    "transaction_id", "account_id_token", "account_id", "amount_cents", "amount_dollars", "currency",
    "merchant_id", "merchant_category_code", "mcc_category", "event_type", "event_ts", "event_date",
    "card_last_four", "is_international", "is_high_value", "metadata", "source_file", "landed_at",
    "file_row_number", "ingested_at",
]
REJECT_COLUMNS = ["source_file", "landed_at", "file_row_number", "transaction_id", "reason"]


def file_versions(notifications: DataFrame) -> DataFrame:
    """One row per file version (path, landed_at); repeated notifications collapse."""
    return notifications.dropDuplicates(["path", "landed_at"])


def parsed_records(body: Column) -> Column:
    """Array of record structs, or null when the body does not parse.

    Array form: a JSON array whose elements are all objects. Line form: every non-blank line
    is a JSON object.
    """
    schema = ev.LANDING_RECORD_SCHEMA
    as_array = F.from_json(body, T.ArrayType(schema), ev.STRICT_JSON)
    lines = F.filter(F.split(body, "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")) != F.lit(""))
    all_objects = F.forall(lines, ev.is_json_object)
    as_lines = F.transform(lines, lambda line: F.from_json(line, schema, ev.STRICT_JSON))
    return (
        F.when(F.json_array_length(body).isNotNull() & ev.is_one_value(body), as_array)
        .when((F.size(lines) > 0) & all_objects, as_lines)
    )


def explode_files(versions: DataFrame) -> DataFrame:
    """File versions to (source_file, landed_at, parsed, file_row_number, r) rows.

    Unparseable files yield one row with null ``r`` and ``parsed`` false; empty arrays yield none.
    """
    with_records = versions.select(
        F.col("path").alias("source_file"), "landed_at", ev.evaluate_once(parsed_records(F.col("body"))).alias("records")
    )
    parsed = with_records.filter(F.col("records").isNotNull()).select(
        "source_file", "landed_at", F.lit(True).alias("parsed"), F.posexplode("records").alias("pos", "r")
    ).select("source_file", "landed_at", "parsed", (F.col("pos") + 1).cast("bigint").alias("file_row_number"), "r")
    unparsed = with_records.filter(F.col("records").isNull()).select(
        "source_file", "landed_at", F.lit(False).alias("parsed"),
        F.lit(None).cast("bigint").alias("file_row_number"),
        F.lit(None).cast(ev.LANDING_RECORD_SCHEMA).alias("r"),
    )
    return parsed.unionByName(unparsed)


def record_rows(exploded: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Parsed records as raw-table rows plus ``source_file``, ``landed_at``, ``file_row_number``
    and ``is_conforming`` (table rules hold and a token is present)."""
    flat = exploded.filter("parsed").select(
        "source_file",
        "landed_at",
        "file_row_number",
        F.col("r.transaction_id").alias("transaction_id"),
        F.col("r.account_id_token").alias("account_id_token"),
        ev.integer_text(F.col("r.amount_cents")).alias("amount_cents"),
        F.col("r.currency").alias("currency"),
        F.col("r.merchant_id").alias("merchant_id"),
        F.col("r.merchant_category_code").alias("merchant_category_code"),
        F.col("r.event_type").alias("event_type"),
        F.col("r.event_timestamp").alias("event_timestamp"),
        F.col("r.card_last_four").alias("card_last_four"),
        F.col("r.is_international").alias("is_international"),
        ev.metadata_from_text(F.col("r.metadata")).alias("metadata"),
    )
    rows = flat.select("source_file", "landed_at", "file_row_number", "account_id_token", *enrich_columns(ingested_at))
    has_token = F.col("account_id_token").isNotNull() & (F.col("account_id_token") != F.lit(""))
    ok = F.col("transaction_id").isNotNull() & has_token & conforms()
    return rows.withColumn("is_conforming", ok)


def loaded_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("is_conforming").select(*LANDING_COLUMNS)


def rejects(exploded: DataFrame, rows: DataFrame) -> DataFrame:
    """Quarantine: unparseable file versions and records breaking the table rules."""
    files = exploded.filter(~F.col("parsed")).select(
        "source_file", "landed_at", "file_row_number",
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(settings.UNPARSEABLE_FILE).alias("reason"),
    )
    records = rows.filter(~F.col("is_conforming")).select(
        "source_file", "landed_at", "file_row_number", "transaction_id",
        F.lit(settings.CONSTRAINT_VIOLATION).alias("reason"),
    )
    return files.unionByName(records)
