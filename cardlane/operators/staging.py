"""Staging: one current row per transaction from the stream and the file feed.

Candidates from both sources are ranked by arrival; the latest wins. The same ranking drives
the batch staging build, the upsert of late arrivals and the streaming upsert, so all three
agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlane.operators.signals import broadcast_if_small

STG_COLUMNS = [
    "transaction_id", "account_id_token", "amount_cents", "amount_dollars", "currency", "merchant_id",
    "merchant_category_code", "mcc_category", "event_type", "event_ts", "event_date", "card_last_four",
    "is_international", "is_high_value", "metadata", "source", "arrived_at",
]
# Tie-breaking columns kept next to the staging columns while ranking.
RANK_COLUMNS = ["kafka_partition", "kafka_offset", "source_file", "file_row_number"]
CANDIDATE_COLUMNS = STG_COLUMNS + RANK_COLUMNS


def stream_candidates(raw: DataFrame) -> DataFrame:
    """Raw rows from broker messages (before deduplication): source 'stream', arrived at broker time."""
    return raw.select(
        *[c for c in STG_COLUMNS if c not in ("source", "arrived_at")],
        F.lit("stream").alias("source"),
        F.col("kafka_timestamp").alias("arrived_at"),
        "kafka_partition",
        "kafka_offset",
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("file_row_number"),
    )


def file_candidates(loaded: DataFrame) -> DataFrame:
    """Rows loaded from landing files: source 'file', arrived when the file landed."""
    return loaded.select(
        *[c for c in STG_COLUMNS if c not in ("source", "arrived_at")],
        F.lit("file").alias("source"),
        F.col("landed_at").alias("arrived_at"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        "source_file",
        "file_row_number",
    )


def rank_order() -> list[Column]:
    """Latest arrival first; then stream before file; then greatest partition and offset; then
    greatest file and row number."""
    return [
        F.col("arrived_at").desc_nulls_last(),
        F.when(F.col("source") == "stream", 1).otherwise(0).desc(),
        F.col("kafka_partition").desc_nulls_last(),
        F.col("kafka_offset").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("file_row_number").desc_nulls_last(),
    ]


def latest_per_transaction(candidates: DataFrame) -> DataFrame:
    """The top-ranked candidate per transaction id, keeping the rank columns.

    ``row_number() == 1`` lets Spark apply a partial per-key limit before the shuffle, so an
    id repeated many times (a hot key) is reduced map-side.
    """
    w = Window.partitionBy("transaction_id").orderBy(*rank_order())
    return candidates.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def staging(candidates: DataFrame) -> DataFrame:
    return latest_per_transaction(candidates).select(*STG_COLUMNS)


def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target`` by transaction id; both carry the candidate columns.

    An unseen id is inserted, a known one replaced when the update ranks higher, and several
    updates for one id resolve to the highest. Rows whose id no update names pass through
    unchanged, and without a shuffle as long as the updates' ids are few enough to broadcast.
    Applying the same updates again changes nothing. ``updates`` should be a stored table.
    """
    ids = broadcast_if_small(updates.select("transaction_id").distinct())
    target, updates = target.select(*CANDIDATE_COLUMNS), updates.select(*CANDIDATE_COLUMNS)
    changed = latest_per_transaction(target.join(ids, "transaction_id", "left_semi").unionByName(updates))
    return target.join(ids, "transaction_id", "left_anti").unionByName(changed)


def key_audit(candidates: DataFrame) -> DataFrame:
    """Transaction ids with more than one candidate, telling plain resends from changed versions.

    Two partial aggregates: per (id, version) first, then per id, so an id with very many
    candidates never gathers in one task and distinct versions are counted exactly (nulls
    compare equal, as grouping treats them).
    """
    version = ["account_id_token", "amount_cents", "currency", "merchant_id", "merchant_category_code", "event_type", "event_ts"]
    per_version = candidates.groupBy("transaction_id", *version).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("source") == "stream").alias("s"),
        F.count_if(F.col("source") == "file").alias("f"),
    )
    return (
        per_version.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("candidate_rows"),
            F.sum("s").alias("stream_rows"),
            F.sum("f").alias("file_rows"),
            F.count(F.lit(1)).alias("distinct_versions"),
        )
        .filter("candidate_rows > 1")
    )
