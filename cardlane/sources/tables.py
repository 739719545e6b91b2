"""Source tables and current versions of the dimension tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlane.session import table_path

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet source table, projecting only the columns a job needs."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read in fewer splits than the cluster has cores (a few large files)
    round-robin over all cores before CPU-heavy parsing. Inputs already split at least that
    finely (the normal case for large tables) are returned unchanged, without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Archived broker messages: key, value, topic, partition, offset, timestamp."""
    return spread(read(spark, folder, "envelopes", ENVELOPE_COLUMNS))


def landing_files(spark: SparkSession, folder: str, feeds: tuple[str, ...] = ("landing_files",)) -> DataFrame:
    """Landing-file notifications of one or more feeds: path, landed_at and the whole body."""
    files = [read(spark, folder, feed, ["path", "landed_at", "body"]) for feed in feeds]
    return spread(reduce(DataFrame.unionByName, files))


def clean_country(col):
    """Trimmed, upper-cased ISO country."""
    return F.upper(F.trim(col))


def current_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account token: the version with the greatest ``updated_at``.

    ``max`` over a struct led by ``updated_at`` is a partial aggregate, so a token with many
    versions never gathers in one task.
    """
    latest = accounts.groupBy("account_id_token").agg(
        F.max(F.struct("updated_at", "card_country")).alias("v")
    )
    return latest.select("account_id_token", clean_country(F.col("v.card_country")).alias("card_country"))


def current_merchants(merchants: DataFrame) -> DataFrame:
    """One row per merchant id: the version with the greatest ``onboarded_at``."""
    latest = merchants.groupBy("merchant_id").agg(
        F.max(F.struct("onboarded_at", "merchant_country")).alias("v")
    )
    return latest.select("merchant_id", clean_country(F.col("v.merchant_country")).alias("merchant_country"))
