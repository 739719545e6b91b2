"""Writers: partitioned Parquet tables, topic messages and the message outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlane import settings
from cardlane.functions.tokens import resolve_key


def job_key(key: str | bytes | None = None) -> tuple[str | bytes, bool]:
    """The key a job tokenizes with, and whether it may be evaluated natively.

    The key is the given one or the one in the environment; without either the job fails. It is
    treated as secret (evaluated in a UDF that keeps it out of plans), unless it is the public key
    of the sample tables, which is evaluated natively.
    """
    key = resolve_key(key)
    return key, key == settings.PUBLIC_TEST_KEY.encode()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write a Parquet table, optionally partitioned (for example by event_date), and read it back;
    a table without rows keeps its columns.

    A partitioned write is rebalanced on its partition columns first: rows of one date go to
    the same tasks (few files per date), and adaptive execution splits a very large date over
    several tasks and merges small ones, without a sampling pass over the input.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    # Whatever the session's setting, an overwrite leaves no partition of an earlier run behind.
    w = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite exactly the partitions present in ``df``; others stay untouched.

    This is what makes a retried write idempotent: rerunning it rewrites the same partitions.
    Rows are rebalanced on the partition columns first, so each partition is written by few
    tasks.
    """
    df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def as_messages(df: DataFrame, key_col: str, topic: str) -> DataFrame:
    """Rows as topic messages: ``key`` text, ``value`` = the row as a JSON object, ``topic``."""
    cols = [c for c in df.columns]
    return df.select(
        F.col(key_col).cast("string").alias("key"),
        F.to_json(F.struct(*cols)).alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(messages: DataFrame, kafka_options: dict | None, outbox_path: str | None = None) -> None:
    """Send messages to the broker when connection options are given, else write them as an
    outbox table of this run, which a relay publishes later."""
    if kafka_options:
        messages.write.format("kafka").options(**kafka_options).save()
    elif outbox_path:
        messages.write.mode("overwrite").parquet(outbox_path)
