"""Per-transaction account history and dimension signals.

Within an account (ordered by event time, then transaction id): the previous transaction's
time, whether the merchant is new to the account, the count and amount of the account's
transactions in the last five minutes, and whether the device fingerprint changed. Countries
come from the current account and merchant rows.

Skew: one account may hold a large share of all rows. Accounts with more than
``hot_threshold`` rows are split into time buckets so their rows spread over many tasks;
history that crosses a bucket edge is restored exactly (the five-minute tail of the previous
bucket is replicated into the next one, and the last row of the previous non-empty bucket
comes from a per-bucket summary). The list of hot accounts is bounded by
rows / ``hot_threshold`` and is broadcast. Rows without an account (empty token) are spread
by a hash of their id and get null history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlane import settings

SIGNAL_COLUMNS = [
    "transaction_id", "account_id_token", "event_ts", "merchant_id", "amount_cents", "card_country",
    "merchant_country", "previous_txn_timestamp", "is_new_merchant", "velocity_5min", "velocity_amount_5min",
    "is_high_velocity", "device_fingerprint", "device_fingerprint_changed",
]
HISTORY_COLUMNS = [
    "previous_txn_timestamp", "is_new_merchant", "velocity_5min", "velocity_amount_5min",
    "is_high_velocity", "device_fingerprint_changed",
]

DEFAULT_HOT_THRESHOLD = 2_000_000
DEFAULT_BUCKET_SECONDS = 3600
NO_ACCOUNT_SPREAD = 4096
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a dimension only after checking that it holds at most ``max_rows`` rows;
    beyond that it is joined by shuffle (adaptive execution may still pick broadcast from
    measured sizes). ``max_rows=None`` means the caller already decided."""
    if max_rows is None:
        return dim
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def _stored(df: DataFrame) -> DataFrame:
    """Write a small derived table (here the hot accounts, at most rows / threshold) to the
    checkpoint folder once, so the branches that use it read it instead of each scanning and
    aggregating the rows again. Without a checkpoint folder the plan is kept as it is."""
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df
    return df.checkpoint(eager=True)


def _has_account() -> F.Column:
    return F.col("account_id_token").isNotNull() & (F.col("account_id_token") != F.lit(""))


def _hot_accounts(rows: DataFrame, hot_threshold: int) -> DataFrame:
    """The accounts with more than ``hot_threshold`` rows."""
    counts = rows.filter(_has_account()).groupBy("account_id_token").agg(F.count(F.lit(1)).alias("_n"))
    return _stored(counts.filter(F.col("_n") > F.lit(hot_threshold)).select("account_id_token", F.lit(True).alias("_hot")))


def _no_account_part() -> F.Column:
    """Spreads the rows without an account, which have no history, over many tasks."""
    return -1 - F.pmod(F.xxhash64("transaction_id"), F.lit(NO_ACCOUNT_SPREAD))


def _whole_accounts(base: DataFrame, velocity_us: int) -> DataFrame:
    """History where no account is hot: one shuffle brings each account's rows together."""
    part = F.when(_has_account(), F.lit(0)).otherwise(_no_account_part()).cast("bigint")
    account = Window.partitionBy("account_id_token", "_b")
    by_row = account.orderBy("_us", "transaction_id")
    by_time = account.orderBy("_us").rangeBetween(-velocity_us, 0)
    first = F.min(F.struct("event_ts", "transaction_id")).over(Window.partitionBy("account_id_token", "_b", "merchant_id"))
    return (
        base.withColumns({"_b": part, "_us": F.unix_micros("event_ts")})
        .withColumn("_first", F.when(F.col("merchant_id").isNotNull(), first))
        .withColumn("_prev", F.lag(F.struct(F.col("event_ts").alias("ts"), F.col("device_fingerprint").alias("dev"))).over(by_row))
        .withColumns({"velocity_5min": F.count(F.lit(1)).over(by_time), "velocity_amount_5min": F.sum("amount_cents").over(by_time)})
        .withColumn("_prev_bucket", F.lit(None).cast("struct<ts: timestamp, dev: string>"))
        .drop("_us")
    )


def _split_accounts(rows: DataFrame, base: DataFrame, hot: DataFrame, bucket_us: int, velocity_us: int) -> DataFrame:
    """The same with the rows of ``hot`` accounts split into time buckets."""
    has_account = _has_account()
    base = base.join(F.broadcast(hot), "account_id_token", "left").withColumn("_hot", F.coalesce("_hot", F.lit(False)))

    ts_us = F.unix_micros(F.col("event_ts"))
    bucket = (
        F.when(~has_account, _no_account_part())
        .when(F.col("_hot"), F.floor(ts_us / F.lit(bucket_us)))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    base = base.withColumn("_b", bucket).withColumn("_ctx", F.lit(False))

    # Five-minute tail of each hot bucket, replicated into the next bucket as context.
    tail = base.filter(F.col("_hot") & has_account & (ts_us >= (F.col("_b") + 1) * F.lit(bucket_us) - F.lit(velocity_us)))
    tail = tail.withColumn("_b", F.col("_b") + 1).withColumn("_ctx", F.lit(True))
    both = base.unionByName(tail)

    by_row = Window.partitionBy("account_id_token", "_b").orderBy("event_ts", "transaction_id")
    by_time = (
        Window.partitionBy("account_id_token", "_b")
        .orderBy(F.unix_micros(F.col("event_ts")))
        .rangeBetween(-velocity_us, 0)
    )
    windowed = (
        both.withColumn("_prev", F.lag(F.struct(F.col("event_ts").alias("ts"), F.col("device_fingerprint").alias("dev"))).over(by_row))
        .withColumn("velocity_5min", F.count(F.lit(1)).over(by_time))
        .withColumn("velocity_amount_5min", F.sum("amount_cents").over(by_time))
        .filter(~F.col("_ctx"))
    )

    # Last row of the previous non-empty bucket, for the first row of each hot bucket.
    summary = (
        base.filter(F.col("_hot") & has_account)
        .groupBy("account_id_token", "_b")
        .agg(F.max(F.struct(F.col("event_ts").alias("ts"), "transaction_id", F.col("device_fingerprint").alias("dev"))).alias("_last"))
    )
    summary = summary.select(
        "account_id_token", "_b",
        F.lag("_last").over(Window.partitionBy("account_id_token").orderBy("_b")).alias("_prev_bucket"),
    )
    windowed = windowed.join(summary, ["account_id_token", "_b"], "left")

    # First (event_ts, transaction_id) of each account at each merchant.
    firsts = (
        rows.filter(has_account)
        .groupBy("account_id_token", "merchant_id")
        .agg(F.min(F.struct("event_ts", "transaction_id")).alias("_first"))
    )
    return windowed.join(firsts, ["account_id_token", "merchant_id"], "left")


def with_signals(
    rows: DataFrame,
    accounts_current: DataFrame | None,
    merchants_current: DataFrame | None,
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    velocity_seconds: int = settings.VELOCITY_WINDOW_SECONDS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add the signal columns to ``rows`` (which need transaction_id, account_id_token,
    event_ts, merchant_id, amount_cents and metadata as JSON text; other columns are kept).

    ``rows`` is read several times (counts and, with hot accounts, bucket summaries and merchant
    firsts), so it should be a stored table rather than a long computation.
    """
    if bucket_seconds < velocity_seconds:
        raise ValueError("bucket_seconds must cover the velocity window")
    bucket_us = bucket_seconds * 1_000_000
    velocity_us = velocity_seconds * 1_000_000
    has_account = _has_account()

    base = rows.withColumn("device_fingerprint", F.get_json_object(F.col("metadata"), "$.device_fingerprint"))

    # An account is hot only among more rows than the threshold.
    hot = _hot_accounts(rows, hot_threshold) if rows.count() > hot_threshold else None
    if hot is None or hot.isEmpty():
        windowed = _whole_accounts(base, velocity_us)
    else:
        windowed = _split_accounts(rows, base, hot, bucket_us, velocity_us)

    prev_ts = F.when(F.col("_prev").isNotNull(), F.col("_prev.ts")).otherwise(F.col("_prev_bucket.ts"))
    prev_dev = F.when(F.col("_prev").isNotNull(), F.col("_prev.dev")).otherwise(F.col("_prev_bucket.dev"))
    changed = F.coalesce(
        F.col("device_fingerprint").isNotNull() & prev_dev.isNotNull() & (F.col("device_fingerprint") != prev_dev),
        F.lit(False),
    )
    history = {
        "previous_txn_timestamp": prev_ts,
        "is_new_merchant": F.struct("event_ts", "transaction_id") == F.col("_first"),
        "velocity_5min": F.col("velocity_5min"),
        "velocity_amount_5min": F.col("velocity_amount_5min"),
        "is_high_velocity": F.col("velocity_5min") >= F.lit(settings.HIGH_VELOCITY_COUNT),
        "device_fingerprint_changed": changed,
    }
    out = windowed.withColumns({k: F.when(has_account, v) for k, v in history.items()})
    out = out.drop("_hot", "_b", "_ctx", "_prev", "_prev_bucket", "_first")

    if accounts_current is not None:
        out = out.join(broadcast_if_small(accounts_current, broadcast_rows), "account_id_token", "left")
    else:
        out = out.withColumn("card_country", F.lit(None).cast("string"))
    if merchants_current is not None:
        out = out.join(broadcast_if_small(merchants_current, broadcast_rows), "merchant_id", "left")
    else:
        out = out.withColumn("merchant_country", F.lit(None).cast("string"))
    return out
