"""Stream scoring with per-account history in Spark's keyed streaming state.

Each account's state holds only what the next transactions need: its latest row (time, id,
device), the merchants it has used, and the rows of its last five minutes. A micro-batch's
rows of one account are scored against that state and then folded into it, so a batch never
re-reads stored history and the state per account is bounded by its merchants and its
five-minute traffic. Rows without an account (empty token) get null history and leave no
state. Repeats of a transaction id within the five-minute tail are dropped.

A row that arrives after later rows of its account is scored against the state at arrival
(its previous row is the latest one seen), which is the usual streaming compromise; the fact
table is the corrected view.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from cardlane import settings
from cardlane.operators import ingest, scoring
from cardlane.sources.sinks import job_key
from cardlane.streaming.batches import write_batch

INPUT_COLUMNS = [
    "transaction_id", "account_id_token", "event_ts", "event_date", "merchant_id", "amount_cents", "mcc_category",
    "metadata", "kafka_partition", "kafka_offset",
]
STATE_SCHEMA = (
    "last_ts timestamp, last_tid string, last_dev string, merchants array<string>, "
    "recent_ts array<timestamp>, recent_amt array<bigint>, recent_tid array<string>"
)
OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id_token", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("mcc_category", T.StringType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("device_fingerprint", T.StringType()),
        T.StructField("previous_txn_timestamp", T.TimestampType()),
        T.StructField("is_new_merchant", T.BooleanType()),
        T.StructField("velocity_5min", T.LongType()),
        T.StructField("velocity_amount_5min", T.LongType()),
        T.StructField("is_high_velocity", T.BooleanType()),
        T.StructField("device_fingerprint_changed", T.BooleanType()),
    ]
)
_OUT = [f.name for f in OUTPUT_SCHEMA.fields]
_HISTORY = ["previous_txn_timestamp", "is_new_merchant", "velocity_5min", "velocity_amount_5min",
            "is_high_velocity", "device_fingerprint_changed"]


def _device(meta):
    if meta is None or (isinstance(meta, float) and np.isnan(meta)):
        return None
    import json

    try:
        v = json.loads(meta).get("device_fingerprint")
    except (ValueError, AttributeError):
        return None
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def account_history(key, batches, state, velocity_seconds: int = settings.VELOCITY_WINDOW_SECONDS,
                    high_velocity: int = settings.HIGH_VELOCITY_COUNT):
    """Score one account's rows of a micro-batch against its state and update the state."""
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(["kafka_partition", "kafka_offset"]).drop_duplicates("transaction_id", keep="first")
    pdf["device_fingerprint"] = pdf["metadata"].map(_device)
    account = key[0]
    if not account:
        for c in _HISTORY:
            pdf[c] = None
        yield pdf[_OUT]
        return
    if state.exists:
        last_ts, last_tid, last_dev, merchants, r_ts, r_amt, r_tid = state.get
        merchants, r_ts, r_amt, r_tid = list(merchants or []), list(r_ts or []), list(r_amt or []), list(r_tid or [])
    else:
        last_ts, last_tid, last_dev, merchants, r_ts, r_amt, r_tid = None, None, None, [], [], [], []
    pdf = pdf[~pdf["transaction_id"].isin(set(r_tid))]
    if pdf.empty:
        return
    pdf = pdf.sort_values(["event_ts", "transaction_id"]).reset_index(drop=True)

    # Velocity: rows of the tail and the batch within [ts - window, ts], ties included.
    ts_all = np.array([np.datetime64(t, "us") for t in r_ts] + list(pdf["event_ts"].values.astype("datetime64[us]")))
    amt_all = np.array(list(r_amt) + list(pdf["amount_cents"].astype("int64")), dtype="int64")
    order = np.argsort(ts_all, kind="stable")
    ts_sorted, amt_sorted = ts_all[order], amt_all[order]
    cum = np.concatenate([[0], np.cumsum(amt_sorted)])
    now = pdf["event_ts"].values.astype("datetime64[us]")
    lo = np.searchsorted(ts_sorted, now - np.timedelta64(velocity_seconds, "s"), side="left")
    hi = np.searchsorted(ts_sorted, now, side="right")
    pdf["velocity_5min"] = (hi - lo).astype("int64")
    pdf["velocity_amount_5min"] = (cum[hi] - cum[lo]).astype("int64")
    pdf["is_high_velocity"] = pdf["velocity_5min"] >= high_velocity

    prev_ts, prev_dev, new, changed = [], [], [], []
    seen = set(merchants)
    p_ts, p_dev = last_ts, last_dev
    for ts, mer, dev in zip(pdf["event_ts"], pdf["merchant_id"], pdf["device_fingerprint"]):
        prev_ts.append(p_ts)
        prev_dev.append(p_dev)
        changed.append(bool(dev is not None and p_dev is not None and dev != p_dev))
        new.append(mer not in seen)
        seen.add(mer)
        p_ts, p_dev = ts, dev
    pdf["previous_txn_timestamp"] = prev_ts
    pdf["is_new_merchant"] = new
    pdf["device_fingerprint_changed"] = changed

    tail = pdf.iloc[-1]
    if last_ts is None or (pd.Timestamp(tail["event_ts"]), tail["transaction_id"]) >= (pd.Timestamp(last_ts), last_tid or ""):
        last_ts, last_tid, last_dev = pd.Timestamp(tail["event_ts"]).to_pydatetime(), tail["transaction_id"], tail["device_fingerprint"]
    horizon = ts_sorted[-1] - np.timedelta64(velocity_seconds, "s")
    tids_all = np.array(list(r_tid) + list(pdf["transaction_id"]), dtype=object)[order]
    keep = ts_sorted >= horizon
    state.update((
        last_ts, last_tid, last_dev, sorted(seen),
        [dt.datetime.fromtimestamp(t.astype("datetime64[us]").astype("int64") / 1e6, dt.timezone.utc).replace(tzinfo=None) for t in ts_sorted[keep]],
        [int(a) for a in amt_sorted[keep]],
        [str(t) for t in tids_all[keep]],
    ))
    yield pdf[_OUT]


def with_account_state(rows: DataFrame) -> DataFrame:
    """Streaming rows (raw-table columns) with history columns from per-account state."""
    return rows.select(*INPUT_COLUMNS).groupBy("account_id_token").applyInPandasWithState(
        account_history, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


class StateScoringWriter:
    """Adds countries, features and rule scores to each micro-batch of history rows, writes
    them keyed by batch id, and writes the batch's fraud summary."""

    def __init__(self, root: str, accounts: DataFrame | None, merchants: DataFrame | None):
        from cardlane.operators import signals

        self.root = root
        self.accounts = signals.broadcast_if_small(accounts) if accounts is not None else None
        self.merchants = signals.broadcast_if_small(merchants) if merchants is not None else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if self.accounts is not None:
            rows = rows.join(self.accounts, "account_id_token", "left")
        else:
            rows = rows.withColumn("card_country", F.lit(None).cast("string"))
        if self.merchants is not None:
            rows = rows.join(self.merchants, "merchant_id", "left")
        else:
            rows = rows.withColumn("merchant_country", F.lit(None).cast("string"))
        scored = scoring.with_rule_score(scoring.with_features(rows)).persist()
        try:
            if scored.isEmpty():
                return
            write_batch(scored.drop("triggered_rules").repartition(1), f"{self.root}/scored", batch_id)
            summary = scoring.summary(scored).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            write_batch(summary, f"{self.root}/summaries", batch_id)
        finally:
            scored.unpersist()


def start(envelopes: DataFrame, root: str, checkpoint: str, accounts: DataFrame | None = None,
          merchants: DataFrame | None = None, key=None, trigger: dict | None = None):
    """Start stream scoring with keyed account state over a streaming DataFrame of envelopes."""
    k, native = job_key(key)
    rows = ingest.raw_rows(ingest.classify(envelopes, k, native))
    writer = with_account_state(rows).writeStream.outputMode("append").foreachBatch(StateScoringWriter(root, accounts, merchants))
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": settings.TRIGGER_INTERVAL}))
    return writer.start()
