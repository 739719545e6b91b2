import datetime as dt
import json
import random

from cardlane.operators import signals

T = dt.datetime(2026, 1, 10, 23, 50, 0)


def rows_frame(spark, rows):
    data = [
        (tid, acct, ts, mer, amt, json.dumps({"device_fingerprint": dev}) if dev is not None else None)
        for tid, acct, ts, mer, amt, dev in rows
    ]
    return spark.createDataFrame(
        data, "transaction_id string, account_id_token string, event_ts timestamp, merchant_id string, amount_cents bigint, metadata string"
    )


def brute_force(rows, velocity=300):
    """Signals computed row by row in plain Python."""
    out = {}
    by_acct = {}
    for r in rows:
        by_acct.setdefault(r[1], []).append(r)
    for acct, items in by_acct.items():
        items = sorted(items, key=lambda r: (r[2], r[0]))
        for i, (tid, _, ts, mer, amt, dev) in enumerate(items):
            if acct == "":
                out[tid] = (None, None, None, None, None)
                continue
            prev = items[i - 1] if i else None
            window = [r for r in items if ts - dt.timedelta(seconds=velocity) <= r[2] <= ts]
            new = all(r[3] != mer for r in items[:i])
            changed = bool(prev and dev is not None and prev[5] is not None and dev != prev[5])
            out[tid] = (prev[2] if prev else None, new, len(window), sum(r[4] for r in window), changed)
    return out


def collect(df):
    return {
        r.transaction_id: (r.previous_txn_timestamp, r.is_new_merchant, r.velocity_5min, r.velocity_amount_5min, r.device_fingerprint_changed)
        for r in df.collect()
    }


def sample_rows(n=300, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        acct = rnd.choice(["hot"] * 6 + ["a", "b", ""])
        ts = T + dt.timedelta(seconds=rnd.choice([0, 0, 60, 299, 300, 301]) + 600 * rnd.randint(0, 20))
        rows.append((f"t{i:04d}", acct, ts, rnd.choice(["m1", "m2", "m3"]), rnd.randint(1, 500), rnd.choice(["d1", "d2", None])))
    return rows


def test_matches_brute_force(spark):
    rows = sample_rows()
    got = collect(signals.with_signals(rows_frame(spark, rows), None, None))
    assert got == brute_force(rows)


def test_hot_account_buckets_give_the_same_result(spark):
    rows = sample_rows(seed=11)
    df = rows_frame(spark, rows)
    plain = collect(signals.with_signals(df, None, None))
    split = collect(signals.with_signals(df, None, None, hot_threshold=10, bucket_seconds=600))
    assert split == plain == brute_force(rows)


def test_boundaries(spark):
    rows = [
        ("a1", "acct", T, "m1", 100, "d1"),
        ("a2", "acct", T + dt.timedelta(seconds=300), "m1", 200, "d1"),   # exactly 300 s later: window holds both
        ("a3", "acct", T + dt.timedelta(seconds=300), "m2", 300, "d2"),   # tie on time
        ("a4", "acct", T + dt.timedelta(seconds=601), "m1", 400, None),
        ("n1", "", T, "m1", 1, "d1"),
    ]
    got = collect(signals.with_signals(rows_frame(spark, rows), None, None))
    assert got["a1"] == (None, True, 1, 100, False)
    assert got["a2"] == (T, False, 3, 600, False)
    assert got["a3"] == (T + dt.timedelta(seconds=300), True, 3, 600, True)
    assert got["a4"] == (T + dt.timedelta(seconds=300), False, 1, 400, False)
    assert got["n1"] == (None, None, None, None, None)


def test_countries_from_current_versions(spark):
    rows = rows_frame(spark, [("x", "tok", T, "MER-1", 1, None), ("y", "none", T, "MER-9", 1, None)])
    accounts = spark.createDataFrame(
        [("tok", " us", dt.datetime(2025, 1, 1)), ("tok", "fr", dt.datetime(2025, 6, 1))],
        "account_id_token string, card_country string, updated_at timestamp",
    )
    merchants = spark.createDataFrame(
        [("MER-1", "de ", dt.datetime(2025, 1, 1))], "merchant_id string, merchant_country string, onboarded_at timestamp"
    )
    from cardlane.sources.tables import current_accounts, current_merchants

    out = {r.transaction_id: (r.card_country, r.merchant_country) for r in signals.with_signals(
        rows, current_accounts(accounts), current_merchants(merchants)).collect()}
    assert out == {"x": ("FR", "DE"), "y": (None, None)}


def test_staged_table_matches_brute_force(spark, data_dir):
    import os

    from cardlane.plans import fraud, staging

    folder = os.path.join(data_dir, "odd")
    stg = staging.stg_transactions(spark, folder)
    rows = [
        (r.transaction_id, r.account_id_token, r.event_ts, r.merchant_id, r.amount_cents,
         json.loads(r.metadata).get("device_fingerprint") if r.metadata else None)
        for r in stg.collect()
    ]
    got = collect(fraud.int_transaction_signals(spark, folder))
    assert got == brute_force(rows)


class _State:
    """In-memory stand-in for a streaming group state."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_keyed_state_history_over_batches_matches_brute_force():
    import pandas as pd

    from cardlane.streaming.history import account_history

    rows = sorted((r for r in sample_rows(120, seed=21) if r[1] == "hot"), key=lambda r: (r[2], r[0]))
    state, got = _State(), {}
    for part in (rows[:40], rows[40:41], rows[41:]):
        pdf = pd.DataFrame({
            "transaction_id": [r[0] for r in part], "account_id_token": "hot",
            "event_ts": pd.to_datetime([r[2] for r in part]), "event_date": [r[2].date() for r in part],
            "merchant_id": [r[3] for r in part], "amount_cents": [r[4] for r in part], "mcc_category": "OTHER",
            "metadata": [json.dumps({"device_fingerprint": r[5]}) if r[5] is not None else None for r in part],
            "kafka_partition": 0, "kafka_offset": range(len(part)),
        })
        for out in account_history(("hot",), iter([pdf]), state):
            for r in out.itertuples():
                prev = None if r.previous_txn_timestamp is None or pd.isna(r.previous_txn_timestamp) else pd.Timestamp(r.previous_txn_timestamp).to_pydatetime()
                got[r.transaction_id] = (prev, bool(r.is_new_merchant), int(r.velocity_5min), int(r.velocity_amount_5min), bool(r.device_fingerprint_changed))
    assert got == brute_force(rows)
