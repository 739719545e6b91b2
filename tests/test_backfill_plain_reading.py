"""The raw backfill against a plain-Python reading of every archived message."""

import datetime as dt
import hashlib
import hmac
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from cardlane.plans import ingest

KEY = b"fixture-key-v1"
TEXT = ["transaction_id", "account_id", "currency", "merchant_id", "merchant_category_code", "event_type",
        "event_timestamp", "card_last_four"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
LIMITS = {"transaction_id": 36, "currency": 3, "merchant_id": 50, "merchant_category_code": 4, "event_type": 30, "card_last_four": 4}


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def parse(value):
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError, AttributeError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {f: as_text(obj.get(f)) for f in TEXT}
    amt = obj.get("amount_cents")
    out["amount_cents"] = amt if isinstance(amt, int) and not isinstance(amt, bool) and -2**63 <= amt < 2**63 else None
    intl = obj.get("is_international")
    out["is_international"] = intl if isinstance(intl, bool) else None
    return out


def event_ts(text):
    if text is None or not ISO.match(text):
        return None
    t = text.replace(" ", "T", 1)
    m = re.match(r"^(.*\.)(\d+)(.*)$", t)
    if m:
        t = m.group(1) + m.group(2)[:6].ljust(6, "0") + m.group(3)
    try:
        ts = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def plain_rows(folder):
    table = pq.read_table(os.path.join(folder, "envelopes.parquet"), columns=["value", "partition", "offset"]).to_pylist()
    best = {}
    for m in table:
        e = parse(m["value"]) if m["value"] is not None else None
        if e is None or e["transaction_id"] is None:
            continue
        cur = e["currency"].strip(" ").upper() if e["currency"] is not None else None
        ts = event_ts(e["event_timestamp"])
        row = dict(e, currency=cur, event_ts=ts)
        required = [ts, e["amount_cents"], cur, e["merchant_id"], e["merchant_category_code"], e["event_type"]]
        if any(v is None for v in required):
            continue
        if any(row[c] is not None and len(row[c]) > n for c, n in LIMITS.items()):
            continue
        acct = e["account_id"]
        row["account_id_token"] = "" if not acct else hmac.new(KEY, acct.encode("utf-8"), hashlib.sha256).hexdigest()
        coords = (m["partition"], m["offset"])
        if e["transaction_id"] not in best or coords < best[e["transaction_id"]][0]:
            best[e["transaction_id"]] = (coords, row)
    return {
        tid: (r["account_id_token"], r["amount_cents"], r["currency"], r["merchant_id"], r["event_type"], r["event_ts"],
              c[0], c[1], bool(r["is_international"]))
        for tid, (c, r) in best.items()
    }


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_backfill_matches_plain_reading(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    got = {
        r.transaction_id: (r.account_id_token, r.amount_cents, r.currency, r.merchant_id, r.event_type, r.event_ts,
                           r.kafka_partition, r.kafka_offset, r.is_international)
        for r in ingest.raw_backfill(spark, folder).collect()
    }
    want = plain_rows(folder)
    assert set(got) == set(want)
    diffs = [t for t in want if got[t] != want[t]]
    assert not diffs, [(t, got[t], want[t]) for t in diffs[:5]]
