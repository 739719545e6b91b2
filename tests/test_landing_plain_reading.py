"""The landing loader against a plain-Python reading of every file body."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from cardlane.plans import staging
from tests.test_backfill_plain_reading import LIMITS, as_text, event_ts

TEXT = ["transaction_id", "account_id_token", "currency", "merchant_id", "merchant_category_code", "event_type",
        "event_timestamp", "card_last_four"]


def records(body):
    try:
        obj = json.loads(body)
        if isinstance(obj, list):
            return obj if all(isinstance(o, dict) for o in obj) else None
    except ValueError:
        pass
    lines = [ln for ln in body.split("\n") if ln.strip()]
    out = []
    for ln in lines:
        try:
            o = json.loads(ln)
        except ValueError:
            return None
        if not isinstance(o, dict):
            return None
        out.append(o)
    return out or None


def amount(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"-?\d{1,19}", v):
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    return None


def plain_rows(folder):
    files = pq.read_table(os.path.join(folder, "landing_files.parquet")).to_pylist()
    seen, out = set(), {}
    for f in files:
        version = (f["path"], f["landed_at"])
        if version in seen:
            continue
        seen.add(version)
        for i, r in enumerate(records(f["body"]) or [], start=1):
            row = {k: as_text(r.get(k)) for k in TEXT}
            row["amount_cents"] = amount(r.get("amount_cents"))
            row["currency"] = row["currency"].strip(" ").upper() if row["currency"] is not None else None
            row["event_ts"] = event_ts(row["event_timestamp"])
            need = [row["transaction_id"], row["event_ts"], row["amount_cents"], row["currency"], row["merchant_id"],
                    row["merchant_category_code"], row["event_type"]]
            if any(v is None for v in need) or not row["account_id_token"]:
                continue
            if any(row[c] is not None and len(row[c]) > n for c, n in LIMITS.items()):
                continue
            out[(f["path"], f["landed_at"].replace(tzinfo=None), i)] = (row["transaction_id"], row["amount_cents"], row["currency"], row["event_ts"])
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_landing_matches_plain_reading(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    got = {
        (r.source_file, r.landed_at, r.file_row_number): (r.transaction_id, r.amount_cents, r.currency, r.event_ts)
        for r in staging.landing_auto_ingest(spark, folder).collect()
    }
    want = plain_rows(folder)
    assert set(got) == set(want)
    assert [k for k in want if got[k] != want[k]] == []
