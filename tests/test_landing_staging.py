import datetime as dt
import json

from pyspark.sql import functions as F

from cardlane.operators import staging
from cardlane.sources import landing

TOKEN = "a" * 64
L1 = dt.datetime(2026, 1, 2, 3, 0, 0)
L2 = dt.datetime(2026, 1, 5, 3, 0, 0)


def rec(**over):
    base = {
        "transaction_id": "f-1", "account_id_token": TOKEN, "amount_cents": 500, "currency": "USD",
        "merchant_id": "MER-000000001", "merchant_category_code": "5812", "event_type": "SETTLEMENT",
        "event_timestamp": "2026-01-01T10:00:00Z", "card_last_four": "9999", "is_international": True,
        "metadata": {"channel": "POS"},
    }
    base.update(over)
    return json.dumps(base)


def files(spark, rows):
    return spark.createDataFrame(rows, "path string, landed_at timestamp, body string")


def test_body_forms(spark):
    body_array = "[\n" + ",\n".join([rec(transaction_id="a1"), rec(transaction_id="a2", amount_cents="77")]) + "\n]\n"
    body_lines = rec(transaction_id="b1", metadata=json.dumps({"k": "v"})) + "\n" + rec(transaction_id="b2") + "\n"
    body_cut = "[\n" + rec(transaction_id="c1") + ",\n" + rec(transaction_id="c2")[:30]
    body_lines_cut = rec(transaction_id="d1") + "\n" + rec(transaction_id="d2")[:30]
    notes = files(spark, [
        ("p/a.json", L1, body_array), ("p/a.json", L1, body_array),   # repeated notification
        ("p/b.json", L1, body_lines), ("p/c.json", L1, body_cut), ("p/e.json", L1, "[]"),
        ("p/d.json", L1, body_lines_cut),
    ])
    exploded = landing.explode_files(landing.file_versions(notes))
    rows = landing.record_rows(exploded)
    loaded = {(r.source_file, r.file_row_number): r for r in landing.loaded_rows(rows).collect()}
    assert sorted(loaded) == [("p/a.json", 1), ("p/a.json", 2), ("p/b.json", 1), ("p/b.json", 2)]
    assert loaded[("p/a.json", 2)].amount_cents == 77
    assert json.loads(loaded[("p/b.json", 1)].metadata) == {"k": "v"}
    assert loaded[("p/a.json", 1)].account_id_token == TOKEN and loaded[("p/a.json", 1)].account_id == "[TOKENIZED]"
    rejects = sorted((r.source_file, r.reason) for r in landing.rejects(exploded, rows).collect())
    assert rejects == [("p/c.json", "UNPARSEABLE_FILE"), ("p/d.json", "UNPARSEABLE_FILE")]


def test_record_rules(spark):
    body = "[\n" + ",\n".join([
        rec(transaction_id="ok"),
        rec(transaction_id="no-token", account_id_token=None),
        rec(transaction_id="empty-token", account_id_token=""),
        rec(transaction_id="frac", amount_cents=1.5),
        rec(transaction_id="bad-time", event_timestamp="01/01/2026"),
    ]) + "\n]"
    exploded = landing.explode_files(files(spark, [("p/x.json", L1, body)]))
    rows = landing.record_rows(exploded)
    assert [r.transaction_id for r in landing.loaded_rows(rows).collect()] == ["ok"]
    rej = {r.transaction_id: r.file_row_number for r in landing.rejects(exploded, rows).collect()}
    assert rej == {"no-token": 2, "empty-token": 3, "frac": 4, "bad-time": 5}


def candidate(spark, rows):
    cols = {c: None for c in staging.CANDIDATE_COLUMNS}
    data = []
    for r in rows:
        d = dict(cols)
        d.update(r)
        data.append(d)
    schema = (
        "transaction_id string, account_id_token string, amount_cents bigint, amount_dollars decimal(18,2), currency string, "
        "merchant_id string, merchant_category_code string, mcc_category string, event_type string, event_ts timestamp, "
        "event_date date, card_last_four string, is_international boolean, is_high_value boolean, metadata string, "
        "source string, arrived_at timestamp, kafka_partition int, kafka_offset bigint, source_file string, file_row_number bigint"
    )
    return spark.createDataFrame([tuple(d[c] for c in staging.CANDIDATE_COLUMNS) for d in data], schema)


def test_latest_arrival_wins_with_tie_breaks(spark):
    cands = candidate(spark, [
        {"transaction_id": "x", "amount_cents": 1, "source": "stream", "arrived_at": L1, "kafka_partition": 0, "kafka_offset": 5},
        {"transaction_id": "x", "amount_cents": 2, "source": "file", "arrived_at": L2, "source_file": "f", "file_row_number": 1},
        {"transaction_id": "y", "amount_cents": 3, "source": "file", "arrived_at": L1, "source_file": "f", "file_row_number": 9},
        {"transaction_id": "y", "amount_cents": 4, "source": "stream", "arrived_at": L1, "kafka_partition": 0, "kafka_offset": 1},
        {"transaction_id": "z", "amount_cents": 5, "source": "stream", "arrived_at": L1, "kafka_partition": 1, "kafka_offset": 1},
        {"transaction_id": "z", "amount_cents": 6, "source": "stream", "arrived_at": L1, "kafka_partition": 2, "kafka_offset": 0},
        {"transaction_id": "Z", "amount_cents": 7, "source": "file", "arrived_at": L1, "source_file": "a", "file_row_number": 3},
        {"transaction_id": "Z", "amount_cents": 8, "source": "file", "arrived_at": L1, "source_file": "b", "file_row_number": 1},
    ])
    got = {r.transaction_id: r.amount_cents for r in staging.staging(cands).collect()}
    assert got == {"x": 2, "y": 4, "z": 6, "Z": 8}


def test_upsert_equals_whole_build_and_is_idempotent(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for i in range(200):
        src = rnd.choice(["stream", "file"])
        rows.append({
            "transaction_id": f"id{rnd.randint(0, 60)}", "amount_cents": i, "source": src,
            "arrived_at": L1 + dt.timedelta(hours=rnd.randint(0, 100)),
            "kafka_partition": rnd.randint(0, 3) if src == "stream" else None,
            "kafka_offset": i if src == "stream" else None,
            "source_file": f"f{rnd.randint(0, 3)}" if src == "file" else None,
            "file_row_number": i if src == "file" else None,
        })
    cands = candidate(spark, rows)
    cut = L1 + dt.timedelta(hours=50)
    target = staging.latest_per_transaction(cands.filter(F.col("arrived_at") < cut))
    updates = cands.filter(F.col("arrived_at") >= cut)
    merged = staging.upsert(target, updates)
    again = staging.upsert(merged, updates)
    whole = {r.transaction_id: r.amount_cents for r in staging.staging(cands).collect()}
    assert {r.transaction_id: r.amount_cents for r in merged.collect()} == whole
    assert {r.transaction_id: r.amount_cents for r in again.collect()} == whole


def test_key_audit(spark):
    cands = candidate(spark, [
        {"transaction_id": "x", "amount_cents": 1, "source": "stream", "arrived_at": L1},
        {"transaction_id": "x", "amount_cents": 1, "source": "stream", "arrived_at": L2},
        {"transaction_id": "x", "amount_cents": 2, "source": "file", "arrived_at": L2},
        {"transaction_id": "y", "amount_cents": 1, "source": "file", "arrived_at": L2},
    ])
    rows = [r.asDict() for r in staging.key_audit(cands).collect()]
    assert rows == [{"transaction_id": "x", "candidate_rows": 3, "stream_rows": 2, "file_rows": 1, "distinct_versions": 2}]
