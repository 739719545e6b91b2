import datetime as dt
import json

from pyspark.sql import functions as F

from cardlane import settings
from cardlane.functions import events as ev
from cardlane.operators import ingest
from tests.conftest import envelope_rows

KEY = "fixture-key-v1"
T0 = "2026-01-10T10:00:00"


def event(**over):
    base = {
        "transaction_id": "t-1", "account_id": "ACC-000000000001", "amount_cents": 1250, "currency": "usd ",
        "merchant_id": "MER-000000001", "merchant_category_code": "5411", "event_type": "AUTHORIZATION",
        "event_timestamp": "2026-01-10T09:59:59.123456", "card_last_four": "1234", "is_international": None,
        "metadata": {"device_fingerprint": "dev-1"},
    }
    base.update(over)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def classify(spark, payloads):
    rows = [("ACC-000000000001", p, 0, i, T0) for i, p in enumerate(payloads)]
    return ingest.classify(envelope_rows(spark, rows), KEY, native=True)


def test_payload_routes(spark):
    payloads = [
        json.dumps({"transaction_id": "only-id"}),                         # valid, breaks rules
        event(amount_cents="12"),                                          # valid, amount null -> violation
        event(transaction_id=7),                                           # id as number -> "7"
        json.dumps({"TRANSACTION_ID": "x"}),                               # dead
        event()[:40],                                                      # truncated -> dead
        "[" + event() + "]",                                               # array -> dead
        "",                                                                # empty -> dead
        None,                                                              # null -> dead
        b"\x00\x00\x00\x00e\x02ab",                                        # framed binary -> dead
        event(),                                                           # conforming
        event()[:-25],                                                     # cut inside metadata -> dead
    ]
    out = classify(spark, payloads).orderBy("offset").collect()
    reasons = [r.dlq_reason for r in out]
    assert reasons == [
        "CONSTRAINT_VIOLATION", "CONSTRAINT_VIOLATION", None, "PARSE_FAILURE", "PARSE_FAILURE",
        "PARSE_FAILURE", "PARSE_FAILURE", "PARSE_FAILURE", "PARSE_FAILURE", None, "PARSE_FAILURE",
    ]
    assert out[2].transaction_id == "7"
    last = out[-2]
    assert last.currency == "USD" and last.account_id == "[TOKENIZED]"
    assert last.is_international is False and last.is_high_value is False
    assert str(last.amount_dollars) == "12.50"
    assert last.mcc_category == "GROCERY"
    assert last.event_ts == dt.datetime(2026, 1, 10, 9, 59, 59, 123456)
    assert json.loads(last.metadata) == {"device_fingerprint": "dev-1"}
    assert len(last.account_id_token) == 64


def test_table_rules(spark):
    payloads = [
        event(currency="usdx"),                  # 4 characters after trimming
        event(currency=" usd\t"),                # tab survives -> 4 characters
        event(merchant_category_code="54111"),
        event(card_last_four="12345"),
        event(event_timestamp="16/01/2026"),
        event(event_timestamp="2026-01-16T06:27"),
        event(transaction_id="x" * 37),
        event(event_type=None),
        event(event_timestamp="2026-01-16T06:27:59+05:30", amount_cents=100000),
        event(merchant_id="MER-1 "),
    ]
    out = classify(spark, payloads).orderBy("offset").collect()
    assert [r.dlq_reason for r in out] == ["CONSTRAINT_VIOLATION"] * 8 + [None, None]
    assert out[8].event_ts == dt.datetime(2026, 1, 16, 0, 57, 59)
    assert out[8].is_high_value is True and out[9].merchant_id == "MER-1 "


def test_event_time_formats(spark):
    cases = {
        "2026-01-16T06:27:59.820751": dt.datetime(2026, 1, 16, 6, 27, 59, 820751),
        "2026-01-16T06:27:59Z": dt.datetime(2026, 1, 16, 6, 27, 59),
        "2026-01-16T06:27:59+00:00": dt.datetime(2026, 1, 16, 6, 27, 59),
        "2026-01-16 06:27:59": dt.datetime(2026, 1, 16, 6, 27, 59),
        "2026-01-16T06:27:59-03:00": dt.datetime(2026, 1, 16, 9, 27, 59),
        "16/01/2026": None,
        "": None,
        "2026-01-16": None,
        "2026-02-30T00:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", ev.event_time(F.col("t")).alias("ts"))
    assert {r.t: r.ts for r in df.collect()} == cases


def test_mcc_and_currency(spark):
    df = spark.createDataFrame([("5411",), ("5812",), ("4511",), ("0000",), (None,), ("",)], "c string")
    assert [r[0] for r in df.select(ev.mcc_category(F.col("c"))).collect()] == [
        "GROCERY", "RESTAURANT", "AIRLINE", "OTHER", "OTHER", "OTHER"
    ]
    cur = spark.createDataFrame([(" usd ",), ("eur\t",), (None,)], "c string")
    assert [r[0] for r in cur.select(ev.normalize_currency(F.col("c"))).collect()] == ["USD", "EUR\t", None]


def test_dedup_keeps_lowest_coordinates_and_counts(spark):
    rows = [
        ("ACC-1", event(transaction_id="a", amount_cents=1), 1, 5, T0),
        ("ACC-1", event(transaction_id="a", amount_cents=2), 0, 9, T0),
        ("ACC-1", event(transaction_id="a", amount_cents=3), 0, 7, T0),
        ("ACC-1", event(transaction_id="b"), 2, 1, T0),
        ("ACC-1", "not json", 2, 2, T0),
        ("ACC-1", event(transaction_id="c", currency=None), 2, 3, T0),
    ]
    routed = ingest.classify(envelope_rows(spark, rows), KEY, native=True)
    kept = {r.transaction_id: r.amount_cents for r in ingest.dedup_raw(ingest.raw_rows(routed)).collect()}
    assert kept == {"a": 3, "b": 1250}
    c = ingest.dedup_counts(routed).first().asDict()
    assert c == {"messages": 6, "parse_failures": 1, "constraint_violations": 1, "conforming": 4, "rows_kept": 2, "duplicates_dropped": 2}
    assert c["messages"] == c["parse_failures"] + c["constraint_violations"] + c["conforming"]


def test_empty_audit_is_zero(spark):
    routed = ingest.classify(envelope_rows(spark, []), KEY, native=True)
    assert list(ingest.dedup_counts(routed).first()) == [0, 0, 0, 0, 0, 0]


def test_dead_letters_carry_key_token_only(spark):
    rows = [("ACC-000000000009", "garbage", 3, 11, T0), (None, "", 3, 12, T0)]
    routed = ingest.classify(envelope_rows(spark, rows), KEY, native=True)
    dead = ingest.dead_letters(routed, KEY, native=True).orderBy("offset").collect()
    assert dead[0].kafka_key_token != "ACC-000000000009" and len(dead[0].kafka_key_token) == 64
    assert dead[1].kafka_key_token == ""
    assert set(dead[0].asDict()) == set(ingest.DLQ_COLUMNS)
    assert all(r.dlq_reason == settings.PARSE_FAILURE for r in dead)
