import json

from pyspark.sql import functions as F

from cardlane.operators import events
from cardlane.sources import avro
from tests.conftest import envelope_rows
from tests.plain_records import decode_record, encode_record

T0 = "2026-01-20T08:00:00.5"


def ev(**over):
    base = {
        "transaction_id": "t-1", "account_id": "ACC-000000000001", "amount_cents": 10, "merchant_id": "MER-000000001",
        "event_timestamp": "2026-01-20T07:59:59",
    }
    base.update(over)
    return json.dumps(base)


def test_publish_defaults_and_required_fields(spark):
    env = envelope_rows(spark, [
        ("k", ev(transaction_id="a"), 0, 1, T0),
        ("k", ev(transaction_id="a", amount_cents=99), 0, 2, T0),
        ("k", ev(transaction_id="b", event_timestamp=None, metadata={"n": 1}), 0, 3, T0),
        ("k", ev(transaction_id="c", account_id=""), 0, 4, T0),
        ("k", ev(transaction_id="d", amount_cents="5", merchant_id=None), 0, 5, T0),
        ("k", "oops", 0, 6, T0),
    ])
    evs = events.publishable(env)
    msgs = {r.offset: r for r in events.publish_messages(evs).collect()}
    assert sorted(msgs) == [1, 3]
    a = json.loads(msgs[1].value)
    assert a["amount_cents"] == 10 and a["currency"] == "USD" and a["merchant_category_code"] == "5411"
    assert a["event_type"] == "AUTHORIZATION" and a["card_last_four"] == "0000" and a["is_international"] is False
    assert a["metadata"] == {} and msgs[1].key == "ACC-000000000001"
    b = json.loads(msgs[3].value)
    assert b["event_timestamp"] == "2026-01-20T08:00:00.500000" and b["metadata"] == {"n": "1"}
    rejects = {r.transaction_id: sorted(r.violations) for r in events.publish_rejects(evs).collect()}
    assert rejects == {"c": ["account_id"], "d": ["amount_cents", "merchant_id"]}
    assert events.publish_audit(evs).first().asDict() == {"published": 2, "rejected": 2}


def test_schema_versions(spark):
    env = envelope_rows(spark, [
        ("k", ev(transaction_id="old"), 0, 1, T0),
        ("k", ev(transaction_id="new", schema_version=2, wallet_type="APPLE", extra=1), 0, 2, T0),
        ("k", ev(transaction_id="odd", schema_version="2"), 0, 3, T0),
        ("k", "[]", 0, 4, T0),
    ])
    got = {r.transaction_id: (r.schema_version, r.wallet_type) for r in events.evolved(env).collect()}
    assert got == {"old": (1, None), "new": (2, "APPLE"), "odd": (1, None)}


def test_card_numbers_are_scrubbed(spark):
    # The card numbers below are made up for the test.
    env = envelope_rows(spark, [
        ("k", ev(transaction_id="a", metadata={"card_number": "4000123412341234", "channel": "POS"}), 0, 1, T0),
        ("k", ev(transaction_id="b", metadata={"card_number": "4000123412341234"}), 0, 2, T0),
        ("k", ev(transaction_id="c", metadata={"card_number": ""}), 0, 3, T0),
        ("k", ev(transaction_id="d", metadata={"channel": "POS"}), 0, 4, T0),
    ])
    out = {r.offset: r for r in events.scrub_card_numbers(env, "fixture-key-v1", True).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].card_number_token == out[2].card_number_token != "" and "4000123412341234" not in out[1].card_number_token
    assert out[3].card_number_token == ""
    assert json.loads(out[1].metadata_scrubbed) == {"channel": "POS"}
    assert all("4000123412341234" not in (r.metadata_scrubbed or "") for r in out.values())


def test_repair_payload():
    assert json.loads(events._repair_one(b'{"Transaction_ID": "x", "A": {"B": 1}}')) == {"transaction_id": "x", "a": {"B": 1}}
    assert json.loads(events._repair_one(b'[{"TRANSACTION_ID": "y"}]')) == {"transaction_id": "y"}
    assert events._repair_one(b'[{"a": 1}, {"b": 2}]') is None
    assert events._repair_one(b'{"a": ') is None
    assert events._repair_one(b"\x00\x00\x00\x00e\x02") is None
    assert events._repair_one(None) is None


def test_avro_round_trip(spark):
    env = envelope_rows(spark, [
        ("k", ev(transaction_id="a", metadata={"x": "1", "y": "é"}, amount_cents=-5537), 3, 1, T0),
        ("k", ev(transaction_id="b", currency="", amount_cents=0), 3, 2, T0),
    ])
    evs = events.publishable(env).filter(F.size("violations") == 0)
    encoded = evs.select("partition", "offset", avro.encode(evs).alias("value"))
    as_env = encoded.select(F.lit(None).cast("binary").alias("key"), "value", "partition", "offset")
    decoded = {r.offset: r for r in avro.decode(as_env).collect()}
    assert all(r.decoded and r.schema_id == 101 for r in decoded.values())
    assert decoded[1].amount_cents == -5537 and decoded[1].metadata == {"x": "1", "y": "é"}
    assert decoded[2].currency == "" and decoded[2].metadata == {} and decoded[2].is_international is False


def test_avro_rejects_bad_bytes(spark):
    good = encode_record({
        "transaction_id": "t", "account_id": "a", "amount_cents": 1, "currency": "USD", "merchant_id": "m",
        "merchant_category_code": "5411", "event_type": "FEE", "event_timestamp": "x", "card_last_four": "0000",
        "is_international": True, "metadata": "{}",
    })
    header = b"\x00\x00\x00\x00\x66"
    env = spark.createDataFrame(
        [(header + good, 0, 1), (header + good + b"\x00", 0, 2), (header + good[:-3], 0, 3), (header, 0, 4), (b"\x00\x00", 0, 5), (b"{}", 0, 6)],
        "value binary, partition int, offset bigint",
    )
    got = {r.offset: (r.schema_id, r.decoded, r.transaction_id) for r in avro.decode(env).collect()}
    assert got == {1: (102, True, "t"), 2: (102, False, None), 3: (102, False, None), 4: (102, False, None)}


def test_complete_events(spark):
    import datetime as dt
    import re

    from cardlane.functions import events as evf

    rows = spark.createDataFrame(
        [(None, "ACC-1", 5, None, "MER-1", None, None, None, None, None, None)],
        evf.EVENT_SCHEMA,
    )
    now = F.lit(dt.datetime(2026, 2, 1, 12, 0, 0, 5))
    out = events.complete_events(rows, now=now).first()
    assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", out.transaction_id)
    assert out.event_timestamp == "2026-02-01T12:00:00.000005"
    assert (out.currency, out.merchant_category_code, out.event_type, out.card_last_four, out.is_international, out.metadata) == (
        "USD", "5411", "AUTHORIZATION", "0000", False, {}
    )
    ids = events.complete_events(spark.createDataFrame([(None,)] * 10, "transaction_id string").withColumns(
        {c: F.lit(None) for c in ["currency", "merchant_category_code", "event_type", "card_last_four", "is_international", "metadata", "event_timestamp"]}
    ).withColumn("metadata", F.lit(None).cast("map<string,string>")).withColumn("is_international", F.lit(None).cast("boolean"))
      .withColumn("event_timestamp", F.lit(None).cast("string")), now=now)
    assert ids.select("transaction_id").distinct().count() == 10


def test_metadata_variant(spark):
    from cardlane.functions import events as evf

    df = spark.createDataFrame([('{"a": "1", "b": {"c": 2}}',), ("not json",), (None,)], "m string")
    out = df.select(F.to_json(evf.metadata_variant(F.col("m"))).alias("j")).collect()
    assert json.loads(out[0].j) == {"a": "1", "b": {"c": 2}} and out[1].j is None and out[2].j is None


def test_columns_of_records_equal_the_plain_reading(spark):
    import random

    r = random.Random(3)
    text = lambda: r.choice(["", "x", "é€", "long " * 40, "4111", "a\x00b"])
    records = []
    for _ in range(120):
        row = {f.name: text() for f in avro.ev.EVENT_SCHEMA.fields}
        row |= {"amount_cents": r.choice([0, -1, 63, 64, -(2**63), 2**63 - 1, r.randrange(10**9)]), "is_international": r.random() < 0.5}
        row["metadata"] = json.dumps({text() + str(i): text() for i in range(r.choice([0, 0, 1, 5]))})
        records.append(encode_record(row))
    # Made up for the test: cut off, changed and lengthened records, and maps in other forms.
    broken = [b[: r.randrange(len(b))] for b in records] + [b + b"\x00" for b in records[:5]]
    for b in records:
        at = r.randrange(len(b))
        broken.append(b[:at] + bytes([r.randrange(256)]) + b[at + 1 :])
    start = encode_record(dict.fromkeys([f.name for f in avro.ev.EVENT_SCHEMA.fields], "x") | {"amount_cents": 1, "is_international": True, "metadata": "{}"})[:-1]
    blocks = [b"\x02\x02a\x02b\x02\x02a\x02c\x00", b"\x01\x08\x02a\x02b\x00", b"\x04\x02a\x02b\x02k\x02v\x00", b"\x02\x02a\x02\xff\x00", b"\x80" * 10 + b"\x00"]
    bodies = records + broken + [start + b for b in blocks] + [b""]
    env = spark.createDataFrame([(b"\x00\x00\x00\x00\x65" + b, 0, i) for i, b in enumerate(bodies)], "value binary, partition int, offset bigint")
    got = {row.offset: row.asDict() for row in avro.decode(env.repartition(3)).collect()}
    read = 0
    for i, body in enumerate(bodies):
        want = decode_record(body)
        assert got[i]["decoded"] == (want is not None), body
        if want is not None:
            read += 1
            assert {k: got[i][k] for k in want} == want | {"metadata": json.loads(want["metadata"])}
    assert read > 120


def test_written_records_equal_the_plain_writing(spark):
    rows = [("t" * n, "ä" * n, amount, n % 2 == 0, {"b": "1", "a": "x" * n, "none": None} if n else {}) for n, amount in [(0, 0), (1, -64), (63, 64), (64, 2**63 - 1), (9000, -(2**63))]]
    df = spark.createDataFrame(rows, "a string, b string, n bigint, f boolean, metadata map<string,string>")
    texts = [f.name for f in avro.ev.EVENT_SCHEMA.fields if f.name not in ("amount_cents", "is_international", "metadata")]
    events_in = df.select(*[F.col("ab"[i % 2]).alias(c) for i, c in enumerate(texts)], F.col("n").alias("amount_cents"), F.col("f").alias("is_international"), "metadata")
    for row in events_in.select("*", avro.encode(events_in).alias("value")).collect():
        plain = encode_record(row.asDict() | {"metadata": json.dumps(row.metadata)})
        assert bytes(row.value) == b"\x00\x00\x00\x00\x65" + plain
