"""The catalogue of metadata fields against a plain walk through the messages."""

import json
import os

from cardlane.plans import events, ingest
from tests.conftest import envelope_rows

KINDS = {str: "STRING", int: "NUMBER", float: "NUMBER", bool: "BOOLEAN", type(None): "NULL", dict: "OBJECT", list: "ARRAY"}


def walk(node, path=()):
    for name, value in node.items():
        yield ".".join((*path, name)), KINDS[type(value)]
        if isinstance(value, dict):
            yield from walk(value, (*path, name))


def plain(spark, folder):
    """Rows, first and last time per field and type, from the messages that the backfill keeps."""
    kept = {(r.kafka_partition, r.kafka_offset): r.event_ts for r in ingest.raw_backfill(spark, folder).collect()}
    out = {}
    for r in spark.read.parquet(os.path.join(folder, "envelopes.parquet")).collect():
        at = kept.pop((r.partition, r.offset), None)
        metadata = json.loads(bytes(r.value)).get("metadata") if at else None
        for field in set(walk(metadata if isinstance(metadata, dict) else {})):
            out.setdefault(field, []).append(at)
    return {f: (len(t), min(t), max(t)) for f, t in out.items()}


def catalog(spark, folder):
    return {(r.field_path, r.value_type): (r.transactions, r.first_event_ts, r.last_event_ts) for r in events.metadata_catalog(spark, folder).collect()}


def test_sample_messages(spark, small):
    want = plain(spark, small)
    assert want and catalog(spark, small) == want


def test_nested_and_odd_metadata(spark, tmp_path):
    # Made up for the test: nesting, names with dots that give one path twice, and metadata that is no object.
    metadata = [{"a": {"b": 1, "c": {"d": None}}, "a.b": 2, "A": "7"}, {"a": [1, {"x": 1}], "a.b": True}, {"a": {"b": 2.5}}, {}, None, "text", [1], {" s ": {}, "": 1}]
    rows = []
    for i, m in enumerate(metadata):
        event = {"transaction_id": f"t{i}", "account_id": "x", "amount_cents": 5, "currency": "USD", "merchant_id": "m", "merchant_category_code": "5411", "event_type": "FEE", "event_timestamp": f"2026-01-0{i + 1}T00:00:00", "metadata": m}
        rows.append(("k", json.dumps(event), 0, i, "2026-01-09T00:00:00"))
    envelope_rows(spark, rows).write.parquet(str(tmp_path / "envelopes.parquet"))
    want = plain(spark, str(tmp_path))
    assert want[("a.b", "NUMBER")][0] == 2 and catalog(spark, str(tmp_path)) == want
