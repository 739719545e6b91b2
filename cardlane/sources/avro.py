"""Framed binary records: a zero byte, a 4-byte big-endian schema id, then one Avro-encoded event.

The body is the Avro binary encoding of one fixed record: zig-zag varint longs, length-prefixed
UTF-8 strings, one-byte booleans and a map written in blocks. Records are written with Spark's
binary functions alone. They are read field by field, each for all messages of an Arrow batch at
once (``RecordReader``), as a field's place depends on the lengths of those before it. Where the
``spark-avro`` module is installed, ``from_avro``/``to_avro`` with the same record schema are the
drop-in alternative.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane import settings
from cardlane.functions import events as ev

# Record schema of the framed events, in field order.
RECORD_SCHEMA = {
    "type": "record",
    "name": "Transaction",
    "fields": [
        {"name": "transaction_id", "type": "string"},
        {"name": "account_id", "type": "string"},
        {"name": "amount_cents", "type": "long"},
        {"name": "currency", "type": "string"},
        {"name": "merchant_id", "type": "string"},
        {"name": "merchant_category_code", "type": "string"},
        {"name": "event_type", "type": "string"},
        {"name": "event_timestamp", "type": "string"},
        {"name": "card_last_four", "type": "string"},
        {"name": "is_international", "type": "boolean"},
        {"name": "metadata", "type": {"type": "map", "values": "string"}},
    ],
}
_FIELDS = [(f["name"], f["type"] if isinstance(f["type"], str) else "map") for f in RECORD_SCHEMA["fields"]]
_ENTRY = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
_SPARK_TYPES = {"string": T.StringType(), "long": T.LongType(), "boolean": T.BooleanType(), "map": T.ArrayType(_ENTRY)}
DECODED_TYPE = T.StructType([T.StructField("decoded", T.BooleanType()), *(T.StructField(n, _SPARK_TYPES[t]) for n, t in _FIELDS)])
DECODE_COLUMNS = ["partition", "offset", "schema_id", "decoded", *ev.EVENT_FIELDS]


def _text_array(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Byte ranges of ``data`` as an Arrow string array, and which of them are UTF-8; the others
    are empty."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    text = data[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
    good = np.ones(len(starts), bool)
    # All at once: the joined text is UTF-8 and no string begins inside a character.
    inside = (text[ends[:-1][lengths > 0]] & 0xC0) == 0x80
    try:
        text.tobytes().decode()
        whole = not inside.any()
    except UnicodeDecodeError:
        whole = False
    if not whole:
        for i in np.flatnonzero(np.add.reduceat(np.append(text > 127, False), ends[:-1]) * (lengths > 0)):
            try:
                text[ends[i]:ends[i + 1]].tobytes().decode()
            except UnicodeDecodeError:
                good[i] = False
        if not good.all():
            return _text_array(data, starts, np.where(good, lengths, 0))[0], good
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)), good


class RecordReader:
    """Reads one field of many records at a time.

    ``at`` is the next byte of each record and ``good`` tells which have been right so far; a record
    that goes wrong is left alone from then on.
    """

    def __init__(self, bodies: pa.Array) -> None:
        bodies = bodies.cast(pa.binary())
        _, offsets, data = bodies.buffers()
        offsets = np.frombuffer(offsets, np.int32)[bodies.offset:bodies.offset + len(bodies) + 1].astype(np.int64)
        self.data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.good = np.array(bodies.is_valid().to_numpy(zero_copy_only=False), bool)

    def longs(self, rows: np.ndarray) -> np.ndarray:
        """The next number of each of ``rows`` (0 where it is broken)."""
        out = np.zeros(len(self.at), np.uint64)
        left = rows[self.good[rows]]
        for shift in range(0, 70, 7):
            if not len(left):
                break
            self.good[left[self.at[left] >= self.end[left]]] = False
            left = left[self.good[left]]
            byte = self.data[self.at[left]].astype(np.uint64)
            self.at[left] += 1
            if shift == 63:
                self.good[left[byte > 1]] = False
            out[left] |= (byte & np.uint64(0x7F)) << np.uint64(shift)
            left = left[byte > 127]
        out = np.where(self.good, out, 0)[rows]
        return (out >> np.uint64(1)).astype(np.int64) ^ -(out & np.uint64(1)).astype(np.int64)

    def texts(self, rows: np.ndarray) -> pa.Array:
        """The next string of each of ``rows`` (empty where it is broken)."""
        lengths = self.longs(rows)
        self.good[rows[(lengths < 0) | (lengths > self.end[rows] - self.at[rows])]] = False
        lengths = np.where(self.good[rows], lengths, 0)
        texts, utf8 = _text_array(self.data, self.at[rows], lengths)
        self.good[rows[~utf8]] = False
        self.at[rows] += lengths
        return texts

    def flags(self, rows: np.ndarray) -> np.ndarray:
        left = rows[self.good[rows]]
        self.good[left[self.at[left] >= self.end[left]]] = False
        left = left[self.good[left]]
        byte = np.zeros(len(self.at), np.uint8)
        byte[left] = self.data[self.at[left]]
        self.good[left[byte[left] > 1]] = False
        self.at[left] += 1
        return byte[rows] == 1

    def maps(self, rows: np.ndarray) -> pa.Array:
        """The next map of each of ``rows``, as a list of its entries in their order."""
        left, due = rows[self.good[rows]], np.zeros(len(self.at), np.int64)
        owners, keys, values = [np.empty(0, np.int64)], [pa.array([], pa.string())], [pa.array([], pa.string())]
        while len(left):
            new = left[due[left] == 0]
            counts = self.longs(new)
            due[new] = np.abs(counts)
            self.longs(new[counts < 0])  # such a block states its size in bytes, too
            left = left[self.good[left] & (due[left] > 0)]
            keys.append(self.texts(left))
            values.append(self.texts(left))
            owners.append(left)
            due[left] -= 1
            left = left[self.good[left]]
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        entries = pa.StructArray.from_arrays([pa.concat_arrays(keys).take(order), pa.concat_arrays(values).take(order)], ["key", "value"])
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(self.at)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)


@F.arrow_udf(DECODED_TYPE)
def _decode_bodies(bodies: pa.Array) -> pa.Array:
    reader, every = RecordReader(bodies), np.arange(len(bodies))
    read = {"string": reader.texts, "long": reader.longs, "boolean": reader.flags, "map": reader.maps}
    columns = [read[kind](every) for _, kind in _FIELDS]
    whole = reader.good & (reader.at == reader.end)
    return pa.StructArray.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in (whole, *columns)], ["decoded", *(n for n, _ in _FIELDS)])


def _varint(n: Column, size: int) -> Column:
    """A number as zig-zag varint of at most ``size`` bytes."""
    zigzag = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    digits = []
    for i in range(size):
        rest, more = F.shiftrightunsigned(zigzag, 7 * i), F.shiftrightunsigned(zigzag, 7 * i + 7) != 0 if i < 9 else F.lit(False)
        byte = F.substring(F.hex(rest.bitwiseAND(F.lit(127)) + F.when(more, 384).otherwise(256)), 2, 2)
        digits.append(byte if i == 0 else F.when(rest != 0, byte).otherwise(""))
    return F.unhex(F.concat(*digits))


def _text(text: Column) -> Column:
    as_bytes = F.encode(text, "UTF-8")
    return F.concat(_varint(F.length(as_bytes).cast("bigint"), 5), as_bytes)


def _map(entries: Column) -> Column:
    """A map in one block in the order of its keys; entries without a value are left out, as the
    record's map holds text only."""
    full = F.array_sort(F.filter(F.map_entries(entries), lambda e: e["value"].isNotNull()))
    block = F.aggregate(full, _varint(F.size(full).cast("bigint"), 5), lambda done, e: F.concat(done, _text(e["key"]), _text(e["value"])))
    return F.concat(F.when(F.size(full) > 0, block).otherwise(F.lit(b"")), F.lit(b"\x00"))


def encode_body(event: dict[str, Column]) -> Column:
    """The record's bytes from a column for each of its fields."""
    write = {
        "string": _text,
        "long": lambda n: _varint(n.cast("bigint"), 10),
        "boolean": lambda flag: F.when(flag, F.lit(b"\x01")).otherwise(F.lit(b"\x00")),
        "map": _map,
    }
    return F.concat(*[write[kind](event[name]) for name, kind in _FIELDS])


def header(schema_id: int = settings.AVRO_SCHEMA_ID) -> Column:
    return F.lit(b"\x00" + int(schema_id).to_bytes(4, "big"))


def encode(events: DataFrame, schema_id: int = settings.AVRO_SCHEMA_ID) -> Column:
    """Framed record bytes of the 11 event fields (none may be null)."""
    return F.concat(header(schema_id), encode_body({n: events[n] for n, _ in _FIELDS}))


def is_framed(value: Column) -> Column:
    return (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.lit(b"\x00"))


def schema_id(value: Column) -> Column:
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")


def decoded_events(messages: DataFrame, schema_ids: tuple[int, ...] = settings.AVRO_SCHEMA_IDS) -> DataFrame:
    """The framed ones of ``messages`` without their ``value``, but with ``schema_id``, ``decoded``
    and the event fields, which are null unless ``decoded``. A repeated metadata name keeps its last
    value."""
    framed = messages.filter(is_framed(F.col("value"))).withColumns(
        {"schema_id": schema_id(F.col("value")), "_event": _decode_bodies(F.expr("substring(value, 6)"))}
    )
    ok = F.col("_event.decoded") & F.col("schema_id").isin(*schema_ids)
    entries = F.col("_event.metadata")
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    fields = {n: F.when(ok, F.map_from_entries(last) if kind == "map" else F.col(f"_event.{n}")) for n, kind in _FIELDS}
    return framed.withColumns({"decoded": ok, **fields}).drop("value", "_event")


def decode(envelopes: DataFrame, schema_ids: tuple[int, ...] = settings.AVRO_SCHEMA_IDS) -> DataFrame:
    """Framed messages with their schema id and decoded event fields (null unless ``decoded``)."""
    return decoded_events(envelopes.select("partition", "offset", "value"), schema_ids).select(*DECODE_COLUMNS)
