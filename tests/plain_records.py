"""One binary event record read and written byte by byte: the plain form of the column decoder."""

import json

from cardlane.sources.avro import RECORD_SCHEMA

_FIELDS = [(f["name"], f["type"] if isinstance(f["type"], str) else "map") for f in RECORD_SCHEMA["fields"]]


def _put_long(out: bytearray, n: int) -> None:
    z = ((n << 1) ^ (n >> 63)) & 0xFFFFFFFFFFFFFFFF
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def _put_string(out: bytearray, s: str) -> None:
    b = s.encode("utf-8")
    _put_long(out, len(b))
    out += b


def encode_record(row: dict) -> bytes:
    out = bytearray()
    for name, kind in _FIELDS:
        v = row[name]
        if kind == "string":
            _put_string(out, v)
        elif kind == "long":
            _put_long(out, int(v))
        elif kind == "boolean":
            out.append(1 if v else 0)
        else:
            # The record's map holds text only, so entries without a value are left out.
            entries = {k: text for k, text in json.loads(v or "{}").items() if text is not None}
            if entries:
                _put_long(out, len(entries))
                for k in sorted(entries):
                    _put_string(out, k)
                    _put_string(out, entries[k])
            _put_long(out, 0)
    return bytes(out)


def _get_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift, acc = 0, 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise ValueError("bad varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7


def _get_string(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = _get_long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise ValueError("bad length")
    return buf[pos:pos + n].decode("utf-8"), pos + n


def decode_record(buf: bytes) -> dict | None:
    """The record's fields when ``buf`` is exactly one record, else None."""
    row, pos = {}, 0
    try:
        for name, kind in _FIELDS:
            if kind == "string":
                row[name], pos = _get_string(buf, pos)
            elif kind == "long":
                row[name], pos = _get_long(buf, pos)
            elif kind == "boolean":
                if pos >= len(buf) or buf[pos] > 1:
                    raise ValueError("bad boolean")
                row[name], pos = bool(buf[pos]), pos + 1
            else:
                entries = {}
                while True:
                    count, pos = _get_long(buf, pos)
                    if count == 0:
                        break
                    if count < 0:
                        count = -count
                        _, pos = _get_long(buf, pos)
                    for _ in range(count):
                        k, pos = _get_string(buf, pos)
                        entries[k], pos = _get_string(buf, pos)
                row[name] = json.dumps(entries)
    except (ValueError, UnicodeDecodeError):
        return None
    return row if pos == len(buf) else None
