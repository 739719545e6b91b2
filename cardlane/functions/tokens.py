"""Deterministic pseudonymisation with HMAC-SHA256.

A token is the 64-digit lowercase hex HMAC-SHA256 of the UTF-8 value under a secret key. Null
and empty values give the empty token ``""``; values are never trimmed.

Two evaluation modes compute the same token:

* ``native=True`` builds RFC 2104 from two ``sha2`` calls, so it stays inside whole-stage
  codegen. The key-derived pads are literals of the plan, so anyone who can read the plan
  (``explain``, event logs) can recover the key. Use it only for keys that are not secret
  (test keys) or where plans are private.
* ``native=False`` (the default) evaluates an Arrow-batched pandas UDF that holds the key in
  its closure, so the key never appears in a plan.
"""

from __future__ import annotations

import hashlib
import hmac
import os

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_ENV_VAR = "CARDLANE_TOKEN_KEY"
#: The key that replaces the current one at the next rotation.
NEXT_KEY_ENV_VAR = "CARDLANE_NEXT_TOKEN_KEY"
_BLOCK = 64


def resolve_key(key: str | bytes | None = None, variable: str = KEY_ENV_VAR) -> bytes:
    """Return the key as bytes; without an argument read it from the environment now.

    A missing or empty key is an error, never a silent default.
    """
    if key is None:
        key = os.environ.get(variable)
    if key is None or len(key) == 0:
        raise ValueError(f"no tokenization key: pass one or set {variable}")
    return key.encode("utf-8") if isinstance(key, str) else bytes(key)


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def _native_token(col: Column, key: bytes) -> Column:
    inner, outer = _pads(key)
    inner_digest = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(col, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer), inner_digest), 256)


def _udf_token(col: Column, key: bytes) -> Column:
    @F.pandas_udf(T.StringType())
    def _token(values: pd.Series) -> pd.Series:
        def one(v):
            if not v:
                return ""
            return hmac.new(key, v, hashlib.sha256).hexdigest()

        return values.map(one)

    # As bytes: text that is not UTF-8 could not be sent to Python.
    return _token(F.encode(col, "UTF-8"))


def token(col: Column | str, key: str | bytes | None = None, native: bool = False) -> Column:
    """HMAC-SHA256 token of a string column; ``""`` for null or empty input."""
    c = F.col(col) if isinstance(col, str) else col
    k = resolve_key(key)
    hashed = _native_token(c, k) if native else _udf_token(c, k)
    return F.when(c.isNull() | (c == F.lit("")), F.lit("")).otherwise(hashed)


def account_token(col: Column | str, key: str | bytes | None = None, native: bool = False) -> Column:
    """Token of an account id."""
    return token(col, key, native)


def card_token(col: Column | str, key: str | bytes | None = None, native: bool = False) -> Column:
    """Token of a card number, under the same key as account ids."""
    return token(col, key, native)


def python_token(value: str | None, key: str | bytes) -> str:
    """The same token computed in plain Python, for checks and small lookups."""
    if value is None or value == "":
        return ""
    return hmac.new(resolve_key(key), value.encode("utf-8"), hashlib.sha256).hexdigest()
