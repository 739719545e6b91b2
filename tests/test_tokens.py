import hashlib
import hmac

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlane.functions.tokens import python_token, resolve_key, token

KNOWN = [
    ("Jefe", "what do ya want for nothing?", "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"),
    ("fixture-key-v1", "ACC-12345", "c963556f82cc275d77f61e67bdab52241a64d8a5fd0c8b8eb3f03ba06149d966"),
    ("fixture-key-v1", "  ", "4a842c93cf0df4713c5522242afbfd554c0b0341b541338adf453e7fd8e4e3d2"),
    ("k" * 131, "ACC-中文", "b301890a4beb6fa5e473dc47241b7b5bc7fd6881103ec55ead83f7ff774ef4f0"),
]


@pytest.mark.parametrize("native", [True, False])
def test_known_answers(spark, native):
    for key, value, expected in KNOWN:
        df = spark.createDataFrame([(value,)], "v string")
        assert df.select(token("v", key, native)).first()[0] == expected


@pytest.mark.parametrize("native", [True, False])
def test_null_and_empty_give_empty_token(spark, native):
    df = spark.createDataFrame([(None,), ("",)], "v string")
    assert [r[0] for r in df.select(token("v", "fixture-key-v1", native)).collect()] == ["", ""]


def test_tokens_are_distinct_and_hide_the_value(spark):
    df = spark.createDataFrame([("ACC-11111",), ("ACC-22222",), ("4111111111111111",), ("X" * 10_000,)], "v string")
    out = [r[0] for r in df.select(token("v", "fixture-key-v1", True)).collect()]
    assert len(set(out)) == 4
    assert all(len(t) == 64 and t == t.lower() for t in out)
    assert "4111111111111111" not in out[2]


def test_missing_key_is_an_error(monkeypatch):
    monkeypatch.delenv("CARDLANE_TOKEN_KEY", raising=False)
    with pytest.raises(ValueError):
        resolve_key(None)


def test_udf_mode_keeps_key_out_of_the_plan(spark):
    df = spark.createDataFrame([("ACC-1",)], "v string").select(token("v", "a-secret-for-the-test", native=False).alias("t"))
    plan = df._jdf.queryExecution().toString()
    pads = bytes(b ^ 0x36 for b in b"a-secret-for-the-test".ljust(64, b"\x00")).hex().upper()
    assert pads not in plan.upper()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=8), st.binary(min_size=1, max_size=80))
def test_native_matches_python_hmac(spark, values, key):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(token("v", key, True)).collect()]
    want = ["" if v == "" else hmac.new(key, v.encode("utf-8"), hashlib.sha256).hexdigest() for v in values]
    assert got == want
    assert [python_token(v, key) for v in values] == want
