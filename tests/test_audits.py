"""Rings, re-keyed tokens, calibrated risks, data tests and classifier objects on built rows."""

import json
import os
import random

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from cardlane.functions.tokens import python_token
from cardlane.operators import data_tests as checks
from cardlane.operators import model
from cardlane.operators.components import components
from cardlane.operators.rings import device_rings
from cardlane.plans import audits, fraud


def connected(pairs):
    """Sets of ids that pairs connect, found one pair at a time."""
    group = {}
    for a, b in pairs:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {frozenset(g) for g in group.values()}


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_components_equal_a_plain_search(spark, tmp_path, shape):
    r = random.Random(5)
    pairs = {
        "chain": [(f"{i:03}", f"{i + 1:03}") for i in range(60)],
        "star": [("hub", f"{i}") for i in range(300)] + [("x", "x")],
        "random": [(str(r.randrange(400)), str(r.randrange(400))) for _ in range(220)],
        "none": [],
    }[shape]
    got = {}
    for row in components(spark.createDataFrame(pairs, "a string, b string"), str(tmp_path)).collect():
        got.setdefault(row.root, set()).add(row.node)
    assert {frozenset(g) for g in got.values()} == {g for g in connected(pairs) if len(g) > 1}
    assert all(root in members for root, members in got.items())


def test_rings_of_accounts(spark, tmp_path):
    uses = [("a", "d1"), ("b", "d1"), ("b", "d1"), ("b", "d2"), ("c", "d2"), ("c", "own"), ("x", "d3"), ("y", "d3"), ("lone", "d4"), ("", "d1"), ("", "d4"), ("z", ""), ("v", "")]
    rows = [(a, json.dumps({"device_fingerprint": d})) for a, d in uses] + [("q", None), ("q", "{}"), ("r", '{"device_fingerprint": null}')]
    got = {r.account_id_token: tuple(r)[1:] for r in device_rings(spark.createDataFrame(rows, "account_id_token string, metadata string"), str(tmp_path)).collect()}
    assert got == {"a": ("a", 3, 2), "b": ("a", 3, 2), "c": ("a", 3, 2), "x": ("x", 2, 1), "y": ("x", 2, 1)}


def test_calibrated_scores_follow_the_rates(spark):
    counts = {"GROCERY": (50, 0), "HOTEL": (40, 4), "AIRLINE": (20, 2), "ATM_CASH": (10, 10), "OTHER": (100, 3)}
    rows = [(c, " chargeback" if i < bad else "FEE") for c, (n, bad) in counts.items() for i in range(n)]
    got = {r.mcc_category: r for r in audits.calibrated_risks(spark.createDataFrame(rows, "mcc_category string, event_type string")).collect()}
    assert {c: (r.transactions, r.chargebacks) for c, r in got.items()} == counts
    score = {c: r.calibrated_risk_score for c, r in got.items()}
    assert score["GROCERY"] == 0 < score["OTHER"] < score["HOTEL"] == score["AIRLINE"] < score["ATM_CASH"] <= 1
    calm = audits.calibrated_risks(spark.createDataFrame([("HOTEL", "FEE"), ("OTHER", "FEE")], "mcc_category string, event_type string"))
    assert {r.calibrated_risk_score for r in calm.collect()} == {0.3}


def test_scorer_loads_the_calibrated_scores(spark, small, tmp_path):
    report = {r.mcc_category: r.calibrated_risk_score for r in audits.mcc_risk_calibration(spark, small, str(tmp_path)).collect()}
    spark.conf.set(fraud.CATEGORY_RISK_CONF, f"{tmp_path}/category_risks")
    try:
        used = fraud.score_transactions(spark, small).groupBy("mcc_category").agg(F.collect_set("mcc_risk_score").alias("s")).collect()
        assert used and all(r.s == [report.get(r.mcc_category, 0.3)] for r in used)
    finally:
        spark.conf.unset(fraud.CATEGORY_RISK_CONF)


def test_failing_rows_are_counted_and_kept(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (3, "b"), (4, "")], "id int, t string")
    rules = [checks.Rule("is_a", F.col("t") == "a"), checks.Rule("short", F.length("t") < 1, applies=F.col("id") > 2)]
    assert dict(map(tuple, checks.tested_counts(rows, rules).collect())) == {"is_a": 5, "short": 3}
    failed = sorted((r.test_name, json.loads(r.row)["id"]) for r in checks.failing_rows(rows, rules, ["id"]).collect())
    assert failed == [("is_a", 2), ("is_a", 3), ("is_a", 3), ("is_a", 4), ("short", 3), ("short", 3)]
    repeated = checks.repeated_key_rows(rows, ["id", "t"], "unique", ["id"])
    assert [json.loads(r.row)["id"] for r in repeated.collect()] == [3, 3]


def test_tokens_move_to_the_next_key(spark, small, tmp_path):
    # The keys are made up for the test tables.
    report = audits.rotate_account_tokens(spark, small, str(tmp_path), "fixture-key-v1", "fixture-key-v2").collect()
    ids = {bytes(r.key).decode() for r in spark.read.parquet(f"{small}/envelopes.parquet").select("key").collect() if r.key}
    new = {python_token(i, "fixture-key-v1"): python_token(i, "fixture-key-v2") for i in ids}
    known = [r for r in report if r.account_id_token in new]
    assert known and all(r.new_account_id_token == new[r.account_id_token] for r in known)
    assert len({r.account_id_token for r in report}) == len(report)
    stg = spark.read.parquet(f"{tmp_path}/stg_transactions")
    assert sum(r.staged_transactions for r in report) == stg.where("account_id_token != ''").count()
    # Joins on the token find the same pairs of rows before and after.
    accounts = spark.read.parquet(os.path.join(small, "accounts.parquet"))
    rotated = [spark.read.parquet(f"{tmp_path}/rotated/{n}") for n in ("stg_transactions", "accounts")]
    assert rotated[0].count() == stg.count() and rotated[1].count() == accounts.count()
    pairs = lambda s, a: s.join(a, "account_id_token").groupBy("transaction_id").count().orderBy("transaction_id").collect()
    assert pairs(*rotated) == pairs(stg, accounts)
    replaced = {r.account_id_token for r in report if r.new_account_id_token}
    assert not replaced & {r[0] for t in rotated for r in t.select("account_id_token").distinct().collect()}
    files = b"".join(p.read_bytes() for p in tmp_path.rglob("*.parquet") if "stg_transactions" not in str(p))
    assert b"fixture-key" not in files and not any(i.strip().encode() in files for i in ids if len(i) > 10)


class Halves:
    """A classifier made up for the test: half the risk score, for whatever table it gets."""

    def predict_proba(self, features):
        assert list(features.columns) == ["amount_cents", "is_high_value", "is_cross_border", "is_night_transaction", "mcc_risk_score", "days_since_last_txn", "is_new_merchant"]
        assert features["is_cross_border"].isin([0, 1]).all()
        p = features["mcc_risk_score"].to_numpy() / 2
        return np.stack([1 - p, p], axis=1)


def test_any_object_with_probabilities_scores(spark, small, tmp_path):
    path = tmp_path / "halves_v7.pkl"
    path.write_bytes(cloudpickle.dumps(Halves()))
    rows = fraud.score_transactions(spark, small, model_path=str(path)).collect()
    assert rows and all(r.fraud_score == r.mcc_risk_score / 2 and (r.fraud_label, r.fraud_model_version) == ("ALLOW", "halves_v7") for r in rows)


def test_an_object_that_does_not_load_leaves_the_rules(spark, small, tmp_path, caplog):
    for content in (b"no pickle", cloudpickle.dumps({"no": "classifier"})):
        path = tmp_path / "broken.pkl"
        path.write_bytes(content)
        assert model.load(str(path)) is None and "could not load" in caplog.text
    assert fraud.score_transactions(spark, small, model_path=str(path)).first().fraud_model_version == "rule_based_v1"
