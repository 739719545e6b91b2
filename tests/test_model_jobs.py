"""The training and recalibration jobs on the sample tables, against a plain count of the outcomes."""

import datetime as dt
import os

import pytest

from cardlane.operators import model as fraud_model
from cardlane.plans import fraud, model
from cardlane.settings import MCC_RISK_WEIGHT, RULE_WEIGHTS


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_training_counts_and_hold_out(spark, folder, tmp_path):
    outcome = {}
    for r in spark.read.parquet(f"{folder}/fraud_labels.parquet").collect():
        outcome[r.transaction_id] = max(outcome.get(r.transaction_id, (dt.datetime.min, False)), (r.labeled_at, r.is_fraud))
    times = {r.transaction_id: r.event_ts for r in fraud.score_transactions(spark, folder).select("transaction_id", "event_ts").collect()}
    rows = [(times[t], is_fraud) for t, (_, is_fraud) in outcome.items() if t in times]
    later = [is_fraud for at, is_fraud in rows if at >= dt.datetime(2026, 1, 15)]

    report = model.train_fraud_model(spark, folder, str(tmp_path)).first()
    assert (report.train_rows, report.test_rows, report.test_fraud) == (len(rows) - len(later), len(later), sum(later))
    assert report.test_auc is None or 0.5 < report.test_auc <= 1
    assert fraud_model.load(f"{tmp_path}/models/{report.model_version}")[1] == report.model_version


def test_recalibrated_weights_keep_their_total(spark, folder):
    rows = {r.parameter: r for r in model.calibrate_rule_weights(spark, folder).collect()}
    weights = [r for name, r in rows.items() if name.startswith("weight:")]
    assert len(weights) == len(RULE_WEIGHTS) + 1 and all(r.calibrated_value >= 0 for r in weights)
    assert sum(r.calibrated_value for r in weights) == pytest.approx(sum(w for _, w in RULE_WEIGHTS) + MCC_RISK_WEIGHT)
    assert rows["threshold:review"].calibrated_value <= rows["threshold:block"].calibrated_value
