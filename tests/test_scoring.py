import datetime as dt

import pytest

from cardlane.operators import scoring

D = dt.datetime(2026, 1, 10)


def at(h, m, s):
    return D.replace(hour=h, minute=m, second=s)


# cents, card, merchant country, time, new merchant, gap seconds (None = no previous), category, score, label
BOUNDARY = [
    (49999, "US", "US", at(12, 0, 0), False, None, "GROCERY", 0.030, "ALLOW"),
    (50000, "US", "US", at(0, 59, 59), False, 864, "GROCERY", 0.280, "ALLOW"),
    (100, "US", "US", at(1, 0, 0), False, 863, "RESTAURANT", 0.345, "ALLOW"),
    (50000, "US", "FR", at(5, 59, 59), True, None, "RESTAURANT", 0.745, "ALLOW"),
    (50000, "US", "FR", at(5, 59, 59), True, None, "GAS_STATION", 0.760, "REVIEW"),
    (50000, "US", "FR", at(6, 0, 0), True, -60, "MISC_RETAIL", 0.920, "REVIEW"),
    (50000, "US", "FR", at(3, 0, 0), True, 60, "RESTAURANT", 0.945, "REVIEW"),
    (50000, "US", "FR", at(3, 0, 0), True, 60, "GAS_STATION", 0.960, "BLOCK"),
    (50000, "US", "FR", at(3, 0, 0), True, 60, "GAMBLING", 1.000, "BLOCK"),
    (None, None, None, None, None, None, None, 0.090, "ALLOW"),
]


def boundary_frame(spark):
    rows = []
    for i, (cents, cc, mc, ts, new, gap, cat, _, _) in enumerate(BOUNDARY):
        prev = ts - dt.timedelta(seconds=gap) if (ts is not None and gap is not None) else None
        rows.append((f"t{i}", cents, cc, mc, ts, prev, new, cat))
    return spark.createDataFrame(
        rows,
        "transaction_id string, amount_cents bigint, card_country string, merchant_country string, event_ts timestamp, "
        "previous_txn_timestamp timestamp, is_new_merchant boolean, mcc_category string",
    )


def test_boundary_scores_and_labels(spark):
    scored = scoring.with_rule_score(scoring.with_features(boundary_frame(spark))).orderBy("transaction_id").collect()
    for row, case in zip(scored, BOUNDARY):
        assert row.fraud_score == pytest.approx(case[7], abs=1e-9), row
        assert row.fraud_label == case[8]
        assert row.fraud_model_version == "rule_based_v1"


def test_features(spark):
    out = scoring.with_features(boundary_frame(spark)).orderBy("transaction_id").collect()
    assert out[1].is_high_risk_amount is True and out[0].is_high_risk_amount is False
    assert out[1].days_since_last_txn == pytest.approx(0.01) and out[2].days_since_last_txn < 0.01
    assert out[0].days_since_last_txn == 999.0
    assert [r.is_night_transaction for r in out[1:4]] == [False, True, True] and out[5].is_night_transaction is False
    assert out[3].is_cross_border is True and out[9].is_cross_border is None
    assert out[9].mcc_risk_score == 0.3


def test_triggered_rules_in_order(spark):
    out = scoring.with_rule_score(scoring.with_features(boundary_frame(spark))).orderBy("transaction_id").collect()
    assert out[6].triggered_rules == ["high_amount", "cross_border", "night", "new_merchant", "rapid_repeat"]
    assert out[0].triggered_rules == []


def test_summary_of_boundary_rows(spark):
    scored = scoring.with_rule_score(scoring.with_features(boundary_frame(spark)))
    s = scoring.summary(scored).first().asDict()
    assert s == {"total_transactions": 10, "blocked": 2, "review_queue": 3, "block_rate_pct": 20.0, "avg_fraud_score": 0.6075}


def test_empty_summary_is_zero(spark):
    scored = scoring.with_rule_score(scoring.with_features(boundary_frame(spark))).limit(0)
    assert scoring.summary(scored).first().asDict() == {
        "total_transactions": 0, "blocked": 0, "review_queue": 0, "block_rate_pct": 0.0, "avg_fraud_score": 0.0
    }


def test_routes_and_backtest(spark):
    scored = scoring.with_rule_score(scoring.with_features(boundary_frame(spark)))
    routes = {r.transaction_id: r.route for r in scoring.routes(scored).collect()}
    assert routes["t0"] == "PASS" and routes["t4"] == "REVIEW_QUEUE" and routes["t8"] == "DECLINE"
    labels = spark.createDataFrame(
        [
            ("t8", True, dt.datetime(2026, 1, 1)),
            ("t8", False, dt.datetime(2026, 1, 2)),   # later reversal wins
            ("t4", False, dt.datetime(2026, 1, 1)),
            ("t4", True, dt.datetime(2026, 1, 1)),    # tie on time: true wins
            ("t0", False, dt.datetime(2026, 1, 1)),
            ("nowhere", True, dt.datetime(2026, 1, 1)),
        ],
        "transaction_id string, is_fraud boolean, labeled_at timestamp",
    )
    bt = {r.fraud_label: r.asDict() for r in scoring.backtest(scored, labels).collect()}
    assert bt["BLOCK"] == {"fraud_label": "BLOCK", "transactions": 2, "labelled": 1, "fraud": 0, "fraud_rate_pct": 0.0}
    assert bt["REVIEW"]["fraud"] == 1 and bt["REVIEW"]["fraud_rate_pct"] == 100.0
    assert bt["ALLOW"]["transactions"] == 5 and bt["ALLOW"]["labelled"] == 1
    empty = scoring.backtest(scored.limit(0), labels).collect()
    assert {r.fraud_label for r in empty} == {"ALLOW", "REVIEW", "BLOCK"}
    assert all(r.fraud_rate_pct is None for r in empty)
