"""Fraud reports against plain-Python brute force over small built fact rows."""

import datetime as dt
import decimal
import math
import random
import statistics

from cardlane.operators import reports

FCT_SCHEMA = (
    "transaction_id string, account_id_token string, merchant_id string, event_ts timestamp, amount_cents bigint, "
    "amount_dollars decimal(18,2), currency string, event_type string, is_cross_border boolean, velocity_5min bigint, "
    "velocity_amount_5min bigint, is_high_velocity boolean, fraud_score double, fraud_label string"
)
T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def built_rows(seed=3, n=400):
    """Fact-like rows with a hot merchant, empty tokens, null merchants and countries, odd
    event types and a burst of flagged labels in one hour."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hour = rnd.randrange(48)
        ts = T0 + dt.timedelta(hours=hour, seconds=rnd.randrange(3600))
        burst = hour == 40
        label = rnd.choice(["BLOCK", "REVIEW"]) if burst and rnd.random() < 0.8 else rnd.choice(["ALLOW"] * 12 + ["REVIEW"])
        velocity = rnd.randrange(1, 9)
        amount = rnd.randrange(0, 200_000)
        rows.append((
            f"t{i:04d}",
            rnd.choice(["", "acct-a", "acct-b", "acct-c", f"acct-{i % 17}"]),
            rnd.choice(["MER-HOT"] * 5 + ["MER-1", "MER-2", None]),
            ts,
            amount,
            dollars(amount),
            rnd.choice(["USD", "USD", "EUR", None]),
            rnd.choice(["PURCHASE", " chargeback ", "REFUND", None]),
            rnd.choice([True, False, None]),
            velocity,
            velocity * 1000 + amount,
            velocity >= 5,
            round(rnd.random(), 6),
            label,
        ))
    return rows


def dollars(cents):
    return decimal.Decimal(cents) / 100


def frame(spark, rows):
    return spark.createDataFrame(rows, FCT_SCHEMA)


def test_merchant_risk_matches_brute_force(spark):
    rows = built_rows()
    got = {r.merchant_id: r for r in reports.merchant_risk(frame(spark, rows)).collect()}
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    assert set(got) == set(groups)
    for mer, items in groups.items():
        g = got[mer]
        n = len(items)
        assert g.transactions == n
        assert g.cardholders == len({r[1] for r in items if r[1] != ""})
        assert g.volume_usd == sum((r[5] for r in items if r[6] == "USD"), dollars(0))
        assert math.isclose(g.cross_border_pct, 100.0 * sum(1 for r in items if r[8]) / n)
        assert math.isclose(g.chargeback_pct, 100.0 * sum(1 for r in items if (r[7] or "").strip().upper() == "CHARGEBACK") / n)
        assert math.isclose(g.avg_fraud_score, sum(r[12] for r in items) / n)
        assert g.blocked == sum(1 for r in items if r[13] == "BLOCK")
        assert g.review_queue == sum(1 for r in items if r[13] == "REVIEW")


def test_velocity_accounts_match_brute_force(spark):
    rows = built_rows()
    got = {r.account_id_token: r for r in reports.velocity_accounts(frame(spark, rows)).collect()}
    flagged = {}
    for r in rows:
        if r[11]:
            flagged.setdefault(r[1], []).append(r)
    assert set(got) == set(flagged)
    for acct, items in flagged.items():
        g = got[acct]
        assert g.flagged_transactions == len(items)
        assert g.max_velocity_5min == max(r[9] for r in items)
        assert g.max_velocity_amount_5min == max(r[10] for r in items)
        assert g.first_flagged_at == min(r[3] for r in items)
        assert g.last_flagged_at == max(r[3] for r in items)
        assert g.flagged_amount_cents == sum(r[4] for r in items)
        assert g.blocked == sum(1 for r in items if r[13] == "BLOCK")


def test_fraud_alerts_match_brute_force(spark):
    rows = built_rows()
    got = reports.fraud_alerts(frame(spark, rows)).orderBy("hour_start").collect()
    first = min(r[3] for r in rows).replace(minute=0, second=0)
    last = max(r[3] for r in rows).replace(minute=0, second=0)
    hours = [first + dt.timedelta(hours=i) for i in range(int((last - first).total_seconds() // 3600) + 1)]
    flagged = [sum(1 for r in rows if r[3].replace(minute=0, second=0) == h and r[13] in ("BLOCK", "REVIEW")) for h in hours]
    assert [r.hour_start for r in got] == hours
    alerts = []
    for i, (g, f) in enumerate(zip(got, flagged)):
        assert g.flagged == f
        assert g.transactions == sum(1 for r in rows if r[3].replace(minute=0, second=0) == hours[i])
        base = flagged[max(0, i - 24):i]
        mean = statistics.fmean(base) if base else None
        sd = statistics.stdev(base) if len(base) > 1 else None
        assert (g.baseline_mean is None) == (mean is None)
        if mean is not None:
            assert math.isclose(g.baseline_mean, mean)
        z = (f - mean) / sd if sd else None
        if z is None:
            assert g.z_score is None
        else:
            assert math.isclose(g.z_score, z)
        assert g.is_alert == (z is not None and z >= 3.0)
        if g.is_alert:
            alerts.append(g.hour_start)
    # The built burst hour alerts (random REVIEW labels may lift other hours too).
    assert T0 + dt.timedelta(hours=40) in alerts


def test_fraud_alerts_empty_input(spark):
    assert reports.fraud_alerts(frame(spark, [])).count() == 0
