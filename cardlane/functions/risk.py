"""Fraud features, the weighted rule score, labels and fired-rule names, as column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlane import settings
from cardlane.functions.events import literal_map


def high_risk_amount(cents: Column, threshold: int = settings.HIGH_RISK_AMOUNT_CENTS) -> Column:
    return cents >= F.lit(threshold)


def cross_border(card_country: Column, merchant_country: Column) -> Column:
    """The two countries differ; null when either is null."""
    return card_country != merchant_country


def hour_utc(ts: Column) -> Column:
    """Hour of day of a timestamp in UTC, whatever the session time zone."""
    return (F.floor(F.unix_seconds(ts) / 3600) % 24).cast("int")


def night(hour: Column) -> Column:
    return hour.between(settings.NIGHT_START_HOUR, settings.NIGHT_END_HOUR)


def category_risk(category: Column, risks: dict[str, float] | None = None) -> Column:
    m = literal_map(risks or settings.CATEGORY_RISK)
    return F.coalesce(F.when(category.isNotNull(), F.try_element_at(m, category)), F.lit(settings.DEFAULT_RISK))


def days_since(ts: Column, previous_ts: Column) -> Column:
    """Whole epoch seconds apart divided by 86,400; 999.0 without a previous time."""
    gap = (F.unix_seconds(ts) - F.unix_seconds(previous_ts)).cast("double") / F.lit(86400.0)
    return F.when(previous_ts.isNull(), F.lit(settings.NO_PREVIOUS_DAYS)).otherwise(gap)


def rule_signals(prefix: str = "") -> dict[str, Column]:
    """Rule name -> boolean condition over the feature columns of a scored frame."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return {
        "high_amount": c("is_high_risk_amount"),
        "cross_border": c("is_cross_border"),
        "night": c("is_night_transaction"),
        "new_merchant": c("is_new_merchant"),
        "rapid_repeat": c("days_since_last_txn") < F.lit(settings.RAPID_REPEAT_DAYS),
    }


def rule_score(weights: list[tuple[str, float]] | None = None, mcc_weight: float = settings.MCC_RISK_WEIGHT) -> Column:
    """Weighted sum of the fired rules plus the category risk term, capped at 1.0.

    A null signal adds nothing.
    """
    signals = rule_signals()
    total = None
    for name, weight in weights or settings.RULE_WEIGHTS:
        term = F.when(signals[name], F.lit(float(weight))).otherwise(F.lit(0.0))
        total = term if total is None else total + term
    total = total + F.lit(mcc_weight) * F.coalesce(F.col("mcc_risk_score"), F.lit(settings.DEFAULT_RISK))
    return F.least(F.lit(1.0), total)


def fraud_label(score: Column, block: float = settings.BLOCK_THRESHOLD, review: float = settings.REVIEW_THRESHOLD) -> Column:
    return (
        F.when(score >= F.lit(block), F.lit("BLOCK"))
        .when(score >= F.lit(review), F.lit("REVIEW"))
        .otherwise(F.lit("ALLOW"))
    )


def triggered_rules(weights: list[tuple[str, float]] | None = None) -> Column:
    """Names of the fired rules, in rule order."""
    signals = rule_signals()
    names = [name for name, _ in weights or settings.RULE_WEIGHTS]
    return F.array_compact(F.array(*[F.when(signals[n], F.lit(n)) for n in names]))
