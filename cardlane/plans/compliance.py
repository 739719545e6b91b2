"""Months whose compliance report has to be restated."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlane.operators.staging import rank_order
from cardlane.plans.staging import STAGING_SQL, candidates
from cardlane.session import prepare

FIGURES = ["transactions", "cardholders", "volume_usd", "dispute_rate"]


def filed_and_current(arrived: DataFrame) -> DataFrame:
    """Per transaction and month of event time: its row in the month's report as ``filed``, and in one
    made today as ``current``; null where it is missing there.

    A month is filed at the start of the second day of the next one. So of all that arrived for a
    transaction between two filings, only the latest row can be in a report. The others go before the
    shuffle, which leaves a transaction with a row per month at most, however often it was sent.
    """
    month = F.trunc("event_ts", "month").alias("event_month")
    # The first month whose filing has the row.
    filing = F.trunc(F.col("arrived_at") - F.expr("interval 1 day"), "month").alias("filing")
    latest = Window.partitionBy("transaction_id", "filing").orderBy(*rank_order())
    rows = arrived.select("*", month, filing).withColumn("place", F.row_number().over(latest)).where("place = 1")

    newer = F.lag(F.struct("filing")).over(Window.partitionBy("transaction_id").orderBy(*rank_order()))
    rows = rows.withColumn("newer", newer).withColumn("row", F.struct("account_id_token", "currency", "amount_dollars", "event_type"))
    in_time = (F.col("filing") <= F.col("event_month")) & (F.col("newer").isNull() | (F.col("newer.filing") > F.col("event_month")))
    return rows.groupBy("transaction_id", "event_month").agg(
        F.max(F.when(in_time, F.col("row"))).alias("filed"), F.max(F.when(F.col("newer").isNull(), F.col("row"))).alias("current")
    )


def restatement(arrived: DataFrame) -> DataFrame:
    """Each month's figures as filed and as of today, from all that ``arrived`` (staging candidates)."""

    def figures(side: str) -> list:
        value = lambda name: F.col(f"{side}.{name}")
        transactions = F.count(side)
        usd = F.sum(F.when(value("currency") == "USD", value("amount_dollars")))
        return [
            transactions.alias(f"{side}_transactions"),
            F.count_distinct(F.when(value("account_id_token") != "", value("account_id_token"))).alias(f"{side}_cardholders"),
            F.coalesce(usd, F.lit(0)).cast("decimal(38,2)").alias(f"{side}_volume_usd"),
            F.try_divide(F.lit(100.0) * F.count_if(F.upper(F.trim(value("event_type"))) == "CHARGEBACK"), transactions).alias(f"{side}_dispute_rate"),
        ]

    late = F.count_if(F.col("current").isNotNull() & F.col("filed").isNull()).alias("late_transactions")
    rows = filed_and_current(arrived).where("filed is not null or current is not null")
    months = rows.groupBy("event_month").agg(*figures("filed"), *figures("current"), late)
    differs = reduce(or_, [~F.col(f"filed_{f}").eqNullSafe(F.col(f"current_{f}")) for f in FIGURES])
    sides = [f"{side}_{f}" for f in FIGURES for side in ("filed", "current")]
    return months.select("event_month", *sides, "late_transactions", differs.alias("needs_restatement"))


def compliance_restatement(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Compare each month's compliance report as filed with its figures today, to restate the months
    that late or corrected transactions have changed."""
    prepare(spark)
    return restatement(candidates(spark, folder, key))


# Filed and current figures per month in DuckDB SQL: each month's report is made anew as of its filing.
COMPLIANCE_RESTATEMENT_SQL = STAGING_SQL + """
, months AS (
    SELECT DISTINCT date_trunc('month', event_ts)::DATE AS event_month FROM candidates
), reports AS (
    SELECT 'filed' AS side, event_month, * EXCLUDE (event_month, place) FROM (
        SELECT m.event_month, c.*, row_number() OVER (
            PARTITION BY m.event_month, transaction_id
            ORDER BY arrived_at DESC, (source = 'stream') DESC, kafka_partition DESC NULLS LAST, kafka_offset DESC NULLS LAST,
                     source_file DESC NULLS LAST, file_row_number DESC NULLS LAST) AS place
        FROM months m JOIN candidates c ON c.arrived_at < m.event_month + INTERVAL 1 MONTH + INTERVAL 1 DAY
    ) WHERE place = 1 AND date_trunc('month', event_ts) = event_month
    UNION ALL
    SELECT 'current', date_trunc('month', event_ts)::DATE, * EXCLUDE (rn) FROM stg
), figures AS (
    SELECT side, event_month, count(*) AS transactions,
           count(DISTINCT account_id_token) FILTER (WHERE account_id_token <> '') AS cardholders,
           CAST(coalesce(sum(amount_cents) FILTER (WHERE currency = 'USD'), 0) / 100 AS DECIMAL(38, 2)) AS volume,
           100.0::DOUBLE * count(*) FILTER (WHERE upper(trim(event_type)) = 'CHARGEBACK') / count(*) AS rate
    FROM reports GROUP BY ALL
), late AS (
    SELECT event_month, count(*) AS n FROM reports c
    WHERE side = 'current' AND NOT EXISTS (
        FROM reports f WHERE f.side = 'filed' AND f.event_month = c.event_month AND f.transaction_id = c.transaction_id)
    GROUP BY event_month
)
SELECT event_month, coalesce(f.transactions, 0), coalesce(c.transactions, 0), coalesce(f.cardholders, 0), coalesce(c.cardholders, 0),
       coalesce(f.volume, 0)::DECIMAL(38, 2), coalesce(c.volume, 0)::DECIMAL(38, 2), f.rate, c.rate, coalesce(late.n, 0),
       (f.transactions, f.cardholders, f.volume, f.rate) IS DISTINCT FROM (c.transactions, c.cardholders, c.volume, c.rate)
FROM (FROM figures WHERE side = 'filed') f FULL JOIN (FROM figures WHERE side = 'current') c USING (event_month) LEFT JOIN late USING (event_month)
"""
