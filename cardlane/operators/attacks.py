"""Card-testing attacks: stolen cards tried with tiny payments at one merchant, then used for large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlane import settings

DAY_S = 86_400


def card_testing(stg: DataFrame) -> DataFrame:
    """Each attack with the accounts in it, their tries and the large payments that followed.

    Tries are authorisations of tiny amounts. A merchant's tries are one series as long as each follows
    the one before closely; a series of enough accounts is an attack. Tries within one gap's length
    always belong together, so they are counted per such slot of time before a merchant's slots are put
    in order. A merchant with very many tries thus makes no large task.
    """
    account, attack = "account_id_token", ["merchant_id", "attack_start"]
    authorised = stg.where((F.upper(F.trim("event_type")) == "AUTHORIZATION") & (F.col(account) != ""))
    gap = settings.CARD_TEST_GAP_SECONDS * 1_000_000
    slot = F.floor(F.unix_micros("event_ts") / F.lit(gap)).alias("slot")
    tries = authorised.where(F.col("amount_cents").between(0, settings.CARD_TEST_MAX_CENTS)).groupBy("merchant_id", slot, account)
    tries = tries.agg(F.count("*").alias("tries"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))

    slots = tries.groupBy("merchant_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("merchant_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = slots.withColumn("begins", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
    series = slots.select("merchant_id", "slot", F.max("begins").over(in_order).alias("attack_start"))

    accounts = tries.join(series, ["merchant_id", "slot"]).groupBy(*attack, account)
    accounts = accounts.agg(F.sum("tries").alias("tries"), F.max("last").alias("last_try"))
    attacks = accounts.groupBy(*attack).agg(F.count("*").alias("attack_accounts")).where(F.col("attack_accounts") >= settings.CARD_TEST_MIN_ACCOUNTS)
    suspects = accounts.join(attacks, attack)

    # Payments within a day of the last try lie on its day or the next one.
    day = lambda col: F.floor(F.unix_seconds(col) / DAY_S)
    large = authorised.where(F.col("amount_cents") >= settings.HIGH_RISK_AMOUNT_CENTS).select(account, F.col("event_ts").alias("paid"), day("event_ts").alias("day"))
    days = suspects.withColumn("day", F.explode(F.array(day("last_try"), day("last_try") + 1)))
    waited = F.unix_micros("paid") - F.unix_micros("last_try")
    paid = days.join(large, [account, "day"]).where((waited > 0) & (waited <= DAY_S * 1_000_000))
    paid = paid.groupBy(*attack, account).agg(F.count("*").alias("large_payments"))
    return suspects.join(paid, [*attack, account], "left").select(
        *attack, account, "attack_accounts", "tries", F.coalesce("large_payments", F.lit(0)).alias("large_payments")
    )
