"""Jobs that test the staged transactions, trace reversals and rings in them, and re-key them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane.functions import events as ev
from cardlane.functions import risk
from cardlane.functions.tokens import NEXT_KEY_ENV_VAR, account_token, resolve_key
from cardlane.operators import data_tests as checks
from cardlane.operators import ingest, rings
from cardlane.operators.staging import STG_COLUMNS
from cardlane.plans.staging import STAGING_SQL, current_transactions, write_staging
from cardlane.session import job_dir, prepare
from cardlane.sources import sinks, tables

EVENT_TYPES = ["AUTHORIZATION", "SETTLEMENT", "REFUND", "CHARGEBACK", "FEE"]
REVERSALS = ["REFUND", "CHARGEBACK"]


def staging_rules() -> list[checks.Rule]:
    token = F.col("account_id_token")
    return [
        checks.Rule("event_type_accepted", F.col("event_type").isin(EVENT_TYPES)),
        checks.Rule("mcc_format", F.col("merchant_category_code").rlike(r"\A[0-9]{4}\z")),
        checks.Rule("currency_format", F.col("currency").rlike(r"\A[A-Z]{3}\z")),
        checks.Rule("account_present", token != ""),
        checks.Rule("account_known", F.col("_account_known"), applies=token != ""),
        checks.Rule("merchant_known", F.col("_merchant_known")),
    ]


def data_tests(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Test the modelled tables after a build: accepted values, formats, references, unique versions.

    One row per test with the rows it tested and those that failed. The failing rows themselves are
    stored as JSON under ``{out}/failures``, partitioned by test.
    """
    prepare(spark)
    out = out or job_dir(spark, "data_tests")
    stg = write_staging(spark, folder, out, key)
    accounts, merchants, labels = (tables.read(spark, folder, t) for t in ("accounts", "merchants", "fraud_labels"))

    rows = checks.with_membership(stg, "account_id_token", accounts.select("account_id_token"), "_account_known")
    rows = checks.with_membership(rows, "merchant_id", merchants.select("merchant_id"), "_merchant_known")
    unlabelled = labels.join(stg.select("transaction_id"), "transaction_id", "left_anti")
    failures = (
        checks.failing_rows(rows, staging_rules(), STG_COLUMNS)
        .union(unlabelled.select(F.lit("label_known"), F.to_json(F.struct(*labels.columns))))
        .union(checks.repeated_key_rows(accounts, ["account_id_token", "updated_at"], "account_version_unique", accounts.columns))
    )
    stored = sinks.write_table(failures, f"{out}/failures", ["test_name"])

    tested = (
        checks.tested_counts(stg, staging_rules())
        .union(labels.agg(F.lit("label_known"), F.count("*")))
        .union(accounts.agg(F.lit("account_version_unique"), F.count("*")))
    )
    failed = stored.groupBy("test_name").agg(F.count("*").alias("failed"))
    report = tested.join(failed, "test_name", "left").withColumn("failed", F.coalesce("failed", F.lit(0)))
    return report.select("test_name", "checked", "failed", (F.col("failed") == 0).alias("passed"))


def device_rings(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Rings of accounts that used the same devices, directly or through other accounts."""
    prepare(spark)
    out = out or job_dir(spark, "device_rings")
    return rings.device_rings(current_transactions(spark, folder, out, key), f"{out}/rings")


def trace_reversals(stg: DataFrame) -> DataFrame:
    """Each refund and chargeback with the staged transaction that its metadata names.

    Few transactions are reversed, so where staging is large, Spark filters it by the ids asked for
    (a runtime Bloom filter) before it shuffles. Reversals without a reference stay out of the join,
    in which they would all meet in one task.
    """
    kind = F.upper(F.trim("event_type"))
    named = F.get_json_object("metadata", "$.original_transaction_id")
    reversals = stg.where(kind.isin(REVERSALS)).select(
        "transaction_id", kind.alias("reversal_type"), F.when(named != "", named).alias("original_transaction_id"), "event_ts"
    )
    originals = stg.select(
        F.col("transaction_id").alias("original_transaction_id"), F.col("event_ts").alias("original_event_ts"), F.col("amount_cents").alias("original_amount_cents")
    )
    linked = reversals.where("original_transaction_id is not null").join(originals, "original_transaction_id", "left")
    traced = linked.unionByName(reversals.where("original_transaction_id is null"), allowMissingColumns=True)
    status = F.when(F.col("original_transaction_id").isNull(), "NO_REFERENCE").when(F.col("original_event_ts").isNull(), "NOT_FOUND").otherwise("LINKED")
    days = (F.unix_seconds("event_ts") - F.unix_seconds("original_event_ts")) / F.lit(86400)
    return traced.select(
        "transaction_id", "reversal_type", "original_transaction_id", status.alias("link_status"),
        "original_event_ts", "original_amount_cents", days.alias("days_since_original"),
    )


def dispute_links(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Trace each refund and chargeback to the transaction it reverses."""
    prepare(spark)
    return trace_reversals(current_transactions(spark, folder, out or job_dir(spark, "dispute_links"), key))


def calibrated_risks(stg: DataFrame) -> DataFrame:
    """Chargeback rate, current and calibrated risk score per merchant category.

    The calibrated score takes the default score as the risk of the average transaction and
    multiplies its odds by how much more often the category is charged back: a category at the
    overall rate gets the default score, one without chargebacks 0, and a higher rate always a higher
    score below 1. Without any chargeback, all categories get the default.
    """
    chargeback = F.upper(F.trim("event_type")) == "CHARGEBACK"
    counts = stg.groupBy("mcc_category").agg(F.count("*").alias("transactions"), F.count_if(chargeback).alias("chargebacks"))
    overall = counts.agg((F.sum("chargebacks") / F.sum("transactions")).alias("overall"))
    default = risk.category_risk(F.lit(None).cast("string"))
    rate = F.col("chargebacks") / F.col("transactions")
    score = F.when(F.col("overall") > 0, default * rate / (default * rate + (1 - default) * F.col("overall"))).otherwise(default)
    return counts.join(F.broadcast(overall)).select(
        "mcc_category", "transactions", "chargebacks",
        (F.lit(100.0) * F.col("chargebacks") / F.col("transactions")).alias("chargeback_rate_pct"),
        risk.category_risk(F.col("mcc_category")).alias("current_risk_score"),
        score.alias("calibrated_risk_score"),
    )


def mcc_risk_calibration(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Recalibrate the risk score per merchant category from chargeback rates.

    The scores are saved under ``{out}/category_risks``; the scorer uses them when the session
    setting ``spark.cardlane.categoryRiskPath`` names that folder.
    """
    prepare(spark)
    out = out or job_dir(spark, "mcc_risk_calibration")
    report = sinks.write_table(calibrated_risks(current_transactions(spark, folder, out, key)), f"{out}/report")
    sinks.write_table(report.select("mcc_category", F.col("calibrated_risk_score").alias("risk_score")), f"{out}/category_risks")
    return report


def known_account_ids(envelopes: DataFrame) -> DataFrame:
    """Every distinct account id that a valid message or a message key holds, as ``account``."""
    ids = T.StructType([ev.EVENT_SCHEMA["transaction_id"], ev.EVENT_SCHEMA["account_id"]])
    parsed = ingest.parse_envelopes(envelopes, ids)
    valid = F.col("well_formed") & F.col("data.transaction_id").isNotNull()
    both = F.array(F.when(valid, F.col("data.account_id")), F.col("kafka_key"))
    return parsed.select(F.explode(both).alias("account")).where("account != ''").distinct()


def rotate_account_tokens(spark: SparkSession, folder: str, out: str | None = None, key=None, next_key=None) -> DataFrame:
    """Re-key the stored tables after the secret was rotated, so that history and joins survive it.

    Tokens can't be turned back into ids, so the archived messages' ids are tokenized under both
    keys. The staging and accounts tables are written anew under ``{out}/rotated``; tokens without a
    known id stay as they are and show null as their new token here. ``next_key`` defaults to the one in
    CARDLANE_NEXT_TOKEN_KEY. Neither ids nor keys are written or shown in a plan; only the pair of
    tokens is stored.
    """
    prepare(spark)
    out = out or job_dir(spark, "rotate_account_tokens")
    old, native = sinks.job_key(key)
    new = resolve_key(next_key, NEXT_KEY_ENV_VAR)
    stg = write_staging(spark, folder, out, key)
    accounts = tables.read(spark, folder, "accounts")

    token = "account_id_token"
    pairs = known_account_ids(tables.envelopes(spark, folder)).select(
        account_token("account", old, native).alias(token), account_token("account", new).alias("new_account_id_token")
    )
    staged = stg.where(f"{token} != ''").groupBy(token).agg(F.count("*").alias("staged_transactions"))
    listed = accounts.where(f"{token} != ''").groupBy(token).agg(F.count("*").alias("account_rows"))
    used = staged.join(listed, token, "full").join(pairs, token, "left")
    used = used.select(token, "new_account_id_token", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("staged_transactions", "account_rows")])
    report = sinks.write_table(used, f"{out}/tokens")

    # There are as many pairs as accounts, so none of them pass through the driver for a broadcast,
    # unless they are few.
    changed = report.where("new_account_id_token is not null").select(token, "new_account_id_token")
    for rows, name, partitions in ((stg, "stg_transactions", ["event_date"]), (accounts, "accounts", None)):
        renewed = rows.join(changed, token, "left").withColumn(token, F.coalesce("new_account_id_token", token)).select(*rows.columns)
        sinks.write_table(renewed, f"{out}/rotated/{name}", partitions)
    return report


# Reversals and the transactions they name, in DuckDB SQL over envelopes and landing_files.
DISPUTE_LINKS_SQL = STAGING_SQL + """
, reversals AS (
    SELECT transaction_id, upper(trim(event_type)) AS reversal_type, event_ts,
           nullif(original_transaction_id, '') AS original_transaction_id
    FROM stg
    WHERE upper(trim(event_type)) IN ('REFUND', 'CHARGEBACK')
)
SELECT r.transaction_id, reversal_type, r.original_transaction_id,
       CASE WHEN r.original_transaction_id IS NULL THEN 'NO_REFERENCE' WHEN o.transaction_id IS NULL THEN 'NOT_FOUND' ELSE 'LINKED' END AS link_status,
       o.event_ts AS original_event_ts, o.amount_cents AS original_amount_cents,
       (floor(epoch_us(r.event_ts) / 1e6) - floor(epoch_us(o.event_ts) / 1e6)) / 86400 AS days_since_original
FROM reversals r LEFT JOIN stg o ON o.transaction_id = r.original_transaction_id
"""

# Rows tested and failed by each data test, in DuckDB SQL over the source tables.
DATA_TESTS_SQL = STAGING_SQL + """
, failed AS (
    SELECT 'event_type_accepted' AS test_name, count(*) AS checked,
           count(*) FILTER (WHERE event_type NOT IN ('AUTHORIZATION', 'SETTLEMENT', 'REFUND', 'CHARGEBACK', 'FEE')) AS failed FROM stg
    UNION ALL SELECT 'mcc_format', count(*), count(*) FILTER (WHERE NOT regexp_full_match(merchant_category_code, '[0-9]{4}')) FROM stg
    UNION ALL SELECT 'currency_format', count(*), count(*) FILTER (WHERE NOT regexp_full_match(currency, '[A-Z]{3}')) FROM stg
    UNION ALL SELECT 'account_present', count(*), count(*) FILTER (WHERE account_id_token = '') FROM stg
    UNION ALL SELECT 'account_known', count(*), count(*) FILTER (WHERE account_id_token NOT IN (SELECT account_id_token FROM accounts)) FROM stg WHERE account_id_token <> ''
    UNION ALL SELECT 'merchant_known', count(*), count(*) FILTER (WHERE merchant_id NOT IN (SELECT merchant_id FROM merchants)) FROM stg
    UNION ALL SELECT 'label_known', count(*), count(*) FILTER (WHERE transaction_id NOT IN (SELECT transaction_id FROM stg)) FROM fraud_labels
    UNION ALL SELECT 'account_version_unique', count(*), count(*) FILTER (WHERE copies > 1)
    FROM (SELECT count(*) OVER (PARTITION BY account_id_token, updated_at) AS copies FROM accounts)
)
SELECT test_name, checked, failed, failed = 0 AS passed FROM failed
"""
