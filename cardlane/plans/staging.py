"""Landing-file loads, the staging layer and the jobs over it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlane import settings
from cardlane.functions.events import event_time
from cardlane.operators import staging
from cardlane.operators.monitor import against_preceding, every_hour
from cardlane.plans.ingest import ROUTING_SQL, classified_envelopes, hmac_sql
from cardlane.session import job_dir, prepare
from cardlane.sources import landing, sinks, tables
from cardlane.sources.dated import DatedTable
from cardlane.streaming.batches import read_batches
from cardlane.streaming.landing import LandingLoader


def landing_auto_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the landing-file notifications into the raw table, once per file version.

    Runs the stream's micro-batch loader over the whole notification table as one batch, so
    batch and stream share one code path; rows are numbered per file and unreadable files
    and rejected records are quarantined.
    """
    prepare(spark)
    out = out or job_dir(spark, "landing_auto_ingest")
    notifications = tables.landing_files(spark, folder)
    LandingLoader(out)(notifications, 0)
    rows = read_batches(spark, f"{out}/raw")
    if rows is None:  # no file had a row to load
        rows = landing.loaded_rows(landing.record_rows(landing.explode_files(notifications.limit(0))))
    return rows.select(*landing.LANDING_COLUMNS)


def landing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the file feed: unreadable file versions and records breaking table rules."""
    prepare(spark)
    exploded = landing.explode_files(landing.file_versions(tables.landing_files(spark, folder)))
    return landing.rejects(exploded, landing.record_rows(exploded)).select(*landing.REJECT_COLUMNS)


def candidates(spark: SparkSession, folder: str, key=None, feeds: tuple[str, ...] = ("landing_files",)) -> DataFrame:
    """Every staging candidate: conforming broker messages and loaded records of the file feeds."""
    routed = classified_envelopes(spark, folder, key)
    stream = staging.stream_candidates(routed.filter("is_conforming"))
    exploded = landing.explode_files(landing.file_versions(tables.landing_files(spark, folder, feeds)))
    files = staging.file_candidates(landing.loaded_rows(landing.record_rows(exploded)))
    return stream.unionByName(files)


def write_staging(spark: SparkSession, folder: str, out: str, key=None, feeds: tuple[str, ...] = ("landing_files",)) -> DataFrame:
    """Build the staging table and write it to ``stg_transactions`` in ``out``, by event_date."""
    table = staging.staging(candidates(spark, folder, key, feeds))
    return sinks.write_table(table, f"{out}/stg_transactions", ["event_date"]).select(*staging.STG_COLUMNS)


def current_transactions(spark: SparkSession, folder: str, out: str, key=None) -> DataFrame:
    """Staged rows for a report: those of the stored fact table if the session's settings name one,
    else of a staging table built here."""
    table = DatedTable.configured(spark)
    return table.read(spark).select(*staging.STG_COLUMNS) if table else write_staging(spark, folder, out, key)


def stg_transactions(spark: SparkSession, folder: str, out: str | None = None, key=None) -> DataFrame:
    """Staging layer: one current row per transaction from the stream and the file feed."""
    prepare(spark)
    out = out or job_dir(spark, "stg_transactions")
    return write_staging(spark, folder, out, key)


def merge_late(
    spark: SparkSession, folder: str, cutoff: str = "2026-01-01 00:00:00", out: str | None = None, key=None
) -> DataFrame:
    """Upsert the candidates arriving at or after ``cutoff`` into the staging table built from
    those before it. The merged table goes to a new location, never over its input, and
    merging the same updates again leaves it unchanged."""
    prepare(spark)
    out = out or job_dir(spark, "merge_late")
    cut = event_time(F.lit(cutoff))
    cands = candidates(spark, folder, key)
    target = staging.latest_per_transaction(cands.filter(F.col("arrived_at") < cut))
    target = sinks.write_table(target, f"{out}/target", ["event_date"])
    updates = sinks.write_table(cands.filter(F.col("arrived_at") >= cut), f"{out}/updates")
    merged = staging.upsert(target, updates)
    return sinks.write_table(merged, f"{out}/merged", ["event_date"]).select(*staging.STG_COLUMNS)


def key_audit(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """Transaction ids arriving more than once across stream and files."""
    prepare(spark)
    return staging.key_audit(candidates(spark, folder, key))


def retention(
    spark: SparkSession, folder: str, as_of: str = "2026-03-01", days: int = settings.RETENTION_DAYS,
    out: str | None = None, key=None,
) -> DataFrame:
    """Event dates of the staging table with their rows, marking those past the horizon.

    The job writes the staging table, then removes the expired event_date partitions of that
    table (which it wrote itself in this run); later partitions stay untouched.
    """
    prepare(spark)
    out = out or job_dir(spark, "retention")
    table = write_staging(spark, folder, out, key)
    horizon = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    report = (
        table.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("expired", F.col("event_date") <= F.lit(horizon))
    )
    report = sinks.write_table(report, f"{out}/retention_report").select("event_date", "row_count", "expired")
    expired = [r.event_date for r in report.filter("expired").select("event_date").collect()]
    _drop_partitions(spark, f"{out}/stg_transactions", "event_date", expired)
    return report


def _drop_partitions(spark: SparkSession, table: str, column: str, values: list) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for v in values:
        p = jvm.org.apache.hadoop.fs.Path(f"{table}/{column}={v}")
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)


def volume_anomaly(spark: SparkSession, folder: str, threshold: float = 3.0, out: str | None = None, key=None) -> DataFrame:
    """Hours whose transaction count departs from the preceding 24 hours by |z| >= threshold.

    Hours without transactions, from the first to the last with one, count as 0.
    """
    prepare(spark)
    out = out or job_dir(spark, "volume_anomaly")
    hour = F.floor(F.unix_seconds("event_ts") / 3600).cast("bigint")
    counts = current_transactions(spark, folder, out, key).groupBy(hour.alias("h")).agg(F.count(F.lit(1)).alias("txn_count"))
    stats = against_preceding(every_hour(counts, ["txn_count"]), "txn_count")
    return stats.select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"), "txn_count", "baseline_mean", "baseline_stddev", "z_score",
        F.coalesce(F.abs("z_score") >= F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )


def _sql(name: str) -> str:
    with open(os.path.join(os.path.dirname(__file__), name)) as f:
        return f.read()


# The staging table in DuckDB SQL (a WITH clause ending in ``stg``) over envelopes and
# landing_files, with account tokens under the public test key.
STAGING_SQL = ROUTING_SQL + _sql("staging.sql").replace(
    "{account_token}", hmac_sql("account_id", settings.PUBLIC_TEST_KEY)
)

# Rows per event date of the staging table and whether the date is past the 90-day horizon.
RETENTION_SQL = STAGING_SQL + """
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS row_count, CAST(event_ts AS DATE) <= DATE '2025-12-01' AS expired
FROM stg
GROUP BY 1
"""

# Hourly volume against the 24 preceding hours of the staging table.
VOLUME_ANOMALY_SQL = STAGING_SQL + """
, counts AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS n FROM stg GROUP BY 1
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counts
), series AS (
    SELECT h.hour_start, coalesce(c.n, 0) AS txn_count FROM hours h LEFT JOIN counts c USING (hour_start)
), stats AS (
    SELECT hour_start, txn_count,
           avg(txn_count) OVER w AS baseline_mean,
           stddev_samp(txn_count) OVER w AS baseline_stddev
    FROM series
    WINDOW w AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT hour_start, txn_count, baseline_mean, baseline_stddev,
       CASE WHEN baseline_stddev IS NOT NULL AND baseline_stddev <> 0 THEN (txn_count - baseline_mean) / baseline_stddev END AS z_score,
       coalesce(abs(CASE WHEN baseline_stddev IS NOT NULL AND baseline_stddev <> 0 THEN (txn_count - baseline_mean) / baseline_stddev END) >= 3, false) AS is_anomaly
FROM stats
"""

# Transaction ids with more than one staging candidate.
KEY_AUDIT_SQL = STAGING_SQL + """
SELECT transaction_id,
       count(*) AS candidate_rows,
       count(*) FILTER (WHERE source = 'stream') AS stream_rows,
       count(*) FILTER (WHERE source = 'file') AS file_rows,
       count(DISTINCT struct_pack(a := account_id_token, b := amount_cents, c := currency, d := merchant_id,
                                  e := merchant_category_code, f := event_type, g := event_ts)) AS distinct_versions
FROM candidates
GROUP BY transaction_id
HAVING count(*) > 1
"""

# Monthly compliance figures over the staged transactions.
MONTHLY_COMPLIANCE_SQL = STAGING_SQL + """
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS event_month,
       count(*) AS transactions,
       count(DISTINCT account_id_token) FILTER (WHERE account_id_token <> '') AS cardholders,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE currency = 'USD'), 0) / 100 AS DECIMAL(38, 2)) AS volume_usd,
       100.0::DOUBLE * count(*) FILTER (WHERE upper(trim(event_type)) = 'CHARGEBACK') / count(*) AS dispute_rate
FROM stg
GROUP BY 1
"""

# Quarantine of the file feed: unparseable file versions and records breaking the table rules.
LANDING_REJECTS_SQL = STAGING_SQL + """
, array_sizes AS (
    SELECT path, landed_at, json_array_length(body) AS n FROM shaped WHERE body_type = 'ARRAY'
), parsed_files AS (
    SELECT path, landed_at FROM array_files
    UNION SELECT path, landed_at FROM line_files
    UNION SELECT path, landed_at FROM array_sizes WHERE n = 0
), unparseable AS (
    SELECT v.path, v.landed_at FROM versions v ANTI JOIN parsed_files p USING (path, landed_at)
)
SELECT path AS source_file, landed_at, NULL::BIGINT AS file_row_number, NULL::VARCHAR AS transaction_id,
       'UNPARSEABLE_FILE' AS reason
FROM unparseable
UNION ALL
SELECT r.path, r.landed_at, r.pos::BIGINT, r.transaction_id, 'CONSTRAINT_VIOLATION'
FROM record_timed r
ANTI JOIN file_candidates f ON f.source_file = r.path AND f.arrived_at = r.landed_at AND f.file_row_number = r.pos
"""
