"""Loading a warehouse table through the connector that the configuration names."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlane.operators import ingest
from cardlane.plans.ingest import classified_envelopes
from cardlane.session import job_dir, prepare
from cardlane.sources import sinks
from cardlane.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)

LOAD_ID = "load_id"
WAREHOUSE_COLUMNS = [c for c in ingest.RAW_COLUMNS if c != "event_date"]


def warehouse_append(spark: SparkSession, folder: str, table: WarehouseTable | None = None, out: str | None = None, key=None) -> DataFrame:
    """Append the archived transactions to a warehouse table, one load per month of broker time.

    A load keeps one row per transaction id, so an id that arrives in several months has a row from
    each: the table is only ever added to. Months without rows are skipped. A load that is repeated,
    or goes on after a failed write, appends what the table lacks of it. A failing connector stops
    the job with its error.

    ``table`` defaults to the one that the session's settings describe. Returns all of its rows.
    Rows written and duplicates dropped are logged per load, with running totals, and stored under
    ``{out}/ledger``.
    """
    prepare(spark)
    out = out or job_dir(spark, "warehouse_append")
    table = table or WarehouseTable.configured(spark, f"{out}/transactions")
    month = F.date_format(F.col("kafka_timestamp"), "yyyy-MM").alias(LOAD_ID)
    conforming = classified_envelopes(spark, folder, key).filter("is_conforming").select(month, *WAREHOUSE_COLUMNS)
    conforming = conforming.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = {r[LOAD_ID]: r["count"] for r in conforming.groupBy(LOAD_ID).count().collect()}
        kept = ingest.keep_first(conforming, [LOAD_ID, "transaction_id"], ["kafka_partition", "kafka_offset"])
        loads = sinks.write_table(kept, f"{out}/loads", [LOAD_ID])
    finally:
        conforming.unpersist()

    table.create(spark, loads.schema)
    ledger, total, dropped_total = [], 0, 0
    for load_id in sorted(found):
        this_load = F.col(LOAD_ID) == load_id
        rows = loads.where(this_load)
        dropped = found[load_id] - rows.count()
        added = table.append_missing(rows, ["kafka_partition", "kafka_offset"], scope=this_load)
        total, dropped_total = total + added, dropped_total + dropped
        log.info("load %s: %d rows written, %d duplicates dropped (%d and %d so far)", load_id, added, dropped, total, dropped_total)
        ledger.append((load_id, added, dropped, total, dropped_total))
    columns = "load_id string, rows_written bigint, duplicates_dropped bigint, running_rows bigint, running_duplicates bigint"
    sinks.write_table(spark.createDataFrame(ledger, columns), f"{out}/ledger")
    return table.read(spark, loads.schema).select(*WAREHOUSE_COLUMNS)
