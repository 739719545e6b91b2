"""Auto-ingest of landing files: each file version loads once, as notifications arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from cardlane.sources import landing
from cardlane.streaming.batches import read_batches, write_batch


class LandingLoader:
    """Loads a micro-batch of file notifications (path, landed_at, body) into the raw table.

    A version (path, landed_at) is loaded at most once: versions seen by earlier batches are
    recorded in a ledger and skipped, so repeated notifications and restarts add nothing,
    while a file replaced under its path (a later ``landed_at``) loads again. Rows go to
    ``{root}/raw`` partitioned by event_date, rejects to ``{root}/quarantine``.
    """

    def __init__(self, root: str, ingested_at: Column | None = None):
        self.root = root
        self.raw_path = f"{root}/raw"
        self.ledger_path = f"{root}/ledger"
        self.quarantine_path = f"{root}/quarantine"
        self.ingested_at = ingested_at

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = landing.file_versions(batch.select("path", "landed_at", "body"))
        seen = read_batches(spark, self.ledger_path, before=batch_id)
        if seen is not None:
            versions = versions.join(seen.select("path", "landed_at"), ["path", "landed_at"], "left_anti")
        versions = versions.persist()
        try:
            if versions.isEmpty():
                return
            exploded = landing.explode_files(versions).persist()
            rows = landing.record_rows(exploded, self.ingested_at)
            write_batch(landing.loaded_rows(rows), self.raw_path, batch_id, ["event_date"])
            write_batch(landing.rejects(exploded, rows), self.quarantine_path, batch_id)
            write_batch(versions.select("path", "landed_at"), self.ledger_path, batch_id)
            exploded.unpersist()
        finally:
            versions.unpersist()


def start(notifications: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start the auto-ingest stream over a streaming DataFrame of notifications."""
    loader = LandingLoader(root)
    writer = notifications.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()
