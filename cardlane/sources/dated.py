"""A stored table in which whole event dates are replaced together.

Rows lie in Parquet partitions by event date and version. A list of changes names the dates that each
version replaced, and is written last: a write that breaks off leaves the table as it was, and readers
see all of a change or nothing of it. Earlier versions stay until their owner deletes them, so a job
that still reads them goes on undisturbed. One writer at a time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "table_version"
#: Session setting with the path of a stored fact table, which reports then read instead of building one.
FACT_TABLE_CONF = "spark.cardlane.factTablePath"


class DatedTable:
    """The table under ``path``; its rows have a column ``event_date``."""

    def __init__(self, path: str):
        self.path = path

    @classmethod
    def configured(cls, spark: SparkSession) -> DatedTable | None:
        """The fact table that the session's settings name, if any."""
        path = spark.conf.get(FACT_TABLE_CONF, None)
        return cls(path) if path else None

    def create(self, rows: DataFrame) -> None:
        """Start the table with ``rows``, of which there may be none."""
        rows.limit(0).write.parquet(f"{self.path}/columns")
        self._write(rows, time.time_ns() // 1000)
        written = self._rows(rows.sparkSession)
        written.select("event_date", VERSION).distinct().coalesce(1).write.parquet(f"{self.path}/changes")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows. Spark skips the partitions of replaced versions."""
        newest = spark.read.parquet(f"{self.path}/changes").groupBy("event_date").agg(F.max(VERSION).alias(VERSION))
        return self._rows(spark).join(newest, ["event_date", VERSION], "left_semi").drop(VERSION)

    def replace(self, rows: DataFrame, dates: DataFrame) -> None:
        """Give ``dates`` exactly ``rows``; a date without any becomes empty."""
        spark = rows.sparkSession
        newest = spark.read.parquet(f"{self.path}/changes").agg(F.max(VERSION)).first()[0] or 0
        version = max(time.time_ns() // 1000, newest + 1)
        self._write(rows, version)
        changed = dates.select("event_date").distinct().withColumn(VERSION, F.lit(version))
        changed.coalesce(1).write.mode("append").parquet(f"{self.path}/changes")

    def _write(self, rows: DataFrame, version: int) -> None:
        rows = rows.hint("rebalance", "event_date").withColumn(VERSION, F.lit(version))
        rows.write.mode("append").partitionBy("event_date", VERSION).parquet(f"{self.path}/rows")

    def _rows(self, spark: SparkSession) -> DataFrame:
        schema = spark.read.parquet(f"{self.path}/columns").schema
        return spark.read.schema(schema.add(VERSION, "long")).parquet(f"{self.path}/rows")
