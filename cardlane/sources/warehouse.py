"""Tables of a warehouse, appended to through whichever Spark connector the configuration names.

Connectors agree on little more than ``mode("append")``: not all of them write a batch as a whole,
and none knows whether a batch was written before. So rows have a key, and a load appends only those
whose key the table lacks. Afterwards it reads the keys back: a load is done once the table holds
each of its rows exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT_CONF = "spark.cardlane.warehouse.format"
OPTION_CONF = "spark.cardlane.warehouse.option."


@dataclass(frozen=True)
class WarehouseTable:
    """A table as a connector sees it: the data source's name and the options that lead to the
    table (``path`` for files, ``url`` and ``dbtable`` for a database). Options may hold passwords,
    so they are not shown."""

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict, repr=False)
    partition_by: tuple[str, ...] = ()

    @classmethod
    def configured(cls, spark: SparkSession, default_path: str) -> WarehouseTable:
        """The table that the session settings ``spark.cardlane.warehouse.format`` and
        ``spark.cardlane.warehouse.option.<name>`` describe; Parquet files without them."""
        named = spark.conf.get(FORMAT_CONF, None)
        if not named:
            return cls(options={"path": default_path})
        return cls(named, {k[len(OPTION_CONF):]: v for k, v in spark.conf.getAll.items() if k.startswith(OPTION_CONF)})

    def append(self, rows: DataFrame) -> None:
        """Append rows. An error of the connector goes on to the caller."""
        writer = rows.write.format(self.format).options(**self.options).mode("append")
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).save()

    def create(self, spark: SparkSession, schema: T.StructType) -> None:
        """Make sure that the table exists and has these columns, by appending no rows."""
        self.append(spark.createDataFrame([], schema))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The table's rows. Types that the connector keeps in another form are cast back."""
        reader = spark.read.format(self.format).options(**self.options)
        # Partitions are of file tables, which may hold no file yet to take the columns from.
        rows = (reader.schema(schema) if self.partition_by else reader).load()
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])

    def append_missing(self, rows: DataFrame, key: list[str], scope: Column | None = None) -> int:
        """Append those of ``rows`` that the table lacks by ``key``; return how many there were.

        ``rows`` has each key once, is the same at every attempt and is read several times, so it
        should be a stored table. The table must exist. ``scope`` holds for all of ``rows`` and
        limits what is read back (partitions, or a load's number). Rows that the table has are never
        changed. No write takes place when none are missing.
        """
        spark = rows.sparkSession

        def keys() -> DataFrame:
            there = self.read(spark, rows.schema)
            return (there if scope is None else there.where(scope)).select(*key)

        missing = rows.join(keys(), key, "left_anti").select(*rows.columns).persist()
        try:
            added = missing.count()
            if not added:
                return 0
            self.append(missing)
        finally:
            missing.unpersist()
        held, wanted = keys().join(rows.select(*key), key, "left_semi").count(), rows.count()
        if held != wanted:
            raise RuntimeError(f"the load has {wanted} rows, but the {self.format} table holds {held} rows with their keys")
        return added
