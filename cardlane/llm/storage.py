"""Intermediate tables, written so that a lost executor never costs more than its own tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlane.session import job_dir, table_path

#: Setting under which Spark deletes the shuffle files of a query at its end.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Texts that Spark hands to a Python worker at once; its default of 10,000 takes much memory.
TEXTS_PER_BATCH = 500


def small_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python workers in batches that are small even for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared working folder and read it back.

    Later branches read the written rows instead of computing them again, and generated row
    numbers are fixed from here on. Empty tables keep their columns. The written rows replace the
    shuffles that made them, whose files are deleted.
    """
    spark = df.sparkSession
    path = job_dir(spark, "corpus", name)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(table_path(folder, "documents"))


def text_row(table: str = ""):
    """A join key for one document: its id and a hash of its text.

    Rows that agree in both are copies of one row and share every decision about it. Fields may
    be null: structs compare null fields as equal. ``table`` is the alias to read them from.
    """
    at = f"{table}." if table else ""
    return F.struct(F.col(f"{at}doc_id").alias("doc_id"), F.xxhash64(f"{at}text").alias("text_hash"))
