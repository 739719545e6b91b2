"""Turn a folder's documents into packed training sequences.

Each stage takes the documents that the one before it kept and wrote. Rejected documents and
removed lines are gone for all later stages; the last stage returns the pieces of the documents
with their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlane.llm import decontamination, line_windows, near_duplicates, packing, quality
from cardlane.llm.storage import documents, stored
from cardlane.session import table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without lines common on their host."""
    return quality.keep_good(docs)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has."""
    return line_windows.drop_repeated_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item of the folder's benchmark table."""
    return decontamination.drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token sequences of equal length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("lines", new_lines),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
