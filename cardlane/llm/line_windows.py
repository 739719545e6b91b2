"""Remove runs of three or more lines that an earlier place in the corpus already has.

Every three consecutive lines (blank ones aside) form a window. Of equal windows, the first in the
order of document ids and lines stays, and the lines of the later ones go.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane.llm.storage import documents, small_batches, stored, text_row
from cardlane.llm.text import ByteHasher, line_bounds, lists, map_texts, windows

WINDOW_LINES = 3


def full_lines(hasher: ByteHasher, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of a text's lines, and which of them have a word."""
    begin, end = line_bounds(codes)
    starts, _ = hasher.word_bounds(codes)
    return begin, end, np.searchsorted(starts, end) > np.searchsorted(starts, begin)


def digest_windows():
    """Hashes of a text's line windows; letter case and spaces around a line don't matter."""
    hasher = ByteHasher()

    def one(text: bytes) -> np.ndarray:
        codes = np.frombuffer(text, np.uint8)
        starts, ends = hasher.word_bounds(codes)
        begin, end = line_bounds(codes)
        first, last = np.searchsorted(starts, begin), np.searchsorted(starts, end)
        full = last > first
        keys = hasher.ranges(hasher.sums(codes), starts[first[full]], ends[last[full] - 1])
        return windows(keys, WINDOW_LINES).view(np.int64)

    return lambda texts: [lists([one(t) for t in texts], np.int64)]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove: doc (id and text hash) and ``cut``, numbers of its lines with a word.

    Copies of one row (same id and text) count as one document. A window never costs the lines of
    its own first place, so a line repeated over and over keeps three copies.
    """
    texts = docs.select(text_row().alias("doc"), "text")
    found = stored(map_texts(texts, digest_windows, [T.StructField("windows", T.ArrayType(T.LongType()))]), "line-windows")
    places = found.select("doc", F.posexplode("windows").alias("line", "window"))
    place = F.struct("doc", "line")
    firsts = places.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = places.join(firsts, "window").where(place != F.col("first"))
    spared = F.when(F.col("doc") == F.col("first.doc"), F.col("first.line") + WINDOW_LINES).otherwise(0)
    covered = F.sequence(F.greatest("line", spared), F.col("line") + (WINDOW_LINES - 1))
    return later.withColumn("cut", covered).groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_set("cut"))).alias("cut"))


@F.pandas_udf(T.StringType())
def without_cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    """Texts without the lines that ``cuts`` numbers; unchanged where it is null."""
    hasher = ByteHasher()

    def rest(text: bytes, cut) -> str:
        begin, end, full = full_lines(hasher, np.frombuffer(text, np.uint8))
        stays = np.ones(len(begin), bool)
        stays[np.flatnonzero(full)[cut]] = False
        return b"\n".join(text[a:b] for a, b in zip(begin[stays], end[stays])).decode()

    return pd.Series([t if cut is None else rest(t.encode(), cut) for t, cut in zip(texts, cuts)])


def trimmed(docs: DataFrame) -> DataFrame:
    """Struct columns ``d``, a row of ``docs`` with what is left of its text, and ``n_removed``."""
    small_batches(docs.sparkSession)
    joined = docs.alias("d").join(repeated_lines(docs).alias("r"), text_row("d") == F.col("r.doc"), "left")
    row = F.struct(*[without_cut("d.text", "r.cut").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
    return joined.select(row.alias("d"), F.coalesce(F.array_size("r.cut"), F.lit(0)).cast("long").alias("n_removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated runs of lines; a document of which no word is left goes."""
    left = trimmed(docs).where("n_removed = 0 or d.text rlike '[^ \\\\t-\\\\r]'")
    return left.select("d.*")


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with what is left of its text and how many lines went."""
    return trimmed(documents(spark, folder)).select("d.doc_id", "n_removed", "d.text")
