"""Quality rules: repeated content inside a document, and lines shared by a host's documents.

Lines that many different documents of one host carry (headers, notices, navigation) say nothing
about a document. They are removed, and a document that mostly consisted of them is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane.llm.storage import documents, small_batches, stored, text_row
from cardlane.llm.text import ByteHasher, line_bounds, lists, map_texts, windows

SYMBOLS = b"#*$%&|<>"

#: A line is common when over this many different documents of its host carry it ...
MIN_COMMON_DOCS = 20
#: ... and over this share of them.
MIN_COMMON_SHARE = 0.1
#: A document is depleted when common lines held over this share of its words.
MAX_REMOVED_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

DIGEST = [
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("lines", T.ArrayType(T.LongType())),
    T.StructField("line_words", T.ArrayType(T.LongType())),
]


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a three-word window found twice or more."""
    grams = windows(words, 3)
    if not len(grams):
        return 0
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    covered = np.zeros(len(words), bool)
    for at in (order[1:][same], order[:-1][same]):
        for i in range(3):
            covered[at + i] = True
    return int(covered.sum())


def line_keys(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each line's words [first, last): letter case and spacing don't matter."""
    place = np.cumprod(np.full(len(words) + 1, 0xD1342543DE82EF95, np.uint64))
    back = np.cumprod(np.full(len(words) + 1, pow(0xD1342543DE82EF95, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * place[:-1])])
    return (sums[last] - sums[first]) * back[first]


def digest_documents():
    """Counts of a text and its distinct lines with their words."""
    folded, exact = ByteHasher(), ByteHasher(fold_case=False)
    symbol = np.isin(np.arange(256), list(SYMBOLS))

    def one(text: bytes):
        codes = np.frombuffer(text, np.uint8)
        starts, ends = folded.word_bounds(codes)
        plain = exact.sums(codes)
        words = exact.ranges(plain, starts, ends)
        # characters in words: bytes that don't continue a character, less the spaces
        chars = int(((codes & 0xC0) != 0x80).sum() - folded.is_space[codes].sum())
        begin, end = line_bounds(codes)
        first, last = np.searchsorted(starts, begin), np.searchsorted(starts, end)
        full = last > first
        begin, end, first, last = begin[full], end[full], first[full], last[full]
        duplicates = len(begin) - len(np.unique(exact.ranges(plain, begin, end)))
        keys = line_keys(folded.ranges(folded.sums(codes), starts, ends), first, last)
        distinct, of = np.unique(keys, return_inverse=True)
        held = np.bincount(of, last - first, len(distinct)).astype(np.int64)
        return len(starts), chars, int(symbol[codes].sum()), duplicates, repeated_words(words), distinct.view(np.int64), held

    def digest(texts):
        rows = [one(t) for t in texts]
        return [[r[i] for r in rows] for i in range(5)] + [lists([r[i] for r in rows], np.int64) for i in (5, 6)]

    return digest


def common_lines(digests: DataFrame, min_docs: int, min_share: float) -> DataFrame:
    """Lines (host, line) carried by too many different documents of a host.

    Copies of a text count as one document. Counting happens before the shuffle, so a line in a
    third of all documents arrives as one row per task.
    """
    different = digests.dropDuplicates(["host", "text_hash"])
    totals = different.groupBy("host").agg(F.count("*").alias("host_docs"))
    counted = different.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n_docs"))
    return (
        counted.where(F.col("n_docs") > min_docs)
        .join(totals, "host")
        .where(F.col("n_docs") > min_share * F.col("host_docs"))
        .select("host", "line")
    )


def judge(
    docs: DataFrame,
    min_docs: int = MIN_COMMON_DOCS,
    min_share: float = MIN_COMMON_SHARE,
    max_removed: float = MAX_REMOVED_SHARE,
) -> DataFrame:
    """Counts and verdict of every document, and its common lines.

    ``docs``: doc_id, text, source (the host; null is a host of its own). Per row: doc_id,
    text_hash, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_common_words, common
    (hashes of its common lines, null if none), base_failed, kept. Empty texts have no words and
    fail.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.xxhash64("text").alias("text_hash"), "text")
    digests = stored(map_texts(texts, digest_documents, DIGEST).withColumn("row", F.monotonically_increasing_id()), "quality")
    lines = digests.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    lines = lines.select("row", "host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    removed = (
        lines.join(common_lines(digests, min_docs, min_share), ["host", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("n_common_words"), F.collect_list("line").alias("common"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        digests.drop("lines", "line_words")
        .join(removed, "row", "left")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_common_words") <= max_removed * F.col("n_words")))
        .select("doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_common_words", "common", "base_failed", "kept")
    )


@F.pandas_udf(T.StringType())
def without_lines(texts: pd.Series, common: pd.Series) -> pd.Series:
    """Texts without their common lines; unchanged where there are none."""
    hasher = ByteHasher()

    def rest(text: bytes, dropped) -> str:
        codes = np.frombuffer(text, np.uint8)
        starts, ends = hasher.word_bounds(codes)
        begin, end = line_bounds(codes)
        first, last = np.searchsorted(starts, begin), np.searchsorted(starts, end)
        keys = line_keys(hasher.ranges(hasher.sums(codes), starts, ends), first, last).view(np.int64)
        stays = ~np.isin(keys, dropped) | (first == last)
        return b"\n".join(text[a:b] for a, b in zip(begin[stays], end[stays])).decode()

    return pd.Series([t if lines is None else rest(t.encode(), lines) for t, lines in zip(texts, common)])


def keep_good(docs: DataFrame, **limits) -> DataFrame:
    """The documents that pass, without their common lines; all columns of ``docs`` stay."""
    small_batches(docs.sparkSession)
    passed = judge(docs, **limits).where("kept")
    passed = passed.select(F.struct("doc_id", "text_hash").alias("doc"), "common").dropDuplicates(["doc"])
    joined = docs.alias("d").join(passed.alias("p"), text_row("d") == F.col("p.doc"))
    return joined.select(*[without_lines("d.text", "p.common").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document of the folder."""
    return judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_common_words"
    )
