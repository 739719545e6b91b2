"""Find licence notices in texts by diagonal voting.

Every two consecutive words of a text vote for a notice's wording and for the diagonal (place in the
text less place in the wording) on which it would stand. A short phrase counts where all its votes
meet on one diagonal. For longer wordings, neighbouring diagonals are merged, as added or missing
words shift the rest. A span is a notice if it has most of the wording's places; a place counts once,
however often the text repeats its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlane.llm.storage import documents

#: Phrases that are found word for word: wording and label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wordings that may be changed in places, and their labels.
WORDINGS = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "spdx license identifier mit": "mit",
    "licensed under the apache license": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "spdx license identifier apache 2 0": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "bsd",
    "spdx license identifier bsd": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of": "gpl",
    "spdx license identifier gpl": "gpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words that may be added or missing between two parts of a span.
MAX_SHIFT = 2
MIN_COVERED = 0.7


def votes_of(wordings: dict[str, str], phrase: bool) -> list[tuple]:
    """One row per two consecutive words: the words, wording, place, number of votes, label, phrase."""
    out = []
    for wording, label in wordings.items():
        words = wording.split()
        out += [(a, b, wording, at, len(words) - 1, label, phrase) for at, (a, b) in enumerate(zip(words, words[1:]))]
    return out


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, wordings: dict[str, str] = WORDINGS) -> DataFrame:
    """Licence notices of every row: doc_id, n_words, n_base (places of phrases), first_word,
    last_word (their first and last start), base_labels, labels, score (share of the best notice
    found). Texts that are null or empty have no words; wordings have two words or more.
    """
    spark = docs.sparkSession
    schema = "one string, two string, wording string, at int, votes int, label string, phrase boolean"
    # A text begins with one vote for nothing, which keeps texts without a notice.
    known = spark.createDataFrame([("", "", None, 0, 0, None, None), *votes_of(phrases, True), *votes_of(wordings, False)], schema)
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    texts = docs.select("doc_id", words.alias("words")).withColumn("row", F.monotonically_increasing_id())
    pairs = F.concat(F.array(F.xxhash64(F.lit(""), F.lit(""))), F.expr("transform(slice(words, 2, size(words)), (w, i) -> xxhash64(words[i], w))"))
    placed = texts.select("row", "doc_id", "words", F.size("words").cast("long").alias("n_words"), F.posexplode(pairs).alias("place", "pair"))
    # The wordings are a fixed, small table.
    votes = placed.join(F.broadcast(known.withColumn("pair", F.xxhash64("one", "two"))), "pair")
    votes = votes.where("wording is null or (words[place - 1] = one and words[place] = two)")
    diagonals = votes.groupBy("row", "doc_id", "n_words", "wording", "label", "phrase", "votes", F.expr("place - 1 - at").alias("diagonal")).agg(F.collect_set("at").alias("places"))

    beside = Window.partitionBy("row", "wording").orderBy("diagonal")
    starts = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal", 1, -10).over(beside) > MAX_SHIFT)
    spans = (
        diagonals.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("starts").over(beside))
        .groupBy("row", "doc_id", "n_words", "wording", "label", "phrase", "votes", "span")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("got"), F.min("diagonal").cast("long").alias("begin"))
        .withColumn("share", F.least(F.lit(1.0), F.col("got") / F.greatest("votes", F.lit(1))))
        .withColumn("found", F.when(F.col("phrase"), F.col("got") == F.greatest("votes", F.lit(1))).otherwise(F.col("share") >= MIN_COVERED) & F.col("label").isNotNull())
    )
    base = F.when(F.col("found") & F.col("phrase"), F.col("begin"))
    names = lambda of: F.array_join(F.array_sort(F.collect_set(F.when(of.isNotNull(), F.col("label")))), ",")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count(base).alias("n_base"),
        F.min(base).alias("first_word"),
        F.max(base).alias("last_word"),
        names(base).alias("base_labels"),
        names(F.when(F.col("found"), F.lit(1))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents of the folder."""
    return find_licenses(documents(spark, folder))
