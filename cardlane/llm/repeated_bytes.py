"""Remove long byte strings that occur more than once in a corpus.

Suffixes are put in order, and each one's longest previous factor (the longest string at its start
that also starts earlier) tells whether it repeats something. Only its reaching ``LENGTH`` matters, so
suffixes are ordered by so many bytes.

Every string of ``LENGTH`` bytes names an anchor: the piece of half that length in it with the least
hash. Equal strings name equal anchors, so suffixes are ordered anchor by anchor, and only once for
each different surrounding. An anchor's strings overlap; its surrounding is all of them together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane.llm.storage import documents, stored, text_row
from cardlane.llm.text import ByteHasher, lists, map_texts, mix

LENGTH = 400
#: Surroundings whose suffixes are put in order at once; an anchor's are never divided.
ROWS_AT_ONCE = 200


def find_anchors(hasher: ByteHasher, codes: np.ndarray, length: int):
    """Hash of each anchor and of its surrounding, and the first and last start of the strings that
    name it."""
    piece = length // 2
    sums = hasher.sums(codes)
    starts = np.arange(len(codes) - piece + 1)
    hashes = hasher.ranges(sums, starts, starts + piece)
    # The least hash, and of equal ones the first, as one number; the place takes the low bits.
    bits = np.uint64(max(1, len(codes).bit_length()))
    least = (hashes >> bits << bits) | starts.astype(np.uint64)
    span, wanted = 1, length - piece + 1
    while 2 * span <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < wanted:
        least = np.minimum(least[: len(least) - (wanted - span)], least[wanted - span :])
    named = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], named[1:] != named[:-1]]))
    last = np.concatenate([first[1:], [len(named)]]) - 1
    place = named[first]
    around = mix(hasher.ranges(sums, first, last + length) + (place - first).astype(np.uint64))
    return hashes[place], around, first, last


def digest_anchors(length: int):
    hasher = ByteHasher(fold_case=False)

    def digest(texts):
        none = (np.empty(0, np.int64),) * 4
        found = [find_anchors(hasher, np.frombuffer(t, np.uint8), length) if len(t) >= length else none for t in texts]
        return [lists([f[i].view(np.int64) for f in found], np.int64) for i in range(4)]

    return digest


def surroundings(length: int):
    """The bytes of each asked surrounding of a text."""
    schema = pa.schema([("anchor", pa.int64()), ("around", pa.int64()), ("row", pa.int64()), ("first", pa.int64()), ("bytes", pa.binary())])

    def run(batches):
        for batch in batches:
            for row, text, asked in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "asked"))):
                rows = [{"anchor": a["anchor"], "around": a["around"], "row": row, "first": a["first"], "bytes": text[a["first"] : a["last"] + length]} for a in asked]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def suffix_ranks(codes: np.ndarray, depth: int) -> np.ndarray:
    """Place of each suffix in the order of all, by its first ``depth`` bytes (8 or more); suffixes
    that agree in them share a place. Known places are used to double the bytes compared."""
    n = len(codes)
    padded = np.concatenate([codes, np.zeros(depth, np.uint8)])
    key = np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64)
    rank, tied, known = np.zeros(n + depth, np.int64), np.arange(n), 8
    while True:
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        # A suffix moves back from its old place by those of the same place that come before it.
        old = rank[tied]
        heads = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
        at = np.arange(len(tied))
        since = np.maximum.accumulate(np.where(new, at, 0)) - np.repeat(heads, np.diff(heads, append=len(tied)))
        rank[tied] = old + since
        tied = tied[~(new & np.append(new[1:], True))]
        if known == depth or not len(tied):
            return rank[:n]
        step = min(known, depth - known)
        key = rank[tied].astype(np.uint64) * np.uint64(n + depth) + rank[tied + step].astype(np.uint64)
        known += step


def repeats(texts: list[bytes], length: int, keep_first: bool) -> list[np.ndarray]:
    """Starts in each text of the strings of ``length`` bytes that an earlier place has too; without
    ``keep_first``, also of those that only a later place has."""
    starts = np.array([len(t) - length + 1 for t in texts])
    begin = np.cumsum([0, *map(len, texts)])[:-1]
    own = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
    rank = suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), length)[np.repeat(begin, starts) + own]
    # Suffixes that agree stand by place, so the previous smaller place is the one before.
    order = np.argsort(rank, kind="stable")
    same = rank[order[1:]] == rank[order[:-1]]
    found = np.zeros(len(own), bool)
    found[order[1:][same]] = True
    if not keep_first:
        found[order[:-1][same]] = True
    ends = np.cumsum(starts)[:-1]
    return [o[f] for o, f in zip(np.split(own, ends), np.split(found, ends))]


def compare(length: int, keep_first: bool):
    """Of each surrounding, the starts of strings that another one has too. Rows come sorted by anchor."""

    def found(rows: pa.Table):
        # Repeated rows of a table bring the same surrounding again, next to the first.
        around = rows.column("around").to_numpy()
        rows = rows.filter(pa.array(np.concatenate([[True], around[1:] != around[:-1]])))
        anchor = rows.column("anchor").to_numpy()
        edges = [*(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist(), len(anchor)]
        low = 0
        for high in edges:
            if high - low >= ROWS_AT_ONCE or high == len(anchor):
                part = rows.slice(low, high - low)
                starts = repeats(part.column("bytes").to_pylist(), length, keep_first)
                out = pa.RecordBatch.from_arrays([part.column("around").combine_chunks(), lists(starts, np.int64)], names=["around", "starts"])
                yield out.filter(pa.array([len(s) > 0 for s in starts]))
                low = high

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # rows of the last anchor wait for the next batch
            anchor = batch.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if held and (cut or held[-1].column("anchor")[-1].as_py() != anchor[0]):
                yield from found(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield from found(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield from found(pa.Table.from_batches(held))

    return run


def remove_covered(length: int):
    """What is left of a text without the strings that start at the given places."""

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "found"))):
                text = text or b""
                change = np.zeros(len(text) + 1, np.int64)
                for f in found or []:
                    # null: all strings of the surrounding
                    starts = np.arange(f["first"], f["last"] + 1) if f["starts"] is None else f["first"] + np.array(f["starts"], np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                left = np.frombuffer(text, np.uint8)[~gone].tobytes()
                runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append({"doc_id": doc_id, "n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": runs, "kept_sha256": hashlib.sha256(left).hexdigest(), "kept": left})
            yield pa.RecordBatch.from_pylist(rows, KEPT)

    return run


KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Every row without the bytes that lie in a repeated string of ``length`` bytes (8 or more).

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept (the bytes left). All copies go;
    with ``keep_first``, the first one in the order of the table stays, but for bytes that a later
    copy shares with it. Strings never reach over the end of a text, and null counts as empty. A
    repeated row repeats all its strings; with ``keep_first``, such rows keep what the first keeps.
    """
    fields = [T.StructField(n, T.ArrayType(T.LongType())) for n in ("anchor", "around", "first", "last")]
    digests = stored(map_texts(docs.select(text_row().alias("doc"), "text"), lambda: digest_anchors(length), fields).withColumn("row", F.monotonically_increasing_id()), "anchors")
    each = digests.select("row", F.explode(F.arrays_zip(*[f.name for f in fields])).alias("a")).select("row", "a.*")
    different = stored(each.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("at")), "surroundings")
    shared = different.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    asked = different.join(shared, "anchor").groupBy("at.row").agg(F.collect_list(F.struct("anchor", "around", "at.first", "at.last")).alias("asked"))
    texts = docs.select(text_row().alias("doc"), F.col("text").cast("binary").alias("text"))
    # Of repeated rows, the first speaks for all.
    rows = digests.groupBy("doc").agg(F.min("row").alias("row"))
    source = texts.join(asked.join(rows, "row"), "doc").select("row", "text", "asked")
    pieces = source.mapInArrow(surroundings(length), "anchor long, around long, row long, first long, bytes binary")
    partly = pieces.repartition("anchor").sortWithinPartitions("anchor", "row", "first").mapInArrow(compare(length, keep_first), "around long, starts array<bigint>")

    # A surrounding names its anchor, so its own hash tells it from all others. No starts: all of them.
    wholly = different.where("n > 1").select("around", F.col("at.row").alias("first_row"), F.col("at.first").alias("first_start"))
    if keep_first:
        repeated = stored(partly.join(wholly, "around", "full"), "repeated")
        later = F.col("first_row").isNotNull() & ((F.col("row") != F.col("first_row")) | (F.col("first") != F.col("first_start")))
        starts = F.when(~later, F.coalesce("starts", F.array().cast("array<bigint>")))
    else:
        everywhere = wholly.select("around", F.lit(None).cast("array<bigint>").alias("starts"))
        repeated = stored(partly.join(wholly, "around", "left_anti").union(everywhere), "repeated")
        starts = F.col("starts")
    found = each.join(repeated, "around").select("row", "first", "last", starts.alias("starts")).groupBy("row").agg(F.collect_list(F.struct("first", "last", "starts")).alias("found"))
    found = found.join(rows, "row").select("doc", "found")
    out = docs.select("doc_id", text_row().alias("doc"), F.col("text").cast("binary").alias("text")).join(found, "doc", "left")
    return out.select("doc_id", "text", "found").mapInArrow(remove_covered(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings of 400 bytes leave of each document of the folder.

    ``text`` is what is left, where a character that lost some of its bytes shows as U+FFFD.
    """
    return remove_repeats(documents(spark, folder)).withColumn("text", F.expr("make_valid_utf8(cast(kept as string))")).drop("kept")
