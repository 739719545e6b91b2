"""Find documents whose sets of five-word shingles are nearly the same.

An LSH forest proposes pairs: MinHash signatures are sorted in several orders, and neighbours that
share a long enough prefix are compared. Where very many share one, the prefix must be longer first;
what such a crowd's links leave apart is then searched by its rarest shingles, which misses no link.
All links are confirmed on the full shingle sets and then joined to components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane.llm.components import components
from cardlane.llm.storage import documents, stored, text_row
from cardlane.llm.text import ByteHasher, map_texts, mix, windows

SHINGLE_WORDS = 5
#: Documents are linked from this similarity (shared shingles in all shingles), in percent.
LINK_PERCENT = 85
#: Of documents linked from this similarity, a corpus keeps one.
DROP_PERCENT = 80

#: MinHash values of a signature, and sorted orders of them. Two documents at the limit share the
#: first values of at least one order with a probability of over 1 - MISSED (see ``least_depth``).
VALUES = 128
ORDERS = 16
MAX_DEPTH = 12
MISSED = 0.0003
#: More neighbours than this with one prefix are a crowd, and need a longer one at first.
CROWD = 400
#: Up to FEW neighbours are compared in pairs, if a sketch of so many values doesn't rule a link out
#: (by so many standard errors below the limit). More of them are compared as one group.
FEW = 6
SKETCH = 64
ERRORS = 4.5

#: Shingles are counted in so many buckets.
BUCKETS = 1 << 16

LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def least_depth(percent: int) -> int:
    """Length of the prefixes that are compared: 5 for a limit of 85 %, 4 for 80 %."""
    return max(1, int(np.log(1 - MISSED ** (1 / ORDERS)) / np.log(percent / 100))) if percent < 100 else MAX_DEPTH


def unlikely(percent: int) -> float:
    """Share of equal sketch values below which a link is ruled out."""
    limit = percent / 100
    return limit - ERRORS * (limit * (1 - limit) / SKETCH) ** 0.5


def shingles(hasher: ByteHasher, text: bytes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle as a whole."""
    words = hasher.words(text)
    return np.unique(windows(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def digest_signatures():
    """Number of shingles, a hash of the whole set, and the signature (16 bits a value)."""
    hasher = ByteHasher()
    seeds = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)).astype(np.uint32)
    factor, turn = (seeds[:VALUES] | np.uint32(1))[:, None], seeds[VALUES:, None]

    def signature(found: np.ndarray) -> bytes:
        low = np.full(VALUES, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(found), 2048):
            part = (found[at : at + 2048] >> np.uint64(32)).astype(np.uint32)
            np.minimum(low, ((part ^ turn) * factor).min(axis=1), out=low)
        return mix(low.astype(np.uint64)).astype(np.uint16).tobytes()

    def digest(texts):
        sets = [shingles(hasher, t) for t in texts]
        whole = [int(mix(np.array([s.sum()], np.uint64)).view(np.int64)[0]) if len(s) else None for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()), pa.array([signature(s) if len(s) else None for s in sets], pa.binary())]

    return digest


def bytes_array(rows: np.ndarray) -> pa.Array:
    """Arrow binary array with one value per row of a byte matrix."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def in_orders(batches):
    """One row per signature and order: the order's number and values, and the sketch."""
    picks = [np.random.default_rng(n).permutation(VALUES)[:MAX_DEPTH] for n in range(ORDERS)]
    for batch in batches:
        if not batch.num_rows:
            continue
        values = matrix(batch.column("signature"), "<u2")
        sketch = bytes_array((values[:, :SKETCH] & 0xFF).astype(np.uint8))
        for n, pick in enumerate(picks):
            place = np.empty((len(values), 1 + MAX_DEPTH), ">u2")
            place[:, 0], place[:, 1:] = n, values[:, pick]
            yield pa.RecordBatch.from_arrays([batch.column("whole"), bytes_array(place.view(np.uint8)), sketch], names=["whole", "place", "sketch"])


def crowds(shared: np.ndarray, low: int, high: int, depth: int):
    """Ranges of sorted rows that share a prefix: of ``depth`` values, or of more where there are
    over CROWD of them. The largest prefix's rows are taken in overlapping runs."""
    cuts = np.flatnonzero(shared[low + 1 : high] < depth) + low + 1
    for a, b in zip([low, *cuts.tolist()], [*cuts.tolist(), high]):
        if b - a <= CROWD:
            if b - a > 1:
                yield a, b
        elif depth < MAX_DEPTH:
            yield from crowds(shared, a, b, depth + 1)
        else:
            yield from ((at, min(b, at + CROWD)) for at in range(a, b - CROWD // 2, CROWD // 2))


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows which a matrix of links connects, one less than there are."""
    reached, seen = np.arange(len(linked)), np.zeros(len(linked), bool)
    for start in range(len(linked)):
        edge = [] if seen[start] else [start]
        seen[start] = True
        while edge:
            at = edge.pop()
            new = np.flatnonzero(linked[at] & ~seen)
            seen[new], reached[new] = True, at
            edge.extend(new.tolist())
    tied = np.flatnonzero(reached != np.arange(len(linked)))
    return tied, reached[tied]


def neighbours(batches, percent: int):
    """Groups to confirm among sorted rows. Few neighbours are paired off if their sketches agree;
    many make one group. Rows that share a short prefix are handled together. Crowds are also named
    as a whole, by one number for each prefix."""
    held: list[pa.RecordBatch] = []
    depth, least = least_depth(percent), unlikely(percent)

    def groups(rows: pa.Table):
        place, sketch = matrix(rows.column("place").combine_chunks(), ">u2"), matrix(rows.column("sketch").combine_chunks(), "u1")
        whole = rows.column("whole").to_numpy()
        shared = np.concatenate([[0], np.cumprod(place[1:] == place[:-1], axis=1).sum(axis=1) - 1])
        found, members = [], []
        for a, b in crowds(shared, 0, len(rows), depth):
            if b - a > FEW:
                members.append(np.sort(whole[a:b]))
                continue
            part = sketch[a:b]
            first, second = np.triu_indices(b - a, 1)
            alike = (part[first] == part[second]).mean(axis=1) >= least
            found.append(np.stack([whole[a:b][first[alike]], whole[a:b][second[alike]]], axis=1))
        pairs = np.unique(np.sort(np.concatenate([*found, np.empty((0, 2), np.int64)]), axis=1), axis=0)
        # A group's number follows from its members, so that other orders find the same one.
        numbers = [np.repeat(windows(pairs.ravel().view(np.uint64), 2)[::2], 2)] + [np.repeat(mix(m.view(np.uint64)).sum(), len(m)) for m in members]
        starts = np.concatenate([np.flatnonzero(shared < depth), [len(rows)]])
        crowded = np.diff(starts) > CROWD
        # The first and the last prefix may have more rows elsewhere.
        crowded[[0, -1]] = True
        crowded = np.repeat(crowded, np.diff(starts))
        numbers.append(windows(place[crowded, : 1 + depth].astype(np.uint64).ravel(), 1 + depth)[:: 1 + depth])
        members.append(whole[crowded])
        group, one = np.concatenate(numbers).view(np.int64), np.concatenate([pairs.ravel(), *members])
        return pa.RecordBatch.from_arrays([pa.array(group), pa.array(one), pa.array(np.arange(len(one)) >= len(one) - crowded.sum())], names=["group", "whole", "crowd"])

    def prefix(batch, at):
        return batch.column("place")[at].as_py()[: 2 + 2 * depth]

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and (prefix(held[-1], -1) != prefix(batch, 0) or sum(b.num_rows for b in held) > 200_000):
            yield groups(pa.Table.from_batches(held))
            held = []
        # rows of the last prefix wait for the next batch
        keys = matrix(batch.column("place"), "u1")[:, : 2 + 2 * depth]
        other = np.flatnonzero((keys != keys[-1]).any(axis=1))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield groups(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield groups(pa.Table.from_batches(held))


def digest_sets():
    hasher = ByteHasher()
    return lambda texts: [pa.array([shingles(hasher, t).tobytes() for t in texts], pa.binary())]


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, by products of blocks of the membership matrix."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = count[column] > 1
    row, column = row[common], np.cumsum(count > 1)[column[common]] - 1
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        shared += held @ held.T
    return shared


def confirm(batches, percent: int):
    """Links of each group, from its full shingle sets; rows come sorted by group."""

    def links(whole: list[int], sets: list[np.ndarray]):
        shared, size = shared_counts(sets), np.array([len(s) for s in sets])
        a, b = forest(100 * shared >= percent * (size[:, None] + size - shared))
        return [(whole[i], whole[j]) for i, j in zip(a.tolist(), b.tolist())]

    group, whole, sets = None, [], []
    for batch in batches:
        found = []
        for number, one, shingled in zip(*(c.to_pylist() for c in batch.columns)):
            if number != group:
                if whole:
                    found += links(whole, sets)
                group, whole, sets = number, [], []
            whole.append(one)
            sets.append(np.frombuffer(shingled, np.uint64))
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], LINKS)
    if whole:
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links(whole, sets)], LINKS)


def candidate_groups(signatures: DataFrame, percent: int) -> DataFrame:
    """Groups of different sets that the forest proposes to compare, and crowds: group, whole, crowd.
    ``signatures``: whole, signature."""
    placed = signatures.mapInArrow(in_orders, "whole long, place binary, sketch binary")
    ranged = placed.repartitionByRange("place", "sketch").sortWithinPartitions("place", "sketch")
    return ranged.mapInArrow(partial(neighbours, percent=percent), "group long, whole long, crowd boolean").distinct()


def confirmed(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within groups (group, whole) of sets (whole, found)."""
    compared = groups.join(sets, "whole").select("group", "whole", "found")
    return compared.repartition("group").sortWithinPartitions("group").mapInArrow(partial(confirm, percent=percent), "a long, b long")


def split_crowds(crowds: DataFrame, linked: DataFrame) -> DataFrame:
    """Members (whole, component) of the crowds (group, whole) that lie in several components."""
    component = F.coalesce("component", "whole").alias("component")
    held = stored(crowds.join(linked.withColumnRenamed("id", "whole"), "whole", "left").select("group", "whole", component), "crowds")
    split = stored(held.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("group"), "split-crowds")
    return held.join(split, "group").select("whole", "component").distinct()


def bucket_counts(batches):
    """How often a task's sets hold shingles of each bucket, from twice."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            held = np.frombuffer(b"".join(batch.column("found").slice(at, 100).to_pylist()), np.uint64)
            counts += np.bincount((held % BUCKETS).astype(np.int64), minlength=BUCKETS)
    often = np.flatnonzero(counts > 1)
    yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(counts[often])], names=["bucket", "n"])


def rare_shingles(batches, seen: np.ndarray, percent: int):
    """So many of each set's rarest shingles that the rest is too few for a link."""

    def rarest(found: bytes) -> np.ndarray:
        held = np.frombuffer(found, np.int64)
        order = np.lexsort((held, seen[held.view(np.uint64) % BUCKETS]))
        return held[order[: len(held) * (100 - percent) // 100 + 1]]

    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            rare = [rarest(f) for f in part.column("found").to_pylist()]
            whole, component = (np.repeat(part.column(c).to_numpy(), [len(x) for x in rare]) for c in ("whole", "component"))
            yield pa.RecordBatch.from_arrays([pa.array(whole), pa.array(component), pa.array(np.concatenate(rare))], names=["whole", "component", "shingle"])


def groups_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Groups (group, whole) in which all links between components can be found. ``sets``:
    whole, component, found.

    Two linked sets share one of their rarest shingles, if so many of each are taken that the rest
    is too few for a link. Any order does that all sets keep to, so counts of buckets of shingles tell
    which are rare. Sets that such shingles connect are compared, all with all that are not
    in the largest component among them, in blocks of about CROWD.
    """
    counts = sets.select("found").mapInArrow(bucket_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(BUCKETS, np.int64)
    seen[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    rare = sets.select("whole", "component", "found").mapInArrow(partial(rare_shingles, seen=seen, percent=percent), "whole long, component long, shingle long")
    rare = stored(rare, "rare-shingles")
    across = stored(rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("shingle"), "shared-shingles")
    connected = components(rare.join(across, "shingle").select(F.col("whole").alias("a"), F.col("shingle").alias("b")))
    regions = stored(sets.select("whole", "component").join(connected.select(F.col("id").alias("whole"), F.col("component").alias("region")), "whole"), "regions")

    counts = regions.groupBy("region", "component").agg(F.count("*").alias("n"))
    sizes = stored(counts.groupBy("region").agg(F.sum("n").alias("n_all"), F.max(F.struct("n", "component")).alias("largest")), "region-sizes")
    placed = regions.join(sizes, "region").withColumn("blocks", F.ceil(F.col("n_all") / CROWD)).withColumn("others", F.ceil((F.col("n_all") - F.col("largest.n")) / CROWD))
    block, other = F.pmod(F.xxhash64("whole"), "blocks").alias("block"), F.pmod(F.xxhash64("whole"), "others").alias("other")
    every = placed.where("others > 0").select("region", "whole", block, F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).alias("other"))
    outside = placed.where("component != largest.component").select("region", "whole", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), other)
    return every.union(outside).select(F.xxhash64("region", "block", "other").alias("group"), "whole").distinct()


def group_near_duplicates(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """Every row's doc_id, text_hash, n_shingles, component_id and kept; links begin at ``percent``.

    component_id is the smallest id reachable over links, the row's own included; ids that are
    null count only where there is no other. Texts without words are linked with nothing.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("whole", T.LongType()), T.StructField("signature", T.BinaryType())]
    digests = stored(map_texts(texts, digest_signatures, fields), "signatures")
    full = digests.where("whole is not null")
    proposed = stored(candidate_groups(full.select("whole", "signature").dropDuplicates(["whole"]), percent), "groups")

    def sets_of(wanted: DataFrame) -> DataFrame:
        """One text for each set that is wanted, and its full set of shingles."""
        chosen = full.groupBy("whole").agg(F.min(F.struct("doc_id", "text_hash")).alias("doc")).join(wanted.select("whole").distinct(), "whole")
        source = docs.select(text_row().alias("doc"), "text").join(chosen, "doc").select("whole", "text")
        return map_texts(source, digest_sets, [T.StructField("found", T.BinaryType())]).dropDuplicates(["whole"])

    groups = proposed.where("not crowd").select("group", "whole")
    linked = components(confirmed(groups, sets_of(groups), percent))
    apart = stored(split_crowds(proposed.where("crowd").select("group", "whole"), linked), "apart")
    if not apart.isEmpty():
        sets = stored(sets_of(apart).join(apart, "whole"), "crowd-sets")
        further = confirmed(groups_by_rare_shingles(sets, percent), sets, percent)
        linked = components(linked.select(F.col("id").alias("a"), F.col("component").alias("b")).union(further))

    grouped = full.select("whole", "doc_id").join(linked.withColumnRenamed("id", "whole"), "whole", "left")
    grouped = grouped.select("whole", "doc_id", F.coalesce("component", "whole").alias("component"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = grouped.select("whole", "component").distinct().join(least, "component").select("whole", "component_id")
    out = digests.join(by_set, "whole", "left").withColumn("component_id", F.when(F.col("whole").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "text_hash", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, percent: int = DROP_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; repeated rows count as one."""
    kept = group_near_duplicates(docs, percent).where("kept").select(F.struct("doc_id", "text_hash").alias("doc")).distinct()
    joined = docs.alias("d").join(kept.alias("k"), text_row("d") == F.col("k.doc"))
    return joined.select(F.struct("d.*").alias("row"), "k.doc").dropDuplicates(["doc"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates over all documents of the folder."""
    return group_near_duplicates(documents(spark, folder)).drop("text_hash")
