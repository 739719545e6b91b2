"""Token ids of documents in shards, with constant-time access by document id.

A shard holds the raw ids of consecutive documents and an index: a minimal perfect hash gives each
document id its own slot, which has a fingerprint to recognise other ids by, and the document's
place. Shards are rows of a Parquet table, so any store that Spark writes to can hold them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlane.llm.storage import documents, stored
from cardlane.llm.text import mix
from cardlane.llm.tokens import text_encoder, tokenizer_json

END_ID = 2
#: A shard is closed once its ids take this many bytes.
SHARD_BYTES = 8 << 20

SHARD = "part int, shard int, n_tokens long, doc_ids array<bigint>, ends array<bigint>, payload binary, levels array<int>, bits binary, slots binary"
SLOT = np.dtype([("fingerprint", "<u4"), ("record", "<u4")])


def hashed(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def build_index(keys: np.ndarray, records: np.ndarray) -> tuple[list[int], bytes, bytes]:
    """Index of distinct keys. On each level, a key that hashes to a place of its own gets it; the
    others try the next level. A key's slot is the number of taken places before its own."""
    sizes, taken, left = [], [], np.arange(len(keys))
    order = []
    while len(left):
        size = 2 * len(left)
        place = (hashed(keys[left], len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        own = alone[place]
        order.append(left[own][np.argsort(place[own])])
        sizes.append(size)
        taken.append(alone)
        left = left[~own]
    slots = np.empty(len(keys), SLOT)
    if len(keys):
        by_slot = np.concatenate(order)
        slots["fingerprint"], slots["record"] = hashed(keys[by_slot], -1) >> np.uint64(32), records[by_slot]
    return sizes, np.packbits(np.concatenate([*taken, np.empty(0, bool)])).tobytes(), slots.tobytes()


class TokenShard:
    """Reads documents of one shard, given its row."""

    def __init__(self, row: dict) -> None:
        self.ends = np.array([0, *row["ends"]], np.int64)
        width = len(row["payload"]) // max(1, int(self.ends[-1]))
        self.ids = np.frombuffer(row["payload"], "<u2" if width == 2 else "<u4")
        self.levels = row["levels"]
        self.bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8)).astype(bool)
        self.rank = np.concatenate([[0], np.cumsum(self.bits)])
        self.slots = np.frombuffer(row["slots"], SLOT)

    def records(self, keys: np.ndarray) -> np.ndarray:
        """First record of each document id; -1 for ids that the shard doesn't have."""
        out, base, open_ = np.full(len(keys), -1, np.int64), 0, np.arange(len(keys))
        for level, size in enumerate(self.levels):
            place = base + (hashed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[place]
            slot = self.slots[self.rank[place[hit]]]
            same = slot["fingerprint"] == hashed(keys[open_[hit]], -1) >> np.uint64(32)
            out[open_[hit]] = np.where(same, slot["record"].astype(np.int64), -1)
            open_, base = open_[~hit], base + size
        return out

    def tokens(self, record: int) -> np.ndarray:
        return self.ids[self.ends[record] : self.ends[record + 1]]

    def get(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document; of the first, if several have this id."""
        record = int(self.records(np.array([doc_id]))[0])
        return None if record < 0 else self.tokens(record)


def write_shards(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode documents and write them to shards in the order of their ids; returns the table.

    Null ids come first and can be read in order only. Documents with the same id stand together.
    """
    vocabulary = tokenizer_json(tokenizer)

    def shards(batches):
        encoder, part = text_encoder(vocabulary), TaskContext.get().partitionId()
        kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        keys, ids, size, number = [], [], 0, 0

        def close():
            known = np.array([k for k in keys if k is not None], np.int64)
            distinct, first = np.unique(known, return_index=True)
            levels, bits, slots = build_index(distinct, first + len(keys) - len(known))
            ends = np.cumsum([len(x) for x in ids])
            row = {"part": part, "shard": number, "n_tokens": int(ends[-1]), "doc_ids": keys, "ends": ends.tolist(), "payload": b"".join(x.tobytes() for x in ids), "levels": levels, "bits": bits, "slots": slots}
            return pa.RecordBatch.from_pylist([row], ARROW_SHARD)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for key, encoded in zip(some.column(0).to_pylist(), encoder.encode([t or b"" for t in some.column(1).to_pylist()])):
                    keys.append(key)
                    ids.append(np.append(np.frombuffer(encoded, "<u4"), end_id).astype(kind))
                    size += ids[-1].nbytes
                    if size >= SHARD_BYTES:
                        yield close()
                        keys, ids, size, number = [], [], 0, number + 1
        if keys:
            yield close()

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return stored(texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(shards, SHARD), "token-shards")


ARROW_SHARD = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
    ("payload", pa.binary()), ("levels", pa.list_(pa.int32())), ("bits", pa.binary()), ("slots", pa.binary()),
])


def read_documents(batches):
    """Each document of the shards, found through the index where it has an id."""
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
            shard, keys = TokenShard(row), row["doc_ids"]
            nulls = keys.count(None)
            known = np.array(keys[nulls:], np.int64)
            # Later documents with the same id follow the first one.
            later = np.arange(len(known)) - np.searchsorted(known, known)
            records = [*range(nulls), *(shard.records(known) + later).tolist()]
            found = [shard.tokens(r) for r in records]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * len(keys), pa.int32()), pa.array([row["shard"]] * len(keys), pa.int32()), pa.array(keys, pa.int64()),
                pa.array(shard.ends[records], pa.int64()), pa.array([len(x) for x in found], pa.int64()), pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in found], pa.int64()),
            ], names=["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])


def shard_contents(shards: DataFrame) -> DataFrame:
    """Every document in the shards: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32."""
    sizes = shards.select("part", "shard", "n_tokens")
    # One row per part, however many documents there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "shard", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("shard_start")).join(parts, "part")
    read = shards.mapInArrow(read_documents, "part int, shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["part", "shard"]).select("doc_id", (F.col("part_start") + F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the folder's documents to shards and list what the shards hold."""
    return shard_contents(write_shards(documents(spark, folder)))
