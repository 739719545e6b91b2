"""Pack documents into as few token sequences of a fixed length as possible.

Groups of documents are packed side by side with best-fit decreasing. A lower bound shows which
groups can't do better; the others exchange the documents of their unfilled sequences and pack
those again, in fewer and fewer groups.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane.llm.storage import documents, stored
from cardlane.llm.text import lists, map_texts
from cardlane.llm.tokens import text_encoder, tokenizer_json

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces that one task packs at once.
GROUP_PIECES = 50_000
#: Times that groups may exchange documents.
EXCHANGES = 6

PLACE = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("open", T.BooleanType())])


def cut_documents(vocabulary: str, capacity: int, end_id: int):
    """Encode texts, append the end id and cut what is longer than a sequence."""
    encoder = text_encoder(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def digest(texts):
        cuts = []
        for ids in encoder.encode(texts):
            ids += end
            cuts.append([ids[at : at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)])
        return [lists([np.array([len(p) // 4 for p in c]) for c in cuts], np.int64), lists([np.array([zlib.crc32(p) for p in c]) for c in cuts], np.int64)]

    return digest


def pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32."""
    fields = [T.StructField(n, T.ArrayType(T.LongType())) for n in ("lengths", "crcs")]
    cut = map_texts(docs.select("doc_id", "text"), lambda: cut_documents(vocabulary, capacity, end_id), fields)
    each = cut.select("doc_id", F.posexplode(F.arrays_zip("lengths", "crcs")).alias("piece", "p"))
    return each.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), F.col("p.lengths").alias("length"), F.col("p.crcs").alias("ids_crc32"))


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of these lengths needs at least.

    Dual feasible functions change the lengths so that whatever fitted together still fits; the
    changed total over the capacity is then a bound. One family counts long pieces as whole
    sequences and drops short ones, the other rounds lengths to multiples of capacity / k.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    n_up_to, sum_up_to = np.cumsum(count), np.cumsum(count * size)
    short = np.arange(1, capacity // 2 + 1)
    long = len(lengths) - n_up_to[capacity - short]
    between = sum_up_to[capacity - short] - sum_up_to[short - 1]
    best = max(-(-int(lengths.sum()) // capacity), int((long - (-between // capacity)).max(initial=0)))
    for k in range(1, 21):
        scaled = np.where((k + 1) * size % capacity == 0, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((scaled * count).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put the longest piece first, each into the fullest sequence that has room for it.

    Returns each piece's sequence and offset, and the tokens in each sequence.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has room for exactly r tokens
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            at, room = len(used), capacity
            used.append(0)
        sequence[i], offset[i] = at, used[at]
        used[at] += size
        with_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return sequence, offset, np.array(used, np.int64)


def pack_groups(pool: DataFrame, groups: int, capacity: int, exchange: int) -> DataFrame:
    """Pack each group of pieces. ``open``: the piece's sequence isn't full, and its group used
    more sequences than the lower bound or has no emptier one."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset, used = best_fit_decreasing(lengths, capacity)
        released = used < capacity
        if len(used) == lower_bound(lengths, capacity):
            released &= np.arange(len(used)) == used.argmin()
        number = (exchange << 56) + (int(group["row"].iloc[0]) % groups << 24)
        return group.assign(sequence_id=number + sequence, offset=offset, open=released[sequence])

    pool = pool.drop(*PLACE.names)
    return pool.groupBy(F.expr(f"row % {groups}")).applyInPandas(pack, T.StructType(pool.schema.fields + PLACE.fields))


def pack(parts: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 0 to ``capacity``.

    Offsets of a sequence follow one another without gaps. An empty table stays empty.
    """
    pool = stored(parts.withColumn("row", F.monotonically_increasing_id()), "pieces")
    done = []
    for exchange in range(EXCHANGES + 1):
        # Consecutive numbers deal the pool out evenly, whatever keys it holds.
        groups = max(1, -(-pool.count() // group_pieces))
        packed = stored(pack_groups(pool, groups, capacity, exchange), "packed")
        if groups == 1 or exchange == EXCHANGES:
            done.append(packed)
            break
        done.append(packed.where("not open"))
        pool = packed.where("open")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(*parts.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every document's pieces with their places in the packed sequences."""
    return pack(pieces(docs, tokenizer_json(tokenizer), capacity, end_id), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents packed into sequences of at most 4096 tokens."""
    return pack_documents(documents(spark, folder))
