"""Words, lines and byte strings of a text as arrays of 64-bit hashes.

Texts are handled as UTF-8 bytes in numpy, inside tasks that Spark has partitioned. Hashes are
the same in every process, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts handed to a digest function at once.
TEXTS_AT_ONCE = 256


def map_texts(docs: DataFrame, make: Callable, fields: list[T.StructField]) -> DataFrame:
    """Replace column ``text`` by what a digest function makes of it; other columns stay.

    ``make()`` runs once per task and returns the digest function, which takes a list of texts
    (UTF-8 bytes, null as empty) and returns one Arrow array or list per field, in order.
    """
    keep = [c for c in docs.columns if c != "text"]
    schema = T.StructType([docs.schema[c] for c in keep] + fields)
    names = schema.names

    def run(batches):
        digest = make()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                made = digest([t or b"" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + [a if isinstance(a, pa.Array) else pa.array(a) for a in made], names=names)

    return docs.select(*keep, F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def lists(arrays: list[np.ndarray], kind: np.dtype | type) -> pa.Array:
    """Arrow list array with one list per numpy array."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays).astype(kind, copy=False) if arrays else np.empty(0, kind)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finisher of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values; empty if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(0xD1342543DE82EF95)
        out += hashes[i : i + n]
    return mix(out)


class ByteHasher:
    """Polynomial hashes of any byte range of a text, after one pass over it.

    A range's hash is the difference of two running sums, shifted back to power 0. Build one per
    task: it keeps tables of powers, which grow with the longest text seen.
    """

    FACTOR = 0x9E3779B97F4A7C15
    SPACES = bytes([0x20, *range(0x09, 0x0E)])
    #: All of ASCII but letters and digits.
    MARKS = bytes(c for c in range(128) if not chr(c).isalnum())

    def __init__(self, fold_case: bool = True, separators: bytes = SPACES) -> None:
        value = mix(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
        self.value = value
        self.is_space = np.zeros(256, bool)
        self.is_space[list(separators)] = True
        self._grow(1 << 14)

    def _grow(self, n: int) -> None:
        self.power = np.cumprod(np.full(n, self.FACTOR, np.uint64))
        self.inverse = np.cumprod(np.full(n, pow(self.FACTOR, -1, 1 << 64), np.uint64))

    def sums(self, codes: np.ndarray) -> np.ndarray:
        """Running sums over the bytes, for ``ranges``."""
        n = len(codes)
        if n >= len(self.power):
            self._grow(2 * n)
        out = np.zeros(n + 1, np.uint64)
        np.cumsum(self.value[codes] * self.power[:n], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range [start, end)."""
        return mix((sums[ends] - sums[starts]) * self.inverse[starts])

    def word_bounds(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words: runs without a separator."""
        space = np.ones(len(codes) + 2, bool)
        space[1:-1] = self.is_space[codes]
        edges = np.flatnonzero(space[1:] != space[:-1])
        return edges[::2], edges[1::2]

    def words(self, text: bytes) -> np.ndarray:
        """Hash of each word of a text, in order."""
        codes = np.frombuffer(text, np.uint8)
        return self.ranges(self.sums(codes), *self.word_bounds(codes))


def line_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the lines of a text split at every line feed (one line if it has none)."""
    feeds = np.flatnonzero(codes == 10)
    return np.concatenate([[0], feeds + 1]), np.concatenate([feeds, [len(codes)]])
