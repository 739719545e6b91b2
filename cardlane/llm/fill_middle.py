"""Fill-in-the-middle training examples: a text's middle is moved behind its beginning and end.

Texts are cut between characters without decoding them. Eight bytes of UTF-8 at a time are looked at
as one number: a few operations mark the bytes that end a character, a count of the marks finds the
number that holds the wanted one, and the place in it follows from its eight marks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane.llm.storage import documents
from cardlane.llm.text import TEXTS_AT_ONCE

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of 100 texts, so many are rearranged, and of 100 rearranged ones, so many begin with their suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
SEED = 1
TOP_BITS = np.uint64(0x8080808080808080)


class CharacterEnds:
    """Finds where the k-th character of a UTF-8 text ends."""

    def __init__(self, text: bytes) -> None:
        # A byte ends a character if the next one doesn't go on with it. So the marks are set on the
        # text from its second byte on; what fills the last number goes on, and ends nothing.
        after = text[1:] + b" " if text else b""
        words = np.frombuffer(after + b"\x80" * (-len(after) % 8), "<u8")
        goes_on = words & ~(words << np.uint64(1)) & TOP_BITS
        self.marks = goes_on ^ TOP_BITS
        self.counts = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)

    def __len__(self) -> int:
        return int(self.counts[-1]) if len(self.counts) else 0

    def end(self, k: int) -> int:
        """Bytes that the first ``k`` characters take."""
        if k == 0:
            return 0
        word = int(np.searchsorted(self.counts, k))
        left = k - (int(self.counts[word - 1]) if word else 0)
        marks = int(self.marks[word])
        for _ in range(left - 1):
            marks &= marks - 1
        return 8 * word + (marks & -marks).bit_length() // 8


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def rearrange(text: bytes, drawn: list[int], rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> dict:
    """Form (plain, psm or spm), characters of the text, its prefix and middle, and the new text.

    A text stays plain if it is empty, holds one of the three marks, or isn't drawn.
    """
    ends = CharacterEnds(text)
    n = len(ends)
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or drawn[2] % 100 >= rearranged:
        return {"n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    first, second = sorted((drawn[0] % (n + 1), drawn[1] % (n + 1)))
    a, b = ends.end(first), ends.end(second)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if drawn[3] % 100 < suffix_first:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return {"n": n, "form": form, "prefix_chars": first, "middle_chars": second - first, "output": output}


def restore(output: bytes, form: str) -> bytes:
    """The text before ``rearrange``. The marks stand where they were put, as the text had none."""
    if form == "plain":
        return output
    front, middle = output.split(MIDDLE)
    first, second = front[len(PREFIX) :].split(SUFFIX if form == "psm" else PREFIX)
    return first + middle + second if form == "psm" else second + middle + first


RESULT = [T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType())]


def each_example(docs: DataFrame, fields: list[T.StructField], make: Callable[[dict], dict], seed: int) -> DataFrame:
    """Rearrange all texts and keep of each, beside ``doc_id``, what ``make`` takes from the result."""
    import pyarrow as pa

    schema = T.StructType([docs.schema["doc_id"], *fields])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE).to_pylist()
                made = [make(rearrange(r["text"] or b"", draws(r["doc_id"], seed))) for r in rows]
                columns = [[r["doc_id"] for r in rows]] + [[m[f.name] for m in made] for f in fields]
                yield pa.RecordBatch.from_arrays([pa.array(c, kinds[f.dataType.typeName()]) for c, f in zip(columns, schema)], names=schema.names)

    kinds = {"long": pa.int64(), "integer": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Every document (doc_id, text) as a training example: doc_id, n, form, prefix_chars,
    middle_chars and ``output``, the new text.

    The cuts depend on the document's id and the seed, so a rerun gives the same examples. A null
    text counts as empty; repeated rows get a row each.
    """
    made = each_example(docs, [*RESULT, T.StructField("output", T.BinaryType())], lambda m: m, seed)
    return made.withColumn("output", F.col("output").cast("string"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder rearranged and restored, with a hash of either text."""

    def hashed(made: dict) -> dict:
        restored = restore(made["output"], made["form"])
        return made | {"output_sha256": hashlib.sha256(made["output"]).hexdigest(), "restored_sha256": hashlib.sha256(restored).hexdigest()}

    hashes = [T.StructField("output_sha256", T.StringType()), T.StructField("restored_sha256", T.StringType())]
    return each_example(documents(spark, folder), [*RESULT, *hashes], hashed, SEED)
