"""Piece ids of texts by a SentencePiece BPE model, and texts from ids.

A model of this kind joins neighbouring pieces, best score first, until no join is left. The same ids
are found from left to right: take the longest piece that fits the one before it, and step back where
none does. Two pieces fit when joining the characters of both gives them again; a text whose neighbours
all fit is the one that the joins make. So each place is tried once at most.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane.llm.storage import documents
from cardlane.llm.text import lists, map_texts

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Distinct words whose ids a worker process remembers, and how long they may be.
MAX_REMEMBERED = 500_000
LONG_WORD = 100
#: Characters up to which pieces are joined without a queue.
LONGEST = 16


def model_bytes(path: str | None = None) -> bytes:
    """The model file, to be sent along with the tasks; ``path`` defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).read_bytes()


class PieceCoder:
    """Encodes and decodes with one model, which must have a piece for every byte."""

    def __init__(self, model: bytes) -> None:
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        every = range(self.library.get_piece_size())
        pieces = self.library.id_to_piece(list(every))
        self.bytes = [i for i in every if self.library.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError("the model has no piece for every byte")
        marks = {i for i in every if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)}
        plain = [i for i in every if i not in marks and not self.library.is_byte(i)]
        self.ids = {pieces[i]: i for i in plain}
        self.scores = {pieces[i]: self.library.get_score(i) for i in plain}
        self.content = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in marks:
            self.content[i] = b"" if self.library.is_control(i) else self.library.decode([i]).encode()
        for value, i in enumerate(self.bytes):
            self.content[i] = bytes([value])

        self.finder = ahocorasick.Automaton()
        for piece in self.ids:
            self.finder.add_word(piece, (len(piece) - 1, piece))
        self.finder.make_automaton()
        #: Neighbouring characters that some piece holds; pieces are joined across no others.
        self.neighbours = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        # Where pieces hold spaces only at their start, and none more than one before a word, words can
        # be encoded one by one, and letters apart from the digits and marks that no piece joins them with.
        runs = [s for p, s in self.scores.items() if len(p) > 1 and not p.strip(SPACE)]
        self.apart = not any(SPACE in p.lstrip(SPACE) or (p.startswith(2 * SPACE) and p.strip(SPACE)) for p in self.ids)
        self.apart &= max(runs, default=-np.inf) < min(s for p, s in self.scores.items() if len(p) > 1 and p.strip(SPACE))
        marks = "".join(map(re.escape, self.connected(set(map(chr, range(128))) - self.connected({"a"}))))
        self.words = re.compile(f"{SPACE}*[^{SPACE}{marks}]+|{SPACE}*[{marks}]+|{SPACE}+" if self.apart else "(?s).+")
        self.known: dict[str, bytes] = {}
        self.shorter: dict[str, str] = {}
        self.fitting: dict[tuple[str, str], bool] = {}

    def connected(self, characters: set[str]) -> set[str]:
        """These characters and all that pieces join them with, directly or through others."""
        pairs, size = [set(p) for p in self.neighbours if SPACE not in p], 0
        while len(characters) > size:
            size = len(characters)
            characters = characters.union(*(p for p in pairs if p & characters))
        return characters

    def join(self, text: str) -> list[str]:
        """Join characters to pieces, the best score first and of equal ones the leftmost."""
        if len(text) > 2 * LONGEST:
            return self.join_long(text)
        parts, score = list(text), self.scores.get
        while True:
            best, at = None, 0
            for i, (a, b) in enumerate(pairwise(parts)):
                if (now := score(a + b)) is not None and (best is None or now > best):
                    best, at = now, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def join_long(self, text: str) -> list[str]:
        """The same with a queue, so that the time grows with the text and not with its square."""
        parts, after = list(text), list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (whole := parts[left] + parts[right]) in self.scores:
                heapq.heappush(queue, (-self.scores[whole], left, whole))

        for left, right in pairwise(range(len(parts))):
            offer(left, right)
        while queue:
            _, left, whole = heapq.heappop(queue)
            right = after[left]
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != whole:
                continue
            parts[left], parts[right] = whole, ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p]

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` (nothing at the start)."""
        pair = (left, right)
        if pair not in self.fitting:
            if len(self.fitting) > MAX_REMEMBERED:
                self.fitting.clear()
            self.fitting[pair] = self.join(left + right) == [p for p in pair if p]
        return self.fitting[pair]

    def next_shorter(self, piece: str) -> str:
        """The longest piece that a piece begins with, itself aside; empty if there is none."""
        if piece not in self.shorter:
            starts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self.shorter[piece] = next((p for p in starts if p in self.ids or len(p) == 1), "")
        return self.shorter[piece]

    def search(self, text: str) -> list[str]:
        """The pieces of a text, from left to right."""
        longest = list(text)
        for end, (before, piece) in self.finder.iter(text):
            longest[end - before] = piece
        failed, size, fitting = bytearray(len(text) + 1), len(text), self.fitting.get
        path, at, piece, last = [], 0, longest[0], ""
        while True:
            while piece and (failed[at + len(piece)] or not (self.fits(last, piece) if (fit := fitting((last, piece))) is None else fit)):
                piece = self.next_shorter(piece)
            if piece:
                path.append(piece)
                at += len(piece)
                if at == size:
                    return path
                last, piece = piece, longest[at]
            else:
                failed[at] = 1
                piece = path.pop()  # fails at once, as its end has, and gives way to a shorter one
                at -= len(piece)
                last = path[-1] if path else ""

    def word_pieces(self, word: str) -> list[str]:
        """The pieces of a word with the spaces before it. Joins of spaces come last and may be of
        equal score, so they are made as they are defined."""
        bare = word.lstrip(SPACE)
        spaces = len(word) - len(bare)
        if not self.apart or spaces < 2:
            return self.search(word) if bare else self.join(word)
        found = self.search(SPACE + bare) if bare else [SPACE]
        rest = found[1:] if found[0] == SPACE else found
        return self.join(SPACE * (spaces - (found[0] != SPACE))) + rest

    def word_ids(self, word: str) -> bytes:
        """The ids of a word; a character without a piece gets those of its bytes."""
        pieces = self.word_pieces(word)
        try:
            ids = [self.ids[p] for p in pieces]
        except KeyError:
            ids = [i for p in pieces for i in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()])]
        return pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without those for its begin and end."""
        words = self.words.findall(self.library.normalize(text)) if text else []
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        now = {}
        for word in set(words).difference(self.known):
            (self.known if len(word) <= LONG_WORD else now)[word] = self.word_ids(word)
        find = self.known.__getitem__ if not now else lambda w: now[w] if w in now else self.known[w]
        return np.frombuffer(b"".join(map(find, words)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids that ``encode`` gave, without the space that it puts first."""
        content = b"".join(map(self.content.__getitem__, ids.tolist()))
        return content.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def piece_coder(model: bytes) -> PieceCoder:
    """The coder of this worker process, which keeps it and the words it has met for later tasks."""
    return PieceCoder(model)


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Replace column ``text`` by ``ids``. A null or empty text has no ids; other columns stay, but for
    one that is called ``ids`` already."""
    content = model_bytes(model)

    def make():
        coder = piece_coder(content)
        return lambda texts: [lists([coder.encode(t.decode()) for t in texts], np.int32)]

    return map_texts(docs.drop("ids"), make, [T.StructField("ids", T.ArrayType(T.IntegerType()))])


def decode_ids(column: str, model: str | None = None):
    """The text of an array column of ids; null stays null."""
    content = model_bytes(model)

    @F.pandas_udf("string")
    def text(ids):
        coder = piece_coder(content)
        return ids.map(lambda i: None if i is None else coder.decode(np.asarray(i)))

    return text(column)


def digest_pieces(model: bytes):
    """Number of ids of each text, and hashes of the ids and of the text that they decode to."""
    coder = piece_coder(model)

    def one(text: bytes):
        ids = coder.encode(text.decode())
        listed = ",".join(map(str, ids.tolist()))
        return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest()

    return lambda texts: [list(column) for column in zip(*map(one, texts))]


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder encoded and decoded again, with a hash of either result."""
    model = model_bytes()
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    return map_texts(documents(spark, folder).select("doc_id", "text"), lambda: digest_pieces(model), fields)
