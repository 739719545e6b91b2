"""Find test items of benchmarks in documents, also where some of their words were changed.

Items and document windows of an item's size are embedded by random walks, under which few edits
leave most places equal (the CGK embedding). Samples of those places are compared; enough repeats
find an edited item with high probability, and every find is confirmed by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlane.llm.storage import documents
from cardlane.llm.text import ByteHasher, mix, windows
from cardlane.session import table_path

#: Words inserted, dropped or replaced, per word of the item.
MAX_EDIT_SHARE = 0.15
#: Shorter items are found only where all their words stand unchanged: with edits, chance would find them.
MIN_EDITED_WORDS = 8
#: Documents are dropped for items from this length on. Anyone may write fewer equal words.
MIN_DROPPED_WORDS = 5
#: Places sampled of an embedding, and independent embeddings. An item with a tenth of its words
#: changed is found with a probability of over 0.95.
SAMPLED, REPEATS = 4, 16
#: Items compared in one pass over a text.
ITEMS_AT_ONCE = 20_000
#: Texts searched at once.
TEXTS_AT_ONCE = 1000

FOUND = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, edits: bigint>>"


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and that part's start and end."""
    place = np.arange(len(text) + 1)
    # Edits and start are one number, so that a minimum carries the start of its part along.
    scale = len(text) + 1
    best = place.copy()
    for word in item:
        step = best + scale
        step[1:] = np.minimum(step[1:], best[:-1] + scale * (text != word))
        best = np.minimum.accumulate(step - scale * place) + scale * place
    end = int(np.argmin(best))
    return int(best[end] // scale), int(best[end] % scale), end


class Walks:
    """Random walks over a line of words: each step stays on its word or moves to the next one, as
    the word and the step decide. Two lines that differ in a few words soon walk in step again."""

    def __init__(self, n_symbols: int, steps: int) -> None:
        rng = np.random.default_rng(1)
        # Bit j % 62 of a word's number j // 62 says whether the walk moves on at step j.
        self.moves = rng.integers(0, 1 << 62, (REPEATS, steps // 62 + 1, n_symbols + 1))

    def over(self, line: np.ndarray, repeat: int) -> np.ndarray:
        return self.moves[repeat][:, line]


class Size:
    """Items of similar length, searched for by windows that begin at every ``stride``-th word."""

    def __init__(self, items: list[tuple[int, np.ndarray]], walks: Walks) -> None:
        shortest = min(len(words) for _, words in items)
        self.stride = max(1, shortest // 4)
        self.window = shortest - self.stride + 1
        self.edits = int(MAX_EDIT_SHARE * max(len(words) for _, words in items))
        # A walk of 3/2 of the window's words hardly ever leaves it.
        rng = np.random.default_rng(shortest)
        self.samples = [set(rng.choice(3 * self.window // 2, SAMPLED, replace=False).tolist()) for _ in range(REPEATS)]
        self.item = np.repeat([i for i, _ in items], self.stride)
        self.at = np.tile(np.arange(self.stride), len(items))
        line = np.concatenate([words for _, words in items] + [np.zeros(2 * self.window, np.int64)])
        ends = np.cumsum([len(words) for _, words in items])
        begin = np.repeat(ends - [len(words) for _, words in items], self.stride) + self.at
        self.keys = []
        for r in range(REPEATS):
            keys = self.embed(line, walks.over(line, r), begin, r)
            order = np.argsort(keys)
            self.keys.append((keys[order], order))

    def embed(self, line: np.ndarray, moves: np.ndarray, begin: np.ndarray, repeat: int) -> np.ndarray:
        """Hash of the words at the sampled steps of each window's walk."""
        at, taken = begin.copy(), self.samples[repeat]
        key = np.zeros(len(begin), np.uint64)
        for step in range(max(taken) + 1):
            if step in taken:
                key = key * np.uint64(0xD1342543DE82EF95) + line[at].view(np.uint64) + np.uint64(1)
            move = moves[step // 62][at]
            move >>= step % 62
            move &= 1
            at += move
        return mix(key)

    def windows(self, known: np.ndarray, texts: list[tuple[int, int]]) -> np.ndarray:
        """Starts of the windows in each text (start, end) that may hold an item: those with no more
        foreign words than edits are allowed. ``known`` counts the items' words up to each place."""
        begin = np.concatenate([np.arange(start, end, self.stride) for start, end in texts])
        return begin[known[begin + self.window] - known[begin] >= self.window - self.edits]

    def candidates(self, line: np.ndarray, moves: np.ndarray, begin: np.ndarray, repeat: int) -> np.ndarray:
        """Pairs of an item and the word where it may begin."""
        keys, order = self.keys[repeat]
        own = self.embed(line, moves, begin, repeat)
        low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
        n = high - low
        which = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        return np.stack([self.item[which], np.repeat(begin, n) - self.at[which]], axis=1)


class ItemFinder:
    """Finds a block of items in texts; built once per task."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        self.hasher = ByteHasher(separators=ByteHasher.MARKS)
        words = [self.hasher.words((text or "").encode()) for _, text in items]
        self.ids = [i for i, _ in items]
        self.vocabulary = np.unique(np.concatenate([*words, np.empty(0, np.uint64)]))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.vocabulary & np.uint64((1 << 20) - 1)] = True
        self.items = [self.symbols(w) for w in words]
        self.different = [set(w.tolist()) for w in self.items]
        usable = sorted((len(w), i) for i, w in enumerate(words) if len(w) >= MIN_EDITED_WORDS)
        groups = []
        while usable:
            groups.append([i for n, i in usable if 4 * n <= 5 * usable[0][0]])
            usable = usable[len(groups[-1]) :]
        self.walks = Walks(len(self.vocabulary), max((3 * len(words[g[0]]) // 2 for g in groups), default=0))
        self.sizes = [Size([(i, self.items[i]) for i in g], self.walks) for g in groups]
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, item in enumerate(self.items):
            if 0 < len(item) < MIN_EDITED_WORDS:
                key = int(windows(item.view(np.uint64), len(item))[0])
                self.short.setdefault(len(item), {}).setdefault(key, []).append(i)

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """Numbers of words from 1; 0 for those in no item."""
        out = np.zeros(len(words), np.int64)
        likely = np.flatnonzero(self.maybe[words & np.uint64((1 << 20) - 1)])
        at = np.searchsorted(self.vocabulary, words[likely])
        at[at == len(self.vocabulary)] = 0
        same = self.vocabulary[at] == words[likely]
        out[likely[same]] = at[same] + 1
        return out

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        """The items in each text, each with its place of fewest edits.

        Texts are searched as one, with gaps between them that no item can bridge.
        """
        best: list[dict[int, tuple[int, int, int]]] = [{} for _ in texts]
        if not self.sizes and not self.short:
            return [[] for _ in texts]
        gap = np.zeros(2 * max(len(w) for w in self.items), np.int64)
        parts = [self.symbols(self.hasher.words((t or "").encode())) for t in texts]
        line = np.concatenate([gap, *[x for p in parts for x in (p, gap)]])
        starts = np.cumsum([len(gap), *[len(p) + len(gap) for p in parts]])[:-1]
        places = [(start, start + len(p)) for start, p in zip(starts.tolist(), parts)]
        for text, i, at in self.whole(line, starts):
            best[text][i] = (0, at, len(self.items[i]))
        known = np.concatenate([[0], np.cumsum(line > 0)])
        begins = [size.windows(known, places) for size in self.sizes]
        found = [np.empty((0, 2), np.int64)]
        for r in range(REPEATS):
            moves = self.walks.over(line, r)
            found += [size.candidates(line, moves, begin, r) for size, begin in zip(self.sizes, begins)]
        pairs = np.unique(np.concatenate(found), axis=0)
        middle = self.sizes[0].window // 2 if self.sizes else 0
        of = np.maximum(np.searchsorted(starts, pairs[:, 1] + middle, "right") - 1, 0)
        for (i, begin), text in zip(pairs.tolist(), of.tolist()):
            item, (first, last) = self.items[i], places[text]
            allowed = int(MAX_EDIT_SHARE * len(item))
            least = best[text].get(i, (allowed + 1, 0, 0))
            if least[0] == 0:
                continue
            low = max(first, begin - allowed)
            part = line[low : min(begin + len(item) + allowed, last)]
            # Each edit removes one of the item's different words at most.
            if len(self.different[i].difference(part.tolist())) > allowed:
                continue
            edits, start, end = edit_distance(item, part)
            if edits <= allowed:
                best[text][i] = min(least, (edits, low - first + start, end - start))
        return [[{"item_id": self.ids[i], "first_word": at, "n_words": n, "edits": edits} for i, (edits, at, n) in sorted(b.items())] for b in best]

    def whole(self, line: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, item and first place in the text of each short item, word for word."""
        for size, items in self.short.items():
            own = windows(line.view(np.uint64), size)
            at = np.flatnonzero(np.isin(own, np.array(list(items), np.uint64)))
            text = np.searchsorted(starts, at, "right") - 1
            _, first = np.unique(np.stack([text.astype(np.uint64), own[at]]), axis=1, return_index=True)
            for t, place in zip(text[first].tolist(), at[first].tolist()):
                for i in items[int(own[place])]:
                    yield t, i, place - int(starts[t])


def items_in(text, items: list[tuple[int | None, str]]):
    """Column with the items found in a text column."""

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(items)
        for texts in batches:
            runs = [texts[at : at + TEXTS_AT_ONCE].tolist() for at in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pd.Series([found for run in runs for found in finder.find(run)])

    return find(text)


def found_items(text, benchmark: DataFrame):
    """Column with all items of ``benchmark`` (item_id, text) found in a text column.

    Items go to the tasks in blocks of about ``ITEMS_AT_ONCE``, so any number of them is searched.
    """
    items = benchmark.select("item_id", "text")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return F.concat(*[items_in(text, [tuple(r) for r in items.where(block == b).collect()]) for b in range(blocks)])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item in it: doc_id, item_id, first_word, n_words, edits.

    Words are runs of letters and digits, in any case. Texts and items that are null or empty hold
    and match nothing; repeated rows are reported each. Items of under eight words are found unchanged only.
    """
    found = docs.select("doc_id", F.explode(found_items(F.col("text"), benchmark)).alias("f"))
    return found.select("doc_id", "f.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold an item; matches of fewer than five words don't count."""
    return docs.where(~F.exists(found_items(F.col("text"), benchmark), lambda f: f.n_words >= MIN_DROPPED_WORDS))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of the folder."""
    return find_leaks(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
