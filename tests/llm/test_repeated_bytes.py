import hashlib
import random
from collections import Counter

import numpy as np

from cardlane.llm.repeated_bytes import remove_repeats, suffix_ranks
from tests.llm.conftest import DOC_SCHEMA, prose


def plain(rows, length, keep_first=False):
    texts = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    met = set()
    out = []
    for d, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            string = t[i : i + length]
            if string in met if keep_first else seen[string] > 1:
                gone[i : i + length] = [True] * length
            met.add(string)
        left = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, len(t), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return out


def digests(df):
    return sorted(((x.doc_id, x.n_bytes, x.n_removed, x.n_spans, x.kept_sha256) for x in df.collect()), key=str)


def test_suffixes_rank_as_their_first_bytes_sort():
    r = random.Random(4)
    text = bytes(r.choice(b"ab\0") for _ in range(300)) * 2 + b"z" * 60
    for depth in (8, 20, 40):
        starts = [(text + bytes(depth))[i : i + depth] for i in range(len(text))]
        rank = suffix_ranks(np.frombuffer(text, np.uint8), depth)[: len(text) - depth]
        order = sorted(starts)
        first = {s: order.index(s) for s in set(starts)}
        assert (np.argsort(rank, kind="stable") == np.argsort([first[s] for s in starts[: len(rank)]], kind="stable")).all()
        assert len(set(rank.tolist())) == len(set(starts[: len(rank)]))


def texts_with_shared_passages():
    r = random.Random(2)
    passage = [" ".join(prose(900 + i, 30)) for i in range(12)]
    rows = []
    for i in range(150):
        text = " ".join(prose(i, r.randrange(0, 60)))
        for _ in range(r.randrange(4)):
            part = r.choice(passage)
            a = r.randrange(len(part) // 2)
            text += part[a : a + r.randrange(10, 170)] + r.choice(["", "é", " x "])
        rows.append((i, text))
    return rows + [(200, "ab" * 300), (201, "z" * 99), (202, "z" * 41), (203, None), (204, ""), (205, rows[3][1]), (206, "q r s " * 9), (None, passage[0]), (207, "short"), (208, passage[11] * 2)]


def test_matches_counting_all_strings(make_docs):
    rows = texts_with_shared_passages()
    rows += [(207, "short"), rows[-1]]
    for length in (40, 61):
        assert digests(remove_repeats(make_docs(rows), length)) == sorted(plain(rows, length), key=str)
    assert remove_repeats(make_docs(rows).limit(0)).count() == 0


def test_first_copies_may_stay(spark):
    rows = texts_with_shared_passages()
    docs = spark.createDataFrame([(*row, "en", "host", "own", "own") for row in rows], DOC_SCHEMA).coalesce(1)
    found = digests(remove_repeats(docs, 40, keep_first=True))
    assert found == sorted(plain(rows, 40, keep_first=True), key=str)
    again = digests(remove_repeats(docs.union(docs.where("doc_id = 3")).coalesce(1), 40, keep_first=True))
    assert set(again) == set(found)
