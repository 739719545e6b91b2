import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardlane.llm import packing
from cardlane.llm.tokens import TextEncoder, tokenizer_json
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoder_equals_the_library(tokenizer):
    r = random.Random(5)
    # made-up texts of awkward characters: accents that combine, special tokens, odd spaces
    parts = ["It's", "J̌", "Å", "<|endoftext|>", "<|ENDOFTEXT|>", "İx", "ΑΣ", "x　y", "\x85", "\x1c", "'S", "don'T!!", "12ab", " ", "\n", "\t", "ß", "％", "​", "\U0001f600"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(12))) for _ in range(800)] + ["", " "]
    encoder = TextEncoder(tokenizer_json())
    assert encoder.by_word
    got = encoder.encode([t.encode() for t in texts])
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_only_words_with_other_signs_take_every_step(tokenizer, monkeypatch):
    encoder, whole = TextEncoder(tokenizer_json()), []
    every_step = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: whole.extend(texts) or every_step(texts))
    text = "The straße, naïve übermäßig 中文 words... don't 3rd words!"
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(whole) == ["!", ",", "...", "3rd", "don't"]


def test_bound_and_packing_on_small_cases():
    r = random.Random(3)
    for _ in range(300):
        capacity = r.choice([10, 64, 100])
        lengths = np.array([r.randrange(1, capacity + 1) for _ in range(r.randrange(1, 40))])
        sequence, offset, used = packing.best_fit_decreasing(lengths, capacity)
        assert used.max() <= capacity and used.sum() == lengths.sum()
        assert packing.lower_bound(lengths, capacity) <= len(used)
        for s in range(len(used)):
            at = sorted(zip(offset[sequence == s], lengths[sequence == s]))
            assert [a for a, _ in at] == np.cumsum([0, *[n for _, n in at]])[:-1].tolist()
    # pieces over half a sequence never share one; plain division gives 6
    assert packing.lower_bound(np.array([51] * 10 + [2] * 5), 100) == 10
    # three fit together but never four; plain division gives 3
    assert packing.lower_bound(np.array([26] * 10), 100) == 4


def test_pieces_and_places(make_docs, odd_texts, tokenizer):
    rows = odd_texts + [(50 + i, " ".join(prose(i, 40 * i))) for i in range(60)]
    got = packing.pack_documents(make_docs(rows)).collect()
    want = []
    for doc, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(doc, k, 4096 * k, len(p), zlib.crc32(p.tobytes())) for k in range(-(-len(ids) // 4096)) for p in [ids[4096 * k : 4096 * k + 4096]]]
    key = lambda x: tuple(-1 if v is None else v for v in x)
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=key) == sorted(want, key=key)
    check_places(got, 4096)


def check_places(rows, capacity):
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by)


def test_groups_exchange_documents(spark):
    r = random.Random(8)
    lengths = [r.choice([30, 41, 7, 13, 55, 64]) for _ in range(4000)]
    parts = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    n = check_places(packing.pack(parts, 100, group_pieces=500).collect(), 100)
    alone = len(packing.best_fit_decreasing(np.array(lengths), 100)[2])
    assert n <= alone * 1.01 + 1
    assert packing.pack(parts.limit(0), 100).count() == 0
