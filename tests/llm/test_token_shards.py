import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from cardlane.llm import token_shards
from tests.llm.conftest import prose


def test_index_finds_its_keys_and_no_others():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 60), 1 << 60, 20_000))
    levels, bits, slots = token_shards.build_index(keys, np.arange(len(keys)))
    assert len(slots) == 8 * len(keys)
    shard = token_shards.TokenShard({"ends": [0], "payload": b"", "levels": levels, "bits": bits, "slots": slots})
    assert (shard.records(keys) == np.arange(len(keys))).all()
    assert (shard.records(keys + 1) >= 0).mean() < 0.001


def test_round_trip(make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_BYTES", 3000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(d, t) for d, t in odd_texts if d != 4] + [(1000 - i, " ".join(prose(i, 3 * i))) for i in range(200)] + [(4, "same"), (4, "same"), (-3, "first")]
    shards = token_shards.write_shards(make_docs(rows))
    got = {(r.doc_id, r.start): (r.n_tokens, r.ids_crc32) for r in token_shards.shard_contents(shards).collect()}
    assert len(got) == len(rows)
    ids = lambda t: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
    nulls = sorted(k[1] for k in got if k[0] is None)
    start = sum(len(ids(t)) for d, t in rows if d is None)
    assert nulls[0] == 0 and sum(got[None, s][0] for s in nulls) == start
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        assert got[doc, start] == (len(ids(text)), zlib.crc32(ids(text).tobytes()))
        start += len(ids(text))
    found = [t for t in (token_shards.TokenShard(r.asDict()).get(900) for r in shards.collect()) if t is not None]
    assert len(found) == 1 and (found[0] == ids(dict(rows)[900])).all()
    assert token_shards.shard_contents(token_shards.write_shards(make_docs(rows).limit(0))).count() == 0
