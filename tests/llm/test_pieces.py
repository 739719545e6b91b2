import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardlane.llm import pieces
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=pieces.model_bytes())


@pytest.fixture(scope="module")
def coder():
    return pieces.PieceCoder(pieces.model_bytes())


def made_up_texts():
    """Texts made up for the test from characters that pieces join in many ways."""
    r = random.Random(4)
    letters = " \n\t▁abcdefinorst.,-=/*#\"'é漢龘ß\x00<>(){}0123²_"
    return ["".join(r.choice(letters if r.random() < 0.7 else "   estna") for _ in range(r.randrange(60))) for _ in range(5000)]


def test_ids_and_texts_equal_the_library(coder, library):
    for text in made_up_texts():
        ids = library.encode(text)
        assert coder.encode(text).tolist() == ids, text
        assert coder.decode(coder.encode(text)) == library.decode(ids), text


@pytest.mark.parametrize("text", ["a" * 200_000, " " * 50_001, "=" * 70_000, "<s></s><unk><0x41>", "▁▁ x"])
def test_long_runs_and_marks(coder, library, text):
    assert coder.encode(text).tolist() == library.encode(text)


def test_search_from_the_left_equals_the_joins(coder):
    for text in made_up_texts()[:2000]:
        bare = text.replace(" ", "").replace(pieces.SPACE, "")
        if bare:
            assert coder.search(bare) == coder.join(bare) == coder.join_long(bare)


def test_documents_become_ids_and_texts_again(spark, make_docs, odd_texts, library):
    docs = make_docs(odd_texts + [(8, " ".join(prose(2, 50)))]).withColumn("ids", F.lit("own"))
    encoded = pieces.encode_texts(docs)
    assert set(encoded.columns) == set(docs.columns) - {"text"}
    rows = encoded.select("doc_id", "ids", pieces.decode_ids("ids").alias("text")).collect()
    got = sorted(((r.doc_id, r.ids, r.text) for r in rows), key=str)
    want = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in odd_texts + [(8, " ".join(prose(2, 50)))]]
    assert got == sorted(want, key=str)
    assert pieces.encode_texts(docs.limit(0)).count() == 0
