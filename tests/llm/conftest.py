import random

import pytest

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, row string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source); two more columns have names that
    operators use for their own results."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "host", "own", "own") for r in rows]
        return spark.createDataFrame(full, DOC_SCHEMA).repartition(3)

    return make


def prose(seed, n, vocabulary=4000):
    """Invented words for the tests."""
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up to be awkward: null, empty, only spaces, repeated rows, no id, very long."""
    long = " ".join(prose(1, 120_000))
    return [(1, None), (2, ""), (3, " \t\n \x0b"), (4, "one"), (4, "one"), (None, "no id here"), (None, None), (5, "é ß x 　y " * 3), (6, long), (7, "a" * 300_000)]
