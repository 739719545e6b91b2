import random

import numpy as np

from cardlane.llm import decontamination
from tests.llm.conftest import prose

ITEM_SCHEMA = "item_id long, text string"


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance():
    r = random.Random(1)
    for _ in range(200):
        item = np.array([r.randrange(4) for _ in range(r.randrange(1, 9))])
        text = np.array([r.randrange(4) for _ in range(r.randrange(0, 14))], int)
        edits, start, end = decontamination.edit_distance(item, text)
        assert edits == plain_distance(item.tolist(), text.tolist())
        assert edits == plain_distance(item.tolist(), text[start:end].tolist())


def edited(words, n, r):
    words = list(words)
    for _ in range(n):
        at = r.randrange(len(words))
        words[at : at + 1] = r.choice([[], ["other"], [words[at], "more"]])
    return words


def test_exact_and_edited_items_are_found(spark, make_docs, odd_texts):
    r = random.Random(4)
    items = [(i, " ".join(prose(5000 + i, r.randrange(12, 70), 700))) for i in range(150)]
    benchmark = spark.createDataFrame(items + [(1000, None), (1001, ""), (1002, "too short"), (None, " ".join(prose(77, 20)))], ITEM_SCHEMA)
    docs, leaks = [], {}
    for i in range(900):
        body = prose(i, r.randrange(5, 400), 700)
        if i < 600:
            item, text = items[i % 150]
            words = text.split()
            leaks[i] = (item, edited(words, 0 if i < 300 else len(words) // 10, r))
            at = r.randrange(len(body))
            passage = ", ".join(leaks[i][1]).upper()
            body = [*body[:at], passage, *body[at:]]
        docs.append((i, " ".join(body)))
    got = {(x.doc_id, x.item_id): x for x in decontamination.find_leaks(make_docs(docs), benchmark).collect()}
    assert {k for k in got if k[0] < 300} == {(i, leaks[i][0]) for i in range(300)}
    assert all(got[i, leaks[i][0]].edits == 0 for i in range(300))
    later = {k for k in got if k[0] >= 300}
    assert later <= {(i, leaks[i][0]) for i in range(300, 600)} and len(later) >= 0.95 * 300
    kept = decontamination.drop_leaks(make_docs(docs), benchmark)
    assert {x.doc_id for x in kept.collect()} == set(range(900)) - {d for d, _ in got}
    odd = make_docs(odd_texts + [(9, "(" + " ".join(prose(77, 20)) + ")")])
    assert [(x.doc_id, x.item_id) for x in decontamination.find_leaks(odd, benchmark).collect()] == [(9, None)]
    assert decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(odd.limit(0), benchmark).count() == 0


def test_short_items_are_found_word_for_word(spark, make_docs):
    items = ["Who was it?", "who WAS it", "one", "a b c d e", "one two three four five six seven"]
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    texts = ["he asked who was it, who was it", "who it was", "a, b c. d e", "one two three four five six", "one two three four five six seven", "a b c d", "d e"]
    docs = make_docs(list(enumerate(texts)))

    def plain(item, text):
        words = lambda t: "".join(c if c.isalnum() else " " for c in t.lower()).split()
        item, text = words(item), words(text)
        return next((i for i in range(len(text)) if text[i : i + len(item)] == item), None)

    places = {(d, i): plain(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    want = {(*k, at, 0) for k, at in places.items() if at is not None}
    assert {(x.doc_id, x.item_id, x.first_word, x.edits) for x in decontamination.find_leaks(docs, benchmark).collect()} == want
    assert {x.doc_id for x in decontamination.drop_leaks(docs, benchmark).collect()} == {0, 1, 3, 5, 6}
