import random
import re

import pytest

from cardlane.llm import near_duplicates
from cardlane.llm.components import components
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    """component_id by comparing all with all."""
    sets = [plain_set(t) for _, t in rows]
    of = list(range(len(rows)))

    def find(i):
        while of[i] != i:
            i = of[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                of[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return [(d, len(s), least.get(find(i)) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets))]


def changed(words, share, seed):
    r = random.Random(seed)
    return [f"new{r.random()}" if r.random() < share else w for w in words]


@pytest.fixture(scope="module")
def rows():
    out = []
    for k in range(25):
        base = prose(k, 150 + 25 * k)
        out += [(1000 * k + i, " ".join(changed(base, share, i))) for i, share in enumerate([0, 0.004, 0.01, 0.015, 0.02, 0.05])]
    crowd = prose(999, 300)
    out += [(900_000 + i, " ".join(changed(crowd, 0.008, i))) for i in range(450)]
    return out


def test_groups_match_comparing_all_with_all(make_docs, rows, odd_texts):
    rows = rows + [(None if d is None else d + 5_000_000, t) for d, t in odd_texts] + [(7_000_000, "One"), (7_000_001, "a b c"), (7_000_002, "A b  c"), (7_000_003, "a b")]
    got = near_duplicates.group_near_duplicates(make_docs(rows)).collect()
    key = lambda x: tuple(-1 if v is None else v for v in x)
    want = plain_groups(rows)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=key) == sorted(want, key=key)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_of_each_stays(make_docs):
    text = " ".join(prose(1, 50))
    docs = make_docs([(1, text), (1, text), (2, text.upper()), (3, "other words"), (None, "no id"), (4, None), (5, "")])
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "5", "None"]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_texts_linked_to_one_member_of_a_large_crowd_are_found(make_docs):
    base = prose(77, 300)
    crowd = [changed(base, 0.012, i) for i in range(2500)]
    rows, linked = [(i, " ".join(words)) for i, words in enumerate(crowd)], []
    for i in range(0, 2500, 5):
        words = list(crowd[i])
        for n, at in enumerate(range(20, 300, 35)):
            words[at] = f"other{i}x{n}"
            one, text = plain_set(" ".join(crowd[i])), " ".join(words)
            if len(one & plain_set(text)) < 0.86 * len(one | plain_set(text)):
                break
            last = text
        linked.append(10_000 + i)
        rows.append((10_000 + i, last))
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(make_docs(rows)).collect()}
    assert [i for i in linked if got[i] != got[i - 10_000]] == []


def test_copies_between_the_two_limits_are_grouped_only_by_the_lower_one(make_docs):
    rows = []
    for k in range(40):
        words = prose(3000 + k, 204)
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join("new" if i in (30, 80, 130, 180) else w for i, w in enumerate(words)))]
    one, other = plain_set(rows[0][1]), plain_set(rows[1][1])
    assert 0.8 <= len(one & other) / len(one | other) < 0.85
    assert near_duplicates.keep_one_of_each(make_docs(rows)).count() == 40
    assert near_duplicates.group_near_duplicates(make_docs(rows)).where("kept").count() == 80


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (500, 501), (501, 500)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in [100, *range(200, 250)]} | {500: 500, 501: 500}
