import re
from collections import Counter

from cardlane.llm import quality
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(grams)
    repeated = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
    lines, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            duplicates += line in lines
            lines.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(repeated), failed


def counts(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed


def test_counts_match_a_plain_reading(make_docs, odd_texts):
    rows = odd_texts + [(20, "A b c\na b c\nA b c\nx # * a b c <p>"), (21, " ".join(prose(2, 60))), (22, "x y z " * 30)]
    got = quality.judge(make_docs(rows)).collect()
    assert len(got) == len(rows)
    want = Counter((i, plain_counts(t)) for i, t, *_ in rows)
    assert Counter((r.doc_id, counts(r)) for r in got) == want


def test_lines_of_many_documents_of_a_host_go(make_docs):
    notice = "All our pages carry this notice"
    rows = [(i, notice.upper() + "\n" + " ".join(prose(i, 80)), "a") for i in range(30)]
    rows += [(100 + i, notice + "\n" + " ".join(prose(100 + i, 80)), "b") for i in range(5)]
    rows += [(200, notice + "\n" + " ".join(prose(200, 4)) + "\n" + "\n".join([notice] * 20), "a")]
    # copies of one text count as one document
    rows += [(300 + i, "\n".join(" ".join(prose(k, 20)) for k in (301, 302, 303)), "a") for i in range(40)]
    docs = make_docs(rows)
    verdict = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert all(verdict[i].n_common_words == 6 and verdict[i].kept for i in range(30))
    assert all(verdict[i].n_common_words == 0 and verdict[i].kept for i in [*range(100, 105), *range(300, 340)])
    assert not verdict[200].kept
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts.keys() == verdict.keys() - {200}
    assert texts[3] == rows[3][1].split("\n")[1] and texts[102] == rows[32][1]


def test_empty_table(make_docs):
    assert quality.judge(make_docs([(1, "x")]).limit(0)).count() == 0
    assert quality.keep_good(make_docs([(1, "x")]).limit(0)).count() == 0
