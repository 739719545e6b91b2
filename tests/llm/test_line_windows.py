from cardlane.llm import line_windows
from tests.llm.conftest import prose


def plain(rows):
    """Remaining texts, line by line; rows are (doc_id, text) with ids in order."""
    keys, numbers = {}, {}
    for d, text in rows:
        lines = (text or "").split("\n")
        numbers[d] = [i for i, line in enumerate(lines) if line.strip(" \t\n\x0b\x0c\r")]
        keys[d] = [lines[i].strip(" \t\n\x0b\x0c\r").lower() for i in numbers[d]]
    first, cut = {}, {d: set() for d in keys}
    for d, k in keys.items():
        for i in range(len(k) - 2):
            at = first.setdefault(tuple(k[i : i + 3]), (d, i))
            if at != (d, i):
                cut[d] |= {j for j in range(i, i + 3) if not (at[0] == d and j < at[1] + 3)}
    out = {}
    for d, text in rows:
        gone = {numbers[d][j] for j in cut[d]}
        out[d] = text if not gone else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    return out


def test_later_runs_go(make_docs):
    line = [" ".join(prose(i, 6)) for i in range(40)]
    rows = [
        (1, "\n".join(line[:6])),
        (2, "\n".join([line[30], line[1].upper(), "", "  " + line[2], line[3], line[31]])),
        (3, "\n".join([line[1], line[2], line[32]])),
        (4, "\n".join([line[9]] * 7)),
        (5, "\n".join(line[:6])),
        (6, None),
        (7, ""),
        (8, "\n \n"),
        (9, "\n".join(line[2:9] + line[20:25] + line[2:9])),
    ]
    docs = make_docs(rows)
    got = {r["d"].doc_id: (r["d"].text, r.n_removed) for r in line_windows.trimmed(docs).collect()}
    assert {d: t for d, (t, _) in got.items()} == plain(rows)
    assert got[2][1] == 3 and got[3][1] == 0 and got[4][1] == 4 and got[5] == ("", 6)
    kept = line_windows.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 6, 7, 8, 9}


def test_odd_rows(make_docs, odd_texts):
    got = line_windows.trimmed(make_docs(odd_texts)).collect()
    assert sorted((str(r["d"].doc_id), str(r["d"].text)) for r in got) == sorted((str(a), str(b)) for a, b in odd_texts)
    three = "a b\nc d\ne f"
    # copies of one row count as one document
    rows = [(1, three), (1, three), (None, three + "\nx")]
    left = sorted((str(r["d"].doc_id), r["d"].text) for r in line_windows.trimmed(make_docs(rows)).collect())
    assert left == [("1", ""), ("1", ""), ("None", three + "\nx")]
    assert line_windows.drop_repeated_lines(make_docs(rows).limit(0)).count() == 0
