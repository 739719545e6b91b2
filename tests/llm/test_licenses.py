import re

from cardlane.llm.licenses import PHRASES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in at]
    return len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at}))


def test_phrases_match_a_plain_reading(make_docs, odd_texts):
    texts = ["CC BY-NC 4.0", "cc by cc by, cc-by", "GNU General Public License. All rights reserved", "general public é license", "all rights\nRESERVED all rights reserved", "by cc", "general public", " cc  by"]
    rows = odd_texts + [(100 + i, t) for i, t in enumerate(texts)]
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in find_licenses(make_docs(rows)).collect()]
    assert sorted(got, key=str) == sorted([(d, *plain(t)) for d, t in rows], key=str)


def test_changed_wordings(make_docs):
    rows = [
        (1, "x Permission is hereby granted, free of any charge, to any person obtaining one copy of this software y"),
        (2, "permission to any person of this kind"),
        (3, "Licensed under the Apache License, Version 2.0. Licensed under CC BY 4.0"),
        (4, "Released under the MIT License."),
    ]
    got = {r.doc_id: (r.labels, r.base_labels, r.score) for r in find_licenses(make_docs(rows)).collect()}
    assert got[1][0] == "mit" and 0.7 <= got[1][2] < 1 and got[2] == ("", "", 0.0)
    assert got[3] == ("apache,cc-by", "cc-by", 1.0) and got[4] == ("mit", "", 1.0)
    assert find_licenses(make_docs(rows).limit(0)).count() == 0


def test_repeated_words_are_no_notice(make_docs):
    rows = [(1, "of the " * 20), (2, "to any " * 11), (3, "in source and " * 30), (4, "SPDX-License-Identifier: Apache-2.0"), (5, "SPDX-License-Identifier: MIT"), (6, "It is licensed under the Apache License."), (7, "the terms of the license " * 9)]
    got = {r.doc_id: r.labels for r in find_licenses(make_docs(rows)).collect()}
    assert got == {1: "", 2: "", 3: "", 4: "apache", 5: "mit", 6: "apache", 7: ""}
