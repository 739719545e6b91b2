import random

from cardlane.llm.fill_middle import CharacterEnds, draws, fill_in_middle, rearrange, restore


def test_ends_of_characters():
    r = random.Random(6)
    for n in list(range(20)) + [1000]:
        text = "".join(r.choice("aé漢😀") for _ in range(n))
        ends = CharacterEnds(text.encode())
        assert len(ends) == n
        assert [ends.end(k) for k in range(n + 1)] == [len(text[:k].encode()) for k in range(n + 1)]


def test_texts_are_rearranged_and_restored():
    r, forms = random.Random(7), set()
    for i in range(600):
        text = "".join(r.choice("ab é漢😀\n<P") for _ in range(r.randrange(30)))
        drawn = draws(i)
        made = rearrange(text.encode(), drawn)
        a, b = sorted((drawn[0] % (len(text) + 1), drawn[1] % (len(text) + 1)))
        want = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[made["form"]]
        assert made["output"].decode() == want and restore(made["output"], made["form"]).decode() == text
        assert made["n"] == len(text) and (made["form"] == "plain" or (made["prefix_chars"], made["middle_chars"]) == (a, b - a))
        forms.add(made["form"])
    assert forms == {"plain", "psm", "spm"}
    assert rearrange(b"holds <M> itself", [1, 5, 0, 50])["form"] == "plain"


def test_every_row_gets_its_example(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    rows = fill_in_middle(docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, _ in odd_texts)
    texts = {}
    for i, t in odd_texts:
        texts.setdefault(i, set()).add(t or "")
    assert all(restore(r.output.encode(), r.form).decode() in texts[r.doc_id] for r in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0
