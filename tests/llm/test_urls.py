import random

from cardlane.llm.urls import judge_urls

SCHEMA = "page_id long, url string, score string"


def judged(spark, urls, **rules):
    rows = [(i, u, "own") for i, u in enumerate(urls)]
    return {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), **rules).collect()}


def test_parts_and_rules(spark):
    cases = {
        "https://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "x://a.net/es/://b": ("a.net", "/es/://b", "net/es/"),
        "http://a.com": ("a.com", "", None),
        "http://a.com?q=/": ("a.com", "", None),
        "a.com/x": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    got = judged(spark, list(cases))
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(cases))] == list(cases.values())


def test_unruled_addresses_are_told_apart(spark):
    r = random.Random(1)
    word = lambda letters: "".join(r.choice(letters) for _ in range(12))
    good, bad = "abcde", "vwxyz"
    rules = [("com", "/", "allow"), ("biz", "/", "block")]
    urls = [f"http://{word(good)}.com/{word(good)}" for _ in range(200)] + [f"http://{word(bad)}.biz/{word(bad)}" for _ in range(200)]
    urls += [f"http://{word(good)}.org/{word(good)}" for _ in range(100)] + [f"http://{word(bad)}.org/{word(bad)}" for _ in range(100)]
    got = judged(spark, urls, rules=rules)
    right = sum(got[i].verdict == ("allow" if i < 500 else "block") for i in range(400, 600))
    assert right >= 180
    assert all(got[i].verdict == ("allow" if i < 200 else "block") for i in range(400))


def test_without_examples(spark):
    assert judged(spark, ["http://a.org/", None])[0].verdict == "allow"
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0


def test_models_use_long_contexts_and_hold_hosts_out(spark):
    r = random.Random(2)
    # Both kinds have the same letters and pairs of letters; only the order of longer parts tells them apart.
    good, bad = ["abcab", "bcabc"], ["acbac", "cbacb"]
    host = lambda parts: "".join(r.choice(parts) for _ in range(4)) + str(r.randrange(1000))
    rules = [("com", "/", "allow"), ("biz", "/", "block")]
    urls = [f"http://{host(good)}.com/" for _ in range(300)] + [f"http://{host(bad)}.biz/" for _ in range(300)]
    urls += [f"http://{host(good)}.org/" for _ in range(50)] + [f"http://{host(bad)}.org/" for _ in range(50)] + ["http://x.org/" + "long/" * 40_000]
    got = judged(spark, urls, rules=rules)
    assert len(got) == len(urls)
    assert sum(got[i].verdict == ("allow" if i < 650 else "block") for i in range(600, 700)) >= 95
    held = [r for r in got.values() if r.held_out]
    assert 60 < len(held) < 200 and all(r.rule for r in held)
    split = (min(r.score for r in held if r.verdict == "allow"), max(r.score for r in held if r.verdict == "block"))
    assert split[0] > split[1]
