from cardlane.llm.main_text import extract_main_text, main_text

# A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><p>Our site</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><div>We use cookies</div> yes</div>
<article><h1>Title &amp; more</h1><p><b>First   line<br>goes on.<p>Second
 &lt;line&gt;</p><form><input>Sign up</form><div class="ad">Buy!</div><p>With a <a href="x">link</a>.</p><section id="comments"><p>Nice!</p></section></article>
<aside>Other</aside><footer>&copy; us</footer></body></html>"""


def test_marked_article():
    assert main_text(PAGE) == "Title & more\nFirst line goes on.\nSecond <line>\nWith a link."


def test_unmarked_page_keeps_text_between_surge_and_dive():
    text = "<p>" + "Many words are written here. " * 8 + "</p>"
    menu = "<div><a href='/'>Home</a></div>" * 6
    page = f"<body>{menu}<h2>Story</h2>{text}<p>Short.</p>{text}{menu}</body>"
    assert main_text(page).split("\n")[-3:] == [("Many words are written here. " * 8).strip(), "Short.", ("Many words are written here. " * 8).strip()]
    assert main_text("just text") == "just text"


def test_marked_article_stays_whole_around_skipped_elements():
    skipped = '<div class="share">Share</div><div class="ad">Buy</div><div class="newsletter">Join</div>'
    assert main_text(f"<article><p>Short start.</p>{skipped}<p>The longer rest of it.</p></article>") == "Short start.\nThe longer rest of it."


def test_unmarked_article_goes_on_after_short_lines():
    text = "Many words are written here. " * 8
    page = f"<div><a href='/'>Home</a></div><div><p>{text}</p><ul><li>One<li>Two<li>Three<li>Four<li>Five</ul><p>{text}{text}</p></div>"
    assert main_text(page).split("\n") == [text.strip(), "One", "Two", "Three", "Four", "Five", (text + text).strip()]


def test_skipped_elements_without_end_tag_end():
    assert main_text('<article><p class="ad">Buy<p>Text</p><p>More</p></article>') == "Text\nMore"
    assert main_text('<article><ul><li class="ad">Buy<li>Text</ul><p>More</article>') == "Text\nMore"
    assert main_text('<article><div><p class="ad">Buy</div>Text<ul><li class="ad">Buy</ul>More</article>') == "Text\nMore"


def test_odd_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<p>x"), (3, "u", PAGE), (3, "u", PAGE), (4, "u", "<article>" + "<p>long text</p>" * 50_000 + "</article>")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((str(r.page_id), r.n_chars) for r in got) == sorted([("1", 0), ("2", 0), ("None", 1), ("3", len(main_text(PAGE))), ("3", len(main_text(PAGE))), ("4", 500_000 - 50_001 + 50_000)])


def test_only_whole_names_tell_what_stands_beside():
    text = "Many words are written here. " * 4
    for name in ("layout has-sidebar", "no-sidebar", "content-sidebar-wrap"):
        assert main_text(f'<div class="{name}"><article><p>{text}</p></article><div class="sidebar left">Other</div></div>') == text.strip()
    kept = f'<article><h2 class="share-price">Price</h2><p id="notice-of-intent">Intent</p><p>{text}</p><div class="share-buttons top">Share</div><p class="site-notice">Closed</p></article>'
    assert main_text(kept) == f"Price\nIntent\n{text.strip()}"


def test_the_longest_stretch_chooses_among_articles():
    text = "Many words are written here. " * 8
    teaser = '<article class="teaser"><h3>Next story</h3><p>Read what happened then in the town.</p></article>'
    story = f"<article><h1>Title</h1><p>{text}</p><p>End.</p></article>"
    assert main_text(teaser + story + teaser) == f"Title\n{text.strip()}\nEnd."
    assert main_text(f"<article><p>{text}</p><article><p>Part of it.</p></article></article>") == f"{text.strip()}\nPart of it."
