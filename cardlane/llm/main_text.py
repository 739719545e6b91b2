"""Take the main text out of web pages by the distribution of text over their lines.

Markup is turned into lines, one per block. Text in elements that never hold the article counts as
none. Text lengths are summed over a sliding window of lines, and the longest stretch between a surge
and a dive of the sums tells where the article is. Where it lies in a marked article, that one is taken
whole, and others (teasers) are left out. On other pages, the article lies between the surge and the
last dive within the element that holds the stretch.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane.session import table_path

#: Elements whose content is never text for readers, or never the article's.
UNREAD = "script|style|noscript|template|svg|iframe|object|textarea|select|title"
BESIDE = {"nav", "footer", "aside", "form", "header", "menu", "dialog", "button", "head"}
#: Names in an element's class, id or role that say the same, and parts that such a name may have
#: besides. A name with any other part means something else: has-sidebar, share-price.
BESIDE_WORDS = r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter|notice|popup|promo[a-z]*|related|share|sharing|sidebar|social|sponsor[a-z]*|subscribe"
PLACE_WORDS = r"area|bar|block|bottom|box|buttons?|container|form|group|icons|inner|items?|left|links?|list|module|outer|page|panel|posts?|primary|right|section|secondary|signup|site|slot|top|unit|widget|wrap|wrapper|[0-9]+"
BESIDE_NAMES = re.compile(rf"(?i)(?:(?:{PLACE_WORDS})[_-]+)*(?:{BESIDE_WORDS})(?:[_-]+(?:{BESIDE_WORDS}|{PLACE_WORDS}))*")
#: Elements that stand within a line.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Start tags that end an open paragraph.
ENDS_P = set("address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul".split())
#: Elements without a needed end tag: the open ones that a start tag ends, and those it doesn't look beyond.
ENDS = {name: ({"p"}, {"article", "button", "caption", "table", "td", "th"}) for name in ENDS_P}
ENDS_ITEM = {"li": ({"li"}, {"ol", "ul", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"})}

SILENT = re.compile(rf"(?is)<!--.*?(?:-->|$)|<({UNREAD})\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>")
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""")
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")

WINDOW_LINES = 3
#: Characters in a window from which text surges on pages that don't mark their article.
SURGE = 80


class OpenElements:
    """The elements open at a place of a page, each with the number of its first line."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int]] = []
        self.count: Counter[str] = Counter()

    def push(self, name: str, line: int) -> None:
        self.stack.append((name, line))
        self.count[name] += 1

    def end(self, names: set[str], beyond: set[str]) -> list[tuple[str, int]]:
        """Close the innermost element of ``names`` with all in it, unless one of ``beyond`` is nearer."""
        if not any(self.count[n] for n in names):
            return []
        for at in range(len(self.stack) - 1, -1, -1):
            name = self.stack[at][0]
            if name in names:
                closed = self.stack[at:]
                del self.stack[at:]
                self.count.subtract(n for n, _ in closed)
                return closed
            if name in beyond:
                break
        return []


def page_lines(page: str) -> tuple[list[tuple[str, int, int]], bool]:
    """Text and length of each line and the first line of the element around its block (of the
    outermost article on a page that marks any), and whether the page does.

    Text beside the article gives one empty line. Links add to a line's length only in a marked article.
    """
    page = SILENT.sub(" ", page)
    marked = re.search(r"(?i)<article\b", page) is not None
    lines: list[tuple[str, int, int]] = []
    text: list[str] = []
    length = links = 0
    opened = OpenElements()
    # how many elements are open around the one whose text is skipped
    hidden: int | None = None

    def end_line():
        nonlocal length
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            if marked:
                lines.append((line, length, next(first for name, first in opened.stack if name == "article")))
            else:
                around = [first for name, first in opened.stack[-20:] if name not in INLINE]
                lines.append((line, length, around[-2] if len(around) > 1 else 0))
        text.clear()
        length = 0

    def add(part: str):
        nonlocal length
        if hidden is None and (opened.count["article"] or not marked):
            text.append(part)
            length += 0 if links and not marked else len(part.strip())

    at = 0
    for tag in TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        closes, name = tag[1], tag[2].lower()
        if hidden is None:
            if name in INLINE:
                links = max(0, links + (-1 if closes else 1)) if name == "a" else links
                add(" " if name == "br" else "")
            else:
                end_line()
                links = 0
        if closes:
            opened.end({name}, {"article"})
        else:
            for ends in (ENDS, ENDS_ITEM):
                if name in ends:
                    opened.end(*ends[name])
        if hidden is not None and len(opened.stack) <= hidden:
            hidden = None
        if closes or name in VOID:
            continue
        if hidden is None and name not in ("html", "body", "main", "article"):
            if (name in BESIDE and not (name == "header" and opened.count["article"])) or any(BESIDE_NAMES.fullmatch(own) for names in NAMES.findall(tag[3]) for own in names.strip("\"'").split()):
                end_line()
                lines.append(("", 0, 0))
                hidden = len(opened.stack)
        opened.push(name, len(lines))
    add(page[at:])
    end_line()
    return lines, marked


def surges(lengths: list[int], limit: int) -> list[tuple[int, int]]:
    """Stretches of lines between a surge of text and the next dive."""
    found, start = [], None
    for i in range(len(lengths) + 1):
        total = sum(lengths[i : i + WINDOW_LINES])
        if start is None and total >= limit:
            start = i
        elif start is not None and total < limit:
            # the last window that reached the limit ends up to two lines later
            found.append((start, min(len(lengths), i + WINDOW_LINES - 1)))
            start = None
    return found


def main_text(page: str | None) -> str:
    """The article's lines; empty if the page has no text."""
    lines, marked = page_lines(page or "")
    lengths = [n for _, n, _ in lines]
    found = surges(lengths, SURGE) or surges(lengths, 1)
    if not found:
        return ""
    start, end = max(found, key=lambda f: (sum(lengths[f[0] : f[1]]), -f[0]))
    # The element that holds most of the longest stretch holds the article's other stretches too.
    held: Counter[int] = Counter()
    for _, n, element in lines[start:end]:
        held[element] += n
    element = held.most_common(1)[0][0]
    if marked:
        return "\n".join(line for line, _, e in lines if line and e == element)
    same = [(a, b) for a, b in found if (a, b) == (start, end) or any(e == element and n for _, n, e in lines[a:b])]
    inside = {i for a, b in same for i in range(a, b)}
    full = [i for i in range(same[0][0], same[-1][1]) if lengths[i]]
    return "\n".join(lines[i][0] for i in range(full[0], full[-1] + 1) if lines[i][0] and (i in inside or lengths[i]))


@F.pandas_udf(T.StringType())
def extracted(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in pages])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row; a null page has an empty text."""
    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder."""
    return extract_main_text(spark.read.parquet(table_path(folder, "pages")))
