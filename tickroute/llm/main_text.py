"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped into lines, one per block of the page.  Menus, adverts and
the like, which their elements or class names give away, weigh nothing, nor do
bare links; any other line weighs its length, and twice that inside an element
that is meant for articles.  Summed over a sliding window of lines, the weights
surge where the article begins and dive to nothing where it ends.

From the first surge to the last dive all text is kept but what stands apart: a
box of links or a list of short items in mid-article does not end it.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.llm.batches import map_texts

# Quotes count only after an equals sign, and an open tag ends where the next begins: so no
# stray character hides text, and broken markup is read once.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^<>])*+"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<svg\b{ATTRIBUTES}(?<=/)>
    |<(?P<raw>script|style|title|noscript|template|textarea|svg|iframe|select|button)\b{ATTRIBUTES}(?:>|(?=<)|\Z).*?(?:</(?P=raw)\s*+>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>{ATTRIBUTES})(?:>|(?=<)|\Z)
    |<[!?][^<>]*+(?:>|(?=<)|\Z)
    |(?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# elements that close those left open inside them
CONTAINERS = frozenset("article aside body dialog div dl fieldset figure footer form header html main menu nav ol section table ul".split())
APART = frozenset("aside dialog footer header menu nav".split())
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']\S*+))""", re.I)
NAMED_APART = frozenset(
    """ad ads banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer header
    masthead menu nav navbar navigation newsletter notice notices popup related replies share sharing sidebar social subscribe
    toolbar widget""".split()
)
APART_STEMS = ("advert", "promo", "sponsor")
# what follows these in a name tells of the page's layout: "with-sidebar" is not a sidebar
LAYOUT = frozenset("has no with without".split())
# an article's classes also name its topics, so fewer of them tell
ARTICLE_APART = frozenset("ad ads comment comments replies reply".split())
TOPICS = LAYOUT | {"category", "tag"}
# blocks whose text may be one whole link, such as a title that leads to its own page
PROSE = frozenset("blockquote dd figcaption h1 h2 h3 h4 h5 h6 p pre".split())
WINDOW, SURGE = 3, 40


def named_apart(tag: str, attributes: str) -> bool:
    """Whether an element's class, id or role says that it is no part of the article."""
    for kind, *values in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            parts = re.split("[_-]+", name)
            if tag != "article":
                telling = next((i for i, p in enumerate(parts) if p in NAMED_APART or p.startswith(APART_STEMS)), None)
                if telling is not None and LAYOUT.isdisjoint(parts[:telling]):
                    return True
            elif kind.lower() != "role" and TOPICS.isdisjoint(parts[:1]) and parts[-1] not in ("open", "closed"):
                if any(p in ARTICLE_APART or p.startswith(APART_STEMS) for p in parts[:2]):
                    return True
    return False


def lines_of(html: str) -> list[tuple[str, bool, int]]:
    """The page's lines in order: text, whether it stands apart from the article, its weight.

    A form stands apart too, unless it holds most of the page's prose: then it wraps the page.
    """
    lines: list[tuple[str, bool, int, int]] = []
    opened: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    depth: Counter[str] = Counter()
    prose: Counter[int] = Counter()
    forms = 0
    words: list[str] = []
    unlinked: list[str] = []
    block, link = "", False

    def close_line() -> None:
        if text := " ".join(unescape("".join(words)).split()):
            _, apart, marked, form = opened[-1]
            plain = text if len(unlinked) == len(words) else [c for c in unescape("".join(unlinked)) if c.isalnum()]
            lines.append((text, apart, 0 if apart else len(text) * 2 if marked else len(plain), form))
            if block in PROSE and not apart:
                prose[form] += len(text)
        words.clear()
        unlinked.clear()

    for token in TOKEN.finditer(html):
        if token["text"]:
            words.append(token["text"])
            if not link:
                unlinked.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            words.append(" ")
            unlinked.append(" ")
        if tag == "a":
            link = not token["end"] and block not in PROSE and "href" in token["attributes"].lower()
        if not tag or tag == "br" or tag in INLINE:
            continue
        close_line()
        block, link = "" if token["end"] else tag, False
        if token["end"]:
            while depth[tag]:
                closed = opened.pop()[0]
                depth[closed] -= 1
                if closed == tag:
                    break
            continue
        named = tag not in ("html", "body", "main") and named_apart(tag, token["attributes"])
        if tag in EMPTY or not (tag in CONTAINERS or named or depth[tag]):
            continue
        if tag not in CONTAINERS and opened[-1][0] == tag:
            depth[opened.pop()[0]] -= 1  # a paragraph or list item ends where the next begins
        _, apart, marked, form = opened[-1]
        if tag == "form" and not form:
            forms += 1
            form = forms
        # a page has one main element, whatever the names of those around it
        apart = tag != "main" and (apart or tag in APART or named)
        opened.append((tag, apart, marked or tag in ("article", "main"), form))
        depth[tag] += 1
    close_line()
    wrapper = next((form for form, size in prose.items() if 2 * size > prose.total()), 0)
    outside = (0, wrapper)
    return [(text, apart or form not in outside, weight if form in outside else 0) for text, apart, weight, form in lines]


def main_text(html: str) -> str:
    """The article's blocks, joined by line breaks; empty if the page has none."""
    lines = lines_of(html)
    weights = [weight for _, _, weight in lines]
    windows = [sum(weights[i : i + WINDOW]) for i in range(len(lines))]
    if not any(windows):
        return ""
    # a page with less text than a surge is made of has its article where most of it is
    limit = min(SURGE, max(windows))
    surges = [i for i, weight in enumerate(windows) if weight >= limit]
    start, end = surges[0], surges[-1] + WINDOW
    while any(weights[max(start - WINDOW, 0) : start]):
        start -= 1
    while any(weights[end : end + WINDOW]):
        end += 1
    heavy = [i for i in range(start, min(end, len(lines))) if weights[i]]
    return "\n".join(text for text, apart, _ in lines[heavy[0] : heavy[-1] + 1] if not apart)


def extract_main_text(df: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``df``: the kept columns (all by default) and text, the page's article.

    Character references are decoded and white space inside a block becomes
    one space.  Null and empty pages, and pages without an article, give an
    empty text.  Repeated rows are each answered.
    """

    def start():
        return lambda pages: (pa.array([main_text(p.decode()) for p in pages], pa.string()),)

    return map_texts(df, html_col, "text string", start, df.columns if keep is None else keep)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return pages.withColumn("n_chars", F.length("text").cast("long"))
