"""Main text of web pages by boosted trees over the nodes of the page.

A page is read into a tree of elements. Each block of text gets a probability of being part of the
article from features of its own element and of those around it: density of text and links in the
subtree, words in class, id and role, depth, and place among its siblings. Decisions are made from the
root down: an element with its subtree is left out as a whole if it is judged to be furniture, and
what stands below can't contradict that.

The trees are fitted to pages that are put together here by rule from usual layouts, with texts
of the given pages, so that every block's part is known.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerloom.llm.boosted_trees import Forest, fit

#: Elements without content, and elements whose content is never text to read.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "textarea", "select", "button"}
#: Elements that can stand in a head; any other one ends it, as does text.
HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: Elements that begin a new block of text.
BLOCK = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
         "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li",
         "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Start tags that end an open element of these names.
CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
KINDS = {
    "article": {"article", "main", "content", "post", "entry", "story", "body", "text", "prose", "blog"},
    "furniture": {"nav", "menu", "navigation", "header", "footer", "sidebar", "aside", "breadcrumb", "breadcrumbs", "toc", "related", "widget",
                  "share", "social", "banner", "complementary", "contentinfo", "masthead", "pagination", "tags", "copyright", "search", "toolbar"},
    "notice": {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "cookie", "cookies", "consent", "notice", "popup",
               "modal", "newsletter", "subscribe", "signup", "alert", "gdpr", "form", "login"},
    "comment": {"comment", "comments", "reply", "replies", "respond", "discussion", "disqus", "feedback"},
}
TAGS = [{"article", "main"}, {"nav", "menu"}, {"footer", "header"}, {"aside"}, {"form", "fieldset", "dialog"}, {"section", "div"}, {"ul", "ol", "dl"}]
FEATURES = 2 * (len(TAGS) + len(KINDS)) + 9
SPACE = re.compile(r"[ \t\n\r\f\v]+")


@dataclass
class Node:
    tag: str
    words: set[str]
    parent: Node | None
    begins: tuple[int, int] | None = None
    place: int = 0
    depth: int = 0
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    children: int = 0
    paragraphs: int = 0
    features: list[float] = field(default_factory=list)


class Page(HTMLParser):
    """Reads a page into nodes (in page order) and blocks of text, each with its node.

    A silent element that the page never closes would silence what follows. A page with such
    elements is read again, and they then end at the next block.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.never_closed: set[tuple[int, int]] = set()
        self.read(html)
        if self.left_open:
            self.never_closed = self.left_open
            self.reset()
            self.read(html)
        for node in reversed(self.nodes[1:]):
            above = node.parent
            for name in ("chars", "link_chars", "stops", "paragraphs"):
                setattr(above, name, getattr(above, name) + getattr(node, name))

    def read(self, html: str) -> None:
        self.nodes = [Node("#page", set(), None)]
        self.open, self.blocks, self.pieces, self.left_open = [self.nodes[0]], [], [], set()
        self.feed(html)
        self.close()
        self.end_block()
        self.leave(1)

    def leave(self, at: int, closed: bool = False) -> None:
        """End the open elements from ``at`` on, of which only the first may have an end tag."""
        self.left_open |= {n.begins for n in self.open[at + closed :] if n.tag in SILENT and n.tag != "head"}
        del self.open[at:]

    def end_silence(self, tag: str) -> None:
        """End the head, and silent elements without an end tag, if ``tag`` can't stand in them."""
        head = next((k for k, n in enumerate(self.open) if n.tag == "head"), 0)
        if head and (tag == "body" or tag not in HEAD and self.open[-1].tag == "head"):
            self.leave(head)
        if tag in BLOCK:
            at = next((k for k, n in enumerate(self.open) if n.begins in self.never_closed), 0)
            if at:
                self.leave(at)

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.pieces)).strip(" ")
        if text:
            owner = next(n for n in reversed(self.open) if n.tag in BLOCK or n.parent is None)
            self.blocks.append((owner, text))
        self.pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.end_block()
        self.end_silence(tag)
        if tag in CLOSES and self.open[-1].tag in CLOSES[tag] | {"b", "i", "em", "strong", "a", "span"}:
            at = next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag in CLOSES[tag] or self.open[k].tag in BLOCK), 0)
            if self.open[at].tag in CLOSES[tag]:
                self.leave(at, closed=True)
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        above = self.open[-1]
        above.children += 1
        named = {w for key, value in attrs if key in ("class", "id", "role") for w in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value or "").lower())}
        node = Node(tag, named, above, place=above.children, depth=above.depth + 1, paragraphs=int(tag == "p"), begins=self.getpos())
        self.nodes.append(node)
        self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        at = next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag), 0)
        if tag in BLOCK:
            self.end_block()
        if at:
            self.leave(at, closed=True)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.end_silence("#text")
        if any(n.tag in SILENT for n in self.open):
            return
        self.pieces.append(data)
        size = len(data.strip())
        self.open[-1].chars += size
        self.open[-1].stops += sum(data.count(c) for c in ".,;:!?")
        if any(n.tag == "a" for n in self.open):
            self.open[-1].link_chars += size


def describe(page: Page) -> np.ndarray:
    """A row of features for each node but the page itself. An element inherits what kinds of element are around it."""
    whole = max(page.nodes[0].chars, 1)
    page.nodes[0].features = [0.0] * FEATURES
    for node in page.nodes[1:]:
        own = [float(node.tag in tags) for tags in TAGS] + [float(bool(node.words & kind)) for kind in KINDS.values()]
        above = node.parent.features
        around = [max(a, b) for a, b in zip(own, above[len(own) : 2 * len(own)])]
        node.features = own + around + [
            node.chars / whole, node.link_chars / max(node.chars, 1), node.stops / max(node.chars, 1) * 100, min(node.depth, 20),
            node.place / max(node.parent.children, 1), min(node.parent.children, 50), node.chars / max(node.parent.chars, 1),
            min(node.paragraphs, 20), float(np.log1p(node.chars))]
    return np.array([n.features for n in page.nodes[1:]], dtype=float).reshape(-1, FEATURES)


def main_text(page: Page, chance: np.ndarray, threshold: float = 0.5) -> str:
    """The blocks whose element and all elements around it are judged to be of the article."""
    kept = {id(page.nodes[0]): True}
    for node, p in zip(page.nodes[1:], chance):
        kept[id(node)] = kept[id(node.parent)] and p >= threshold
    return "\n\n".join(text for owner, text in page.blocks if kept[id(owner)])


def made_page(pick: random.Random, texts: list[str]) -> str:
    """A page of a usual layout. Elements of the article, and those around it, carry ``data-keep``."""
    def words(least: int, most: int) -> str:
        source = pick.choice(texts).split() or ["text"]
        at, n = pick.randrange(len(source)), pick.randint(least, most)
        return " ".join((source[at:] + source * (n // len(source) + 1))[:n])

    def links(tag: str = "ul") -> str:
        return f"<{tag}>" + "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(pick.randint(2, 9))) + f"</{tag}>"

    def named(kind: str) -> str:
        name = pick.choice(sorted(KINDS[kind]))
        return pick.choice(["div", "section", "div"]) + pick.choice([f' class="{name}"', f' id="{name}"', f' class="{name}-box wide"'])

    def element(head: str, inner: str) -> str:
        return f"<{head}>{inner}</{head.split()[0]}>"

    def paragraphs(least: int, most: int, keep: str = "") -> str:
        return "".join(f"<p{keep}>{words(1, 90)}</p>" for _ in range(pick.randint(least, most)))

    keep = " data-keep"
    top = [lambda: element(pick.choice(["nav", "header", named("furniture")]), links()),
           lambda: element(named("notice"), words(3, 40)), lambda: element("header", f"<h2>{words(1, 6)}</h2>" + links())]
    bottom = [lambda: element("footer", pick.choice([words(3, 30), links()])), lambda: element(pick.choice(["aside", named("furniture")]), pick.choice([links(), paragraphs(1, 3)])),
              lambda: element("form", words(2, 12)), lambda: element(named("notice"), paragraphs(1, 2)),
              lambda: element(named("comment"), "".join(element("div", f"<p>{words(3, 60)}</p>") for _ in range(pick.randint(1, 6))))]
    body = f"<h1{keep}>{words(2, 12)}</h1>" + paragraphs(0, 12, keep)
    extras = [f"<ul{keep}>" + "".join(f"<li{keep}>{words(3, 25)}</li>" for _ in range(3)) + "</ul>", f"<blockquote{keep}>{words(5, 40)}</blockquote>",
              f"<h2{keep}>{words(1, 7)}</h2>", f"<div{keep}>{words(4, 80)}</div>", pick.choice(bottom)(), f"{words(2, 50)}"]
    body += "".join(pick.sample(extras, pick.randint(0, 3))) + paragraphs(0, 5, keep)
    shell = pick.choice(["article", "main", "article", named("article"), "div"])
    inner = element(shell + keep, body)
    if pick.random() < 0.4:
        inner = element(pick.choice(["main", "div", named("article")]) + keep, inner + "".join(f() for f in pick.sample(bottom, pick.randint(0, 2))))
    before, after = ("".join(f() for f in pick.sample(some, pick.randint(0, len(some)))) for some in (top, bottom))
    return f"<html{keep}><body{keep}>{before}{inner}{after}</body></html>"


class MadePage(Page):
    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        super().handle_starttag(tag, attrs)
        if self.nodes[-1] is self.open[-1] and any(key == "data-keep" for key, _ in attrs):
            self.nodes[-1].keep = True


def fit_extractor(texts: list[str], pages: int = 1500, seed: int = 6) -> Forest:
    """Fit the trees to ``pages`` made-up pages with words of ``texts``."""
    pick = random.Random(seed)
    read = [MadePage(made_page(pick, texts or ["some text"])) for _ in range(pages)]
    return fit(np.concatenate([describe(p) for p in read]), np.array([hasattr(n, "keep") for p in read for n in p.nodes[1:]], dtype=float),
               trees=60, depth=5)


def extract_text(pages: DataFrame, sample_rows: int = 200) -> DataFrame:
    """The main text of each page: page_id, url, text, n_chars.

    Character references are decoded; white space within a block is one space; blocks are joined
    in page order by an empty line. A null or empty html, or a page without an article, has an empty text.
    At most ``sample_rows`` pages lend their words to the made-up pages.
    """
    lent = pages.where("html is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_rows).select(F.substring("html", 1, 4000).alias("html"))
    forest = fit_extractor([" ".join(text for _, text in Page(r["html"]).blocks) for r in lent.collect()])

    @pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        read = [Page(h or "") for h in html]
        rows = [describe(p) for p in read]
        chance = forest.probability(np.concatenate(rows)) if rows else np.zeros(0)
        ends = np.cumsum([len(r) for r in rows])
        return pd.Series([main_text(p, chance[end - len(r) : end]) for p, r, end in zip(read, rows, ends)], dtype=object)

    return pages.select("page_id", "url", text_of("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("bigint"))
