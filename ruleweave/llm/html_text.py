"""The main text of web pages, chosen by boosted trees over DOM nodes.

A page becomes a tree of its block elements. Each node is described by its tag,
its place, the density of text and links below it, the words in its ``class``
and ``id``, and its siblings. The classifier says how likely a node belongs to
the article; the best consistent choice for the whole tree then decides, in
which nothing below a dropped node is kept.
"""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ruleweave.llm.boosting import BoostedTrees
from ruleweave.llm.text import map_arrow

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mover mpadded mphantom mroot mrow ms msqrt mstyle msub msubsup msup mtext munder munderover semantics annotation "
                   "button canvas datalist iframe noscript object script select svg template textarea".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never part of a page's text.
UNSEEN = frozenset("annotation button canvas datalist dialog iframe noscript object script select style svg template textarea title".split())
#: What may stand in a page's head; anything else ends it.
HEAD = frozenset("base link meta noscript object script style template title".split())
#: What people fill in or press.
FIELDS = frozenset("button input select textarea".split())
#: Elements that end an open one of the same group.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table body".split())
TAGS = (("p", "pre", "blockquote"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("li", "dd", "dt"), ("ul", "ol", "dl"), ("article", "main"),
        ("nav", "menu"), ("header",), ("footer",), ("aside",), ("form",), ("table", "tr", "td", "th"), ("figure", "figcaption"))
KINDS = {tag: k for k, group in enumerate(TAGS) for tag in group}
#: Words that web designers put in ``class`` and ``id`` of an article, and of what surrounds it.
ARTICLE_WORDS = frozenset("article body content entry main page post story text".split())
OTHER_WORDS = frozenset("ad ads advert advertisement alert author banner bar bottom breadcrumb breadcrumbs byline comment comments consent cookie cookies "
                        "copyright disqus discussion footer gdpr header legal links login masthead menu meta modal nav navbar navigation newsletter notice "
                        "notification pagination pager popup privacy promo recommended related replies reply respond search share sharing sidebar sidebar1 signup "
                        "social sponsor sponsored subscribe tags teaser toolbar top tracking widget".split())
WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+|\d+")


class Node:
    __slots__ = ("tag", "parent", "depth", "words", "chars", "links", "marks", "fields", "tags", "children", "order")

    def __init__(self, tag: str, parent: int, depth: int, words: list[str]):
        self.tag, self.parent, self.depth, self.words = tag, parent, depth, words
        self.chars = self.links = self.marks = self.fields = 0
        self.tags, self.children, self.order = 1, 0, 0


class Page(HTMLParser):
    """A page's block elements in page order, and its runs of text, each with
    the element that it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("root", -1, 0, [])]
        self.open: list[tuple[str, int]] = [("root", 0)]
        self.runs: list[tuple[int, list[str]]] = []
        self.links = self.unseen = 0
        self.fresh = True
        self.feed(html)
        self.close()

    def updatepos(self, start: int, end: int) -> int:
        return end  # line numbers are of no use here

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD:
            self._close("head")
        self.nodes[self.open[-1][1]].fields += tag in FIELDS
        if tag in EMPTY:
            if tag == "br" and not self.fresh:
                self.runs[-1][1].append(" ")
            return
        if tag not in INLINE:
            self.fresh = True
            self._close_implied(tag)
            words = [w.lower() for name, value in attributes if name in ("class", "id", "role") and value for w in WORD.findall(value)]
            parent = self.open[-1][1]
            self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, words))
            self.nodes[parent].children += 1
            self.nodes[-1].order = self.nodes[parent].children
            self.open.append((tag, len(self.nodes) - 1))
        else:
            self.nodes[self.open[-1][1]].tags += 1
            self.open.append((tag, self.open[-1][1]))
        self.links += tag == "a"
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)
        if tag in ("svg", "math"):  # a slash closes no HTML element that can have content
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if any(name == tag for name, _ in reversed(self.open[1:])):
            self._close(tag)

    def handle_data(self, text: str) -> None:
        if self.unseen:
            return
        if self.fresh:
            self.runs.append((self.open[-1][1], []))
            self.fresh = False
        self.runs[-1][1].append(text)
        node, visible = self.nodes[self.open[-1][1]], len(text.strip())
        node.chars += visible
        node.links += visible if self.links else 0
        node.marks += text.count(".") + text.count(",")

    def _close(self, tag: str) -> None:
        while True:
            name, _ = self.open.pop()
            self.links -= name == "a"
            self.unseen -= name in UNSEEN
            self.fresh |= name not in INLINE
            if name == tag:
                return

    def _close_implied(self, tag: str) -> None:
        for name, _ in reversed(self.open[1:]):
            if name == "p" or name in CLOSES.get(tag, ()):
                self._close(name)
                return
            if name in SCOPES or name not in INLINE and tag not in CLOSES:
                return


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node. Adds each subtree's text up in its root, and gives its densities."""
    own = [x.chars for x in nodes]
    kinds = [KINDS.get(x.tag, -1) for x in nodes]
    other = [sum(w in OTHER_WORDS for w in x.words) for x in nodes]
    good = [sum(w in ARTICLE_WORDS for w in x.words) for x in nodes]
    for x in reversed(nodes[1:]):  # children come after their parents
        parent = nodes[x.parent]
        parent.chars += x.chars
        parent.links += x.links
        parent.marks += x.marks
        parent.fields += x.fields
        parent.tags += x.tags
    above = [(0,) * 8]
    for k, x in enumerate(nodes[1:], 1):
        if x.tag == "form" and 2 * x.tags > nodes[0].tags:
            kinds[k] = -1  # a form around most of the page is only a frame
        o, g, *sections = above[x.parent]
        if 4 <= kinds[k] < 10:
            sections[kinds[k] - 4] += 1
        above.append((o + other[k], g + good[k], *sections))
    table = np.array([(x.chars, x.links, x.marks, x.tags, x.depth, x.order, nodes[x.parent].children, nodes[x.parent].chars - own[x.parent], x.fields) for x in nodes], float)
    chars, links, marks, tags, depth, order, siblings, around, fields = table.T
    mean = around / np.maximum(1, siblings)
    one_kind = np.zeros((len(nodes), len(TAGS) + 1))
    one_kind[np.arange(len(nodes)), kinds] = 1
    return np.column_stack([
        np.log1p(own), np.log1p(chars), chars / max(1.0, chars[0]), links / np.maximum(1, chars), marks / np.maximum(1, chars), chars / tags,
        np.log(tags), tags / tags[0], fields, fields / (chars + 1), depth, order, siblings, np.log1p(mean), chars / np.maximum(1, mean), other, good, above, one_kind])


def decode(nodes: list[Node], logits: np.ndarray) -> list[bool]:
    """The most likely choice in which a kept node has kept ancestors only:
    each subtree is either dropped whole, or its root is kept and its
    children decide for themselves."""
    keep, drop = (-np.logaddexp(0, -logits)).tolist(), (-np.logaddexp(0, logits)).tolist()
    for k in range(len(nodes) - 1, 0, -1):
        keep[nodes[k].parent] += max(keep[k], drop[k])
        drop[nodes[k].parent] += drop[k]
    kept = [True]
    for k in range(1, len(nodes)):
        kept.append(kept[nodes[k].parent] and keep[k] > drop[k])
    return kept


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The article's text of each page, its blocks joined by line ends."""
    parsed = [Page(html or "") for html in pages]
    if not parsed:
        return []
    logits = np.split(model.logit(np.concatenate([features(p.nodes) for p in parsed])), np.cumsum([len(p.nodes) for p in parsed])[:-1])
    texts = []
    for page, own in zip(parsed, logits):
        kept = decode(page.nodes, own)
        blocks = (" ".join("".join(parts).split()) for node, parts in page.runs if kept[node])
        texts.append("\n".join(b for b in blocks if b))
    return texts


def sample_page(source: random.Random) -> tuple[str, str]:
    """An invented page in one of many common layouts, and a mark for each
    text: those of the article begin with ``+``, the others with ``-``."""
    pick, chance = source.choice, source.random

    def words(least: int, most: int, mark: str) -> str:
        text = " ".join("".join(pick("aeioubcdfglmnprst") for _ in range(source.randint(2, 9))) for _ in range(source.randint(least, most)))
        return mark + text + pick((".", ".", ", so.", "", "!"))

    def named(tag: str, names: tuple[str, ...], inside: str) -> str:
        attribute = f' {pick(("class", "id"))}="{pick(names)}"' if tag in ("div", "section") or chance() < 0.3 else ""
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{k}">{words(1, 3, "-")}</a></li>' for k in range(n)) + "</ul>"

    def other() -> str:
        text = words(1, 40, "-")
        inside = pick((text, f"<p>{text}</p>", f"<h3>{words(1, 4, '-')}</h3><p>{text}</p>", links(source.randint(2, 9)), f"<p>{text}</p><p>{words(3, 30, '-')}</p>"))
        return pick((named("aside", ("sidebar", "related"), inside), named("div", ("ad", "ads", "advert", "banner-ad", "promo", "sponsored"), inside),
                     named("div", ("sidebar", "related-posts", "widget", "newsletter", "social-share", "author-bio"), inside),
                     named("div", ("cookie-notice", "cookie-banner", "notice", "consent", "alert"), inside)))

    def form() -> str:
        label = words(1, 4, "-")
        asked = pick((f"<label>{label}</label>", f"<p>{label}</p>", f"<p>{label}</p><p>{words(1, 12, '-')}</p>", label))
        return named("form", ("search", "signup", "contact"), asked + pick(("", "<input>", "<input><button>-Go</button>", "<input><input><textarea></textarea>")))

    def comments() -> str:
        replies = "".join(named("div", ("comment", "reply"), f"<p>{words(2, 60, '-')}</p>") for _ in range(source.randint(1, 6)))
        return named(pick(("section", "div")), ("comments", "discussion", "comment-list", "replies"), pick(("", "<h2>-Comments</h2>")) + replies)

    blocks = [f"<h1>{words(2, 12, '+')}</h1>"] * (chance() < 0.8)
    for _ in range(source.choice((1, 1, 2, 4, 8, 16))):
        blocks.append(pick(("<p>{}</p>",) * 6 + ("<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li></ul>", "<p><b>{}</b></p>", "<p>{}<br>", "<div>{}</div>",
                                                  '<p><a href="/x">{}</a></p>', "<table><tr><td>{}</td></tr></table>")).format(words(1, pick((6, 30, 120)), "+")))
        if chance() < 0.08:
            blocks.append(other())
        if chance() < 0.1:
            blocks.append(form())
    if chance() < 0.2:
        blocks.append(comments())
    article = named(pick(("article", "article", "main", "div", "div", "section")), ("content", "article-body", "post", "entry-content", "story", "main-text", "column", "inner"), "".join(blocks))
    if chance() < 0.3:
        article = named(pick(("div", "main")), ("main", "page", "container", "wrapper"), article)
    top = named("nav", ("menu", "nav"), links(source.randint(2, 9))) if chance() < 0.7 else named("div", ("menu", "navbar", "top-nav", "breadcrumbs"), links(source.randint(2, 9)))
    if chance() < 0.5:
        top = pick((named("header", ("header", "masthead"), f"<p>{words(1, 12, '-')}</p>" + top), named("div", ("header", "site-header"), words(1, 9, "-")) + top))
    end = named(pick(("footer", "footer", "div")), ("footer", "site-footer", "copyright"), pick(("{}", "<p>{}</p>", "<p>{}</p>" + links(3))).format(words(2, 30, "-")))
    parts = [top] + [other() for _ in range(source.choice((0, 1, 1, 2)))] + [article] + [comments()] * (chance() < 0.25) + [other() for _ in range(source.choice((0, 0, 1, 2)))] + [end]
    if chance() < 0.3:
        parts.insert(source.randint(0, len(parts)), form())
    if chance() < 0.2:  # some frameworks put the whole page into one form
        parts = [pick(("<form>", '<form id="aspnetForm">', '<form id="form1"><input>')), *parts, "</form>"]
    return "<html><body>" + "".join(parts) + "</body></html>"


def train_on_layouts(pages: int = 800, seed: int = 2) -> BoostedTrees:
    """Fit the classifier on invented pages, as no page comes with labels. A
    node is kept if any text below it belongs to the article."""
    source = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        page = Page(sample_page(source))
        kept = np.zeros(len(page.nodes))
        for node, parts in page.runs:
            kept[node] = max(kept[node], "".join(parts).lstrip().startswith("+"))
        for k in range(len(page.nodes) - 1, 0, -1):
            kept[page.nodes[k].parent] = max(kept[page.nodes[k].parent], kept[k])
        rows.append(features(page.nodes))
        labels.append(kept)
    return BoostedTrees().fit(np.concatenate(rows), np.concatenate(labels))


def extract_text(pages: DataFrame, model: BoostedTrees, *, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page, its main ``text`` and ``n_chars``.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by one line end. NULL and empty pages, and
    pages without an article, have an empty text. Repeated rows are all kept.
    """
    def extracted(batch: pa.RecordBatch) -> dict:
        html = batch.column("html_source").to_pylist()
        texts = [text for start in range(0, len(html), 500) for text in main_texts(html[start : start + 500], model)]
        return {c: batch.column(c) for c in keep} | {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}

    schema = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in keep)
    return map_arrow(pages.select(*keep, F.col(html_column).alias("html_source")), extracted, f"{schema}, text string, n_chars long")
