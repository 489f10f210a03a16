"""Extract the main text of web pages with boosted trees over the nodes of their element trees."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words
from pitwall.llm.boosting import BoostedTrees, boost
from pitwall.llm.page_layouts import made_page

TRAINING_PAGES = 800

#: Attributes up to the end of a tag. A quote only opens a value right after its equals sign; nothing is read twice.
_ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))*+)(?:>|\Z)"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+){_ATTRIBUTES}", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+")

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no text of the page. Without a closing tag, those of the first kind hold the rest of the page, as in browsers.
_RAW = ("script", "style", "title", "textarea", "iframe", "noscript")
_ASIDE = ("template", "svg", "math", "object", "select", "button", "canvas", "audio", "video")
_ASIDE_TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<({"|".join(_RAW)})(?=[\s/>]){_ATTRIBUTES}(?<!/>).*?(?:</\1\s*>|\Z)|<(/?)({"|".join(_ASIDE)})(?=[\s/>]){_ATTRIBUTES}""", re.I | re.S)
_BLOCKS = frozenset(("article", "main", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "blockquote", "pre", "figure", "figcaption", "address", "details", "summary", "fieldset", "hr", "body", "html", "nav", "header", "footer", "aside", "form", "dialog", "center"))
#: Elements that end an open one of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDERS = frozenset(("ul", "ol", "dl", "table"))
#: Words in class, id and role that speak for or against main text.
_FOR = frozenset("article body content entry main post story text".split())
_AGAINST = frozenset("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment commentlist comments consent cookie copyright discussion disqus footer form header login masthead menu modal nav navbar navigation newsletter notice popup promo related search share sidebar social sponsor sponsored subscribe widget".split())
_TAGS = ("article", "main", "section", "div", "p", "nav", "header", "footer", "aside", "form", "ul", "li")


@dataclass
class Page:
    """Block elements in page order, and the texts that stand directly in them."""

    tag: list[str] = field(default_factory=lambda: ["html"])
    parent: list[int] = field(default_factory=lambda: [0])
    names: list[str] = field(default_factory=lambda: [""])
    links: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, str]] = field(default_factory=list)


def _aside_ends(html: str, at: int) -> dict[int, int]:
    """Where the elements of _ASIDE end that begin from `at` on, by the end of their opening tags; unclosed ones are left out."""
    ends, opened = {}, {}
    for found in _ASIDE_TAG.finditer(html, at):
        tag = (found[4] or "").lower()
        if tag and not found[3]:
            if not found[5].endswith("/"):
                opened.setdefault(tag, []).append(found.end())
        elif opened.get(tag):
            ends[opened[tag].pop()] = found.end()
    return ends


class _Open:
    """Open elements from the outermost to the innermost, each with the block element that its text belongs to."""

    def __init__(self) -> None:
        self.stack = [("html", 0)]
        self.at: dict[str, list[int]] = {}
        self.blocks = [0]

    def last(self, tags: Iterable[str]) -> int:
        """Where the innermost open element of some tags stands, 0 if there is none."""
        return max((self.at[tag][-1] for tag in tags if self.at.get(tag)), default=0)

    def open(self, tag: str, node: int) -> None:
        self.at.setdefault(tag, []).append(len(self.stack))
        if tag in _BLOCKS:
            self.blocks.append(len(self.stack))
        self.stack.append((tag, node))

    def close(self, depth: int) -> None:
        """Close the element at a depth and all within it."""
        while len(self.stack) > depth:
            tag, _ = self.stack.pop()
            self.at[tag].pop()
            if tag in _BLOCKS:
                self.blocks.pop()


def read_page(html: str) -> Page:
    """The block elements of a page, as forgivingly as browsers read it, in time that grows with its length."""
    page, opened, pieces, at, end = Page(), _Open(), [], 0, len(html)
    asides = None

    def close_text() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            page.texts.append((opened.stack[-1][1], text))

    while at < end:
        found = _MARKUP.search(html, at)
        piece = html[at : found.start()] if found else html[at:]
        pieces.append(piece)
        if any(name == "a" for name, _ in opened.stack[-3:]):
            page.links[opened.stack[-1][1]] += len(piece)
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW:
            if not found[1] and not found[3].endswith("/"):
                closing = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = closing.end() if closing else end
            pieces.append(" ")
        elif tag in _ASIDE:
            if not found[1] and not found[3].endswith("/"):
                asides = _aside_ends(html, found.start()) if asides is None else asides
                at = asides.get(at, at)
            pieces.append(" ")
        elif found[1]:
            depth = opened.last([tag])
            if depth and (tag in _BLOCKS or depth > opened.blocks[-1]):
                if tag in _BLOCKS:
                    close_text()
                opened.close(depth)
        elif tag in _BLOCKS:
            close_text()
            ended = opened.last(_CLOSES.get(tag, {"p"}) | {"p"})
            if ended and ended > opened.last(_HOLDERS) if tag in _CLOSES else ended == opened.blocks[-1] > 0:
                opened.close(ended)
            page.tag.append(tag)
            page.parent.append(opened.stack[-1][1])
            page.names.append(found[3])
            page.links.append(0)
            if tag not in _VOID:
                opened.open(tag, len(page.tag) - 1)
        elif tag in _VOID:
            pieces.append(" " if tag == "br" else "")
        else:
            opened.open(tag, opened.stack[-1][1])
    close_text()
    return page


def _features(page: Page) -> np.ndarray:
    """A row for each node: its tag, names, depth, density, and how it stands among its siblings and in the page."""
    n, parent = len(page.tag), page.parent
    own = np.zeros((n, 5))  # letters, words, sentence marks, texts, elements
    for node, text in page.texts:
        own[node, :4] += len(text), text.count(" ") + 1, text.count(". ") + text.count(",") + text.endswith("."), 1
    own[:, 4] = 1
    link = np.array(page.links, dtype=float)
    named = np.zeros((n, 4))  # for, against; the same with those above
    inside = np.zeros((n, len(_TAGS)))
    depth, index, siblings = np.zeros(n), np.zeros(n), np.zeros(n)
    for node in range(n):
        if page.names[node]:
            tokens = {t.lower() for m in _NAMED.finditer(page.names[node]) for t in _TOKEN.findall(m[1] or m[2] or m[3] or "")}
            named[node, :2] = len(tokens & _FOR), len(tokens & _AGAINST)
        named[node, 2:] = named[node, :2]
        if page.tag[node] in _TAGS:
            inside[node, _TAGS.index(page.tag[node])] = 2
        if node:
            up = parent[node]
            named[node, 2:] += named[up, 2:]
            inside[node] = np.maximum(inside[node], np.minimum(inside[up], 1))
            depth[node], index[node] = depth[up] + 1, siblings[up]
            siblings[up] += 1
    total = own.copy()
    for node in range(n - 1, 0, -1):
        total[parent[node]] += total[node]
        link[parent[node]] += link[node]
    letters, count, marks, texts, elements = total.T
    up = np.array(parent)
    return np.column_stack([
        inside, named, depth, np.log1p(letters), np.log1p(letters / elements), np.log1p(count / np.maximum(texts, 1)), marks / np.maximum(count, 1),
        link / np.maximum(letters, 1), letters / max(letters[0], 1), letters / np.maximum(letters[up], 1), index / np.maximum(siblings[up], 1), siblings[up],
    ])


def _kept(page: Page, odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which each subtree is kept whole, dropped whole, or left to its parts."""
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    parts = np.full(len(odds), -0.7)  # as likely as a coin's side
    for node in range(len(odds) - 1, 0, -1):
        up = page.parent[node]
        keep[up] += keep[node]
        drop[up] += drop[node]
        parts[up] += max(keep[node], drop[node], parts[node])
    kept = np.zeros(len(odds), dtype=bool)
    settled = np.zeros(len(odds), dtype=bool)
    for node in range(len(odds)):
        up = page.parent[node]
        settled[node] = settled[up] if node else False
        kept[node] = kept[up] if settled[node] else keep[node] > drop[node]
        settled[node] |= parts[node] <= max(keep[node], drop[node])
    return kept


def learn_layouts(pages: int = TRAINING_PAGES, seed: int = 3) -> BoostedTrees:
    """A model of which nodes hold main text, learnt from made-up pages."""
    r, x, y = random.Random(seed), [], []
    for _ in range(pages):
        page = read_page(made_page(r))
        part = [""] * len(page.tag)
        for node, names in enumerate(page.names):
            part[node] = "in" if "data-part=in" in names else "out" if "data-part=out" in names else part[page.parent[node]]
        labelled = [node for node, p in enumerate(part) if p]
        x.append(_features(page)[labelled])
        y += [part[node] == "in" for node in labelled]
    return boost(np.concatenate(x), np.array(y, dtype=float))


def extract_text(pages: DataFrame, model: BoostedTrees, html: str = "html") -> DataFrame:
    """The rows with text, the main text of each page; a column of that name is replaced and the html left out.

    Blocks follow in page order, one a line, with white space turned into single
    spaces and character references decoded. Pages without main text, and null
    or empty ones, get an empty text.
    """
    rest = pages.drop("text")
    known = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches, html):
            read = [read_page(page or "") for page in chunk[html].to_pylist()]
            features = [_features(page) for page in read]
            odds = np.split(known.value.score(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
            kept = [_kept(page, o) for page, o in zip(read, odds)]
            texts = ["\n".join(text for node, text in page.texts if keep[node]) for page, keep in zip(read, kept)]
            yield chunk.drop_columns([html]).append_column("text", pa.array(texts, pa.string()))

    return rest.mapInArrow(extract, rest.drop(html).withColumn("text", F.lit("")).schema)
