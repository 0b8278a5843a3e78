"""Main text of web pages, by boosted trees over document nodes.

A page becomes a tree of block elements whose leaves are runs of text. Trees
boosted on density, links, depth, siblings and attribute words give each run
the odds of being main text. Decoding picks the likeliest labels for the whole
tree at once, where dropping an element drops all below it, so that no run is
kept inside a dropped menu or notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements without readable text, tags and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)(?=[\s/])(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title|object|math)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z][^>]*+>|<[!?][^>]*+>|<[/!?]?[a-zA-Z][^>]*+\Z",
    re.S | re.I,
)
ATTRIBUTES = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: These, and elements a page names itself, can hold blocks, but belong to the line within an element of text.
SOFT = frozenset("picture ruby rb rp rt rtc".split())
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose open paragraph or item ends where these begin.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
MAIN_WORDS = frozenset("article main articlebody story post entry content body text prose".split())
SIDE_WORDS = frozenset(
    "nav navigation menu navbar header masthead footer aside sidebar ad ads advert advertisement advertising banner promo "
    "sponsor sponsored cookie cookies consent notice alert popup modal form search login signup subscribe newsletter share "
    "social related recommended comment comments respond reply breadcrumb breadcrumbs pagination pager widget toolbar "
    "copyright complementary contentinfo dialog button label fieldset figcaption".split()
) - {"figcaption"}
FEATURES = 14


@dataclass
class Element:
    """A block element: its place in the tree and the text below it."""

    tag: str
    parent: int
    depth: int
    evidence: int  # 1 inside something named as main text, -1 as something else, 0 unknown
    characters: int = 0
    linked: int = 0
    runs: int = 0
    paragraphs: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, 0, 0)])
    texts: list[str] = field(default_factory=list)
    owners: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


def _evidence(tag: str, attributes: str, above: int) -> int:
    if above < 0 or tag in ("html", "body"):
        return above
    words = {tag}
    for match in ATTRIBUTES.finditer(attributes):
        words.update(re.split(r"[^a-z]+", (match[1] or match[2] or match[3] or "").lower()))
    if tag == "header" and above > 0:
        words.discard("header")  # an article's own heading
    if words & SIDE_WORDS and not (words & MAIN_WORDS and tag not in SIDE_WORDS and not words & {"comment", "comments"}):
        return -1
    return 1 if words & MAIN_WORDS else above


def parse_page(html: str) -> Page:
    """The runs of text of a page and the block elements that hold them. Broken markup is read as far as it goes."""
    page = Page()
    elements, stack = page.elements, [0]
    pending: list[str] = []
    link_depth = links = 0

    def close_run() -> None:
        nonlocal links
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text:
            page.texts.append(text)
            page.owners.append(stack[-1])
            page.linked.append(min(links, len(text)))
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text:
            pending.append(text)
            if link_depth:
                links += len(text)

    at = 0
    for match in MARKUP.finditer(html):
        add(html[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        closing = bool(match[2])
        if tag == "a":
            link_depth = 0 if closing else 1
        if tag == "br":
            add(" ")
        if tag in INLINE or tag == "br":
            continue
        if (tag in SOFT or "-" in tag) and elements[stack[-1]].tag in TEXT:
            if not closing or all(elements[i].tag != tag for i in stack):
                continue
        close_run()
        link_depth = 0
        if closing:
            if any(elements[i].tag == tag for i in stack[1:]):
                while elements[stack.pop()].tag != tag:
                    pass
            continue
        if elements[stack[-1]].tag == "p":  # a block ends an open paragraph
            stack.pop()
        while len(stack) > 1 and elements[stack[-1]].tag in CLOSES.get(tag, ()):
            stack.pop()
        if tag in EMPTY:
            continue
        above = elements[stack[-1]]
        elements.append(Element(tag, stack[-1], above.depth + 1, _evidence(tag, match[4] or "", above.evidence)))
        stack.append(len(elements) - 1)
    add(html[at:])
    close_run()
    return page


def run_features(page: Page) -> np.ndarray:
    """One row of :data:`FEATURES` numbers for every run of text."""
    for text, owner, linked in zip(page.texts, page.owners, page.linked):
        element = page.elements[owner]
        element.characters += len(text)
        element.linked += linked
        element.runs += 1
        element.paragraphs += element.tag == "p"
    for element in reversed(page.elements[1:]):  # children come after their parents
        above = page.elements[element.parent]
        above.characters += element.characters
        above.linked += element.linked
        above.runs += element.runs
        above.paragraphs += element.paragraphs
    total = max(1, page.elements[0].characters)
    rows = []
    for at, (text, owner, linked) in enumerate(zip(page.texts, page.owners, page.linked)):
        own = page.elements[owner]
        above = page.elements[max(own.parent, 0)]
        rows.append(
            (
                np.log1p(len(text)),
                linked / len(text),
                sum(map(text.count, ".,;:!?")) / len(text),
                own.tag == "p",
                own.tag in ("h1", "h2", "h3", "h4"),
                own.tag in ("li", "td", "th", "dd", "dt"),
                own.depth,
                above.characters / total,
                above.linked / max(1, above.characters),
                np.log1p(above.characters / max(1, above.runs)),
                above.paragraphs,
                np.log1p(above.runs),
                at / len(page.texts),
                own.evidence,
            )
        )
    return np.array(rows, dtype=np.float64).reshape(-1, FEATURES)


def decode_tree(page: Page, odds: np.ndarray) -> list[bool]:
    """Which runs to keep: the likeliest labels in which nothing is kept below a dropped element.

    ``odds`` are the log-odds of each run, weighed by its length. An element is
    dropped as a whole if that is likelier than the best choice inside it.
    """
    gain = np.zeros(len(page.elements))
    for text, owner, odd in zip(page.texts, page.owners, odds):
        gain[owner] += odd * np.log1p(len(text))
    for at in range(len(page.elements) - 1, 0, -1):
        gain[page.elements[at].parent] += max(0.0, gain[at])
    kept = [gain[0] > 0]
    for at in range(1, len(page.elements)):
        kept.append(kept[page.elements[at].parent] and gain[at] > 0)
    return [kept[owner] for owner in page.owners]


@dataclass(frozen=True)
class BoostedTrees:
    """Logistic boosting of regression trees of fixed depth; ``nodes`` are trees of (feature, threshold) by level."""

    base: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 30, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
        """Fit by Newton steps on histograms of each feature's quantiles."""
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in x.T]
        bins = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        base = float(np.log(share / (1 - share)))
        score, trees = np.full(len(y), base), []
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, np.maximum(p * (1 - p), 1e-6)
            leaf = np.zeros(len(y), dtype=np.int64)
            features, cuts = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
            for level in range(depth):
                wide = 2**level
                best = np.zeros(wide)
                for f in range(x.shape[1]):
                    cells = leaf * 32 + bins[f]
                    g = np.cumsum(np.bincount(cells, slope, wide * 32).reshape(wide, 32), axis=1)
                    h = np.cumsum(np.bincount(cells, curve, wide * 32).reshape(wide, 32), axis=1)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                    gain = gain[:, : len(edges[f])]
                    if not gain.shape[1]:
                        continue
                    at = gain.argmax(axis=1)
                    for node in np.flatnonzero(gain[np.arange(wide), at] > best + 1e-9):
                        best[node] = gain[node, at[node]]
                        features[wide - 1 + node], cuts[wide - 1 + node] = f, edges[f][at[node]]
                leaf = leaf * 2 + (x[np.arange(len(y)), features[wide - 1 + leaf]] > cuts[wide - 1 + leaf])
            g, h = np.bincount(leaf, slope, 2**depth), np.bincount(leaf, curve, 2**depth)
            values = rate * g / (h + 1)
            score += values[leaf]
            trees.append((features, cuts, values))
        return cls(base, trees)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        score, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, cuts, values in self.trees:
            leaf = np.zeros(len(x), dtype=np.int64)
            for level in range(int(np.log2(len(values)))):
                node = 2**level - 1 + leaf
                leaf = leaf * 2 + (x[rows, features[node]] > cuts[node])
            score += values[leaf]
        return score


def train_page_model(pages: DataFrame, html: str = "html", most_pages: int = 500) -> BoostedTrees | None:
    """Trees learned from at most ``most_pages`` different pages, chosen by hash, that name their parts.

    Runs inside elements named as main text, or as something else, are the
    examples. Each counts twice more: with its name hidden, so that the trees
    learn what such parts look like on pages that name nothing, and with the
    looks of another run, so that a name outweighs looks. None if the pages
    have no examples of both kinds.
    """
    hashed = pages.where(F.length(html) > 0).select(html, F.xxhash64(html).alias("_hash"))
    last = hashed.select("_hash").distinct().orderBy("_hash").limit(most_pages).agg(F.max("_hash")).first()[0]
    sample = hashed.where(F.col("_hash") <= F.lit(last)).groupBy("_hash").agg(F.first(html)).orderBy("_hash")
    features = [run_features(parse_page(row[1])) for row in sample.toLocalIterator()]
    x = np.concatenate([np.empty((0, FEATURES)), *features])
    x = x[x[:, -1] != 0]
    y = (x[:, -1] > 0).astype(float)
    if len(set(y)) < 2:
        return None
    hidden = x.copy()
    hidden[:, -1] = 0
    dressed = np.random.default_rng(0).permutation(x)
    dressed[:, -1] = x[:, -1]
    return BoostedTrees.fit(np.concatenate([x, hidden, dressed]), np.concatenate([y, y, y]))


def main_texts(htmls: list[str | None], model: BoostedTrees | None) -> list[str]:
    """The main text of each page: kept blocks in page order, one line each."""
    pages = [parse_page(html or "") for html in htmls]
    features = np.concatenate([np.empty((0, FEATURES)), *map(run_features, pages)])
    # without examples to learn from, a run's name decides, and unnamed runs stay
    odds = features[:, -1] + 0.5 if model is None else model.log_odds(features)
    ends = np.cumsum([len(page.texts) for page in pages])
    return [
        "\n".join(text for text, kept in zip(page.texts, decode_tree(page, odds[end - len(page.texts) : end])) if kept)
        for page, end in zip(pages, ends)
    ]


def extract_pages(pages: DataFrame, key: str = "page_id", html: str = "html", url: str = "url") -> DataFrame:
    """``(key, url, text, n_chars)`` for every page.

    Character references are decoded and white space inside a block is one
    space. NULL, empty and textless pages give an empty text; repeated rows are
    each extracted; an empty table gives no rows.
    """
    model = train_page_model(pages, html)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            htmls = batch.column(2)
            texts = [t for at in range(0, len(htmls), 128) for t in main_texts(htmls[at : at + 128].to_pylist(), model)]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], [key, url, "text", "n_chars"])

    rows = pages.select(key, url, html)
    kinds = [rows.schema[c].dataType.simpleString() for c in (key, url)]
    return rows.mapInArrow(extract, f"`{key}` {kinds[0]}, `{url}` {kinds[1]}, text string, n_chars long")
