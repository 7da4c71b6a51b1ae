"""The main text of web pages, by boosted trees over the elements of each page.

Inline markup belongs to the text around it.  Every other element is a node,
described by its tag, the tokens of its class, id and role, its depth, the
density of text and links below it, its siblings, and the names of what it lies in.  Boosted trees give the odds
that main text lies below a node.  These are decoded for the whole tree at once:
either a node is left out with all that it holds, or its children are decided.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.llm.boosting import Trees, boost
from recontab.llm.page_layouts import MARK, labelled_pages
from recontab.llm.storage import table

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style template noscript head title svg math iframe object select textarea button".split())
RAW = frozenset("script style title textarea iframe noscript".split())
# Elements that a new element of the same kind closes, up to the given ancestors.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Text and all other elements close an open head.
IN_HEAD = frozenset("html head title base basefont bgsound link meta style script noscript noframes template".split())
P_SCOPE = frozenset("html table caption td th button object template marquee applet".split())  # a block closes no <p> around these
BOUNDARY = frozenset("html body table ul ol dl div article section main aside nav header footer form blockquote".split())

TAGS = ("p", "div", "article", "main", "section", "nav", "header", "footer", "aside", "ul", "li", "form", "table",
        "h1", "h2", "h3", "blockquote", "pre", "figure")
TOKENS = ("article", "content", "post", "entry", "main", "text", "story", "body", "nav", "navigation", "menu", "breadcrumb",
          "header", "masthead", "banner", "footer", "copyright", "sidebar", "side", "widget", "related", "cookie", "consent",
          "alert", "notice", "popup", "newsletter", "ad", "ads", "advert", "sponsored", "promo", "comment", "comments",
          "discussion", "share", "social", "tags", "author", "contentinfo", "complementary", "search")
MAIN_NAMES = frozenset(("article", "main", *TOKENS[:TOKENS.index("nav")]))  # all other tokens name what surrounds it
AROUND_TAGS = frozenset(("nav", "header", "footer", "aside", "form"))
_TAG, _TOKEN = ({name: k for k, name in enumerate(names)} for names in (TAGS, TOKENS))
_NUMBERS = 16

# Quotes only count where an attribute's value begins, and one that never ends is a character like any other.
_MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*'|[^\s>]*)|[^=>])*+)(?:>|\Z)"""
                     r"""|[!?/][^>]*(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_TOKENS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    tag: str
    attributes: str
    parent: int
    depth: int
    children: list[int] = field(default_factory=list)
    chars: int = 0  # of text below it
    linked: int = 0  # of these, in links
    marks: int = 0  # sentence marks
    texts: int = 0  # pieces of text below it
    place: int = 0  # among its siblings


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """(nodes, blocks) of a page: the block elements, parents first, and runs of
    text in page order, each with the node that holds it.  Missing and stray end
    tags are repaired, and a page may end anywhere."""
    nodes, blocks = [Node("html", "", -1, 0)], []
    stack: list[tuple[str, int]] = [("html", 0)]  # open elements, inline ones too, with their nodes
    names = Counter()  # of open elements
    run: list[str] = []
    links = hidden = at = 0

    def close_run():
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            blocks.append((stack[-1][1], text))

    def add(raw: str):
        if stack[-1][0] == "head" and raw.strip():
            pop()
        if hidden or not raw:
            return
        text = html.unescape(raw) if "&" in raw else raw
        run.append(text)
        node = nodes[stack[-1][1]]
        size = len(text.strip())
        node.chars += size
        node.linked += size if links else 0
        node.marks += text.count(".") + text.count(",")
        node.texts += size > 0

    def pop():
        nonlocal links, hidden
        name, _ = stack[-1]
        if name not in INLINE:
            close_run()
        stack.pop()
        names[name] -= 1
        links -= name == "a"
        hidden -= name in UNSEEN

    while match := _MARKUP.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if match[1]:
            if names[name]:
                while stack[-1][0] != name:
                    pop()
                pop()
            continue
        if name not in IN_HEAD and stack[-1][0] == "head":
            pop()
        if name in CLOSES:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in CLOSES[name]:
                    while len(stack) > k:
                        pop()
                    break
                if stack[k][0] in BOUNDARY:
                    break
        elif name not in INLINE and name not in UNSEEN and names["p"]:
            inner = next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == "p" or stack[k][0] in P_SCOPE)
            while stack[inner:] and stack[inner][0] == "p":
                pop()
        if name == "br":
            add(" ")
        if name in VOID:
            if name not in INLINE:
                close_run()
            continue
        names[name] += 1
        if name in INLINE or name in UNSEEN:
            stack.append((name, stack[-1][1]))
            links += name == "a"
            hidden += name in UNSEEN
        else:
            close_run()
            parent = stack[-1][1]
            nodes.append(Node(name, match[3], parent, nodes[parent].depth + 1, place=len(nodes[parent].children)))
            nodes[parent].children.append(len(nodes) - 1)
            stack.append((name, len(nodes) - 1))
        if name in RAW:
            end = re.compile(rf"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
    add(page[at:])
    while len(stack) > 1:
        pop()
    close_run()
    for node in reversed(nodes[1:]):
        up = nodes[node.parent]
        up.chars, up.linked, up.marks, up.texts = (
            up.chars + node.chars, up.linked + node.linked, up.marks + node.marks, up.texts + node.texts)
    return nodes, blocks


def describe(nodes: list[Node]) -> np.ndarray:
    """The features of each node of a page."""
    x = np.zeros((len(nodes), _NUMBERS + len(TAGS) + len(TOKENS)), np.float32)
    whole = max(1, nodes[0].chars)
    for k, node in enumerate(nodes):
        up = nodes[node.parent] if k else node
        siblings = max(1, len(up.children))
        place = node.place / siblings if k else 0.5
        x[k, :_NUMBERS - 4] = (node.chars, node.linked / max(1, node.chars), node.chars / max(1, node.texts),
                           node.marks / max(1, node.chars), node.depth, len(node.children), node.texts, place, siblings,
                           node.chars / whole, node.chars / max(1, up.chars), (up.chars - node.chars) / siblings)
        if k:  # what the elements around it are named
            x[k, _NUMBERS - 4:_NUMBERS - 2] = x[node.parent, _NUMBERS - 4:_NUMBERS - 2] + x[node.parent, _NUMBERS - 2:_NUMBERS]
        if node.tag in _TAG:
            x[k, _NUMBERS + _TAG[node.tag]] = 1
        x[k, _NUMBERS - 2:_NUMBERS] = node.tag in MAIN_NAMES, node.tag in AROUND_TAGS
        for names in _NAMES.findall(node.attributes) if node.attributes else ():
            for token in _TOKENS.findall(names):
                if (t := _TOKEN.get(token.lower())) is not None:
                    x[k, _NUMBERS + len(TAGS) + t] = 1
                    x[k, _NUMBERS - 1 - (TOKENS[t] in MAIN_NAMES)] += 1
    return x


def decide(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """Which nodes are kept in the likeliest consistent choice."""
    kept_gain = odds.tolist()  # of keeping a node, with the best choice below it, over leaving all out
    for k in range(len(nodes) - 1, 0, -1):
        kept_gain[nodes[k].parent] += max(0.0, kept_gain[k])
    kept = [True] * len(nodes)
    for k in range(1, len(nodes)):
        kept[k] = kept[nodes[k].parent] and kept_gain[k] > 0
    return kept


@lru_cache(maxsize=1)
def trained_trees() -> Trees:
    """Trees fitted to the made-up layouts."""
    rows, labels = [], []
    for page in labelled_pages():
        nodes, _ = parse(page)
        main = [MARK in n.attributes for n in nodes]
        for k in range(len(nodes) - 1, 0, -1):
            main[nodes[k].parent] |= main[k]
        rows.append(describe(nodes))
        labels += main
    return boost(np.concatenate(rows), np.array(labels, float))


def extract(pages: list[str | None], trees: Trees) -> list[str]:
    """The main text of each page: its blocks joined by line breaks."""
    parsed = [parse(page or "") for page in pages]
    odds = trees.log_odds(np.concatenate([describe(nodes) for nodes, _ in parsed])) if parsed else np.zeros(0)
    out, at = [], 0
    for nodes, blocks in parsed:
        kept = decide(nodes, odds[at:at + len(nodes)])
        at += len(nodes)
        out.append("\n".join(text for node, text in blocks if kept[node]))
    return out


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of pages (page_id, url, html).  Null and empty pages,
    and pages without main text, have an empty text.  Repeated rows stay, other columns are
    not read, and an empty table gives an empty result."""
    trees = trained_trees()

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                yield pa.record_batch([*part.columns[:2], pa.array(extract(part.column(2).to_pylist(), trees), pa.string())],
                                      ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return extract_pages(table(spark, base, "pages", "page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
