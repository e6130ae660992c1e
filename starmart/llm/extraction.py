"""Main text of web pages, by boosted trees over the nodes of the page.

A page is parsed to a tree of block elements.  Boosted trees give each node
the odds of belonging to the article, from its subtree's text and link
density, the words in its tag, class and id, its depth and its siblings.  The
labels are then chosen for the whole tree at once: what lies inside a dropped
node is dropped too, and a node changes sides only for good evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import boosting
from .page_samples import MAIN, REGIONS, WRAPPERS, PageGrammar

# Elements that do not begin a new block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr "
                   "annotation math mfrac mi mn mo mover mroot mrow ms mspace msqrt msub msubsup msup mtext munder semantics".split())
# Elements whose content is never text of the page.
HIDDEN = frozenset("script style template textarea title noscript iframe object svg select button head annotation".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an open element of the same group ends.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}
_SCOPES = frozenset("ul ol dl table body html article section div main aside".split())
# A quote begins a quoted value only after an equals sign; one that is never
# closed is part of an unquoted value, which ends at white space.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"
                    r"((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*)|[^>=])*+)>", re.S)
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in
        ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_LABEL = re.compile(r'data-main="([01])"')

_GROUPS = [*(names for _, names in REGIONS.values()), MAIN[1], WRAPPERS]
_TAGS = ["article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "li", "p", "table",
         "h1", "h2", "blockquote", "body"]
#: Evidence (in log odds) that a node must bring to differ from its parent.
TURN = 0.5


class Node:
    """A block element: where it hangs, its text runs and its counts."""

    __slots__ = ("tag", "parent", "depth", "names", "label", "chars", "linked", "marks", "elements", "children", "place")

    def __init__(self, tag: str, parent: int, depth: int, names: str, label: int | None, place: int):
        self.tag, self.parent, self.depth, self.names, self.label, self.place = tag, parent, depth, names, label, place
        self.chars = self.linked = self.marks = self.elements = self.children = 0


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in page order, and runs of text with the element each
    belongs to; None ends a block."""
    nodes, runs = [Node("html", -1, 0, "", None, 0)], []
    stack, links, hidden, at = [("html", 0)], 0, 0, 0

    def text(piece: str) -> None:
        if hidden or not piece:
            return
        owner = stack[-1][1]
        runs.append((owner, piece))
        size = len(piece) - piece.count(" ")
        nodes[owner].chars += size
        nodes[owner].linked += size * (links > 0)
        nodes[owner].marks += piece.count(".") + piece.count(",")

    def close(depth: int) -> None:
        nonlocal links, hidden
        while len(stack) > depth:
            name, owner = stack.pop()
            links -= name == "a"
            hidden -= name in HIDDEN
            if name not in INLINE:
                runs.append((owner, None))

    while found := _TOKEN.search(html, at):
        text(html[at:found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    close(depth)
                    break
                if name in INLINE and stack[depth][0] not in INLINE:
                    break
            continue
        if name in _RAW:
            end = _RAW[name].search(html, at)
            at = end.end() if end else len(html)
            continue
        if name == "br":
            text(" ")
        if name in INLINE:
            nodes[stack[-1][1]].elements += 1
            if name not in VOID:
                links += name == "a"
                hidden += name in HIDDEN
                stack.append((name, stack[-1][1]))
            continue
        ends = _ENDS.get(name, ("p", "h1", "h2", "h3", "h4", "h5", "h6") if name != "span" else ())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in ends:
                close(depth)
                break
            if stack[depth][0] in _SCOPES:
                break
        owner = stack[-1][1]
        runs.append((owner, None))
        if name in VOID:
            continue
        attributes = found[3]
        names = " ".join(_NAMES.findall(attributes)).lower() if attributes else ""
        label = _LABEL.search(attributes) if attributes else None
        nodes.append(Node(name, owner, nodes[owner].depth + 1, names, int(label[1]) if label else nodes[owner].label,
                          nodes[owner].children))
        nodes[owner].children += 1
        stack.append((name, len(nodes) - 1))
        hidden += name in HIDDEN
    text(html[at:])
    return nodes, runs


@cache
def _name_features(names: str) -> tuple[int, ...]:
    """For each group of region names, how many occur in an element's names."""
    words = set(re.split(r"[^a-z]+", names))
    return tuple(len(words & set(re.split(r"[^a-z]+", group))) for group in _GROUPS)


@cache
def _tag_features(tag: str) -> tuple[int, ...]:
    return tuple(int(tag == known) for known in _TAGS)


def features(nodes: list[Node]) -> np.ndarray:
    """One row for each node: its own traits, its subtree's, and those of its
    parent and siblings."""
    parent = np.array([max(node.parent, 0) for node in nodes])
    counts = np.array([(node.chars, node.linked, node.marks, node.elements + 1, 1) for node in nodes], float)
    whole = counts.copy()
    for i in range(len(nodes) - 1, 0, -1):
        whole[parent[i]] += whole[i]
    shape = np.array([(node.depth, node.place, node.children) for node in nodes], float)
    names = np.array([_tag_features(node.tag) + _name_features(node.names) for node in nodes], float)
    inherited = names.copy()
    for i in range(1, len(nodes)):
        inherited[i] = np.maximum(inherited[i], inherited[parent[i]])
    chars, linked, marks, elements, blocks = whole.T
    density = np.stack([np.log1p(chars), linked / np.maximum(chars, 1), marks / np.maximum(chars, 1) * 100,
                        np.log1p(chars / elements), np.log1p(chars / blocks), np.log1p(blocks)], axis=1)
    share = chars / np.maximum(chars[parent], 1)
    page = chars / max(chars[0], 1)
    after = np.arange(len(nodes)) / len(nodes)
    siblings = shape[parent, 2]
    return np.concatenate([density, density[parent], shape, np.stack([share, page, after, siblings], axis=1), names,
                           inherited[parent]], axis=1)


def decode(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """The most likely labels of all nodes, none kept inside a dropped one."""
    keep, drop, stay = odds.astype(float).tolist(), [0.0] * len(nodes), [False] * len(nodes)
    parents = [node.parent for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        stay[i] = keep[i] > drop[i] - TURN
        keep[parents[i]] += keep[i] if stay[i] else drop[i] - TURN
    labels = np.zeros(len(nodes), bool)
    labels[0] = True
    for i in range(1, len(nodes)):
        labels[i] = labels[parents[i]] and stay[i]
    return labels


def blocks(runs: list[tuple[int, str | None]], labels: np.ndarray) -> str:
    """The text of kept nodes: one line per block, blank lines between."""
    found, parts = [], []
    for owner, piece in [*runs, (0, None)]:
        if piece is None:
            if parts:
                found.append(" ".join(unescape("".join(parts)).split()))
                parts = []
        elif labels[owner]:
            parts.append(piece)
    return "\n\n".join(block for block in found if block)


def train_extractor(pages: int = 1500, seed: int = 11) -> boosting.BoostedTrees:
    """Boosted trees fitted to made pages whose article is known."""
    grammar, rows, labels = PageGrammar(seed), [], []
    for _ in range(pages):
        nodes, _ = parse(grammar.page())
        known = np.array([node.label is not None for node in nodes])
        rows.append(features(nodes)[known])
        labels += [node.label for node in nodes if node.label is not None]
    return boosting.fit(np.concatenate(rows), np.array(labels, float))


def main_texts(pages: list[str | None], model: boosting.BoostedTrees) -> list[str]:
    """The main text of each page; null and pages without text give ""."""
    parsed = [parse(page or "") for page in pages]
    if not parsed:
        return []
    odds = model.log_odds(np.concatenate([features(nodes) for nodes, _ in parsed]))
    ends = np.cumsum([len(nodes) for nodes, _ in parsed])
    texts = []
    for (nodes, runs), end in zip(parsed, ends):
        own = odds[end - len(nodes):end].copy()
        # Elements around the article are neither in nor out of it.
        wraps = [i for i, node in enumerate(nodes) if node.tag in ("html", "body")]
        own[wraps] = 0
        texts.append(blocks(runs, decode(nodes, own)))
    return texts


def extract_main_text(pages: DataFrame, model: boosting.BoostedTrees | None = None) -> DataFrame:
    """(page_id, url, text) of every page (page_id, url, html).

    Character references are decoded and white space within a block becomes
    one space; blocks follow in page order with a blank line between.  A null
    or empty html gives an empty text; repeated rows give repeated results.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train_extractor())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = main_texts(part.column(2).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string")
