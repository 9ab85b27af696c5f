"""Main text of web pages by a tree-structured graphical model over their elements.

Every block element is either content or not. Its tag, its names and its share of links speak for one or the other,
and potentials between parent and child carry that evidence through the tree. Sum-product messages, first from the
leaves to the root and then back, give each element's marginal; text of elements that are likelier content is kept.
The weights are trained on labelled pages that a small page grammar writes.
"""

from __future__ import annotations

import html
import random
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderrisk.llm.batches import table_batch, text_slices

# Markup in page order. Elements whose content is no text are one token, up to their end tag or the end of the page.
# A head needs no end tag, so it is not one of them: all that shows no text in it is, and a title ends with its head.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>|<title\b[^>]*>.*?(?:</title\s*>|(?=</head\b|<body\b)|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|select|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Groups of block elements; an element's group is a feature. Other elements run inside a block.
GROUPS = (("html", "body"), ("div", "section", "center", "td", "th", "tr", "table", "tbody", "thead"), ("article", "main"),
          ("nav", "menu"), ("header", "footer"), ("aside", "dialog"), ("form", "fieldset", "button", "label", "legend"),
          ("p", "blockquote", "pre", "figcaption", "figure", "dd", "dt", "dl", "hr", "address", "details", "summary"),
          ("h1", "h2", "h3", "h4", "h5", "h6"), ("ul", "ol", "li"))
GROUP = {tag: i for i, tags in enumerate(GROUPS) for tag in tags}
# An opening tag ends an open element of these, so far as no element of the second set stands between.
ENDS = {"p": ({"p"}, set()), "li": ({"li", "p"}, {"ul", "ol"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
        "td": ({"td", "th", "p"}, {"table"}), "th": ({"td", "th", "p"}, {"table"}), "tr": ({"tr", "td", "th", "p"}, {"table"})}
CONTENT_NAMES = ("article", "content", "post", "entry", "story", "main", "text", "body", "prose")
OTHER_NAMES = ("nav", "menu", "breadcrumb", "header", "masthead", "footer", "copyright", "sidebar", "widget", "ad", "ads", "advert",
               "advertisement", "sponsor", "promo", "banner", "cookie", "consent", "notice", "alert", "popup", "modal", "newsletter",
               "subscribe", "signup", "login", "search", "form", "comment", "comments", "reply", "replies", "discussion", "respond",
               "share", "social", "related", "recommended", "pagination", "pager", "tags", "toolbar", "skip")
WORD = re.compile("[a-z]+")
FEATURES = len(GROUPS) + 9


class OpenElements:
    """The elements around the current place, and for each tag where it is open, so that no search walks through them."""

    def __init__(self, root: int):
        self.elements, self.places = [("", root)], defaultdict(list)

    @property
    def top(self) -> int:
        return self.elements[-1][1]

    def open(self, tag: str, element: int) -> None:
        self.places[tag].append(len(self.elements))
        self.elements.append((tag, element))

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all within it."""
        while len(self.elements) > place:
            self.places[self.elements.pop()[0]].pop()

    def make_way(self, tag: str) -> None:
        """Close what the start of ``tag`` ends."""
        if tag not in ENDS:
            while self.elements[-1][0] == "p":
                self.close(len(self.elements) - 1)
            return
        closes, stops = ENDS[tag]
        stop = max((self.places[t][-1] for t in stops if self.places[t]), default=0)
        inside = [self.places[t][bisect_right(self.places[t], stop)] for t in closes if self.places[t] and self.places[t][-1] > stop]
        if inside:
            self.close(min(inside))


@dataclass
class Elements:
    """Block elements of one or more pages, and their pieces of text, in page order."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    group: list[int] = field(default_factory=list)
    names: list[int] = field(default_factory=list)  # 1: a content name, 2: another telling name, 3: both
    attributes: list[str] = field(default_factory=list)
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links

    def read(self, page: str) -> None:
        """Add a page under a root of its own; unclosed and misplaced tags are taken as browsers take them."""
        self._open(-1, 0, 0, "")
        stack, text, linked, in_link, last = OpenElements(len(self.parent) - 1), [], 0, False, 0
        for found in MARKUP.finditer(page):
            if found.start() > last:
                text.append(page[last:found.start()])
                linked += in_link * (found.start() - last)
            last = found.end()
            tag = (found[3] or "").lower()
            if tag == "a":
                in_link = not found[2]
            elif tag == "br":
                text.append(" ")
            if tag not in GROUP:
                continue
            self._flush(stack.top, text, linked)
            text, linked = [], 0
            if found[2]:
                if stack.places[tag]:
                    stack.close(stack.places[tag][-1])
                continue
            stack.make_way(tag)
            if tag != "hr":
                self._open(stack.top, len(stack.elements), GROUP[tag], found[4])
                stack.open(tag, len(self.parent) - 1)
        text.append(page[last:])
        self._flush(stack.top, text, linked + in_link * (len(page) - last))

    def _open(self, parent: int, depth: int, group: int, attributes: str) -> None:
        words = {w for m in NAMES.finditer(attributes) for w in WORD.findall((m[1] or m[2] or m[3] or "").lower())} if attributes else ()
        self.parent.append(parent)
        self.depth.append(depth)
        self.group.append(group)
        self.names.append(any(w in CONTENT_NAMES for w in words) + 2 * any(w in OTHER_NAMES for w in words))
        self.attributes.append(attributes)

    def _flush(self, element: int, text: list[str], linked: int) -> None:
        if joined := " ".join(html.unescape("".join(text)).split()):
            self.blocks.append((element, joined, min(linked, len(joined))))


@dataclass
class PageModel:
    """Log potentials: of an element by feature (for content), and of child states given the parent's."""

    weights: np.ndarray
    pairs: np.ndarray  # parent state x child state

    def marginals(self, tree: Elements) -> np.ndarray:
        return _sum_product(_features(tree) @ self.weights, self.pairs, *_levels(tree))[0]

    def texts(self, pages: list[str]) -> list[str]:
        """Main text of each page: its content blocks, one a line."""
        tree, first = Elements(), []
        for page in pages:
            first.append(len(tree.blocks))
            tree.read(page)
        keep = self.marginals(tree) >= 0.5
        return ["\n".join(text for element, text, _ in tree.blocks[a:b] if keep[element])
                for a, b in zip(first, [*first[1:], len(tree.blocks)])]


def _levels(tree: Elements) -> tuple[np.ndarray, list[np.ndarray]]:
    """Parents, and the elements of each depth below the roots."""
    depth = np.array(tree.depth)
    order = np.argsort(depth, kind="stable")
    return np.array(tree.parent), np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 1)))[1:]


def _features(tree: Elements) -> np.ndarray:
    n = len(tree.parent)
    parent, levels = _levels(tree)
    element = np.array([b[0] for b in tree.blocks], int)
    chars = np.bincount(element, [len(b[1]) for b in tree.blocks], n)
    links = np.bincount(element, [b[2] for b in tree.blocks], n)
    for level in reversed(levels):  # what stands in an element counts for those around it
        np.add.at(chars, parent[level], chars[level])
        np.add.at(links, parent[level], links[level])
    names, group = np.array(tree.names), np.array(tree.group)
    # Paragraphs and headings directly in the body, which speak for content however short the page is.
    direct = (group[parent] == GROUP["body"]) & np.isin(group, (GROUP["p"], GROUP["h1"]))
    # Elements inside an article, or one with a content name, unless one between them speaks for something else.
    opens, ends = (group == GROUP["article"]) | (names == 1), (names >= 2) | np.isin(group, (GROUP["nav"], GROUP["header"], GROUP["aside"], GROUP["form"]))
    inside = opens & ~ends
    # The same for what stands in menus, comments and the like.
    apart = ends.copy()
    for level in levels:
        inside[level] |= inside[parent[level]] & ~ends[level]
        apart[level] |= apart[parent[level]] & ~opens[level]
    out = np.zeros((n, FEATURES))
    out[np.arange(n), group] = 1
    out[:, len(GROUPS):] = np.stack([np.array(tree.depth) == 0, names == 1, names >= 2, links / np.maximum(chars, 1),
                                     np.minimum(chars, 400) / 400, chars == 0, direct, inside, apart], axis=1)
    return out


def _sum_product(odds: np.ndarray, pairs: np.ndarray, parent: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Marginal of content for every element, and the expected number of each parent-child pair of states."""
    own = np.stack([np.zeros_like(odds), odds], axis=1)
    below, sent = own.copy(), np.zeros_like(own)
    for level in reversed(levels):
        sent[level] = np.logaddexp.reduce(pairs + below[level][:, None, :], axis=2)
        np.add.at(below, parent[level], sent[level])
    belief, counts = below.copy(), np.zeros((2, 2))
    for level in levels:
        above = belief[parent[level]] - sent[level]  # the parent's belief without what this child told it
        joint = above[:, :, None] + pairs + below[level][:, None, :]
        belief[level] = np.logaddexp.reduce(joint, axis=1)
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        counts += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), counts


# Marks content elements in training pages; the model reads no such attribute.
LABEL = "data-main"


def labelled_page(rng: random.Random) -> str:
    """A made-up page whose content elements carry the label attribute."""
    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeiounrstlm", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))).capitalize() + "."

    def element(tag: str, name: str, inner: str, content: bool = False) -> str:
        named = f' {rng.choice(("class", "id"))}="{name}"' if name else ""
        return f"<{tag}{named}{f' {LABEL}' * content}>{inner}</{tag}>"

    def other() -> str:
        items = "".join(f"<li><a href='/'>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 6)))
        inner = rng.choice((f"<ul>{items}</ul>", words(3, 30), f"<p>{words(5, 40)}</p><p>{words(3, 30)}</p>", f"<h3>{words(1, 4)}</h3><p>{words(4, 40)}</p>",
                            f"<label>{words(1, 3)}</label><button>{words(1, 2)}</button>", f"<div><p>{words(5, 40)}</p></div>"))
        tag = rng.choice(("nav", "header", "footer", "aside", "form", "div", "div", "section", "div", "ul"))
        name = rng.choice(OTHER_NAMES) if tag in ("div", "section", "ul") or rng.random() < 0.3 else ""
        return element(tag, rng.choice(("", "site-", "page-")) + name + rng.choice(("", "-box", " wide")) if name else "", inner)

    def piece() -> str:
        kind = rng.random()
        if kind < 0.12:
            return element("h2", "", words(1, 6), True)
        if kind < 0.2:
            return element("ul", "", "".join(element("li", "", words(3, 15), True) for _ in range(3)), True)
        if kind < 0.27:
            return element("div", "", element("p", "", words(5, 50), True), True)
        if kind < 0.3:  # a list of links to sources
            return element("ul", "", "".join(element("li", "", f"<a href='/'>{words(1, 5)}</a>", True) for _ in range(rng.randint(2, 6))), True)
        if kind < 0.33:
            row = lambda: element("tr", "", "".join(element("td", "", words(1, 2), True) for _ in range(3)), True)
            return element("table", "", "".join(row() for _ in range(rng.randint(1, 5))), True)
        if kind < 0.45:
            return element("p", "", f"{words(1, 12)} <a href='/'>{words(2, 12)}</a>", True)
        return other() if kind < 0.53 else element(rng.choice(("p", "p", "p", "p", "blockquote", "pre")), "", words(1, 70), True)

    root = rng.choice(("article", "article", "main", "div", "div", "section", "body", "body", "body"))
    name = rng.choice(CONTENT_NAMES) if root in ("div", "section") and rng.random() < 0.5 else ""
    inner = element("h1", "", words(1, 9), True) * (rng.random() < 0.8) + "".join(piece() for _ in range(rng.choice((0, 1, 1, 2, 3, 4, 6, 9))))
    around = ["".join(other() for _ in range(rng.randint(0, 1 if root == "body" else 4))) for _ in range(2)]
    if root == "body":
        return f"<html><body {LABEL}>{around[0]}{inner}{around[1]}</body></html>"
    main = element(root, name, inner, True)
    return f"<html><body>{around[0]}{element('div', '', main) if rng.random() < 0.3 else main}{around[1]}</body></html>"


def train_page_model(pages: int = 400, steps: int = 150, seed: int = 5) -> PageModel:
    """Gradient ascent on the likelihood of the labels of ``pages`` made-up pages."""
    rng, tree = random.Random(seed), Elements()
    for _ in range(pages):
        tree.read(labelled_page(rng))
    truth = np.array([LABEL in a for a in tree.attributes], int)
    features, (parent, levels) = _features(tree), _levels(tree)
    child = np.concatenate(levels)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[parent[child]], truth[child]), 1)
    weights, pairs, speed = np.zeros(FEATURES), np.zeros((2, 2)), [np.zeros(FEATURES), np.zeros((2, 2))]
    for _ in range(steps):
        marginal, counts = _sum_product(features @ weights, pairs, parent, levels)
        speed[0] = 0.9 * speed[0] + features.T @ (truth - marginal) / len(truth) - 1e-4 * weights
        speed[1] = 0.9 * speed[1] + (seen - counts) / len(truth) - 1e-4 * pairs
        weights, pairs = weights + 2.0 * speed[0], pairs + 1.0 * speed[1]
    return PageModel(weights, pairs)


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, and blocks are joined by line
    breaks. A null or empty page, or one without content, has an empty text; repeated rows each get their result, an
    empty table gives none, and other columns are not read.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "html"):
            yield table_batch(schema, rows.column(0), rows.column(1), model.texts([t.decode("utf-8", "replace") for t in texts]))

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
