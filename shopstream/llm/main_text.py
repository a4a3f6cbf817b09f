"""Main text of web pages, from a tree-structured graphical model.

The block elements of a page and the runs of text between their borders form
a tree.  Every node is either main text or not.  A node's own look (tag, class
names, links, length) speaks for one of the two, and parents and children tend
to agree.  Messages passed up and down the tree combine all that exactly into
each text's probability of being main text.  Both kinds of potentials are
learned from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.example_pages import PAGES
from shopstream.llm.labels import fit_logistic
from shopstream.session import table_path

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul x-main".split())
#: Elements whose content is not markup or not shown; it is passed over up to the end tag.
PASSED = frozenset("script style template noscript iframe textarea title".split())
#: Elements whose text is not part of the page, but which also end with the block that they are in.
HIDDEN = frozenset("svg object select button canvas audio video".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new element of the first kind ends an open one of the second, up to the nearest container.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("ul ol menu dl table".split())

#: Share of its text that must be main text for an element to count as such.
MOSTLY = 0.6
#: Names of elements that are not the article even if they lie within it.
BESIDE = frozenset(
    "ad ads advert advertisement sponsored promo comment comments reply replies discussion share social related "
    "newsletter subscribe cookie notice sidebar menu nav breadcrumb".split())

#: A name ends at white space, a slash or the end of the tag; ``<svg-icon>`` is another element than ``<svg>``.
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in PASSED}
_UNQUOTED = re.compile(r"[^>\"']*")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PARTS = re.compile(r"[a-z]+")


@dataclass
class Tree:
    """Nodes in page order, so that a parent comes before its children."""

    parent: list[int] = field(default_factory=lambda: [-1])
    traits: list[list[str]] = field(default_factory=lambda: [["tag:root"]])
    #: Text of a text node, None for an element.
    text: list[str | None] = field(default_factory=lambda: [None])
    #: Whether a node lies within ``<x-main>``, which only training pages have.
    main: list[bool] = field(default_factory=lambda: [False])
    in_main: bool = False

    def add(self, parent: int, traits: list[str], text: str | None = None) -> int:
        self.parent.append(parent)
        self.traits.append(traits)
        self.text.append(text)
        self.main.append(self.in_main)
        return len(self.parent) - 1


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Markup of a page from left to right: start, end, whether it is an end tag, name, attributes.

    Comments and declarations have no name.  A ``<`` that begins no markup is
    text.  No part of a page is searched twice for an end that is not there.
    """
    at, plain_until = 0, 0
    missing: dict[str, int] = {}

    def find(what: str, start: int) -> int:
        if start >= missing.get(what, len(page) + 1):
            return -1
        found = page.find(what, start)
        if found < 0:
            missing[what] = start
        return found

    while (at := page.find("<", at)) >= 0:
        if page.startswith("<!--", at):
            end = find("-->", at + 4)
            end = end + 3 if end >= 0 else len(page)
            yield at, end, False, "", ""
            at = end
            continue
        tag = _TAG.match(page, at)
        if not tag:
            end = find(">", at) + 1 if page[at + 1:at + 2] in ("!", "?") else 0
            if end:
                yield at, end, False, "", ""
            at = end or at + 1
            continue
        end = tag.end()
        if at < plain_until:
            end = find(">", end)
        else:
            while (end := _UNQUOTED.match(page, end).end()) < len(page) and page[end] != ">":
                closing = find(page[end], end + 1)
                if closing < 0:
                    # A quote that never ends: tags up to here end at the next ``>``.
                    plain_until = end
                    end = find(">", tag.end())
                    break
                end = closing + 1
        if end < 0 or end >= len(page):
            # No tag ends after this one, so the rest is text.
            return
        name = tag[2].lower()
        yield at, end + 1, bool(tag[1]), name, page[tag.end():end]
        at = end + 1
        if name in PASSED and not tag[1]:
            closing = _ENDS[name].search(page, at)
            if not closing:
                return
            at = closing.start()


def parse(page: str) -> Tree:
    """Build the tree of blocks and texts, as forgiving as browsers about tags that are not closed."""
    tree = Tree()
    open_tags, open_nodes = ["root"], [0]
    pieces: list[str] = []
    linked = 0
    opened = Counter(open_tags)
    #: Number of open elements when a link or the outermost hidden element began, 0 outside.
    link = hidden = 0
    passing, ends_at = "", 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            links = "all" if 2 * linked > len(text) else "some" if linked else "none"
            size = "short" if len(text) < 25 else "medium" if len(text) < 100 else "long"
            tree.add(open_nodes[-1], [f"links:{links}", f"size:{size}", f"links-size:{links}-{size}",
                                      f"in:{open_tags[-1]}-{links}"], text)
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if not hidden:
            pieces.append(text)
            linked += len(text) if link else 0

    def close(keep: int) -> None:
        """End all open elements but the first ``keep``."""
        nonlocal link, hidden
        if hidden and keep <= hidden:
            hidden = 0
        if link > keep:
            link = 0
        opened.subtract(open_tags[keep:])
        del open_tags[keep:], open_nodes[keep:]

    for start, end, closes, name, attributes in tags(page):
        if passing:
            if closes and name == passing:
                passing, ends_at = "", end
            continue
        if start > ends_at:
            take(page[ends_at:start])
        ends_at = end
        if name in PASSED:
            passing = "" if closes else name
        elif name == "a":
            link = 0 if closes else len(open_tags)
        elif name == "br":
            take(" ")
        elif name == "x-main":
            flush()
            tree.in_main = not closes
        elif closes and opened[name]:
            keep = next(k for k in range(len(open_tags) - 1, 0, -1) if open_tags[k] == name)
            if name in BLOCKS and not (hidden and keep > hidden):
                flush()
            close(keep)
        elif closes or name in EMPTY or name not in BLOCKS and name not in HIDDEN:
            if name in BLOCKS and not hidden:
                flush()
        elif hidden or name in HIDDEN:
            if name == "svg" and attributes.endswith("/"):
                continue
            hidden = hidden or len(open_tags)
            opened[name] += 1
            open_tags.append(name)
            open_nodes.append(open_nodes[-1])
        else:
            flush()
            # A paragraph ends where the next block begins.
            if open_tags[-1] == "p":
                close(len(open_tags) - 1)
            ended = [other for other in ENDED_BY.get(name, ()) if opened[other]]
            for k in range(len(open_tags) - 1, 0, -1) if ended else ():
                if open_tags[k] in ended:
                    close(k)
                    break
                if open_tags[k] in CONTAINERS:
                    break
            named = " ".join(x for groups in _NAMES.findall(attributes) for x in groups).lower() if attributes else ""
            node = tree.add(open_nodes[-1], [f"tag:{name}", *{f"name:{part}" for part in _PARTS.findall(named)}])
            opened[name] += 1
            open_tags.append(name)
            open_nodes.append(node)
    if not passing:
        take(page[ends_at:])
    flush()
    return tree


@dataclass
class TreeModel:
    """Potentials: log odds of each trait, and of a node given its parent's state."""

    constant: dict[bool, float]
    traits: dict[str, float]
    #: Log probability of a child's state (second) given its parent's (first).
    edges: list[list[float]]

    def marginals(self, tree: Tree) -> list[float]:
        """Log odds of being main text for each node, by one pass up the tree and one down."""
        own = []
        for traits, text in zip(tree.traits, tree.text):
            own.append(self.constant[text is not None] + sum(self.traits.get(t, 0.0) for t in traits))
        (e00, e01), (e10, e11) = self.edges
        up = own[:]
        sent = [0.0] * len(own)

        def through(odds: float, a: float, b: float, c: float, d: float) -> float:
            """Log odds that arrive if ``odds`` are sent over an edge with log potentials to 0 (a, b) and to 1 (c, d)."""
            return _log_sum(c, d + odds) - _log_sum(a, b + odds)

        for node in range(len(own) - 1, 0, -1):
            sent[node] = through(up[node], e00, e01, e10, e11)
            up[tree.parent[node]] += sent[node]
        for node in range(1, len(own)):
            parent = tree.parent[node]
            up[node] += through(up[parent] - sent[node], e00, e10, e01, e11)
        return up


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + log(1 + exp(-abs(a - b)))


def train(pages: tuple[str, ...] = PAGES) -> TreeModel:
    """Learn the potentials from pages in which ``<x-main>`` encloses the main text.

    Elements in it whose names say that they are something else, such as
    adverts and comments, are not main text.  A node is main text if more
    than ``MOSTLY`` of its text is.
    """
    nodes: list[tuple[list[str], bool, int, int]] = []
    pairs = np.ones((2, 2))
    labelled: list[tuple[Tree, list[int]]] = []
    for page in pages:
        tree = parse(page)
        besides: set[int] = set()
        letters = np.zeros((len(tree.parent), 2))
        for k in range(1, len(letters)):
            named = any(trait[5:] in BESIDE for trait in tree.traits[k] if trait.startswith("name:"))
            if tree.main[k] and named or tree.parent[k] in besides:
                besides.add(k)
                tree.main[k] = False
        for k in range(len(letters) - 1, 0, -1):
            if tree.text[k] is not None:
                letters[k, int(tree.main[k])] += len(tree.text[k])
            letters[tree.parent[k]] += letters[k]
        state = [int(MOSTLY * (a + b) < b) for a, b in letters]
        labelled.append((tree, state))
        for k in range(1, len(letters)):
            above = state[tree.parent[k]]
            nodes.append((tree.traits[k], tree.text[k] is not None, state[k], above))
            pairs[above, state[k]] += 1
    names = sorted({t for traits, *_ in nodes for t in traits})
    column = {t: k for k, t in enumerate(names)}
    x = np.zeros((len(nodes), len(names) + 1))
    for row, (traits, is_text, *_) in enumerate(nodes):
        x[row, [column[t] for t in traits]] = 1
        x[row, -1] = is_text
    # Pages that were not seen may mix more than these, so no transition is ruled out.
    edges = np.log(0.95 * pairs / pairs.sum(axis=1, keepdims=True) + 0.025)
    own, above = np.array([n[2:] for n in nodes]).T
    # What the parent's state says already is left to the edges.
    weights = fit_logistic(x, own.astype(float), penalty=0.01, known=edges[above, 1] - edges[above, 0])
    model = TreeModel({False: float(weights[0]), True: float(weights[0] + weights[-1])},
                      dict(zip(names, weights[1:-1].tolist())), edges.tolist())
    refine(model, labelled)
    return model


def refine(model: TreeModel, labelled: list[tuple[Tree, list[int]]], rounds: int = 40, rate: float = 0.3) -> None:
    """Raise the likelihood of whole trees: a trait's gradient is what its nodes' states exceed their marginals by."""
    seen: dict[str, float] = {}
    for _ in range(rounds):
        for tree, state in labelled:
            errors: dict[str, float] = {}
            for traits, right, odds in zip(tree.traits, state, model.marginals(tree)):
                missing = right - 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
                if abs(missing) > 0.01:
                    for trait in traits:
                        errors[trait] = errors.get(trait, 0.0) + missing
            for trait, error in errors.items():
                seen[trait] = seen.get(trait, 1.0) + error * error
                model.traits[trait] = model.traits.get(trait, 0.0) + rate * error / seen[trait] ** 0.5


def marked(page: str | None) -> str | None:
    """A page whose own markup tells its main text, a single article, in the form that ``train`` takes."""
    page = page or ""
    opened, closed = re.findall(r"<article\b[^>]*>", page, re.I), re.findall(r"</article\s*>", page, re.I)
    if len(opened) != 1 or len(closed) != 1 or page.find(opened[0]) > page.find(closed[0]):
        return None
    return page.replace(opened[0], "<x-main>" + opened[0]).replace(closed[0], closed[0] + "</x-main>")


def main_text(page: str | None, model: TreeModel) -> str:
    """Texts that are main text more likely than not, one line for each block."""
    tree = parse(page or "")
    return "\n".join(text for text, odds in zip(tree.text, model.marginals(tree)) if text is not None and odds >= 0)


def sampled_pages(pages: DataFrame, id_col: str, wanted: int) -> DataFrame:
    """About ``wanted`` of the pages, chosen by a hash of their id, however many there are."""
    share = min(1.0, wanted / max(pages.count(), 1))
    return pages.where(F.xxhash64(id_col) <= min(int(share * (1 << 64)) - (1 << 63), (1 << 63) - 1))


def train_on(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", training_pages: int = 60) -> TreeModel:
    """Learn from the example pages and about ``training_pages`` of the given ones that mark their article.

    The pages are chosen by a hash of their id.  The examples count three times,
    because they show kinds of elements that the others may lack.
    """
    chosen = sampled_pages(pages, id_col, training_pages).select(html_col)
    own = [page for page in (marked(row[0]) for row in chosen.collect()) if page]
    return train(PAGES * 3 + tuple(own))


def extract_main_text(pages: DataFrame, html_col: str = "html", model: TreeModel | None = None) -> DataFrame:
    """Replace the column ``html_col`` by ``text`` (main text) and ``n_chars`` (its characters).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds.  A null or empty page, and one
    without main text, gives an empty text.  Columns of ``pages`` named like
    the new ones are replaced.
    """
    model = model or train()

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [main_text(page.as_py(), model) for page in part.column(html_col)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], [*others, "text", "n_chars"])

    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    schema = pages.select(*others).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*others, F.col(html_col)).mapInArrow(extracted, schema)


def main_text_report(spark, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return extract_main_text(pages, model=train_on(pages)).select("page_id", "url", "text", "n_chars")
