"""Extract a page's main text with a tree-structured graphical model.

Every element of the page is a node that is content or not. A node's own features and its
parent's state speak for either; sum-product messages pass up the tree and down again,
and text is kept where the resulting marginal favours content. All potentials are counted on
labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.labelled_pages import LABELLED_PAGES

#: Elements whose text is never shown as prose.
SILENT = {"head", "script", "style", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button"}
#: Elements that can stand in a head; any other ends it, as text does, if it is still open.
IN_HEAD = {"head", "title", "base", "link", "meta", "style", "script", "noscript", "template"}
#: Elements that run on within a line; all others start a block of their own.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img input ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An element of the first kind ends where one of the second opens, if it is still open.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}


@dataclass(slots=True)
class Node:
    """An element, or a block of text when ``text`` is set. ``parent`` is a place in the list."""

    parent: int
    features: list[str]
    text: str | None = None
    label: int | None = None

    @property
    def kind(self) -> int:
        """0 for a plain element, 1 for one with a class, id or role, which more often departs from its parent, 2 for text."""
        return 2 if self.text is not None else int(self.features[0].startswith("named:"))


def _hints(attributes: dict[str, str | None]) -> set[str]:
    """The words of an element's class, id and role, without a plural s."""
    given = " ".join(attributes.get(k) or "" for k in ("class", "id", "role"))
    parts = re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", given).lower())
    return {f"hint:{part.removesuffix('s')}" for part in parts}


class PageTree(HTMLParser):
    """Builds the list of nodes, parents before children and text in page order. Unclosed and
    stray tags are taken as browsers do in the common cases; character references are
    decoded and white space inside a block becomes one space."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, ["tag:page"], label=0)]
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.silent: list[str] = []
        self.words: list[str] = []
        self.linked = self.shown = 0
        self.in_link = False
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            links = "some" if 4 * self.linked < self.shown else "most"
            length = "long" if len(text) >= 160 else "short"
            parent = self.open[-1][1]
            self.nodes.append(Node(parent, [f"links:{links}", f"length:{length}"], text, self.nodes[parent].label))
        self.words, self.linked, self.shown = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        if self.silent == ["head"] and tag not in IN_HEAD:
            self.silent.clear()
        if tag == "br":
            self.words.append(" ")
        if self.silent or tag in SILENT:
            if tag not in VOID:
                self.silent.append(tag)
            return
        if tag in INLINE or tag in VOID and tag != "hr":
            return
        self._end_block()
        if tag == "body" and any(t == "body" for t, _ in self.open):
            return
        while self.open[-1][0] == "p" or tag in CLOSED_BY.get(self.open[-1][0], ()):
            self.open.pop()
        if tag == "hr":
            return
        parent, given = self.open[-1][1], dict(attrs)
        label = 1 if "keep" in given else 0 if "drop" in given else self.nodes[parent].label
        hints = _hints(given) if given else set()
        # An article as such is content, one with a class may be a comment.
        self.nodes.append(Node(parent, [f"named:{tag}" if hints else f"tag:{tag}", *hints], label=label))
        self.open.append((tag, len(self.nodes) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.silent:
            if tag in self.silent:
                while self.silent.pop() != tag:
                    pass
            elif tag in ("body", "html"):
                self.silent.clear()
            return
        if tag in INLINE or tag in VOID:
            return
        self._end_block()
        if any(t == tag for t, _ in self.open[1:]):
            while self.open.pop()[0] != tag:
                pass

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` of any kind as browsers do, as a comment."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent.clear()
        if not self.silent:
            self.words.append(data)
            self.shown += len(data)
            if self.in_link:
                self.linked += len(data)


@dataclass
class ContentModel:
    """Potentials as probabilities for the states not content (0) and content (1)."""

    step: list[list[list[float]]]  # kind of node, parent's state, own state
    features: dict[str, tuple[float, float]] = field(default_factory=dict)

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of content for every node, by one pass of messages up and one down."""
        own = []
        for node in nodes:
            out, within = 1.0, 1.0
            for f in node.features:
                p = self.features.get(f)
                if p:
                    out, within = out * p[0], within * p[1]
            own.append([out / (out + within), within / (out + within)])
        own[0] = [1.0, 0.0]
        belief, up = [list(x) for x in own], [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            (a, b), (c, d) = self.step[nodes[i].kind]
            x, y = belief[i]
            m0, m1 = a * x + b * y, c * x + d * y
            up[i] = (m0 / (m0 + m1), m1 / (m0 + m1))
            above = belief[nodes[i].parent]
            x, y = above[0] * up[i][0], above[1] * up[i][1]
            above[0], above[1] = x / (x + y), y / (x + y)
        for i in range(1, len(nodes)):
            (a, b), (c, d) = self.step[nodes[i].kind]
            # What the parent knows without this child's own message.
            x, y = belief[nodes[i].parent]
            x, y = x / up[i][0], y / up[i][1]
            m0, m1 = a * x + c * y, b * x + d * y
            x, y = belief[i][0] * m0, belief[i][1] * m1
            belief[i] = [x / (x + y), y / (x + y)]
        return [b[1] for b in belief]


def train(pages: Iterable[str]) -> ContentModel:
    """Count the potentials on pages whose elements are marked ``keep`` and ``drop``."""
    steps, seen, total = Counter(), Counter(), Counter()
    for page in pages:
        nodes = PageTree(page).nodes
        for node in nodes[1:]:
            steps[node.kind, nodes[node.parent].label, node.label] += 1
            for f in node.features:
                seen[f, node.label] += 1
            total[node.label] += 1
    share = lambda kind, p, s: (steps[kind, p, s] + 0.1) / (steps[kind, p, 0] + steps[kind, p, 1] + 0.2)
    step = [[[share(kind, p, s) for s in (0, 1)] for p in (0, 1)] for kind in range(3)]
    rate = lambda f, s: (seen[f, s] + 0.2) / (total[s] + 0.4)
    return ContentModel(step, {f: (rate(f, 0), rate(f, 1)) for f, _ in seen})


def main_text(html: str | None, model: ContentModel) -> str:
    """The page's content blocks in page order, one per line."""
    nodes = PageTree(html).nodes if html else []
    if len(nodes) < 2:
        return ""
    return "\n".join(n.text for n, p in zip(nodes, model.marginals(nodes)) if n.text and p >= 0.5)


def extract_main_text(pages: DataFrame, labelled: Iterable[str] = LABELLED_PAGES) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page of ``pages(page_id, url, html)``.

    The text is empty for a null or empty page and for one without content; ``n_chars`` is
    its length in code points.
    """
    model = train(labelled)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), model) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return (
        pages.select("page_id", "url", "html")
        .mapInArrow(extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
