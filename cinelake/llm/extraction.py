"""Main text of web pages by a graphical model on the tree of page elements.

Each block element is main text or not. What it looks like (its tag, class names, length,
share of links) speaks for one or the other, and a potential between parent and child says
how often they agree, so a short paragraph counts as text inside an article. Sum-product
messages, passed from the leaves to the root and back, give every element's exact marginal
probability. Weights are fitted to labelled pages: the gradient is what the labels show less
what the marginals expect.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.labelled_pages import PAGES
from cinelake.llm.rows import bounded_batches

#: Elements that stay within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag, and those whose content is no text of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg select".split())
#: Elements that end an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}

#: A quote opens a value after an equals sign only, so that a stray one swallows no text.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?""", re.S
)
#: A slash that ends an attribute without quotes, and so does not close its tag.
_VALUE_SLASH = re.compile(r"""=\s*[^\s"'>]*/$""")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_KEEP = re.compile(r"""\sdata-keep(?:="(\w+)")?""")


@dataclass
class Element:
    """A block element; ``parent`` is its place in the page's list of elements."""

    tag: str
    attributes: str
    parent: int
    characters: int = 0
    linked: int = 0


@dataclass
class Page:
    """Elements, parents first, and text as (element, pieces) in page order."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", "", -1)])
    texts: list[tuple[int, list[str]]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Reads a page leniently: end tags may be missing, stray ones are ignored."""
    page = Page()
    stack, links, at, fresh = [0], 0, 0, True

    def add(text: str) -> None:
        nonlocal fresh
        if text:
            if fresh or page.texts[-1][0] != stack[-1]:
                page.texts.append((stack[-1], []))
                fresh = False
            page.texts[-1][1].append(text)
            length = len(text.strip())
            page.elements[stack[-1]].characters += length
            page.elements[stack[-1]].linked += length if links else 0

    while found := _TAG.search(source, at):
        add(source[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "svg" and attributes.endswith("/") and not _VALUE_SLASH.search(attributes):
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                add(" ")
        elif tag in VOID:
            fresh = True
        else:
            fresh, links = True, 0
            if closing:
                for depth in range(len(stack) - 1, 0, -1):
                    if page.elements[stack[depth]].tag == tag:
                        del stack[depth:]
                        break
            else:
                top = page.elements[stack[-1]].tag
                if top == "p" or top in SIBLINGS.get(tag, ()):
                    stack.pop()
                page.elements.append(Element(tag, attributes, stack[-1]))
                stack.append(len(page.elements) - 1)
    add(source[at:])
    return page


@lru_cache(maxsize=1 << 14)
def _looks(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower()
    return "bias", f"<{tag}>", *sorted(set(re.findall(r"[a-z]+", names)))


def features(element: Element) -> tuple[str, ...]:
    """What an element looks like, as names of weights."""
    size = "none" if not element.characters else "short" if element.characters < 60 else "long"
    linked = "linked" if 2 * element.linked > element.characters else "plain"
    return *_looks(element.tag, element.attributes), f"size {size}", f"text {linked}"


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def marginals(page: Page, weights: dict[str, float]) -> tuple[list[float], list[float]]:
    """Each element's probability of being main text, and of agreeing with its parent.

    Messages are log-odds factors in their two states. Upward ones gather what lies below an
    element, downward ones all the rest.
    """
    elements, agree = page.elements, weights.get("agree", 0.0)
    own = [sum(weights.get(name, 0.0) for name in features(element)) for element in elements]
    # Log-odds of the part of the tree at and below each element.
    below, up = own[:], [0.0] * len(own)

    def passed(odds: float) -> float:
        return _log_sum(agree + odds, 0.0) - _log_sum(odds, agree)

    for i in range(len(elements) - 1, 0, -1):
        up[i] = passed(below[i])
        below[elements[i].parent] += up[i]
    total, same = below[:], [1.0] * len(own)
    for i in range(1, len(elements)):
        above = total[elements[i].parent] - up[i]
        total[i] = below[i] + passed(above)
        together = _log_sum(agree + above + below[i], agree)
        same[i] = math.exp(together - _log_sum(together, _log_sum(above, below[i])))
    return [0.5 + 0.5 * math.tanh(odds / 2) for odds in total], same


def _labels(page: Page) -> list[int]:
    labels: list[int] = []
    for element in page.elements:
        mark = _KEEP.search(element.attributes)
        labels.append(int(mark[1] != "no") if mark else labels[element.parent] if element.parent >= 0 else 0)
    return labels


def train(labelled: Iterable[str], rounds: int = 150, step: float = 0.3, penalty: float = 0.01) -> dict[str, float]:
    """Weights fitted to pages that are marked as in :mod:`labelled_pages`."""
    pages = [parse(source) for source in labelled]
    examples = [(page, _labels(page), [features(element) for element in page.elements]) for page in pages]
    weights: dict[str, float] = {}
    for _ in range(rounds):
        slope: dict[str, float] = {}
        for page, labels, looks in examples:
            chance, same = marginals(page, weights)
            for i, element in enumerate(page.elements):
                for name in looks[i]:
                    slope[name] = slope.get(name, 0.0) + labels[i] - chance[i]
                if i:
                    slope["agree"] = slope.get("agree", 0.0) + (labels[i] == labels[element.parent]) - same[i]
        for name, rise in slope.items():
            weights[name] = weights.get(name, 0.0) + step * (rise / len(pages) - penalty * weights.get(name, 0.0))
    return weights


def main_text(source: str, weights: dict[str, float]) -> str:
    """Blocks of main text, one to a line; white space within a block becomes one space."""
    page = parse(source)
    chance, _ = marginals(page, weights)
    blocks = (" ".join(html.unescape("".join(pieces)).split()) for i, pieces in page.texts if chance[i] >= 0.5)
    return "\n".join(block for block in blocks if block)


def extract_pages(
    pages: DataFrame, labelled: Iterable[str] = PAGES, key: str = "page_id", url: str = "url", source: str = "html"
) -> DataFrame:
    """Main text of every row of ``pages``.

    ``labelled`` holds the pages to train on. Returns ``key``, ``url``, ``text`` (empty if
    there is none, as for null and empty pages) and ``n_chars``. Repeated rows each get a
    row; other columns are left out.
    """
    bounded_batches(pages.sparkSession)
    weights = train(labelled)

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sources in batches:
            yield pa.array([main_text(source.as_py() or "", weights) for source in sources], pa.string())

    return pages.select(key, url, extracted(F.col(source)).alias("text")).select(
        key, url, "text", F.length("text").cast("long").alias("n_chars")
    )
