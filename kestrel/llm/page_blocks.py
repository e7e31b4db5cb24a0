"""Main text of web pages, by a linear-chain conditional random field over leaf blocks.

A page is cut into the blocks of text that no block element divides further. Each block is described by
its enclosing elements and its text; the field scores these features and the change from one block
to the next, and the best sequence of labels is found by Viterbi's algorithm. The weights are
learned from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.labelled_pages import labelled_pages

#: Elements that run on inside a block; all others divide it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no page text.
HIDDEN = frozenset("head iframe noscript object script style svg template textarea title".split())
#: Elements that can stand in a head; any other one ends it.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
RAW = ("script", "style", "textarea", "title", "iframe", "noscript")
#: Elements that end an open one of the same row when they start.
CLOSES = {name: frozenset(ends.split()) for name, ends in {
    "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}.items()}
INLINE_OR_P = INLINE | {"p"}
#: A tag; quotes hide a ``>`` only right behind an equals sign. Nothing is read twice.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""")
#: A tag whose quotes do not matter, for pages with one that never ends.
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
#: Elements nested deeper than this stand beside each other, as in browsers.
DEEPEST = 512
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"\s+")

Block = tuple[str, tuple[str, ...]]


def leaf_blocks(page: str) -> list[Block]:
    """The text of each block, in page order, and its features. Blank blocks are left out.

    Unclosed and stray tags are taken as browsers take them in the common cases: a paragraph ends
    at the next block element, a head at the first text or element of the body, and an end tag
    closes what is open inside its element.
    """
    blocks: list[Block] = []
    path: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = hidden = 0
    tag, last = TAG, page.rfind(">")

    def flush() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append((text, features(text, linked, path)))
        parts.clear()
        linked = 0

    def pop() -> str:
        nonlocal hidden
        name, _ = path.pop()
        opened[name] -= 1
        hidden -= name in HIDDEN
        return name

    def end_head() -> None:
        if path and path[-1][0] == "head":
            pop()

    def add(text: str) -> None:
        nonlocal linked
        if hidden and text.lstrip()[:1] not in ("", "<"):  # "<" starts a tag that could not be read
            end_head()
        if not hidden:
            parts.append(text)
            if opened["a"]:
                linked += len(text)

    while at < len(page):
        start = page.find("<", at, last)
        if start < 0:
            add(page[at:])
            break
        if start > at:
            add(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(page)
            continue
        if page.startswith(("<!", "<?"), start):
            at = page.find(">", start) + 1
            continue
        found = tag.match(page, start)
        if not found and page[start + 1:start + 3].lstrip("/")[:1].isalpha():
            tag = PLAIN_TAG
            found = tag.match(page, start)
        if not found:
            add("<")
            at = start + 1
            continue
        at = found.end()
        name = found[2].lower()
        if found[1]:
            if name not in INLINE:
                flush()
            if opened[name]:
                while pop() != name:
                    pass
            continue
        if name not in IN_HEAD:
            end_head()
        if name == "br":
            add(" ")
        elif name not in INLINE:
            flush()
            while path and path[-1][0] in INLINE_OR_P:
                pop()
            if path and path[-1][0] in CLOSES.get(name, ()):
                pop()
        if name in VOID or found[3].endswith("/") and name not in INLINE:
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if len(path) >= DEEPEST:
            pop()
        marks = tuple(word for m in NAMES.finditer(found[3]) for word in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower()))
        path.append((name, marks))
        opened[name] += 1
        hidden += name in HIDDEN
    flush()
    return blocks


@lru_cache(maxsize=4096)
def path_features(path: tuple[tuple[str, tuple[str, ...]], ...]) -> tuple[str, ...]:
    outer = {f"in {name}" for name, _ in path if name not in INLINE} | {f"mark {word}" for _, marks in path for word in marks}
    own = next((name for name, _ in reversed(path) if name not in INLINE), "none")
    return (*sorted(outer), f"own {own}", "any")


def features(text: str, linked: int, path: list[tuple[str, tuple[str, ...]]]) -> tuple[str, ...]:
    """Ancestor elements and their class words, and a few traits of the text."""
    size = min(4, (text.count(" ") + 1) // 8)
    links = min(4, 5 * linked // max(1, len(text)))
    end = "stop" if text[-1] in ".!?\"'" else "open"
    return (*path_features(tuple(path)), f"words {size}", f"links {links}", f"end {end}")


class BlockField:
    """Weights of a two-label chain: ``states[feature]`` per label, ``steps`` from label to label."""

    def __init__(self, names: dict[str, int], states: np.ndarray, steps: np.ndarray):
        self.names, self.states, self.steps = names, states, steps
        self.lean: dict[str, float] | None = None

    def scores(self, described: list[tuple[str, ...]]) -> np.ndarray:
        known = self.names.get
        return np.array([self.states[[i for f in own if (i := known(f)) is not None]].sum(axis=0) for own in described])

    def decode(self, described: list[tuple[str, ...]]) -> list[int]:
        """The best label sequence: 1 for main text."""
        if not described:
            return []
        if self.lean is None:
            self.lean = dict(zip(self.names, (self.states[:, 1] - self.states[:, 0]).tolist()))
        lean = self.lean.get
        (a0, b0), (a1, b1) = self.steps.tolist()
        first, *rest = (sum(lean(f, 0.0) for f in own) for own in described)
        low, high, back = 0.0, first, []
        for one in rest:  # only the lead of label 1 over label 0 matters
            from_zero, from_one = (low + a0, high + a1), (low + b0, high + b1)
            back.append((from_zero[1] > from_zero[0], from_one[1] > from_one[0]))
            low, high = max(from_zero), max(from_one) + one
        labels = [int(high > low)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]

    def gradient(self, described: list[tuple[str, ...]], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected label and step counts, by forward and backward sums."""
        scores = self.scores(described)
        n = len(scores)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = scores[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.steps, axis=0)
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.steps + scores[i + 1] + behind[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        seen = np.eye(2)[labels]
        steps = np.zeros((2, 2))
        for i in range(1, n):
            steps[labels[i - 1], labels[i]] += 1
            steps -= np.exp(ahead[i - 1][:, None] + self.steps + scores[i] + behind[i] - total)
        return seen - np.exp(ahead + behind - total), steps


def fit_field(pages: list[tuple[str, list[int]]], turns: int = 40, rate: float = 0.3, decay: float = 0.002) -> BlockField:
    """Learn the weights from pages and the labels of their leaf blocks, by likelihood ascent."""
    described = [([own for _, own in leaf_blocks(page)], labels) for page, labels in pages]
    names = {f: i for i, f in enumerate(sorted({f for blocks, _ in described for own in blocks for f in own}))}
    field = BlockField(names, np.zeros((len(names), 2)), np.zeros((2, 2)))
    for _ in range(turns):
        for blocks, labels in described:
            states, steps = field.gradient(blocks, labels)
            field.states *= 1 - decay
            for own, change in zip(blocks, states):
                field.states[[names[f] for f in own]] += rate * change
            field.steps += rate * steps
    return field


@lru_cache(maxsize=1)
def default_field() -> BlockField:
    return fit_field(labelled_pages())


def main_text(page: str | None, field: BlockField) -> str:
    blocks = leaf_blocks(page or "")
    labels = field.decode([own for _, own in blocks])
    return "\n".join(text for (text, _), main in zip(blocks, labels) if main)


def with_main_text(pages: DataFrame, field: BlockField | None = None, source: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; pages without any, and null ones, have ''."""
    field = field or default_field()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield pd.Series([main_text(page, field) for page in sources], dtype=object)

    return pages.withColumn(into, extract(F.col(source)))


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` and its length in characters."""
    return with_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
