"""Main text of web pages by a linear-chain conditional random field over their blocks.

A page is read into its leaf blocks: runs of text between tags that break lines.
Each has features of its text and of the tags around it. The field scores every
block as main text or not, and every pair of neighbours, and Viterbi picks the
best labelling of the page as a whole. It is trained on labelled pages by the
gradient of their likelihood.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from math import exp, log1p, sqrt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from postflow.llm.layouts import labelled_page

TAG = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][a-zA-Z0-9:-]*)|[!?])")
ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
"""The rest of a tag. A quote opens a value only right after ``=``, and only if it is closed; all others are characters."""
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template title textarea select noscript svg iframe object head button".split())
RAW = frozenset("script style textarea title iframe".split())
IN_HEAD = frozenset("base basefont bgsound html link meta noframes noscript script style template title".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


@dataclass
class Block:
    text: str
    features: tuple[str, ...]


@lru_cache(10_000)
def tag_features(tag: str, attributes: str) -> tuple[str, ...]:
    """Of an open tag: its name, and the words of its class, id and role."""
    words = {w for m in NAMED.finditer(attributes) for w in NAME.findall(next(filter(None, m.groups()), "").lower())}
    return (f"in:{tag}", *sorted(f"named:{w}" for w in words))


class Markup:
    """The tags of a page, read forward once."""

    def __init__(self, page: str):
        self.page = page
        self.at = 0
        self.quotes = True

    def next(self) -> tuple[str, bool, str, str]:
        """The text before the next tag, whether that is an end tag, its name and its attributes; comments have no name."""
        page, start = self.page, self.at
        found = TAG.search(page, start)
        end = page.find(">", found.end()) if found and not found[1] else -1
        if not found or end < 0 and not found[1]:
            # What looks like a tag but never ends is text.
            self.at = len(page)
            return page[start:], False, "", ""
        text, attributes = page[start : found.start()], page[found.end() : end]
        if found[1]:
            end = page.find("-->", found.start() + 2)
            self.at = end + 3 if end >= 0 else len(page)
            return text, False, "", ""
        if found[3] and self.quotes:
            if rest := ATTRIBUTES.match(page, found.end()):
                attributes, end = rest[1], rest.end() - 1
            else:
                # Every later > is in quotes, so these are no longer read as such.
                self.quotes = False
        self.at = end + 1
        return text, found[2] == "/", (found[3] or "").lower(), attributes

    def skip(self, tag: str) -> None:
        """Go behind the end of an element that holds no markup."""
        found = re.compile(rf"</{tag}\b", re.I).search(self.page, self.at)
        end = self.page.find(">", found.end()) if found else -1
        self.at = end + 1 if end >= 0 else len(self.page)


class OpenTags:
    """The tags open at a point of a page, with running counts of what they have in common, so that deep pages take no longer."""

    def __init__(self, known: frozenset[str] | None):
        self.known = known
        self.tags: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[int] = []
        self.names: Counter[str] = Counter()
        self.features: Counter[str] = Counter()
        self.hidden = 0

    def open(self, tag: str, attributes: str) -> None:
        features = tuple(f for f in tag_features(tag, attributes) if self.known is None or f in self.known)
        if tag not in INLINE:
            self.blocks.append(len(self.tags))
        self.tags.append((tag, features))
        self.names[tag] += 1
        self.features.update(features)
        self.hidden += tag in HIDDEN

    def close(self, depth: int) -> None:
        """Close the tag at ``depth`` and all within."""
        while len(self.tags) > depth:
            tag, features = self.tags.pop()
            self.names[tag] -= 1
            self.hidden -= tag in HIDDEN
            for f in features:
                self.features[f] -= 1
                if not self.features[f]:
                    del self.features[f]
        while self.blocks and self.blocks[-1] >= depth:
            self.blocks.pop()

    def find(self, tag: str) -> int | None:
        """How deep the last such tag is. That of an inline tag counts only within the innermost block."""
        lowest = self.blocks[-1] if tag in INLINE and self.blocks else -1
        if self.names[tag]:
            for depth in range(len(self.tags) - 1, lowest, -1):
                if self.tags[depth][0] == tag:
                    return depth
        return None

    def block(self) -> str:
        """The innermost block."""
        return self.tags[self.blocks[-1]][0] if self.blocks else ""


def read_blocks(page: str | None, known: frozenset[str] | None = None) -> list[Block]:
    """The blocks of a page in order. Scripts, styles, forms' controls and comments hold no text; other broken markup is passed over.

    ``</head>`` may be left out: text, ``<body>`` or any tag that can't stand in a
    head ends it. Of the features of tags, only those in ``known`` are noted, if given.
    """
    markup, opened = Markup(page or ""), OpenTags(known)
    blocks: list[Block] = []
    texts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            links = min(linked / len(text), 1)
            blocks.append(Block(text, (
                "any", f"own:{opened.block()}", f"size:{min(len(text).bit_length(), 10)}", f"links:{round(links * 3)}", f"ends:{text[-1] in '.!?…'}", *sorted(opened.features),
            )))
        texts.clear()
        linked = 0

    while markup.at < len(markup.page):
        text, closing, tag, attributes = markup.next()
        if opened.tags and opened.tags[-1][0] == "head" and text.strip():
            opened.close(len(opened.tags) - 1)
        if text and not opened.hidden:
            texts.append(text)
            if any(name == "a" for name, _ in opened.tags[-4:]):
                linked += len(text)
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag in ("br", "img"):
            texts.append(" ")
        if closing:
            if (depth := opened.find(tag)) is not None:
                opened.close(depth)
            continue
        if opened.hidden and tag not in IN_HEAD and opened.names["head"]:
            depth = next(i for i, (name, _) in enumerate(opened.tags) if name == "head")
            if tag == "body" or depth == len(opened.tags) - 1:
                opened.close(depth)
        if tag in ENDS_PARAGRAPH and opened.block() == "p":
            opened.close(opened.blocks[-1])
        if tag in RAW:
            markup.skip(tag)
        elif tag not in EMPTY and not attributes.endswith("/"):
            opened.open(tag, attributes)
    end_block()
    return blocks


def both(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + log1p(exp(-abs(a - b)))


@dataclass
class PageField:
    """``weights``: how much each feature speaks for main text; ``same``: how much two neighbours of one kind do."""

    weights: dict[str, float]
    same: float = 0.0

    def scores(self, blocks: list[Block]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The best labelling of the page as a whole, by Viterbi."""
        no = yes = 0.0
        came = []
        for score in self.scores(blocks):
            came.append((yes > no + self.same, yes + self.same >= no))
            no, yes = max(no + self.same, yes), max(yes + self.same, no) + score
        labels = []
        now = yes > no
        for before in reversed(came):
            labels.append(now)
            now = before[now]
        return labels[::-1]

    def marginals(self, scores: list[float]) -> tuple[list[float], float]:
        """How likely each block is main text, and how many neighbours are expected to be alike."""
        s, ahead, back = self.same, [(0.0, scores[0])], [(0.0, 0.0)]
        for x in scores[1:]:
            no, yes = ahead[-1]
            ahead.append((both(no + s, yes), both(no, yes + s) + x))
        for x in reversed(scores[1:]):
            no, yes = back[-1]
            back.append((both(no + s, yes + x), both(no, yes + x + s)))
        back.reverse()
        total = both(*ahead[-1])
        likely = [exp(a[1] + b[1] - total) for a, b in zip(ahead, back)]
        alike = sum(
            exp(a[0] + s + b[0] - total) + exp(a[1] + s + x + b[1] - total) for a, b, x in zip(ahead, back[1:], scores[1:])
        )
        return likely, alike


def train(pages: Iterable[tuple[str, list[str]]], epochs: int = 12, rate: float = 0.3, shrink: float = 1e-4) -> PageField:
    """Fit the field to labelled pages (HTML, blocks of the main text) by AdaGrad on their likelihood."""
    examples = []
    for page, main in pages:
        blocks, left = read_blocks(page), list(main)
        labels = []
        for b in blocks:
            labels.append(bool(left) and b.text == left[0])
            if labels[-1]:
                left.pop(0)
        if blocks:
            examples.append((blocks, labels))
    field, past = PageField({}), {"": 1e-6}
    for _ in range(epochs):
        for blocks, labels in examples:
            likely, alike = field.marginals(field.scores(blocks))
            slope: dict[str, float] = {}
            for block, label, p in zip(blocks, labels, likely):
                for f in block.features:
                    slope[f] = slope.get(f, 0.0) + label - p
            slope[""] = sum(a == b for a, b in zip(labels, labels[1:])) - alike
            for f, g in slope.items():
                now = field.weights.get(f, 0.0) if f else field.same
                g -= shrink * now
                past[f] = past.get(f, 1e-6) + g * g
                now += rate * g / sqrt(past[f])
                if f:
                    field.weights[f] = now
                else:
                    field.same = now
    return field


def default_field(pages: int = 800, seed: int = 3) -> PageField:
    """A field trained on pages of common layouts."""
    rng = random.Random(seed)
    return train(labelled_page(rng) for _ in range(pages))


def main_text(page: Column, field: PageField) -> Column:
    """The main text of HTML pages: its blocks, one a line. NULL, empty and text-free pages give an empty text."""

    known = frozenset(field.weights)

    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        out = []
        for source in pages:
            blocks = read_blocks(source, known)
            out.append("\n".join(b.text for b, keep in zip(blocks, field.decode(blocks)) if keep))
        return pd.Series(out, dtype=object)

    return extract(page)
