"""Benchmark decontamination with a suffix automaton of all test items.

The automaton holds every run of words that occurs in any item. A document's
words are streamed through it once, always knowing the longest run that ends at
the current word and occurs in an item. Where that run is as long as a window
(``window`` consecutive words of an item, or a shorter item as a whole), its
words are hit. A document is contaminated when hits reach a share of its words.
Hit words can be cut out, so that a document's own words stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from postflow.llm.words import as_bytes, plain_words, word_places
from postflow.session import store

WINDOW = 13
ITEM_WORDS = 1_000_000
"""Words of test items in one automaton, about 500 MB at most. More items take more passes over the documents."""

FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>"


class ItemAutomaton:
    """A suffix automaton of several word sequences, and the items that each window stands in."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ids: dict[bytes, int] = {}
        self.names: list[str | None] = []
        self.windows: dict[int, set[int]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}
        texts = []
        for name, text in items:
            words = [self.ids.setdefault(w, len(self.ids)) for w in plain_words(text)]
            if words:
                self.names.append(name)
                texts.append(words)
                last = 0
                for w in words:
                    last = self._extend(last, w)
        for item, words in enumerate(texts):
            for end, state, run in self._runs(words):
                if run >= window:
                    self.windows.setdefault(self._holding(state, window), set()).add(item)
                elif end == len(words) == run:
                    self.short.setdefault(self._holding(state, run), []).append((run, item))
        # The nearest state at or above each one in which a short item ends.
        self.above = [-1] * len(self.next)
        if self.short:
            for state in sorted(range(len(self.next)), key=self.length.__getitem__):
                self.above[state] = state if state in self.short else self.above[self.link[state]] if state else -1

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the run that ends in state ``last``; return the state of the longer run."""
        following = self.next[last].get(word)
        if following is not None and self.length[following] == self.length[last] + 1:
            return following
        if following is not None:
            return self._split(last, word, following)
        state = self._new({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last < 0:
            self.link[state] = 0
        else:
            following = self.next[last][word]
            exact = self.length[following] == self.length[last] + 1
            self.link[state] = following if exact else self._split(last, word, following)
        return state

    def _new(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: int, state: int) -> int:
        """Give the shorter runs of ``state``, which now occur in more places, a state of their own."""
        copy = self._new(dict(self.next[state]), self.length[last] + 1)
        self.link[copy], self.link[state] = self.link[state], copy
        while last >= 0 and self.next[last].get(word) == state:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _holding(self, state: int, run: int) -> int:
        """The state of the last ``run`` words of a longer run."""
        while self.length[self.link[state]] >= run:
            state = self.link[state]
        return state

    def _runs(self, words: Iterable[int | None]) -> Iterator[tuple[int, int, int]]:
        """After each word that occurs in an item: words read so far, the state, and the length of the longest run."""
        following, link, length = self.next, self.link, self.length
        state = run = end = 0
        for word in words:
            end += 1
            if word is None:
                state = run = 0
                continue
            step = following[state].get(word)
            while step is None:
                state = link[state]
                run = length[state]
                step = following[state].get(word)
            state = step
            run += 1
            yield end, state, run

    def find(self, text: str | None) -> tuple[int, list[list[int]], set[int]]:
        """The number of words, the hit spans (first word, word after the last) and the items with a window there."""
        words = plain_words(text)
        spans: list[list[int]] = []
        items: set[int] = set()
        for end, state, run in self._runs(map(self.ids.get, words)):
            start = end
            if run >= self.window:
                start = end - self.window
                items |= self.windows[self._holding(state, self.window)]
            above = self.above[state]
            while above >= 0:
                for size, item in self.short[above]:
                    if size <= run:
                        start = min(start, end - size)
                        items.add(item)
                above = self.above[self.link[above]] if above else -1
            if start < end:
                join_span(spans, start, end)
        return len(words), spans, items


def join_span(spans: list[list[int]], start: int, end: int) -> None:
    """Add a span that ends after all others, joining those that it touches."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append([start, end])


def _search(text: Column, automaton, before: Column | None) -> Column:
    """Search one automaton (a broadcast one), adding to what was found ``before``."""

    @pandas_udf(FOUND)
    def search(texts: pd.Series, *earlier: pd.DataFrame) -> pd.DataFrame:
        items: ItemAutomaton = automaton.value
        rows = []
        for i, text in enumerate(texts):
            n, spans, found = items.find(text)
            names = {items.names[k] for k in found} - {None}
            if earlier:
                past = earlier[0].iloc[i]
                names |= set(past["items"])
                both, spans = sorted([*spans, *map(list, zip(past["starts"], past["ends"]))], key=lambda s: s[1]), []
                for start, end in both:
                    join_span(spans, start, end)
            rows.append((n, [s for s, _ in spans], [e for _, e in spans], sorted(names)))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return search(text) if before is None else search(text, before)


def automata(items: DataFrame, item_id: str, text: str, window: int, most_words: int) -> Iterator[ItemAutomaton]:
    """Automata of at most ``most_words`` words each (one item at least), built one at a time from the items' rows."""
    block: list[tuple[str | None, str | None]] = []
    size = 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        n = len(plain_words(row[1]))
        if block and size + n > most_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((row[0], row[1]))
        size += n
    yield ItemAutomaton(block, window)


def with_overlap(
    docs: DataFrame, items: DataFrame, name: str, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, most_words: int = ITEM_WORDS,
) -> DataFrame:
    """``docs`` and a column ``name`` of what each text shares with the test items.

    Its fields: ``n_words``; ``starts`` and ``ends``, the hit spans counted in
    words; ``items``, the ids of items with a window in the text, sorted as
    strings. NULL and empty texts have no words; NULL and empty items no
    windows; an item whose id is NULL hits but isn't listed; items that share an
    id are one; no items hit nothing.
    """
    spark = docs.sparkSession
    before = None
    for automaton in automata(items, item_id, item_text, window, most_words):
        if before is not None:
            docs = store(docs, "overlap")[0]
            before = F.col(f"`{name}`")
        docs = docs.withColumn(name, _search(F.col(f"`{text}`"), spark.sparkContext.broadcast(automaton), before))
        before = name
    return docs


def hit_words(found: Column) -> Column:
    """How many words the hit spans hold."""
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
    return total(found["ends"]) - total(found["starts"])


def contaminated(found: Column, one_in: int = 20) -> Column:
    """Whether at least one in ``one_in`` words of the text is hit."""
    return (hit_words(found) > 0) & (hit_words(found) * one_in >= found["n_words"])


def decontaminate(docs: DataFrame, items: DataFrame, one_in: int = 20, **names) -> DataFrame:
    """The documents that aren't contaminated, unchanged. Takes the options of :func:`with_overlap`."""
    column = "_overlap_with_items"
    while column in docs.columns:
        column += "_"
    return with_overlap(docs, items, column, **names).filter(~contaminated(F.col(column), one_in)).drop(column)


def cut_words(text: str | None, starts: Iterable[int], ends: Iterable[int]) -> str | None:
    """The text without the given spans of words. What stands between other words stays as it is."""
    spans = list(zip(starts, ends))
    if not spans:
        return text
    source, places = as_bytes(text), word_places(text)
    kept, at = [], 0
    for start, end in spans:
        kept.append(source[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, source[at:]]).decode("utf-8", "surrogatepass")


def remove_overlap(docs: DataFrame, items: DataFrame, text: str = "text", one_in: int = 2, min_words: int = WINDOW, **names) -> DataFrame:
    """``docs`` with all hit words cut out of their texts. Takes the options of :func:`with_overlap`.

    A document goes as a whole where at least one in ``one_in`` of its words is
    hit, or where the cuts leave fewer than ``min_words`` words. Documents
    without hits stay as they are.
    """
    column, keep = "_overlap_with_items", "_keep_document"
    while {column, keep} & set(docs.columns):
        column, keep = column + "_", keep + "_"

    @pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([cut_words(*row) for row in zip(texts, starts, ends)], dtype=object)

    found = F.col(column)
    left = found["n_words"] - hit_words(found)
    # Not deterministic to the optimizer, or it would search every text a second time for the filter.
    rest = cut.asNondeterministic()(F.col(f"`{text}`"), found["starts"], found["ends"])
    kept = (hit_words(found) == 0) | (~contaminated(found, one_in) & (left >= min_words))
    columns = [rest.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    return with_overlap(docs, items, column, text=text, **names).select(*columns, kept.alias(keep)).filter(F.col(keep)).drop(keep)
