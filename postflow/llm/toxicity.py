"""Toxicity scores from bags of character n-grams, averaged into a linear softmax.

A word is the average of the embeddings of its character n-grams, a passage (a
few consecutive words) the average of its words, and a two-class softmax reads
the passage. Embeddings and softmax weights are trained together, so a spelling
never seen before is judged by the n-grams it shares with known words. A text
scores as its most toxic passage does: one insult in a long text is not
averaged away.

Labels are per text, so training picks the passages itself. It first takes every
passage by its text's label, then only the passage of each toxic text that the
model finds most toxic, against all passages of clean texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

PASSAGE = 12
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
LENGTHS = (3, 4, 5)
CHUNK = 1 << 20
"""Characters that are scored together; a longer text is scored alone."""

BASE, MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x100000001B3, -1, 1 << 64))
LETTERS = np.array([chr(c).isalnum() for c in range(0xFFFF)] + [True])
"""Which characters make words, by code point; all beyond the first 65,535 do."""


@dataclass
class Words:
    """The words of a text: where each starts and ends, and the bucket of every n-gram by its first character.

    The character before and after a word counts as its edge, so ``start - 1``
    is where its first n-gram begins.
    """

    start: np.ndarray
    end: np.ndarray
    grams: list[np.ndarray]
    whole: np.ndarray

    def spans(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, the first and the end of the positions whose n-grams belong to each word."""
        return [(self.start - 1, np.maximum(self.end - n + 2, self.start - 1)) for n in LENGTHS]


def bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (((hashes + np.uint64(kind)) * MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def find_words(text: str) -> Words:
    """Split lower-cased text into words and hash their n-grams, all at once."""
    points = np.frombuffer(f" {text.lower()}{' ' * max(LENGTHS)}".encode("utf-32-le", "replace"), "<u4")
    letter = LETTERS[np.minimum(points, 0xFFFF)]
    change = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    start, end = change[::2], change[1::2]
    x = np.where(letter, points, 0).astype(np.uint64)
    grams, rolling = [], x
    for n in range(2, max(LENGTHS) + 1):
        rolling = rolling[:-1] * BASE + x[n - 1 :]
        if n in LENGTHS:
            grams.append(bucket(rolling, n))
    # Sum of character * BASE ** position over the word, moved back to position 0.
    power = np.cumprod(np.full(len(x), BASE))
    total = np.concatenate([[np.uint64(0)], np.cumsum(x * power, dtype=np.uint64)])
    shift = np.cumprod(np.full(len(x), UNBASE))
    return Words(start, end, grams, bucket((total[end] - total[start]) * shift[start], 1))


@dataclass
class ToxicityModel:
    """``weights``: what each n-gram bucket adds to the log-odds of toxic; ``bias``: those of a passage without words."""

    weights: np.ndarray
    bias: float

    def words(self, found: Words) -> np.ndarray:
        """The average weight of each word's n-grams and of the word as a whole."""
        value, count = self.weights[found.whole].astype(float), np.ones(len(found.start))
        for grams, (first, end) in zip(found.grams, found.spans()):
            total = np.concatenate([[0.0], np.cumsum(self.weights[grams], dtype=float)])
            value += total[end] - total[first]
            count += end - first
        return value / count

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """The score of each text: that of its most toxic passage."""
        out = np.full(len(texts), self.bias)
        group: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            group.append(i)
            size += len(text or "")
            if size >= CHUNK or i == len(texts) - 1:
                self._score_together([texts[k] or "" for k in group], np.array(group), out)
                group, size = [], 0
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))

    def _score_together(self, texts: list[str], where: np.ndarray, out: np.ndarray) -> None:
        lowered = [t.lower() for t in texts]
        found = find_words(" ".join(lowered))
        if not len(found.start):
            return
        begins = np.cumsum([1] + [len(t) + 1 for t in lowered[:-1]])
        owner = np.searchsorted(begins, found.start, "right") - 1
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        nth = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
        passage = np.flatnonzero(nth % PASSAGE == 0)
        sums = np.add.reduceat(self.words(found), passage) / PASSAGE
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, owner[passage], sums)
        has = np.isfinite(best)
        out[where[has]] = best[has] + self.bias


def passages(text: str | None) -> list[list[str]]:
    """Consecutive passages that cover the text."""
    text = (text or "").lower()
    found = find_words(text)
    words = [text[a - 1 : b - 1] for a, b in zip(found.start.tolist(), found.end.tolist())]
    return [words[i : i + PASSAGE] for i in range(0, len(words), PASSAGE)]


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words one after the other, and how many each has."""
    buckets, sizes = [], []
    for i in range(0, len(words), 50_000):
        some = words[i : i + 50_000]
        found = find_words(" ".join(some))
        parts = [(found.whole, np.arange(len(some)))]
        for grams, (first, end) in zip(found.grams, found.spans()):
            n = end - first
            at = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            parts.append((grams[at], np.repeat(np.arange(len(some)), n)))
        owner = np.concatenate([p[1] for p in parts])
        buckets.append(np.concatenate([p[0] for p in parts])[np.argsort(owner, kind="stable")])
        sizes.append(np.bincount(owner, minlength=len(some)))
    return np.concatenate(buckets), np.concatenate(sizes)


def train(texts: list[str | None], toxic: list[int], dim: int = 8, epochs: int = 20, rate: float = 0.3, seed: int = 7) -> ToxicityModel:
    """Fit the n-gram embeddings and the softmax together by AdaGrad.

    Without texts of both kinds the model gives every text the share of toxic ones.
    """
    rng = np.random.default_rng(seed)
    share = (sum(toxic) + 0.5) / (len(toxic) + 1)
    flat = ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    if len(set(toxic)) < 2:
        return flat
    vocabulary: dict[str, int] = {}
    flat_words, owner = array("i"), array("i")
    for i, text in enumerate(texts):
        for passage in passages(text):
            flat_words.extend(vocabulary.setdefault(w, len(vocabulary)) for w in passage)
            flat_words.extend([-1] * (PASSAGE - len(passage)))
            owner.append(i)
    if not owner:
        return flat
    grams, size = word_grams(list(vocabulary))
    first = np.concatenate([[0], np.cumsum(size)])
    words = np.array(flat_words, np.int32).reshape(-1, PASSAGE)
    owner = np.array(owner)
    label = np.array(toxic)[owner]

    embeddings = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    softmax = np.stack([-np.ones(dim), np.ones(dim)]).astype(np.float32) * 0.3
    bias = np.zeros(2, np.float32)
    seen = [np.full(BUCKETS, 1e-6, np.float32), np.full(softmax.shape, 1e-6, np.float32), np.full(2, 1e-6, np.float32)]

    def model() -> ToxicityModel:
        return ToxicityModel(embeddings @ (softmax[1] - softmax[0]), float(bias[1] - bias[0]))

    def logits() -> np.ndarray:
        now = model().weights
        word = np.append(np.add.reduceat(now[grams], first[:-1]) / size, 0)
        return word[words].sum(1) / PASSAGE

    def step(rows: np.ndarray, rate: float) -> None:
        nonlocal softmax, bias
        mine = words[rows]
        at, slot = np.nonzero(mine >= 0)
        w = mine[at, slot]
        n = size[w]
        gram = grams[np.repeat(first[w] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())]
        weight = np.repeat(1 / (n * PASSAGE), n).astype(np.float32)
        row = np.repeat(at, n)
        begin = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        bag = np.zeros((len(rows), dim), np.float32)
        bag[row[begin]] = np.add.reduceat(embeddings[gram] * weight[:, None], begin)
        z = bag @ softmax.T + bias
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[np.arange(len(rows)), label[rows]] -= 1
        for value, grad, past in ((softmax, p.T @ bag / len(rows), seen[1]), (bias, p.mean(0), seen[2])):
            past += grad**2
            value -= rate * grad / np.sqrt(past)
        back = p @ softmax
        grad = np.stack([np.bincount(gram, weight * back[row, d], BUCKETS) for d in range(dim)], 1).astype(np.float32)
        which = np.flatnonzero(grad.any(1))
        seen[0][which] += (grad[which] ** 2).mean(1)
        embeddings[which] -= rate * grad[which] / np.sqrt(seen[0][which])[:, None]

    kinds = [np.flatnonzero(label == kind) for kind in (0, 1)]
    each = max(map(len, kinds))
    for epoch in range(epochs):
        if epoch < 2:
            # By the text's label: passages of both kinds, equally many, whatever their numbers.
            rows = np.concatenate([rng.choice(kind, min(each, 30_000)) for kind in kinds])
        else:
            # The most toxic passage of each text, as that is what scores it, and some clean ones at random.
            order = np.lexsort((-logits(), owner))
            top = order[np.r_[True, np.diff(owner[order]) != 0]]
            worst = [top[label[top] == kind] for kind in (0, 1)]
            many = max(map(len, worst))
            rows = np.concatenate([rng.choice(worst[1], many), worst[0], rng.choice(kinds[0], many)])
        rng.shuffle(rows)
        for i in range(0, len(rows), 512):
            step(rows[i : i + 512], rate)
    return model()


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", most_texts: int = 12_000) -> ToxicityModel:
    """Train on a sample of at most ``most_texts`` labelled documents, half of them of each kind where there are enough.

    The sample is chosen by a hash of ``key``, so it does not depend on how the
    tables are stored. One task trains on all passages of these documents. Rows of ``labels`` whose label
    isn't 0 or 1, or whose key is NULL or not in ``docs``, are not used.
    """
    known = labels.select(F.col(f"`{key}`").alias("k"), F.col(f"`{toxic}`").cast("int").alias("y")).filter("k IS NOT NULL").distinct()
    first = lambda kind: known.filter(F.col("y") == kind).orderBy(F.xxhash64("k"), "k").limit(most_texts // 2)
    chosen = F.broadcast(first(0).unionAll(first(1)))
    sample = docs.select(F.col(f"`{key}`").alias("k"), F.col(f"`{text}`").alias("t")).join(chosen, "k").limit(most_texts)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, kinds = [], []
        for batch in batches:
            texts += batch.column("t").to_pylist()
            kinds += batch.column("y").to_pylist()
        model = train(texts, kinds)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.astype("<f4").tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    row = sample.repartition(1).sortWithinPartitions(F.xxhash64("k"), "k", "t").mapInArrow(trained, "weights binary, bias double").first()
    if row is None:
        return train([], [])
    return ToxicityModel(np.frombuffer(row.weights, "<f4"), row.bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of a text column, from 0 to 1; a NULL or empty text scores as a passage without words."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return score(text)
