"""Text likelihoods by a hidden Markov language model.

Each token is drawn by a hidden state, and states follow each other as a Markov
chain; trained on a mixed corpus, states settle on languages, registers and
markup. A state does not hold a probability for every word of an unbounded
vocabulary. It draws a class, and the class draws the word:

* a common token (one in ``OWN_CLASS`` or more) is a class of its own;
* all others are classed by their last bytes, and drawn within their class by
  their counts, with one more place for words never seen.

Training is Baum-Welch: every round, tasks read their documents forward and
backward and add up expected counts, and Spark sums these into the next model.
Scoring is the exact likelihood of the whole text by the scaled forward
recursion. Counts of rare words are joined to the documents that need them, so
no task and not the driver ever holds the whole vocabulary.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.llm.words import spaced_words
from postflow.session import store

END = b""
"""The token that ends every text. No word is empty."""

KNOWN = 1_000_000
"""Tokens of which at least one in so many is one: no more than this, so every task may hold their counts."""

OWN_CLASS = 100_000
"""Tokens of which at least one in so many is one are classes: no more than this."""

ENDINGS = 4096
"""Classes of all other tokens, by a hash of their last three bytes."""

STRETCH = 128
"""Tokens that training reads at once. Longer documents are several stretches; moves from one to the next aren't counted."""

HELD_COUNTS = 500_000
"""Distinct tokens that a task counts before it passes the counts on."""


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token, n`` over a column of texts; each text has one end token."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                counts.update(spaced_words(text.as_py()))
                counts[END] += 1
                if len(counts) > HELD_COUNTS:
                    yield flush()
        yield flush()

    return texts.mapInArrow(counted, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def ending(token: bytes) -> int:
    return zlib.crc32(token[-3:]) % ENDINGS


@dataclass
class Vocabulary:
    """What tasks know of the training tokens: the common ones, and the size of each class.

    Classes 0 to ``ENDINGS`` - 1 are endings; common tokens follow. ``place``
    gives a known token's place in ``counts`` and ``classes``.
    """

    place: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    class_counts: np.ndarray
    class_room: np.ndarray
    """What a token's count + 1 is divided by within each ending's class; 1 for classes of one token."""
    tokens: int
    distinct: int


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of stored token counts."""
    total = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    tokens, distinct = total.n or 0, total.v
    common = counts.filter(F.col("n") * KNOWN >= tokens).toPandas()
    of_ending = F.pmod(F.crc32(F.substring("token", -3, 3)), F.lit(ENDINGS))
    rest = counts.filter(F.col("n") * OWN_CLASS < tokens).groupBy(of_ending.cast("int").alias("c")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"))
    names, n = [bytes(t) for t in common["token"]], common["n"].to_numpy(np.int64)
    own = n * OWN_CLASS >= tokens
    classes = np.array([ending(t) for t in names], np.int32)
    classes[own] = ENDINGS + np.arange(own.sum())
    class_counts = np.concatenate([np.zeros(ENDINGS, np.int64), n[own]])
    room = np.ones(len(class_counts))
    for row in rest.collect():
        class_counts[row.c], room[row.c] = row.n, row.n + row.v + 1
    return Vocabulary({t: i for i, t in enumerate(names)}, n, classes, class_counts, room, tokens, distinct)


def encode(docs: DataFrame, vocabulary) -> DataFrame:
    """Documents with their column ``text`` as classes, and what the known tokens add to the scores.

    ``rare`` are the tokens whose counts are not in the (broadcast) vocabulary.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v: Vocabulary = vocabulary.value
        # One more place, at the end, for tokens that aren't known here.
        log_count = np.append(np.log10(v.counts + 1.0), 0.0)
        classes = np.append(v.classes, -1).astype(np.int32)
        log_room = np.log10(v.class_room)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                docs = [[*spaced_words(t.as_py()), END] for t in batch.column("text")]
                size = np.array([len(d) for d in docs])
                first = np.cumsum(size) - size
                place = np.fromiter(map(v.place.get, chain.from_iterable(docs), repeat(-1)), np.int64, size.sum())
                unknown = np.flatnonzero(place < 0)
                tokens = list(chain.from_iterable(docs))
                rare = [tokens[i] for i in unknown.tolist()]
                code = classes[place]
                code[unknown] = [ending(t) for t in rare]
                count, shared = log_count[place], code < ENDINGS
                add = lambda values: pa.array(np.add.reduceat(values, first))
                offsets = lambda n: pa.array(np.append(0, np.cumsum(n)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c) for c in kept), pa.array(size), add((place >= 0).astype(np.int64)), add(count), add(np.where(shared, count - log_room[code], 0.0)),
                        pa.ListArray.from_arrays(offsets(size), pa.array(code, pa.int32())),
                        pa.ListArray.from_arrays(offsets(np.add.reduceat((place < 0).astype(np.int64), first)), pa.array(rare, pa.binary())),
                    ],
                    [*kept, "n_tokens", "known", "counts", "within", "codes", "rare"],
                )

    kept = [c for c in docs.columns if c != "text"]
    added = "n_tokens long, known long, counts double, within double, codes array<int>, rare array<binary>"
    return docs.mapInArrow(encoded, StructType([*docs.drop("text").schema, *StructType.fromDDL(added)]))


@dataclass
class HiddenMarkov:
    """``start``: states' probabilities at the first token; ``move``: from state to state; ``draw``: of each class (row) by state."""

    start: np.ndarray
    move: np.ndarray
    draw: np.ndarray

    def log10_likelihood(self, codes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Of each sequence of classes, all read in step. Each step is scaled to sum to 1; the scales multiply to the likelihood."""
        out = np.zeros(len(size))
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        going = len(size) - np.searchsorted(size[::-1], np.arange(size[0] if len(size) else 0), "right")
        state = np.broadcast_to(self.start, (len(size), len(self.start)))
        for t, n in enumerate(going.tolist()):
            state = (state[:n] @ self.move if t else state[:n]) * self.draw[codes[first[:n] + t]]
            scale = state.sum(1)
            state /= scale[:, None]
            out[order[:n]] += np.log10(scale)
        return out

    def lasting(self) -> np.ndarray:
        """The states' shares far from the start of a text."""
        return self.start @ np.linalg.matrix_power(self.move, 4096)

    def expected_counts(self, codes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch over sequences of one length (rows), whose first states have the probabilities ``begin``.

        Returns each sequence's expected first states, the summed moves, and each token's states.
        """
        length = codes.shape[1]
        seen = self.draw[codes.T]
        ahead, scale = np.empty_like(seen), np.empty((length, len(codes), 1), seen.dtype)
        for t in range(length):
            now = (ahead[t - 1] @ self.move if t else begin) * seen[t]
            scale[t] = now.sum(1, keepdims=True)
            ahead[t] = now / scale[t]
        back = np.ones_like(ahead[0])
        moves = np.zeros_like(self.move)
        states = ahead
        for t in range(length - 1, 0, -1):
            later = back * seen[t] / scale[t]
            states[t] *= back
            moves += ahead[t - 1].T @ later
            back = later @ self.move.T
        states[0] *= back
        return states[0], moves * self.move, states


def first_model(class_counts: np.ndarray, states: int, seed: int) -> HiddenMarkov:
    """States that tend to last and differ at random in what they draw."""
    rng = np.random.default_rng(seed)
    share = (class_counts + 1.0) / (class_counts.sum() + len(class_counts))
    draw = share[:, None] * np.exp(rng.normal(0, 1, (len(share), states)))
    move = np.full((states, states), 0.1 / states) + np.eye(states) * 0.9
    return HiddenMarkov(np.full(states, 1 / states), move / move.sum(1, keepdims=True), draw / draw.sum(0))


def next_model(counts: np.ndarray, class_counts: np.ndarray) -> HiddenMarkov:
    """The model of summed expected counts: a row of starts, one of moves from each state, then one for each class."""
    states = counts.shape[1]
    start, move, draw = counts[0] + 1, counts[1 : states + 1] + 1, counts[states + 1 :]
    # States can draw every class. One that has drawn many different classes for its size (Witten and Bell's
    # measure of what it has yet to see) follows the whole corpus more.
    share = (class_counts + 1.0) / (class_counts.sum() + len(class_counts))
    draw = draw + np.maximum((draw > 0.5).sum(0), 1) * share[:, None]
    return HiddenMarkov(start / start.sum(), move / move.sum(1, keepdims=True), draw / draw.sum(0))


def train(codes: DataFrame, class_counts: np.ndarray, states: int = 8, rounds: int = 6, seed: int = 11) -> HiddenMarkov:
    """Baum-Welch over all documents of ``codes`` (one column, arrays of classes)."""
    context = codes.sparkSession.sparkContext
    model = first_model(class_counts, states, seed)
    names = [f"s{i}" for i in range(states)]
    for _ in range(rounds):
        shared = context.broadcast(model)

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now: HiddenMarkov = shared.value
            fast = HiddenMarkov(*(x.astype(np.float32) for x in (now.start, now.move, now.draw)))
            begins = np.stack([now.lasting(), now.start]).astype(np.float32)
            total = np.zeros((1 + states + len(now.draw), states))
            for batch in batches:
                column = batch.column(0)
                flat, offsets = column.values.to_numpy(), column.offsets.to_numpy()
                for group, starts_text in stretches(offsets):
                    read = flat[group]
                    first, moves, each = fast.expected_counts(read, begins[starts_text.astype(int)])
                    total[0] += first[starts_text].sum(0)
                    total[1 : states + 1] += moves
                    for s in range(states):
                        total[states + 1 :, s] += np.bincount(read.T.ravel(), each[:, :, s].ravel(), len(now.draw))
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, s]) for s in range(states))], ["i", *names])

        schema = "i long, " + ", ".join(f"{n} double" for n in names)
        summed = codes.mapInArrow(expected, schema).groupBy("i").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        counts = np.zeros((1 + states + len(class_counts), states))
        counts[summed["i"].to_numpy(np.int64)] = summed[names].to_numpy()
        model = next_model(counts, class_counts)
        shared.destroy()
    return model


def stretches(offsets: np.ndarray, most: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of stretches of equal length that cover all arrays between ``offsets``, and which of them begin an array.

    At most ``most`` stretches come at once.
    """
    size = np.diff(offsets)
    parts = -(-size // STRETCH)
    owner = np.repeat(np.arange(len(size)), parts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = offsets[:-1][owner] + nth * STRETCH
    length = np.minimum(size[owner] - nth * STRETCH, STRETCH)
    order = np.argsort(length, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
        for i in range(0, len(same), most):
            some = same[i : i + most]
            if len(some):
                yield begin[some][:, None] + np.arange(length[some[0]]), nth[some] == 0


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", states: int = 8, rounds: int = 6) -> DataFrame:
    """The log10 probability of every text, by a model of the texts for which ``learn`` holds.

    Returns ``key, learnt, n_tokens, n_known, train_tokens, base_score, score``.
    ``n_tokens`` counts words and one end, ``n_known`` those that the training
    texts have. ``base_score`` is what single tokens' counts give, one added to
    each and one place left for unseen words. NULL and empty texts are an end
    alone; a NULL ``learn`` counts as false; without training texts all words
    are unseen. Rows with equal or NULL keys each get a row.
    """
    context = docs.sparkSession.sparkContext
    flagged = docs.select(F.col(f"`{key}`").alias("k"), F.coalesce(learn, F.lit(False)).alias("learnt"), F.col(f"`{text}`").alias("text"))
    counts = store(count_tokens(flagged.filter("learnt").select("text")), "token-counts")[0]
    vocabulary = read_vocabulary(counts)
    rows = flagged.withColumn("row", F.monotonically_increasing_id())
    coded = store(encode(rows, context.broadcast(vocabulary)), "coded-texts")[0]
    model = context.broadcast(train(coded.filter("learnt").select("codes"), vocabulary.class_counts, states, rounds))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, offsets = batch.column("codes"), batch.column("codes").offsets.to_numpy()
            found = model.value.log10_likelihood(codes.values.to_numpy(), offsets[:-1], np.diff(offsets))
            yield batch.drop_columns(["codes"]).append_column("classes", pa.array(found))

    slim = coded.drop("rare", "codes")
    schema = StructType([*slim.schema, *StructType.fromDDL("classes double")])
    scored = coded.select(*slim.columns, "codes").mapInArrow(likelihoods, schema)
    uncommon = counts.filter(F.col("n") * KNOWN < vocabulary.tokens)
    rare = coded.select("row", F.explode("rare").alias("token")).join(uncommon, "token")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_counts"), F.count(F.lit(1)).alias("rare_known"))
    more = F.coalesce("rare_counts", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("k").alias(key), "learnt", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + more - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))).alias("base_score"),
        (F.col("classes") + F.col("within") + more).alias("score"),
    )
