"""SentencePiece encoding and decoding with an Aho-Corasick automaton and a single-pass Viterbi.

The automaton holds all pieces and reads a text once. At each position its
output links name every piece that ends there, and each may improve the best
score of the text up to that position. The best segmentation is the one with the
highest sum of piece scores. Characters that no piece covers become byte pieces,
so decoding gives back every text exactly.

Vocabularies trained as unigram models bring log-probabilities as scores. Those
trained by byte-pair merges only rank their pieces; a piece of rank r then scores
as Zipf's law has it, -log(r + 1). Their segmentation is the best by these scores,
not the one that replaying the merges would give.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SPACE = "▁"
"""How pieces write a space."""

BYTE_PENALTY = 10.0
"""How much worse than the worst piece a character in bytes scores; four times as much beyond ASCII."""

REMEMBERED = 125_000
"""Words whose pieces a worker remembers; when there are more, it keeps those and starts anew, forgetting the ones before."""

SLICE_BYTES = 4 << 20
"""About how much of an Arrow batch a worker holds as Python objects at a time."""


@dataclass
class Vocabulary:
    """Pieces with their scores, by id; ``byte_ids`` has the id of each byte value; ids in ``silent`` decode to nothing."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    silent: frozenset[int] = field(default_factory=frozenset)

    @cached_property
    def automaton(self) -> PieceAutomaton:
        """Made once in a Python worker, so that its tasks share the words that it remembers."""
        return PieceAutomaton(self)


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file. It must have byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte pieces")
    silent = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    usable = [i for i in ids if i not in silent and not model.is_byte(i)]
    scores = {i: model.get_score(i) for i in usable}
    if all(s == int(s) for s in scores.values()):
        best = max(scores.values(), default=0)
        scores = {i: -log(best - s + 2) for i, s in scores.items()}
    return Vocabulary({model.id_to_piece(i): (i, scores[i]) for i in usable}, byte_ids, silent)


def default_path() -> str:
    """The 32,000-piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceAutomaton:
    """The Aho-Corasick automaton of a vocabulary: states are the beginnings of pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = vocabulary.byte_ids
        self.penalty = min((s for _, s in vocabulary.pieces.values()), default=0.0) - BYTE_PENALTY
        self.next: list[dict[str, int]] = [{}]
        ending: dict[int, tuple[int, int, float]] = {}
        for piece, (number, score) in vocabulary.pieces.items():
            state = 0
            for char in piece:
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.next.append({})
                state = self.next[state][char]
            if piece:
                ending[state] = (len(piece), number, score)
        # The state of the longest proper ending that begins a piece, and all pieces that end in each state.
        self.fallback = [0] * len(self.next)
        self.output: list[tuple[tuple[int, int, float], ...]] = [()] * len(self.next)
        waiting = deque(self.next[0].values())
        while waiting:
            state = waiting.popleft()
            here = (ending[state],) if state in ending else ()
            self.output[state] = here + self.output[self.fallback[state]]
            for char, child in self.next[state].items():
                back = self.fallback[state]
                while back and char not in self.next[back]:
                    back = self.fallback[back]
                self.fallback[child] = self.next[back].get(char, 0)
                waiting.append(child)
        # No piece has a space after another character, so the best pieces before a word don't depend on the word.
        self.splits = not any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.pieces)
        self.known: dict[str, bytes] = {}
        self.past: dict[str, bytes] = {}

    def best(self, text: str) -> tuple[int, ...]:
        """The ids of the segmentation with the highest score. Among equals, the one with the longer last piece."""
        following, fallback, output = self.next, self.fallback, self.output
        score, size_of, number_of = [0.0], [0], [-1]
        state = end = 0
        for char in text:
            end += 1
            step = following[state].get(char)
            while step is None and state:
                state = fallback[state]
                step = following[state].get(char)
            state = step or 0
            top, length, piece = score[-1] + (self.penalty if char < "\x80" else self.penalty * 4), 1, -1
            for size, number, gain in output[state]:
                total = score[end - size] + gain
                if total > top:
                    top, length, piece = total, size, number
            score.append(top)
            size_of.append(length)
            number_of.append(piece)
        ids: list[int] = []
        while end:
            if (piece := number_of[end]) >= 0:
                ids.append(piece)
            else:
                ids.extend(self.bytes[b] for b in reversed(text[end - 1].encode("utf-8", "surrogatepass")))
            end -= size_of[end]
        ids.reverse()
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text, NULL taken as empty. Like every word, the first has a space before it."""
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def packed(self, text: str | None) -> bytes:
        """:meth:`encode` as 32-bit integers one after the other, which join faster than lists."""
        if not text:
            return b""
        # A sign that stands for a space elsewhere: its own bytes keep the two apart.
        sign = array("i", [self.bytes[b] for b in SPACE.encode()]).tobytes()
        return sign.join(self._packed(part, i == 0) for i, part in enumerate(text.split(SPACE)))

    def _packed(self, text: str, first: bool) -> bytes:
        text = (SPACE if first else "") + text.replace(" ", SPACE)
        if not self.splits:
            return array("i", self.best(text)).tobytes()
        # Cut before each run of spaces: "a  b c" is read as "a", "  b", " c".
        words = text.split(SPACE)
        stretches = [words[0]] if words[0] else []
        if "" in words[1:]:
            spaces = 0
            for word in words[1:]:
                spaces += 1
                if word:
                    stretches.append(SPACE * spaces + word)
                    spaces = 0
            if spaces:
                stretches.append(SPACE * spaces)
        else:
            stretches += [SPACE + word for word in words[1:]]
        if len(self.known) > REMEMBERED:
            self.known, self.past = {}, self.known
        known, past = self.known, self.past
        for stretch in set(stretches).difference(known):
            known[stretch] = past.get(stretch) or array("i", self.best(stretch)).tobytes()
        return b"".join(map(known.__getitem__, stretches))


class PieceDecoder:
    """Turns ids back into the text that they encode."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = {number: piece.replace(SPACE, " ").encode("utf-8", "surrogatepass") for piece, (number, _) in vocabulary.pieces.items()}
        self.bytes |= {number: bytes([b]) for b, number in enumerate(vocabulary.byte_ids)} | dict.fromkeys(vocabulary.silent, b"")

    def decode(self, ids: Sequence[int] | None) -> str | None:
        """The text; bytes that aren't UTF-8 become replacement characters. NULL stays NULL; an id outside the vocabulary is an error."""
        if ids is None:
            return None
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1 if len(ids) else 0 :]


def packed_ids(automaton: PieceAutomaton, texts: list[str | None]) -> pa.Array:
    """The ids of each text, as one Arrow column."""
    found = [automaton.packed(t) for t in texts]
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def id_lists(ids: pa.Array) -> Iterator[list[int] | None]:
    """The lists of an Arrow column, one at a time and much faster than ``to_pylist``."""
    values, ends, there = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_pylist(), ids.is_valid().to_pylist()
    return (values[a:b].tolist() if ok else None for a, b, ok in zip(ends, ends[1:], there))


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in pieces of about ``SLICE_BYTES``, at least a row each."""
    for batch in batches:
        rows = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))


def ids_and_exact(automaton: PieceAutomaton, decoder: PieceDecoder, column: pa.Array) -> pa.Array:
    """The ids of each text, and whether they decode to exactly that text, NULL taken as empty."""
    texts = column.to_pylist()
    ids = packed_ids(automaton, texts)
    exact = [decoder.decode(i) == (t or "") for i, t in zip(id_lists(ids), texts)]
    return pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], ["ids", "exact"])


def encode(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Texts as arrays of piece ids; NULL and empty texts give empty arrays."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = shared.value.automaton
        for texts in slices(batches):
            yield packed_ids(automaton, texts.to_pylist())

    return ids(text)


def decode(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """Arrays of piece ids as the texts that they encode."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(shared.value)
        for arrays in slices(batches):
            yield pa.array(map(decoder.decode, id_lists(arrays)), pa.string())

    return texts(ids)


def encoded(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, token_ids, n_tokens`` for every row of ``docs``; other columns are left out."""
    spark = docs.sparkSession
    found = docs.select(F.col(f"`{key}`"), encode(spark, F.col(f"`{text}`"), vocabulary).alias("token_ids"))
    return found.select(f"`{key}`", "token_ids", F.size("token_ids").alias("n_tokens"))


def encoded_and_back(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, token_ids, n_tokens, exact``: the ids of every text, and whether they decode to exactly that text, NULL taken as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("struct<ids: array<int>, exact: boolean>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, decoder = shared.value.automaton, PieceDecoder(shared.value)
        for texts in slices(batches):
            yield ids_and_exact(automaton, decoder, texts)

    found = docs.select(F.col(f"`{key}`"), there_and_back(F.col(f"`{text}`")).alias("_found"))
    return found.select(f"`{key}`", F.col("_found.ids").alias("token_ids"), F.size("_found.ids").alias("n_tokens"), F.col("_found.exact").alias("exact"))
