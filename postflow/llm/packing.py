"""Documents packed into training sequences of a fixed length by best-fit decreasing.

Texts become token ids with an end mark. A document that is longer than a window
is first cut into full windows. What is left of it, and all shorter documents, go
in from the longest to the shortest, each into the open window that it fills most
tightly. A segment tree over the room that windows have left finds that window.

Pieces are dealt into groups that are packed apart, each large enough that its
last, half-empty windows don't weigh.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import store

WINDOW = 2048
END = 1
GROUP = 200_000
"""Pieces that are packed together, on average."""

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Where the byte-level vocabulary cuts texts before it merges bytes."""

ENDS = "<|endoftext|>"


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary: a line for each token, its bytes in base 64 and its id. By default that of the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class Encoder:
    """Token ids of texts; ``<|endoftext|>`` in a text is the token after all others."""

    def __init__(self, ranks: bytes):
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=known, special_tokens={ENDS: len(known)})

    def ids(self, text: str | None) -> np.ndarray:
        return np.array([*self.encoding.encode(text or "", allowed_special="all"), END], "<u4")


def token_pieces(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``key, start, length, ids, ids_crc32, doc_tokens``: every document's tokens with an end mark, cut after each full window.

    ``ids_crc32`` checks stored pieces: it is taken of the ids as unsigned 32-bit
    integers, the lowest byte first. A NULL or empty text is its end mark alone.
    Repeated rows are documents each; other columns are not looked at.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            found: list[tuple] = []
            for i, value in enumerate(batch.column("t")):
                ids = encoder.ids(value.as_py())
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    found.append((i, start, len(piece), piece.view("<i4"), zlib.crc32(piece), len(ids)))
                if len(found) >= 2000 or i == batch.num_rows - 1:
                    row, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays([batch.column("k").take(pa.array(row)), *map(pa.array, columns)], names)
                    found = []

    names = ["key", "start", "length", "ids", "ids_crc32", "doc_tokens"]
    slim = docs.select(F.col(f"`{key}`").alias("k"), F.col(f"`{text}`").alias("t"))
    return slim.mapInArrow(cut, f"key {slim.schema['k'].dataType.simpleString()}, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long")


class Windows:
    """Open windows by the room that they have left; a segment tree over the sizes of room finds the tightest that fits."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.window = window
        self.open: list[list[int]] = [[] for _ in range(window + 1)]
        self.counts = [0] * (2 * self.leaves)
        self.made = 0

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least room of ``length`` or more that an open window has."""
        node = length + self.leaves
        if self.counts[node]:
            return length
        while node > 1:
            if not node & 1 and self.counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.counts[2 * node])
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """The window that a piece goes into, and where it begins there."""
        if not 0 <= length <= self.window:
            raise ValueError(f"a piece of {length} doesn't fit into a window of {self.window}")
        room = self._tightest(length)
        if room is None:
            number, room = self.made, self.window
            self.made += 1
        else:
            number = self.open[room].pop()
            self._count(room, -1)
        if room > length:
            self.open[room - length].append(number)
            self._count(room - length, 1)
        return number, self.window - room


def pack(pieces: DataFrame, length: str = "length", window: int = WINDOW) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each is in and its ``offset`` there; columns of these names are replaced.

    Windows are filled from their start without gaps. A NULL length counts as 0;
    one that is negative or longer than a window is an error. The groups are
    packed apart, by the place of a piece and not by its values, so equal rows are
    dealt out too.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")[0]
    groups = max(1, round(pieces.count() / GROUP))
    row = F.monotonically_increasing_id()
    dealt = pieces.select(F.struct("*").alias("piece"), F.coalesce(F.col(f"`{length}`").cast("long"), F.lit(0)).alias("length"), row.alias("row"))
    dealt = dealt.withColumn("deal", F.pmod(F.xxhash64("row"), F.lit(groups)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deal, windows = None, None
        for batch in batches:
            places = []
            for own, size in zip(batch.column("deal").to_pylist(), batch.column("length").to_pylist()):
                if own != deal:
                    deal, windows = own, Windows(window)
                number, offset = windows.place(size)
                places.append((deal << 40 | number, offset))
            numbers, offsets = zip(*places) if places else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("piece"), pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())], ["piece", "sequence_id", "offset"])

    in_order = dealt.repartition("deal").sortWithinPartitions("deal", F.desc("length"), "row")
    return in_order.mapInArrow(fill, f"piece {pieces.schema.simpleString()}, sequence_id long, offset long").select("piece.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that have their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
