"""Near-duplicate documents by SimHash fingerprints, found through rings of segments.

A fingerprint is cut into ``most_bits + 1`` segments that stand in a ring. Where two
fingerprints differ in at most ``most_bits`` bits, some segment starts a chain
whose first k segments together differ in at most ``k * most_bits / segments`` bits,
for every k. With these lengths the first segment is equal, the second adds one
bit at most, the third another, and so on. The first two steps are a grouping
key: equal segment, next segment equal but for one masked bit. The rest of the
chain is checked within a group before the full distance.

Groups link their members by growing connected parts, each new member compared
with those not yet reached, so a dense group gives a link per member and not one
per pair. A large group whose members are mostly not near is split once more, by a
ring over the bits in which its members differ. Equal fingerprints are one vertex
whatever number of documents has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from postflow.llm.covertree import join_parts
from postflow.llm.words import spaced_words
from postflow.operators.components import connected_components
from postflow.session import store

SHINGLE = 4
MOST_BITS = 4
SEED = 42
BLOCK = 1_000_000
"""Fingerprints with one value of a segment above which they are dealt out in blocks, 8 MB each."""

PATIENCE = 128
"""Comparisons per member after which a group is split further."""

FEW = 64
"""Members of a split group that are compared directly."""


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles as a signed integer; 0 for a text without words.

    A bit is 1 where it is set in more than half of the shingles' hashes,
    repeats included. A text of fewer words is one shingle.
    """
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :]
    first = np.concatenate([[0], ends[: len(last) - 1] + 1])
    hashed = xxhash.xxh64_intdigest
    values = np.array([hashed(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(values), 1 << 16):
        part = values[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(values), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    """:func:`fingerprint` of a text column."""

    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def segment_widths(most_bits: int, bits: int = 64) -> list[int]:
    """The widths of the ring's segments, as even as can be."""
    n = most_bits + 1
    return [(bits + i) // n for i in range(n)][::-1]


def _keys(prints: np.ndarray, most_bits: int, bits: int = 64) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per segment and masked bit: the segment's number, its values, and the grouping key."""
    widths = segment_widths(most_bits, bits)
    shifts = np.concatenate([[0], np.cumsum(widths)[:-1]])
    values = [(prints >> np.uint64(s)) & np.uint64((1 << w) - 1) for s, w in zip(shifts, widths)]
    for i, value in enumerate(values):
        after = (i + 1) % len(widths)
        for bit in range(widths[after]):
            masked = values[after] & ~np.uint64(1 << bit)
            place = np.uint64(i * 64 + bit)
            yield i, value, (place << np.uint64(widths[i] + widths[after])) | (value << np.uint64(widths[after])) | masked


def chained(x: np.uint64, others: np.ndarray, most_bits: int) -> np.ndarray:
    """Which of ``others`` are within ``most_bits`` of ``x``, first pruned by the ring's chains."""
    differ = others ^ x
    widths = segment_widths(most_bits)
    counts, shift = [], 0
    for w in widths:
        counts.append(np.bitwise_count((differ >> np.uint64(shift)) & np.uint64((1 << w) - 1)))
        shift += w
    some = np.zeros(len(others), bool)
    for i in range(len(widths)):
        holds, total = np.ones(len(others), bool), np.zeros(len(others), np.int64)
        for k in range(len(widths)):
            total += counts[(i + k) % len(widths)]
            holds &= total * len(widths) <= (k + 1) * most_bits
        some |= holds
    found = np.flatnonzero(some)
    return found[np.bitwise_count(differ[found]) <= most_bits]


def link_group(members: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that join exactly the members which steps of at most ``most_bits`` bits connect."""
    links: list[tuple[int, int]] = []
    waiting, left, compared = [], members, 0
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
        compared += len(left)
        if compared > PATIENCE * len(members):
            return links + link_sparse(np.append(waiting, left), most_bits)
        x = waiting.pop()
        near = chained(x, left, most_bits)
        if len(near):
            links += [(x, y) for y in left[near]]
            waiting += list(left[near])
            left = np.delete(left, near)
    return links


def link_sparse(members: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """:func:`link_group` for many members of which few are near: only those that share a key of their own ring are compared."""
    members = np.sort(members)
    differ = int(np.bitwise_or.reduce(members ^ members[0]))
    free = [bit for bit in range(64) if differ >> bit & 1]
    packed = np.zeros_like(members)
    for place, bit in enumerate(free):
        packed |= (members >> np.uint64(bit) & np.uint64(1)) << np.uint64(place)
    part = np.arange(len(members))
    links: list[tuple[int, int]] = []
    for _, _, key in _keys(packed, most_bits, len(free)):
        order = np.argsort(key)
        starts = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
        size = np.diff(np.append(starts, len(order)))
        for start, n in zip(starts[size > FEW], size[size > FEW]):
            own = order[start : start + n]
            if (part[own] != part[own[0]]).any():
                found = link_group(members[own], most_bits)
                if found:
                    links += found
                    join_parts(part, *np.searchsorted(members, np.array(found, np.uint64).T))
        few = order[np.repeat(size <= FEW, size)]
        for apart in range(1, FEW):
            a, b = few[:-apart], few[apart:]
            same = key[a] == key[b]
            if not same.any():
                break
            a, b = a[same], b[same]
            near = (part[a] != part[b]) & (np.bitwise_count(members[a] ^ members[b]) <= most_bits)
            if near.any():
                a, b = a[near], b[near]
                links += zip(members[a], members[b])
                join_parts(part, a, b)
    return links


def _link_sorted(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Link the members of each key in rows sorted by key, whose groups may go on in the next batch."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.append(starts[1:], len(keys))
        found: list[tuple[int, int]] = []
        sizes = ends - starts
        two = starts[sizes == 2]
        close = two[np.bitwise_count(prints[two].view(np.uint64) ^ prints[two + 1].view(np.uint64)) <= most_bits]
        a, b = prints[close], prints[close + 1]
        for i in np.flatnonzero(sizes > 2):
            found += link_group(np.unique(prints[starts[i] : ends[i]].view(np.uint64)), most_bits)
        more = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.append(a, more[:, 0])), pa.array(np.append(b, more[:, 1]))], ["a", "b"])

    for batch in batches:
        keys = np.append(keys, batch.column(0).to_numpy())
        prints = np.append(prints, batch.column(1).to_numpy())
        done = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if done:
            yield links(keys[:done], prints[:done])
            keys, prints = keys[done:], prints[done:]
    if len(keys):
        yield links(keys, prints)


def near_links(prints: DataFrame, most_bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """``a, b``: links within ``most_bits`` bits that connect all fingerprints which such links connect.

    ``prints`` has one column of distinct 64-bit integers.
    """
    if not 1 <= most_bits <= 15:
        raise ValueError("most_bits must be from 1 to 15")
    name = prints.columns[0]
    # How many fingerprints have each value of each segment: at most (segments * 2 ** width) rows.
    shifts = np.concatenate([[0], np.cumsum(segment_widths(most_bits))])
    values = [
        F.struct(F.lit(i).alias("i"), F.shiftrightunsigned(F.shiftleft(F.col(name), 64 - int(b)), 64 - int(b - a)).alias("v"))
        for i, (a, b) in enumerate(zip(shifts, shifts[1:]))
    ]
    common = prints.select(F.explode(F.array(*values)).alias("s")).groupBy("s").count().filter(F.col("count") > block).collect()
    parts = {(r.s.i, r.s.v): -(-r["count"] // block) for r in common}

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch.column(0).to_numpy()
            unsigned = signed.view(np.uint64)
            for i, value, key in _keys(unsigned, most_bits):
                split = np.array([parts.get((i, v), 1) for v in value.tolist()]) if parts else None
                if split is None or (split == 1).all():
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(signed)], ["key", "p"])
                    continue
                # Every two blocks of a common value meet in a group of their own.
                own = (unsigned * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % split
                at = np.repeat(np.arange(len(split)), split)
                other = np.arange(len(at)) - np.repeat(np.cumsum(split) - split, split)
                low, high = np.minimum(own[at], other), np.maximum(own[at], other)
                pair = (low * 100_003 + high + 1) * (split[at] > 1)
                met = key.view(np.int64)[at] ^ (pair * np.int64(0x5851F42D4C957F2D))
                yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(signed[at])], ["key", "p"])

    groups = prints.mapInArrow(keyed, "key long, p long").repartition("key").sortWithinPartitions("key")
    return groups.mapInArrow(lambda batches: _link_sorted(batches, most_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """``key, fingerprint, component``: each row's SimHash and the smallest key that near-duplicate links reach.

    NULL and empty texts have fingerprint 0 and are linked like any other; rows
    with equal keys each get a row; a NULL key is never the smallest, unless no
    linked row has another. Other columns are left out.
    """
    slim = docs.select(F.col(f"`{key}`").alias("k"), simhash(F.col(f"`{text}`"), shingle).alias("p"))
    slim = store(slim, "fingerprints")[0]
    firsts = store(slim.groupBy("p").agg(F.min("k").alias("first")), "distinct-fingerprints")[0]
    links = near_links(firsts.select("p"), most_bits)
    parts = connected_components(links).select(F.col("node").alias("p"), F.col("component").alias("part"))
    placed = firsts.join(parts, "p", "left").select("p", "first", F.coalesce("part", "p").alias("part"))
    smallest = placed.groupBy("part").agg(F.min("first").alias("component"))
    by_print = placed.join(smallest, "part").select("p", "component")
    return slim.join(by_print, "p").select(F.col("k").alias(key), F.col("p").alias("fingerprint"), "component")
