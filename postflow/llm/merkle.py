"""A Merkle manifest of a dataset: one hash over all rows, and for every row the way to check it against that hash.

Rows are leaves. Those of one group stand in the order of their keys, and every
three consecutive hashes become one, level by level, until the group has a single
hash. The groups' hashes are joined likewise into the root. Every parent keeps a
copy of its hash state from before each child. Exchanging a child resumes that
copy with the new child and the siblings to its right, so what stands to its left
is not hashed again.

Trees are built in blocks of consecutive leaves, each small enough for one task.
The tops of the blocks are the leaves of the next layer. No task sees a whole
group, however large it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.session import store

CHILDREN = 3
LEVELS = 7
"""Levels of the tree over a block. A task holds the 3 to that power leaves of one block at a time."""


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for NULL, else the length in bytes, a colon and the value."""
    values = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def levels_of(n: int, most: int) -> int:
    """How many levels join ``n`` hashes into one, up to ``most``."""
    levels = 0
    while levels < most and CHILDREN**levels < n:
        levels += 1
    return levels


class Tree:
    """``levels`` of the tree over consecutive hashes; each parent keeps its hash state from before each child."""

    def __init__(self, leaves: list[str], levels: int):
        self.rows = [[leaf.encode() for leaf in leaves]]
        self.states = []
        for _ in range(levels):
            states, above = [], []
            for i in range(0, len(self.rows[-1]), CHILDREN):
                state = sha256()
                for child in self.rows[-1][i : i + CHILDREN]:
                    states.append(state.copy())
                    state.update(child)
                above.append(state.hexdigest().encode())
            self.states.append(states)
            self.rows.append(above)

    @property
    def top(self) -> str:
        return self.rows[-1][0].decode()

    def path(self, at: int) -> list[str]:
        """The siblings of a leaf and of its ancestors: for each level those to the left, then those to the right, joined."""
        out = []
        for row in self.rows[:-1]:
            first = at - at % CHILDREN
            out += [b"".join(row[first:at]).decode(), b"".join(row[at + 1 : first + CHILDREN]).decode()]
            at //= CHILDREN
        return out

    def fold(self, at: int, leaf: str) -> str:
        """The top as it would be with another leaf in that place."""
        now = leaf.encode()
        for states, row in zip(self.states, self.rows):
            state = states[at].copy()
            state.update(b"".join([now, *row[at + 1 : at - at % CHILDREN + CHILDREN]]))
            now = state.hexdigest().encode()
            at //= CHILDREN
        return now.decode()


class Way:
    """The ancestors above a block, by a path of left and right siblings; each keeps its hash state from before the block."""

    def __init__(self, path: list[str]):
        self.siblings = "".join(path)
        self.steps = [(sha256(left.encode()), right.encode()) for left, right in zip(path[::2], path[1::2])]

    def fold(self, top: str) -> str:
        """The root as it would be with another top of the block."""
        for before, right in self.steps:
            state = before.copy()
            state.update(top.encode() + right)
            top = state.hexdigest()
        return top


def _per_block(nodes: DataFrame, work: Callable[[list[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """``work`` on the rows of every block, in order; the first columns of ``nodes`` are ``g, block, at``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = (out for _, block in groupby(rows, key=lambda row: row[:2]) for out in work(list(block)))
        while some := list(islice(found, 5000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), fields.types)], schema=fields)

    fields = to_arrow_schema(StructType.fromDDL(schema))
    return nodes.repartition("g", "block").sortWithinPartitions("g", "block", "at").mapInArrow(run, schema)


def _numbered(rows: DataFrame, order: list[str], levels: int) -> DataFrame:
    """``rows`` with their place ``at`` within ``g`` by ``order``, from 0, the size ``n`` of ``g``, and the ``block`` of so many levels.

    Sorted ranges are numbered on their own and shifted by the sizes of those
    before, so a group may span many tasks.
    """
    ranges = rows.repartitionByRange("g", *order).sortWithinPartitions("g", *order)
    placed = store(ranges.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "sorted-leaves")[0]
    group = Window.partitionBy("g")
    parts = placed.groupBy("g", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(group.orderBy("part")) - F.col("rows")
    parts = parts.select("g", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("n"))
    at = F.col("row") + F.col("shift")
    return placed.join(parts, ["g", "part"]).select(*rows.columns, at.alias("at"), "n", F.floor(at / CHILDREN**levels).alias("block"))


def _paths(nodes: DataFrame, levels: int) -> DataFrame:
    """The ``path`` from every node (``g, block, at, n, hash``) to the ``top`` of its group, as in :meth:`Tree.path`."""
    nodes = store(nodes, "tree-layer")[0]
    if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
        return nodes.select("g", "at", F.array().cast("array<string>").alias("path"), F.col("hash").alias("top"))

    def climb(block: list[tuple]) -> Iterator[tuple]:
        tree = Tree([row[4] for row in block], levels_of(block[0][3], levels))
        for i, (g, number, at, n, _) in enumerate(block):
            yield g, number, at, n, tree.path(i), tree.top

    size = CHILDREN**levels
    inside = store(_per_block(nodes.select("g", "block", "at", "n", "hash"), climb, "g string, block long, at long, n long, path array<string>, up string"), "tree-paths")[0]
    parents = inside.filter(F.col("at") % size == 0).select(
        "g", F.floor(F.col("block") / size).alias("block"), F.col("block").alias("at"), F.ceil(F.col("n") / size).alias("n"), F.col("up").alias("hash")
    )
    above = _paths(parents, levels)
    above = above.select("g", F.col("at").alias("block"), F.col("path").alias("rest"), "top")
    return inside.join(above, ["g", "block"]).select("g", "at", F.concat("path", "rest").alias("path"), "top")


def manifest(rows: DataFrame, key: str, group: str, leaf: Column, changed: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """``key, leaf, group_root, root, proof, folded_root`` for every row.

    ``leaf`` is the hash of a row (see :func:`row_hash`). ``proof`` holds the
    hashes that lead from it to the root, 64 digits each: the siblings of the leaf
    and of its ancestors, level by level, left to right. ``folded_root`` is the root
    that they give with the hash ``changed`` in the leaf's place, or with the leaf
    itself where that is NULL: it equals ``root`` if the row is as it was.

    Groups stand in the order of their names' bytes, NULL first, as a group of its
    own. Rows of one key stand in the order of their hashes; equal rows are leaves
    each. A lone leaf is its group's root, and a lone group's root that of all. An
    empty table gives no rows. Other columns are not looked at. ``levels`` sets the
    size of blocks, not the result.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(name.alias("g"), F.col(f"`{key}`").alias("k"), leaf.alias("hash"), (leaf if changed is None else F.coalesce(changed, leaf)).alias("changed"))
    leaves = store(_numbered(leaves, ["k", "hash", "changed"], levels), "leaves")[0]

    def tops(block: list[tuple]) -> Iterator[tuple]:
        g, number, _, n, _ = block[0]
        size = CHILDREN**levels
        yield g, number // size, number, -(-n // size), Tree([row[4] for row in block], levels_of(n, levels)).top

    node = "g string, block long, at long, n long, hash string"
    blocks = _paths(_per_block(leaves.select("g", "block", "at", "n", "hash"), tops, node), levels)
    blocks = store(blocks, "group-paths")[0]
    groups = blocks.filter("at = 0").select(F.lit("").alias("g"), F.col("g").alias("name"), F.col("top").alias("hash"))
    groups = store(_numbered(groups, ["name"], levels), "groups")[0]
    roots = groups.join(_paths(groups.select("g", "block", "at", "n", "hash"), levels), ["g", "at"]).select(
        F.col("name").alias("g"), F.col("path").alias("rest"), F.col("top").alias("root")
    )
    # Each block's way up goes before its leaves, so that it is sent once and not with every leaf.
    ways = blocks.join(roots, "g").select("g", F.col("at").alias("block"), F.lit(-1).cast("long").alias("at"), F.concat("path", "rest").alias("path"), "top", "root")
    stream = leaves.unionByName(ways, allowMissingColumns=True).select("g", "block", "at", "n", "k", "hash", "changed", "path", "top", "root")

    def fold(block: list[tuple]) -> Iterator[tuple]:
        *_, path, group_root, root = block[0]
        way, tree = Way(path), Tree([row[5] for row in block[1:]], levels_of(block[1][3], levels))
        for i, (_, _, _, _, k, own, new, *_) in enumerate(block[1:]):
            yield k, own, group_root, root, "".join(tree.path(i)) + way.siblings, way.fold(tree.fold(i, new))

    kind = leaves.schema["k"].dataType.simpleString()
    return _per_block(stream, fold, f"key {kind}, leaf string, group_root string, root string, proof string, folded_root string")
