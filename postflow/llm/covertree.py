"""Near-duplicate vectors by walking two cover trees at once.

A cover tree nests balls whose radii halve from level to level. Two nodes whose
centres are further apart than both radii and the threshold together hold no pair
that is close enough, and are passed over with all below them. What is left at the
leaves is compared exactly, so the pairs are those of a full comparison.

Vectors are only compared within their label. Equal vectors are one node that
counts for all of them. A label with many vectors is split into cells first. Their
centres are the top nodes of a cover tree over a sample, and every vector lives in
the cell of its nearest centre. It also visits those cells whose bounds allow a
link, and no others. Tasks then build the trees of a cell and its guests and walk them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.operators.components import connected_components
from postflow.session import store

BLOCK = 4096
"""Vectors that a task holds of a cell, and as many of its guests. Labels with no more are one cell."""

CELLS = 2
"""Cells for every ``BLOCK`` vectors of a label."""

MOST_CELLS = 1024
"""Cells of a label. Those of very large labels hold several blocks, which all meet."""

LEAF = 24
SLACK = 1e-9
"""What bounds allow for rounding."""


@dataclass
class Node:
    """A ball around ``centre`` (a row) that holds ``members``; a leaf has no children."""

    centre: int
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def distance(cosines: np.ndarray) -> np.ndarray:
    """Between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def cover_tree(x: np.ndarray, members: np.ndarray, reach: float = 2.0) -> Node:
    """The tree of unit vectors ``x[members]``, all within ``reach`` of the first."""
    apart = distance(x[members] @ x[members[0]])
    node = Node(int(members[0]), float(apart.max()) if len(members) > 1 else 0.0, members)
    if len(members) <= LEAF or node.radius < 1e-6:
        return node
    reach = min(reach, node.radius) / 2
    left = members
    while len(left):
        # Candidates for centres are compared together; each takes what those before it left.
        near = distance(x[left] @ x[left[:128]].T) <= reach
        free = np.ones(len(left), bool)
        for i in range(near.shape[1]):
            if free[i]:
                near[i, i] = True
                taken = near[:, i] & free
                free &= ~taken
                own = left[taken]
                node.children.append(cover_tree(x, np.concatenate([[left[i]], own[own != left[i]]]), reach))
        left = left[free]
    return node


def close_pairs(x: np.ndarray, a: Node, b: Node, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows whose cosine reaches the threshold, one below ``a`` and one below ``b``, in arrays of pairs."""
    limit = float(distance(np.array(cosine))) + SLACK
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if not a.children and not b.children:
            i, j = np.nonzero(x[a.members] @ x[b.members].T >= cosine)
            if len(i):
                yield a.members[i], b.members[j]
            continue
        left, right = a.children or [a], b.children or [b]
        ca, cb = np.array([n.centre for n in left]), np.array([n.centre for n in right])
        ra, rb = np.array([n.radius for n in left]), np.array([n.radius for n in right])
        cosines = x[ca] @ x[cb].T
        i, j = np.nonzero(distance(cosines) <= ra[:, None] + rb + limit)
        single = np.array([len(n.members) == 1 for n in left])[i] & np.array([len(n.members) == 1 for n in right])[j]
        alone = single & (cosines[i, j] >= cosine)
        if alone.any():
            yield ca[i[alone]], cb[j[alone]]
        waiting += [(left[p], right[q]) for p, q in zip(i[~single].tolist(), j[~single].tolist())]


def join_parts(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the parts of linked rows. ``part`` holds each row's smallest known row, which stands for itself."""
    while True:
        pa, pb = part[a], part[b]
        apart = pa != pb
        if not apart.any():
            return
        np.minimum.at(part, np.maximum(pa, pb)[apart], np.minimum(pa, pb)[apart])
        while (part != part[part]).any():
            part[:] = part[part]


def unit(vectors) -> np.ndarray:
    """Vectors of one length, none of them zero, as the rows of a matrix, scaled to length 1."""
    x = np.stack([np.asarray(v, float) for v in vectors])
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def column_of_vectors(table: pa.Table, name: str) -> np.ndarray:
    """The unit vectors of a list column."""
    return unit(table.column(name).combine_chunks().flatten().to_numpy().reshape(len(table), -1))


def top_centres(x: np.ndarray, most: int) -> np.ndarray:
    """Rows of ``x`` that are centres of the cover tree's first level with ``most`` nodes, those with most members."""
    level = [cover_tree(x, np.arange(len(x)))]
    while len(level) < most and any(n.children for n in level):
        level = [below for n in level for below in n.children or [n]]
    return np.array([n.centre for n in sorted(level, key=lambda n: -len(n.members))[:most]])


def cells_to_visit(x: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centre of each vector, its distances to all, and which cells after its own may hold a partner.

    A partner in another cell lies beyond the plane halfway between both centres,
    so the vector is no further from that plane than the threshold. Of two
    vectors only that of the earlier cell visits the other.
    """
    cosines = x @ centres.T
    home = cosines.argmax(1)
    limit = float(distance(np.array(cosine))) + SLACK
    lead = cosines[np.arange(len(x)), home][:, None] - cosines
    near = lead <= limit * distance(centres @ centres.T)[home] + SLACK
    return home, distance(cosines), near & (np.arange(len(centres)) > home[:, None])


def in_cells(distinct: DataFrame, cosine: float, block: int) -> DataFrame:
    """Each vector once in its own cell and once in every cell that it visits.

    ``distinct`` has ``g``, ``embedding``, ``id`` and ``copies``; ``cell`` and ``own`` are added.
    """
    kept = distinct.columns
    blocks = distinct.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = distinct.join(blocks, "g").withColumn("block", F.pmod(F.xxhash64("id", "embedding"), F.col("blocks")).cast("int"))
    large = dealt.filter("blocks > 1")

    def centres(table: pa.Table) -> pa.Table:
        x = column_of_vectors(table, "embedding")
        chosen = top_centres(x, min(CELLS * table.column("blocks")[0].as_py(), MOST_CELLS))
        return table.select(["g", "blocks"]).take(chosen).append_column("centre", pa.array(list(x[chosen]), pa.list_(pa.float64())))

    # Blocks are dealt by a hash, so the first is a random sample of its label.
    schema = StructType([large.schema["g"], large.schema["blocks"], *StructType.fromDDL("centre array<double>")])
    found = large.filter("block = 0").groupBy("g").applyInArrow(centres, schema)
    everywhere = found.select("g", "centre", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def visits(table: pa.Table, near: pa.Table) -> pa.Table:
        rows = table.select(kept)
        if not len(rows) or not len(near):
            return rows.append_column("cells", pa.array([[{"cell": 0, "apart": 0.0}]] * len(rows), cell_type))
        # Every block has to number the centres alike.
        middle = column_of_vectors(near, "centre")
        middle = middle[np.lexsort(middle.T)]
        home, apart, others = cells_to_visit(column_of_vectors(table, "embedding"), middle, cosine)
        at = [np.append(h, np.flatnonzero(o)) for h, o in zip(home, others)]
        size = np.array([len(a) for a in at])
        flat = np.concatenate(at)
        values = pa.StructArray.from_arrays([pa.array(flat, pa.int32()), pa.array(apart[np.repeat(np.arange(len(at)), size), flat])], ["cell", "apart"])
        return rows.append_column("cells", pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), values))

    cell_type = pa.list_(pa.struct([("cell", pa.int32()), ("apart", pa.float64())]))
    schema = StructType([*distinct.schema, *StructType.fromDDL("cells array<struct<cell: int, apart: double>>")])
    split = large.groupBy("g", "block").cogroup(everywhere.groupBy("g", "block")).applyInArrow(visits, schema)
    split = store(split, "vector-cells")[0].select(*kept, F.posexplode("cells").alias("at", "c"))
    split = split.select(*kept, "c.cell", "c.apart", (F.col("at") == 0).alias("own"))
    # The ball around a cell's centre that holds all its vectors, and so all partners of its guests.
    radius = split.filter("own").groupBy("g", "cell").agg(F.max("apart").alias("radius"))
    limit = float(distance(np.array(cosine))) + SLACK
    split = split.join(radius, ["g", "cell"]).filter(F.col("own") | (F.col("apart") <= F.col("radius") + limit))
    whole = dealt.filter("blocks = 1").select(*kept, F.lit(0).alias("cell"), F.lit(True).alias("own"))
    return split.select(whole.columns).unionByName(whole)


def link_blocks(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the two blocks of ``rows`` (or within the one): per vector how many, and a vector of its part."""
    first, second = int(rows["i"].iloc[0]), int(rows["j"].iloc[0])
    x = unit(rows["embedding"])
    block, copies, ids = rows["block"].to_numpy(), rows["copies"].to_numpy(np.int64), rows["id"].to_numpy()
    part, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    sides = [np.flatnonzero(block == side) for side in (first, second)]
    if len(sides[0]) and len(sides[1]):
        trees = [cover_tree(x, sides[0])]
        trees.append(trees[0] if first == second else cover_tree(x, sides[1]))
        for a, b in close_pairs(x, *trees, cosine):
            other = a != b
            a, b = a[other], b[other]
            links += np.bincount(a, copies[b], len(rows)).astype(np.int64)
            if first != second:
                links += np.bincount(b, copies[a], len(rows)).astype(np.int64)
            join_parts(part, a, b)
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "part": ids[part[linked]]})


def near_vectors(
    vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", label: str = "label", cosine: float = 0.98, block: int = BLOCK
) -> DataFrame:
    """``key, n_links, component`` for every row: how many others are linked directly, and the smallest key that links reach.

    Two vectors are linked if their labels are equal and not NULL and their
    cosine, in double precision, is at least ``cosine``. Vectors that are NULL,
    empty or zero, or hold NULL, NaN or infinite components, have no links, and
    neither have vectors of different lengths. ``key`` is an integer; rows of
    one key are told apart by their vectors only, and those with a NULL key are
    not linked.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{embedding}`").cast("array<double>").alias("embedding"), F.col(f"`{label}`").alias("label"))
    e = F.col("embedding")
    finite = F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(e, lambda v: v != 0)
    group = F.struct("label", F.size(e).alias("size"))
    distinct = rows.filter(usable).groupBy(group.alias("g"), "embedding").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = store(distinct, "distinct-vectors")[0]
    met = in_cells(distinct, cosine, block)
    # A cell's own vectors meet each other and its guests, in blocks; guests don't meet.
    own, blocks = F.col("own"), lambda rows: F.ceil(F.count_if(rows) / block).cast("int")
    sizes = met.groupBy("g", "cell").agg(blocks(F.col("own")).alias("homes"), blocks(~F.col("own")).alias("guests"))
    dealt = met.join(sizes, ["g", "cell"]).withColumn("hash", F.xxhash64("id", "embedding", F.lit(1)))
    dealt = dealt.withColumn("block", F.when(own, F.pmod("hash", "homes")).otherwise(F.col("homes") + F.pmod("hash", "guests")).cast("int"))
    last = F.when(own, F.col("homes") + F.col("guests")).otherwise(F.col("homes")) - 1
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    dealt = dealt.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    found = dealt.groupBy("g", "cell", "i", "j").applyInPandas(lambda pdf: link_blocks(pdf, cosine), "id long, links long, part long")
    found = store(found, "vector-links")[0]
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("id", "part"))
    # From one vector of each set of equal ones to all rows.
    members = rows.filter(usable).select("id", group.alias("g"), "embedding").join(distinct.withColumnRenamed("id", "first"), ["g", "embedding"])
    members = members.select("id", "first", "copies").distinct()
    placed = members.join(links.withColumnRenamed("id", "first"), "first", "left").join(parts.withColumnRenamed("node", "first"), "first", "left")
    placed = placed.groupBy("id").agg(
        F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.min(F.coalesce("component", "first")).alias("component")
    )
    return rows.select("id").join(placed, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )
