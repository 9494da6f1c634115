"""Connected components by graph contraction, as DataFrame joins and grouped minima.

Every round gives each vertex a random priority, lets it take the best vertex
within two steps as its representative, and replaces both ends of every edge by
their representatives. Edges inside a merged part vanish, so the graph shrinks
by a constant factor a round whatever its shape: chains, stars and cliques all
take a number of rounds that grows with the logarithm of their size. When no
edge is left, the representatives of all rounds are followed back to the first.

Rounds are stored in the job's shared folder and read again, which keeps plans
short, gives the planner true sizes, and survives lost executors. Grouped minima
are combined before they are shuffled, so a vertex with very many edges is no
single task's work, and no pairs of neighbours are ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.session import delete_own, store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every vertex of ``edges`` (its first two columns, of one ordered type).

    ``component`` is the smallest vertex that links reach, the vertex itself
    included. An edge from a vertex to itself only lists it. Edges with a NULL
    end are no edges; repeated edges count once; no edges give no rows.
    """
    spark = edges.sparkSession
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    pairs, _ = store(edges.select(a.alias("a"), b.alias("b")).filter("a IS NOT NULL AND b IS NOT NULL"), "edges")
    nodes = pairs.select("a").union(pairs.select("b")).distinct()
    graph, path = store(pairs.filter("a <> b").union(pairs.filter("a <> b").select("b", "a")).distinct(), "graph")
    rounds: list[DataFrame] = []
    while not graph.isEmpty():
        found, _ = store(_representatives(graph, len(rounds)), "representatives")
        rounds.append(found)
        left, right = (found.select(F.col("v").alias(end), F.col("r").alias(f"r{end}")) for end in "ab")
        merged = graph.join(left, "a").join(right, "b").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        smaller, smaller_path = store(merged.filter("a <> b").distinct(), "graph")
        delete_own(spark, path)
        graph, path = smaller, smaller_path
    if not rounds:
        return nodes.select(F.col("a").alias("node"), F.col("a").alias("component"))
    # v -> r of the last round, then of the one before, followed by what r became later.
    last = rounds.pop()
    while rounds:
        later = last.select(F.col("v").alias("r"), F.col("r").alias("next"))
        followed = rounds.pop().join(later, "r", "left").select("v", F.coalesce("next", "r").alias("r"))
        last = store(followed, "followed")[0]
    smallest = last.groupBy("r").agg(F.min("v").alias("component"))
    joined = last.join(smallest, "r").select(F.col("v").alias("node"), "component")
    return nodes.withColumnRenamed("a", "node").join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _representatives(graph: DataFrame, turn: int) -> DataFrame:
    """``v, r``: the vertex of best priority within two steps of each vertex, itself included."""
    rank = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("rank"), F.col(c).alias("v"))
    near = graph.groupBy("a").agg(F.min(rank("b")).alias("n")).select("a", F.least("n", rank("a")).alias("n"))
    beyond = graph.join(near.select(F.col("a").alias("b"), "n"), "b").groupBy("a").agg(F.min("n").alias("n"))
    return beyond.select(F.col("a").alias("v"), F.least("n", rank("a"))["v"].alias("r"))


def link_edges(rows: DataFrame, node: str, links: Sequence[tuple[str, Column]]) -> DataFrame:
    """``node, key`` edges: one per row and link column whose value may link (``links``: name, usable value).

    Row ids and link values are vertices of one graph, so pass the row id as a string.
    """
    keys = F.array(*[F.concat(F.lit(f"{name}:"), value) for name, value in links])
    return rows.select(F.col(node).alias("node"), F.explode(keys).alias("key")).filter("key IS NOT NULL").distinct()


def components(rows: DataFrame, node: str, links: Sequence[tuple[str, Column]]) -> DataFrame:
    """``node, cluster_id, cluster_size`` for every row; a row without links is a cluster alone.

    ``node`` is a column of integers. Link values are vertices of the graph too
    (``name:value``, which no row id looks like), so rows that share a value are
    joined through it and never paired.
    """
    ids = rows.select(F.col(node).alias("id"), F.col(node).cast("string").alias("node")).distinct()
    reached = connected_components(link_edges(rows.withColumn(node, F.col(node).cast("string")), node, links))
    placed = ids.join(reached, "node", "left").select("id", F.coalesce("component", "node").alias("group"))
    groups = placed.groupBy("group").agg(F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return placed.join(groups, "group").select(F.col("id").alias(node), "cluster_id", "cluster_size")
