"""Connected components against a plain union-find, on shapes that are hard for label passing."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from postflow.operators.components import components, connected_components


def union_find(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def inward(n):
    """A chain whose members are numbered from both ends towards the middle."""
    order = list(range(0, n, 2)) + list(range(1, n, 2))[::-1]
    return list(zip(order, order[1:]))


@pytest.mark.parametrize(
    "edges",
    [
        inward(1000),
        [(0, i) for i in range(1, 400)] + [(1000, i) for i in range(1001, 1400)] + [(399, 1399)],
        [(r.randrange(300), r.randrange(300)) for r in [random.Random(5)] for _ in range(200)],
        [(4, 4), (7, 3), (7, 3), (3, 7)],
    ],
    ids=["chain", "stars", "random", "loop and repeats"],
)
def test_matches_union_find(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == union_find(edges)


def test_no_edges_and_null_ends(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
    found = connected_components(spark.createDataFrame([(1, None), (2, 5)], "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(2, 2), (5, 2)]


def test_rows_chained_by_two_kinds_of_link(spark):
    n = 300
    order = list(range(0, n, 2)) + list(range(1, n, 2))[::-1]
    rows = [(row, f"u{i // 2}", f"i{(i + 1) // 2}") for i, row in enumerate(order)] + [(n, None, None)]
    df = spark.createDataFrame(rows, "id long, u string, i string")
    found = {r.id: (r.cluster_id, r.cluster_size) for r in components(df, "id", [("u", F.col("u")), ("i", F.col("i"))]).collect()}
    assert found == {**{i: (0, n) for i in range(n)}, n: (n, 1)}
