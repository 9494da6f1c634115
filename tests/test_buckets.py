"""The bucketed table: what an upsert writes, replays, repeated and missing keys, and failures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postflow.sinks.buckets import create_buckets, read_buckets, upsert_buckets

SCHEMA = "k string, part int, v string"


def files(root) -> dict[str, float]:
    """Every data file with the time it was written."""
    found = [os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/data") for name in names if name.endswith(".parquet")]
    return {path: os.path.getmtime(path) for path in found}


def content(spark, root):
    return sorted(read_buckets(spark, root).collect(), key=str)


def test_an_upsert_writes_only_the_buckets_that_it_changes(spark, tmp_path):
    root = str(tmp_path / "t")
    rows = {(f"k{i}", i % 3): "old" for i in range(200)}
    create_buckets(spark.createDataFrame([(*k, v) for k, v in rows.items()], SCHEMA), root, ["k", "part"], buckets=16)
    before = files(root)
    one = spark.createDataFrame([("k7", 1, "new")], SCHEMA)
    assert len(upsert_buckets(one, root)) == 1
    after = files(root)
    assert len(after) == len(before) + 1 and before.items() <= after.items()
    assert {(r.k, r.part): r.v for r in content(spark, root)} == rows | {("k7", 1): "new"}
    assert upsert_buckets(one, root) == [] and files(root) == after


def test_repeated_and_missing_keys(spark, tmp_path):
    root = str(tmp_path / "t")
    rows = [("a", 1, "x"), ("a", 1, "y"), ("b", 1, None), (None, 1, "x"), (None, 1, "x"), ("c", None, "x")]
    create_buckets(spark.createDataFrame(rows, SCHEMA), root, ["k", "part"], buckets=3)
    # One of the two rows of a key is as it should be; the other must go.
    upsert_buckets(spark.createDataFrame([("a", 1, "y"), ("b", 1, None), (None, 1, "z"), ("d", 2, None)], SCHEMA), root)
    want = [("a", 1, "y"), ("b", 1, None), ("c", None, "x"), ("d", 2, None), (None, 1, "x"), (None, 1, "x")]
    assert sorted(map(str, content(spark, root))) == sorted(map(str, spark.createDataFrame(want, SCHEMA).collect()))


def test_empty_tables_and_updates(spark, tmp_path):
    root, none = str(tmp_path / "t"), spark.createDataFrame([], SCHEMA)
    create_buckets(none, root, ["k"])
    assert content(spark, root) == [] and upsert_buckets(none, root) == []
    assert upsert_buckets(spark.createDataFrame([("a", 1, "x")], SCHEMA), root) == [] and len(content(spark, root)) == 1


def test_a_failed_upsert_leaves_the_table(spark, tmp_path):
    root = str(tmp_path / "t")
    create_buckets(spark.createDataFrame([("a", 1, "x"), ("b", 1, "x")], SCHEMA), root, ["k"], buckets=2)
    bad = spark.createDataFrame([("a", 1, "y"), ("b", 1, "y")], SCHEMA).withColumn("v", F.when(F.col("k") == "b", F.raise_error(F.lit("broken row"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="broken row"):
        upsert_buckets(bad, root)
    assert {r.v for r in content(spark, root)} == {"x"}
