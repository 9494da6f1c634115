"""Shards of bounded size by extendible hashing.

Rows are hashed, and a directory of hash prefixes says which shard a row belongs
to. A shard that is larger than the limit is split on one more bit of the hash,
and only that one, until all fit. New rows so change few shards.

The directory is built from the total size of every prefix at a depth where
nearly all fit: a shard is the shortest prefix that fits. Rows under prefixes
that are still too large go on to a deeper directory.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.session import store

BITS = 63
SPARE = 3
"""Bits of a directory beyond those that equal shards would need."""


def _prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of column ``h``."""
    return F.expr(f"shiftrightunsigned(h, {BITS - bits})") if isinstance(bits, int) else F.call_function("shiftrightunsigned", "h", F.lit(BITS) - bits)


def assign_shards(rows: DataFrame, key: str, n_bytes: str, limit: int) -> DataFrame:
    """``rows`` with ``shard, shard_bytes, shard_rows``, which replace columns of these names.

    ``shard`` is the prefix in binary digits, empty where one shard holds all.
    A row that is larger than the limit is a shard alone. Half of the bits hash
    the key; those beyond hash the row's place, so that rows of one key, or equal
    rows, can be split too. A NULL size counts as 0.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    by_key = F.expr("shiftleft(shiftrightunsigned(xxhash64(k), 32), 31)")
    by_place = F.expr("shiftrightunsigned(xxhash64(monotonically_increasing_id()), 33)")
    whole = rows.select(F.struct("*").alias("row"), F.col(f"`{key}`").alias("k"), F.col(f"`{n_bytes}`").cast("long").alias("b"))
    left = store(whole.select("row", "b", by_key.bitwiseOR(by_place).alias("h")), "hashed", "zstd")[0]
    total = left.agg(F.sum("b")).first()[0] or 0
    first, depth = 0, min(BITS, ceil(log2(max(1, total / limit))) + SPARE)
    done: list[DataFrame] = []
    while True:
        directory = store(_directory(left, first, depth, limit), "directory")[0]
        placed = left.withColumn("bin", _prefix(depth)).join(directory, "bin", "left")
        done.append(placed.filter("bits IS NOT NULL"))
        if depth == BITS or directory.filter("bits IS NULL").isEmpty():
            break
        left = store(placed.filter("bits IS NULL").select("row", "b", "h"), "oversized", "zstd")[0]
        first, depth = depth + 1, min(BITS, depth + 8)
    digits = F.lpad(F.bin(F.call_function("shiftrightunsigned", F.col("h"), F.lit(BITS) - F.col("bits"))), F.col("bits"), F.lit("0"))
    found = reduce(DataFrame.unionByName, done).withColumn("shard", F.when(F.col("bits") == 0, "").otherwise(digits))
    added = ["shard", "shard_bytes", "shard_rows"]
    return found.select(*[F.col(f"row.`{c}`") for c in rows.columns if c not in added], *added)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write rows with their shards as Parquet, each shard in a folder of its own: ``path/prefix=b<digits>``.

    A task writes a shard as a whole, as it fits the limit.
    """
    named = assigned.withColumn("prefix", F.concat(F.lit("b"), "shard"))
    named.repartition("prefix").write.partitionBy("prefix").option("compression", "zstd").parquet(path)


def _directory(rows: DataFrame, first: int, depth: int, limit: int) -> DataFrame:
    """Per prefix of ``depth`` bits (``bin``), the shortest prefix of ``first`` bits or more that fits, NULL where none does."""
    bins = rows.groupBy(_prefix(depth).alias("bin")).agg(F.sum(F.coalesce("b", F.lit(0))).alias("bytes"), F.count(F.lit(1)).alias("n"))
    every = bins.withColumn("bits", F.explode(F.sequence(F.lit(first), F.lit(depth))))
    every = every.withColumn("prefix", F.call_function("shiftrightunsigned", F.col("bin"), F.lit(depth) - F.col("bits")))
    sizes = every.groupBy("bits", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
    last = F.lit(depth == BITS) & (F.col("bits") == BITS)
    fits = sizes.filter((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | last)
    chosen = every.join(fits, ["bits", "prefix"], "left").groupBy("bin").agg(
        F.min(F.when(F.col("shard_rows").isNotNull(), F.struct("bits", "shard_bytes", "shard_rows"))).alias("s")
    )
    return chosen.select("bin", "s.bits", "s.shard_bytes", "s.shard_rows")
