"""Positions, seeded draws and bounded takes over tables and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.operators.ranking import rank_rows
from postflow.schema import BROKER_COLUMNS


def rows_at(df: DataFrame, order_by: str, offset: int = 0, count: int = 1) -> DataFrame:
    """Rows at zero-based positions ``offset`` to ``offset + count - 1`` of ``df`` ordered by ``order_by``.

    Positions past the last row give no row. ``position`` comes first. Only
    ``order_by``, a unique key, is sorted and numbered; whole rows are fetched by it.
    """
    lo, hi = int(offset), int(offset) + int(count) - 1
    picked = rank_rows(df.select(order_by), order_by).filter(F.col("position").between(lo, hi))
    return df.join(picked, order_by).select("position", *df.columns)


def draw_positions(spark: SparkSession, n: int, seed: int, max_position: int) -> DataFrame:
    """Draws ``i`` = 0..n-1 at position ``h mod (max_position + 1)``, ``h`` the first 15 hex digits of md5('<seed>:<i>')."""
    draws = spark.range(int(n)).withColumnRenamed("id", "draw")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("draw").cast("string")))
    h = F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(20,0)")
    pos = (h % F.lit(int(max_position) + 1)).cast("bigint")
    return draws.select(F.col("draw").cast("bigint"), pos.alias("position"))


def sample_positions(df: DataFrame, order_by: str, n: int = 1000, seed: int = 100, max_position: int = 11000) -> DataFrame:
    """Uniform draws with replacement of rows by position, reproducible from ``seed``.

    A row drawn twice appears twice; draws past the last row give no row.
    """
    ranked = rank_rows(df.select(order_by), order_by)
    drawn = draw_positions(df.sparkSession, n, seed, max_position).join(ranked, "position")
    return df.join(drawn, order_by).select("draw", "position", *df.columns)


def sample_fraction(df: DataFrame, fraction: float = 0.1, seed: int = 100) -> DataFrame:
    """Poisson sample with replacement: each row's copy count has mean ``fraction``."""
    return df.sample(withReplacement=True, fraction=float(fraction), seed=int(seed))


def committed_positions(commits: DataFrame) -> DataFrame:
    """Each group's current position per topic partition: its latest commit by time.

    Ties on ``committed_at`` go to the smaller offset; identical rows count once.
    A partial aggregate per key, so the commit log is never sorted as a whole.
    """
    latest = F.min(F.struct(F.negative(F.unix_micros("committed_at")).alias("t"), F.col("committed_offset").alias("o")))
    agg = commits.groupBy("group_id", "topic", "partition").agg(latest.alias("_c"))
    return agg.select(
        "group_id",
        "topic",
        "partition",
        F.col("_c.o").alias("committed_offset"),
        F.timestamp_micros(F.negative(F.col("_c.t"))).alias("committed_at"),
    )


def group_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """``topic, partition, start`` of one consumer group (one small row per partition)."""
    pos = committed_positions(commits.filter(F.col("group_id") == group_id))
    return pos.select("topic", "partition", F.col("committed_offset").alias("start"))


def bounded_take(messages: DataFrame, positions: DataFrame, n: int = 202) -> DataFrame:
    """At most ``n`` non-NULL messages at or after each partition's position, in partition and offset order.

    ``positions`` (topic, partition, start) has one row per partition and is
    broadcast; partitions without a position start at 0. The take is a top-n,
    computed per partition before the merge.
    """
    joined = messages.join(F.broadcast(positions), ["topic", "partition"], "left")
    candidates = joined.filter(F.col("value").isNotNull() & (F.col("offset") >= F.coalesce("start", F.lit(0))))
    return candidates.orderBy("partition", "offset").limit(int(n)).select(*BROKER_COLUMNS)


def next_positions(taken: DataFrame, group_id: str) -> DataFrame:
    """Commit rows moving ``group_id`` past the last taken message of each partition."""
    return taken.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
        F.lit("").alias("metadata"),
    )


def with_object_key(taken: DataFrame, prefix: str = "api_data/", suffix: str = ".json") -> DataFrame:
    """Number bounded-take rows from 0 in partition, offset order and name them ``<prefix><seq><suffix>``.

    The input is already capped, so the numbering window is small by construction.
    """
    w = Window.orderBy("partition", "offset")
    seq = (F.row_number().over(w) - 1).cast("int")
    return taken.withColumn("seq", seq).withColumn(
        "object_key", F.concat(F.lit(prefix), F.col("seq").cast("string"), F.lit(suffix))
    )
