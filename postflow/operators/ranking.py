"""Distributed row numbering: position of every row in an order, without a single-partition window.

Rows are range-partitioned on the order key and sorted within partitions; each
partition numbers its rows locally, and a prefix sum over per-partition counts
(one small row per partition, broadcast) turns local numbers into global
positions. The numbered rows are checkpointed once so both passes see the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def rank_rows(df: DataFrame, order_by: str | None, partitions: int | None = None, name: str = "position") -> DataFrame:
    """Add ``name``: the zero-based position of each row ordered by ``order_by`` (a unique key).

    With ``order_by=None`` rows are numbered in their current order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if order_by is not None:
        df = df.repartitionByRange(n, F.col(order_by)).sortWithinPartitions(order_by)
    numbered = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_base"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS)
    out = numbered.join(F.broadcast(bases), "_pid").withColumn(name, (F.col("_base") + local).cast("bigint"))
    return out.drop("_pid", "_mid", "_base")
