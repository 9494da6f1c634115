"""Publishing keyless messages: to Kafka, or to the Parquet stand-in with broker columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.ranking import rank_rows
from postflow.schema import BROKER_COLUMNS, BROKER_SCHEMA
from postflow.sources.topic import is_kafka


def write_topic(
    df: DataFrame,
    topic: str,
    *,
    location: str | None = None,
    options: Mapping[str, str] | None = None,
    partitions: int = 1,
    order_by: Column | str | None = None,
    value: str = "value",
) -> None:
    """Send one keyless message per row of ``df[value]`` (text or binary) to ``topic``.

    With Kafka options the rows go to Kafka, which assigns partitions and
    offsets. The stand-in appends Parquet files to ``location``: messages are
    spread round-robin over ``partitions`` by position and numbered after the
    partition's current end, with the time of the write as create time.
    """
    payload = F.col(value).cast("binary")
    if is_kafka(options):
        df.select(F.lit(None).cast("binary").alias("key"), payload.alias("value")).write.format("kafka").options(
            **options
        ).option("topic", topic).save()
        return
    if location is None:
        raise ValueError("a topic location or Kafka options are required")
    spark = df.sparkSession
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    source = df.select(payload.alias("value"), *([order.alias("_order")] if order is not None else []))
    ranked = rank_rows(source, "_order" if order is not None else None)
    n = F.lit(int(partitions))
    numbered = ranked.select(
        "value",
        (F.col("position") % n).cast("int").alias("partition"),
        (F.col("position") / n).cast("bigint").alias("_rel"),
    )
    if path_exists(spark, location):
        # Continue each partition after its current end (one small row per partition).
        ends = spark.read.schema(BROKER_SCHEMA).parquet(location).groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
        numbered = numbered.join(F.broadcast(ends), "partition", "left")
    else:
        numbered = numbered.withColumn("_end", F.lit(None).cast("bigint"))
    out = numbered.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value"),
        F.lit(topic).alias("topic"),
        "partition",
        (F.coalesce(F.col("_end"), F.lit(0)) + F.col("_rel")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.select(*BROKER_COLUMNS).write.mode("append").parquet(location)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system (a metadata call on the driver)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
