"""The message topic as a DataFrame with the columns of Spark's Kafka source.

``read_topic`` reads Kafka when given ``kafka.bootstrap.servers`` and otherwise
a folder (or single file) of Parquet holding the same seven broker columns, the
local stand-in used by tests. Both share one code path downstream.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.schema import BROKER_SCHEMA
from postflow.sources.tables import is_folder, stream_glob


def is_kafka(options: Mapping[str, str] | None) -> bool:
    return bool(options) and "kafka.bootstrap.servers" in options


def kafka_options(servers: str, topic: str, starting_offsets: str | Mapping[int, int] = "earliest", **extra: str) -> dict[str, str]:
    """Option map of Spark's Kafka source for one topic.

    ``starting_offsets`` is ``earliest``, ``latest`` or a map from partition to offset.
    """
    if isinstance(starting_offsets, Mapping):
        starting = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    else:
        starting = starting_offsets
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting, **extra}


def read_topic(
    spark: SparkSession,
    location: str | None = None,
    *,
    stream: bool = False,
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the topic as a batch or streaming DataFrame with the seven broker columns."""
    if is_kafka(options):
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**options).load()
    if location is None:
        raise ValueError("a topic location or Kafka options are required")
    if stream:
        reader = spark.readStream.schema(BROKER_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(location if is_folder(spark, location) else stream_glob(location))
    return spark.read.schema(BROKER_SCHEMA).parquet(location)


def from_offsets(df: DataFrame, marks: DataFrame) -> DataFrame:
    """Messages at or after a start mark per partition (``marks``: topic, partition, start).

    This is ``startingOffsets`` for the stand-in. ``marks`` holds one row per
    topic partition, so it is broadcast; partitions without a mark start at 0.
    """
    joined = df.join(F.broadcast(marks), ["topic", "partition"], "left")
    return joined.filter(F.col("offset") >= F.coalesce(F.col("start"), F.lit(0))).drop("start")


def log_end(df: DataFrame) -> DataFrame:
    """Per topic partition, the offset after its last message (``topic, partition, log_end``)."""
    return df.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))
