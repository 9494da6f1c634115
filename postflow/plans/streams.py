"""Streaming queries over the topic table.

Each query reads ``pin_messages`` as a stream from its earliest message, runs
until the topic is drained, restarts once from the same checkpoint (which must
deliver nothing twice), and returns the sink read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.schema import BROKER_COLUMNS, RECORD_FIELDS, STREAM_LAYOUT
from postflow.session import table_path, work_dir
from postflow.sinks.buckets import read_buckets
from postflow.sinks.tables import read_batches
from postflow.sources.landing import read_json_records
from postflow.sources.tables import stream_glob
from postflow.streaming import jobs as J
from pyspark.sql import types as T

ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("payload", T.StringType())]
)


def topic_path(sf_dir: str) -> str:
    """The topic table of a folder of tables."""
    return table_path(sf_dir, "pin_messages")


def twice(run: Callable[[], object]) -> None:
    """Run a drained stream, then restart it from its checkpoint."""
    run()
    run()


def archive_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every message with a value into the landing zone, resumably; read it back."""
    work = work_dir(spark, "archive")
    twice(lambda: J.archive(spark, topic_path(sf_dir), f"{work}/landing", f"{work}/checkpoint"))
    return read_json_records(spark, f"{work}/landing", ARCHIVE_SCHEMA)


def topic_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deliver the topic from its earliest message across a stop and restart; every message once."""
    work = work_dir(spark, "resume")
    twice(lambda: J.replay(spark, topic_path(sf_dir), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(*BROKER_COLUMNS)


def topic_subscribe_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages at or after a start mark per partition: half of each partition's messages, by default."""
    work = work_dir(spark, "latest")
    topic = topic_path(sf_dir)
    msgs = spark.read.parquet(topic)
    marks = msgs.groupBy("topic", "partition").agg(F.floor(F.count(F.lit(1)) / 2).cast("bigint").alias("start"))
    twice(lambda: J.replay(spark, topic, f"{work}/out", f"{work}/checkpoint", starts=marks))
    return spark.read.parquet(f"{work}/out").select(*BROKER_COLUMNS)


def stream_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct decoded record once across all micro-batches and restarts."""
    work = work_dir(spark, "distinct")
    twice(lambda: J.distinct_records(spark, topic_path(sf_dir), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(*RECORD_FIELDS)


def stream_distinct_watermark(spark: SparkSession, sf_dir: str, delay: str = "1 hour") -> DataFrame:
    """Records deduplicated within an event-time watermark on the broker timestamp."""
    work = work_dir(spark, "distinct-watermark")
    twice(lambda: J.distinct_records_watermarked(spark, topic_path(sf_dir), f"{work}/out", f"{work}/checkpoint", delay))
    return spark.read.parquet(f"{work}/out").select(*RECORD_FIELDS)


def clean_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned stream rows in the stream order."""
    work = work_dir(spark, "clean-stream")
    twice(lambda: J.clean_to_files(spark, topic_path(sf_dir), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(*STREAM_LAYOUT)


def foreach_batch_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each micro-batch of decoded records appended to a table by a callback."""
    work = work_dir(spark, "foreach-batch")
    writer = J.batch_table_writer(f"{work}/table")
    twice(lambda: J.append_records(spark, topic_path(sf_dir), writer, f"{work}/checkpoint"))
    return read_batches(spark, f"{work}/table").select("partition", "offset", "element", *RECORD_FIELDS)


def _live_target(spark: SparkSession, work: str, exactly_once: bool):
    url = spark.conf.get("postflow.jdbc.url", None)
    if url and not exactly_once:
        return J.jdbc_writer(url, spark.conf.get("postflow.jdbc.table", "pin_posts_live"))
    writer = J.batch_table_writer(f"{work}/table")
    return J.exactly_once_writer(f"{work}/table", writer) if exactly_once else writer


def live_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned stream rows appended batch by batch to a relational table; read back after a restart."""
    work = work_dir(spark, "live-load")
    handler = _live_target(spark, work, exactly_once=False)
    twice(lambda: J.live_load(spark, topic_path(sf_dir), handler, f"{work}/checkpoint"))
    return read_batches(spark, f"{work}/table").select(*STREAM_LAYOUT)


def live_load_exactly_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Live load whose sink stores each batch with its id atomically and ignores replayed ids."""
    work = work_dir(spark, "live-load-once")
    handler = _live_target(spark, work, exactly_once=True)
    twice(lambda: J.live_load(spark, topic_path(sf_dir), handler, f"{work}/checkpoint"))
    return read_batches(spark, f"{work}/table").select(*STREAM_LAYOUT)


def stream_latest_per_pin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest cleaned version of every post, upserted batch by batch."""
    work = work_dir(spark, "latest-per-pin")
    twice(lambda: J.latest_per_pin(spark, topic_path(sf_dir), f"{work}/table", f"{work}/checkpoint"))
    return read_buckets(spark, f"{work}/table")


def undelivered_requests(spark: SparkSession, sf_dir: str, delay: str = "7 days") -> DataFrame:
    """Accepted API requests whose post never appeared on the topic in time."""
    work = work_dir(spark, "deliveries")
    path = table_path(sf_dir, "post_requests")

    def run():
        requests = spark.readStream.schema(spark.read.parquet(path).schema).parquet(stream_glob(path))
        J.note_deliveries(requests, J.topic_stream(spark, topic_path(sf_dir)), f"{work}/posts", f"{work}/checkpoint")

    twice(run)
    return J.undelivered(spark, f"{work}/posts", delay)


def stream_late_messages(spark: SparkSession, sf_dir: str, delay_us: int = 600_000_000) -> DataFrame:
    """Messages more than the delay behind their partition's high mark."""
    work = work_dir(spark, "late")
    twice(lambda: J.late_messages(spark, topic_path(sf_dir), f"{work}/late", f"{work}/state", f"{work}/checkpoint", delay_us))
    return read_batches(spark, f"{work}/late").select("partition", "offset", "timestamp", "behind_us")


def _merged(spark: SparkSession, sf_dir: str, name: str, partial, merge, decode: bool) -> DataFrame:
    work = work_dir(spark, name)
    twice(lambda: J.partial_aggregates(spark, topic_path(sf_dir), f"{work}/partials", f"{work}/checkpoint", partial, decode))
    return merge(read_batches(spark, f"{work}/partials"))


def stream_category_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records and distinct posts per category in hourly event-time windows."""
    return _merged(spark, sf_dir, "category-windows", J.window_partials, J.merge_window_partials, True)


def pin_activity_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Session windows of each post's records on the topic."""
    return _merged(spark, sf_dir, "sessions", J.session_partials, J.merge_session_partials, True)


def hourly_topic_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages, NULL values and payload bytes per partition per UTC hour."""
    return _merged(spark, sf_dir, "hourly-volume", J.volume_partials, J.merge_volume_partials, False)


# Reference SQL (DuckDB, tables as views under their names) for the queries above.

HOURLY_VOLUME_SQL = """
SELECT partition, to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600) AS hour_start,
       count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes
FROM pin_messages GROUP BY ALL
"""

BROKER_ROWS_SQL = """SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM pin_messages"""

SECOND_HALF_OF_PARTITIONS_SQL = """
SELECT m.key, m.value, m.topic, m.partition, m."offset", m.timestamp, m.timestampType
FROM pin_messages m JOIN (SELECT topic, partition, count(*) // 2 AS start FROM pin_messages GROUP BY ALL) s
  ON s.topic = m.topic AND s.partition = m.partition
WHERE m."offset" >= s.start
"""

ARCHIVED_PAYLOADS_SQL = """SELECT partition, "offset", decode(value) AS payload FROM pin_messages WHERE value IS NOT NULL"""
