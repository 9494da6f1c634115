"""Streaming jobs: archive, replay, distinct, cleaning, live load, latest state and event-time reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.operators import events as E
from postflow.operators import profiles as P
from postflow.operators.cleaning import clean, dedupe, dedupe_within_watermark
from postflow.operators.messages import utf8_text, validate, with_records
from postflow.schema import BATCH_LAYOUT, RECORD_FIELDS, STREAM_LAYOUT
from postflow.sinks.buckets import bucket_writer
from postflow.sinks.tables import BATCH_COLUMN, append_batch, read_batches, stored_batches
from postflow.sources.topic import read_topic

BatchWriter = Callable[[DataFrame, int], None]
KafkaOptions = Mapping[str, str] | None
"""Options of Spark's Kafka source. Every job that takes them reads that topic instead of a folder."""


def topic_stream(spark: SparkSession, topic: str, max_files_per_trigger: int | None = None, options: KafkaOptions = None) -> DataFrame:
    """The topic as a streaming DataFrame from its earliest message."""
    return read_topic(spark, topic, stream=True, options=options, max_files_per_trigger=max_files_per_trigger)


def stream_records(messages: DataFrame) -> DataFrame:
    """Decoded stream records with their message's position and create time."""
    # Not the bare column: Spark would first filter on it, and for that parse every payload again.
    records = F.coalesce("records", F.array())
    recs = with_records(messages).select("timestamp", "partition", "offset", F.posexplode(records).alias("element", "r"))
    return recs.select("timestamp", "partition", "offset", "element", *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS])


def run_until_drained(writer, checkpoint: str) -> StreamingQuery:
    """Start a stream that processes everything available now, in micro-batches, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to files with the exactly-once file sink, until the source is drained."""
    writer = df.writeStream.format(fmt).option("path", path).outputMode("append")
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    return run_until_drained(writer, checkpoint)


def to_batches(df: DataFrame, handler: BatchWriter, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Hand each micro-batch with its id to ``handler`` until the source is drained."""
    return run_until_drained(df.writeStream.outputMode(output_mode).foreachBatch(handler), checkpoint)


def batch_table_writer(root: str) -> BatchWriter:
    """A micro-batch handler storing each batch exactly once in the batch table at ``root``."""

    def write(df: DataFrame, batch_id: int) -> None:
        append_batch(df, root, batch_id)

    return write


def exactly_once_writer(root: str, write: BatchWriter | None = None) -> BatchWriter:
    """A handler that ignores batch ids already stored and stores a batch's rows with its id atomically."""
    store = write or batch_table_writer(root)

    def handle(df: DataFrame, batch_id: int) -> None:
        if batch_id in stored_batches(df.sparkSession, root):
            return
        store(df, batch_id)

    return handle


def archive(spark: SparkSession, topic: str, landing: str, checkpoint: str, max_files_per_trigger: int | None = None, options: KafkaOptions = None) -> StreamingQuery:
    """Copy every message with a value, uncleaned, into the landing zone as JSON lines.

    Each line holds the message's partition, offset, create time (microseconds) and payload.
    Progress is checkpointed per partition, so a restart resumes where the last
    run stopped; the file sink never rewrites earlier files.
    """
    msgs = topic_stream(spark, topic, max_files_per_trigger, options)
    out = msgs.filter(F.col("value").isNotNull()).select(
        "partition", "offset", F.unix_micros("timestamp").alias("created_us"), utf8_text(F.col("value")).alias("payload")
    )
    return to_files(out, landing, checkpoint, fmt="json")


def replay(spark: SparkSession, topic: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None, options: KafkaOptions = None, starts: DataFrame | None = None) -> StreamingQuery:
    """Deliver the topic's messages, unchanged, to files; ``starts`` (topic, partition, start) skips earlier offsets."""
    msgs = topic_stream(spark, topic, max_files_per_trigger, options)
    if starts is not None:
        msgs = msgs.join(F.broadcast(starts), ["topic", "partition"], "left").filter(
            F.col("offset") >= F.coalesce(F.col("start"), F.lit(0))
        ).drop("start")
    return to_files(msgs, out, checkpoint)


def distinct_records(spark: SparkSession, topic: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None, options: KafkaOptions = None) -> StreamingQuery:
    """Emit each distinct record once across all micro-batches and restarts (state in the checkpoint)."""
    recs = stream_records(topic_stream(spark, topic, max_files_per_trigger, options)).select(*RECORD_FIELDS)
    return to_files(dedupe(recs), out, checkpoint)


def distinct_records_watermarked(
    spark: SparkSession, topic: str, out: str, checkpoint: str, delay: str = "1 hour", max_files_per_trigger: int | None = None, options: KafkaOptions = None
) -> StreamingQuery:
    """Deduplicate records within an event-time watermark on the broker timestamp.

    Rows later than the watermark are dropped and state for a record expires
    after ``delay``, so state stays bounded; a record seen again after that is
    emitted again.
    """
    recs = stream_records(topic_stream(spark, topic, max_files_per_trigger, options)).select("timestamp", *RECORD_FIELDS)
    return to_files(dedupe_within_watermark(recs, "timestamp", delay, RECORD_FIELDS).select(*RECORD_FIELDS), out, checkpoint)


def cleaned_stream(messages: DataFrame) -> DataFrame:
    """The cleaned stream rows: per-record rules, stream-wide deduplication, blanks to NULL, stream order."""
    return clean(stream_records(messages).select(*RECORD_FIELDS), STREAM_LAYOUT)


def clean_to_files(spark: SparkSession, topic: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None, options: KafkaOptions = None) -> StreamingQuery:
    """Run the stream cleaning job into files."""
    return to_files(cleaned_stream(topic_stream(spark, topic, max_files_per_trigger, options)), out, checkpoint)


def append_records(spark: SparkSession, topic: str, handler: BatchWriter, checkpoint: str, max_files_per_trigger: int | None = None, options: KafkaOptions = None) -> StreamingQuery:
    """Pass each micro-batch of decoded records (partition, offset, element, fields) to ``handler``."""
    recs = stream_records(topic_stream(spark, topic, max_files_per_trigger, options)).drop("timestamp")
    return to_batches(recs, handler, checkpoint)


def live_load(spark: SparkSession, topic: str, handler: BatchWriter, checkpoint: str, max_files_per_trigger: int | None = None, options: KafkaOptions = None) -> StreamingQuery:
    """Clean the topic stream and hand every micro-batch of cleaned rows to a relational writer."""
    return to_batches(cleaned_stream(topic_stream(spark, topic, max_files_per_trigger, options)), handler, checkpoint)


def jdbc_writer(url: str, table: str, properties=None) -> BatchWriter:
    """A micro-batch handler appending to a relational table over JDBC (at least once on retries)."""
    from postflow.sinks.jdbc import write_jdbc

    def write(df: DataFrame, batch_id: int) -> None:
        write_jdbc(df, url, table, "append", properties)

    return write


def latest_per_pin(spark: SparkSession, topic: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, options: KafkaOptions = None) -> StreamingQuery:
    """Keep the latest cleaned version per post: a stateful max per key, changed keys upserted each batch.

    The aggregation state holds one row per post; update mode emits only the
    keys a batch changed. ``target`` is a bucketed table with one row per post.
    """
    recs = E.cleaned_records(stream_records(topic_stream(spark, topic, max_files_per_trigger, options)))
    order = F.struct("timestamp", "partition", "offset", "element")
    row = F.struct(*[F.col(c) for c in BATCH_LAYOUT], F.col("partition").alias("last_partition"), F.col("offset").alias("last_offset"))
    latest = recs.filter(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(F.max_by(row, order).alias("r"))
    return to_batches(latest.select("r.*"), bucket_writer(target, ["unique_id"]), checkpoint, output_mode="update")


def late_messages(spark: SparkSession, topic: str, target: str, state: str, checkpoint: str, delay_us: int = 600_000_000, max_files_per_trigger: int | None = None, options: KafkaOptions = None) -> StreamingQuery:
    """Flag messages far behind their partition's high mark, carrying the marks from batch to batch.

    The carried state is one row per partition, stored per batch id next to the
    output, so a replayed batch recomputes the same rows and the same state.
    """

    def handle(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        earlier = [b for b in stored_batches(session, state) if b < batch_id]
        carried = None
        if earlier:
            carried = session.read.parquet(state).filter(F.col(BATCH_COLUMN) == earlier[-1]).select("partition", "high_us")
        df = df.persist()  # read once for the late messages and once more for the marks
        try:
            append_batch(E.late_messages(df, delay_us, carried), target, batch_id)
            marks = E.high_marks(df)
            if carried is not None:
                marks = marks.unionByName(carried).groupBy("partition").agg(F.max("high_us").alias("high_us"))
            append_batch(marks, state, batch_id)
        finally:
            df.unpersist()

    msgs = topic_stream(spark, topic, max_files_per_trigger, options).select("partition", "offset", "timestamp")
    return to_batches(msgs, handle, checkpoint)


def accepted_posts(rows: DataFrame, column: str, keep: tuple[str, ...], check_utf8: bool = True) -> DataFrame:
    """``keep`` and a digest of all typed fields of every payload that fulfils the contract."""
    accepted, _ = validate(rows, column, keep, check_utf8)
    return accepted.select(*keep, F.unhex(F.sha2(F.to_json(F.struct(*RECORD_FIELDS)), 256)).alias("post"))


def note_deliveries(requests: DataFrame, messages: DataFrame, target: str, checkpoint: str) -> None:
    """Take in what is new on two streams, the API's requests and the topic, for :func:`undelivered`.

    Both are kept under ``target`` by micro-batch. So a request waits there across
    restarts, and neither side's order of arrival matters.
    """
    sides = {"requests": accepted_posts(requests, "body", ("request_id", "received_at"), check_utf8=False), "messages": accepted_posts(messages, "value", ("timestamp",))}
    for name, posts in sides.items():
        write = batch_table_writer(f"{target}/{name}")
        to_batches(posts, lambda df, batch_id, write=write: write(df.distinct(), batch_id), f"{checkpoint}/{name}")


def undelivered(spark: SparkSession, target: str, delay: str = "7 days") -> DataFrame:
    """``request_id, received_at`` of accepted requests whose post did not appear on the topic within ``delay``."""
    requests = read_batches(spark, f"{target}/requests").distinct()
    return E.without_follower(requests, read_batches(spark, f"{target}/messages").distinct(), "post", "received_at", "timestamp", delay).drop("post")


def partial_aggregates(spark: SparkSession, topic: str, target: str, checkpoint: str, partial: Callable[[DataFrame], DataFrame], decode: bool = True, max_files_per_trigger: int | None = None, options: KafkaOptions = None) -> StreamingQuery:
    """Store ``partial(batch)`` for every micro-batch; readers merge the partials into the final result."""
    msgs = topic_stream(spark, topic, max_files_per_trigger, options)
    src = stream_records(msgs) if decode else msgs

    def handle(df: DataFrame, batch_id: int) -> None:
        append_batch(partial(df), target, batch_id)

    return to_batches(src, handle, checkpoint)


def window_partials(records: DataFrame) -> DataFrame:
    """Per hour window, category and post: record counts of one slice."""
    cat = F.nullif(F.col("category"), F.lit(""))
    return records.groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), cat.alias("category"), "unique_id").agg(
        F.count(F.lit(1)).alias("records")
    )


def merge_window_partials(partials: DataFrame) -> DataFrame:
    """Final per-window, per-category records and distinct posts from stored partials."""
    pin = F.nullif(F.col("unique_id"), F.lit(""))
    merged = partials.groupBy("window_start", "category").agg(F.sum("records").cast("bigint").alias("records"), F.count_distinct(pin).alias("pins"))
    return merged.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "category", "records", "pins")


def volume_partials(messages: DataFrame) -> DataFrame:
    """Per partition and hour: messages, NULL values and payload bytes of one slice."""
    return P.hourly_volume(messages)


def merge_volume_partials(partials: DataFrame) -> DataFrame:
    """Final hourly volume from stored partials."""
    return partials.groupBy("partition", "hour_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("messages", "null_values", "payload_bytes")]
    )


def session_partials(records: DataFrame) -> DataFrame:
    """Partial sessions of one slice of records."""
    return E.partial_sessions(records)


def merge_session_partials(partials: DataFrame) -> DataFrame:
    """Final sessions from partial sessions of all micro-batches."""
    return E.merge_sessions(partials)

