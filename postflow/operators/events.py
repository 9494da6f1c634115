"""Event-time analyses of topic records: lateness, sessions, windows, versions and the latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.operators.cleaning import clean_record_values, null_blanks
from postflow.schema import BATCH_LAYOUT, RECORD_FIELDS

OFFSET_BLOCK = 1 << 20
DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def late_messages(messages: DataFrame, delay_us: int = 600_000_000, carried: DataFrame | None = None, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose create time is more than ``delay_us`` behind their partition's high mark.

    The high mark of a message is the largest timestamp at a smaller offset of
    its partition. It is a prefix maximum computed in blocks of offsets: a
    running maximum within each block, plus the maximum of all earlier blocks
    from a small per-block table, so no task ever holds a whole partition.
    ``carried`` (partition, high_us) adds the marks of messages already processed.
    """
    us = F.unix_micros("timestamp")
    msgs = messages.select("partition", "offset", "timestamp", us.alias("_us"), F.floor(F.col("offset") / block).alias("_blk"))
    w_local = Window.partitionBy("partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = msgs.withColumn("_local", F.max("_us").over(w_local))
    blocks = msgs.groupBy("partition", "_blk").agg(F.max("_us").alias("_bmax"))
    w_blocks = Window.partitionBy("partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("partition", "_blk", F.max("_bmax").over(w_blocks).alias("_prev"))
    joined = local.join(blocks, ["partition", "_blk"], "left")
    high = F.greatest("_local", "_prev")
    if carried is not None:
        joined = joined.join(F.broadcast(carried), "partition", "left")
        high = F.greatest("_local", "_prev", "high_us")
    scored = joined.withColumn("_high", high)
    late = scored.filter(F.col("_high").isNotNull() & ((F.col("_high") - F.col("_us")) > F.lit(int(delay_us))))
    return late.select("partition", "offset", "timestamp", (F.col("_high") - F.col("_us")).cast("bigint").alias("behind_us"))


def without_follower(events: DataFrame, followers: DataFrame, key: str, at: str, follower_at: str, delay: str) -> DataFrame:
    """The rows of ``events`` after which no row of ``followers`` with the same key comes within ``delay``, both ends included.

    The next follower is looked for within the hour, and where there is none it is
    the first of a later hour. So a key that is on very many rows is shared out by
    hours, and no pairs are made.
    """
    both = events.select(key, F.struct(*events.columns).alias("_event"), F.col(at).alias("_at"), F.lit(None).cast("timestamp").alias("_next")).unionByName(
        followers.select(key, F.lit(None).alias("_event"), F.col(follower_at).alias("_at"), F.col(follower_at).alias("_next"))
    )
    both = both.withColumn("_hour", F.floor(F.unix_micros("_at") / HOUR_US))
    # From the latest to the earliest, the smallest time so far is the nearest one; equal times see each other.
    nearest = F.min("_next").over(Window.partitionBy(key, "_hour").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    waiting = both.withColumn("_near", nearest).filter("_event IS NOT NULL")
    hours = both.groupBy(key, "_hour").agg(F.min("_next").alias("_first"))
    later = F.min("_first").over(Window.partitionBy(key).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1))
    found = waiting.join(hours.select(key, "_hour", later.alias("_later")), [key, "_hour"])
    in_time = F.coalesce(F.coalesce("_near", "_later") <= F.col("_at") + F.expr(f"INTERVAL {delay}"), F.lit(False))
    return found.filter(~in_time).select("_event.*")


def high_marks(messages: DataFrame) -> DataFrame:
    """``partition, high_us``: the largest create time seen per partition."""
    return messages.groupBy("partition").agg(F.max(F.unix_micros("timestamp")).alias("high_us"))


def sessions(records: DataFrame, key: str = "unique_id", gap_us: int = 1_800_000_000, bucket_us: int = DAY_US) -> DataFrame:
    """Session windows per key: a new session starts when a record comes ``gap_us`` or more after the previous one.

    Two phases so that a hot key is split: sessions are first found within
    (key, day) buckets with Spark's session window, then sessions that touch
    across bucket edges are merged by a gaps-and-islands pass over the much
    smaller set of bucket sessions.
    """
    return merge_sessions(partial_sessions(records, key, gap_us, bucket_us), key)


def merge_sessions(partial: DataFrame, key: str = "unique_id") -> DataFrame:
    """Merge partial sessions (``key, session_start, end_us, records``) that overlap or touch.

    A partial session joins the previous one when it starts before the largest
    end seen so far for its key. Works across day buckets and across partial
    sessions computed in different micro-batches, late ones included.
    """
    start = F.unix_micros("session_start")
    w = Window.partitionBy(key).orderBy(start, "end_us")
    prev_end = F.max("end_us").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = partial.withColumn("_new", F.when(prev_end.isNull() | (start >= prev_end), 1).otherwise(0))
    flagged = flagged.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = flagged.groupBy(key, "_sid").agg(
        F.min("session_start").alias("session_start"), F.max("end_us").alias("end_us"), F.sum("records").alias("records")
    )
    return merged.select(key, "session_start", F.timestamp_micros("end_us").alias("session_end"), F.col("records").cast("bigint"))


def partial_sessions(records: DataFrame, key: str = "unique_id", gap_us: int = 1_800_000_000, bucket_us: int = DAY_US) -> DataFrame:
    """Sessions of one slice of records (``key, session_start, end_us, records``), to be merged later."""
    us = F.unix_micros("timestamp")
    eligible = records.filter(F.col(key).isNotNull() & (F.col(key) != "")).select(key, "timestamp", F.floor(us / bucket_us).alias("_bucket"))
    # A session window still takes a record that comes exactly its gap later; here that record starts a new session.
    phase1 = eligible.groupBy(key, "_bucket", F.session_window("timestamp", f"{int(gap_us) - 1} microseconds").alias("s")).agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("session_start"), F.max("timestamp").alias("last")
    )
    return phase1.select(key, "session_start", (F.unix_micros("last") + F.lit(int(gap_us))).alias("end_us"), "records")


def category_windows(records: DataFrame, width: str = "1 hour") -> DataFrame:
    """Records and distinct posts per category in tumbling event-time windows (``''`` counted as NULL)."""
    cat = F.nullif(F.col("category"), F.lit(""))
    pin = F.nullif(F.col("unique_id"), F.lit(""))
    grouped = records.groupBy(F.window("timestamp", width).alias("w"), cat.alias("category")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(pin).alias("pins")
    )
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "category", "records", "pins")


def cleaned_records(records: DataFrame, keep: tuple[str, ...] = ("timestamp", "partition", "offset", "element")) -> DataFrame:
    """Stream records cleaned one by one: the per-record rules and blanks to NULL, no deduplication."""
    return null_blanks(clean_record_values(records, keep), RECORD_FIELDS)


def latest_per_key(records: DataFrame, key: str = "unique_id") -> DataFrame:
    """The last record per key by (timestamp, partition, offset, element), in the batch order plus its position.

    A grouped maximum of one struct per key: partial aggregation keeps a hot key cheap.
    """
    order = F.struct("timestamp", "partition", "offset", "element")
    row = F.struct(*[F.col(c) for c in BATCH_LAYOUT], F.col("partition").alias("last_partition"), F.col("offset").alias("last_offset"))
    latest = records.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(row, order).alias("r"))
    return latest.select("r.*")


def version_history(records: DataFrame, key: str = "unique_id") -> DataFrame:
    """Every distinct cleaned version per key, numbered by first appearance, with its record count."""
    first = F.min(F.struct("timestamp", "partition", "offset", "element"))
    versions = records.filter(F.col(key).isNotNull()).groupBy(*RECORD_FIELDS).agg(first.alias("f"), F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy(key).orderBy("f")
    numbered = versions.withColumn("version", F.row_number().over(w).cast("int"))
    return numbered.select(
        key,
        "version",
        F.col("f.timestamp").alias("first_timestamp"),
        F.col("f.partition").alias("first_partition"),
        F.col("f.offset").alias("first_offset"),
        "follower_count",
        "downloaded",
        F.col("records").cast("bigint"),
    )
