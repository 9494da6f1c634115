"""The batch path from topic to serving table, its comparison with the stream path, and history for a live table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.operators.cleaning import clean
from postflow.operators.differences import differences
from postflow.operators.landing import text_records
from postflow.operators.messages import decode
from postflow.operators.sampling import group_positions
from postflow.plans.cleaning import clean_batch
from postflow.plans.serving import latest_posts, replace_serving
from postflow.plans.streams import stream_latest_per_pin, topic_path, twice
from postflow.plans.topic import ARCHIVER
from postflow.schema import RECORD_FIELDS, STREAM_LAYOUT
from postflow.session import store, work_dir
from postflow.sinks.tables import append_table
from postflow.sources.landing import read_archived_messages
from postflow.sources.tables import read_table
from postflow.sources.topic import from_offsets
from postflow.streaming import jobs as J

MESSAGE_ORDER = ("timestamp", "partition", "offset", "element")
"""What makes one archived record later than another."""


def archive_then_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the topic into an empty landing zone, then replace the serving table with what was archived."""
    work = work_dir(spark, "archive-refresh")
    twice(lambda: J.archive(spark, topic_path(sf_dir), f"{work}/landing", f"{work}/checkpoint"))
    records = text_records(read_archived_messages(spark, f"{work}/landing"), MESSAGE_ORDER[:3])
    return replace_serving(spark, sf_dir, latest_posts(records, MESSAGE_ORDER))


def path_parity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posts on which the batch path and the stream path disagree after the same messages, and in which columns."""
    batch, stream = archive_then_refresh(spark, sf_dir), stream_latest_per_pin(spark, sf_dir)
    return differences(batch, stream, status="status", columns="differing_columns", names=("batch_only", "stream_only", "differs"))


def backfill(live: DataFrame, archived: DataFrame, path: str) -> DataFrame:
    """Append to the live table at ``path`` each distinct archived row that ``live``, its content, lacks; return these rows."""
    missing, _ = store(archived.subtract(live), "backfill")
    append_table(missing, path)
    return missing


def history_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Give a live table that was started at the archiver's positions the history that only the archive has."""
    path = f"{work_dir(spark, 'live-table')}/posts"
    positions = group_positions(read_table(spark, sf_dir, "offset_commits"), ARCHIVER)
    loaded = decode(from_offsets(read_table(spark, sf_dir, "pin_messages"), positions))
    append_table(clean(loaded.select(*RECORD_FIELDS), STREAM_LAYOUT), path)
    return backfill(spark.read.parquet(path), clean_batch(spark, sf_dir).select(*STREAM_LAYOUT), path)
