"""Ingest: draw or receive post records, validate them against the contract, publish the valid ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import profiles as P
from postflow.operators import sampling as S
from postflow.operators.messages import encode_json, split_arrays, validate
from postflow.plans.source import SOURCE_COLUMNS
from postflow.schema import RECORD_FIELDS
from postflow.session import store, table_path, work_dir
from postflow.sinks.tables import append_table
from postflow.sinks.topic import write_topic
from postflow.sources.tables import read_table
from postflow.streaming.jobs import stream_records


def fields_where(condition: Callable[[str], Column], fields: Iterable[str] = RECORD_FIELDS) -> Column:
    """The names of the fields for which a condition holds, in order."""
    return F.array_compact(F.array(*[F.when(condition(f), F.lit(f)) for f in fields]))


def null_fields() -> Column:
    """The names of the record fields that are NULL."""
    return fields_where(lambda f: F.col(f).isNull())


def ingest_draws(draws: DataFrame, topic_dir: str, quarantine_dir: str, topic: str = "pin_posts") -> DataFrame:
    """Accept drawn rows with no NULL record field; quarantine the others; publish the accepted ones.

    Returns the accepted draws (``draw``, ``position`` and the fields).
    """
    judged = draws.withColumn("null_fields", null_fields()).checkpoint(eager=True)
    accepted = judged.filter(F.size("null_fields") == 0).select("draw", "position", *RECORD_FIELDS)
    rejected = judged.filter(F.size("null_fields") > 0).select("draw", "position", "index", "null_fields")
    append_table(rejected, table_path(quarantine_dir, "rejected_draws"))
    write_topic(encode_json(accepted, keep=("draw",)), topic, location=topic_dir, order_by="draw")
    return accepted


def ingest_source_posts(spark: SparkSession, sf_dir: str, n: int = 1000, seed: int = 100, max_position: int = 11000) -> DataFrame:
    """Draw source rows by seeded positions, validate them, publish the valid ones and return them."""
    rows = read_table(spark, sf_dir, "pin_rows").select(*SOURCE_COLUMNS)
    draws = S.sample_positions(rows, "index", n, seed, max_position)
    out = work_dir(spark, "ingest")
    accepted = ingest_draws(draws, f"{out}/topic", f"{out}/quarantine")
    return accepted.select("draw", "position", *RECORD_FIELDS)


def judged_requests(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """The request log, identical rows counted once, split into accepted and rejected bodies."""
    requests = read_table(spark, sf_dir, "post_requests").distinct()
    return validate(requests, column="body", keep=("request_id",), check_utf8=False)


def ingest_requests(accepted: DataFrame, rejected: DataFrame, topic_dir: str, quarantine_dir: str, topic: str = "pin_posts") -> DataFrame:
    """Publish accepted posts in the order of their requests, quarantine the rejected requests; return what was published."""
    accepted, _ = store(accepted, "accepted-requests")
    append_table(rejected, table_path(quarantine_dir, "rejected_requests"))
    write_topic(encode_json(accepted, keep=("request_id",)), topic, location=topic_dir, order_by="request_id")
    return accepted


def ingest_api_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each API request body; publish accepted posts and quarantine the rest with reasons."""
    out = work_dir(spark, "ingest-api")
    return ingest_requests(*judged_requests(spark, sf_dir), f"{out}/topic", f"{out}/quarantine")


def import_bulk(messages: DataFrame, topic_dir: str, quarantine_dir: str, topic: str = "pin_posts") -> DataFrame:
    """Split bulk uploads into posts, publish the valid ones and quarantine the rest with reasons; return the published posts.

    In the quarantine, ``element`` is NULL for a message that was refused as a whole.
    """
    place = ("topic", "partition", "offset", "element")
    accepted, rejected = validate(split_arrays(messages), keep=(*place, "whole"))
    accepted, _ = store(accepted.drop("whole"), "bulk-posts")
    unusable = F.exists("reasons", lambda r: r.isin("not_json", "not_object"))
    element = F.when(~(F.col("whole") & unusable), F.col("element")).alias("element")
    append_table(rejected.select("topic", "partition", "offset", element, "reasons"), table_path(quarantine_dir, "rejected_posts"))
    write_topic(encode_json(accepted.withColumn("place", F.struct(*place)), keep=("place",)), topic, location=topic_dir, order_by="place")
    return accepted


def bulk_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring bulk uploads into the post topic, one message per valid post."""
    out = work_dir(spark, "bulk-import")
    return import_bulk(read_table(spark, sf_dir, "bulk_messages"), f"{out}/topic", f"{out}/quarantine")


def ingest_rejection_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many rejected requests carry each reason."""
    _, rejected = judged_requests(spark, sf_dir)
    return P.reason_counts(rejected)


def due_posts(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Source rows that the topic lacks or holds in another form, with ``status`` and ``changed_fields``.

    A row is compared with the last record of its ``index``. One record per
    index is kept in a grouped maximum, so a post that is sent very often does
    not weigh on the join.
    """
    others = [f for f in RECORD_FIELDS if f != "index"]
    order = F.struct("timestamp", "partition", "offset", "element")
    sent = records.filter(F.col("index").isNotNull()).groupBy(F.col("index").cast("bigint").alias("index"))
    joined = rows.join(sent.agg(F.max_by(F.struct(*others), order).alias("_last")), "index", "left")
    differs = fields_where(lambda f: ~F.col(f).cast("string").eqNullSafe(F.col(f"_last.{f}")), others)
    new = F.col("_last").isNull()
    judged = joined.select(
        *RECORD_FIELDS, F.when(new, "new").otherwise("changed").alias("status"),
        F.when(new, F.array().cast("array<string>")).otherwise(differs).alias("changed_fields"),
    )
    return judged.filter((F.col("status") == "new") | (F.size("changed_fields") > 0))


def sync_topic(rows: DataFrame, messages: DataFrame, topic_dir: str, quarantine_dir: str, topic: str = "pin_posts") -> DataFrame:
    """Publish the source rows that are new or changed since they were last sent; quarantine rows with NULL fields.

    Returns the published rows with their ``status`` and ``changed_fields``.
    """
    judged = rows.select(*RECORD_FIELDS, null_fields().alias("null_fields"))
    append_table(judged.filter(F.size("null_fields") > 0).select("index", "null_fields"), table_path(quarantine_dir, "rejected_rows"))
    due, _ = store(due_posts(judged.filter(F.size("null_fields") == 0), stream_records(messages)), "due-posts")
    write_topic(encode_json(due), topic, location=topic_dir, order_by="index")
    return due


def source_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring the topic up to date with the source table; return what was published and why."""
    out = work_dir(spark, "source-sync")
    due = sync_topic(read_table(spark, sf_dir, "pin_rows"), read_table(spark, sf_dir, "pin_messages"), f"{out}/topic", f"{out}/quarantine")
    return due.select("index", "status", "changed_fields")
