"""Queries over the topic and the consumer groups' commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import profiles as P
from postflow.operators import sampling as S
from postflow.operators.landing import archive_coverage as coverage
from postflow.operators.messages import encode_json, utf8_text
from postflow.operators.ranking import rank_rows
from postflow.session import store, table_path, work_dir
from postflow.sinks.objects import write_objects
from postflow.sinks.tables import append_table
from postflow.sinks.topic import write_topic
from postflow.sources.landing import read_objects, spread_objects
from postflow.sources.tables import read_table
from postflow.sources.topic import from_offsets, log_end, read_topic

ARCHIVER = "archiver"


def _commits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "offset_commits")


def _messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "pin_messages")


def committed_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each group's current position per topic partition."""
    return S.committed_positions(_commits(spark, sf_dir))


def offset_resets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return P.offset_resets(_commits(spark, sf_dir))


def topic_backlog(spark: SparkSession, sf_dir: str, topic: str = "pin_posts") -> DataFrame:
    """Per group and partition: committed position, log end and lag."""
    commits = _commits(spark, sf_dir).filter(F.col("topic") == topic)
    groups = commits.select("group_id", "topic").distinct()
    ends = log_end(_messages(spark, sf_dir).filter(F.col("topic") == topic))
    positions = S.committed_positions(commits).select("group_id", "topic", "partition", "committed_offset")
    return P.topic_backlog(ends, positions, groups)


def _take(spark: SparkSession, sf_dir: str, n: int) -> DataFrame:
    positions = S.group_positions(_commits(spark, sf_dir), ARCHIVER)
    return S.bounded_take(_messages(spark, sf_dir), positions, n)


def bounded_take(spark: SparkSession, sf_dir: str, n: int = 202) -> DataFrame:
    """At most n messages after the archiver group's positions; stores the positions after them."""
    taken = _take(spark, sf_dir, n).checkpoint(eager=True)
    append_table(S.next_positions(taken, ARCHIVER), table_path(work_dir(spark, "commits"), "offset_commits"))
    return taken


def object_key_naming(spark: SparkSession, sf_dir: str, n: int = 202) -> DataFrame:
    """Taken messages numbered from 0 with their object names under the landing prefix."""
    named = S.with_object_key(_take(spark, sf_dir, n))
    return named.select("seq", "object_key", "partition", "offset")


def archive_topic_capped(spark: SparkSession, sf_dir: str, n: int = 202) -> DataFrame:
    """Store the next n messages as numbered JSON objects, then commit the group's new positions."""
    target = work_dir(spark, "landing-capped")
    taken = _take(spark, sf_dir, n).checkpoint(eager=True)
    named = S.with_object_key(taken)
    objects = named.select(
        "object_key",
        F.current_timestamp().alias("last_modified"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("body"),
        "partition",
        "offset",
    )
    objects.write.mode("errorifexists").parquet(target)
    append_table(S.next_positions(taken, ARCHIVER), table_path(target + "-commits", "offset_commits"))
    return spark.read.parquet(target).select("object_key", "partition", "offset", "body")


def next_object_number(objects: DataFrame) -> int:
    """The number after the largest that an object of the landing zone has."""
    number = F.regexp_extract("object_key", r"^api_data/(0|[1-9][0-9]*)\.json\z", 1).try_cast("decimal(38,0)")
    largest = objects.agg(F.max(number)).first()[0]
    return 0 if largest is None else int(largest) + 1


def archive_objects(messages: DataFrame, positions: DataFrame, first: int, path: str, commits: str) -> DataFrame:
    """Store every message at or after its partition's position as a numbered object, then commit the new positions.

    Numbers follow partition and offset order, from ``first``. Returns the objects
    as stored: ``object_key, partition, offset, body``. If a write fails, neither
    objects nor positions stay behind; without new messages nothing is written.
    """
    spark = messages.sparkSession
    due = from_offsets(messages.filter("value IS NOT NULL"), positions)
    due = due.select("topic", "partition", "offset", F.struct("partition", "offset").alias("_place"), utf8_text(F.col("value")).alias("body"))
    numbered, _ = store(rank_rows(due, "_place").withColumn("number", F.col("position") + first), "numbered-messages")
    count = numbered.count()
    named = numbered.select(F.concat(F.lit("api_data/"), F.col("number").cast("string"), F.lit(".json")).alias("object_key"), "partition", "offset")
    if not count:
        return named.withColumn("body", F.lit(None).cast("string"))
    write_objects(numbered, path, first, count)
    append_table(S.next_positions(numbered, ARCHIVER), commits)
    return read_objects(spark, path, named=spread_objects(named, "object_key", count)).drop("last_modified")


def archive_named_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all that the archiver has not stored yet, one object per message, continuing the landing zone's numbers."""
    work = work_dir(spark, "named-objects")
    positions = S.group_positions(_commits(spark, sf_dir), ARCHIVER)
    first = next_object_number(read_table(spark, sf_dir, "landed_objects"))
    return archive_objects(_messages(spark, sf_dir), positions, first, f"{work}/landing", table_path(work, "offset_commits"))


def hourly_topic_volume_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages, NULL values and payload bytes per partition and UTC hour (batch form)."""
    return P.hourly_volume(_messages(spark, sf_dir))


def topic_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every source row as a keyless JSON message to an empty topic and read the topic back."""
    topic_dir = work_dir(spark, "topic")
    encoded = encode_json(read_table(spark, sf_dir, "pin_rows"), keep=("index",))
    write_topic(encoded, "pin_posts", location=topic_dir, order_by="index")
    back = read_topic(spark, topic_dir)
    value = F.col("value").cast("string")
    return back.select("key", F.get_json_object(value, "$.index").cast("bigint").alias("index"), value.alias("value"))



# Reference SQL (DuckDB, tables as views under their names) for the queries above.

LATEST_COMMITS_SQL = """
SELECT group_id, topic, partition, committed_offset, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                               ORDER BY committed_at DESC, committed_offset ASC) AS rn
  FROM offset_commits
) WHERE rn = 1
"""

BACKWARD_COMMITS_SQL = """
SELECT group_id, topic, partition, committed_at, from_offset, committed_offset AS to_offset FROM (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                        ORDER BY committed_at, committed_offset) AS from_offset
  FROM (SELECT DISTINCT * FROM offset_commits)
) WHERE committed_offset < from_offset
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT group_id, topic, partition, committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                 ORDER BY committed_at DESC, committed_offset ASC) AS rn
    FROM offset_commits WHERE topic = 'pin_posts'
  ) WHERE rn = 1
), groups AS (SELECT DISTINCT group_id, topic FROM offset_commits WHERE topic = 'pin_posts'),
ends AS (SELECT topic, partition, max("offset") + 1 AS log_end FROM pin_messages WHERE topic = 'pin_posts' GROUP BY ALL)
SELECT g.group_id, e.partition, coalesce(l.committed_offset, 0)::BIGINT AS position, e.log_end::BIGINT AS log_end,
       (e.log_end - coalesce(l.committed_offset, 0))::BIGINT AS lag
FROM groups g JOIN ends e USING (topic)
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = e.topic AND l.partition = e.partition
"""

_ARCHIVER_CANDIDATES = """
WITH pos AS (
  SELECT topic, partition, committed_offset AS start FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                 ORDER BY committed_at DESC, committed_offset ASC) AS rn
    FROM offset_commits WHERE group_id = 'archiver'
  ) WHERE rn = 1
), taken AS (
  SELECT m.key, m.value, m.topic, m.partition, m."offset", m.timestamp, m.timestampType
  FROM pin_messages m LEFT JOIN pos p ON p.topic = m.topic AND p.partition = m.partition
  WHERE m.value IS NOT NULL AND m."offset" >= coalesce(p.start, 0)
  ORDER BY m.partition, m."offset" LIMIT 202
)
"""

NEXT_202_MESSAGES_SQL = _ARCHIVER_CANDIDATES + "SELECT * FROM taken"

NUMBERED_OBJECT_KEYS_SQL = _ARCHIVER_CANDIDATES + """
SELECT (row_number() OVER (ORDER BY partition, "offset") - 1)::INTEGER AS seq,
       'api_data/' || CAST(row_number() OVER (ORDER BY partition, "offset") - 1 AS VARCHAR) || '.json' AS object_key,
       partition, "offset"
FROM taken
"""




def archive_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per partition: messages with a value, how many have a verbatim copy in the landing zone, how many not."""
    return coverage(_messages(spark, sf_dir), read_table(spark, sf_dir, "landed_objects"))
