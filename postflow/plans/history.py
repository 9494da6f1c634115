"""Histories: the versions of each post on the topic, and the versions of the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.operators.differences import differences
from postflow.operators.events import DAY_US, cleaned_records, version_history
from postflow.operators.landing import landing_records
from postflow.plans.serving import LANDING_ORDER, latest_posts
from postflow.schema import BATCH_LAYOUT
from postflow.session import store
from postflow.sources.tables import read_table
from postflow.streaming.jobs import stream_records


def pin_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct cleaned version of each post, numbered by first appearance."""
    return version_history(cleaned_records(stream_records(read_table(spark, sf_dir, "pin_messages"))))


def serving_versions(serving: DataFrame, objects: DataFrame) -> DataFrame:
    """The serving table after every daily refresh: its rows, each with the versions ``since`` and ``until`` that it stands for.

    Version 0 is ``serving``. One refresh follows each UTC day on which an
    object was last modified, and reads all objects up to then. A row is kept
    once for all versions that hold it; ``until`` is the first version without
    it, NULL for rows of the newest. Each object is read once, not once a refresh.
    """
    day = F.floor(F.unix_micros("last_modified") / DAY_US)
    dated = objects.withColumn("_day", day)
    # One row per day.
    days = dated.select("_day").distinct().withColumn("since", F.row_number().over(Window.orderBy("_day")))
    records = landing_records(dated.join(F.broadcast(days), "_day"), ("object_key", "last_modified", "since"))
    replaced = F.lead("since").over(Window.partitionBy("unique_id").orderBy("since"))
    refreshed = latest_posts(records, LANDING_ORDER, ("since",)).withColumn("until", replaced)
    first_refresh = F.lit(None if objects.isEmpty() else 1).cast("int")
    return serving.select(*BATCH_LAYOUT, F.lit(0).alias("since"), first_refresh.alias("until")).unionByName(refreshed)


def at_version(versions: DataFrame, number: int) -> DataFrame:
    """The serving table as it was in one version."""
    held = (F.col("since") <= number) & (F.col("until").isNull() | (F.col("until") > number))
    return versions.filter(held).select(*BATCH_LAYOUT)


def changes_between(versions: DataFrame, older: int, newer: int) -> DataFrame:
    """What changed from one version of the serving table to any later one, post by post."""
    return differences(at_version(versions, older), at_version(versions, newer))


def changes(versions: DataFrame) -> DataFrame:
    """What changed from each version to the next: the rows that end with a version against those that begin with it."""
    ended = versions.filter("until IS NOT NULL").withColumn("version", F.col("until"))
    begun = versions.filter("since > 0").withColumn("version", F.col("since"))
    return differences(ended, begun, ("version", "unique_id"))


def serving_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the serving table of every refresh, and list what changed from each to the next."""
    versions = serving_versions(read_table(spark, sf_dir, "pin_serving"), read_table(spark, sf_dir, "landed_objects"))
    return changes(store(versions, "serving-versions")[0])
