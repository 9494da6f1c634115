"""Queries over the serving table: read-back, reports, refresh, upsert and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import profiles as P
from postflow.operators.cleaning import clean_record_values, null_blanks
from postflow.operators.events import cleaned_records, latest_per_key
from postflow.operators.landing import landing_records
from postflow.operators.messages import with_records
from postflow.schema import BATCH_LAYOUT, RECORD_FIELDS
from postflow.session import store, work_dir
from postflow.sinks.buckets import create_buckets, read_buckets, upsert_buckets
from postflow.sinks.preview import preview
from postflow.sinks.tables import read_latest, write_snapshot, write_version
from postflow.sources.tables import read_table


LANDING_ORDER = ("last_modified", "object_key", "line", "element")
"""What makes one landing record later than another."""


def _serving(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "pin_serving")


def serving_readback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row of the serving table, in the batch order of columns."""
    _serving(spark, sf_dir).createOrReplaceTempView("pin_serving_readback")
    return spark.sql(f"SELECT {', '.join(f'`{c}`' for c in BATCH_LAYOUT)} FROM pin_serving_readback")


def category_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category: rows, posts, missing and total followers, downloads and videos."""
    return P.category_profile(_serving(spark, sf_dir))


def top_pins_by_followers(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k posts with most followers per category."""
    return P.top_by_followers(_serving(spark, sf_dir), k)


def approx_follower_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 follower counts per category."""
    return P.approx_quantiles(_serving(spark, sf_dir))


def tag_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posts per category and tag."""
    return P.tag_frequency(_serving(spark, sf_dir))


def serving_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Post ids in the source table or the serving table but not both."""
    return P.reconcile_ids(read_table(spark, sf_dir, "pin_rows"), _serving(spark, sf_dir))


def snapshot_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace a keyed snapshot (holding the serving rows) with source rows collapsed to the largest index per post."""
    target = work_dir(spark, "snapshot")
    write_version(_serving(spark, sf_dir), target)
    rows = read_table(spark, sf_dir, "pin_rows").select(*BATCH_LAYOUT)
    write_snapshot(rows, target, key=["unique_id"], order_by=[F.col("index")])
    return read_latest(spark, target)


def refreshed_rows(objects: DataFrame) -> DataFrame:
    """Serving rows of a refresh: cleaned landing records, one per post id, the latest source winning.

    A record's source order is (object last_modified, object_key, line, element).
    Cleaning is per record, so the winner per post is the cleaned form of its
    latest record; a grouped maximum by that order finds it without sorting.
    """
    return latest_posts(landing_records(objects, ("object_key", "last_modified")), LANDING_ORDER)


def latest_posts(records: DataFrame, order: tuple[str, ...], within: tuple[str, ...] = ()) -> DataFrame:
    """Per post id (and per value of ``within``), the cleaned form of the record that is last by ``order``."""
    recs = records.withColumn("_src", F.struct(*order))
    cleaned = null_blanks(clean_record_values(recs, ("_src", *within)), RECORD_FIELDS)
    keyed = cleaned.filter(F.col("unique_id").isNotNull())
    best = keyed.groupBy("unique_id", *within).agg(F.max_by(F.struct(*BATCH_LAYOUT), F.col("_src")).alias("r"))
    return best.select(*within, "r.*")


def batch_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the serving table from the landing zone and read it back with a query.

    Prints the schema and first 20 rows of the cleaned rows, then replaces every
    earlier row of the serving table with them; raises on any read or write error.
    """
    return replace_serving(spark, sf_dir, refreshed_rows(read_table(spark, sf_dir, "landed_objects")))


def replace_serving(spark: SparkSession, sf_dir: str, new_rows: DataFrame) -> DataFrame:
    """Preview ``new_rows``, replace the whole serving table with them, and read it back with a query."""
    serving = work_dir(spark, "serving")
    write_version(_serving(spark, sf_dir), serving)
    # The preview reads the stored rows, so cleaning runs once, and bad rows are seen before they replace good ones.
    write_snapshot(new_rows, serving, check=lambda rows: preview(rows, 20))
    read_latest(spark, serving).createOrReplaceTempView("serving_after_refresh")
    return spark.sql(f"SELECT {', '.join(f'`{c}`' for c in BATCH_LAYOUT)} FROM serving_after_refresh")


def serving_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a refresh into the serving table by post id without truncating it."""
    serving = work_dir(spark, "serving-upsert")
    create_buckets(_serving(spark, sf_dir), serving, ["unique_id"])
    upsert_buckets(store(refreshed_rows(read_table(spark, sf_dir, "landed_objects")), "refreshed")[0], serving)
    return read_buckets(spark, serving).select(*BATCH_LAYOUT)


def topic_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest cleaned version per post on the topic, with the message it came from."""
    msgs = read_table(spark, sf_dir, "pin_messages")
    recs = with_records(msgs).select("timestamp", "partition", "offset", F.posexplode("records").alias("element", "r"))
    recs = recs.select("timestamp", "partition", "offset", "element", *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS])
    return latest_per_key(cleaned_records(recs))


def serving_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serving rows whose follower count or download flag differs from the latest topic version."""
    serving = _serving(spark, sf_dir).filter(F.col("unique_id").isNotNull())
    latest = topic_latest(spark, sf_dir).select(
        "unique_id", F.col("follower_count").alias("topic_follower_count"), F.col("downloaded").alias("topic_downloaded")
    )
    joined = serving.join(latest, "unique_id")
    differs = ~F.col("follower_count").eqNullSafe(F.col("topic_follower_count")) | ~F.col("downloaded").eqNullSafe(
        F.col("topic_downloaded")
    )
    return joined.filter(differs).select(
        "unique_id",
        F.col("follower_count").alias("serving_follower_count"),
        "topic_follower_count",
        F.col("downloaded").alias("serving_downloaded"),
        "topic_downloaded",
    )



# Reference SQL (DuckDB, tables as views under their names) for the queries above.

SERVING_ROWS_SQL = """
SELECT index, category, description, downloaded, follower_count, image_src, is_image_or_video, save_location,
       tag_list, title, unique_id
FROM pin_serving
"""

CATEGORY_PROFILE_SQL = """
SELECT category, count(*) AS rows, count(DISTINCT unique_id) AS pins,
       count(*) FILTER (WHERE follower_count IS NULL) AS null_followers,
       CAST(sum(follower_count) AS BIGINT) AS followers_sum,
       count(*) FILTER (WHERE downloaded = 1) AS downloaded,
       count(*) FILTER (WHERE is_image_or_video = 'video') AS videos
FROM pin_serving GROUP BY category
"""

TOP_FOLLOWED_PER_CATEGORY_SQL = """
SELECT category, rank::INTEGER AS rank, unique_id, index, follower_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY follower_count DESC, unique_id ASC NULLS LAST, index ASC NULLS LAST) AS rank
  FROM pin_serving WHERE category IS NOT NULL AND follower_count IS NOT NULL
) WHERE rank <= 10
"""

TAG_COUNTS_SQL = """
SELECT category, tag, count(*) AS posts FROM (
  SELECT category, unnest(list_distinct(list_filter(string_split(tag_list, ','), lambda t: t <> ''))) AS tag
  FROM pin_serving WHERE tag_list IS NOT NULL
) GROUP BY category, tag
"""

ID_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT unique_id FROM pin_rows WHERE unique_id IS NOT NULL AND unique_id <> ''),
     v AS (SELECT DISTINCT unique_id FROM pin_serving WHERE unique_id IS NOT NULL AND unique_id <> '')
SELECT coalesce(s.unique_id, v.unique_id) AS unique_id,
       CASE WHEN v.unique_id IS NULL THEN 'missing_in_serving' ELSE 'not_in_source' END AS status
FROM s FULL OUTER JOIN v ON s.unique_id = v.unique_id
WHERE s.unique_id IS NULL OR v.unique_id IS NULL
"""

SNAPSHOT_LATEST_INDEX_SQL = """
SELECT index, category, description, downloaded, follower_count, image_src, is_image_or_video, save_location,
       tag_list, title, unique_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY index DESC) AS rn
  FROM pin_rows WHERE unique_id IS NOT NULL
) WHERE rn = 1
"""
