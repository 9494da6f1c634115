"""Queries over the relational source table of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import profiles as P
from postflow.operators import sampling as S
from postflow.operators.components import components
from postflow.schema import PLACEHOLDERS
from postflow.session import work_dir
from postflow.sinks.preview import preview as show_preview
from postflow.sinks.tables import append_table
from postflow.sources.tables import read_table

SOURCE_COLUMNS = (
    "index",
    "category",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "pin_rows")


def source_table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every source row with every column unchanged."""
    return _rows(spark, sf_dir).select(*SOURCE_COLUMNS)


def offset_limit_row(spark: SparkSession, sf_dir: str, offset: int = 0, count: int = 1) -> DataFrame:
    """The rows at zero-based positions offset .. offset+count-1 of the table ordered by index."""
    return S.rows_at(_rows(spark, sf_dir).select(*SOURCE_COLUMNS), "index", offset, count)


def sample_positions(spark: SparkSession, sf_dir: str, n: int = 1000, seed: int = 100, max_position: int = 11000) -> DataFrame:
    """Seeded uniform draws of source rows by position, with replacement."""
    return S.sample_positions(_rows(spark, sf_dir).select(*SOURCE_COLUMNS), "index", n, seed, max_position)


def sample_fraction(spark: SparkSession, sf_dir: str, fraction: float = 0.1, seed: int = 100) -> DataFrame:
    """A seeded sample with replacement of about ``fraction`` of the source rows."""
    return S.sample_fraction(_rows(spark, sf_dir).select(*SOURCE_COLUMNS), fraction, seed)


def preview(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """Print each column with its type and return the first n rows by index."""
    return show_preview(_rows(spark, sf_dir).select(*SOURCE_COLUMNS), n, order_by=["index"], show=True)


def data_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per record field: NULL, empty, placeholder and padded cells."""
    return P.data_quality_report(_rows(spark, sf_dir), placeholders=PLACEHOLDERS)


def source_duplicate_pins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posts stored under several row ids, with their ids and number of versions."""
    return P.duplicate_posts(_rows(spark, sf_dir))


def usable_link(value: str) -> F.Column:
    """A link value, or NULL for NULL, '' and the image placeholder in any letter case."""
    c = F.col(value)
    return F.when(c.isNull() | (c == "") | (F.lower(c) == PLACEHOLDERS["image_src"].lower()), F.lit(None)).otherwise(c)


def repost_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters of source rows linked by the same unique_id or image_src, followed transitively."""
    rows = _rows(spark, sf_dir).select("index", "unique_id", "image_src")
    return components(rows, "index", [("u", usable_link("unique_id")), ("i", usable_link("image_src"))])


def jdbc_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all source rows to an empty table twice and read it back.

    The writer is :func:`postflow.sinks.jdbc.write_jdbc` when a database URL is
    configured; without one the same two appends go to a table folder.
    """
    rows = _rows(spark, sf_dir).select(*SOURCE_COLUMNS)
    url = spark.conf.get("postflow.jdbc.url", None)
    if url:
        from postflow.sinks.jdbc import write_jdbc
        from postflow.sources.jdbc import read_jdbc

        table = spark.conf.get("postflow.jdbc.table", "pin_rows_copy")
        write_jdbc(rows, url, table, "overwrite")
        write_jdbc(rows, url, table, "append")
        return read_jdbc(spark, url, table).select(*SOURCE_COLUMNS)
    target = work_dir(spark, "jdbc-append")
    append_table(rows, target)
    append_table(rows, target)
    return spark.read.parquet(target).select(*SOURCE_COLUMNS)



# Reference SQL (DuckDB, tables as views under their names) for the queries above.

SOURCE_ROWS_SQL = """
SELECT index, category, unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
       downloaded, save_location
FROM pin_rows
"""

FIRST_ROW_BY_INDEX_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY index) - 1 AS position, index, category, unique_id, title, description,
         follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location
  FROM pin_rows
) WHERE position = 0
"""

SEEDED_POSITION_DRAWS_SQL = """
WITH ranked AS (
  SELECT row_number() OVER (ORDER BY index) - 1 AS position, * FROM pin_rows
), draws AS (
  SELECT i AS draw, CAST(('0x' || left(md5('100:' || CAST(i AS VARCHAR)), 15))::UBIGINT % 11001 AS BIGINT) AS position
  FROM range(1000) t(i)
)
SELECT d.draw, d.position, r.index, r.category, r.unique_id, r.title, r.description, r.follower_count, r.tag_list,
       r.is_image_or_video, r.image_src, r.downloaded, r.save_location
FROM draws d JOIN ranked r USING (position)
"""

FIRST_20_ROWS_SQL = """
SELECT index, category, unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
       downloaded, save_location
FROM pin_rows ORDER BY index LIMIT 20
"""

COLUMN_QUALITY_SQL = r"""
WITH t AS (SELECT * FROM pin_rows)
SELECT 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS nulls, count(*) FILTER (WHERE category = '') AS blanks, 0::BIGINT AS placeholders, count(*) FILTER (WHERE regexp_matches(category, '^[ \t\n\r]|[ \t\n\r]$')) AS padded FROM t
UNION ALL SELECT 'index', count(*) FILTER (WHERE index IS NULL), 0, 0, 0 FROM t
UNION ALL SELECT 'unique_id', count(*) FILTER (WHERE unique_id IS NULL), count(*) FILTER (WHERE unique_id = ''), 0, count(*) FILTER (WHERE regexp_matches(unique_id, '^[ \t\n\r]|[ \t\n\r]$')) FROM t
UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL), count(*) FILTER (WHERE title = ''), count(*) FILTER (WHERE title = 'No Title Data Available'), count(*) FILTER (WHERE regexp_matches(title, '^[ \t\n\r]|[ \t\n\r]$')) FROM t
UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL), count(*) FILTER (WHERE description = ''), count(*) FILTER (WHERE description = 'No description available Story format'), count(*) FILTER (WHERE regexp_matches(description, '^[ \t\n\r]|[ \t\n\r]$')) FROM t
UNION ALL SELECT 'follower_count', count(*) FILTER (WHERE follower_count IS NULL), count(*) FILTER (WHERE follower_count = ''), count(*) FILTER (WHERE follower_count = 'User Info Error'), count(*) FILTER (WHERE regexp_matches(follower_count, '^[ \t\n\r]|[ \t\n\r]$')) FROM t
UNION ALL SELECT 'tag_list', count(*) FILTER (WHERE tag_list IS NULL), count(*) FILTER (WHERE tag_list = ''), count(*) FILTER (WHERE tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'), count(*) FILTER (WHERE regexp_matches(tag_list, '^[ \t\n\r]|[ \t\n\r]$')) FROM t
UNION ALL SELECT 'is_image_or_video', count(*) FILTER (WHERE is_image_or_video IS NULL), count(*) FILTER (WHERE is_image_or_video = ''), 0, count(*) FILTER (WHERE regexp_matches(is_image_or_video, '^[ \t\n\r]|[ \t\n\r]$')) FROM t
UNION ALL SELECT 'image_src', count(*) FILTER (WHERE image_src IS NULL), count(*) FILTER (WHERE image_src = ''), count(*) FILTER (WHERE image_src = 'Image src error'), count(*) FILTER (WHERE regexp_matches(image_src, '^[ \t\n\r]|[ \t\n\r]$')) FROM t
UNION ALL SELECT 'downloaded', count(*) FILTER (WHERE downloaded IS NULL), 0, 0, 0 FROM t
UNION ALL SELECT 'save_location', count(*) FILTER (WHERE save_location IS NULL), count(*) FILTER (WHERE save_location = ''), 0, count(*) FILTER (WHERE regexp_matches(save_location, '^[ \t\n\r]|[ \t\n\r]$')) FROM t
"""

DUPLICATE_POSTS_SQL = """
WITH versions AS (
  SELECT unique_id, count(*) AS n FROM (
    SELECT DISTINCT unique_id, category, title, description, follower_count, tag_list, is_image_or_video,
           image_src, downloaded, save_location
    FROM pin_rows WHERE unique_id IS NOT NULL
  ) GROUP BY unique_id
)
SELECT p.unique_id, count(*)::BIGINT AS rows, list_sort(list(p.index)) AS indexes, any_value(v.n)::BIGINT AS versions
FROM pin_rows p JOIN versions v USING (unique_id)
GROUP BY p.unique_id HAVING count(*) >= 2
"""
