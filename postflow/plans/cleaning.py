"""Queries for the cleaning rules, each rule on its own and the whole cleaning job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.numbers import exact_count
from postflow.operators import cleaning as C
from postflow.operators.landing import landing_records
from postflow.operators.messages import decode
from postflow.schema import BATCH_LAYOUT, PLACEHOLDERS, RECORD_FIELDS, STREAM_LAYOUT
from postflow.sources.tables import read_table


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "pin_rows")


def stream_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The decoded topic records: partition, offset, element and the 11 fields."""
    return decode(read_table(spark, sf_dir, "pin_messages"))


def null_placeholders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """index and the five placeholder columns with placeholders turned into NULL."""
    return C.null_placeholders(_rows(spark, sf_dir).select("index", *PLACEHOLDERS))


def remove_save_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """index and save_location without the local-save marker text."""
    return C.remove_save_prefix(_rows(spark, sf_dir).select("index", "save_location"))


def expand_suffixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """index and follower_count with M and k expanded into zeros."""
    return C.expand_follower_suffixes(_rows(spark, sf_dir).select("index", "follower_count"))


def lenient_follower_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """index and follower_count as a 32-bit integer by the legacy lenient rules."""
    return _rows(spark, sf_dir).select("index", C.follower_count_int("follower_count").alias("follower_count"))


def follower_count_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """index and follower_count read exactly (suffix multiplied out) as a 64-bit integer."""
    fc = F.col("follower_count")
    value = F.when(fc == PLACEHOLDERS["follower_count"], F.lit(None).cast("bigint")).otherwise(exact_count(fc))
    return _rows(spark, sf_dir).select("index", value.alias("follower_count"))


def null_blanks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All source columns with empty strings in text columns turned into NULL."""
    return C.null_blanks(_rows(spark, sf_dir))


def layout_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source rows in the batch serving column order."""
    return C.project(_rows(spark, sf_dir), BATCH_LAYOUT)


def layout_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source rows in the stream sink column order."""
    return C.project(_rows(spark, sf_dir), STREAM_LAYOUT)


def cast_integers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded topic records with 32-bit integer index and downloaded."""
    recs = stream_records(spark, sf_dir).select("partition", "offset", "element", "index", "downloaded")
    return C.cast_integers(recs)


def distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct decoded record once (all 11 fields, NULL equal to NULL)."""
    return C.dedupe(stream_records(spark, sf_dir).select(*RECORD_FIELDS))


def landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The landing records read from the archived objects."""
    return landing_records(read_table(spark, sf_dir, "landed_objects"))


def clean_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned batch rows: cleaning rules, duplicates removed, then blanks to NULL, batch order."""
    return C.clean(landing(spark, sf_dir).select(*RECORD_FIELDS), BATCH_LAYOUT)


def clean_blanks_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned batch rows with blanks turned into NULL before duplicates are removed: no repeats."""
    return C.clean(landing(spark, sf_dir).select(*RECORD_FIELDS), BATCH_LAYOUT, blanks_first=True)


# Reference SQL (DuckDB, tables as views under their names) for the queries above.

PLACEHOLDERS_TO_NULL_SQL = """
SELECT index,
       nullif(title, 'No Title Data Available') AS title,
       nullif(description, 'No description available Story format') AS description,
       nullif(follower_count, 'User Info Error') AS follower_count,
       nullif(image_src, 'Image src error') AS image_src,
       nullif(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') AS tag_list
FROM pin_rows
"""

SAVE_PREFIX_REMOVED_SQL = "SELECT index, replace(save_location, 'Local save in ', '') AS save_location FROM pin_rows"

SUFFIXES_EXPANDED_SQL = (
    "SELECT index, replace(replace(follower_count, 'M', '000000'), 'k', '000') AS follower_count FROM pin_rows"
)

LENIENT_FOLLOWER_COUNT_SQL = r"""
WITH s AS (
  SELECT index,
         regexp_replace(replace(replace(nullif(follower_count, 'User Info Error'), 'M', '000000'), 'k', '000'),
                        '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s
  FROM pin_rows
)
SELECT index,
       CASE WHEN regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]*)?')
                 THEN TRY_CAST(regexp_extract(s, '^([+-]?[0-9]+)', 1) AS INTEGER)
            WHEN regexp_full_match(s, '[+-]?\.[0-9]*') THEN 0
       END AS follower_count
FROM s
"""

EXACT_FOLLOWER_COUNT_SQL = r"""
WITH s AS (
  SELECT index,
         regexp_replace(nullif(follower_count, 'User Info Error'), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s
  FROM pin_rows
), parts AS (
  SELECT index, s,
         regexp_extract(s, '^([+-]?)([0-9]*)(?:\.([0-9]*))?([kM]?)$', 1) AS sign,
         regexp_extract(s, '^([+-]?)([0-9]*)(?:\.([0-9]*))?([kM]?)$', 2) AS whole,
         regexp_extract(s, '^([+-]?)([0-9]*)(?:\.([0-9]*))?([kM]?)$', 3) AS frac,
         CASE regexp_extract(s, '^([+-]?)([0-9]*)(?:\.([0-9]*))?([kM]?)$', 4) WHEN 'M' THEN 6 WHEN 'k' THEN 3 ELSE 0 END AS shift
  FROM s
)
SELECT index,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[kM]?')
            THEN TRY_CAST(sign || coalesce(nullif(whole || rpad(left(frac, shift), shift, '0'), ''), '0') AS BIGINT)
       END AS follower_count
FROM parts
"""

BLANKS_TO_NULL_SQL = """
SELECT index, nullif(category, '') AS category, nullif(unique_id, '') AS unique_id, nullif(title, '') AS title,
       nullif(description, '') AS description, nullif(follower_count, '') AS follower_count,
       nullif(tag_list, '') AS tag_list, nullif(is_image_or_video, '') AS is_image_or_video,
       nullif(image_src, '') AS image_src, downloaded, nullif(save_location, '') AS save_location
FROM pin_rows
"""

BATCH_LAYOUT_SQL = """
SELECT index, category, description, downloaded, follower_count, image_src, is_image_or_video, save_location,
       tag_list, title, unique_id
FROM pin_rows
"""

STREAM_LAYOUT_SQL = """
SELECT index, unique_id, category, title, description, tag_list, downloaded, follower_count, is_image_or_video,
       image_src, save_location
FROM pin_rows
"""
