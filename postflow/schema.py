"""The post record contract and every schema and column layout derived from it.

The record is declared once; the ingest contract, the stream decoding schema,
the landing schema and the two serving layouts are all derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 record fields, in contract order.
RECORD_FIELDS: tuple[str, ...] = (
    "category",
    "index",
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

# Fields that the contract types as integers; all other fields are text.
INTEGER_FIELDS: tuple[str, ...] = ("index", "downloaded")
TEXT_FIELDS: tuple[str, ...] = tuple(f for f in RECORD_FIELDS if f not in INTEGER_FIELDS)

# Column order of the batch serving table.
BATCH_LAYOUT: tuple[str, ...] = (
    "index",
    "category",
    "description",
    "downloaded",
    "follower_count",
    "image_src",
    "is_image_or_video",
    "save_location",
    "tag_list",
    "title",
    "unique_id",
)

# Column order of the stream sink table.
STREAM_LAYOUT: tuple[str, ...] = (
    "index",
    "unique_id",
    "category",
    "title",
    "description",
    "tag_list",
    "downloaded",
    "follower_count",
    "is_image_or_video",
    "image_src",
    "save_location",
)

# Placeholder strings that stand for a missing value, per column. A cell is a
# placeholder only when it equals the text as a whole, case-sensitively.
PLACEHOLDERS: dict[str, str] = {
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "follower_count": "User Info Error",
    "image_src": "Image src error",
    "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
}

# Marker text removed from save_location wherever it occurs (note the trailing space).
SAVE_PREFIX = "Local save in "

# Textual suffix expansion of follower counts, applied in this order.
SUFFIX_EXPANSIONS: tuple[tuple[str, str], ...] = (("M", "000000"), ("k", "000"))

# Multipliers of the exact follower-count reading.
SUFFIX_MULTIPLIER_DIGITS: dict[str, int] = {"": 0, "k": 3, "M": 6}


def _fields(types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(f, types.get(f, T.StringType()), True) for f in RECORD_FIELDS])


# Decoded stream records: index as a 32-bit integer, downloaded kept as text.
STREAM_RECORD = _fields({"index": T.IntegerType(), "downloaded": T.StringType()})
# Landing records and the validated contract use 64-bit row ids.
LANDING_RECORD = _fields({"index": T.LongType(), "downloaded": T.LongType()})
CONTRACT_RECORD = _fields({"index": T.LongType(), "downloaded": T.IntegerType()})
# Cleaned rows: both integer fields and the follower count are 32-bit integers.
CLEAN_RECORD = _fields(
    {"index": T.IntegerType(), "downloaded": T.IntegerType(), "follower_count": T.IntegerType()}
)

# Columns of a message-broker source (the Kafka source's schema).
BROKER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
BROKER_COLUMNS: tuple[str, ...] = tuple(f.name for f in BROKER_SCHEMA.fields)

# Columns of the landing zone: one row per stored object.
LANDING_OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType(), False),
        T.StructField("last_modified", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Columns of a consumer group's commit log.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("metadata", T.StringType(), True),
    ]
)
