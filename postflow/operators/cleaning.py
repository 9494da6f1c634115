"""The post cleaning rules as DataFrame transforms, shared by batch jobs and streams.

Per-record rules run as one projection; duplicate removal is a hash aggregate
with map-side partial aggregation (a streaming deduplication on a stream).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.numbers import lenient_int
from postflow.functions.text import expand_suffixes, null_if_blank, null_if_equal, remove_text
from postflow.schema import BATCH_LAYOUT, PLACEHOLDERS, RECORD_FIELDS, SAVE_PREFIX, STREAM_LAYOUT


def null_placeholders(df: DataFrame, rules: Mapping[str, str] = PLACEHOLDERS) -> DataFrame:
    """Replace each column's placeholder string, matched as a whole and case-sensitively, with NULL."""
    present = {c: t for c, t in rules.items() if c in df.columns}
    return df.withColumns({c: null_if_equal(c, t) for c, t in present.items()})


def remove_save_prefix(df: DataFrame, column: str = "save_location", text: str = SAVE_PREFIX) -> DataFrame:
    """Delete every occurrence of the local-save marker text from ``column``."""
    return df.withColumn(column, remove_text(column, text))


def expand_follower_suffixes(df: DataFrame, column: str = "follower_count") -> DataFrame:
    """Expand ``M`` and ``k`` suffixes of the follower count textually."""
    return df.withColumn(column, expand_suffixes(column))


def follower_count_int(c: Column | str = "follower_count") -> Column:
    """Follower count text to a 32-bit integer: placeholder to NULL, suffixes expanded, lenient cast."""
    col = F.col(c) if isinstance(c, str) else c
    return lenient_int(expand_suffixes(null_if_equal(col, PLACEHOLDERS["follower_count"])), 32)


def _int32(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return lenient_int(column, 32)
    if isinstance(dtype, T.IntegerType):
        return F.col(column)
    return F.col(column).try_cast("int")


def cast_integers(df: DataFrame, columns: Iterable[str] = ("index", "downloaded")) -> DataFrame:
    """Give ``columns`` the 32-bit integer type: text by the lenient rule, wider integers NULL when out of range."""
    return df.withColumns({c: _int32(df, c) for c in columns if c in df.columns})


def null_blanks(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn empty strings into NULL in every string column (or in ``columns``); other columns are left alone."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if columns is not None:
        wanted = set(columns)
        text = [c for c in text if c in wanted]
    return df.withColumns({c: null_if_blank(c) for c in text})


def dedupe(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Keep each distinct row once, NULL equal to NULL. On a stream the state spans all micro-batches."""
    cols = list(columns) if columns is not None else None
    return df.dropDuplicates(cols) if cols else df.dropDuplicates()


def dedupe_within_watermark(df: DataFrame, event_time: str, delay: str, columns: Iterable[str]) -> DataFrame:
    """Stream deduplication bounded by an event-time watermark: state for a row expires after ``delay``."""
    return df.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(list(columns))


def project(df: DataFrame, layout: Iterable[str]) -> DataFrame:
    """Select ``layout`` in its order."""
    return df.select(*layout)


def layout_batch(df: DataFrame) -> DataFrame:
    """Project records to the batch serving column order."""
    return project(df, BATCH_LAYOUT)


def layout_stream(df: DataFrame) -> DataFrame:
    """Project records to the stream sink column order."""
    return project(df, STREAM_LAYOUT)


def clean_record_values(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The per-record rules: placeholders to NULL, save marker removed, integer fields typed.

    Input holds the 11 record fields with ``follower_count`` as text; ``index``
    and ``downloaded`` may be integers of any width or text. ``keep`` columns
    are carried through unchanged after the record fields.
    """
    placeholders = {c: t for c, t in PLACEHOLDERS.items() if c != "follower_count"}
    out = null_placeholders(df.select(*RECORD_FIELDS, *keep), placeholders)
    return out.withColumns(
        {
            "save_location": remove_text("save_location", SAVE_PREFIX),
            "follower_count": follower_count_int("follower_count"),
            "index": _int32(out, "index"),
            "downloaded": _int32(out, "downloaded"),
        }
    )


def clean(df: DataFrame, layout: Iterable[str] = BATCH_LAYOUT, blanks_first: bool = False) -> DataFrame:
    """Clean post records: per-record rules, then duplicates removed, then blanks to NULL.

    Duplicates are removed before blanks become NULL, so rows that differed only
    in ``''`` versus a placeholder both survive and end up equal. With
    ``blanks_first=True`` blanks become NULL first and the output has no repeats.
    On a streaming DataFrame the deduplication keeps state across micro-batches.
    """
    out = clean_record_values(df)
    if blanks_first:
        out = dedupe(null_blanks(out))
    else:
        out = null_blanks(dedupe(out))
    return project(out, layout)
