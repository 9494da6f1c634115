"""Integer readings of text: the legacy lenient cast and the exact suffix reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.text import strip_space

_INT_TYPES = {32: "int", 64: "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str, bits: int = 32) -> Column:
    """The lenient integer rule of a non-ANSI string-to-integer cast.

    After stripping white space: an optional sign, digits and an optional
    fraction give the integer part (fractions are truncated); an optional sign,
    a dot and digits give 0; anything else, and values out of range, give NULL.
    The result never raises, whatever the session's ANSI setting.
    """
    s = strip_space(_col(c))
    target = _INT_TYPES[bits]
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)(\.[0-9]*)?\z", 1)
    return (
        F.when(s.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?\z"), whole.try_cast(target))
        .when(s.rlike(r"^[+-]?\.[0-9]*\z"), F.lit(0).cast(target))
        .otherwise(F.lit(None).cast(target))
    )


def exact_count(c: Column | str) -> Column:
    """Exact reading of an abbreviated count as a 64-bit integer.

    A decimal number with an optional ``k`` (thousand) or ``M`` (million)
    suffix is multiplied out digit by digit and truncated toward zero, so
    ``1.5k`` is 1500 and ``3000M`` is 3000000000. Malformed text and results
    outside the 64-bit range give NULL.
    """
    s = strip_space(_col(c))
    pattern = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?([kM]?)\z"
    ok = s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[kM]?\z")
    sign = F.regexp_extract(s, pattern, 1)
    whole = F.regexp_extract(s, pattern, 2)
    frac = F.regexp_extract(s, pattern, 3)
    suffix = F.regexp_extract(s, pattern, 4)
    shift = F.when(suffix == "M", 6).when(suffix == "k", 3).otherwise(0)
    # The first `shift` fraction digits move in front of the point; the rest are truncated.
    moved = F.rpad(F.substring(frac, 1, 6), shift, "0")
    digits = F.concat(whole, F.when(shift > 0, moved).otherwise(F.lit("")))
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    return F.when(ok, F.concat(sign, digits).try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))
