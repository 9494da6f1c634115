"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.schema import SUFFIX_EXPANSIONS

# White space stripped by the lenient integer rule: space, tab, newline,
# carriage return, form feed and vertical tab.
STRIP_CHARS = " \t\n\r\f\x0b"
_STRIP_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_equal(c: Column | str, text: str) -> Column:
    """NULL when the whole cell equals ``text`` (case-sensitive); the cell otherwise."""
    return F.nullif(_col(c), F.lit(text))


def null_if_blank(c: Column | str) -> Column:
    """NULL when the cell is exactly the empty string. White space is not blank."""
    return F.nullif(_col(c), F.lit(""))


def remove_text(c: Column | str, text: str) -> Column:
    """Delete every occurrence of the literal ``text``, left to right without overlap."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def expand_suffixes(c: Column | str, expansions: Iterable[tuple[str, str]] = SUFFIX_EXPANSIONS) -> Column:
    """Textual expansion of count suffixes: each ``M`` becomes six zeros, then each ``k`` three."""
    out = _col(c)
    for suffix, zeros in expansions:
        out = F.replace(out, F.lit(suffix), F.lit(zeros))
    return out


def strip_space(c: Column | str) -> Column:
    """Strip leading and trailing space, tab, newline, CR, form feed and vertical tab."""
    return F.regexp_replace(_col(c), f"^{_STRIP_CLASS}+|{_STRIP_CLASS}+\\z", "")
