"""JSON helpers over Spark's VARIANT type: one parse, then cheap typed field access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kind_of_schema(schema: Column) -> Column:
    """Kind of a JSON value from its ``schema_of_variant`` text (see :func:`value_kind`)."""
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.isNotNull(), F.lit("other"))
    )


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Catalyst may copy a projected expression into every place that uses it
    (for example when it pushes a filter through a projection). Binding an
    expensive value, such as a parsed JSON document, through a one-element
    ``transform`` keeps it evaluated once however often ``body`` refers to it.
    """
    return F.transform(F.array(value), body)[0]


def value_kind(variant: Column) -> Column:
    """Kind of a parsed JSON value: object, array, string, integer, double, boolean or null.

    ``integer`` is a number written without fraction or exponent that fits in
    64 bits; every other number is ``double``. A NULL input (no value) gives NULL.
    """
    return let(F.schema_of_variant(variant), kind_of_schema)


NUMBER = r"(-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"
UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
"""Everything before the next number, with strings taken whole, from where the last match ended."""


def quoted_numbers(text: Column) -> Column:
    """JSON text with every number turned into a string that holds it as written (``12.50`` stays ``12.50``)."""
    return F.regexp_replace(text, UP_TO_NUMBER + NUMBER, '$1"$2"')


def has_rewritten_numbers(text: Column) -> Column:
    """Whether JSON text may hold a number that a parser gives back in other digits: a fraction, an exponent, or a very long one."""
    # One start for all forms, so that the search rules out most places of a text by a single character.
    return text.rlike(r"[:\[,]\s*+(?:-(?:0|[0-9]*+[.eE]|[0-9]{19})|[0-9]++[.eE]|[0-9]{19})")
