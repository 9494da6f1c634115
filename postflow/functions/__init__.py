"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from postflow.functions.json import kind_of_schema, let, quoted_numbers, value_kind
from postflow.functions.numbers import exact_count, lenient_int
from postflow.functions.text import expand_suffixes, null_if_blank, null_if_equal, remove_text, strip_space

__all__ = [
    "exact_count",
    "expand_suffixes",
    "kind_of_schema",
    "let",
    "lenient_int",
    "null_if_blank",
    "null_if_equal",
    "remove_text",
    "strip_space",
    "quoted_numbers",
    "value_kind",
]
