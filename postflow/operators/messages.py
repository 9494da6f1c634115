"""Topic message transforms: payload text, decoding, contract validation and encoding.

Every payload is parsed once on the JVM: ``from_json`` for the stream decoding
(an object or an array of objects), Spark's VARIANT for the contract checks,
where the JSON kind of each field matters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.json import has_rewritten_numbers, kind_of_schema, let, quoted_numbers, value_kind
from postflow.schema import RECORD_FIELDS, STREAM_RECORD

RECORDS = T.ArrayType(STREAM_RECORD)
JSON_SPACE = "^[ \\t\\r\\n]*\\z"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def utf8_text(c: Column) -> Column:
    """Binary or text payload as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def payload_text(df: DataFrame, keep: Iterable[str] = ("partition", "offset"), column: str = "value") -> DataFrame:
    """Keep only ``keep`` and the payload decoded as UTF-8 text, otherwise unchanged."""
    return df.select(*keep, utf8_text(F.col(column)).alias("payload"))


def with_records(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``records``: the payload decoded as an object or an array of objects.

    A bare object becomes a one-element array. A null in an array is a record
    without values; malformed JSON, scalars, arrays with other elements and
    NULL give NULL.
    """
    return df.withColumn("records", F.from_json(utf8_text(F.col(column)), RECORDS))


def flatten_records(df: DataFrame, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """One row per decoded record: ``keep``, the record's position ``element`` and one column per field.

    Input is the output of :func:`with_records`. Messages without records give no row.
    """
    keep = list(keep)
    exploded = df.select(*keep, F.posexplode("records").alias("element", "r"))
    return exploded.select(*keep, "element", *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS])


def decode(df: DataFrame, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """Decode broker messages into flat stream records (see :func:`flatten_records`)."""
    return flatten_records(with_records(df), keep)


def decode_failures(df: DataFrame, keep: Iterable[str] = ("partition", "offset"), column: str = "value") -> DataFrame:
    """Messages that decode to no record, with the reason, instead of dropping them silently.

    Reasons: ``null`` (NULL value), ``empty`` (empty or white space only),
    ``empty_array`` (an array without a usable element), ``not_object``
    (valid JSON that is neither object nor array) and ``not_json``.
    """
    keep = list(keep)
    text = utf8_text(F.col(column))
    failed = with_records(df, column).filter(F.coalesce(F.size("records"), F.lit(-1)) <= 0)
    kind = value_kind(F.try_parse_json(text))
    reason = (
        F.when(F.col(column).isNull(), F.lit("null"))
        .when(text.rlike(JSON_SPACE), F.lit("empty"))
        .when(kind == "array", F.lit("empty_array"))
        .when(kind.isin("string", "integer", "double", "boolean", "null"), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
    return failed.select(*keep, reason.alias("reason"), text.alias("payload"))


def _integer_ok(value: Column, kind: Column, target: str, bounds: tuple[int, int] | None) -> Column:
    as_int = F.try_variant_get(value, "$", "bigint")
    in_range = F.lit(True) if bounds is None else as_int.between(*bounds)
    text = F.try_variant_get(value, "$", "string")
    text_ok = text.rlike("^[+-]?[0-9]+\\z") & text.try_cast(target).isNotNull()
    return F.coalesce(((kind == "integer") & in_range) | ((kind == "string") & text_ok), F.lit(False))


def _integer_value(value: Column, kind: Column, target: str) -> Column:
    return (
        F.when(kind == "integer", F.try_variant_get(value, "$", target))
        .when(kind == "string", F.try_variant_get(value, "$", "string").try_cast(target))
    )


# The record fields as JSON values of any kind, and a mark for what follows the payload.
VARIANT_RECORDS = T.ArrayType(
    T.StructType([T.StructField(f, T.VariantType(), True) for f in RECORD_FIELDS] + [T.StructField("_end", T.BooleanType(), True)])
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def ends_after_value(text: Column) -> Column:
    """Whether nothing but white space follows the first JSON value of a text, which parsers otherwise leave unread."""
    marked = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(marked) == 2) & (F.get(marked, F.lit(1)) == "end"), F.lit(False))


def judge_contract(df: DataFrame, text: Column, usable: Column, keep: Iterable[str]) -> DataFrame:
    """``keep`` and ``_j``, a ``struct(reasons, fields)`` for each payload; ``reasons`` is empty when it is accepted.

    A payload is parsed once, as the first of two elements of an array. The second
    is a mark, so text after the payload is an error too. The record fields come out
    as VARIANT values, where a JSON null stays distinct from a missing field. Only
    payloads that are not objects are parsed again, to tell valid JSON from junk.
    """
    keep = list(keep)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":true}]')), VARIANT_RECORDS, _STRICT)
    # Each step is a projection of its own, as what it gives is used several times in the next. The generator
    # keeps filters, and with them copies of the parse, from moving below it.
    read = df.select(*keep, F.when(usable, text).alias("_text"), F.explode(F.array(F.when(usable, parsed))).alias("_parsed"))
    first = F.col("_parsed")[0]
    is_record = F.coalesce((F.size("_parsed") == 2) & F.get("_parsed", F.lit(1))["_end"] & first.isNotNull(), F.lit(False))
    schemas = [F.schema_of_variant(first[f]).alias(f"_schema_{f}") for f in RECORD_FIELDS]
    read = read.select(*keep, "_text", first.alias("_record"), is_record.alias("_is_record"), *schemas)
    read = read.select(*keep, "_text", "_record", "_is_record", *[kind_of_schema(F.col(f"_schema_{f}")).alias(f"_kind_{f}") for f in RECORD_FIELDS])

    def judged(field: str) -> Column:
        value, kind = F.col("_record")[field], F.col(f"_kind_{field}")
        if field == "index":
            ok, typed = _integer_ok(value, kind, "bigint", None), _integer_value(value, kind, "bigint")
        elif field == "downloaded":
            ok, typed = _integer_ok(value, kind, "int", (INT32_MIN, INT32_MAX)), _integer_value(value, kind, "int")
        else:
            ok, typed = kind.isin("string", "integer", "double"), F.try_variant_get(value, "$", "string")
            # Numbers keep the digits of the payload, which a parsed value has lost.
            written = F.from_json(quoted_numbers(F.col("_text")), f"struct<`{field}`: string>")[field]
            typed = F.when((kind == "double") | ((kind == "integer") & (typed == "0")), written).otherwise(typed)
        reason = F.when(kind.isNull(), F.lit(f"missing:{field}")).when(kind == "null", F.lit(f"null:{field}")).when(~ok, F.lit(f"type:{field}"))
        return F.struct(reason.alias("reason"), typed.alias("value")).alias(field)

    fields = read.select(*keep, "_text", "_is_record", F.struct(*map(judged, RECORD_FIELDS)).alias("_fields"))
    other = (F.regexp_extract("_text", "^[ \\t\\r\\n]*(.)", 1) != "{") & F.try_parse_json("_text").isNotNull()
    reasons = (
        F.when(F.col("_is_record"), F.array_compact(F.array(*[F.col("_fields")[f]["reason"] for f in RECORD_FIELDS])))
        .when(other, F.array(F.lit("not_object")))
        .otherwise(F.array(F.lit("not_json")))
    )
    return fields.select(*keep, F.struct(reasons.alias("reasons"), F.col("_fields").alias("fields")).alias("_j"))


def validate(
    df: DataFrame, column: str = "value", keep: Iterable[str] = ("partition", "offset"), check_utf8: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Judge each payload by the 11-field post contract; return ``(accepted, rejected)``.

    A payload is accepted when it is one JSON object in which all 11 fields are
    present and not null, text fields hold a string or a number, ``index`` an
    integer in 64-bit range and ``downloaded`` one in 32-bit range (JSON integers
    or digit strings). Rejected rows carry ``reasons``: ``not_json``,
    ``not_object``, or per failing field ``missing:<f>``, ``null:<f>``, ``type:<f>``.
    The two outputs split the input exactly. Each payload is parsed once; the
    split uses generators rather than filters so the judgement is never copied
    into a pushed-down predicate.
    """
    keep = list(keep)
    raw = F.col(column)
    text = raw.cast("string")
    usable = raw.isNotNull() & (F.is_valid_utf8(text) if check_utf8 else F.lit(True))
    judged = judge_contract(df, text, usable, keep)

    def only(accepted: bool) -> Column:
        return F.filter(F.array(F.col("_j")), lambda j: (F.size(j["reasons"]) == 0) == F.lit(accepted))

    acc = judged.select(*keep, F.explode(only(True)).alias("_j"))
    accepted = acc.select(*keep, *[F.col(f"_j.fields.{f}.value").alias(f) for f in RECORD_FIELDS])
    rej = judged.select(*keep, F.explode(only(False)).alias("_j"))
    rejected = rej.select(*keep, F.col("_j.reasons").alias("reasons"))
    return accepted, rejected


def encode_json(df: DataFrame, keep: Iterable[str] = ("index",), fields: Iterable[str] = RECORD_FIELDS) -> DataFrame:
    """One JSON object per row with ``fields`` in order; NULL cells are written as JSON null."""
    body = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return df.select(*keep, body.alias("value"))


def json_objects(df: DataFrame, text: Column, keep: Iterable[str]) -> DataFrame:
    """The JSON objects of each text: the value itself if an object, else each object element of an array.

    Output: ``keep``, ``element`` (position in the array, 0 for an object) and ``obj`` (VARIANT).
    Text that is not valid JSON gives no row.
    """
    keep = list(keep)
    exploded = df.select(*keep, F.posexplode(json_candidates(text)).alias("element", "obj"))
    return exploded.filter(is_object(F.col("obj")))


def json_candidates(text: Column) -> Column:
    """Array of VARIANT values: ``[value]`` for an object, the elements of an array, NULL otherwise.

    The text is parsed as the first element of an array with an end mark, as
    text after a value would otherwise go unread; with it, there is no value. An
    object that repeats a key has the last value, whatever the session's settings.
    """

    def with_value(v: Column) -> Column:
        return F.when(is_object(v), F.array(v)).otherwise(F.try_variant_get(v, "$", "array<variant>"))

    def only_value(parts: Column) -> Column:
        return F.when((F.size(parts) == 2) & (F.try_variant_get(F.get(parts, F.lit(1)), "$", "string") == "end"), F.get(parts, F.lit(0)))

    marked = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))), "$", "array<variant>")
    return F.coalesce(let(let(marked, only_value), with_value), _candidates_with_repeated_keys(text))


def _element_texts(text: Column) -> Column:
    """The elements of a JSON array as texts, NULL if it is none; those that aren't objects become ``null``."""
    # A string that begins like an object gets a mark in front, so that it isn't taken for one.
    marked = F.regexp_replace(text, r'([\[,][ \t\r\n]*")([ \t\r\n]*\{)', "$1!$2")
    texts = F.transform(F.from_json(marked, "array<string>", _STRICT), lambda e: F.when(e.startswith("{"), e).otherwise("null"))
    return F.when(text.rlike("^[ \\t\\r\\n]*\\[") & ends_after_value(text), texts)


def _candidates_with_repeated_keys(text: Column) -> Column:
    """:func:`json_candidates` of texts in which an object repeats a key, which Spark's VARIANT parser may refuse."""

    def last_values(entries: Column) -> Column:
        names = F.transform(entries, lambda e: e["key"])
        last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
        return F.to_variant_object(F.map_from_entries(last))

    def as_variant(e: Column) -> Column:
        fields = F.map_entries(F.from_json(e, "map<string,variant>", _STRICT))
        return F.coalesce(F.when(F.size(fields) > 0, let(fields, last_values)), F.try_parse_json(e))

    objects = F.when(text.rlike("^[ \\t\\r\\n]*\\{") & ends_after_value(text), F.array(text)).otherwise(_element_texts(text))
    return F.transform(objects, as_variant)


def split_arrays(df: DataFrame, column: str = "value", keep: Iterable[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Each element of a payload that is a JSON array as a payload of its own: ``keep, element, whole, value``.

    All elements are numbered from 0, and those that aren't objects become ``null``.
    Numbers become strings, which the contract takes alike and which keep their
    digits. Any other payload stays as it is, as element 0 and ``whole``.
    """
    text = F.col(column).cast("string")
    parts = F.when(ends_after_value(text), _element_texts(quoted_numbers(text)))
    found = df.select(*keep, text.alias("_text"), parts.alias("_parts"))
    split = found.select(*keep, F.col("_parts").isNull().alias("whole"), F.posexplode(F.coalesce("_parts", F.array("_text"))).alias("element", "value"))
    return split.select(*keep, "element", "whole", "value")


def json_candidates_as_written(text: Column) -> Column:
    """:func:`json_candidates` with numbers as strings, for texts where parsing would change their digits; else NULL."""
    return F.when(has_rewritten_numbers(text), json_candidates(quoted_numbers(text)))


def is_object(v: Column) -> Column:
    """True when a VARIANT value is a JSON object: only an object casts to a struct, and one without fields reads none of it."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def yields_object(text: Column) -> Column:
    """True when JSON text is an object or an array holding at least one object."""
    return F.coalesce(F.exists(json_candidates(text), is_object), F.lit(False))


def object_keys(obj: Column) -> Column:
    """Top-level key names of a VARIANT object."""
    return F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))


def unknown_fields(df: DataFrame, column: str = "value", message_key: Iterable[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Field names outside the record contract, with how many messages and objects hold each."""
    message_key = list(message_key)
    objs = json_objects(df, utf8_text(F.col(column)), message_key)
    keys = objs.select(*message_key, F.explode(object_keys(F.col("obj"))).alias("field"))
    unknown = keys.filter(~F.col("field").isin(*RECORD_FIELDS))
    per_message = unknown.groupBy("field", *message_key).agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").cast("bigint").alias("records")
    )

