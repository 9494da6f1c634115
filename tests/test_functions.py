"""Edge cases of the column functions and transforms on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postflow.functions.json import has_rewritten_numbers
from postflow.functions.numbers import exact_count, lenient_int
from postflow.operators import cleaning as C
from postflow.operators import messages as M
from postflow.schema import RECORD_FIELDS

FOLLOWER_CASES = [
    # input, lenient 32-bit after suffix expansion, exact 64-bit
    ("742", 742, 742),
    ("25k", 25000, 25000),
    ("3M", 3000000, 3000000),
    ("1.5k", 1, 1500),
    ("2.25M", 2, 2250000),
    ("3000M", None, 3000000000),
    ("5K", None, None),
    ("1,200", None, None),
    ("1e3", None, None),
    ("k", 0, None),
    (" 12 ", 12, 12),
    ("", None, None),
    ("-5", -5, -5),
    (".5k", 0, 500),
    ("+7", 7, 7),
    ("\t9\n", 9, 9),
    ("User Info Error", None, None),
    (None, None, None),
]


def test_follower_count_readings(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(FOLLOWER_CASES)], "i int, fc string")
    out = df.select("i", C.follower_count_int("fc").alias("lenient"), exact_count(F.nullif("fc", F.lit("User Info Error"))).alias("exact"))
    got = {r["i"]: (r["lenient"], r["exact"]) for r in out.collect()}
    for i, (text, lenient, exact) in enumerate(FOLLOWER_CASES):
        assert got[i] == (lenient, exact), text


@pytest.mark.parametrize(
    "text,value",
    [("1", 1), (" 0 ", 0), ("1.0", 1), ("true", None), ("abc", None), ("", None), (None, None), ("-.5", 0), (".", 0),
     ("2147483647", 2147483647), ("2147483648", None), ("00012", 12), ("1 2", None)],
)
def test_lenient_int(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(lenient_int("s").alias("v")).first()["v"] == value


def test_lenient_int_64(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",)], "s string")
    assert [r["v"] for r in df.select(lenient_int("s", 64).alias("v")).collect()] == [9223372036854775807, None]


def test_placeholders_blanks_and_save_prefix(spark):
    row = {
        "title": "No Title Data Available",
        "description": "No description available",
        "follower_count": "user info error",
        "image_src": " Image src error",
        "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
        "save_location": "Local save in /a/Local save in b",
    }
    df = spark.createDataFrame([row])
    out = C.remove_save_prefix(C.null_placeholders(df)).first().asDict()
    assert out["title"] is None and out["tag_list"] is None
    assert out["description"] == "No description available"
    assert out["follower_count"] == "user info error" and out["image_src"] == " Image src error"
    assert out["save_location"] == "/a/b"
    only_marker = spark.createDataFrame([("Local save in ",)], "save_location string")
    assert C.remove_save_prefix(only_marker).first()[0] == ""
    blanks = spark.createDataFrame([("", " ", " ", 3)], "a string, b string, c string, n int")
    assert tuple(C.null_blanks(blanks).first()) == (None, " ", " ", 3)


# Payloads below are made up for the test.
DECODE_CASES = [
    ('{"index":1,"downloaded":7}', [(1, "7")], None),
    ('[{"index":1,"downloaded":"a"},{"index":2,"downloaded":"b"}]', [(1, "a"), (2, "b")], None),
    ("[]", [], "empty_array"),
    ("not json", [], "not_json"),
    ("42", [], "not_object"),
    ("null", [], "not_object"),
    ("", [], "empty"),
    ("  \n", [], "empty"),
    (None, [], "null"),
    ('{"index":1', [], "not_json"),
    ("{}", [(None, None)], None),
    ("[null]", [(None, None)], None),
    ('{"index":"abc","downloaded":"a"}', [(None, "a")], None),
    ('{"index":"5","downloaded":"a"}', [(None, "a")], None),
    ('{"index":3000000000,"downloaded":"a"}', [(None, "a")], None),
    ('{"index":1,"downloaded":"a","z":2}', [(1, "a")], None),
    ('{"Index":1,"downloaded":true}', [(None, "true")], None),
]


def _messages(spark, payloads):
    rows = [(0, i, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary").withColumn("topic", F.lit("t"))


def test_decode_cases(spark):
    msgs = _messages(spark, [c[0] for c in DECODE_CASES])
    recs = M.decode(msgs).select("offset", "element", "index", "downloaded").collect()
    by_offset = {}
    for r in recs:
        by_offset.setdefault(r["offset"], []).append((r["element"], r["index"], r["downloaded"]))
    fails = {r["offset"]: r["reason"] for r in M.decode_failures(msgs).collect()}
    for i, (payload, want, reason) in enumerate(DECODE_CASES):
        got = [(idx, d) for _, idx, d in sorted(by_offset.get(i, []))]
        assert got == want, payload
        assert fails.get(i) == reason, payload


def test_contract_reasons(spark):
    full = {f: "x" for f in RECORD_FIELDS}
    full.update(index=5, downloaded=1)
    import json

    cases = [
        (json.dumps(full), []),
        (json.dumps({**full, "index": "12"}), []),
        (json.dumps({**full, "follower_count": 3688}), []),
        (json.dumps({**full, "index": 12.0}), ["type:index"]),
        (json.dumps({**full, "index": "abc"}), ["type:index"]),
        (json.dumps({**full, "downloaded": True}), ["type:downloaded"]),
        (json.dumps({**full, "downloaded": 3000000000}), ["type:downloaded"]),
        (json.dumps({k: v for k, v in full.items() if k != "title"} | {"Title": "x"}), ["missing:title"]),
        (json.dumps({**full, "title": None, "category": None}), ["null:category", "null:title"]),
        (json.dumps({**full, "tag_list": ["a"]}), ["type:tag_list"]),
        (json.dumps([full]), ["not_object"]),
        ("", ["not_json"]),
        (None, ["not_json"]),
        ("{broken", ["not_json"]),
    ]
    msgs = _messages(spark, [c[0] for c in cases])
    accepted, rejected = M.validate(msgs)
    got = {r["offset"]: list(r["reasons"]) for r in rejected.collect()}
    ok = {r["offset"]: r for r in accepted.collect()}
    for i, (_, reasons) in enumerate(cases):
        if reasons:
            assert got[i] == reasons and i not in ok
        else:
            assert i in ok and i not in got
    assert ok[1]["index"] == 12 and ok[2]["follower_count"] == "3688"


def test_encode_round_trip(spark):
    # Made-up rows with quotes, tabs, newlines, Unicode and NULLs.
    rows = [("a\"b\tc\nd", 1, "Café ​", None, "ok", "1.5k", "x,y", "image", "s", 1, "Local save in /p")]
    cols = ["category", "index", "unique_id", "title", "description", "follower_count", "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'index' else 'int' if c == 'downloaded' else 'string'}" for c in cols))
    enc = M.encode_json(df).first()["value"]
    import json

    parsed = json.loads(enc)
    assert list(parsed) == cols and parsed["title"] is None and parsed["category"] == rows[0][0]


# Made-up texts and the JSON objects in them.
OBJECTS = {
    '{"a": 1}': ['{"a":1}'], ' {"a": {"b": [1]}}\n': ['{"a":{"b":[1]}}'], "{}": ["{}"], '[{"a": 1}, 2, null, "{}", [{"b": 1}], {}]': ['{"a":1}', "{}"],
    "[]": [], '"{}"': [], "1": [], "null": [], "": [], None: [], "x": [],
    '{"a": 1}, 2': [], '{"a": 1}, "end"': [], '{"a": 1} {"a": 2}': [], '{"a": 1} x': [], '{"a": 1': [],
}


def test_objects_of_json_texts(spark):
    df = spark.createDataFrame([(i, text) for i, text in enumerate(OBJECTS)], "id int, text string")
    found = M.json_objects(df, F.col("text"), ("id",)).select("id", "element", F.to_json("obj").alias("obj"))
    # Telling objects from other values takes no list of all their fields.
    assert "schemaOfVariant" not in found._jdf.queryExecution().optimizedPlan().toString()
    got = [[r.obj for r in sorted(found.collect()) if r.id == i] for i in range(len(OBJECTS))]
    assert got == list(OBJECTS.values())


def test_numbers_that_parsing_rewrites(spark):
    rewritten = ["[1.5]", "[-1.5]", '{"a": 1e3}', "[-0]", "[2, -0.5]", "[-.5]", "[1234567890123456789]", "[ -1234567890123456789]", '{"a":\n10.0}', '["a,1.0"]']
    kept = ["[]", "[0]", "[12]", "[-12]", '{"a": "1.5"}', '{"a": 7, "b": "-1"}', "[123456789012345678]", "[-123456789012345678]", "1.5", ""]
    df = spark.createDataFrame([(t,) for t in rewritten + kept], "text string")
    assert [r.text for r in df.filter(has_rewritten_numbers(F.col("text"))).collect()] == rewritten
