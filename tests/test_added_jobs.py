"""Named objects, bulk imports, backfills, deliveries and whole-table comparisons, against plain-Python statements of their results."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from postflow.plans import comparisons, history, ingest, paths, streams, topic
from postflow.schema import BROKER_SCHEMA
from postflow.sources.tables import read_table
from postflow.streaming import jobs as J
from tests import brute
from tests.compare import spark_rows

SCALES = os.environ.get("TEST_SCALES", "sf0.01,odd").split(",")


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows_of(df):
    return Counter(spark_rows(df)[1])


def positions(folder) -> dict[int, int]:
    """Where the archiver would go on, by partition."""
    latest = {}
    for c in brute.table(folder, "offset_commits"):
        order = (c["committed_at"], -c["committed_offset"])
        if c["group_id"] == "archiver":
            latest[c["partition"]] = max(order, latest.get(c["partition"], order))
    return {p: -order[1] for p, order in latest.items()}


def due_messages(folder) -> list[dict]:
    at = positions(folder)
    due = [m for m in brute.table(folder, "pin_messages") if m["offset"] >= at.get(m["partition"], 0)]
    return sorted(due, key=lambda m: (m["partition"], m["offset"]))


def test_named_objects_continue_the_numbers(spark, folder):
    numbers = [int(m[1]) for o in brute.table(folder, "landed_objects") if (m := re.fullmatch(r"api_data/(0|[1-9][0-9]*)\.json", o["object_key"]))]
    first = max(numbers, default=-1) + 1
    messages = [m for m in due_messages(folder) if m["value"] is not None]
    want = Counter((f"api_data/{first + i}.json", m["partition"], m["offset"], m["value"].decode("utf-8", "replace")) for i, m in enumerate(messages))
    assert rows_of(topic.archive_named_objects(spark, folder)) == want


def quoted(text):
    """A JSON document whose numbers are kept as written."""
    return json.loads(text, parse_constant=brute._reject_constants, parse_float=lambda s: Written(s), parse_int=lambda s: Written(s))


class Written(str):
    """A number as it was written."""


def judged(element):
    """The reasons that speak against an element, and its typed fields."""
    if not isinstance(element, dict):
        return ("not_object",), None
    reasons, fields = [], []
    for f in brute.FIELDS:
        v = element.get(f)
        fault = "missing" if f not in element else "null" if v is None else None
        if not fault and f in ("index", "downloaded"):
            low, high = brute.I64 if f == "index" else brute.I32
            whole = isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v)
            fault = None if whole and low <= int(v) <= high else "type"
            v = int(v) if not fault else None
        elif not fault and not isinstance(v, str):
            fault = "type"
        if fault:
            reasons.append(f"{fault}:{f}")
        fields.append(str(v) if isinstance(v, Written) else v)
    return tuple(reasons), tuple(fields)


def test_bulk_uploads_are_split_published_or_quarantined(spark, folder, tmp_path):
    want, refused = Counter(), Counter()
    for m in brute.table(folder, "bulk_messages"):
        place = m["topic"], m["partition"], m["offset"]
        try:
            value = quoted(m["value"].decode())
        except (ValueError, AttributeError):
            refused[*place, None, ("not_json",)] += 1
            continue
        if not isinstance(value, (dict, list)):
            refused[*place, None, ("not_object",)] += 1
            continue
        for i, element in enumerate([value] if isinstance(value, dict) else value):
            reasons, fields = judged(element)
            if reasons:
                refused[*place, i, reasons] += 1
            else:
                want[*place, i, *fields] += 1
    got = ingest.import_bulk(read_table(spark, folder, "bulk_messages"), f"{tmp_path}/topic", f"{tmp_path}/bad")
    assert rows_of(got) == want
    assert rows_of(spark.read.parquet(f"{tmp_path}/bad/rejected_posts.parquet")) == refused
    published = spark.read.parquet(f"{tmp_path}/topic").collect()
    assert Counter(tuple(json.loads(r.value)[f] for f in brute.FIELDS) for r in published) == Counter({k: n for k, n in Counter(w[4:] for w in want.elements()).items()})


def test_requests_are_published_in_order_or_quarantined(spark, folder, tmp_path):
    requests = {r["request_id"]: brute.judge(r["body"]) for r in brute.table(folder, "post_requests")}
    ingest.ingest_requests(*ingest.judged_requests(spark, folder), f"{tmp_path}/topic", f"{tmp_path}/bad")
    sent = spark.read.parquet(f"{tmp_path}/topic").orderBy("offset").collect()
    assert {(r.key, r.topic, r.partition) for r in sent} == {(None, "pin_posts", 0)} and [r.offset for r in sent] == list(range(len(sent)))
    assert [json.loads(r.value) for r in sent] == [fields for _, (reasons, fields) in sorted(requests.items()) if not reasons]
    assert rows_of(spark.read.parquet(f"{tmp_path}/bad/rejected_requests.parquet")) == Counter((k, tuple(reasons)) for k, (reasons, _) in requests.items() if reasons)


def test_elements_that_look_like_others(spark):
    texts = ['["{\\"title\\": 1}", {"a": "[x, \\"{y"}, 5, null, [{}]]', '[{"a": 1} {"b": 2}]', "[007]", '{"a": 1, "a": 12.50}', "[]", " [ ] x", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    from postflow.operators.messages import split_arrays

    got = [(r.i, r.element, r.whole, r.value) for r in split_arrays(df, keep=("i",)).orderBy("i", "element").collect()]
    assert got == [
        (0, 0, False, "null"), (0, 1, False, '{"a":"[x, \\"{y"}'), (0, 2, False, "null"), (0, 3, False, "null"), (0, 4, False, "null"),
        *((i, 0, True, texts[i]) for i in (1, 2, 3, 5, 6)),
    ]


def test_backfill_appends_what_only_the_archive_has(spark, folder, tmp_path):
    due = {(m["partition"], m["offset"]) for m in due_messages(folder)}
    live = set(brute.clean([r for r in brute.flatten(folder) if (r["partition"], r["offset"]) in due], brute.STREAM))
    archived = set(brute.clean(brute.landing_records(folder), brute.STREAM))
    assert rows_of(paths.history_backfill(spark, folder)) == Counter(archived - live)
    table = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    table.write.parquet(f"{tmp_path}/t")
    archive = table.unionByName(spark.createDataFrame([(2, None), (2, None), (1, "")], "a int, b string"))
    for new in ({(2, None), (1, "")}, set()):
        assert rows_of(paths.backfill(spark.read.parquet(f"{tmp_path}/t"), archive, f"{tmp_path}/t")) == Counter(new)


def accepted(folder):
    """Accepted requests by id, and the times at which each accepted post appeared."""
    requests, seen = {}, defaultdict(list)
    for r in brute.table(folder, "post_requests"):
        reasons, fields = brute.judge(r["body"])
        if not reasons:
            requests[r["request_id"]] = (r["received_at"], tuple(sorted(fields.items())))
    for m in brute.table(folder, "pin_messages"):
        try:
            reasons, fields = brute.judge(m["value"].decode() if m["value"] is not None else None)
        except UnicodeDecodeError:
            continue
        if not reasons:
            seen[tuple(sorted(fields.items()))].append(m["timestamp"])
    return requests, seen


def test_undelivered_requests(spark, folder):
    requests, seen = accepted(folder)
    late = lambda at, post: not any(at <= t <= at + dt.timedelta(days=7) for t in seen[post])
    want = Counter((k, at.replace(tzinfo=None)) for k, (at, post) in requests.items() if late(at, post))
    assert rows_of(streams.undelivered_requests(spark, folder)) == want


def test_late_arrivals_on_both_sides_still_deliver(spark, tmp_path):
    post = lambda i: json.dumps({f: i if f in ("index", "downloaded") else f"{f} {i}" for f in brute.FIELDS})
    at = lambda hours: dt.datetime(2026, 1, 1) + dt.timedelta(hours=hours)
    # Requests and messages as (hour, post), in the order in which they arrive; the session stops after each wave.
    waves = [
        ([(100, 1), (0, 2), (0, 5)], [(100, 9), (30, 5)]),
        ([(50, 3)], [(100 + 24, 1), (0 - 1, 2), (200, 3)]),
        ([(10, 4), (10, 4)], [(24, 2), (9, 4), (51, 3)]),
    ]
    schema = "request_id long, received_at timestamp, content_type string, body string"
    ids = iter(range(100))
    for requests, messages in waves:
        spark.createDataFrame([(next(ids), at(h), None, post(p)) for h, p in requests], schema).write.mode("append").parquet(f"{tmp_path}/requests")
        spark.createDataFrame([(None, post(p).encode(), "t", 0, 0, at(h), 0) for h, p in messages], BROKER_SCHEMA).write.mode("append").parquet(f"{tmp_path}/topic")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/requests")
        J.note_deliveries(stream, J.topic_stream(spark, f"{tmp_path}/topic"), f"{tmp_path}/posts", f"{tmp_path}/ck")
    # Request 2 is post 5, whose message came after 30 hours; 4 and 5 are post 4, whose only message came before.
    assert sorted(r.request_id for r in J.undelivered(spark, f"{tmp_path}/posts", "24 hours").collect()) == [2, 4, 5]
    assert sorted(r.request_id for r in J.undelivered(spark, f"{tmp_path}/posts", "30 hours").collect()) == [4, 5]


def test_category_trend_equals_a_recount_of_every_version(spark, folder):
    objects = read_table(spark, folder, "landed_objects")
    versions = history.serving_versions(read_table(spark, folder, "pin_serving"), objects).cache()
    last = len({o["last_modified"].date() for o in brute.table(folder, "landed_objects")})
    totals = []
    for number in range(last + 1):
        now = defaultdict(lambda: [0, 0])
        for r in history.at_version(versions, number).collect():
            now[r.category][0] += 1
            now[r.category][1] += r.follower_count or 0
        totals.append(dict(now))
    want = Counter()
    for number in range(1, last + 1):
        before, now = totals[number - 1], totals[number]
        for category in before.keys() | now.keys():
            (a, b), (c, d) = before.get(category, (0, 0)), now.get(category, (0, 0))
            want[number, category, c, c - a, d, d - b] += 1
    assert rows_of(comparisons.category_trend(spark, folder)) == want
    versions.unpersist()


def keys_of(rows: list[dict], columns) -> Counter:
    """Candidate keys by trying every set of columns."""
    found = []
    for size in range(1, len(columns) + 1):
        for columns_ in combinations(columns, size):
            if not any(set(k) <= set(columns_) for k in found) and len({tuple(r[c] for c in columns_) for r in rows}) == len(rows):
                found.append(columns_)
    return Counter((",".join(k), len(k), any(r[c] is None for r in rows for c in k)) for k in found)


def test_candidate_keys_equal_a_search_over_all_sets(spark, folder):
    assert rows_of(comparisons.serving_candidate_keys(spark, folder)) == keys_of(brute.table(folder, "pin_serving"), brute.BATCH)
    values = [(None, 1, "a"), (1, None, "a"), (1, 1, None), (None, None, "a"), (1, 1, "b"), (2, 1, "b")]
    rows = [dict(zip("abc", v)) for v in values]
    df = spark.createDataFrame(values, "a int, b int, c string")
    for sample in (1, 100):
        assert rows_of(comparisons.candidate_keys(df, ("a", "b", "c"), sample)) == keys_of(rows, "abc")
    assert comparisons.candidate_keys(df.union(df), ("a", "b", "c")).isEmpty()


def test_near_equal_titles_equal_a_full_comparison(spark, folder, tmp_path):
    words = lambda title: frozenset(w for w in re.split("[ \t\n\r]", title.lower()) if w)
    made_up = [(f"w{i} " * (i % 2) + " ".join(f"x{j}" for j in range(n) if j != i),) for n in range(1, 14) for i in range(n + 1)]
    spark.createDataFrame(made_up + [("X0",), ("x0  x0",), (None,), ("",)], "title string").write.parquet(f"{tmp_path}/pin_rows.parquet")
    for source in (folder, str(tmp_path)):
        titles = {r.title: words(r.title) for r in read_table(spark, source, "pin_rows").select("title").distinct().collect() if r.title and r.title != "No Title Data Available"}
        holding = defaultdict(set)
        for title, own in titles.items():
            for w in own:
                holding[w].add(title)
        want = Counter()
        for a, own in titles.items():
            for b in {t for w in own for t in holding[w] if a < t}:
                similarity = len(own & titles[b]) / len(own | titles[b])
                if similarity >= 0.75:
                    want[a, b, round(similarity, 9)] += 1
        assert rows_of(comparisons.near_equal_titles(spark, source)) == want and want


def test_weighted_sample(spark, folder):
    best = defaultdict(dict)
    for r in brute.table(folder, "pin_serving"):
        if r["category"] is not None and r["unique_id"] is not None and (r["follower_count"] or 0) > 0:
            best[r["category"]][r["unique_id"]] = max(r["follower_count"], best[r["category"]].get(r["unique_id"], 0))
    score = lambda k, n: -math.log((int(hashlib.md5(f"100:{k}".encode()).hexdigest()[:13], 16) + 1) / 16**13) / n
    want = Counter()
    for category, posts in best.items():
        drawn = sorted(posts.items(), key=lambda p: (score(*p), p[0]))[:10]
        want.update((category, i, *post) for i, post in enumerate(drawn, 1))
    assert rows_of(comparisons.weighted_post_sample(spark, folder)) == want


def test_posts_are_drawn_by_their_weight(spark):
    posts = spark.createDataFrame([(f"c{c}", f"{c} {i}", 3 if i < 20 else 1) for c in range(400) for i in range(40)], "category string, unique_id string, follower_count int")
    heavy = comparisons.weighted_sample(posts, 1, 7).filter("follower_count = 3").count()
    assert 265 <= heavy <= 335  # 300 on average, three quarters


def test_overlap_estimates(spark, folder):
    ids = lambda rows: {r["unique_id"] for r in rows} - {None, ""}
    sides = ids(brute.table(folder, "pin_rows")), ids(brute.flatten(folder)), ids(brute.table(folder, "pin_serving"))
    everything = set.union(*sides)
    exact = Counter(tuple(v in side for side in sides) for v in everything)
    got = {tuple(r)[:3]: r.posts_estimate for r in comparisons.post_overlap_estimate(spark, folder).collect()}
    assert len(got) == 7 and all(0 <= n and abs(n - exact[group]) <= 0.05 * len(everything) for group, n in got.items())
