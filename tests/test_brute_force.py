"""Queries without reference SQL, checked against plain-Python statements of their results."""

from __future__ import annotations

import os
import datetime as dt
from collections import Counter, defaultdict

import pytest

from postflow.plans import cleaning, history, ingest, serving, source, streams
from tests import brute
from tests.compare import spark_rows

SCALES = os.environ.get("TEST_SCALES", "sf0.01,odd").split(",")


def rows_of(df):
    return Counter(spark_rows(df)[1])


def utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_stream_cleaning_matches_batch_statement(spark, folder):
    recs = brute.flatten(folder)
    want = Counter(brute.clean(recs, layout=brute.STREAM))
    assert rows_of(streams.clean_stream(spark, folder)) == want
    assert rows_of(streams.live_load(spark, folder)) == want
    assert rows_of(streams.live_load_exactly_once(spark, folder)) == want
    distinct = Counter({tuple(r[f] for f in brute.FIELDS): 1 for r in recs})
    assert rows_of(streams.stream_distinct(spark, folder)) == distinct
    assert rows_of(cleaning.distinct_rows(spark, folder)) == distinct


def test_foreach_batch_append_equals_flatten(spark, folder):
    want = Counter(tuple([r["partition"], r["offset"], r["element"]] + [r[f] for f in brute.FIELDS]) for r in brute.flatten(folder))
    assert rows_of(streams.foreach_batch_append(spark, folder)) == want


def test_repost_clusters(spark, folder):
    rows = brute.table(folder, "pin_rows")
    label = brute.components(rows)
    size = Counter(label.values())
    want = Counter((i, c, size[c]) for i, c in label.items())
    assert rows_of(source.repost_clusters(spark, folder)) == want


def _cleaned_timed(folder):
    out = []
    for r in brute.flatten(folder):
        c = brute.blanks(brute.clean_values(r))
        out.append((r, c))
    return out


def test_latest_per_pin_and_drift(spark, folder):
    best = {}
    for r, c in _cleaned_timed(folder):
        if c["unique_id"] is None:
            continue
        order = (r["timestamp"], r["partition"], r["offset"], r["element"])
        if c["unique_id"] not in best or order > best[c["unique_id"]][0]:
            best[c["unique_id"]] = (order, c, r)
    want = Counter(tuple([c[f] for f in brute.BATCH] + [r["partition"], r["offset"]]) for _, c, r in best.values())
    assert rows_of(streams.stream_latest_per_pin(spark, folder)) == want
    drift = Counter()
    for s in brute.table(folder, "pin_serving"):
        u = s["unique_id"]
        if u is None or u not in best:
            continue
        c = best[u][1]
        if (s["follower_count"], s["downloaded"]) != (c["follower_count"], c["downloaded"]):
            drift[(u, s["follower_count"], c["follower_count"], s["downloaded"], c["downloaded"])] += 1
    assert rows_of(serving.serving_drift(spark, folder)) == drift


def test_version_history(spark, folder):
    versions = {}
    for r, c in _cleaned_timed(folder):
        if c["unique_id"] is None:
            continue
        key = tuple(c[f] for f in brute.FIELDS)
        order = (r["timestamp"], r["partition"], r["offset"], r["element"])
        first, n = versions.get(key, (order, 0))
        versions[key] = (min(first, order), n + 1)
    per_pin = defaultdict(list)
    for key, (first, n) in versions.items():
        per_pin[key[2]].append((first, key, n))
    want = Counter()
    for pin, vs in per_pin.items():
        for v, (first, key, n) in enumerate(sorted(vs), start=1):
            c = dict(zip(brute.FIELDS, key))
            want[(pin, v, utc(first[0]), first[1], first[2], c["follower_count"], c["downloaded"], n)] += 1
    assert rows_of(history.pin_version_history(spark, folder)) == want


def test_sessions_windows_and_late(spark, folder):
    recs = brute.flatten(folder)
    gap = dt.timedelta(minutes=30)
    times = defaultdict(list)
    for r in recs:
        if r["unique_id"] not in (None, ""):
            times[r["unique_id"]].append(utc(r["timestamp"]))
    sessions = Counter()
    for pin, ts in times.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last >= gap:
                sessions[(pin, start, last + gap, n)] += 1
                start, n = t, 0
            last, n = t, n + 1
        sessions[(pin, start, last + gap, n)] += 1
    assert rows_of(streams.pin_activity_sessions(spark, folder)) == sessions

    windows = defaultdict(lambda: [0, set()])
    for r in recs:
        t = utc(r["timestamp"])
        start = t.replace(minute=0, second=0, microsecond=0)
        cat = r["category"] if r["category"] != "" else None
        w = windows[(start, cat)]
        w[0] += 1
        if r["unique_id"] not in (None, ""):
            w[1].add(r["unique_id"])
    want = Counter((s, s + dt.timedelta(hours=1), c, n, len(p)) for (s, c), (n, p) in windows.items())
    assert rows_of(streams.stream_category_windows(spark, folder)) == want

    late = Counter()
    parts = defaultdict(list)
    for m in brute.table(folder, "pin_messages"):
        parts[m["partition"]].append((m["offset"], utc(m["timestamp"])))
    for p, ms in parts.items():
        high = None
        for off, t in sorted(ms):
            if high is not None and high - t > dt.timedelta(minutes=10):
                late[(p, off, t, int((high - t) / dt.timedelta(microseconds=1)))] += 1
            high = t if high is None else max(high, t)
    assert rows_of(streams.stream_late_messages(spark, folder)) == late


def test_ingest_requests(spark, folder):
    acc, reasons = Counter(), Counter()
    for req in {tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in brute.table(folder, "post_requests")}:
        r = dict(req)
        rs, vals = brute.judge(r["body"])
        if rs:
            for x in set(rs):
                reasons[x] += 1
        else:
            acc[tuple([r["request_id"]] + [vals[f] for f in brute.FIELDS])] += 1
    assert rows_of(ingest.ingest_api_requests(spark, folder)) == acc
    assert rows_of(ingest.ingest_rejection_summary(spark, folder)) == Counter(reasons.items())
