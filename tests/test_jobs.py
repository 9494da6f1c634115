"""End-to-end jobs and sinks checked against plain-Python statements of their results."""

from __future__ import annotations

import os
import hashlib
import json
import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postflow.plans import cleaning, ingest, serving, source, streams, topic
from postflow.sinks.tables import read_latest, write_snapshot
from tests import brute
from tests.compare import spark_rows

SCALES = os.environ.get("TEST_SCALES", "sf0.01,odd").split(",")


def rows_of(df):
    return Counter(spark_rows(df)[1])


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _refreshed(folder):
    best = {}
    for r in brute.landing_records(folder):
        c = brute.blanks(brute.clean_values(r))
        if c["unique_id"] is None:
            continue
        src = (r["last_modified"], r["object_key"], r["line"], r["element"])
        if c["unique_id"] not in best or src > best[c["unique_id"]][0]:
            best[c["unique_id"]] = (src, tuple(c[f] for f in brute.BATCH))
    return {u: row for u, (_, row) in best.items()}


def test_batch_refresh_and_upsert(spark, folder):
    new = _refreshed(folder)
    assert rows_of(serving.batch_refresh(spark, folder)) == Counter(new.values())
    kept = [tuple(s[f] for f in brute.BATCH) for s in brute.table(folder, "pin_serving") if s["unique_id"] is None or s["unique_id"] not in new]
    assert rows_of(serving.serving_upsert(spark, folder)) == Counter(kept) + Counter(new.values())


def test_a_refresh_writes_its_rows_once(spark, folder, tmp_path, monkeypatch):
    for module in ("postflow.plans.serving", "postflow.session"):
        monkeypatch.setattr(f"{module}.work_dir", lambda _, name: f"{tmp_path}/{name}")
    refreshed = serving.batch_refresh(spark, folder).count()
    written = sum(pq.read_metadata(f).num_rows for f in Path(tmp_path).rglob("*.parquet"))
    assert written == len(brute.table(folder, "pin_serving")) + refreshed


def test_new_rows_are_checked_before_they_replace_old_ones(spark, tmp_path):
    root, seen = f"{tmp_path}/t", []

    def check(rows):
        seen.append(sorted(r.id for r in rows.collect()))
        assert [r.id for r in read_latest(spark, root).collect()] == [0]
        if len(seen) == 1:
            raise ValueError("bad rows")

    write_snapshot(spark.range(1), root)
    with pytest.raises(ValueError, match="bad rows"):
        write_snapshot(spark.range(5, 7), root, check=check)
    assert [r.id for r in read_latest(spark, root).collect()] == [0]
    write_snapshot(spark.range(2, 4), root, check=check)
    assert seen == [[5, 6], [2, 3]] and sorted(r.id for r in read_latest(spark, root).collect()) == [2, 3]
    write_snapshot(spark.range(0), root, check=lambda rows: None)
    assert read_latest(spark, root).isEmpty()


def test_cast_integers(spark, folder):
    want = Counter((r["partition"], r["offset"], r["element"], r["index"], brute.lenient(r["downloaded"])) for r in brute.flatten(folder))
    assert rows_of(cleaning.cast_integers(spark, folder)) == want


def test_topic_publish_reads_back_every_row(spark, folder):
    src = {r["index"]: r for r in brute.table(folder, "pin_rows")}
    out = topic.topic_publish(spark, folder).collect()
    assert len(out) == len(src)
    for row in out:
        assert row["key"] is None
        assert json.loads(row["value"]) == {f: src[row["index"]][f] for f in brute.FIELDS}


def _draws(folder, n=1000, seed=100, m=11000):
    rows = sorted(brute.table(folder, "pin_rows"), key=lambda r: r["index"])
    out = []
    for i in range(n):
        h = int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:15], 16)
        p = h % (m + 1)
        if p < len(rows):
            out.append((i, p, rows[p]))
    return out


def test_ingest_source_posts(spark, folder):
    want = Counter(
        tuple([i, p] + [r[f] for f in brute.FIELDS]) for i, p, r in _draws(folder) if all(r[f] is not None for f in brute.FIELDS)
    )
    assert rows_of(ingest.ingest_source_posts(spark, folder)) == want


def test_archive_topic_capped(spark, folder):
    taken = spark_rows(topic.bounded_take(spark, folder))[1]
    want = Counter((f"api_data/{i}.json", t[3], t[4], t[1].decode("utf-8", errors="replace")) for i, t in enumerate(sorted(taken, key=lambda t: (t[3], t[4]))))
    assert rows_of(topic.archive_topic_capped(spark, folder)) == want


def test_jdbc_append_twice(spark, folder):
    rows = Counter(tuple(r.values()) for r in brute.table(folder, "pin_rows"))
    got = rows_of(source.jdbc_append(spark, folder))
    assert got == Counter({k: 2 * v for k, v in rows.items()})


def test_sample_fraction_bounds(spark, folder):
    rows = brute.table(folder, "pin_rows")
    n, f = len(rows), 0.1
    sample = source.sample_fraction(spark, folder).collect()
    assert abs(len(sample) - f * n) <= 5 * math.sqrt(f * n) + 1
    again = source.sample_fraction(spark, folder).collect()
    assert Counter(map(tuple, sample)) == Counter(map(tuple, again))
    allowed = Counter(tuple(r.values()) for r in rows)
    assert all(tuple(r) in allowed for r in sample)


def test_watermarked_distinct_is_a_subset_of_records(spark, folder):
    records = {tuple(r[f] for f in brute.FIELDS) for r in brute.flatten(folder)}
    got = rows_of(streams.stream_distinct_watermark(spark, folder))
    assert set(got) <= records and len(got) > 0


def test_archive_coverage(spark, folder):
    import re

    stored = set()
    for obj in brute.table(folder, "landed_objects"):
        key = obj["object_key"]
        if key.startswith("api_data/") and key.endswith(".json"):
            stored.update(x for x in re.split(r"\r\n|\r|\n", obj["body"]) if x != "")
    per = {}
    for m in brute.table(folder, "pin_messages"):
        if m["value"] is None:
            continue
        n, a = per.get(m["partition"], (0, 0))
        per[m["partition"]] = (n + 1, a + (m["value"].decode("utf-8", errors="replace") in stored))
    want = Counter((p, n, a, n - a) for p, (n, a) in per.items())
    assert rows_of(topic.archive_coverage(spark, folder)) == want
