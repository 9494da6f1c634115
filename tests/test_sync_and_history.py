"""Topic sync, serving history and the two paths to the serving table, against plain-Python statements of their results."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postflow.plans import history, ingest, paths
from postflow.sources.tables import read_table
from tests import brute
from tests.compare import spark_rows

SCALES = os.environ.get("TEST_SCALES", "sf0.01,odd").split(",")


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows_of(df):
    return Counter(spark_rows(df)[1])


def latest(records) -> dict[str, tuple]:
    """Per post id, the cleaned batch row of the record with the largest order; ``records`` are (order, record)."""
    best = {}
    for order, record in records:
        row = brute.blanks(brute.clean_values(record))
        key = row["unique_id"]
        if key is not None and (key not in best or order > best[key][0]):
            best[key] = (order, tuple(row[f] for f in brute.BATCH))
    return {key: row for key, (_, row) in best.items()}


def archived(folder) -> dict[str, tuple]:
    return latest(
        ((m["timestamp"], m["partition"], m["offset"], e), r)
        for m in brute.table(folder, "pin_messages") if m["value"] is not None
        for e, r in brute.line_records(m["value"].decode("utf-8", errors="replace"))
    )


def test_archive_then_refresh(spark, folder):
    assert rows_of(paths.archive_then_refresh(spark, folder)) == Counter(archived(folder).values())


def test_path_parity(spark, folder):
    batch = archived(folder)
    stream = latest(((r["timestamp"], r["partition"], r["offset"], r["element"]), r) for r in brute.flatten(folder))
    want = Counter()
    for key in batch.keys() | stream.keys():
        if key not in stream:
            want[key, "batch_only", ()] += 1
        elif key not in batch:
            want[key, "stream_only", ()] += 1
        elif batch[key] != stream[key]:
            want[key, "differs", tuple(c for c, a, b in zip(brute.BATCH, batch[key], stream[key]) if a != b)] += 1
    assert rows_of(paths.path_parity(spark, folder)) == want


def changed(older: dict[str, list[tuple]], newer: dict[str, tuple]):
    """Each post that differs, with its change and columns."""
    for key in older.keys() | newer.keys():
        if key not in newer:
            yield key, "removed", ()
        elif key not in older:
            yield key, "added", ()
        else:
            columns = tuple(c for i, c in enumerate(brute.BATCH) if newer[key][i] not in [row[i] for row in older[key]])
            if columns:
                yield key, "changed", columns


def test_serving_history(spark, folder):
    first = defaultdict(list)
    for row in brute.table(folder, "pin_serving"):
        if row["unique_id"] is not None:
            first[row["unique_id"]].append(tuple(row[f] for f in brute.BATCH))
    records = [((r["last_modified"], r["object_key"], r["line"], r["element"]), r) for r in brute.landing_records(folder)]
    kept = [dict(first)]
    want = Counter()
    for number, day in enumerate(sorted({o["last_modified"].date() for o in brute.table(folder, "landed_objects")}), 1):
        now = latest((order, r) for order, r in records if order[0].date() <= day)
        want.update((number, *change) for change in changed(kept[-1], now))
        kept.append({key: [row] for key, row in now.items()})
    assert rows_of(history.serving_history(spark, folder)) == want

    versions = history.serving_versions(read_table(spark, folder, "pin_serving"), read_table(spark, folder, "landed_objects")).cache()
    for a, b in {(0, len(kept) - 1), (1, len(kept) // 2)}:
        newer = {key: rows[0] for key, rows in kept[b].items()}
        assert rows_of(history.changes_between(versions, a, b)) == Counter(changed(kept[a], newer))
    assert rows_of(history.at_version(versions, 0)) == Counter(tuple(r[f] for f in brute.BATCH) for r in brute.table(folder, "pin_serving"))
    versions.unpersist()


def test_history_without_refreshes_is_the_serving_table(spark, folder):
    serving, objects = read_table(spark, folder, "pin_serving"), read_table(spark, folder, "landed_objects").limit(0)
    versions = history.serving_versions(serving, objects)
    assert history.at_version(versions, 5).count() == serving.count() and history.changes(versions).isEmpty()


def test_topic_sync_publishes_what_is_due_once(spark, folder, tmp_path):
    last = {}
    for r in brute.flatten(folder):
        order = (r["timestamp"], r["partition"], r["offset"], r["element"])
        if r["index"] is not None and (r["index"] not in last or order > last[r["index"]][0]):
            last[r["index"]] = (order, r)
    want, published, rejected = Counter(), Counter(), Counter()
    for row in brute.table(folder, "pin_rows"):
        nulls = tuple(f for f in brute.FIELDS if row[f] is None)
        if nulls:
            rejected[row["index"], nulls] += 1
            continue
        sent = last[row["index"]][1] if row["index"] in last else None
        fields = tuple(f for f in brute.FIELDS if f != "index" and sent and sent[f] != str(row[f]))
        if fields or not sent:
            want[row["index"], "changed" if sent else "new", fields] += 1
            published[tuple(row[f] for f in brute.FIELDS)] += 1
    rows, messages = read_table(spark, folder, "pin_rows"), read_table(spark, folder, "pin_messages")
    due = ingest.sync_topic(rows, messages, f"{tmp_path}/topic", f"{tmp_path}/first")
    assert rows_of(due.select("index", "status", "changed_fields")) == want
    sent = spark.read.parquet(f"{tmp_path}/topic")
    assert sent.filter("key IS NOT NULL").isEmpty()
    assert Counter(tuple(json.loads(r.value)[f] for f in brute.FIELDS) for r in sent.collect()) == published
    assert rows_of(spark.read.parquet(f"{tmp_path}/first/rejected_rows.parquet")) == rejected
    # The topic as it is right after: nothing is due, but for ids that stream records can't hold.
    later = sent.withColumn("timestamp", F.lit("2100-01-01").cast("timestamp"))
    again = ingest.sync_topic(rows, messages.unionByName(later), f"{tmp_path}/topic2", f"{tmp_path}/second")
    assert again.filter(F.col("index").between(*brute.I32)).isEmpty()


def test_draws_are_published_or_quarantined(spark, tmp_path):
    full = {f: 1 if f in ("index", "downloaded") else f"a {f}" for f in brute.FIELDS}
    draws = [{"draw": 0, "position": 5, **full}, {"draw": 1, "position": 6, **full, "title": None, "index": 2}]
    types = ", ".join(f"`{f}` {'int' if f in ('index', 'downloaded') else 'string'}" for f in brute.FIELDS)
    df = spark.createDataFrame([tuple(d.values()) for d in draws], f"draw int, position int, {types}")
    assert [r.draw for r in ingest.ingest_draws(df, f"{tmp_path}/topic", f"{tmp_path}/bad").collect()] == [0]
    assert [json.loads(r.value) for r in spark.read.parquet(f"{tmp_path}/topic").collect()] == [full]
    assert rows_of(spark.read.parquet(f"{tmp_path}/bad/rejected_draws.parquet")) == Counter([(1, 6, 2, ("title",))])


def test_a_null_in_an_array_is_a_record(spark):
    from postflow.operators.messages import decode, decode_failures

    texts = ["[null]", '[{"title": "a"}, null]', "[]", "null"]
    df = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(texts)], "partition int, offset long, value binary")
    assert rows_of(decode(df).select("offset", "element", "title")) == Counter([(0, 0, None), (1, 0, "a"), (1, 1, None)])
    assert rows_of(decode_failures(df).select("offset", "reason")) == Counter([(2, "empty_array"), (3, "not_object")])
