"""Streaming jobs on small topics built here: multiple micro-batches, a restart, and replays."""

from __future__ import annotations

import datetime as dt
import glob
import json
import tempfile

from pyspark.sql import functions as F

from postflow.schema import BROKER_SCHEMA, RECORD_FIELDS
from postflow.sinks.buckets import bucket_writer, read_buckets
from postflow.sinks.tables import read_batches
from postflow.streaming import jobs as J

T0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def post(i: int, fc: str = "10k", title: str = "t") -> bytes:
    # Made-up post payloads for the test.
    rec = {f: f"{f}-{i}" for f in RECORD_FIELDS}
    rec.update(index=i, downloaded=1, follower_count=fc, title=title)
    return json.dumps(rec).encode()


def publish(spark, topic_dir, rows):
    """Append one file of messages: rows are (partition, offset, minutes after T0, payload)."""
    data = [(None, v, "posts", p, o, T0 + dt.timedelta(minutes=m), 0) for p, o, m, v in rows]
    spark.createDataFrame(data, BROKER_SCHEMA).coalesce(1).write.mode("append").parquet(topic_dir)


def fresh():
    return tempfile.mkdtemp(prefix="postflow-stream-test-")


def test_distinct_state_survives_restart(spark):
    work = fresh()
    topic = f"{work}/topic"
    publish(spark, topic, [(0, 0, 0, post(1)), (0, 1, 1, post(2)), (0, 2, 2, post(1))])
    publish(spark, topic, [(0, 3, 3, post(3)), (0, 4, 4, post(2))])
    J.distinct_records(spark, topic, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    publish(spark, topic, [(0, 5, 5, post(1)), (0, 6, 6, post(4)), (0, 7, 7, post(4, fc="11k"))])
    J.distinct_records(spark, topic, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == 5
    assert out.distinct().count() == 5


def test_exactly_once_sink_ignores_replayed_batches(spark):
    work = fresh()
    handler = J.exactly_once_writer(f"{work}/table")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    handler(df, 0)
    handler(df, 0)
    handler(df.filter(F.col("k") == 1), 1)
    assert sorted(tuple(r) for r in read_batches(spark, f"{work}/table").collect()) == [(1, "a"), (1, "a"), (2, "b")]


def test_live_load_over_restart_equals_single_run(spark):
    work = fresh()
    topic = f"{work}/topic"
    publish(spark, topic, [(0, 0, 0, post(1, title="")), (0, 1, 1, post(1, title="No Title Data Available")), (0, 2, 2, b"{broken")])
    J.live_load(spark, topic, J.batch_table_writer(f"{work}/a"), f"{work}/ck")
    publish(spark, topic, [(0, 3, 3, post(1, title="")), (0, 4, 4, post(2, fc="1.5k"))])
    J.live_load(spark, topic, J.batch_table_writer(f"{work}/a"), f"{work}/ck")
    rows = read_batches(spark, f"{work}/a").collect()
    # '' and the placeholder survive deduplication separately and both end as NULL titles.
    assert len(rows) == 3
    assert sorted(r["follower_count"] for r in rows) == [1, 10000, 10000]
    assert sorted(r["title"] or "" for r in rows) == ["", "", "t"]


def test_archive_resumes_without_repeats(spark):
    work = fresh()
    topic = f"{work}/topic"
    publish(spark, topic, [(0, 0, 0, post(1)), (1, 0, 0, None), (1, 1, 1, b"ping")])
    J.archive(spark, topic, f"{work}/landing", f"{work}/ck")
    J.archive(spark, topic, f"{work}/landing", f"{work}/ck")
    publish(spark, topic, [(0, 1, 2, post(2))])
    J.archive(spark, topic, f"{work}/landing", f"{work}/ck")
    got = sorted((r["partition"], r["offset"]) for r in spark.read.json(f"{work}/landing").collect())
    assert got == [(0, 0), (0, 1), (1, 1)]


def test_late_marks_carry_across_batches(spark):
    work = fresh()
    topic = f"{work}/topic"
    publish(spark, topic, [(0, 0, 100, b"a"), (0, 1, 95, b"b")])
    publish(spark, topic, [(0, 2, 80, b"c"), (1, 0, 0, b"d")])
    J.late_messages(spark, topic, f"{work}/late", f"{work}/state", f"{work}/ck", max_files_per_trigger=1)
    late = {(r["partition"], r["offset"]): r["behind_us"] for r in read_batches(spark, f"{work}/late").collect()}
    assert late == {(0, 2): 20 * 60 * 1_000_000}


def test_latest_per_pin_keeps_newest_timestamp(spark):
    work = fresh()
    topic = f"{work}/topic"
    publish(spark, topic, [(0, 0, 10, post(1, fc="1")), (0, 1, 20, post(1, fc="2"))])
    publish(spark, topic, [(0, 2, 5, post(1, fc="3")), (0, 3, 30, post(2, fc="4"))])
    J.latest_per_pin(spark, topic, f"{work}/t", f"{work}/ck", max_files_per_trigger=1)
    got = {r["unique_id"]: (r["follower_count"], r["last_offset"]) for r in read_buckets(spark, f"{work}/t").collect()}
    assert got == {"unique_id-1": (2, 1), "unique_id-2": (4, 3)}


def test_upserted_table_has_one_row_per_key_after_every_batch(spark, tmp_path):
    write, root = bucket_writer(f"{tmp_path}/t", ["k"]), f"{tmp_path}/t"
    batches = [[("a", 1), ("b", 1)], [("b", 2), ("c", 2)], [("b", 2), ("c", 2)], [("a", 3)]]
    seen = {}
    for i, rows in zip([0, 1, 1, 2], batches):  # the second batch is replayed
        write(spark.createDataFrame(rows, "k string, v int"), i)
        seen |= dict(rows)
        assert sorted(map(tuple, read_buckets(spark, root).collect())) == sorted(seen.items())
    # The folders of three keys, and the last one that was replaced.
    assert len(glob.glob(f"{root}/data/*/_bucket=*")) == 4


def test_payloads_are_decoded_once(spark, tmp_path):
    # Made-up payloads: a post, two in an array, a record without values, the same post again, and six without records.
    payloads = [post(1), b"[" + post(2) + b"," + post(3) + b"]", b"[null]", post(1), None, b"", b"[]", b"[1]", b"null", b"{broken"]
    publish(spark, f"{tmp_path}/topic", [(0, i, i, p) for i, p in enumerate(payloads)])
    records = J.stream_records(spark.read.parquet(f"{tmp_path}/topic"))
    assert records._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    got = [(r["offset"], r["element"], r["index"], r["title"]) for r in records.orderBy("offset", "element").collect()]
    assert got == [(0, 0, 1, "t"), (1, 0, 2, "t"), (1, 1, 3, "t"), (2, 0, None, None), (3, 0, 1, "t")]
