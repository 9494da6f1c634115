"""Exact limits: records one session gap apart, loosely written JSON, and the options that streams hand on."""

from __future__ import annotations

import inspect
from datetime import datetime

import pytest

from postflow.operators.events import merge_sessions, partial_sessions
from postflow.operators.messages import validate
from postflow.schema import RECORD_FIELDS
from postflow.streaming import jobs

# An invented post record.
GOOD = '{' + ", ".join(f'"{f}": {1 if f in ("index", "downloaded") else chr(34) + "x" + chr(34)}' for f in RECORD_FIELDS) + '}'


def test_a_record_one_gap_later_starts_a_session(spark):
    times = ["10:00:00", "10:30:00", "10:59:59.999999"]
    df = spark.createDataFrame([("p", f"2026-03-02 {t}") for t in times], "unique_id string, t string").selectExpr("unique_id", "cast(t as timestamp) timestamp")
    assert sorted(r.records for r in merge_sessions(partial_sessions(df), "unique_id").collect()) == [1, 2]


@pytest.mark.parametrize(
    "payload, reasons",
    [
        (GOOD, None),
        (f" {GOOD}\n", None),
        (GOOD.replace('"', "'"), ["not_json"]),
        (GOOD.replace("1", "NaN"), ["not_json"]),
        (f"{GOOD} and more", ["not_json"]),
        (f"{GOOD} {GOOD}", ["not_json"]),
        (f"{GOOD}, {GOOD}", ["not_json"]),
        (f"[{GOOD}]", ["not_object"]),
    ],
)
def test_only_strict_json_is_accepted(spark, payload, reasons):
    df = spark.createDataFrame([(0, 0, payload.encode())], "partition int, offset long, value binary")
    accepted, rejected = validate(df)
    assert accepted.count() == (reasons is None)
    assert [list(r.reasons) for r in rejected.collect()] == ([] if reasons is None else [reasons])


def test_streaming_jobs_hand_on_kafka_options(spark, monkeypatch):
    class Seen(Exception):
        pass

    def reader(_, location=None, *, options=None, **__):
        raise Seen(options)

    monkeypatch.setattr(jobs, "read_topic", reader)
    options = {"kafka.bootstrap.servers": "broker:9092", "subscribe": "posts"}
    takers = [f for _, f in inspect.getmembers(jobs, inspect.isfunction) if "options" in inspect.signature(f).parameters and f is not reader]
    assert len(takers) >= 10
    for job in takers:
        needed = [p for p in inspect.signature(job).parameters.values() if p.default is p.empty][1:]
        with pytest.raises(Seen) as seen:
            job(spark, *["x" for _ in needed], options=options)
        assert seen.value.args == (options,)


# Made-up numbers whose digits a parser would change.
WRITTEN = ["12.50", "1.0", "1e3", "-0", "1234567890123456789012345678901234567890", "7"]
