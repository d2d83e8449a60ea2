"""Conversation-log parsing, ids and times against a plain-Python reference."""

import pytest

from . import pyref


@pytest.fixture(scope="module")
def raw(spark, sf001):
    lines = [r.asDict() for r in spark.read.parquet(f"{sf001}/log_lines.parquet").collect()]
    files = [r.asDict() for r in spark.read.parquet(f"{sf001}/log_files.parquet").collect()]
    return lines, files


def test_key_order_does_not_change_synthetic_id(spark):
    from auditspark.sources import logs

    # Made-up records: the same object with its keys in two orders, no id field.
    rows = [("f1", 1, '{"b": 2, "a": "é", "x": 1.0}'), ("f1", 2, '{"x":1.0,"a":"é","b":2}')]
    lines = spark.createDataFrame(rows, "file_id string, line_no long, line string")
    files = spark.createDataFrame([("f1", "conversation.message", None, None, None)],
                                  "id string, event_type string, end_time string, last_end_time string, "
                                  "listed_at timestamp")
    ids = {r.record_id for r in logs.with_record_id(logs.parsed_records(lines, logs.log_manifest(files))).collect()}
    assert len(ids) == 1
    only = ids.pop()
    assert only == pyref.record_id("f1", {"b": 2, "a": "é", "x": 1.0})[0]


def test_user_transcript(spark, sf001, raw):
    from auditspark.jobs import detections

    lines, files = raw
    best = {}
    for ln, entry, rec in pyref.records(lines, files):
        rid, _ = pyref.record_id(ln["file_id"], rec)
        t, _ = pyref.record_time(rec, entry)
        key = (entry["listed_at"], t is None, t or 0, ln["line"].strip())
        if rid not in best or key < best[rid][0]:
            best[rid] = (key, t, rec)
    counts = {}
    for _, _, rec in best.values():
        user = rec.get("user_id")
        if user is not None:
            counts[user] = counts.get(user, 0) + 1
    user = min(counts, key=lambda u: (-counts[u], u))
    want = sorted(((rid, t, rec.get("role"), rec.get("content"), rec.get("model"))
                   for rid, (_, t, rec) in best.items() if rec.get("user_id") == user),
                  key=lambda r: (r[1] is None, r[1]), reverse=False)
    got = [tuple(r) for r in detections.user_transcript(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and got
    times = [r[1] for r in got]
    assert times == sorted(times, reverse=True)
