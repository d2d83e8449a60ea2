"""Packing an hour in many tasks, and newest events without comparing all copies; labels, retention and masking."""

import datetime as dt
import random

import pytest
from auditspark.plans.detections import newest_events
from auditspark.sinks.packing import pack_by_bytes
from auditspark.sinks.retention import apply_retention, classify, expired_partitions


def at(day, second=0):
    return dt.datetime(2026, 3, day) + dt.timedelta(seconds=second)


@pytest.mark.parametrize("partitions", [1, 3, 30])
def test_batches_do_not_depend_on_the_tasks(spark, partitions):
    rng = random.Random(partitions)
    rows = [("ab"[i % 9 == 0], at(1, i), f"m{i:04d}", "x" * rng.choice([0, 0, 1, 5, 9, 30, 99, 100, 101, 250])) for i in range(700)]
    want, open_batch = {}, {}
    for vendor, time, message, data in rows:
        number, used = open_batch.get((vendor, time.hour), (-1, 101))
        number, used = (number, used + len(data)) if used + len(data) <= 100 else (number + 1, len(data))
        open_batch[vendor, time.hour], want[message] = (number, used), number
    messages = spark.createDataFrame(rows, "vendor string, publish_time timestamp, message_id string, data string")
    got = pack_by_bytes(messages, 100, partitions).collect()
    assert {r.message_id: r.batch_no for r in got} == want and len(got) == len(rows)


def test_newest_events_whatever_their_copies_say(spark):
    """The earliest fetch of an event counts, so later copies with newer times must not push others out."""
    rows = [("openai", f"e{i:03d}", at(2, i), at(5), "login") for i in range(200)]
    rows += [("openai", f"e{i:03d}", at(9, i), at(6), "login") for i in range(40)]  # copies that name a later time
    rows += [("openai", None, at(20), at(5), "login"), ("openai", "none", None, at(5), "login"), ("anthropic", "other", at(20), at(5), "login")]
    events = spark.createDataFrame(rows, "vendor string, id string, event_time timestamp, ingest_time timestamp, event_type string")
    got = newest_events(events, "openai", n=12)
    assert [r.id for r in got.collect()] == [f"e{i:03d}" for i in range(199, 187, -1)]
    assert newest_events(events, "openai", n=500).count() == 200


def test_retention_by_class(spark):
    rows = [("anthropic", "a", at(1)), ("openai_conversations", "b", at(1)), ("anthropic_chats", "c", at(20)), ("openai", "d", at(1))]
    events = spark.createDataFrame(rows, "vendor string, id string, ingest_time timestamp")
    assert {r.id: r["class"] for r in classify(events).collect()} == {"a": "Internal", "b": "Restricted", "c": "Restricted", "d": "Internal"}
    limits = {"Internal": 0, "Restricted": 10}
    assert {r.id for r in apply_retention(events, "2026-03-25T00:00:00Z", limits).collect()} == {"a", "c", "d"}
    assert [tuple(r) for r in expired_partitions(events, "2026-03-25T00:00:00Z", limits).collect()] == [("openai_conversations", dt.date(2026, 3, 1))]
    assert apply_retention(events, "2026-03-30T00:00:01Z", limits).where("id = 'c'").isEmpty()  # the limit itself is over
