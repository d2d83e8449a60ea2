"""Envelopes, routing attributes, packing and flush numbering against plain Python."""

import datetime as dt
import json

import pytest

from auditspark.jobs import sinks
from auditspark.sinks.packing import pack_by_bytes

from . import pyref


def _iso_z(seconds):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(seconds))).strftime("%Y-%m-%dT%H:%M:%SZ")


def envelope(vendor, raw):
    e = json.loads(raw)
    if vendor == "anthropic":
        return e.get("created_at"), e.get("type")
    if vendor == "anthropic_chats":
        return e["message"].get("created_at"), "claude_chat_message"
    if vendor == "openai":
        t = e.get("effective_at")
        ok = isinstance(t, (int, float)) and not isinstance(t, bool)
        return (_iso_z(t) if ok else None), e.get("type")
    rec = e["record"]
    when = None
    for k in ("created_at", "timestamp", "effective_at"):
        v = rec.get(k)
        if v:
            when = _iso_z(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v
            break
    return when, (e["list_entry"].get("event_type") or "openai_compliance_log")


def text(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj if isinstance(obj, str) else None


def routing(vendor, raw):
    e = json.loads(raw)
    out = {"vendor": vendor}

    def put(name, value, limit):
        if value is not None:
            out[name] = value[:limit]

    if vendor == "anthropic":
        put("activity_type", text(e, "type"), 256)
        put("organization_id", text(e, "organization_id"), 64)
        put("actor_type", text(e, "actor", "type"), 64)
        user = text(e, "actor", "user_id")
        if user is not None:
            put("actor_user_id", user, 256)
        else:
            put("actor_api_key_id", text(e, "actor", "api_key_id"), 256)
    elif vendor == "openai":
        put("activity_type", text(e, "type"), 256)
        put("project_id", text(e, "project", "id"), 64)
        actor = e.get("actor") or {}
        if isinstance(actor.get("session"), dict):
            out["actor_type"] = "session"
            put("actor_user_id", text(actor, "session", "user", "id"), 256)
        elif isinstance(actor.get("api_key"), dict):
            out["actor_type"] = "api_key"
            put("actor_api_key_id", text(actor, "api_key", "id"), 256)
    elif vendor == "anthropic_chats":
        put("chat_id", text(e, "chat", "id"), 128)
        put("organization_id", text(e, "chat", "organization_id"), 64)
        put("project_id", text(e, "chat", "project_id"), 128)
        put("actor_user_id", text(e, "chat", "user", "id"), 256)
        put("message_role", text(e, "message", "role"), 32)
    return out


def test_packing_matches_greedy_rule(spark):
    # Made-up messages: sizes chosen to hit an exact fit, an oversized one and a group change.
    cap = 10
    sizes = [4, 6, 1, 12, 3, 3, 4, 9, 2]
    rows = [("a", f"m{i}", dt.datetime(2026, 3, 1, 0, i), "x" * s) for i, s in enumerate(sizes)]
    rows.append(("b", "n0", dt.datetime(2026, 3, 1, 0, 5), "y" * 7))
    df = spark.createDataFrame(rows, "vendor string, message_id string, publish_time timestamp, data string")
    got = {r.message_id: (r.batch_no, r.batch_bytes) for r in pack_by_bytes(df, cap).collect()}
    want = pyref.greedy_pack(sizes, cap)
    totals = {}
    for b, s in zip(want, sizes):
        totals[b] = totals.get(b, 0) + s
    assert {f"m{i}": (b, totals[b]) for i, b in enumerate(want)} == {k: v for k, v in got.items() if k != "n0"}
    assert got["n0"] == (0, 7)


def test_pack_http_batches_laws(spark, sf001):
    rows = sinks.pack_http_batches(spark, sf001).collect()
    assert rows
    assert len({r.message_id for r in rows}) == len(rows)
    by_batch = {}
    for r in rows:
        by_batch.setdefault((r.vendor, r.hour, r.batch_no), []).append(r)
    for members in by_batch.values():
        assert members[0].batch_bytes <= 4 * 1024 * 1024 or len(members) == 1


def test_flush_batches(spark, sf001):
    rows = sinks.number_flush_batches(spark, sf001).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.vendor, r.ingest_hour), []).append(r.batch_no)
    for numbers in groups.values():
        counts = [numbers.count(b) for b in range(max(numbers) + 1)]
        assert all(c == 1000 for c in counts[:-1]) and 0 < counts[-1] <= 1000


def test_flush_batches_cut_at_size(spark):
    from auditspark.sinks.landing import flush_batches

    rows = [("v", f"id{i:04d}", None if i % 7 == 0 else dt.datetime(2026, 3, 1, 0, 0, i % 60),
             dt.datetime(2026, 3, 1, 5, 10)) for i in range(25)]
    df = spark.createDataFrame(rows, "vendor string, id string, event_time timestamp, ingest_time timestamp")
    got = sorted(flush_batches(df, size=10).collect(), key=lambda r: r.batch_no)
    ordered = sorted(rows, key=lambda r: (r[2] is not None, r[2] or dt.datetime.min, r[1]))
    want = {r[1]: i // 10 for i, r in enumerate(ordered)}
    assert {r.id: r.batch_no for r in got} == want


def test_ordered_positions_match_row_number_across_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from auditspark.operators.positions import ordered_positions

    # Made-up rows: one hot group spanning many range partitions, several small ones, null order keys.
    rows = [("hot", i, None if i % 97 == 0 else (i * 37) % 500) for i in range(3000)]
    rows += [(f"g{j}", i, i % 3) for j in range(5) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, id long, t long")
    order = [F.col("t").asc_nulls_first(), F.col("id")]
    got = {(r.g, r.id): r.position for r in ordered_positions(df, ["g"], order, partitions=16).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.g, r.id): r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == want


def test_running_total_and_neighbours_across_partitions(spark):
    from auditspark.operators.positions import neighbours, running_total

    # Made-up rows: one hot group spread over many range partitions and a few small groups.
    rows = [("hot", t, (t % 5) - 2) for t in range(0, 6000, 2)] + [(f"g{j}", t, 1) for j in range(4) for t in (3, 9, 27)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    got = {(r.g, r.t): r.running for r in running_total(df, ["g"], ["t"], "v", partitions=16).collect()}
    want, totals = {}, {}
    for g, t, v in sorted(rows):
        totals[g] = totals.get(g, 0) + v
        want[(g, t)] = totals[g]
    assert got == want
    near = {(r.g, r.t): (r.prev, r.next) for r in neighbours(df, ["g"], "t", partitions=16).collect()}
    by_group = {}
    for g, t, _ in sorted(rows):
        by_group.setdefault(g, []).append(t)
    expect = {}
    for g, ts in by_group.items():
        for i, t in enumerate(ts):
            expect[(g, t)] = (ts[i - 1] if i else None, ts[i + 1] if i + 1 < len(ts) else None)
    assert near == expect


def test_materialized_rerun_changes_nothing(spark, sf001, tmp_path):
    from auditspark.jobs.common import Feeds
    from auditspark.jobs.sinks import MATERIALIZED, materialize

    events = Feeds(spark, sf001).events()
    path = str(tmp_path / "std")
    materialize(events, path)
    once = sorted(tuple(r) for r in spark.read.parquet(path).select(*MATERIALIZED).collect())
    materialize(events, path, ["2026-03-15", "2026-03-16"])
    twice = sorted(tuple(r) for r in spark.read.parquet(path).select(*MATERIALIZED).collect())
    assert once == twice and len(once) == events.filter("event_time is not null").count()


def test_landing_objects_hold_at_most_a_thousand_lines(spark, sf001, tmp_path):
    from auditspark.jobs.common import Feeds
    from auditspark.sinks import landing

    f = Feeds(spark, sf001)
    cols = ["vendor", "id", "event_time", "ingest_time", "raw"]
    events = f.activity().select(*cols).unionByName(f.audit().select(*cols))
    path = str(tmp_path / "landing")
    landing.write_landing(events, path, size=40)
    summary = landing.landing_summary(spark, path).collect()
    assert sum(r.events for r in summary) == events.count()
    assert all(r.objects == -(-r.events // 40) for r in summary)
    per_file = landing.landing_files(spark, path).groupBy("file_path").count().collect()
    assert max(r["count"] for r in per_file) <= 40
