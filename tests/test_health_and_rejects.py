"""Reject counts and the login-rate drop against plain Python."""

import datetime as dt
import json

from pyspark import TaskContext
from pyspark.sql import functions as F

from auditspark.jobs import health, sinks
from auditspark.streaming.health import HealthLog

from . import pyref


def test_reject_summary(spark, sf001):
    def rows(name):
        return [r.asDict() for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect()]

    want = {}

    def add(vendor, reason, n=1):
        if n:
            want[(vendor, reason)] = want.get((vendor, reason), 0) + n

    add("anthropic", "missing_id", sum(1 for r in rows("activity_records") if not r["id"]))
    add("openai", "missing_id", sum(1 for r in rows("audit_records") if not r["id"]))
    listing, details = rows("chat_listing"), rows("chat_details")
    listed = {r["id"] for r in listing}
    fetched = {r["id"] for r in details}
    add("anthropic_chats", "chat_fetch_failed", len(listed - fetched))
    add("anthropic_chats", "missing_id", sum(1 for d in details if d["id"] in listed
                                             for m in (d["chat_messages"] or []) if not m["id"]))
    manifest = pyref.manifest(rows("log_files"))
    for ln in rows("log_lines"):
        line = ln["line"]
        if line is None or not line.strip():
            continue
        if ln["file_id"] not in manifest:
            add("openai_conversations", "unknown_file")
        elif pyref.strict_object(line) is None:
            add("openai_conversations", "malformed")
    seen = set()
    for r in rows("message_log"):
        if r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        try:
            attrs = json.loads(r["attributes"]) if r["attributes"] else None
            data = json.loads(r["data"])
        except ValueError:
            attrs, data = None, None
        if not (isinstance(attrs, dict) and attrs.get("vendor") is not None and isinstance(data, dict)):
            add("message_log", "unreadable_message")
    got = {(r.vendor, r.reason): r.rows for r in sinks.reject_summary(spark, sf001).collect()}
    assert got == want


def test_login_rate_drop(spark, sf001):
    counts = {}
    seen = set()
    for r in sorted(spark.read.parquet(f"{sf001}/audit_records.parquet").collect(), key=lambda r: r.fetched_at):
        if not r.id or r.id in seen:
            continue
        seen.add(r.id)
        if r.type == "login.succeeded" and r.effective_at is not None:
            hour = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.effective_at)).replace(minute=0, second=0)
            counts[hour] = counts.get(hour, 0) + 1
    start = dt.datetime(2026, 3, 1)
    hours = [start + dt.timedelta(hours=i) for i in range(31 * 24)]
    series = [counts.get(h, 0) for h in hours]
    drops, want = [], set()
    for i, h in enumerate(hours):
        base = sum(series[i - 168:i]) / 168 if i >= 168 else None
        drop = base is not None and base > 0 and series[i] < 0.5 * base
        drops.append(drop)
        if drop and i >= 2 and drops[i - 1] and drops[i - 2]:
            want.add((h, series[i], round(base, 9)))
    got = {(r.hour, r.logins, round(r.baseline, 9)) for r in health.login_rate_drop(spark, sf001).collect()}
    assert got == want and want


def test_open_periods_are_computed_in_their_own_tasks(spark, tmp_path):
    task = F.udf(lambda: str(TaskContext.get().taskAttemptId())).asNondeterministic()
    start = F.lit("2026-03-01").cast("timestamp")
    periods = spark.range(0, 8, 1, 4).select(
        F.lit("error").alias("alarm"), task().alias("deployment"), F.lit("v").alias("vendor"), start.alias("period_start"),
        F.lit(1).cast("long").alias("value"), start.alias("newest"))
    log = HealthLog(str(tmp_path))
    log._keep_open(periods, 0)
    kept = log._open(spark, 0).where("alarm is not null").collect()
    assert len(kept) == 8 and len({row.deployment for row in kept}) == 4
