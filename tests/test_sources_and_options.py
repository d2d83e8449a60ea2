"""Page unnesting, the shared event filter, timed flushes and forward as-of pairing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from auditspark.jobs.common import AS_OF, Feeds
from auditspark.plans import correlation as corr
from auditspark.plans.library import select_events
from auditspark.sinks.landing import flush_batches
from auditspark.sources.windows import unnest_pages


def test_unnest_activity_pages_keeps_payloads_and_window(spark):
    # Made-up response pages: two pages, one event exactly on each bound, one outside, an offset time.
    page1 = {"data": [{"id": "a1", "created_at": "2026-03-20T00:00:00Z", "type": "x", "n": 1.0},
                      {"id": "a2", "created_at": "2026-03-20T08:30:00+02:00", "type": "y"}], "has_more": True}
    page2 = {"data": [{"id": "a3", "created_at": "2026-03-20T06:00:00Z", "type": "z"},
                      {"id": "a4", "created_at": "2026-03-20T06:00:01Z", "type": "z"}], "has_more": False}
    pages = spark.createDataFrame([(json.dumps(page1),), (json.dumps(page2),)], "body string")
    rows = unnest_pages(pages, "2026-03-20T00:00:00Z", "2026-03-20T06:00:00Z").collect()
    assert [r.id for r in rows] == ["a1", "a3"]
    assert json.loads(rows[0].event) == page1["data"][0] and '"n":1.0' in rows[0].event.replace(" ", "")


def test_unnest_audit_pages_truncates_bounds(spark):
    # Made-up audit page with integer times around whole-second bounds.
    page = {"data": [{"id": "o1", "effective_at": 1773964800}, {"id": "o2", "effective_at": 1773964799},
                     {"id": "o3", "effective_at": 1773986399}], "has_more": False}
    pages = spark.createDataFrame([(json.dumps(page),)], "body string")
    rows = unnest_pages(pages, "2026-03-20T00:00:00.700Z", "2026-03-20T05:59:59.900Z", "$.effective_at",
                        numeric_time=True).collect()
    assert [r.id for r in rows] == ["o1", "o3"]
    assert '"effective_at":1773964800' in rows[0].event.replace(" ", "")


def test_select_events_filters(spark, sf001):
    events = Feeds(spark, sf001).events()
    got = select_events(events, AS_OF, dt.timedelta(days=1), vendors=("openai",), types=("login.failed",))
    assert got.count() > 0
    assert got.filter((F.col("vendor") != "openai") | (F.col("event_type") != "login.failed")).count() == 0


def test_timed_flush_cuts_at_interval_and_size(spark):
    # Made-up telemetry arrivals: 12 records over 70 seconds, cap 5 per batch, 30-second flushes.
    base = dt.datetime(2026, 3, 1, 10, 0, 0)
    rows = [("telemetry", f"r{i:02d}", base + dt.timedelta(seconds=i), base + dt.timedelta(seconds=6 * i))
            for i in range(12)]
    df = spark.createDataFrame(rows, "vendor string, id string, event_time timestamp, ingest_time timestamp")
    got = {r.id: (r.flush_window, r.batch_no) for r in flush_batches(df, size=5, interval_seconds=30).collect()}
    w0, w1, w2 = base, base + dt.timedelta(seconds=30), base + dt.timedelta(seconds=60)
    want = {f"r{i:02d}": ((w0 if 6 * i < 30 else w1 if 6 * i < 60 else w2), 0) for i in range(12)}
    assert got == want


def test_first_only_keeps_earliest_follow_up(spark, sf001):
    f = Feeds(spark, sf001)
    allpairs = corr.actions_after_costly_call(f.table("otel_records"), f.events(audit=False),
                                              within=dt.timedelta(days=1)).collect()
    first = corr.actions_after_costly_call(f.table("otel_records"), f.events(audit=False),
                                           within=dt.timedelta(days=1), first_only=True).collect()
    best = {}
    for r in allpairs:
        key = (r.call_time, r.user_email, r.cost_usd)
        if key not in best or (r.event_time, r.event_id) < (best[key].event_time, best[key].event_id):
            best[key] = r
    assert len(first) == len(best) > 0
    assert {(r.call_time, r.user_email, r.event_id) for r in first} == {
        (k[0], k[1], v.event_id) for k, v in best.items()}
