"""Key histories, login bursts and feed-health alarms on made-up rows."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from auditspark.operators.positions import _ranged, known_before
from auditspark.plans import health, keys
from auditspark.plans.alerts import merged_bursts
from auditspark.sources.tables import read_table
from auditspark.streaming.health import HealthLog, start_feed_health

START, END = "2026-03-01T00:00:00Z", "2026-04-01T00:00:00Z"


def values(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_known_values_cross_partitions(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.5 else f"k{i % 7}", i, rng.choice([None, None, None, "a", "b"])) for i in range(600)]
    table = spark.createDataFrame(rows, "k string, at long, v string")
    assert _ranged(table, ["k"], ["at"], 16).where("k = 'hot'").select("_pid").distinct().count() > 4
    got = known_before(table, ["k"], ["at"], {"old": "v"}, partitions=16)
    last, want = {}, []
    for k, at, v in rows:
        want.append((k, at, v, last.get(k)))
        last[k] = v or last.get(k)
    assert values(got.select("k", "at", "v", "old")) == sorted(want, key=str)


def test_updating_key_states_day_by_day(spark, sf001):
    audit = read_table(spark, sf001, "audit_archive").unionByName(read_table(spark, sf001, "audit_records"), allowMissingColumns=True)
    events = keys.key_events(read_table(spark, sf001, "activity_records"), audit).persist()
    parts = [events.where(F.pmod(F.dayofmonth("event_time"), F.lit(3)) == i) for i in range(3)]
    states = keys.key_states(parts[2])
    for part in parts[:2]:
        states = keys.merge_key_states(states, keys.key_states(part))
    assert values(keys.api_key_inventory(states)) == values(keys.api_key_inventory(keys.key_states(events)))
    events.unpersist()


def _bursts(times):
    """Start and failures of merged bursts, by looking at every bin of one email."""
    minutes = [int(t.timestamp()) // 60 for t in times]
    hot = sorted(m for m in range(min(minutes) - 5, max(minutes) + 1) if sum(m <= t < m + 5 for t in minutes) > 5)
    groups = []
    for m in hot:
        if groups and m <= groups[-1][1]:
            groups[-1][1] = m + 5
        else:
            groups.append([m, m + 5])
    return [(dt.datetime.fromtimestamp(60 * a, dt.timezone.utc).replace(tzinfo=None), sum(a <= t < b for t in minutes)) for a, b in groups]


def test_bursts_that_overlap_touch_and_stand_apart(spark):
    first = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rng, failed = random.Random(1), defaultdict(list)
    for who, offsets in {"apart": [0] * 6 + [10] * 6, "touch": [4] * 6 + [9] * 6, "quiet": [0] * 5, None: [3, 4, 5, 6, 7, 7, 8, 12]}.items():
        failed[who] = [first + dt.timedelta(minutes=m, seconds=5) for m in offsets]
    for i in range(6):
        failed[f"user{i}"] = [first + dt.timedelta(seconds=rng.randrange(7200)) for _ in range(60 + 25 * i)]
    rows = [("anthropic", "sso_login_failed", t, who) for who, times in failed.items() for t in times]
    rows += [("anthropic", "sso_login_succeeded", first, "apart"), ("openai", "login.failed", first - dt.timedelta(days=1), "quiet")]
    got = merged_bursts(spark.createDataFrame(rows, "vendor string, event_type string, event_time timestamp, session_email string"), START, END)
    assert values(got) == sorted(((who, *burst) for who, times in failed.items() for burst in _bursts(times)), key=str)


RUNS = "deployment string, vendor string, run_time timestamp, status string"
DEPTHS = "deployment string, vendor string, sample_time timestamp, depth long"


@pytest.mark.parametrize("cuts, broken", [(1, None), (3, None), (7, 3)])
def test_streamed_alarms_equal_the_batch(spark, tmp_path, cuts, broken):
    """However the input is cut, also when a batch fails after it has written and the stream restarts."""
    rng, start = random.Random(9), dt.datetime(2026, 3, 1)
    times = sorted(start + dt.timedelta(seconds=rng.randrange(9000)) for _ in range(300))
    runs = [("d", rng.choice("ab"), t, rng.choice(["ok", "ok", "error", "timeout"])) for t in times]
    depths = [("d", rng.choice("ab"), t, rng.choice([0, 0, 0, None, 4, 9])) for t in times]
    runs.append(("d", "late", start, "error"))  # arrives last, hours after its period
    streams = []
    for name, rows, schema in (("runs", runs, RUNS), ("depths", depths, DEPTHS)):
        size = -(-len(rows) // cuts)
        for i in range(0, len(rows), size):
            spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        streams.append(lambda name=name, schema=schema: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / name)))

    class Breaking(HealthLog):
        def take(self, batch, number):
            super().take(batch, number)
            if number == broken and not os.path.exists(tmp_path / "failed"):
                (tmp_path / "failed").touch()
                raise OSError("made up: the executor is lost")

    log = Breaking(str(tmp_path / "log"))
    for attempt in range(2 if broken else 1):
        query = start_feed_health(streams[0](), streams[1](), log, str(tmp_path / "checkpoint"))
        try:
            query.awaitTermination()
        except Exception:
            assert attempt == 0 and broken
    for _ in range(2):
        log.close_periods(spark, query.lastProgress["batchId"])
    want = health.error_alarm(spark.createDataFrame(runs, RUNS)).select(F.lit("error"), "*").union(
        health.dead_letter_alarm(spark.createDataFrame(depths, DEPTHS)).select(F.lit("dead_letter"), "*"))
    assert values(log.alarms(spark)) == values(want)
