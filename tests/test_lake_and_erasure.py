"""Tables that change in one step: daily loads of landing objects, and erasing a person."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from auditspark.plans.investigation import PERSONAL, investigate_user
from auditspark.sinks import lake
from auditspark.sinks.erasure import dated, erase_person, event_table
from auditspark.sinks.landing import write_landing
from auditspark.sinks.snapshots import SnapshotTable


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def values(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_partitions_are_replaced_in_one_step(spark, tmp_path):
    table = SnapshotTable(str(tmp_path), "k string, day date, n long", ("k", "day"))
    rows = [("a/b", dt.date(2026, 3, 1), 1), ("a-b", dt.date(2026, 3, 1), 2), (None, None, 3)]
    table.replace(spark.createDataFrame(rows, table.schema))
    assert values(table.read(spark)) == sorted(rows, key=str) and not table.replaced_folders(spark)
    before = table.read(spark)
    gone = [p for p in table.partitions(spark) if p.k is None]
    table.replace(spark.createDataFrame([("a-b", dt.date(2026, 3, 1), 5)], table.schema), gone)
    assert values(table.read(spark)) == [("a-b", dt.date(2026, 3, 1), 5), ("a/b", dt.date(2026, 3, 1), 1)]
    assert values(before) == sorted(rows, key=str)  # a reader that began earlier goes on
    assert len(table.replaced_folders(spark)) == 2
    table.replace(spark.createDataFrame([], table.schema), table.partitions(spark))
    assert table.read(spark).count() == 0


def _land(spark, root, rows):
    raw = F.format_string('{"id":"%s","created_at":"%s","type":"login"}', "id", F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    events = spark.createDataFrame(rows, "vendor string, id string, event_time timestamp, ingest_time timestamp")
    write_landing(events.withColumn("raw", raw), root)


def test_a_day_is_loaded_from_its_own_folders(spark, tmp_path):
    root = str(tmp_path / "landing")
    _land(spark, root, [("anthropic", f"e{d}", at(d), at(d, 5)) for d in (1, 2, 12)])
    landing, table = f"{root}/audit", lake.lake_table(str(tmp_path / "lake"))
    files = lake.day_lines(spark, landing, dt.date(2026, 3, 1)).inputFiles()
    assert len(files) == 1 and "/day=1/" in files[0]
    for path in glob.glob(f"{landing}/vendor=*/year=2026/month=3/day=12/hour=*/*.gz"):
        with open(path, "wb") as file:
            file.write(b"made up: not a gzip object, so opening it would fail")
    for day in (1, 2, 1, 3):
        lake.load_day(spark, landing, table, dt.date(2026, 3, day))
    want = [("anthropic", f"e{d}", at(d, 5), at(d), "login", dt.date(2026, 3, d)) for d in (1, 2)]
    assert values(table.read(spark)) == want
    _land(spark, root, [("anthropic", "late", at(1), at(2, 23))])
    lake.load_day(spark, landing, table, dt.date(2026, 3, 2))
    assert [r.id for r in table.read(spark).orderBy("id").collect()] == ["e1", "e2", "late"]


# Made-up events of two people; u1 is the first one's id on the audit platform.
EVENTS = [
    ("anthropic", "a1", at(1), "login", "x", "ann@example.com", None), ("anthropic", "a2", at(1), "login", "y", "bob@example.com", None),
    ("openai", "o1", at(2), "login", "u1", "ann@example.com", None), ("openai", "o2", None, "login", None, "ann@example.com", None),
    ("openai_conversations", "l1", at(3), "log", "u1", None, "hello"), ("openai_conversations", "l2", at(3), "log", "x", None, "hi"),
    ("telemetry", None, at(4), "prompt", None, "ann@example.com", "p"), ("telemetry", None, at(4), "prompt", None, "ann@example.com", "p"),
    ("anthropic", "a3", at(5), "login", None, None, None),
]


def test_erasing_a_person(spark, tmp_path):
    events, ann = spark.createDataFrame(EVENTS, PERSONAL), F.lit("ann@example.com")
    table = event_table(str(tmp_path / "events"))
    table.replace(dated(events))
    assert investigate_user(events, ann).count() == 6
    untouched = {p.path for p in table.partitions(spark) if p.event_date == dt.date(2026, 3, 5)}
    got = erase_person(spark, table, ann, str(tmp_path / "report"))
    day = [None, *[dt.date(2026, 3, d) for d in range(1, 5)]]
    assert values(got) == sorted([("anthropic", day[1], 1, 1), ("openai", day[2], 1, 0), ("openai", None, 1, 0),
                                  ("openai_conversations", day[3], 1, 1), ("telemetry", day[4], 2, 0)], key=str)
    assert [r.id for r in table.read(spark).orderBy("id").collect()] == ["a2", "a3", "l2"]
    assert untouched <= {p.path for p in table.partitions(spark)}
    assert erase_person(spark, table, ann, str(tmp_path / "again")).count() == 0


def test_a_failed_erasure_leaves_the_table_whole(spark, tmp_path, monkeypatch):
    table = event_table(str(tmp_path / "events"))
    table.replace(dated(spark.createDataFrame(EVENTS, PERSONAL)))
    before = values(table.read(spark))

    def fail(*args):
        raise OSError("made up: the storage is gone")

    with monkeypatch.context() as broken:
        broken.setattr(SnapshotTable, "switch", fail)
        with pytest.raises(OSError):
            erase_person(spark, table, F.lit("ann@example.com"), str(tmp_path / "first"))
    assert len(os.listdir(tmp_path / "events" / "data")) == 2  # the new partitions were written
    assert values(table.read(spark)) == before
    erase_person(spark, table, F.lit("ann@example.com"), str(tmp_path / "second"))
    assert table.read(spark).count() == 3
