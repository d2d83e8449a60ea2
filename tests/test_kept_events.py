"""Nothing landed is lost, masked values stay masked, and odd JSON is told apart. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from auditspark.functions.jsonfn import strict_object
from auditspark.plans.estimates import user_activity_anomalies
from auditspark.sinks.landing import landing_files, read_landing, write_landing

EVENT = "vendor string, id string, event_time timestamp, ingest_time timestamp, event_type string, raw string"
START = dt.datetime(2026, 3, 10)


def events(spark, first, last, start=START):
    return spark.createDataFrame([("openai", f"e{i}", start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i), "x",
                                   f'{{"n":{i}}}') for i in range(first, last)], EVENT)


@pytest.mark.parametrize("line, whole", [
    ('{"x":1}', True), ('{"x":1}\r', True), ('\t{"x":1} ', True), ('{"x":1} {"y":2}', False), ('{"x":1},{"y":2}', False),
    ('{"x":1}] {"y":2}', False), ("[1]", False), ("null", False), ('{"x":', False), ("", False), (None, False)])
def test_strict_objects(spark, line, whole):
    row = spark.createDataFrame([(line,)], "line string").select(strict_object(F.col("line")).isNotNull().alias("ok")).first()
    assert row.ok is whole


def test_landing_objects_are_ordered_and_full(spark, tmp_path):
    hour = dt.datetime(2026, 3, 10, 5)
    rows = [("openai", f"{i:05d}", hour + dt.timedelta(seconds=(i * 7919) % 2500), hour, "x", f'{{"id":"{i:05d}","ID":"other"}}') for i in range(2500)]
    write_landing(spark.createDataFrame(rows, EVENT), str(tmp_path))
    files = {}
    for row in landing_files(spark, str(tmp_path)).collect():
        files.setdefault(row.file_path, []).append(row.line)
    order = [r[5] for r in sorted(rows, key=lambda r: (r[2], r[1]))]
    assert sorted(files.values(), key=lambda x: order.index(x[0])) == [order[:1000], order[1000:2000], order[2000:]]
    assert read_landing(spark, str(tmp_path), "openai", ("id",)).where("id = '00007'").count() == 1


def test_users_with_few_hours_are_scored_too(spark):
    rows = [("busy@x.example", "openai", START + dt.timedelta(hours=h)) for h in range(200)]
    rows += [("new@x.example", "openai", START + dt.timedelta(minutes=m)) for m in range(50)]
    got = user_activity_anomalies(spark.createDataFrame(rows, "user_email string, vendor string, event_time timestamp"))
    assert [r.user_email for r in got.collect()] == ["new@x.example"]


def test_reading_an_hour_opens_no_other_objects(spark, tmp_path):
    rows = [("openai", str(hour), None, dt.datetime(2026, 3, 1, hour), None, f'{{"id": "{hour}"}}') for hour in range(4)]
    events = spark.createDataFrame(rows, EVENT)
    write_landing(events, str(tmp_path))
    for old in tmp_path.glob("**/hour=0/*.gz"):
        old.write_bytes(b"broken on purpose")
    got = read_landing(spark, str(tmp_path), "openai", ("id",), since="2026-03-01T01:30:00Z", until="2026-03-01T03:00:00Z")
    assert sorted(r.id for r in got.collect()) == ["1", "2"]
