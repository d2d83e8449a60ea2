"""The daily dashboard refresh, and finding and resending lost messages."""

import datetime as dt
import glob
import os
from auditspark.sinks.dashboard import HourlyDashboard


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def values(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_late_event_changes_only_its_own_date(spark, tmp_path):
    def landed(*rows):
        return spark.createDataFrame(rows, "vendor string, event_time timestamp, event_type string, user_email string, source_ip string")

    board = HourlyDashboard(str(tmp_path))
    board.refresh(landed(("v", at(1, 5), "t", "Ann", "1"), ("v", at(1, 5), "t", "ann", None), ("v", at(2, 5), "t", None, "1"), ("v", None, "t", "x", "2")), dt.date(2026, 3, 2))
    second = set(glob.glob(f"{tmp_path}/hours/event_date=2026-03-02/*.parquet"))
    late = landed(("v", at(1, 5), "t", "ANN", "2"), ("v", at(1, 6), "t", "bob", "2"))
    want = [("v", at(1, 5), "t", 3, 1, 2, dt.date(2026, 3, 3), dt.date(2026, 3, 1)), ("v", at(1, 6), "t", 1, 1, 1, dt.date(2026, 3, 3), dt.date(2026, 3, 1)),
            ("v", at(2, 5), "t", 1, 0, 1, dt.date(2026, 3, 2), dt.date(2026, 3, 2))]
    for _ in range(2):
        board.refresh(late, dt.date(2026, 3, 3))
        assert values(board.read(spark)) == sorted(want, key=str)
    board.refresh(landed(("v", None, "t", "x", "2")), dt.date(2026, 3, 4))
    assert second and second == set(glob.glob(f"{tmp_path}/hours/event_date=2026-03-02/*.parquet"))
