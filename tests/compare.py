"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "activity_records", "audit_records", "audit_archive", "chat_listing", "chat_details", "log_files", "log_lines",
    "otel_records", "otlp_exports", "message_log", "feed_runs", "queue_depths", "ip_ranges",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits=6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    return value


def rows_of_spark(df, digits=6):
    return [tuple(norm(v, digits) for v in row) for row in df.collect()]


def rows_of_sql(root, sql, digits=6):
    con = duck(root)
    return [tuple(norm(v, digits) for v in row) for row in con.execute(sql).fetchall()]


def sort_key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(got, want, ordered=False):
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
