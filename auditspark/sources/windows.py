"""Time-window selection over the raw polled feeds.

A poll asks for events inside a closed window. On the activity feed the
window applies to ``created_at`` read with its offset; on the audit feed to
the integer ``effective_at``, with both bounds truncated to whole seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import epoch_seconds, iso_to_ts, seconds_to_ts, ts_lit


def activity_in_window(records: DataFrame, start, end) -> DataFrame:
    """Activity rows with ``start <= created_at <= end``, oldest first, copies kept."""
    t = iso_to_ts("created_at")
    rows = records.select("id", t.alias("event_time"), "type", "fetched_at")
    return rows.filter(F.col("event_time").between(ts_lit(start), ts_lit(end))).orderBy("event_time", "id")


def audit_in_window(records: DataFrame, start, end) -> DataFrame:
    """Audit rows with ``effective_at`` in the window on whole seconds, copies kept.

    The bounds are integers, so the comparison runs on the raw column and
    pushes into the Parquet scan.
    """
    lo, hi = epoch_seconds(start), epoch_seconds(end)
    rows = records.filter(F.col("effective_at").isNotNull() & F.col("effective_at").between(lo, hi))
    return rows.select(
        "id", "effective_at", seconds_to_ts("effective_at").alias("event_time"), "type", "fetched_at"
    ).orderBy("event_time", "id")


def unnest_pages(pages: DataFrame, start, end, time_path: str = "$.created_at", numeric_time: bool = False,
                 body_col: str = "body") -> DataFrame:
    """Events of poll response pages inside a closed window, oldest first.

    ``pages`` hold one JSON response per row (``{"data": [...], "has_more": ...}``).
    Each element of ``data`` becomes one row with its own JSON text as
    ``event``, unchanged (key order and numbers as written). With
    ``numeric_time`` the time is Unix seconds and the bounds are truncated to
    whole seconds; otherwise it is ISO 8601 text with an offset.
    """
    elements = F.from_json(F.get_json_object(F.col(body_col), "$.data"), "array<string>")
    events = pages.select(F.explode(elements).alias("event"))
    if numeric_time:
        seconds = F.get_json_object("event", time_path).try_cast("double").cast("long")
        lo, hi = epoch_seconds(start), epoch_seconds(end)
        rows = events.select("event", seconds.alias("_s")).filter(F.col("_s").between(lo, hi))
        rows = rows.withColumn("event_time", seconds_to_ts(F.col("_s")))
    else:
        t = iso_to_ts(F.get_json_object("event", time_path))
        rows = events.select("event", t.alias("event_time")).filter(
            F.col("event_time").between(ts_lit(start), ts_lit(end)))
    return rows.select(F.get_json_object("event", "$.id").alias("id"), "event_time", "event").orderBy(
        "event_time", "id")
