"""Jobs that write or prepare output: landing objects, flush batches, HTTP
packing, materialized tables, retention and quarantine counts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_day
from ..session import run_folder
from ..sinks import lake, landing, packing, retention
from ..sinks.dashboard import HourlyDashboard
from ..sinks.tables import read_partitioned, write_partitioned
from ..sources import chats as chat_src
from ..sources import logs as log_src
from ..sources import message_log as ml
from ..functions.constants import ACTIVITY, AUDIT
from ..operators.normalize import missing_id
from .common import Feeds


def _landed_feeds(f: Feeds) -> DataFrame:
    cols = ["vendor", "id", "event_time", "ingest_time", "raw"]
    return f.activity().select(*cols).unionByName(f.audit().select(*cols))


def land_events_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Write landing objects for activity and audit events; summarize them as read back."""
    out = run_folder(spark, "landing")
    landing.write_landing(_landed_feeds(Feeds(spark, root)), f"{out}/landing")
    return landing.landing_summary(spark, f"{out}/landing")


def load_landing_daily(spark: SparkSession, root: str) -> DataFrame:
    """Land activity and audit events, load every ingest day into the lake table, then one day again."""
    out = run_folder(spark, "load_landing")
    events = _landed_feeds(Feeds(spark, root))
    landing.write_landing(events, f"{out}/landing")
    table = lake.lake_table(f"{out}/lake")
    raw = Feeds(spark, root)
    fetched = raw.table("activity_records").select("fetched_at").union(raw.table("audit_records").select("fetched_at"))
    days = [row.day for row in fetched.select(utc_day("fetched_at").alias("day")).distinct().orderBy("day").collect()]
    for day in [*days, dt.date(2026, 3, 16)]:
        lake.load_day(spark, f"{out}/landing/audit", table, day)
    return table.read(spark).select("vendor", "id", "ingest_hour", "event_time", "event_type")


def number_flush_batches(spark: SparkSession, root: str) -> DataFrame:
    events = _landed_feeds(Feeds(spark, root))
    return landing.flush_batches(events).select("vendor", "id", "ingest_hour", "batch_no")


def pack_http_batches(spark: SparkSession, root: str) -> DataFrame:
    rows = ml.parsed_messages(Feeds(spark, root).table("message_log")).filter(F.col("vendor").isNotNull())
    return packing.pack_by_bytes(rows)


MATERIALIZED = ("vendor", "id", "event_date", "event_type", "actor_type", "user_email", "source_ip")


def materialize(events: DataFrame, path: str, dates: list[str] | None = None) -> None:
    """Store standard event fields by event date; with ``dates``, rewrite only those."""
    rows = events.filter(F.col("event_time").isNotNull()).withColumn("event_date", utc_day("event_time"))
    if dates is not None:
        rows = rows.filter(F.col("event_date").isin(*[F.lit(d).cast("date") for d in dates]))
    write_partitioned(rows.select(*MATERIALIZED), path, ["event_date"])


def materialize_standard_events(spark: SparkSession, root: str) -> DataFrame:
    """Run 1 stores every event; run 2 rewrites two dates from the same input."""
    events = Feeds(spark, root).events()
    path = f"{run_folder(spark, 'standard_events')}/standard_events"
    materialize(events, path)
    materialize(events, path, ["2026-03-15", "2026-03-16"])
    return read_partitioned(spark, path).select(*MATERIALIZED)


def refresh_hourly_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Land activity and audit events by ingest date, then refresh the dashboard once per date."""
    out = run_folder(spark, "hourly_dashboard")
    events = Feeds(spark, root).events().select("vendor", "event_time", "event_type", "user_email", "source_ip",
                                                utc_day("ingest_time").alias("ingest_date"))
    write_partitioned(events, f"{out}/events", ["ingest_date"])
    landed, dashboard = read_partitioned(spark, f"{out}/events"), HourlyDashboard(f"{out}/dashboard")
    for row in landed.select("ingest_date").distinct().orderBy("ingest_date").collect():
        dashboard.refresh(landed.where(F.col("ingest_date") == F.lit(row.ingest_date)), row.ingest_date)
    return dashboard.read(spark).drop("event_date")


def apply_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention at 2026-06-10 over activity, audit and chat events; expired
    ingest-date partitions are written beside the result."""
    f = Feeds(spark, root)
    cols = ["vendor", "id", "ingest_time"]
    events = (f.activity(raw=False).select(*cols).unionByName(f.audit(raw=False).select(*cols))
              .unionByName(f.chats(raw=False).select(*cols)))
    as_of = "2026-06-10T00:00:00Z"
    out = run_folder(spark, "retention")
    retention.expired_partitions(events, as_of).write.mode("overwrite").parquet(f"{out}/expired_partitions")
    return retention.apply_retention(events, as_of).select("vendor", "id", "ingest_time", "class")


def all_rejects(f: Feeds) -> DataFrame:
    """Quarantined rows of every ingest job over the whole tables."""
    def no_id(table: str, vendor: str) -> DataFrame:
        rows = f.table(table).filter(missing_id())
        return rows.select(F.lit(vendor).alias("vendor"), F.lit(table).alias("origin"),
                           F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("line"),
                           F.lit("missing_id").alias("reason"))

    listing, details = f.table("chat_listing"), f.table("chat_details")
    parts = [
        no_id("activity_records", ACTIVITY),
        no_id("audit_records", AUDIT),
        chat_src.chat_message_rejects(listing, details),
        log_src.log_line_rejects(f.table("log_lines"), log_src.log_manifest(f.table("log_files"))),
        ml.message_rejects(f.table("message_log")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    rejects = all_rejects(Feeds(spark, root))
    return rejects.groupBy("vendor", "reason").agg(F.count(F.lit(1)).alias("rows"))
