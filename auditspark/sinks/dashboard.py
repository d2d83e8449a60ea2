"""An hourly activity table that each day's run keeps current.

Distinct users and addresses cannot be added up from day to day. So a run first stores the day's events as
counts per hour, type, user and address, and then computes the hours of those event dates again whose
counts it added to, from the stored counts alone. Other dates are neither read nor written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_day, utc_hour
from .tables import write_partitioned

HOURS = "vendor string, hour timestamp, event_type string, events long, users long, source_ips long, refreshed_on date, event_date date"
COUNTS = "vendor string, hour timestamp, event_type string, user string, source_ip string, events long, event_date date, ingest_date date"


@dataclass(frozen=True)
class HourlyDashboard:
    """The dashboard table under ``root``, by event date, beside the counts it is made from."""

    root: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(HOURS).parquet(f"{self.root}/hours")

    def refresh(self, events: DataFrame, day: dt.date) -> None:
        """Add the ``events`` that were landed on ``day``. A repeated run replaces what it added before."""
        spark, path = events.sparkSession, f"{self.root}/counts"
        timed = events.where("event_time is not null").withColumn("event_date", utc_day("event_time"))
        dates = [row.event_date for row in timed.select("event_date").distinct().collect()]
        if not dates:
            return
        counts = timed.groupBy(
            "vendor", utc_hour("event_time").alias("hour"), "event_type", F.lower("user_email").alias("user"), "source_ip", "event_date",
        ).agg(F.count(F.lit(1)).alias("events")).withColumn("ingest_date", F.lit(day))
        write_partitioned(counts, path, ["event_date", "ingest_date"])
        stored = spark.read.schema(COUNTS).option("basePath", path).parquet(*[f"{path}/event_date={date}" for date in dates])
        hours = stored.where(F.col("ingest_date") <= F.lit(day)).groupBy("vendor", "hour", "event_type", "event_date").agg(
            F.sum("events").alias("events"), F.count_distinct("user").alias("users"),
            F.count_distinct("source_ip").alias("source_ips"), F.max("ingest_date").alias("refreshed_on"))
        write_partitioned(hours, f"{self.root}/hours", ["event_date"])
