"""Cheap estimates at scale and per-user anomaly scoring.

Distinct counts use HyperLogLog sketches (``approx_count_distinct``) and lag
quantiles use ``percentile_approx``; both merge partial sketches across tasks,
so a day or feed with a third of all rows never gathers its raw values in one
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_day, utc_hour


def approx_distinct_ips_daily(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct source addresses and exact events per feed and UTC day."""
    rows = events.filter(F.col("event_time").isNotNull() & F.col("source_ip").isNotNull())
    return rows.groupBy("vendor", utc_day("event_time").alias("day")).agg(
        F.approx_count_distinct("source_ip", rsd).cast("double").alias("approx_ips"),
        F.count(F.lit(1)).alias("events"),
    )


def delivery_lag_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of ingest minus event time, per feed (seconds)."""
    lag = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    rows = events.filter(F.col("event_time").isNotNull() & F.col("ingest_time").isNotNull()).select(
        "vendor", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("vendor").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "vendor", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def user_activity_anomalies(activity: DataFrame, min_z: float = 3.0, rare_share: float = 0.01,
                            min_active_hours: int = 24) -> DataFrame:
    """Hours in which a user's activity departs from the user's own pattern.

    ``activity`` is ``(user_email, vendor, event_time)`` pooled over feeds. Per
    user, the profile is the mean and standard deviation of hourly counts over
    the user's active hours and the share of events per hour of day. An hour
    is reported when its count is ``min_z`` deviations above the mean, or when
    it falls in an hour of day holding under ``rare_share`` of the user's
    events. A user with fewer than ``min_active_hours`` active hours has no
    stable profile and is held against the pooled profile of all users.
    """
    rows = activity.filter(F.col("user_email").isNotNull() & F.col("event_time").isNotNull()).select(
        F.lower("user_email").alias("user_email"), "vendor", utc_hour("event_time").alias("hour"))
    hourly = rows.groupBy("user_email", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("vendor").alias("feeds"))
    pool = hourly.agg(F.avg("events"), F.stddev_pop("events"), F.sum("events").alias("total"))
    pooled_mean, pooled_std, pooled_total = (pool.select(c).scalar() for c in pool.columns)
    pooled_hours = hourly.groupBy(F.hour("hour").alias("h")).agg(F.sum("events").alias("n")).agg(
        F.map_from_entries(F.collect_list(F.struct("h", "n")))).scalar()  # one entry per hour of the day
    by_user = Window.partitionBy("user_email")
    by_hour_of_day = Window.partitionBy("user_email", F.hour("hour"))
    scored = (
        hourly.withColumn("active_hours", F.count(F.lit(1)).over(by_user))
        .withColumn("mean_events", F.avg("events").over(by_user))
        .withColumn("std_events", F.stddev_pop("events").over(by_user))
        .withColumn("total_events", F.sum("events").over(by_user))
        .withColumn("hour_of_day_share", F.sum("events").over(by_hour_of_day) / F.col("total_events"))
        .withColumns({"pooled_mean": pooled_mean, "pooled_std": pooled_std,
                      "pooled_share": F.try_element_at(pooled_hours, F.hour("hour")) / pooled_total})
        .withColumns({own: F.when(F.col("active_hours") >= min_active_hours, F.col(own)).otherwise(F.col(pooled))
                      for own, pooled in (("mean_events", "pooled_mean"), ("std_events", "pooled_std"),
                                          ("hour_of_day_share", "pooled_share"))})
        .withColumn("z_score", F.when(F.col("std_events") > 0,
                                      (F.col("events") - F.col("mean_events")) / F.col("std_events")))
    )
    flagged = scored.filter(
        (F.col("z_score") >= min_z) | (F.col("hour_of_day_share") < rare_share)
    )
    return flagged.select(
        "user_email", "hour", "events", "feeds", "mean_events", "std_events", "z_score", "hour_of_day_share",
        (F.coalesce(F.col("z_score"), F.lit(0.0)) + F.when(F.col("hour_of_day_share") < rare_share, 1.0)
         .otherwise(0.0)).alias("anomaly_score"),
    )
