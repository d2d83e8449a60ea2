"""Feed-health checks: poller errors, stale feeds, dead-letter backlog,
delivery gaps and falling login rates.

These detect absence as well as presence, which an idle stream cannot do, so
they run as batch jobs over time spines derived from the parameters. No plan
crosses every feed with every period: stale periods are generated only inside
the gaps between a feed's runs, and delivery gaps are found by comparing
each distinct event time with the next one of its feed.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import AUDIT
from ..functions.times import epoch_seconds, floor_bin, ts_lit, utc_hour
from ..operators.positions import neighbours

PERIOD = 300


def error_alarm(runs: DataFrame, period_seconds: int = PERIOD) -> DataFrame:
    """Feed and period with at least one run whose status is not ``ok``."""
    failed = runs.filter(F.col("status") != "ok")
    return failed.groupBy("deployment", "vendor", floor_bin("run_time", period_seconds).alias("period_start")).agg(
        F.count(F.lit(1)).alias("errors")
    )


def stale_alarm(runs: DataFrame, start, end, minutes: int = 30, period_seconds: int = PERIOD,
                successful_only: bool = False) -> DataFrame:
    """Periods ending ``ceil(minutes / period)`` consecutive periods without a run.

    Periods are aligned to ``start`` and lie in ``[start, end)``. Missing data
    breaches, including time before a feed's first run. Feeds are the
    (deployment, vendor) pairs present in ``runs``.
    """
    n = math.ceil(minutes * 60 / period_seconds)
    first = epoch_seconds(start)
    total = (epoch_seconds(end) - first) // period_seconds
    feeds = runs.select("deployment", "vendor").distinct()
    chosen = runs.filter(F.col("status") == "ok") if successful_only else runs
    index = F.floor((F.unix_seconds("run_time") - F.lit(first)) / F.lit(period_seconds)).cast("long")
    busy = chosen.select("deployment", "vendor", index.alias("p")).filter(
        (F.col("p") >= 0) & (F.col("p") < total)
    ).distinct()
    sentinels = feeds.select("deployment", "vendor", F.explode(F.array(F.lit(-1).cast("long"),
                                                                       F.lit(total).cast("long"))).alias("p"))
    marks = busy.unionByName(sentinels)
    w = Window.partitionBy("deployment", "vendor").orderBy("p")
    gaps = marks.withColumn("next_p", F.lead("p").over(w)).filter(F.col("next_p").isNotNull())
    lo = F.greatest(F.col("p") + F.lit(n), F.lit(n - 1))
    hi = F.col("next_p") - 1
    stale = gaps.filter(lo <= hi).select("deployment", "vendor", F.explode(F.sequence(lo, hi)).alias("k"))
    return stale.select(
        "deployment", "vendor",
        F.timestamp_seconds(F.lit(first) + F.col("k") * F.lit(period_seconds)).alias("period_start"),
    )


def dead_letter_alarm(depths: DataFrame, period_seconds: int = PERIOD) -> DataFrame:
    """Feed and period whose largest dead-letter backlog sample is above zero."""
    rows = depths.filter(F.col("depth").isNotNull())
    return (
        rows.groupBy("deployment", "vendor", floor_bin("sample_time", period_seconds).alias("period_start"))
        .agg(F.max("depth").alias("max_depth"))
        .filter(F.col("max_depth") > 0)
    )


def feed_gaps(events: DataFrame, as_of, gap: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Stretches of at least ``gap`` with no event, per feed, including the open one.

    Each distinct event time is paired with the next one of its feed by range
    partitions, so a busy feed is spread over many tasks whatever ``gap`` is.
    """
    end = ts_lit(as_of)
    times = events.filter(F.col("event_time").isNotNull() & (F.col("event_time") <= end)).select(
        "vendor", "event_time").distinct()
    pairs = neighbours(times, ["vendor"], "event_time").select(
        "vendor", F.col("event_time").alias("gap_start"), F.coalesce("next", end).alias("gap_end"))
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return pairs.filter(micros >= F.lit(int(gap.total_seconds() * 1_000_000))).select(
        "vendor", "gap_start", "gap_end", F.floor(micros / F.lit(1_000_000)).cast("long").alias("gap_seconds"))


def login_rate_drop(events: DataFrame, start, end, baseline_hours: int = 168, ratio: float = 0.5,
                    periods: int = 3) -> DataFrame:
    """Hours ending ``periods`` consecutive hours below ``ratio`` times the
    mean of the preceding ``baseline_hours`` hourly counts.

    Hourly counts over ``[start, end)`` include zeros for empty hours. Only hours
    with a full baseline inside the range are scored.
    """
    spark = events.sparkSession
    step = F.expr("INTERVAL 1 HOUR")
    spine = spark.range(1).select(
        F.explode(F.sequence(ts_lit(start), ts_lit(end) - step, step)).alias("hour")
    )
    counts = events.filter(
        (F.col("vendor") == AUDIT) & (F.col("event_type") == "login.succeeded") & F.col("event_time").isNotNull()
        & (F.col("event_time") >= ts_lit(start)) & (F.col("event_time") < ts_lit(end))
    ).groupBy(utc_hour("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("logins"))
    hourly = spine.join(counts, on="hour", how="left").select("hour", F.coalesce("logins", F.lit(0)).alias("logins"))
    order = Window.orderBy("hour")
    scored = (
        hourly.withColumn("_i", F.row_number().over(order) - 1)
        .withColumn("baseline", F.avg("logins").over(order.rowsBetween(-baseline_hours, -1)))
        .withColumn("_scored", F.col("_i") >= baseline_hours)
        .withColumn("_drop", (F.col("_scored") & (F.col("baseline") > 0)
                              & (F.col("logins") < F.lit(ratio) * F.col("baseline"))).cast("int"))
        .withColumn("_run", F.sum("_drop").over(order.rowsBetween(-(periods - 1), 0)))
    )
    return scored.filter((F.col("_drop") == 1) & (F.col("_run") == periods)).select(
        "hour", F.col("logins").cast("long").alias("logins"), F.col("baseline").cast("double").alias("baseline")
    )
