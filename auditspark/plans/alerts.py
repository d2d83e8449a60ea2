"""One alert queue for triage, from all detection rules over a period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import LOGIN_BURST
from ..functions.times import floor_bin, ts_lit
from ..operators.positions import ordered_positions

MINUTE = 60


def merged_bursts(events: DataFrame, start, end, bin_minutes: int = 5, threshold: int = 5,
                  types=LOGIN_BURST) -> DataFrame:
    """Bursts of failed logins per email, found by sliding bins and reported once.

    A bin of ``bin_minutes`` starts at every whole minute. Bins with more than ``threshold`` failures
    that overlap or touch are one burst: ``user_email, started_at, failures``, each failure counted once.
    Failures are first counted per minute, so bins and bursts are made from minutes, not from events. A
    burst's minutes follow each other without a gap, so a minute less its position is the same in all.
    """
    nobody = "\0"  # joins would lose failures without an email
    minutes = (
        events.where(F.col("event_type").isin(*types) & (F.col("event_time") >= ts_lit(start)) & (F.col("event_time") < ts_lit(end)))
        .groupBy(F.coalesce("session_email", F.lit(nobody)).alias("who"), (F.unix_seconds(floor_bin("event_time", MINUTE)) / MINUTE)
                 .cast("long").alias("minute"))
        .agg(F.count("*").alias("failures"))
    )
    span = F.sequence(F.lit(0), F.lit(bin_minutes - 1))
    bins = (
        minutes.select("who", F.explode(F.transform(span, lambda i: F.col("minute") - i)).alias("bin"), "failures")
        .groupBy("who", "bin").agg(F.sum("failures").alias("failures")).where(F.col("failures") > threshold)
    )
    covered = bins.select("who", F.explode(F.transform(span, lambda i: F.col("bin") + i)).alias("minute"), F.lit(0).cast("long").alias("failures"),
                          F.lit(True).alias("covered"))
    within = (
        minutes.withColumn("covered", F.lit(False)).unionByName(covered).groupBy("who", "minute")
        .agg(F.sum("failures").alias("failures"), F.bool_or("covered").alias("covered")).where("covered")
    )
    return (
        ordered_positions(within, ["who"], ["minute"]).groupBy("who", F.col("minute") - F.col("position"))
        .agg(F.min("minute").alias("first"), F.sum("failures").alias("failures"))
        .select(F.nullif("who", F.lit(nobody)).alias("user_email"), F.timestamp_seconds(F.col("first") * MINUTE).alias("started_at"), "failures")
    )


def alert_queue(rules: dict[str, tuple[DataFrame, str | None, str, str | int]]) -> DataFrame:
    """``rule, subject, alert_time, hits`` of every rule's rows.

    A rule names its rows and the columns that hold the subject (None for none), the time and the number
    of hits, which may also be a fixed number.
    """
    def column(value: str | int | None, dtype: str) -> Column:
        return (F.col(value) if isinstance(value, str) else F.lit(value)).cast(dtype)

    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(rule).alias("rule"), column(subject, "string").alias("subject"), column(time, "timestamp").alias("alert_time"),
                    column(hits, "long").alias("hits")) for rule, (rows, subject, time, hits) in rules.items()])
