"""Retention by data class and the partitions it empties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import FEED_CLASS, RETENTION_DAYS
from ..functions.times import ts_lit


def classify(events: DataFrame, classes: dict | None = None) -> DataFrame:
    """Adds ``class``: Internal for admin and auth feeds, Restricted for content."""
    classes = classes or FEED_CLASS
    lookup = F.create_map(*[x for k, v in classes.items() for x in (F.lit(k), F.lit(v))])
    return events.withColumn("class", lookup[F.col("vendor")])


def _kept(as_of, limits: dict) -> F.Column:
    cond = F.lit(True)
    for cls, days in limits.items():
        if days:
            cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
            cond = F.when(F.col("class") == cls, F.col("ingest_time") > cutoff).otherwise(cond)
    return cond


def apply_retention(events: DataFrame, as_of, limits: dict | None = None) -> DataFrame:
    """Events younger than their class's limit by ingest time (0 keeps all)."""
    limits = limits or RETENTION_DAYS
    return classify(events).filter(_kept(as_of, limits))


def expired_partitions(events: DataFrame, as_of, limits: dict | None = None) -> DataFrame:
    """``(vendor, ingest_date)`` partitions that retention leaves empty."""
    limits = limits or RETENTION_DAYS
    flagged = classify(events).withColumn("_kept", _kept(as_of, limits))
    return flagged.groupBy("vendor", F.to_date("ingest_time").alias("ingest_date")).agg(
        F.count_if("_kept").alias("kept")
    ).filter(F.col("kept") == 0).drop("kept")
