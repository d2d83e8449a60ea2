"""Erasing one person's events on a data-subject request.

Only partitions that hold such events are rewritten. The new ones are written beside the table and
replace the old ones in one step, so a run that fails midway leaves the table whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.investigation import PERSONAL, flag_person, ids_of
from .snapshots import SnapshotTable

KEYS = ("feed", "event_date")


def event_table(root: str) -> SnapshotTable:
    """The events of all feeds under ``root``, partitioned by feed and UTC date of the event."""
    return SnapshotTable(root, f"{PERSONAL}, event_date date", KEYS)


def dated(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("event_time"))


def erase_person(spark: SparkSession, table: SnapshotTable, email: Column, report: str) -> DataFrame:
    """Erase the events of the person with this lower-case ``email``; returns what was removed where.

    One row per partition that held any: ``feed, event_date, removed, remaining``. It is written to
    ``report`` before the table changes. The files of replaced partitions still hold the events until the
    storage's lifecycle rules remove them; ``SnapshotTable.replaced_folders`` lists them.
    """
    everything = table.read(spark)
    ids = ids_of(everything, email)
    counts = flag_person(everything, email, ids).groupBy(*KEYS).agg(F.count_if("theirs").alias("removed"), F.count_if(~F.col("theirs")).alias("remaining"))
    counts.where("removed > 0").write.parquet(report)
    removed = spark.read.schema("feed string, event_date date, removed long, remaining long").parquet(report)
    held = {(row.feed, row.event_date) for row in removed.collect()}
    touched = [part for part in table.partitions(spark) if (part.feed, part.event_date) in held]
    rest = flag_person(table.read(spark, touched), email, ids).where(~F.col("theirs")).drop("theirs")
    table.replace(rest, touched)
    return removed
