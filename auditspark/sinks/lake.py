"""Loading landing objects into the lake table, one ingest day at a time.

A run builds its folders' paths from the date, so it neither lists nor opens any other day. It replaces
the day as a whole: running it again changes nothing, and late objects of the day come in with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsonfn import strict_object
from ..sources.message_log import message_id_and_time
from .landing import HOUR_PARTS
from .snapshots import SnapshotTable

LAKE = "vendor string, id string, ingest_hour timestamp, event_time timestamp, event_type string, ingest_date date"


def lake_table(root: str) -> SnapshotTable:
    """The lake table under ``root``, partitioned by feed and ingest date."""
    return SnapshotTable(root, LAKE, ("vendor", "ingest_date"))


def day_lines(spark: SparkSession, root: str, day: dt.date) -> DataFrame | None:
    """Lines of the objects landed on one UTC day under ``<root>/vendor=<feed>/...``; None without any.

    Columns are ``value``, ``vendor`` and the parts of the folder's hour.
    """
    folders = f"{root}/vendor=*/year={day.year}/month={day.month}/day={day.day}"
    try:
        return spark.read.option("basePath", root).text(folders)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def lake_rows(lines: DataFrame) -> DataFrame:
    """One row per landed event. Lines that are not one JSON object, or have no id, are skipped."""
    payload = F.col("payload")
    event_id, event_time = message_id_and_time(payload, F.col("vendor"))
    hour = F.make_timestamp(*[F.col(part) for part in HOUR_PARTS], F.lit(0), F.lit(0))
    return (
        lines.withColumn("payload", strict_object("value")).select(
            "vendor", event_id.alias("id"), hour.alias("ingest_hour"), event_time.alias("event_time"),
            F.try_variant_get(payload, "$.type", "string").alias("event_type"))
        .where("id is not null").withColumn("ingest_date", F.to_date("ingest_hour"))
    )


def load_day(spark: SparkSession, landing: str, lake: SnapshotTable, day: dt.date) -> None:
    """Replace one ingest day of the lake with what lies in the day's landing folders."""
    lines = day_lines(spark, landing, day)
    rows = spark.createDataFrame([], LAKE) if lines is None else lake_rows(lines)
    lake.replace(rows, [part for part in lake.partitions(spark) if part.ingest_date == day])
