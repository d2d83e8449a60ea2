"""Landing objects: gzipped JSON lines by feed and ingest hour.

Each event's raw JSON is one line. Within a feed and hour, lines are ordered
by event time (nulls first) then id and cut into objects of at most 1,000
lines; only the last object of an hour may be shorter. Events are routed so
that every 1,000-line batch sits whole in one task, then the writer rolls a
new object every 1,000 records, which makes the cuts exact.

Folders are ``<root>/vendor=<feed>/prefix=<prefix>/year=/month=/day=/hour=``.
The reader also accepts plain ``<feed>/<prefix>/yyyy/mm/dd/hh`` folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import FLUSH_SIZE
from ..functions.times import floor_bin, ts_lit
from ..operators.positions import ordered_positions

HOUR_PARTS = ("year", "month", "day", "hour")


def flush_batches(events: DataFrame, size: int = FLUSH_SIZE, interval_seconds: int | None = None) -> DataFrame:
    """Adds ``ingest_hour`` and ``batch_no``: ordered batches of at most ``size``
    events within each feed and UTC ingest hour.

    With ``interval_seconds`` (a collector's timed flush, such as every 30 s
    with at most 5,000 records), batches are also cut at interval boundaries of
    the ingest time: ``flush_window`` holds the interval start and ``batch_no``
    counts within it. Positions come from ``ordered_positions``, so a burst
    hour is numbered by many tasks rather than one.
    """
    rows = events.withColumn("ingest_hour", F.date_trunc("hour", "ingest_time"))
    group = ["vendor", "ingest_hour"]
    if interval_seconds:
        rows = rows.withColumn("flush_window", floor_bin("ingest_time", interval_seconds))
        group.append("flush_window")
    placed = ordered_positions(rows, group, [F.col("event_time").asc_nulls_first(), F.col("id")], name="_pos")
    return placed.withColumn("batch_no", F.floor((F.col("_pos") - 1) / F.lit(size)).cast("long")).drop("_pos")


def write_landing(events: DataFrame, root: str, prefix: str = "audit", size: int = FLUSH_SIZE) -> None:
    """Write ``raw`` lines of ``(vendor, id, event_time, ingest_time, raw)`` events.

    The prefix is part of the path and no partition column: the writer keeps the
    rows' order only if they are sorted by exactly its partition columns.
    """
    batched = flush_batches(events, size).select(
        "vendor",
        F.year("ingest_hour").alias("year"), F.month("ingest_hour").alias("month"),
        F.dayofmonth("ingest_hour").alias("day"), F.hour("ingest_hour").alias("hour"),
        "batch_no", "event_time", "id", F.col("raw").alias("value"),
    )
    parts = ["vendor", *HOUR_PARTS]
    routed = batched.repartition(*parts, "batch_no").sortWithinPartitions(
        *parts, "batch_no", F.col("event_time").asc_nulls_first(), "id"
    )
    (
        routed.select(*parts, "value")
        .write.mode("append")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", size)
        .partitionBy(*parts)
        .text(f"{root}/{prefix}")
    )


_PATH_PARTS = (
    r"(?:year=|/)(\d{4})/(?:month=)?(\d{1,2})/(?:day=)?(\d{1,2})/(?:hour=)?(\d{1,2})/[^/]*$"
)


def landing_files(spark: SparkSession, root: str, vendor: str | None = None, since=None, until=None) -> DataFrame:
    """Every line of the landing objects with its file path and folder hour.

    ``since`` and ``until`` keep the folders of ingest hours from the one of ``since`` up to, but not
    including, ``until``. They are conditions on the path, so other objects are never opened.
    """
    path = root if vendor is None else f"{root}/*/vendor={vendor}"
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    file_path = F.col("_metadata.file_path")
    hour = F.make_timestamp(*[F.regexp_extract(file_path, _PATH_PARTS, i + 1).cast("int") for i in range(4)],
                            F.lit(0), F.lit(0))
    if since is not None:
        lines = lines.filter(hour >= F.date_trunc("hour", ts_lit(since)))
    if until is not None:
        lines = lines.filter(hour < ts_lit(until))
    return lines.select(
        F.col("value").alias("line"), file_path.alias("file_path"),
        *[F.regexp_extract(file_path, _PATH_PARTS, i + 1).cast("int").alias(name)
          for i, name in enumerate(HOUR_PARTS)],
    )


def landing_summary(spark: SparkSession, root: str, vendor_col_from_path: bool = True) -> DataFrame:
    """Lines and objects per feed and hour folder, read back from storage."""
    files = landing_files(spark, root)
    vendor = F.regexp_extract(F.col("file_path"), r"vendor=([^/]+)/", 1)
    hour = F.make_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0))
    return files.groupBy(vendor.alias("vendor"), hour.alias("ingest_hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("file_path").alias("objects")
    )


def read_landing(spark: SparkSession, root: str, vendor: str,
                 fields=("id", "created_at", "type", "organization_id"), since=None, until=None) -> DataFrame:
    """Lake columns from one feed's landing objects, of all ingest hours or those in ``[since, until)``.

    Blank and malformed lines are skipped. Keys match regardless of case; of two
    keys that differ only in case, the first in the line counts.
    """
    files = landing_files(spark, root, vendor, since, until)
    parsed = files.filter(F.trim("line") != "").select(
        F.map_entries(F.from_json("line", "map<string,string>")).alias("m"), *HOUR_PARTS,
    ).filter(F.col("m").isNotNull())

    def value(name: str) -> Column:
        return F.get(F.filter("m", lambda x: F.lower(x["key"]) == name.lower()), F.lit(0))["value"]

    return parsed.select(*[value(name).alias(name) for name in fields], *HOUR_PARTS)
