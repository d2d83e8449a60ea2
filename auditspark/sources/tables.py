"""Reading the raw feed tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Readers take
the root as an argument; nothing here names a fixed folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_utc

FEED_TABLES = (
    "activity_records",
    "audit_records",
    "chat_listing",
    "chat_details",
    "log_files",
    "log_lines",
    "otel_records",
    "otlp_exports",
    "message_log",
    "feed_runs",
    "queue_depths",
    "ip_ranges",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters push into the scan."""
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, root: str, names=FEED_TABLES) -> None:
    """Register the raw tables as temporary views for SQL users."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
