"""Jobs over agent telemetry: records, landed OTLP exports and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import telemetry as tel
from ..session import run_folder
from ..sinks.tables import read_partitioned, write_partitioned
from ..sources import otlp
from ..functions.times import utc_day
from .common import Feeds


def tag_telemetry_resource(spark: SparkSession, root: str) -> DataFrame:
    return tel.tag_resource(Feeds(spark, root).table("otel_records"))


def scrub_telemetry_attributes(spark: SparkSession, root: str) -> DataFrame:
    return tel.scrub_attributes(Feeds(spark, root).table("otel_records"))


def flatten_otlp_logs(spark: SparkSession, root: str) -> DataFrame:
    return otlp.flatten_otlp_logs(Feeds(spark, root).table("otlp_exports"))


def flatten_otlp_metrics(spark: SparkSession, root: str) -> DataFrame:
    return otlp.flatten_otlp_metrics(Feeds(spark, root).table("otlp_exports")).drop("start_time")


def telemetry_logs(exports: DataFrame) -> DataFrame:
    """Flattened log records, scrubbed and tagged, ready to store."""
    flat = otlp.flatten_otlp_logs(exports)
    return flat.select(
        "object_key", "event_time", "body",
        tel.scrub(F.col("attributes")).alias("attributes"),
        tel.upsert_tags(F.col("resource")).alias("resource"),
    )


def telemetry_metrics(exports: DataFrame) -> DataFrame:
    """Flattened metric points with the resource tagged and stripped of
    authorization headers; point attributes are kept as sent."""
    flat = otlp.flatten_otlp_metrics(exports)
    return flat.select(
        "object_key", "metric_name", "unit", "kind", "start_time", "point_time", "value", "attributes",
        tel.upsert_tags(tel.scrub(F.col("resource"))).alias("resource"),
    )


def ingest_telemetry_logs(spark: SparkSession, root: str) -> DataFrame:
    """Store flattened log records by event date and quarantine unreadable bodies."""
    exports = Feeds(spark, root).table("otlp_exports")
    out = run_folder(spark, "telemetry_logs")
    rows = telemetry_logs(exports).withColumn("event_date", utc_day("event_time"))
    write_partitioned(rows, f"{out}/telemetry", ["event_date"])
    otlp.unreadable_exports(exports, "logs").write.mode("overwrite").parquet(f"{out}/rejects")
    stored = read_partitioned(spark, f"{out}/telemetry")
    return stored.select("object_key", "event_time", "body", "attributes", "resource")


def ingest_telemetry_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Store flattened metric points by point date."""
    exports = Feeds(spark, root).table("otlp_exports")
    out = run_folder(spark, "telemetry_metrics")
    rows = telemetry_metrics(exports).withColumn("point_date", utc_day("point_time"))
    write_partitioned(rows, f"{out}/metric_points", ["point_date"])
    stored = read_partitioned(spark, f"{out}/metric_points")
    return stored.select("object_key", "metric_name", "unit", "kind", "start_time", "point_time", "value",
                         "attributes", "resource")


def telemetry_cost_by_user_daily(spark: SparkSession, root: str) -> DataFrame:
    return tel.cost_by_user_daily(Feeds(spark, root).table("otel_records"))


def token_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    return tel.token_usage_daily(otlp.flatten_otlp_metrics(Feeds(spark, root).table("otlp_exports")))
