"""Landed OpenTelemetry exports (OTLP-JSON) to flat rows.

A log export nests ``resourceLogs[].scopeLogs[].logRecords[]``; a metric
export ``resourceMetrics[].scopeMetrics[].metrics[]`` with ``sum`` or
``gauge`` data points. Attributes are ``{key, value: {stringValue}}`` lists and
become string maps. 64-bit nanosecond times arrive as text and are read as
decimals, then truncated to microseconds. Bodies that are not valid JSON give
no rows and are reported by ``unreadable_exports``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfn import strict_object
from ..functions.times import nanos_to_ts

_ATTRS = "array<struct<key:string,value:struct<stringValue:string>>>"
LOGS_SCHEMA = (
    f"struct<resourceLogs:array<struct<resource:struct<attributes:{_ATTRS}>,"
    f"scopeLogs:array<struct<scope:struct<name:string>,"
    f"logRecords:array<struct<timeUnixNano:string,body:struct<stringValue:string>,attributes:{_ATTRS}>>>>>>>"
)
_POINT = f"struct<attributes:{_ATTRS},startTimeUnixNano:string,timeUnixNano:string,asInt:string,asDouble:double>"
METRICS_SCHEMA = (
    f"struct<resourceMetrics:array<struct<resource:struct<attributes:{_ATTRS}>,"
    f"scopeMetrics:array<struct<scope:struct<name:string>,"
    f"metrics:array<struct<name:string,unit:string,sum:struct<dataPoints:array<{_POINT}>>,"
    f"gauge:struct<dataPoints:array<{_POINT}>>>>>>>>>"
)


def attribute_map(attributes: Column) -> Column:
    """An OTLP attribute list as a string map of each key's ``stringValue``.

    A key listed twice keeps its last value.
    """
    entries = F.filter(F.coalesce(attributes, F.array()), lambda a: a.getField("key").isNotNull())
    return F.aggregate(
        entries,
        F.create_map().cast("map<string,string>"),
        lambda acc, a: F.map_concat(
            F.map_filter(acc, lambda k, v: k != a.getField("key")),
            F.create_map(a.getField("key"), a.getField("value").getField("stringValue")),
        ),
    )


def readable(body: Column) -> Column:
    return strict_object(body).isNotNull()


def flatten_otlp_logs(exports: DataFrame) -> DataFrame:
    """One row per log record with attribute and resource maps."""
    rows = exports.filter((F.col("signal") == "logs") & readable(F.col("body")))
    doc = F.from_json(F.col("body"), LOGS_SCHEMA)
    resources = rows.select("object_key", F.explode(doc.getField("resourceLogs")).alias("r"))
    scopes = resources.select("object_key", F.col("r.resource.attributes").alias("ra"),
                              F.explode("r.scopeLogs").alias("s"))
    records = scopes.select("object_key", "ra", F.col("s.scope.name").alias("scope_name"),
                            F.explode("s.logRecords").alias("lr"))
    return records.select(
        "object_key", "scope_name",
        nanos_to_ts(F.col("lr.timeUnixNano")).alias("event_time"),
        F.col("lr.body.stringValue").alias("body"),
        attribute_map(F.col("lr.attributes")).alias("attributes"),
        attribute_map(F.col("ra")).alias("resource"),
    )


def flatten_otlp_metrics(exports: DataFrame) -> DataFrame:
    """One row per data point of every sum or gauge metric."""
    rows = exports.filter((F.col("signal") == "metrics") & readable(F.col("body")))
    doc = F.from_json(F.col("body"), METRICS_SCHEMA)
    resources = rows.select("object_key", F.explode(doc.getField("resourceMetrics")).alias("r"))
    scopes = resources.select("object_key", F.col("r.resource.attributes").alias("ra"),
                              F.explode("r.scopeMetrics").alias("s"))
    metrics = scopes.select("object_key", "ra", F.explode("s.metrics").alias("m"))

    def tagged(kind: str) -> Column:
        points = F.coalesce(F.col(f"m.{kind}.dataPoints"), F.array())
        return F.transform(points, lambda p: F.struct(F.lit(kind).alias("kind"), p.alias("p")))

    points = metrics.select(
        "object_key", "ra", F.col("m.name").alias("metric_name"), F.col("m.unit").alias("unit"),
        F.explode(F.concat(tagged("sum"), tagged("gauge"))).alias("dp"),
    )
    return points.select(
        "object_key", "metric_name", "unit", F.col("dp.kind").alias("kind"),
        nanos_to_ts(F.col("dp.p.startTimeUnixNano")).alias("start_time"),
        nanos_to_ts(F.col("dp.p.timeUnixNano")).alias("point_time"),
        F.coalesce(F.col("dp.p.asDouble"), F.col("dp.p.asInt").try_cast("double")).alias("value"),
        attribute_map(F.col("dp.p.attributes")).alias("attributes"),
        attribute_map(F.col("ra")).alias("resource"),
    )


def unreadable_exports(exports: DataFrame, signal: str) -> DataFrame:
    """Exports of ``signal`` whose body is not valid JSON, as reject rows."""
    rows = exports.filter((F.col("signal") == signal) & ~readable(F.col("body")))
    return rows.select(
        F.lit("telemetry").alias("vendor"), F.col("object_key").alias("origin"), F.col("body").alias("line"),
        F.lit("malformed").alias("reason"),
    )
