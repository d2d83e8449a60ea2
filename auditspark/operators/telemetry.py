"""Telemetry record processing: resource tags, attribute scrubbing and rollups.

Records are ``(event_time, body, attributes, resource)`` with string maps.
Tags are upserted (replacing earlier values of the same keys, since
``map_concat`` rejects duplicate keys) and authorization headers are removed
from logs and metrics alike before anything is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import SCRUBBED_ATTRIBUTES, TELEMETRY_TAGS
from ..functions.times import nanos_to_ts, utc_day


def upsert_tags(resource: Column, tags: dict | None = None) -> Column:
    """``resource`` with ``tags`` set, replacing earlier values of those keys."""
    tags = tags or TELEMETRY_TAGS
    names = list(tags)
    kept = F.map_filter(F.coalesce(resource, F.create_map().cast("map<string,string>")),
                        lambda k, v: ~k.isin(*names))
    added = F.create_map(*[x for k, v in tags.items() for x in (F.lit(k), F.lit(v))])
    return F.map_concat(kept, added)


def scrub(attributes: Column, keys=SCRUBBED_ATTRIBUTES) -> Column:
    """``attributes`` without the given keys (exact match); null stays null."""
    return F.map_filter(attributes, lambda k, v: ~k.isin(*keys))


def tag_resource(records: DataFrame) -> DataFrame:
    """Raw telemetry records with the vendor and product tags upserted."""
    return records.select(
        nanos_to_ts(F.col("Timestamp")).alias("event_time"), F.col("Body").alias("body"),
        upsert_tags(F.col("Resource")).alias("resource"),
    )


def scrub_attributes(records: DataFrame) -> DataFrame:
    """Raw telemetry records with authorization headers removed."""
    return records.select(
        nanos_to_ts(F.col("Timestamp")).alias("event_time"), F.col("Body").alias("body"),
        scrub(F.col("Attributes")).alias("attributes"),
    )


def cost_by_user_daily(records: DataFrame) -> DataFrame:
    """Agent API calls and summed cost per UTC day and lower-cased email.

    Costs that do not read as a decimal number (empty, ``n/a``) are skipped.
    """
    attrs = F.col("Attributes")
    cost = F.try_element_at(attrs, F.lit("cost.usd")).try_cast("decimal(38,12)")
    rows = records.filter(F.try_element_at(attrs, F.lit("event.name")) == "api_request").select(
        utc_day(nanos_to_ts(F.col("Timestamp"))).alias("day"),
        F.lower(F.try_element_at(attrs, F.lit("user.email"))).alias("user_email"),
        cost.alias("cost"),
    ).filter(F.col("cost").isNotNull())
    return rows.groupBy("day", "user_email").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("cost").cast("double").alias("cost_usd")
    )


def token_usage_daily(points: DataFrame, metric: str = "agent.token.usage") -> DataFrame:
    """Token counts per UTC day, user, model and token type from metric points."""
    rows = points.filter(F.col("metric_name") == metric).select(
        utc_day("point_time").alias("day"),
        F.lower(F.try_element_at(F.col("resource"), F.lit("user.email"))).alias("user_email"),
        F.try_element_at(F.col("attributes"), F.lit("model")).alias("model"),
        F.try_element_at(F.col("attributes"), F.lit("type")).alias("token_type"),
        "value",
    )
    return rows.groupBy("day", "user_email", "model", "token_type").agg(
        F.sum("value").alias("tokens"), F.count(F.lit(1)).alias("points")
    )
