"""Which fields the platforms deliver, so that a change of format is noticed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfn import json_fields


def catalog_payload_fields(events: DataFrame) -> DataFrame:
    """Every field of the payloads ``raw`` by feed, event type and JSON type, with when it was first and last seen.

    An event counts once for a field, however often an array repeats it.
    """
    fields = events.select("vendor", "event_type", "ingest_time", F.inline(json_fields("raw")))
    return fields.groupBy("vendor", "event_type", "path", "json_type").agg(
        F.count(F.lit(1)).alias("events"), F.min("ingest_time").alias("first_seen"), F.max("ingest_time").alias("last_seen"))
