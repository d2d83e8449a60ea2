"""Compare landed events with the messages that reached the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_day
from ..sources.message_log import message_rows


def delivery_counts(landed: DataFrame, messages: DataFrame) -> DataFrame:
    """``vendor, id, event_date, messages``: how many messages each landed event has in the message table.

    Redelivered copies repeat a message id and count once.
    """
    counts = message_rows(messages).groupBy("vendor", "id").agg(F.count(F.lit(1)).alias("messages"))
    return landed.select("vendor", "id", utc_day("event_time").alias("event_date")).join(counts, ["vendor", "id"], "left").fillna(
        0, ["messages"])


def reconcile_delivery(counts: DataFrame) -> DataFrame:
    """Landed, delivered and missing events and surplus messages per feed and event date."""
    delivered = F.col("messages") > 0
    return counts.groupBy("vendor", "event_date").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(delivered).alias("delivered"), F.count_if(~delivered).alias("missing"),
        F.sum(F.greatest(F.col("messages") - 1, F.lit(0))).alias("duplicates"))
