"""One person's events over every feed, and one trace per agent prompt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import ACTIVITY, AUDIT, LOGS
from .detections import attr, telemetry_time

TELEMETRY = "telemetry"
#: What an investigation needs of an event. ``user_email`` is in lower case.
PERSONAL = ("feed string, id string, event_time timestamp, event_type string, user_id string, user_email string, "
            "content string")


def personal_events(standard: DataFrame, logs: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Events of every feed in one shape: standard events, conversation logs and agent telemetry.

    Telemetry has no ids, so its copies cannot be told from repeated actions and are kept.
    """
    email = F.lower("user_email").alias("user_email")
    return (
        standard.select(F.col("vendor").alias("feed"), "id", "event_time", "event_type", "user_id", email,
                        F.col("content_text").alias("content"))
        .unionByName(logs.select(F.col("vendor").alias("feed"), "id", "event_time", "event_type", "user_id",
                                 F.lit(None).cast("string").alias("user_email"), "content"))
        .unionByName(telemetry.select(
            F.lit(TELEMETRY).alias("feed"), F.lit(None).cast("string").alias("id"), telemetry_time().alias("event_time"),
            attr("event.name").alias("event_type"), F.lit(None).cast("string").alias("user_id"),
            F.lower(attr("user.email")).alias("user_email"), F.col("Body").alias("content")))
    )


def busiest_shared_user(events: DataFrame) -> DataFrame:
    """One row with the ``user_email`` that has most events over both platforms, of those seen on both."""
    counts = events.where(F.col("feed").isin(ACTIVITY, AUDIT) & F.col("user_email").isNotNull()).groupBy("user_email").agg(
        F.count_if(F.col("feed") == ACTIVITY).alias("a"), F.count_if(F.col("feed") == AUDIT).alias("b"))
    rank = F.struct((-F.col("a") - F.col("b")).alias("n"), "user_email")
    return counts.where("a > 0 and b > 0").agg(F.min(rank).alias("best")).select("best.user_email")


def ids_of(events: DataFrame, email: Column) -> DataFrame:
    """The user ids under which the audit feed knows the person with this lower-case ``email``."""
    return events.where((F.col("feed") == AUDIT) & (F.col("user_email") == email) & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_their_id")).distinct()


def flag_person(events: DataFrame, email: Column, ids: DataFrame) -> DataFrame:
    """Adds ``theirs``: whether an event is the person's. Conversation logs name users by id alone."""
    named = F.coalesce(F.col("user_email") == email, F.lit(False))
    by_id = (F.col("feed") == LOGS) & (F.col("user_id") == F.col("_their_id"))
    return events.join(ids, by_id, "left").withColumn("theirs", named | F.col("_their_id").isNotNull()).drop("_their_id")


def investigate_user(events: DataFrame, email: Column) -> DataFrame:
    """The timeline of one person, events without a time last."""
    return flag_person(events, email, ids_of(events, email)).where("theirs").select("feed", "id", "event_time", "event_type", "content").orderBy(
        F.col("event_time").asc_nulls_last())


def prompt_traces(telemetry: DataFrame) -> DataFrame:
    """Everything an agent did for one prompt, as one row per prompt id.

    Copies of a record count as often as they come. A cost that is not a decimal number adds nothing.
    """
    name, time = attr("event.name"), telemetry_time()

    def listed(value: Column) -> Column:
        return F.sort_array(F.collect_set(value))

    is_call = name == "tool_call"
    cost = F.when(name == "api_request", attr("cost.usd").try_cast("double"))
    usable = F.when(~F.isnan(cost) & (F.abs(cost) < float("inf")), cost)
    return telemetry.where(attr("prompt.id").isNotNull()).groupBy(attr("prompt.id").alias("prompt_id")).agg(
        F.min(time).alias("started_at"), F.max(time).alias("ended_at"),
        listed(F.lower(attr("user.email"))).alias("user_emails"),
        F.count_if(is_call).alias("tool_calls"),
        F.count_if(is_call & (attr("tool.outcome") == "denied")).alias("denied_calls"),
        listed(F.when(is_call, attr("tool.name"))).alias("tools"),
        listed(F.when(name == "file_access", attr("file.path"))).alias("files"),
        F.count_if(name == "api_request").alias("api_requests"),
        F.coalesce(F.sum(usable), F.lit(0.0)).alias("cost_usd"))
