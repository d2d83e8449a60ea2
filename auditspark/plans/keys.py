"""API keys over time: who owns them, and what state each one is in.

The state of a key is a row that merges: firsts and lasts are minima and maxima, and an attribute is kept
with the time and id of the event that named it. An inventory is therefore updated from new events
alone, and a key that a third of all events use is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import KEY_LIFECYCLE_ACTIVITY, KEY_LIFECYCLE_AUDIT
from ..operators.dedup import first_copy
from ..operators.normalize import activity_rows, audit_rows, has_id
from ..operators.positions import known_before
from ..operators.standard import audit_subject_key
from .library import typed

OWNER = "actor.api_key.user"


def key_owner_changes(audit_records: DataFrame) -> DataFrame:
    """Events at which the user id or email behind an API key differs from the last known one.

    ``audit_records`` may hold several exports of the feed; the earliest fetch of an event counts. The
    first owner seen is no change, and a missing value says nothing. Emails are compared in lower case.
    """
    key = F.col("actor.api_key")
    rows = audit_records.where(has_id()).select(
        "id", "fetched_at", "effective_at", key.getField("id").alias("api_key_id"), F.col(f"{OWNER}.id").alias("user"),
        F.lower(f"{OWNER}.email").alias("email"))
    events = first_copy(rows, ["id"], ["fetched_at"]).where("effective_at is not null and api_key_id is not null")
    known = known_before(events, ["api_key_id"], ["effective_at", "id"], {"old_user_id": "user", "old_email": "email"})
    return known.where("user != old_user_id or email != old_email").select(
        "api_key_id", F.col("id").alias("event_id"), F.timestamp_seconds("effective_at").alias("changed_at"), "old_user_id",
        F.coalesce("user", "old_user_id").alias("new_user_id"), "old_email", F.coalesce("email", "old_email").alias("new_email"))


def key_events(activity_records: DataFrame, audit_records: DataFrame) -> DataFrame:
    """What an inventory reads of both feeds, one row per event: the acting key, the key acted on, and
    the owner and scopes that the event names."""
    def first(rows: DataFrame) -> DataFrame:
        return first_copy(rows.where(has_id()), ["vendor", "id"], ["ingest_time"])

    nothing = F.lit(None)
    activity = first(activity_rows(activity_records.select(
        "id", "created_at", "type", F.struct("actor.api_key_id").alias("actor"), "api_key_id", "fetched_at"), with_raw=False))
    audit = first(audit_rows(audit_records.select(
        "id", "effective_at", "type", F.struct("actor.api_key").alias("actor"), "api_key_created", "api_key_updated",
        "api_key_deleted", "fetched_at"), with_raw=False))
    scopes = F.when(F.col("event_type") == "api_key.created", F.col("api_key_created.data.scopes")).when(
        F.col("event_type") == "api_key.updated", F.col("api_key_updated.changes_requested.scopes"))
    shared = ["vendor", "id", "event_time", "event_type"]
    return activity.select(
        *shared, F.col("actor.api_key_id").alias("actor_key"), F.col("api_key_id").alias("subject_key"),
        nothing.cast("string").alias("owner_email"), nothing.cast("array<string>").alias("scopes"),
    ).unionByName(audit.select(
        *shared, F.col("actor.api_key.id").alias("actor_key"), audit_subject_key(audit).alias("subject_key"),
        F.lower(f"{OWNER}.email").alias("owner_email"), scopes.alias("scopes")))


def key_states(events: DataFrame) -> DataFrame:
    """The state of every key that the ``key_events`` with a time mention, one mergeable row per key."""
    subject = F.when(typed(KEY_LIFECYCLE_ACTIVITY, KEY_LIFECYCLE_AUDIT), F.col("subject_key"))
    mentions = events.where("event_time is not null").select("*", F.explode(F.array(
        F.struct(F.col("actor_key").alias("key"), F.lit(True).alias("acts")),
        F.struct(subject.alias("key"), F.lit(False).alias("acts")))).alias("m")).where("m.key is not null")
    acts, time = F.col("m.acts"), F.col("event_time")

    def latest(value: str, where: Column) -> Column:
        return F.max(F.when(where & F.col(value).isNotNull(), F.struct("event_time", "id", value)))

    return mentions.groupBy("vendor", F.col("m.key").alias("api_key_id")).agg(
        F.min(F.when(~acts & F.col("event_type").endswith("created"), time)).alias("created_at"),
        F.max(F.when(~acts & F.col("event_type").endswith("deleted"), time)).alias("deleted_at"),
        F.max(F.when(acts, time)).alias("last_used"), F.count_if(acts).alias("uses"),
        latest("owner_email", acts).alias("owner"), latest("scopes", ~acts).alias("granted"))


def merge_key_states(known: DataFrame, new: DataFrame) -> DataFrame:
    """The states after new events: ``new`` has the states of events that ``known`` has not seen."""
    return known.unionByName(new).groupBy("vendor", "api_key_id").agg(
        F.min("created_at").alias("created_at"), F.max("deleted_at").alias("deleted_at"), F.max("last_used").alias("last_used"),
        F.sum("uses").alias("uses"), F.max("owner").alias("owner"), F.max("granted").alias("granted"))


def api_key_inventory(states: DataFrame) -> DataFrame:
    """The present state of every API key, for an access review."""
    return states.select("vendor", "api_key_id", "created_at", "deleted_at", "last_used", "uses",
                         F.col("owner.owner_email").alias("owner_email"), F.col("granted.scopes").alias("scopes"))
