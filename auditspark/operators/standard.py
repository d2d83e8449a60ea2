"""Shared columns over every event feed.

Queries read one shape whatever the feed: type, actor, email, address, keys,
organization, project and message text. The mapping per feed:

* activity: ``actor.type``, ``actor.user_id``, ``actor.email_address``,
  ``actor.ip_address``, ``actor.api_key_id``; the subject key is the top-level
  ``api_key_id``.
* audit: the actor is a session or an API key. ``actor_type`` is ``session``
  when a session object is present (even with every field null), else
  ``api_key``; user and email come from the session user, else the key owner;
  the subject key is the ``id`` inside the detail object named by the type.
* chats: the chat's user, organization and project; the message role and its
  text parts joined by newlines.

Beside the shared columns, ``session_email`` (the signed-in user's email, never
a key owner's), ``key_owner_email`` and ``claude_chat_id`` are kept for the
queries that need exactly those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import ACTIVITY, AUDIT, CHATS
from ..sources.chats import message_text

STANDARD_COLUMNS = (
    "vendor", "id", "event_time", "event_type", "actor_type", "user_id", "user_email", "source_ip",
    "actor_api_key_id", "subject_api_key_id", "organization_id", "project_id", "role", "content_text",
)
EXTRA_COLUMNS = ("ingest_time", "session_email", "key_owner_email", "claude_chat_id", "chat_id", "raw")


def _null():
    return F.lit(None).cast("string")


def _raw(events: DataFrame):
    return F.col("raw") if "raw" in events.columns else _null()


def activity_standard(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("vendor"), F.col("id"), F.col("event_time"), F.col("event_type"),
        F.col("actor.type").alias("actor_type"),
        F.col("actor.user_id").alias("user_id"),
        F.col("actor.email_address").alias("user_email"),
        F.col("actor.ip_address").alias("source_ip"),
        F.col("actor.api_key_id").alias("actor_api_key_id"),
        F.col("api_key_id").alias("subject_api_key_id"),
        F.col("organization_id"),
        _null().alias("project_id"), _null().alias("role"), _null().alias("content_text"),
        F.col("ingest_time"),
        F.col("actor.email_address").alias("session_email"),
        _null().alias("key_owner_email"),
        F.col("claude_chat_id"),
        _null().alias("chat_id"),
        _raw(events).alias("raw"),
    )


def audit_subject_key(events: DataFrame):
    """The key that an audit event is about: the id in the detail named like its type."""
    detail_ids = []
    for name, dtype in events.dtypes:
        if name in ("actor", "project") or not dtype.startswith("struct<"):
            continue
        if "id:" not in dtype.split("<", 1)[1]:
            continue
        detail_ids.append(
            F.when(F.replace(F.col("event_type"), F.lit("."), F.lit("_")) == F.lit(name), F.col(f"{name}.id"))
        )
    return F.coalesce(*detail_ids) if detail_ids else _null()


def audit_standard(events: DataFrame) -> DataFrame:
    session = F.col("actor.session")
    key = F.col("actor.api_key")
    return events.select(
        F.col("vendor"), F.col("id"), F.col("event_time"), F.col("event_type"),
        F.when(session.isNotNull(), F.lit("session")).when(key.isNotNull(), F.lit("api_key")).alias("actor_type"),
        F.coalesce(session.getField("user").getField("id"), key.getField("user").getField("id")).alias("user_id"),
        F.coalesce(session.getField("user").getField("email"), key.getField("user").getField("email")).alias(
            "user_email"),
        session.getField("ip_address").alias("source_ip"),
        key.getField("id").alias("actor_api_key_id"),
        audit_subject_key(events).alias("subject_api_key_id"),
        _null().alias("organization_id"),
        F.col("project.id").alias("project_id"),
        _null().alias("role"), _null().alias("content_text"),
        F.col("ingest_time"),
        session.getField("user").getField("email").alias("session_email"),
        key.getField("user").getField("email").alias("key_owner_email"),
        _null().alias("claude_chat_id"),
        _null().alias("chat_id"),
        _raw(events).alias("raw"),
    )


def chat_standard(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("vendor"), F.col("id"), F.col("event_time"),
        F.lit("claude_chat_message").alias("event_type"),
        _null().alias("actor_type"),
        F.col("chat.user.id").alias("user_id"),
        F.col("chat.user.email_address").alias("user_email"),
        _null().alias("source_ip"), _null().alias("actor_api_key_id"), _null().alias("subject_api_key_id"),
        F.col("chat.organization_id").alias("organization_id"),
        F.col("chat.project_id").alias("project_id"),
        F.col("role"),
        message_text(F.col("message.content")).alias("content_text"),
        F.col("ingest_time"),
        F.col("chat.user.email_address").alias("session_email"),
        _null().alias("key_owner_email"),
        _null().alias("claude_chat_id"),
        F.col("chat_id"),
        _raw(events).alias("raw"),
    )


def standard_events(activity: DataFrame | None = None, audit: DataFrame | None = None,
                    chats: DataFrame | None = None) -> DataFrame:
    """Shared and extra columns over whichever feeds are given."""
    parts = []
    if activity is not None:
        parts.append(activity_standard(activity))
    if audit is not None:
        parts.append(audit_standard(audit))
    if chats is not None:
        parts.append(chat_standard(chats))
    return reduce(lambda a, b: a.unionByName(b), parts)


def standard_fields(activity: DataFrame | None = None, audit: DataFrame | None = None,
                    chats: DataFrame | None = None) -> DataFrame:
    """Exactly the shared columns, one row per event."""
    return standard_events(activity, audit, chats).select(*STANDARD_COLUMNS)


FEED_OF = {"activity": ACTIVITY, "audit": AUDIT, "chats": CHATS}
