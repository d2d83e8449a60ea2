"""What people wrote in both chat products: whole transcripts, and the secrets that leaked.

Both start from ``written_messages``, which gives chat messages and conversation-log records one shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import AWS_ACCESS_KEY, GITHUB_TOKEN
from ..functions.jsonfn import as_text, kind
from ..sources.chats import message_text
from .detections import attr, telemetry_time

LEAKED = f"{AWS_ACCESS_KEY}|{GITHUB_TOKEN}"


def _logged_text() -> Column:
    """The content of a log record. Objects and arrays are no text."""
    content = F.try_variant_get(F.try_parse_json("line"), "$.content", "variant")
    return F.when(~kind(content).rlike("^(OBJECT|ARRAY)"), as_text(content))


def written_messages(chats: DataFrame, logs: DataFrame) -> DataFrame:
    """``vendor, conversation_id, id, event_time, role, text, user, file_ids`` of both products' events.

    ``user`` is the lower-case email of a chat's user, and the user id in conversation logs.
    """
    return chats.select(
        "vendor", F.col("chat_id").alias("conversation_id"), "id", "event_time", "role",
        message_text(F.col("message.content")).alias("text"), F.lower("chat.user.email_address").alias("user"),
        F.col("message.files.id").alias("file_ids"),
    ).unionByName(logs.select(
        "vendor", "conversation_id", "id", "event_time", "role", _logged_text().alias("text"), F.col("user_id").alias("user"),
        F.lit(None).cast("array<string>").alias("file_ids")))


def export_conversations(messages: DataFrame, files: DataFrame) -> DataFrame:
    """One transcript per conversation, its messages by time and then id.

    A transcript is one value, so a conversation has to fit into a task's memory. ``missing_files`` are
    attached files without content in ``files``; an empty file has content.
    """
    conversation = ["vendor", "conversation_id"]
    stored = files.where(F.col("content").isNotNull()).select("file_id")
    missing = messages.select(*conversation, F.explode("file_ids").alias("file_id")).where("file_id is not null").distinct().join(
        stored, "file_id", "left_anti")
    said = F.concat(F.coalesce("role", F.lit("")), F.lit(": "), F.coalesce("text", F.lit(""))).alias("said")
    rows = messages.select(*conversation, "user", F.struct("event_time", "id", said).alias("entry"))
    return rows.unionByName(missing, allowMissingColumns=True).groupBy(*conversation).agg(
        F.sort_array(F.collect_list("entry")).alias("entries"),
        F.min("entry.event_time").alias("started_at"), F.max("entry.event_time").alias("ended_at"),
        F.sort_array(F.collect_set("user")).alias("users"), F.sort_array(F.collect_set("file_id")).alias("missing_files"),
    ).select(
        *conversation, F.size("entries").cast("long").alias("messages"), F.col("entries.id").alias("message_ids"),
        F.array_join("entries.said", "\n").alias("transcript"), "started_at", "ended_at", "users", "missing_files")


def _leaks(text: Column) -> Column:
    """The secrets in a text, one row each. Only their digests leave the scan."""
    return F.explode(F.transform(F.regexp_extract_all(text, F.lit(LEAKED), F.lit(0)), lambda secret: F.struct(
        F.sha2(secret, 256).alias("secret_sha256"),
        F.when(secret.startswith("AKIA"), "cloud_key").otherwise("repo_token").alias("kind")))).alias("leak")


def register_leaked_secrets(messages: DataFrame, files: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Every access secret found in messages, attached files or agent telemetry, with who exposed it and when.

    A file is searched once, however many messages name it, and counts at the time of these messages.
    """
    in_files = files.select("file_id", _leaks(F.decode("content", "ISO-8859-1"))).distinct()
    attached = messages.select("event_time", "user", F.explode("file_ids").alias("file_id")).join(in_files, "file_id")
    found = (
        messages.select(F.col("vendor").alias("source"), "event_time", "user", _leaks(F.col("text")))
        .unionByName(attached.select(F.lit("attachment").alias("source"), "event_time", "user", "leak"))
        .unionByName(telemetry.select(
            F.lit("telemetry").alias("source"), telemetry_time().alias("event_time"), F.lower(attr("user.email")).alias("user"),
            _leaks(F.col("Body")))))
    return found.groupBy("leak.secret_sha256", "leak.kind").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.sort_array(F.collect_set("source")).alias("sources"), F.sort_array(F.collect_set("user")).alias("users"))
