"""Chat feed adapter: fetched chats to one event per message.

The chat listing reports chats updated in a window; each fetch of a chat
returns its whole history. Every message becomes one event ``{chat, message}``
where ``chat`` is the fetch without its message list. A chat that was listed
but never fetched is a failed fetch and goes to rejects, not to events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import CHATS
from ..functions.times import iso_to_ts, ts_lit
from ..operators.dedup import first_copy
from ..operators.normalize import has_id


def message_text(content: Column) -> Column:
    """Non-null text parts of a message joined by newlines; null if none."""
    texts = F.filter(F.transform(content, lambda part: part.getField("text")), lambda t: t.isNotNull())
    return F.when(F.size(texts) > 0, F.array_join(texts, "\n"))


def chat_fields(details: DataFrame) -> list[str]:
    return [c for c in details.columns if c not in ("chat_messages", "fetched_at")]


def explode_chat_messages(details: DataFrame) -> DataFrame:
    """One row per element of ``chat_messages`` of every fetch.

    A null or empty list gives no rows; copies of a chat fetched twice each give
    their own rows. ``chat`` carries every chat field except the message list.
    """
    chat = F.struct(*[F.col(c) for c in chat_fields(details)]).alias("chat")
    return details.select(
        F.col("id").alias("chat_id"),
        F.col("fetched_at"),
        chat,
        F.posexplode("chat_messages").alias("position", "message"),
    )


def exploded_summary(details: DataFrame) -> DataFrame:
    """Per message: ids, role, original time text and joined content text."""
    rows = explode_chat_messages(details)
    return rows.select(
        "chat_id",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.col("message.id").alias("message_id"),
        F.col("message.role").alias("role"),
        F.col("message.created_at").alias("created_at"),
        message_text(F.col("message.content")).alias("text"),
        F.lit("chat_messages" in chat_fields(details)).alias("chat_has_message_list"),
    )


def listed_details(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Fetches of chats that appear in the listing (a semi join on chat id)."""
    return details.join(listing.select("id").distinct(), on="id", how="left_semi")


def failed_fetches(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Listed chat ids with no fetched detail, once per chat."""
    return (
        listing.select("id").distinct()
        .join(details.select("id").distinct(), on="id", how="left_anti")
        .select(F.col("id").alias("chat_id"))
    )


def chat_message_rows(listing: DataFrame, details: DataFrame, with_raw: bool = True) -> DataFrame:
    """Every message of every counted fetch as an event row, copies kept."""
    rows = explode_chat_messages(listed_details(listing, details))
    raw = [F.to_json(F.struct("chat", "message")).alias("raw")] if with_raw else []
    return rows.select(
        F.lit(CHATS).alias("vendor"),
        F.col("message.id").alias("id"),
        "chat_id",
        F.col("message.role").alias("role"),
        iso_to_ts(F.col("message.created_at")).alias("event_time"),
        F.col("fetched_at").alias("ingest_time"),
        "chat",
        "message",
        *raw,
    )


def chat_message_events(listing: DataFrame, details: DataFrame, with_raw: bool = True) -> DataFrame:
    """One event per non-empty message id; the earliest fetch holding it wins."""
    rows = chat_message_rows(listing, details, with_raw).filter(has_id())
    return first_copy(rows, ["vendor", "id"], ["ingest_time"])


def chat_message_rejects(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Failed chat fetches and messages without an id, as reject rows."""
    failed = failed_fetches(listing, details).select(
        F.lit(CHATS).alias("vendor"), F.lit("chat_listing").alias("origin"),
        F.col("chat_id").alias("line"), F.lit("chat_fetch_failed").alias("reason"),
    )
    no_id = chat_message_rows(listing, details).filter(~has_id()).select(
        F.lit(CHATS).alias("vendor"), F.lit("chat_details").alias("origin"),
        F.col("raw").alias("line"), F.lit("missing_id").alias("reason"),
    )
    return failed.unionByName(no_id)


def updated_chats(listing: DataFrame, details: DataFrame, start, end) -> DataFrame:
    """Chats listed as updated in the closed window, with their whole history.

    For each selected chat, its latest fetch supplies every message, including
    ones created long before the window. Chats without details give no rows.
    """
    updated = iso_to_ts("updated_at")
    selected = listing.filter(updated.between(ts_lit(start), ts_lit(end))).select("id").distinct()
    chosen = details.join(selected, on="id", how="left_semi")
    latest = first_copy(
        chosen.select("id", (-F.unix_micros("fetched_at")).alias("_neg_fetch"), "chat_messages"),
        ["id"], ["_neg_fetch"],
    )
    return latest.select(F.col("id").alias("chat_id"), F.explode("chat_messages").alias("m")).select(
        "chat_id", F.col("m.id").alias("message_id"), iso_to_ts(F.col("m.created_at")).alias("created_at")
    )


def updated_chats_failed(listing: DataFrame, details: DataFrame, start, end) -> DataFrame:
    """Chats selected by the window that have no fetched detail."""
    updated = iso_to_ts("updated_at")
    selected = listing.filter(updated.between(ts_lit(start), ts_lit(end))).select("id").distinct()
    return selected.join(details.select("id"), on="id", how="left_anti").select(F.col("id").alias("chat_id"))
