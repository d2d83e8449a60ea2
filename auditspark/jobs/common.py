"""Shared loading for jobs: raw tables to deduplicated, standard events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ..operators.normalize import activity_events, audit_events
from ..operators.standard import standard_events
from ..sources.chats import chat_message_events
from ..sources.logs import log_events
from ..sources.tables import read_table

AS_OF = "2026-04-01T00:00:00Z"


class Feeds:
    """The raw tables under ``root`` and the events derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def activity(self, raw: bool = True, where: Column | None = None) -> DataFrame:
        return activity_events(self.table("activity_records"), with_raw=raw, where=where)

    def audit(self, raw: bool = True, where: Column | None = None) -> DataFrame:
        return audit_events(self.table("audit_records"), with_raw=raw, where=where)

    def chats(self, raw: bool = True) -> DataFrame:
        return chat_message_events(self.table("chat_listing"), self.table("chat_details"), with_raw=raw)

    def logs(self) -> DataFrame:
        return log_events(self.table("log_lines"), self.table("log_files"))

    def events(self, activity: bool = True, audit: bool = True, chats: bool = False,
               where: Column | None = None) -> DataFrame:
        """Standard events of the chosen feeds, one per feed and id (no raw payloads).

        ``where`` is what the caller looks for in the activity and audit feeds; other events are
        left out before copies are compared. It may let more through than the caller's own filter.
        """
        return standard_events(
            self.activity(raw=False, where=where) if activity else None,
            self.audit(raw=False, where=where) if audit else None,
            self.chats(raw=False) if chats else None,
        )
