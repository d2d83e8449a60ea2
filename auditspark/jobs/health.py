"""Jobs for the feed-health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import health as h
from ..plans.library import of_types
from .common import AS_OF, Feeds

MONTH_START = "2026-03-01T00:00:00Z"


def error_alarm(spark: SparkSession, root: str) -> DataFrame:
    return h.error_alarm(Feeds(spark, root).table("feed_runs"))


def stale_alarm(spark: SparkSession, root: str) -> DataFrame:
    return h.stale_alarm(Feeds(spark, root).table("feed_runs"), MONTH_START, AS_OF, minutes=30)


def dead_letter_alarm(spark: SparkSession, root: str) -> DataFrame:
    return h.dead_letter_alarm(Feeds(spark, root).table("queue_depths"))


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    return h.feed_gaps(Feeds(spark, root).events(), AS_OF)


def login_rate_drop(spark: SparkSession, root: str) -> DataFrame:
    return h.login_rate_drop(
        Feeds(spark, root).events(activity=False, where=of_types("login.succeeded")), MONTH_START, AS_OF)
