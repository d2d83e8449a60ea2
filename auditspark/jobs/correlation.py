"""Jobs joining telemetry, activity and reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import CHAT_ACTIVITY, COMPLIANCE_ACCESS, FOLLOW_UP
from ..functions.times import nanos_to_ts
from ..operators.standard import STANDARD_COLUMNS
from ..plans import correlation as c
from ..plans import estimates as est
from ..plans.identity import identity_components as components
from ..plans.library import of_types
from .common import AS_OF, Feeds

ALLOWED_RANGES = ("198.18.7.0/24", "10.0.0.0/8")


def correlate_prompt(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    wanted = F.col("event_type").contains(CHAT_ACTIVITY)
    return c.correlate_prompt(f.table("otel_records"), f.events(audit=False, where=wanted))


def actions_after_costly_call(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    wanted = F.col("event_type").rlike(FOLLOW_UP)
    return c.actions_after_costly_call(f.table("otel_records"), f.events(audit=False, where=wanted))


def new_ips_per_key(spark: SparkSession, root: str) -> DataFrame:
    return c.new_ips_per_key(Feeds(spark, root).events(audit=False, where=of_types(COMPLIANCE_ACCESS)), AS_OF)


def access_outside_allowlist(spark: SparkSession, root: str) -> DataFrame:
    return c.access_outside_allowlist(
        Feeds(spark, root).events(audit=False, where=of_types(COMPLIANCE_ACCESS)), ALLOWED_RANGES)


def enrich_geo(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return c.enrich_geo(f.events().select(*STANDARD_COLUMNS), f.table("ip_ranges"))


def identity_components(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return components(f.table("activity_records"), f.table("audit_records"))


def approx_distinct_ips_daily(spark: SparkSession, root: str) -> DataFrame:
    return est.approx_distinct_ips_daily(Feeds(spark, root).events())


def delivery_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return est.delivery_lag_quantiles(Feeds(spark, root).events())


def user_activity_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per-user hourly anomalies over activity, audit, chat and telemetry events."""
    f = Feeds(spark, root)
    events = f.events(chats=True).select(F.col("user_email"), "vendor", "event_time")
    tele = f.table("otel_records").select(
        F.try_element_at("Attributes", F.lit("user.email")).alias("user_email"),
        F.lit("telemetry").alias("vendor"), nanos_to_ts(F.col("Timestamp")).alias("event_time"))
    return est.user_activity_anomalies(events.unionByName(tele))
