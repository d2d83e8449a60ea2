"""Jobs for the security query library, at ``as_of = 2026-04-01T00:00:00Z``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.constants import (
    COMPLIANCE_ACCESS, FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT, KEY_LIFECYCLE_ACTIVITY, KEY_LIFECYCLE_AUDIT,
)
from ..plans import library as q
from .common import AS_OF, Feeds


def _last(days: int):
    return q.trailing("event_time", AS_OF, dt.timedelta(days=days))


def failed_auth(spark: SparkSession, root: str) -> DataFrame:
    wanted = q.typed(FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT) & _last(1)
    return q.failed_auth(Feeds(spark, root).events(where=wanted), AS_OF, hours=24, limit=200)


def api_key_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    wanted = q.typed(KEY_LIFECYCLE_ACTIVITY, KEY_LIFECYCLE_AUDIT) & _last(30)
    return q.api_key_lifecycle(Feeds(spark, root).events(where=wanted), AS_OF, days=30)


def compliance_self_audit(spark: SparkSession, root: str) -> DataFrame:
    wanted = q.of_types(COMPLIANCE_ACCESS) & _last(7)
    return q.compliance_self_audit(Feeds(spark, root).events(audit=False, where=wanted), AS_OF, days=7)


def actor_ip_distribution(spark: SparkSession, root: str) -> DataFrame:
    return q.actor_ip_distribution(Feeds(spark, root).events(where=_last(7)), AS_OF, days=7, limit=100)


def cross_vendor_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return q.cross_vendor_cohorts(Feeds(spark, root).events(where=_last(7)), AS_OF, days=7)
