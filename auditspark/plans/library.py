"""The security query library.

Six dashboard queries over the deduplicated events of both platforms:
forwarded volume, failed authentication, API key lifecycle, the log poller's
own compliance API access, users by source addresses and users by platform.
Each takes events and an explicit ``as_of`` so results are reproducible.

All of them filter first, then aggregate with a partial step before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import (
    ACTIVITY, AUDIT, COMPLIANCE_ACCESS, FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT,
    KEY_LIFECYCLE_ACTIVITY, KEY_LIFECYCLE_AUDIT,
)
from ..functions.times import ts_lit, utc_hour


def trailing(col: str, as_of, delta: dt.timedelta):
    """``as_of - delta <= col <= as_of``, both ends closed."""
    end = ts_lit(as_of)
    return F.col(col).between(end - F.expr(f"INTERVAL {int(delta.total_seconds())} SECONDS"), end)


def typed(activity_types, audit_types):
    """Feed-specific type lists: activity types on the activity feed only, and so on."""
    return ((F.col("vendor") == ACTIVITY) & F.col("event_type").isin(*activity_types)) | (
        (F.col("vendor") == AUDIT) & F.col("event_type").isin(*audit_types)
    )


def of_types(*types: str):
    """Events of any of ``types``, whatever the feed."""
    return F.col("event_type").isin(*types)


def select_events(events: DataFrame, as_of, lookback: dt.timedelta, vendors=None, types=None,
                  pattern: str | None = None) -> DataFrame:
    """The filter the queries share: a trailing window ``[as_of - lookback,
    as_of]`` (null times excluded), an optional feed list, an optional type
    list and an optional unanchored, case-sensitive pattern on the type."""
    cond = trailing("event_time", as_of, lookback)
    if vendors:
        cond = cond & F.col("vendor").isin(*vendors)
    if types:
        cond = cond & F.col("event_type").isin(*types)
    if pattern:
        cond = cond & F.col("event_type").rlike(pattern)
    return events.filter(cond)


def failed_auth(events: DataFrame, as_of, hours: int = 24, limit: int | None = 200) -> DataFrame:
    """Failed authentication groups of the last ``hours``, most failures first.

    Groups are (vendor, email, address, type) with the signed-in user's email as
    written; null keys form their own groups. ``distinct_ips`` counts non-null
    addresses within a group, so it is 0 or 1 by construction.
    """
    rows = events.filter(typed(FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT) & trailing("event_time", as_of,
                                                                                  dt.timedelta(hours=hours)))
    grouped = rows.groupBy(
        "vendor", F.col("session_email").alias("user_email"), "source_ip", "event_type"
    ).agg(
        F.count(F.lit(1)).alias("failure_count"),
        F.count_distinct("source_ip").alias("distinct_ips"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    ordered = grouped.orderBy(
        F.col("failure_count").desc(),
        F.col("vendor").asc_nulls_first(), F.col("user_email").asc_nulls_first(),
        F.col("source_ip").asc_nulls_first(), F.col("event_type").asc_nulls_first(),
    )
    return ordered.limit(limit) if limit else ordered


def message_volume(messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Forwarded messages per feed and UTC hour over the last ``days``.

    ``messages`` are normalized message-table events (see ``load_message_log``)
    with one row per message.
    """
    rows = messages.filter(trailing("event_time", as_of, dt.timedelta(days=days)))
    return (
        rows.groupBy("vendor", utc_hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("hour").desc(), F.col("vendor").asc())
    )


def api_key_lifecycle(events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """API key creation, update and deletion events of both platforms, newest first."""
    rows = events.filter(typed(KEY_LIFECYCLE_ACTIVITY, KEY_LIFECYCLE_AUDIT) & trailing("event_time", as_of,
                                                                                     dt.timedelta(days=days)))
    return rows.select(
        "vendor", "event_time", F.col("id").alias("event_id"), "event_type", "actor_type",
        F.col("user_email").alias("actor_email"), F.col("user_id").alias("actor_user_id"),
        F.col("actor_api_key_id"), F.col("subject_api_key_id"), F.col("organization_id"),
    ).orderBy(F.col("event_time").desc(), F.col("vendor"), F.col("event_id"))


def compliance_self_audit(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Compliance API requests per UTC hour with distinct keys and addresses."""
    rows = events.filter(
        (F.col("vendor") == ACTIVITY) & (F.col("event_type") == COMPLIANCE_ACCESS)
        & trailing("event_time", as_of, dt.timedelta(days=days))
    )
    return (
        rows.groupBy(utc_hour("event_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_distinct("actor_api_key_id").alias("distinct_keys"),
            F.count_distinct("source_ip").alias("distinct_ips"),
            F.sort_array(F.collect_set("actor_api_key_id")).alias("api_key_ids"),
        )
        .orderBy(F.col("hour").desc())
    )


def actor_ip_distribution(events: DataFrame, as_of, days: int = 7, limit: int | None = 100) -> DataFrame:
    """Users seen from more than one address, most addresses first.

    Only signed-in users' emails count, as written (case variants differ).
    Users are ranked first, and addresses are listed only for those returned.
    """
    rows = events.filter(
        F.col("vendor").isin(ACTIVITY, AUDIT)
        & trailing("event_time", as_of, dt.timedelta(days=days))
        & F.col("session_email").isNotNull() & F.col("source_ip").isNotNull()
    )
    pairs = rows.groupBy(F.col("session_email").alias("user_email"), "source_ip").agg(
        F.count(F.lit(1)).alias("uses"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    order = (F.col("distinct_ips").desc(), F.col("event_count").desc(), F.col("user_email").asc())
    users = pairs.groupBy("user_email").agg(
        F.count(F.lit(1)).alias("distinct_ips"),
        F.sum("uses").alias("event_count"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    ).filter(F.col("distinct_ips") > 1)
    if limit:
        users = users.orderBy(*order).limit(limit)
    addresses = pairs.join(users.select("user_email"), on="user_email", how="left_semi").groupBy("user_email").agg(
        F.sort_array(F.collect_list("source_ip")).alias("source_ips"))
    return users.join(addresses, on="user_email").orderBy(*order)


def cross_vendor_cohorts(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Lower-cased emails by platform: ``both``, ``anthropic_only`` or ``openai_only``.

    Audit emails include API key owners. One aggregate replaces the distinct
    lists and the full outer join between them.
    """
    rows = events.filter(F.col("vendor").isin(ACTIVITY, AUDIT) & trailing("event_time", as_of,
                                                                          dt.timedelta(days=days)))
    emails = rows.select(
        "vendor",
        F.explode(F.array_compact(F.array(F.lower("session_email"), F.lower("key_owner_email")))).alias("user_email"),
    )
    flags = emails.groupBy("user_email").agg(
        F.max((F.col("vendor") == ACTIVITY).cast("int")).alias("on_activity"),
        F.max((F.col("vendor") == AUDIT).cast("int")).alias("on_audit"),
    )
    cohort = (
        F.when((F.col("on_activity") == 1) & (F.col("on_audit") == 1), F.lit("both"))
        .when(F.col("on_activity") == 1, F.lit("anthropic_only"))
        .otherwise(F.lit("openai_only"))
    )
    return flags.select(cohort.alias("cohort"), "user_email").orderBy("cohort", "user_email")
