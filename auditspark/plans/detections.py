"""Investigation and detection recipes over standard events and telemetry.

Each recipe is one DataFrame plan. Parameters that are chosen from the data
(the busiest user, the earliest prompt) are computed as one-row DataFrames and
joined, never collected to the driver. Counts over a user's trailing time
window are sweeps of +1/-1 points through a running total computed on
balanced range partitions, so a user holding a large share of the events is
spread over many tasks instead of one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import (
    ACCESS_CONFIG, ACTIVITY, ADMIN, AUDIT, CARD, CHATS, COMPLIANCE_ACCESS, FAILED_AUTH_ACTIVITY,
    FAILED_AUTH_AUDIT, KEY_CREATED, POSTURE, SECRET_PREFIXES, SOC_TOPICS,
)
from ..functions.times import epoch_seconds, floor_bin, nanos_to_ts, ts_lit, utc_day
from ..operators.dedup import first_copy
from ..operators.normalize import has_id
from ..operators.positions import neighbours, running_total
from .library import failed_auth, trailing, typed

DAY = dt.timedelta(days=1)


def latest_events(events: DataFrame, vendor: str, n: int = 10) -> DataFrame:
    """The ``n`` newest events of one feed (ties: larger id first)."""
    rows = events.filter((F.col("vendor") == vendor) & F.col("event_time").isNotNull())
    return rows.select("vendor", "id", "event_time", "event_type").orderBy(
        F.col("event_time").desc(), F.col("id").desc()
    ).limit(n)


def newest_events(rows: DataFrame, vendor: str, n: int = 10) -> DataFrame:
    """``latest_events`` of rows that hold copies, of which the earliest fetch counts.

    An event cannot be newer than all its copies, so the newest rows name the candidates, and only
    their copies are compared. If some of these turn out to be older, more rows are looked at.
    """
    own = rows.filter((F.col("vendor") == vendor) & has_id()).select("vendor", "id", "event_time", "ingest_time", "event_type")
    place, wanted = F.struct(F.unix_micros("event_time").alias("at"), "id"), 4 * n
    while True:
        top = own.filter(F.col("event_time").isNotNull()).select(place.alias("p")).orderBy(F.col("p").desc()).limit(wanted).collect()
        events = first_copy(own.filter(F.col("id").isin(list({row.p.id for row in top}))), ["vendor", "id"], ["ingest_time"])
        if len(top) < wanted:
            return latest_events(events, vendor, n)
        last = top[-1].p
        certain = events.filter(place >= F.struct(F.lit(last.at).alias("at"), F.lit(last.id).alias("id")))
        if certain.count() >= n:
            return latest_events(certain, vendor, n)
        wanted *= 4


def api_heartbeat(events: DataFrame, bin_seconds: int = 300, api_key_id: str | None = None) -> DataFrame:
    """Compliance API requests per epoch-aligned bin, optionally for one key."""
    cond = (F.col("vendor") == ACTIVITY) & (F.col("event_type") == COMPLIANCE_ACCESS) & F.col("event_time").isNotNull()
    if api_key_id is not None:
        cond = cond & (F.col("actor_api_key_id") == F.lit(api_key_id))
    return events.filter(cond).groupBy(floor_bin("event_time", bin_seconds).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("request_count")
    )


def time_spine(start, end, step_seconds: int, name: str = "bin_start") -> Column:
    """Bin starts ``start + k * step`` for every bin inside ``[start, end)``."""
    first = ts_lit(start)
    last = ts_lit(end) - F.expr(f"INTERVAL {step_seconds} SECONDS")
    return F.explode(F.sequence(first, last, F.expr(f"INTERVAL {step_seconds} SECONDS"))).alias(name)


def login_silence(events: DataFrame, start, end, bin_seconds: int = 3600,
                  business_hours: tuple[int, int] | None = None, time_zone: str = "UTC") -> DataFrame:
    """Bins in ``[start, end)`` holding no successful audit-platform login.

    With ``business_hours``, such as ``(8, 18)``, only bins that start on a weekday from the first hour
    up to, but not including, the second, in ``time_zone``: nobody logging in at night is no alarm.
    """
    spark = events.sparkSession
    spine = spark.range(1).select(time_spine(start, end, bin_seconds))
    if business_hours:
        local = F.from_utc_timestamp("bin_start", time_zone)
        spine = spine.filter((F.weekday(local) < 5) & (F.hour(local) >= business_hours[0])
                             & (F.hour(local) < business_hours[1]))
    logins = events.filter(
        (F.col("vendor") == AUDIT) & (F.col("event_type") == "login.succeeded") & F.col("event_time").isNotNull()
    ).select(floor_bin("event_time", bin_seconds, epoch_seconds(start)).alias("bin_start")).distinct()
    return spine.join(logins, on="bin_start", how="left_anti")


def keys_created(events: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """API keys created on either platform in the last ``hours``, newest first."""
    rows = events.filter(
        F.col("vendor").isin(ACTIVITY, AUDIT) & F.col("event_type").isin(*KEY_CREATED)
        & trailing("event_time", as_of, dt.timedelta(hours=hours))
    )
    return rows.select(
        "event_time", "vendor", F.col("id").alias("event_id"), "event_type", "actor_type",
        F.col("user_email").alias("actor_email"), "actor_api_key_id",
        F.col("subject_api_key_id").alias("api_key_id"),
    ).orderBy(F.col("event_time").desc())


def failed_login_bursts(events: DataFrame, as_of, lookback: dt.timedelta = dt.timedelta(days=31),
                        bin_seconds: int = 300, threshold: int = 5, types=("sso_login_failed",
                                                                            "magic_link_login_failed",
                                                                            "login.failed"),
                        slide_seconds: int | None = None) -> DataFrame:
    """Failures per bin and email across both platforms above ``threshold``.

    Bins follow each other, or start every ``slide_seconds`` and overlap, which also finds bursts that
    a boundary would cut in two.
    """
    rows = events.filter(
        F.col("vendor").isin(ACTIVITY, AUDIT) & F.col("event_type").isin(*types)
        & trailing("event_time", as_of, lookback)
    )
    return (
        rows.groupBy(F.window("event_time", f"{bin_seconds} seconds", f"{slide_seconds or bin_seconds} seconds"),
                     F.col("session_email").alias("user_email"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .filter(F.col("failures") > threshold)
        .select(F.col("window.start").alias("bin_start"), "user_email", "failures")
    )


def access_config_changes(events: DataFrame, pattern: str = ACCESS_CONFIG) -> DataFrame:
    """Single sign-on and IP allowlist events of both platforms, newest first."""
    rows = events.filter(F.col("vendor").isin(ACTIVITY, AUDIT) & F.col("event_type").rlike(pattern))
    return rows.select("vendor", "id", "event_time", "event_type").orderBy(F.col("event_time").desc_nulls_last())


def dlp_card_numbers(chat_events: DataFrame, pattern: str = CARD) -> DataFrame:
    """User chat messages whose text holds a card-number-shaped sequence."""
    rows = chat_events.filter(
        (F.col("vendor") == CHATS) & (F.col("role") == "user") & F.col("content_text").rlike(pattern)
    )
    return rows.select(
        F.col("id").alias("message_id"), "event_time", "user_email", "organization_id",
        F.col("content_text").alias("content"),
    )


def chat_transcript(chat_events: DataFrame, email: str) -> DataFrame:
    """All chat messages of one user, by email in any case, newest first."""
    rows = chat_events.filter((F.col("vendor") == CHATS) & (F.lower("user_email") == email.lower()))
    return rows.select("id", "event_time", "chat_id", "role", F.col("content_text").alias("content")).orderBy(
        F.col("event_time").desc_nulls_last(), "id")


def telemetry_time(col: str = "Timestamp") -> Column:
    return nanos_to_ts(F.col(col))


def attr(name: str, col: str = "Attributes") -> Column:
    return F.try_element_at(F.col(col), F.lit(name))


def dlp_secrets(telemetry: DataFrame, prefixes=SECRET_PREFIXES) -> DataFrame:
    """Telemetry bodies containing an access-key or token prefix (literal match)."""
    cond = None
    for prefix in prefixes:
        hit = F.col("Body").contains(prefix)
        cond = hit if cond is None else cond | hit
    return telemetry.filter(cond).select(
        telemetry_time().alias("event_time"), attr("user.email").alias("user_email"), F.col("Body").alias("body")
    )


def most_frequent(df: DataFrame, col: str, name: str) -> DataFrame:
    """A one-row DataFrame with the most frequent non-null value of ``col``
    (ties: the smallest value)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.agg(F.min_by(F.col(name), F.struct((-F.col("_n")).alias("n"), F.col(name).alias("v"))).alias(name))
    return best.filter(F.col(name).isNotNull())


def tool_calls(telemetry: DataFrame, email: str | None = None) -> DataFrame:
    """Tool calls an agent ran for one user (by default, the user with the most)."""
    calls = telemetry.filter(attr("event.name") == "tool_call").select(
        telemetry_time().alias("event_time"), attr("user.email").alias("user_email"),
        attr("tool.name").alias("tool_name"), attr("tool.parameters").alias("tool_parameters"),
        attr("tool.outcome").alias("tool_outcome"),
    )
    if email is not None:
        chosen = calls.sparkSession.createDataFrame([(email,)], "user_email string")
    else:
        chosen = most_frequent(calls, "user_email", "user_email")
    return calls.join(F.broadcast(chosen), on="user_email", how="left_semi").drop("user_email")


def file_access_counts(telemetry: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Files the agent touched in the last ``hours``, by user and path."""
    rows = telemetry.select(
        telemetry_time().alias("t"), attr("event.name").alias("name"),
        attr("user.email").alias("user_email"), attr("file.path").alias("file_path"),
    ).filter((F.col("name") == "file_access") & trailing("t", as_of, dt.timedelta(hours=hours)))
    return rows.groupBy("user_email", "file_path").agg(F.count(F.lit(1)).alias("accesses"))


def compliance_setting_changes(events: DataFrame, types=POSTURE) -> DataFrame:
    """Compliance posture changes on the activity feed, newest first."""
    rows = events.filter((F.col("vendor") == ACTIVITY) & F.col("event_type").isin(*types))
    return rows.select(
        "id", "event_time", "event_type", "actor_type", F.col("session_email").alias("actor_email"),
        "actor_api_key_id",
    ).orderBy(F.col("event_time").desc_nulls_last())


def admin_actions_daily(events: DataFrame, as_of, days: int = 7, pattern: str = ADMIN) -> DataFrame:
    """Administrative audit-platform actions per type and UTC day."""
    rows = events.filter(
        (F.col("vendor") == AUDIT) & F.col("event_type").rlike(pattern)
        & trailing("event_time", as_of, dt.timedelta(days=days))
    )
    return rows.groupBy("event_type", utc_day("event_time").alias("day")).agg(F.count(F.lit(1)).alias("actions"))


def chat_volume_spikes(chat_events: DataFrame, bin_seconds: int = 3600, threshold: int = 100) -> DataFrame:
    """Chat users sending more than ``threshold`` messages in one bin, largest first."""
    rows = chat_events.filter(
        (F.col("vendor") == CHATS) & (F.col("role") == "user") & F.col("event_time").isNotNull()
    )
    return (
        rows.groupBy(floor_bin("event_time", bin_seconds).alias("hour"), "user_id")
        .agg(F.count(F.lit(1)).alias("messages"))
        .filter(F.col("messages") > threshold)
        .orderBy(F.col("messages").desc(), F.col("hour"), F.col("user_id"))
    )


def ips_per_key(events: DataFrame) -> DataFrame:
    """Distinct source addresses and requests per API key on compliance API access."""
    rows = events.filter(
        (F.col("vendor") == ACTIVITY) & (F.col("event_type") == COMPLIANCE_ACCESS)
        & F.col("actor_api_key_id").isNotNull()
    )
    return rows.groupBy(F.col("actor_api_key_id").alias("api_key_id")).agg(
        F.count_distinct("source_ip").alias("distinct_ips"), F.count(F.lit(1)).alias("requests")
    )


def matches_presets(presets: Iterable[str]) -> Column:
    """Events of any preset type; a trailing ``*`` stands for any ending."""
    kind = F.col("event_type")
    return reduce(Column.__or__, [
        kind.startswith(preset[:-1]) if preset.endswith("*") else kind == preset for preset in presets])


def answer_soc_question(events: DataFrame, topics: dict | None = None) -> DataFrame:
    """Events answering each security question, by its preset event types.

    Each event is tested against every topic in one projection; an event may
    answer several topics.
    """
    topics = topics or SOC_TOPICS
    flags = [F.when(matches_presets(presets), F.lit(topic)) for topic, presets in topics.items()]
    rows = events.filter(F.col("vendor").isin(ACTIVITY, AUDIT))
    return rows.select(
        F.explode(F.array_compact(F.array(*flags))).alias("topic"), "vendor", "id", "event_time", "event_type"
    )


def _micros(col: str) -> Column:
    return F.unix_micros(F.col(col))


def _sweep(points: DataFrame, user: str = "user_email") -> DataFrame:
    """Running sum of ``delta`` per user over ``(at, kind)``; points sharing a
    time and kind are merged first so the order is total."""
    merged = points.groupBy(user, "at", "kind").agg(F.sum("delta").alias("delta"))
    return running_total(merged, [user], ["at", "kind"], "delta", name="active")


def impossible_travel_candidates(events: DataFrame, window: dt.timedelta = DAY, threshold: int = 3) -> DataFrame:
    """Users with more than ``threshold`` distinct addresses within any ``window``.

    An address counts at time ``t`` when the user used it in ``[t - window, t]``,
    so each use opens an interval ``[s, s + window]``. Uses of one (user,
    address) pair whose intervals overlap merge into an island; a sweep adds
    +1 at each island's start and -1 after its end, and the running sum at an
    island start is the distinct count there (the count only rises at starts).
    Both steps run on balanced range partitions, so a user or address with a
    huge share of the events does not land in one task.
    """
    span = int(window.total_seconds() * 1_000_000)
    rows = events.filter(
        F.col("vendor").isin(ACTIVITY, AUDIT) & F.col("event_time").isNotNull()
        & F.col("session_email").isNotNull() & F.col("source_ip").isNotNull()
    ).select(F.lower("session_email").alias("user_email"), "source_ip", _micros("event_time").alias("t"))
    uses = neighbours(rows.distinct(), ["user_email", "source_ip"], "t")
    starts = uses.filter(F.col("prev").isNull() | (F.col("t") - F.col("prev") > span)).select(
        "user_email", F.col("t").alias("at"), F.lit(0).alias("kind"), F.lit(1).alias("delta"))
    ends = uses.filter(F.col("next").isNull() | (F.col("next") - F.col("t") > span)).select(
        "user_email", (F.col("t") + span).alias("at"), F.lit(1).alias("kind"), F.lit(-1).alias("delta"))
    counted = _sweep(starts.unionByName(ends)).filter((F.col("kind") == 0) & (F.col("active") > threshold))
    return counted.groupBy("user_email").agg(
        F.timestamp_micros(F.min("at")).alias("first_flagged"), F.max("active").cast("long").alias("max_distinct_ips")
    )


def _window_points(rows: DataFrame, span: int) -> DataFrame:
    """Each counted event adds +1 at its time and -1 just after ``time + span``
    (kind 2 sorts after evaluation points, kind 1, at the same instant)."""
    return rows.select("user_email", F.col("t").alias("at"), F.lit(0).alias("kind"), F.lit(1).alias("delta")).unionByName(
        rows.select("user_email", (F.col("t") + span).alias("at"), F.lit(2).alias("kind"), F.lit(-1).alias("delta")))


def takeover_candidates(events: DataFrame, window: dt.timedelta = dt.timedelta(hours=1),
                        min_failures: int = 5) -> DataFrame:
    """Users with at least ``min_failures`` failed authentications within ``window``.

    The count at a failure at ``t`` covers failures in ``[t - window, t]``: a
    balanced sweep of +1 at each failure and -1 after it leaves the window.
    """
    span = int(window.total_seconds() * 1_000_000)
    rows = events.filter(
        typed(FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT) & F.col("event_time").isNotNull()
        & F.col("session_email").isNotNull()
    ).select(F.lower("session_email").alias("user_email"), _micros("event_time").alias("t"))
    counted = _sweep(_window_points(rows, span)).filter((F.col("kind") == 0) & (F.col("active") >= min_failures))
    return counted.groupBy("user_email").agg(
        F.timestamp_micros(F.min("at")).alias("first_flagged"), F.max("active").alias("max_failures")
    )


def dashboard_requests_today(events: DataFrame, day: str) -> DataFrame:
    """Compliance API requests on one UTC day; one row, zero when none."""
    rows = events.filter(
        (F.col("vendor") == ACTIVITY) & (F.col("event_type") == COMPLIANCE_ACCESS)
        & (utc_day("event_time") == F.lit(day).cast("date"))
    )
    return rows.agg(F.count(F.lit(1)).alias("request_count")).select(
        F.lit(day).cast("date").alias("day"), "request_count"
    )


def dashboard_failures_by_day(events: DataFrame) -> DataFrame:
    """Failed authentications per UTC day and type across both platforms."""
    rows = events.filter(typed(FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT) & F.col("event_time").isNotNull())
    return rows.groupBy(utc_day("event_time").alias("day"), "event_type").agg(F.count(F.lit(1)).alias("failures"))


def dashboard_failing_users(events: DataFrame, as_of, hours: int = 24, minimum: int = 5) -> DataFrame:
    """Users with more than ``minimum`` failed authentications in the last ``hours``."""
    groups = failed_auth(events, as_of, hours=hours, limit=None)
    return (
        groups.groupBy("user_email").agg(F.sum("failure_count").alias("failure_count"))
        .filter(F.col("failure_count") > minimum)
    )


LOGIN_SUCCESS_ACTIVITY = ("sso_login_succeeded", "magic_link_login_succeeded", "social_login_succeeded")
LOGIN_SUCCESS_AUDIT = ("login.succeeded",)


def login_after_failures(events: DataFrame, window: dt.timedelta = dt.timedelta(hours=1),
                         min_failures: int = 3) -> DataFrame:
    """Successful logins preceded by at least ``min_failures`` failed
    authentications of the same user (lower-cased email, both platforms) within
    ``window``: a sign that guessing succeeded.

    Failures enter a balanced sweep as +1 and leave after ``window``; each
    success reads the running count at its own time (failures at the same
    instant included).
    """
    span = int(window.total_seconds() * 1_000_000)
    fail = typed(FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT)
    ok = typed(LOGIN_SUCCESS_ACTIVITY, LOGIN_SUCCESS_AUDIT)
    base = events.filter(F.col("event_time").isNotNull() & F.col("session_email").isNotNull()).select(
        F.lower("session_email").alias("user_email"), "vendor", "id", "event_time", "event_type",
        _micros("event_time").alias("t"), fail.alias("_fail"), ok.alias("_ok"))
    failures = base.filter("_fail").select("user_email", "t")
    successes = base.filter("_ok")
    probes = successes.select("user_email", F.col("t").alias("at"), F.lit(1).alias("kind"),
                              F.lit(0).alias("delta")).distinct()
    swept = _sweep(_window_points(failures, span).unionByName(probes)).filter(F.col("kind") == 1)
    joined = successes.join(swept.select("user_email", F.col("at").alias("t"), F.col("active")),
                            on=["user_email", "t"], how="inner")
    return joined.filter(F.col("active") >= min_failures).select(
        "user_email", "vendor", F.col("id").alias("event_id"), "event_time", "event_type",
        F.col("active").cast("long").alias("failures_before"),
    )


def tool_denials_daily(telemetry: DataFrame, outcome: str = "denied") -> DataFrame:
    """Agent tool calls with a given outcome per UTC day, user and tool."""
    rows = telemetry.filter((attr("event.name") == "tool_call") & (attr("tool.outcome") == outcome)).select(
        utc_day(telemetry_time()).alias("day"), F.lower(attr("user.email")).alias("user_email"),
        attr("tool.name").alias("tool_name"),
    )
    return rows.groupBy("day", "user_email", "tool_name").agg(F.count(F.lit(1)).alias("denials"))


def feed_freshness(events: DataFrame, as_of) -> DataFrame:
    """Per feed: newest event time and ingest time up to ``as_of``, and how
    far the newest event lags ``as_of`` in seconds."""
    end = ts_lit(as_of)
    rows = events.filter((F.col("event_time") <= end) & (F.col("ingest_time") <= end))
    newest = rows.groupBy("vendor").agg(F.max("event_time").alias("newest_event"),
                                        F.max("ingest_time").alias("newest_ingest"),
                                        F.count(F.lit(1)).alias("events"))
    lag = (F.unix_micros(end) - F.unix_micros("newest_event")) / F.lit(1_000_000.0)
    return newest.select("vendor", "newest_event", "newest_ingest", "events", lag.alias("lag_seconds"))


KEY_DELETED_ACTIVITY = ("admin_api_key_deleted", "scoped_api_key_deleted")
KEY_DELETED_AUDIT = ("api_key.deleted",)


def key_used_after_deletion(events: DataFrame) -> DataFrame:
    """API keys that still act after their own deletion, per platform.

    A key's deletion time is its earliest deletion event (the subject key of
    the event); a use is any event whose actor is that key at a later time.
    One row per key with uses after deletion: first and last such use and how
    many. The deletions have one row per key, so the join adds no rows, and
    adaptive execution splits the uses of a busy key; they are counted before
    they are shuffled again.
    """
    deleted = events.filter(
        typed(KEY_DELETED_ACTIVITY, KEY_DELETED_AUDIT) & F.col("subject_api_key_id").isNotNull()
        & F.col("event_time").isNotNull()
    ).groupBy("vendor", F.col("subject_api_key_id").alias("api_key_id")).agg(
        F.min("event_time").alias("deleted_at"))
    uses = events.filter(F.col("actor_api_key_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "vendor", F.col("actor_api_key_id").alias("api_key_id"), "event_time")
    after = uses.join(deleted, on=["vendor", "api_key_id"]).filter(F.col("event_time") > F.col("deleted_at"))
    return after.groupBy("vendor", "api_key_id", "deleted_at").agg(
        F.min("event_time").alias("first_use_after"), F.max("event_time").alias("last_use_after"),
        F.count(F.lit(1)).alias("uses_after"))
