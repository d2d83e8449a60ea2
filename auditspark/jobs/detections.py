"""Jobs for the detection recipes and dashboard tiles (as_of 2026-04-01)."""

from __future__ import annotations

import datetime as dt
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import (
    ACCESS_CONFIG, ADMIN, COMPLIANCE_ACCESS, FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT, KEY_CREATED, LOGIN_BURST, POSTURE,
    SOC_TOPICS,
)
from ..operators.normalize import audit_rows
from ..operators.standard import chat_standard
from ..plans import alerts
from ..plans import detections as d
from ..plans.correlation import new_ips_per_key
from ..plans.library import of_types, trailing, typed
from ..session import run_folder
from ..sinks.tables import read_partitioned, write_partitioned
from .common import AS_OF, Feeds

POLLER_KEY = "apikey_01HVR3K8Z2QF7N4MWD9XBTC5PA"


def _failed_auth():
    return typed(FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT)


def _last(days: int):
    return trailing("event_time", AS_OF, dt.timedelta(days=days))


def latest_events(spark: SparkSession, root: str) -> DataFrame:
    records = Feeds(spark, root).table("audit_records").select("id", "effective_at", "type", "fetched_at")
    return d.newest_events(audit_rows(records, with_raw=False), "openai", n=10)


def api_heartbeat(spark: SparkSession, root: str) -> DataFrame:
    return d.api_heartbeat(Feeds(spark, root).events(audit=False, where=of_types(COMPLIANCE_ACCESS)), 300, POLLER_KEY)


def login_silence(spark: SparkSession, root: str) -> DataFrame:
    return d.login_silence(Feeds(spark, root).events(activity=False, where=of_types("login.succeeded")),
                           "2026-03-01T00:00:00Z", AS_OF, 3600)


def keys_created(spark: SparkSession, root: str) -> DataFrame:
    return d.keys_created(Feeds(spark, root).events(where=of_types(*KEY_CREATED) & _last(1)), AS_OF, hours=24)


def failed_login_bursts(spark: SparkSession, root: str) -> DataFrame:
    return d.failed_login_bursts(Feeds(spark, root).events(where=of_types(*LOGIN_BURST)), AS_OF)


def access_config_changes(spark: SparkSession, root: str) -> DataFrame:
    return d.access_config_changes(Feeds(spark, root).events(where=F.col("event_type").rlike(ACCESS_CONFIG)))


def _chat_events(spark, root):
    return chat_standard(Feeds(spark, root).chats(raw=False))


def dlp_card_numbers(spark: SparkSession, root: str) -> DataFrame:
    return d.dlp_card_numbers(_chat_events(spark, root))


def dlp_secrets(spark: SparkSession, root: str) -> DataFrame:
    return d.dlp_secrets(Feeds(spark, root).table("otel_records"))


def tool_calls(spark: SparkSession, root: str) -> DataFrame:
    return d.tool_calls(Feeds(spark, root).table("otel_records"))


def file_access_counts(spark: SparkSession, root: str) -> DataFrame:
    return d.file_access_counts(Feeds(spark, root).table("otel_records"), AS_OF, hours=24)


def compliance_setting_changes(spark: SparkSession, root: str) -> DataFrame:
    return d.compliance_setting_changes(Feeds(spark, root).events(audit=False, where=of_types(*POSTURE)))


def admin_actions_daily(spark: SparkSession, root: str) -> DataFrame:
    wanted = F.col("event_type").rlike(ADMIN) & _last(7)
    return d.admin_actions_daily(Feeds(spark, root).events(activity=False, where=wanted), AS_OF, days=7)


def chat_volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    return d.chat_volume_spikes(_chat_events(spark, root), 3600, 100)


def ips_per_key(spark: SparkSession, root: str) -> DataFrame:
    return d.ips_per_key(Feeds(spark, root).events(audit=False, where=of_types(COMPLIANCE_ACCESS)))


def answer_soc_question(spark: SparkSession, root: str) -> DataFrame:
    wanted = d.matches_presets(chain.from_iterable(SOC_TOPICS.values()))
    return d.answer_soc_question(Feeds(spark, root).events(where=wanted))


def impossible_travel_candidates(spark: SparkSession, root: str) -> DataFrame:
    return d.impossible_travel_candidates(Feeds(spark, root).events())


def takeover_candidates(spark: SparkSession, root: str) -> DataFrame:
    return d.takeover_candidates(Feeds(spark, root).events(where=_failed_auth()))


def dashboard_requests_today(spark: SparkSession, root: str) -> DataFrame:
    wanted = of_types(COMPLIANCE_ACCESS) & _last(1)
    return d.dashboard_requests_today(Feeds(spark, root).events(audit=False, where=wanted), "2026-03-31")


def dashboard_failures_by_day(spark: SparkSession, root: str) -> DataFrame:
    return d.dashboard_failures_by_day(Feeds(spark, root).events(where=_failed_auth()))


def dashboard_failing_users(spark: SparkSession, root: str) -> DataFrame:
    return d.dashboard_failing_users(Feeds(spark, root).events(where=_failed_auth() & _last(1)), AS_OF, hours=24, minimum=5)


def user_transcript(spark: SparkSession, root: str) -> DataFrame:
    logs = Feeds(spark, root).logs()
    chosen = d.most_frequent(logs, "user_id", "user_id")
    rows = logs.join(F.broadcast(chosen), on="user_id", how="left_semi")
    return rows.select("id", "event_time", "role", "content", "model").orderBy(
        F.col("event_time").desc(), F.col("id"))


def login_after_failures(spark: SparkSession, root: str) -> DataFrame:
    wanted = _failed_auth() | typed(d.LOGIN_SUCCESS_ACTIVITY, d.LOGIN_SUCCESS_AUDIT)
    return d.login_after_failures(Feeds(spark, root).events(where=wanted))


def tool_denials_daily(spark: SparkSession, root: str) -> DataFrame:
    return d.tool_denials_daily(Feeds(spark, root).table("otel_records"))


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    cols = ["vendor", "event_time", "ingest_time"]
    events = f.events(chats=True).select(*cols).unionByName(f.logs().select(*cols))
    return d.feed_freshness(events, AS_OF)


def key_used_after_deletion(spark: SparkSession, root: str) -> DataFrame:
    return d.key_used_after_deletion(Feeds(spark, root).events())


def build_alert_queue(spark: SparkSession, root: str) -> DataFrame:
    """The alerts of March 2026 from every rule, stored by rule."""
    start, end = "2026-03-01T00:00:00Z", AS_OF
    f = Feeds(spark, root)
    chats = chat_standard(f.chats(raw=False))
    logins = f.events(activity=False, where=of_types("login.succeeded"))
    queue = alerts.alert_queue({
        "login_burst": (alerts.merged_bursts(f.events(where=of_types(*LOGIN_BURST)), start, end), "user_email", "started_at", "failures"),
        "login_silence": (d.login_silence(logins, start, end, business_hours=(8, 18)), None, "bin_start", 0),
        "chat_spike": (d.chat_volume_spikes(chats), "user_id", "hour", "messages"),
        "new_ip": (new_ips_per_key(f.events(audit=False, where=of_types(COMPLIANCE_ACCESS)), AS_OF), "api_key_id", "first_seen", "events"),
        "card_number": (d.dlp_card_numbers(chats), "user_email", "event_time", 1),
        "secret": (d.dlp_secrets(f.table("otel_records")), "user_email", "event_time", 1),
    })
    path = f"{run_folder(spark, 'alert_queue')}/alerts"
    write_partitioned(queue, path, ["rule"])
    return read_partitioned(spark, path).select("rule", "subject", "alert_time", "hits")
