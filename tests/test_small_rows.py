"""Queries that find little in ordinary tables, on a few made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from auditspark.functions.constants import CHATS
from auditspark.operators.normalize import activity_events
from auditspark.plans import correlation, detections, health, library
from auditspark.sources.chats import updated_chats

AS_OF = "2026-04-01T00:00:00Z"
EVENT = ("vendor string, id string, event_type string, event_time timestamp, session_email string, source_ip string, "
         "actor_api_key_id string")


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def events(spark, rows):
    return spark.createDataFrame([(r[0], f"e{i}", *r[1:]) for i, r in enumerate(rows)], EVENT)


def values(df):
    return sorted(tuple(r) for r in df.collect())


def test_updated_chats_give_the_latest_history(spark):
    listing = spark.createDataFrame(
        [("a", "2026-03-25T10:00:00Z"), ("a", "2026-03-25T11:00:00Z"), ("b", "2026-03-27T00:00:00Z"),
         ("gone", "2026-03-25T10:00:00Z")], "id string, updated_at string")
    message = "array<struct<id string, created_at string>>"
    details = spark.createDataFrame(
        [("a", [("m1", "2026-03-01T00:00:00Z")], at(25, 10)),
         ("a", [("m1", "2026-03-01T00:00:00Z"), ("m2", None)], at(25, 11)), ("b", [("m3", None)], at(27))],
        f"id string, chat_messages {message}, fetched_at timestamp")
    got = updated_chats(listing, details, "2026-03-25T00:00:00Z", "2026-03-26T00:00:00Z").collect()
    assert {(r.chat_id, r.message_id, r.created_at) for r in got} == {("a", "m1", at(1)), ("a", "m2", None)}


def test_new_addresses_of_a_key(spark):
    def use(day, ip, key="k", type="compliance_api_accessed"):
        return ("anthropic", type, at(day, 12), None, ip, key)

    rows = [use(10, "10.0.0.1"), use(31, "10.0.0.1"), use(31, "10.0.0.2"), use(31, "10.0.0.2"), use(9, "10.0.0.3"),
            use(31, "10.0.0.4", None), use(31, "10.0.0.5", type="other")]
    got = correlation.new_ips_per_key(events(spark, rows), AS_OF)
    assert values(got) == [("k", "10.0.0.2", at(31, 12), 2)]


def test_dead_letters_raise_an_alarm(spark):
    rows = [("d", "v", at(1, 0, 1), 0), ("d", "v", at(1, 0, 2), 3), ("d", "v", at(1, 0, 3), None), ("d", "v", at(2), 0)]
    depths = spark.createDataFrame(rows, "deployment string, vendor string, sample_time timestamp, depth long")
    assert values(health.dead_letter_alarm(depths)) == [("d", "v", at(1), 3)]


def test_users_failing_often_in_a_day(spark):
    def failed(email, times, day=31):
        return [("openai", "login.failed", at(day, 1, i), email, "10.0.0.1", None) for i in range(times)]

    rows = events(spark, failed("often@a.example", 6) + failed("seldom@a.example", 5) + failed("old@a.example", 9, 20))
    assert values(detections.dashboard_failing_users(rows, AS_OF)) == [("often@a.example", 6)]


def test_login_after_failures_within_the_hour(spark):
    def row(type, minute, email="A@a.example", hour=5):
        return ("openai", type, at(3, hour, minute), email, None, None)

    rows = [row("login.failed", m) for m in (0, 1, 2)] + [row("login.succeeded", 30), row("login.succeeded", 30, hour=7),
                                                          row("login.succeeded", 30, "b@a.example")]
    got = detections.login_after_failures(events(spark, rows)).collect()
    assert [(r.user_email, r.event_time, r.failures_before) for r in got] == [("a@a.example", at(3, 5, 30), 3)]


def test_users_ranked_by_addresses_list_them(spark):
    rows = [("openai", "x", at(30, i), email, ip, None) for i, (email, ip) in enumerate(
        [("a", "2"), ("a", "1"), ("a", "1"), ("b", "1"), ("b", "2"), ("b", "3"), ("c", "1"), ("c", "1")])]
    got = library.actor_ip_distribution(events(spark, rows), AS_OF, limit=1).collect()
    assert [(r.user_email, r.distinct_ips, r.event_count, r.source_ips) for r in got] == [("b", 3, 3, ["1", "2", "3"])]
    assert [r.user_email for r in library.actor_ip_distribution(events(spark, rows), AS_OF, limit=None).collect()] == ["b", "a"]


def test_a_later_copy_that_matches_does_not_replace_the_first(spark):
    actor = "struct<type string, email_address string, user_id string, api_key_id string, ip_address string>"
    rows = [("1", "2026-03-01T00:00:00Z", "other", None, at(1)), ("1", "2026-03-01T00:00:00Z", "wanted", None, at(2)),
            ("2", "2026-03-01T00:00:00Z", "wanted", None, at(1)), ("3", "2026-03-01T00:00:00Z", "other", None, at(1))]
    records = spark.createDataFrame(rows, f"id string, created_at string, type string, actor {actor}, fetched_at timestamp")
    got = activity_events(records, with_raw=False, where=F.col("event_type") == "wanted")
    assert sorted((r.id, r.event_type) for r in got.collect()) == [("1", "other"), ("2", "wanted")]


def test_addresses_without_a_range_stay_unlocated(spark):
    rows = events(spark, [("openai", "x", at(1), None, ip, None) for ip in ("10.0.0.7", "10.1.0.7", "2001:db8::1", "junk", None)])
    ranges = spark.createDataFrame([(10 << 24, (10 << 24) + 255, "NO", "r", "c", "10.0.0.0/24")],
                                   "range_start long, range_end long, country_code string, region string, city string, network string")
    got = {r.source_ip: r.country_code for r in correlation.enrich_geo(rows, ranges).collect()}
    assert got == {"10.0.0.7": "NO", "10.1.0.7": None, "2001:db8::1": None, "junk": None}


def test_login_silence_in_business_hours(spark):
    logins = events(spark, [("openai", "login.succeeded", at(6, 9, 30), "a@x", None, None)])  # a Friday
    silent = detections.login_silence(logins, "2026-03-06T00:00:00Z", "2026-03-09T00:00:00Z", business_hours=(8, 11))
    assert values(silent) == [(at(6, 8),), (at(6, 10),)]
    east = detections.login_silence(logins, "2026-03-06T00:00:00Z", "2026-03-07T00:00:00Z", business_hours=(8, 10),
                                    time_zone="Asia/Tokyo")
    assert values(east) == [(at(6, 0),)]  # 9 o'clock there; 8 o'clock lies before the first bin


def test_sliding_bins_find_a_burst_across_a_boundary(spark):
    rows = [("openai", "login.failed", at(10, 12, minute), "a@x", None, None) for minute in (3, 4, 4, 5, 5, 6)]
    assert values(detections.failed_login_bursts(events(spark, rows), AS_OF)) == []
    sliding = detections.failed_login_bursts(events(spark, rows), AS_OF, slide_seconds=60)
    assert values(sliding) == [(at(10, 12, 2), "a@x", 6), (at(10, 12, 3), "a@x", 6)]


def test_chat_transcript_by_email(spark):
    rows = spark.createDataFrame(
        [("m1", at(1), "Ann@x", "hi"), ("m2", at(2), "ann@X", "again"), ("m3", at(3), "bob@x", "no"), ("m4", at(4), None, "no")],
        "id string, event_time timestamp, user_email string, content_text string",
    ).withColumns({"vendor": F.lit(CHATS), "chat_id": F.lit("c"), "role": F.lit("user")})
    got = detections.chat_transcript(rows, "ann@x").collect()
    assert [(r.id, r.content) for r in got] == [("m2", "again"), ("m1", "hi")]
