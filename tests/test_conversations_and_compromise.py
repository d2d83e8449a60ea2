"""Transcripts, leaked secrets, payload fields and the reach of an intruder, against plain Python."""

import datetime as dt
import hashlib
import json
import random

from pyspark.sql import functions as F

from auditspark.functions.constants import FAILED_AUTH
from auditspark.jobs.common import Feeds
from auditspark.jobs.investigation import trace_compromise as trace_job
from auditspark.plans.catalog import catalog_payload_fields
from auditspark.plans import compromise
from auditspark.plans.compromise import trace_compromise
from auditspark.plans.conversations import export_conversations, register_leaked_secrets, written_messages
from auditspark.plans.detections import takeover_candidates


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def values(df):
    return sorted(map(tuple, df.collect()), key=str)


CHATS = ("vendor string, chat_id string, id string, event_time timestamp, role string, chat struct<user: struct<email_address: string>>, "
         "message struct<content: array<struct<type: string, text: string>>, files: array<struct<id: string>>>")
LOGS = "vendor string, conversation_id string, id string, event_time timestamp, role string, user_id string, line string"
# Made up for the test: no real credentials.
CLOUD, REPO = "AKIA" + "Q7" * 8, "ghp_" + "aB3" * 12


def written(spark, text="hi"):
    def chat(chat_id, id, time, role, email, texts, files):
        return ("chats", chat_id, id, time, role, ((email,),), ([("text", t) for t in texts] if texts is not None else None,
                                                                [(f,) for f in files] if files is not None else None))

    chats = spark.createDataFrame([
        chat("c1", "m3", at(2), "user", "Ann@x.org", [text, None, "there\n"], ["gone", "empty", None, "leaky"]),
        chat("c1", "m2", at(2), None, "ann@X.org", None, ["gone", "failed"]),
        chat("c1", "m9", None, "assistant", None, [], None),
        chat("c2", "m1", at(3), "user", "bob@x.org", [f"{CLOUD}{CLOUD}"], ["leaky"])], CHATS)
    logs = spark.createDataFrame([
        ("logs", None, "l1", at(4), "user", "U1", json.dumps({"content": f"key={REPO}, {CLOUD}."})),
        ("logs", None, "l2", at(1), "user", None, json.dumps({"content": [CLOUD + "X"]})),
        ("logs", "k", "l3", at(1), "tool", "U2", json.dumps({"content": 12}))], LOGS)
    files = spark.createDataFrame([
        ("empty", bytearray()), ("failed", None), ("leaky", bytearray(b"\xff\x00" + REPO.encode() + b"\xfe"))],
        "file_id string, content binary")
    return written_messages(chats, logs), files


def test_transcripts_keep_every_message_in_order(spark):
    assert values(export_conversations(*written(spark))) == sorted([
        ("chats", "c1", 3, ["m9", "m2", "m3"], "assistant: \n: \nuser: hi\nthere\n", at(2), at(2), ["ann@x.org"], ["failed", "gone"]),
        ("chats", "c2", 1, ["m1"], f"user: {CLOUD}{CLOUD}", at(3), at(3), ["bob@x.org"], []),
        ("logs", None, 2, ["l2", "l1"], f"user: \nuser: key={REPO}, {CLOUD}.", at(1), at(4), ["U1"], []),
        ("logs", "k", 1, ["l3"], "tool: 12", at(1), at(1), ["U2"], [])], key=str)


def test_leaked_secrets_are_registered_by_digest(spark):
    body = [(1772841600000000000, f"x{CLOUD}", {"user.email": "Eve@x.org"}), (None, f"{CLOUD[:-1]} {REPO[:-1]}", {})]
    telemetry = spark.createDataFrame(body, "Timestamp long, Body string, Attributes map<string,string>")
    got = register_leaked_secrets(*written(spark), telemetry)
    digest = {secret: hashlib.sha256(secret.encode()).hexdigest() for secret in (CLOUD, REPO)}
    assert values(got) == sorted([
        (digest[CLOUD], "cloud_key", at(3), at(7), ["chats", "logs", "telemetry"], ["U1", "bob@x.org", "eve@x.org"]),
        (digest[REPO], "repo_token", at(2), at(4), ["attachment", "logs"], ["U1", "ann@x.org", "bob@x.org"])], key=str)
    assert CLOUD not in str(got.collect())


def test_fields_of_payloads(spark):
    odd = '{ "a/b~" : [1, {"é": null}, [true]], "a": {}, "big": ' + "9" * 5000 + ', "\\ud800": 1.5 }'
    rows = [("v", "t", at(2), odd), ("v", "t", at(1), '{"a":"x"}'), ("v", "t", at(3), '{"a":"y"}'), ("v", None, at(1), "{}")]
    got = catalog_payload_fields(spark.createDataFrame(rows, "vendor string, event_type string, ingest_time timestamp, raw string"))
    once = [("/a~1b~0", "array"), ("/a~1b~0/*", "number"), ("/a~1b~0/*", "object"), ("/a~1b~0/*", "array"), ("/a~1b~0/*/é", "null"),
            ("/a~1b~0/*/*", "boolean"), ("/a", "object"), ("/big", "number"), ("/?", "number")]
    assert values(got) == sorted([("v", "t", *f, 1, at(2), at(2)) for f in once] + [("v", "t", "/a", "string", 2, at(1), at(3))], key=str)


STANDARD = ("vendor string, id string, event_type string, event_time timestamp, user_email string, source_ip string, "
            "actor_api_key_id string, subject_api_key_id string")


def reach(events, start):
    """The earliest time of every entity: events by time, those of equal time until nothing changes."""
    reached = dict(start)
    times = {}
    for event in events:
        if event.event_time and event.event_type not in FAILED_AUTH:
            times.setdefault(event.event_time, []).append(event)
    for time in sorted(times):
        changed = True
        while changed:
            changed = False
            for e in times[time]:
                actors = [f"{kind}:{value}" for kind, value in (
                    ("email", e.user_email and e.user_email.lower()), ("ip", e.source_ip), ("key", e.actor_api_key_id)) if value is not None]
                if any(actor in reached and reached[actor] <= time for actor in actors):
                    for name in actors + ([f"key:{e.subject_api_key_id}"] if e.subject_api_key_id is not None else []):
                        if name not in reached or reached[name] > time:
                            reached[name], changed = time, True
    return reached


def check_reach(got, events, start):
    rows, by_id = got.collect(), {event.id: event for event in events}
    assert {row.entity: row.reached_at for row in rows} == reach(events, start) and len(rows) == len({row.entity for row in rows})
    for row in rows:
        if row.event_id is None:
            assert start[row.entity] == row.reached_at
        else:
            assert by_id[row.event_id].event_time == row.reached_at


def test_an_intruder_moves_forward_in_time_only(spark):
    rng = random.Random(5)
    pick = lambda kind, n: rng.choice([None, *[f"{kind}{i}" for i in range(n)]])
    rows = [("anthropic", f"e{i}", rng.choice(["login", "login", "sso_login_failed"]), rng.choice([None, *[at(1 + i % 9, rng.randrange(24))] * 9]),
             rng.choice(["Ann@x", "ann@X", pick("u", 60)]), pick("ip", 90), pick("k", 40), pick("k", 40)) for i in range(400)]
    chain = [("openai", f"chain{i}", "login", at(20, 0, 30 - i % 2), f"link{i}", f"hop{i // 2}" if i % 2 else f"hop{i // 2 + 1}", None, None) for i in range(8)]
    chain += [("openai", f"join{i}", "login", at(20, 0, 30), f"link{i}", f"hop{i}", None, None) for i in range(8)]
    events = spark.createDataFrame(rows + chain, STANDARD)
    start = {"email:ann@x": at(4, 12), "email:link0": at(20), "email:nobody": at(1)}
    got = trace_compromise(events, spark.createDataFrame(list(start.items()), "entity string, reached_at timestamp"))
    check_reach(got, events.collect(), start)


def test_reach_over_whole_tables(spark, sf001):
    events = Feeds(spark, sf001).events().select(*[field.split()[0] for field in STANDARD.split(", ")], "session_email")
    start = {f"email:{row.user_email}": row.first_flagged for row in takeover_candidates(events).collect()}
    check_reach(trace_job(spark, sf001), events.collect(), start)


def test_reach_without_a_start(spark):
    events = spark.createDataFrame([("openai", "e", "login", at(1), "a", "b", None, None)], STANDARD)
    assert trace_compromise(events, spark.createDataFrame([], "entity string, reached_at timestamp")).where(F.lit(True)).count() == 0


def test_rounds_leave_the_events_where_they_are(spark, capsys):
    events = spark.createDataFrame([("openai", f"e{i}", "login", at(1 + i), "a", f"b{i}", None, None) for i in range(9)], STANDARD)
    fresh = spark.createDataFrame([("email:a", at(5), None)], "entity string, reached_at timestamp, before timestamp")
    actions = compromise._dealt(compromise._actions(events))
    opened = compromise._opened(actions, fresh.hint("merge"))
    assert sorted(row.by for row in opened.collect()) == ["e4", "e5", "e6", "e7", "e8"]
    capsys.readouterr()
    compromise._opened(actions, fresh.hint("merge")).explain()
    plan = capsys.readouterr().out.splitlines()
    actions.unpersist()
    moved = [line for line in plan if "Exchange" in line and "ENSURE_REQUIREMENTS" in line]
    assert any("SortMergeJoin" in line for line in plan) and len(moved) == 1, "\n".join(plan)
