"""OTLP flattening, telemetry scrubbing and the message-table loader against plain Python."""

import datetime as dt
import json

from auditspark.jobs import telemetry


def _ts(nanos):
    if nanos is None:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(nanos) // 1000)


def _attrs(items):
    out = {}
    for a in items or []:
        if a.get("key") is not None:
            out[a["key"]] = (a.get("value") or {}).get("stringValue")
    return out


def _bodies(spark, sf001, signal):
    rows = spark.read.parquet(f"{sf001}/otlp_exports.parquet").filter(f"signal = '{signal}'").collect()
    out = []
    for r in rows:
        try:
            out.append((r.object_key, json.loads(r.body)))
        except ValueError:
            continue
    return out


def test_flatten_logs(spark, sf001):
    want = []
    for key, doc in _bodies(spark, sf001, "logs"):
        for rl in doc.get("resourceLogs") or []:
            res = _attrs((rl.get("resource") or {}).get("attributes"))
            for sl in rl.get("scopeLogs") or []:
                for rec in sl.get("logRecords") or []:
                    want.append((key, (sl.get("scope") or {}).get("name"), _ts(rec.get("timeUnixNano")),
                                 (rec.get("body") or {}).get("stringValue"),
                                 tuple(sorted(_attrs(rec.get("attributes")).items())), tuple(sorted(res.items()))))
    got = [(r.object_key, r.scope_name, r.event_time, r.body, tuple(sorted(r.attributes.items())),
            tuple(sorted(r.resource.items()))) for r in telemetry.flatten_otlp_logs(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and want


def test_flatten_metrics(spark, sf001):
    want = []
    for key, doc in _bodies(spark, sf001, "metrics"):
        for rm in doc.get("resourceMetrics") or []:
            res = _attrs((rm.get("resource") or {}).get("attributes"))
            for sm in rm.get("scopeMetrics") or []:
                for m in sm.get("metrics") or []:
                    for kind in ("sum", "gauge"):
                        for p in (m.get(kind) or {}).get("dataPoints") or []:
                            value = p["asDouble"] if p.get("asDouble") is not None else (
                                float(p["asInt"]) if p.get("asInt") is not None else None)
                            want.append((key, m.get("name"), m.get("unit"), kind, _ts(p.get("timeUnixNano")), value,
                                         tuple(sorted(_attrs(p.get("attributes")).items())),
                                         tuple(sorted(res.items()))))
    got = [(r.object_key, r.metric_name, r.unit, r.kind, r.point_time, r.value,
            tuple(sorted(r.attributes.items())), tuple(sorted(r.resource.items())))
           for r in telemetry.flatten_otlp_metrics(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and want


def test_scrub_and_tag_laws(spark, sf001):
    scrubbed = telemetry.scrub_telemetry_attributes(spark, sf001).collect()
    assert all(r.attributes is None or not ({"http.request.header.authorization",
                                             "http.request.header.proxy_authorization"} & set(r.attributes))
               for r in scrubbed)
    tagged = telemetry.tag_telemetry_resource(spark, sf001).collect()
    assert all(r.resource["_vendor"] == "anthropic" and r.resource["_product"] == "claude_cowork" for r in tagged)


def test_token_usage_daily(spark, sf001):
    want = {}
    for key, doc in _bodies(spark, sf001, "metrics"):
        for rm in doc.get("resourceMetrics") or []:
            res = _attrs((rm.get("resource") or {}).get("attributes"))
            email = res.get("user.email")
            email = email.lower() if email is not None else None
            for sm in rm.get("scopeMetrics") or []:
                for m in sm.get("metrics") or []:
                    if m.get("name") != "agent.token.usage":
                        continue
                    for kind in ("sum", "gauge"):
                        for p in (m.get(kind) or {}).get("dataPoints") or []:
                            a = _attrs(p.get("attributes"))
                            t = _ts(p.get("timeUnixNano"))
                            g = (t.date() if t else None, email, a.get("model"), a.get("type"))
                            v = p["asDouble"] if p.get("asDouble") is not None else (
                                float(p["asInt"]) if p.get("asInt") is not None else None)
                            tokens, points = want.get(g, (0.0, 0))
                            want[g] = (tokens + (v or 0.0), points + 1)
    got = {(r.day, r.user_email, r.model, r.token_type): (r.tokens, r.points)
           for r in telemetry.token_usage_daily(spark, sf001).collect()}
    assert got == want and want
