"""Plain-Python statements of some queries, used as brute-force references."""

from __future__ import annotations

import datetime as dt
import hashlib
import json


def truthy(v):
    return bool(v)


def as_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer():
        return repr(v)
    return str(v)


def parse_iso(text):
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except (ValueError, AttributeError, TypeError):
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def time_of(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(v))
    if isinstance(v, str):
        return parse_iso(v)
    return None


def strict_object(line):
    if line is None or not line.strip():
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def manifest(files):
    """files: rows with id, event_type, end_time, last_end_time, listed_at -> earliest per id."""
    best = {}
    for f in files:
        if f["id"] is None:
            continue
        cur = best.get(f["id"])
        if cur is None or f["listed_at"] < cur["listed_at"]:
            best[f["id"]] = f
    return best


def records(lines, files):
    m = manifest(files)
    out = []
    for ln in lines:
        line = ln["line"]
        if line is None or not line.strip():
            continue
        entry = m.get(ln["file_id"])
        if entry is None:
            continue
        rec = strict_object(line)
        if rec is None:
            continue
        out.append((ln, entry, rec))
    return out


def record_id(file_id, rec):
    for k in ("id", "event_id", "message_id"):
        v = rec.get(k)
        if truthy(v):
            return as_text(v), False
    canon = json.dumps(rec, sort_keys=True, separators=(",", ":"), ensure_ascii=True)
    return f"synthetic_{file_id}_{hashlib.sha256(canon.encode('utf-8')).hexdigest()[:32]}", True


def record_time(rec, entry):
    for k in ("created_at", "timestamp", "effective_at", "event_time"):
        v = rec.get(k)
        if truthy(v):
            return time_of(v), k
    for k in ("end_time", "last_end_time"):
        v = entry[k]
        if truthy(v):
            return parse_iso(v), k
    return entry["listed_at"], "listed_at"


def greedy_pack(sizes, cap):
    out, batch, used = [], 0, None
    for s in sizes:
        if used is None:
            used = s
        elif used + s <= cap:
            used += s
        else:
            batch, used = batch + 1, s
        out.append(batch)
    return out


def components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members, key=lambda s: s.encode()) for members in groups.values() for n in members}
