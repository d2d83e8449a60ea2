"""Feed adapters: raw activity and audit records to one event shape.

Every polled feed becomes rows of ``(vendor, id, event_time, ingest_time, raw)``
plus typed columns kept from the record so later queries need not re-parse
JSON. ``raw`` is the record as one compact JSON object, the payload that is
landed and forwarded unchanged.

Feed rules:

* activity (vendor ``anthropic``): id ``id``; time ``created_at``, ISO 8601 with
  an offset, converted to UTC; unreadable text gives a null time.
* audit (vendor ``openai``): id ``id``; time ``effective_at`` in Unix seconds.
  The per-type detail sits under a key named like the type (``api_key.created``);
  the table stores it in a column with the dots as underscores.

Rows without an id cannot be deduplicated or forwarded; ``missing_id`` marks
them so ingest jobs can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import ACTIVITY, AUDIT
from ..functions.times import iso_to_ts, seconds_to_ts
from .dedup import first_copy

AUDIT_BASE_FIELDS = ("id", "effective_at", "type", "actor", "project")


def has_id(c: str = "id") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def missing_id(c: str = "id") -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def activity_payload(records: DataFrame) -> Column:
    """The activity record (every field but ``fetched_at``) as compact JSON."""
    fields = [c for c in records.columns if c != "fetched_at"]
    return F.to_json(F.struct(*[F.col(c) for c in fields]))


def audit_detail_columns(records: DataFrame) -> list[str]:
    return [c for c in records.columns if c not in AUDIT_BASE_FIELDS and c != "fetched_at"]


def dotted_name(column: str) -> Column:
    """The JSON key of a detail column: the row's type when it names this
    column, else the column name with its last underscore read as the dot."""
    head, _, tail = column.rpartition("_")
    fallback = f"{head}.{tail}" if head else column
    return F.when(F.replace(F.col("type"), F.lit("."), F.lit("_")) == F.lit(column), F.col("type")).otherwise(
        F.lit(fallback)
    )


def _json_key(name: Column) -> Column:
    """A JSON-escaped object key, quotes included."""
    return F.regexp_extract(F.to_json(F.struct(name.alias("k"))), r'^\{"k":(.*)\}$', 1)


def audit_payload(records: DataFrame) -> Column:
    """The audit record as compact JSON with detail objects under dotted keys.

    ``effective_at`` stays an integer. Null detail columns are left out.
    """
    base = F.to_json(F.struct(*[F.col(c) for c in AUDIT_BASE_FIELDS if c in records.columns]))
    pieces = [
        F.when(F.col(c).isNotNull(), F.concat(_json_key(dotted_name(c)), F.lit(":"), F.to_json(F.col(c))))
        for c in audit_detail_columns(records)
    ]
    if not pieces:
        return base
    details = F.concat_ws(",", *pieces)
    head = F.regexp_replace(base, r"\}$", "")
    return F.when(details == F.lit(""), base).otherwise(F.concat(head, F.lit(","), details, F.lit("}")))


def activity_rows(records: DataFrame, with_raw: bool = True) -> DataFrame:
    """Every activity record as an event row, copies kept."""
    raw = [activity_payload(records).alias("raw")] if with_raw else []
    return records.select(
        F.lit(ACTIVITY).alias("vendor"),
        F.col("id"),
        iso_to_ts("created_at").alias("event_time"),
        F.col("fetched_at").alias("ingest_time"),
        F.col("type").alias("event_type"),
        *[F.col(c) for c in records.columns if c not in ("id", "fetched_at")],
        *raw,
    )


def audit_rows(records: DataFrame, with_raw: bool = True) -> DataFrame:
    """Every audit record as an event row, copies kept."""
    raw = [audit_payload(records).alias("raw")] if with_raw else []
    return records.select(
        F.lit(AUDIT).alias("vendor"),
        F.col("id"),
        seconds_to_ts("effective_at").alias("event_time"),
        F.col("fetched_at").alias("ingest_time"),
        F.col("type").alias("event_type"),
        *[F.col(c) for c in records.columns if c not in ("id", "fetched_at")],
        *raw,
    )


ACTOR_FIELDS = ("type", "email_address", "user_id", "api_key_id", "ip_address")


def analytic_activity(records: DataFrame) -> DataFrame:
    """The activity columns the queries read, nested fields included.

    Selecting before deduplication lets the scan skip URLs, user agents and
    other payload fields, and keeps the shuffle narrow.
    """
    actor = F.struct(*[F.col(f"actor.{f}").alias(f) for f in ACTOR_FIELDS]).alias("actor")
    keep = [c for c in ("id", "created_at", "type", "organization_id") if c in records.columns]
    extra = [c for c in ("api_key_id", "claude_chat_id", "fetched_at") if c in records.columns]
    return records.select(*keep, actor, *extra)


def analytic_audit(records: DataFrame) -> DataFrame:
    """The audit columns the queries read: the actor, project id and each
    detail object's id (scopes and error texts are left in the scan)."""
    details = []
    for name, dtype in records.dtypes:
        if name in AUDIT_BASE_FIELDS or name == "fetched_at" or not dtype.startswith("struct<"):
            continue
        if "id:" in dtype.split("<", 1)[1]:
            details.append(F.struct(F.col(f"{name}.id").alias("id")).alias(name))
    project = F.struct(F.col("project.id").alias("id")).alias("project")
    return records.select("id", "effective_at", "type", "actor", project, *details, "fetched_at")


def _first_per_id(rows: DataFrame, where: Column | None = None) -> DataFrame:
    """The earliest copy of each id, of all ids or of those with a copy that meets ``where``.

    Copies of an event can differ, so ``where`` picks ids and not rows: every copy of a picked id
    takes part, and the caller filters the result again. Only these copies are shuffled.
    """
    rows = rows.filter(has_id())
    if where is not None:
        rows = rows.join(rows.filter(where).select("id"), on="id", how="left_semi")
    return first_copy(rows, ["vendor", "id"], ["ingest_time"])


def activity_events(records: DataFrame, with_raw: bool = True, where: Column | None = None) -> DataFrame:
    """Activity events, one per non-empty id; the earliest fetch wins.

    Without ``raw``, only the columns the queries read are scanned and shuffled. With ``where``, a
    condition on ``vendor``, ``event_type`` and ``event_time``, only events with a copy that meets it.
    """
    if not with_raw:
        return _first_per_id(activity_rows(analytic_activity(records), with_raw=False), where)
    return _first_per_id(activity_rows(records), where)


def audit_events(records: DataFrame, with_raw: bool = True, where: Column | None = None) -> DataFrame:
    """Audit events, one per non-empty id; the earliest fetch wins. ``where`` as for the activity feed."""
    if not with_raw:
        return _first_per_id(audit_rows(analytic_audit(records), with_raw=False), where)
    return _first_per_id(audit_rows(records), where)


def normalize_feeds(activity_records: DataFrame, audit_records: DataFrame) -> DataFrame:
    """Both polled feeds as ``(vendor, id, event_time, ingest_time, raw)``.

    Rows without an id are dropped; copies are kept (deduplication is separate).
    """
    cols = ["vendor", "id", "event_time", "ingest_time", "raw"]
    return (
        activity_rows(activity_records).filter(has_id()).select(*cols)
        .unionByName(audit_rows(audit_records).filter(has_id()).select(*cols))
    )
