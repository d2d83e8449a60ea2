"""Conversation-log feed adapter: manifest and JSON-lines files to events.

The manifest lists log files with an event type and end times. Each non-blank
line of a listed file is one record, wrapped as ``{file_id, list_entry,
record}``. Records are loosely typed: the id is the first truthy of ``id``,
``event_id``, ``message_id`` (else a synthetic id hashed from the record), and
the time the first truthy of the record's time fields, then the manifest's end
times, then the listing time.

Bad input is quarantined, never fatal: lines that are not one JSON object are
``malformed``; lines of files missing from the manifest are ``unknown_file``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import LOGS
from ..functions.jsonfn import (
    as_text, canonical_digest, field, is_number, json_string, kind, strict_object, text_field, truthy,
)
from ..functions.times import iso_to_ts, ts_lit
from ..operators.dedup import first_copy

ID_FIELDS = ("id", "event_id", "message_id")
TIME_FIELDS = ("created_at", "timestamp", "effective_at", "event_time")
ENTRY_TIME_FIELDS = ("end_time", "last_end_time")
ENTRY_FIELDS = ("id", "event_type", "end_time", "last_end_time")


def log_manifest(files: DataFrame) -> DataFrame:
    """One manifest entry per file id (the earliest listing); null ids dropped."""
    return first_copy(files.filter(F.col("id").isNotNull()), ["id"], ["listed_at"])


def entry_end(end_time: Column, last_end_time: Column) -> Column:
    """A file's end: ``end_time``, else ``last_end_time`` when that is null."""
    return F.when(end_time.isNotNull(), iso_to_ts(end_time)).otherwise(iso_to_ts(last_end_time))


def select_log_files(files: DataFrame, start, end, event_type: str | None = None) -> DataFrame:
    """Files that ended in ``(start, end]``, or have no end time, as the fetch step picks them."""
    t = entry_end(F.col("end_time"), F.col("last_end_time"))
    rows = files.filter(F.col("id").isNotNull()).withColumn("end_used", t)
    keep = F.col("end_used").isNull() | ((F.col("end_used") > ts_lit(start)) & (F.col("end_used") <= ts_lit(end)))
    if event_type is not None:
        keep = keep & (F.col("event_type") == event_type)
    kept = first_copy(rows.filter(keep).select("id", "listed_at", "event_type", "end_used"), ["id"], ["listed_at"])
    return kept.select("id", "event_type", "end_used", "listed_at")


def _blank(line: Column) -> Column:
    return line.isNull() | (F.trim(line, F.lit(" \t\r\n\f\u000b")) == F.lit(""))


def classified_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every line with its parsed record, manifest entry and a ``status``:
    ``blank``, ``unknown_file``, ``malformed`` or ``ok``."""
    entries = manifest.select(
        F.col("id").alias("file_id"),
        F.struct(*[F.col(c) for c in ENTRY_FIELDS]).alias("entry"),
        F.col("listed_at"),
    )
    joined = lines.join(entries, on="file_id", how="left")
    record = strict_object(F.col("line"))
    status = (
        F.when(_blank(F.col("line")), F.lit("blank"))
        .when(F.col("entry").isNull(), F.lit("unknown_file"))
        .when(F.col("record").isNull(), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    return joined.withColumn("record", record).withColumn("status", status)


def log_line_rejects(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Malformed lines and lines of unknown files as reject rows."""
    rows = classified_lines(lines, manifest).filter(F.col("status").isin("unknown_file", "malformed"))
    return rows.select(
        F.lit(LOGS).alias("vendor"), F.col("file_id").alias("origin"), F.col("line"),
        F.col("status").alias("reason"),
    )


def parsed_records(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines that are records of listed files, with the record as a variant."""
    return classified_lines(lines, manifest).filter(F.col("status") == "ok").drop("status")


def parse_log_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per record: file, line, event type, a few record fields, key count."""
    rows = parsed_records(lines, manifest)
    return rows.select(
        "file_id", "line_no", F.col("entry.event_type").alias("event_type"),
        text_field(F.col("record"), "conversation_id").alias("conversation_id"),
        text_field(F.col("record"), "user_id").alias("user_id"),
        text_field(F.col("record"), "role").alias("role"),
        F.size(F.json_object_keys(F.trim(F.col("line")))).cast("int").alias("key_count"),
    )


def _first_truthy(values: list[tuple[str, Column]]):
    """(name, value) of the first truthy value, as two columns."""
    name = F.lit(None).cast("string")
    chosen = F.lit(None).cast("variant")
    for label, value in reversed(values):
        hit = truthy(value)
        name = F.when(hit, F.lit(label)).otherwise(name)
        chosen = F.when(hit, value).otherwise(chosen)
    return name, chosen


def with_record_id(rows: DataFrame, compat: bool = False) -> DataFrame:
    """Adds ``record_id`` and ``is_synthetic``.

    The id is the first truthy of ``id``, ``event_id``, ``message_id`` as text
    (``compat`` puts ``conversation_id`` before ``message_id``), else
    ``synthetic_{file_id}_{digest}`` with the canonical-JSON digest.
    """
    names = ["id", "event_id", "conversation_id", "message_id"] if compat else list(ID_FIELDS)
    rec = F.col("record")
    _, chosen = _first_truthy([(n, field(rec, n)) for n in names])
    natural = as_text(chosen)
    digest = canonical_digest(F.when(natural.isNull(), F.trim(F.col("line"))))
    synthetic = F.concat(F.lit("synthetic_"), F.col("file_id"), F.lit("_"), digest)
    return rows.withColumn("_natural", natural).withColumn(
        "record_id", F.coalesce(F.col("_natural"), synthetic)
    ).withColumn("is_synthetic", F.col("_natural").isNull()).drop("_natural")


def _time_of(value: Column) -> Column:
    """A JSON time value: numbers are Unix seconds truncated; text is ISO 8601."""
    seconds = F.try_variant_get(value, "$", "double")
    return F.when(is_number(value), F.timestamp_seconds(seconds.cast("long"))).when(
        kind(value) == "STRING", iso_to_ts(as_text(value))
    )


def with_record_time(rows: DataFrame) -> DataFrame:
    """Adds ``event_time`` and ``source`` (the field used)."""
    rec = F.col("record")
    candidates = [(n, field(rec, n)) for n in TIME_FIELDS]
    candidates += [(n, _entry_variant(n)) for n in ENTRY_TIME_FIELDS]
    source, chosen = _first_truthy(candidates)
    return rows.withColumn("_source", source).withColumn("_chosen", chosen).withColumn(
        "_time", F.when(F.col("_source").isNotNull(), _time_of(F.col("_chosen")))).select(
        "*",
        F.coalesce("_time", "listed_at").alias("event_time"),
        F.when(F.col("_time").isNotNull(), F.col("_source")).otherwise("listed_at").alias("source"),
    ).drop("_source", "_chosen", "_time")


def _entry_variant(name: str) -> Column:
    """A manifest text field as a JSON string variant, so it shares the rules."""
    return F.try_parse_json(json_string(F.col(f"entry.{name}")))


def record_rows(lines: DataFrame, manifest: DataFrame, compat: bool = False) -> DataFrame:
    """Every record with id, time and the wrapped raw payload, copies kept."""
    rows = with_record_time(with_record_id(parsed_records(lines, manifest), compat))
    rec = F.col("record")
    raw = F.concat(
        F.lit('{"file_id":'), json_string(F.col("file_id")),
        F.lit(',"list_entry":'), F.to_json(F.col("entry")),
        F.lit(',"record":'), F.trim(F.col("line")), F.lit("}"),
    )
    return rows.select(
        F.lit(LOGS).alias("vendor"),
        F.col("record_id").alias("id"),
        "file_id", "line_no", "event_time", F.col("listed_at").alias("ingest_time"),
        text_field(rec, "conversation_id").alias("conversation_id"),
        text_field(rec, "user_id").alias("user_id"),
        text_field(rec, "role").alias("role"),
        text_field(rec, "content").alias("content"),
        text_field(rec, "model").alias("model"),
        text_field(rec, "workspace_id").alias("workspace_id"),
        F.col("entry.event_type").alias("event_type"),
        F.trim(F.col("line")).alias("line"),
        raw.alias("raw"),
    )


def log_events(lines: DataFrame, files: DataFrame, compat: bool = False) -> DataFrame:
    """One event per resolved id; the earliest (ingest_time, event_time, line) wins."""
    rows = record_rows(lines, log_manifest(files), compat)
    return first_copy(rows, ["vendor", "id"], ["ingest_time", "event_time", "line"])
