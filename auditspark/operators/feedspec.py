"""Declaring a new feed.

A ``FeedSpec`` names a feed and gives column builders for its id and event
time over the raw record table, plus optional envelope and routing rules over
the parsed payload. ``normalize_with_spec`` then turns the feed's records into
the common event shape, after which deduplication, envelopes and routing
attributes apply unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeedSpec:
    """A feed declared by column expressions.

    * ``id``: record columns to the event id.
    * ``time``: record columns to the event time (a timestamp).
    * ``ingest``: record columns to the ingest time.
    * ``fields``: extra output columns by name.
    * ``attributes``: routing attribute name to ``(JSON path, max characters)``.
    * ``time_text`` / ``event_name``: envelope ``_time`` and ``_event`` from the
      parsed payload; absent means the generic rule.
    """

    vendor: str
    id: Callable[[], Column]
    time: Callable[[], Column]
    ingest: Callable[[], Column] = lambda: F.current_timestamp()
    fields: dict[str, Callable[[], Column]] = field(default_factory=dict)
    attributes: dict[str, tuple[str, int]] = field(default_factory=dict)
    time_text: Callable[[Column], Column] | None = None
    event_name: Callable[[Column], Column] | None = None
    exclude_from_raw: tuple[str, ...] = ()


def normalize_with_spec(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Records of a declared feed as ``(vendor, id, event_time, ingest_time, raw, ...)``."""
    raw_cols = [c for c in records.columns if c not in spec.exclude_from_raw]
    return records.select(
        F.lit(spec.vendor).alias("vendor"),
        spec.id().cast("string").alias("id"),
        spec.time().alias("event_time"),
        spec.ingest().alias("ingest_time"),
        F.to_json(F.struct(*[F.col(c) for c in raw_cols])).alias("raw"),
        *[builder().alias(name) for name, builder in spec.fields.items()],
    )
