"""Time parsing and binning as Spark column expressions.

Feeds carry time as ISO 8601 text with an offset, as Unix seconds (integer or
fractional, sometimes inside JSON text) or as nanoseconds. Everything becomes a
UTC ``timestamp`` at microsecond precision; unreadable input becomes null
rather than failing the job (ANSI mode is on, so the ``try_`` forms are used).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = "2026-04-01T00:00:00Z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """A Python UTC datetime from ISO text (used for query parameters)."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = value.strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    instant = parse_instant(value)
    micros = int(instant.timestamp()) * 1_000_000 + instant.microsecond
    return F.timestamp_micros(F.lit(micros))


def epoch_seconds(value: str | dt.datetime) -> int:
    """Whole Unix seconds of an instant, truncated."""
    instant = parse_instant(value)
    return int(instant.timestamp() // 1)


def iso_to_ts(c) -> Column:
    """ISO 8601 text with offset to a UTC timestamp; null when unreadable."""
    return F.try_to_timestamp(col_of(c))


def seconds_to_ts(c) -> Column:
    """Integer Unix seconds to a timestamp."""
    return F.timestamp_seconds(col_of(c).cast("long"))


def fractional_seconds_to_ts(c) -> Column:
    """Unix seconds (possibly fractional) truncated to whole seconds."""
    return F.timestamp_seconds(F.floor(col_of(c).cast("double")).cast("long"))


def nanos_to_ts(c) -> Column:
    """Nanoseconds since the epoch (number or text) to a microsecond timestamp.

    The division truncates toward zero, as integer division does.
    """
    nanos = col_of(c).try_cast("decimal(20,0)")
    micros = (nanos / F.lit(1000)).cast("long")
    return F.timestamp_micros(micros)


def floor_bin(c, seconds: int, origin_epoch: int = 0) -> Column:
    """Start of the ``seconds``-wide bin holding ``c``, aligned to ``origin``."""
    t = F.unix_micros(col_of(c))
    width = F.lit(seconds * 1_000_000)
    origin = F.lit(origin_epoch * 1_000_000)
    return F.timestamp_micros(origin + F.floor((t - origin) / width).cast("long") * width)


def utc_hour(c) -> Column:
    return F.date_trunc("hour", col_of(c))


def utc_day(c) -> Column:
    return F.to_date(col_of(c))


def iso_z(c) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SSZ`` (whole seconds, UTC)."""
    return F.date_format(col_of(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")
