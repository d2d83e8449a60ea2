"""Keep the first copy of each key.

Feeds are delivered at least once: overlapping polls refetch events, and
redelivered rows repeat exactly. ``first_copy`` keeps, per key, the row that is
smallest by the given order columns (then by the rest of the row, so the
choice is deterministic). It is one aggregate with a map-side partial step, so
repeated copies collapse before the shuffle, and a hot key never has to sit in
one sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_copy(df: DataFrame, keys: Sequence[str], order: Sequence[str], copies: str | None = None) -> DataFrame:
    """One row per ``keys``: the copy with the smallest ``order`` values.

    With ``copies``, also a column of that name counting the key's rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in rest if c not in order]
    aggs = [F.min(F.struct(*[F.col(f"`{c}`") for c in ordered])).alias("_first")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    return df.groupBy(*keys).agg(*aggs).select(
        *keys, *[F.col("_first").getField(c).alias(c) for c in rest], *([copies] if copies else [])
    )


def drop_seen(batch: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``seen`` (an anti join)."""
    return batch.join(seen.select(*keys).distinct(), on=list(keys), how="left_anti")
