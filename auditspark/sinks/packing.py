"""Greedy byte packing of messages into HTTP batches.

Within a feed and hour, in publish order, a message joins the current batch if the batch stays within the
cap; otherwise it opens the next batch; a message larger than the cap sits alone.

The rule is sequential, yet an hour is packed by many tasks. Messages are range-partitioned in order, and
a slice of an hour needs to know only how full the batch is that it continues. Its first new batch then
starts somewhere in its first ``cap`` bytes. So each slice lists, for every such start, how many batches
follow and how full the last one is. Going through these lists, one row per slice, gives what each slice
continues, and every slice then numbers its own messages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import HTTP_BATCH_BYTES
from ..operators.positions import _ranged

# Functions here run inside Python workers; ship them by value so workers
# need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICE = "vendor string, hour timestamp, _pid int, ends array<long>, opened array<long>, last array<long>, total long"
_ENTRY = "vendor string, hour timestamp, _pid int, used long, batch_no long"
_PACKED = "vendor string, hour timestamp, message_id string, size long, batch_no long"


def _starts(sizes: np.ndarray, cap: int) -> tuple[list, list, list, int]:
    """For each start of a batch within the first ``cap`` bytes: where its message ends, how many batches
    there are from it on, and the bytes in the last one. Also the slice's total."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    n = len(sizes)
    following = np.maximum(np.searchsorted(ends, ends[:-1] + cap, side="right") - 1, np.arange(n) + 1).tolist()
    opened, last = [0] * (n + 1), [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        after = following[i]
        opened[i] = opened[after] + 1
        last[i] = last[after] if after < n else int(ends[n] - ends[i])
    usable = int(np.count_nonzero(ends[:-1] <= cap))
    return ends[1:usable + 1].tolist(), opened[:usable], last[:usable], int(ends[n])


def _summaries(cap: int):
    def summarize(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [chunk for chunk in chunks if len(chunk)]
        if rows:
            slices = pd.concat(rows).groupby(["vendor", "hour", "_pid"], sort=False)["size"]
            yield pd.DataFrame([(*key, *_starts(sizes.to_numpy(), cap)) for key, sizes in slices], columns=[
                "vendor", "hour", "_pid", "ends", "opened", "last", "total"])

    return summarize


def _entries(cap: int):
    """What each slice of one hour continues: the bytes in the open batch and its number."""
    def follow(slices: pd.DataFrame) -> pd.DataFrame:
        slices = slices.sort_values("_pid")
        used, batch_no, out = cap + 1, -1, []  # a batch that takes nothing more, so the first message opens batch 0
        for ends, opened, last, total in zip(slices["ends"], slices["opened"], slices["last"], slices["total"]):
            out.append((used, batch_no))
            start = int(np.searchsorted(ends, cap - used, side="right"))
            if start == len(ends):
                used += total
            else:
                used, batch_no = int(last[start]), batch_no + int(opened[start])
        return slices[["vendor", "hour", "_pid"]].assign(used=[x[0] for x in out], batch_no=[x[1] for x in out])

    return follow


def _packer(cap: int):
    def pack(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, batch_no, used = None, 0, 0
        for chunk in chunks:
            numbers = []
            for vendor, hour, size, before, number in zip(*(chunk[c] for c in ("vendor", "hour", "size", "used", "batch_no"))):
                if (vendor, hour) != key:
                    key, batch_no, used = (vendor, hour), number, before
                if used + size <= cap:
                    used += size
                else:
                    batch_no, used = batch_no + 1, size
                numbers.append(batch_no)
            yield chunk.drop(columns=["used", "batch_no"]).assign(batch_no=numbers)

    return pack


def pack_by_bytes(messages: DataFrame, cap: int = HTTP_BATCH_BYTES, partitions: int | None = None) -> DataFrame:
    """``(message_id, vendor, hour, batch_no, batch_bytes)`` for messages with
    ``vendor``, ``publish_time``, ``message_id`` and ``data``."""
    rows = messages.select(
        "vendor", F.date_trunc("hour", "publish_time").alias("hour"), "publish_time", "message_id",
        F.coalesce(F.octet_length("data"), F.lit(0)).cast("long").alias("size"),
    )
    order = ["vendor", "hour", "publish_time", "message_id"]
    ranged = _ranged(rows, order[:2], order[2:], partitions)
    slices = ranged.sortWithinPartitions(*order).select("vendor", "hour", "_pid", "size").mapInPandas(_summaries(cap), _SLICE)
    entries = slices.groupBy("vendor", "hour").applyInPandas(_entries(cap), _ENTRY)  # one short row per slice
    packed = (
        ranged.join(F.broadcast(entries), ["vendor", "hour", "_pid"]).sortWithinPartitions(*order)
        .select("vendor", "hour", "message_id", "size", "used", "batch_no").mapInPandas(_packer(cap), _PACKED)
    )
    w = Window.partitionBy("vendor", "hour", "batch_no")
    return packed.select(
        "message_id", "vendor", "hour", "batch_no", F.sum("size").over(w).alias("batch_bytes")
    )
