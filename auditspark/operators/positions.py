"""Exact positions within ordered groups, without one task per group.

``row_number()`` over ``partitionBy(group)`` sends every row of a group to one
task, so a group holding a large share of the data (a burst hour) stalls one
executor. ``ordered_positions`` computes the same numbers in a balanced way:

1. range-partition on (group, order): partitions are evenly sized and sorted,
   and a large group simply spans several consecutive partitions;
2. ``monotonically_increasing_id`` gives each row its partition id and its
   index inside the partition, in sorted order;
3. a small table of (partition, group) -> first index and row count yields,
   by a running sum over partitions, the offset of each partition's slice of a
   group; it has at most partitions + groups rows;
4. position = offset + index - first index + 1.

The range bounds come from sampling, and the tagged rows are used twice (for
the slice table and for the join back), so they are checkpointed once to the
shared checkpoint folder: both uses then see the same partition ids, and the
lineage is cut where a lost executor would otherwise resample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def ordered_positions(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                      name: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in its group's order.

    ``order`` must make rows unique within a group so positions are exact.
    """
    group = list(group)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*(F.col(g) for g in group), *(F.col(o) if isinstance(o, str) else o for o in order)]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    checkpoint_root(df.sparkSession)
    tagged = ranged.withColumn("_pid", F.shiftright(mid, 33)).withColumn(
        "_idx", mid.bitwiseAND(F.lit(_LOW_BITS))).checkpoint()
    slices = tagged.groupBy("_pid", *group).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = tagged.join(offsets, on=["_pid", *group], how="inner")
    return joined.withColumn(name, F.col("_offset") + F.col("_idx") - F.col("_first") + 1).drop(
        "_pid", "_idx", "_first", "_offset")


def _ranged(df: DataFrame, group: list[str], order: list, partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*(F.col(g) for g in group), *(F.col(o) if isinstance(o, str) else o for o in order)]
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint()


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], value: str,
                  name: str = "running", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows up to and including
    each row in its group's order (``order`` must be unique within a group).

    Each range partition sums its own slice of a group; the slices' totals,
    summed over earlier partitions, give each slice's starting offset. A group
    of any size is spread over as many tasks as its rows fill.
    """
    group = list(group)
    ranged = _ranged(df, group, list(order), partitions)
    local = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("_local", F.sum(value).over(local))
    slices = ranged.groupBy("_pid", *group).agg(F.sum(value).alias("_slice"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_pid", *group, F.coalesce(F.sum("_slice").over(earlier), F.lit(0)).alias("_offset"))
    joined = summed.join(offsets, on=["_pid", *group], how="inner")
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def neighbours(df: DataFrame, group: Sequence[str], order_col: str, partitions: int | None = None,
               prev: str = "prev", next_: str = "next") -> DataFrame:
    """Adds the previous and next ``order_col`` value within each group
    (``order_col`` unique within a group), computed per range partition with
    the neighbouring partitions' boundary values filling the edges."""
    group = list(group)
    ranged = _ranged(df, group, [order_col], partitions)
    w = Window.partitionBy("_pid", *group).orderBy(order_col)
    local = ranged.withColumn(prev, F.lag(order_col).over(w)).withColumn(next_, F.lead(order_col).over(w))
    slices = ranged.groupBy("_pid", *group).agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"))
    across = Window.partitionBy(*group).orderBy("_pid")
    edges = slices.select("_pid", *group, F.lag("_hi").over(across).alias("_before"),
                          F.lead("_lo").over(across).alias("_after"))
    joined = local.join(edges, on=["_pid", *group], how="inner")
    return joined.withColumn(prev, F.coalesce(F.col(prev), F.col("_before"))).withColumn(
        next_, F.coalesce(F.col(next_), F.col("_after"))).drop("_pid", "_before", "_after")


def known_before(df: DataFrame, group: Sequence[str], order: Sequence[str], values: dict[str, str],
                 partitions: int | None = None) -> DataFrame:
    """Adds, for each ``new name: column`` of ``values``, the column's latest non-null value among the
    earlier rows of the group (``order`` unique within a group).

    Each range partition looks back within its own slice of a group; what earlier slices knew last is
    carried in by one row per slice.
    """
    group, order = list(group), list(order)
    ranged = _ranged(df, group, order, partitions)
    earlier = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({name: F.last(column, ignorenulls=True).over(earlier) for name, column in values.items()})
    slices = ranged.groupBy("_pid", *group).agg(*[
        F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order))).alias(f"_{name}") for name, column in values.items()])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("_pid", *group, *[F.last(f"_{name}", ignorenulls=True).over(before).alias(f"_{name}") for name in values])
    joined = local.join(carried, on=["_pid", *group])
    return joined.withColumns({name: F.coalesce(name, f"_{name}") for name in values}).drop("_pid", *[f"_{name}" for name in values])
