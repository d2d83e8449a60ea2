"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.tables import saved


def _lowest(links: DataFrame, node: str, neighbour: str) -> DataFrame:
    """Each link with the lowest neighbour of its ``node``; minima are formed before the shuffle."""
    return links.join(links.groupBy(node).agg(F.min(neighbour).alias("lowest")), node)


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the lowest node of its component.

    ``links`` has long columns ``a`` and ``b``. Returns ``node, label`` for all linked nodes but the
    lowest ones themselves. Rounds repeat until the links no longer change, about as often as the
    logarithm of the longest chain; each round is stored, so a lost executor never restarts it.
    """
    links = saved(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .where("high > low").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("label"))
        state = now
        both = links.union(links.select("low", "high"))
        large = (
            _lowest(both, "high", "low").where("low > high")
            .select(F.col("low").alias("high"), F.least("lowest", "high").alias("low")).distinct()
        )
        small = _lowest(large, "high", "low").select(F.explode(F.array(
            F.struct(F.col("high").alias("high"), F.col("lowest").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))).alias("link"))
        links = saved(small.select("link.*").where("high > low").distinct(), "links")
