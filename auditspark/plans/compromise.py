"""How far an intruder could have come from accounts under attack.

People, addresses and API keys that act together in an event can pass an intruder on, but only forward in
time. The search keeps the earliest time at which each of them is reached. In every round, those that were
reached anew, or earlier than known before, open the events in which they act from then on; an event is
opened once for each of its actors. It ends when a round improves nothing, so the number of rounds is the
number of steps in the longest chain that is needed, not the number of events.

Each round's state is checkpointed to the shared folder, so a lost executor repeats one round at most. The
events are dealt over the tasks by actor once and stay there, so a round moves only what it reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT
from ..session import checkpoint_root
from .library import typed

#: Places over which each actor's events are spread, since a shared address or key may hold a large part of all.
PLACES = 8


def entity(kind: str, value: Column | str) -> Column:
    """``kind:value``, or null without a value."""
    return F.concat(F.lit(f"{kind}:"), value)


def _actions(events: DataFrame) -> DataFrame:
    """Each event once per actor, with everything it reaches. Events that reach nobody else are left out."""
    failed = F.coalesce(typed(FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT), F.lit(False))
    actors = F.array_compact(F.array(
        entity("email", F.lower("user_email")), entity("ip", "source_ip"), entity("key", "actor_api_key_id")))
    reaches = F.array_distinct(F.array_compact(F.array_append("actors", entity("key", "subject_api_key_id"))))
    rows = events.where(F.col("event_time").isNotNull() & ~failed).withColumn("actors", actors).withColumn("reaches", reaches)
    return rows.where(F.size("reaches") > 1).select(
        F.explode("actors").alias("entity"), F.col("event_time").alias("at"), F.col("id").alias("by"), "reaches")


def _dealt(actions: DataFrame) -> DataFrame:
    """``actions`` kept in the order in which rounds look them up."""
    tasks = int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = actions.withColumn("place", F.pmod(F.hash("by"), F.lit(PLACES)))
    kept = placed.repartition(tasks, "entity", "place").sortWithinPartitions("entity", "place").persist()
    kept.count()  # Spark knows how rows are dealt once they are stored
    return kept


def _opened(actions: DataFrame, fresh: DataFrame) -> DataFrame:
    """The actions that ``fresh`` entities open for the first time."""
    everywhere = fresh.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))
    return actions.join(everywhere, ["entity", "place"]).where("at >= reached_at and (before is null or at < before)")


def trace_compromise(events: DataFrame, start: DataFrame) -> DataFrame:
    """Everything reached from ``start`` (``entity, reached_at``), with the earliest time and an event that did it.

    An event reaches its actors and the API key it is about; that key passes on only what it does itself.
    """
    checkpoint_root(events.sparkSession)
    state = start.select(
        "entity", "reached_at", F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("timestamp").alias("before"),
        F.lit(True).alias("fresh")).checkpoint()
    actions = _dealt(_actions(events))
    try:
        while state.where("fresh").limit(1).count():
            opened = _opened(actions, state.where("fresh"))
            offers = opened.select(F.explode("reaches").alias("entity"), "at", "by").groupBy("entity").agg(
                F.min(F.struct("at", "by")).alias("offer"))
            earlier = F.coalesce(F.col("offer.at") < F.col("reached_at"), F.col("reached_at").isNull())
            state = state.join(offers, "entity", "full_outer").select(
                "entity", F.when(earlier, F.col("offer.at")).otherwise(F.col("reached_at")).alias("reached_at"),
                F.when(earlier, F.col("offer.by")).otherwise(F.col("event_id")).alias("event_id"),
                F.col("reached_at").alias("before"), earlier.alias("fresh")).checkpoint()
    finally:
        actions.unpersist()
    return state.select("entity", "reached_at", "event_id")
