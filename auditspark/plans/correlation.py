"""Joins that correlate telemetry, activity and reference data.

* Interval joins (a call followed by an action within minutes) add a time
  bucket to the equi key: each call is matched against the bucket it falls in
  and the next, so a very active user is split across many join keys instead
  of one.
* Range joins against the address table are turned into equi joins on the
  /16 prefix: each range is listed under every prefix it covers (bounded by
  65,536 prefixes in all, since ranges do not overlap), and Spark picks a
  broadcast or a sort-merge join from the measured sizes.
* Parameters chosen from the data are one-row DataFrames, joined by broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import ACTIVITY, CHAT_ACTIVITY, COMPLIANCE_ACCESS, FOLLOW_UP
from ..functions.ip import cidr_bounds, ipv4_to_long
from ..functions.times import nanos_to_ts, ts_lit
from .detections import attr


def first_prompt(telemetry: DataFrame) -> DataFrame:
    """One row: the prompt id of the earliest ``prompt`` record (ties: smallest id)."""
    prompts = telemetry.filter(attr("event.name") == "prompt").select(
        F.col("Timestamp").alias("ts"), attr("prompt.id").alias("prompt_id")
    ).filter(F.col("prompt_id").isNotNull())
    return prompts.agg(F.min_by("prompt_id", F.struct("ts", "prompt_id")).alias("prompt_id")).filter(
        F.col("prompt_id").isNotNull())


def correlate_prompt(telemetry: DataFrame, events: DataFrame, prompt_id: str | None = None) -> DataFrame:
    """One prompt's telemetry paired with the same user's chat activity events."""
    spark = telemetry.sparkSession
    chosen = (spark.createDataFrame([(prompt_id,)], "prompt_id string") if prompt_id is not None
              else first_prompt(telemetry))
    tele = telemetry.select(
        nanos_to_ts(F.col("Timestamp")).alias("telemetry_time"), F.lower(attr("user.email")).alias("user_email"),
        F.col("Body").alias("body"), attr("prompt.id").alias("prompt_id"),
    ).join(F.broadcast(chosen), on="prompt_id", how="left_semi").filter(F.col("user_email").isNotNull())
    acts = events.filter(
        (F.col("vendor") == ACTIVITY) & F.col("event_type").contains(CHAT_ACTIVITY)
        & F.col("session_email").isNotNull()
    ).select(
        F.lower("session_email").alias("user_email"), F.col("id").alias("event_id"), "event_time", "claude_chat_id"
    )
    return tele.join(acts, on="user_email").select(
        "telemetry_time", "user_email", "body", "event_id", "event_time", "claude_chat_id"
    )


def costly_calls(telemetry: DataFrame, min_cost: float = 1.0) -> DataFrame:
    """Telemetry records whose ``cost.usd`` reads as a number above ``min_cost``."""
    cost = attr("cost.usd").try_cast("double")
    return telemetry.select(
        nanos_to_ts(F.col("Timestamp")).alias("call_time"), F.lower(attr("user.email")).alias("user_email"),
        cost.alias("cost_usd"),
    ).filter(F.col("cost_usd").isNotNull() & ~F.isnan("cost_usd") & (F.col("cost_usd") > min_cost)
             & F.col("user_email").isNotNull())


def actions_after_costly_call(telemetry: DataFrame, events: DataFrame, min_cost: float = 1.0,
                              within: dt.timedelta = dt.timedelta(minutes=5),
                              pattern: str = FOLLOW_UP, first_only: bool = False) -> DataFrame:
    """Pairs of a costly call and the same user's matching activity event with
    ``call_time < event_time <= call_time + within``.

    ``first_only`` keeps, per call, only the earliest following event (ties by
    event id): a forward as-of join, done as a ``min_by`` aggregate per call.
    """
    width = int(within.total_seconds() * 1_000_000)
    calls = costly_calls(telemetry, min_cost)
    calls = calls.withColumn("_b0", F.floor(F.unix_micros("call_time") / F.lit(width)).cast("long")).select(
        "*", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)).alias("_bucket")).drop("_b0")
    acts = events.filter(
        (F.col("vendor") == ACTIVITY) & F.col("event_type").rlike(pattern) & F.col("session_email").isNotNull()
        & F.col("event_time").isNotNull()
    ).select(
        F.lower("session_email").alias("user_email"), F.col("id").alias("event_id"), "event_time", "event_type",
        F.floor(F.unix_micros("event_time") / F.lit(width)).cast("long").alias("_bucket"),
    )
    joined = calls.join(acts, on=["user_email", "_bucket"])
    in_range = (F.col("event_time") > F.col("call_time")) & (
        F.unix_micros("event_time") <= F.unix_micros("call_time") + F.lit(width))
    pairs = joined.filter(in_range).select(
        "call_time", "user_email", "cost_usd", "event_id", "event_time", "event_type"
    )
    if not first_only:
        return pairs
    first = F.min_by(F.struct("event_id", "event_time", "event_type"), F.struct("event_time", "event_id"))
    return pairs.groupBy("call_time", "user_email", "cost_usd").agg(first.alias("_e")).select(
        "call_time", "user_email", "cost_usd", "_e.event_id", "_e.event_time", "_e.event_type")


def new_ips_per_key(events: DataFrame, as_of, recent: dt.timedelta = dt.timedelta(days=1),
                    baseline: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Key and address pairs used recently but not in the preceding baseline.

    One aggregate per pair counts recent and baseline uses, replacing the
    distinct lists and the anti join between them.
    """
    end = ts_lit(as_of)
    split = end - F.expr(f"INTERVAL {int(recent.total_seconds())} SECONDS")
    start = split - F.expr(f"INTERVAL {int(baseline.total_seconds())} SECONDS")
    rows = events.filter(
        (F.col("vendor") == ACTIVITY) & (F.col("event_type") == COMPLIANCE_ACCESS)
        & F.col("actor_api_key_id").isNotNull() & F.col("source_ip").isNotNull()
        & (F.col("event_time") > start) & (F.col("event_time") <= end)
    )
    is_recent = F.col("event_time") > split
    pairs = rows.groupBy(F.col("actor_api_key_id").alias("api_key_id"), "source_ip").agg(
        F.min(F.when(is_recent, F.col("event_time"))).alias("first_seen"),
        F.count_if(is_recent).alias("events"),
        F.count_if(~is_recent).alias("_baseline"),
    )
    return pairs.filter((F.col("events") > 0) & (F.col("_baseline") == 0)).drop("_baseline")


def access_outside_allowlist(events: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """Compliance API access from addresses outside the allowed CIDR ranges.

    IPv6 and unreadable addresses are outside.
    """
    ip = ipv4_to_long(F.col("source_ip"))
    inside = F.lit(False)
    for cidr in allowed:
        lo, hi = cidr_bounds(cidr)
        inside = inside | ip.between(lo, hi)
    rows = events.filter(
        (F.col("vendor") == ACTIVITY) & (F.col("event_type") == COMPLIANCE_ACCESS) & F.col("source_ip").isNotNull()
    )
    return rows.filter(~F.coalesce(inside, F.lit(False))).select(
        F.col("id").alias("event_id"), "event_time", F.col("actor_api_key_id").alias("api_key_id"), "source_ip"
    )


PREFIX_BITS = 16


def ranges_by_prefix(ranges: DataFrame, bits: int = PREFIX_BITS) -> DataFrame:
    """Each address range listed under every /``bits`` prefix it touches."""
    shift = 32 - bits
    return ranges.select(
        "*",
        F.explode(F.sequence(F.shiftright("range_start", shift), F.shiftright("range_end", shift))).alias("_prefix"),
    )


def enrich_geo(events: DataFrame, ranges: DataFrame, bits: int = PREFIX_BITS) -> DataFrame:
    """Location of each event's IPv4 source address; nulls when none matches.

    Addresses that are no IPv4 have no prefix. They get a negative one each, which no range has, so
    that the join spreads them over all tasks.
    """
    shift = 32 - bits
    located = events.filter(F.col("source_ip").isNotNull()).select(
        "vendor", "id", "source_ip", ipv4_to_long(F.col("source_ip")).alias("_ip")
    ).withColumn("_prefix", F.coalesce(F.shiftright("_ip", shift), -1 - F.pmod(F.xxhash64("id"), F.lit(1 << bits))))
    table = ranges_by_prefix(ranges, bits).select(
        "_prefix", "range_start", "range_end", "country_code", "region", "city", "network"
    )
    cond = (
        (located["_prefix"] == table["_prefix"])
        & (located["_ip"] >= table["range_start"]) & (located["_ip"] <= table["range_end"])
    )
    joined = located.join(table, cond, "left")
    return joined.select("vendor", "id", "source_ip", "country_code", "region", "city", "network")
