"""Identity components against union-find; estimates within their error bounds."""

import math

from auditspark.jobs import correlation
from auditspark.plans.identity import connected_components, graph, identity_nodes

from . import pyref


def test_identity_components_match_union_find(spark, sf001):
    a = spark.read.parquet(f"{sf001}/activity_records.parquet")
    o = spark.read.parquet(f"{sf001}/audit_records.parquet")
    node_sets = [r.nodes for r in identity_nodes(a, o).collect()]
    nodes = {n for s in node_sets for n in s}
    edges = [(s[i], s[i + 1]) for s in node_sets for i in range(len(s) - 1)]
    want = pyref.components(edges, nodes)
    got = {r.node: r.component for r in correlation.identity_components(spark, sf001).collect()}
    assert got == want and len(set(want.values())) < len(want)


def test_components_on_a_long_chain(spark):
    # Made-up chain of 40 nodes plus a separate pair.
    names = [f"n{i:03d}" for i in range(40)]
    edges = list(zip(names, names[1:])) + [("x1", "x2")]
    node_sets = spark.createDataFrame([([a, b],) for a, b in edges], "nodes array<string>")
    nodes, e = graph(node_sets)
    got = {r.node: r.component for r in connected_components(nodes, e).collect()}
    assert got == pyref.components(edges, set(names) | {"x1", "x2"})


def test_approx_distinct_within_ten_percent(spark, sf001):
    from auditspark.jobs.common import Feeds
    from pyspark.sql import functions as F

    events = Feeds(spark, sf001).events().filter(F.col("event_time").isNotNull() & F.col("source_ip").isNotNull())
    exact = {(r.vendor, r.day): (r.n, r.e) for r in events.groupBy(
        "vendor", F.to_date("event_time").alias("day")).agg(
        F.count_distinct("source_ip").alias("n"), F.count(F.lit(1)).alias("e")).collect()}
    got = correlation.approx_distinct_ips_daily(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, e = exact[(r.vendor, r.day)]
        assert abs(r.approx_ips - n) <= 0.1 * n and r.events == e


def test_lag_quantiles_within_one_percent_of_rank(spark, sf001):
    from auditspark.jobs.common import Feeds
    from pyspark.sql import functions as F

    events = Feeds(spark, sf001).events().filter(F.col("event_time").isNotNull())
    lags = {}
    for r in events.select("vendor", ((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 1e6)
                           .alias("lag")).collect():
        lags.setdefault(r.vendor, []).append(r.lag)
    for r in correlation.delivery_lag_quantiles(spark, sf001).collect():
        values = sorted(lags[r.vendor])
        n = len(values)
        assert r.events == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values, start=1) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
