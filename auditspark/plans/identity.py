"""Identity matching across platforms as connected components.

Emails, user ids and API keys that appear together in one event are one
person. Nodes are labelled ``kind:value`` (emails lower-cased), edges join the
nodes of each event, and every node takes the smallest label of its component.

Components are found by min-label propagation: each round every node takes the
smallest label among itself and its neighbours, then jumps to its label's own
label, which halves long chains. Edges are deduplicated first, so an identity
seen in millions of events costs one edge per distinct neighbour. Each round's
labels are checkpointed to the shared checkpoint folder, which cuts the
lineage and lets a lost executor recompute from the last round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _node(kind: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{kind}:"), value))


def identity_nodes(activity_records: DataFrame, audit_records: DataFrame) -> DataFrame:
    """Per record, the array of its node labels (nulls removed)."""
    act = activity_records.filter(F.col("id").isNotNull() & (F.col("id") != "")).select(
        F.array_compact(F.array(
            _node("email", F.lower("actor.email_address")), _node("a_user", F.col("actor.user_id")),
        )).alias("nodes")
    )
    session = audit_records.filter(F.col("id").isNotNull() & (F.col("id") != "")).select(
        F.array_compact(F.array(
            _node("email", F.lower("actor.session.user.email")), _node("o_user", F.col("actor.session.user.id")),
        )).alias("nodes")
    )
    key = audit_records.filter(F.col("id").isNotNull() & (F.col("id") != "")).select(
        F.array_compact(F.array(
            _node("o_key", F.col("actor.api_key.id")), _node("o_user", F.col("actor.api_key.user.id")),
            _node("email", F.lower("actor.api_key.user.email")),
        )).alias("nodes")
    )
    return act.unionByName(session).unionByName(key)


def graph(node_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct nodes and distinct undirected edges (both directions)."""
    nodes = node_sets.select(F.explode("nodes").alias("node")).distinct()
    chained = node_sets.filter(F.size("nodes") > 1).select(
        F.posexplode("nodes").alias("i", "a"), F.col("nodes")
    ).filter(F.col("i") + 1 < F.size("nodes")).select(
        "a", F.element_at("nodes", F.col("i").cast("int") + 2).alias("b")
    )
    edges = chained.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        chained.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).distinct()
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` with the smallest node label of each component."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = edges.join(labels, edges["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("label").alias("offer"))
        best = labels.join(offered.groupBy("node").agg(F.min("offer").alias("offer")), on="node", how="left")
        stepped = best.select("node", F.least("label", F.coalesce("offer", "label")).alias("label"))
        parent = stepped.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = stepped.join(parent, stepped["label"] == parent["_p"], "left").select(
            "node", F.least("label", F.coalesce("_pl", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), on="node").filter(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def identity_components(activity_records: DataFrame, audit_records: DataFrame) -> DataFrame:
    nodes, edges = graph(identity_nodes(activity_records, audit_records))
    return connected_components(nodes, edges)

