"""The trie of conversation prefixes, built from sorted shards and a skeleton of splitter paths.

Conversations that begin with the same turns share work when they are tokenized, cached or trained on.
Each distinct beginning is a node of the trie; a node's figures tell how much its subtree saves.

1. A turn becomes a 16-byte token, and a conversation the path of its tokens. Texts never move.
2. Paths are range-partitioned and sorted, so every shard holds one stretch of the trie.
3. The paths at the shards' borders form the skeleton: only nodes on both sides of a border are seen by
   several shards. How deep each border is shared is broadcast, two numbers per shard.
4. A shard walks its paths once with a stack and finishes all other nodes. Of skeleton nodes it gives
   partial sums, and one reduction over these rows, at most two paths per shard, completes them.

Equal paths are ordered by conversation, so a conversation that is repeated by a third of the corpus is
spread over many shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditspark.llm.tables import saved, text_of
from auditspark.session import checkpoint_root

#: Bytes of a turn's token.
TOKEN = 16
FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = "conv_id long, depth int, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: What a shard writes: finished nodes, and partial sums of skeleton nodes, which have ``node``.
SHARD = f"{NODE}, size long, ends string, node binary, parent binary, parent_conv_id long, shard int"
TOP = f"{NODE}, parent_conv_id long, ends_sha256 string, node binary"
#: Nodes that a task gathers before it hands them on.
ROWS = 20_000


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


PARENT, PARENT_ID = (_columns(SHARD).index(name) for name in ("parent", "parent_conv_id"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: each conversation's tokens in order, and the code points of its turns.

    A conversation is one row of about 20 bytes per turn. Turns that share a number are ordered by token.
    """
    role, text = text_of("role"), text_of("text")
    token = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * TOKEN)
    own = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", token.alias("token"), F.length(text).alias("size")).alias("t"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        own = own.unionByName(ids.distinct(), allowMissingColumns=True)
    return own.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.token", "")).alias("path"), F.col("t.size").alias("sizes"))


def _shared_depth(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with in common."""
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + TOKEN] == b[at:at + TOKEN]:
        at += TOKEN
    return at // TOKEN


def _borders(ranged: DataFrame) -> DataFrame:
    """``shard, before, after``: how many turns the paths on both sides of a shard's borders share.

    -1 stands for the first shard's start and the last one's end. There is one row per shard.
    """
    @F.pandas_udf("int")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if x is None or y is None else _shared_depth(x, y) for x, y in zip(a, b)], dtype="int32")

    order = Window.orderBy("shard")
    ends = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "*", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
    return ends.select("shard", shared("previous", "first").alias("before"), shared("last", "next").alias("after"))


def _names(path: bytes, depth: int) -> list[bytes]:
    """Names of the nodes on a path down to ``depth``: digests of the path so far."""
    digest, names = hashlib.blake2b(digest_size=TOKEN), []
    for at in range(depth + 1):
        names.append(digest.digest())
        digest.update(path[at * TOKEN:(at + 1) * TOKEN])
    return names


class _Frame:
    """An open node: sums over its finished children, and the conversations that end at it."""

    __slots__ = ("size", "ends", "lowest", "convs", "children", "leaves", "saved", "waiting", "border")

    def __init__(self, size: int, border: bool) -> None:
        self.size, self.border = size, border
        self.ends: list[int] = []
        self.lowest: int | None = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.waiting: list[list] = []


class _Walk:
    """Walks the sorted paths of one shard and gathers its nodes."""

    def __init__(self, shard: int, before: int, after: int) -> None:
        self.shard, self.before, self.after = shard, before, after
        self.stack: list[_Frame] = []
        self.path, self.rows = b"", []
        self.names: list[bytes] = []

    def add(self, conv_id: int, path: bytes, sizes) -> None:
        if not self.stack:
            self.names = _names(path, max(self.before, 0))
            self.stack.append(_Frame(0, self.before >= 0))
            shared = 0
        else:
            shared = _shared_depth(path, self.path)
        while len(self.stack) > shared + 1:
            self.finish()
        for depth in range(len(self.stack), len(path) // TOKEN + 1):
            self.stack.append(_Frame(int(sizes[depth - 1]), not self.path and depth <= self.before))
        self.stack[-1].ends.append(conv_id)
        self.path = path

    def finish(self) -> None:
        """Close the deepest open node: pass its sums on and settle the children that waited for it."""
        node, depth = self.stack.pop(), len(self.stack)
        parent = self.stack[-1] if self.stack else None
        convs = node.convs + len(node.ends)
        lowest = min([*node.ends[:1], *([] if node.lowest is None else [node.lowest])])
        ends = ",".join(map(str, node.ends))
        if parent is not None:
            parent.convs += convs
            parent.lowest = lowest if parent.lowest is None else min(parent.lowest, lowest)
        if node.border:
            name = self.names[depth]
            for row in node.waiting:
                row[PARENT] = name
            self.rows += node.waiting
            self.rows.append([lowest, depth, convs, node.children, node.leaves, node.saved, node.size, ends, name,
                              self.names[depth - 1] if depth else None, None, self.shard])
            return
        for row in node.waiting:
            row[PARENT_ID] = lowest
        self.rows += node.waiting
        leaves, saved_here = node.leaves or 1, node.saved + (convs - 1) * node.size
        row = [lowest, depth, convs, node.children, leaves, saved_here, node.size, ends, None, None, None, self.shard]
        if parent is None:
            self.rows.append(row)
            return
        parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved_here
        parent.waiting.append(row)

    def end(self) -> None:
        """Close what is open; nodes that the next shard shares are on the skeleton."""
        while len(self.stack) > self.after + 1:
            self.finish()
        if self.stack:
            self.names = _names(self.path, self.after)
        for node in self.stack:
            node.border = True
        while self.stack:
            self.finish()


def _shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, walk = _columns(SHARD), None
    for batch in batches:
        for conv_id, path, sizes, shard, before, after in zip(*(batch[c] for c in batch.columns)):
            walk = walk or _Walk(shard, before, after)
            walk.add(conv_id, bytes(path), sizes)
            if len(walk.rows) >= ROWS:
                yield pd.DataFrame(walk.rows, columns=names, dtype=object)
                walk.rows = []
    if walk is not None:
        walk.end()
        yield pd.DataFrame(walk.rows, columns=names, dtype=object)


def _reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete the skeleton: add up each node's parts, then pass sums from the deepest nodes up."""
    nodes: dict[bytes, dict] = {}
    for batch in batches:
        for row in batch.to_dict("records"):
            node = nodes.setdefault(row["node"], row | {"hash": hashlib.sha256(), "any": False})
            if node["shard"] != row["shard"]:
                for name in FIGURES:
                    node[name] += row[name]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
            if row["ends"]:
                node["hash"].update((("," if node["any"] else "") + row["ends"]).encode())
                node["any"] = True
    for node in sorted(nodes.values(), key=lambda x: -x["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        parent = nodes.get(node["parent"])
        node["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
        node["ends_sha256"] = node["hash"].hexdigest()
    if nodes:
        names = _columns(TOP)
        yield pd.DataFrame([[x[name] for name in names] for x in nodes.values()], columns=names, dtype=object)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns one row per node: ``conv_id``, the smallest conversation that begins so; ``depth``, its
    number of turns; ``parent_conv_id``, the same of the node one turn shorter (null for the root);
    ``n_convs``, the conversations that begin so; ``n_children``; ``n_leaves``, the nodes without
    children in the subtree, itself included; ``saved_tokens``, the code points that the subtree saves if
    every node's last turn is stored once; and ``ends_sha256``, a digest of the conversations that end
    here, in order and joined by commas. That list can be as long as the corpus, so it is only hashed.

    ``conversations`` (``conv_id``) adds conversations that may have no turns; they end at the root. A
    null turn number comes first; null roles and texts count as empty; repeated rows are turns of their
    own; rows without ``conv_id`` belong to no conversation. An empty table gives an empty result.
    """
    spark = turns.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (
        conversation_paths(turns, conversations).repartitionByRange(shards, "path", "conv_id")
        .sortWithinPartitions("path", "conv_id").withColumn("shard", F.spark_partition_id()).checkpoint()
    )
    walked = saved(
        ranged.join(F.broadcast(_borders(ranged)), "shard")
        .select("conv_id", "path", "sizes", "shard", "before", "after").mapInPandas(_shard_nodes, SHARD), "trie-shards")
    skeleton = saved(
        walked.where("node is not null").repartition(1).sortWithinPartitions("shard", "depth")
        .mapInPandas(_reduced, TOP), "trie-skeleton")
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    finished = walked.where("node is null").withColumn("ends_sha256", F.sha2("ends", 256))
    top = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return (
        finished.where("parent is null").select(columns)
        .unionByName(finished.where("parent is not null").join(top, "parent").withColumn("parent_conv_id", F.col("above")).select(columns))
        .unionByName(skeleton.select(columns))
    )
