"""Near-duplicate join: n-gram Jaccard similarity by MinHash banding.

1. Each text becomes its set of five-word shingles. Texts with equal sets form one node.
2. MinHash values of a set are grouped in bands; nodes that share a band are candidates. Band and
   row counts follow from the wanted recall at the threshold.
3. Candidates that hang together form a family. The full shingle sets of a family meet in one task,
   or block by block if the family is large. Weak likeness can chain very many texts into one family;
   then only texts that share a band meet, if that moves less. Either way a pair is a link if its texts
   share a band and their full sets reach the threshold.
4. Verified links give each document its number of links and its class, a connected component.

Pairs are counted where they are verified and never written out, so the output has one row per
document even where thousands of texts resemble each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.components import components
from auditspark.llm.tables import keep_decided, saved, text_digest, text_of

#: Bytes of text hashed at a time, which bounds a task's memory for texts of any length.
BLOCK_BYTES = 1 << 21
#: Shingles and nodes that meet in one verification task.
TASK_SHINGLES, TASK_NODES = 2_000_000, 2_000

_random = np.random.default_rng(20_240_229)
_LETTER = _random.integers(1, 2**63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def band_plan(threshold: float = 0.8, recall: float = 0.999, hashes: int = 256) -> tuple[int, int]:
    """Bands and rows per band that find pairs at ``threshold`` with chance ``recall``.

    Of all plans within ``hashes`` values, the one with most rows per band, since it yields the
    fewest false candidates. A pair shares a band with chance ``threshold ** rows``.
    """
    plans = ((math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)), rows) for rows in range(1, 33))
    return max((plan for plan in plans if plan[0] * plan[1] <= hashes), key=lambda plan: plan[1])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 text, words being separated by ASCII white space."""
    found, at, every = [], 0, np.frombuffer(data, np.uint8)
    powers = inverses = np.ones(0, np.uint64)
    while at < len(every):
        end = min(at + BLOCK_BYTES, len(every))
        while end < len(every) and not _SPACE[every[end - 1]]:
            rest = _SPACE[every[end:end + BLOCK_BYTES]]
            end += int(rest.argmax()) + 1 if rest.any() else len(rest)
        part = every[at:end]
        if len(powers) < len(part) + 1:
            powers, inverses = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(part), x)]), dtype=np.uint64)
                                for x in (_BASE, _INVERSE))
        inside = np.concatenate([[False], ~_SPACE[part], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTER[part] * powers[:len(part)], dtype=np.uint64)])
        starts, ends = edges[::2], edges[1::2]
        found.append(_mixed((sums[ends] - sums[starts]) * inverses[starts]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str, words: int = 5) -> np.ndarray:
    """The sorted set of hashed word n-grams; a shorter text is one shingle, an empty one has none."""
    hashes = word_hashes(text.encode("utf-8", "surrogatepass"))
    width = min(words, len(hashes))
    if not width:
        return hashes
    grams = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        grams = grams * _BASE + hashes[i:i + len(grams)]
    return np.unique(_mixed(grams))


def _set_key(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


class Signer:
    """MinHash bands of a shingle set."""

    def __init__(self, bands: int, rows: int) -> None:
        random = np.random.default_rng(bands * 1000 + rows)
        self.shape = bands, rows
        self.flips = random.integers(0, 2**32, (bands * rows, 1), np.uint32)
        self.factors = random.integers(0, 2**31, (bands * rows, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.weights = random.integers(0, 2**63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, grams: np.ndarray) -> np.ndarray:
        short = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.flips), 2**32 - 1, np.uint32)
        for at in range(0, len(short), 1024):
            np.minimum(least, ((short[at:at + 1024] ^ self.flips) * self.factors).min(axis=1), out=least)
        return _mixed((least.reshape(self.shape) * self.weights).sum(axis=1, dtype=np.uint64)).astype(np.int64)


def signatures(docs: DataFrame, bands: int, rows: int, words: int = 5) -> DataFrame:
    """``doc_id, text_sha256, set_key, shingles, bands`` of each document; a text without words has no bands."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signer = Signer(bands, rows)
        for batch in batches:
            sets = [shingles(text, words) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_sha256": batch["text_sha256"],
                "set_key": [_set_key(s) for s in sets], "shingles": [len(s) for s in sets],
                "bands": [signer.bands(s) if len(s) else [] for s in sets]})

    signed = docs.select(F.col("doc_id").cast("string"), text_digest("text").alias("text_sha256"), text_of("text").alias("text")).mapInPandas(
        sign, "doc_id string, text_sha256 string, set_key binary, shingles long, bands array<long>")
    return signed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def linked(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` reach the Jaccard threshold, as a boolean matrix.

    Only shingles that occur in several sets can be shared, so the others are left out before the
    sets are multiplied as 0/1 matrices, some columns at a time.
    """
    sizes = np.array([len(s) for s in left + right])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, code, count = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    mask = shared[code]
    owner, code = owner[mask], column[code[mask]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    both, width = np.zeros((len(left), len(right)), np.float32), max(64, 4_000_000 // len(sizes))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(code, [start, start + width])
        matrix = np.zeros((len(sizes), width), np.float32)
        matrix[owner[a:b], code[a:b] - start] = 1
        both += matrix[:len(left)] @ matrix[len(left):].T
    either = sizes[:len(left), None] + sizes[None, len(left):] - both
    return both >= threshold * either - 1e-6


def shared_before(left: np.ndarray, right: np.ndarray, band: int | None) -> np.ndarray:
    """Which rows of ``left`` and ``right`` agree in a column before ``band``, or in any, as a boolean matrix."""
    shared = np.zeros((len(left), len(right)), bool)
    for column in range(left.shape[1] if band is None else band):
        shared |= left[:, column, None] == right[None, :, column]
    return shared


def _verify(threshold: float):
    """Links within a task: per node the documents it is linked to, and a node of its local component."""

    def family_links(rows: pd.DataFrame) -> pd.DataFrame:
        here, there = (rows[rows["block"] == rows[side]] for side in ("first", "second"))
        one = rows["first"].iloc[0] == rows["second"].iloc[0]
        if here.empty or there.empty:  # a group of few long texts can leave a block without any
            return pd.DataFrame({"node": [], "links": [], "label": []})
        match = linked(list(here["grams"]), list(there["grams"]), threshold)
        if one:
            np.fill_diagonal(match, False)
        counted, band = match, rows["band"].iloc[0]
        if band and match.any():
            shared = shared_before(np.stack(here["bands"]), np.stack(there["bands"]), band if band > 0 else None)
            if band > 0:  # a pair that shares several bands counts in the first of them
                counted = match & ~shared
            else:
                counted = match = match & shared
        a, b = here["node"].to_numpy(), there["node"].to_numpy()
        label_a, label_b = a.copy(), b.copy()
        while True:  # the lowest node spreads along the links
            new_a = np.minimum(label_a, np.where(match, label_b[None, :], np.iinfo(np.int64).max).min(axis=1))
            new_b = new_a if one else np.minimum(
                label_b, np.where(match, new_a[:, None], np.iinfo(np.int64).max).min(axis=0))
            if (new_a == label_a).all() and (new_b == label_b).all():
                break
            label_a, label_b = new_a, new_b
        out = [pd.DataFrame({"node": a, "links": counted @ there["copies"].to_numpy(), "label": label_a})]
        if not one:
            out.append(pd.DataFrame({"node": b, "links": counted.T @ here["copies"].to_numpy(), "label": label_b}))
        return pd.concat(out)

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["group", "node"])
        found = [family_links(group) for _, group in rows.groupby("group", sort=False) if len(group) > 1]
        found = pd.concat(found) if found else pd.DataFrame({"node": [], "links": [], "label": []})
        return found[found["links"] > 0]

    return verify


def verification_groups(members: DataFrame) -> DataFrame:
    """Put nodes into the groups whose pairs are verified; adds ``group``, ``band`` and ``blocks``.

    ``members`` has ``family, node, shingles, bands``. A group is a family (band -1) or the nodes of a
    family that share a band. One larger than a task is cut into ``blocks``, and a node then moves once
    per block. Of the two ways, each family takes the one that moves fewer shingles. Both give the same
    links: similar pairs that share a band, whatever the size of their family.
    """
    blocks = F.greatest(F.ceil(F.sum("shingles") / TASK_SHINGLES), F.ceil(F.count("*") / TASK_NODES)).cast("int")
    families = saved(members.groupBy("family").agg(blocks.alias("blocks"), F.sum("shingles").alias("size")), "family-sizes")
    banded = members.join(families.where("blocks > 1").select("family"), "family").select(
        "*", F.posexplode("bands").alias("band", "value"))
    buckets = saved(
        banded.groupBy("family", "band", "value")
        .agg(blocks.alias("blocks"), F.sum("shingles").alias("size"), F.count("*").alias("n")).where("n > 1"), "family-bands")
    moved = buckets.groupBy("family").agg(F.sum(F.col("size") * F.col("blocks")).alias("moved"))
    by_band = saved(families.join(moved, "family").where("moved < size * blocks").select("family"), "families-by-band")
    whole = members.join(families.join(by_band, "family", "left_anti").drop("size"), "family").withColumns(
        {"group": F.xxhash64("family"), "band": F.lit(-1)})
    parts = banded.join(buckets.join(by_band, "family").drop("size", "n"), ["family", "band", "value"]).withColumn(
        "group", F.xxhash64("family", "band", "value"))
    return whole.unionByName(parts.drop("value"))


def verified_links(docs: DataFrame, nodes: DataFrame, families: DataFrame, threshold: float, words: int) -> DataFrame:
    """``node, links, label`` of every node that has a link, one row per task that found some.

    ``nodes`` has ``node, doc_id, set_key, shingles, bands, copies``; ``families`` has ``node, label``.
    Every pair of blocks of a large group gets a task. Small groups share tasks.
    """
    labels = families.union(families.select("label", "label").distinct())
    members = saved(labels.withColumnRenamed("label", "family").join(nodes, "node"), "family-members")
    grouped = saved(verification_groups(members).drop("doc_id"), "verification-groups")
    tasks = 1 + (grouped.agg(F.sum("shingles")).first()[0] or 0) // TASK_SHINGLES
    grouped = grouped.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = [shingles(text, words) for text in batch["text"].iloc[at:at + 500]]
                yield pd.DataFrame({"set_key": [_set_key(s) for s in found], "grams": [s.view(np.int64) for s in found]})

    wanted = saved(members.select("doc_id"), "candidate-ids")
    texts = docs.select(F.col("doc_id").alias("id"), text_of("text").alias("text"))
    grams = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")), "left_semi").select("text").mapInPandas(
        sets, "set_key binary, grams array<long>")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        grams.join(grouped, "set_key")
        .select("*", other.alias("other"))
        .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
        .withColumn("task", F.when(F.col("blocks") > 1, -1 - F.abs(F.col("group") % (2**40)))
                    .otherwise(F.pmod("group", F.lit(tasks))))
        .select("task", "first", "second", "group", "band", "bands", "node", "copies", "block", "grams")
        .groupBy("task", "first", "second").applyInPandas(
            lambda rows: _signed(_verify(threshold), rows), "node long, links long, label long")
    )


def _signed(verify, rows: pd.DataFrame) -> pd.DataFrame:
    rows["grams"] = [np.asarray(g, np.int64).view(np.uint64) for g in rows["grams"]]
    return verify(rows).astype("int64")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of ``threshold``.

    Returns one row per input row: ``doc_id, class_id, n_links, class_size, kept, text_sha256``.
    ``n_links`` counts the other documents it is similar to, copies included. A class is a connected
    component of links, named by its smallest ``doc_id``, and that document is kept, once if its row
    repeats. Texts of fewer words are one shingle; null, empty and blank texts have no shingles, no
    links and stay. A null id sorts first. An empty table gives an empty result.
    """
    bands, rows = band_plan(threshold, recall)
    # Stored with their rows, the numbers stay the same however later reads split the files.
    signed = saved(signatures(docs, bands, rows, words).withColumn("row", F.monotonically_increasing_id()), "signatures")
    nodes = saved(
        signed.where("shingles > 0").groupBy("set_key", "shingles", "bands")
        .agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("copies"))
        .select("set_key", "shingles", "bands", "copies", F.col("first.row").alias("node"), F.col("first.doc_id").alias("doc_id")),
        "distinct-sets")
    banded = nodes.select("node", F.posexplode("bands").alias("band", "value")).select(
        "node", F.xxhash64("band", "value").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("lowest"), F.max("node").alias("highest")).where("lowest < highest")
    families = components(banded.join(shared, "bucket").select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    found = saved(verified_links(docs, nodes, families, threshold, words), "verified-links")
    labels = components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classed = saved(
        nodes.select("set_key", "node", "doc_id", "copies").join(links, "node", "left").join(labels, "node", "left")
        .withColumn("label", F.coalesce("label", "node")), "classed-sets")
    classes = classed.groupBy("label").agg(
        F.min(F.struct("doc_id", "node")).alias("first"), F.sum("copies").alias("class_size"))
    known = classed.where("copies > 1 or links > 0").join(classes, "label").select(
        "set_key", F.col("first.doc_id").alias("class_id"), F.col("first.node").alias("stays"), "class_size",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.join(known, "set_key", "left").select(
        "doc_id", F.when(F.col("stays").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("stays") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """The rows of ``docs`` with one document left of each class of near duplicates."""
    return keep_decided(docs, saved(near_duplicates(docs, threshold, words), "near-duplicates"))
