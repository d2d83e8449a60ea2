"""Exact deduplication by recipes of content-defined chunks.

A text is cut where its content says so (after a sentence or line end, once a chunk is long enough),
and each chunk gets a short identifier. The identifiers are verified against the chunks' SHA-256
digests over the whole corpus; one that stands for two different chunks is replaced by the digest.
Two documents are equal when their ordered lists of identifiers, their recipes, are equal. Only
recipes are shuffled, about a hundredth of the text, so a long document never moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.tables import keep_decided, saved, text_digest, text_of

#: A chunk ends at the first sentence or line end after 512 characters, and at 8,192 at the latest.
CHUNK = r"(?s).{512,8192}?[.!?\n]|.{1,8192}"


def recipes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, row, text_sha256, chunks``: the chunks as ``(id, digest)``, in order."""
    text = text_of(text_column)
    return docs.select(
        F.col(id_column).alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        text_digest(text_column).alias("text_sha256"),
        F.transform(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)),
                    lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"),
    )


def verified_recipes(listed: DataFrame) -> DataFrame:
    """Replace each document's chunks by a list of identifiers that stand for one content each.

    Of n chunks about n² / 2^65 pairs share a 64-bit identifier by chance, some hundreds in 100 TB;
    these identifiers fit in one row and are looked up there.
    """
    contents = listed.select(F.explode("chunks").alias("chunk")).select("chunk.*").distinct()
    shared = contents.groupBy("id").count().where("count > 1").agg(F.collect_list("id").alias("ids"))
    return (
        listed.withColumn("_shared", shared.scalar())
        .withColumn("recipe", F.transform("chunks", lambda c: F.when(
            F.array_contains(F.col("_shared"), c["id"]), c["digest"]).otherwise(F.unhex(F.hex(c["id"])))))
        .drop("_shared", "chunks")
    )


def equal_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents with identical texts; of each group the largest ``doc_id`` stays.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256, row, repeated``.
    Null texts count as empty and all empty texts are equal. Where a table repeats a row, one of the
    rows with the kept id stays. Null ids stay only if the whole group has no id. An empty table
    gives an empty result. A group may hold any share of the rows: it is reduced where its rows lie,
    and only groups of several rows are joined back, which adaptive execution splits.
    """
    listed = saved(recipes(docs, id_column, text_column), "chunk-recipes")
    rows = saved(verified_recipes(listed), "verified-recipes")
    groups = (
        rows.groupBy("recipe").agg(
            F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("size"))
        .where("size > 1")
    )
    alone = F.col("size").isNull()
    return (
        rows.join(groups, "recipe", "left")
        .select(
            "doc_id",
            F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
            F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
            (alone | (F.col("row") == F.col("keep.row"))).alias("kept"),
            "text_sha256",
        )
    )


def drop_equal_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact copies: of equal texts the largest ``doc_id`` stays, once."""
    return keep_decided(docs, saved(equal_documents(docs), "equal-documents"))
