"""Removing lines that many documents share, such as menus, disclaimers and boilerplate.

Every line is reduced to a key, its text without outer white space and in lower case, and the key to
a 128-bit hash. Counting the distinct documents of each hash tells which lines repeat; a line over the
threshold stays only in the document with the smallest id. What is dropped comes back to its document
as a list of positions, and the text is reassembled without them.

Copies within a document collapse before the documents of a key are counted, so a line that stands in
a third of all documents is counted in parts. Lines move as hashes; a text moves once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.llm.spans import bind
from auditspark.llm.tables import saved, text_of

SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The key of each line of a text: ASCII letters in lower case, no white space at the ends."""
    lines = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), "\n", -1)
    return F.transform(lines, lambda line: F.btrim(line, F.lit(SPACE)))


def repeated_lines(docs: DataFrame, least_length: int = 10, least_docs: int = 2) -> DataFrame:
    """The lines of ``docs`` that stand in other documents too: ``id, version, at``.

    ``at`` is the line's number from 0. The document with the smallest id keeps its lines and is not
    listed. ``version`` hashes the whole text, which tells rows apart that share an id.
    """
    text = text_of("text")
    lines = (
        docs.select(F.col("doc_id").alias("id"), F.xxhash64(text).alias("version"), F.posexplode(line_keys(text)).alias("at", "key"))
        .where(F.length("key") >= least_length)
        .select("id", "version", "at", F.xxhash64(F.lit(1), "key").alias("a"), F.xxhash64(F.lit(2), "key").alias("b"))
    )
    holders = lines.select("a", "b", "id").distinct()
    shared = saved(
        holders.groupBy("a", "b").agg(F.count("*").alias("docs"), F.min("id").alias("first"))
        .where(F.col("docs") >= least_docs).select("a", "b", "first"), "shared-lines")
    return lines.join(shared, ["a", "b"]).where(~F.col("id").eqNullSafe(F.col("first"))).select("id", "version", "at")


def drop_repeated_lines(docs: DataFrame, least_length: int = 10, least_docs: int = 2) -> DataFrame:
    """Take lines that stand in ``least_docs`` documents or more from all of them but one.

    ``docs`` has ``doc_id, text``. Returns one row per input row: ``doc_id, n_lines`` (before),
    ``n_dropped`` and ``text``, the other lines in order. Keys shorter than ``least_length`` code points
    are never dropped. A null or empty text is one empty line. Rows that share an id are one document:
    their lines don't count as repeated by each other. Rows without an id are one document too, whose
    lines go wherever another document has them. An empty table gives an empty result.
    """
    gone = repeated_lines(docs, least_length, least_docs).groupBy("id", "version").agg(F.collect_list("at").alias("gone"))
    rows = docs.select("doc_id", text_of("text").alias("text")).withColumn("hash", F.xxhash64("text"))

    def rest(found: Column) -> Column:
        at = F.array_except(F.sequence(F.lit(0), F.size(found["lines"]) - 1), found["gone"])
        return F.struct(F.size(found["lines"]).alias("before"), F.size(at).alias("after"),
                        F.array_join(F.transform(at, lambda i: F.get(found["lines"], i)), "\n").alias("text"))

    whole = F.struct(F.size(F.split("text", "\n", -1)).alias("before"), F.size(F.split("text", "\n", -1)).alias("after"), "text")
    split = F.struct(F.split("text", "\n", -1).alias("lines"), "gone")
    return (
        rows.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("version")), "left")
        .select("doc_id", F.when(F.col("gone").isNull(), whole).otherwise(bind(split, rest)).alias("kept"))
        .select("doc_id", F.col("kept.before").cast("long").alias("n_lines"),
                (F.col("kept.before") - F.col("kept.after")).cast("long").alias("n_dropped"), F.col("kept.text").alias("text"))
    )
