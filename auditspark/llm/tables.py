"""Intermediate tables and shared column expressions of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.session import run_folder

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared checkpoint folder and read it back.

    Later stages then start from files every executor can read: nothing upstream is computed
    twice, and a lost executor costs only its own tasks.
    """
    path = f"{run_folder(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(column: str) -> Column:
    """Number of words of a text column, as a long; null counts as no words."""
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def text_digest(column: str) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8; null counts as empty."""
    return F.sha2(text_of(column), 256)


def keep_decided(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decided`` keeps.

    ``decided`` has ``doc_id, text_sha256, kept`` for every row of ``docs``, and keeps one row of
    those that share both. What goes is a slim table of ids and digests. Rows that a table repeats
    cannot be told apart by it; they are reduced to one in a second step, if there are any. The table
    grows with the corpus, so it is merged and never broadcast.
    """
    per_row = decided.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    key = F.struct("doc_id", "text_sha256").alias("_row")
    goes = saved(per_row.where("not kept").select(key), "rows-to-drop")
    again = saved(per_row.where("kept and rows > 1").select(key), "repeated-rows")
    own = F.struct(F.col("doc_id").alias("doc_id"), text_digest("text").alias("text_sha256"))
    kept = docs.join(goes.hint("merge"), own.eqNullSafe(F.col("_row")), "left_anti")
    if again.isEmpty():
        return kept
    once = docs.join(again.hint("merge"), own.eqNullSafe(F.col("_row")), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(again.hint("merge"), own.eqNullSafe(F.col("_row")), "left_anti").unionByName(once)
