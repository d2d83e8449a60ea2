"""Prepare a training corpus from the table of documents, stage by stage.

Each stage is a function of ``(spark, docs, root)``; its result is stored as Parquet and read again
as the documents of the next. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditspark.llm import exact_dedup, language, mixing, near_duplicates, packing
from auditspark.llm.tables import saved


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents without a known language."""
    return language.keep_known_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dedup.drop_equal_documents(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixing.mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", dissimilar_texts),
    ("mixing sources to target weights", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet`` and return the packed sequences."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
