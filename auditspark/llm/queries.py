"""Corpus jobs over the tables under a root folder, as functions of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.llm import (
    exact_dedup, extraction, language, licenses, line_dedup, mixing, near_duplicates, packing, personal_data, quality, secrets,
)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix with source weights 5, 2, 1 takes each document, and its words taken."""
    decided = mixing.mix_decisions(_documents(spark, root))
    return decided.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id that stays of its group of identical texts."""
    return exact_dedup.equal_documents(_documents(spark, root))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of similar documents."""
    return near_duplicates.near_duplicates(_documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language from its text, its declared language and its source."""
    return language.identify(_documents(spark, root))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    return secrets.digest(secrets.scan_secrets(_documents(spark, root)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures, its probability of being good and whether it is kept."""
    return quality.judge_quality(_documents(spark, root))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    return personal_data.digest(personal_data.scan_personal_data(_documents(spark, root)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices quoted in every document."""
    return licenses.scan_licenses(_documents(spark, root))


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's lines before and after those that other documents hold are dropped."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, root))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
