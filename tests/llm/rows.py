"""Small made-up documents for the tests, odd ones included."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of id, text and optionally language and source."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "a", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls, empty and long texts, repeated rows and extra columns whose names may clash."""
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \t\n", "en", "a"), (4, "word", "en", None),
            (5, "the same text again and again.", "en", "a"), (5, "the same text again and again.", "en", "a"),
            (6, "the same text again and again.", "fr", "b"), (7, "long words here " * 20_000, "en", "a"), (None, "no id", "xx", "a")]
    extra = documents(spark, rows)
    for name in ("size", "row", "u", "kept", "bucket", "label", "scale", "cut", "host", "words"):
        extra = extra.selectExpr("*", f"'x' as {name}")
    return extra
