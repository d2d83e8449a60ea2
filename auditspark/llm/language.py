"""Language identification by Bayesian evidence fusion.

For each document and language the logarithms of four kinds of evidence are added:

* the likelihood of the text, from letter trigrams of a bounded sample of labelled documents;
* the declared markup language, right with a given chance;
* the country suffix of the address;
* the prior of the host, estimated from all its documents and smoothed towards its parent domain,
  which is smoothed towards the whole corpus.

Host priors come from grouped sums of the text posteriors, reduced before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditspark.llm.tables import saved, text_digest, text_of

#: Languages by the country suffixes of addresses that speak for them. Countries without one main language are left out.
SUFFIXES = {
    "bg": ["bg"], "cs": ["cz"], "da": ["dk"], "de": ["at", "de"], "el": ["gr"], "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe", "uy", "ve"], "fa": ["ir"], "fi": ["fi"], "fr": ["fr"], "he": ["il"], "hu": ["hu"],
    "id": ["id"], "it": ["it"], "ja": ["jp"], "ko": ["kr"], "nl": ["nl"], "pl": ["pl"], "pt": ["br", "pt"], "ro": ["ro"],
    "ru": ["ru"], "sk": ["sk"], "sv": ["se"], "th": ["th"], "tr": ["tr"], "uk": ["ua"], "vi": ["vn"], "zh": ["cn", "tw"],
}
#: A language is learned if at least this share of the declared documents names it, so there are at most 500.
LEAST_SHARE = 0.002
#: Trigrams fall into this many buckets.
BUCKETS = 1 << 16
#: Neighbouring trigrams overlap, so their evidence counts for less than that of independent ones.
TEXT_WEIGHT = 0.3
#: Bytes of text scored at a time, which bounds a task's memory for texts of any length.
BLOCK_BYTES = 1 << 20

_CLASS = np.full(256, 32, np.uint64)
_CLASS[97:123] = np.arange(97, 123)
_CLASS[128:] = np.arange(128, 256)


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the byte trigrams of a lower-cased text, by block; runs without letters are left out."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, len(data), BLOCK_BYTES):
        codes = _CLASS[data[max(0, at - 2):at + BLOCK_BYTES]]
        joined = (codes[:-2] << np.uint64(16)) | (codes[1:-1] << np.uint64(8)) | codes[2:]
        joined = joined[joined != 0x202020]
        yield ((joined * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def language_code(declared: str) -> Column:
    """The language of a declaration such as ``en``, ``EN`` or ``en-US``; null without one."""
    return F.nullif(F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1)), F.lit(""))


def declared_languages(docs: DataFrame, languages: Sequence[str] | None = None) -> list[str]:
    """The languages, out of ``languages`` if given, that enough of the documents declare, in alphabetical order."""
    counts = docs.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n"))
    if languages is None:
        total = counts.agg(F.sum("n")).scalar()
        counts = counts.where(F.col("n") >= LEAST_SHARE * total)
    else:
        counts = counts.where(F.col("lang").isin(list(languages)))
    return sorted(row.lang for row in counts.collect())


def train(docs: DataFrame, languages: Sequence[str], per_language: int = 500) -> np.ndarray:
    """Log probabilities of the trigram buckets, one column per language and one for no language.

    The sample is bounded: ``per_language`` documents for each of ``languages``, those with the
    smallest hashed ids. Hashes spread evenly, so the share of them that holds twice as many documents
    as needed is known from a count, and no more than that is ranked, however large the table is. Half
    of each language's probability is spread over all buckets, so letters that the sample lacks do not
    rule a language out.
    """
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    labelled = docs.where(F.col("lang").isin(list(languages))).select("doc_id", "lang")
    counts = labelled.groupBy("lang").count().agg(F.map_from_entries(F.collect_list(F.struct("lang", "count")))).scalar()
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 12) / F.lit(float(2**52))
    chosen = saved(
        labelled.withColumn("place", place)
        .where(F.col("place") * F.try_element_at(counts, F.col("lang")) <= 2 * per_language)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
        .select(F.col("doc_id").alias("id")).distinct(), "language-sample")
    sample = docs.join(chosen, F.col("doc_id") == F.col("id"), "left_semi").select("lang", text_of("text").alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for part in trigrams(text):
                    totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    totals[lang] += np.bincount(part, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    counts = (
        sample.where(F.col("lang").isin(list(languages))).mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # at most one row per language and bucket
    )
    model = np.full((BUCKETS, len(languages) + 1), 0.5 / BUCKETS)
    for column, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        if len(own):
            model[own["bucket"].to_numpy(), column] += 0.5 * own["n"].to_numpy() / own["n"].sum()
        else:
            model[:, column] = 1 / BUCKETS
    model[:, -1] = 1 / BUCKETS
    return np.log(model).astype(np.float32)


def text_scores(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add ``scores``: weighted log likelihoods of the text per model column, null without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: buckets times languages

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        for batch in batches:
            scores = []
            for text in batch["text"]:
                parts = [table[part].sum(axis=0, dtype=np.float64) for part in trigrams(text) if len(part)]
                scores.append(TEXT_WEIGHT * np.sum(parts, axis=0) if parts else None)
            yield batch.drop(columns="text").assign(scores=scores)

    rows = docs.select(*[F.col(name).cast("string") for name in docs.columns])  # pandas would round ids beside a null
    fields = ", ".join(f"{name} string" for name in docs.columns if name != "text")
    return rows.mapInPandas(score, f"{fields}, scores array<double>").withColumns(
        {f.name: F.col(f.name).cast(f.dataType) for f in docs.schema if f.name != "text"})


def _softmax(scores: Column) -> Column:
    top = F.array_max(scores)
    powers = F.transform(scores, lambda s: F.exp(s - top))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _declared(value: Column, languages: Sequence[str], trust: float) -> list[Column]:
    """Log evidence of a declaration per language; none if it is missing or names another language."""
    right, wrong = float(np.log(trust)), float(np.log((1 - trust) / max(1, len(languages) - 1)))
    known = F.coalesce(value.isin(list(languages)), F.lit(False))
    return [F.when(~known, 0.0).when(value == lang, right).otherwise(wrong) for lang in languages]


def _sums(columns: int) -> list[Column]:
    return [F.sum(F.element_at("belief", i + 1)).alias(f"s{i}") for i in range(columns)]


def _smoothed(columns: int, strength: float) -> Column:
    """Shares of a group's sums, with its parent's shares counting like ``strength`` documents."""
    total = sum((F.col(f"s{i}") for i in range(columns)), F.lit(0.0))
    return F.array(*[(F.col(f"s{i}") + strength * F.element_at("parent", i + 1)) / (total + strength) for i in range(columns)])


def identify(docs: DataFrame, languages: Sequence[str] | None = None, host: Column | None = None,
             address: Column | None = None, per_language: int = 500, declared_trust: float = 0.9,
             suffix_trust: float = 0.7, strength: float = 20.0) -> DataFrame:
    """Identify the language of each row of ``docs`` (``doc_id, text, lang``).

    The languages are learned from the declared ones in ``lang``: all that at least one in 500 declared
    documents names, or those of ``languages``. ``host`` defaults to the column ``source`` and ``address``, a
    URL, to none. Returns one row per input row: ``doc_id, language, probability, declared, kept,
    text_sha256``. ``language`` is null, and the document rejected, if its text has no letters (null,
    empty, digits only) or fits no language better than evenly spread letters. Missing declarations,
    addresses and hosts are no evidence. Where no document declares a language, all are rejected. An empty
    table gives an empty result.
    """
    docs = docs.withColumns({"_declared": F.col("lang"), "lang": language_code("lang")})
    languages = declared_languages(docs, languages)
    n = len(languages)
    if not n:
        return docs.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"),
                           F.col("_declared").alias("declared"), F.lit(False).alias("kept"), text_digest("text").alias("text_sha256"))
    host = F.col("source") if host is None else host
    address = F.lit(None).cast("string") if address is None else address
    model = train(docs, languages, per_language)
    rows = docs.select(
        "doc_id", F.col("_declared").alias("declared"), F.col("lang").alias("code"), host.cast("string").alias("host"),
        F.regexp_extract(F.coalesce(address, F.lit("")), r"^\w+://[^/?#]*\.([a-z]+)(?=[:/?#]|$)", 1).alias("suffix"),
        text_digest("text").alias("text_sha256"), text_of("text").alias("text"))
    spoken = F.create_map(*[F.lit(x) for lang, suffixes in SUFFIXES.items() for suffix in suffixes for x in (suffix, lang)])
    evidence = zip(_declared(F.col("code"), languages, declared_trust),
                   _declared(F.try_element_at(spoken, F.col("suffix")), languages, suffix_trust))
    scored = saved(
        text_scores(rows, model)
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
        .withColumn("own", F.array(*[F.element_at("scores", i + 1) + a + b for i, (a, b) in enumerate(evidence)]))
        .withColumn("belief", _softmax(F.col("own"))), "language-scores")
    hosts = scored.where("scores is not null and host is not null").groupBy("host", "domain").agg(*_sums(n))
    domains = hosts.groupBy("domain").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(n)])
    corpus = domains.agg(*[F.coalesce(F.sum(f"s{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(n)])
    even = F.array(*[F.lit(1.0 / n)] * n)
    overall = corpus.withColumn("parent", even).select(_smoothed(n, strength)).scalar()
    priors = (
        hosts.join(domains.withColumn("parent", overall).select("domain", _smoothed(n, strength).alias("parent")), "domain")
        .select("host", _smoothed(n, strength).alias("prior"))
    )
    fused = F.array(*[F.element_at("own", i + 1) + F.log(F.element_at("prior", i + 1)) for i in range(n)])
    none = F.element_at("scores", n + 1) + F.lit(float(np.log(0.01)))
    names = F.array(*[F.lit(lang) for lang in languages])
    known = F.col("scores").isNotNull() & (F.array_max("fused") > none)
    best = F.array_position("belief", F.array_max("belief")).cast("int")
    return (
        scored.join(saved(priors, "host-priors"), "host", "left")
        .withColumn("prior", F.coalesce("prior", even)).withColumn("fused", fused).withColumn("belief", _softmax(F.col("fused")))
        .select("doc_id", F.when(known, F.element_at(names, best)).alias("language"),
                F.when(known, F.array_max("belief")).alias("probability"), "declared",
                F.coalesce(known, F.lit(False)).alias("kept"), "text_sha256")
    )


def keep_known_languages(docs: DataFrame, languages: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``docs`` with a language, or with one of ``languages`` if given; all others go."""
    wanted = F.col("kept") if languages is None else F.col("kept") & F.col("language").isin(list(languages))
    decided = identify(docs).where(~wanted).select(F.struct("doc_id", "text_sha256").alias("_row")).distinct()
    own = F.struct(F.col("doc_id").alias("doc_id"), text_digest("text").alias("text_sha256"))
    return docs.join(saved(decided, "without-language"), own.eqNullSafe(F.col("_row")), "left_anti")
