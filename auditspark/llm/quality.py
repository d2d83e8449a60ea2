"""Quality filter by weak supervision.

Simple rules vote for or against a document, or abstain. No rule is trusted in advance:
expectation-maximisation finds how often each one is right from how the rules agree over the whole
corpus, and a document is kept by its posterior probability of being good. Votes are first counted
per combination, of which there are at most three to the number of rules, so learning costs one
grouped count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from auditspark.llm.spans import bind
from auditspark.llm.tables import WORD, saved, text_of

SYMBOLS = "#*$%&|<>"
BLANK = " \t\n\x0b\x0c\r"
WINDOW = 5
#: A word of letters alone, or with one mark after it.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])[\p{L}\p{M}'’-]++[.,;:!?)\"]?(?![^\x20\x09-\x0D])"


def repeated_words(words: Column) -> Column:
    """Number of words inside 5-word windows that occur twice or more in an array of words.

    Windows are hashed. If two are equal, sorting them with their positions brings equal ones
    together; each repeated window then adds the words that the one before it does not cover.
    """
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        places = bind(ordered, lambda rows: F.transform(
            F.filter(F.transform(rows, lambda x, k: F.struct(x["i"].alias("i"), (
                (F.get(rows, k + 1)["g"] == x["g"]) | (F.when(k > 0, F.get(rows, k - 1)["g"]) == x["g"])).alias("again"))),
                lambda x: x["again"]), lambda x: x["i"]))
        return bind(F.sort_array(places), lambda at: F.aggregate(
            F.transform(at, lambda x, k: F.least(F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b))

    return F.when(F.size(words) < WINDOW, 0).otherwise(bind(
        bind(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda grams: F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(covered(grams)))).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, one row per document; a null text counts as empty."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    without = lambda characters: F.length(F.translate(text, characters, ""))
    return (
        docs.select("doc_id", text_of("text").alias("text"))
        .withColumns({"words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), "lines": lines})
        .select(
            "doc_id", F.size("words").cast("long").alias("n_words"), without(BLANK).cast("long").alias("word_chars"),
            (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.length(text) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"),
            (F.length(text) - without(".,;:?!")).cast("long").alias("n_stops"),
            F.regexp_count(text, F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"))
    )


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0).cast("int")


def votes() -> dict[str, Column]:
    """The rules: 1 for a good document, -1 against it, 0 to abstain."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    length, symbols = F.col("word_chars") / words, F.col("n_symbols") / words
    repeats, copies = F.col("n_repeat_words") / words, F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    capitals = F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))
    stops, plain = F.col("n_stops") / words, F.col("n_plain_words") / words
    return {
        "length": _vote(words, F.col("n_words") >= 50, F.col("n_words") < 10),
        "word_length": _vote(length, length.between(3.5, 8), (length < 2.5) | (length > 12)),
        "symbols": _vote(symbols, symbols < 0.05, symbols > 0.3),
        "repeats": _vote(repeats, repeats < 0.05, repeats > 0.2),
        "lines": _vote(copies, copies < 0.05, copies > 0.3),
        "capitals": _vote(capitals, capitals < 0.1, capitals > 0.4),
        "plain_words": _vote(plain, plain > 0.9, plain < 0.6),
        "stops": _vote(stops, stops.between(0.01, 0.4), (stops < 0.002) | (stops > 0.9)),
    }


def learn_accuracies(patterns: Sequence[Row], rules: Sequence[str], rounds: int = 100) -> tuple[float, dict[str, tuple[float, float]]]:
    """Expectation-maximisation over counted vote patterns.

    ``patterns`` has a column per rule and ``n``. Returns the log odds of a good document and, per
    rule, what its votes for and against add to them. A rule has two accuracies, one on good and one
    on bad documents, since many rules tell only one kind apart. Votes never count against their own
    sense, so a document that no rule objects to stays, whatever the corpus looks like.
    """
    share, on_good, on_bad = 0.8, dict.fromkeys(rules, 0.98), dict.fromkeys(rules, 0.2)
    for _ in range(rounds):
        weight = {r: (max(0.0, math.log(on_good[r] / (1 - on_bad[r]))), min(0.0, math.log((1 - on_good[r]) / on_bad[r])))
                  for r in rules}
        prior = math.log(share / (1 - share))
        good, total = 8.0, 10.0
        right = {r: [0.98, 1.0, 0.2, 1.0] for r in rules}  # votes for and all votes on good, against and all on bad
        for row in patterns:
            odds = prior + sum(weight[r][row[r] < 0] for r in rules if row[r])
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            good, total = good + p * row["n"], total + row["n"]
            for r in rules:
                if row[r]:
                    seen = right[r]
                    seen[0 if row[r] > 0 else 2] += row["n"] * (p if row[r] > 0 else 1 - p)
                    seen[1], seen[3] = seen[1] + row["n"] * p, seen[3] + row["n"] * (1 - p)
        share = min(0.99, max(0.5, good / total))
        on_good = {r: min(0.999, max(0.001, seen[0] / seen[1])) for r, seen in right.items()}
        on_bad = {r: min(0.999, max(0.001, seen[2] / seen[3])) for r, seen in right.items()}
    return prior, weight


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measure and judge every document of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, the counts, ``base_failed`` (under 10 words, or over a fifth of them in
    repeated windows), ``quality``, the posterior probability of being good, and ``kept``, which asks
    for at least ``least`` and no base failure. Empty and null texts fail. Repeated rows are judged
    each; an empty table gives an empty result.
    """
    rules = votes()
    measured = saved(measures(docs).withColumns({f"vote_{name}": vote for name, vote in rules.items()}), "quality-votes")
    names = [f"vote_{name}" for name in rules]
    prior, weight = learn_accuracies(measured.groupBy(*names).agg(F.count("*").alias("n")).collect(), names)
    odds = sum((F.when(F.col(r) > 0, weight[r][0]).when(F.col(r) < 0, weight[r][1]).otherwise(0.0) for r in names), F.lit(prior))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    quality = 1 / (1 + F.exp(-odds))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (quality >= least)).alias("kept"), quality.alias("quality"), *names)
