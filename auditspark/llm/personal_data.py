"""Personal data: fixed formats, and bootstrapped contextual extraction of identifiers without one.

E-mail addresses, IP addresses, card and phone numbers found by their format are the seeds. The word
before a seed is a lexical pattern, as in "passport X1234567". Patterns and what follows them form a
graph that is scored in turns: a pattern is as good as the instances it introduces, counted against
all occurrences of its word in the corpus, and an instance as good as its patterns. Strings with
several digits that only good patterns introduce are reported as further identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.llm.spans import find_spans, listed, uncovered
from auditspark.llm.tables import WORD, saved, text_of

# A match may start where a run of its characters starts or where the last match ended, so runs that
# turn out not to match are read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word with four digits or more, one of them possibly a name for somebody.
OTHER = r"(?:(?<![^\x20\x09-\x0D])|\G)(?=(?:[^\x20\x09-\x0D0-9]*+[0-9]){4})[^\x20\x09-\x0D]++"
#: The last word of a text, looked for from its end.
LAST_WORD = r"(?s)^.*(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+$"
KINDS = ("email", "ip", "card", "phone")
MENTIONS = "array<struct<start:int,end:int,instance:string,pattern:string>>"


def _luhn(number: Column) -> Column:
    """Whether the digits of a card number add up: every second one from the right counts double."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda d: F.ascii(d) - 48)
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)),
                        F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _is_card(span: Column) -> Column:
    number = F.translate(span["text"], " -", "")
    return F.length(number).between(13, 19) & F.when(F.length(number) <= 19, _luhn(number)).otherwise(False)


def _mentions(spans: Column) -> Column:
    """Spans with what they name and the word before them, both in lower case."""
    return F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.lower(x["text"]).alias("instance"),
        F.lower(F.regexp_extract(x["before"], LAST_WORD, 1)).alias("pattern"))).cast(MENTIONS)


def format_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the spans of each kind and of other words with digits, from each whole text."""
    text = F.col("text")
    return docs.select("doc_id", text_of("text").alias("text")).select(
        "doc_id",
        _mentions(F.when(text.contains("@"), find_spans(text, EMAIL))).alias("email"),
        _mentions(F.filter(find_spans(text, IP), lambda x: x["text"].rlike(
            r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"))).alias("ip"),
        _mentions(F.filter(find_spans(text, CARD), _is_card)).alias("card"),
        _mentions(F.filter(find_spans(text, PHONE), lambda x: F.length(F.regexp_replace(x["text"], "[^0-9]", "")).between(9, 15))).alias("phone"),
        _mentions(find_spans(text, OTHER)).alias("other"),
    ).withColumn("email", F.coalesce("email", F.array().cast(MENTIONS)))


def score_instances(graph: DataFrame, occurrences: DataFrame, rounds: int = 3) -> DataFrame:
    """Score the instances of a pattern-instance graph, as ``instance, score``.

    ``graph`` has ``pattern, instance, seed, n`` (occurrences of the pair); ``occurrences`` has
    ``pattern, total``, how often the pattern's word occurs at all. Seeds score 1 throughout. A
    pattern scores the share of its occurrences that introduce good instances, with two bad ones
    added, so that rare patterns stay weak. Both sides are sums per pair, formed before the shuffle.
    """
    edges = saved(graph.join(occurrences, "pattern"), "pattern-graph")
    scores = edges.groupBy("instance").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for _ in range(rounds):
        patterns = (
            edges.join(scores, "instance").groupBy("pattern", "total")
            .agg(F.sum(F.col("score") * F.col("n")).alias("good"))
            .select("pattern", F.least(F.lit(0.999), F.col("good") / (F.col("total") + 2)).alias("trust"))
        )
        scores = saved(
            edges.join(patterns, "pattern").groupBy("instance")
            .agg(F.max("seed").alias("seed"), F.sum(F.log1p(-F.col("trust"))).alias("doubt"))
            .select("instance", F.when(F.col("seed"), 1.0).otherwise(1 - F.exp("doubt")).alias("score")), "instance-scores")
    return scores


def scan_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Find personal data in every text of ``docs`` (``doc_id, text``).

    Returns one row per input row: ``doc_id`` and ``email, ip, card, phone, context``, arrays of spans
    with start, end, instance and pattern. Offsets are code points, ends exclusive. ``context`` has
    the identifiers found by their context with a score of ``least``, but for those that the other
    kinds cover. Null and empty texts have no spans, repeated rows are scanned each, an empty table
    gives an empty result.
    """
    found = saved(format_spans(docs).withColumn("row", F.monotonically_increasing_id()), "personal-data-spans")
    covered = F.concat(*KINDS)
    others = uncovered(F.col("other"), covered)
    seeds = found.select(F.explode(covered).alias("m"), F.lit(True).alias("seed"))
    unseen = found.select("row", F.explode(others).alias("m"))
    pairs = seeds.union(unseen.select("m", F.lit(False)))
    graph = (
        pairs.where("m.pattern != ''").groupBy("m.pattern", "m.instance")
        .agg(F.max("seed").alias("seed"), F.count("*").alias("n"))
    )
    words = (
        docs.select(F.explode(F.regexp_extract_all(F.lower(text_of("text")), F.lit(WORD), F.lit(0))).alias("pattern"))
        .groupBy("pattern").agg(F.count("*").alias("total"))
    )
    scores = score_instances(graph, words).where(F.col("score") >= least)
    context = (
        unseen.join(scores, F.col("m.instance") == F.col("instance")).groupBy("row")
        .agg(F.sort_array(F.collect_list("m")).alias("context"))
    )
    return found.join(context, "row", "left").select(
        "doc_id", *KINDS, F.coalesce("context", F.array().cast(MENTIONS)).alias("context"))


def digest(found: DataFrame) -> DataFrame:
    """Counts and span lists of ``scan_personal_data``: one flat row per document."""
    base = [(kind, kind) for kind in KINDS]
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base, by_start=False), 256).alias("base_sha256"),
        listed([*base, ("context", "context")], by_start=False).alias("spans"))
