"""Secret scan: fixed formats, and a randomness test battery for secrets without one.

Strings that could be keys are matched to the smallest encoding that explains their characters.
Three tests ask whether they look like random symbols of it: chi-squared uniformity over the
alphabet, the number of runs above and below its middle, and the correlation of neighbours. Their
combined p-value is even on random strings and near zero on words, names and counters.

How well that tells the two apart depends on length. So for each encoding and length class the cut
is chosen from all strings of the corpus: the lowest one at which, by the count of p-values over one
half, at most a tenth of what is reported is not random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditspark.llm.spans import bind, find_spans, listed, uncovered
from auditspark.llm.tables import saved, text_of

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Runs of 20 key characters or more with a letter and a digit.
KEY = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+")
#: Encodings from the smallest alphabet to the largest: name, characters allowed, order of symbols.
ENCODINGS = (
    ("base16", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", "^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("base36", "^([a-z0-9]+|[A-Z0-9]+)$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
BASE = (("assign", "assign"), ("access", "access"), ("hex", "hex"))
CUTS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5)


def normal_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, right to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070565992 * z * z * z))


def chi_squared_tail(x: Column, freedom: int) -> Column:
    """Chance that a chi-squared value exceeds ``x``, by its cube root's near-normal shape."""
    spread = 2 / (9 * freedom)
    return normal_tail((F.cbrt(x / freedom) - (1 - spread)) / spread**0.5)


def _battery(places: Column, size: int) -> Column:
    """Combined p-value of the three tests on symbol numbers below ``size``."""
    n = F.size(places).cast("double")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def quarter(q: int) -> Column:
        return F.size(F.filter(places, lambda x: F.floor(x * 4 / size) == q)).cast("double")

    uniform = sum((F.pow(quarter(q) - n / 4, F.lit(2)) for q in range(4)), F.lit(0.0)) / (n / 4)
    high = F.size(F.filter(places, lambda x: x * 2 >= size)).cast("double")
    mixed = 2 * high * (n - high)
    changes = F.size(F.filter(F.sequence(F.lit(1), F.size(places) - 1), lambda i: (
        F.get(places, i) * 2 >= size) != (F.get(places, i - 1) * 2 >= size))).cast("double")
    wide = F.sqrt(F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(1e-9)))
    runs = F.when(mixed > n, F.abs(changes - mixed / n) / wide).otherwise(9.0)
    mean = total(places) / n
    near = total(F.transform(F.sequence(F.lit(1), F.size(places) - 1),
                             lambda i: (F.get(places, i) - mean) * (F.get(places, i - 1) - mean)))
    spread = total(F.transform(places, lambda x: (x - mean) * (x - mean)))
    serial = F.when(spread > 0, F.abs(near / F.greatest(spread, F.lit(1e-9))) * F.sqrt(n)).otherwise(9.0)
    tails = [chi_squared_tail(uniform, 3), 2 * normal_tail(runs), 2 * normal_tail(serial)]
    return chi_squared_tail(sum((-2 * F.log(F.greatest(p, F.lit(1e-12))) for p in tails), F.lit(0.0)), 6)


def _randomness(value: Column, symbols: str) -> Column:
    places = F.transform(F.split(value, ""), lambda c: (F.instr(F.lit(symbols), c) - 1).cast("double"))
    return bind(places, lambda x: _battery(x, len(symbols)))


def _tested(span: Column) -> Column:
    """A candidate with its class (encoding and length) and p-value."""
    value = F.regexp_replace(span["text"], "=+$", "")
    kind, p = F.lit(None).cast("string"), F.lit(None).cast("double")
    for name, allowed, symbols in reversed(ENCODINGS):
        folded = F.translate(value, "-_", "+/") if name == "base64" else F.lower(value)
        fits = span["text"].rlike(allowed)
        kind, p = F.when(fits, F.lit(name)).otherwise(kind), F.when(fits, _randomness(folded, symbols)).otherwise(p)
    length = F.floor(F.log2(F.length(span["text"]).cast("double")) * 2).cast("string")
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.concat_ws("-", kind, length).alias("class"), p.alias("p"))


def discovery_cuts(tested: DataFrame, false_share: float = 0.1, pooled: float = 20.0) -> DataFrame:
    """The lowest accepted p-value of each class of ``tested`` (``class, p``), as ``class, cut``.

    Random strings spread evenly over p-values, so those over one half tell how many there are. What
    a class reports beyond that number at some cut is not random; its share must not exceed
    ``false_share``. At one half no excess is left, so every class has a cut. A class of few strings
    cannot tell: its encoding's other lengths add what ``pooled`` strings of theirs would say.
    """
    columns = [f"n{i}" for i in range(len(CUTS))]
    counts = tested.groupBy("class").agg(F.count("*").alias("n"), *[F.count_if(F.col("p") >= cut).alias(c) for cut, c in zip(CUTS, columns)])
    encoding = Window.partitionBy(F.substring_index("class", "-", 1))  # some forty lengths each
    shares = {c: F.col(c) + pooled * F.sum(c).over(encoding) / F.sum("n").over(encoding) for c in columns}
    random = 2.0 * F.col(columns[-1])
    cut = F.coalesce(*[F.when(F.col(c) * (1 - false_share) <= random * (1 - x), F.lit(x)) for x, c in zip(CUTS, columns)], F.lit(0.5))
    return counts.withColumns(shares).select("class", cut.alias("cut"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every text of ``docs`` (``doc_id, text``).

    Returns one row per input row: ``doc_id``; ``assign``, ``access``, ``hex`` and ``random``, arrays
    of spans with start, end and, but for ``random``, the text. Offsets are code points, ends
    exclusive. ``random`` leaves out what the other kinds cover. Null and empty texts have no spans,
    repeated rows are scanned each, an empty table gives an empty result.
    """
    text = F.col("text")
    found = (
        docs.select("doc_id", text_of("text").alias("text"))
        .select("doc_id",
                F.filter(find_spans(text, ASSIGN), lambda x: F.length(F.regexp_extract(x["text"], ASSIGN, 1)) >= 6).alias("assign"),
                find_spans(text, ACCESS).alias("access"), find_spans(text, HEX).alias("hex"),
                F.transform(find_spans(text, KEY), _tested).alias("tested"))
        .withColumns({k: F.transform(k, lambda x: x.dropFields("before")) for k, _ in BASE})
    )
    found = saved(found, "secret-spans")
    cuts = discovery_cuts(found.select(F.explode("tested").alias("t")).select("t.class", "t.p"))
    by_class = cuts.agg(F.map_from_entries(F.collect_list(F.struct("class", "cut")))).scalar()
    covered = F.concat(*[F.transform(k, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))) for k, _ in BASE])
    random = uncovered(F.filter("tested", lambda t: t["p"] >= F.try_element_at(F.col("cuts"), t["class"])), F.col("covered"))
    return found.withColumns({"cuts": by_class, "covered": covered}).select(
        "doc_id", *[k for k, _ in BASE], F.transform(random, lambda t: F.struct(
            t["start"].alias("start"), t["end"].alias("end"))).alias("random"))


def digest(found: DataFrame) -> DataFrame:
    """Counts and span lists of ``scan_secrets``: one flat row per document."""
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k, _ in BASE],
        F.sha2(listed(BASE, by_start=True), 256).alias("base_sha256"),
        listed((*BASE, ("random", "random")), by_start=True).alias("spans"))
