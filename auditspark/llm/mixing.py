"""Mixing sources to target weights by Pareto order sampling.

A source's target is a share of the corpus' words. Its documents are taken ``target / size`` times
on average: the whole part of that ratio is certain, and one further copy is drawn by Pareto order
sampling. Each document gets the rank key

    (u / (1 - u)) / (p / (1 - p))

with ``u`` a random number derived from its id and ``p`` its chance of a further copy, and the
documents with the smallest keys are taken until the source's target is used up. The sample size is
thus fixed, whatever the chances are.

The rule that decides on a document is a function of the document and of a few numbers per source
(``MixPlan``). Applying a mix therefore moves no text: the plan has one row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditspark.llm.tables import saved, word_count

#: Rank keys are cut into this many slices, so that the cut of a source is found among few rows.
SLICES = 4096


def source_targets(totals: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Share all words among sources by weight, none above ``max_copies`` times its own words.

    ``totals`` has ``source`` and ``source_size``, one row per source. Sources take the weights in
    turn, ordered by code point with null last. What a capped source leaves over goes to the others
    by weight, until none is above its cap: all uncapped sources end at one level per unit of
    weight, the largest level met when sources are capped one by one in order of cap per weight.
    Returns ``source, source_size, target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    before = F.coalesce(F.sum("source_size").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("level", (F.sum("source_size").over(all_rows) - max_copies * before) / open_weight)
        .withColumn("level", F.max("level").over(all_rows))
        .select("source", "source_size",
                F.least(F.col("source_size") * float(max_copies), F.col("level") * F.col("weight")).alias("target"))
    )


def _uniform(id_column: str, seed: int) -> Column:
    """A number in (0, 1) that depends only on the id and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 12) + F.lit(0.5)) / F.lit(float(2**52))


def _rank_key(u: Column, chance: Column) -> Column:
    """The Pareto rank key q as q / (1 + q), multiplied out: it lies in (0, 1] and keeps the order."""
    return u * (1 - chance) / (u * (1 - chance) + chance * (1 - u))


def _expected(preference: Column, max_copies: int) -> Column:
    return F.least(F.lit(float(max_copies)), F.coalesce(F.col("scale") * preference, F.lit(0.0)))


def _copies(u: Column, preference: Column, max_copies: int) -> Column:
    """How often the mix takes a document, given its source's ``scale`` and ``cut``."""
    expected = _expected(preference, max_copies)
    chance = expected - F.floor(expected)
    drawn = (chance > 0) & (_rank_key(u, chance) <= F.col("cut"))
    return (F.floor(expected) + F.when(drawn, 1).otherwise(0)).cast("int")


def mix_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """One row per source: ``source, source_size, target, scale, cut``.

    ``sized`` has ``source, size, u, preference``, one slim row per document. ``scale`` times a
    document's preference is its expected number of copies; further copies go to rank keys up to
    ``cut``. The cut is found in two steps, so that a source with a third of all rows is never
    sorted in one task: word totals per slice of the key range tell which slice holds the cut, and
    only that slice's rows are summed in order.
    """
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("wanted"))
    targets = source_targets(totals.select("source", "source_size"), weights, max_copies)
    plan = saved(
        targets.alias("t").join(totals.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")))
        .select("t.*", F.when(F.col("w.wanted") > 0, F.col("target") / F.col("w.wanted")).otherwise(0.0).alias("scale")),
        "mix-targets")
    expected = _expected(F.col("preference"), max_copies)
    keyed = (
        sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("p.source", "size", "u", "target", expected.alias("expected"))
        .withColumn("chance", F.col("expected") - F.floor("expected"))
        .withColumn("key", F.when(F.col("chance") > 0, _rank_key(F.col("u"), F.col("chance"))))
        .withColumn("slice", F.floor(F.col("key") * SLICES).cast("int"))
    )
    slices = keyed.groupBy("source", "slice").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.floor("expected")).alias("certain"),
        F.max("target").alias("target"))
    per_source = Window.partitionBy("source")
    upto = per_source.orderBy(F.col("slice").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    drawn = F.when(F.col("slice").isNotNull(), F.col("words")).otherwise(0)
    edges = saved(
        slices.withColumn("left", F.col("target") - F.sum("certain").over(per_source))
        .withColumn("before", F.sum(drawn).over(upto) - drawn)
        .where(F.col("slice").isNotNull() & (F.col("before") <= F.col("left")))
        .groupBy("source").agg(F.max_by(F.struct("slice", "before", "left"), "slice").alias("edge"))
        .select(F.col("source").alias("edge_source"), "edge.*"),
        "mix-edges").withColumnRenamed("slice", "edge_slice")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    cuts = (
        keyed.join(edges, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("slice") == F.col("edge_slice")))
        .withColumn("upto", F.col("before") + running)
        .where(F.col("upto") - F.col("size") / 2 <= F.col("left"))
        .groupBy("source").agg(F.max("key").alias("last"))
    )
    start = F.col("edge_slice") / F.lit(float(SLICES))  # every key of an earlier slice lies below it
    cut = F.when(F.col("last").isNotNull(), F.col("last")).otherwise(F.coalesce(start - F.lit(2.0**-50), F.lit(-1.0)))
    return saved(
        plan.alias("p")
        .join(edges.alias("e"), F.col("p.source").eqNullSafe(F.col("e.edge_source")), "left")
        .join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        .select("p.source", "source_size", "target", "scale", cut.alias("cut")),
        "mix-plan")


def sized_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", preference: Column | None = None, seed: int = 7) -> DataFrame:
    """Slim rows to plan a mix from: ``doc_id, source, size, u, preference``."""
    return docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
        word_count(text_column).alias("size"), _uniform(id_column, seed).alias("u"),
        F.coalesce(preference if preference is not None else F.lit(1.0), F.lit(0.0)).cast("double").alias("preference"))


def mix_decisions(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3,
                  preference: Column | None = None, seed: int = 7) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id, text, source``).

    Returns ``doc_id, source, size, source_size, target, copies, taken``, where ``taken`` counts the
    words of all copies. Reruns agree, since the random numbers come from the ids. Null texts and
    texts without words have size 0; a null source is a source of its own; rows that repeat an id
    are taken or left together. A source misses its target by half a document at most, unless its
    preferences ask for more than ``max_copies`` copies of some documents. ``preference`` makes
    documents of one source more or less likely than each other; it defaults to equal chances
    within a source and unequal ones between sources. An empty table gives an empty result.
    """
    sized = saved(sized_documents(docs, preference=preference, seed=seed), "mix-sizes")
    plan = mix_plan(sized, weights, max_copies)
    copies = _copies(F.col("u"), F.col("preference"), max_copies)
    return (
        sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("doc_id", "d.source", "size", "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3,
                  preference: Column | None = None, seed: int = 7) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    The plan joins as a small table, so texts are read twice and never shuffled.
    """
    sized = saved(sized_documents(docs, preference=preference, seed=seed), "mix-sizes")
    plan = mix_plan(sized, weights, max_copies)
    prefer = F.coalesce(preference if preference is not None else F.lit(1.0), F.lit(0.0)).cast("double")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
                       _uniform("doc_id", seed).alias("u"), prefer.alias("preference"))
    return (
        rows.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("row", _copies(F.col("u"), F.col("preference"), max_copies).alias("copies"))
        .where("copies > 0")
        .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
