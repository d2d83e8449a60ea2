"""Finding text spans with SQL functions: where a pattern matches, as code-point offsets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST = 2**31 - 1
SPAN = "array<struct<start:int,end:int,text:string,before:string>>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], start: int) -> Column:
    """Combine each number of an array with all before it, as in running totals.

    Every pass reaches back twice as far as the one before, so an array of ``n`` numbers takes
    ``n log n`` steps. ``start`` is the number that changes nothing.
    """
    values = F.transform(values, lambda x: F.coalesce(x.cast("int"), F.lit(start))).cast("array<int>")

    def reach(done: Column, k: Column) -> Column:
        return F.transform(done, lambda x, i: F.coalesce(combine(
            x, F.coalesce(F.get(done, i - F.pow(F.lit(2), k).cast("int")), F.lit(start))), F.lit(start))).cast("array<int>")

    def passes(numbers: Column) -> Column:
        last = F.ceil(F.log2(F.greatest(F.size(numbers), F.lit(2)).cast("double"))).cast("int") - 1
        return F.aggregate(F.sequence(F.lit(0), last), numbers, reach)

    return bind(values, passes)


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of a regular expression, as an array of ``SPAN``.

    The text between matches gives their offsets: ``before`` is what lies between a match and the
    one before it. Patterns must not match the empty string.
    """
    def located(found: Column) -> Column:
        lengths = F.transform(found["hits"], lambda hit, i: F.length(hit) + F.length(F.get(found["gaps"], i)))
        return bind(running(lengths, Column.__add__, 0), lambda ends: F.transform(found["hits"], lambda hit, i: F.struct(
            (F.get(ends, i) - F.length(hit)).alias("start"), F.get(ends, i).alias("end"), hit.alias("text"),
            F.get(found["gaps"], i).alias("before")))).cast(SPAN)

    return F.when(text.rlike(pattern), bind(
        F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps")),
        located)).otherwise(F.array().cast(SPAN))


def uncovered(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``, in order of start.

    Sorted together, a span is free if all that start before it have ended, and the next starts after
    its end.
    """
    def edges(column: Column, own: bool) -> Column:
        return F.transform(column, lambda x, i: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), F.lit(own).alias("own"), i.alias("at")))

    def free(given: Column) -> Column:
        def apart(rows: Column) -> Column:
            before = running(F.transform(rows, lambda r: F.when(r["own"], F.lit(0)).otherwise(r["end"])), F.greatest, 0)
            after = F.reverse(running(F.reverse(F.transform(rows, lambda r: F.when(r["own"], F.lit(LAST)).otherwise(r["start"]))), F.least, LAST))
            return bind(F.struct(before.alias("before"), after.alias("after")), lambda near: F.transform(
                F.filter(rows, lambda r, i: r["own"] & (F.get(near["before"], i) <= r["start"]) & (F.get(near["after"], i) >= r["end"])),
                lambda r: F.get(given["spans"], r["at"])))

        return F.when((F.size(given["spans"]) == 0) | (F.size(given["others"]) == 0), given["spans"]).otherwise(
            bind(F.sort_array(F.concat(edges(given["spans"], True), edges(given["others"], False))), apart))

    return bind(F.struct(spans.alias("spans"), others.alias("others")), free)


def listed(kinds: Sequence[tuple[str, str]], by_start: bool) -> Column:
    """Join the spans of several columns as ``kind:start:end`` with commas.

    ``kinds`` pairs each kind with its column. Spans are sorted by start and then kind, or by kind
    and then start.
    """
    def keyed(place: int, kind: str, column: str) -> Column:
        def row(x: Column) -> Column:
            order = [x["start"].alias("a"), F.lit(place).alias("b")] if by_start else [F.lit(place).alias("a"), x["start"].alias("b")]
            return F.struct(*order, F.concat_ws(":", F.lit(kind), x["start"], x["end"]).alias("name"))
        return F.transform(column, row)

    rows = F.sort_array(F.concat(*[keyed(i, kind, column) for i, (kind, column) in enumerate(kinds)]))
    return F.array_join(F.transform(rows, lambda x: x["name"]), ",")
