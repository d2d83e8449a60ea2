"""Shared lines, periodic runs and conversation prefixes against plain statements of their rules."""

import random

import pytest
from pyspark.sql import functions as F

from auditspark.llm.line_dedup import drop_repeated_lines
from auditspark.llm.periodic_runs import periodic_runs
from auditspark.llm.prefix_trie import prefix_trie

from .rows import documents, odd_documents

SPACE = " \t\n\x0b\x0c\r"


def _without_shared(rows, least=10):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)

    def stays(doc_id, line):
        ids = holders[key(line)]
        return len(key(line)) < least or len(ids) < 2 or doc_id == min(ids, key=lambda i: (i is None, i or 0))

    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if stays(doc_id, line)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_shared_lines_stay_in_one_document(spark):
    rng = random.Random(5)
    pool = ["Terms and conditions", "terms AND conditions\t", " Écoutez tous ici", "écoutez tous ici", "short", "", "one two three", "ten chars!"]
    rows = [(i, "\n".join(rng.choice(pool + [f"line number {i}"]) for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    rows += [(2**60 + 1, "Terms and conditions\nown"), (None, "no id at all\nTerms and conditions"), (None, "no id at all"), (70, None), (71, ""), (72, "\n\n"),
             (73, "the same row of text"), (73, "the same row of text"), (74, "a\r\nthe same row of text\r\n"), (75, "all that it has once\n" * 4000)]
    got = drop_repeated_lines(documents(spark, rows)).select("doc_id", "n_lines", "n_dropped", "text")
    assert sorted(map(tuple, got.collect()), key=str) == _without_shared(rows)


def _runs(words, least):
    best = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period and end + period - at >= least:
                best.setdefault((at, end + period), period)
            at = end + 1
    return sorted((a, b - a, p) for (a, b), p in best.items())


def _text(rng):
    """Made-up words, most of them with repetitions inside repetitions."""
    kind, n = rng.randrange(5), rng.choice([0, 7, 30, 90, 250])
    if kind == 0:
        return [rng.choice("ab") for _ in range(n)]
    if kind == 1:
        short, long = ["a"], ["a", "b"]
        while len(long) < n:
            short, long = long, long + short
        return long[:n]
    block = [rng.choice("abc") for _ in range(rng.randrange(1, 6))] * 40
    if kind == 2:
        return [w for _ in range(4) for w in block[rng.randrange(5):][:rng.randrange(1, 90)]]
    part = block[rng.randrange(5):][:rng.randrange(1, 70)]
    return part * rng.randrange(2, 6) + part[:rng.randrange(20)] + (["end"] if kind == 3 else [])


@pytest.mark.parametrize("least", [2, 12])
def test_periodic_runs_are_all_found(spark, least):
    rng = random.Random(least)
    rows = [(i, " ".join(_text(rng))) for i in range(400)] + [(2**60 + 1, "x\ty\n" * 3000), (None, "a " * 13), (5_000, None)]
    got = {r.doc_id: r for r in periodic_runs(documents(spark, rows), least).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        words = (text or "").split()
        runs = _runs(words, least) if len(words) < 5000 else [(0, 6000, 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in got[doc_id].runs] == runs
        assert got[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


TURNS = "conv_id long, turn long, role string, text string"


def _trie(conversations):
    """``(smallest member, depth) -> figures`` by sets of prefixes."""
    members = {}
    for conv, path in conversations.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n))
    return out


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_prefix_trie_whatever_the_shards(spark, shards):
    rng = random.Random(shards)
    texts = ["hi", "hello there", "é", ""]
    conversations = {i: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randrange(7))] for i in range(150)}
    conversations |= {2**60 + i: [("user", "copied"), ("assistant", "often"), ("user", "and long")] for i in range(120)}
    rows = [(conv, turn, role, text or None) for conv, path in conversations.items() for turn, (role, text) in enumerate(path)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation")], TURNS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(_trie(conversations))
    assert {(r[0], r[1]): tuple(r[2:7]) for r in got} == _trie(conversations)


def test_prefix_trie_of_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "x"), (2, 0, "user", "x"), (2, 0, "user", "x")]
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(1, 0): 2, (1, 1): 1, (1, 2): 1, (2, 1): 1, (2, 2): 1}
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_odd_documents_have_defined_results(spark):
    odd = odd_documents(spark)
    for job in (drop_repeated_lines, periodic_runs):
        assert job(odd).count() == odd.count()
        assert job(odd.limit(0)).count() == 0
    runs = periodic_runs(odd).where(F.size("runs") > 0).select("doc_id", "runs", "collapsed").collect()
    assert [(r.doc_id, tuple(r.runs[0]), r.collapsed) for r in runs] == [(7, (0, 60_000, 3), "long words here")]
