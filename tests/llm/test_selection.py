"""Mixing, exact deduplication, near duplicates and packing, against plain Python."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from auditspark.llm import exact_dedup, mixing, near_duplicates, packing
from tests.llm.rows import documents, odd_documents


def filled_targets(sizes, weights=(5, 2, 1), most=3):
    """Share the total by weight again and again, fixing sources that exceed their cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = {}, sum(sizes.values()), set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            free.remove(s)
    return target


def test_mix_reaches_each_sources_target(spark):
    chance = random.Random(3)
    rows = [(i, "w " * chance.randint(1, 60), "en", chance.choice(["a", "a", "a", "b", "c", "d", "é", None])) for i in range(1500)]
    got = mixing.mix_decisions(documents(spark, rows)).collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    expected, taken = filled_targets(sizes), Counter()
    for row in got:
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert row.target == pytest.approx(expected[row.source])
        taken[row.source] += row.taken
    assert all(abs(taken[s] - expected[s]) <= 60 for s in sizes)
    again = mixing.mix_decisions(documents(spark, rows[::-1])).collect()
    assert {r.doc_id: r.copies for r in got} == {r.doc_id: r.copies for r in again}


def test_preferred_documents_are_taken_more_often(spark):
    from pyspark.sql import functions as F
    docs = documents(spark, [(i, "w " * 10, "en", "ab"[i % 2]) for i in range(4000)])
    got = mixing.mix_decisions(docs, weights=(1, 3), preference=F.when(F.col("doc_id") < 2000, 3.0).otherwise(1.0))
    rate = {r.p: r.c for r in got.where("source = 'a'").groupBy(F.expr("doc_id < 2000 as p")).agg(F.avg("copies").alias("c")).collect()}
    assert rate[True] == pytest.approx(3 * rate[False], rel=0.15)


def test_mixed_documents_repeat_as_decided(spark):
    docs = odd_documents(spark)
    decided = {r.doc_id: r.copies for r in mixing.mix_decisions(docs).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts, rows = Counter(r.doc_id for r in mixed.collect()), Counter(r.doc_id for r in docs.collect())
    assert counts == Counter({i: n * decided[i] for i, n in rows.items() if decided[i]})


def test_exact_groups_match_text_equality(spark):
    long = "A sentence that fills a chunk. " * 300
    texts = [long, long, long + "x", "x" + long, "", None, "a", "a", "A", "a ", long[:-1]]
    got = exact_dedup.equal_documents(documents(spark, list(enumerate(texts)))).collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    assert len(got) == len(texts)
    for row in got:
        same = groups[texts[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))


def test_chunks_with_one_identifier_are_told_apart(spark):
    rows = [(1, 0, "s1", [(7, b"first")]), (2, 1, "s2", [(7, b"second")]), (3, 2, "s3", [(7, b"first")]), (4, 3, "s4", [(8, b"x")])]
    schema = "doc_id long, row long, text_sha256 string, chunks array<struct<id:long,digest:binary>>"
    recipe = {r.doc_id: r.recipe for r in exact_dedup.verified_recipes(spark.createDataFrame(rows, schema)).collect()}
    assert recipe[1] == recipe[3] != recipe[2]


@pytest.mark.parametrize("drop", [exact_dedup.drop_equal_documents, near_duplicates.drop_near_duplicates])
def test_dropping_copies_keeps_one_of_repeated_rows(spark, drop):
    docs = odd_documents(spark)
    kept = drop(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and len({5, 6} & set(ids)) == 1 and {4, 7, None} <= set(ids)
    assert drop(docs.limit(0)).count() == 0


def shingle_set(text):
    words = text.split()
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


@pytest.mark.parametrize("task_nodes, chain", [(2000, 0), (7, 0), (3, 150)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, task_nodes, chain):
    """The second run cuts families into blocks; in the third, a long chain of texts meets by band."""
    groups, split = [], near_duplicates.verification_groups
    monkeypatch.setattr(near_duplicates, "verification_groups", lambda members: groups.append(split(members)) or groups[-1])
    monkeypatch.setattr(near_duplicates, "TASK_NODES", task_nodes)
    chance = random.Random(5)
    texts = ["", None, "one two", "one two", "a b c d e"]
    for _ in range(6):
        words = [str(chance.randrange(500)) for _ in range(120)]
        for _ in range(9):
            if chance.random() < 0.7:
                words[chance.randrange(120)] = "new"
            texts.append(" ".join(words))
    walk = [str(chance.randrange(10**6)) for _ in range(6 * chain + 120)]
    texts += [" ".join(walk[6 * i:6 * i + 120]) for i in range(chain)]
    sets = [shingle_set(t or "") for t in texts]
    links, root = Counter(), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, list(enumerate(texts)))).collect()}
    assert sum(links.values()) > 50
    assert bool(groups[0].where("band >= 0").count()) == bool(chain) and groups[0].where("band < 0").count() > 0
    assert {i: (r.n_links, r.class_id, r.kept) for i, r in got.items()} == {i: (links[i], root[i], root[i] == i) for i in got}


def test_near_duplicates_keep_one_however_files_are_split(spark):
    """Files are read one by one at first, and together when the result is."""
    docs = documents(spark, [(i, f"text number {i // 4} of the table") for i in range(80)]).repartition(8)
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, str(1 << 30))
        result = near_duplicates.near_duplicates(docs)
        spark.conf.set(name, "0")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        kept = [r.doc_id for r in result.collect() if r.kept]
    finally:
        spark.conf.set(name, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(kept) == list(range(0, 80, 4))


def test_links_do_not_depend_on_the_size_of_a_family(spark, monkeypatch):
    """With few bands some similar pairs share none. They are no links, in a small family and in a large one."""
    chance, texts = random.Random(3), []
    for _ in range(12):
        words = [str(chance.randrange(10**6)) for _ in range(100)]
        for _ in range(12):
            words[chance.randrange(100)] = "new"
            texts.append(" ".join(words))
    docs, found = documents(spark, list(enumerate(texts))), []
    for nodes in (2000, 3):
        monkeypatch.setattr(near_duplicates, "TASK_NODES", nodes)
        found.append(sorted((r.doc_id, r.n_links, r.class_id) for r in near_duplicates.near_duplicates(docs, recall=0.5).collect()))
    assert found[0] == found[1]


def test_band_plan_reaches_its_recall():
    bands, rows = near_duplicates.band_plan(0.8, 0.999, 256)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 256


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(str(i * i) for i in range(3000)).encode()
    whole = near_duplicates.word_hashes(text)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 50)
    assert len(set(whole)) == 3000 and (near_duplicates.word_hashes(text) == whole).all()


def test_half_full_sequences_meet_across_cells(spark, monkeypatch):
    """Pieces that fill more than half a sequence are handed on until their complements are found."""
    monkeypatch.setattr(packing, "CELL_ROWS", 300)
    rows = [(i, 0, 0, 1100 + i % 7 if i % 2 else 940 - i % 5, 0) for i in range(6000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    got = packing.pack_pieces(pieces)
    assert got.count() == 6000 and got.select("sequence_id").distinct().count() <= 1.04 * 3000
    assert got.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_packed_tokens_are_the_tokenizers(spark, monkeypatch):
    monkeypatch.setattr(packing, "CELL_ROWS", 40)  # several cells and rounds
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    chance = random.Random(1)
    pool = ["Don't", "ÉTÉ,", "éte", "x²", "ΣΑΣ", "hello.", "Hello", "12,5", "a b", "日本", "…", "<|endoftext|>", "\x1c", "été..."]
    texts = [None, "", " \n"] + [" \n"[i % 2].join(chance.choices(pool, k=chance.randint(1, 900))) for i in range(150)]
    got = packing.pack_documents(documents(spark, list(enumerate(texts)))).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = {}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 2048)):
            expected[i, piece] = at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes())
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(placed)))
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= 1.1 * sum(r.length for r in got) / 2048 + 1
