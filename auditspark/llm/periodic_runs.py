"""Finding periodic runs in texts by string synchronising sets.

A run is a longest stretch of words that repeats with some smallest period, at least twice. Templates,
loops of a crawler and degenerate model output show up as runs.

Periods are searched at dyadic scales. At scale ``t``, with periods from ``2 t`` up to ``4 t``:

1. Every context of ``t`` words has a hash, and a position is selected if its hash is the lowest of
   some ``t`` consecutive ones. That depends on the words around it alone, so within a run the
   selected positions repeat with the period.
2. Selected positions with equal contexts propose their distance as a period. Comparing words from
   there in both directions, by hashes of dyadic lengths, gives the run.
3. Contexts that repeat with a period of ``t / 4`` or less would be selected everywhere. They are left
   out; they lie in runs of earlier scales. What such a region may hide is a run that joins two
   regions of one period with a break between them. Its periods are proposed from the two regions'
   phases, a number that the lengths of the regions bound.

Periods below 8 are compared directly. The documents of a batch are searched together, as one sequence
with a separator of its own after each text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from auditspark.llm.tables import text_of

#: Periods below this one are compared word by word.
DIRECT = 8
#: Bytes of text that are searched at a time; a longer text is searched alone.
BLOCK_BYTES = 1 << 21

_TOP = np.uint64(2**64 - 1)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    z = left * _ODD[0] + (right ^ (right >> np.uint64(31))) * _ODD[1]
    z ^= z >> np.uint64(32)
    z *= _ODD[2]
    return z ^ (z >> np.uint64(29))


def _sliding(least: np.ufunc, values: np.ndarray, width: int, fill: int) -> np.ndarray:
    """The lowest (or highest) of each ``width`` consecutive values, ``width`` a power of two."""
    if width <= 16:
        step = 1
        while step < width:
            values = least(values[:-step], values[step:])
            step *= 2
        return values
    n = len(values)
    blocks = np.full(-(-n // width) * width, fill, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = least.accumulate(blocks, axis=1).ravel()
    behind = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return least(behind[:n - width + 1], ahead[width - 1:n])


class _Sequence:
    """Word numbers with the hashes of all contexts of dyadic length."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.words, n = words, len(words)
        self.levels = max(3, int(longest).bit_length())
        self.hashes = np.empty((self.levels, n), np.uint64)
        self.hashes[0] = _mixed(words.astype(np.uint64), np.full(n, 1, np.uint64))
        for k in range(1, self.levels):
            step = min(n, 1 << (k - 1))
            beyond = _TOP - np.arange(k * n, k * n + step, dtype=np.uint64)  # contexts past the end equal no other
            self.hashes[k] = _mixed(self.hashes[k - 1], np.concatenate([self.hashes[k - 1][step:], beyond]))

    def runs_at(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """The stretches around ``at`` and ``at + period`` that repeat with it, if they do so twice."""
        n, back, on = len(self.words), at.copy(), at.copy()
        for k in reversed(range(self.levels)):
            step, level = 1 << k, self.hashes[k]
            other = on + period
            on += step * ((other < n) & (level[np.minimum(on, n - 1)] == level[np.minimum(other, n - 1)]))
            before = np.maximum(back - step, 0)
            back -= step * ((back >= step) & (level[before] == level[before + period]))
        end = on + period
        return np.stack([back, end, period], 1)[end - back >= 2 * period]

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` and ``b`` agree over ``length``."""
        level = np.frexp(length.astype(float))[1] - 1
        last = length - (1 << level)
        return (self.hashes[level, a] == self.hashes[level, b]) & (self.hashes[level, a + last] == self.hashes[level, b + last])


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def _direct(words: np.ndarray) -> np.ndarray:
    found = []
    for period in range(1, min(DIRECT, len(words))):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], words[:-period] == words[period:], [False]])))
        starts, ends = edges[::2], edges[1::2] + period
        ends_at = ends - starts >= 2 * period
        found.append(np.stack([starts, ends, np.full(len(starts), period)], 1)[ends_at])
    return _smallest_periods(np.concatenate(found)) if found else np.empty((0, 3), np.int64)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, each member's group and its number in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def _across_breaks(seq: _Sequence, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and longer periods at which two touching runs of one period may repeat each other."""
    runs = runs[runs[:, 1] - runs[:, 0] >= 8 * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    left, right = runs[:-1], runs[1:]
    touch = (left[:, 2] == right[:, 2]) & (left[:, 1] >= right[:, 0])
    left, right = left[touch], right[touch]
    end, period = left[:, 1], left[:, 2]
    pair, shift = _spread(period)
    shift += period[pair]
    match = seq.same(end[pair] - shift, end[pair], period[pair])
    pair, shift = pair[match], shift[match]
    longest = np.minimum(end - left[:, 0], right[:, 1] - right[:, 0])
    which, times = _spread(np.maximum(0, (longest[pair] - shift) // period[pair] + 1))
    return end[pair[which]] - shift[which] - times * period[pair[which]], shift[which] + times * period[pair[which]]


def _proposals(seq: _Sequence, scale: int, runs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of selected positions with equal contexts, as places and distances of 2 to 4 ``scale``."""
    contexts = seq.hashes[scale.bit_length() - 1][:n].copy()
    regular = runs[(4 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 1] <= n)]
    if len(regular):
        marks = np.bincount(regular[:, 0], minlength=n + 1) - np.bincount(regular[:, 1] - scale + 1, minlength=n + 1)
        contexts[np.cumsum(marks[:n]) > 0] = _TOP
    lowest = _sliding(np.minimum, contexts, scale, _TOP)
    edge = np.zeros(scale - 1, np.uint64)
    at = np.flatnonzero((_sliding(np.maximum, np.concatenate([edge, lowest, edge]), scale, 0) == contexts) & (contexts != _TOP))
    order = np.argsort(contexts[at], kind="stable")
    at, context = at[order], contexts[at][order]
    places, periods = [at[:0]], [at[:0]]
    for ahead in range(1, len(at)):
        distance = at[ahead:] - at[:-ahead]
        near = (context[ahead:] == context[:-ahead]) & (distance < 4 * scale)
        if not near.any():
            break
        near &= distance >= 2 * scale
        places.append(at[:-ahead][near])
        periods.append(distance[near])
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs of a sequence of word numbers, as rows of start, end and period.

    The sequence holds texts of these ``lengths``, longest first, each followed by a number that occurs
    nowhere else. Every scale looks only at the texts long enough for its periods.
    """
    runs = _direct(words)
    longest = int(lengths[0]) if len(lengths) else 0
    if longest < 2 * DIRECT:
        return runs
    seq, scale = _Sequence(words, longest), DIRECT // 2
    places, periods = _across_breaks(seq, runs)
    ends = np.cumsum(lengths + 1)
    while 4 * scale <= longest:
        n = int(ends[np.count_nonzero(lengths >= 4 * scale) - 1])
        now = (periods >= 2 * scale) & (periods < 4 * scale)
        own_places, own_periods = _proposals(seq, scale, runs, n)
        proposed = np.unique(np.stack([np.concatenate([places[now], own_places]), np.concatenate([periods[now], own_periods])], 1), axis=0)
        new = _smallest_periods(seq.runs_at(proposed[:, 0], proposed[:, 1]))
        if len(new):
            runs = _smallest_periods(np.concatenate([runs, new]))
            own = runs[(runs[:, 2] >= 2 * scale) & (runs[:, 2] < 4 * scale)]
            more = _across_breaks(seq, own)
            places, periods = np.concatenate([places, more[0]]), np.concatenate([periods, more[1]])
        scale *= 2
    return runs


def _searched(texts: list[bytes], least: int) -> tuple[pa.Array, list[bytes]]:
    """The runs of each text, and the texts without their repetitions."""
    words = [text.split() for text in texts]  # bytes are split at exactly the six white-space characters
    sizes = np.array([len(w) for w in words], np.int64)
    order = np.argsort(-sizes, kind="stable")
    number: dict[bytes, int] = defaultdict(count().__next__)
    sequence = np.empty(int(sizes.sum()) + len(words), np.int64)
    starts, at = np.zeros(len(words), np.int64), 0
    for i in order:
        starts[i] = at
        sequence[at:at + sizes[i]] = np.fromiter(map(number.__getitem__, words[i]), np.int64, sizes[i])
        at += sizes[i] + 1
        sequence[at - 1] = -1 - i
    runs = find_runs(sequence, sizes[order])
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(least, 2 * runs[:, 2])]
    owner = order[np.searchsorted(starts[order], runs[:, 0], side="right") - 1]
    by_text = np.lexsort((runs[:, 2], runs[:, 0], owner))
    runs, owner = runs[by_text], owner[by_text]
    marks = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
    np.add.at(marks, runs[:, 1], -1)
    kept = np.cumsum(marks[:-1]) == 0
    held = set(owner.tolist())
    rest = [b" ".join([w for w, k in zip(ws, kept[starts[i]:starts[i] + sizes[i]].tolist()) if k] if i in held else ws)
            for i, ws in enumerate(words)]
    offsets = np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.int32)
    fields = [runs[:, 0] - starts[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], fields=list(RUNS.value_type))
    return pa.ListArray.from_arrays(pa.array(offsets), rows, type=RUNS), rest


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find the periodic runs of every text of ``docs`` (``doc_id, text``).

    Returns one row per input row: ``doc_id``; ``runs``, an array of start (word number from 0), length
    and smallest period in words, by start and then period, with all runs of ``least`` words or more;
    ``collapsed``, the words joined by spaces, without those that a run repeats after its first period.
    Null texts, empty texts and texts of white space have no runs and collapse to the empty text.
    Repeated rows are searched each, an empty table gives an empty result. A task needs about 200 bytes
    of memory per word of its longest text.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            first = 0
            while first < batch.num_rows:
                done = ends[first - 1] if first else 0
                after = max(first + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, side="right")))
                runs, rest = _searched(texts[first:after].to_pylist(), least)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:after], runs, pa.array(rest, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])
                first = after

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of("text").alias("text")).mapInArrow(
        search, f"doc_id {ids}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
