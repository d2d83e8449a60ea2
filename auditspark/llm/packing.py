"""Packing tokenized documents into training sequences by hierarchical residual packing.

Documents become pieces of at most one sequence length. Pieces are dealt into cells of bounded size
and each cell is packed by best fit, longest piece first. Nearly full sequences are emitted; the
others enter the next round as single items, in as few cells as hold them, together with those of
other cells. Rounds go on until one cell is left or merging saves no more sequences. Every round works
on the leftovers of the last, so its input shrinks quickly.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from auditspark.llm.tables import saved, text_of

#: Id that ends every document.
END = 0
#: Pieces per cell.
CELL_ROWS = 20_000
#: Sequences with at most this share of free room are emitted at once; the others are handed on.
NEARLY_FULL = 0.02
#: Rounds end when merging saves less than this share of the sequences handed on.
LEAST_SAVED = 0.001
#: Words whose ids a task remembers.
REMEMBERED = 600_000

PLACED = "doc_id string, piece int, start long, length long, ids_crc32 long, bin long, offset long, done boolean"


class _ByteLetters(dict):
    """Maps a letter to the characters that stand for its UTF-8 bytes in a byte-level vocabulary."""

    def __init__(self) -> None:
        self.mapper = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = mapped = self.mapper.pre_tokenize_str(chr(code))[0][0]
        return mapped


class WordIds(dict):
    """Ids of words as little-endian 32-bit numbers, for a tokenizer that never joins two words.

    Text repeats its words, so most of them are tokenized once per task. Plain words, letters with
    a full stop or comma at most, go straight to the tokenizer's merge model; the rest takes the
    tokenizer's whole way.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _ByteLetters()
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        core = lower.rstrip(".,")
        if core.isalpha() and (core.isascii() or "Σ" not in word and unicodedata.is_normalized("NFC", word)):
            if core != word:
                packed = self[core] + self[lower[len(core):]]
            else:
                packed = self._packed([t.id for t in self.model.tokenize(core if core.isascii() else core.translate(self.letters))])
        else:
            packed = self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) > REMEMBERED:
            self.clear()
            self[""] = b""
        self[word] = packed
        return packed

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def of_text(self, text: str) -> bytes:
        for space in "\n\t\r":
            text = text.replace(space, " ")
        return b"".join(map(self.__getitem__, text.split(" ")))


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048) -> DataFrame:
    """Tokenize each document, end it with id 0 and cut it into pieces of ``max_tokens``.

    Returns ``doc_id, piece, start, length, ids_crc32``; null texts count as empty. The tokenizer
    must drop white space and lower-case, as word-end vocabularies do.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, width, end = WordIds(tokenizer_path), 4 * max_tokens, END.to_bytes(4, "little")
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.of_text(text) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    pieces = docs.select(F.col("doc_id").cast("string"), text_of("text").alias("text")).mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, longest first, each into the open bin that it fills best.

    Returns each item's bin and offset, and each bin's free room. Bins are listed by free room, and
    a bit mask of the rooms in use finds the tightest fit in one step.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        fits = used >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            at = by_room[free].pop()
            if not by_room[free]:
                used &= ~(1 << free)
        else:
            free, at = capacity, len(room)
            room.append(capacity)
        bins[item], offsets[item] = at, capacity - free
        room[at] = left = free - length
        by_room[left].append(at)
        used |= 1 << left
    return bins, offsets, np.asarray(room, np.int64)


def _pack_round(level: int, last: bool, capacity: int):
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bin", "offset", "doc_id", "piece"], kind="stable").reset_index(drop=True)
        item, _ = pd.factorize(rows["bin"])
        lengths = np.bincount(item, rows["length"]).astype(np.int64)
        bins, offsets, room = best_fit(lengths, capacity)
        on = (room > NEARLY_FULL * capacity) & (not last)
        rows["offset"] = rows["offset"] + offsets[item]
        rows["bin"] = (level << 56) + (int(key[0]) << 28) + bins[item]
        rows["done"] = ~on[bins[item]]
        return rows.drop(columns="cell")

    return pack


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Give each piece a sequence and an offset in it.

    ``pieces`` is a stored table of ``doc_id, piece, start, length, ids_crc32``. Adds ``sequence_id``
    and ``offset``. Pieces of full length are sequences of their own. Repeated rows are packed as
    often as they come; an empty table gives an empty result.
    """
    numbered = pieces.withColumn("bin", F.monotonically_increasing_id())
    full = numbered.where(F.col("length") == max_tokens).select(
        *pieces.columns, (-1 - F.col("bin")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    items = numbered.where(F.col("length") < max_tokens).withColumn("offset", F.lit(0).cast("long")).withColumn(
        "doc_id", F.col("doc_id").cast("string"))  # pandas would round ids beside a null
    rows = sequences = items.count()
    parts, level = [], 1
    while rows:
        cells = -(-rows // CELL_ROWS)
        dealt = items.withColumn("cell", F.pmod(F.xxhash64(F.lit(level), "bin"), F.lit(cells)).cast("int"))
        packed = saved(dealt.groupBy("cell").applyInPandas(_pack_round(level, cells == 1, max_tokens), PLACED), "packing-round")
        left = packed.where("not done").agg(F.count("*"), F.count_distinct("bin")).first()
        made = packed.where("done").select("bin").distinct().count() + left[1]
        if sequences - made < LEAST_SAVED * sequences:
            parts.append(packed)
            break
        parts.append(packed.where("done"))
        items, rows, sequences, level = packed.where("not done").drop("done"), left[0], left[1], level + 1
    result = full
    for part in parts:
        result = result.unionByName(part.drop("done").withColumnRenamed("bin", "sequence_id").withColumn(
            "doc_id", F.col("doc_id").cast(pieces.schema["doc_id"].dataType)))
    return result


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, max_tokens: int = 2048) -> DataFrame:
    """Pack ``docs`` (``doc_id, text``) into few sequences of at most ``max_tokens`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null or
    empty text is one piece, the end token alone. Repeated rows and rows without an id are packed like
    others, as often as they come; other columns are ignored. An empty table gives an empty result.
    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(saved(tokenized_pieces(docs, path, max_tokens), "tokenized-pieces"), max_tokens)
