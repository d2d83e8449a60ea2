"""License scan by patience alignment.

Texts are compared with license notices word by word. Words that occur once in both are anchors; the
longest run of anchors in the same order is kept, and the gaps between them are aligned in the same
way. The share of a notice's words that the alignment covers tells how much of it the text quotes,
also if it was wrapped, shortened or lightly edited.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.tables import text_of

_GNU = {"GPL": ("General", "GPL", "program", {"2": "June 1991", "3": "29 June 2007"}), "LGPL": ("Lesser General", "LGPL", "library", {"2.1": "February 1999", "3": "29 June 2007"}),
        "AGPL": ("Affero General", "AGPL", "program", {"3": "19 November 2007"})}
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _published() -> Iterator[tuple[str, str]]:
    """Licenses and their notices, as their publishers word them and as authors shorten them.

    Words between asterisks tell the license from others. A quote must have them, side by side.
    """
    names = [("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache Software License, Version 2.0"),
             ("MIT", "MIT License"), ("ISC", "ISC License"), ("MPL-2.0", "Mozilla Public License, v. 2.0"),
             ("EPL-2.0", "Eclipse Public License 2.0"), ("BSL-1.0", "Boost Software License, Version 1.0"),
             ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("CC0-1.0", "CC0 1.0")]
    for key, (kind, short, work, versions) in _GNU.items():
        for version, date in versions.items():
            license = f"{key}-{version if '.' in version else version + '.0'}"
            names += [(license, f"GNU {kind} Public License, version {version}"), (license, f"GNU {short} version {version}"),
                      (license, f"{short} version {version}"), (license, f"{short}v{version}")]
            yield license, f"*GNU {kind} Public License version {version}*, {date}"
            for thing in {work, "program"}:
                start = f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the"
                yield license, (f"{start} *GNU {kind} Public License* as published by the Free Software Foundation, either "
                                f"*version {version} of the License*, or (at your option) any later version")
                yield license, f"{start} *GNU {kind} Public License version {version}* as published by the Free Software Foundation"
    for key, name in _COMMONS.items():
        for version in ("4.0", "3.0", "2.5", "2.0"):
            license = f"CC-{key}-{version}"
            names.append((license, f"CC {key} {version}"))
            older = name.replace("NoDerivatives", "NoDerivs")
            for spelled in {name, older, re.sub("(?<=[a-z])(?=[A-Z])", "-", older)}:
                yield license, f"This work is licensed under a *Creative Commons {spelled} {version}* International License"
                yield license, f"Licensed under *Creative Commons {spelled} {version}*"
    for license, name in names:
        for start in ("This work is licensed under the", "Licensed under the", "Released under the", "Licensed under"):
            yield license, f"{start} *{name}*"
    for license in sorted({license for license, _ in names}):
        yield license, f"SPDX-License-Identifier: *{license}*"
    yield "MIT", ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to *deal in the Software* without restriction")
    yield "ISC", ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted, *provided that the above copyright notice* and this permission notice appear in all copies")
    yield "BSD", ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met")
    yield "BSD-3-Clause", ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                           "promote products derived from this software without specific prior written permission")
    yield "MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*"
    yield "EPL-2.0", ("This program and the accompanying materials are made available under the terms of the "
                      "*Eclipse Public License 2.0*")
    yield "CC0-1.0", ("To the extent possible under law, the author has *waived all copyright* and related or neighboring "
                      "rights to this work")
    yield "CC0-1.0", "Creative Commons Legal Code *CC0 1.0 Universal*"
    yield "Apache-2.0", "*Apache License Version 2.0*, January 2004"
    yield "Unlicense", "This is free and *unencumbered software* released into the public domain"


#: Licenses with their notices.
NOTICES = tuple(_published())
WORDS = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
VERSION = re.compile(r"v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)?")


def _longest_rising(pairs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence, of pairs in order of their first number, whose second number rises."""
    tops: list[int] = []
    piles: list[int] = []
    before = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [b], [i]
    rising, i = [], piles[-1] if piles else -1
    while i >= 0:
        rising.append(pairs[i])
        i = before[i]
    return rising[::-1]


def align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Positions of matching words of ``a`` and ``b``, in order, found by patience alignment."""
    matched, open_ranges = [], [(0, len(a), 0, len(b))]
    while open_ranges:
        a0, a1, b0, b1 = open_ranges.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {word: i for i, word in enumerate(b[b0:b1], b0) if once_b[word] == 1}
        anchors = _longest_rising([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if once_a[w] == 1 and w in place])
        if anchors:
            matched += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            open_ranges += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if p + 1 < r and q + 1 < s]
    return sorted(matched)


def _words(text: str) -> Iterator[tuple[str, int, int]]:
    """Lower-case words with start and end. "version 2", "v2" and "2.0" are all "2", "licence" is "license"."""
    for found in WORDS.finditer(text):
        word = found[0].lower()
        if word not in ("version", "v"):
            number = VERSION.fullmatch(word)
            yield number[1] if number else word.replace("licence", "license"), found.start(), found.end()


@lru_cache(maxsize=8)
def _split(notices: tuple[tuple[str, str], ...]) -> dict[str, list[tuple[str, list[str], Counter[str], list[range]]]]:
    """Each notice's license, words, how often it has each of them, and where those stand that it must have.

    Notices are listed under the longest word that they must have, or under the empty text.
    """
    split = defaultdict(list)
    for license, notice in notices:
        words, must = [], []
        for i, part in enumerate(notice.split("*")):
            start = len(words)
            words += [word for word, _, _ in _words(part)]
            must += [range(start, len(words))] if i % 2 else []
        key = max((words[i] for part in must for i in part), key=len, default="")
        split[key].append((license, words, Counter(sorted(words, key=len, reverse=True)), must))
    return dict(split)


def _has(pairs: Sequence[tuple[int, int]], must: Sequence[range]) -> bool:
    """Whether an alignment has the words that a quote must have, side by side."""
    place = {b: a for a, b in pairs}
    return all(i in place and place[i] - place.get(part[0], -1) == i - part[0] for part in must for i in part)


def _held(times: Counter[str], spare: float, places: Mapping[str, Sequence[int]]) -> Iterator[str]:
    """Words of which every quote has at least one: the rarest, until they are more than it may lack."""
    for word in sorted(times, key=lambda w: len(places.get(w, ()))):
        yield word
        spare -= times[word]
        if spare < 0:
            return


def find_notices(text: str, notices: Sequence[tuple[str, str]] = NOTICES, least: float = 0.8) -> list[tuple[str, int, int, float]]:
    """Quoted notices as license, start, end (code points) and covered share.

    A notice may be quoted several times, which would leave no word unique, and any of its words may be
    missing. So it is aligned with the surroundings of some of its words, half as wide again as the
    notice on either side: as many words as a quote may lack and one more, the text's rarest first.
    """
    lower, here, wanted = text.lower().replace("licence", "license"), {}, []
    split = _split(tuple(notices))
    for license, notice, times, must in chain.from_iterable(split[key] for key in split if key in lower):
        spare = (1 - least) * len(notice) + 1e-9
        for word, n in times.items():
            if word not in here:
                here[word] = word in lower
            spare -= 0 if here[word] else n
            if spare < 0:
                break
        else:
            wanted.append((license, notice, times, must))
    if not wanted:
        return []
    listed = list(_words(text))
    spots, words = [(a, b) for _, a, b in listed], [word for word, _, _ in listed]
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        if word in here:
            places.setdefault(word, []).append(i)
    found = []
    for license, notice, times, must in wanted:
        need, slack, done = least * len(notice) - 1e-9, len(notice) // 2, -1
        own = sorted(i for word in times for i in places.get(word, ()))
        held = _held(times, len(notice) - need, places)
        for at, word in sorted((i, word) for word in held for i in places.get(word, ())):
            if at <= done:
                continue
            start = max(done + 1, at - slack - max(i for i, w in enumerate(notice) if w == word))
            end = at - notice.index(word) + len(notice) + slack
            if bisect_left(own, end) - bisect_left(own, start) < need:
                continue
            pairs = align(words[start:end], notice)
            if len(pairs) >= need and _has(pairs, must):  # the quote may go on beyond the surroundings of this word
                wider = align(words[start:start + pairs[-1][0] + 1 + slack], notice)
                pairs = wider if len(wider) > len(pairs) and _has(wider, must) else pairs
                done = start + pairs[-1][0]
                found.append((license, spots[start + pairs[0][0]][0], spots[done][1], len(pairs) / len(notice)))
    best: list[tuple[str, int, int, float]] = []
    for x in sorted(found, key=lambda x: (x[3], x[2] - x[1], x[0]), reverse=True):
        if not any(y[1] < x[2] and x[1] < y[2] for y in best):
            best.append(x)
    return sorted(best, key=lambda x: x[1])


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """Find quoted license notices in every text of ``docs`` (``doc_id, text``).

    Returns one row per input row: ``doc_id``, ``licenses``, the distinct licenses found in order of
    name, ``coverage``, the best covered share (null without any), and ``notices``, an array of spans
    with license, start, end and coverage. Offsets are code points, ends exclusive. Null and empty
    texts quote nothing, repeated rows are scanned each, an empty table gives an empty result.
    """
    notices = tuple(notices)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_notices(text, notices, least) if text else [] for text in batch.pop("text")]
            yield batch.assign(notices=[[
                {"license": a, "start": b, "end": c, "coverage": d} for a, b, c, d in quoted] for quoted in found])

    return (
        docs.select(F.col("doc_id").cast("string"), text_of("text").alias("text"))
        .mapInPandas(scan, "doc_id string, notices array<struct<license:string,start:int,end:int,coverage:double>>")
        .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), F.sort_array(F.array_distinct("notices.license")).alias("licenses"),
                F.array_max("notices.coverage").alias("coverage"), "notices")
    )
