"""Find licence notices in documents.

A multinomial logistic regression over hashed word n-grams, trained on the standard
notices below with words changed and on ordinary paragraphs of the corpus, names the
licence family of every paragraph, or "unknown". A prediction only stands if the
paragraph also shares enough word sequences with a notice of that family. Notices that
are wrapped over lines, or stand within a longer line, are found as runs of words that
hold most of a standard notice's word pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.llm.annotate import annotate
from prodlens.llm.language import fit_temperature, fit_weights, softmax
from prodlens.llm.words import LETTERS, Words, join_hashes, split_words, text_parts

#: Standard notices by licence family, as their authors ask to place them in a work.
NOTICES = {
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
             "This program is licensed under the GNU Affero General Public License, version 3.",
             "SPDX-License-Identifier: AGPL-3.0-only"],
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Use of this source code is governed by a BSD-style license.", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.",
            "This work is released under CC0 1.0 Universal.", "SPDX-License-Identifier: CC0-1.0"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
             "This library is licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only"],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "SPDX-License-Identifier: MIT"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
}
UNKNOWN = "unknown"
FEATURES = 1 << 16
#: Ordinary paragraphs of the corpus that the model is trained on, about.
ORDINARY = 4000
#: Changed versions of each notice that the model is trained on.
VERSIONS = 40
#: Share of the paragraph's and the notice's word pairs that must be common.
LIKENESS = 0.5
#: Share of a notice's word pairs that a run of about its length must hold.
HELD = 0.7


class LicenceModel(NamedTuple):
    families: list[str]
    weights: np.ndarray
    temperature: float
    notices: list[list[np.ndarray]]


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words]:
    """Words by paragraph (a line of the text), and the text of each paragraph."""
    breaks = np.union1d(offsets, np.flatnonzero(data == 10))
    return np.searchsorted(offsets, breaks[:-1], "right") - 1, split_words(data, breaks, LETTERS)


def grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of single words and of pairs of neighbours, in order, with their paragraph."""
    at = words.texts
    same = at[1:] == at[:-1]
    hashes = np.r_[words.hashes, join_hashes(words.hashes[:-1], words.hashes[1:])[same]]
    where = np.r_[at, at[1:][same]]
    order = np.argsort(where, kind="stable")
    return hashes[order], where[order]


def of_text(texts: list[str]) -> list[np.ndarray]:
    """The n-gram hashes of each text."""
    out = []
    for _, _, data, offsets in text_parts(pa.array(texts, pa.string())):
        words = split_words(data, offsets, LETTERS)
        hashes, where = grams(words)
        out += np.split(hashes, np.searchsorted(where, np.arange(1, len(offsets) - 1)))
    return out


def feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def unit(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features with equal weights of length one."""
    at = np.unique(feature(hashes))
    return at, np.full(len(at), 1 / np.sqrt(max(len(at), 1)))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets of n-grams."""
    common = len(np.intersect1d(a, b))
    return common / max(len(np.unique(a)) + len(np.unique(b)) - common, 1)


class NoticePairs:
    """The word pairs of all notices, to find notices anywhere in texts."""

    def __init__(self, notices: list[list[np.ndarray]]):
        # The n-grams of a notice are its words, then its pairs.
        pairs = [(family, np.unique(n[len(n) // 2 + 1:])) for family, all_of in enumerate(notices) for n in all_of]
        self.known = np.unique(np.concatenate([p for _, p in pairs]))
        self.hint = np.zeros(1 << 20, bool)
        self.hint[self.known >> np.uint64(44)] = True
        self.notices = []
        for family, own in pairs:
            others = np.concatenate([p for f, p in pairs if f != family] or [own[:0]])
            self.notices.append((family, len(own), np.isin(self.known, own), np.isin(self.known, np.setdiff1d(own, others))))

    def runs(self, hashes: np.ndarray, texts: np.ndarray, free: np.ndarray) -> list[tuple[float, int, int, int]]:
        """Share, family, first and last word of runs of free words that hold a notice; none overlap.

        A run needs a pair that only notices of its family have: most of the GPL's are the LGPL's too.
        """
        pairs = join_hashes(hashes[:-1], hashes[1:])
        at = np.flatnonzero(self.hint[pairs >> np.uint64(44)] & free[:-1] & free[1:] & (texts[:-1] == texts[1:]))
        which = np.minimum(np.searchsorted(self.known, pairs[at]), len(self.known) - 1)
        same = self.known[which] == pairs[at]
        at, which, found = at[same], which[same], []
        for family, size, own, telling in self.notices:
            mine = own[which]
            place, pair = at[mine], which[mine]
            need, width = int(np.ceil(HELD * size)), size + size // 4 + 1
            if not size or len(place) < need:
                continue
            first, last = place[:len(place) - need + 1], place[need - 1:]
            for i in np.flatnonzero((last - first < width) & (texts[first] == texts[last])).tolist():
                end = np.searchsorted(place, place[i] + width)
                end = i + int(np.searchsorted(texts[place[i:end]], texts[place[i]], "right"))
                held = np.unique(pair[i:end])
                if len(held) >= need and telling[held].any():
                    found.append((len(held) / size, size, family, int(place[i]), int(place[end - 1]) + 1))
        taken, out = np.zeros(len(hashes), bool), []
        for share, _, family, start, end in sorted(found, key=lambda x: (-x[0], -x[1], x[4] - x[3], x[3])):
            if not taken[start:end + 1].any():
                taken[start:end + 1] = True
                out.append((share, family, start, end))
        return out


def train_licences(docs: DataFrame, *, text: str = "text", notices: dict[str, list[str]] = NOTICES, ordinary: int = ORDINARY,
                   seed: int = 0) -> LicenceModel:
    """Fit the classifier on changed notices and a bounded sample of the corpus's paragraphs."""
    random = np.random.default_rng(seed)
    known = {family: of_text(texts) for family, texts in notices.items()}
    lines = docs.select(F.explode(F.split(F.col(f"`{text}`"), "\n")).alias("line")).where("length(line) between 20 and 2000")
    # A draw by hash sends about ``ordinary`` lines to the driver, however many tasks there are.
    draw, share = F.pmod(F.xxhash64("line", F.lit(seed)), F.lit(1 << 40)), min(ordinary / max(lines.count(), 1), 1.0)
    sample = sorted(r.line for r in lines.where(draw < int(share * (1 << 40))).distinct().collect())
    plain = [x for x in of_text(sample) if len(x) and max(likeness(x, n) for all_of in known.values() for n in all_of) < LIKENESS / 2]
    rows, labels = [unit(x) for x in plain], [0] * len(plain)
    for label, texts in enumerate(notices.values(), 1):
        changed = []
        for notice in texts:
            words = notice.split()
            for _ in range(VERSIONS):
                kept = [w for w in words if random.random() > 0.1]
                changed.append(" ".join(kept + ["w" + str(random.integers(1000)) for _ in range(random.integers(0, 4))]))
        rows += [unit(x) for x in of_text(changed)]
        labels += [label] * len(changed)
    order = random.permutation(len(rows))
    rows, target = [rows[i] for i in order], np.array(labels)[order]
    held = np.arange(len(rows)) % 5 == 4
    weights = fit_weights([r for r, h in zip(rows, held) if not h], target[~held], len(notices) + 1, FEATURES)
    scores = np.array([value @ weights[at] for (at, value), h in zip(rows, held) if h])
    return LicenceModel([UNKNOWN, *notices], weights, fit_temperature(scores, target[held]), [[], *known.values()])


def find_licences(docs: DataFrame, model: LicenceModel, keep: list[str] | None = None, *, text: str = "text",
                  name: str = "licences", least: float = LIKENESS) -> DataFrame:
    """The licence notices of every document, as an array beside the ``keep`` columns.

    Each entry has the ``family``, its ``probability``, the ``likeness`` to the closest
    standard notice, and the ``paragraph`` it starts in (from 0, counted by line breaks). For
    a notice over several lines or within one, the likeness is the share of its word pairs. Documents
    without a notice, null and empty texts have an empty array.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    entry = pa.struct([("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64()), ("paragraph", pa.int64())])

    def compute(column: pa.Array) -> pa.Array:
        model = shared.value
        # Only paragraphs with a word pair of some notice can be confirmed as one.
        telling = np.unique(np.concatenate([n for family in model.notices for n in family]))
        hint = np.zeros(1 << 20, bool)
        hint[telling >> np.uint64(44)] = True
        anywhere = NoticePairs(model.notices)
        found: list[list[dict]] = [[] for _ in range(len(column))]
        for row, _, data, offsets in text_parts(column):
            owner, words = paragraphs(data, offsets)
            bounds = words.bounds
            common = np.r_[0, np.cumsum(hint[words.hashes >> np.uint64(44)])]
            share = (common[bounds[1:]] - common[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
            free = np.ones(len(words.hashes), bool)

            def judge(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
                own = words.hashes[start:end]
                hashes = np.r_[own, join_hashes(own[:-1], own[1:])]
                at, value = unit(hashes)
                return hashes, softmax(value @ model.weights[at] / model.temperature)

            def add(p: int, family: int, chance: float, alike: float) -> None:
                line = int(p) - int(np.searchsorted(owner, owner[p]))
                found[row + owner[p]].append({"family": model.families[family], "probability": chance, "likeness": alike, "paragraph": line})

            for p in np.flatnonzero(share >= least / 2):
                hashes, chance = judge(bounds[p], bounds[p + 1])
                best = int(chance.argmax())
                alike = max((likeness(hashes, n) for n in model.notices[best]), default=0.0)
                if best and alike >= least:
                    add(p, best, float(chance[best]), alike)
                    free[bounds[p]:bounds[p + 1]] = False
            lines = words.texts
            for held, family, start, end in anywhere.runs(words.hashes, owner[lines], free):
                add(lines[start], family, float(judge(start, end + 1)[1][family]), held)
        for notices in found:
            notices.sort(key=lambda x: x["paragraph"])
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(entry))], ["all"])

    kind = "all array<struct<family string, probability double, likeness double, paragraph long>>"
    rows = annotate(docs, text, kind, compute, keep, name)
    return rows.withColumn(name, F.col(f"`{name}`.all"))
