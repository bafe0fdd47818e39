"""Licence statements in documents, by a passage classifier whose families a template must confirm."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake.llm.linear import fit_logistic, folds, predict

#: Usual notices and opening grants of each licence family.
TEMPLATES = {
    "agpl": [
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more details.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "cc-by-nc-nd": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ],
    "cc-by-nc-sa": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "cc-by-nd": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is dedicated to the public domain under the CC0 1.0 Universal Public Domain Dedication.",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which is available at",
        "Licensed under the Eclipse Public License, version 2.0.",
    ],
    "gfdl": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3 or any later version published by the Free Software Foundation.",
        "This text is licensed under the GNU Free Documentation License.",
    ],
    "gpl": [
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
    ],
    "lgpl": [
        "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is MIT licensed.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
}
#: Words and word pairs that turn one licence into another. A passage must hold those of the template that confirms it,
#: and none that its family's templates lack.
TELLING = frozenset({
    "affero", "lesser", "noncommercial", "noderivatives", "noderivs", "sharealike",
    ("non", "commercial"), ("no", "derivatives"), ("share", "alike"), ("by", "nc"), ("by", "nd"), ("by", "sa"), ("nc", "nd"), ("nc", "sa"),
})
#: What may follow a family's name in a short identifier: versions, clause counts and the like.
IDENTIFIER_REST = re.compile(r"(?:-?v?[0-9][0-9.]*|-clause|-only|-or-later|\+)*")
#: A tag such as ``SPDX-License-Identifier: MIT OR Apache-2.0`` or ``"license": "MIT"``.
IDENTIFIER_TAG = re.compile(
    r"""\b(spdx-license-identifier|licen[sc]e)["']?[ \t]*[:=][ \t]*["']?\(*([a-z0-9.+-]+(?:\)*[ \t]+(?:or|and)[ \t]+\(*[a-z0-9.+-]+)*)""", re.I
)
WORD = re.compile(r"[^\W\d_]+")
#: Words of a piece at most. Lines are cut into pieces, and neighbouring pieces are joined into passages.
PIECE_WORDS = 15
#: Words of a joined passage at most; the longest notices have about 80.
PASSAGE_WORDS = 120
#: Ordinary paragraphs that the classifier learns its unknown class from, at most; chosen by a hash.
ORDINARY_ROWS = 4_000
#: Damaged copies of each template in the training set.
COPIES = 30
#: Share of a template's word pairs that a passage must hold to confirm a prediction.
CONFIRMED = 0.6
#: Share of held-out statements of each family that the calibrated threshold must still accept.
ACCEPTED = 0.98


def grams_of(paragraph: str) -> set:
    """Words and word pairs, in lower case; numbers are left out, since versions differ."""
    words = WORD.findall(paragraph.lower())
    return {*words, *zip(words, words[1:])}


def identified(line: str) -> list[str]:
    """Families that a line's short identifiers name; ``unknown`` for other identifiers after the standard tag."""
    families = []
    for tag, value in IDENTIFIER_TAG.findall(line):
        for name in re.split(r"[() \t]+(?:or|and)[() \t]+", value.lower()):
            name = name.rstrip(".")
            family = next((f for f in TEMPLATES if name.startswith(f) and IDENTIFIER_REST.fullmatch(name[len(f) :])), None)
            if family or tag.lower().startswith("spdx"):
                families.append(family or "unknown")
    return list(dict.fromkeys(families))


@dataclass
class LicenseModel:
    """One linear model for each family over the templates' own n-grams."""

    places: dict
    families: list[str]
    weights: np.ndarray  # a row for each family, the intercept last
    thresholds: np.ndarray
    held: np.ndarray  # templates by places: 1 for each word pair of a template
    owner: np.ndarray  # family number of each template
    telling: list[set]  # what each template holds of ``TELLING``

    def classify(self, grams: set, around: set = frozenset()) -> tuple[str, float, float, int] | None:
        """Family, probability, template overlap and matched word pairs of a passage; None if nothing speaks for a licence.

        ``family`` is ``unknown`` if only the model or only a template is sure,
        or if the passage or the text that it goes on in (``around``) tells of another licence.
        """
        at = [self.places[g] for g in grams]
        scores = 1 / (1 + np.exp(-(self.weights[:, at].sum(axis=1) + self.weights[:, -1])))
        matched = self.held[:, at].sum(axis=1)
        shares = matched / self.held.sum(axis=1)
        best = int(scores.argmax())
        likely, confirmed = scores[best] >= self.thresholds[best], shares >= CONFIRMED
        told = TELLING & (grams | around)
        allowed = set().union(*(t for t, owner in zip(self.telling, self.owner) if owner == best))
        own = confirmed & (self.owner == best) & np.array([t <= told <= allowed for t in self.telling])
        if not likely and not confirmed.any():
            return None
        sure = likely and own.any()
        pairs = matched[own if sure else confirmed if confirmed.any() else slice(None)].max()
        return self.families[best] if sure else "unknown", float(scores[best]), float(shares[self.owner == best].max()), int(pairs)

    def statements(self, text: str) -> list[tuple[int, str, float, float]]:
        """Line number, family, probability and template overlap of every statement, however its lines are wrapped."""
        made, run, last = [], [], None
        for number, line in enumerate(text.split("\n")):
            words = WORD.findall(line.lower())
            if not words:  # blank, or only a comment mark
                made += self._best_of(run)
                run, last = [], None
                continue
            if ("license" in words or "licence" in words) and (named := identified(line)):
                made += [(number, family, 1.0, 1.0) for family in named]
                words = WORD.findall(IDENTIFIER_TAG.sub(" ", line).lower())
            for start in range(0, len(words), PIECE_WORDS):
                piece = words[start : start + PIECE_WORDS]
                link = (last, piece[0])
                linked = link in self.places
                pairs = self.places.keys() & zip(piece, piece[1:])
                if run and not (linked or run[-1][3]):  # the piece before has no word pair of a template
                    made += self._best_of(run[:-1])
                    run = []
                if linked and run:
                    run[-1][3] = True
                grams = pairs | (self.places.keys() & piece)
                # what the words at either end tell also counts for the piece before and the one after
                ends = [grams & TELLING if linked else TELLING & {*piece[:3]}, TELLING & {*piece[-3:]}]
                run.append([number, len(piece), grams, bool(pairs) or linked, link if linked else None, *ends])
                last = piece[-1]
        return sorted(made + self._best_of(run))

    def _best_of(self, run: list) -> list[tuple[int, str, float, float]]:
        """Statements among neighbouring pieces: those with most of a template first, each in the fewest pieces that hold it."""
        found = []
        for i in range(len(run)):
            grams, words = set(), 0
            for j in range(i, len(run)):
                words += run[j][1]
                if words > PASSAGE_WORDS:
                    break
                grams |= run[j][2]
                if j > i and run[j][4]:
                    grams.add(run[j][4])
                around = run[i - 1][6] if i else set()
                around = around | run[j + 1][5] if j + 1 < len(run) else around
                if any(isinstance(g, tuple) for g in grams) and (made := self.classify(grams, around)):
                    family, score, overlap, pairs = made
                    found.append((family == "unknown", -pairs, j - i, i, (run[i][0], family, score, overlap)))
        taken, chosen = set(), []
        for *_, length, i, statement in sorted(found):
            if taken.isdisjoint(range(i, i + length + 1)):
                taken.update(range(i, i + length + 1))
                chosen.append(statement)
        return chosen


def damaged(template: str, filler: list[str], rng: random.Random) -> str:
    """A made copy of a template: some words lost, some ordinary words around it."""
    words = [w for w in template.split() if rng.random() > 0.08] or template.split()
    around = [rng.choice(filler) for _ in range(rng.randrange(0, 12))] if filler else []
    cut = rng.randrange(0, len(around) + 1)
    return " ".join([*around[:cut], *words, *around[cut:]])


def fit_license_model(ordinary: list[str], templates: dict[str, list[str]] = TEMPLATES) -> LicenseModel:
    """Fit on damaged templates against each other and ``ordinary`` paragraphs.

    Each family's threshold is calibrated on out-of-fold predictions: as high
    as still accepts nearly all of its statements, but never below one half.
    """
    rng = random.Random(0)
    filler = [w for p in ordinary[:500] for w in p.split()[:20]]
    pairs = [(f, frozenset(g for g in grams_of(t) if isinstance(g, tuple))) for f, ts in templates.items() for t in ts]
    places = {g: i for i, g in enumerate(sorted({g for ts in templates.values() for t in ts for g in grams_of(t)} | TELLING, key=str))}
    known = [p for _, p in pairs]
    plain = [g for g in map(grams_of, ordinary) if all(len(p & g) < CONFIRMED * len(p) / 2 for p in known)]
    rows = [(f, grams_of(damaged(t, filler, rng))) for f, ts in templates.items() for t in ts for _ in range(COPIES)]
    rows += [("unknown", g) for g in plain]
    x = np.zeros((len(rows), len(places)), np.float32)
    for i, (_, grams) in enumerate(rows):
        x[i, [places[g] for g in grams & places.keys()]] = 1
    family, fold = np.array([f for f, _ in rows]), folds(len(rows), 3)
    weights, thresholds = [], []
    for name in templates:
        y = (family == name).astype(float)
        held_out = np.zeros(len(rows))
        for f in range(3):
            held_out[fold == f] = predict(x[fold == f], fit_logistic(x[fold != f], y[fold != f], steps=10))
        weights.append(fit_logistic(x, y, steps=10))
        thresholds.append(max(0.5, float(np.quantile(held_out[y == 1], 1 - ACCEPTED))))
    held = np.zeros((len(pairs), len(places)), np.float32)
    for i, (_, own) in enumerate(pairs):
        held[i, [places[g] for g in own]] = 1
    names = list(templates)
    telling = [TELLING & grams_of(t) for ts in templates.values() for t in ts]
    return LicenseModel(places, names, np.array(weights), np.array(thresholds), held, np.array([names.index(f) for f, _ in pairs]), telling)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each statement of a licence.

    Returns ``id_col``, ``paragraph`` (number of the line it starts in, from
    0), ``family``, ``probability`` and ``template_overlap``. ``family`` is
    ``unknown`` where a passage reads like a licence but no family is certain.
    Statements may be wrapped over several lines, stand behind comment marks,
    or be short identifiers, where each named family gets a row. Null and
    empty texts have none. Repeated rows are reported each; other columns are
    ignored.

    The classifier is trained here on the templates and at most
    ``ORDINARY_ROWS`` of the documents' own first paragraphs.
    """
    first = docs.select(F.substring_index(F.col(text_col), "\n", 1).alias("line")).where("line <> ''")
    ordinary = [r["line"] for r in first.distinct().orderBy(F.xxhash64("line"), "line").limit(ORDINARY_ROWS).collect()]
    model = docs.sparkSession.sparkContext.broadcast(fit_license_model(ordinary))

    def run(batches):
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                made = model.value.statements(text or "")
                rows += [row] * len(made)
                found += made
            numbers, families, scores, overlaps = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(numbers, pa.int32()),
                    pa.array(families, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array(overlaps, pa.float64()),
                ],
                names=[id_col, "paragraph", "family", "probability", "template_overlap"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, paragraph int, family string, probability double, template_overlap double"
    return docs.select(id_col, text_col).mapInArrow(run, schema)
