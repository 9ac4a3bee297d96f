"""Find the licence of each file: from its own text, or else from the nearest licence file above it.

Every line, every paragraph and the whole of a text are compared with licence
templates by the cosine of their TF-IDF vectors.  The vectors are sparse: only
template terms have a place, all other words add to the length.  A file whose
text names no licence takes that of the licence file in its own folder or in
the closest folder above.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.text import LOWER_CODES, SubstringHasher, runs, words
from roadrisk.llm.toxicity import TERM_ENDS

#: Notices by which texts name their licence; a licence may have several.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to "
            "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
]
#: Licences that add a condition to the notice of a wider family; they win over any other notice of the text.
NARROWER = {"BSD-3-Clause"}
#: Version numbers: a notice must have those of its template.
VERSIONS = ["1", "2", "3", "4"]
#: Words that tell licences of a family apart, by a word that its notices share: notice and template must agree in them.
TELLING = {"gnu": ["affero", "lesser"], "cc": ["nc", "nd", "sa"], "commons": ["noncommercial", "noderivatives", "sharealike"]}
UNKNOWN = "unknown"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)(\.[a-z]+)?$"
LEAST_COSINE = 0.8


def _line_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, first = words(data, offsets, TERM_ENDS)
    return SubstringHasher(data, LOWER_CODES)(starts, ends), starts, first


def _word_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return _line_words(data, np.array([0, len(data)]))[0][0]


class Templates:
    """Term names of the templates, and their unit vectors once term weights are known."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        texts = pa.array([text for _, text in templates], pa.string())
        ((data, offsets),) = runs(texts, 1 << 30)
        hashed, _, first = _line_words(data, offsets)
        listed = {word: _word_hash(word) for word in [*VERSIONS, *TELLING, *sum(TELLING.values(), [])]}
        self.terms = np.unique(np.concatenate([hashed, np.array([*listed.values()], np.uint64)]))
        self.counts = np.zeros((len(templates), len(self.terms)))
        np.add.at(self.counts, (np.repeat(np.arange(len(templates)), np.diff(first)), self.places(hashed)), 1)
        place = {word: int(np.searchsorted(self.terms, h)) for word, h in listed.items()}
        #: Terms that a notice must have, and must not have, to bear a template's name.
        self.needed, self.barred = np.zeros_like(self.counts), np.zeros_like(self.counts)
        for word in VERSIONS:
            self.needed[:, place[word]] = self.counts[:, place[word]] > 0
        for family, kinds in TELLING.items():
            for word in kinds:
                has, related = self.counts[:, place[word]] > 0, self.counts[:, place[family]] > 0
                self.needed[:, place[word]], self.barred[:, place[word]] = has & related, ~has & related

    def places(self, hashed: np.ndarray) -> np.ndarray:
        """Place of each hash among the terms, -1 for other words."""
        place = np.minimum(np.searchsorted(self.terms, hashed), len(self.terms) - 1)
        return np.where(self.terms[place] == hashed, place, -1)


def own_licences(files: DataFrame, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``files`` with ``licence`` and ``cosine`` of the best template, null where none reaches ``LEAST_COSINE``.

    Version numbers and the words in ``TELLING`` must agree with the template.
    Term weights come from the counts of all texts.  A null text counts as
    empty and names no licence.  Equal cosines go to the earlier template.
    """
    known = Templates(templates)

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in runs(texts):
            hashed, _, first = _line_words(data, offsets)
            place = known.places(hashed)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            pairs = np.unique(row[place >= 0] * len(known.terms) + place[place >= 0])
            out += np.split(pairs % len(known.terms), np.searchsorted(pairs, np.arange(1, len(offsets) - 1) * len(known.terms)))
        return pa.array(out, pa.list_(pa.int32()))

    counts = files.select(F.explode(present(text)).alias("term")).groupBy("term").count().collect()
    total, seen = files.count(), np.zeros(len(known.terms))
    for r in counts:
        seen[r.term] = r["count"]
    weight = 1 + np.log((1 + total) / (1 + seen))
    # Words outside the templates weigh as much as the median template term.
    other = float(np.median(weight))
    unit = known.counts * weight
    unit = (unit / np.linalg.norm(unit, axis=1, keepdims=True)).T.copy()

    telling = np.flatnonzero((known.needed + known.barred).any(axis=0))
    narrower = np.array([name in NARROWER for name in known.names])

    def best(place: np.ndarray, part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Best template and cosine of each part; ``part`` numbers the part of each word."""
        inside = place >= 0
        pairs, times = np.unique(part[inside] * len(weight) + place[inside], return_counts=True)
        row, column = np.divmod(pairs, len(weight))
        value = times * weight[column]
        length = np.bincount(row, value ** 2, parts) + other ** 2 * np.bincount(part[~inside], minlength=parts)
        # A part that is mostly other words cannot be near a template.
        near = np.flatnonzero((np.bincount(row, value ** 2, parts) >= LEAST_COSINE ** 2 * length) & (length > 0))
        pick = np.isin(row, near)
        dots = np.zeros((len(near), unit.shape[1]))
        np.add.at(dots, np.searchsorted(near, row[pick]), value[pick][:, None] * unit[column[pick]])
        cosine, name = np.zeros(parts), np.zeros(parts, int)
        if len(near):
            dots /= np.sqrt(length[near])[:, None]
            has = np.zeros((len(near), len(telling)))
            tells = pick & np.isin(column, telling)
            has[np.searchsorted(near, row[tells]), np.searchsorted(telling, column[tells])] = 1
            dots[((1 - has) @ known.needed[:, telling].T + has @ known.barred[:, telling].T) > 0] = 0
            name[near], cosine[near] = (dots > dots.max(axis=1, keepdims=True) - 1e-12).argmax(axis=1), dots.max(axis=1)
        return name, cosine

    @F.arrow_udf("struct<licence:string,cosine:double>")
    def licence(texts: pa.Array) -> pa.Array:
        names, cosines = [], []
        for data, offsets in runs(texts):
            hashed, starts, first = _line_words(data, offsets)
            place, row = known.places(hashed), np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            line_end = np.flatnonzero(data == 0x0A)
            blank = line_end[1:][np.diff(line_end) == 1] if len(line_end) else line_end
            top, found = np.full(len(offsets) - 1, 0), np.zeros(len(offsets) - 1)
            for ends in (line_end, blank, np.zeros(0, int)):
                cut = np.unique(np.concatenate([offsets[:-1], ends + 1]))
                part = np.searchsorted(cut, starts, "right") - 1
                name, cosine = best(place, part, len(cut))
                owner = np.searchsorted(offsets, cut, "right") - 1
                for p in np.flatnonzero(cosine >= LEAST_COSINE):
                    if (narrower[name[p]], cosine[p]) > (narrower[top[owner[p]]] and found[owner[p]] > 0, found[owner[p]]):
                        top[owner[p]], found[owner[p]] = name[p], cosine[p]
            names += [known.names[t] if c else None for t, c in zip(top, found, strict=True)]
            cosines += [float(c) if c else None for c in found]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(cosines, pa.float64())], ["licence", "cosine"])

    found = files.drop("licence", "cosine").withColumn("__found", licence(text))
    return found.select("*", "__found.licence", "__found.cosine").drop("__found")


def with_inherited(files: DataFrame, path: str = "path") -> DataFrame:
    """``files`` with ``licence_from``, and with ``licence`` filled from the nearest licence file above.

    ``files`` has ``licence``, null where a file names none.  Its own licence
    comes from its own path.  A licence file that names none is ``unknown``,
    and so are the files that it is nearest to.  Where a folder has several
    licence files, the first known one by name counts.  A file with a null
    path, or with no licence file above it, keeps its null.
    """
    folder, name = F.regexp_extract(path, r"^(.*)/[^/]*$", 1), F.regexp_extract(path, r"([^/]*)$", 1)
    files = files.withColumn("licence", F.coalesce("licence", F.when(name.rlike(LICENCE_FILE), UNKNOWN)))
    given = (files.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("folder"))
             .agg(F.min(F.struct((F.col("licence") == UNKNOWN).alias("last"), F.col(path).alias("from"), "licence")).alias("given")))
    steps = F.split(F.regexp_extract("file", r"^(.*)/[^/]*$", 1), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda depth: F.struct(
        depth.alias("depth"), F.array_join(F.slice(steps, 1, depth), "/").alias("folder")))
    wanting = files.where(F.col("licence").isNull() & F.col(path).isNotNull()).select(F.col(path).alias("file")).distinct()
    wanting = wanting.select("file", F.explode(above).alias("up")).select("file", "up.depth", "up.folder")
    nearest = (wanting.join(given, "folder").groupBy("file").agg(F.max_by("given", "depth").alias("given")))
    return files.join(nearest, F.col(path) == F.col("file"), "left").select(
        *(F.coalesce("licence", "given.licence").alias("licence") if c == "licence" else F.col(f"`{c}`") for c in files.columns),
        F.when(F.col("licence").isNotNull(), F.col(path)).otherwise(F.col("given.from")).alias("licence_from"))


def scan(files: DataFrame) -> DataFrame:
    """The licence of each file of a tree: path and further columns but the text, licence, cosine and licence_from."""
    return with_inherited(own_licences(files).drop("text"))
