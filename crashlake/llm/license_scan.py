"""Licences of files: notices in their texts, or else the licence file of the nearest directory above.

A notice is a run of lines written mostly in the words of licence templates. It is compared with every template by
the cosine of sparse TF-IDF vectors. Files without a notice inherit from licence files by joins on paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices by SPDX identifier, as their licences or publishers word them.
_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
_SHARED_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_CC = "This work is licensed under a Creative Commons Attribution{} {} International License"
TEMPLATES = {
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3", _GNU.format("GNU Affero General Public License", 3)],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", _SHARED_BSD],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        _SHARED_BSD + ". Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", _CC.format("", 4.0)],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", _CC.format("-NonCommercial", 4.0)],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", _CC.format("-NoDerivatives", 4.0)],
    "CC-BY-SA-3.0": ["Licensed under CC BY-SA 3.0", _CC.format("-ShareAlike", 3.0)],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", _CC.format("-ShareAlike", 4.0)],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", _GNU.format("GNU General Public License", 2)],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", _GNU.format("GNU General Public License", 3)],
    "ISC": ["Released under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1", _GNU.format("GNU Lesser General Public License", 2.1)],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3", _GNU.format("GNU Lesser General Public License", 3)],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
#: Words that tell neighbouring licences apart, each with the mark it stands for. A notice must have all marks of a
#: template and no other; so must its version.
MARKS = {
    "affero": "affero",
    "endorse": "endorse",
    "lesser": "lesser",
    "library": "lesser",
    "nc": "nc",
    "noncommercial": "nc",
    "nd": "nd",
    "noderivatives": "nd",
    "noderivs": "nd",
    "sa": "sa",
    "sharealike": "sa",
}
VERSION = re.compile(r"(?:\bversion|\bv\.?|\bby(?:-[a-z]+)*|\battribution[a-z-]*)\s*([0-9]+(?:\.[0-9]+)*)|\b([0-9])-clause")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def marks(notice: str) -> set[str]:
    """What tells a notice in lower case apart from those of neighbouring licences."""
    versions = {(version or clauses).removesuffix(".0") for version, clauses in VERSION.findall(notice)}
    return versions | {MARKS[word] for word in WORD.findall(notice) if word in MARKS}


class NoticeMatcher:
    """TF-IDF vectors of the templates; a word's weight falls with the number of templates that have it."""

    def __init__(self, templates: dict[str, list[str]]):
        texts = [(name, text.lower()) for name, texts in sorted(templates.items()) for text in texts]
        counted = [Counter(WORD.findall(text)) for _, text in texts]
        having = Counter(word for words in counted for word in words)
        self.weight = {word: math.log((1 + len(counted)) / (1 + n)) + 1 for word, n in having.items()}
        self.rare = math.log(1 + len(counted)) + 1
        self.templates = [(name, self.vector(words), marks(text)) for (name, text), words in zip(texts, counted)]

    def vector(self, words: Counter) -> dict[str, float]:
        found = {word: n * self.weight.get(word, self.rare) for word, n in words.items()}
        length = math.sqrt(sum(x * x for x in found.values()))
        return {word: x / length for word, x in found.items()}

    def notices(self, text: str) -> Iterator[str]:
        """Each run of lines that have half of their words from the templates, in lower case."""
        run: list[str] = []
        for line in text.lower().split("\n"):
            words = WORD.findall(line)
            if words and 2 * sum(word in self.weight for word in words) >= len(words):
                run.append(line)
            elif words and run:
                yield "\n".join(run)
                run = []
        if run:
            yield "\n".join(run)

    def best(self, text: str, least: float) -> tuple[str | None, float | None]:
        """The most similar template of any notice with the same marks, the first by name among equals."""
        name, score = None, least
        for notice in self.notices(text):
            vector, found = self.vector(Counter(WORD.findall(notice))), marks(notice)
            for template, weights, own in self.templates:
                if found != own:
                    continue
                cosine = sum(x * weights.get(word, 0.0) for word, x in vector.items())
                if cosine > score or (cosine == score and name is None):
                    name, score = template, cosine
        return (name, score) if name else (None, None)


def own_license(text: Column, least: float = 0.6, templates: dict[str, list[str]] | None = None) -> Column:
    """Licence named in a column of whole texts: a struct of ``license`` and ``score``, null where no notice reaches ``least``."""
    templates = templates or TEMPLATES

    @F.pandas_udf("license string, score double")
    def matched(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = NoticeMatcher(templates)
        for part in parts:
            yield pd.DataFrame([matcher.best(t or "", least) for t in part], columns=["license", "score"]).astype({"license": object, "score": float})

    # Marked so that the optimizer evaluates it once, not again for each filter on its result.
    return matched.asNondeterministic()(text.cast("string"))


def license_files(files: DataFrame, least: float = 0.6, key: str = "doc_id", path: str = "path", text: str = "text") -> DataFrame:
    """Licence of every file: the key, path, ``license``, ``score`` and ``origin`` (``own``, ``inherited`` or null).

    A file without a notice takes the licence of the nearest directory at or above its own that holds a licence file
    (of several there the best match, then the first by name). If no licence file there is recognised, the file has no known
    licence, whatever lies further up. Null texts have no notice; a null path inherits nothing.
    """
    parts = F.split(F.col("path"), "/")
    own = files.select(F.col(key).alias("key"), F.col(path).alias("path"), own_license(F.col(text), least).alias("own"))
    own = own.select("key", "path", "own.*", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("folder"), F.element_at(parts, -1).alias("name"))
    # Without the texts this is small; the joins below would otherwise compare each text again.
    own = own.checkpoint()

    best = F.min(F.struct(F.col("license").isNull(), -F.col("score"), "name", "license"))["license"].alias("granted")
    granted = own.where(F.col("name").rlike(LICENCE_FILE)).groupBy(F.col("folder").alias("above")).agg(best)

    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(names, 1, n), "/").alias("above")))
    folders = own.where("license IS NULL AND folder IS NOT NULL").select("folder").distinct().select("folder", F.inline(above))
    nearest = folders.join(granted, "above").groupBy("folder").agg(F.max(F.struct("depth", "granted"))["granted"].alias("granted"))
    found = own.join(nearest, "folder", "left")
    origin = F.when(F.col("license").isNotNull(), "own").when(F.col("granted").isNotNull(), "inherited")
    return found.select(F.col("key").alias(key), "path", F.coalesce("license", "granted").alias("license"), "score", origin.alias("origin"))
