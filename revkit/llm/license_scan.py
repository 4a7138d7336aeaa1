"""Finding licence notices in texts.

Texts and templates are reduced to lower-case words without punctuation.  A passage matches a
template by the Dice coefficient of their word bigrams, repeats included.  A text that holds too
few of a template's bigrams for any passage to match is passed over for that template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[a-z0-9]+")

#: Wordings of common licence notices, by SPDX identifier; one licence may have several.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
            "this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this "
                "file except in compliance with the License."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
                "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
             "and redistribute it freely, subject to the following restrictions:"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

# Close relatives differ in a word or two, so each needs its own wording for the better match to win.
for _id, _name, _versions in [
    ("GPL", "GNU General Public License", ["1", "2", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
]:
    for _version in _versions:
        _full_id = f"{_id}-{_version}" if "." in _version else f"{_id}-{_version}.0"
        TEMPLATES.append((_full_id, f"This work is licensed under the {_name}, version {_version}."))
        TEMPLATES += [(_full_id, f"This {_thing} is free software: you can redistribute it and/or modify it under the terms of the {_name} as "
                                 f"published by the Free Software Foundation, either version {_version} of the License, or (at your option) "
                                 "any later version.") for _thing in ("program", "library")]
for _id, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                   ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                   ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _port in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")]:
        TEMPLATES += [(f"CC-{_id}-{_version}", f"Licensed under CC {_id} {_version}."),
                      (f"CC-{_id}-{_version}", f"This work is licensed under a Creative Commons {_name} {_version} {_port} License.")]

#: Licences whose whole text is a template too.
FULL_TEXTS = ["Apache-2.0", "CC0-1.0", "GPL-1.0", "GPL-2.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]


def all_templates() -> list[tuple[str, str]]:
    """The notices and the whole texts of licences."""
    folder = files("revkit.llm") / "licenses"
    return TEMPLATES + [(name, (folder / f"{name}.txt").read_text(encoding="utf-8")) for name in FULL_TEXTS]


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def dice(a: Counter, b: Counter) -> float:
    return 2 * (a & b).total() / max(a.total() + b.total(), 1)


class Scanner:
    """Finds the passages of a text that match a template."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        self.threshold = threshold
        self.templates = []
        pairs: dict[tuple[str, str], int] = {}
        for name, text in templates:
            words = words_of(text)
            bigrams = Counter(zip(words, words[1:]))
            self.templates.append((name, bigrams, np.array([pairs.setdefault(p, len(pairs)) for p in bigrams])))
        self.pairs = pairs
        self.firsts = {a for a, _ in pairs}
        self.holds = np.zeros((len(pairs), len(templates)), dtype=bool)
        for k, (_, _, own) in enumerate(self.templates):
            self.holds[own, k] = True
        sizes = np.array([bigrams.total() for _, bigrams, _ in self.templates])
        self.least = threshold * sizes / (2 - threshold)  # common bigrams that any match needs

    def __call__(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, similarity, first word, words) of the best passages, none overlapping."""
        words = words_of(text)
        hits = [(i, self.pairs[words[i], words[i + 1]]) for i, w in enumerate(words[:-1])
                if w in self.firsts and (w, words[i + 1]) in self.pairs]
        if not hits:
            return []
        at, pair = np.array(hits).T
        found = []
        shared = sum(self.holds[pair[i:i + 4096]].sum(axis=0) for i in range(0, len(pair), 4096))
        for k in np.flatnonzero(shared >= self.least):
            name, bigrams, _ = self.templates[k]
            size, least = bigrams.total(), self.least[k]
            mine = at[self.holds[pair, k]]
            # A match has at most this many bigrams, and so ends this far from its first one.
            longest = int(size * (2 - self.threshold) / self.threshold)
            ends = np.searchsorted(mine, mine + longest)
            starts = np.flatnonzero(ends - np.arange(len(mine)) >= least)
            if not len(starts):
                continue
            # A bigram is common unless the passage holds it as often as the template already.
            before: dict[tuple[str, str], list[int]] = {}
            full_from = np.full(len(mine), -1)
            for n, i in enumerate(mine.tolist()):
                places = before.setdefault((words[i], words[i + 1]), [])
                if len(places) >= bigrams[words[i], words[i + 1]]:
                    full_from[n] = places[-bigrams[words[i], words[i + 1]]]
                places.append(i)
            for i in starts:
                here = mine[i:ends[i]]
                similar = 2 * np.cumsum(full_from[i:ends[i]] < mine[i]) / (here - mine[i] + 1 + size)
                j = int(similar.argmax())
                if similar[j] >= self.threshold:
                    found.append((float(similar[j]), size, name, int(mine[i]), int(here[j] - mine[i]) + 2))
        taken: list[tuple[str, float, int, int]] = []
        for similarity, _, name, start, n in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
            if all(start + n <= s or s + m <= start for _, _, s, m in taken):
                taken.append((name, similarity, start, n))
        return sorted(taken, key=lambda t: t[2])


def scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.8, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Find all licence notices in whole texts.

    Returns one row per input row: ``doc_id`` and ``notices``, in text order, each with
    ``license``, ``similarity`` (Dice coefficient, at least ``threshold``), ``first_word``
    (counted from 0) and ``n_words``.  Where passages overlap the more similar one stays, then
    the longer template.  Null texts and texts without a notice have an empty list.
    """
    chosen = all_templates() if templates is None else templates

    @F.pandas_udf("array<struct<license:string,similarity:double,first_word:int,n_words:int>>")
    def notices(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = Scanner(chosen, threshold)
        for batch in texts:
            yield pd.Series([[dict(zip(("license", "similarity", "first_word", "n_words"), hit)) for hit in find(t)] for t in batch],
                            dtype=object)

    return docs.select(F.col(id_col).alias("doc_id"), notices(F.col(text_col)).alias("notices"))
