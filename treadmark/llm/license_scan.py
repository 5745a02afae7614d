"""Finding licence texts and notices in documents.

Texts are normalised to lower-case words and compared with licence templates by
the Dice coefficient of their word bigrams. A document that shares too few
bigrams with a template cannot hold it, which rules out nearly all pairs. In the
others, lines, paragraphs and the passages where shared bigrams gather are
compared, whether these are part of a line or run over many paragraphs.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark.llm.common import read_corpus

SIMILARITY = 0.8
#: Words of a template up to which every window of its size is compared.
SHORT_TEMPLATE = 60

_GNU_NOTICE = (
    "{0} is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "{1} as published by the Free Software Foundation; either version {2} of the License, or (at "
    "your option) any later version.")

#: Licences whose whole text is in the folder ``licenses``.
WHOLE_TEXTS = ["Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-3.0",
               "MIT", "MPL-2.0"]

#: Notices, the core of short licences and whole licences, by SPDX-style name.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
               "v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Released into the public domain under CC0 1.0.",
    "Proprietary": "All rights reserved.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"),
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."),
    "BSD-text": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"),
    "Apache-2.0-header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        "to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
        "License for the specific language governing permissions and limitations under the "
        "License."),
    "MPL-2.0-header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."),
    "GPL-2.0-header": _GNU_NOTICE.format("This program", "General Public License", 2),
    "GPL-3.0-header": _GNU_NOTICE.format("This program", "General Public License", 3),
    "LGPL-3.0-header": _GNU_NOTICE.format("This library", "Lesser General Public License", 3),
} | {f"{name}-whole": pkgutil.get_data(__package__, f"licenses/{name}.txt").decode()
     for name in WHOLE_TEXTS}

_WORD = re.compile(r"[^\W_]+")
_GAP = re.compile(r"\n(?:[ \t\r]*\n)+")
_LINE_END = re.compile(r"\n")


def bigrams(text: str, most: float = float("inf")) -> set[tuple[str, str]]:
    """Pairs of neighbouring words, with one before the first and after the
    last, so that a single word has pairs too. Reading stops once there are
    more than ``most`` pairs."""
    pairs: set[tuple[str, str]] = set()
    last = ""
    for match in _WORD.finditer(text):
        word = match.group().lower()
        pairs.add((last, word))
        last = word
        if len(pairs) > most:
            return pairs
    if last:
        pairs.add((last, ""))
    return pairs


def _cuts(text: str, pattern: re.Pattern, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Places between the matches of ``pattern``, without outer white space."""
    for gap in [*(m.span() for m in pattern.finditer(text, start, end)), (end, end)]:
        part = text[start:gap[0]]
        if kept := part.strip():
            first = start + len(part) - len(part.lstrip())
            yield first, first + len(kept)
        start = gap[1]


class TemplateIndex:
    """Templates by size and by bigram."""

    def __init__(self, templates: dict[str, str], similarity: float):
        self.similarity = similarity
        self.sets = {name: bigrams(text) for name, text in templates.items()}
        words = {name: _WORD.findall(text.lower()) for name, text in templates.items()}
        self.sizes = {name: len(w) for name, w in words.items()}
        self.counts = {name: Counter(zip(w, w[1:])) for name, w in words.items()}
        self.holders: dict[tuple[str, str], list[str]] = defaultdict(list)
        for name, pairs in sorted(self.sets.items()):
            for pair in pairs:
                self.holders[pair].append(name)
        ratio = similarity / (2 - similarity)
        self.bounds = {name: (len(s) * ratio, len(s) / ratio) for name, s in self.sets.items()}
        self.most = max((high for _, high in self.bounds.values()), default=0)
        self.known = frozenset(self.holders)

    def possible(self, text: str) -> list[str]:
        """Templates that some part of the text may be similar to."""
        words = _WORD.findall(text.lower())
        common = Counter(name for pair in self.known.intersection(zip(words, words[1:]))
                         for name in self.holders[pair])
        # The pairs before the first and after the last word depend on the part.
        return [name for name, (low, _) in self.bounds.items() if common[name] + 2 >= low and words]

    def _gatherings(self, words: list[str], name: str) -> Iterator[tuple[int, int]]:
        """Word ranges where bigrams of the template gather.

        With shared bigrams scored ``2 - similarity`` and others
        ``-similarity``, a range is similar enough when its sum reaches
        ``similarity`` times the template's bigrams, so ranges of the highest
        sum are the ones to compare.
        """
        counts = self.counts[name]
        at, last = 0, len(words) - 1
        while at < last:
            if (words[at], words[at + 1]) not in counts:
                at += 1
                continue
            start = stop = at
            total = best = 0.0
            used: Counter[tuple[str, str]] = Counter()
            while at < last and total >= 0:
                pair = words[at], words[at + 1]
                at += 1
                if used[pair] < counts.get(pair, 0):
                    used[pair] += 1
                    total += 2 - self.similarity
                    if total > best:
                        best, stop = total, at
                else:
                    total -= self.similarity
            yield start, stop + 1
            at = stop

    def passages(self, words: list[str], name: str) -> Iterator[tuple[int, int, float]]:
        """Word ranges similar to the template, with their Dice coefficient."""
        template, size = self.sets[name], self.sizes[name]
        for start, stop in self._gatherings(words, name):
            ranges = [(start, stop)]
            if size <= SHORT_TEMPLATE:
                ranges += [(i, i + size) for i in range(max(0, start - size + 2), stop - 1)
                           if i + size <= len(words)]
            elif stop - start < self.bounds[name][0] - 1:
                continue
            scores = []
            for a, b in ranges:
                own = set(zip(["", *words[a:b]], [*words[a:b], ""]))
                if self.bounds[name][0] <= len(own) <= self.bounds[name][1]:
                    scores.append((2 * len(own & template) / (len(own) + len(template)), -a, b))
            if scores and max(scores)[0] >= self.similarity:
                dice, a, b = max(scores)
                yield -a, b, dice

    def best(self, text: str) -> tuple[str, float] | None:
        """The most similar template and its Dice coefficient, if high enough.
        Ties go to the first name."""
        own = bigrams(text, self.most)
        if not own or len(own) > self.most:
            return None
        common: dict[str, int] = defaultdict(int)
        for pair in own:
            for name in self.holders.get(pair, ()):
                common[name] += 1
        found = [(2 * n / (len(own) + len(self.sets[name])), name) for name, n in common.items()
                 if self.bounds[name][0] <= len(own) <= self.bounds[name][1]]
        score, name = min(((-s, n) for s, n in found), default=(0.0, ""))
        return (name, -score) if -score >= self.similarity else None


def find_licenses(text: str, index: TemplateIndex) -> list[tuple[str, int, int, float]]:
    """``(license, start, end, dice)`` of all parts that match a template.

    Of parts that overlap, the one with the most shared bigrams after taking
    off those that only the text has is kept.
    """
    names = index.possible(text)
    if not names:
        return []
    found = []
    for block in _cuts(text, _GAP, 0, len(text)):
        for part in {block, *_cuts(text, _LINE_END, *block)}:
            if match := index.best(text[slice(*part)]):
                found.append((match[0], *part, match[1]))
    places = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in places]
    for name in names:
        found += [(name, places[a][0], places[b - 1][1], dice)
                  for a, b, dice in index.passages(words, name)]

    def rank(match: tuple[str, int, int, float]) -> tuple:
        name, start, end, dice = match
        own = len(bigrams(text[start:end]))
        return own - dice * (own + len(index.sets[name])), -dice, start - end, name, start

    kept: list[tuple[str, int, int, float]] = []
    for match in sorted(found, key=rank):
        # Kept parts lie in order and apart, so only the neighbours can overlap.
        at = bisect_left(kept, match[1], key=lambda m: m[1])
        if (at == 0 or kept[at - 1][2] <= match[1]) and (
                at == len(kept) or match[2] <= kept[at][1]):
            kept.insert(at, match)
    return kept


def license_findings(docs: DataFrame, templates: dict[str, str] = TEMPLATES,
                     similarity: float = SIMILARITY) -> DataFrame:
    """Parts of documents that match a licence template.

    Returns ``doc_id``, ``license``, ``start`` and ``end`` (code points) and
    ``dice``. Parts do not overlap. Texts without a match, null and empty ones
    have no row.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(templates, similarity)
        for frame in frames:
            rows = [(doc_id, *match) for doc_id, text in zip(frame.id, frame.text)
                    for match in find_licenses(text or "", index)]
            yield pd.DataFrame(rows, columns=["id", "license", "start", "end", "dice"])

    return (docs.select(F.col("doc_id").cast("string").alias("id"), "text")
            .mapInPandas(scan, "id string, license string, start long, end long, dice double")
            .withColumn("id", F.col("id").cast("long")).withColumnRenamed("id", "doc_id"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and texts found in every document."""
    return license_findings(read_corpus(spark, root, "documents"))
