"""Licence scans: passages compared with licence texts by their word pairs.

Texts are normalised to lower-case words, so that layout and punctuation do not count.
A passage and a template are alike by the Dice coefficient of their word pairs: twice the
common pairs by all pairs.  A coefficient of ``t`` needs sizes within ``t / (2 - t)`` of each
other, so most templates are ruled out by length alone, and a passage without any pair of
a template is not compared at all.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from functools import cache
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastmart.sources.feeds import read_table

#: Notices that authors put into texts and files, by SPDX identifier.  Several wordings may share one.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required "
                   'by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
                   "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
            "is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
            'included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, '
            "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
            "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
            "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
            "IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies "
                "this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available "
                "at https://www.eclipse.org/legal/epl-2.0/"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]
#: Families of the GNU licences: identifier, name and versions.
GNU = [("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2", "2.1", "3")), ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("3",))]
for _id, _name, _versions in GNU:
    for _v in _versions:
        _spdx = f"{_id}-{_v if '.' in _v else _v + '.0'}"
        _terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
        TEMPLATES += [
            (f"{_spdx}-only", f"This work is licensed under the GNU {_name} Public License, version {_v}."),
            (f"{_spdx}-or-later", f"This work is licensed under the GNU {_name} Public License, version {_v} or later."),
            (f"{_spdx}-only", f"{_terms} version {_v} as published by the Free Software Foundation."),
            (f"{_spdx}-only", f"{_terms} as published by the Free Software Foundation, version {_v} of the License."),
            (f"{_spdx}-or-later", f"{_terms} as published by the Free Software Foundation, either version {_v} of the License, or (at your option) any later version."),
        ]
#: Kinds of Creative Commons licences, short and in words.
for _id, _name in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"), ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
    TEMPLATES += [(f"CC-{_id}-{_v}", f"Licensed under CC {_id} {_v}.") for _v in ("2.0", "3.0", "4.0")]
    TEMPLATES += [(f"CC-{_id}-{_v}", f"This work is licensed under a Creative Commons Attribution{_name} {_v} {_where} License.") for _v, _where in (("3.0", "Unported"), ("4.0", "International"))]
#: Words that tell licences of a family apart.
KINDS = frozenset("affero lesser library later nc nd sa noncommercial noderivatives noderivs sharealike".split())
#: Words before a version number.
BEFORE_VERSION = frozenset("version v license by nc nd sa cc0 attribution noncommercial noderivatives noderivs sharealike".split())
#: The head of a licence in full: its family and version.
TITLE = re.compile(r"((?:gnu (?:affero |lesser |library )?general|mozilla|eclipse) public|apache) license v(?:ersion)? ?(\d+)(?: (\d)(?!\d))?")
#: So many words in a row are looked up in the licences in full.
ROW = 5
WORD = re.compile(r"[^\W_]+")
SENTENCE = re.compile(r"(?<=[.;:!?])\s+|\s*\n\s*")


def word_pairs(words: list[str]) -> Counter:
    return Counter(zip(words, words[1:], strict=False))


def dice(a: Counter, b: Counter) -> float:
    """Dice coefficient of two bags of word pairs; 0 if both are empty."""
    both = a.total() + b.total()
    return 2 * (a & b).total() / both if both else 0.0


def kind_and_version(words: list[str]) -> frozenset[str]:
    """What a notice says of the licence's kind and version; it has to agree with that of a template."""
    # A library calls itself so in its notice; only the licence's name counts.
    kinds = {w for w, after in zip(words, [*words[1:], ""], strict=True) if w in KINDS and (w != "library" or after == "general")}
    for i, (word, number) in enumerate(zip(words, words[1:], strict=False)):
        number = number if word in BEFORE_VERSION else word[1:] if word[0] == "v" and word[1:].isdigit() else ""
        if number.isdigit():
            minor = words[i + 2 if word in BEFORE_VERSION else i + 1 :][:1]
            kinds.add(f"{number}.{minor[0] if minor and len(minor[0]) == 1 and minor[0].isdigit() else 0}")
    return frozenset(kinds)


def title(words: list[str]) -> tuple[str, ...] | None:
    """Family and version in the head of a licence."""
    found = TITLE.search(" ".join(words[:80]))
    return (found[1], found[2], found[3] or "0") if found else None


class FullTexts:
    """Finds licences given in full, which may have thousands of words.

    A text as like a licence as needed has some words in a row in common with it.  They
    tell where in the text the licence would start; there, the part with the most word pairs
    of the licence is compared.  The AGPL shares nearly all of its text with the GPL, so it is compared
    with that text under its own name.
    """

    def __init__(self) -> None:
        folder = resources.files("roastmart.llm") / "licence_texts"
        self.texts = []
        self.rows: dict[tuple[str, ...], list[tuple[int, int]]] = {}
        texts = {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8").lower() for file in folder.iterdir()}
        texts["AGPL-3.0-only"] = re.sub(r"gnu\s+general", "gnu affero general", texts["GPL-3.0-only"])
        for name, text in sorted(texts.items()):
            words = WORD.findall(text)
            rows = list(self.in_rows(words))
            once = Counter(rows)
            for at, row in enumerate(rows):
                if once[row] == 1:
                    self.rows.setdefault(row, []).append((len(self.texts), at))
            self.texts.append((name, word_pairs(words), title(words)))

    @staticmethod
    def in_rows(words: list[str]) -> Iterator[tuple[str, ...]]:
        return zip(*[words[k:] for k in range(ROW)], strict=False)

    def scan(self, text: str, least: float) -> list[tuple[float, int, int, str]]:
        """Coefficient, start, end and licence of each likeness."""
        words = WORD.findall(text.lower())
        if self.rows.keys().isdisjoint(self.in_rows(words)):
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        starts: dict[int, set[int]] = {}
        for at, row in enumerate(self.in_rows(words)):
            for k, offset in self.rows.get(row, ()):
                starts.setdefault(k, set()).add(at - offset)
        found = []
        for k, all_starts in starts.items():
            name, pairs, head = self.texts[k]
            n, group = pairs.total(), []
            for start in [*sorted(all_starts), math.inf]:
                # Starts of one copy differ by what was added or left out, those of two copies by a licence.
                if group and start - group[-1] > n / 2:
                    a, b = self.best_part(words, max(0, group[0]), min(len(words), group[-1] + n + 1), pairs)
                    score = dice(word_pairs(words[a:b]), pairs)
                    if score >= least and (title(words[a:b]) or head) == head:
                        found.append((score, spans[a][0], spans[b - 1][1], name))
                    group = []
                group.append(start)
        return found

    @staticmethod
    def best_part(words: list[str], a: int, b: int, pairs: Counter) -> tuple[int, int]:
        """The part between ``a`` and ``b`` where pairs of the licence outnumber others the most."""
        best, total, start, part = 0, 0, a, (a, a + 1)
        for i in range(a, b - 1):
            total += 1 if (words[i], words[i + 1]) in pairs else -1
            if total <= 0:
                total, start = 0, i + 1
            elif total > best:
                best, part = total, (start, i + 2)
        return part


@cache
def full_texts() -> FullTexts:
    return FullTexts()


class Scanner:
    """Finds the passages of a text that are like a template.

    A passage is a run of whole sentences.  It starts at each sentence that has a word
    pair of a template, and grows while it is not longer than the size bound allows.
    """

    def __init__(self, templates: list[tuple[str, str]], least: float) -> None:
        self.least = least
        self.templates = [(name, word_pairs(WORD.findall(text.lower()))) for name, text in templates]
        self.kinds = [kind_and_version(WORD.findall(text.lower())) for _, text in templates]
        self.by_pair: dict[tuple[str, str], list[int]] = {}
        for k, (_, pairs) in enumerate(self.templates):
            for pair in pairs:
                self.by_pair.setdefault(pair, []).append(k)
        bound = least / (2 - least)
        self.sizes = [(p.total() * bound, p.total() / bound) for _, p in self.templates]
        # A passage lacks at most a share of 1 - bound of a template's pairs.  So it has one of any larger share
        # of them.  The pairs with the longest words serve: a text without those words, or short pairs, has no passage.
        anchors: set[str | tuple[str, str]] = set()
        for _, pairs in self.templates:
            by_length = sorted(pairs.elements(), key=lambda p: (-max(map(len, p)), p))
            anchors |= {max(p, key=len) if max(map(len, p)) > 4 else p for p in by_length[: int(len(by_length) * (1 - bound) + 1e-9) + 1]}
        self.long = [w for w in anchors if isinstance(w, str)]
        self.short = [re.compile(rf"(?<![^\W_]){p[0]}[\W_]+{p[1]}(?![^\W_])") for p in anchors if not isinstance(p, str)]

    def sentences(self, text: str) -> list[tuple[int, int]]:
        out, at = [], 0
        for gap in SENTENCE.finditer(text):
            out.append((at, gap.start()))
            at = gap.end()
        return [*out, (at, len(text))] if at < len(text) else out

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """Licence, start, length and coefficient of each passage, none overlapping another; the best first choice."""
        # A licence in full may hold notices, so it comes first.
        return self.chosen(full_texts().scan(text or "", self.least), self.notices(text or ""))

    @staticmethod
    def chosen(*groups: list[tuple[float, int, int, str]]) -> list[tuple[str, int, int, float]]:
        chosen: list[tuple[int, int, str, float]] = []  # In order of their place, so that only neighbours can overlap.
        for found in groups:
            for score, a, b, name in sorted(found, key=lambda f: (-f[0], f[1] - f[2], f[1])):
                at = bisect(chosen, a, key=lambda c: c[0])
                if (at == 0 or chosen[at - 1][1] <= a) and (at == len(chosen) or b <= chosen[at][0]):
                    chosen.insert(at, (a, b, name, score))
        return [(name, a, b - a, score) for a, b, name, score in chosen]

    def notices(self, text: str) -> list[tuple[float, int, int, str]]:
        """Coefficient, start, end and licence of each passage that is like a template."""
        lower = text.lower()
        if not (any(w in lower for w in self.long) or any(w.search(lower) for w in self.short)):
            return []
        spans = self.sentences(text)
        words: dict[int, list[str]] = {}

        def of(i: int) -> list[str]:
            if i not in words:
                words[i] = WORD.findall(text[slice(*spans[i])].lower())
            return words[i]

        found = []
        for i in range(len(spans)):
            own = of(i)
            near = {k for pair in zip(own, own[1:], strict=False) for k in self.by_pair.get(pair, ())}
            if not near:
                continue
            longest = max(self.sizes[k][1] for k in near)
            run: list[str] = []
            for j in range(i, len(spans)):
                run = run + of(j)
                size = len(run) - 1
                if size > longest:
                    break
                fits = [k for k in near if self.sizes[k][0] <= size <= self.sizes[k][1]]
                if fits:
                    pairs = word_pairs(run)
                    alike = [(score, -k) for k in fits if (score := dice(pairs, self.templates[k][1])) >= self.least]
                    if alike:
                        kind = kind_and_version(run)
                        score, k = max((x for x in alike if self.kinds[-x[1]] == kind), default=(0.0, 0))
                        if score:
                            found.append((score, spans[i][0], spans[j][1], self.templates[-k][0]))
        return found


FOUND = T.ArrayType(
    T.StructType([T.StructField("licence", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()), T.StructField("dice", T.DoubleType())])
)


def licences_column(templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8):
    """A function from a text column to its licence passages (``licence``, ``start``, ``length``, ``dice``).

    Missing and empty texts have none.  ``start`` counts code points from 0.
    """

    @F.pandas_udf(FOUND)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(templates, least)
        for texts in batches:
            yield pd.Series([[dict(zip(("licence", "start", "length", "dice"), f, strict=True)) for f in scanner.scan(t)] for t in texts], dtype=object)

    return of


def scan_licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with its licence passages, empty where there are none."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", licences_column()("text").alias("passages"))
    return found.withColumn("licences", F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["licence"]))))
