"""Finding license notices in texts by patience alignment.

A stretch of text and a template are aligned on the words that occur once in
both: the longest run of such anchors that keeps its order is fixed, and the
gaps between anchors are aligned in the same way.  The share of template
words that found a partner is the coverage.  Only stretches holding enough
of a template's words are aligned, which skips nothing that could reach the
threshold.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storeledger.llm.corpus import table

WORD = re.compile(r"\w+")

#: Short notices and the standard file headers of common licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "ISC header": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ),
    "MIT header": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions"
    ),
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    **{
        f"{name} header": (
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
            f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version."
        )
        for name, work, kind, version in (
            ("GPL-2.0", "program", "General", "2"), ("LGPL-2.1", "library", "Lesser General", "2.1"),
            ("LGPL-3.0", "library", "Lesser General", "3"), ("AGPL-3.0", "program", "Affero General", "3"),
        )
    },
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "BSD header": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
}


def _longest_rising(values: list[int]) -> list[int]:
    """Indices of a longest strictly rising subsequence (patience sorting)."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(values)
    for i, v in enumerate(values):
        pile = bisect_left(tops, v)
        before[i] = ends[pile - 1] if pile else -1
        if pile == len(tops):
            tops.append(v)
            ends.append(i)
        else:
            tops[pile], ends[pile] = v, i
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of places with equal words, rising in both."""
    out: list[tuple[int, int]] = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        once = {w for w, n in Counter(text[a:b]).items() if n == 1}
        there = {w: i for i, w in enumerate(text[a:b], a) if w in once}
        wanted = Counter(template[c:d])
        both = [(there[w], j) for j, w in enumerate(template[c:d], c) if wanted[w] == 1 and w in there]
        fixed = [both[i] for i in _longest_rising([i for i, _ in both])]
        out += fixed
        if fixed:
            edges = [(a - 1, c - 1), *fixed, (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(out)


class Scanner:
    """Finds stretches of a text that cover at least ``least`` of a template."""

    def __init__(self, templates: Mapping[str, str], least: float):
        self.templates = {name: WORD.findall(text.lower()) for name, text in templates.items()}
        # Nine digits keep a coverage of exactly the threshold.
        self.needed = {name: ceil(round(least * len(words), 9)) for name, words in self.templates.items()}
        self.words = {name: frozenset(words) for name, words in self.templates.items()}
        self.all_words = frozenset().union(*self.words.values())

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(template, coverage, first character, end) of each notice; of overlapping ones, that with most template words."""
        words = lambda found: found[1] * len(self.templates[found[0]])
        out: list[tuple[str, float, int, int]] = []
        for found in sorted(self._matches(text), key=lambda f: (-round(words(f)), -f[1])):
            if all(found[3] <= first or end <= found[2] for _, _, first, end in out):
                out.append(found)
        return sorted(out, key=lambda f: f[2])

    def _matches(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """Notices of each template, without overlaps per template."""
        lower = text.lower()
        present = self.all_words.intersection(WORD.findall(lower))
        wanted = []
        for name, template in self.templates.items():
            # Missing words of the template can't be covered.
            missing = self.words[name] - present
            if template and sum(w not in missing for w in template) >= self.needed[name]:
                wanted.append(name)
        if not wanted:
            return
        spans = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        for name in wanted:
            template, known, needed = self.templates[name], self.words[name], self.needed[name]
            size = len(template) + max(2, len(template) // 4)
            hits = np.concatenate([[0], np.cumsum([w in known for w in words])])
            starts = np.arange(len(words))
            inside = hits[np.minimum(starts + size, len(words))] - hits[starts]
            enough = np.flatnonzero(inside >= needed)
            end = 0
            for start in enough.tolist():
                if start < end or words[start] not in known:
                    continue
                pairs = align(words[start : start + size], template)
                if len(pairs) < needed:
                    continue
                # A later start may cover more of the same notice.
                for later in range(start + 1, min(start + len(template), len(words))):
                    if words[later] == template[0]:
                        better = align(words[later : later + size], template)
                        if len(better) > len(pairs):
                            start, pairs = later, better
                # Another number is another version of the license.
                if not {w for w in template if w.isdigit()} <= {template[j] for _, j in pairs}:
                    continue
                first, end = start + pairs[0][0], start + pairs[-1][0] + 1
                yield name, len(pairs) / len(template), spans[first][0], spans[end - 1][1]


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = NOTICES, least: float = 0.8) -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, ``coverage``, ``first`` and ``end`` (characters) and ``notice``.

    Whole texts are read; case and punctuation don't count.  A notice
    that matches several templates is listed for the one with most words in
    it, and numbers must agree.  Null and empty texts, and an empty set of
    templates, give no rows; repeated rows are each listed.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, least)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            rows = [(i, *found, t[found[2] : found[3]]) for i, t in enumerate(texts) if t for found in scanner.scan(t)]
            of, name, coverage, first, end, notice = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of, pa.int64())), pa.array(name, pa.string()), pa.array(coverage, pa.float64()), pa.array(first, pa.int64()), pa.array(end, pa.int64()), pa.array(notice, pa.string())],
                ["doc_id", "license", "coverage", "first", "end", "notice"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, license string, coverage double, first bigint, end bigint, notice string"
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan_licenses(table(spark, source_dir, "documents"))
