"""License scans: notices found by aligning texts with templates.

Patience alignment anchors on the words that occur exactly once in both the
text and the template, keeps the longest run of anchors that has the same order
in both, and aligns the gaps between them in the same way. The share of the
template's words that find a partner is its coverage, so a notice is found
although words were changed, inserted or left out.

Some words tell licenses apart: versions, and names such as Lesser or BY-ND. A
notice must hold all such words of its template and no others between them. In
full license texts, which mention other licenses and number their sections,
coverage alone decides.

A text may hold a notice twice, and then none of its words are unique. So a
template is aligned with windows of twice its length, one template length
apart: each copy lies whole in one of them. Where findings overlap, full texts
stay before notices, then the one with the highest coverage, the longest
template and the first name. Null texts have no findings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.text import drop_columns_named, per_text
from hotgrid.sources import load_table

MIN_COVERAGE = 0.8
#: Templates of at least so many words are full license texts.
FULL_TEXT = 100

#: Standard notices by which texts state their license.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "BSD notice": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "CC0-1.0": "Licensed under CC0 1.0",
    "ISC": "Licensed under the ISC License",
    "MIT": "Released under the MIT License",
    "MIT notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    ),
}

#: Licenses that are named alike: short name, full name, versions.
_FAMILIES = [
    ("GPL", "GNU General Public License", "1.0 2.0 3.0"),
    ("LGPL", "GNU Library General Public License", "2.0"),
    ("LGPL", "GNU Lesser General Public License", "2.1 3.0"),
    ("AGPL", "GNU Affero General Public License", "3.0"),
    ("GFDL", "GNU Free Documentation License", "1.1 1.2 1.3"),
    ("MPL", "Mozilla Public License", "1.0 1.1 2.0"),
    ("EPL", "Eclipse Public License", "1.0 2.0"),
    ("BSL", "Boost Software License", "1.0"),
    ("Artistic", "Artistic License", "1.0 2.0"),
]
for _short, _name, _versions in _FAMILIES:
    for _v in _versions.split():
        TEMPLATES[f"{_short}-{_v}"] = f"Licensed under the {_name}, version {_v}"
        TEMPLATES[f"{_short}-{_v} short"] = f"Licensed under the {_short} v{_v}"
        if _short.endswith("GPL"):
            TEMPLATES[f"{_short}-{_v} notice"] = (
                f"you can redistribute it and/or modify it under the terms of the {_name} as published by the "
                f"Free Software Foundation; either version {_v} of the License")
TEMPLATES["MPL-2.0 notice"] = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _short, _name in _CREATIVE_COMMONS.items():
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_short}-{_v}"] = f"Licensed under CC {_short} {_v}"
        TEMPLATES[f"CC-{_short}-{_v} notice"] = f"Licensed under a Creative Commons {_name} {_v} License"

#: Besides versions, the words that tell licenses apart.
NAMES = {
    "apache", "mit", "isc", "bsd", "2-clause", "3-clause", "4-clause", "lesser", "library", "affero", "mozilla", "eclipse", "boost",
    "cc0", *(f[0].lower() for f in _FAMILIES), *(x.lower() for pair in _CREATIVE_COMMONS.items() for x in pair),
    "nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike"} - {"by"}

_WORD = re.compile(r"[A-Za-z0-9](?:[\w.:/-]*\w)?")
_VERSION = re.compile(r"v?([0-9]{1,2}(?:\.[0-9]+)*?)(?:\.0)*")


def license_words(text: str) -> list[str]:
    """Lower-case words; versions without a leading v and final zeros."""
    words = [w.lower() for w in _WORD.findall(text)]
    return [m[1] if w[-1].isdigit() and (m := _VERSION.fullmatch(w)) else w for w in words]


def _tells_apart(word: str) -> bool:
    return word in NAMES or word[0].isdigit() and _VERSION.fullmatch(word) is not None


def full_texts() -> dict[str, str]:
    """License texts that come with this package, and the Affero license as the general one under its own name."""
    texts = {f"{p.stem} text": p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    texts["AGPL-3.0 text"] = re.sub(r"(GNU\s+)(General\s+Public)", r"\1Affero \2", texts["GPL-3.0 text"], flags=re.I)
    return texts


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words (position in text, position in template) in rising order."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1}
        anchors = [(place[w], j) for j, w in enumerate(template[c:d], c) if there[w] == 1 and w in place]
        kept = longest_rising(anchors)
        pairs += kept
        if kept:
            edges = [(a - 1, c - 1), *kept, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def longest_rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of ``anchors`` whose first positions rise."""
    ends: list[int] = []  # smallest last position of a run of each length
    which: list[int] = []
    before: list[int] = []
    for i, (position, _) in enumerate(anchors):
        n = bisect_left(ends, position)
        before.append(which[n - 1] if n else -1)
        ends[n:n + 1], which[n:n + 1] = [position], [i]
    run, i = [], which[-1] if which else -1
    while i >= 0:
        run.append(anchors[i])
        i = before[i]
    return run[::-1]


def find_licenses(text: str, templates: dict[str, list[str]], min_coverage: float = MIN_COVERAGE) -> list[dict]:
    """Findings of a text in order: license, coverage, start and end (code points, the end excluded)."""
    words = license_words(text)
    present, found = set(words), []
    for name, template in templates.items():
        n = len(template)
        needed = min_coverage * n
        if len(words) < needed:
            continue
        own = {w for w in template if _tells_apart(w)} if n < FULL_TEXT else set()
        if not own <= present or sum(1 for w in template if w in present) < needed:
            continue
        wanted = set(template)
        hits = np.concatenate([[0], np.cumsum([w in wanted for w in words])])
        for start in range(0, len(words), n):
            end = min(start + 2 * n, len(words))
            if hits[end] - hits[start] < needed:
                continue
            pairs = align(words[start:end], template)
            if len(pairs) < needed:
                continue
            first, last = start + pairs[0][0], start + pairs[-1][0]
            if not own or [w for w in words[first : last + 1] if _tells_apart(w)] == [w for w in template if _tells_apart(w)]:
                found.append((n < FULL_TEXT, -len(pairs) / n, -n, name, first, last))
    if not found:
        return []
    kept: list[tuple] = []
    for f in sorted(found):
        if all(f[5] < k[4] or k[5] < f[4] for k in kept):
            kept.append(f)
    spans = [m.span() for m in _WORD.finditer(text)]
    return [{"license": name, "coverage": -c, "start": spans[a][0], "end": spans[b][1]}
            for _, c, _, name, a, b in sorted(kept, key=lambda k: k[4])]


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Append ``licenses`` (license, coverage, start, end) to every row of ``docs``."""
    own = {name: license_words(t) for name, t in (templates or TEMPLATES | full_texts()).items()}

    def finder():
        return lambda text: find_licenses(text.decode("utf-8", "replace"), own, min_coverage)

    found = per_text("text", finder, "array<struct<license: string, coverage: double, start: long, end: long>>")
    return drop_columns_named(docs, ["licenses"]).select("*", found.alias("licenses"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents, one row each: doc_id, license, coverage, start, end."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", F.inline("licenses"))
