"""License scans by patience alignment.

A license notice is aligned with a passage of a text at the words that occur
once in both: the longest run of them in the same order stands, and the gaps
between are aligned in the same way. The share of the notice's words that find
their place is its coverage, which bears changed names, years and line breaks.

One changed word is a large share of a one-line notice, so those are found by
the words that name the license, after words that grant it in the same sentence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

#: Whole licenses and longer notices by which they are applied to a work.
NOTICES = {
    "GPL-program-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "LGPL-library-notice": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "AGPL-program-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "MIT-permission-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
} | {
    f"{file.name.removesuffix('.txt')}-text": file.read_text(encoding="utf-8")
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda file: file.name)
}

#: Words that stand together in a notice and tell it from that of a sister license.
SIGNS = {
    "GPL-program-notice": "GNU General Public License",
    "LGPL-library-notice": "GNU Lesser General Public License",
    "AGPL-program-notice": "GNU Affero General Public License",
    "GPL-3.0-text": "GNU General Public License Version 3",
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: The words that name a license in one-line notices such as "Licensed under the MIT License".
NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-style License", "BSD"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"),
    "CC0-1.0": ("CC0 1.0", "CC0", "CC0-1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "EPL-2.0"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3")
    + tuple(f"GPL-{version}{later}" for version in ("2.0", "3.0") for later in ("", "-only", "-or-later")),
    "ISC": ("ISC License", "ISC"),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL", "LGPLv3")
    + tuple(f"LGPL-{version}{later}" for version in ("2.1", "3.0") for later in ("", "-only", "-or-later")),
    "MIT": ("MIT License", "MIT"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"),
    "Unlicense": ("The Unlicense", "Unlicense"),
    "Zlib": ("zlib License", "Zlib"),
} | {
    f"CC-{kind}-{version}": (f"CC {kind} {version}", f"CC-{kind}-{version}", f"Creative Commons {name} {version}")
    for kind, name in _CREATIVE_COMMONS.items()
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}
GRANTED = frozenset("licensed licenced released distributed published available provided offered".split())
SENTENCE_END = re.compile(r"[.!?][\"')\]]*\s|\n\s*\n")
#: How many words before a name can grant the license: "under the terms and conditions of either ... or ...".
REACH = 12


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Matching places ``(in text, in notice)``, ascending in both."""
    in_text, in_notice = Counter(text), Counter(notice)
    place = {word: at for at, word in enumerate(notice) if in_notice[word] == 1}
    shared = [(at, place[word]) for at, word in enumerate(text) if in_text[word] == 1 and word in place]
    tops: list[int] = []  # smallest notice place that ends an ascending run of each length
    ends: list[int] = []
    before: list[int] = []
    for number, (_, at) in enumerate(shared):
        length = bisect_left(tops, at)
        before.append(ends[length - 1] if length else -1)
        tops[length : length + 1], ends[length : length + 1] = [at], [number]
    anchors, number = [], ends[-1] if ends else -1
    while number >= 0:
        anchors.append(shared[number])
        number = before[number]
    if not anchors:
        return []
    found, last = [], (-1, -1)
    for anchor in [*anchors[::-1], (len(text), len(notice))]:
        gap = align(text[last[0] + 1 : anchor[0]], notice[last[1] + 1 : anchor[1]])
        found += [(last[0] + 1 + a, last[1] + 1 + b) for a, b in gap]
        found.append(anchor)
        last = anchor
    return found[:-1]


def find_notice(
    words: list[str], places: Mapping[str, list[int]], notice: list[str], least: float, sign: str = ""
) -> tuple[float, int, int]:
    """Best coverage of ``notice`` in a text, with the first and last word of that passage.

    A passage that covers at least ``least`` lacks so few words that it holds
    one of the rarest ``spare + 1``: only places around those are aligned,
    those of a long notice that lie close together at once. Passages without
    the words of ``sign`` in a row do not count.
    """
    spare = int(len(notice) * (1 - least) + 1e-9)
    best, margin = (0.0, -1, -1), max(2, len(notice) // 4)
    if len(words) < len(notice) - spare:
        return best
    known, missing = [], 0
    for at, word in enumerate(notice):
        if word in places:
            known.append(at)
        elif missing == spare:
            return best
        else:
            missing += 1
    rare = sorted(known, key=lambda at: len(places[notice[at]]))[: spare + 1 - missing]
    near, windows = len(notice) // 8 if len(notice) > 100 else 0, []
    for start in sorted({max(0, place - at - margin) for at in rare for place in places[notice[at]]}):
        if windows and start - windows[-1][0] <= near:
            windows[-1][1] = start
        else:
            windows.append([start, start])
    for start, last in windows:
        found = align(words[start : last + len(notice) + 2 * margin], notice)
        if len(found) / len(notice) > best[0]:
            passage = start + found[0][0], start + found[-1][0]
            if f" {sign} " in f" {' '.join(words[passage[0] : passage[1] + 1])} " or not sign:
                best = len(found) / len(notice), *passage
    return best


def best_fits(found: Mapping[str, tuple[float, int, int]], sizes: Mapping[str, int]) -> list[str]:
    """Names of the found notices, without those whose passage overlaps that of a notice that fits better.

    More matching words fit better; among equals, fewer words missing from the
    passage or added to it.
    """

    def fit(name: str) -> tuple[int, int]:
        cover, first, last = found[name]
        return -round(cover * sizes[name]), max(sizes[name], last - first + 1)

    kept: list[str] = []
    for name in sorted(found, key=fit):
        if all(found[name][2] < found[other][1] or found[other][2] < found[name][1] for other in kept):
            kept.append(name)
    return kept


def find_names(
    text: str, places: Mapping[str, list[int]], names: list[tuple[str, list[str]]], longer: list[tuple[int, int]]
) -> dict[str, tuple[float, int, int]]:
    """Best one-line notice of each named license in a lower-case text, as :func:`find_notice` gives it.

    A notice is a name after a word such as "released" and "under". Names of
    two words or more need only one of them. ``names`` have the longest first,
    and what lies inside a longer name or one of the ``longer`` notices, given
    by their first and last word, is part of that.
    """
    best: dict[str, tuple[float, int, int]] = {}
    spans: list[tuple[int, int]] = []
    taken = list(longer)
    for license, phrase in names:
        if not all(word in places for word in phrase):
            continue
        spans = spans or [match.span() for match in WORDS.finditer(text)]
        for start in places[phrase[0]]:
            here = spans[start : start + len(phrase)]
            if [text[a:b] for a, b in here] != phrase or any(a <= start + len(phrase) - 1 and start <= b for a, b in taken):
                continue
            taken.append((start, start + len(phrase) - 1))
            first, granted, under = start, False, False
            for at in range(start - 1, max(-1, start - 1 - REACH), -1):
                if SENTENCE_END.search(text, spans[at][1], spans[at + 1][0]):
                    break
                word = text[slice(*spans[at])]
                if word == "under" and not under:
                    first, under = at, True
                elif word in GRANTED and not granted:
                    first, granted = at, True
                elif word == "spdx-license-identifier":
                    first, granted, under = at, True, True
            cover = (len(phrase) + granted + under) / (len(phrase) + 2)
            if granted + under + (len(phrase) > 1) > 1 and cover > best.get(license, (0.0,))[0]:
                best[license] = cover, first, start + len(phrase) - 1
    return best


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    notices: Mapping[str, str] = NOTICES,
    least: float = 0.9,
    names: Mapping[str, Sequence[str]] = NAMES,
    signs: Mapping[str, str] = SIGNS,
) -> DataFrame:
    """``(key, license, coverage, first_word, last_word)`` for each notice a text covers to at least ``least``.

    Of notices that overlap, the one that fits best is given. Licenses in
    ``names`` are also found by one-line notices, see :func:`find_names`, and
    passages of a notice in ``signs`` must hold those words.

    Words are compared in lower case. NULL and empty texts have none, repeated
    rows report theirs each, and an empty table gives no rows.
    """
    split = {name: WORDS.findall(notice.lower()) for name, notice in notices.items()}
    phrases = [(name, WORDS.findall(phrase.lower())) for name, known in names.items() for phrase in known]
    phrases.sort(key=lambda named: -len(named[1]))
    together = {name: " ".join(WORDS.findall(sign.lower())) for name, sign in signs.items()}
    sizes = {name: len(notice) for name, notice in split.items()}
    wanted = {word for notice in [*split.values(), *(phrase for _, phrase in phrases)] for word in notice}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hits = [], []
            for row, value in enumerate(batch.column(1)):
                lower = (value.as_py() or "").lower()
                words = WORDS.findall(lower)
                places: dict[str, list[int]] = {}
                for at, word in enumerate(words):
                    if word in wanted:
                        places.setdefault(word, []).append(at)
                covered = {name: find_notice(words, places, notice, least, together.get(name, "")) for name, notice in split.items()}
                covered = {name: found for name, found in covered.items() if found[0] >= least}
                best = {name: covered[name] for name in best_fits(covered, sizes)}
                best |= find_names(lower, places, phrases, [found[1:] for found in best.values()])
                for name, found in best.items():
                    rows.append(row)
                    hits.append((name, *found))
            names, cover, first, last = zip(*hits) if hits else ([], [], [], [])
            kinds = pa.string(), pa.float64(), pa.int64(), pa.int64()
            columns = [pa.array(list(v), k) for v, k in zip((names, cover, first, last), kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *columns], ["key", "license", "coverage", "first_word", "last_word"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"key {kind}, license string, coverage double, first_word long, last_word long")
    return found.withColumnRenamed("key", key)
