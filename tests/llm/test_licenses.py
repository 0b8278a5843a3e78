"""License notices in made-up texts, odd rows included."""

from __future__ import annotations

from grantline.llm.licenses import NOTICES, align, scan_licenses


def test_alignment_fills_gaps():
    assert align("x a b q c a d".split(), "a b c a d".split()) == [(1, 0), (2, 1), (4, 2), (5, 3), (6, 4)]
    assert align([], ["a"]) == []


def test_notices_are_found(spark):
    notice = "Licensed under CC BY-NC 4.0."
    rows = [(1, f"some words {notice} more"), (2, f"{notice}\n{notice}"), (3, "licensed to drive"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.license, r.first_word) for r in scan_licenses(docs).collect()} == {
        (1, "CC-BY-NC-4.0", 2), (2, "CC-BY-NC-4.0", 0)
    }
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_bear_a_changed_word_that_stands_elsewhere(spark):
    changed = NOTICES["GPL-program-notice"].replace("redistribute", "copy")
    rows = [(1, f"We redistribute news. {'filler ' * 50}{changed}."), (2, changed.replace("General Public", "Special Private"))]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices={"program": NOTICES["GPL-program-notice"]})
    assert [(r.doc_id, r.first_word) for r in found.collect()] == [(1, 53)]


def test_one_line_notices_bear_other_words(spark):
    rows = [
        (1, "Released under the MIT License."),
        (2, "You may use it under the terms and conditions of the GNU General Public License, version 3."),
        (3, "Distributed under the Apache License 2.0 or the MIT license."),
        (4, "The MIT License is short. He studied under MIT professors."),
        (5, "It is licensed under a contract. The MIT License is another."),
        (6, "# SPDX-License-Identifier: Apache-2.0"),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "MIT"), (2, "GPL"), (3, "Apache-2.0"), (3, "MIT"), (6, "Apache-2.0")
    ]


def test_whole_licenses_are_told_apart(spark):
    texts = {name: text for name, text in NOTICES.items() if name.endswith("-text")}
    rows = [(name, f"{'filler ' * 30}\nCopyright Some Body\n{text.replace('copyright', 'copy right', 1)}") for name, text in texts.items()]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for name in texts)


def test_sister_licenses_are_told_apart(spark):
    program = NOTICES["GPL-program-notice"]
    rows = [
        (1, "licensed under the GNU Lesser General Public License"),
        (2, "licensed under the GNU Affero General Public License"),
        (3, program.replace("GNU General", "GNU Affero General")),
        (4, program.replace("GNU General", "GNU Lesser General")),
        (5, "Released under the BSD 3-Clause License"),
        (6, "subject to the terms of, and available under, the Mozilla Public License, v. 2.0."),
        (7, "Licensed under Creative Commons Attribution-ShareAlike 3.0"),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "LGPL"), (2, "AGPL"), (3, "AGPL-program-notice"), (4, "LGPL-library-notice"), (5, "BSD-3-Clause"), (6, "MPL-2.0"), (7, "CC-BY-SA-3.0")
    ]
