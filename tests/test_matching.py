"""Known inventors behind names on new grants; all people are made up for the test."""

from __future__ import annotations

import unicodedata

from grantline.operators.matching import link_new_inventors


def test_names_find_known_people(spark):
    patents = [("1", 2020), ("2", 2024), ("2", 2026), ("3", 2025), ("4", 2026), (None, 2026)]
    inventors = [
        ("1", "a", "Ann Özil", "X"), ("1", "b", "Bo Kim", "X"), ("2", "c", "Bo Kim", "Y"), ("2", "d", "Di Lee", None),
        ("1", "e", "Di Lee", None), ("1", None, "No Id", "X"), ("1", "g", None, "X"), ("1", "s", "Jo Strauß", "X"),
        ("3", "hidden1", unicodedata.normalize("NFD", " ANN   özil"), "Z"),
        ("3", "hidden2", "bo kim", "Y"), ("3", "hidden3", "Bo Kim", "Z"), ("3", "hidden4", "Di Lee", None),
        ("4", "hidden5", "No Id", "X"), ("4", "hidden6", None, "X"), ("4", "hidden7", "New One", None),
        ("4", "hidden8", "New One", None), ("4", "hidden9", "Ann Özil", None), ("4", "s", "JO STRAUSS", "X"),
    ]
    got = link_new_inventors(
        spark.createDataFrame(patents, "patent_id string, year int"),
        spark.createDataFrame(inventors, "patent_id string, inventor_id string, name string, location_id string"),
    ).collect()
    assert sorted((r.patent_id, r.name or "", r.location_id or "", r.inventor_id) for r in got) == sorted([
        ("3", unicodedata.normalize("NFD", " ANN   özil"), "Z", "a"), ("3", "bo kim", "Y", "c"), ("3", "Bo Kim", "Z", None),
        ("3", "Di Lee", "", None), ("4", "No Id", "X", None), ("4", "", "X", None), ("4", "New One", "", None),
        ("4", "Ann Özil", "", "a"), ("4", "JO STRAUSS", "X", "s"),
    ], key=lambda r: r[:3])
