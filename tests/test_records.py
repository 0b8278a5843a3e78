"""Quoted line breaks survive at any split size."""

from __future__ import annotations

import csv
import random

import pytest

from grantline.sources.feeds import read_feed_tsv


@pytest.fixture()
def split_size(spark):
    """Sets the size of input splits for one test."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}

    def change(size: str) -> None:
        spark.conf.set(names[0], size)
        spark.conf.set(names[1], "1")

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


def written(path, rows: list[list[str]], ending: str = "\n") -> None:
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter="\t", lineterminator=ending).writerows([["a", "b c", "d"], *rows])


@pytest.mark.parametrize("size", ["90", "1000", "128m"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_of_two_files(spark, tmp_path, split_size, size, ending):
    chosen = random.Random(size)
    texts = ["", "x", '"', 'say "hi"', "two\nlines", "\n\n", '"\n"', "tab\there", "back\\slash", " é中 ", "l" * 150, "long\n" * 45, "cr\r\nlf"]
    rows = [[str(n), chosen.choice(texts), chosen.choice(texts)] for n in range(80)]
    written(tmp_path / "0.tsv", rows[:50], ending)
    written(tmp_path / "1.tsv", rows[50:], ending)
    split_size(size)
    found = read_feed_tsv(spark, str(tmp_path), None, tokens=(), order="place").collect()
    got = [[value or "" for value in row[:3]] for row in sorted(found, key=lambda row: row.place)]
    assert got == rows
    assert sorted(row.place for row in found) == list(range(80))


def test_header_only_and_missing_end(spark, tmp_path):
    written(tmp_path / "a.tsv", [])
    assert read_feed_tsv(spark, str(tmp_path / "a.tsv"), ["b c"]).collect() == []
    (tmp_path / "b.tsv").write_text('a\tb\n1\t"never closed\n2\tx\n')
    with pytest.raises(ValueError, match="ends within a quoted field"):
        read_feed_tsv(spark, str(tmp_path / "b.tsv"), None)
