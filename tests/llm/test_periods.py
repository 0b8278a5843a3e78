"""Periodic runs against all stretches and periods tried one by one."""

from __future__ import annotations

import hashlib
import random

import pytest

from grantline.llm.periods import SuffixTree, collapsed, periodic_runs, run_digests, word_runs


def every_run(words: list, least: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def random_words(chosen: random.Random) -> list[bytes]:
    words = [b"%d" % chosen.randrange(chosen.choice([1, 2, 3, 6])) for _ in range(chosen.randint(0, 48))]
    if words and chosen.random() < 0.5:
        start, period = chosen.randrange(len(words)), chosen.randint(1, 7)
        tail = words[start : start + period]
        words[start:] = [tail[i % len(tail)] for i in range(len(words) - start)]
    return words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_all_periods(least):
    chosen = random.Random(least)
    for _ in range(1500):
        words = random_words(chosen)
        assert [tuple(run) for run in word_runs(words, least).tolist()] == every_run(words, least), words


def test_suffixes_are_in_order_and_share_what_they_share():
    chosen = random.Random(3)
    for _ in range(200):
        text = [chosen.randint(1, 3) for _ in range(chosen.randint(1, 30))]
        tree, marked = SuffixTree(text), [*text, 0]
        assert sorted(range(len(marked)), key=lambda i: marked[i:]) == sorted(range(len(marked)), key=lambda i: tree.rank[i])
        pairs = [(i, j) for i in range(len(marked)) for j in range(len(marked)) if i != j]
        for (i, j), common in zip(pairs, tree.common(*map(list, zip(*pairs))).tolist()):
            assert marked[i : i + common] == marked[j : j + common] and marked[i + common] != marked[j + common]


def test_long_period_and_long_text():
    chosen = random.Random(5)
    part = [b"%d" % chosen.randrange(900) for _ in range(7000)]
    words = [b"a", *part, *part, *part[:11], b"b"]
    assert word_runs(words).tolist() == [[1, 14011, 7000]]
    assert collapsed(words, word_runs(words)) == b" ".join([b"a", *part, b"b"])
    assert word_runs([b"x"] * 30_000).tolist() == [[0, 30_000, 1]]


def test_odd_rows(spark):
    rows = [
        (1, "go \t" * 12, "clash"),
        (2, None, None),
        (3, "", None),
        (4, " \n", None),
        (None, "a b " * 6 + "a", None),
        (1, "one two three", None),
        (5, "\u00a0x\u00a0y " * 20, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = {(r.doc_id, r.n_words): r for r in periodic_runs(docs).collect()}
    assert [tuple(run) for run in got[1, 12].runs] == [(0, 12, 1)] and got[1, 12].collapsed == "go"
    assert got[None, 13].runs[0] == (0, 13, 2) and got[None, 13].collapsed == "a b"
    assert got[5, 20].collapsed == "\u00a0x\u00a0y"
    assert all(got[i, 0].runs == [] and got[i, 0].collapsed == "" for i in (2, 3, 4))
    assert got[1, 3].runs == [] and len(got) == len(rows)

    short = {(r.doc_id, r.n_words): r for r in run_digests(docs).collect()}
    assert short[None, 13].exponent_milli == 6500
    assert short[None, 13].runs_sha256 == hashlib.sha256(b"0,13,2\n").hexdigest()
    assert short[2, 0].runs_sha256 == short[2, 0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert short[2, 0].start is None and short[2, 0].n_runs == 0
    assert run_digests(docs.limit(0)).count() == 0
