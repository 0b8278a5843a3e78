"""Hard negatives against all pairs, with ties, odd vectors and small tiles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantline.llm.negatives import NONE, best_of, hard_negatives, products

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 90), (129, 67, 33), (200, 130, 171)])
def test_products_are_exact(shape):
    chosen = np.random.default_rng(1)
    rows, width, columns = shape
    left, right = chosen.integers(-(1 << 28), 1 << 28, (rows, width)), chosen.integers(-(1 << 28), 1 << 28, (columns, width))
    assert (products(left, right) == left @ right.T).all()


def test_best_of_a_tile():
    scores = np.array([[5, 7, 7, 7, NONE], [NONE] * 5, [1, NONE, NONE, 0, -3]])
    row, key, score = best_of(scores, np.array([2, 3, 5, 8, 9]), 2)
    assert list(zip(row.tolist(), key.tolist(), score.tolist())) == [(0, 3, 7), (0, 5, 7), (2, 2, 1), (2, 8, 0)]


def by_all_pairs(rows: list[tuple], every: int) -> list[tuple]:
    """The same search by sorting all scores of every anchor."""
    whole = {key: ([int(np.floor(256 * float(x))) for x in vector], label) for key, vector, label, _ in rows}
    out = []
    for anchor in (key for key in whole if key % every == 0):
        vector, label = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), key, kind) for key, (other, kind) in whole.items() if key != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(-s, key) for s, key, kind in scored if kind != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            out += [(anchor, positive, rank, key, -minus, score) for rank, (score, key) in enumerate(hard[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [2048, 37])
def test_negatives_match_all_pairs(spark, block_rows):
    chosen = np.random.default_rng(2)
    centres = chosen.normal(size=(4, 10))
    found = [(centres[i % 4] + chosen.normal(scale=0.5, size=10)).round(1).astype(np.float32).tolist() for i in range(240)]
    rows = [(i, v, int(chosen.integers(0, 3)), "clash") for i, v in enumerate(found)]
    rows += [(300 + i, found[i % 3], i % 2, None) for i in range(60)]  # copies: many equal scores
    odd = [
        (350, None, 1, None), (400, [None] + [1.0] * 9, 1, None), (450, [float("nan")] * 10, 1, None),
        (500, [float("inf")] * 10, 1, None), (550, found[0], None, None), (None, found[0], 1, None),
        (600, [0.0] * 10, 1, None), rows[5], (650, found[1], 7, None),
    ]
    sound = rows[:350] + [r for r in odd if r[0] in (600, 650)]
    rows = [r for r in rows if r[0] != 350]
    sound = [r for r in sound if r[0] != 350]
    table = spark.createDataFrame(rows + odd, VECTORS)
    got = hard_negatives(table, anchors=F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == by_all_pairs(sound, 10)


def test_no_vectors_and_one_label(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS)).count() == 0
    assert hard_negatives(spark.createDataFrame([(i, [1.0, 2.0], 3, None) for i in range(4)], VECTORS)).count() == 0
