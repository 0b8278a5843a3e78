"""Vector links against all pairs, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from grantline.llm.vectors import vector_links

VECTORS = "vec_id long, embedding array<float>, label int, n_links string"


@pytest.mark.parametrize("block_rows", [2048, 40])
def test_links_match_all_pairs(spark, block_rows):
    chosen = np.random.default_rng(1)
    centres = chosen.normal(size=(12, 16))
    found = np.vstack([c + chosen.normal(scale=s, size=(30, 16)) for c in centres for s in (0.1, 0.35)]).astype(np.float32)
    rows = [(i, v.tolist(), 0, "clash") for i, v in enumerate(found)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(2000, rows[5][1], 0, None), rows[7]]
    got = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows, VECTORS), block_rows=block_rows).collect()}
    assert len(got) == len(rows) - 1

    ids = [*range(len(found)), 2000]
    unit = np.array([r[1] for r in rows if r[0] in set(ids)][: len(ids)], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(len(ids))
    while True:
        lower = np.where(linked, component, len(ids)).min(axis=1)
        if np.array_equal(lower, component):
            break
        component = lower
    for at, i in enumerate(ids):
        assert (got[i].n_links, got[i].component_id) == (linked[at].sum() - 1, ids[component[at]])
        assert got[i].kept == (ids[component[at]] == i)
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(1000, 1005))


def test_no_vectors(spark):
    assert vector_links(spark.createDataFrame([], VECTORS)).count() == 0
