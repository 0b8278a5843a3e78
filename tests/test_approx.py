"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from grantline.plans import queries as q
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_totals_within_3_percent(spark, folder):
    feeds = data_dir(folder)
    exact = q.summary_totals(spark, feeds).collect()[0]
    est = q.approx_summary_totals(spark, feeds).collect()[0]
    assert est.total_patents == exact.total_patents
    for col in ("total_inventors", "total_companies"):
        assert abs(est[col] - exact[col]) <= 0.03 * exact[col]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_countries(spark, folder):
    feeds = data_dir(folder)
    exact = {r.country: r.patent_count for r in q.country_patent_counts(spark, feeds).collect()}
    est = q.approx_top_countries(spark, feeds).collect()
    assert len(est) == min(20, len(exact))
    for r in est:
        assert abs(r.patent_count - exact[r.country]) <= 0.03 * exact[r.country]
    top = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    cut = top[-1][1]
    for country, count in top:
        if count > cut * 1.03:
            assert country in {r.country for r in est}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_companies(spark, folder):
    feeds = data_dir(folder)
    exact = q.company_patent_counts(spark, feeds).collect()
    est = q.approx_top_companies(spark, feeds).collect()
    assert len(est) == min(20, len(exact))
    names = {r.name for r in exact}
    assert all(r.name in names or r.name is None for r in est)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles(spark, folder):
    feeds = data_dir(folder)
    counts = [r.patent_count for r in q.inventor_patent_counts(spark, feeds).collect()]
    n = len(counts)
    got = q.approx_inventor_count_quantiles(spark, feeds).collect()
    assert [round(r.quantile, 1) for r in got] == [round(0.1 * k, 1) for k in range(1, 10)]
    for r in got:
        below = sum(1 for c in counts if c < r.patent_count)
        at_most = sum(1 for c in counts if c <= r.patent_count)
        assert below <= (r.quantile + 0.01) * n
        assert at_most >= (r.quantile - 0.01) * n
