"""Filing-to-grant lag per grant year against exact percentiles computed in Python."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from grantline.plans import queries as q
from grantline.plans.cleaned import Cleaned
from tests.conftest import data_dir


def _day(text):
    if text is None:
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_deciles_within_rank_error(spark, folder):
    feeds = data_dir(folder)
    c = Cleaned(spark, feeds)
    grants = {(r.patent_id, r.year, r.patent_date) for r in c.patents.collect()}
    filed = {r.patent_id: r.filing_date for r in c.applications.collect()}
    lags: dict[int, list[int]] = {}
    for pid, year, date in grants:
        g, f = _day(date), _day(filed.get(pid))
        if g is not None and f is not None and f <= g:
            lags.setdefault(year, []).append((g - f).days)
    got = {r.year: r for r in q.application_lag_by_year(spark, feeds).collect()}
    assert set(got) == set(lags)
    for year, values in lags.items():
        values.sort()
        n = len(values)
        row = got[year]
        assert row.n_grants == n
        for quant, est in ((0.1, row.lag_p10), (0.5, row.lag_median), (0.9, row.lag_p90)):
            below = sum(1 for v in values if v < est)
            at_most = sum(1 for v in values if v <= est)
            assert below <= math.ceil(quant * n) and at_most >= math.floor(quant * n)
