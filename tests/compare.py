"""Helpers that compare a Spark result with a DuckDB statement over the same feeds."""

from __future__ import annotations

import math
import os

import duckdb

FEED_TABLES = ("g_patent", "g_patent_abstract", "g_inventor", "g_location", "g_assignee", "g_application")


def duckdb_over(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(feed_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is not None, x if x is not None else 0) if not isinstance(x, str) else (x is not None, x) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def as_multiset(rows):
    return sorted(rows, key=lambda r: repr(r))


def assert_same_rows(got, want, ordered=False):
    if ordered:
        assert got == want
    else:
        assert as_multiset(got) == as_multiset(want)
