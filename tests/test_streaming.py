"""Streams over feed files arriving in batches: exact final results, restart without loss or repeats."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from grantline.operators import analytics
from grantline.plans.cleaned import Cleaned
from grantline.streaming import jobs
from tests.conftest import data_dir


def _split_feed(src: str, dst_dir: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files named part-NN.parquet; return their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dst_dir, exist_ok=True)
    paths = []
    for k in range(parts):
        lo, hi = n * k // parts, n * (k + 1) // parts
        path = os.path.join(dst_dir, f"part-{k:02d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _stage(src: str, landing: str, parts: int, first: int) -> list[str]:
    """Split into ``parts`` files kept aside, and move the first ``first`` into ``landing``."""
    aside = landing + "-aside"
    paths = _split_feed(src, aside, parts)
    os.makedirs(landing, exist_ok=True)
    for p in paths[:first]:
        os.replace(p, os.path.join(landing, os.path.basename(p)))
    return paths[first:]


def _arrive(paths: list[str], landing: str) -> None:
    for p in paths:
        os.replace(p, os.path.join(landing, os.path.basename(p)))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_patents_stream_restarts_exactly_once(spark, tmp_path):
    feeds = data_dir("odd")
    landing = str(tmp_path / "g_patent")
    later = _stage(os.path.join(feeds, "g_patent.parquet"), landing, parts=5, first=2)
    table, ckpt = str(tmp_path / "patents"), str(tmp_path / "ckpt")
    jobs._run(jobs.start_clean_patents(spark, landing, table, ckpt, max_files_per_trigger=1))
    _arrive(later, landing)
    jobs._run(jobs.start_clean_patents(spark, landing, table, ckpt, max_files_per_trigger=1))
    jobs._run(jobs.start_clean_patents(spark, landing, table, ckpt))
    got = rows(spark.read.parquet(table).select("patent_id", "patent_type", "patent_date", "patent_title", "year"))
    assert got == rows(Cleaned(spark, feeds).patents)


def test_clean_inventors_stream_dedups_across_batches(spark, tmp_path):
    feeds = data_dir("odd")
    landing = str(tmp_path / "g_inventor")
    later = _stage(os.path.join(feeds, "g_inventor.parquet"), landing, parts=4, first=1)
    patents = Cleaned(spark, feeds).patents
    table, ckpt = str(tmp_path / "inventors"), str(tmp_path / "ckpt")
    jobs._run(jobs.start_clean_inventors(spark, landing, patents, table, ckpt, max_files_per_trigger=1))
    _arrive(later, landing)
    jobs._run(jobs.start_clean_inventors(spark, landing, patents, table, ckpt, max_files_per_trigger=2))
    got = rows(spark.read.parquet(table))
    assert got == rows(Cleaned(spark, feeds).inventors)
    assert len(got) == len(set(got))


def test_yearly_trends_stream_replaces_touched_years(spark, tmp_path):
    feeds = data_dir("odd")
    landing = str(tmp_path / "g_patent")
    later = _stage(os.path.join(feeds, "g_patent.parquet"), landing, parts=3, first=1)
    table, ckpt = str(tmp_path / "yearly"), str(tmp_path / "ckpt")
    jobs._run(jobs.start_yearly_trends(spark, landing, table, ckpt))
    _arrive(later, landing)
    jobs._run(jobs.start_yearly_trends(spark, landing, table, ckpt, max_files_per_trigger=1))
    got = rows(spark.read.parquet(table).selectExpr("CAST(year AS INT) year", "patents_granted"))
    want = rows(analytics.yearly_trends(Cleaned(spark, feeds).patents))
    assert got == want


def test_summary_totals_children_before_grants(spark, tmp_path):
    feeds = data_dir("odd")
    inv_landing = str(tmp_path / "g_inventor")
    own_landing = str(tmp_path / "g_assignee")
    pat_landing = str(tmp_path / "g_patent")
    _stage(os.path.join(feeds, "g_inventor.parquet"), inv_landing, parts=2, first=2)
    _stage(os.path.join(feeds, "g_assignee.parquet"), own_landing, parts=2, first=2)
    later = _stage(os.path.join(feeds, "g_patent.parquet"), pat_landing, parts=3, first=0)
    os.makedirs(pat_landing, exist_ok=True)
    inventors = jobs.read_feed_stream(spark, inv_landing, "inventors")
    out, ckpt = str(tmp_path / "inv_ids"), str(tmp_path / "ckpt")
    # children arrive first, grants later in two steps
    _arrive(later[:1], pat_landing)
    jobs._run(jobs.start_distinct_linked_ids(spark, inventors, "inventor_id", pat_landing, out, ckpt))
    _arrive(later[1:], pat_landing)
    inventors = jobs.read_feed_stream(spark, inv_landing, "inventors")
    jobs._run(jobs.start_distinct_linked_ids(spark, inventors, "inventor_id", pat_landing, out, ckpt))
    got = spark.read.parquet(out).count()
    want = Cleaned(spark, feeds).inventors.where("inventor_id IS NOT NULL").select("inventor_id").distinct().count()
    assert got == want
    assert spark.read.parquet(out).distinct().count() == got
