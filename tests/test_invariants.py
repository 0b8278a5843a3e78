"""Laws that hold between queries, on the scale and odd copies of the feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grantline.plans import queries as q
from grantline.plans.cleaned import Cleaned
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_yearly_counts_sum_to_total(spark, folder):
    feeds = data_dir(folder)
    total = q.summary_totals(spark, feeds).collect()[0].total_patents
    assert sum(r.patents_granted for r in q.yearly_trends(spark, feeds).collect()) == total


@pytest.mark.parametrize("folder", FOLDERS)
def test_relationship_rows_per_grant(spark, folder):
    c = Cleaned(spark, data_dir(folder))
    m = c.inventors.groupBy("patent_id").agg(F.countDistinct(F.coalesce("inventor_id", F.lit("\u0000"))).alias("m"))
    k = c.companies.groupBy("patent_id").agg(F.countDistinct(F.coalesce("assignee_id", F.lit("\u0000"))).alias("k"))
    expected = m.join(k, "patent_id", "full").select(
        "patent_id", (F.greatest(F.coalesce("m", F.lit(1)), F.lit(1)) * F.greatest(F.coalesce("k", F.lit(1)), F.lit(1))).alias("n")
    )
    got = c.relationships.groupBy("patent_id").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    sides = q.relationship_null_sides(spark, data_dir(folder)).collect()[0]
    assert sides.n_rows == sum(r.n for r in expected.collect())


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    feeds = data_dir("odd")
    names = ["top_inventors", "top_countries", "country_leaders", "inventor_ranking_full", "clean_applications"]
    base = {n: sorted(map(tuple, getattr(q, n)(spark, feeds).collect()), key=repr) for n in names}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for n in names:
            assert sorted(map(tuple, getattr(q, n)(spark, feeds).collect()), key=repr) == base[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_lists_are_prefixes_of_full_counts(spark, folder):
    feeds = data_dir(folder)
    counts = q.inventor_patent_counts(spark, feeds).collect()
    ordered = sorted(counts, key=lambda r: (-r.patent_count, r.inventor_id is not None, r.inventor_id or ""))
    assert [tuple(r) for r in q.top_inventors(spark, feeds).collect()] == [(r.name, r.patent_count) for r in ordered[:20]]
    full = {r.inventor_id: r for r in q.inventor_ranking_full(spark, feeds).collect()}
    top = q.inventor_ranking(spark, feeds).collect()
    assert [(r.rank, r.dense_rank, r.decile) for r in top] == [
        (full[r.inventor_id].rank, full[r.inventor_id].dense_rank, full[r.inventor_id].decile) for r in ordered[:20]
    ]


@pytest.mark.parametrize("folder", FOLDERS)
def test_reports_agree(spark, folder):
    feeds = data_dir(folder)
    shares = q.country_share(spark, feeds).collect()
    assert abs(sum(r.share_pct for r in shares) - 100.0) < 1e-9
    board = q.leaderboard_report(spark, feeds).collect()
    csvs = q.export_report_csvs(spark, feeds).collect()
    for section, report in [("top_inventors", "top_inventors.csv"), ("top_countries", "country_trends.csv")]:
        b = sorted((r.position, r.label, r.value) for r in board if r.section == section)
        c = sorted((r.position, r.label, r.value) for r in csvs if r.report == report)
        assert b == c[: len(b)]
    summary = q.summary_report_json(spark, feeds).collect()[0]
    assert [(e["rank"], e["name"], e["patents"]) for e in summary["top_inventors"]] == [
        (r.position, r.label, r.value) for r in sorted(board, key=lambda r: r.position) if r.section == "top_inventors"
    ]
    countries = q.country_leaders(spark, feeds).collect()
    leaders = q.top_inventor_per_country(spark, feeds).collect()
    want = sorted(countries, key=lambda r: (-r.patent_count, r.country))[:20]
    assert [tuple(r) for r in leaders] == [(r.country, r.name, r.patent_count) for r in want]
