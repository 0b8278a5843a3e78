"""Physical-plan checks: the plans keep their scale properties."""

from __future__ import annotations

import pytest

from grantline.plans import queries as q
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

PLANNED = [
    "summary_totals", "top_inventors", "top_companies", "top_countries", "yearly_trends",
    "patent_details", "patent_details_full", "top_inventor_per_country", "country_leaders",
    "inventor_patent_counts", "company_patent_counts", "country_patent_counts",
    "normalize_null_tokens", "clean_patents", "in_scope_patent_ids", "clean_abstracts",
    "clean_inventors", "clean_inventors_keep_tokens", "clean_locations", "clean_companies",
    "clean_applications", "build_relationships", "stage_row_counts", "key_audit", "key_audit_raw",
    "rejected_patent_rows", "rejected_application_rows", "relationship_null_sides",
    "leaderboard_report", "country_share", "chart_series", "approx_summary_totals",
    "approx_top_countries", "approx_top_companies", "approx_inventor_count_quantiles",
    "patents_by_type_and_year", "inventor_name_variants", "company_inventor_countries",
    "company_name_variants", "application_lag_by_year", "inventor_moves", "country_share_by_year",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_pairwise_joins_in_plans(spark, name):
    plan = plan_of(getattr(q, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["top_inventors", "top_companies", "top_countries", "patent_details"])
def test_top_n_is_not_a_full_sort(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(getattr(q, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


def test_feed_scans_read_only_needed_columns(spark):
    plan = plan_of(q.top_inventors(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<patent_id:string,patent_date:string>" in plan
    assert "gender_code" not in plan and "patent_title" not in plan


def test_country_counts_have_no_single_partition_exchange(spark):
    for name in ("country_patent_counts", "country_leaders", "inventor_patent_counts"):
        plan = plan_of(getattr(q, name)(spark, data_dir("sf0.001")))
        assert "SinglePartition" not in plan, name
        assert "Window" not in plan, name


def test_full_ranking_window_is_partitioned(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(q.inventor_ranking_full(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    windows = [line for line in plan.splitlines() if "Window [" in line and "row_number()" in line]
    assert windows and all("windowspecdefinition(patent_count" in w for w in windows)


def test_year_lookup_prunes_partitions(spark):
    df = q.patents_by_year(spark, data_dir("sf0.001"), 2020)
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert all(r.year == 2020 for r in df.collect())


def test_key_lookup_prunes_buckets(spark):
    df = q.relationships_by_inventor(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(lookup_bucket" in plan
    assert "PushedFilters: [IsNotNull(inventor_id), EqualTo(inventor_id," in plan
    rows = df.collect()
    assert rows and len({r.inventor_id for r in rows}) == 1
