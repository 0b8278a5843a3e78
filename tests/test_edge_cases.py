"""Cleaning and query rules on the hand-made edge-case feeds."""

from __future__ import annotations

import json
import os

import pytest

from grantline.plans import queries as q
from grantline.plans import jobs
from tests.conftest import data_dir
from tests.fixtures import edge_feeds, table, write_feeds


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    return write_feeds(str(tmp_path_factory.mktemp("edge")), edge_feeds())


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_patents_scope(spark, feeds):
    got = sorted(r[0] for r in rows(q.clean_patents(spark, feeds)))
    assert got == ["0101", "0102", "0104", "0105", "D103"]


def test_clean_abstracts_keeps_repeats_and_null_text(spark, feeds):
    got = sorted(rows(q.clean_abstracts(spark, feeds)), key=repr)
    assert got == [("0101", "A valve"), ("0101", "A valve"), ("0102", None)]


def test_clean_inventors_names(spark, feeds):
    got = rows(q.clean_inventors(spark, feeds))
    assert len(got) == 10
    names = {r[1]: r[2] for r in got}
    assert names["i3"] == "Roe"
    assert names["i5"] is None


def test_clean_locations_tokens(spark, feeds):
    assert sorted(rows(q.clean_locations(spark, feeds))) == [("L1", "US"), ("L2", "JP"), ("L5", "DE")]
    kept = sorted(rows(q.clean_locations_keep_codes(spark, feeds)))
    assert kept == [("L1", "US"), ("L2", "JP"), ("L4", "NA"), ("L5", "DE")]


def test_clean_companies(spark, feeds):
    assert len(rows(q.clean_companies(spark, feeds))) == 5


def test_clean_applications_first_valid_in_feed_order(spark, feeds):
    got = sorted(rows(q.clean_applications(spark, feeds)))
    assert got == [("0101", "2013-05-01"), ("0102", "1900-01-01")]


def test_relationships_fan_out(spark, feeds):
    got = rows(q.build_relationships(spark, feeds))
    assert len(got) == 14
    per = {}
    for p, i, c in got:
        per.setdefault(p, []).append((i, c))
    assert len(per["0101"]) == 6
    assert len(per["0102"]) == 4
    assert all(c is None for _, c in per["D103"]) and len(per["D103"]) == 3
    assert per["0104"] == [(None, "a2")]
    assert len(set(got)) == len(got)


def test_summary_totals(spark, feeds):
    assert rows(q.summary_totals(spark, feeds)) == [(5, 6, 2)]


def test_top_inventors_ids_not_names(spark, feeds):
    got = rows(q.top_inventors(spark, feeds))
    assert got == [("Ann Lee", 3), ("Bo Kim", 2), ("Roe", 2), ("Bo Kim", 1), (None, 1), ("Cy Oke", 1)]


def test_top_companies(spark, feeds):
    assert rows(q.top_companies(spark, feeds)) == [("Acme, Inc.", 2), ("Borel", 2)]


def test_top_countries_count_each_country(spark, feeds):
    assert rows(q.top_countries(spark, feeds)) == [("US", 3), ("JP", 2)]


def test_yearly_trends(spark, feeds):
    assert rows(q.yearly_trends(spark, feeds)) == [(2015, 2), (2016, 2), (2026, 1)]


@pytest.mark.parametrize("folder", ["edge", "odd"])
def test_patent_details_rows(spark, feeds, folder):
    feeds = feeds if folder == "edge" else data_dir("odd")
    countries, owners, people = {}, {}, {}
    for place, country in rows(q.clean_locations(spark, feeds)):
        countries.setdefault(place, []).append(country)
    for patent, _, name, _ in rows(q.clean_companies(spark, feeds)):
        owners.setdefault(patent, []).append(name)
    for patent, _, name, place in rows(q.clean_inventors(spark, feeds)):
        people.setdefault(patent, []).extend((name, country) for country in countries.get(place, []))
    expected = [
        (patent, title, year, name, country, owner)
        for patent, _, _, title, year in rows(q.clean_patents(spark, feeds))
        for name, country in people.get(patent, [])
        for owner in owners.get(patent, [None])
    ]
    nulls_first = lambda row: [(v is not None, v or 0 if isinstance(v, int) else v or "") for v in row]
    expected.sort(key=nulls_first)
    assert sorted(rows(q.patent_details_full(spark, feeds)), key=nulls_first) == expected
    assert rows(q.patent_details(spark, feeds)) == expected[:20]


def test_top_inventor_per_country(spark, feeds):
    assert rows(q.top_inventor_per_country(spark, feeds)) == [("US", "Ann Lee", 3), ("JP", "Bo Kim", 2)]


def test_inventor_ranking(spark, feeds):
    got = rows(q.inventor_ranking(spark, feeds))
    assert [r[0] for r in got] == [1, 2, 2, 4, 4, 4]
    assert [r[1] for r in got] == [1, 2, 2, 3, 3, 3]
    assert [r[2] for r in got] == [1, 2, 3, 4, 5, 6]
    full = sorted(rows(q.inventor_ranking_full(spark, feeds)), key=lambda r: r[3])
    assert [r[1:4] for r in full] == [tuple(r[:3]) for r in got]


def test_country_share(spark, feeds):
    got = {r[0]: (r[1], r[2], r[3]) for r in rows(q.country_share(spark, feeds))}
    assert got == {"US": (3, 60.0, "60.0%"), "JP": (2, 40.0, "40.0%")}


def test_leaderboard(spark, feeds):
    got = rows(q.leaderboard_report(spark, feeds))
    assert got[:3] == [
        ("totals", 1, "Total Patents", 5, "5"),
        ("totals", 2, "Total Inventors", 6, "6"),
        ("totals", 3, "Total Companies", 2, "2"),
    ]
    inv = [r for r in got if r[0] == "top_inventors"]
    assert [r[1] for r in inv] == [1, 2, 3, 4, 5, 6]
    assert inv[4][2] is None


def test_chart_series_reversed(spark, feeds):
    got = rows(q.chart_series(spark, feeds))
    bars = [r for r in got if r[0] == "inventors"]
    assert [r[3] for r in sorted(bars, key=lambda r: r[1])] == [1, 1, 1, 2, 2, 3]
    years = sorted((r for r in got if r[0] == "yearly"), key=lambda r: r[1])
    assert [(r[2], r[3]) for r in years] == [("2015", 2), ("2016", 2), ("2026", 1)]


def test_key_audit_and_rejections(spark, feeds):
    audit = {r[0]: r[1:] for r in rows(q.key_audit(spark, feeds))}
    assert audit["patents"] == (5, 0, 0)
    assert audit["locations"] == (3, 0, 0)
    raw = {r[0]: r[1:] for r in rows(q.key_audit_raw(spark, feeds))}
    assert raw["g_location"] == (6, 1, 0)
    assert raw["g_application"] == (6, 1, 0)
    assert rows(q.rejected_patent_rows(spark, feeds)) == []
    rejected = sorted(rows(q.rejected_application_rows(spark, feeds)))
    assert rejected == [(2, "0101", "1074-05-01", "before_1900"), (6, "D103", "1899-12-31", "before_1900")]


def test_stage_row_counts(spark, feeds):
    got = {r[0]: r[1:] for r in rows(q.stage_row_counts(spark, feeds))}
    assert got["patents"] == (6, 5)
    assert got["inventors"] == (12, 10)
    assert got["relationships"] == (15, 14)


def test_relationship_null_sides(spark, feeds):
    assert rows(q.relationship_null_sides(spark, feeds)) == [(14, 1, 3, 4)]


def test_bad_dates_and_padding(spark, tmp_path):
    data = edge_feeds()
    data["patents"] += table(
        "patent_id|patent_type|patent_date|patent_title",
        "0201|utility||Null date",
        "0202|utility|unknown|Unknown date",
        "0203|utility|2015-13-45|Impossible day",
        "0204|utility|2018-06-12 00:00:00|Time suffix",
        "0205|utility|201|Too short",
    )
    data["patents"].append(dict(data["patents"][1]))
    data["applications"] += [
        {"patent_id": "0203", "filing_date": "9999-01-01", "feed_row": 100, "application_id": "x"},
        {"patent_id": "0204", "filing_date": None, "feed_row": 101, "application_id": "y"},
    ]
    data["inventors"] += [
        {"patent_id": "0203", "inventor_id": "i9", "disambig_inventor_name_first": "\tZoe ",
         "disambig_inventor_name_last": "Day  Ray　", "location_id": "L1", "inventor_sequence": 0},
        {"patent_id": "0203", "inventor_id": "i10", "disambig_inventor_name_first": " ",
         "disambig_inventor_name_last": "None", "location_id": "L1", "inventor_sequence": 1},
        {"patent_id": "0203", "inventor_id": "i11", "disambig_inventor_name_first": "NA ",
         "disambig_inventor_name_last": None, "location_id": "L1", "inventor_sequence": 2},
    ]
    folder = write_feeds(str(tmp_path / "bad"), data)
    kept = sorted(r[0] for r in rows(q.clean_patents(spark, folder)))
    assert kept == ["0101", "0101", "0102", "0104", "0105", "0203", "0204", "D103"]
    rejected = sorted(rows(q.rejected_patent_rows(spark, folder)))
    assert rejected == [("0201", None, "missing"), ("0202", "unknown", "unreadable"), ("0205", "201", "unreadable")]
    apps = dict(rows(q.clean_applications(spark, folder)))
    assert apps["0203"] == "9999-01-01" and "0204" not in apps
    names = {r[1]: r[2] for r in rows(q.clean_inventors(spark, folder))}
    assert names["i9"] == "Zoe  Day  Ray"
    assert names["i10"] is None
    assert names["i11"] is None
    kept_tokens = {r[1]: r[2] for r in rows(q.clean_inventors_keep_tokens(spark, folder))}
    assert kept_tokens["i10"] == "None"
    assert kept_tokens["i11"] == "NA"
    assert rows(q.summary_totals(spark, folder))[0][0] == 8
    audit = {r[0]: r[1:] for r in rows(q.key_audit(spark, folder))}
    assert audit["patents"] == (8, 1, 0)


def test_decile_sizes_for_23_inventors(spark, tmp_path):
    data = edge_feeds()
    data["inventors"] = [
        {"patent_id": "0101", "inventor_id": f"k{n:02d}", "disambig_inventor_name_first": "P",
         "disambig_inventor_name_last": str(n), "location_id": "L1", "inventor_sequence": n}
        for n in range(23)
    ]
    folder = write_feeds(str(tmp_path / "d23"), data)
    full = rows(q.inventor_ranking_full(spark, folder))
    sizes = [sum(1 for r in full if r[3] == d) for d in range(1, 11)]
    assert sizes == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert {r[1] for r in full} == {1} and {r[2] for r in full} == {1}


def test_empty_feeds(spark, tmp_path):
    folder = write_feeds(str(tmp_path / "empty"), {})
    assert rows(q.summary_totals(spark, folder)) == [(0, 0, 0)]
    assert rows(q.top_inventors(spark, folder)) == []
    assert rows(q.country_share(spark, folder)) == []
    summary = q.summary_report_json(spark, folder).collect()[0]
    assert summary["top_inventors"] == [] and summary["top_countries"] == []
    assert rows(q.inventor_ranking_full(spark, folder)) == []


def test_summary_json_file(spark, feeds):
    summary = q.summary_report_json(spark, feeds).collect()[0]
    assert summary["total_patents"] == 5
    assert [e["rank"] for e in summary["top_inventors"]] == [1, 2, 3, 4, 5, 6]
    from grantline.sources.workspace import work_path

    folder = work_path(spark, "summary_report_json", "summary_report.json")
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        obj = json.loads(fh.read())
    assert set(obj) == {"total_patents", "total_inventors", "total_companies",
                        "top_inventors", "top_companies", "top_countries"}
    assert obj["top_inventors"][4]["name"] is None
    assert obj["top_countries"] == [{"rank": 1, "country": "US", "patents": 3},
                                    {"rank": 2, "country": "JP", "patents": 2}]


def test_clean_job_rerun_replaces(spark, feeds, tmp_path):
    out = str(tmp_path / "out")
    first = sorted(rows(jobs.clean_raw_feeds(spark, feeds, out)))
    second = sorted(rows(jobs.clean_raw_feeds(spark, feeds, out)))
    assert first == second
    assert dict(first) == {"patents": 5, "inventors": 10, "locations": 3, "companies": 5,
                           "applications": 2, "relationships": 14}
    loaded = sorted(rows(jobs.load_clean_tables(spark, out, str(tmp_path / "tables"))))
    assert loaded == first
    assert spark.table("patents").count() == 5


def test_sql_over_published_tables(spark, feeds, tmp_path):
    from grantline.sources.tables import sql_over_tables

    out = str(tmp_path / "clean")
    jobs.clean_raw_feeds(spark, feeds, out)
    jobs.load_clean_tables(spark, out, str(tmp_path / "tables"))
    got = sql_over_tables(
        spark,
        "SELECT year, count(*) AS n FROM patents GROUP BY year ORDER BY year LIMIT :n",
        n=2,
    ).collect()
    assert [tuple(r) for r in got] == [(2015, 2), (2016, 2)]
