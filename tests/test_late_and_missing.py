"""Feeds that arrive late, hold no grant in scope, lack ids, or come as downloaded."""

from __future__ import annotations

import os
import time

import pytest

from grantline.plans import jobs
from grantline.plans import queries as q
from grantline.sources.feeds import convert_tsv_feeds
from grantline.streaming import jobs as streams
from tests.fixtures import edge_feeds, table, write_feeds


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_reads_files_that_look_old(spark, tmp_path):
    landing = tmp_path / "g_patent"
    landing.mkdir()
    source = os.path.join(write_feeds(str(tmp_path / "feeds"), edge_feeds()), "g_patent.parquet")
    with open(source, "rb") as file:
        content = file.read()
    for number in range(2):
        path = landing / f"{number}.parquet"
        path.write_bytes(content)
        os.utime(path, (time.time() - number * 30 * 86400,) * 2)
        streams._run(streams.start_clean_patents(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "ckpt")))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


@pytest.fixture(scope="module")
def old_feeds(tmp_path_factory):
    """Feeds whose only grant is older than the scope."""
    feeds = edge_feeds()
    feeds["patents"] = table("patent_id|patent_type|patent_date|patent_title", "0100|utility|2014-12-30|Hinge")
    return write_feeds(str(tmp_path_factory.mktemp("old")), feeds)


@pytest.mark.parametrize("name", [
    "load_clean_tables", "build_reports", "full_refresh", "patents_by_year", "relationships_by_patent",
    "relationships_by_inventor", "relationships_by_company", "inventors_by_location", "stream_yearly_trends",
])
def test_no_grant_in_scope(spark, old_feeds, name):
    got = rows((getattr(q, name, None) or getattr(streams, name))(spark, old_feeds))
    if name == "full_refresh":
        assert got == [(0, 0, 0)]
    elif name.startswith(("patents_by", "relationships_by", "inventors_by", "stream")):
        assert got == []


def test_rows_without_an_id_are_no_one(spark, tmp_path):
    people = "patent_id|inventor_id|disambig_inventor_name_first|disambig_inventor_name_last|location_id"
    owners = "patent_id|assignee_id|disambig_assignee_organization|assignee_type"
    feeds = {
        "patents": table("patent_id|patent_date", "1|2020-01-07", "2|2020-01-07"),
        "inventors": table(people, "1||Ann|Lee|p", "2||Bo|Kim|r", "1|x|Cy|Roe|p", "2|x|C|Roe|r"),
        "locations": table("location_id|disambig_country", "p|US", "r|JP"),
        "assignees": table(owners, "1||Acme|2", "2||Borel|2", "1|y|Cut|2", "2|y|CUT|2"),
        "applications": [
            {"patent_id": "1", "filing_date": "9999-01-01", "feed_row": 1},
            {"patent_id": "2", "filing_date": "2019-01-07", "feed_row": 2},
        ],
    }
    folder = write_feeds(str(tmp_path / "feeds"), feeds)
    assert rows(q.inventor_name_variants(spark, folder)) == [("x", "Cy Roe", 2, 2)]
    assert rows(q.company_name_variants(spark, folder)) == [("y", "Cut", 2, 2)]
    assert sorted(rows(q.inventor_moves(spark, folder))) == [("x", "JP", 1, 2, False), ("x", "US", 1, 2, True)]
    assert rows(q.application_lag_by_year(spark, folder)) == [(2020, 1, 365, 365, 365)]


def test_downloads_keep_file_order(spark, tmp_path):
    lines = [f"{n}\t{n % 400}\t{2000 + n // 400}-01-01" for n in range(2000)]
    (tmp_path / "g_application.tsv").write_text("application_id\tpatent_id\tfiling_date\n" + "\n".join(lines) + "\n")
    (tmp_path / "g_location_disambiguated.tsv").write_text("location_id\tdisambig_country\np\tUS\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several splits
    try:
        written = convert_tsv_feeds(spark, str(tmp_path), str(tmp_path / "feeds"), names=["applications", "locations"])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = spark.read.parquet(written["applications"]).orderBy("feed_row").collect()
    assert [(r.feed_row, r.application_id) for r in found] == [(n, str(n)) for n in range(2000)]
    assert spark.read.parquet(written["locations"]).count() == 1


def test_reports_from_stored_tables(spark, tmp_path):
    feeds = write_feeds(str(tmp_path / "feeds"), edge_feeds())
    jobs.clean_raw_feeds(spark, feeds, str(tmp_path / "clean"))
    jobs.load_clean_tables(spark, str(tmp_path / "clean"), str(tmp_path / "tables"))
    expected = rows(jobs.build_reports(spark, str(tmp_path / "first")))
    for name in jobs.TABLE_NAMES:
        spark.catalog.dropTempView(name)
    jobs.open_loaded_tables(spark, str(tmp_path / "tables"))
    assert rows(jobs.build_reports(spark, str(tmp_path / "second"))) == expected
